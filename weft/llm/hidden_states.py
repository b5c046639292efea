"""A hidden Markov language model: Baum-Welch training over partitions, exact scores by the forward recursion.

Words that hold a fixed share of all training words have emission probabilities of their own in every
state, so their number is bounded whatever the corpus. Every other word shares the emissions of the
words that end alike, and takes its part of them by its corpus count. Counts of all words stay a
distributed table; each block of documents is sent the counts of its own words.

Many texts are worked on side by side, long ones in stretches. A stretch of a long text is summed up in
a matrix from the state before it to the state after it; products of these give the exact state
distribution at every cut, so the result is that of one recursion over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.tables import read_documents, staged
from weft.llm.words import mix, text_chunks, word_hashes

STATES = 8
PASSES = 3
#: A word with at least this share of the training words has its own emissions: 25,000 words at most.
OWN_SHARE = 4e-5
#: Groups of the other words, by their last three bytes.
ENDINGS = 1024
#: Weight of the corpus's own distribution in each state's emissions, in words.
PRIOR = 1000.0
STRETCH = 1024
BLOCK_BYTES = 8_000_000
END = np.uint64(0xE0D0F7E87)


@dataclass
class Model:
    """Parameters of a trained model; ``own`` has the sorted hashes of the words with emissions of their own."""

    own: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending groups of all words with an end after each text, and where each text starts."""
    words, starts, ends, first = word_hashes(data, offsets)
    ending = np.zeros(len(words), np.uint64)
    for back in (1, 2, 3):
        at = np.maximum(ends - back, starts)
        ending = ending * np.uint64(256) + (data[at] | 32 if len(words) else ending)
    group = (mix(ending) % np.uint64(ENDINGS)).astype(np.int32)
    return np.insert(words, first[1:], END), np.insert(group, first[1:], 0), first + np.arange(len(first))


def _kinds(words: np.ndarray, groups: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Emission column of each word: its own, or that of its ending."""
    at = np.minimum(np.searchsorted(own, words), len(own) - 1)
    return np.where(own[at] == words, at, len(own) + groups).astype(np.int32)


class Stretches:
    """The texts of a chunk cut into stretches, the longest first."""

    def __init__(self, kinds: np.ndarray, first: np.ndarray):
        sizes = np.diff(first)
        self.per_text = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), self.per_text)
        self.number = np.arange(len(text)) - np.repeat(np.cumsum(self.per_text) - self.per_text, self.per_text)
        begin = first[:-1][text] + self.number * STRETCH
        length = np.minimum(first[1:][text] - begin, STRETCH)
        order = np.argsort(-length, kind="stable")
        self.text, self.begin, self.length = text[order], begin[order], length[order]
        self.place = np.empty(len(order), np.int64)  # of the stretches in text order
        self.place[order] = np.arange(len(order))
        self.firsts = np.cumsum(self.per_text) - self.per_text
        self.kinds = kinds

    def steps(self, some: np.ndarray | slice = slice(None)) -> Iterator[tuple[int, np.ndarray]]:
        """For each place in a stretch: how many of ``some`` stretches reach it, and their words there."""
        begin, length = self.begin[some], self.length[some]
        reach = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left").tolist()
        for t, n in enumerate(reach):
            yield n, begin[:n] + t


def cuts(model: Model, cut: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of each text of several stretches, the states before each stretch, and their matrices."""
    k = len(model.start)
    many = np.flatnonzero(cut.per_text[cut.text] > 1)
    part, scale = np.repeat(np.eye(k)[None], len(many), 0), np.zeros(len(cut.text))
    for n, at in cut.steps(many):
        step = (part[:n].reshape(-1, k) @ model.moves).reshape(n, k, k) * model.emits[cut.kinds[at]][:, None]
        most = step.max(axis=(1, 2))
        part[:n] = step / most[:, None, None]
        scale[many[:n]] += np.log(most)
    through = np.empty((len(cut.text), k, k))
    through[many] = part
    before = np.repeat(model.start[None], len(cut.text), 0)
    now, total = np.repeat(model.start[None], len(cut.per_text), 0), np.zeros(len(cut.per_text))
    for j in range(int(cut.per_text.max(initial=0)) if len(many) else 0):
        texts = np.flatnonzero(cut.per_text > max(j, 1))
        s = cut.place[cut.firsts[texts] + j]
        before[s] = now[texts]
        after = np.einsum("ni,nij->nj", now[texts], through[s])
        norm = after.sum(1)
        now[texts], total[texts] = after / norm[:, None], total[texts] + np.log(norm) + scale[s]
    return total, before, through


def forward(model: Model, cut: Stretches) -> np.ndarray:
    """Log probability of each text by the scaled forward recursion."""
    total = cuts(model, cut)[0]
    once = np.flatnonzero(cut.per_text[cut.text] == 1)
    state = np.repeat(model.start[None], len(once), 0)
    for n, at in cut.steps(once):
        state = (state[:n] @ model.moves) * model.emits[cut.kinds[at]]
        norm = state.sum(1)
        state /= norm[:, None]
        total[cut.text[once[:n]]] += np.log(norm)
    return total


def expected_counts(model: Model, cut: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of a chunk: states before the first word, moves, and emissions by kind."""
    k, kinds = len(model.start), model.emits.shape[0]
    _, before, through = cuts(model, cut)
    after = np.ones_like(before)
    now = np.ones((len(cut.per_text), k))
    for j in range(int(cut.per_text.max(initial=0)) - 1, 0, -1):
        texts = np.flatnonzero(cut.per_text > j)
        s = cut.place[cut.firsts[texts] + j]
        after[s] = now[texts]
        back = np.einsum("nij,nj->ni", through[s], now[texts])
        now[texts] = back / back.sum(1, keepdims=True)
        after[cut.place[cut.firsts[texts] + j - 1]] = now[texts]
    alphas, state = [before], before
    for n, at in cut.steps():
        state = (state[:n] @ model.moves) * model.emits[cut.kinds[at]]
        state /= state.sum(1, keepdims=True)
        alphas.append(state)
    moves, emitted = np.zeros((k, k)), np.zeros((len(cut.kinds), k))
    beta = after
    for t, (n, at) in reversed([*enumerate(cut.steps())]):
        seen = model.emits[cut.kinds[at]] * beta[:n]
        both = alphas[t + 1] * beta[:n]
        emitted[at] = both / both.sum(1, keepdims=True)
        back = seen @ model.moves.T
        weight = (alphas[t][:n] * back).sum(1, keepdims=True)
        moves += model.moves * ((alphas[t][:n] / weight).T @ seen)
        beta[:n] = back / back.sum(1, keepdims=True)
    starts = model.start * beta[cut.place[cut.firsts]]
    starts = (starts / starts.sum(1, keepdims=True)).sum(0)
    columns = [np.bincount(cut.kinds, emitted[:, i], kinds) for i in range(k)]
    return starts, moves, np.stack(columns, 1)


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, ending, count)`` over all texts, ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_tokens(data, offsets)[:2] for _, data, offsets in text_chunks(batch.column(0))]
            if parts:
                words, groups = (np.concatenate(x) for x in zip(*parts))
                found, at, times = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(groups[at]), pa.array(times)], ["word", "ending", "count"])

    rows = texts.select("text").mapInArrow(count, "word long, ending int, count long")
    return staged(rows.groupBy("word", "ending").agg(F.sum("count").alias("count")), "word-counts")


def train(texts: DataFrame, counts: DataFrame, total: int, states: int = STATES, passes: int = PASSES) -> Model:
    """Baum-Welch over all ``texts``: every pass adds up expected counts of all partitions."""
    spark = texts.sparkSession
    frequent = counts.where(F.col("count") >= F.lit(OWN_SHARE * total)).select("word", "count").toArrow()
    hashes = frequent.column(0).to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    own = hashes[order] if len(order) else np.array([END])
    share = np.full(len(own) + ENDINGS, 1.0)
    share[:len(order)] = frequent.column(1).to_numpy()[order]
    for row in counts.where(F.col("count") < F.lit(OWN_SHARE * total)).groupBy("ending").agg(F.sum("count")).collect():
        share[len(own) + row[0]] += row[1]
    share /= share.sum()
    # Any uneven start will do; long stays in a state let whole texts tell the states apart.
    noise = np.random.default_rng(7).gamma(2.0, size=(len(share), states))
    emits = share[:, None] * noise
    moves = np.full((states, states), 0.02 / max(states - 1, 1))
    np.fill_diagonal(moves, 0.98 if states > 1 else 1.0)
    model = Model(own, np.full(states, 1 / states), moves, emits / emits.sum(0))
    for _ in range(passes):
        sent = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, sums = sent.value, None
            for batch in batches:
                for _, data, offsets in text_chunks(batch.column(0)):
                    words, groups, first = _tokens(data, offsets)
                    found = expected_counts(now, Stretches(_kinds(words, groups, now.own), first))
                    sums = found if sums is None else [a + b for a, b in zip(sums, found)]
            if sums is not None:
                table = np.concatenate([sums[0][None], sums[1], sums[2]])
                some = np.flatnonzero(table.sum(1) > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some), *[pa.array(table[some, i]) for i in range(states)]],
                    ["row", *[f"s{i}" for i in range(states)]])

        schema = "row long, " + ", ".join(f"s{i} double" for i in range(states))
        sums = texts.select("text").mapInArrow(expect, schema).groupBy("row").agg(
            *[F.sum(f"s{i}").alias(f"s{i}") for i in range(states)]).toArrow()
        table = np.zeros((1 + states + len(share), states))
        if sums.num_rows:
            table[sums.column(0).to_numpy()] = np.stack([c.to_numpy() for c in sums.columns[1:]], 1)
        start, moves, emits = table[0] + 1, table[1:1 + states] + 1, table[1 + states:] + PRIOR * share[:, None]
        model = Model(own, start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))
    return model


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where the SQL condition ``held_out`` over ``doc_id`` is false; score all of them.

    Returns for each text its tokens (words and one end), those known from training, the base-10 log
    probability under smoothed word counts (``base_score``) and under the model (``score``). A null text
    is an empty one: it has the end only. If nothing is left to train on, every word counts as unseen.
    Rows without an id are left out; repeated ids get a row each; other columns are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("held_out", F.expr(held_out))
    seen = texts.where("not held_out")
    counts = count_words(seen)
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    model = train(seen, counts, total)
    rare = np.ones(ENDINGS)  # each ending's words by count, one more for each, and one unseen word
    for row in counts.where(F.col("count") < F.lit(OWN_SHARE * total)).groupBy("ending").agg(F.sum(F.col("count") + 1)).collect():
        rare[row[0]] += row[1]
    sent = docs.sparkSession.sparkContext.broadcast((model, rare))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1)))

    def words_of(block: pa.Table) -> pa.Table:
        found = [np.unique(_tokens(data, offsets)[0]) for part in block.column("text").chunks
                 for _, data, offsets in text_chunks(part)]
        words = np.unique(np.concatenate(found))
        return pa.table({"block": pa.array(np.full(len(words), block.column("block")[0].as_py())), "word": words.view(np.int64)})

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        now, rest = sent.value
        words = known.column("word").to_numpy().view(np.uint64)
        order = np.argsort(words)
        words, times = np.append(words[order], np.uint64(2**64 - 1)), np.append(known.column("count").to_numpy()[order], 0)
        out = []
        for part in block.select(["doc_id", "text", "held_out"]).to_batches():
            for row, data, offsets in text_chunks(part.column(1)):
                tokens, groups, first = _tokens(data, offsets)
                at = np.searchsorted(words, tokens)
                count = np.where(words[at] == tokens, times[at], 0)
                kinds = _kinds(tokens, groups, now.own)
                within = np.where(kinds < len(now.own), 0.0, np.log10((count + 1) / rest[groups]))
                add = lambda x: np.add.reduceat(x, first[:-1])
                total_log = forward(now, Stretches(kinds, first)) / np.log(10)
                rows = part.slice(row, len(first) - 1)
                out.append(pa.table({
                    "doc_id": rows.column(0), "held_out": rows.column(2), "n_tokens": np.diff(first),
                    "n_known": add((count > 0).astype(np.int64)), "train_tokens": np.full(len(first) - 1, total),
                    "base_score": add(np.log10((count + 1) / (total + distinct + 1))), "score": total_log + add(within)}))
        return pa.concat_tables(out) if out else pa.table({n: pa.array([], t) for n, t in empty.items()})

    empty = {"doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
             "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
    asked = blocked.groupBy("block").applyInArrow(words_of, "block long, word long")
    known = asked.join(counts.select("word", "count").hint("merge"), "word").select("block", "word", "count")
    return blocked.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model trained on six sevenths of them, chosen by a checksum of the id."""
    return score_texts(read_documents(spark, base_dir), "crc32(cast(doc_id AS string)) % 7 = 2")
