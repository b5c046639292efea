"""Operators on training text against brute force, on small rows that hold odd cases."""

import collections
import hashlib
import os
import random
import re
import struct
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from weft.llm import exact_copies, hidden_states, mixing, near_copies, pieces, quality, repeats, shards, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, component string, bits int"
A = " ".join(f"alpha{i} beta{i % 7}" for i in range(60))
# Invented texts: copies, near copies, repeats, junk and odd characters, made up for these tests.
TEXTS = [
    A, A + "\n", A.replace("alpha5 ", "other "), A.replace("alpha30 ", ""), None, "", " \t\n", "Of.", "one two", "ONE  two",
    "x" * 3000, "\n".join(["the same line again and again"] * 40), "ab" * 700, "漢字 \U0001F600 ▁x\x00", A[100:260] + " tail",
    "the same line again and once more", " lead  and   runs ", "### *** $$$ &&& |||", A.upper(),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i == 3 else f"s{i % 3}", i, "x", "y", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return WORD.findall(text or "")


def lower(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def test_exact_copies(docs):
    got = {r.doc_id: r for r in exact_copies.mark_exact_copies(docs).collect()}
    flat = {i: "".join(words(t)) for i, t in enumerate(TEXTS)}
    for i, text in flat.items():
        group = [j for j in flat if flat[j] == text]
        keep = min(group, key=lambda j: (-len(TEXTS[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(group), keep == i)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_quality_measurements(docs):
    for r in quality.rule_ledger(docs).collect():
        w = words(TEXTS[r.doc_id])
        times = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if times[tuple(w[i:i + 5])] > 1 for k in range(5)}
        full = [x for x in (TEXTS[r.doc_id] or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(repeated), len(full) - len(set(full)))
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_rule_ablation_counts_rules_that_decide_alone(docs):
    ledger = quality.rule_ledger(docs)
    rows = {r.rule: r for r in quality.rule_ablation(ledger, quality.POLICIES["standard"]).collect()}
    few = [r for r in ledger.collect() if r.n_words < 10]
    assert rows["few_words"].failed == len(few)
    assert rows["few_words"].rejected_by_it_alone == sum(r.failed == 1 for r in few)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_copies(docs, n, percent):
    sets = [{tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set() for w in (words(lower(t)) for t in TEXTS)]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs, n, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_passages_over_several_blocks(docs, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2000)
    data = [(t or "").encode() for t in TEXTS]
    first = {}
    for i, d in enumerate(data):
        for p in range(len(d) - 49):
            first.setdefault(d[p:p + 50], i)
    for r in repeats.remove_repeats(docs).collect():
        d, gone = data[r.doc_id], set()
        for p in range(len(d) - 49):
            if first[d[p:p + 50]] < r.doc_id:
                gone |= set(range(p, p + 50))
        kept = bytes(b for p, b in enumerate(d) if p not in gone)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(d), len(gone), hashlib.sha256(kept).hexdigest())
        assert r.n_spans == sum(p - 1 not in gone for p in gone) == len(r.span_starts)


def test_anchors_of_many_blocks_are_compared_in_one_go(docs, monkeypatch):
    rng = np.random.default_rng(5)
    lists = [np.unique(rng.integers(0, 400_000, 60, dtype=np.uint32)) for _ in range(5_000)]
    held = collections.Counter(x for a in lists for x in a.tolist())
    assert [a.tolist() for a in repeats.repeated_in_lists(lists)] == [[x for x in a.tolist() if held[x] > 1] for a in lists]
    assert [len(a) for a in repeats.repeated_in_lists([lists[0], lists[0][:0]])] == [0, 0]

    whole = sorted(repeats.remove_repeats(docs).collect())
    for name in ("BLOCK_BYTES", "BUCKET_BYTES", "REPORT_BYTES"):
        monkeypatch.setattr(repeats, name, 700)
    assert sorted(repeats.remove_repeats(docs).collect()) == whole


def test_encoding_equals_the_library(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for r in pieces.encode_documents(docs, pieces.default_model()).collect():
        ids = [model.bos_id(), *model.encode(TEXTS[r.doc_id] or ""), model.eos_id()]
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()


def test_model_beats_word_counts_on_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = hidden_states.score_texts(docs, "doc_id % 5 = 0").where("held_out").toPandas()
    assert len(held) == 200 and (held.score > held.base_score).mean() > 0.9


def test_scores_of_odd_texts(docs):
    rows = {r.doc_id: r for r in hidden_states.score_texts(docs, "doc_id > 12").collect()}
    assert rows[4].n_tokens == 1 and all(r.score < 0 for r in rows.values())
    assert len(rows) == len(TEXTS) and all(r.n_tokens == len(words(TEXTS[i])) + 1 for i, r in rows.items())


def test_mixing_keeps_to_the_limit_and_the_budget(spark):
    docs = spark.createDataFrame([(i, "a b c d", "big" if i < 900 else f"small{i % 3}") for i in range(1000)], "doc_id long, text string, source string")
    drawn = mixing.mix_sources(docs, budget_share=1.0, max_repeats=3.0).toPandas()
    times = drawn.groupby("doc_id").size()
    assert times.max() <= 3 and abs(len(drawn) - 1000) <= 4
    assert drawn[drawn.source != "big"].shape[0] >= 290
    once = mixing.sample_mix(docs, 0.5)
    assert once.count() == once.distinct().count() and abs(once.count() - 500) <= 4
    assert once.where("source != 'big'").count() == 100


def test_every_tenth_of_the_order_holds_the_target_shares(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 400)
    sources = ["big"] * 10_000 + [f"small{i % 5}" for i in range(5000)]
    docs = spark.createDataFrame([(i, "a b c d", s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    drawn = mixing.mix_sources(docs, max_repeats=2.5).toPandas().sort_values(["position", "doc_id"])
    share = (drawn.source == "big").mean()
    size = len(drawn) // 10
    assert drawn.position.between(0, 1).all() and 0.1 < share < 0.6
    for k in range(10):
        assert abs((drawn.source[k * size:(k + 1) * size] == "big").mean() - share) < 0.06


def test_small_sources_repeat_and_nothing_is_lost(spark):
    sources = ["hot"] * 990 + [f"s{i % 20}" for i in range(2000)] + ["tiny"] * 3
    docs = spark.createDataFrame([(i, f"a b c d{i}", s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    rows = corpus_pipeline.mix(spark, docs, "").toPandas()
    times = rows.groupby("doc_id").size()
    assert len(times) == len(sources) and times.max() == 4 and (rows.source == "tiny").sum() == 12
    assert (rows.source == "hot").sum() == 990 and (rows.source == "hot").mean() < 0.25


def test_repeated_sources_are_spread_over_the_whole_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 400)
    sources = ["big"] * 4000 + [f"small{i % 2}" for i in range(800)]
    docs = spark.createDataFrame([(i, "a b c d", s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    rows = corpus_pipeline.mix(spark, docs, "").toPandas().sort_values(["position", "doc_id"])
    share, size = (rows.source == "big").mean(), len(rows) // 10
    assert rows.doc_id.nunique() == len(sources) and rows.position.between(0, 1).all()
    for k in range(10):
        assert abs((rows.source[k * size:(k + 1) * size] == "big").mean() - share) < 0.08


def test_shard_table_is_even_and_stable():
    names = [f"n{i}" for i in range(10)]
    table, fewer = shards.fill_table(names, 1009), shards.fill_table(names[:-1], 1009)
    shares = collections.Counter(table)
    assert max(shares.values()) - min(shares.values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 200


def test_url_rules_and_list(spark):
    cases = {
        "http://a.org/x": ("a.org", "/x", "org/", "allow"), "https://EXAMPLE.org/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://x.example.org/en/12": ("x.example.org", "/en/12", "example.org/en/1", "block"), "http://notexample.com/de/": ("notexample.com", "/de/", "com/de/", "block"),
        "http://b.net/p/": ("b.net", "/p/", None, "block"), "http://www.b.net/p?x": ("www.b.net", "/p", None, "block"), "http://b.net/q": ("b.net", "/q", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://a.org": ("a.org", "", None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(cases)], "page_id long, url string")
    blocked = spark.createDataFrame([("b.net/p",), (None,)], "u string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, blocked).collect()}
    assert got == dict(enumerate(cases.values()))


def test_documents_without_an_id_pass_the_stages(spark):
    rows = [(None, "no id but clean text", "a"), (1, "some other text", "a"), (2, "some other text", "a"), (3, "b " * 9, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = near_copies.drop_near_copies(docs)
    assert {r.doc_id for r in left.collect()} == {None, 1, 3}
    assert {r.doc_id for r in corpus_pipeline.mix(spark, left, "").collect()} == {None, 1, 3}


def test_long_units_are_encoded_but_not_remembered():
    own = pieces.Codec(pieces.Vocabulary(pieces.default_model()))
    text = "short words " + "漢字" * 500  # made up
    assert own.decode(struct.unpack(f"<{len(own.encode(text)[0]) // 4}I", own.encode(text)[0])[1:-1]) == text
    assert own.memory and max(map(len, own.memory)) <= pieces.REMEMBERED_CHARS


def test_open_pairs_are_formed_once_and_only_if_enough_is_shared(spark):
    rows = [(gram, gram, doc, 300, doc) for doc in (1, 2) for gram in range(30)] + [(0, 0, 3, 300, 3)]
    columns = spark.createDataFrame(rows, "gram long, place int, id long, size long, component long")
    assert [tuple(r) for r in near_copies.open_pairs(columns, 90).collect()] == [(1, 2)]
