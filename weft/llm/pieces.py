"""SentencePiece BPE encoding and decoding by backtracking over longest matches.

A sequence of pieces is what the merges would give exactly when each adjacent pair is what the
merges give for that pair's text. So the encoder goes left to right, takes the longest piece that
an Aho-Corasick automaton finds, checks it against the piece before by merging the two again, and
steps back where nothing fits. Places from which the rest cannot be encoded are kept in a bit
field, so no place is tried twice and the work stays in proportion to the text.

No piece continues after a space, so a text is encoded in units of spaces and the word after them,
and the results for frequent units are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from math import inf
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.tables import read_documents

SPACE = "▁"
#: Units and pairs of pieces remembered by one worker process: about 150 MB.
REMEMBERED = 400_000
#: Longer units, such as paragraphs of scripts without spaces, hardly repeat and are not remembered.
REMEMBERED_CHARS = 32


class Vocabulary:
    """Pieces and scores of a BPE model without text normalisation; small enough to send to every task."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        self.bytes = {i: int(model.id_to_piece(i)[1:-1], 16) for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces) or model.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE * 2}a{SPACE}":
            raise ValueError("only models whose pieces end at spaces, and that leave texts as they are, are supported")


class Codec:
    """Encodes and decodes texts with a vocabulary; one is made in each worker process."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.vocabulary = vocabulary
        self.scores, self.ids = vocabulary.scores, vocabulary.pieces
        self.by_id = {i: p for p, i in self.ids.items()}
        self.byte_ids = {b: i for i, b in vocabulary.bytes.items()}
        self.fits: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        #: The two parts that each piece is last merged from; characters have none.
        self.parts: dict[str, tuple[str, str]] = {}
        for piece in self.ids:
            trace: list[tuple[str, str]] = []
            if self.merge(piece, trace) == [piece]:
                self.automaton.add_word(piece, len(piece))
                if trace:
                    self.parts[piece] = trace[-1]
        #: Pieces that do not score below their parts, such as runs of spaces.
        self.unordered = {piece for piece, pair in self.parts.items() if self.scores[piece] >= min(
            (self.scores[x] for x in pair if x in self.parts), default=inf)}
        self.automaton.make_automaton()
        known = {p for p in self.ids if len(p) == 1}
        self.unknown = re.compile("([^" + re.escape("".join(sorted(known))) + "])")
        stop = "" if "\n" in known else "\n"
        self.units = re.compile(f" *[^ {stop}]+| +" + ("|\n+" if stop else ""))
        self.memory: dict[str, tuple[bytes, str]] = {}

    def merge(self, text: str, trace: list[tuple[str, str]] | None = None) -> list[str]:
        """Merge adjacent parts, best score first and leftmost among equals, until no merge is in the vocabulary.

        ``trace`` gets the merges in order.
        """
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                break
            if trace is not None:
                trace.append((parts[at], parts[at + 1]))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fit(self, left: str, right: str) -> bool:
        """Whether merging the text of two adjacent pieces gives the two again.

        Takes back the merges of both, the latest first. The two do not fit if at some point the
        parts that touch would have merged with each other before the merge just taken back. That
        needs pieces that score below their parts; the text of others is merged afresh.
        """
        known = self.fits.get((left, right))
        if known is None:
            known = self.merge(left + right) == [left, right] if {left, right} & self.unordered else self._touch(left, right)
            if len(self.fits) < REMEMBERED:
                self.fits[left, right] = known
        return known

    def _touch(self, left: str, right: str) -> bool:
        scores, parts = self.scores, self.parts
        undone, of_left = -inf, False
        while True:
            across = scores.get(left + right)
            if across is not None and (across > undone or across == undone and not of_left):
                return False
            if left in parts and (right not in parts or scores[left] < scores[right]):
                undone, of_left, left = scores[left], True, parts[left][1]
            elif right in parts:
                undone, of_left, right = scores[right], False, parts[right][0]
            else:
                return True

    def split(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the vocabulary."""
        pieces = [text[last + 1 - size:last + 1] for last, size in self.automaton.iter_long(text)]
        fits, fit = self.fits, self.fit
        for pair in zip(pieces, pieces[1:]):
            if not (fits[pair] if pair in fits else fit(*pair)):
                return self.search(text)
        return pieces

    def search(self, text: str) -> list[str]:
        """The same where the longest matches do not all fit: step back to shorter ones."""
        ends: list[list[int]] = [[] for _ in text]
        for last, size in self.automaton.iter(text):
            ends[last + 1 - size].append(last + 1)
        failed = bytearray(len(text) // 8 + 1)
        taken: list[tuple[int, int, str]] = []  # start of each piece, the choices left there, the piece
        at, choices, before, fits, fit = 0, len(ends[0]), "", self.fits, self.fit
        while at < len(text):
            here = ends[at]
            while choices:
                choices -= 1
                end = here[choices]
                piece = text[at:end]
                if not failed[end >> 3] >> (end & 7) & 1 and (
                        not before or (fits[before, piece] if (before, piece) in fits else fit(before, piece))):
                    taken.append((at, choices, piece))
                    before, at = piece, end
                    choices = len(ends[at]) if at < len(text) else 0
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at, choices, _ = taken.pop()
                before = taken[-1][2] if taken else ""
        return [piece for _, _, piece in taken]

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of one unit; characters outside the vocabulary become their UTF-8 bytes."""
        ids = []
        for k, part in enumerate(self.unknown.split(unit.replace(" ", SPACE))):
            if k % 2:
                ids += [self.byte_ids.get(b, self.vocabulary.unknown) for b in part.encode()]
            elif part:
                ids += [self.ids[p] for p in self.split(part)]
        return ids

    def decode_pieces(self, ids: Iterable[int]) -> str:
        """The text of ids, spaces included; runs of byte ids are read as UTF-8."""
        raw = self.vocabulary.bytes
        data = b"".join(bytes((raw[i],)) if i in raw else self.by_id.get(i, "").encode() for i in ids)
        return data.decode(errors="replace").replace(SPACE, " ")

    def unit(self, unit: str) -> tuple[bytes, str]:
        """Packed ids of a unit and the text that they decode to."""
        found = self.memory.get(unit)
        if found is None:
            ids = self.encode_unit(unit)
            text = self.decode_pieces(ids)
            found = pack(f"<{len(ids)}I", *ids), unit if text == unit else text
            if len(unit) <= REMEMBERED_CHARS and len(self.memory) < REMEMBERED:
                self.memory[unit] = found
        return found

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a text, with begin and end, as little-endian 32-bit numbers, and the text decoded from them."""
        units = self.units.findall(" " + text.replace(SPACE, " ")) if text else []
        done = [*map(self.unit, units)]
        ids = b"".join([pack("<I", self.vocabulary.begin), *[d[0] for d in done], pack("<I", self.vocabulary.end)])
        return ids, "".join([d[1] for d in done])[1:]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of any sequence of ids; begin and end have none, and one leading space is the model's own."""
        return self.decode_pieces(ids).removeprefix(" ")


_codecs: dict[int, Codec] = {}


def codec(vocabulary: Vocabulary) -> Codec:
    """This worker's codec, with what it has remembered from earlier tasks."""
    key = hash((len(vocabulary.scores), tuple(vocabulary.scores.items())))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(vocabulary)
    return _codecs[key]


def default_model() -> str:
    """The BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Encode every text and decode it again, in one pass over the table without a shuffle.

    Returns ``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and of the decoded text, and with
    ``with_ids`` the array ``ids``. A null text counts as empty and has the begin and end ids only.
    Repeated rows and null ids get a row each. Columns named in ``keep`` follow; others are ignored.
    """
    vocabulary = Vocabulary(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        last, done = "", own.encode("")

        def encoded(text: str) -> tuple[bytes, str]:
            # A document that is repeated for its weight stands beside its copies and is encoded once.
            nonlocal last, done
            if text != last:
                last, done = text, own.encode(text)
            return done

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                packed, texts = zip(*[encoded(t or "") for t in rows.column(1).to_pylist()])
                columns = [rows.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()),
                           pa.array([sha256(p).hexdigest() for p in packed]),
                           pa.array([sha256(t.encode()).hexdigest() for t in texts])]
                if with_ids:
                    data = b"".join(packed)
                    offsets = pa.array([0, *_running(len(p) // 4 for p in packed)], pa.int32())
                    columns.append(pa.ListArray.from_arrays(offsets, pa.Array.from_buffers(
                        pa.int32(), len(data) // 4, [None, pa.py_buffer(data)])))
                yield pa.RecordBatch.from_arrays([*columns, *rows.columns[2:]], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids + [*keep]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    schema += "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col), *keep).mapInArrow(encode, schema)


def _running(sizes: Iterable[int]) -> Iterator[int]:
    total = 0
    for n in sizes:
        total += n
        yield total


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded text of every document."""
    return encode_documents(read_documents(spark, base_dir), default_model(), with_ids=False)
