"""Fill-in-the-middle: texts cut in three, with the middle moved to the end, and put together again.

A batch of texts is one array of bytes. A scan finds the cuts, and a difference array holds by how
much the displacement changes at each of them, so its running sum says how far every byte moves. One
scatter then builds all outputs of the batch. Going back, the markers in an output give the
displacements, and one gather restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.tables import read_documents
from weft.llm.words import text_chunks

#: What stands before the prefix, the suffix and the middle in an output.
MARKERS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: Kinds of output: the text itself, or prefix, suffix, middle, or suffix, prefix, middle.
PLAIN, PSM, SPM = FORMS = ("plain", "psm", "spm")
#: Displacements are worked out for so many bytes at once.
SLICE = 1 << 20


def displaced(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(a, b, places)`` for slices of ``size`` bytes: byte ``a + k`` belongs to ``places[k]``.

    Bytes from ``starts[i]`` up to the next start are displaced by ``shifts[i]``. Starts ascend, and
    of equal ones the last counts.
    """
    changes = np.diff(shifts, prepend=0)
    shift = 0
    for a in range(0, size, SLICE):
        b = min(a + SLICE, size)
        low, high = np.searchsorted(starts, (a, b))
        steps = np.zeros(b - a, np.int64)
        np.add.at(steps, starts[low:high] - a, changes[low:high])
        steps[0] += shift
        steps = np.cumsum(steps)
        shift = int(steps[-1])
        yield a, b, steps + np.arange(a, b)


def find_markers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all markers that lie in one text, and the rows of their texts."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    names = np.isin(data[1:-1], [m[1] for m in MARKERS.values()])
    places = np.flatnonzero(names & (data[:-2] == ord("<")) & (data[2:] == ord(">")))
    rows = np.searchsorted(offsets, places, "right") - 1
    inside = places + 3 <= offsets[rows + 1]
    return places[inside], rows[inside]


def _join(parts: list[np.ndarray]) -> np.ndarray:
    """``parts`` of every row, row after row."""
    return np.column_stack(parts).ravel()


def move_middles(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, plain_percent: int, spm_percent: int) -> dict:
    """Outputs of a batch of texts: ``data``, ``offsets``, and for each text what was done.

    A unit is a run of ASCII letters or one other character. The first two of the four ``draws`` of
    a text choose the cuts between its units, the others its form.
    """
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    later = (data & 0xC0) == 0x80  # bytes of a character after its first
    unit = ~later
    unit[1:] &= ~(letter[1:] & letter[:-1])
    unit[offsets[:-1][offsets[:-1] < len(data)]] = True
    units = np.append(np.flatnonzero(unit), len(data))
    first = np.searchsorted(units[:-1], offsets)
    n = np.diff(first)
    cuts = np.sort(draws[:2] % (n + 1), axis=0)
    # Texts follow each other, so after a text's last unit the next one's first begins.
    start, end = offsets[:-1], offsets[1:]
    one, two = units[first[:-1] + cuts[0]], units[first[:-1] + cuts[1]]
    marked = np.zeros(len(n), bool)
    marked[find_markers(data, offsets)[1]] = True
    plain = (n == 0) | marked | (draws[2] % 100 >= 100 - plain_percent)
    suffix_first = ~plain & (draws[3] % 100 < spm_percent)

    prefix, middle, suffix = one - start, two - one, end - two
    out = np.concatenate(([0], np.cumsum(end - start + 9 * ~plain)))
    ahead = np.where(suffix_first, suffix, prefix)
    second, third = out[:-1] + 3 + ahead, out[:-1] + 6 + prefix + suffix
    to_prefix = np.where(suffix_first, second + 3, out[:-1] + 3)
    to_suffix = np.where(suffix_first, out[:-1] + 3, second + 3)
    shifts = [np.where(plain, out[:-1] - start, to - at) for to, at in ((to_prefix, start), (third + 3, one), (to_suffix, two))]
    moved = np.empty(out[-1], np.uint8)
    for a, b, places in displaced(_join([start, one, two]), _join(shifts), len(data)):
        moved[places] = data[a:b]
    for places, name in ((np.where(suffix_first, second, out[:-1]), "prefix"), (np.where(suffix_first, out[:-1], second), "suffix"), (third, "middle")):
        for k, byte in enumerate(MARKERS[name]):
            moved[places[~plain] + k] = byte
    later = np.flatnonzero(later)
    chars = lambda a, b: b - a - np.searchsorted(later, b) + np.searchsorted(later, a)
    return {"data": moved, "offsets": out, "n": n, "form": np.where(plain, 0, np.where(suffix_first, 2, 1)),
            "prefix_chars": chars(start, one), "middle_chars": chars(one, two)}


def restore_texts(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)`` of the texts from which outputs of the given forms were made."""
    places, rows = find_markers(data, offsets)
    marks = places[form[rows] > 0].reshape(-1, 3)
    cut, swapped = form > 0, form[form > 0] == 2
    back = np.concatenate(([0], np.cumsum(np.diff(offsets) - 9 * cut)))
    # A plain output is all prefix.
    source, sizes = [offsets[:-1].copy() for _ in range(3)], [np.diff(offsets), np.zeros(len(form), np.int64), np.zeros(len(form), np.int64)]
    ahead, second, last = (marks + 3).T
    sizes_ahead, sizes_second = marks[:, 1] - ahead, marks[:, 2] - second
    for k, at, size in ((0, np.where(swapped, second, ahead), np.where(swapped, sizes_second, sizes_ahead)), (1, last, offsets[1:][cut] - last),
                        (2, np.where(swapped, ahead, second), np.where(swapped, sizes_ahead, sizes_second))):
        source[k][cut], sizes[k][cut] = at, size
    starts = [back[:-1], back[:-1] + sizes[0], back[:-1] + sizes[0] + sizes[1]]
    texts = np.empty(back[-1], np.uint8)
    for a, b, places in displaced(_join(starts), _join([s - t for s, t in zip(source, starts)]), len(texts)):
        texts[a:b] = data[places]
    return texts, back


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Every text with its middle moved behind prefix and suffix, for training models to fill gaps.

    Returns ``doc_id``, the number of units ``n``, ``form``, the characters in prefix and middle, and
    ``output``. The cuts and the form follow from ``seed`` and the document's id alone, so every run
    gives the same. Plain stay: ``plain_percent`` of all texts, empty and null ones, and those that
    contain a marker; their counts of characters are null. Of the others ``spm_percent`` begin with
    the suffix. A null id draws as an empty one; repeated rows get a row each; other columns are
    ignored. A task holds a few bytes for each byte of the longest text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k}") for k in range(4)]
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.stack([batch.column(2 + k).to_numpy() for k in range(4)])
            for row, data, offsets in text_chunks(batch.column(1)):
                rows = slice(row, row + len(offsets) - 1)
                out = move_middles(data, offsets, draws[:, rows], plain_percent, spm_percent)
                counts = [pa.array(out[name], pa.int64(), mask=out["form"] == 0) for name in ("prefix_chars", "middle_chars")]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(offsets) - 1), pa.array(out["n"], pa.int64()), pa.array(np.array(FORMS)[out["form"]]),
                    *counts, _strings(out["data"], out["offsets"])], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col, *draws).mapInArrow(move, schema)


def restore_middles(rows: DataFrame) -> DataFrame:
    """``rows`` with ``restored``, the text rebuilt from ``output`` and ``form`` alone; an earlier ``restored`` is replaced."""
    rows = rows.drop("restored")
    names = rows.columns

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form = np.array([FORMS.index(f) for f in batch.column(names.index("form")).to_pylist()], np.int64)
            for row, data, offsets in text_chunks(batch.column(names.index("output"))):
                size = len(offsets) - 1
                part = batch.slice(row, size)
                texts = _strings(*restore_texts(data, offsets, form[row:row + size]))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*names, "restored"])

    return rows.mapInArrow(restore, rows.withColumn("restored", F.col("output")).schema)


def moved_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text restored from that."""
    return restore_middles(fill_in_middle(read_documents(spark, base_dir))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
