"""Repeated passages across documents, found with a hash-compared suffix sort.

A passage of ``WINDOW`` bytes is repeated if it also starts in a document with a smaller id. Sorting
all suffixes of a corpus together brings equal passages next to each other, but most suffixes meet
no equal. So each window is first named by its least 24-byte hash, its anchor: equal windows have
equal anchors, whatever stands around them. Only runs of windows whose anchor occurs in several
documents are sent on, and suffixes are sorted among those with the same anchor.

The sort is a mergesort whose comparisons find the common extension of two suffixes by binary search
over prefix hashes; neighbours found equal are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.tables import read_documents
from weft.llm.words import mix, powers, prefix_hashes, span_hashes, text_chunks

WINDOW = 50
ANCHOR = 24
#: Windows in one run at most: as many as can share an anchor in one place.
RUN = WINDOW - ANCHOR + 1
BLOCK_BYTES = 8_000_000
BUCKET_BYTES = 4_000_000
#: Anchors of about this much text are compared in one place.
REPORT_BYTES = 64_000_000


def _anchors(sums: np.ndarray) -> np.ndarray:
    """Hashes of all anchor-length spans."""
    at = np.arange(max(len(sums) - ANCHOR, 0))
    return mix(span_hashes(sums, at, at + ANCHOR))


def run_keys(sums: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Hashes of the bytes of runs of ``count`` windows."""
    return mix(span_hashes(sums, start, start + count + WINDOW - 1) ^ count.astype(np.uint64))


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one anchor: text number, start, windows, anchor, and a hash of the bytes."""
    sums = prefix_hashes(data)
    least, width = _anchors(sums), 1
    if len(data) < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    while width * 2 <= RUN:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:len(data) - WINDOW + 1], least[RUN - width:])
    inside = np.ones(len(least), bool)  # the window ends within its text
    for end in offsets[1:-1].tolist():
        inside[max(end - WINDOW + 1, 0):end] = False
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(least)))
    pieces = -(-length // RUN)
    run = np.repeat(np.arange(len(first)), pieces)
    skip = (np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * RUN
    start, count = first[run] + skip, np.minimum(length[run] - skip, RUN)
    good = inside[start]
    start, count = start[good], count[good]
    return np.searchsorted(offsets, start, "right") - 1, start, count, least[start], run_keys(sums, start, count)


def common_extension(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: int = WINDOW) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``most``, by binary search over hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
    down = powers(len(sums))[1]
    from_a, from_b, base_a, base_b = sums[a], sums[b], down[a], down[b]
    for _ in range(most.bit_length()):
        middle = (low + high + 1) // 2
        same = (sums[a + middle] - from_a) * base_a == (sums[b + middle] - from_b) * base_b
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, sums: np.ndarray, at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of the suffixes ``at`` by ``group`` (ascending already), then by their first ``WINDOW`` bytes.

    All groups are merged side by side; a suffix finds its new place by binary search in the run beside its own.
    """
    order = np.arange(len(at))
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
    size = np.diff(np.append(first, len(group)))
    begin, size, width = np.repeat(first, size), np.repeat(size, size), 1
    while width < size.max(initial=0):
        place = np.flatnonzero(size > width)
        start, stop = begin[place], begin[place] + size[place]
        run = (place - start) // width
        low = np.minimum(start + (run ^ 1) * width, stop)
        beside, high, own, right = low, np.minimum(low + width, stop), at[order[place]], run % 2 == 1
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            other, mine = at[order[middle]], own[open_]
            shared = common_extension(sums, other, mine)
            step = np.minimum(shared, WINDOW - 1)
            before = np.where(shared == WINDOW, right[open_], data[other + step] < data[mine + step])
            low, high = low.copy(), high.copy()
            low[open_], high[open_] = np.where(before, middle + 1, low[open_]), np.where(before, high[open_], middle)
        target = start + run // 2 * 2 * width + (place - start) % width + (low - beside)
        merged = order.copy()
        merged[target] = order[place]
        order, width = merged, width * 2
    return order


def earlier_windows(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each run ``(doc, data)`` its key and a bit per window: whether a run of a smaller doc has the same window."""
    texts = runs.column("data").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    doc, count, sums = runs.column("doc").to_numpy(), np.diff(offsets) - WINDOW + 1, prefix_hashes(data)
    spans, first = _anchors(sums), offsets[:-1]
    anchor = np.minimum.reduceat(np.append(spans, spans[-1:]), np.stack([first, first + RUN], 1).ravel())[::2]
    key = run_keys(sums, first, count)
    # Equal runs differ in their documents only, so one of each, that of the smallest document, is sorted.
    order = np.lexsort((doc, key, count, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order][1:] != anchor[order][:-1]) | (key[order][1:] != key[order][:-1]) | (count[order][1:] != count[order][:-1])
    kept = order[new]
    of = np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    lone = np.ones(len(kept), bool)
    same = anchor[kept][1:] == anchor[kept][:-1]
    lone[1:] &= ~same
    lone[:-1] &= ~same
    some = kept[~lone]
    bits = np.zeros(len(kept), np.int64)
    if len(some):
        number = np.repeat(np.flatnonzero(~lone), count[some])
        nth = np.arange(len(number)) - np.repeat(np.cumsum(count[some]) - count[some], count[some])
        at = offsets[:-1][kept[number]] + nth
        owner = np.repeat(anchor, np.diff(offsets))[:len(spans)]
        places = np.flatnonzero(spans == owner)
        inner = places[np.searchsorted(places, at)] - at  # equal windows have their anchor in the same place
        name = mix(anchor[kept[number]] + inner.astype(np.uint64))
        by = np.argsort(name, kind="stable")
        at, number, nth, name = at[by], number[by], nth[by], name[by]
        order = sort_suffixes(data, sums, at, name)
        at, number, nth, name = at[order], number[order], nth[order], name[order]
        equal = np.flatnonzero((name[1:] == name[:-1]) & (common_extension(sums, at[1:], at[:-1]) == WINDOW))
        view = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
        for k in range(0, len(equal), 100_000):
            part = equal[k:k + 100_000]
            if (view[at[part]] != view[at[part + 1]]).any():
                raise ArithmeticError("two different passages have one hash; change the seed of the byte numbers")
        new = np.ones(len(at), bool)
        new[equal + 1] = False
        docs = doc[kept[number]]
        least = np.minimum.reduceat(docs, np.flatnonzero(new))[np.cumsum(new) - 1]
        hit = least < docs
        np.bitwise_or.at(bits, number[hit], np.int64(1) << nth[hit])
    whole = doc[kept][of] < doc
    return key, np.where(whole, (np.int64(1) << count) - 1, bits[of])


def repeated_in_lists(lists: list[np.ndarray]) -> list[np.ndarray]:
    """What each list of distinct numbers shares with any other; the work grows with their total length."""
    numbers = np.concatenate(lists)
    order = np.argsort(numbers, kind="stable")
    same = numbers[order][1:] == numbers[order][:-1]
    often = np.zeros(len(numbers), bool)
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    ends = np.cumsum([0, *map(len, lists)]).tolist()
    return [x[often[a:b]] for x, a, b in zip(lists, ends, ends[1:])]


def _runs_of(block: pa.Table) -> tuple[pa.Table, list[tuple[int, np.ndarray, np.ndarray]], list[np.ndarray]]:
    """A block's rows by id, its chunks, and all runs: row, chunk, start, windows, anchor, key."""
    rows = block.select(["id", "text"]).sort_by("id").combine_chunks()
    chunks, found = [], []
    for part in rows.column("text").chunks:
        for row, data, offsets in text_chunks(part, 1_000_000):
            text, start, count, anchor, key = window_runs(data, offsets)
            found.append((text + row, np.full(len(text), len(chunks)), start, count, anchor, key))
            chunks.append((row, data, offsets))
    return rows, chunks, [np.concatenate(x) for x in zip(*found)]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every text once passages that an earlier document has are cut out.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, and the cut spans as byte
    places ``span_starts`` and ``span_ends``. Matches are judged on the input, never cross documents, and
    repeats within one document stay. A null text is an empty one. Rows without an id are left out, as
    no document is earlier or later than they; rows that repeat an id count as one document and come
    back as often as they came. Other columns are ignored.

    Documents are hashed into blocks that fit a task. Blocks report their distinct anchors, learn
    which other blocks have, send those runs once each, and learn which windows are repeated: a
    passage that any share of all documents holds travels once for each block.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    places = size // REPORT_BYTES + 1
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(size // BLOCK_BYTES + 1)))

    def parts(anchors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        place = (anchors % np.uint64(places)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        ends = np.searchsorted(place[order], np.arange(places + 1))
        return ((p, order[ends[p]:ends[p + 1]]) for p in np.unique(place).tolist())

    short = lambda anchors: (anchors // np.uint64(places)).astype(np.uint32)  # with the place, enough to tell anchors apart

    def report(block: pa.Table) -> pa.Table:
        anchors = np.unique(_runs_of(block)[2][4])
        rows = [(p, np.unique(short(anchors[i])).tobytes()) for p, i in parts(anchors)]
        return pa.table({"block": pa.array([block.column("block")[0].as_py()] * len(rows), pa.int64()),
                         "place": pa.array([p for p, _ in rows], pa.int64()), "anchors": pa.array([a for _, a in rows], pa.binary())})

    def shared(reports: pa.Table) -> pa.Table:
        often = repeated_in_lists([np.frombuffer(a.as_buffer(), np.uint32) for a in reports.column("anchors")])
        return pa.table({"of": reports.column("block"), "place": reports.column("place"),
                         "anchors": pa.array([a.tobytes() for a in often], pa.binary())})

    def send(block: pa.Table, common: pa.Table) -> pa.Table:
        rows, chunks, (row, chunk, start, count, anchor, key) = _runs_of(block)
        ids = rows.column("id").to_numpy()[row]
        known = {p: np.frombuffer(a, np.uint32) for p, a in zip(common.column("place").to_pylist(), common.column("anchors").to_pylist())}
        open_ = np.zeros(len(row), bool)
        for p, i in parts(anchor):
            open_[i] = np.isin(short(anchor[i]), known.get(p, []))
        order = np.lexsort((ids, anchor))
        same = (anchor[order][1:] == anchor[order][:-1]) & (ids[order][1:] != ids[order][:-1])
        several = np.unique(anchor[order][1:][same])
        if len(several):
            open_ |= several[np.minimum(np.searchsorted(several, anchor), len(several) - 1)] == anchor
        order = np.flatnonzero(open_)[np.lexsort((ids[open_], key[open_]))]
        one = order[np.append(True, key[order][1:] != key[order][:-1])[:len(order)]]
        data = [chunks[c][1][s:s + n + WINDOW - 1].tobytes() for c, s, n in zip(chunk[one].tolist(), start[one].tolist(), count[one].tolist())]
        return pa.table({"of": pa.array(np.full(len(one), block.column("block")[0].as_py())),
                         "bucket": pa.array((anchor[one] % np.uint64(buckets)).astype(np.int64)),
                         "doc": pa.array(ids[one]), "data": pa.array(data, pa.binary())})

    def judge(runs: pa.Table) -> pa.Table:
        key, bits = earlier_windows(runs)
        hit = bits != 0
        return pa.table({"of": runs.column("of").to_numpy()[hit], "key": key[hit].view(np.int64), "bits": bits[hit]})

    def cut(block: pa.Table, judged: pa.Table) -> pa.Table:
        rows, chunks, (row, chunk, start, count, _, key) = _runs_of(block)
        ids = rows.column("id").to_numpy()
        known, place = judged.column("key").to_numpy().view(np.uint64), None
        place = np.argsort(known)
        known, bits = np.append(known[place], np.uint64(2**64 - 1)), np.append(judged.column("bits").to_numpy()[place], 0)
        at = np.searchsorted(known, key)
        mask = np.where(known[at] == key, bits[at], 0)
        # Of runs that the block sent once, those of later documents are repeated whole.
        order = np.lexsort((ids[row], key))
        new = np.append(True, key[order][1:] != key[order][:-1])[:len(order)]
        least = ids[row][order][new][np.cumsum(new) - 1] if len(order) else ids[:0]
        later = order[least < ids[row][order]]
        mask[later] = (np.int64(1) << count[later]) - 1
        hit = np.flatnonzero(mask)
        out = []
        for number, (first, data, offsets) in enumerate(chunks):
            marks = np.zeros(len(data) + 1, np.int32)
            own = hit[chunk[hit] == number]
            for k in range(RUN):
                starts = start[own[mask[own] >> k & 1 == 1]] + k
                marks[starts] += 1  # no two runs hold the same window
                np.subtract.at(marks, starts + WINDOW, 1)
            gone = np.cumsum(marks[:-1]) > 0
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0))
                out.append((int(ids[first + i]), b - a, int(gone[a:b].sum()), len(edges) // 2,
                            sha256(data[a:b][~gone[a:b]].tobytes()).hexdigest(), edges[::2].tolist(), edges[1::2].tolist()))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "span_starts", "span_ends"]
    types = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
    by_block = blocks.groupBy("block")
    common = by_block.applyInArrow(report, "block long, place long, anchors binary").groupBy("place").applyInArrow(
        shared, "of long, place long, anchors binary")
    judged = by_block.cogroup(common.groupBy("of")).applyInArrow(
        send, "of long, bucket long, doc long, data binary").groupBy("bucket").applyInArrow(
        judge, "of long, key long, bits long")
    return by_block.cogroup(judged.groupBy("of")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, span_starts array<long>, span_ends array<long>")


def without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the 50-byte passages that an earlier document has."""
    return remove_repeats(read_documents(spark, base_dir))
