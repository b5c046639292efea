"""Words and word shingles of whole batches of texts as arrays of 64-bit hashes.

A word's hash is a difference of prefix sums over a random number per byte times a power of an odd
base, so a batch is hashed with a few array operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once, about; a single longer text is taken whole.
CHUNK_BYTES = 2_000_000

_BYTE_NUMBERS = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all the others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` gets the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_NUMBERS[data] * powers(len(data))[0], out=sums[1:]) if len(data) else None
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``start`` to ``end``: equal bytes give equal hashes."""
    return (sums[end] - sums[start]) * powers(len(sums))[1][start]


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive rows; a null text has no bytes."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, whole[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(~space & edge[:-1])
    edge[:-1] = space
    edge[offsets] = True
    ends = np.flatnonzero(~space & edge[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with A to Z lower-cased, and what ``find_words`` gives."""
    data = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
    starts, ends, first = find_words(data, offsets)
    return mix(span_hashes(prefix_hashes(data), starts, ends)), starts, ends, first


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``n``-word shingles.

    A text of fewer words has one shingle, all its words; a text without words has none.
    """
    words, _, _, first = word_hashes(data, offsets)
    steps = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    shingles = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        shingles += words[k:k + len(shingles)] * steps[k]
    shingles = mix(shingles)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= n:
            found = np.sort(shingles[a:b - n + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield mix((words[a:b] * steps[:b - a]).sum(keepdims=True, dtype=np.uint64)) if b > a else shingles[:0]
