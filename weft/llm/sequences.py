"""Token ids packed into sequences of equal length, in Arrow files that are read without copying.

The ids of all documents, in order of document id, are cut into rows of a fixed-size list. Beside
them lies a mask of the same shape, one bit per id, that tells ids from padding; two short lists name
the documents that begin in a sequence and where. All record batches of a file but the last have the
same number of rows, so the place of any sequence is known, and a memory map gives its ids and mask
as they lie on disk.

A text is encoded in units, cut where white space follows a visible ASCII character. No token of a
byte-level vocabulary that splits words before white space crosses such a cut, so each unit is
encoded once and remembered.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.tables import read_documents, staged
from weft.llm.words import text_chunks
from weft.session import scratch_path

#: Tokens in a sequence and sequences in a record batch.
LENGTH = 2048
BATCH_ROWS = 256
#: Units remembered by one worker process, and the longest of them in characters: about 100 MB.
REMEMBERED = 400_000
REMEMBERED_CHARS = 40


class Encoder:
    """Encodes batches of texts with a byte-level tokenizer of the ``tokenizers`` library, given as JSON."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each core a task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        size = self.tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        #: Bytes of each token: in a byte-level vocabulary every byte is written as one character.
        self.widths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        sample = " one  two\n\n漢 é's"
        if self.widths[self.tokenizer.encode(sample, add_special_tokens=False).ids].sum() != len(sample.encode()):
            raise ValueError("only byte-level vocabularies that leave texts as they are are supported")
        self.memory: dict[str, bytes] = {}

    def units(self, units: list[str]) -> list[bytes]:
        """Packed ids of distinct units.

        New units that may stand behind each other are encoded as one text, which costs half as much,
        and the widths of the tokens tell whose they are.
        """
        memory, more = self.memory, {}
        new, alone = [], []
        for u in units:
            if u not in memory:
                (new if u[0] in " \t\n\v\f\r" and "!" <= u[-1] <= "~" else alone).append(u)
        joined = ["".join(new[i:i + 1000]) for i in range(0, len(new), 1000)]
        found = [np.array(e.ids, self.id_type) for e in self.tokenizer.encode_batch_fast([*joined, *alone], add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, self.id_type), *found[:len(joined)]])
        ends = np.cumsum(np.fromiter((len(u.encode()) for u in new), np.int64, len(new)))
        cuts = (np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1) * self.id_type.itemsize
        data, start = ids.tobytes(), 0
        packed = []
        for end in cuts.tolist():
            packed.append(data[start:end])
            start = end
        for unit, own in zip([*new, *alone], [*packed, *(f.tobytes() for f in found[len(joined):])]):
            keep = memory if len(unit) <= REMEMBERED_CHARS and len(memory) < REMEMBERED else more
            keep[unit] = own
        return [memory[u] if u in memory else more[u] for u in units]

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and where each text's ids end."""
        space, visible = (data == 32) | ((data >= 9) & (data <= 13)), (data > 32) & (data < 127)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & visible[:-1]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        units = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        packed = [np.array([end_id], self.id_type).tobytes(), *self.units(units.dictionary.to_pylist())]
        ids = np.frombuffer(b"".join(packed), self.id_type)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // self.id_type.itemsize
        # Which packed ids follow each other: those of a text's units, then the end id in front.
        order = np.insert(units.indices.to_numpy().astype(np.int64) + 1, np.searchsorted(cuts[:-1], offsets[1:]), 0)
        lengths = sizes[order]
        ends = np.cumsum(lengths)
        places = np.repeat((np.cumsum(sizes) - sizes)[order] - (ends - lengths), lengths) + np.arange(ends[-1])
        return ids[places], ends[order == 0]


_encoders: dict[int, Encoder] = {}


def encoder(tokenizer: str) -> Encoder:
    """This worker's encoder, with what it has remembered from earlier tasks."""
    key = hash(tokenizer)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer)
    return _encoders[key]


def pack(chunks: Iterator[tuple[np.ndarray, np.ndarray, pa.Array]], length: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows`` sequences from ``(ids, ends of documents, document ids)``; only the last is shorter and padded."""

    def batch(ids: np.ndarray, starts: np.ndarray, names: pa.Array) -> pa.RecordBatch:
        more = -len(ids) % length
        flat = (np.pad(ids, (0, more)), np.arange(len(ids) + more) < len(ids))
        sequences = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in flat]
        begun = pa.array(np.searchsorted(starts, np.arange(0, len(ids) + more + 1, length)), pa.int32())
        lists = [pa.ListArray.from_arrays(begun, x) for x in (names, pa.array(starts % length, pa.int32()))]
        return pa.RecordBatch.from_arrays([*sequences, *lists], ["ids", "mask", "doc_ids", "doc_starts"])

    ids = starts = names = None
    for new, ends, new_names in chunks:
        new_starts = np.concatenate(([0], ends[:-1]))
        if ids is None:
            ids, starts, names = new, new_starts, new_names
        else:
            ids, starts, names = np.concatenate((ids, new)), np.concatenate((starts, new_starts + len(ids))), pa.concat_arrays([names, new_names])
        while len(ids) >= length * rows:
            now = length * rows
            begun = int(np.searchsorted(starts, now))
            yield batch(ids[:now], starts[:begun], names[:begun])
            ids, starts, names = ids[now:], starts[begun:] - now, names[begun:]
    if ids is not None and len(ids):
        yield batch(ids, starts, names)


def write_sequences(docs: DataFrame, tokenizer_file: str, path: str, id_col: str = "doc_id", text_col: str = "text",
                    end_id: int = 2, length: int = LENGTH, rows: int = BATCH_ROWS) -> DataFrame:
    """Encode all texts and write them as Arrow files under ``path``; returns one row per file.

    Files hold consecutive ranges of document ids, and each pads its last sequence only. The table
    returned has ``file``, ``place`` (the order of files), ``n_tokens`` and ``first`` (tokens in all
    files before). It names the files of tasks that ended; a task that is tried again writes a file of its own,
    and what the first try left behind belongs to nothing. ``path`` must be a folder that all executors see.

    A null text has the end id only. Rows without an id come first; repeated rows are written as often
    as they come. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    folder = _uri(spark, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = encoder(tokenizer), 0

        def chunks() -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
            nonlocal total
            for batch in batches:
                for row, data, offsets in text_chunks(batch.column(1)):
                    ids, ends = own.encode(data, offsets, end_id)
                    total += len(ids)
                    yield ids, ends, batch.column(0).slice(row, len(ends))

        place = TaskContext.get().partitionId()
        files, root = FileSystem.from_uri(folder)
        name = f"ids-{place:05d}-{uuid.uuid4().hex[:12]}.arrow"
        writer = None
        for part in pack(chunks(), length, rows):
            if writer is None:
                files.create_dir(root, recursive=True)
                sink = files.open_output_stream(f"{root}/{name}")
                writer = pa.ipc.new_file(sink, part.schema)
            writer.write_batch(part)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "place": pa.array([place], pa.int32()), "n_tokens": [total]})

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = staged(ordered.mapInArrow(write, "file string, place int, n_tokens long"), "sequence-files")
    # One row per file, so the running sum is a small matter.
    before = F.sum("n_tokens").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    return written.withColumn("first", F.coalesce(before, F.lit(0)))


def _uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, as Arrow reads it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(where).toString()
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


def open_sequences(file: str) -> pa.RecordBatchFileReader:
    """A file of sequences for random access; local files are mapped into memory, not read."""
    files, path = FileSystem.from_uri(file)
    return pa.ipc.open_file(pa.memory_map(path) if isinstance(files, LocalFileSystem) else files.open_input_file(path))


def sequence(reader: pa.RecordBatchFileReader, k: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """Ids and mask of the ``k``-th sequence of a file, without a copy."""
    batch, row = divmod(k, reader.get_batch(0).num_rows)
    part = reader.get_batch(batch)
    return part.column("ids")[row].values.to_numpy(), part.column("mask")[row].values


def read_token_documents(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files that ``write_sequences`` names.

    ``start`` counts the tokens of all documents before it, ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit numbers. A file is read batch by batch, however long its documents are.
    """
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def documents(file: str, first: int) -> Iterator[tuple]:
        reader = open_sequences(file)
        doc, start, n, check = None, None, 0, 0
        for k in range(reader.num_record_batches):
            batch = reader.get_batch(k)
            size = batch.column("mask").values.true_count
            ids = batch.column("ids").values.to_numpy()[:size].astype("<u4")
            rows = batch.column("doc_starts")
            length = batch.column("ids").type.list_size
            starts = (rows.values.to_numpy() + length * rows.value_parent_indices().to_numpy()).tolist()
            head = starts[0] if starts else size
            n, check = n + head, crc32(ids[:head], check)
            for own, a, b in zip(batch.column("doc_ids").values.to_pylist(), starts, [*starts[1:], size]):
                if start is not None:
                    yield doc, start, n, check
                doc, start, n, check = own, first + a, b - a, crc32(ids[a:b])
            first += size
        if start is not None:
            yield doc, start, n, check

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, first in zip(*(batch.column(c).to_pylist() for c in (0, 1))):
                rows = []
                for row in documents(file, first):
                    rows.append(row)
                    if len(rows) == 10_000:
                        yield _table(rows, names)
                        rows = []
                if rows:
                    yield _table(rows, names)

    # A given number of tasks stays as it is, however short the rows that name the files are.
    spread = files.select("file", "first").repartition(max(files.count(), 1), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place and checksum of every document's ids, read from the files that hold the encoded corpus."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_documents(write_sequences(read_documents(spark, base_dir), tokenizer, scratch_path(spark, "sequences")))
