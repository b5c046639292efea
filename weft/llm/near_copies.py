"""Near copies by a Jaccard join: a sparse product of the document by shingle matrix with itself.

The product's entry for two documents is the number of shingles they share. Only columns that can
matter are multiplied: with shingles in one global order, rarest kinds first, two sets that are
similar enough share one among the first few of each, and their sizes are close. Overlap counts are
summed over those columns, pairs that can no longer reach the overlap their sizes ask for are
dropped, and the remaining entries are computed in full.

Large groups of near copies would still fill the matrix with pairs. So each column first links its
documents with one of them only; pairs that these links already connect are never formed after.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.components import connected_components
from weft.llm.tables import may_be_in, read_documents, staged
from weft.llm.words import mix, shingle_sets, text_chunks

#: Frequent shingles that are put last in the order. It changes the work, never the result.
FREQUENT = 100_000


def _sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for row, data, offsets in text_chunks(batch.column(1)):
        yield row, [*shingle_sets(data, offsets, n)]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64))


def frequent_shingles(texts: DataFrame, n: int) -> np.ndarray:
    """Sorted hashes of the shingles found in most documents, counted over all of them.

    A batch reports the shingles that at least one in five hundred of its documents holds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets(batch, n):
                found, times = np.unique(np.concatenate(sets), return_counts=True)
                often = times >= max(3, len(sets) // 500)
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], ["gram", "times"])

    top = texts.mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    rows = top.orderBy(F.desc("times"), "gram").limit(FREQUENT).select("gram").toArrow()
    return np.sort(rows.column(0).to_numpy().astype(np.int64).view(np.uint64))


def shingle_index(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Rows ``(id, n_shingles, sum1, sum2, first)``: set sizes, a 128-bit digest, and the columns to multiply."""
    frequent = frequent_shingles(texts, n)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in _sets(batch, n):
                first = []
                for s in sets:
                    most = len(s) - (percent * len(s) + 99) // 100 + 1 if len(s) else 0
                    at = np.searchsorted(frequent, s)
                    often = frequent[np.minimum(at, len(frequent) - 1)] == s if len(frequent) else np.zeros(len(s), bool)
                    first.append(np.concatenate((s[~often][:most], s[often]))[:most])
                sums = [np.array([mix(s + np.uint64(k)).sum(dtype=np.uint64) for s in sets], np.uint64) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     *[pa.array(x.view(np.int64)) for x in sums], _lists(first)],
                    ["id", "n_shingles", "sum1", "sum2", "first"])

    return texts.mapInArrow(index, "id long, n_shingles long, sum1 long, sum2 long, first array<long>")


def _of(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row of ``rows`` for each ``id`` in ``pairs``; most others are left out before anything is shuffled."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    likely, _ = may_be_in(rows, "id", ids)
    return likely.join(ids.hint("merge"), "id", "left_semi").dropDuplicates(["id"])


def _enough(overlap: Column, percent: int) -> Column:
    """Whether sets of ``size_a`` and ``size_b`` can be similar enough with ``overlap`` of their first shingles in common."""
    # What two sets share beyond their first shingles is less than this part of the larger one.
    beyond = F.ceil(F.greatest("size_a", "size_b") * percent / 100) - 1
    return ((100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
            & ((overlap + beyond) * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))))


def able(pairs: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that can be similar enough by their sizes and the overlap of their first shingles."""
    pairs = staged(pairs, "column-pairs")
    rows = _of(index.select("id", "n_shingles", "first"), pairs)
    side = lambda name: rows.select(F.col("id").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("first").alias(f"first_{name}"))
    overlap = F.size(F.array_intersect("first_a", "first_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_enough(overlap, percent)).select("a", "b")


def similar(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets are similar enough, each overlap counted in full."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in _sets(batch, n):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), _lists(sets)], ["id", "grams"])

    pairs = staged(pairs, "candidate-pairs")
    sets = staged(_of(texts, pairs).mapInArrow(expand, "id long, grams array<long>"), "shingle-sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("grams").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def star_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of the columns' first documents with each of the others that can be similar enough."""
    docs = staged(shared.groupBy("id", "size").agg(F.count(F.lit(1)).alias("columns")), "shared-columns")
    side = lambda name: docs.select(*[F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in docs.columns])
    stars = shared.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    return stars.join(side("a"), "a").join(side("b"), "b").where(
        _enough(F.least("columns_a", "columns_b"), percent)).select("a", "b")


def open_pairs(columns: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of documents of different components that share a column and can be similar enough.

    ``columns`` has rows ``(gram, place, id, size, component)``, and no column within one component. What
    two documents share of their first shingles lies in these columns, from the first one they share
    on. So the columns a document has left bound the overlap, and a pair is not formed again in a
    column when it shares one of the two before it.
    """
    ordered = Window.partitionBy("id").orderBy("place")
    left = staged(columns.select(
        "gram", "id", "place", "size", "component",
        F.count(F.lit(1)).over(ordered.rowsBetween(0, Window.unboundedFollowing)).alias("columns"),
        F.collect_list("gram").over(ordered.rowsBetween(-2, -1)).alias("before")), "open-columns")
    row = lambda name: left.select("gram", *[F.col(c).alias(f"{c}_{name}") for c in left.columns[1:]])
    # In the first column that two documents share, no more than the shorter rest can still be common.
    most = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    return row("a").join(row("b"), "gram").where(
        (F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b"))
        & (most * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b")))
        & _enough(F.least("columns_a", "columns_b"), percent)
        & ~F.arrays_overlap("before_a", "before_b")).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def near_copy_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Rows ``(doc_id, n_shingles, component_id)``: the smallest id that a document reaches by links.

    Two documents are linked when the Jaccard similarity of their sets of ``n``-word shingles is
    ``percent`` or more. All links between different texts count, found without forming all pairs of
    a group. Documents without words are linked with nothing. Rows without an id are left out, since
    nothing can link to them; rows that repeat an id come back as often as they came. Other columns
    are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    index = staged(shingle_index(texts, n, percent), "shingle-index")
    key = ["n_shingles", "sum1", "sum2"]
    same = staged(index.where("n_shingles > 0").groupBy(*key).agg(F.min("id").alias("of")), "equal-sets")
    entries = index.join(same.select("of"), F.col("id") == F.col("of"), "left_semi").dropDuplicates(["id"]).select(
        F.posexplode("first").alias("place", "gram"), "id", F.col("n_shingles").alias("size"))
    column = Window.partitionBy("gram")
    shared = staged(entries.withColumns({"hub": F.min("id").over(column), "last": F.max("id").over(column)}).where(
        "hub < last").drop("last"), "matrix-columns")
    links = staged(similar(able(star_pairs(shared, percent), index, percent), texts, n, percent), "links")
    known = staged(connected_components(links), "components")

    own = shared.join(known.withColumnRenamed("node", "id"), "id", "left").select(
        "gram", "place", "id", "size", F.coalesce("component", "id").alias("component"))
    several = F.min("component").over(column) < F.max("component").over(column)
    pairs = open_pairs(own.withColumn("several", several).where("several"), percent).distinct()
    rest = similar(able(pairs, index, percent), texts, n, percent)
    components = connected_components(links.union(rest)).withColumnRenamed("node", "of")
    return index.join(same, key, "left").join(components, "of", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "of", "id").alias("component_id"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, by whole texts."""
    return near_copy_groups(read_documents(spark, base_dir), n=3, percent=90)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each group of near copies, the one with the smallest id.

    Rows without an id are kept.
    """
    stays = F.bool_or(F.col("doc_id") == F.col("component_id"))
    gone = near_copy_groups(docs).groupBy("doc_id").agg(stays.alias("stays")).where("not stays")
    return docs.join(gone, "doc_id", "left_anti")
