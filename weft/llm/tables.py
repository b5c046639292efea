"""Reading the corpus tables and staging intermediate tables in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import scratch_path

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"

BITS_PER_KEY = 12
PROBES = 6
BLOCK_BITS = 64
#: Blocks of a filter that are broadcast at most; with more keys than they suit, more other rows pass.
MOST_BLOCKS = 2_000_000


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed documents, one text per row."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and return the stored table.

    Later steps read it instead of computing it again, and a lost executor costs no more than
    the tasks it was running. The schema is given on reading, so an empty table stays readable.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def computed_once(df: DataFrame, keep: Sequence[str], **columns: Column) -> DataFrame:
    """Add columns that later expressions may read many times: a generator's output is computed once."""
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def block_and_bits(key: Column, n_blocks: int) -> tuple[Column, Column]:
    """Where a Bloom filter of ``n_blocks`` blocks holds ``key``: the block's number and the bits in it."""
    block = F.pmod(F.xxhash64(F.lit(1), key), F.lit(n_blocks))
    h = F.xxhash64(F.lit(2), key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(h, 6 * k).bitwiseAND(BLOCK_BITS - 1).cast("int"))
            for k in range(PROBES)]
    return block, reduce(Column.bitwiseOR, bits)


def may_be_in(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be in the one column of ``keys``, and those where it is not.

    The first part holds few others, so a join with ``keys`` need not shuffle the second.
    """
    name = keys.columns[0]
    n_blocks = min(keys.count() * BITS_PER_KEY // BLOCK_BITS + 1, MOST_BLOCKS)
    block, bits = block_and_bits(F.col(name), n_blocks)
    bloom = staged(keys.groupBy(block.alias("_block")).agg(F.bit_or(bits).alias("_bits")), "filter")
    block, bits = block_and_bits(F.col(key), n_blocks)
    known = rows.withColumn("_block", block).join(F.broadcast(bloom), "_block", "left")
    found = F.coalesce(F.col("_bits").bitwiseAND(bits) == bits, F.lit(False))
    return known.where(found).select(*rows.columns), known.where(~found).select(*rows.columns)
