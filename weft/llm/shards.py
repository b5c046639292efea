"""Placement of keys on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size, given by an
offset and a step. Shards take turns, each claiming its most preferred free slot, until the table
is full: their shares differ by at most one slot, and adding or removing a shard moves little
more than that shard's part of the keys. A key's place is then one lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.tables import read_documents

#: A prime; a hundred slots or more per shard keep the shares within a percent of each other.
TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(128))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of each slot. ``size`` must be a prime not below the number of shards."""
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("give at least one shard, no name twice, and no more shards than slots")
    if any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime")
    number = lambda name, salt: int.from_bytes(blake2b(name.encode(), digest_size=8, salt=salt).digest())
    at = [number(s, b"offset") % size for s in shards]
    step = [number(s, b"step") % (size - 1) + 1 for s in shards]
    table, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place(df: DataFrame, key: str, shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with two more columns, ``slot`` and ``shard``.

    The table has ``size`` rows whatever the data, so it is broadcast. Equal keys go to one shard;
    a null key has a place like any other. Columns of ``df`` named ``slot`` or ``shard`` are replaced.
    """
    spark = df.sparkSession
    numbers = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    table = spark.range(1).select(F.posexplode(numbers).alias("slot", "n")).select(
        "slot", F.element_at(names, F.col("n").cast("int") + 1).alias("shard"))
    keyed = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    return keyed.join(F.broadcast(table), "slot").select(*keyed.columns, "shard")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, by document id, so that a large source spreads over all shards."""
    docs = read_documents(spark, base_dir)
    return place(docs.select("doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes")), "doc_id")
