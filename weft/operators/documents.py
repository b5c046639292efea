"""Document tables keyed by id: applying operation logs, upserts, partial updates and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.sequences import last_known


def apply_operations(ops: DataFrame, key: str, fields: Sequence[str], op_col: str = "op",
                     ts: str = "ts", tiebreak: str = "op_id") -> DataFrame:
    """Current documents after an operation log, with ``updated_at``.

    Operations apply per key in order of ``(ts, tiebreak)``: ``index`` replaces
    the whole document (nulls included), ``update`` sets its non-null fields on
    an existing document and is ignored when none exists, ``delete`` removes it.
    So the state is decided by the last ``index``/``delete`` of a key and the
    updates after it: every step is an aggregate (the last reset per key, then
    the last non-null value per field), which Spark combines map-side, so a key
    with very many operations never needs an ordered pass.
    """
    order = F.struct(F.col(ts), F.col(tiebreak))
    resets = ops.where(F.col(op_col).isin("index", "delete")).groupBy(key).agg(
        F.max(F.struct(F.col(ts), F.col(tiebreak), F.col(op_col).alias("_op"),
                       *[F.col(f) for f in fields])).alias("_r")
    )
    live = resets.where(F.col("_r._op") == "index").select(
        key, F.struct(F.col("_r." + ts).alias(ts), F.col("_r." + tiebreak).alias(tiebreak)).alias("_at"),
        *[F.col("_r." + f).alias(f) for f in fields],
    )
    updates = ops.where(F.col(op_col) == "update").select(key, order.alias("_o"), *fields)
    later = updates.join(live.select(key, "_at"), key).where(F.col("_o") > F.col("_at"))
    patch = later.groupBy(key).agg(
        F.max("_o").alias("_last"),
        *[F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("_o"), F.col(f).alias("v")))).alias("_p_" + f)
          for f in fields],
    )
    merged = live.join(patch, key, "left")
    return merged.select(
        key,
        *[F.coalesce(F.col(f"_p_{f}.v"), F.col(f)).alias(f) for f in fields],
        F.coalesce(F.col("_last." + ts), F.col("_at." + ts)).alias("updated_at"),
    )


def document_history(ops: DataFrame, key: str, fields: Sequence[str], op_col: str = "op", ts: str = "ts",
                     tiebreak: str = "op_id", buckets: int | None = None) -> DataFrame:
    """Every version that a document had, with ``valid_from`` and ``valid_to``.

    Operations apply as in ``apply_operations``. Each applied ``index`` or ``update`` begins a
    version, which ends with the next operation on the document; the current version has no end. A field's
    value is the last one that was set: an ``index`` or ``delete`` sets every field, an ``update`` its
    non-null ones. A document with very many operations is spread over buckets of time.
    """
    resets = F.col(op_col).isin("index", "delete")
    # A null inside a struct is a value that was set; a null struct is a field left alone.
    marked = ops.select(key, ts, tiebreak, op_col, F.when(resets, F.col(op_col)).alias("_reset"),
                        *[F.when(resets | F.col(f).isNotNull(), F.struct(F.col(f).alias("v"))).alias(f) for f in fields])
    known = last_known(marked, [key], [ts, tiebreak], ["_reset", *fields], next_time="valid_to", buckets=buckets)
    versions = known.where((F.col(op_col) != "delete") & (F.col("_reset") == "index"))
    return versions.select(tiebreak, key, *[F.col(f"{f}.v").alias(f) for f in fields], F.col(ts).alias("valid_from"), "valid_to")


def upsert_documents(docs: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Index documents: a new document replaces the stored one with the same id."""
    kept = docs.join(new.select(key), key, "left_anti")
    return kept.unionByName(new, allowMissingColumns=True)


def update_documents(docs: DataFrame, patches: DataFrame, key: str) -> DataFrame:
    """Merge the non-null fields of each patch into the existing document with its id."""
    fields = [c for c in patches.columns if c != key]
    p = patches.select(key, *[F.col(c).alias("_p_" + c) for c in fields])
    joined = docs.join(p, key, "left")
    return joined.select(
        *[F.coalesce(F.col("_p_" + c), F.col(c)).alias(c) if c in fields else F.col(c) for c in docs.columns]
    )


def delete_documents(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Remove the documents whose id is listed."""
    return docs.join(ids.select(key), key, "left_anti")


def get_documents(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Fetch documents by id (the table key, not a body field)."""
    return docs.join(ids.select(key).distinct(), key, "left_semi")
