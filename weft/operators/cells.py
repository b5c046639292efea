"""Versioned wide-column cells as a long DataFrame ``(row_key, family, qualifier, ts, value)``.

Every operator is set-at-a-time: changes return a new DataFrame. Row keys
compare as UTF-8 bytes, which is Spark's string order, so ``"10" < "2"``.
Reads see the newest version of a cell unless they ask for more. Two rows of a
cell with the same timestamp count as one version whose value is the greater
text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]


def resolve_versions(cells: DataFrame) -> DataFrame:
    """One row per (cell, ts): same-timestamp rows collapse to the greater value."""
    return cells.groupBy(*CELL, "ts").agg(F.max("value").alias("value")).select(*CELL_COLUMNS)


def newest_versions(cells: DataFrame) -> DataFrame:
    """The newest version of every cell, in one aggregation (partial aggregates absorb hot rows)."""
    newest = cells.groupBy(*CELL).agg(F.max(F.struct("ts", "value")).alias("_v"))
    return newest.select(*CELL, F.col("_v.ts").alias("ts"), F.col("_v.value").alias("value"))


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Add cells; a put replaces an existing cell with the same coordinates and timestamp."""
    kept = cells.join(puts.select(*CELL, "ts"), [*CELL, "ts"], "left_anti")
    return kept.unionByName(puts.select(*CELL_COLUMNS))


def rows_to_cells(df: DataFrame, key: str, families: dict[str, Sequence[str]], ts: Column) -> DataFrame:
    """Unpivot records to cells: one cell per non-null field, ``families`` maps family to fields."""
    entries = [
        F.struct(F.lit(fam).alias("family"), F.lit(f).alias("qualifier"), F.col(f).cast("string").alias("value"))
        for fam, fields in families.items() for f in fields
    ]
    exploded = df.select(F.col(key).cast("string").alias("row_key"), ts.alias("ts"), F.explode(F.array(*entries)).alias("_c"))
    return exploded.select("row_key", "_c.family", "_c.qualifier", "ts", "_c.value").where(F.col("value").isNotNull())


def select_columns(cells: DataFrame, families: Sequence[str] = (), columns: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Keep whole families and single ``(family, qualifier)`` columns; nothing listed keeps all."""
    if not families and not columns:
        return cells
    cond = F.col("family").isin(list(families)) if families else F.lit(False)
    for fam, q in columns:
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == q))
    return cells.where(cond)


def get_rows(cells: DataFrame, keys: DataFrame, families: Sequence[str] = (),
             columns: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Newest cells of the requested row keys (a one-column ``row_key`` frame), limited to columns."""
    wanted = keys.select("row_key").distinct()
    return select_columns(newest_versions(cells), families, columns).join(wanted, "row_key", "left_semi")


def scan_range(cells: DataFrame, start: str | None, stop: str | None, families: Sequence[str] = (),
               columns: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Newest cells with ``start <= row_key < stop``; the bounds are pushed to the scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return select_columns(newest_versions(cells.where(cond)), families, columns)


def contains_ignore_case(col: str, text: str) -> Column:
    """Case-insensitive substring test of a text column."""
    return F.lower(F.col(col)).contains(F.lower(F.lit(text)))


def filter_cells(cells: DataFrame, family_text: str | None = None, qualifier_text: str | None = None,
                 value_text: str | None = None) -> DataFrame:
    """Newest cells whose family, qualifier and value contain the given texts, ignoring case."""
    newest = newest_versions(cells)
    cond = F.lit(True)
    for col, text in (("family", family_text), ("qualifier", qualifier_text), ("value", value_text)):
        if text is not None:
            cond = cond & contains_ignore_case(col, text)
    return newest.where(cond)


def filter_rows_by_column(cells: DataFrame, family: str, qualifier: str, predicate: Column,
                          keep_missing: bool = True) -> DataFrame:
    """Whole rows (all newest cells) whose newest value of one column satisfies ``predicate``.

    ``predicate`` is written over the column ``value``. Rows without the column
    pass when ``keep_missing``; failing rows are removed with an anti join.
    """
    newest = newest_versions(cells)
    col = newest.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    if keep_missing:
        failing = col.where(~F.coalesce(predicate, F.lit(False))).select("row_key")
        return newest.join(failing, "row_key", "left_anti")
    passing = col.where(F.coalesce(predicate, F.lit(False))).select("row_key")
    return newest.join(passing, "row_key", "left_semi")


def page_rows(cells: DataFrame, page: int, size: int) -> DataFrame:
    """Newest cells of the rows on page ``page`` (from 1) of ``size`` keys in key order.

    Only ``page * size`` keys leave the ordered take; the page's keys are then
    broadcast into a semi join. ``row_position`` is the key's 1-based position.
    """
    from weft.operators.ordering import paginate

    keys = cells.select("row_key").distinct()
    page_keys = paginate(keys, [F.col("row_key").asc()], page, size, "row_position")
    newest = newest_versions(cells)
    return newest.join(F.broadcast(page_keys), "row_key").select("row_position", *CELL_COLUMNS)


def retain_versions(cells: DataFrame, min_versions: int, max_versions: int, ttl_ms: int,
                    as_of: int | None = None) -> DataFrame:
    """Keep ``rank <= max AND (rank <= min OR ts >= as_of - ttl)``, rank 1 being the newest version.

    ``as_of`` defaults to the largest timestamp in the table. The window is per
    cell, whose versions are few.
    """
    versions = resolve_versions(cells)
    ranked = versions.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*CELL).orderBy(F.col("ts").desc())).cast("int")
    )
    if as_of is None:
        as_of = cells.agg(F.max("ts")).first()[0]
    ranked = ranked.withColumn("_cut", F.lit((as_of if as_of is not None else 0) - ttl_ms))
    keep = (F.col("rank") <= max_versions) & ((F.col("rank") <= min_versions) | (F.col("ts") >= F.col("_cut")))
    return ranked.where(keep).select(*CELL_COLUMNS, "rank")


def delete_cells(cells: DataFrame, rows: DataFrame | None = None, newest_of: DataFrame | None = None,
                 all_versions_of: DataFrame | None = None) -> DataFrame:
    """Apply deletes at three grains and return the remaining versions.

    ``rows``: ``row_key`` frames whose every cell goes. ``newest_of``: cells
    ``(row_key, family, qualifier)`` losing their newest version, so the next
    older one becomes visible. ``all_versions_of``: cells losing every version.
    """
    out = resolve_versions(cells)
    if rows is not None:
        out = out.join(rows.select("row_key").distinct(), "row_key", "left_anti")
    if all_versions_of is not None:
        out = out.join(all_versions_of.select(*CELL).distinct(), CELL, "left_anti")
    if newest_of is not None:
        targets = newest_of.select(*CELL).distinct()
        newest = newest_versions(out.join(targets, CELL, "left_semi")).select(*CELL, "ts")
        out = out.join(newest, [*CELL, "ts"], "left_anti")
    return out.select(*CELL_COLUMNS)


def cells_to_rows(cells: DataFrame, fields: dict[tuple[str, str], tuple[str, str]]) -> DataFrame:
    """One typed row per row key from the newest versions.

    ``fields`` maps ``(family, qualifier)`` to ``(output name, type)``; numbers
    that do not parse become null, a missing cell gives null.
    """
    newest = newest_versions(cells)
    aggs = []
    for (fam, q), (name, typ) in fields.items():
        v = F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == q), F.col("value")))
        aggs.append((v.try_cast(typ) if typ != "string" else v).alias(name))
    return newest.groupBy("row_key").agg(*aggs)


def copy_columns(cells: DataFrame, columns: Sequence[tuple[str, str]], target: DataFrame) -> DataFrame:
    """Put every version of the listed columns, timestamps kept, into ``target``."""
    copies = select_columns(resolve_versions(cells), (), columns)
    return put_cells(target, copies)


def bulk_load_layout(cells: DataFrame, n_files: int) -> DataFrame:
    """Cells split into ``n_files`` contiguous row-key ranges, each sorted by cell and newest first."""
    return cells.repartitionByRange(n_files, "row_key").sortWithinPartitions(
        "row_key", "family", "qualifier", F.col("ts").desc()
    )
