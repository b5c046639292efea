"""Per-key state in Structured Streaming.

``expiring_totals`` keeps its state in Spark's own session windows. The others
run custom code (``applyInPandasWithState``): rows reach a state function in
arbitrary chunks; each gathers the chunks of a key, sorts them by the key's
order column, and carries only a few numbers per key in the state store, so
state stays bounded by the number of live keys, not by rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _gather(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    parts = list(chunks)
    if not parts:
        return pd.DataFrame()
    return pd.concat(parts, ignore_index=True).sort_values(order, kind="stable")


def expiring_totals(stream: DataFrame, key: str, time_col: str, amount: str, idle_seconds: int) -> DataFrame:
    """Per-key totals of ``amount`` that restart from zero after more than ``idle_seconds`` without the key.

    ``(key, run_start, run_end, total)``, one row per run of a key, emitted once when the run has
    expired. Spark keeps one open run per live key and frees it when the watermark passes its end.
    The stream must come in order of ``time_col`` and carry a watermark on it of a second or so: a
    row that is exactly ``idle_seconds`` after the last one still finds its run. Totals from before
    the stream enter it as rows of their own, ahead of the others. Split into batches at
    any place, the stream gives the same rows.
    """
    run = F.session_window(time_col, f"{idle_seconds} seconds")
    totals = stream.groupBy(key, run.alias("run")).agg(
        F.min(time_col).alias("run_start"), F.max(time_col).alias("run_end"), F.sum(amount).cast("bigint").alias("total"))
    return totals.select(key, "run_start", "run_end", "total")


def rolling_sum(stream: DataFrame, key: str, value: str, order: str, key_type: str = "BIGINT",
                value_type: str = "INT") -> DataFrame:
    """Emit the key's running total of ``value`` after every row, in ``order`` (nulls add nothing)."""
    out_schema = f"{order} BIGINT, {key} {key_type}, {value} {value_type}, running_{value} BIGINT"

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total = state.get[0] if state.exists else 0
        rows = _gather(chunks, [order])
        if rows.empty:
            return
        running = rows[value].fillna(0).astype("int64").cumsum() + total
        state.update((int(running.iloc[-1]),))
        yield pd.DataFrame({order: rows[order].astype("int64"), key: rows[key], value: rows[value],
                            f"running_{value}": running.astype("int64")})

    return stream.groupBy(key).applyInPandasWithState(
        step, out_schema, "total LONG", "append", GroupStateTimeout.NoTimeout)


def count_window_average(stream: DataFrame, key: str, value: str, order: str, n: int = 3,
                         key_type: str = "STRING") -> DataFrame:
    """Mean of every complete run of ``n`` rows per key in ``order``; an unfinished run waits in state."""
    out_schema = f"{key} {key_type}, run BIGINT, avg_{value} DOUBLE, last_{order} BIGINT"

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        run, pending_vals, pending_order = (state.get if state.exists else (0, [], []))
        rows = _gather(chunks, [order])
        vals = list(pending_vals) + rows[value].astype("float64").tolist() if not rows.empty else list(pending_vals)
        orders = list(pending_order) + rows[order].astype("int64").tolist() if not rows.empty else list(pending_order)
        out = []
        while len(vals) >= n:
            run += 1
            out.append((k[0], run, sum(vals[:n]) / n, max(orders[:n])))
            vals, orders = vals[n:], orders[n:]
        state.update((run, vals, orders))
        if out:
            yield pd.DataFrame(out, columns=[key, "run", f"avg_{value}", f"last_{order}"])

    return stream.groupBy(key).applyInPandasWithState(
        step, out_schema, f"run LONG, vals ARRAY<DOUBLE>, orders ARRAY<LONG>", "append",
        GroupStateTimeout.NoTimeout)


def expiring_sessions(stream: DataFrame, key: str, time_col: str, order: str, idle_seconds: int,
                      key_type: str = "BIGINT") -> DataFrame:
    """Per-key counts that restart after ``idle_seconds`` without rows (gaps and islands).

    Emits, in update mode, the session rows touched by each batch
    ``(key, session_start, session_end, views, closed)``. A row more than
    ``idle_seconds`` after the key's previous row closes the session and starts
    a new count. The event-time timeout frees a key's state once the watermark
    passes ``session_end + idle``; the stream must carry a watermark on ``time_col``.
    """
    out_schema = (f"{key} {key_type}, session_start TIMESTAMP, session_end TIMESTAMP, views BIGINT, "
                  "closed BOOLEAN")
    idle_us = idle_seconds * 1_000_000

    cols = [key, "session_start", "session_end", "views", "closed"]

    def frame(rows: list) -> pd.DataFrame:
        pdf = pd.DataFrame(rows, columns=cols)
        pdf["session_start"] = pd.to_datetime(pdf["session_start"], unit="us")
        pdf["session_end"] = pd.to_datetime(pdf["session_end"], unit="us")
        return pdf

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            start, end, views = state.get
            state.remove()
            yield frame([(k[0], start, end, views, True)])
            return
        rows = _gather(chunks, [time_col, order])
        if rows.empty:
            return
        t = pd.to_datetime(rows[time_col]).to_numpy().astype("datetime64[us]").astype("int64")
        cur = state.get if state.exists else None
        prev = np.empty_like(t)
        prev[1:] = t[:-1]
        prev[0] = cur[1] if cur is not None else t[0] - idle_us - 1
        sid = np.cumsum((t - prev) > idle_us)
        starts = np.flatnonzero(np.r_[True, sid[1:] != sid[:-1]])
        ends = np.r_[starts[1:], len(t)] - 1
        out = []
        if cur is not None and sid[0] > 0:
            out.append((k[0], cur[0], cur[1], cur[2], True))
        for j, (a, b) in enumerate(zip(starts, ends)):
            start, end, views = int(t[a]), int(t[b]), int(b - a + 1)
            if j == 0 and cur is not None and sid[0] == 0:
                start, views = cur[0], cur[2] + views
            out.append((k[0], start, end, views, j < len(starts) - 1))
        last = out[-1]
        state.update((last[1], last[2], last[3]))
        state.setTimeoutTimestamp(last[2] // 1000 + idle_seconds * 1000)
        yield frame(out)

    return stream.groupBy(key).applyInPandasWithState(
        step, out_schema, "start LONG, end LONG, views LONG", "update", GroupStateTimeout.EventTimeTimeout)
