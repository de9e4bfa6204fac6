"""Bounded running sum: a running state clamped into [lower, upper] at every step.

``s_0 = start`` and ``s_i = max(lower, min(upper, s_(i-1) + delta_i))`` within
each series, in a stated order.  Clamping at every step is not the same as
clamping an ordinary running sum, and no built-in window function expresses
it.  Collecting each series into one array would put a whole series into one
row, so instead Spark brings the rows of a series into one partition and sorts
it by (series, order); a ``mapInPandas`` task then streams through
its Arrow batches carrying the running state across batch boundaries.  Memory
per task is one batch, whatever the length of a series.

Within a batch the scan is vectorised with NumPy across series (all series of
the batch advance one step at a time) and, for parameter grids, across
configurations: each step updates a (series x configurations) block.  A null
delta makes the rest of its series null, as null arithmetic would.

Two outputs:

* :func:`bounded_running_sum` appends the state to every row (one configuration);
* :func:`state_histogram` scores a whole grid at once: each task returns its
  partial counts per (configuration, state, level), which Spark then sums.
  The histogram has at most configurations x states x levels cells, whatever
  the number of rows, and every fit and score of the grid follows from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from progression.session import ship_package


def scan_block(
    delta: np.ndarray,
    new_series: np.ndarray,
    carry: np.ndarray | None,
    lower: np.ndarray,
    upper: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Clamped running states of one sorted batch.

    ``delta`` is (rows, configurations) float (NaN for null); ``new_series[i]``
    is true when row ``i`` starts a series; ``carry`` is the state before row 0
    when row 0 continues a series of the previous batch.
    """
    n, k = delta.shape
    states = np.empty((n, k), dtype=np.float64)
    if n == 0:
        return states
    seg = np.cumsum(new_series) - (1 if new_series[0] else 0)
    first = np.flatnonzero(np.r_[True, new_series[1:]])
    pos = np.arange(n) - first[seg]
    order = np.argsort(pos, kind="stable")
    bounds = np.searchsorted(pos[order], np.arange(pos.max() + 2))
    for p in range(len(bounds) - 1):
        idx = order[bounds[p] : bounds[p + 1]]
        if p == 0:
            prev = np.broadcast_to(start, (len(idx), k)).copy()
            if carry is not None and not new_series[0]:
                prev[idx == 0] = carry
        else:
            prev = states[idx - 1]
        states[idx] = np.minimum(upper, np.maximum(lower, prev + delta[idx]))
    return states


def _new_series(keys: pd.DataFrame, carry_key) -> np.ndarray:
    """True where a row's series key differs from the previous row's (nulls equal)."""
    n = len(keys)
    flags = np.zeros(n, dtype=bool)
    if n == 0:
        return flags
    for c in keys.columns:
        col = keys[c].reset_index(drop=True)
        prev = col.shift(1)
        same = (col == prev).fillna(False).to_numpy(dtype=bool) | (col.isna() & prev.isna()).to_numpy()
        flags[1:] |= ~same[1:]
    if carry_key is None:
        flags[0] = True
    else:
        flags[0] = any(not _same_scalar(keys[c].iloc[0], k) for c, k in zip(keys.columns, carry_key))
    return flags


def _same_scalar(a, b) -> bool:
    if pd.isna(a) or pd.isna(b):
        return bool(pd.isna(a) and pd.isna(b))
    return a == b


def _sorted_by_series(df: DataFrame, series: list[str], order: list[Column], partitions: int | None) -> DataFrame:
    parts = df.repartition(partitions, *series) if partitions else df.repartition(*series)
    return parts.sortWithinPartitions(*[F.col(c) for c in series], *order)


def _numbered(df: DataFrame, series: list[str], order: list[Column]) -> DataFrame:
    """``df`` with the place of each row in its series in ``_row``; series come whole and in order.

    Rows are shuffled only if they don't lie together by series, or a part of its key, yet.
    """
    return df.withColumn("_row", F.row_number().over(Window.partitionBy(*series).orderBy(*order)))


def bounded_running_sum(
    df: DataFrame,
    series: list[str],
    order: list[Column],
    delta: Column,
    lower: int,
    upper: int,
    start: int = 1,
    out: str = "state",
    partitions: int | None = None,
) -> DataFrame:
    """Append ``out``: the clamped running sum of ``delta`` per series, in ``order``."""
    rows = df.repartition(partitions, *series) if partitions else df
    src = _numbered(rows.withColumn("_delta", delta.cast("double")), series, order)
    ship_package(df.sparkSession)
    in_cols = [c for c in df.columns]
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.IntegerType())])
    lo, hi, st = (np.array([float(v)]) for v in (lower, upper, start))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_state = None
        for b in batches:
            if len(b) == 0:
                continue
            d = b["_delta"].to_numpy(dtype=np.float64, na_value=np.nan).reshape(-1, 1)
            states = scan_block(d, b["_row"].to_numpy() == 1, carry_state, lo, hi, st)
            carry_state = states[-1].copy()
            res = b[in_cols].copy()
            res[out] = pd.array(np.where(np.isnan(states[:, 0]), np.nan, states[:, 0]), dtype="Float64").astype("Int32")
            yield res

    return src.mapInPandas(run, schema)


def errors_by_start(
    df: DataFrame, series: list[str], order: list[Column], delta: Column, level: str, date: str, predicted: np.ndarray
) -> DataFrame:
    """Per series, how well each possible starting state explains its levels.

    ``predicted`` holds the level of every state from 0 to the upper limit; the lower limit
    is 1.  Returns the series key, ``first_date``, ``last_date``, ``rows``, and two arrays with
    an entry per start from 1 on: ``errors``, the summed absolute errors, and ``states``, the last
    state.  A series that spans batches is added up as they come; only its sums are held.
    """
    src = _numbered(df.select("*", delta.cast("double").alias("_delta")), series, order)
    src = src.select(*series, "_row", "_delta", F.col(level).alias("_level"), F.col(date).alias("first_date"))
    ship_package(df.sparkSession)
    starts = np.arange(1.0, len(predicted))
    low, high = np.ones_like(starts), np.full_like(starts, len(predicted) - 1)
    keys = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in series)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for b in batches:
            if len(b) == 0:
                continue
            flags = b["_row"].to_numpy() == 1
            delta = np.repeat(b["_delta"].to_numpy(np.float64)[:, None], len(starts), axis=1)
            states = scan_block(delta, flags, None if held is None else held["states"].iloc[0], low, high, starts)
            states = states.astype(np.int64)
            first = np.flatnonzero(np.r_[True, flags[1:]])
            last = np.r_[first[1:], len(b)] - 1
            errors = np.add.reduceat(np.abs(predicted[states] - b["_level"].to_numpy(np.int64)[:, None]), first)
            out = b[[*series, "first_date"]].iloc[first].reset_index(drop=True)
            out["last_date"] = b["first_date"].to_numpy()[last]
            out["rows"] = last - first + 1
            if held is not None and flags[0]:
                yield held
            elif held is not None:
                errors[0] += held["errors"].iloc[0]
                out.loc[0, "rows"] += held["rows"].iloc[0]
                out.loc[0, "first_date"] = held["first_date"].iloc[0]
            out["errors"], out["states"] = list(errors), list(states[last])
            yield out.iloc[:-1]
            held = out.iloc[-1:]
        if held is not None:
            yield held

    return src.mapInPandas(run, f"{keys}, first_date date, last_date date, rows long, errors array<long>, states array<int>")


HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.IntegerType()),
        T.StructField("state", T.IntegerType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("rows", T.LongType()),
    ]
)


def state_histogram(
    df: DataFrame,
    series: list[str],
    order: list[Column],
    grid: list[tuple[int, int, int, int]],
    minutes: str = "duration",
    level: str = "level",
    lower: int = 1,
    start: int = 1,
    partitions: int | None = None,
    by: str | None = None,
) -> DataFrame:
    """Rows per (config_id, state, level) for every configuration of ``grid``.

    With ``by``, a column that is the same throughout a series, rows are counted per value of it
    as well.  Each partition is then sorted by it first, so a task holds one value's counts at a time.

    ``df`` should hold only the columns the series key, the order, ``minutes``
    and ``level`` need (a Python task receives every column of its input).
    ``grid`` rows are ``(config_id, cap, minutes_per_unit, loss)``; per row the
    delta is ``floor(minutes / minutes_per_unit) - loss`` and the state is
    clamped into ``[lower, cap]``.  The grid is a list of parameter tuples (a
    few hundred numbers) shipped with the task, never a table of data.
    """
    ids = np.array([g[0] for g in grid], dtype=np.int64)
    caps = np.array([g[1] for g in grid], dtype=np.float64)
    per = np.array([g[2] for g in grid], dtype=np.float64)
    loss = np.array([g[3] for g in grid], dtype=np.float64)
    k = len(grid)
    width = int(caps.max()) + 2  # states lower..cap, plus one slot for null
    null_slot = width - 1
    lo = np.full(k, float(lower))
    st = np.full(k, float(start))
    series = [by, *series] if by else series
    src = _sorted_by_series(df, series, order, partitions)
    ship_package(df.sparkSession)

    def counted(hist: dict, value) -> pd.DataFrame:
        frames = []
        for key, counts in hist.items():
            nz = np.flatnonzero(counts)
            state = nz % width
            frames.append(
                pd.DataFrame(
                    {
                        "config_id": pd.array(ids[nz // width], dtype="Int32"),
                        "state": pd.array(np.where(state == null_slot, np.nan, state), dtype="Float64").astype("Int32"),
                        "level": pd.array([key] * len(nz), dtype="Int32"),
                        "rows": counts[nz].astype(np.int64),
                    }
                )
            )
        out = pd.concat(frames, ignore_index=True)
        return out.assign(**{by: value}) if by else out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key, carry_state = None, None
        hist: dict = {}
        current = None
        for b in batches:
            if len(b) == 0:
                continue
            flags = _new_series(b[series], carry_key)
            m = b[minutes].to_numpy(dtype=np.float64, na_value=np.nan)
            d = np.floor(m[:, None] / per[None, :]) - loss[None, :]
            states = scan_block(d, flags, carry_state, lo, caps, st)
            carry_key = tuple(b[c].iloc[-1] for c in series)
            carry_state = states[-1].copy()
            slot = np.where(np.isnan(states), null_slot, states).astype(np.int64)
            flat = (np.arange(k, dtype=np.int64)[None, :] * width + slot)
            starts = np.flatnonzero(_new_series(b[[by]], None)) if by else np.zeros(1, np.int64)
            for begin, end in zip(starts, np.r_[starts[1:], len(b)]):
                value = b[by].iloc[begin] if by else None
                if hist and by and not _same_scalar(value, current):
                    yield counted(hist, current)
                    hist = {}
                current = value
                lv = b[level].iloc[begin:end]
                for found in pd.unique(lv):
                    rows = lv.isna().to_numpy() if pd.isna(found) else (lv == found).fillna(False).to_numpy()
                    key = None if pd.isna(found) else int(found)
                    counts = np.bincount(flat[begin:end][rows].ravel(), minlength=k * width)
                    if key in hist:
                        hist[key] += counts
                    else:
                        hist[key] = counts
        if hist:
            yield counted(hist, current)

    schema = T.StructType(HISTOGRAM_SCHEMA.fields + ([df.schema[by]] if by else []))
    partial = src.mapInPandas(run, schema)
    return partial.groupBy(*([by] if by else []), "config_id", "state", "level").agg(F.sum("rows").alias("rows"))
