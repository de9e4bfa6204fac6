"""Helpers that compare a Spark result with rows from another engine as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.date().isoformat()
    if isinstance(v, (dt.datetime,)):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(df: pd.DataFrame, cols: list[str], digits: int = 6) -> Counter:
    out = Counter()
    for rec in df[cols].astype(object).itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def diff(a: pd.DataFrame, b: pd.DataFrame, cols: list[str] | None = None, digits: int = 6) -> str:
    """Empty string when equal as multisets, else a short description of the difference."""
    cols = cols or list(a.columns)
    ra, rb = rows_of(a, cols, digits), rows_of(b, cols, digits)
    if ra == rb:
        return ""
    only_a = list((ra - rb).items())[:5]
    only_b = list((rb - ra).items())[:5]
    return f"rows {sum(ra.values())} vs {sum(rb.values())}; only left {only_a}; only right {only_b}"
