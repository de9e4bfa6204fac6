"""Densify: give every event a row for every item of a known domain.

The study gives every played match a row for every known formation, with zero
minutes where the formation was not used.  The output is events x items by
definition.  Usage rows are shuffled as they come, once, so that those of an event
meet; the event is widened after that, and no widened row crosses the network.  The
items stay inside the plan as one row that holds their array: none reaches the driver.
Usage rows of items outside the domain contribute no row, but their event still appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_domain(df: DataFrame, item: str) -> DataFrame:
    """Distinct non-null values of ``item``, one row each."""
    return df.select(item).where(F.col(item).isNotNull()).distinct()


def densify(
    usage: DataFrame,
    event_keys: list[str],
    item: str,
    value: str,
    domain: DataFrame,
    fill=0,
    repeats: bool = True,
    by: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Rows of ``usage`` for known items plus a ``fill`` row per missing (event, item).

    Returns the columns ``event_keys + [item, value]``.  Events are the distinct
    ``event_keys`` tuples (nulls are values).  Without ``repeats``, equal rows come once.
    The result is partitioned by ``by``, some of the event keys (default: all).
    """
    events = events_with_items(usage, event_keys, item, value, domain, fill, repeats, by, partitions)
    return events.select(*event_keys, F.inline("_items"))


def events_with_items(
    usage: DataFrame,
    event_keys: list[str],
    item: str,
    value: str,
    domain: DataFrame,
    fill=0,
    repeats: bool = True,
    by: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One row per event that holds the rows of :func:`densify` in the array ``_items``."""
    spread = ([partitions] if partitions else []) + (by or event_keys)
    collect = F.collect_list if repeats else F.collect_set
    events = usage.repartition(*spread).groupBy(*event_keys).agg(collect(F.struct(item, value)).alias("_used"))
    items = domain.agg(F.collect_list(item).alias("_items"))
    used = F.filter("_used", lambda u: F.array_contains("_items", u[item]))
    unused = F.array_except("_items", F.transform("_used", lambda u: u[item]))
    filled = F.transform(unused, lambda i: F.struct(i.alias(item), F.lit(fill).cast(usage.schema[value].dataType).alias(value)))
    return events.crossJoin(items).select(*event_keys, F.concat(used, filled).alias("_items"))
