"""Forward as-of join: attach to every item of an event its value on the nearest strictly later date.

An event (a match) has a key (its team), an id, a date and some items (formations) with an
amount each.  Snapshots give the value (level) of a key's item on a date.  An item takes
all distinct values of the earliest snapshot date after the event.  Equal dates never match,
there is no maximum distance, and items without a later snapshot are dropped.

Spark has no public as-of join, and joining on the keys then keeping the minimum builds every
event x snapshot pair of a key, which is quadratic.  Instead both sides are shuffled once, by key:
snapshots packed (see :mod:`progression.operators.pack`), events with their items in an array, so
that only few rows are sorted.  Each batch of them then looks its dates up by binary search.
Memory is one batch and the distinct snapshots of one key, which the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from progression.operators.pack import shuffle_packed
from progression.session import ship_package


class _Items:
    """Numbers for item texts, the same in all batches of a task."""

    def __init__(self):
        self.numbers: dict[str | None, int] = {}

    def encode(self, items: pa.Array) -> np.ndarray:
        found = items.dictionary_encode("encode")
        new = [self.numbers.setdefault(x, len(self.numbers)) for x in found.dictionary.to_pylist()]
        return np.array(new, np.int64)[found.indices.to_numpy()] if len(items) else np.zeros(0, np.int64)

    def decode(self, numbers: np.ndarray) -> pa.Array:
        return pa.array(list(self.numbers), pa.string()).take(pa.array(numbers))


def _elements(lists: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """Row number and fields of every struct in the lists (null lists have none)."""
    sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().flatten()


def _days(dates: pa.Array) -> np.ndarray:
    return dates.cast(pa.int32()).fill_null(0).to_numpy().astype(np.int64)


#: Room for items and days in the number of a (key, item, day).
_ITEM, _DAY = 1 << 20, 1 << 24


def asof_forward(
    events: DataFrame, snapshots: DataFrame, key: str, event: str, event_date: str, item: str, amount: str, date: str, value: str, partitions: int
) -> DataFrame:
    """One row per event, item and attached value.

    ``events`` has ``key``, ``event``, ``event_date`` and ``_items``, an array of (``item``, ``amount``);
    ``snapshots`` has ``key``, ``item``, ``date`` and ``value``, an int.  Returns ``key``, ``event``,
    ``event_date``, ``item``, ``amount``, ``date``, ``value`` and

    * ``_previous``: the value before it in the series of its key and item, in the order of event date,
      event (null first), amount and value;
    * ``_place``, ``_values``: its place among the distinct values of that date, from 0, and their number;
    * ``_repeats``: how many equal snapshots there are.
    """
    packed = shuffle_packed(snapshots.select(key, item, date, value), key, partitions, unpack=False)
    both = events.unionByName(packed, allowMissingColumns=True)
    # The window keeps the rows of a key together and in order: snapshots first, then its events.
    order = [F.col("_items").isNotNull(), F.col(event_date), F.col(event).asc_nulls_first()]
    both = both.withColumn("_row", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    kind = lambda c: events.schema[c].dataType.simpleString()
    schema = (
        f"{key} {kind(key)}, {event} {kind(event)}, {event_date} date, {item} string, {amount} int, {date} date, {value} int, "
        "_previous int, _place int, _values int, _repeats bigint"
    )
    ship_package(events.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Items()
        # Of the last key: its snapshots (item, day, value, repeats) and the last value of each item.
        known, last = np.zeros((4, 0), np.int64), {}
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.cumsum(batch["_row"].to_numpy() == 1)  # 0: the key that the batch before ended with
            row, (names, dates, values, repeats) = _elements(batch["_rows"])
            fresh = np.stack([items.encode(names), _days(dates), values.to_numpy().astype(np.int64), repeats.to_numpy()])
            owner = np.r_[np.zeros(known.shape[1], np.int64), keys[row]]
            snaps = np.concatenate([known, fresh], axis=1)
            at = (owner * _ITEM + snaps[0]) * _DAY + snaps[1] + _DAY // 2
            order = np.lexsort((snaps[2], at))
            at, snaps, owner = at[order], snaps[:, order], owner[order]
            if len(at):
                first = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (np.diff(snaps[2]) != 0)])
                total = np.add.reduceat(snaps[3], first)
                at, snaps, owner = at[first], snaps[:, first], owner[first]
                snaps[3] = total
            known = snaps[:, owner == keys[-1]]

            row, (names, amounts) = _elements(batch["_items"])
            number, amounts = items.encode(names), amounts.to_numpy(zero_copy_only=False)
            series = keys[row] * _ITEM + number
            order = np.lexsort((amounts, row, series))
            row, number, amounts, series = row[order], number[order], amounts[order], series[order]
            days = _days(batch[event_date])[row]
            low = np.searchsorted(at, series * _DAY + days + _DAY // 2, "right")
            found = np.flatnonzero(np.r_[at, -1][low] // _DAY == series)
            low = low[found]
            ties = np.searchsorted(at, at[low], "right") - low
            place = np.arange(ties.sum()) - np.repeat(np.cumsum(ties) - ties, ties)
            of, snap = np.repeat(found, ties), np.repeat(low, ties) + place
            value_of, series = snaps[2][snap], series[of]
            opens = np.r_[True, np.diff(series) != 0][: len(series)]
            previous, missing = np.r_[0, value_of[:-1]][: len(series)], opens.copy()
            for i in np.flatnonzero(opens & (series < _ITEM)):
                if int(series[i]) in last:
                    previous[i], missing[i] = last[int(series[i])], False
            if keys[-1] != 0:
                last = {}
            closes = np.r_[np.diff(series) != 0, True][: len(series)] & (series // _ITEM == keys[-1])
            last |= dict(zip((series[closes] % _ITEM).tolist(), value_of[closes].tolist()))
            if not len(of):
                continue
            rows = pa.array(row[of])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c].take(rows) for c in (key, event, event_date)),
                    items.decode(number[of]),
                    pa.array(amounts[of].astype(np.int32)),
                    pa.array(snaps[1][snap].astype(np.int32)).cast(pa.date32()),
                    pa.array(value_of.astype(np.int32)),
                    pa.array(previous.astype(np.int32), mask=missing),
                    pa.array(place.astype(np.int32)),
                    pa.array(np.repeat(ties, ties).astype(np.int32)),
                    pa.array(snaps[3][snap]),
                ],
                [key, event, event_date, item, amount, date, value, "_previous", "_place", "_values", "_repeats"],
            )

    return both.mapInArrow(run, schema)
