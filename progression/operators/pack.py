"""Pack rows by a key before they are shuffled, and unpack them where they arrive.

A narrow table with few distinct texts is tiny in Parquet and many times larger as rows
in a shuffle.  Some hundred thousand rows at a time are therefore reduced to one row per key,
which holds the key's distinct other columns and how often each occurs.  Keys that take a large
share of those rows wait for the next ones, so a placeholder key leaves each task with little
more than its distinct rows, however many it has.  Memory is bounded and nothing spills.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progression.session import ship_package

#: Rows that one task of a partitioned table gets.  It sorts and groups them widened to matches, whose
#: rows are several times as large; with 2 million, a core with 250 MB spilled all of them twice.
TASK_ROWS = 500_000
#: Rows that are packed together, and the rows from which a key waits for more.
PACK_ROWS, FREQUENT = 400_000, 4_000


def partitions_for(df: DataFrame) -> int:
    """Partitions in which a task gets ``TASK_ROWS`` rows of ``df``; at least the session's number."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // TASK_ROWS))


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """A number per row, equal for equal values (null is one)."""
    return column.combine_chunks().dictionary_encode("encode").indices.to_numpy().astype(np.int64)


def _distinct(rows: pa.Table, key: str, count: str) -> tuple[pa.Table, np.ndarray]:
    """Distinct rows with their summed ``count``, those of a key together, and the first row of each key (and the end)."""
    row = keys = _codes(rows[key])
    for name in rows.column_names:
        if name not in (key, count):
            codes = _codes(rows[name])
            width = int(codes.max()) + 1
            if int(row.max() + 1) * width >= 1 << 62:
                row = np.unique(row, return_inverse=True)[1]
            row = row * width + codes
    order = np.argsort(row, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(row[order]) != 0])
    counts = np.add.reduceat(rows[count].to_numpy()[order], first)
    keys = keys[order[first]]
    out = rows.take(order[first])
    out = out.set_column(out.column_names.index(count), count, pa.array(counts))
    return out, np.r_[np.flatnonzero(np.r_[True, np.diff(keys) != 0]), len(keys)]


def shuffle_packed(df: DataFrame, key: str, partitions: int, count: str = "_n", unpack: bool = True) -> DataFrame:
    """Rows of ``df`` partitioned by ``key``, with how often they occur in ``count``.

    Equal rows may still come more than once; their counts add up to the repeats in ``df``.
    Without ``unpack``, they stay in the arrays ``_rows``.
    """
    rest = [c for c in df.columns if c != key]
    fields = ", ".join(f"`{c}`: {df.schema[c].dataType.simpleString()}" for c in rest)
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, _rows array<struct<{fields}, `{count}`: bigint>>"
    ship_package(df.sparkSession)

    def packed(rows: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
        parts = [rows[c].combine_chunks() for c in [*rest, count]]
        lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.StructArray.from_arrays(parts, [*rest, count]))
        return pa.RecordBatch.from_arrays([rows[key].combine_chunks().take(pa.array(ends[:-1])), lists], [key, "_rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            if batch.num_rows:
                size += batch.num_rows
                held.append(pa.Table.from_batches([batch]).select([key, *rest]).append_column(count, pa.array(np.ones(batch.num_rows, np.int64))))
            if size < PACK_ROWS:
                continue
            rows, ends = _distinct(pa.concat_tables(held), key, count)
            sizes = np.diff(ends)
            waits = np.repeat(sizes >= FREQUENT, sizes)
            if waits.sum() > PACK_ROWS // 2:
                waits[:] = False
            held, size = [rows.filter(pa.array(waits))], int(waits.sum())
            rows = rows.filter(pa.array(~waits))
            if rows.num_rows:
                sizes = sizes if not waits.any() else sizes[sizes < FREQUENT]
                yield packed(rows, np.r_[0, np.cumsum(sizes)])
        if size:
            yield packed(*_distinct(pa.concat_tables(held), key, count))

    rows = df.mapInArrow(run, schema).repartition(partitions, key)
    return rows.select(key, F.inline("_rows")) if unpack else rows
