"""Apply a function to blocks of rows that share a key, streaming through each partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progression.session import ship_package


#: Rows go to Python in batches of about this size, so that long texts and sets fit an executor.
BATCH_BYTES = 8 << 20


def map_arrow(df: DataFrame, run: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` for functions of this package, which executors may not have installed.

    Lowers the session's limit on the bytes of a batch.
    """
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def sum_matrices(df: DataFrame, width: int, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum of the matrices ``part(batch)``, ``width`` columns each, over all batches of ``df``.

    Each task adds up its own and Spark adds the tasks, so only one matrix reaches
    the driver.  Without rows it has none.
    """

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "row": pa.array(total.tolist(), pa.list_(pa.float64()))})

    parts = map_arrow(df, run, "i int, row array<double>")
    sums = parts.groupBy("i").agg(F.array(*[F.sum(F.col("row")[j]) for j in range(width)]).alias("row"))
    return np.array([r["row"] for r in sorted(sums.collect(), key=lambda r: r["i"])]).reshape(-1, width)


def whole_blocks(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete blocks from batches sorted by ``key``, with each block's bounds."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        keys = table[key].to_numpy()
        last = int(np.argmax(keys == keys[-1]))
        if last:
            yield _bounded(table.slice(0, last), keys[:last])
        held = table.slice(last)
    if held is not None:
        yield _bounded(held, held[key].to_numpy())


def _bounded(table: pa.Table, keys: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    return table.combine_chunks(), np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])


def map_blocks(
    df: DataFrame, key: str, fn: Callable[[pa.Table, np.ndarray], dict], schema: str
) -> DataFrame:
    """``fn(table, bounds)`` over all blocks of equal ``key`` (a non-null long).

    A call gets many small blocks at once, so that their number costs little.
    Memory is bounded by the largest block: callers split theirs beforehand.
    """

    def run(batches):
        for table, bounds in whole_blocks(batches, key):
            out = fn(table, bounds)
            if out and len(next(iter(out.values()))):
                yield pa.RecordBatch.from_pydict(out)

    return map_arrow(df.repartition(key).sortWithinPartitions(key), run, schema)


def bounded_blocks(rows: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """``rows`` with a long ``block``: rows of equal ``key``, dealt over several blocks if over ``most``.

    Which members of a large key meet depends on the key, so members of several
    shared large keys meet others in each.
    """
    large = rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).where(F.col("_n") > most)
    parts = F.ceil(F.coalesce("_n", F.lit(1)) / most)
    block = F.xxhash64(key, F.pmod(F.xxhash64(member, key), parts))
    return rows.join(large, F.col(key) == F.col("_key"), "left").withColumn("block", block).drop("_key", "_n")
