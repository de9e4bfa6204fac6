"""Streaming: the latest known level per team and formation.

Snapshot rows are read as a stream.  Each batch is reduced to its latest snapshot
date per (team, formation), with the lowest and highest level and the number of
rows on that date, and written to a log; the table merges the log the same way.
Rows are shuffled once, packed by team, so a key with very many rows is no
burden, and late rows count as soon as they arrive.  A batch that is repeated
after a stop replaces its own part of the log, so no row counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progression.functions.dates import parse_ymd, ymd_sql
from progression.operators.pack import partitions_for, shuffle_packed
from progression.sources.tables import LEVELS, read_stream

KEYS = ["team_id_hash", "formation"]


def latest_levels(parts: DataFrame) -> DataFrame:
    """Merge rows (team, formation, latest_date, min_level, max_level, rows_on_latest) to one a key."""
    per_date = parts.groupBy(*KEYS, "latest_date").agg(
        F.min("min_level").alias("min_level"),
        F.max("max_level").alias("max_level"),
        F.sum("rows_on_latest").alias("rows_on_latest"),
    )
    newest = F.max_by(F.struct("latest_date", "min_level", "max_level", "rows_on_latest"), "latest_date")
    return per_date.groupBy(*KEYS).agg(newest.alias("s")).select(*KEYS, "s.*")


def single_snapshots(levels: DataFrame) -> DataFrame:
    """Raw snapshot rows in the form that ``latest_levels`` merges; rows without date or level are left out."""
    level = F.col("level").cast("int")
    return levels.select(
        *KEYS,
        parse_ymd("date").alias("latest_date"),
        level.alias("min_level"),
        level.alias("max_level"),
        F.lit(1).cast("long").alias("rows_on_latest"),
    ).where("latest_date is not null and min_level is not null")


def packed_snapshots(snapshots: DataFrame) -> DataFrame:
    """``single_snapshots`` partitioned by team, equal ones mostly in one row; they merge without another shuffle."""
    rows = snapshots.select(*KEYS, "latest_date", "min_level")
    packed = shuffle_packed(rows, KEYS[0], partitions_for(snapshots), count="rows_on_latest")
    return packed.withColumn("max_level", F.col("min_level"))


def run_latest_level_stream(spark: SparkSession, data_dir: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Run the stream over what is available now; return the latest-level table."""
    log = f"{run_dir}/latest_level_log"

    def write(batch: DataFrame, batch_id: int) -> None:
        latest_levels(packed_snapshots(batch)).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    q = (
        single_snapshots(read_stream(spark, data_dir, LEVELS, max_files))
        .writeStream.option("checkpointLocation", f"{run_dir}/latest_level_checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return latest_levels(spark.read.parquet(log))


# SQL statement of the expected final table, for DuckDB over the raw snapshot table.

LATEST_LEVEL_SQL = f"""
WITH t AS (
  SELECT team_id_hash, formation, {ymd_sql('date')} AS formation_date, level FROM formation_levels
),
u AS (SELECT * FROM t WHERE formation_date IS NOT NULL AND level IS NOT NULL),
m AS (SELECT team_id_hash, formation, MAX(formation_date) AS latest_date FROM u GROUP BY ALL)
SELECT u.team_id_hash, u.formation, m.latest_date, MIN(u.level) AS min_level, MAX(u.level) AS max_level,
       COUNT(*) AS rows_on_latest
FROM u JOIN m ON u.team_id_hash = m.team_id_hash AND u.formation = m.formation
             AND u.formation_date = m.latest_date
GROUP BY ALL
"""
