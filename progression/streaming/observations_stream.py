"""Streaming: maintain the observations table as usage and snapshot rows arrive.

Both raw tables are read as streams and unioned into one stream of tagged
rows.  Each micro-batch is merged into the observations table by
:class:`progression.streaming.incremental.ObservationsMerger`: only teams with
new rows are recomputed, which also covers late rows (a late snapshot can
change the alignment and the previous level of earlier matches).  A usage row
is aligned as soon as a snapshot strictly after its date has arrived.  The
query's checkpoint records which micro-batches were committed and the merger
records which were merged, so a restart neither skips nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progression.operators.stage import StageStore
from progression.sources.tables import LEVELS, USAGE, read_stream
from progression.streaming.incremental import ObservationsMerger

_TAGGED = ["_kind", "team_id_hash", "match_id_hash", "date", "formation", "value"]


def tagged_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    lv = read_stream(spark, data_dir, LEVELS, max_files).select(
        F.lit("levels").alias("_kind"), "team_id_hash", F.lit(None).cast("string").alias("match_id_hash"),
        "date", "formation", F.col("level").alias("value"),
    )
    us = read_stream(spark, data_dir, USAGE, max_files).select(
        F.lit("usage").alias("_kind"), "team_id_hash", "match_id_hash",
        F.col("match_date").alias("date"), "formation", F.col("duration").alias("value"),
    )
    return lv.unionByName(us)


def run_observations_stream(
    spark: SparkSession, data_dir: str, store: StageStore, max_files: int | None = None
) -> DataFrame:
    merger = ObservationsMerger(store)

    def merge(batch: DataFrame, batch_id: int) -> None:
        name = f"s{batch_id:06d}"
        if merger.is_merged(name):
            return
        levels = batch.where(F.col("_kind") == "levels").select(
            "team_id_hash", "date", "formation", F.col("value").alias("level")
        )
        usage = batch.where(F.col("_kind") == "usage").select(
            "team_id_hash", "match_id_hash", F.col("date").alias("match_date"), "formation",
            F.col("value").alias("duration"),
        )
        merger.merge(name, levels, usage)

    q = (
        tagged_stream(spark, data_dir, max_files)
        .writeStream.option("checkpointLocation", f"{store.run_dir}/observations_checkpoint")
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return merger.current()
