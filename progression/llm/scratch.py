"""Tables that a job writes to cut its lineage, in the session's shared checkpoint folder."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from progression.operators.stage import new_run_dir


class Scratch:
    """One job's own folder under ``spark.checkpoint.dir``.

    A kept table is read back from storage that every executor reaches, so an
    executor lost later costs a read and never repeats the steps before it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self._names = itertools.count()

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/t{next(self._names)}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
