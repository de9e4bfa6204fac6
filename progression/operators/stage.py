"""Stage tables: where jobs write their intermediate and final tables.

A job writes each stage as Parquet under a *run folder*, then writes a small
completion marker next to it.  A stage counts as finished only when its marker
exists, so a job stopped halfway (whose Parquet output may be partial) redoes
that stage on restart while finished stages are read back instead of being
recomputed.  Writing a stage also cuts the lineage, so executor loss after the
write never re-runs earlier stages.

A stage can be written in buckets of a column.  It is then also a table of the session's
catalog, with its files in the run folder, so that Spark knows where the rows of a key lie
and groups or sorts them by that column without a shuffle.

Run folders live under the session's checkpoint directory
(``spark.checkpoint.dir``), the shared folder that a cluster configures for
exactly this purpose.  Nothing here deletes files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARKER_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("info", T.StringType()),
    ]
)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not conf_dir:
            raise ValueError(
                "no checkpoint directory: set spark.checkpoint.dir to a folder that "
                "every executor can reach (for example on HDFS or object storage)"
            )
        sc.setCheckpointDir(conf_dir)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Write folders or buckets without sorting each task's rows by them first.

    For rows that are already dealt so that a task holds few of them.  A task with more
    than four sorts the rest.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, "4")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class StageStore:
    """Parquet stage tables with completion markers under one run folder."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")

    def path(self, stage: str) -> str:
        return f"{self.run_dir}/{stage}"

    def _marker(self, stage: str) -> str:
        return f"{self.run_dir}/_done/{stage}"

    def marker(self, stage: str) -> dict | None:
        """The completion record of ``stage``, or None when it has not finished."""
        try:
            rows = self.spark.read.schema(_MARKER_SCHEMA).json(self._marker(stage)).collect()
        except AnalysisException:
            return None
        if not rows:
            return None
        r = rows[0]
        return {"stage": r["stage"], "rows": r["rows"], "info": json.loads(r["info"] or "{}")}

    def done(self, stage: str) -> bool:
        return self.marker(stage) is not None

    def _table(self, stage: str) -> str:
        return f"stage_{uuid.uuid5(uuid.NAMESPACE_URL, self.path(stage)).hex}"

    def read(self, stage: str) -> DataFrame:
        buckets = ((self.marker(stage) or {}).get("info") or {}).get("buckets")
        if not buckets:
            return self.spark.read.parquet(self.path(stage))
        if not self.spark.catalog.tableExists(self._table(stage)):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(self.path(stage)).schema)
            self.spark.sql(
                f"CREATE TABLE {self._table(stage)} ({columns}) USING parquet "
                f"CLUSTERED BY (`{buckets['by']}`) INTO {buckets['number']} BUCKETS LOCATION '{self.path(stage)}'"
            )
        return self.spark.table(self._table(stage))

    def write(
        self,
        stage: str,
        df: DataFrame,
        info: dict | None = None,
        by: list[str] | None = None,
        buckets: tuple[int, str] | None = None,
    ) -> DataFrame:
        """Write ``df``, record its row count, return it read back.

        It lies in a folder per value of ``by``, or in a number of ``buckets`` of a column.
        """
        writer = df.write.mode("overwrite")
        if buckets:
            number, column = buckets
            with unsorted_writes(df.sparkSession):
                writer.bucketBy(number, column).option("path", self.path(stage)).format("parquet").saveAsTable(self._table(stage))
            out = self.spark.table(self._table(stage))
            info = {**(info or {}), "buckets": {"number": number, "by": column}}
        else:
            writer.partitionBy(by or []).parquet(self.path(stage))
            out = self.spark.read.schema(df.schema).parquet(self.path(stage))
        rows = out.count()
        self.spark.createDataFrame(
            [(stage, rows, json.dumps(info or {}))], _MARKER_SCHEMA
        ).coalesce(1).write.mode("overwrite").json(self._marker(stage))
        return out

    def ensure(
        self,
        stage: str,
        build: Callable[[], DataFrame],
        info: Callable[[], dict] | None = None,
        by: list[str] | None = None,
        buckets: tuple[int, str] | None = None,
    ) -> DataFrame:
        """Read a finished stage, or build, write and mark it."""
        if self.done(stage):
            return self.read(stage)
        df = build()
        return self.write(stage, df, info() if info else None, by, buckets)

    def counts(self, stages: list[str]) -> DataFrame:
        """Row counts recorded for the finished stages among ``stages``."""
        rows = []
        for i, s in enumerate(stages, start=1):
            m = self.marker(s)
            if m is not None:
                rows.append((i, s, m["rows"]))
        return self.spark.createDataFrame(rows, "stage_no int, stage string, rows bigint")
