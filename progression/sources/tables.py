"""Parquet readers for the raw snapshot, usage and archive tables.

Raw tables keep dates as text, exactly as the export writes them; the typed
views parse them with :func:`progression.functions.parse_ymd`.  Schemas are
declared so that ids are never inferred as numbers (``0012`` stays ``0012``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from progression.functions.dates import parse_ymd

LEVELS = "formation_levels"
USAGE = "formation_use_periods"
ARCHIVES = "export_archives"

LEVELS_SCHEMA = T.StructType(
    [
        T.StructField("team_id_hash", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("formation", T.StringType()),
        T.StructField("level", T.IntegerType()),
    ]
)

USAGE_SCHEMA = T.StructType(
    [
        T.StructField("team_id_hash", T.StringType()),
        T.StructField("match_id_hash", T.StringType()),
        T.StructField("match_date", T.StringType()),
        T.StructField("formation", T.StringType()),
        T.StructField("duration", T.IntegerType()),
    ]
)

ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

_SCHEMAS = {LEVELS: LEVELS_SCHEMA, USAGE: USAGE_SCHEMA, ARCHIVES: ARCHIVES_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = _SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    sc = spark.sparkContext
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` as a streaming source.

    A file stream watches a folder: a table stored as a folder of Parquet
    files is watched directly; a table stored as one file is read from its
    folder with a file-name filter, so new files of that name pattern stream in.
    """
    reader = spark.readStream.schema(_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def read_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw level snapshots: team_id_hash, date (text), formation, level."""
    return read_table(spark, data_dir, LEVELS)


def read_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw usage periods: team_id_hash, match_id_hash, match_date (text), formation, duration."""
    return read_table(spark, data_dir, USAGE)


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded export archives: archive_id, file_name, exported_at, content."""
    return read_table(spark, data_dir, ARCHIVES)


def typed_levels(levels: DataFrame) -> DataFrame:
    """Parse snapshot dates and rename ``date`` to ``formation_date``; keep every row."""
    return levels.select(
        "team_id_hash",
        parse_ymd("date").alias("formation_date"),
        "formation",
        F.col("level").cast("int").alias("level"),
    )


def typed_usage(usage: DataFrame, played_only: bool = True) -> DataFrame:
    """Parse match dates; by default keep only played periods (duration above 0).

    A duration of 0 marks a match that was not played (a forfeit); null
    durations are dropped with them.  Rows with an unparseable date are kept
    with a null ``match_date``.
    """
    out = usage.select(
        "team_id_hash",
        "match_id_hash",
        parse_ymd("match_date").alias("match_date"),
        "formation",
        F.col("duration").cast("int").alias("duration"),
    )
    if played_only:
        out = out.where(F.col("duration") > 0)
    return out
