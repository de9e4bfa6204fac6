"""Incremental maintenance of the observations table.

New extractions arrive twice a week.  Rather than rebuilding observations from
scratch, each batch of raw rows is merged.  Three Parquet tables lie in folders by
team bucket, and a batch reads and writes only the buckets of its own teams:

1. the batch's raw snapshot and usage rows are added to those of earlier batches (equal
   snapshots as one row with their number);
2. an observation of a team depends only on that team's usage and snapshots (and on
   the set of known formations), so the observations of the touched buckets are
   computed again from all raw rows of those buckets, previous_level included;
3. they replace the same buckets of the observations table (dynamic partition
   overwrite).  A new formation label changes the domain, and so every bucket.

Every write replaces the folders that the same batch would write again, and a batch is
marked as merged after its last one.  A restart therefore repeats the batch that was
cut off, and a merged batch is never merged twice.  Raw rows are only ever added, so no
bucket loses its last observation.  The final table equals a full rebuild over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from progression.functions.dates import parse_ymd
from progression.operators.densify import item_domain
from progression.operators.pack import TASK_ROWS, shuffle_packed
from progression.operators.stage import StageStore, unsorted_writes
from progression.plans.observations import FORMATION, OBS_COLUMNS, TEAM, observations
from progression.sources.tables import LEVELS_SCHEMA, USAGE_SCHEMA

_BATCH, _BUCKET, _COPIES = "_batch", "_bucket", "_copies"
_FOLDERS = {_BATCH: T.StringType(), _BUCKET: T.IntegerType()}
_OBSERVATION_TYPES = {"match_date": T.DateType(), "formation_date": T.DateType()} | dict.fromkeys(
    ["duration", "level", "datediff", "previous_level"], T.IntegerType()
)
_OBSERVATIONS_SCHEMA = T.StructType([T.StructField(c, _OBSERVATION_TYPES.get(c, T.StringType())) for c in OBS_COLUMNS])
_PACKED_SCHEMA = T.StructType([*LEVELS_SCHEMA, T.StructField(_COPIES, T.LongType())])
_LABELS_SCHEMA = T.StructType([T.StructField(FORMATION, T.StringType())])


class ObservationsMerger:
    """Merge batches of raw snapshot and usage rows into an observations table.

    ``buckets`` is how many parts the teams are split into; it stays the same for all
    batches of one run folder.
    """

    def __init__(self, store: StageStore, buckets: int = 32):
        self.store = store
        self.spark = store.spark
        self.buckets = buckets

    def is_merged(self, batch_id: str) -> bool:
        return self.store.done(f"merged_{batch_id}")

    def _read(self, table: str, schema: T.StructType, *folders: str) -> DataFrame:
        fields = [*schema, *(T.StructField(f, _FOLDERS[f]) for f in folders)]
        return self.spark.read.schema(T.StructType(fields)).parquet(self.store.path(table))

    def _replace(self, table: str, df: DataFrame, *folders: str) -> None:
        """Put ``df`` in the place of those folders of ``table`` that it has rows for."""
        with unsorted_writes(df.sparkSession):
            writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*folders).parquet(self.store.path(table))

    def _bucketed(self, df: DataFrame) -> DataFrame:
        """``df`` with its bucket.

        Rows dealt by team over a multiple of ``buckets`` partitions, as Spark deals them, have one
        bucket per partition: they are written where they lie.
        """
        return df.withColumn(_BUCKET, F.pmod(F.hash(TEAM), F.lit(self.buckets)))

    def current(self) -> DataFrame:
        """The observations after the last merged batch.

        The next merge replaces files of this table, so write or collect what has to stay.
        """
        return self._read("observations", _OBSERVATIONS_SCHEMA, _BUCKET).select(*OBS_COLUMNS)

    def merge(self, batch_id: str, levels: DataFrame, usage: DataFrame) -> DataFrame:
        """Merge one batch of raw rows (raw schemas, dates as text); returns the table."""
        if self.is_merged(batch_id):
            return self.current()
        own = F.col(_BATCH) == batch_id
        parts = self.buckets * -(-int(self.spark.conf.get("spark.sql.shuffle.partitions")) // self.buckets)
        raw = {
            "raw_levels": (shuffle_packed(levels.select(*LEVELS_SCHEMA.names), TEAM, parts, _COPIES), _PACKED_SCHEMA),
            "raw_usage": (usage.select(*USAGE_SCHEMA.names).repartition(parts, TEAM), USAGE_SCHEMA),
        }
        for table, (rows, _) in raw.items():
            self._replace(table, self._bucketed(rows).withColumn(_BATCH, F.lit(batch_id)), _BATCH, _BUCKET)
        all_levels, all_usage = (self._read(table, schema, _BATCH, _BUCKET) for table, (_, schema) in raw.items())

        brought = item_domain(all_levels.where(own), FORMATION).withColumn(_BATCH, F.lit(batch_id))
        self._replace("labels", brought, _BATCH)
        labels = self._read("labels", _LABELS_SCHEMA, _BATCH)
        touched = list(range(self.buckets))
        if labels.where(own).join(labels.where(~own), FORMATION, "left_anti").isEmpty():
            numbers = all_levels.where(own).select(_BUCKET).union(all_usage.where(own).select(_BUCKET)).distinct()
            touched = sorted(r[0] for r in numbers.collect())  # at most one number per bucket

        mine = F.col(_BUCKET).isin(touched)
        per_bucket = -(-all_levels.where(mine).count() // (TASK_ROWS * max(len(touched), 1)))
        domain = labels.select(FORMATION).distinct()
        fresh = observations(all_levels.where(mine), all_usage.where(mine), domain, self.buckets * max(per_bucket, 1))
        self._replace("observations", self._bucketed(fresh), _BUCKET)
        self.store.write(f"merged_{batch_id}", self.spark.createDataFrame([(b,) for b in touched], "bucket int"))
        return self.current()


# Date that splits the incremental demonstration into its two batches.
FIRST_BATCH_END = "2022-03-01"


def observations_incremental(levels: DataFrame, usage: DataFrame, store: StageStore) -> DataFrame:
    """Observations maintained over two batches: rows dated up to 2022-03-01, then the rest.

    The second batch holds later rows, late rows and rows whose date does not
    parse.  The result equals the observations of both tables whole.
    """
    cut = F.lit(FIRST_BATCH_END).cast("date")
    early_l = parse_ymd("date") <= cut
    early_u = parse_ymd("match_date") <= cut
    merger = ObservationsMerger(store)
    merger.merge("b0001", levels.where(early_l), usage.where(early_u))
    return merger.merge(
        "b0002",
        levels.where(~F.coalesce(early_l, F.lit(False))),
        usage.where(~F.coalesce(early_u, F.lit(False))),
    )
