"""Repair of misspelt formation labels in the usage table, so that their play isn't lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progression.operators.densify import item_domain
from progression.operators.stage import StageStore
from progression.plans.observations import DURATION, FORMATION, MATCH, MATCH_DATE, TEAM, TYPED_USAGE_SQL
from progression.sources.tables import typed_usage


def repaired_labels(levels: DataFrame, usage: DataFrame) -> DataFrame:
    """Played usage with the known label that each given one means.

    A known label stays.  Another means the known label with the same digits in the
    same order, if there is exactly one; otherwise (or without digits) it is null.
    """
    digits = lambda label: F.regexp_replace(label, "[^0-9]", "")
    known = item_domain(levels, FORMATION).groupBy(digits(FORMATION).alias("_digits")).agg(
        F.collect_list(FORMATION).alias("_known")
    )
    raw, same = F.col("raw_formation"), F.col("_known")
    label = F.when(F.array_contains(same, raw), raw).when((F.size(same) == 1) & (F.col("_digits") != ""), same[0])
    given = typed_usage(usage).withColumnRenamed(FORMATION, "raw_formation").withColumn("_digits", digits("raw_formation"))
    return given.join(known, "_digits", "left").withColumn(FORMATION, label).select(
        TEAM, MATCH, MATCH_DATE, "raw_formation", FORMATION, DURATION,
        F.coalesce(F.col(FORMATION) != raw, F.lit(False)).alias("repaired"),
    )


def repair_usage_labels(levels: DataFrame, usage: DataFrame, store: StageStore) -> DataFrame:
    """Write the repaired usage and, apart from it, the rows beyond repair; returns both."""
    rows, known = repaired_labels(levels, usage), F.col(FORMATION).isNotNull()
    repaired = store.ensure("repaired_usage", lambda: rows.where(known))
    return repaired.unionByName(store.ensure("unknown_labels", lambda: rows.where(~known)))


# SQL statement of the expected result, for DuckDB over the raw tables.

REPAIR_USAGE_LABELS_SQL = f"""
WITH u AS ({TYPED_USAGE_SQL}),
k AS (SELECT DISTINCT formation, regexp_replace(formation, '[^0-9]', '', 'g') AS digits FROM formation_levels),
o AS (SELECT digits, MIN(formation) AS label FROM k WHERE digits <> '' GROUP BY digits HAVING COUNT(*) = 1),
r AS (
  SELECT u.*, COALESCE(k.formation, o.label) AS label
  FROM u LEFT JOIN k USING (formation) LEFT JOIN o ON o.digits = regexp_replace(u.formation, '[^0-9]', '', 'g')
)
SELECT team_id_hash, match_id_hash, match_date, formation AS raw_formation, label AS formation, duration,
       COALESCE(label <> formation, false) AS repaired
FROM r
"""
