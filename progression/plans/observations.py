"""Observations: every played match aligned with the next level snapshot.

Pipeline (one shuffle of each table for the whole alignment):

1. type both tables; keep played usage (duration above 0) with a known date,
   without exact repeats (the final de-duplication would remove them anyway);
2. densify: every played match gets a row for every known formation (the
   distinct formation labels of the snapshot table), 0 minutes where unused;
3. forward as-of join on (team, formation): the snapshot(s) on the earliest
   date strictly after the match; same-day snapshots never match because the
   extraction runs before the matches of that day;
4. ``previous_level``: the level of the preceding observation of the series.

Both tables are shuffled once, by team; matches are widened after that, and steps 3
and 4 are one pass over each team's snapshots and matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from progression.functions.dates import parse_ymd
from progression.functions.dates import ymd_sql as _ymd
from progression.operators.asof import asof_forward
from progression.operators.densify import densify, events_with_items, item_domain
from progression.operators.pack import partitions_for
from progression.sources.tables import typed_levels, typed_usage

TEAM = "team_id_hash"
MATCH = "match_id_hash"
MATCH_DATE = "match_date"
FORMATION = "formation"
DURATION = "duration"
SNAP_DATE = "formation_date"
LEVEL = "level"

SERIES = [TEAM, FORMATION]
MATCH_KEYS = [TEAM, MATCH, MATCH_DATE]
OBS_COLUMNS = [TEAM, MATCH, MATCH_DATE, FORMATION, DURATION, SNAP_DATE, LEVEL, "datediff", "previous_level"]


def series_order() -> list:
    """Total order of the rows of one series (ties of snapshot date broken fully)."""
    return [
        F.col(SNAP_DATE).asc(),
        F.col(MATCH_DATE).asc(),
        F.col(MATCH).asc_nulls_first(),
        F.col(DURATION).asc(),
        F.col(LEVEL).asc(),
    ]


def series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy(*series_order())


def formation_domain(levels: DataFrame) -> DataFrame:
    """Known formations: distinct labels of the snapshot table (exact text)."""
    return item_domain(levels, FORMATION)


def formation_domain_table(levels: DataFrame) -> DataFrame:
    """One row per known formation with its snapshot row and team counts."""
    return (
        levels.where(F.col(FORMATION).isNotNull())
        .groupBy(FORMATION)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(TEAM).alias("teams"))
    )


def played_matches(usage: DataFrame) -> DataFrame:
    """Distinct played matches per team with periods, minutes and formations."""
    return (
        typed_usage(usage)
        .groupBy(*MATCH_KEYS)
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.sum(DURATION).cast("bigint").alias("minutes"),
            F.countDistinct(FORMATION).cast("int").alias("formations"),
        )
    )


def densified_usage(levels: DataFrame, usage: DataFrame, domain: DataFrame | None = None) -> DataFrame:
    """Every played match x every known formation; repeats kept, 0 where unused.

    Null match ids and dates are values here (a match key may contain nulls).
    """
    dom = formation_domain(levels) if domain is None else domain
    return densify(typed_usage(usage), MATCH_KEYS, FORMATION, DURATION, dom)


def snapshots(levels: DataFrame) -> DataFrame:
    """Usable snapshots: typed, with a known date and level."""
    return typed_levels(levels).where(F.col(SNAP_DATE).isNotNull() & F.col(LEVEL).isNotNull())


def next_snapshots(levels: DataFrame, usage: DataFrame, once: bool = False) -> DataFrame:
    """Each played usage row (repeats kept) with the snapshot(s) on the nearest later date.

    With ``once``, every match and formation comes once, with the lowest level of that date
    and the number of distinct ones in ``levels_attached``.
    """
    played = typed_usage(usage).where(F.col(MATCH_DATE).isNotNull())
    parts = partitions_for(levels)
    period = F.struct(FORMATION, DURATION)
    if once:
        played = played.repartition(parts, TEAM).select(*MATCH_KEYS, FORMATION, F.lit(0).alias(DURATION)).distinct()
        events = played.select(*MATCH_KEYS, F.array(period).alias("_items"))
        return _aligned(events, snapshots(levels), parts).where("_place = 0").withColumnRenamed("_values", "levels_attached")
    events = played.select(*MATCH_KEYS, F.array(period).alias("_items")).repartition(parts, TEAM)
    out = _aligned(events, snapshots(levels), parts).withColumn("_", F.explode(F.array_repeat(F.lit(0), F.col("_repeats").cast("int"))))
    return out.select(*MATCH_KEYS, FORMATION, DURATION, SNAP_DATE, LEVEL, F.datediff(SNAP_DATE, MATCH_DATE).alias("datediff"))


def _aligned(events: DataFrame, snaps: DataFrame, partitions: int) -> DataFrame:
    return asof_forward(events, snaps, TEAM, MATCH, MATCH_DATE, FORMATION, DURATION, SNAP_DATE, LEVEL, partitions)


def observations(
    levels: DataFrame, usage: DataFrame, domain: DataFrame | None = None, partitions: int | None = None
) -> DataFrame:
    """The observations table (columns :data:`OBS_COLUMNS`) from the raw tables, partitioned by team."""
    dom = formation_domain(levels) if domain is None else domain
    return observations_typed(typed_levels(levels), typed_usage(usage), dom, partitions)


def widened_matches(played: DataFrame, domain: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every match with its distinct periods in known formations, and 0 minutes in each of the others.

    The result stays partitioned by team: rows are shuffled as they come and widened after that.
    """
    return densify(played, MATCH_KEYS, FORMATION, DURATION, domain, repeats=False, by=[TEAM], partitions=partitions)


def observations_typed(
    snaps: DataFrame, played: DataFrame, domain: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Observations from typed snapshots (team, formation_date, formation, level)
    and typed played usage (team, match, match_date, formation, duration > 0).

    Both tables are shuffled once, by team and before any match is widened.  Matches reach
    the as-of join as one row each, with their periods and the unused formations in an array.
    """
    usable = snaps.where(F.col(SNAP_DATE).isNotNull() & F.col(LEVEL).isNotNull())
    parts = partitions or partitions_for(snaps)
    matches = events_with_items(
        played.where(F.col(MATCH_DATE).isNotNull()), MATCH_KEYS, FORMATION, DURATION, domain, repeats=False, by=[TEAM], partitions=parts
    )
    return _aligned(matches, usable, parts).select(
        *MATCH_KEYS, FORMATION, DURATION, SNAP_DATE, LEVEL,
        F.datediff(SNAP_DATE, MATCH_DATE).alias("datediff"),
        F.col("_previous").alias("previous_level"),
    )


def ignored_snapshots(levels: DataFrame) -> DataFrame:
    """Number of snapshot rows left out of the alignment because their date or level is null.

    Rows are counted per date text first, so that each text is parsed once and not once a row.
    """
    texts = levels.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), F.count(LEVEL).alias("with_level"))
    ignored = F.when(parse_ymd("date").isNull(), F.col("rows")).otherwise(F.col("rows") - F.col("with_level"))
    return texts.agg(F.coalesce(F.sum(ignored), F.lit(0)).alias("rows"))


def ignored_snapshot_count(levels: DataFrame) -> int:
    return ignored_snapshots(levels).first()[0]


# SQL statements of the expected results, for DuckDB over the raw tables.

TYPED_LEVELS_SQL = f"""
SELECT team_id_hash, {_ymd('date')} AS formation_date, formation, level
FROM formation_levels
"""

TYPED_USAGE_SQL = f"""
SELECT team_id_hash, match_id_hash, {_ymd('match_date')} AS match_date, formation, duration
FROM formation_use_periods WHERE duration > 0
"""

FORMATION_DOMAIN_SQL = """
SELECT formation, COUNT(*) AS rows, COUNT(DISTINCT team_id_hash) AS teams
FROM formation_levels WHERE formation IS NOT NULL GROUP BY formation
"""

PLAYED_MATCHES_SQL = f"""
WITH fu AS ({TYPED_USAGE_SQL})
SELECT team_id_hash, match_id_hash, match_date, COUNT(*) AS periods,
       SUM(duration)::BIGINT AS minutes, COUNT(DISTINCT formation)::INT AS formations
FROM fu GROUP BY ALL
"""

_DENSIFY_CTES = """
dom AS (SELECT DISTINCT formation FROM formation_levels WHERE formation IS NOT NULL),
m AS (SELECT DISTINCT team_id_hash, match_id_hash, match_date FROM fu),
g AS (SELECT m.*, dom.formation FROM m CROSS JOIN dom),
dens AS (
  SELECT g.team_id_hash, g.match_id_hash, g.match_date, g.formation, COALESCE(u.duration, 0) AS duration
  FROM g LEFT JOIN fu u
    ON g.team_id_hash IS NOT DISTINCT FROM u.team_id_hash
   AND g.match_id_hash IS NOT DISTINCT FROM u.match_id_hash
   AND g.match_date IS NOT DISTINCT FROM u.match_date
   AND g.formation = u.formation
)"""

DENSIFIED_USAGE_SQL = f"""
WITH fu AS ({TYPED_USAGE_SQL}),{_DENSIFY_CTES}
SELECT * FROM dens
"""

NEXT_SNAPSHOTS_SQL = f"""
WITH fu AS ({TYPED_USAGE_SQL}),
fe AS (SELECT * FROM ({TYPED_LEVELS_SQL}) WHERE formation_date IS NOT NULL AND level IS NOT NULL),
u AS (SELECT *, row_number() OVER () AS _rid FROM fu WHERE match_date IS NOT NULL),
j AS (
  SELECT u.*, fe.formation_date, fe.level
  FROM u JOIN fe ON u.team_id_hash IS NOT DISTINCT FROM fe.team_id_hash
                AND u.formation IS NOT DISTINCT FROM fe.formation
  WHERE fe.formation_date > u.match_date
),
n AS (SELECT *, MIN(formation_date) OVER (PARTITION BY _rid) AS _first FROM j),
d AS (SELECT * FROM n WHERE formation_date = _first)
SELECT team_id_hash, match_id_hash, match_date, formation, duration, formation_date, level,
       datediff('day', match_date, formation_date)::INT AS datediff
FROM d
"""

OBSERVATIONS_SQL = f"""
WITH fu AS ({TYPED_USAGE_SQL}),
fe AS (SELECT * FROM ({TYPED_LEVELS_SQL}) WHERE formation_date IS NOT NULL AND level IS NOT NULL),
{_DENSIFY_CTES},
j AS (
  SELECT d.*, fe.formation_date, fe.level
  FROM dens d JOIN fe ON d.team_id_hash IS NOT DISTINCT FROM fe.team_id_hash
                     AND d.formation IS NOT DISTINCT FROM fe.formation
  WHERE fe.formation_date > d.match_date
),
n AS (
  SELECT *, MIN(formation_date) OVER (
      PARTITION BY team_id_hash, match_id_hash, match_date, formation) AS _first
  FROM j
),
o AS (
  SELECT DISTINCT team_id_hash, match_id_hash, match_date, formation, duration, formation_date, level,
         datediff('day', match_date, formation_date)::INT AS datediff
  FROM n WHERE formation_date = _first
)
SELECT *, LAG(level) OVER (
    PARTITION BY team_id_hash, formation
    ORDER BY formation_date, match_date, match_id_hash NULLS FIRST, duration, level) AS previous_level
FROM o
"""
