"""Audits and descriptive tables of the raw exports and of the observations.

These answer the questions a data team asks before trusting the models: how
dates parse, which keys repeat, which labels never match, how teams join and
leave the study, and where rows concentrate.  Shares divide by a total taken
as a scalar subquery, so no table is gathered into one partition to compute
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from progression.functions.dates import is_canonical_ymd, parse_ymd
from progression.functions.dates import ymd_sql as _ymd
from progression.operators.pack import partitions_for, shuffle_packed
from progression.plans.observations import (
    NEXT_SNAPSHOTS_SQL,
    OBSERVATIONS_SQL,
    DURATION,
    FORMATION,
    LEVEL,
    MATCH,
    MATCH_DATE,
    SERIES,
    SNAP_DATE,
    TEAM,
    next_snapshots,
)
from progression.sources.tables import typed_levels, typed_usage

MAX_GAP_DAYS = 6


def _total(df: DataFrame, col=None) -> F.Column:
    agg = F.count(F.lit(1)) if col is None else F.sum(col)
    return df.agg(agg).scalar()


def date_parse_audit(levels: DataFrame, usage: DataFrame) -> DataFrame:
    """Every distinct raw date text of both tables, how it parses, and its row count."""
    texts = levels.select(F.lit("levels").alias("source"), F.col("date").alias("raw_text")).unionByName(
        usage.select(F.lit("usage").alias("source"), F.col(MATCH_DATE).alias("raw_text"))
    )
    counts = texts.groupBy("source", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "source",
        "raw_text",
        parse_ymd("raw_text").alias("parsed_date"),
        is_canonical_ymd("raw_text", parse_ymd("raw_text")).alias("canonical"),
        "rows",
    )


def _exact_summary(values: DataFrame, name: str) -> DataFrame:
    """min, interpolated quartiles, mean, max and nulls of one numeric column.

    Exact quantiles come from the value histogram (one row per distinct
    value), so no group ever holds all the values; the cumulative counts run
    over the distinct values only.
    """
    v = F.col("v")
    hist = values.where(v.isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    cum = hist.withColumn("cum", F.sum("c").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)))
    n = values.where(v.isNotNull()).agg(F.count(F.lit(1))).scalar()
    nulls = values.where(v.isNull()).agg(F.count(F.lit(1))).scalar()
    aggs = [F.min("v").cast("double").alias("min"), F.max("v").cast("double").alias("max"),
            (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean")]
    for name_p, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = F.lit(1.0) + (n - F.lit(1)) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo = F.min(F.when(F.col("cum") >= lo, F.col("v")))
        v_hi = F.min(F.when(F.col("cum") >= hi, F.col("v")))
        aggs.append((v_lo + (pos - lo) * (v_hi - v_lo)).cast("double").alias(name_p))
    one = cum.agg(*aggs)
    return one.select(
        F.lit(name).alias("column"), "min", "q1", "median", "mean", "q3", "max", nulls.cast("bigint").alias("nulls")
    )


def level_column_summary(levels: DataFrame, usage: DataFrame) -> DataFrame:
    return _exact_summary(levels.select(F.col(LEVEL).alias("v")), "level").unionByName(
        _exact_summary(usage.select(F.col(DURATION).alias("v")), "duration")
    )


def snapshot_preview(levels: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` raw snapshot rows in a stated, repeatable order (a top-k)."""
    return levels.orderBy(
        F.col(TEAM).asc_nulls_first(),
        F.col("date").asc_nulls_first(),
        F.col(FORMATION).asc_nulls_first(),
        F.col(LEVEL).asc_nulls_first(),
    ).limit(n)


def usage_label_audit(levels: DataFrame, usage: DataFrame) -> DataFrame:
    """Usage formation labels that match no snapshot label exactly, with their play."""
    known = levels.select(FORMATION).where(F.col(FORMATION).isNotNull()).distinct()
    stray = usage.join(known, FORMATION, "left_anti")
    return stray.groupBy(FORMATION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(DURATION), F.lit(0)).cast("bigint").alias("minutes"),
        F.count_distinct(MATCH).alias("matches"),
    )


def formation_usage_share(usage: DataFrame) -> DataFrame:
    played = usage.where(F.col(DURATION) > 0)
    per = played.groupBy(FORMATION).agg(
        F.count(F.lit(1)).alias("periods"),
        F.sum(DURATION).cast("bigint").alias("minutes"),
        F.count_distinct(TEAM, MATCH).alias("matches"),
    )
    return per.withColumn("minute_share", F.col("minutes") / _total(played, DURATION))


def level_transition_counts(obs: DataFrame) -> DataFrame:
    return (
        obs.where(F.col("previous_level").isNotNull())
        .groupBy((F.col(DURATION) > 0).alias("played"), "previous_level", LEVEL)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def series_dates(obs: DataFrame) -> DataFrame:
    """Per series and snapshot date: highest level, longest play (0 if idle) and number of matches."""
    return obs.groupBy(*SERIES, SNAP_DATE).agg(
        F.max(LEVEL).alias("top"),
        F.max(DURATION).alias("played"),
        F.count_distinct(F.struct(MATCH, MATCH_DATE)).cast("int").alias("matches"),
    )


def level_decay_by_gap(obs: DataFrame) -> DataFrame:
    """Level changes of unplayed formations by the days and matches since the snapshot before."""
    dates = series_dates(obs)
    w = Window.partitionBy(*SERIES).orderBy(SNAP_DATE)
    steps = dates.withColumns(
        {"gap_days": F.datediff(SNAP_DATE, F.lag(SNAP_DATE).over(w)), "change": F.col("top") - F.lag("top").over(w)}
    )
    return steps.where(F.col("gap_days").isNotNull() & (F.col("played") == 0)).groupBy("gap_days", "matches").agg(
        F.count("*").alias("intervals"), F.avg("change").alias("mean_change"), F.count_if(F.col("change") < 0).alias("fallen")
    )


def extraction_calendar(levels: DataFrame) -> DataFrame:
    t = typed_levels(levels).where(F.col(SNAP_DATE).isNotNull())
    return t.groupBy(SNAP_DATE).agg(
        F.count_distinct(TEAM).alias("teams"), F.count(F.lit(1)).alias("rows")
    ).select(SNAP_DATE, F.date_format(SNAP_DATE, "EEEE").alias("weekday"), "teams", "rows")


def team_subscription_spans(levels: DataFrame) -> DataFrame:
    """Per team: first and last snapshot date, distinct dates, long gaps, largest gap."""
    days = typed_levels(levels).where(F.col(SNAP_DATE).isNotNull()).select(TEAM, SNAP_DATE).distinct()
    gap = F.datediff(F.col(SNAP_DATE), F.lag(SNAP_DATE).over(Window.partitionBy(TEAM).orderBy(SNAP_DATE)))
    return days.withColumn("_gap", gap).groupBy(TEAM).agg(
        F.min(SNAP_DATE).alias("first_date"),
        F.max(SNAP_DATE).alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("snapshot_days"),
        F.count_if(F.col("_gap") > MAX_GAP_DAYS).cast("int").alias("long_gaps"),
        F.max("_gap").alias("max_gap"),
    )


def snapshot_key_audit(levels: DataFrame) -> DataFrame:
    """Snapshot keys with several rows; the only shuffle moves each team's distinct rows, packed."""
    t = typed_levels(levels).where(F.col(SNAP_DATE).isNotNull())
    packed = shuffle_packed(t, TEAM, partitions_for(levels))
    per = packed.groupBy(TEAM, SNAP_DATE, FORMATION).agg(
        F.sum("_n").alias("rows"),
        F.count_distinct(LEVEL).cast("int").alias("distinct_levels"),
        F.min(LEVEL).alias("min_level"),
        F.max(LEVEL).alias("max_level"),
    ).where(F.col("rows") > 1)
    return per.select(
        TEAM, SNAP_DATE, FORMATION, "rows", "distinct_levels",
        (F.col("distinct_levels") > 1).alias("conflicting"), "min_level", "max_level",
    )


def tied_snapshot_matches(levels: DataFrame, usage: DataFrame) -> DataFrame:
    m = next_snapshots(levels, usage, once=True)
    return m.where(F.col("levels_attached") > 1).select(TEAM, MATCH, MATCH_DATE, FORMATION, SNAP_DATE, "levels_attached")


def observation_series_stats(obs: DataFrame) -> DataFrame:
    return obs.groupBy(TEAM, FORMATION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(MATCH).alias("matches"),
        F.min(SNAP_DATE).alias("first_date"),
        F.max(SNAP_DATE).alias("last_date"),
        F.sum(DURATION).cast("bigint").alias("minutes"),
        F.max(LEVEL).alias("max_level"),
    )


def busiest_teams(levels: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` team hashes with the most snapshot rows (ties by hash), with their share."""
    per = levels.groupBy(TEAM).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col(TEAM).asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        TEAM,
        "rows",
        (F.col("rows") / _total(levels)).alias("share"),
    )


# Rank accuracy of the approximate quantiles: 1 / 10000 of the row count.
QUANTILE_ACCURACY = 10_000


def level_quantiles_approx(levels: DataFrame) -> DataFrame:
    q = F.percentile_approx(LEVEL, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per = levels.where(F.col(FORMATION).isNotNull()).groupBy(FORMATION).agg(
        F.count(LEVEL).alias("rows"), q.alias("_q")
    )
    return per.select(
        FORMATION, "rows", F.col("_q")[0].cast("int").alias("q1"),
        F.col("_q")[1].cast("int").alias("median"), F.col("_q")[2].cast("int").alias("q3"),
    )


# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def distinct_teams_approx(usage: DataFrame) -> DataFrame:
    played = usage.where(F.col(DURATION) > 0)
    return played.groupBy(FORMATION).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(TEAM, DISTINCT_RSD).alias("teams_approx")
    )


# SQL statements of the expected results, for DuckDB over the raw tables.

DATE_PARSE_AUDIT_SQL = f"""
WITH t AS (
  SELECT 'levels' AS source, date AS raw_text FROM formation_levels
  UNION ALL SELECT 'usage', match_date FROM formation_use_periods
)
SELECT source, raw_text, {_ymd('raw_text')} AS parsed_date,
       COALESCE(raw_text = strftime({_ymd('raw_text')}, '%Y-%m-%d'), FALSE) AS canonical,
       COUNT(*) AS rows
FROM t GROUP BY source, raw_text
"""

LEVEL_COLUMN_SUMMARY_SQL = """
SELECT 'level' AS "column", MIN(level)::DOUBLE AS min, quantile_cont(level, 0.25) AS q1,
       quantile_cont(level, 0.5) AS median, AVG(level) AS mean, quantile_cont(level, 0.75) AS q3,
       MAX(level)::DOUBLE AS max, COUNT(*) - COUNT(level) AS nulls
FROM formation_levels
UNION ALL
SELECT 'duration', MIN(duration)::DOUBLE, quantile_cont(duration, 0.25), quantile_cont(duration, 0.5),
       AVG(duration), quantile_cont(duration, 0.75), MAX(duration)::DOUBLE, COUNT(*) - COUNT(duration)
FROM formation_use_periods
"""

SNAPSHOT_PREVIEW_SQL = """
SELECT * FROM formation_levels
ORDER BY team_id_hash NULLS FIRST, date NULLS FIRST, formation NULLS FIRST, level NULLS FIRST
LIMIT 6
"""

USAGE_LABEL_AUDIT_SQL = """
SELECT formation, COUNT(*) AS rows, COALESCE(SUM(duration), 0)::BIGINT AS minutes,
       COUNT(DISTINCT match_id_hash) AS matches
FROM formation_use_periods
WHERE formation NOT IN (SELECT formation FROM formation_levels WHERE formation IS NOT NULL)
GROUP BY formation
"""

FORMATION_USAGE_SHARE_SQL = """
WITH p AS (SELECT * FROM formation_use_periods WHERE duration > 0)
SELECT formation, COUNT(*) AS periods, SUM(duration)::BIGINT AS minutes,
       COUNT(DISTINCT CASE WHEN match_id_hash IS NOT NULL THEN (team_id_hash, match_id_hash) END) AS matches,
       SUM(duration) / (SELECT SUM(duration) FROM p) AS minute_share
FROM p GROUP BY formation
"""

LEVEL_TRANSITION_COUNTS_SQL = f"""
WITH o AS ({OBSERVATIONS_SQL})
SELECT duration > 0 AS played, previous_level, level, COUNT(*) AS rows
FROM o WHERE previous_level IS NOT NULL GROUP BY ALL
"""

LEVEL_DECAY_BY_GAP_SQL = f"""
WITH d AS (
  SELECT team_id_hash, formation, formation_date, MAX(level) AS top, MAX(duration) AS played,
         COUNT(DISTINCT COALESCE(match_id_hash, '?') || match_date)::INT AS matches
  FROM ({OBSERVATIONS_SQL}) GROUP BY ALL
),
s AS (
  SELECT *, formation_date - LAG(formation_date) OVER w AS gap_days, top - LAG(top) OVER w AS change
  FROM d WINDOW w AS (PARTITION BY team_id_hash, formation ORDER BY formation_date)
)
SELECT gap_days::INT AS gap_days, matches, COUNT(*) AS intervals, AVG(change) AS mean_change,
       COUNT(*) FILTER (change < 0) AS fallen
FROM s WHERE gap_days IS NOT NULL AND played = 0 GROUP BY gap_days, matches
"""

EXTRACTION_CALENDAR_SQL = f"""
WITH t AS (SELECT team_id_hash, {_ymd('date')} AS formation_date FROM formation_levels)
SELECT formation_date, dayname(formation_date) AS weekday, COUNT(DISTINCT team_id_hash) AS teams,
       COUNT(*) AS rows
FROM t WHERE formation_date IS NOT NULL GROUP BY formation_date
"""

TEAM_SUBSCRIPTION_SPANS_SQL = f"""
WITH d AS (
  SELECT DISTINCT team_id_hash, {_ymd('date')} AS formation_date FROM formation_levels
),
g AS (
  SELECT *, datediff('day', LAG(formation_date) OVER (PARTITION BY team_id_hash ORDER BY formation_date),
                     formation_date) AS gap
  FROM d WHERE formation_date IS NOT NULL
)
SELECT team_id_hash, MIN(formation_date) AS first_date, MAX(formation_date) AS last_date,
       COUNT(*)::INT AS snapshot_days, COUNT(*) FILTER (WHERE gap > 6)::INT AS long_gaps,
       MAX(gap)::INT AS max_gap
FROM g GROUP BY team_id_hash
"""

SNAPSHOT_KEY_AUDIT_SQL = f"""
WITH t AS (SELECT team_id_hash, {_ymd('date')} AS formation_date, formation, level FROM formation_levels)
SELECT team_id_hash, formation_date, formation, COUNT(*) AS rows,
       COUNT(DISTINCT level)::INT AS distinct_levels, COUNT(DISTINCT level) > 1 AS conflicting,
       MIN(level) AS min_level, MAX(level) AS max_level
FROM t WHERE formation_date IS NOT NULL
GROUP BY team_id_hash, formation_date, formation HAVING COUNT(*) > 1
"""

TIED_SNAPSHOT_MATCHES_SQL = f"""
WITH m AS ({NEXT_SNAPSHOTS_SQL})
SELECT team_id_hash, match_id_hash, match_date, formation, MIN(formation_date) AS formation_date,
       COUNT(DISTINCT level)::INT AS levels_attached
FROM m GROUP BY team_id_hash, match_id_hash, match_date, formation
HAVING COUNT(DISTINCT level) > 1
"""

OBSERVATION_SERIES_STATS_SQL = f"""
WITH o AS ({OBSERVATIONS_SQL})
SELECT team_id_hash, formation, COUNT(*) AS rows, COUNT(DISTINCT match_id_hash) AS matches,
       MIN(formation_date) AS first_date, MAX(formation_date) AS last_date,
       SUM(duration)::BIGINT AS minutes, MAX(level) AS max_level
FROM o GROUP BY team_id_hash, formation
"""

BUSIEST_TEAMS_SQL = """
WITH c AS (SELECT team_id_hash, COUNT(*) AS rows FROM formation_levels GROUP BY team_id_hash)
SELECT (ROW_NUMBER() OVER (ORDER BY rows DESC, team_id_hash))::INT AS rank, team_id_hash, rows,
       rows / (SELECT COUNT(*) FROM formation_levels) AS share
FROM c ORDER BY rows DESC, team_id_hash LIMIT 10
"""
