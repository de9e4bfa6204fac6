"""Cohort selection and the two data-quality rules.

A series is one (team, formation).  The cohort holds series that "start from
scratch": the entry date is the earliest snapshot date of an observation whose
previous level is 3 and whose level is above 3.  Rows before the entry are
trimmed.  Two rules then remove whole series:

* gap rule: a gap of more than 6 days between consecutive snapshot dates after
  the entry means the team left the study and came back (6 days pass);
* rise rule: a rise to level 4 or more without play (duration 0) cannot be
  explained by the models (a rise from 2 to 3 is allowed).

Every step is a window over the series key, so on an input already hash
partitioned by (team, formation) the whole cohort costs one shuffle at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from progression.plans.observations import (
    OBSERVATIONS_SQL,
    DURATION,
    LEVEL,
    OBS_COLUMNS,
    SERIES,
    SNAP_DATE,
    series_window,
)

MAX_GAP_DAYS = 6
ENTRY_LEVEL = 3
RISE_MIN_LEVEL = 4
FOCUSED_COLUMNS = OBS_COLUMNS + ["days_since_last_update"]


def _entry_condition() -> F.Column:
    return (F.col("previous_level") == ENTRY_LEVEL) & (F.col(LEVEL) > ENTRY_LEVEL)


def cohort_entry(obs: DataFrame) -> DataFrame:
    """(team, formation, min_formation_date) of every series with an entry."""
    return (
        obs.where(_entry_condition())
        .groupBy(*SERIES)
        .agg(F.min(SNAP_DATE).alias("min_formation_date"))
    )


def _with_entry(obs: DataFrame) -> DataFrame:
    entry = F.min(F.when(_entry_condition(), F.col(SNAP_DATE))).over(Window.partitionBy(*SERIES))
    return obs.withColumn("_entry", entry)


def cohort_trim(obs: DataFrame) -> DataFrame:
    """Observations of cohort series from their entry date on (inclusive)."""
    return _with_entry(obs).where(F.col(SNAP_DATE) >= F.col("_entry")).select(*OBS_COLUMNS)


def with_gap_days(trimmed: DataFrame) -> DataFrame:
    """Add days since the previous row's snapshot date within the series."""
    gap = F.datediff(F.col(SNAP_DATE), F.lag(SNAP_DATE).over(series_window()))
    return trimmed.withColumn("days_since_last_update", gap)


def _rise_condition() -> F.Column:
    return (
        (F.col(DURATION) == 0)
        & (F.col(LEVEL) > F.col("previous_level"))
        & (F.col(LEVEL) >= RISE_MIN_LEVEL)
    )


def _flag_series(gaps: DataFrame, within: F.Column | None = None) -> DataFrame:
    """Per series: its largest gap and its number of unexplained rises (among ``within`` rows)."""
    w = Window.partitionBy(*SERIES)
    rise = _rise_condition() if within is None else (_rise_condition() & within)
    return gaps.withColumns(
        {
            "_max_gap": F.max("days_since_last_update").over(w),
            "_rises": F.sum(F.when(rise, 1).otherwise(0)).over(w),
        }
    ).withColumn("_bad_gap", F.coalesce(F.col("_max_gap") > MAX_GAP_DAYS, F.lit(False)))


def gap_days(obs: DataFrame) -> DataFrame:
    return with_gap_days(cohort_trim(obs))


def gap_violations(obs: DataFrame) -> DataFrame:
    """Cohort series with a gap above the limit, with their largest gap."""
    return (
        gap_days(obs)
        .groupBy(*SERIES)
        .agg(F.max("days_since_last_update").alias("max_gap"))
        .where(F.col("max_gap") > MAX_GAP_DAYS)
    )


def unexplained_rises(obs: DataFrame) -> DataFrame:
    """Series that pass the gap rule but rise to 4 or more without play."""
    flagged = _flag_series(gap_days(obs)).where(~F.col("_bad_gap"))
    return (
        flagged.where(_rise_condition())
        .groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("rises"))
    )


def focus_cohort(obs: DataFrame) -> DataFrame:
    """The focused table: trimmed cohort series that pass both quality rules."""
    flagged = _flag_series(gap_days(obs))
    return flagged.where(~F.col("_bad_gap") & (F.col("_rises") == 0)).select(*FOCUSED_COLUMNS)


def steady_series(obs: DataFrame) -> DataFrame:
    """Whole series, entry or not, that pass both quality rules."""
    flagged = _flag_series(with_gap_days(obs))
    return flagged.where(~F.col("_bad_gap") & (F.col("_rises") == 0)).select(*FOCUSED_COLUMNS)


def cohort_funnel(obs: DataFrame) -> DataFrame:
    """Rows and series kept at each stage, observations to focused table."""
    trimmed = F.col(SNAP_DATE) >= F.col("_entry")
    flagged = _flag_series(_with_entry(obs).withColumn(
        "days_since_last_update",
        F.when(
            F.col(SNAP_DATE) >= F.col("_entry"),
            F.datediff(
                F.col(SNAP_DATE),
                F.lag(F.when(F.col(SNAP_DATE) >= F.col("_entry"), F.col(SNAP_DATE)), 1).over(series_window()),
            ),
        ),
    ), within=trimmed)
    gap_ok = trimmed & ~F.col("_bad_gap")
    focused = gap_ok & (F.col("_rises") == 0)
    def stage(cond):
        return (
            F.sum(F.when(cond, 1).otherwise(0)).cast("bigint"),
            F.count_distinct(*[F.when(cond, F.col(c)) for c in SERIES]),
        )

    parts = [stage(F.lit(True)), stage(trimmed), stage(gap_ok), stage(focused)]
    aggs = []
    for i, (r, s) in enumerate(parts):
        aggs += [r.alias(f"r{i}"), s.alias(f"s{i}")]
    one = flagged.agg(*aggs)
    names = ["observations", "trimmed", "gap_rule", "focused"]
    rows = ", ".join(
        f"{i + 1}, '{n}', r{i}, s{i}" for i, n in enumerate(names)
    )
    return one.selectExpr(f"stack(4, {rows}) AS (stage_no, stage, rows, series)").select(
        F.col("stage_no").cast("int"), "stage", F.col("rows").cast("bigint"), F.col("series").cast("bigint")
    )


def level_share(focused: DataFrame) -> DataFrame:
    """Focused rows per actual level and their share of all focused rows."""
    return (
        focused.groupBy(LEVEL)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))
    )


# SQL statements of the expected results, for DuckDB over the raw tables.

_ORDER_SQL = "formation_date, match_date, match_id_hash NULLS FIRST, duration, level"

COHORT_ENTRY_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT team_id_hash, formation, MIN(formation_date) AS min_formation_date
FROM obs WHERE previous_level = 3 AND level > 3 GROUP BY ALL
"""

COHORT_TRIM_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL}),
e AS (SELECT team_id_hash, formation, MIN(formation_date) AS min_formation_date
      FROM obs WHERE previous_level = 3 AND level > 3 GROUP BY ALL)
SELECT obs.* FROM obs JOIN e USING (team_id_hash, formation)
WHERE obs.formation_date >= e.min_formation_date
"""

GAP_DAYS_SQL = f"""
WITH t AS ({COHORT_TRIM_SQL})
SELECT *, datediff('day', LAG(formation_date) OVER (
    PARTITION BY team_id_hash, formation ORDER BY {_ORDER_SQL}), formation_date)::INT AS days_since_last_update
FROM t
"""

GAP_VIOLATIONS_SQL = f"""
WITH g AS ({GAP_DAYS_SQL})
SELECT team_id_hash, formation, MAX(days_since_last_update) AS max_gap
FROM g GROUP BY ALL HAVING MAX(days_since_last_update) > 6
"""

UNEXPLAINED_RISES_SQL = f"""
WITH g AS ({GAP_DAYS_SQL}),
v AS (SELECT team_id_hash, formation FROM g GROUP BY ALL HAVING MAX(days_since_last_update) > 6)
SELECT team_id_hash, formation, COUNT(*) AS rises
FROM g ANTI JOIN v USING (team_id_hash, formation)
WHERE duration = 0 AND level > previous_level AND level >= 4
GROUP BY ALL
"""

FOCUSED_SQL = f"""
WITH g AS ({GAP_DAYS_SQL}),
v AS (SELECT team_id_hash, formation FROM g GROUP BY ALL HAVING MAX(days_since_last_update) > 6),
k AS (SELECT * FROM g ANTI JOIN v USING (team_id_hash, formation)),
r AS (SELECT DISTINCT team_id_hash, formation FROM k
      WHERE duration = 0 AND level > previous_level AND level >= 4)
SELECT * FROM k ANTI JOIN r USING (team_id_hash, formation)
"""

LEVEL_SHARE_SQL = f"""
WITH f AS ({FOCUSED_SQL})
SELECT level, COUNT(*) AS rows, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM f GROUP BY level
"""

COHORT_FUNNEL_SQL = f"""
WITH o AS ({OBSERVATIONS_SQL}), t AS ({COHORT_TRIM_SQL}), g AS ({GAP_DAYS_SQL}),
v AS (SELECT team_id_hash, formation FROM g GROUP BY ALL HAVING MAX(days_since_last_update) > 6),
k AS (SELECT * FROM g ANTI JOIN v USING (team_id_hash, formation)),
f AS ({FOCUSED_SQL})
SELECT 1 AS stage_no, 'observations' AS stage, COUNT(*) AS rows,
       COUNT(DISTINCT (team_id_hash, formation)) AS series FROM o
UNION ALL SELECT 2, 'trimmed', COUNT(*), COUNT(DISTINCT (team_id_hash, formation)) FROM t
UNION ALL SELECT 3, 'gap_rule', COUNT(*), COUNT(DISTINCT (team_id_hash, formation)) FROM k
UNION ALL SELECT 4, 'focused', COUNT(*), COUNT(DISTINCT (team_id_hash, formation)) FROM f
"""
