"""Bloc models: a bounded experience counter and a learned lookup to levels.

A model has three parameters: ``nb_of_blocs`` (the cap C), ``bloc_duration``
(minutes per bloc, D) and ``bloc_lost`` (blocs lost per match, L).  Per
observation ``bloc_duration = floor(duration / D)`` blocs are earned and
``bloc_to_add = earned - L`` is added to the series' state, which starts at 1
and is clamped into [1, C] after every row.  The model then learns, for each
state, the most frequent actual level (ties go to the lowest level) and
predicts that level for every row with the state.  A model is scored by macro
MAE: the mean absolute error per actual level, averaged with equal weight over
the levels present, so frequent levels do not dominate.  Models are scored on
the rows they learn from; there is no holdout.

The grid search scores 495 models in one pass over the focused rows: the scan
emits counts per (model, state, level) and every mapping, prediction and score
follows from that small histogram.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from progression.functions.labels import with_quality
from progression.operators.scan import bounded_running_sum, state_histogram
from progression.operators.stage import StageStore
from progression.plans.cohort import FOCUSED_SQL
from progression.plans.observations import (
    DURATION,
    FORMATION,
    LEVEL,
    MATCH,
    MATCH_DATE,
    SERIES,
    SNAP_DATE,
    TEAM,
    series_order,
)

# The model the report studies: cap 30, 10 minutes per bloc, 1 bloc lost per match.
REPORT_MODEL = (30, 10, 1)
# Number of modelled levels (3 to 10); a mapping predicting another count is flagged.
MODELLED_LEVELS = 8

# Parameter ranges of the bloc grid: caps 24..40 step 2, minutes per bloc 5..15,
# blocs lost per match 1..5 (495 models).
GRID_CAPS = list(range(24, 41, 2))
GRID_MINUTES = list(range(5, 16))
GRID_LOSSES = list(range(1, 6))

ACCUMULATE_COLUMNS = [TEAM, MATCH, MATCH_DATE, FORMATION, DURATION, SNAP_DATE, LEVEL, "previous_level"]
ORDER_COLUMNS = [SNAP_DATE, MATCH_DATE, MATCH, DURATION, LEVEL]


def bloc_grid() -> list[tuple[int, int, int, int]]:
    """(config_id, nb_of_blocs, bloc_duration, bloc_lost); the cap varies slowest."""
    return [
        (i, c, d, l)
        for i, (c, d, l) in enumerate(product(GRID_CAPS, GRID_MINUTES, GRID_LOSSES), start=1)
    ]


def grid_table(spark: SparkSession, grid: list[tuple[int, int, int, int]]) -> DataFrame:
    return spark.createDataFrame(grid, "config_id int, nb_of_blocs int, bloc_duration int, bloc_lost int")


def bloc_accumulate(focused: DataFrame, cap: int = 30, minutes: int = 10, loss: int = 1) -> DataFrame:
    """Focused rows with blocs earned, blocs added and the bounded state."""
    base = focused.select(*ACCUMULATE_COLUMNS).withColumn(
        "bloc_duration", F.floor(F.col(DURATION) / F.lit(minutes)).cast("int")
    ).withColumn("bloc_to_add", (F.col("bloc_duration") - F.lit(loss)).cast("int"))
    return bounded_running_sum(
        base, SERIES, series_order(), F.col("bloc_to_add"), 1, cap, 1, out="calculated_bloc"
    )


def level_mapping(states: DataFrame, state: str = "calculated_bloc", keys: list[str] | None = None) -> DataFrame:
    """Most frequent level per state (lowest level on ties), with its share.

    ``states`` holds one row per observation; the counting is a grouped
    aggregate, so only (keys, state, level) counts are shuffled.
    """
    keys = keys or []
    counts = states.groupBy(*keys, state, LEVEL).agg(F.count(F.lit(1)).alias("n"))
    return mapping_from_counts(counts, state, keys, count_col="n")


def mapping_from_counts(counts: DataFrame, state: str, keys: list[str], count_col: str = "rows") -> DataFrame:
    """(keys, state, calculated_level, rows, mode_rows, share) from level counts."""
    w = Window.partitionBy(*keys, state)
    pick = Window.partitionBy(*keys, state).orderBy(F.col(count_col).desc(), F.col(LEVEL).asc_nulls_last())
    ranked = counts.withColumns(
        {"_total": F.sum(count_col).over(w), "_rn": F.row_number().over(pick)}
    ).where(F.col("_rn") == 1)
    return ranked.select(
        *keys,
        F.col(state),
        F.col(LEVEL).alias("calculated_level"),
        F.col("_total").cast("bigint").alias("rows"),
        F.col(count_col).cast("bigint").alias("mode_rows"),
        (F.col(count_col) / F.col("_total")).alias("share"),
    )


def bloc_level_mapping(focused: DataFrame, model=REPORT_MODEL) -> DataFrame:
    return level_mapping(bloc_accumulate(focused, *model))


def bloc_model_predict(focused: DataFrame, model=REPORT_MODEL) -> DataFrame:
    """Per focused row, the state and the level the learned mapping predicts."""
    acc = bloc_accumulate(focused, *model)
    mapping = level_mapping(acc).select(F.col("calculated_bloc").alias("_s"), "calculated_level")
    # The mapping has at most cap + 1 rows (one per state), so it is broadcast.
    pred = acc.join(F.broadcast(mapping), acc["calculated_bloc"].eqNullSafe(mapping["_s"]), "left")
    return pred.select(
        TEAM, MATCH, MATCH_DATE, FORMATION, DURATION, SNAP_DATE, LEVEL, "calculated_bloc", "calculated_level"
    )


def _abs_err() -> F.Column:
    return F.abs(F.col("calculated_level") - F.col(LEVEL))


def errors_by_level(pred: DataFrame, keys: list[str] | None = None, n: Column | None = None) -> DataFrame:
    """Rows, mean absolute error and exact share per (keys, actual level); a row of ``pred`` stands for ``n``."""
    n = F.lit(1) if n is None else n
    return pred.groupBy(*(keys or []), LEVEL).agg(
        F.sum(n).cast("bigint").alias("rows"),
        # A null error makes the level's mean null (no silent skipping).
        F.when(F.count_if(_abs_err().isNull()) == 0, F.sum(_abs_err() * n) / F.sum(n)).alias("mean_abs_error"),
        (F.sum(F.when(_abs_err() == 0, n).otherwise(0)) / F.sum(n)).alias("exact_share"),
    )


def macro_mae(pred: DataFrame, keys: list[str] | None = None, n: Column | None = None) -> DataFrame:
    """Unweighted mean over actual levels of the per-level mean absolute error."""
    keys = keys or []
    per = errors_by_level(pred, keys, n)
    return per.groupBy(*keys).agg(
        F.when(F.count_if(F.col("mean_abs_error").isNull()) == 0, F.avg("mean_abs_error")).alias("score"),
        F.count(F.lit(1)).cast("int").alias("levels"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def model_volumes(focused: DataFrame, model=REPORT_MODEL) -> DataFrame:
    """Rows per (state, level) of one model with the level it predicts there.

    One scan counts the rows; predictions and all scores follow from the counts, at
    most (cap + 2) x levels of them.
    """
    return _grid_predictions(grid_histogram(focused, [(1, *model)])).withColumnRenamed("state", "calculated_bloc")


def report_macro_mae(focused: DataFrame, model=REPORT_MODEL) -> DataFrame:
    c, d, l = model
    return macro_mae(model_volumes(focused, model), n=F.col("rows")).select(
        F.lit(c).alias("nb_of_blocs"), F.lit(d).alias("bloc_duration"), F.lit(l).alias("bloc_lost"),
        "score", "levels", "rows",
    )


def level_error_by_level(focused: DataFrame, model=REPORT_MODEL) -> DataFrame:
    return errors_by_level(model_volumes(focused, model), n=F.col("rows")).select(
        LEVEL, "rows", "mean_abs_error", "exact_share"
    )


# ----- diagnostics of one model -----


def bloc_state_volumes(focused: DataFrame, model=REPORT_MODEL) -> DataFrame:
    vol = model_volumes(focused, model)
    return with_quality(vol.select("calculated_level", LEVEL, "calculated_bloc", F.col("rows").alias("volume")))


def confusion_volumes(focused: DataFrame, model=REPORT_MODEL) -> DataFrame:
    vol = model_volumes(focused, model).groupBy("calculated_level", LEVEL).agg(F.sum("rows").alias("volume"))
    return with_quality(vol)


# Actual levels that get their own column in the cross table (2 to 10).
CROSSTAB_LEVELS = list(range(2, 11))


def prediction_crosstab(focused: DataFrame, model=REPORT_MODEL) -> DataFrame:
    """Predicted level by actual level counts, zero cells included."""
    cells = [
        F.sum(F.when(F.col(LEVEL) == v, F.col("rows")).otherwise(0)).cast("bigint").alias(f"level_{v}")
        for v in CROSSTAB_LEVELS
    ]
    return model_volumes(focused, model).groupBy("calculated_level").agg(*cells, F.sum("rows").alias("total"))


def quality_band_counts(focused: DataFrame, model=REPORT_MODEL) -> DataFrame:
    q = with_quality(model_volumes(focused, model))
    per = q.groupBy("quality", "quality_order").agg(F.sum("rows").alias("rows"))
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


# ----- the grid -----


def _scan_input(focused: DataFrame, by: str | None = None) -> DataFrame:
    return focused.select(*SERIES, *[c for c in ORDER_COLUMNS if c not in SERIES], *([by] if by else []))


def _partitions(focused: DataFrame) -> int:
    spark = focused.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def grid_histogram(focused: DataFrame, grid: list[tuple[int, int, int, int]], by: str | None = None) -> DataFrame:
    """Rows per (config_id, state, level) for every bloc model of ``grid``, and per value of ``by`` if given."""
    return state_histogram(
        _scan_input(focused, by), SERIES, series_order(), grid, minutes=DURATION, level=LEVEL,
        partitions=_partitions(focused), by=by,
    )


def _grid_predictions(hist: DataFrame) -> DataFrame:
    """The histogram with each state's most frequent level (the lowest on ties) as prediction."""
    pick = Window.partitionBy("config_id", "state").orderBy(F.col("rows").desc(), F.col(LEVEL).asc_nulls_last())
    return hist.withColumn("calculated_level", F.first(LEVEL).over(pick))


def grid_level_errors(hist: DataFrame) -> DataFrame:
    """Per (config_id, level): rows and mean absolute error, from the histogram."""
    return errors_by_level(_grid_predictions(hist), ["config_id"], F.col("rows")).drop("exact_share")


def grid_scores(hist: DataFrame) -> DataFrame:
    per = grid_level_errors(hist)
    return per.groupBy("config_id").agg(
        F.when(F.count_if(F.col("mean_abs_error").isNull()) == 0, F.avg("mean_abs_error")).alias("score")
    )


def _with_params(spark: SparkSession, df: DataFrame, grid) -> DataFrame:
    return grid_table(spark, grid).join(df, "config_id", "left")


def bloc_grid_search(focused: DataFrame, grid=None) -> DataFrame:
    """Score of every bloc model of the grid (one row per configuration)."""
    grid = grid or bloc_grid()
    return score_grid(grid_histogram(focused, grid), grid)


def score_grid(hist: DataFrame, grid) -> DataFrame:
    """Scores of the models of ``grid`` from a histogram that covers them."""
    scores = grid_scores(hist.where(F.col("config_id").between(grid[0][0], grid[-1][0])))
    return _with_params(hist.sparkSession, scores, grid).select(
        "config_id", "nb_of_blocs", "bloc_duration", "bloc_lost", "score"
    )


def bloc_grid_level_errors(focused: DataFrame, grid=None) -> DataFrame:
    spark = focused.sparkSession
    grid = grid or bloc_grid()
    per = grid_level_errors(grid_histogram(focused, grid))
    return grid_table(spark, grid).join(per, "config_id").select(
        "nb_of_blocs", "bloc_duration", "bloc_lost", LEVEL, "rows", "mean_abs_error"
    )


def mapping_coverage(focused: DataFrame, grid=None) -> DataFrame:
    """Number of distinct levels each model's mapping predicts; flagged when not 8."""
    spark = focused.sparkSession
    grid = grid or bloc_grid()
    mapping = mapping_from_counts(grid_histogram(focused, grid), "state", ["config_id"])
    cov = mapping.groupBy("config_id").agg(F.count_distinct("calculated_level").cast("int").alias("levels_predicted"))
    return grid_table(spark, grid).join(cov, "config_id", "left").select(
        "nb_of_blocs",
        "bloc_duration",
        "bloc_lost",
        F.coalesce("levels_predicted", F.lit(0)).alias("levels_predicted"),
        (F.coalesce("levels_predicted", F.lit(0)) != MODELLED_LEVELS).alias("incomplete"),
    )


def top_models(scores: DataFrame, k: int = 6, id_col: str = "config_id") -> DataFrame:
    """The ``k`` best rows by score rounded to 9 decimals (nulls last), then id."""
    w = Window.orderBy(F.bround("score", 9).asc_nulls_last(), F.col(id_col).asc())
    return scores.orderBy(F.bround("score", 9).asc_nulls_last(), F.col(id_col).asc()).limit(k).withColumn(
        "position", F.row_number().over(w).cast("int")
    )


def bloc_top_models(scores: DataFrame, k: int = 6) -> DataFrame:
    return top_models(scores, k).select(
        "position", "config_id", "nb_of_blocs", "bloc_duration", "bloc_lost", "score"
    )


def run_bloc_grid_search(
    focused: DataFrame, store: StageStore, grid=None, configs_per_pass: int = 500, stage: str = "bloc_scores"
) -> DataFrame:
    """Grid search that writes its scores and resumes after a stop.

    One scan of the rows writes the histogram of all models.  They are scored from
    it in passes of ``configs_per_pass``; each pass is written as its own stage, so a
    restart skips every configuration already scored.
    """
    grid = grid or bloc_grid()
    scan = lambda: store.ensure(f"{stage}_histogram", lambda: grid_histogram(focused, grid))
    parts = []
    for i in range(0, len(grid), configs_per_pass):
        chunk = grid[i : i + configs_per_pass]
        name = f"{stage}_part_{chunk[0][0]:05d}_{chunk[-1][0]:05d}"
        parts.append(store.ensure(name, lambda chunk=chunk: score_grid(scan(), chunk)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return store.ensure(stage, lambda: out)


# SQL statements of the expected results, for DuckDB over the raw tables.  The
# bounded state is computed there by a recursive query, one row after another.


def bloc_accumulate_sql(cap: int, minutes: int, loss: int) -> str:
    return f"""
WITH RECURSIVE f AS ({FOCUSED_SQL}),
n AS (
  SELECT *, row_number() OVER (PARTITION BY team_id_hash, formation
             ORDER BY formation_date, match_date, match_id_hash NULLS FIRST, duration, level) AS rn,
         FLOOR(duration / {minutes})::INT AS bloc_duration,
         (FLOOR(duration / {minutes}) - {loss})::INT AS bloc_to_add
  FROM f
),
s AS (
  SELECT team_id_hash, formation, rn, LEAST({cap}, GREATEST(1, 1 + bloc_to_add)) AS calculated_bloc
  FROM n WHERE rn = 1
  UNION ALL
  SELECT n.team_id_hash, n.formation, n.rn, LEAST({cap}, GREATEST(1, s.calculated_bloc + n.bloc_to_add))
  FROM s JOIN n ON n.team_id_hash = s.team_id_hash AND n.formation = s.formation AND n.rn = s.rn + 1
)
SELECT n.team_id_hash, n.match_id_hash, n.match_date, n.formation, n.duration, n.formation_date, n.level,
       n.previous_level, n.bloc_duration, n.bloc_to_add, s.calculated_bloc::INT AS calculated_bloc
FROM n JOIN s USING (team_id_hash, formation, rn)
"""


BLOC_ACCUMULATE_SQL = bloc_accumulate_sql(*REPORT_MODEL)

BLOC_LEVEL_MAPPING_SQL = f"""
WITH a AS ({BLOC_ACCUMULATE_SQL}),
m AS (SELECT calculated_bloc, level, COUNT(*) AS n FROM a GROUP BY ALL),
t AS (SELECT *, SUM(n) OVER (PARTITION BY calculated_bloc) AS total,
             row_number() OVER (PARTITION BY calculated_bloc ORDER BY n DESC, level) AS rk FROM m)
SELECT calculated_bloc, level AS calculated_level, total::BIGINT AS rows, n AS mode_rows, n / total AS share
FROM t WHERE rk = 1
"""

BLOC_MODEL_PREDICT_SQL = f"""
WITH a AS ({BLOC_ACCUMULATE_SQL}), m AS ({BLOC_LEVEL_MAPPING_SQL})
SELECT a.team_id_hash, a.match_id_hash, a.match_date, a.formation, a.duration, a.formation_date, a.level,
       a.calculated_bloc, m.calculated_level
FROM a LEFT JOIN m USING (calculated_bloc)
"""

LEVEL_ERROR_BY_LEVEL_SQL = f"""
WITH p AS ({BLOC_MODEL_PREDICT_SQL})
SELECT level, COUNT(*) AS rows, AVG(ABS(calculated_level - level)) AS mean_abs_error,
       AVG(CASE WHEN calculated_level = level THEN 1.0 ELSE 0.0 END) AS exact_share
FROM p GROUP BY level
"""

MACRO_MAE_SQL = f"""
WITH e AS ({LEVEL_ERROR_BY_LEVEL_SQL})
SELECT {REPORT_MODEL[0]} AS nb_of_blocs, {REPORT_MODEL[1]} AS bloc_duration, {REPORT_MODEL[2]} AS bloc_lost,
       AVG(mean_abs_error) AS score, COUNT(*)::INT AS levels, SUM(rows)::BIGINT AS rows
FROM e
"""

_QUALITY_SQL = """CASE WHEN ABS(level - calculated_level) = 0 THEN 'Good'
            WHEN ABS(level - calculated_level) = 1 THEN 'Diff = 1'
            WHEN ABS(level - calculated_level) > 1 THEN 'Diff > 1' END"""
_QUALITY_ORDER_SQL = """CASE WHEN ABS(level - calculated_level) = 0 THEN 1
            WHEN ABS(level - calculated_level) = 1 THEN 2
            WHEN ABS(level - calculated_level) > 1 THEN 3 END"""

BLOC_STATE_VOLUMES_SQL = f"""
WITH p AS ({BLOC_MODEL_PREDICT_SQL})
SELECT calculated_level, level, calculated_bloc, COUNT(*) AS volume,
       {_QUALITY_SQL} AS quality, {_QUALITY_ORDER_SQL} AS quality_order
FROM p GROUP BY calculated_level, level, calculated_bloc
"""

CONFUSION_VOLUMES_SQL = f"""
WITH p AS ({BLOC_MODEL_PREDICT_SQL})
SELECT calculated_level, level, COUNT(*) AS volume,
       {_QUALITY_SQL} AS quality, {_QUALITY_ORDER_SQL} AS quality_order
FROM p GROUP BY calculated_level, level
"""

PREDICTION_CROSSTAB_SQL = f"""
WITH p AS ({BLOC_MODEL_PREDICT_SQL})
SELECT calculated_level,
       {", ".join(f"COUNT(*) FILTER (WHERE level = {v}) AS level_{v}" for v in CROSSTAB_LEVELS)},
       COUNT(*) AS total
FROM p GROUP BY calculated_level
"""

QUALITY_BAND_COUNTS_SQL = f"""
WITH p AS ({BLOC_MODEL_PREDICT_SQL})
SELECT {_QUALITY_SQL} AS quality, {_QUALITY_ORDER_SQL} AS quality_order, COUNT(*) AS rows,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM p GROUP BY ALL
"""

BLOC_GRID_SEARCH_SQL = f"""
WITH RECURSIVE f AS ({FOCUSED_SQL}),
g AS (
  SELECT row_number() OVER (ORDER BY c, d, l)::INT AS config_id, c::INT AS nb_of_blocs,
         d::INT AS bloc_duration, l::INT AS bloc_lost
  FROM range({GRID_CAPS[0]}, {GRID_CAPS[-1] + 1}, {GRID_CAPS[1] - GRID_CAPS[0]}) r1(c),
       range({GRID_MINUTES[0]}, {GRID_MINUTES[-1] + 1}) r2(d),
       range({GRID_LOSSES[0]}, {GRID_LOSSES[-1] + 1}) r3(l)
),
n AS (
  SELECT f.team_id_hash, f.formation, f.level, g.config_id, g.nb_of_blocs,
         (FLOOR(f.duration / g.bloc_duration) - g.bloc_lost)::INT AS delta,
         row_number() OVER (PARTITION BY g.config_id, f.team_id_hash, f.formation
             ORDER BY f.formation_date, f.match_date, f.match_id_hash NULLS FIRST, f.duration, f.level) AS rn
  FROM f, g
),
s AS (
  SELECT config_id, team_id_hash, formation, rn, level, LEAST(nb_of_blocs, GREATEST(1, 1 + delta)) AS state
  FROM n WHERE rn = 1
  UNION ALL
  SELECT n.config_id, n.team_id_hash, n.formation, n.rn, n.level,
         LEAST(n.nb_of_blocs, GREATEST(1, s.state + n.delta))
  FROM s JOIN n ON n.config_id = s.config_id AND n.team_id_hash = s.team_id_hash
               AND n.formation = s.formation AND n.rn = s.rn + 1
),
h AS (SELECT config_id, state, level, COUNT(*) AS c FROM s GROUP BY ALL),
m AS (
  SELECT config_id, state, level AS calculated_level FROM (
    SELECT *, row_number() OVER (PARTITION BY config_id, state ORDER BY c DESC, level) AS rk FROM h
  ) WHERE rk = 1
),
e AS (
  SELECT h.config_id, h.level, SUM(h.c * ABS(m.calculated_level - h.level)) / SUM(h.c) AS mae
  FROM h JOIN m USING (config_id, state) GROUP BY ALL
)
SELECT g.config_id, g.nb_of_blocs, g.bloc_duration, g.bloc_lost, AVG(e.mae) AS score
FROM g LEFT JOIN e USING (config_id) GROUP BY ALL
"""

# The grid's common part: everything up to the per-level errors ``e``.
_BLOC_GRID_CTES = BLOC_GRID_SEARCH_SQL.rsplit("SELECT g.config_id", 1)[0]

BLOC_GRID_LEVEL_ERRORS_SQL = _BLOC_GRID_CTES + """
SELECT g.nb_of_blocs, g.bloc_duration, g.bloc_lost, h.level, SUM(h.c)::BIGINT AS rows,
       SUM(h.c * ABS(m.calculated_level - h.level)) / SUM(h.c) AS mean_abs_error
FROM h JOIN m USING (config_id, state) JOIN g USING (config_id)
GROUP BY g.nb_of_blocs, g.bloc_duration, g.bloc_lost, h.level
"""

MAPPING_COVERAGE_SQL = _BLOC_GRID_CTES + """
SELECT g.nb_of_blocs, g.bloc_duration, g.bloc_lost,
       COUNT(DISTINCT m.calculated_level)::INT AS levels_predicted,
       COUNT(DISTINCT m.calculated_level) <> 8 AS incomplete
FROM g LEFT JOIN m USING (config_id)
GROUP BY g.nb_of_blocs, g.bloc_duration, g.bloc_lost
"""

BLOC_TOP_MODELS_SQL = f"""
WITH s AS ({BLOC_GRID_SEARCH_SQL})
SELECT (row_number() OVER (ORDER BY ROUND(score, 9) NULLS LAST, config_id))::INT AS position,
       config_id, nb_of_blocs, bloc_duration, bloc_lost, score
FROM s ORDER BY position LIMIT 6
"""
