"""How far the models carry: to unseen teams, single formations and other cohorts.

* the bloc grid scored on teams that its mappings did not learn from;
* the saturation curve fitted to one formation at a time;
* the curve grid fitted to series that start from scratch and to all series;
* every model's score and rank when one group of teams is left out at a time.

As in the grid searches, one scan counts rows per model, state and level, and the
rest follows from those counts, whose size doesn't depend on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from progression.operators.curve_fit import fit_cells
from progression.operators.stage import StageStore
from progression.plans.bloc import (
    BLOC_GRID_SEARCH_SQL,
    bloc_grid,
    grid_histogram,
    grid_table,
    mapping_from_counts,
    score_grid,
)
from progression.plans.cohort import steady_series
from progression.plans.curve import REPORT_CURVE, accumulate_minutes, curve_grid, curve_histogram, score_fits
from progression.plans.leaderboard import model_leaderboard
from progression.plans.observations import FORMATION, LEVEL, TEAM
from progression.session import ship_package

#: Teams whose key ends in one of these digits are held out: a quarter of all.
HELD_OUT_ENDINGS = ["0", "1", "2", "3"]


def bloc_holdout_scores(focused: DataFrame, store: StageStore, grid=None) -> DataFrame:
    """Macro MAE of every bloc model on the teams it learned from and on the others."""
    grid = grid or bloc_grid()
    held = F.coalesce(F.substring(TEAM, -1, 1).isin(HELD_OUT_ENDINGS), F.lit(False))
    counts = store.ensure(
        "holdout_histogram", lambda: grid_histogram(focused.withColumn("held_out", held), grid, by="held_out")
    )
    learned = mapping_from_counts(counts.where(~F.col("held_out")), "state", ["config_id"])
    guesses = counts.join(learned.select("config_id", "state", "calculated_level"), ["config_id", "state"], "left")
    n, error = F.col("rows"), F.abs(F.col("calculated_level") - F.col(LEVEL))
    mapped = error.isNotNull()
    per_level = guesses.groupBy("config_id", "held_out", LEVEL).agg(
        (F.sum(error * n) / F.sum(F.when(mapped, n))).alias("mae"), F.sum(F.when(~mapped, n)).alias("unmapped")
    )
    scores = per_level.groupBy("config_id").agg(
        F.avg(F.when(~F.col("held_out"), F.col("mae"))).alias("train_score"),
        F.avg(F.when(F.col("held_out"), F.col("mae"))).alias("holdout_score"),
        F.sum("unmapped").alias("unmapped"),
    )
    return grid_table(counts.sparkSession, grid).join(scores, "config_id", "left").select(
        "config_id", "nb_of_blocs", "bloc_duration", "bloc_lost", "train_score", "holdout_score",
        (F.col("holdout_score") - F.col("train_score")).alias("overfit"),
        F.coalesce("unmapped", F.lit(0)).alias("unmapped_rows"),
    )


def _fit_each(cells: DataFrame, keys: list[str]) -> DataFrame:
    """One curve per key from counts ``rows`` of (x, y); at most cap x levels of them per key."""
    ship_package(cells.sparkSession)

    def fit(key, pdf):
        out = fit_cells(pdf)
        for i, (name, value) in enumerate(zip(keys, key)):
            out.insert(i, name, [value])
        return out

    kinds = ", ".join(f"{k} {cells.schema[k].dataType.simpleString()}" for k in keys)
    return cells.groupBy(*keys).applyInPandas(fit, f"{kinds}, a double, b double, converged boolean")


def _size(*series: str) -> list:
    return [F.count("*").alias("rows"), F.count_distinct(*series).alias("series")]


def curve_fit_by_formation(focused: DataFrame, cap: int = REPORT_CURVE[0], loss: int = REPORT_CURVE[1]) -> DataFrame:
    """The saturation curve of each formation, fitted to its rows alone."""
    minutes = accumulate_minutes(focused, cap, loss)
    cells = minutes.groupBy(FORMATION, "x", F.col(LEVEL).alias("y")).agg(F.count("*").alias("rows"))
    sizes = focused.groupBy(FORMATION).agg(*_size(TEAM))
    return _fit_each(cells, [FORMATION]).join(sizes, FORMATION).select(
        FORMATION, "a", "b", "converged", "rows", "series"
    )


def curve_grid_by_level_range(obs: DataFrame, focused: DataFrame, store: StageStore, grid=None) -> DataFrame:
    """Every curve of the grid, fitted to series that start at level 3 and to all steady series."""
    grid = grid or curve_grid()
    sets = {"from_3": focused, "all": store.ensure("steady_series", lambda: steady_series(obs))}
    parts = []
    for name, rows in sets.items():
        counts = store.ensure(f"curve_histogram_{name}", lambda rows=rows: curve_histogram(rows, grid))
        fits = _fit_each(counts.select("config_id", F.col("state").alias("x"), F.col(LEVEL).alias("y"), "rows"), ["config_id"])
        size = rows.agg(*_size(TEAM, FORMATION))
        models = grid_table(counts.sparkSession, grid).join(fits, "config_id", "left")
        parts.append(models.crossJoin(F.broadcast(size)).withColumn("series_set", F.lit(name)))  # size: one row
    return parts[0].unionByName(parts[1]).select(
        "series_set", F.col("config_id").alias("fit_id"), "nb_of_blocs", "bloc_lost", "a", "b",
        F.coalesce("converged", F.lit(False)).alias("converged"), "rows", "series",
    )


def _trial_counts(counts: DataFrame, groups: list[str], models: int) -> DataFrame:
    """Histograms of all trials: trial 0 counts every row, trial i all but those of ``groups[i - 1]``.

    Counts add up, so a trial is the total less one group and the rows are not scanned again.
    Each trial's models get ids of their own.
    """
    own = F.map_from_entries(F.collect_list(F.struct("team_group", "rows")))
    cells = counts.groupBy("config_id", "state", LEVEL).agg(F.sum("rows").alias("all"), own.alias("own"))
    left_out = F.array(F.lit(None).cast("string"), *[F.lit(g) for g in groups])
    cells = cells.select("*", F.posexplode(left_out).alias("trial", "team_group"))
    missing = F.when(F.col("trial") > 0, F.col("own")[F.col("team_group")])
    cells = cells.withColumn("rows", F.col("all") - F.coalesce(missing, F.lit(0)))
    return cells.where("rows > 0").select((F.col("config_id") + F.col("trial") * models).alias("config_id"), "state", LEVEL, "rows")


def leaderboard_stability(focused: DataFrame, store: StageStore, blocs=None, curves=None) -> DataFrame:
    """The leaderboard with a jackknife over teams: what if one group of teams had not joined?

    Teams whose key ends in the same character form a group.  Each trial leaves one out and
    learns, fits, scores and ranks all models anew.  ``std_error`` is the jackknife estimate of a
    score's standard error; it is null if a trial has no score.
    """
    rows = focused.withColumn("team_group", F.coalesce(F.substring(TEAM, -1, 1), F.lit("")))
    # One short text per possible last character, not per team.
    groups = sorted(r[0] for r in rows.select("team_group").distinct().collect())
    trials = len(groups) + 1 if len(groups) > 1 else 1
    scores = {}
    for name, grid, score in (("bloc", blocs or bloc_grid(), score_grid), ("curve", curves or curve_grid(), score_fits)):
        by_group = store.ensure(f"{name}_histogram", lambda: grid_histogram(rows, grid, by="team_group"))
        counts = store.ensure(f"{name}_trials", lambda: _trial_counts(by_group, groups[: trials - 1], len(grid)))
        every = [(i + t * len(grid), *model) for t in range(trials) for i, *model in grid]
        found = store.ensure(f"{name}_scores", lambda: score(counts, every))
        number = F.floor((F.col(found.columns[0]) - 1) / len(grid)).cast("int")
        scores[name] = found.withColumn("trial", number)
    ranked = model_leaderboard(scores["bloc"], scores["curve"], by="trial")
    value = F.bround("score", 9)
    ranked = ranked.withColumn("best", F.coalesce(value == F.min(value).over(Window.partitionBy("trial")), F.lit(False)))
    actual, trial = F.col("trial") == 0, F.col("trial") > 0
    in_trial = lambda c: F.when(trial, F.col(c))
    spread = F.sqrt(F.var_pop(in_trial("score")) * (trials - 2))
    return ranked.groupBy("type", "nb_of_blocs", "bloc_duration", "bloc_lost", "rounding_fun").agg(
        F.max(F.when(actual, F.col("score"))).alias("score"),
        F.max(F.when(actual, F.col("rank"))).alias("rank"),
        F.when(F.count_if(trial & F.col("score").isNull()) == 0, F.round(spread, 9)).alias("std_error"),
        F.min(in_trial("rank")).alias("best_rank"),
        F.max(in_trial("rank")).alias("worst_rank"),
        F.count_if(trial & F.col("best")).cast("int").alias("times_best"),
    )


# SQL statement of the expected scores, for DuckDB over the raw tables.

_STATES = BLOC_GRID_SEARCH_SQL.split("h AS (SELECT config_id", 1)[0]

BLOC_HOLDOUT_SCORES_SQL = _STATES + """
h AS (
  SELECT config_id, right(team_id_hash, 1) IN ('0', '1', '2', '3') AS held_out, state, level, COUNT(*) AS c
  FROM s GROUP BY ALL
),
m AS (
  SELECT config_id, state, first(level ORDER BY c DESC, level) AS calculated_level
  FROM h WHERE NOT held_out GROUP BY ALL
),
p AS (SELECT h.*, abs(m.calculated_level - h.level) AS error FROM h LEFT JOIN m USING (config_id, state)),
e AS (
  SELECT config_id, held_out, level, SUM(c * error) / SUM(c) FILTER (error IS NOT NULL) AS mae,
         COALESCE(SUM(c) FILTER (error IS NULL), 0) AS unmapped
  FROM p GROUP BY ALL
),
r AS (
  SELECT config_id, AVG(mae) FILTER (NOT held_out) AS train_score, AVG(mae) FILTER (held_out) AS holdout_score,
         SUM(unmapped) AS unmapped
  FROM e GROUP BY ALL
)
SELECT config_id, nb_of_blocs, bloc_duration, bloc_lost, train_score, holdout_score,
       holdout_score - train_score AS overfit, COALESCE(unmapped, 0)::BIGINT AS unmapped_rows
FROM g LEFT JOIN r USING (config_id)
"""
