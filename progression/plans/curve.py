"""Saturation-curve models: ``level = a*x / (b + x)`` on accumulated minutes.

Per series, minutes accumulate one unit per minute with a fixed loss per
match and a cap (``bloc_duration`` is 1): ``x`` is the bounded running sum of
``duration - loss`` clamped into [1, cap].  The curve is fitted by least
squares over all focused rows on the *unclamped* curve; predictions are
clamped into [3, 10] and rounded half to even, floored or ceiled before
scoring with macro MAE.  The grid fits 561 curves (losses 5..15 x caps
320..370), three rounding modes each.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progression.functions.labels import with_quality
from progression.functions.scalar import clamp
from progression.operators.curve_fit import FIT_SCHEMA, fit_groups
from progression.operators.scan import bounded_running_sum, state_histogram
from progression.operators.stage import StageStore
from progression.session import ship_package
from progression.plans.bloc import ORDER_COLUMNS, _partitions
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

# The curve the report studies: cap 320 minutes, 9 minutes lost per match, floored.
REPORT_CURVE = (320, 9)
# Predictions are clamped into the modelled level range.
LEVEL_MIN, LEVEL_MAX = 3, 10
# Grid of the curve search: losses 5..15 (slowest) x caps 320..370 (561 fits).
GRID_LOSSES = list(range(5, 16))
GRID_CAPS = list(range(320, 371))
# Rounding modes in their stated order.
ROUNDINGS = ["round", "floor", "ceiling"]


def curve_grid() -> list[tuple[int, int, int, int]]:
    """(fit_id, cap, 1, loss) with the loss varying slowest."""
    return [(i, c, 1, l) for i, (l, c) in enumerate(product(GRID_LOSSES, GRID_CAPS), start=1)]


def accumulate_minutes(focused: DataFrame, cap: int, loss: int) -> DataFrame:
    base = focused.select(TEAM, MATCH, MATCH_DATE, FORMATION, DURATION, SNAP_DATE, LEVEL)
    return bounded_running_sum(
        base, SERIES, series_order(), F.col(DURATION) - F.lit(loss), 1, cap, 1, out="x"
    )


def _hist_input(focused: DataFrame) -> DataFrame:
    return focused.select(*SERIES, *[c for c in ORDER_COLUMNS if c not in SERIES])


def curve_histogram(focused: DataFrame, grid) -> DataFrame:
    return state_histogram(
        _hist_input(focused), SERIES, series_order(), grid, minutes=DURATION, level=LEVEL,
        partitions=_partitions(focused),
    )


def fit_from_histogram(hist: DataFrame) -> DataFrame:
    """One fit per config_id; each group holds at most cap x levels cells."""
    ship_package(hist.sparkSession)
    cells = hist.select("config_id", F.col("state").alias("x"), F.col("level").alias("y"), "rows")
    return cells.groupBy("config_id").applyInPandas(fit_groups, FIT_SCHEMA)


def _grid_df(spark, grid):
    return spark.createDataFrame(
        [(i, c, d, l) for i, c, d, l in grid], "config_id int, nb_of_blocs int, bloc_duration int, bloc_lost int"
    )


def saturation_fit(focused: DataFrame, cap: int = REPORT_CURVE[0], loss: int = REPORT_CURVE[1]) -> DataFrame:
    grid = [(1, cap, 1, loss)]
    fits = fit_from_histogram(curve_histogram(focused, grid))
    return _grid_df(focused.sparkSession, grid).join(fits, "config_id", "left").select(
        "nb_of_blocs", "bloc_duration", "bloc_lost", "a", "b", F.coalesce("converged", F.lit(False)).alias("converged")
    )


def prediction(a: Column, b: Column, x: Column) -> Column:
    """Clamped curve value; null when the fit failed."""
    return clamp(a * x / (b + x), LEVEL_MIN, LEVEL_MAX)


def fitted_coefficients(focused: DataFrame, cap: int, loss: int) -> tuple[float | None, float | None]:
    """(a, b) of one fit; two numbers reach the driver, never the rows."""
    row = saturation_fit(focused, cap, loss).select("a", "b", "converged").first()
    if row is None or not row["converged"]:
        return None, None
    return row["a"], row["b"]


def saturation_predict(focused: DataFrame, cap: int = REPORT_CURVE[0], loss: int = REPORT_CURVE[1]) -> DataFrame:
    """Per focused row: accumulated minutes x, the coefficients and the clamped prediction."""
    a, b = fitted_coefficients(focused, cap, loss)
    acc = accumulate_minutes(focused, cap, loss).withColumns(
        {"a": F.lit(a).cast("double"), "b": F.lit(b).cast("double")}
    )
    return acc.select(
        TEAM, MATCH, MATCH_DATE, FORMATION, DURATION, SNAP_DATE, LEVEL, "x", "a", "b",
        prediction(F.col("a"), F.col("b"), F.col("x")).alias("calculated_level"),
    )


def rounded(pred: Column, mode: str) -> Column:
    if mode == "round":
        return F.bround(pred, 0)
    if mode == "floor":
        return F.floor(pred).cast("double")
    if mode == "ceiling":
        return F.ceil(pred).cast("double")
    raise ValueError(mode)


def _macro_from_cells(cells: DataFrame, keys: list[str], pred_col: str) -> DataFrame:
    err = F.abs(F.col(pred_col) - F.col(LEVEL))
    per = cells.groupBy(*keys, LEVEL).agg(
        F.when(F.count_if(err.isNull()) == 0, F.sum(err * F.col("rows")) / F.sum("rows")).alias("mae")
    )
    return per.groupBy(*keys).agg(
        F.when(F.count_if(F.col("mae").isNull()) == 0, F.avg("mae")).alias("score")
    )


def _rounding_cells(cells: DataFrame) -> DataFrame:
    modes = F.array(*[F.lit(m) for m in ROUNDINGS])
    c = cells.withColumn("rounding_fun", F.explode(modes))
    pred = F.col("_pred")
    r = (
        F.when(F.col("rounding_fun") == "round", F.bround(pred, 0))
        .when(F.col("rounding_fun") == "floor", F.floor(pred).cast("double"))
        .otherwise(F.ceil(pred).cast("double"))
    )
    return c.withColumn("_r", r)


def rounding_scores(focused: DataFrame, cap: int = REPORT_CURVE[0], loss: int = REPORT_CURVE[1]) -> DataFrame:
    """Macro MAE of one curve under the three rounding modes (null if the fit failed)."""
    spark = focused.sparkSession
    a, b = fitted_coefficients(focused, cap, loss)
    acc = accumulate_minutes(focused, cap, loss)
    cells = acc.groupBy("x", LEVEL).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "_pred", prediction(F.lit(a).cast("double"), F.lit(b).cast("double"), F.col("x"))
    )
    scored = _macro_from_cells(_rounding_cells(cells), ["rounding_fun"], "_r")
    modes = spark.createDataFrame([(m, i) for i, m in enumerate(ROUNDINGS)], "rounding_fun string, _o int")
    return modes.join(scored, "rounding_fun", "left").orderBy("_o").select(
        "rounding_fun",
        F.lit(a).cast("double").alias("a"),
        F.lit(b).cast("double").alias("b"),
        F.when(F.lit(a).isNotNull(), F.col("score")).alias("score"),
    )


def grid_fits_and_scores(focused: DataFrame, grid) -> DataFrame:
    """Fit every curve of ``grid`` and score it under the three rounding modes."""
    return score_fits(curve_histogram(focused, grid), grid)


def score_fits(hist: DataFrame, grid) -> DataFrame:
    """Fits and scores of the curves of ``grid`` from a histogram that covers them."""
    hist = hist.where(F.col("config_id").between(grid[0][0], grid[-1][0]))
    fits = fit_from_histogram(hist)
    cells = hist.join(fits, "config_id").withColumn(
        "_pred", prediction(F.col("a"), F.col("b"), F.col("state").cast("double"))
    )
    # The coefficients stay with their cells, so that every curve is fitted once.
    scores = _macro_from_cells(_rounding_cells(cells), ["config_id", "a", "b", "converged", "rounding_fun"], "_r")
    base = _grid_df(hist.sparkSession, grid).withColumn("rounding_fun", F.explode(F.array(*[F.lit(m) for m in ROUNDINGS])))
    out = base.join(scores, ["config_id", "rounding_fun"], "left")
    conv = F.coalesce(F.col("converged"), F.lit(False))
    return out.select(
        F.col("config_id").alias("fit_id"),
        "nb_of_blocs",
        "bloc_duration",
        "bloc_lost",
        F.when(conv, F.col("a")).alias("a"),
        F.when(conv, F.col("b")).alias("b"),
        conv.alias("converged"),
        "rounding_fun",
        F.when(conv, F.col("score")).alias("score"),
    )


def saturation_grid_search(focused: DataFrame, grid=None) -> DataFrame:
    return grid_fits_and_scores(focused, grid or curve_grid())


def run_saturation_grid_search(
    focused: DataFrame, store: StageStore, grid=None, fits_per_pass: int = 187, stage: str = "curve_scores"
) -> DataFrame:
    """Curve grid search that writes its scores and resumes after a stop.

    One scan of the rows writes the histogram of all curves; they are fitted from it.
    """
    grid = grid or curve_grid()
    scan = lambda: store.ensure(f"{stage}_histogram", lambda: curve_histogram(focused, grid))
    parts = []
    for i in range(0, len(grid), fits_per_pass):
        chunk = grid[i : i + fits_per_pass]
        name = f"{stage}_part_{chunk[0][0]:05d}_{chunk[-1][0]:05d}"
        parts.append(store.ensure(name, lambda chunk=chunk: score_fits(scan(), chunk)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return store.ensure(stage, lambda: out)


def rounding_order() -> Column:
    """1, 2, 3 for round, floor, ceiling."""
    return F.array_position(F.array(*[F.lit(m) for m in ROUNDINGS]), F.col("rounding_fun"))


def curve_top_models(scores: DataFrame, k: int = 6) -> DataFrame:
    order = [F.bround("score", 9).asc_nulls_last(), F.col("fit_id").asc(), rounding_order().asc()]
    top = scores.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "nb_of_blocs", "bloc_lost", "rounding_fun", "a", "b", "score"
    )


# ----- diagnostics of the report's curve -----


def curve_diagnostics(focused: DataFrame, cap: int = REPORT_CURVE[0], loss: int = REPORT_CURVE[1]) -> DataFrame:
    p = saturation_predict(focused, cap, loss)
    d = p.select(
        TEAM, MATCH, MATCH_DATE, FORMATION, DURATION, SNAP_DATE, LEVEL, "x",
        F.col("calculated_level").alias("origin_calculated_level"),
        F.floor("calculated_level").cast("int").alias("calculated_level"),
        F.bround("calculated_level", 1).alias("calculated_bloc"),
    )
    return with_quality(d).drop("quality_order")


def curve_lookup(focused: DataFrame, cap: int = REPORT_CURVE[0], loss: int = REPORT_CURVE[1]) -> DataFrame:
    d = curve_diagnostics(focused, cap, loss)
    distinct = d.select("x", F.bround("origin_calculated_level", 2).alias("predicted_level")).distinct()
    # One row per distinct x (at most cap rows), numbered in a single small window.
    return distinct.withColumn("position", F.row_number().over(Window.orderBy("x")).cast("int")).select(
        "position", "x", "predicted_level"
    )


def curve_volumes(focused: DataFrame, cap: int = REPORT_CURVE[0], loss: int = REPORT_CURVE[1]) -> DataFrame:
    d = curve_diagnostics(focused, cap, loss)
    vol = d.groupBy("x", LEVEL, "calculated_level").agg(F.count(F.lit(1)).alias("volume"))
    return with_quality(vol)


def curve_confusion(focused: DataFrame, cap: int = REPORT_CURVE[0], loss: int = REPORT_CURVE[1]) -> DataFrame:
    d = curve_diagnostics(focused, cap, loss)
    vol = d.groupBy("calculated_level", LEVEL).agg(F.count(F.lit(1)).alias("volume"))
    return with_quality(vol)
