import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from progression.operators.curve_fit import fit_saturation
from progression.operators.scan import bounded_running_sum, state_histogram
from progression.plans import curve


def _loop(deltas, lo, hi, start=1):
    s, out = start, []
    for d in deltas:
        if s is None or d is None:
            s = None
        else:
            s = max(lo, min(hi, s + d))
        out.append(s)
    return out


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_scan_equals_loop_across_batches(spark, small_batches):
    rng = random.Random(7)
    rows, expected = [], {}
    for s in range(40):
        n = rng.randint(1, 30)
        deltas = [None if rng.random() < 0.03 else rng.randint(-5, 9) for _ in range(n)]
        key = (f"t{s % 7}", None if s % 11 == 0 else f"f{s}")
        expected[key] = _loop(deltas, 1, 12)
        rows += [(key[0], key[1], i, d) for i, d in enumerate(deltas)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "team string, item string, pos int, delta int")
    out = bounded_running_sum(df, ["team", "item"], [F.col("pos")], F.col("delta"), 1, 12, 1, partitions=3)
    got = {}
    for r in out.orderBy("team", "item", "pos").collect():
        got.setdefault((r.team, r.item), []).append(r.state)
    assert got == expected


def test_histogram_equals_loop(spark, small_batches):
    rng = random.Random(3)
    rows = []
    for s in range(25):
        for i in range(rng.randint(1, 20)):
            rows.append((f"s{s}", i, rng.choice([0, 0, 10, 45, 90, 120]), rng.randint(3, 10)))
    df = spark.createDataFrame(rows, "team string, pos int, duration int, level int")
    grid = [(1, 30, 10, 1), (2, 24, 5, 3), (3, 370, 1, 9)]
    got = {(r.config_id, r.state, r.level): r.rows for r in state_histogram(df, ["team"], [F.col("pos")], grid).collect()}
    want = {}
    by_series = {}
    for t, pos, dur, lvl in sorted(rows):
        by_series.setdefault(t, []).append((dur, lvl))
    for cid, cap, per, loss in grid:
        for pts in by_series.values():
            states = _loop([dur // per - loss for dur, _ in pts], 1, cap)
            for s, (_, lvl) in zip(states, pts):
                want[(cid, s, lvl)] = want.get((cid, s, lvl), 0) + 1
    assert got == want


def test_curve_fit_hand_case():
    x = np.array([1, 30, 60, 90, 130, 180, 250, 320], dtype=float)
    y = np.arange(3, 11, dtype=float)
    a, b, ok = fit_saturation(x, y)
    assert ok and a == pytest.approx(11.772, abs=1e-3) and b == pytest.approx(77.21, abs=1e-2)
    pred = np.clip(a * x / (b + x), 3, 10)
    assert pred == pytest.approx([3.000, 3.294, 5.148, 6.336, 7.386, 8.238, 8.994, 9.484], abs=1e-3)


def test_curve_fit_weights_equal_repeats():
    rng = np.random.default_rng(1)
    x = rng.integers(1, 300, 200).astype(float)
    y = np.clip(np.round(12 * x / (60 + x)), 3, 10)
    xs, inv, counts = np.unique(np.c_[x, y], axis=0, return_inverse=True, return_counts=True)
    a1, b1, _ = fit_saturation(x, y)
    a2, b2, _ = fit_saturation(xs[:, 0], xs[:, 1], counts)
    assert a1 == pytest.approx(a2, rel=1e-9) and b1 == pytest.approx(b2, rel=1e-9)


def test_curve_fit_fails_when_x_constant():
    assert fit_saturation(np.full(5, 7.0), np.arange(5.0)) == (None, None, False)


def test_rounding_scores_hand_case(spark):
    x = [1, 30, 60, 90, 130, 180, 250, 320]
    cells = spark.createDataFrame(
        [(xi, lv, 1) for xi, lv in zip(x, range(3, 11))], "x int, level int, rows long"
    ).withColumn("_pred", curve.prediction(F.lit(11.7716), F.lit(77.2079), F.col("x").cast("double")))
    scores = {r.rounding_fun: r.score for r in curve._macro_from_cells(curve._rounding_cells(cells), ["rounding_fun"], "_r").collect()}
    assert scores == pytest.approx({"round": 0.25, "floor": 0.375, "ceiling": 0.5})


def test_half_even_rounding(spark):
    got = [r[0] for r in spark.createDataFrame([(3.5,), (4.5,)], "v double").select(curve.rounded(F.col("v"), "round")).collect()]
    assert got == [4.0, 4.0]


def _accumulate_by_loop(focused, cap, loss):
    """(row key, accumulated minutes) of every focused row, by a plain loop."""
    rows = sorted(
        focused.toPandas().itertuples(index=False),
        key=lambda r: (r.team_id_hash, r.formation, r.formation_date, r.match_date,
                       (r.match_id_hash is not None, r.match_id_hash or ""), r.duration, r.level),
    )
    xs, state, last = [], 1, None
    for r in rows:
        if (r.team_id_hash, r.formation) != last:
            state, last = 1, (r.team_id_hash, r.formation)
        state = max(1, min(cap, state + r.duration - loss))
        xs.append(((r.team_id_hash, r.match_id_hash, r.match_date, r.formation, r.duration, r.formation_date, r.level), state))
    return xs


def _focused_small(spark, sf_small):
    from progression.plans import cohort
    from progression.plans import observations as ob
    from progression.sources.tables import read_levels, read_usage

    return cohort.focus_cohort(ob.observations(read_levels(spark, sf_small), read_usage(spark, sf_small))).cache()


def test_curve_grid_scores_match_brute_force(spark, sf_small):
    focused = _focused_small(spark, sf_small)
    grid = [(1, 320, 1, 9), (2, 335, 1, 5)]
    got = {(r.fit_id, r.rounding_fun): (r.a, r.b, r.score) for r in curve.grid_fits_and_scores(focused, grid).collect()}
    report = {r.rounding_fun: (r.a, r.b, r.score) for r in curve.rounding_scores(focused).collect()}
    for fit_id, cap, _, loss in grid:
        xs = _accumulate_by_loop(focused, cap, loss)
        x = np.array([v for _, v in xs], float)
        y = np.array([k[-1] for k, _ in xs], float)
        a, b, ok = fit_saturation(x, y)
        assert ok
        pred = np.clip(a * x / (b + x), 3, 10)
        for mode, fn in (("round", np.round), ("floor", np.floor), ("ceiling", np.ceil)):
            err = np.abs(fn(pred) - y)
            score = np.mean([err[y == lv].mean() for lv in np.unique(y)])
            ga, gb, gs = got[(fit_id, mode)]
            assert ga == pytest.approx(a, rel=1e-9) and gb == pytest.approx(b, rel=1e-9)
            assert gs == pytest.approx(score, abs=1e-9)
            if fit_id == 1:
                assert report[mode] == pytest.approx((ga, gb, gs), rel=1e-9)


def test_curve_family_matches_brute_force(spark, sf_small):
    import duckdb

    from progression.plans import bloc
    from tests.compare import diff

    focused = _focused_small(spark, sf_small)
    pred = curve.saturation_predict(focused).toPandas()

    # Accumulated minutes and the fit, recomputed row by row in plain Python.
    xs = _accumulate_by_loop(focused, 320, 9)
    got_x = sorted(
        ((t.team_id_hash, t.match_id_hash, t.match_date, t.formation, t.duration, t.formation_date, t.level), t.x)
        for t in pred.itertuples(index=False)
    )
    assert got_x == sorted(xs)
    a, b, ok = fit_saturation(np.array([x for _, x in xs], float), np.array([k[-1] for k, _ in xs], float))
    assert ok and pred["a"].iloc[0] == pytest.approx(a, rel=1e-9) and pred["b"].iloc[0] == pytest.approx(b, rel=1e-9)

    con = duckdb.connect()
    con.register("p", pred)
    diag = f"""
      SELECT team_id_hash, match_id_hash, match_date, formation, duration, formation_date, level, x,
             calculated_level AS origin_calculated_level, FLOOR(calculated_level)::INT AS calculated_level,
             round_even(calculated_level, 1) AS calculated_bloc
      FROM p"""
    quality = bloc._QUALITY_SQL
    order = bloc._QUALITY_ORDER_SQL
    checks = {
        "diagnostics": (curve.curve_diagnostics, f"SELECT *, {quality} AS quality FROM ({diag})"),
        "lookup": (curve.curve_lookup, f"""SELECT (row_number() OVER (ORDER BY x))::INT AS position, x, predicted_level
              FROM (SELECT DISTINCT x, round_even(origin_calculated_level, 2) AS predicted_level FROM ({diag}))"""),
        "volumes": (curve.curve_volumes, f"""SELECT x, level, calculated_level, COUNT(*) AS volume,
              {quality} AS quality, {order} AS quality_order FROM ({diag}) GROUP BY x, level, calculated_level"""),
        "confusion": (curve.curve_confusion, f"""SELECT calculated_level, level, COUNT(*) AS volume,
              {quality} AS quality, {order} AS quality_order FROM ({diag}) GROUP BY calculated_level, level"""),
    }
    for name, (build, sql) in checks.items():
        got = build(focused).toPandas()
        assert diff(got, con.sql(sql).df(), list(got.columns)) == "", name
