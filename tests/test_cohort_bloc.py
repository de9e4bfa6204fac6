import datetime as dt

import pytest
from pyspark.sql import functions as F

from progression.plans import bloc, cohort
from progression.plans import observations as ob
from progression.sources.tables import read_levels, read_usage
from tests.compare import diff
from tests.conftest import duck

OBS_SCHEMA = (
    "team_id_hash string, match_id_hash string, match_date date, formation string, duration int, "
    "formation_date date, level int, datediff int, previous_level int"
)


def _series(spark, series):
    """Observation rows from (series name, [(snapshot day, duration, level), ...])."""
    rows = []
    base = dt.date(2022, 1, 1)
    for name, points in series:
        prev = None
        for i, (day, dur, lvl) in enumerate(points):
            snap = base + dt.timedelta(days=day)
            rows.append((name, f"m{i}", snap - dt.timedelta(days=1), "f", dur, snap, lvl, 1, prev))
            prev = lvl
    return spark.createDataFrame(rows, OBS_SCHEMA)


def test_quality_rules(spark):
    cases = [
        ("gap6", [(0, 0, 3), (3, 90, 5), (9, 0, 5)], [3, 9]),
        ("gap7", [(0, 0, 3), (3, 90, 5), (10, 0, 4)], []),
        ("gap_before_entry", [(0, 0, 3), (20, 90, 5), (23, 0, 5)], [20, 23]),
        ("rise_without_play", [(0, 0, 3), (3, 90, 5), (7, 0, 6)], []),
        ("two_to_three", [(0, 0, 3), (3, 90, 4), (7, 0, 2), (10, 0, 3)], [3, 7, 10]),
        ("never_enters", [(0, 90, 5), (3, 90, 6)], []),
        ("first_entry_counts", [(0, 0, 3), (3, 90, 4), (7, 0, 3), (10, 90, 5)], [3, 7, 10]),
        ("one_row", [(0, 0, 3), (3, 90, 5)], [3]),
    ]
    obs = _series(spark, [(n, p) for n, p, _ in cases])
    got = {}
    for r in cohort.focus_cohort(obs).collect():
        got.setdefault(r.team_id_hash, []).append((r.formation_date - dt.date(2022, 1, 1)).days)
    for name, _, days in cases:
        assert sorted(got.get(name, [])) == days, name


def test_bounded_sum_clamps_every_step(spark):
    durations = [0, 0, 90, 90, 90, 90, 0, 45, 9]
    obs = _series(spark, [("s", [(3 * i, d, 3) for i, d in enumerate(durations)])])
    rows = bloc.bloc_accumulate(obs, 30, 10, 1).orderBy("formation_date").collect()
    assert [r.bloc_to_add for r in rows] == [-1, -1, 8, 8, 8, 8, -1, 3, -1]
    assert [r.calculated_bloc for r in rows] == [1, 1, 9, 17, 25, 30, 29, 30, 29]


def test_mode_ties_and_macro_mae(spark):
    pairs = [(1, 3), (1, 3), (1, 3), (1, 4), (9, 5), (9, 4), (17, 7)]
    df = spark.createDataFrame(pairs, "calculated_bloc int, level int")
    mapping = {r.calculated_bloc: r.calculated_level for r in bloc.level_mapping(df).collect()}
    assert mapping == {1: 3, 9: 4, 17: 7}
    pred = df.join(bloc.level_mapping(df).select("calculated_bloc", "calculated_level"), "calculated_bloc")
    assert bloc.macro_mae(pred).first().score == pytest.approx(0.375)


def test_grid_row_equals_single_model(spark, sf_small):
    lv, us = read_levels(spark, sf_small), read_usage(spark, sf_small)
    focused = cohort.focus_cohort(ob.observations(lv, us)).cache()
    grid = [(7, 30, 10, 1), (8, 24, 5, 3), (9, 40, 15, 5)]
    scores = {r.config_id: r.score for r in bloc.bloc_grid_search(focused, grid).collect()}
    for cid, c, d, l in grid:
        single = bloc.macro_mae(bloc.bloc_model_predict(focused, (c, d, l))).first().score
        assert scores[cid] == pytest.approx(single, abs=1e-12)


CASES = [
    ("cohort_entry", lambda o: cohort.cohort_entry(o), cohort.COHORT_ENTRY_SQL),
    ("cohort_trim", lambda o: cohort.cohort_trim(o), cohort.COHORT_TRIM_SQL),
    ("gap_days", lambda o: cohort.gap_days(o), cohort.GAP_DAYS_SQL),
    ("gap_violations", lambda o: cohort.gap_violations(o), cohort.GAP_VIOLATIONS_SQL),
    ("unexplained_rises", lambda o: cohort.unexplained_rises(o), cohort.UNEXPLAINED_RISES_SQL),
    ("focus_cohort", lambda o: cohort.focus_cohort(o), cohort.FOCUSED_SQL),
    ("level_share", lambda o: cohort.level_share(cohort.focus_cohort(o)), cohort.LEVEL_SHARE_SQL),
    ("bloc_accumulate", lambda o: bloc.bloc_accumulate(cohort.focus_cohort(o)), bloc.BLOC_ACCUMULATE_SQL),
    ("bloc_level_mapping", lambda o: bloc.bloc_level_mapping(cohort.focus_cohort(o)), bloc.BLOC_LEVEL_MAPPING_SQL),
    ("bloc_model_predict", lambda o: bloc.bloc_model_predict(cohort.focus_cohort(o)), bloc.BLOC_MODEL_PREDICT_SQL),
    ("macro_mae", lambda o: bloc.report_macro_mae(cohort.focus_cohort(o)), bloc.MACRO_MAE_SQL),
    ("level_error_by_level", lambda o: bloc.level_error_by_level(cohort.focus_cohort(o)), bloc.LEVEL_ERROR_BY_LEVEL_SQL),
    ("bloc_state_volumes", lambda o: bloc.bloc_state_volumes(cohort.focus_cohort(o)), bloc.BLOC_STATE_VOLUMES_SQL),
    ("confusion_volumes", lambda o: bloc.confusion_volumes(cohort.focus_cohort(o)), bloc.CONFUSION_VOLUMES_SQL),
    ("prediction_crosstab", lambda o: bloc.prediction_crosstab(cohort.focus_cohort(o)), bloc.PREDICTION_CROSSTAB_SQL),
    ("quality_band_counts", lambda o: bloc.quality_band_counts(cohort.focus_cohort(o)), bloc.QUALITY_BAND_COUNTS_SQL),
    ("bloc_grid_search", lambda o: bloc.bloc_grid_search(cohort.focus_cohort(o)), bloc.BLOC_GRID_SEARCH_SQL),
]


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def obs_and_dir(request, spark):
    data_dir = request.getfixturevalue(request.param)
    obs = ob.observations(read_levels(spark, data_dir), read_usage(spark, data_dir))
    path = f"{spark.sparkContext.getCheckpointDir()}/test-obs-{request.param}"
    obs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), data_dir


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(obs_and_dir, name, build, sql):
    obs, data_dir = obs_and_dir
    got = build(obs).toPandas()
    want = duck(data_dir).sql(sql).df()
    assert diff(got, want, list(got.columns)) == ""
