import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from progression.operators.curve_fit import fit_downhill, fit_saturation
from progression.operators.stage import StageStore, new_run_dir
from progression.plans import  jobs, validation
from progression.plans.observations import SERIES
from tests.test_archives_streams import LEVELS_CSV, USAGE_CSV, _zip


def test_walk_finds_the_minimum_of_a_noisy_curve():
    rng = np.random.default_rng(5)
    x = rng.integers(1, 321, 3000).astype(float)
    for a, b in ((11.0, 60.0), (9.0, 150.0), (10.0, 3.0)):
        y = np.round(a * x / (b + x) + rng.normal(0, 0.5, len(x)))
        got, want = fit_downhill(x, y, np.ones_like(x)), fit_saturation(x, y)
        assert got[2] and want[2] and got[:2] == pytest.approx(want[:2], rel=1e-6)


def test_walk_without_a_minimum():
    one = np.ones(3)
    assert fit_downhill(5 * one, np.array([3.0, 4, 5]), one) == (None, None, False)
    assert fit_downhill(np.array([7.0]), np.array([3.0]), np.ones(1)) == (None, None, False)
    x = np.array([1.0, 2, 3])
    assert fit_downhill(x, x**2, one) == (None, None, False)  # bends upwards: b grows for ever
    assert fit_downhill(np.array([]), np.array([]), np.array([])) == (None, None, False)


def test_formation_fits_equal_fits_of_their_rows(spark, sf_small):
    got = jobs.curve_fit_by_formation(spark, sf_small).toPandas().set_index("formation")
    rows = jobs.saturation_predict(spark, sf_small).toPandas()
    assert set(got.index) == set(rows["formation"])
    for formation, part in rows.groupby("formation"):
        fit = got.loc[formation]
        assert (fit["rows"], fit["series"]) == (len(part), part["team_id_hash"].nunique())
        a, b, ok = fit_downhill(part["x"].to_numpy(float), part["level"].to_numpy(float), np.ones(len(part)))
        assert fit["converged"] == ok
        if ok:
            assert (fit["a"], fit["b"]) == pytest.approx((a, b), abs=2e-6)


def test_level_range_grid(spark, sf_small):
    run_dir = new_run_dir(spark, "test-range")
    got = jobs.curve_grid_by_level_range(spark, sf_small, run_dir).toPandas()
    assert len(got) == 1122 and not got.duplicated(["series_set", "fit_id"]).any()
    store = StageStore(spark, run_dir)
    for name, stage in (("from_3", "focused"), ("all", "steady_series")):
        rows, part = store.read(stage), got[got["series_set"] == name]
        assert set(part["rows"]) == {rows.count()} and set(part["series"]) == {rows.select(*SERIES).distinct().count()}
    same = got[(got["series_set"] == "from_3") & (got["nb_of_blocs"] == 320) & (got["bloc_lost"] == 9)].iloc[0]
    fit = jobs.saturation_fit(spark, sf_small).first()
    assert same["converged"] and (same["a"], same["b"]) == pytest.approx((fit.a, fit.b), abs=1e-5)


def test_stability_of_a_single_group(spark, sf_small):
    store, _, focused = jobs._stages(spark, sf_small, "stability", None)
    one = focused.where(F.col("team_id_hash").endswith("7"))
    got = validation.leaderboard_stability(one, store, [(1, 30, 10, 1)], [(1, 320, 1, 9)]).toPandas()
    assert len(got) == 4 and got[["std_error", "best_rank", "worst_rank"]].isna().all(None) and not got["times_best"].any()


ARCHIVES = "archive_id long, file_name string, exported_at timestamp_ntz, content binary"


@pytest.fixture
def downloads():
    """Made-up downloads: sound, repeated on a later day, cut off, and with a damaged member."""
    sound = _zip({"FormationExperience.csv": LEVELS_CSV, "FormationUsePeriod.csv": USAGE_CSV})
    levels = _zip({"FormationExperience.csv": LEVELS_CSV})
    damaged = levels.replace(b"2022-01-04", b"2022-01-05", 1)  # the checksum no longer holds
    day = lambda n, hour=0: dt.datetime(2022, 9, n, hour)
    return [
        (5, "a.zip", day(7, 23), sound),
        (2, "b.zip", day(8), sound),
        (3, "c.zip", day(8, 1), sound[:50]),
        (4, "d.zip", day(9), damaged),
        (1, "e.zip", day(9), levels),
    ]
