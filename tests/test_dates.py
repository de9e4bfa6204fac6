import datetime as dt

import pytest
from pyspark.sql import functions as F

from progression.functions.dates import is_canonical_ymd, parse_ymd


def test_lenient_parsing(spark):
    cases = [
        ("2022-9-7 04:00", dt.date(2022, 9, 7)),
        ("2022-02-30", None),
        ("x", None),
        ("2022-01-07", dt.date(2022, 1, 7)),
        ("2022-1-7", dt.date(2022, 1, 7)),
        ("2021-08-03 04:00:00", dt.date(2021, 8, 3)),
        ("2022-01-071", dt.date(2022, 1, 7)),
        ("NA", None),
        ("", None),
        ("07/09/2022", None),
        (" 2022-01-07", None),
        ("22-01-07", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_ymd("s")).collect()]
    assert got == [e for _, e in cases]


def test_canonical_flag(spark):
    df = spark.createDataFrame([("2022-01-07",), ("2022-1-7",), ("x",), (None,)], "s string")
    got = [r[0] for r in df.select(is_canonical_ymd(F.col("s"), parse_ymd("s"))).collect()]
    assert got == [True, False, False, False]


def test_ids_stay_text(spark, sf_small):
    from progression.sources.tables import read_levels

    assert dict(read_levels(spark, sf_small).dtypes)["team_id_hash"] == "string"


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approximate_quantiles_and_distincts_within_bounds(spark, request, which):
    import math

    import pandas as pd

    from progression.plans import audits
    from progression.sources.tables import read_levels, read_usage

    data_dir = request.getfixturevalue(which)
    lv, us = read_levels(spark, data_dir), read_usage(spark, data_dir)
    lpdf = lv.toPandas()
    for r in audits.level_quantiles_approx(lv).collect():
        vals = sorted(lpdf.loc[(lpdf.formation == r.formation) & lpdf.level.notna(), "level"].astype(int))
        n = len(vals)
        assert r.rows == n
        for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            k = max(1, math.ceil(p * n))
            lo, hi = max(1, math.floor(k - 0.01 * n)), min(n, math.ceil(k + 0.01 * n))
            assert got in vals[lo - 1 : hi]
    upd = us.toPandas()
    played = upd[pd.to_numeric(upd.duration) > 0]
    exact = played.groupby("formation").agg(rows=("team_id_hash", "size"), teams=("team_id_hash", "nunique"))
    got = {r.formation: (r.rows, r.teams_approx) for r in audits.distinct_teams_approx(us).collect()}
    assert set(got) == set(exact.index)
    for f, (rows, teams) in got.items():
        assert rows == exact.loc[f, "rows"]
        assert abs(teams - exact.loc[f, "teams"]) <= 0.05 * exact.loc[f, "teams"]
