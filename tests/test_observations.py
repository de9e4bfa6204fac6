import datetime as dt

import duckdb
import pytest

from progression.plans import observations as ob
from progression.sources.tables import read_levels, read_usage
from tests.compare import diff
from tests.conftest import duck


def d(day: int) -> str:
    return dt.date(2022, 1, day).isoformat()


# One team, two formations, matches exercising zero fill, same-day snapshots,
# equal periods, unknown labels, unplayed matches and a match with no later snapshot.
LEVELS = [
    ("t", d(4), "4-4-2", 3), ("t", d(4), "3-5-2", 5),
    ("t", d(7), "4-4-2", 5), ("t", d(7), "3-5-2", 5),
    ("t", d(11), "4-4-2", 7), ("t", d(11), "3-5-2", 4),
]
USAGE = [
    ("t", "m1", d(2), "3-5-2", 90),
    ("t", "m2", d(4), "4-4-2", 90),
    ("t", "m3", d(8), "4-4-2", 60),
    ("t", "m3", d(8), "3-5-2", 15),
    ("t", "m3", d(8), "3-5-2", 15),
    ("t", "m4", d(9), "5-5-0", 90),
    ("t", "m5", d(10), "4-4-2", 0),
    ("t", "m6", d(12), "4-4-2", 90),
]
EXPECTED = [
    ("3-5-2", "m1", 90, 4, 5, 2, None),
    ("3-5-2", "m2", 0, 7, 5, 3, 5),
    ("3-5-2", "m3", 15, 11, 4, 3, 5),
    ("3-5-2", "m4", 0, 11, 4, 2, 4),
    ("4-4-2", "m1", 0, 4, 3, 2, None),
    ("4-4-2", "m2", 90, 7, 5, 3, 3),
    ("4-4-2", "m3", 60, 11, 7, 3, 5),
    ("4-4-2", "m4", 0, 11, 7, 2, 7),
]


def _raw(spark):
    lv = spark.createDataFrame(LEVELS, "team_id_hash string, date string, formation string, level int")
    us = spark.createDataFrame(
        USAGE, "team_id_hash string, match_id_hash string, match_date string, formation string, duration int"
    )
    return lv, us


def test_hand_worked_observations(spark):
    lv, us = _raw(spark)
    rows = ob.observations(lv, us).collect()
    got = sorted(
        (r.formation, r.match_id_hash, r.duration, r.formation_date.day, r.level, r.datediff, r.previous_level)
        for r in rows
    )
    assert got == sorted(EXPECTED)


def test_tied_snapshots_give_two_rows(spark):
    lv = spark.createDataFrame(
        [("t", d(4), "a", 3), ("t", d(4), "a", 4), ("t", d(4), "a", 4)],
        "team_id_hash string, date string, formation string, level int",
    )
    us = spark.createDataFrame(
        [("t", "m", d(2), "a", 30), ("t", "m2", None, "a", 30)],
        "team_id_hash string, match_id_hash string, match_date string, formation string, duration int",
    )
    got = sorted((r.level, r.previous_level) for r in ob.observations(lv, us).collect())
    assert got == [(3, None), (4, 3)]
    assert sorted(r.level for r in ob.next_snapshots(lv, us).collect()) == [3, 4, 4]


def test_densify_keeps_matches_of_unknown_labels(spark):
    lv, us = _raw(spark)
    rows = ob.densified_usage(lv, us).where("match_id_hash = 'm4'").collect()
    assert sorted((r.formation, r.duration) for r in rows) == [("3-5-2", 0), ("4-4-2", 0)]


@pytest.mark.parametrize(
    "name,build,sql",
    [
        ("typed_usage", lambda lv, us: __import__("progression.sources.tables", fromlist=["t"]).typed_usage(us), ob.TYPED_USAGE_SQL),
        ("formation_domain", lambda lv, us: ob.formation_domain_table(lv), ob.FORMATION_DOMAIN_SQL),
        ("played_matches", lambda lv, us: ob.played_matches(us), ob.PLAYED_MATCHES_SQL),
        ("densify_usage", lambda lv, us: ob.densified_usage(lv, us), ob.DENSIFIED_USAGE_SQL),
        ("asof_next_snapshot", lambda lv, us: ob.next_snapshots(lv, us), ob.NEXT_SNAPSHOTS_SQL),
        ("prepare_observations", lambda lv, us: ob.observations(lv, us), ob.OBSERVATIONS_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    lv, us = read_levels(spark, data_dir), read_usage(spark, data_dir)
    got = build(lv, us).toPandas()
    want = duck(data_dir).sql(sql).df()
    assert diff(got, want, list(got.columns)) == ""


def test_null_match_ids_ties_and_periods_match_sql(spark):
    # A match with a null id (its placeholder must still be shadowed), two
    # unequal periods of one match and formation, and a tied snapshot date in
    # the middle of a series, so the previous level runs through both ties.
    levels = [
        ("t", d(4), "a", 3), ("t", d(4), "b", 3),
        ("t", d(7), "a", 4), ("t", d(7), "a", 5), ("t", d(7), "b", 3),
        ("t", d(11), "a", 6), ("t", d(11), "b", 4),
        ("u", d(7), "a", 9),
    ]
    usage = [
        ("t", None, d(5), "a", 45),
        ("t", None, d(5), "a", 45),
        ("t", "m2", d(6), "b", 30),
        ("t", "m2", d(6), "b", 60),
        ("t", "m3", d(9), "a", 90),
        ("t", "m4", d(7), "b", 20),
        ("u", "m2", d(6), "a", 90),
    ]
    lv = spark.createDataFrame(levels, "team_id_hash string, date string, formation string, level int")
    us = spark.createDataFrame(
        usage, "team_id_hash string, match_id_hash string, match_date string, formation string, duration int"
    )
    got = ob.observations(lv, us).toPandas()
    con = duckdb.connect()
    con.register("formation_levels", lv.toPandas())
    con.register("formation_use_periods", us.toPandas())
    want = con.sql(ob.OBSERVATIONS_SQL).df()
    assert diff(got, want, list(got.columns)) == ""
    by_level = sorted(
        (r.level, r.previous_level) for r in got.itertuples() if r.formation == "a" and r.team_id_hash == "t"
        and r.match_id_hash == "m2"
    )
    assert by_level == [(4, 5), (5, 4)]


def test_densify_over_more_than_ten_thousand_labels(spark):
    labels = spark.range(10_500).selectExpr("'t' team_id_hash", "'2022-01-04' date", "concat('f', id) formation", "3 level")
    usage = spark.createDataFrame(
        [("t", "m", "2022-01-03", "f7", 90)],
        "team_id_hash string, match_id_hash string, match_date string, formation string, duration int",
    )
    got = ob.densified_usage(labels, usage)
    assert got.count() == 10_500
    assert [r.formation for r in got.where("duration > 0").collect()] == ["f7"]


def test_each_table_is_shuffled_once(spark, odd_dir):
    levels, usage = spark.read.parquet(f"{odd_dir}/formation_levels.parquet"), spark.read.parquet(f"{odd_dir}/formation_use_periods.parquet")
    domain = spark.createDataFrame([("4-4-2",), ("3-5-2",)], "formation string")
    plan = ob.observations(levels, usage, domain)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_partitions_of_both_tables_meet_however_many_there_are(spark, sf_small):
    levels, usage = spark.read.parquet(f"{sf_small}/formation_levels.parquet"), spark.read.parquet(f"{sf_small}/formation_use_periods.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for n in ("1", "97"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append(ob.observations(levels, usage).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff(*found) == ""
