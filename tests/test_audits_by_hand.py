"""Audits of small made-up tables, against results worked out by hand."""

import datetime as dt

import pytest

from progression.plans import audits, bloc
from progression.sources.tables import LEVELS_SCHEMA, USAGE_SCHEMA


@pytest.fixture(scope="module")
def levels(spark):
    rows = [
        ("a", "2022-01-04", "4-4-2", 1), ("a", "2022-1-4 08:00", "4-4-2", 4), ("a", "2022-01-04", "3-5-2", None),
        ("b", "2022-01-04", "4-4-2", 2), ("b", "2022-01-04", "4-4-2", 2), ("b", "2022-02-30", "4-4-2", 10), ("b", None, "4-4-2", None),
    ]
    return spark.createDataFrame(rows, LEVELS_SCHEMA)


@pytest.fixture(scope="module")
def usage(spark):
    rows = [("a", "m1", "2022-01-03", "4-4-2", 90), ("a", "m2", "2022-01-03", "442", 45), ("b", "m3", "soon", None, None)]
    return spark.createDataFrame(rows, USAGE_SCHEMA)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_column_summary(levels, usage):
    # Levels 1 2 2 4 10: quartiles stand at places 2, 3 and 4. Durations 45 90: at 1.25, 1.5 and 1.75.
    assert _rows(audits.level_column_summary(levels, usage)) == {
        ("level", 1.0, 2.0, 2.0, 3.8, 4.0, 10.0, 2), ("duration", 45.0, 56.25, 67.5, 67.5, 78.75, 90.0, 1),
    }
    assert _rows(audits.level_column_summary(levels.limit(0), usage.limit(0))) == {
        (c, None, None, None, None, None, None, 0) for c in ("level", "duration")
    }


def test_repeated_snapshot_keys(levels):
    day = dt.date(2022, 1, 4)
    assert _rows(audits.snapshot_key_audit(levels)) == {("a", day, "4-4-2", 2, 2, True, 1, 4), ("b", day, "4-4-2", 2, 1, False, 2, 2)}


def test_date_texts(levels, usage):
    day = dt.date(2022, 1, 4)
    got = {r[:4] if r[2] else r[:3] for r in _rows(audits.date_parse_audit(levels, usage))}
    assert got == {
        ("levels", "2022-01-04", day, True), ("levels", "2022-1-4 08:00", day, False), ("levels", "2022-02-30", None),
        ("levels", None, None), ("usage", "2022-01-03", dt.date(2022, 1, 3), True), ("usage", "soon", None),
    }


def test_mapping_coverage_counts_predicted_levels(spark):
    # One bloc is earned per match and none lost: eight matches reach states 2 to 9, each with a level of its own.
    start = dt.date(2022, 1, 1)
    day = lambda i: start + dt.timedelta(days=i)
    rows = [("a", f"m{i}", day(i), "4-4-2", 10, day(i + 1), i + 2) for i in range(8)]
    focused = spark.createDataFrame(
        rows, "team_id_hash string, match_id_hash string, match_date date, formation string, duration int, formation_date date, level int"
    )
    got = _rows(bloc.mapping_coverage(focused, [(1, 30, 10, 0), (2, 5, 10, 0)]))
    # With at most five blocs, states 2 to 5 are left.
    assert got == {(30, 10, 0, 8, False), (5, 10, 0, 4, True)}
