import re

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from progression.operators.pack import partitions_for, shuffle_packed
from progression.operators.scan import bounded_running_sum
from progression.operators.stage import StageStore
from progression.plans import cohort, jobs
from progression.plans.audits import (
    level_decay_by_gap,
    observation_series_stats,
    series_dates,
    snapshot_key_audit,
    tied_snapshot_matches,
)
from progression.plans.observations import densified_usage, ignored_snapshots, next_snapshots, observations
from progression.sources.tables import read_levels, read_usage
from progression.streaming.latest_level import latest_levels, packed_snapshots, single_snapshots
from tests.compare import diff


def shuffled_by(df, column: str) -> int:
    """How many exchanges of the plan deal rows by ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum(column in keys for keys in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan))


def test_matches_are_widened_after_their_only_shuffle(spark, sf_small):
    assert shuffled_by(densified_usage(read_levels(spark, sf_small), read_usage(spark, sf_small)), "match_id_hash") == 1


def test_each_table_is_shuffled_once_for_the_next_snapshot(spark, sf_small):
    tables = read_levels(spark, sf_small), read_usage(spark, sf_small)
    assert shuffled_by(next_snapshots(*tables), "team_id_hash") == 2
    assert shuffled_by(tied_snapshot_matches(*tables), "team_id_hash") == 2


def test_packed_rows_keep_nulls_and_repeats(spark):
    rows = [("a", "x", 1), ("a", "x", 1), (None, "x", None), ("b", None, 2), ("a", "y", 1)]
    df = spark.createDataFrame(rows, "k string, f string, v int").coalesce(1)
    got = shuffle_packed(df, "k", 3).groupBy("k", "f", "v").sum("_n").collect()
    assert {tuple(r) for r in got} == {("a", "x", 1, 2), (None, "x", None, 1), ("b", None, 2, 1), ("a", "y", 1, 1)}


def test_series_of_written_observations_need_no_shuffle(spark, sf_small):
    obs = jobs.prepare_observations(spark, sf_small)
    assert shuffled_by(series_dates(obs), "team_id_hash") == 0
    assert shuffled_by(level_decay_by_gap(obs), "team_id_hash") == 0
    assert shuffled_by(observation_series_stats(obs), "team_id_hash") == 0
    assert shuffled_by(cohort.focus_cohort(obs), "team_id_hash") == 0


def test_repeated_snapshots_are_no_tie(spark):
    snaps = [("t", "2022-01-05", "4-4-2", 3)] * 2 + [("t", "2022-01-05", "3-5-2", level) for level in (3, 4)]
    played = [("t", "m", "2022-01-04", formation, 45) for formation in ("4-4-2", "3-5-2")]
    levels = spark.createDataFrame(snaps, "team_id_hash string, date string, formation string, level int")
    usage = spark.createDataFrame(played, "team_id_hash string, match_id_hash string, match_date string, formation string, duration int")
    assert [(r.formation, r.levels_attached) for r in tied_snapshot_matches(levels, usage).collect()] == [("3-5-2", 2)]


def test_a_frequent_key_leaves_a_task_as_its_distinct_rows(spark):
    rows = spark.range(0, 900_000, numPartitions=1).selectExpr("'same' k", "cast(id % 5000 as int) v")
    packed = shuffle_packed(rows, "k", 2)
    assert (packed.count(), packed.groupBy().sum("_n").first()[0]) == (5000, 900_000)


def test_teams_may_span_batches(spark):
    days = [f"2022-01-{i:02}" for i in range(1, 29)]
    snaps = [(team, day, f, (i * len(f) + k) % 7) for team in "tu" for i, day in enumerate(days[::3]) for f in ("a", "bcd") for k in range(1 + i % 2)]
    played = [(team, day, day, "bcd", 45) for team in "tuv" for day in days]
    levels = spark.createDataFrame(snaps, "team_id_hash string, date string, formation string, level int")
    usage = spark.createDataFrame(played, "team_id_hash string, match_id_hash string, match_date string, formation string, duration int")
    whole = observations(levels, usage).toPandas()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        parts = observations(levels, usage).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(whole) > 100 and whole.previous_level.isna().sum() == 4
    assert diff(parts, whole, list(whole.columns)) == ""


def test_repeated_keys_are_counted_after_one_shuffle(spark):
    rows = [("t", "2022-01-05", "4-4-2", level) for level in (3, 3, 5)] + [(None, "2022-1-5", None, None)] * 2 + [("t", "2022-01-06", "4-4-2", 3)]
    audit = snapshot_key_audit(spark.createDataFrame(rows, "team_id_hash string, date string, formation string, level int"))
    assert shuffled_by(audit, "team_id_hash") == 1
    assert {(r.team_id_hash, r.rows, r.distinct_levels, r.conflicting, r.max_level) for r in audit.collect()} == {
        ("t", 3, 2, True, 5), (None, 2, 0, False, None)
    }


def test_latest_levels_of_a_batch_follow_from_one_shuffle(spark):
    rows = [("t", "2022-01-05", "4-4-2", 9)] + [("t", "2022-01-06", "4-4-2", level) for level in (3, 3, 5)]
    levels = spark.createDataFrame(rows, "team_id_hash string, date string, formation string, level int")
    latest = latest_levels(packed_snapshots(single_snapshots(levels)))
    assert shuffled_by(latest, "team_id_hash") == 1
    assert [(str(r.latest_date), r.min_level, r.max_level, r.rows_on_latest) for r in latest.collect()] == [("2022-01-06", 3, 5, 3)]


def test_tasks_of_large_tables_stay_small(spark):
    assert partitions_for(spark.range(30_000_000)) >= 60


def test_rows_that_lie_by_team_are_summed_without_a_shuffle(spark):
    rows = [(team, item, i, 1) for team in ("a", None) for item in ("x", "y") for i in range(5)]
    df = spark.createDataFrame(rows, "team string, item string, i int, gain int").repartition(3, "team")
    out = bounded_running_sum(df, ["team", "item"], [F.col("i").asc()], F.col("gain"), 1, 4)
    assert shuffled_by(out, "item") == 0
    assert sorted(r.state for r in out.collect()) == sorted([2, 3, 4, 4, 4] * 4)


def test_ignored_snapshots_are_counted_by_date_text(spark):
    rows = [("2022-01-05", 3), ("2022-01-05", None), ("2022-1-5", 3), ("2022-02-30", 3), (None, 4), (None, None)]
    levels = spark.createDataFrame(rows, "date string, level int")
    assert shuffled_by(ignored_snapshots(levels), "date") == 1
    assert ignored_snapshots(levels).first()[0] == 4
    assert ignored_snapshots(levels.limit(0)).first()[0] == 0


def test_buckets_are_written_without_a_sort(spark, scratch, monkeypatch):
    name, seen, save = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.saveAsTable

    def watch(self, *args, **options):
        seen.append(int(spark.conf.get(name)))
        return save(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", watch)
    out = StageStore(spark, scratch).write("t", spark.range(100), buckets=(7, "id"))
    assert seen[0] > 0 and int(spark.conf.get(name)) == 0
    assert sorted(r.id for r in out.collect()) == list(range(100))
