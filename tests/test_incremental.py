import os
import urllib.parse

import pytest
from pyspark.sql import functions as F

from progression.operators.stage import StageStore, new_run_dir
from progression.plans.observations import OBS_COLUMNS, observations
from progression.sources.tables import read_levels, read_usage
from progression.streaming.incremental import ObservationsMerger
from tests.compare import diff


def _files(store: StageStore) -> dict[str, set[str]]:
    """Parquet files of the observations table by bucket folder."""
    root = urllib.parse.urlparse(store.path("observations")).path
    return {d: set(os.listdir(f"{root}/{d}")) for d in os.listdir(root) if d.startswith("_bucket=")}


def _late_rows(levels, usage):
    """Half of one team's usage rows."""
    team = usage.join(levels, "team_id_hash", "left_semi").agg(F.min("team_id_hash")).first()[0]
    return F.coalesce((F.col("team_id_hash") == team) & (F.pmod(F.xxhash64("formation", "duration"), F.lit(2)) == 0), F.lit(False))


def test_batch_of_one_team_replaces_one_bucket(spark, sf_small):
    levels, usage = read_levels(spark, sf_small), read_usage(spark, sf_small)
    late = _late_rows(levels, usage)
    store = StageStore(spark, new_run_dir(spark, "test-merge"))
    ObservationsMerger(store).merge("a", levels, usage.where(~late))
    before = _files(store)
    merger = ObservationsMerger(store)  # as after a restart
    got = merger.merge("b", levels.limit(0), usage.where(late))
    after = _files(store)
    assert len(before) > 1 and before.keys() == after.keys()
    assert sum(before[b] != after[b] for b in before) == 1
    want = observations(levels, usage).toPandas()
    assert diff(got.toPandas(), want, OBS_COLUMNS) == ""
    assert diff(merger.merge("b", levels, usage).toPandas(), want, OBS_COLUMNS) == ""  # merged once only


@pytest.mark.parametrize("table", ["raw_usage", "labels", "observations"])
def test_batch_cut_off_midway_is_repeated(spark, sf_small, monkeypatch, table):
    levels, usage = read_levels(spark, sf_small), read_usage(spark, sf_small)
    late = _late_rows(levels, usage)
    store = StageStore(spark, new_run_dir(spark, "test-stop"))
    ObservationsMerger(store).merge("a", levels, usage.where(~late))
    replace = ObservationsMerger._replace

    def stop_after(self, name, *rest):
        replace(self, name, *rest)
        if name == table:
            raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(ObservationsMerger, "_replace", stop_after)
        with pytest.raises(RuntimeError, match="stopped"):
            ObservationsMerger(store).merge("b", levels.limit(0), usage.where(late))
    got = ObservationsMerger(store).merge("b", levels.limit(0), usage.where(late))
    assert diff(got.toPandas(), observations(levels, usage).toPandas(), OBS_COLUMNS) == ""


def test_empty_batches_and_rows_without_team(spark, odd_dir):
    levels, usage = read_levels(spark, odd_dir), read_usage(spark, odd_dir)
    merger = ObservationsMerger(StageStore(spark, new_run_dir(spark, "test-odd")))
    assert merger.merge("a", levels.limit(0), usage.limit(0)).isEmpty()
    merger.merge("b", levels, usage.where("team_id_hash is not null"))
    got = merger.merge("c", levels.limit(0), usage.where("team_id_hash is null"))
    assert diff(got.toPandas(), observations(levels, usage).toPandas(), OBS_COLUMNS) == ""


def test_new_label_reaches_every_team(spark, sf_small):
    levels, usage = read_levels(spark, sf_small), read_usage(spark, sf_small)
    label = levels.agg(F.max("formation")).first()[0]
    merger = ObservationsMerger(StageStore(spark, new_run_dir(spark, "test-label")))
    merger.merge("a", levels.where(F.col("formation") != label), usage)
    got = merger.merge("b", levels.where(F.col("formation") == label), usage.limit(0))
    assert diff(got.toPandas(), observations(levels, usage).toPandas(), OBS_COLUMNS) == ""


def test_merged_rows_are_written_where_they_lie(spark, sf_small, monkeypatch):
    plans, replace = {}, ObservationsMerger._replace

    def watch(self, name, df, *folders):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        replace(self, name, df, *folders)

    monkeypatch.setattr(ObservationsMerger, "_replace", watch)
    store = StageStore(spark, new_run_dir(spark, "test-lie"))
    ObservationsMerger(store).merge("a", read_levels(spark, sf_small), read_usage(spark, sf_small))
    assert not any("hashpartitioning(_bucket" in plan for plan in plans.values())
    assert all(len([f for f in files if f.endswith(".parquet")]) == 1 for files in _files(store).values())
