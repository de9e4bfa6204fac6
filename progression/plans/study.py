"""The whole study as one restartable job, and the stage-writing wrappers.

``study_run`` runs observations -> focused cohort -> bloc grid -> curve grid
-> leaderboard.  Every stage is written under the run folder with a
completion marker and its row count; a run that stops midway and starts again
with the same run folder reads the finished stages back and redoes only the
rest, and a second complete run recomputes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from progression.operators.stage import StageStore, new_run_dir
from progression.operators.pack import partitions_for
from progression.plans import bloc, cohort, curve, leaderboard
from progression.plans.observations import TEAM, ignored_snapshot_count, observations
from progression.sources.tables import read_levels, read_usage

STAGES = ["observations", "focused", "bloc_scores", "curve_scores", "leaderboard"]


def store_for(spark: SparkSession, job: str, run_dir: str | None = None) -> StageStore:
    return StageStore(spark, run_dir or new_run_dir(spark, job))


def observations_stage(store: StageStore, levels: DataFrame, usage: DataFrame) -> DataFrame:
    """Write the observations table in buckets of teams, recording how many snapshots were ignored."""
    return store.ensure(
        "observations",
        lambda: observations(levels, usage),
        lambda: {"ignored_snapshots": ignored_snapshot_count(levels)},
        buckets=(partitions_for(levels), TEAM),
    )


def focused_stage(store: StageStore, obs: DataFrame) -> DataFrame:
    return store.ensure("focused", lambda: cohort.focus_cohort(obs))


def study_run(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Raw tables to the ranked leaderboard, writing and resuming every stage."""
    return study_tables(store_for(spark, "study", run_dir), read_levels(spark, data_dir), read_usage(spark, data_dir))


def study_tables(store: StageStore, levels: DataFrame, usage: DataFrame) -> DataFrame:
    """The study on any level and usage tables, with its stages in ``store``."""
    obs = observations_stage(store, levels, usage)
    focused = focused_stage(store, obs)
    bloc_scores = bloc.run_bloc_grid_search(focused, store)
    curve_scores = curve.run_saturation_grid_search(focused, store)
    return store.ensure("leaderboard", lambda: leaderboard.model_leaderboard(bloc_scores, curve_scores))


def stage_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    """Row counts recorded for the finished stages of a study run."""
    return StageStore(spark, run_dir).counts(STAGES)
