"""Entry points: one function per job, each taking (spark, data_dir).

``data_dir`` is a folder of Parquet tables named ``formation_levels``,
``formation_use_periods`` and ``export_archives``.  Jobs that write tables
(observations, the focused cohort, score tables, ingestion, streams) write
them under a fresh run folder below the session's checkpoint directory and
return the written table read back; the model jobs first write the focused
cohort there, which cuts the lineage before the model scans.  Jobs that take a
``run_dir`` go on in that folder instead: what is finished there is not redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from progression.operators.stage import StageStore, new_run_dir
from progression.plans import audits, bloc, cohort, curve, discovery, ingest, leaderboard, observations as ob, study
from progression.plans import outlook, repair, spells, validation
from progression.sources import archives as arch
from progression.sources.tables import read_archives, read_levels, read_usage
from progression.sources import tables
from progression.streaming import incremental, latest_level, observations_stream as obs_stream


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_levels(spark, data_dir), read_usage(spark, data_dir)


def _store(spark: SparkSession, job: str, run_dir: str | None = None) -> StageStore:
    return StageStore(spark, run_dir or new_run_dir(spark, job))


def _observations(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    lv, us = _raw(spark, data_dir)
    return study.observations_stage(_store(spark, job), lv, us)


def _focused(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    lv, us = _raw(spark, data_dir)
    store = _store(spark, job)
    return study.focused_stage(store, study.observations_stage(store, lv, us))


# ----- typing, densification and alignment -----


def typed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.typed_levels(read_levels(spark, data_dir))


def typed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.typed_usage(read_usage(spark, data_dir))


def formation_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.formation_domain_table(read_levels(spark, data_dir))


def played_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.played_matches(read_usage(spark, data_dir))


def densify_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.densified_usage(*_raw(spark, data_dir))


def asof_next_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.next_snapshots(*_raw(spark, data_dir))


def prepare_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _observations(spark, data_dir, "observations")


# ----- cohort -----


def cohort_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.cohort_entry(_observations(spark, data_dir, "cohort"))


def cohort_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.cohort_trim(_observations(spark, data_dir, "cohort"))


def gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.gap_days(_observations(spark, data_dir, "cohort"))


def gap_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.gap_violations(_observations(spark, data_dir, "cohort"))


def unexplained_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.unexplained_rises(_observations(spark, data_dir, "cohort"))


def focus_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _focused(spark, data_dir, "focused")


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.cohort_funnel(_observations(spark, data_dir, "cohort"))


def level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.level_share(_focused(spark, data_dir, "cohort"))


# ----- bloc models -----


def bloc_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    return bloc.bloc_accumulate(_focused(spark, data_dir, "bloc"), *bloc.REPORT_MODEL)


def bloc_level_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return bloc.bloc_level_mapping(_focused(spark, data_dir, "bloc"))


def bloc_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return bloc.bloc_model_predict(_focused(spark, data_dir, "bloc"))


def macro_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    return bloc.report_macro_mae(_focused(spark, data_dir, "bloc"))


def level_error_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return bloc.level_error_by_level(_focused(spark, data_dir, "bloc"))


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return bloc.mapping_coverage(_focused(spark, data_dir, "bloc_grid"))


def bloc_grid_search(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    lv, us = _raw(spark, data_dir)
    store = _store(spark, "bloc_grid", run_dir)
    focused = study.focused_stage(store, study.observations_stage(store, lv, us))
    return bloc.run_bloc_grid_search(focused, store)


def bloc_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return bloc.bloc_top_models(bloc_grid_search(spark, data_dir))


def bloc_grid_level_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return bloc.bloc_grid_level_errors(_focused(spark, data_dir, "bloc_grid"))


def bloc_state_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return bloc.bloc_state_volumes(_focused(spark, data_dir, "bloc"))


def confusion_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return bloc.confusion_volumes(_focused(spark, data_dir, "bloc"))


def prediction_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return bloc.prediction_crosstab(_focused(spark, data_dir, "bloc"))


def quality_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bloc.quality_band_counts(_focused(spark, data_dir, "bloc"))


# ----- curve models -----


def saturation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve.saturation_fit(_focused(spark, data_dir, "curve"))


def saturation_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve.saturation_predict(_focused(spark, data_dir, "curve"))


def rounding_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve.rounding_scores(_focused(spark, data_dir, "curve"))


def saturation_grid_search(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    lv, us = _raw(spark, data_dir)
    store = _store(spark, "curve_grid", run_dir)
    focused = study.focused_stage(store, study.observations_stage(store, lv, us))
    return curve.run_saturation_grid_search(focused, store)


def curve_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve.curve_top_models(saturation_grid_search(spark, data_dir))


def curve_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve.curve_diagnostics(_focused(spark, data_dir, "curve"))


def curve_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve.curve_lookup(_focused(spark, data_dir, "curve"))


def curve_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve.curve_volumes(_focused(spark, data_dir, "curve"))


def curve_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve.curve_confusion(_focused(spark, data_dir, "curve"))


# ----- leaderboard and the whole study -----


def study_run(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    return study.study_run(spark, data_dir, run_dir)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.study_run(spark, data_dir)


def best_curve_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboard.best_curve_models(study.study_run(spark, data_dir))


def family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboard.family_counts(study.study_run(spark, data_dir))


def decay_rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.decay_rule_discovery(_focused(spark, data_dir, "discovery"))


def level_transition_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.level_transition_rule(_focused(spark, data_dir, "discovery"))


# ----- how far the models carry -----


def _stages(spark: SparkSession, data_dir: str, job: str, run_dir: str | None) -> tuple[StageStore, DataFrame, DataFrame]:
    """The run's stages with its observations and focused table."""
    store = _store(spark, job, run_dir)
    obs = study.observations_stage(store, *_raw(spark, data_dir))
    return store, obs, study.focused_stage(store, obs)


def bloc_holdout_scores(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    store, _, focused = _stages(spark, data_dir, "holdout", run_dir)
    return validation.bloc_holdout_scores(focused, store)


def leaderboard_stability(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    store, _, focused = _stages(spark, data_dir, "stability", run_dir)
    return validation.leaderboard_stability(focused, store)


def curve_fit_by_formation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.curve_fit_by_formation(_focused(spark, data_dir, "curve"))


def curve_grid_by_level_range(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    store, obs, focused = _stages(spark, data_dir, "level_range", run_dir)
    return validation.curve_grid_by_level_range(obs, focused, store)


def series_outlook(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    store, _, focused = _stages(spark, data_dir, "outlook", run_dir)
    return outlook.series_outlook(focused, store)


def level_history(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Writes the history as a table of its own."""
    return _store(spark, "history", run_dir).ensure("level_history", lambda: spells.level_history(read_levels(spark, data_dir)))


def idle_level_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return spells.idle_level_survival(_observations(spark, data_dir, "survival"), read_levels(spark, data_dir))


def start_state_estimates(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    _, obs, focused = _stages(spark, data_dir, "starts", run_dir)
    return spells.start_state_estimates(obs, focused, read_levels(spark, data_dir))


# ----- archives -----


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return arch.archive_inventory(read_archives(spark, data_dir))


def archive_level_rows(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    return ingest.archive_level_rows(read_archives(spark, data_dir), _store(spark, "archive_levels", run_dir))


def archive_usage_rows(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    return ingest.archive_usage_rows(read_archives(spark, data_dir), _store(spark, "archive_usage", run_dir))


def ingest_export_archives(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    return ingest.ingest_export_archives(read_archives(spark, data_dir), _store(spark, "ingest", run_dir))


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return arch.rejects(arch.member_lines(read_archives(spark, data_dir)))


def daily_archive_loads(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    return ingest.daily_archive_loads(read_archives(spark, data_dir), _store(spark, "daily_loads", run_dir))


def archive_observations(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    return ingest.archive_observations(read_archives(spark, data_dir), _store(spark, "archive_observations", run_dir))


# ----- audits -----


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.date_parse_audit(*_raw(spark, data_dir))


def level_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.level_column_summary(*_raw(spark, data_dir))


def snapshot_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.snapshot_preview(read_levels(spark, data_dir))


def usage_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.usage_label_audit(*_raw(spark, data_dir))


def formation_usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.formation_usage_share(read_usage(spark, data_dir))


def level_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.level_transition_counts(_observations(spark, data_dir, "transitions"))


def level_decay_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.level_decay_by_gap(_observations(spark, data_dir, "decay"))


def repair_usage_labels(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    return repair.repair_usage_labels(*_raw(spark, data_dir), _store(spark, "label_repair", run_dir))


def extraction_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.extraction_calendar(read_levels(spark, data_dir))


def team_subscription_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.team_subscription_spans(read_levels(spark, data_dir))


def snapshot_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.snapshot_key_audit(read_levels(spark, data_dir))


def tied_snapshot_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.tied_snapshot_matches(*_raw(spark, data_dir))


def observation_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.observation_series_stats(_observations(spark, data_dir, "series_stats"))


def busiest_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.busiest_teams(read_levels(spark, data_dir))


def level_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.level_quantiles_approx(read_levels(spark, data_dir))


def distinct_teams_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.distinct_teams_approx(read_usage(spark, data_dir))


# ----- streaming and incremental -----


def latest_level_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    return latest_level.run_latest_level_stream(spark, data_dir, run_dir or new_run_dir(spark, "latest_level"))


def observations_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    return obs_stream.run_observations_stream(spark, data_dir, _store(spark, "observations_stream", run_dir))


def observations_incremental(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    lv, us = _raw(spark, data_dir)
    return incremental.observations_incremental(lv, us, _store(spark, "observations_incremental", run_dir))
