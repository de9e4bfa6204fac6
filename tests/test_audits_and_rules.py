"""Audits, typing, funnel, grid tables and the learned rule against their SQL, on clean and odd rows."""

import pytest
from pyspark.sql import functions as F

from progression.operators.stage import new_run_dir
from progression.plans import bloc, jobs, validation
from progression.streaming.latest_level import LATEST_LEVEL_SQL
from tests.compare import diff
from tests.conftest import duck


@pytest.mark.parametrize(
    "name, sql",
    [
        ("mapping_coverage", bloc.MAPPING_COVERAGE_SQL),
        ("bloc_grid_level_errors", bloc.BLOC_GRID_LEVEL_ERRORS_SQL),
        ("bloc_top_models", bloc.BLOC_TOP_MODELS_SQL),
        ("bloc_holdout_scores", validation.BLOC_HOLDOUT_SCORES_SQL),
    ],
)
def test_grid_table_equals_its_sql(spark, sf_small, name, sql):
    got = getattr(jobs, name)(spark, sf_small).toPandas()
    assert diff(got, duck(sf_small).sql(sql).df(), list(got.columns)) == ""


def test_latest_levels_over_several_batches_late_rows_and_a_restart(spark, sf_small, scratch):
    levels = spark.read.parquet(f"{sf_small}/formation_levels.parquet")
    table, run_dir = f"{scratch}/formation_levels.parquet", new_run_dir(spark, "test-restart")
    part = F.pmod(F.xxhash64("team_id_hash", "date", "level"), F.lit(3))  # dates are spread over all batches
    levels.where(part < 2).repartition(3).write.parquet(table)
    first = jobs.latest_level_stream(spark, scratch, run_dir).count()
    levels.where(part == 2).repartition(2).write.mode("append").parquet(table)
    got = jobs.latest_level_stream(spark, scratch, run_dir).toPandas()
    assert 0 < first <= len(got)
    assert diff(got, duck(sf_small).sql(LATEST_LEVEL_SQL).df(), list(got.columns)) == ""
