import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from progression.operators.stage import StageStore, new_run_dir
from progression.plans import bloc, cohort
from progression.plans import observations as ob
from progression.sources.tables import read_levels, read_usage
from progression.streaming.incremental import observations_incremental
from progression.streaming.latest_level import run_latest_level_stream
from progression.streaming.observations_stream import run_observations_stream
from tests.compare import diff

# Made-up export files for the tests: hashes, dates and levels are invented.
LEVELS_CSV = (
    "\ufeffteam_id_hash,date,formation,level\r\n"
    '"aa","2022-01-04","4-4-2",3\r\n'
    "aa,2022-1-7,4-4-2,NA\r\n"
    "aa,2022-01-11,4-4-2\r\n"
    'aa,2022-01-11,"4-4-2",x\r\n'
    "\r\n"
)
USAGE_CSV = (
    "team_id_hash,match_id_hash,match_date,formation,duration\n"
    "aa,m1,2022-01-05,4-4-2,90\n"
    "aa,m2,NA,4-4-2,\n"
    "aa,m3,2022-01-08,4-4-2,45,extra\n"
)


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


@pytest.fixture
def archives(spark):
    sound = _zip({"export/FormationExperience.csv": LEVELS_CSV, "export/FormationusePeriod.csv": USAGE_CSV, "README.txt": "hi"})
    rows = [
        (1, "a.zip", dt.datetime(2022, 9, 7), sound),
        (2, "b.zip", dt.datetime(2022, 9, 8), _zip({"FormationExperience.csv": LEVELS_CSV})),
        (3, "c.zip", dt.datetime(2022, 9, 9), sound[: len(sound) // 2]),
        (4, "d.zip", dt.datetime(2022, 9, 10), sound),
    ]
    return spark.createDataFrame(rows, "archive_id long, file_name string, exported_at timestamp_ntz, content binary")


def _batch_obs(spark, data_dir):
    return ob.observations(read_levels(spark, data_dir), read_usage(spark, data_dir)).toPandas()


def test_incremental_equals_full_rebuild(spark, sf_small):
    store = StageStore(spark, new_run_dir(spark, "test-incremental"))
    got = observations_incremental(read_levels(spark, sf_small), read_usage(spark, sf_small), store).toPandas()
    want = _batch_obs(spark, sf_small)
    assert diff(got, want, list(want.columns)) == ""
    again = observations_incremental(read_levels(spark, sf_small), read_usage(spark, sf_small), store).toPandas()
    assert diff(again, want, list(want.columns)) == ""


def test_observation_stream_equals_batch(spark, sf_small):
    store = StageStore(spark, new_run_dir(spark, "test-stream"))
    got = run_observations_stream(spark, sf_small, store).toPandas()
    want = _batch_obs(spark, sf_small)
    assert diff(got, want, list(want.columns)) == ""


def test_latest_level_stream(spark, sf_small):
    got = run_latest_level_stream(spark, sf_small, new_run_dir(spark, "test-latest")).toPandas()
    t = ob.snapshots(read_levels(spark, sf_small))
    latest = t.groupBy("team_id_hash", "formation").agg(F.max("formation_date").alias("latest_date"))
    want = (
        t.join(latest, ["team_id_hash", "formation"])
        .where(F.col("formation_date") == F.col("latest_date"))
        .groupBy("team_id_hash", "formation", "latest_date")
        .agg(F.min("level").alias("min_level"), F.max("level").alias("max_level"), F.count(F.lit(1)).alias("rows_on_latest"))
        .toPandas()
    )
    assert diff(got, want, list(want.columns)) == ""


def test_grid_restart_skips_scored_configurations(spark, sf_small):
    store = StageStore(spark, new_run_dir(spark, "test-restart"))
    focused = cohort.focus_cohort(ob.observations(read_levels(spark, sf_small), read_usage(spark, sf_small)))
    grid = bloc.bloc_grid()[:6]
    # A pass that finished before a stop: its stored scores must be reused, not recomputed.
    marker = spark.createDataFrame(
        [(g[0], g[1], g[2], g[3], -1.0) for g in grid[:3]],
        "config_id int, nb_of_blocs int, bloc_duration int, bloc_lost int, score double",
    )
    store.write("bloc_scores_part_00001_00003", marker)
    out = {r.config_id: r.score for r in bloc.run_bloc_grid_search(focused, store, grid, configs_per_pass=3).collect()}
    assert [out[i] for i in (1, 2, 3)] == [-1.0, -1.0, -1.0]
    assert all(out[i] >= 0 for i in (4, 5, 6))


def _parse_date(text):
    import re

    m = re.match(r"^(\d{4})-(\d{1,2})-(\d{1,2})", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def _level_rows_by_loop(pdf):
    """Snapshot rows of every readable archive, parsed line by line with the csv module."""
    import csv

    out = []
    for aid, content in zip(pdf["archive_id"], pdf["content"]):
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        for info in z.infolist():
            if info.filename.rsplit("/", 1)[-1].lower() != "formationexperience.csv":
                continue
            text = z.read(info).decode("utf-8", errors="replace")
            text = text[1:] if text.startswith("\ufeff") else text
            for no, line in enumerate(text.split("\n"), start=1):
                line = line[:-1] if line.endswith("\r") else line
                if no == 1 or line == "":
                    continue
                fields = next(csv.reader([line]))
                if len(fields) != 4:
                    continue
                team, date, formation, level = (None if f in ("", "NA") else f for f in fields)
                lv = int(level) if level is not None and level.lstrip("-").isdigit() else None
                out.append((int(aid), no, team, _parse_date(date), formation, lv))
    return sorted(out, key=repr)


def test_stream_reads_a_folder_table_by_its_address(spark, sf_small, scratch):
    read_levels(spark, sf_small).limit(500).repartition(3).write.parquet(f"{scratch}/formation_levels.parquet")
    plain = run_latest_level_stream(spark, scratch, new_run_dir(spark, "plain")).toPandas()
    address = run_latest_level_stream(spark, f"file://{scratch}", new_run_dir(spark, "address"), max_files=1).toPandas()
    assert len(plain) > 0
    assert diff(plain, address) == ""
