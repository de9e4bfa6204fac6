import datetime as dt

import pytest

from progression.operators.stage import StageStore, new_run_dir
from progression.plans import bloc, jobs
from tests.compare import diff
from tests.conftest import duck

LEVELS = "team_id_hash string, date string, formation string, level int"


def _best_starts(rows, mapping, cap=30):
    """Least mean error over all starts, tried one after another."""
    tried = []
    for start in range(1, cap + 1):
        state, error = start, 0
        for r in rows:
            state = max(1, min(cap, state + r.duration // 10 - 1))
            below = [s for s in mapping if s <= state]
            error += abs(mapping[max(below) if below else min(mapping)] - r.level)
        tried.append((error / len(rows), start, state))
    least = min(t[0] for t in tried)
    best = [t for t in tried if t[0] == least]
    return best[0][1], best[-1][1], best[0][2], least


@pytest.mark.parametrize("batch", [10000, 7])
def test_starts_equal_every_start_tried_in_turn(spark, sf_small, batch):
    """Small batches cut spells apart, which must not change them."""
    run_dir = new_run_dir(spark, "test-starts")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = jobs.start_state_estimates(spark, sf_small, run_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    store = StageStore(spark, run_dir)
    mapping = {r.calculated_bloc: r.calculated_level for r in bloc.bloc_level_mapping(store.read("focused")).collect()}
    days: dict = {}
    for r in duck(sf_small).sql("SELECT DISTINCT team_id_hash, date FROM formation_levels").fetchall():
        days.setdefault(r[0], []).append(r[1])
    returns = {}
    for team, texts in days.items():
        known = sorted({dt.date(*map(int, t[:10].split("-"))) for t in texts if t and _is_date(t)})
        returns[team] = [b for a, b in zip(known, known[1:]) if (b - a).days > 6]
    want: dict = {}
    order = lambda r: (r.formation_date, r.match_date, r.match_id_hash or "", r.duration, r.level)
    for r in sorted(store.read("observations").collect(), key=order):
        stretch = sum(day <= r.formation_date for day in returns[r.team_id_hash])
        want.setdefault((r.team_id_hash, r.formation), {}).setdefault(stretch, []).append(r)
    assert len(got) == sum(map(len, want.values())) and got["rows"].sum() == store.read("observations").count()
    assert got["spell_no"].max() > 1
    for s in got.sample(400, random_state=1).itertuples():
        rows = list(want[s.team_id_hash, s.formation].values())[s.spell_no - 1]
        assert (s.first_date, s.last_date, s.rows) == (rows[0].formation_date, rows[-1].formation_date, len(rows))
        assert (s.start_low, s.start_high, s.end_bloc, s.mean_abs_error) == pytest.approx(_best_starts(rows, mapping))


def _is_date(text: str) -> bool:
    try:
        return bool(dt.date(*map(int, text[:10].split("-"))))
    except ValueError:
        return False
