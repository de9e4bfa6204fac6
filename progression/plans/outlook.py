"""What the bloc model says comes next for each series: play that gains a level, rest that loses one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from progression.operators.stage import StageStore
from progression.plans.bloc import BLOC_ACCUMULATE_SQL, BLOC_LEVEL_MAPPING_SQL, ORDER_COLUMNS, REPORT_MODEL
from progression.plans.bloc import bloc_accumulate, level_mapping
from progression.plans.observations import LEVEL, SERIES, SNAP_DATE


def state_outlook(mapping: DataFrame, minutes: int, loss: int) -> DataFrame:
    """Per state of a learned mapping: minutes of the next match to the next level, idle matches to the one below.

    The mapping has a row per state, at most the model's cap, so one window holds it whole.
    """
    state, level = F.col("calculated_bloc"), F.col("calculated_level")
    everything = F.collect_list(F.struct(state.alias("s"), level.alias("l"))).over(Window.partitionBy())
    higher = F.filter("_all", lambda o: (o["s"] > state) & (o["l"] > level))
    lower = F.filter("_all", lambda o: (o["s"] < state) & (o["l"] < level))
    up = F.array_min(F.transform(higher, lambda o: o["s"])) - state
    down = state - F.array_max(F.transform(lower, lambda o: o["s"]))
    return mapping.withColumn("_all", everything).select(
        state, level,
        ((up + loss) * minutes).cast("int").alias("minutes_to_gain"),
        F.ceil(down / loss).cast("int").alias("idle_to_lose"),
    )


def series_outlook(focused: DataFrame, store: StageStore, model=REPORT_MODEL) -> DataFrame:
    """The latest state of every focused series with its outlook."""
    rows = store.ensure("accumulated", lambda: bloc_accumulate(focused, *model))
    # The greatest struct is the last row of the series: nulls come first in both orders.
    last = rows.groupBy(*SERIES).agg(F.max(F.struct(*ORDER_COLUMNS, "calculated_bloc")).alias("last"))
    outlook = state_outlook(level_mapping(rows), *model[1:])
    return last.select(*SERIES, f"last.{SNAP_DATE}", f"last.{LEVEL}", "last.calculated_bloc").join(
        F.broadcast(outlook), "calculated_bloc"  # at most one row per state
    ).select(*SERIES, SNAP_DATE, LEVEL, "calculated_bloc", "calculated_level", "minutes_to_gain", "idle_to_lose")


# SQL statement of the expected result, for DuckDB over the raw tables.

SERIES_OUTLOOK_SQL = f"""
WITH a AS ({BLOC_ACCUMULATE_SQL}), m AS ({BLOC_LEVEL_MAPPING_SQL}),
z AS (
  SELECT *, row_number() OVER (PARTITION BY team_id_hash, formation ORDER BY formation_date DESC, match_date DESC,
                               match_id_hash DESC NULLS LAST, duration DESC, level DESC) AS back
  FROM a
)
SELECT z.team_id_hash, z.formation, z.formation_date, z.level, z.calculated_bloc, m.calculated_level,
       (SELECT (MIN(o.calculated_bloc) - z.calculated_bloc + 1) * 10 FROM m o
        WHERE o.calculated_bloc > z.calculated_bloc AND o.calculated_level > m.calculated_level)::INT AS minutes_to_gain,
       (SELECT z.calculated_bloc - MAX(o.calculated_bloc) FROM m o
        WHERE o.calculated_bloc < z.calculated_bloc AND o.calculated_level < m.calculated_level)::INT AS idle_to_lose
FROM z JOIN m USING (calculated_bloc) WHERE back = 1
"""
