"""The live jobs end where the batch scorecards are, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import uuid
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crease.operators.cleaning import clean_deliveries
from crease.plans.scorecards import innings_totals
from crease.sources.schemas import SCHEMAS
from crease.sources.tables import load_tables
from crease.streaming import live
from tests.conftest import make_tables, rows_of

T0, T1 = dt.datetime(2013, 4, 1), dt.datetime(2013, 4, 3)


def _run(spark, parts, start, read, scratch):
    """Land each part ``{table: rows}`` and run the job to its end, restarting it for the next part."""
    base = f"{scratch}/live-{uuid.uuid4().hex[:8]}"
    for i, part in enumerate(parts):
        for name in live.KEPT:
            rows = part.get(name, [])
            frame = spark.createDataFrame(rows, SCHEMAS[name]) if isinstance(rows, list) else rows
            frame.write.parquet(f"{base}/landing/{name}/part-{i}")
        start(live.read_feeds(spark, f"{base}/landing", files_per_trigger=4), f"{base}/sink",
              f"{base}/checkpoint", {"availableNow": True}).awaitTermination()
    return read(spark, f"{base}/sink")


def _tally_of(t):
    return (clean_deliveries(t).clean.groupBy("match_id", "striker")
            .agg(F.sum(F.coalesce("runs_scored", F.lit(0))).alias("runs"), F.count(F.lit(1)).alias("balls")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_running_scores_equal_innings_totals_after_restart(spark, data_root, scratch, folder):
    t = load_tables(spark, f"{data_root}/{folder}")
    late = {name: F.col("match_id") % 2 == 1 for name in live.KEPT}
    late["ball_by_ball"] = F.col("loaded_at") >= F.lit(dt.datetime(2014, 1, 1))
    parts = [{n: getattr(t, n).filter(c if i else ~c) for n, c in late.items()} for i in (0, 1)]
    got = _run(spark, parts, live.live_innings_scores, live.read_innings_scores, scratch)
    assert rows_of(got) == rows_of(innings_totals(t))


# One match in four parts: a repeat, a correction to another striker, a stale
# and a late row; its own row, an extra and a wicket arrive after deliveries.
MATCH = (1, 2, 1, 6, 1, 2, 2, 2, dt.date(2013, 4, 1))
PARTS = [
    {"ball_by_ball": [(1, 1, 1, 1, 2, 1, 1, 3, 4, T0), (9, 1, 1, 1, 2, 1, 1, 3, 4, T0)]},
    {"matches": [MATCH], "ball_by_ball": [(1, 1, 1, 1, 2, 1, 1, 3, 4, T0), (1, 1, 1, 3, 2, 1, 2, 3, 1, T0)]},
    {"ball_by_ball": [(1, 1, 1, 3, 2, 1, 1, 3, 6, T1), (1, 1, 1, 1, 2, 1, 1, 3, 0, dt.datetime(2013, 3, 1)),
                      (1, 1, 1, 2, 2, 1, 1, 3, None, T0)],
     "extra_runs": [(1, 1, 1, 2, 2, 1), (1, 1, 1, 2, 2, 1), (1, 1, 7, 7, 2, 5)]},
    {"matches": [MATCH], "wicket_taken": [(1, 1, 1, 3, 1, 1), (1, 1, 1, 1, 1, 8)]},
]


def _whole(spark):
    return make_tables(spark, **{name: [r for p in PARTS for r in p.get(name, [])] for name in live.KEPT})


def test_late_matches_extras_and_wickets_count_in_the_score(spark, scratch):
    got = _run(spark, PARTS, live.live_innings_scores, live.read_innings_scores, scratch)
    # 4 + 0 + 6 off the bat, one wide, one wicket (a retired batter is none), two legal balls
    assert rows_of(got) == [(1, 1, 2, 1, 10, 1, 11, 1, 2)]
    assert rows_of(got) == rows_of(innings_totals(_whole(spark)))


def test_tally_forgets_a_corrected_striker(spark, scratch):
    got = _run(spark, PARTS, live.live_batting_tally, live.read_batting_tally, scratch)
    assert rows_of(got) == [(1, 1, 10, 3)]
    assert rows_of(got) == rows_of(_tally_of(_whole(spark)))


def test_rows_of_a_batch_are_read_in_one_call(monkeypatch):
    calls, load = [], live.json.loads
    monkeypatch.setattr(live.json, "loads", lambda text: calls.append(text) or load(text))
    rows = [f"[1,1,{ball},5,1,2,3,4]" for ball in range(1, 101)] + ["[1,null,1,5,1,2,3,null]"]
    match = live._updated(SimpleNamespace(exists=False), [pd.DataFrame({"feed": "ball_by_ball", "row": rows})])
    assert len(calls) == 1
    assert len(match["ball_by_ball"]) == 101
    assert match["ball_by_ball"]["[1, null, 1]"] == [1, None, 1, 5, 1, 2, 3, None]
