"""Tables that jobs keep: unified ids, delivery facts and player summaries under late batches."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from crease.operators import player_summaries
from crease.operators.cleaning import clean_deliveries
from crease.operators.identities import unify_ids
from crease.plans.facts import delivery_facts, store_delivery_facts
from crease.plans.scorecards import innings_totals
from tests.conftest import make_tables, rows_of

CUTS = [dt.datetime(2026, month, 1) for month in (1, 5, 8)]


def test_spelling_variants_share_the_smallest_id(spark):
    # made-up variants: white space of several kinds and case are ignored, accents and hyphens are not
    t = make_tables(spark, team=[(9, "New  York "), (4, "new york"), (5, "Néw York"), (2, "New-York"), (7, " NEW\tYORK")],
                    venue=[(1, "Oval"), (2, "OVAL"), (3, "Park")],
                    matches=[(1, 9, 5, 6, 2, 9, 2, 7), (1, 9, 5, 6, 2, 9, 2, 7), (2, 7, 7, 6, 2, 88, 1, None)])
    unified = unify_ids(t)
    assert rows_of(unified.identities) == sorted([
        ("team", 9, "New  York ", 4, 1), ("team", 4, "new york", 4, 0), ("team", 5, "Néw York", 5, 1),
        ("team", 2, "New-York", 2, 0), ("team", 7, " NEW\tYORK", 4, 1), ("venue", 1, "Oval", 1, 0),
        ("venue", 2, "OVAL", 1, 2), ("venue", 3, "Park", 3, 0)], key=repr)
    got = unified.tables["matches"].select("match_id", "team_1", "team_2", "toss_winner", "match_winner", "venue_id")
    assert rows_of(got) == sorted([(1, 4, 5, 4, 4, 1), (1, 4, 5, 4, 4, 1), (2, 4, 4, 88, None, 1)], key=repr)


def test_unifying_again_changes_nothing(odd):
    once = unify_ids(odd).tables
    assert all(df.count() == odd.table(name).count() for name, df in once.items())
    again = unify_ids(replace(odd, **once)).tables
    for name in once:
        assert once[name].exceptAll(again[name]).isEmpty() and again[name].exceptAll(once[name]).isEmpty()


def test_running_scores_end_at_the_innings_totals(odd):
    ends = delivery_facts(odd).groupBy("match_id", "innings_no").agg(
        F.max_by("score_after", F.struct("over_id", "ball_id")).alias("total"),
        F.max_by("wickets_after", F.struct("over_id", "ball_id")).alias("wickets"))
    assert rows_of(ends) == rows_of(innings_totals(odd).select("match_id", "innings_no", "total", "wickets"))


def test_facts_of_a_small_league(spark):
    # made-up extras: a no-ball that also ran byes stays one delivery
    t = make_tables(spark, extra_runs=[(1, 1, 1, 2, 4, 1), (1, 1, 1, 2, 3, 2), (1, 1, 1, 3, 1, 1)])
    got = delivery_facts(t).filter("match_id = 1 AND innings_no = 1").select(
        "over_id", "ball_id", "season_id", "venue_id", "bat_runs", "extras", "legal", "wickets", "score_after", "wickets_after")
    assert rows_of(got) == [(1, 1, 6, 1, 4, 0, True, 0, 4, 0), (1, 2, 6, 1, 0, 3, False, 0, 7, 0),
                            (1, 3, 6, 1, 0, 1, True, 1, 8, 1), (2, 1, 6, 1, 6, 0, True, 0, 14, 1)]


def test_matches_are_laid_out_like_the_deliveries_of_the_facts(spark, monkeypatch, capsys):
    monkeypatch.setattr("crease.sources.tables.MATCHES_PER_PARTITION", 1)
    t = make_tables(spark, matches=[(match, 2, 1, 6, 1, 2, 2, 2) for match in range(1, 13)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        delivery_facts(t).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert dealt and all("hashpartitioning(match_id#" in line and ", 12), REPARTITION_BY_NUM" in line for line in dealt)


def _fresh(t):
    """The summaries counted anew over the whole feed."""
    rows = clean_deliveries(t).clean
    sides = [rows.join(t.player, rows[role] == t.player.player_id).groupBy("player_name").agg(
        F.sum("runs_scored").alias(f"{role}_runs"), F.count("*").alias(f"{role}_balls")) for role in ("striker", "bowler")]
    return sides[0].join(sides[1], "player_name", "full").select(
        "player_name", "striker_runs", F.coalesce("striker_balls", F.lit(0)), F.coalesce("bowler_balls", F.lit(0)), "bowler_runs")


@pytest.mark.parametrize("bundle", ["sf001", "odd"])
def test_summaries_equal_a_fresh_count_after_every_batch(spark, bundle, request):
    t = request.getfixturevalue(bundle)
    arrived, version = F.col("loaded_at"), None
    for begin, end in zip([None, *CUTS], [*CUTS, None]):
        until = t.ball_by_ball.filter(arrived < F.lit(end)) if end else t.ball_by_ball
        so_far = replace(t, ball_by_ball=until)
        if version is None:
            version = player_summaries.create(spark, clean_deliveries(so_far).clean, matches_per_block=50)
        else:
            batch = until.filter(arrived >= F.lit(begin))
            version = player_summaries.apply(spark, version, batch, t.matches, matches_per_block=50)
        assert rows_of(player_summaries.read(spark, version, t.player)) == rows_of(_fresh(so_far))
    again = player_summaries.apply(spark, version, batch, t.matches, matches_per_block=50)
    assert rows_of(player_summaries.read(spark, again, t.player)) == rows_of(_fresh(t))


def test_a_correction_takes_back_what_it_replaces(spark):
    t = make_tables(spark)
    version = player_summaries.create(spark, clean_deliveries(t).clean)
    # made-up correction: the six of match 1 was hit by player 1 and worth four
    late = spark.createDataFrame([(1, 1, 2, 1, 2, 1, 1, 4, 4, dt.datetime(2014, 1, 1))], t.ball_by_ball.schema)
    version = player_summaries.apply(spark, version, late, t.matches)
    got = {r.player_name: (r.total_runs, r.balls_faced) for r in player_summaries.read(spark, version, t.player).collect()}
    assert got["Asha"] == (8, 5) and got["Bo"] == (2, 3)


def test_a_late_batch_is_picked_out_of_its_feed_once(spark):
    t = make_tables(spark)
    version = player_summaries.create(spark, clean_deliveries(t).clean)
    # made-up late rows: a new delivery that comes twice, one without bowler and ball, one of an unknown match
    at = dt.datetime(2014, 1, 1)
    late = spark.createDataFrame([(1, 1, 2, 2, 2, 1, 1, 4, 3, at)] * 2 + [(2, 1, 1, None, 1, 2, 3, None, None, at),
                                 (9, 1, 1, 1, 1, 2, 3, 1, 6, at)], t.ball_by_ball.schema)
    rows_seen = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def arrived(_):
        rows_seen.add(1)
        return True

    after = player_summaries.apply(spark, version, late.filter(arrived("match_id")), t.matches)
    assert rows_seen.value == late.count()
    was, now = ({r.player_name: tuple(r)[1:] for r in player_summaries.read(spark, v, t.player).collect()} for v in (version, after))
    assert was == {"Asha": (4, 4, 3, 3), "Bo": (8, 4, 3, 12), "Cy": (7, 3, 5, 4)}
    assert now == {"Asha": (7, 5, 3, 3), "Bo": (8, 4, 4, 15), "Cy": (7, 4, 5, 4)}


def test_an_empty_batch_changes_no_summary(spark):
    t = make_tables(spark)
    version = player_summaries.create(spark, clean_deliveries(t).clean)
    after = player_summaries.apply(spark, version, t.ball_by_ball.filter("false"), t.matches)
    assert rows_of(player_summaries.read(spark, after, t.player)) == rows_of(player_summaries.read(spark, version, t.player))
