"""In-play win probabilities never see their own match's result or later overs."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from crease.plans.chase import chase_situations, fit_curve, in_play_win_probability
from tests.conftest import make_tables, rows_of


def test_situations_of_a_small_league(spark):
    t = make_tables(spark)
    # match 1: 11 with extras in innings 1; innings 2 has 1, two leg byes and 2 off three legal balls
    assert rows_of(chase_situations(t).filter("match_id = 1")) == [(1, 1, 12 - 5, 3, 0, False)]
    assert rows_of(in_play_win_probability(make_tables(spark, matches=[(1, 2, 1, 6, 1, 2, 2, None)]))) == [
        (1, 1, 7, 3, 0, 0.5)]


def test_probabilities_are_no_worse_than_the_base_rate(sf001):
    scored = in_play_win_probability(sf001).join(
        chase_situations(sf001).select("match_id", "over_id", "won"), ["match_id", "over_id"])
    rows = scored.filter("won IS NOT NULL").select("win_probability", F.col("won").cast("int").alias("won")).toPandas()
    share = rows["won"].mean()
    assert len(rows) > 5000
    assert ((rows["win_probability"] - rows["won"]) ** 2).mean() <= share * (1 - share) + 0.02


def test_curve_finds_planted_weights():
    rng = np.random.default_rng(3)
    situations, planted = np.column_stack([np.ones(400), rng.normal(size=(400, 2))]), np.array([0.5, -2.0, 1.0])
    played = np.full(400, 500)
    won = rng.binomial(played, 1 / (1 + np.exp(-situations @ planted)))
    assert np.allclose(fit_curve(situations, won, played), planted, atol=0.05)
    assert (fit_curve(np.zeros((0, 3)), np.zeros(0), np.zeros(0)) == 0).all()


def test_own_result_and_later_overs_change_nothing(sf001):
    chased = chase_situations(sf001).filter("won IS NOT NULL").first().match_id
    this = F.col("match_id") == chased
    other = F.when(this, F.when(F.col("match_winner") == F.col("team_1"), F.col("team_2")).otherwise(F.col("team_1")))
    changed = replace(
        sf001, matches=sf001.matches.withColumn("match_winner", F.coalesce(other, "match_winner")),
        ball_by_ball=sf001.ball_by_ball.filter(~this | (F.col("innings_no") != 2) | (F.col("over_id") <= 5)))
    before, after = (rows_of(in_play_win_probability(t).filter(this & (F.col("over_id") <= 5))) for t in (sf001, changed))
    assert before and before == after
