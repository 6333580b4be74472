"""Reports on the players beside the striker and the bowler: batting partners and fielders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.plans.scorecards import scored_deliveries
from crease.sources.schemas import DELIVERY_KEY
from crease.sources.tables import LeagueTables

CAUGHT, RUN_OUT, STUMPED, CAUGHT_AND_BOWLED = 1, 4, 5, 6


def partnerships(t: LeagueTables, batting_partner: DataFrame) -> DataFrame:
    """Runs and legal balls of every two batters who were in together, per innings.

    ``batting_partner`` names the non-striker of each delivery; deliveries
    without one, or with the striker in that place, are left out.  A pair that
    resumes later stays one row, numbered by its first delivery.
    """
    balls = scored_deliveries(t, batting_partner.select(*DELIVERY_KEY, "non_striker")).filter("striker <> non_striker").withColumns({
        "batter_1": F.least("striker", "non_striker"), "batter_2": F.greatest("striker", "non_striker")})

    def runs_of(batter: str):
        return F.sum(F.when(F.col("striker") == F.col(batter), F.col("bat_runs")).otherwise(0)).cast("long")

    pairs = balls.groupBy("match_id", "innings_no", "batter_1", "batter_2").agg(
        F.min(F.col("over_id").cast("long") * 2 ** 32 + F.col("ball_id")).alias("first"),
        runs_of("batter_1").alias("batter_1_runs"), runs_of("batter_2").alias("batter_2_runs"),
        F.sum("extras").alias("extras"), F.count_if(~F.col("illegal")).alias("legal_balls"))
    stand = F.row_number().over(Window.partitionBy("match_id", "innings_no").orderBy("first"))
    return pairs.select("match_id", "innings_no", "batter_1", "batter_2", stand.alias("stand_no"),
                        "batter_1_runs", "batter_2_runs", "extras",
                        (F.col("batter_1_runs") + F.col("batter_2_runs") + F.col("extras")).alias("runs"),
                        "legal_balls")


def fielding_summary(t: LeagueTables, fielder_credit: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs per fielder id; a run-out counts in full for everyone credited.

    ``fielder_credit`` names who fielded the ball of a dismissal.  Credits are
    matched with their dismissals first, so the delivery feed is only asked
    whether those few deliveries exist.
    """
    dismissals = t.wicket_taken.filter(F.col("kind_out").isin(CAUGHT, RUN_OUT, STUMPED, CAUGHT_AND_BOWLED))
    credited = (fielder_credit.filter("fielder IS NOT NULL").join(dismissals, DELIVERY_KEY)
                .select(*DELIVERY_KEY, "fielder", "kind_out").distinct()
                .join(t.ball_by_ball, DELIVERY_KEY, "left_semi"))
    kind = F.col("kind_out")
    counts = credited.groupBy("fielder").agg(
        F.count_if(kind.isin(CAUGHT, CAUGHT_AND_BOWLED)).alias("catches"),
        F.count_if(kind == STUMPED).alias("stumpings"), F.count_if(kind == RUN_OUT).alias("run_outs"))
    names = t.player.select(F.col("player_id").alias("fielder"), "player_name")
    return counts.join(names, "fielder", "left").select(
        "fielder", "player_name", "catches", "stumpings", "run_outs")
