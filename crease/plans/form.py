"""Every player's latest figures going into each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.relations import unique_matches
from crease.plans.scorecards import scored_deliveries
from crease.sources.tables import LeagueTables

FIGURES = ("runs", "balls_faced", "balls_bowled", "runs_conceded", "wickets")


def _match_figures(t: LeagueTables) -> DataFrame:
    """Both roles of every player in every match; deliveries are summed before they leave their match's partition."""
    one, none = F.lit(1), F.lit(0)
    batting = F.struct(F.col("striker").alias("player_id"), "bat_runs", one, none, none, none)
    bowling = F.struct(F.col("bowler").alias("player_id"), none, none, one, "bat_runs", "dismissed")
    schema = "struct<player_id: long, " + ", ".join(f"{c}: long" for c in FIGURES) + ">"
    roles = F.explode(F.array(batting.cast(schema), bowling.cast(schema))).alias("role")
    return scored_deliveries(t).select("match_id", roles).select("match_id", "role.*").filter(
        "player_id IS NOT NULL").groupBy("match_id", "player_id").agg(*(F.sum(c).alias(c) for c in FIGURES))


def form_before_match(t: LeagueTables, last_matches: int = 5) -> DataFrame:
    """One row per appearance with totals over the player's ``last_matches`` matches of earlier days.

    Earlier matches count by date, then by id, for whichever team; a match
    without a delivery of the player still takes its place.  Matches of one day
    do not see each other.  First the totals of every appearance and the few
    before it are taken, then each appearance picks those that ended on the
    latest earlier day, so no row is ever joined to a range of others.
    """
    matches = unique_matches(t).select("match_id", "match_date")
    played = (t.player_match.dropDuplicates(["match_id", "player_id"]).join(matches, "match_id")
              .join(_match_figures(t), ["match_id", "player_id"], "left"))
    career = Window.partitionBy("player_id")
    latest = career.orderBy("match_date", "match_id").rowsBetween(1 - last_matches, Window.currentRow)
    so_far = F.struct(F.count("*").over(latest).alias("matches"), F.col("match_date").alias("last_date"),
                      *(F.coalesce(F.sum(c).over(latest), F.lit(0)).alias(c) for c in FIGURES))
    earlier_days = career.orderBy(F.unix_date("match_date")).rangeBetween(Window.unboundedPreceding, -1)
    form = F.max_by("so_far", F.struct("match_date", "match_id")).over(earlier_days)
    return played.withColumn("so_far", so_far).withColumn("form", form).select(
        "match_id", "player_id", "team_id", "match_date", F.coalesce("form.matches", F.lit(0)).alias("matches"),
        "form.last_date", *(F.coalesce(f"form.{c}", F.lit(0)).alias(c) for c in FIGURES))
