"""One wide row per delivery, stored by season, so that reports need no joins."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.cleaning import by_match
from crease.operators.relations import unique_matches
from crease.plans.scorecards import scored_deliveries
from crease.sources.schemas import DELIVERY_KEY
from crease.sources.store import TableStore
from crease.sources.tables import LeagueTables


def delivery_facts(t: LeagueTables) -> DataFrame:
    """Clean deliveries with season, date and venue of their match, extras, wickets and the running score.

    Wickets leave out batters who retired hurt.  ``score_after`` and
    ``wickets_after`` cover the innings up to and including the delivery.  The
    running sums move over one innings at a time, which holds some 130 deliveries.
    """
    so_far = (Window.partitionBy("match_id", "innings_no").orderBy("over_id", "ball_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Laid out like the deliveries; to join matches in fewer partitions, Spark would put the deliveries into as few.
    t = replace(t, matches=by_match(t.matches, t.match_partitions))
    matches = unique_matches(t).select("match_id", "season_id", "match_date", "venue_id")
    bat_runs = F.col("bat_runs").cast("long")
    return scored_deliveries(t).join(matches, "match_id").select(
        *DELIVERY_KEY, "season_id", "match_date", "venue_id", "team_batting", "team_bowling", "striker", "bowler",
        bat_runs.alias("bat_runs"), "extras", (~F.col("illegal")).alias("legal"), F.col("wickets").cast("long").alias("wickets"),
        F.sum(bat_runs + F.col("extras")).over(so_far).alias("score_after"),
        F.sum("wickets").over(so_far).cast("long").alias("wickets_after"))


def store_delivery_facts(t: LeagueTables, store: TableStore) -> DataFrame:
    """Write :func:`delivery_facts` with a folder for each season and return the stored rows.

    Rows are dealt out by season.  Adaptive execution then splits large seasons
    among many tasks, going by their measured size, and every task writes few
    files.  A filter on ``season_id`` reads only the folders of those seasons.
    """
    facts = delivery_facts(t).hint("rebalance", F.col("season_id"))
    return store.write("delivery_facts", facts, by="season_id")
