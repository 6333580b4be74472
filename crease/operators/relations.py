"""Joins the analyses share.

Large fact tables (deliveries, wickets, extras, matches) are joined on their
keys and left to Spark to plan: adaptive execution broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a shuffled sort-merge join otherwise.  Where an analysis only
needs totals, deliveries are aggregated per match first (partial aggregation
runs before the shuffle), so joins to ``matches`` and the dimensions move
aggregates instead of deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.sources.schemas import DELIVERY_KEY
from crease.sources.tables import LeagueTables

# Wickets pair with deliveries either on the whole delivery key, or — as the
# original league reports did — on match, over and ball only, so that a
# wicket also pairs with the same over and ball of the other innings.
FULL_KEY = DELIVERY_KEY
BALL_KEY = ["match_id", "over_id", "ball_id"]


def match_copies(t: LeagueTables, *cols: str) -> DataFrame:
    """One row per match_id with ``cols`` and ``copies``, the number of stored rows.

    Rows sharing a match_id are exact copies, so joining per-match aggregates
    to this and multiplying by ``copies`` equals joining every delivery to
    every stored match row.
    """
    return t.matches.groupBy("match_id", *cols).agg(F.count(F.lit(1)).alias("copies"))


def unique_matches(t: LeagueTables) -> DataFrame:
    """Matches with repeated rows collapsed to one per match_id."""
    return t.matches.dropDuplicates(["match_id"])


def selected_teams(t: LeagueTables, team_name: str | None = None,
                   default_team_id: int = 2) -> DataFrame:
    """Teams whose name equals ``team_name`` ignoring case (team_id, team_name).

    Without a name, the name(s) of ``default_team_id`` are used.  The result
    is a tiny filtered dimension.
    """
    wanted = F.lower(F.col("team_name"))
    if team_name is None:
        keys = t.team.filter(F.col("team_id") == default_team_id).select(wanted.alias("k"))
        return t.team.join(keys, wanted == F.col("k"), "left_semi")
    return t.team.filter(wanted == F.lower(F.lit(team_name)))


def flag_in(df: DataFrame, column: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[column]`` occurs in ``keys[key]`` (left join on distinct keys)."""
    marks = keys.select(F.col(key).alias(f"__{flag}")).distinct().withColumn(flag, F.lit(True))
    joined = df.join(marks, df[column] == marks[f"__{flag}"], "left")
    return joined.drop(f"__{flag}").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def match_sides(matches: DataFrame) -> DataFrame:
    """One row per match row and participating team (``side``); a team playing itself counts once."""
    return matches.withColumn("side", F.explode(F.array_distinct(F.array("team_1", "team_2"))))


def wickets_per(t: LeagueTables, key: list[str], *by: str, wickets: DataFrame | None = None) -> DataFrame:
    """Dismissals summed per ``key`` (+ ``by``): ``wickets`` = non-NULL player_out, ``wicket_rows`` = rows."""
    source = t.wicket_taken if wickets is None else wickets
    return source.groupBy(*key, *by).agg(
        F.count("player_out").alias("wickets"), F.count(F.lit(1)).alias("wicket_rows"))


def deliveries_with_wickets(t: LeagueTables, key: list[str], cols: list[str],
                            by: tuple[str, ...] = ()) -> DataFrame:
    """Deliveries joined to the wickets on ``key`` (inner), one row per delivery row.

    ``wickets`` on each row equals ``count(player_out)`` over the wicket rows
    it pairs with, so summing it equals counting after a row-level join.
    """
    deliveries = t.ball_by_ball.select(*sorted(set(key) | set(cols)))
    return deliveries.join(wickets_per(t, key, *by), key)


def recent_seasons(t: LeagueTables, n: int) -> DataFrame:
    """The ``n`` highest season ids."""
    return t.season.select("season_id").orderBy(F.desc("season_id")).limit(n)


def sum_times(col: str, copies: str = "copies") -> Column:
    """Sum of ``col * copies`` (NULL only when every ``col`` is NULL)."""
    return F.sum(F.col(col) * F.col(copies))
