"""Teams and venues that are registered twice under spelling variants, and one id for each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.sources.tables import LeagueTables

# Unicode's White_Space characters.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Columns that hold a team's or a venue's id.
TEAM_COLUMNS = {"matches": ("team_1", "team_2", "toss_winner", "match_winner"), "player_match": ("team_id",),
                "ball_by_ball": ("team_batting", "team_bowling")}
VENUE_COLUMNS = {"matches": ("venue_id",)}


@dataclass(frozen=True)
class Unified:
    """The id that each team and venue shares with its variants, and the match data rewritten with them."""

    identities: DataFrame
    tables: dict[str, DataFrame]


def plain_name(name: str) -> Column:
    """A name without case and outer white space, each inner run of white space as one space."""
    return F.lower(F.trim(F.regexp_replace(name, f"[{''.join(map(chr, WHITE_SPACE))}]+", " ")))


def _identities(entity: str, registered: DataFrame, uses: DataFrame) -> DataFrame:
    """``registered(id, name)`` with the smallest id of the same name, and the matches in ``uses(id, match_id)``."""
    named = registered.select("id", "name", plain_name("name").alias("plain"))
    common = named.groupBy("plain").agg(F.min("id").alias("common_id"))
    used = uses.groupBy("id").agg(F.count_distinct("match_id").alias("matches"))
    return named.join(common, "plain").join(used, "id", "left").select(
        F.lit(entity).alias("entity"), "id", "name", "common_id", F.coalesce("matches", F.lit(0)).alias("matches"))


def _rewritten(rows: DataFrame, columns: tuple[str, ...], changed: DataFrame) -> DataFrame:
    """``rows`` with the ids in ``columns`` replaced by their common ids.

    ``changed`` lists only ids that are not their own common id, so it is a
    small side that Spark broadcasts; ids that it lacks, and nulls, stay.
    """
    order = rows.columns
    for column in columns:
        new = changed.select(F.col("id").alias(column), "common_id")
        rows = rows.join(new, column, "left").withColumn(column, F.coalesce("common_id", column)).drop("common_id")
    return rows.select(order)


def unify_ids(t: LeagueTables) -> Unified:
    """Find teams and venues whose names differ in case and white space only, and give each one id.

    Accents and all other characters count.  Rewriting tables that are already
    rewritten changes nothing.
    """
    teams = _identities("team", t.team.select(F.col("team_id").alias("id"), F.col("team_name").alias("name")),
                        t.matches.select("match_id", F.explode(F.array("team_1", "team_2")).alias("id")))
    venues = _identities("venue", t.venue.select(F.col("venue_id").alias("id"), F.col("venue_name").alias("name")),
                         t.matches.select("match_id", F.col("venue_id").alias("id")))
    tables = {name: t.table(name) for name in TEAM_COLUMNS}
    for found, columns in ((teams, TEAM_COLUMNS), (venues, VENUE_COLUMNS)):
        changed = found.filter("id <> common_id").select("id", "common_id")
        tables |= {name: _rewritten(tables[name], those, changed) for name, those in columns.items()}
    return Unified(teams.union(venues), tables)
