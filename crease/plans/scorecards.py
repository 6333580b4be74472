"""Scorecards and phase reports over the cleaned feeds.

These reports read deliveries as cleaned (one current row per delivery key,
known matches only), extras and dismissals with repeats collapsed, and
matches collapsed to one row per match_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import innings_phase, ratio
from crease.operators.cleaning import (
    clean_deliveries,
    deliveries_with,
    distinct_extras,
    distinct_wickets,
)
from crease.operators.relations import unique_matches
from crease.sources.schemas import DELIVERY_KEY, NO_BALLS, RETIRED_HURT, WIDES
from crease.sources.tables import LeagueTables


def _extras_per_delivery(t: LeagueTables) -> DataFrame:
    """Per delivery key: all extra runs, wide/no-ball runs, whether it was not a legal ball,
    and whether it was a wide (a wide is not a ball faced by the striker)."""
    illegal = F.col("extra_type_id").isin(WIDES, NO_BALLS)
    return distinct_extras(t).groupBy(*DELIVERY_KEY).agg(
        F.sum("extra_runs").alias("extras"),
        F.sum(F.when(illegal, F.col("extra_runs")).otherwise(0)).alias("bowler_extras"),
        F.max(F.coalesce(illegal, F.lit(False))).alias("illegal"),
        F.max(F.coalesce(F.col("extra_type_id") == WIDES, F.lit(False))).alias("wide"))


# Dismissal kinds credited to the bowler: caught, bowled, lbw, stumped,
# caught and bowled, hit wicket (not run out, retired hurt or obstruction).
BOWLER_KINDS = (1, 2, 3, 5, 6, 7)


def _wickets_per_delivery(t: LeagueTables) -> DataFrame:
    return distinct_wickets(t).groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("wicket_rows"),
        F.count_if(F.col("kind_out") != RETIRED_HURT).alias("wickets"),
        F.count("player_out").alias("dismissed"),
        F.count_if(F.col("kind_out").isin(*BOWLER_KINDS)).alias("bowler_wickets"))


def scored_deliveries(t: LeagueTables, *more: DataFrame) -> DataFrame:
    """Clean deliveries with their extras and dismissals attached (0 where none), and the columns of ``more`` feeds.

    See :func:`crease.operators.cleaning.deliveries_with`: nothing is joined by
    delivery, so the rows stay laid out by match.
    """
    rows = deliveries_with(t, _extras_per_delivery(t), _wickets_per_delivery(t), *more)
    return rows.select(
        *DELIVERY_KEY, "team_batting", "team_bowling", "striker", "bowler",
        F.coalesce("runs_scored", F.lit(0)).alias("bat_runs"),
        F.coalesce("extras", F.lit(0)).cast("long").alias("extras"),
        F.coalesce("bowler_extras", F.lit(0)).cast("long").alias("bowler_extras"),
        F.coalesce("illegal", F.lit(False)).alias("illegal"),
        F.coalesce("wide", F.lit(False)).alias("wide"),
        F.coalesce("wicket_rows", F.lit(0)).alias("wicket_rows"),
        F.coalesce("wickets", F.lit(0)).alias("wickets"),
        F.coalesce("dismissed", F.lit(0)).alias("dismissed"),
        F.coalesce("bowler_wickets", F.lit(0)).alias("bowler_wickets"),
        *(c for feed in more for c in feed.columns if c not in DELIVERY_KEY))


def innings_totals(t: LeagueTables) -> DataFrame:
    """Scorecard total of every innings: runs with extras, wickets and legal balls.

    Wickets exclude batters who retired hurt; legal balls exclude wides and
    no-balls.  Batting and bowling team are the smallest seen in the innings.
    """
    return (scored_deliveries(t).groupBy("match_id", "innings_no")
            .agg(F.min("team_batting").alias("team_batting"),
                 F.min("team_bowling").alias("team_bowling"),
                 F.sum("bat_runs").cast("long").alias("bat_runs"),
                 F.sum("extras").alias("extras"),
                 F.sum("wickets").cast("long").alias("wickets"),
                 F.count_if(~F.col("illegal")).alias("legal_balls"))
            .select("match_id", "innings_no", "team_batting", "team_bowling", "bat_runs", "extras",
                    (F.col("bat_runs") + F.col("extras")).alias("total"), "wickets", "legal_balls"))


def _seasons_of_matches(t: LeagueTables) -> DataFrame:
    return unique_matches(t).select("match_id", "season_id").join(t.season, "season_id")


def phase_scoring(t: LeagueTables) -> DataFrame:
    """Bat runs and wickets per batting team and season in the powerplay, middle and death overs."""
    per_match = (scored_deliveries(t).filter(F.col("innings_no").isin(1, 2))
                 .groupBy("match_id", "team_batting", innings_phase().alias("phase"))
                 .agg(F.count(F.lit(1)).alias("deliveries"),
                      F.sum("bat_runs").alias("bat_runs"),
                      F.sum("wicket_rows").alias("wickets")))
    return (per_match.join(_seasons_of_matches(t), "match_id")
            .groupBy("team_batting", "season_year", "phase")
            .agg(F.sum("deliveries").alias("deliveries"),
                 F.sum("bat_runs").cast("long").alias("bat_runs"),
                 F.sum("wickets").cast("long").alias("wickets"))
            .withColumn("runs_per_ball", ratio("bat_runs", "deliveries")))


def bowler_economy_by_phase(t: LeagueTables) -> DataFrame:
    """Runs conceded per six legal balls by each bowler id in each innings phase.

    The bowler is charged bat runs plus wide and no-ball extras; byes and leg
    byes are not charged.  Economy is NULL when no legal ball was bowled.
    """
    return (scored_deliveries(t)
            .filter(F.col("innings_no").isin(1, 2) & F.col("bowler").isNotNull())
            .groupBy("bowler", innings_phase().alias("phase"))
            .agg(F.count_if(~F.col("illegal")).alias("legal_balls"),
                 F.sum(F.col("bat_runs") + F.col("bowler_extras")).cast("long").alias("runs_conceded"))
            .withColumn("economy", ratio("runs_conceded", "legal_balls", scale=6)))


def extras_by_type(t: LeagueTables) -> DataFrame:
    """Extras conceded per bowling team, season and extra type (occurrences and runs)."""
    deliveries = clean_deliveries(t).clean.select(*DELIVERY_KEY, "team_bowling")
    per_match = (distinct_extras(t).join(deliveries, DELIVERY_KEY)
                 .groupBy("match_id", "team_bowling", "extra_type_id")
                 .agg(F.count(F.lit(1)).alias("occurrences"), F.sum("extra_runs").alias("runs")))
    return (per_match.join(_seasons_of_matches(t), "match_id")
            .groupBy("team_bowling", "season_year", "extra_type_id")
            .agg(F.sum("occurrences").alias("occurrences"), F.sum("runs").cast("long").alias("runs")))


def season_batting_leaders(t: LeagueTables, k: int = 5) -> DataFrame:
    """The ``k`` top run scorers (player ids) of every season.

    Ranked by runs, then player id; ``rank`` is unique within a season.
    Spark applies the rank limit inside each partition before the shuffle by
    season, so a season's ranking never has to hold all its batters at once.
    """
    per_match = (clean_deliveries(t).clean
                 .groupBy("match_id", "striker")
                 .agg(F.sum(F.coalesce("runs_scored", F.lit(0))).alias("runs"),
                      F.count(F.lit(1)).alias("balls")))
    per_season = (per_match.join(_seasons_of_matches(t), "match_id")
                  .groupBy("season_year", "striker")
                  .agg(F.sum("runs").cast("long").alias("runs"), F.sum("balls").alias("balls")))
    order = Window.partitionBy("season_year").orderBy(F.desc("runs"), F.asc("striker"))
    leaders = (per_season.withColumn("rank", F.row_number().over(order).cast("int"))
               .filter(F.col("rank") <= k))
    names = t.player.select(F.col("player_id").alias("striker"), "player_name")
    return (leaders.join(names, "striker", "left")
            .select("season_year", "rank", F.col("striker").alias("player_id"), "player_name",
                    "runs", "balls"))


def _both_roles(scored: DataFrame, batting: dict[str, Column], bowling: dict[str, Column]) -> DataFrame:
    """One row per delivery and role: the striker with ``batting`` values, the bowler with ``bowling`` values.

    Both dicts name the same measures; a measure missing from one role is 0
    there.  Rows of a delivery without a recorded bowler keep only the
    batting role.  One pass over the deliveries serves both roles.
    """
    names = list(dict.fromkeys([*batting, *bowling]))
    zero = F.lit(0).cast("long")

    def role(player: str, values: dict[str, Column]) -> Column:
        return F.struct(F.col(player).alias("player_id"),
                        *[values.get(n, zero).cast("long").alias(n) for n in names])

    rows = scored.select("match_id", F.explode(F.array(role("striker", batting), role("bowler", bowling)))
                         .alias("r"))
    return rows.select("match_id", "r.*").filter(F.col("player_id").isNotNull())


def player_career_summary(t: LeagueTables) -> DataFrame:
    """Career batting and bowling totals and the span of seasons, for every player id.

    Both roles come from one pass over the deliveries, summed per match and
    player inside the by-match layout of the cleaned feed before the seasons
    are attached and the careers summed.
    """
    one = F.lit(1)
    roles = _both_roles(scored_deliveries(t),
                        {"runs": F.col("bat_runs"), "balls_faced": one},
                        {"balls_bowled": one, "wickets": F.col("dismissed")})
    counts = ["runs", "balls_faced", "balls_bowled", "wickets"]
    per_match = roles.groupBy("match_id", "player_id").agg(*[F.sum(c).alias(c) for c in counts])
    per_player = (per_match.join(_seasons_of_matches(t), "match_id", "left")
                  .groupBy("player_id")
                  .agg(F.count(F.lit(1)).alias("matches"), *[F.sum(c).alias(c) for c in counts],
                       F.min("season_year").alias("first_season"),
                       F.max("season_year").alias("last_season")))
    zero = F.lit(0).cast("long")
    columns = ["matches", *counts]
    return (t.player.select("player_id", "player_name").join(per_player, "player_id", "left")
            .select("player_id", "player_name",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in columns],
                    "first_season", "last_season"))


def career_averages(t: LeagueTables) -> DataFrame:
    """Cricket's career averages per player id, over the cleaned feeds.

    Batting average is runs per dismissal (a batter who retired hurt is not
    out); bowling average is runs conceded (bat runs plus wides and no-balls)
    per wicket credited to the bowler (run outs, retired hurt and
    obstruction are not); economy is runs conceded per six legal balls and
    bowling strike rate legal balls per wicket.  Averages are NULL when
    their divisor is 0.  Batting and bowling come from one pass over the
    deliveries; dismissals are credited to the player out.
    """
    scored = scored_deliveries(t)
    legal = F.when(~F.col("illegal"), 1).otherwise(0)
    roles = _both_roles(scored, {"runs": F.col("bat_runs")},
                        {"runs_conceded": F.col("bat_runs") + F.col("bowler_extras"),
                         "legal_balls": legal, "bowler_wickets": F.col("bowler_wickets")})
    zero = F.lit(0).cast("long")
    outs = (distinct_wickets(t).filter(F.col("kind_out") != RETIRED_HURT)
            .join(clean_deliveries(t).clean.select(*DELIVERY_KEY), DELIVERY_KEY, "left_semi")
            .select(F.col("player_out").alias("player_id"), F.lit(1).cast("long").alias("dismissals")))
    counts = ["runs", "dismissals", "runs_conceded", "legal_balls", "bowler_wickets"]
    totals = (roles.drop("match_id").withColumn("dismissals", zero)
              .unionByName(outs, allowMissingColumns=True)
              .groupBy("player_id").agg(*[F.sum(c).alias(c) for c in counts]))
    return (t.player.select("player_id", "player_name").join(totals, "player_id", "left")
            .select("player_id", "player_name", *[F.coalesce(F.col(c), zero).alias(c) for c in counts])
            .withColumn("batting_average", ratio("runs", "dismissals"))
            .withColumn("bowling_average", ratio("runs_conceded", "bowler_wickets"))
            .withColumn("economy", ratio("runs_conceded", "legal_balls", scale=6))
            .withColumn("bowling_strike_rate", ratio("legal_balls", "bowler_wickets")))


# A bowler's next over in the same spell comes at most this many overs later
# (bowlers alternate ends, so an unbroken spell has overs o, o+2, o+4, ...).
SPELL_MAX_OVER_GAP = 2


def bowler_spells(t: LeagueTables) -> DataFrame:
    """Spells of each bowler in each innings, with their runs and wickets.

    A spell is a run of the bowler's overs in one innings where each over
    comes at most two overs after the previous one.  Runs conceded are bat
    runs plus wides and no-balls; wickets are those credited to the bowler.
    The window runs per (match, innings, bowler), a partition of at most one
    innings' overs.
    """
    per_over = (scored_deliveries(t).filter(F.col("bowler").isNotNull())
                .groupBy("match_id", "innings_no", "bowler", "over_id")
                .agg(F.count_if(~F.col("illegal")).alias("legal_balls"),
                     F.sum(F.col("bat_runs") + F.col("bowler_extras")).cast("long").alias("runs_conceded"),
                     F.sum("bowler_wickets").cast("long").alias("wickets")))
    order = Window.partitionBy("match_id", "innings_no", "bowler").orderBy("over_id")
    gap = F.col("over_id") - F.lag("over_id").over(order)
    starts = per_over.withColumn("starts", F.when(gap.isNull() | (gap > SPELL_MAX_OVER_GAP), 1).otherwise(0))
    numbered = starts.withColumn(
        "spell_no", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return (numbered.groupBy("match_id", "innings_no", "bowler", "spell_no")
            .agg(F.min("over_id").alias("first_over"), F.max("over_id").alias("last_over"),
                 F.count(F.lit(1)).alias("overs"), F.sum("legal_balls").alias("legal_balls"),
                 F.sum("runs_conceded").alias("runs_conceded"), F.sum("wickets").alias("wickets")))


def innings_pair(t: LeagueTables) -> DataFrame:
    """Per match, its first and second innings side by side, from one pass over the innings totals.

    ``setting_team``/``first_total`` and ``chasing_team``/``second_total``/
    ``second_wickets`` come from innings 1 and 2; ``has_first`` and
    ``has_second`` are true when that innings has deliveries (NULL otherwise).
    The grouping by match runs inside the by-match layout of the cleaned feed.
    """
    innings = F.col("innings_no")

    def of(number: int, column: Column) -> Column:
        return F.max(F.when(innings == number, column))

    return innings_totals(t).groupBy("match_id").agg(
        of(1, F.col("team_batting")).alias("setting_team"),
        of(1, F.col("total")).alias("first_total"),
        of(1, F.lit(True)).alias("has_first"),
        of(2, F.col("team_batting")).alias("chasing_team"),
        of(2, F.col("total")).alias("second_total"),
        of(2, F.col("wickets")).alias("second_wickets"),
        of(2, F.lit(True)).alias("has_second"))


def match_results_summary(t: LeagueTables) -> DataFrame:
    """One line per match: teams, venue, toss, both innings totals and the winner."""
    totals = innings_pair(t).select("match_id", F.col("first_total").alias("first_innings"),
                                    F.col("second_total").alias("second_innings"))
    return (unique_matches(t)
            .join(t.season, "season_id")
            .join(t.venue, "venue_id", "left")
            .join(totals, "match_id", "left")
            .select("match_id", "season_year", "match_date", "venue_name", "team_1", "team_2",
                    "toss_winner", "toss_decide", "first_innings", "second_innings", "match_winner"))


def venue_first_innings_average(t: LeagueTables) -> DataFrame:
    """Mean first-innings total and matches won by the chasing side, per venue."""
    return (unique_matches(t)
            .join(t.venue, "venue_id")
            .join(innings_pair(t).filter(F.col("has_first")), "match_id")
            .groupBy("venue_id", "venue_name")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.avg("first_total").alias("avg_first_innings"),
                 F.count_if(F.col("match_winner") == F.col("chasing_team")).alias("chasing_wins")))


# DuckDB statements of the same results.
CLEAN_DELIVERIES_CTE = """
d AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, innings_no, over_id, ball_id
                                     ORDER BY loaded_at DESC) AS rn
        FROM ball_by_ball WHERE match_id IN (SELECT match_id FROM matches)) WHERE rn = 1),
x AS (SELECT match_id, innings_no, over_id, ball_id, SUM(extra_runs) AS extras,
             SUM(CASE WHEN extra_type_id IN (2, 4) THEN extra_runs ELSE 0 END) AS bowler_extras,
             bool_or(COALESCE(extra_type_id IN (2, 4), false)) AS illegal,
             bool_or(COALESCE(extra_type_id = 2, false)) AS wide
      FROM (SELECT DISTINCT * FROM extra_runs) GROUP BY 1, 2, 3, 4),
w AS (SELECT match_id, innings_no, over_id, ball_id, COUNT(*) AS wicket_rows,
             COUNT(CASE WHEN kind_out <> 8 THEN 1 END) AS wickets, COUNT(player_out) AS dismissed,
             COUNT(CASE WHEN kind_out IN (1, 2, 3, 5, 6, 7) THEN 1 END) AS bowler_wickets
      FROM (SELECT DISTINCT * FROM wicket_taken) GROUP BY 1, 2, 3, 4),
s AS (SELECT d.*, COALESCE(d.runs_scored, 0) AS bat_runs, COALESCE(x.extras, 0) AS extras,
             COALESCE(x.bowler_extras, 0) AS bowler_extras, COALESCE(x.illegal, false) AS illegal,
             COALESCE(x.wide, false) AS wide,
             COALESCE(w.wicket_rows, 0) AS wicket_rows, COALESCE(w.wickets, 0) AS wickets,
             COALESCE(w.dismissed, 0) AS dismissed, COALESCE(w.bowler_wickets, 0) AS bowler_wickets
      FROM d LEFT JOIN x USING (match_id, innings_no, over_id, ball_id)
             LEFT JOIN w USING (match_id, innings_no, over_id, ball_id)),
it AS (SELECT match_id, innings_no, MIN(team_batting) AS team_batting, MIN(team_bowling) AS team_bowling,
              CAST(SUM(bat_runs) AS BIGINT) AS bat_runs, CAST(SUM(extras) AS BIGINT) AS extras,
              CAST(SUM(bat_runs) + SUM(extras) AS BIGINT) AS total, CAST(SUM(wickets) AS BIGINT) AS wickets,
              COUNT(CASE WHEN NOT illegal THEN 1 END) AS legal_balls
       FROM s GROUP BY match_id, innings_no),
um AS (SELECT DISTINCT * FROM matches)
"""

INNINGS_TOTALS_SQL = f"WITH {CLEAN_DELIVERIES_CTE} SELECT * FROM it"

PHASE_SQL = "CASE WHEN over_id <= 6 THEN 'powerplay' WHEN over_id <= 15 THEN 'middle' ELSE 'death' END"

PHASE_SCORING_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE}
SELECT s.team_batting, se.season_year, {PHASE_SQL} AS phase, COUNT(*) AS deliveries,
       CAST(SUM(bat_runs) AS BIGINT) AS bat_runs, CAST(SUM(wicket_rows) AS BIGINT) AS wickets,
       CAST(SUM(bat_runs) AS DOUBLE) / COUNT(*) AS runs_per_ball
FROM s JOIN um ON um.match_id = s.match_id JOIN season se ON se.season_id = um.season_id
WHERE s.innings_no IN (1, 2)
GROUP BY 1, 2, 3
"""

BOWLER_ECONOMY_BY_PHASE_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE}
SELECT bowler, {PHASE_SQL} AS phase, COUNT(CASE WHEN NOT illegal THEN 1 END) AS legal_balls,
       CAST(SUM(bat_runs + bowler_extras) AS BIGINT) AS runs_conceded,
       CAST(6 * SUM(bat_runs + bowler_extras) AS DOUBLE) / NULLIF(COUNT(CASE WHEN NOT illegal THEN 1 END), 0) AS economy
FROM s WHERE innings_no IN (1, 2) AND bowler IS NOT NULL
GROUP BY 1, 2
"""

EXTRAS_BY_TYPE_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE}
SELECT d.team_bowling, se.season_year, e.extra_type_id, COUNT(*) AS occurrences,
       CAST(SUM(e.extra_runs) AS BIGINT) AS runs
FROM (SELECT DISTINCT * FROM extra_runs) e JOIN d USING (match_id, innings_no, over_id, ball_id)
JOIN um ON um.match_id = d.match_id JOIN season se ON se.season_id = um.season_id
GROUP BY 1, 2, 3
"""

SEASON_BATTING_LEADERS_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE},
ps AS (SELECT se.season_year, d.striker, CAST(SUM(COALESCE(d.runs_scored, 0)) AS BIGINT) AS runs, COUNT(*) AS balls
       FROM d JOIN um ON um.match_id = d.match_id JOIN season se ON se.season_id = um.season_id
       GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY season_year ORDER BY runs DESC, striker) AS INTEGER) AS rank FROM ps)
SELECT season_year, rank, striker AS player_id, p.player_name, runs, balls
FROM r LEFT JOIN player p ON p.player_id = r.striker WHERE rank <= 5
"""

PLAYER_CAREER_SUMMARY_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE},
roles AS (SELECT match_id, striker AS player_id, bat_runs AS runs, 1 AS faced, 0 AS bowled, 0 AS wk FROM s
          UNION ALL
          SELECT match_id, bowler, 0, 0, 1, dismissed FROM s WHERE bowler IS NOT NULL),
agg AS (SELECT roles.player_id, COUNT(DISTINCT roles.match_id) AS matches, CAST(SUM(runs) AS BIGINT) AS runs,
               CAST(SUM(faced) AS BIGINT) AS balls_faced, CAST(SUM(bowled) AS BIGINT) AS balls_bowled,
               CAST(SUM(wk) AS BIGINT) AS wickets, MIN(se.season_year) AS first_season, MAX(se.season_year) AS last_season
        FROM roles LEFT JOIN um ON um.match_id = roles.match_id LEFT JOIN season se ON se.season_id = um.season_id
        GROUP BY roles.player_id)
SELECT p.player_id, p.player_name, COALESCE(matches, 0) AS matches, COALESCE(runs, 0) AS runs,
       COALESCE(balls_faced, 0) AS balls_faced, COALESCE(balls_bowled, 0) AS balls_bowled,
       COALESCE(wickets, 0) AS wickets, first_season, last_season
FROM player p LEFT JOIN agg ON agg.player_id = p.player_id
"""

CAREER_AVERAGES_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE},
bat AS (SELECT striker AS player_id, SUM(bat_runs) AS runs FROM s GROUP BY 1),
outs AS (SELECT wk.player_out AS player_id, COUNT(*) AS dismissals
         FROM (SELECT DISTINCT * FROM wicket_taken) wk
         WHERE wk.kind_out <> 8 AND EXISTS (SELECT 1 FROM d WHERE d.match_id = wk.match_id
               AND d.innings_no = wk.innings_no AND d.over_id = wk.over_id AND d.ball_id = wk.ball_id)
         GROUP BY 1),
bowl AS (SELECT bowler AS player_id, SUM(bat_runs + bowler_extras) AS runs_conceded,
                COUNT(CASE WHEN NOT illegal THEN 1 END) AS legal_balls, SUM(bowler_wickets) AS bowler_wickets
         FROM s WHERE bowler IS NOT NULL GROUP BY 1),
c AS (SELECT p.player_id, p.player_name, CAST(COALESCE(bat.runs, 0) AS BIGINT) AS runs,
             CAST(COALESCE(outs.dismissals, 0) AS BIGINT) AS dismissals,
             CAST(COALESCE(bowl.runs_conceded, 0) AS BIGINT) AS runs_conceded,
             CAST(COALESCE(bowl.legal_balls, 0) AS BIGINT) AS legal_balls,
             CAST(COALESCE(bowl.bowler_wickets, 0) AS BIGINT) AS bowler_wickets
      FROM player p LEFT JOIN bat ON bat.player_id = p.player_id LEFT JOIN outs ON outs.player_id = p.player_id
      LEFT JOIN bowl ON bowl.player_id = p.player_id)
SELECT *, CAST(runs AS DOUBLE) / NULLIF(dismissals, 0) AS batting_average,
       CAST(runs_conceded AS DOUBLE) / NULLIF(bowler_wickets, 0) AS bowling_average,
       CAST(6 * runs_conceded AS DOUBLE) / NULLIF(legal_balls, 0) AS economy,
       CAST(legal_balls AS DOUBLE) / NULLIF(bowler_wickets, 0) AS bowling_strike_rate
FROM c
"""

BOWLER_SPELLS_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE},
po AS (SELECT match_id, innings_no, bowler, over_id, COUNT(CASE WHEN NOT illegal THEN 1 END) AS legal_balls,
              CAST(SUM(bat_runs + bowler_extras) AS BIGINT) AS runs_conceded,
              CAST(SUM(bowler_wickets) AS BIGINT) AS wickets
       FROM s WHERE bowler IS NOT NULL GROUP BY 1, 2, 3, 4),
st AS (SELECT *, CASE WHEN over_id - LAG(over_id) OVER w IS NULL OR over_id - LAG(over_id) OVER w > 2
                      THEN 1 ELSE 0 END AS starts
       FROM po WINDOW w AS (PARTITION BY match_id, innings_no, bowler ORDER BY over_id)),
nb AS (SELECT *, CAST(SUM(starts) OVER (PARTITION BY match_id, innings_no, bowler ORDER BY over_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_no
       FROM st)
SELECT match_id, innings_no, bowler, spell_no, MIN(over_id) AS first_over, MAX(over_id) AS last_over,
       COUNT(*) AS overs, CAST(SUM(legal_balls) AS BIGINT) AS legal_balls,
       CAST(SUM(runs_conceded) AS BIGINT) AS runs_conceded, CAST(SUM(wickets) AS BIGINT) AS wickets
FROM nb GROUP BY 1, 2, 3, 4
"""

MATCH_RESULTS_SUMMARY_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE}
SELECT um.match_id, se.season_year, um.match_date, v.venue_name, um.team_1, um.team_2, um.toss_winner,
       um.toss_decide, i1.total AS first_innings, i2.total AS second_innings, um.match_winner
FROM um JOIN season se ON se.season_id = um.season_id LEFT JOIN venue v ON v.venue_id = um.venue_id
LEFT JOIN it i1 ON i1.match_id = um.match_id AND i1.innings_no = 1
LEFT JOIN it i2 ON i2.match_id = um.match_id AND i2.innings_no = 2
"""

VENUE_FIRST_INNINGS_AVERAGE_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE}
SELECT v.venue_id, v.venue_name, COUNT(*) AS matches, AVG(i1.total) AS avg_first_innings,
       COUNT(CASE WHEN um.match_winner = i2.team_batting THEN 1 END) AS chasing_wins
FROM um JOIN venue v ON v.venue_id = um.venue_id JOIN it i1 ON i1.match_id = um.match_id AND i1.innings_no = 1
LEFT JOIN it i2 ON i2.match_id = um.match_id AND i2.innings_no = 2
GROUP BY v.venue_id, v.venue_name
"""
