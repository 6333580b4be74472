"""Declared schemas of the eleven league tables and two optional ones.

Tables are always read with these schemas, never by inference, so a change
in the files shows up as an error instead of a silently different type.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "team": _schema(("team_id", L), ("team_name", S)),
    "season": _schema(("season_id", L), ("season_year", I)),
    "venue": _schema(("venue_id", L), ("venue_name", S)),
    "toss_decision": _schema(("toss_id", L), ("toss_name", S)),
    "bowling_style": _schema(("bowling_id", L), ("bowling_skill", S)),
    "player": _schema(("player_id", L), ("player_name", S), ("dob", T.DateType()),
                      ("batting_hand", I), ("bowling_skill", L)),
    "matches": _schema(("match_id", L), ("team_1", L), ("team_2", L), ("season_id", L),
                       ("venue_id", L), ("toss_winner", L), ("toss_decide", L),
                       ("match_winner", L), ("match_date", T.DateType())),
    "player_match": _schema(("match_id", L), ("player_id", L), ("team_id", L)),
    "ball_by_ball": _schema(("match_id", L), ("innings_no", I), ("over_id", I), ("ball_id", I),
                            ("team_batting", L), ("team_bowling", L), ("striker", L),
                            ("bowler", L), ("runs_scored", I), ("loaded_at", T.TimestampType())),
    "extra_runs": _schema(("match_id", L), ("innings_no", I), ("over_id", I), ("ball_id", I),
                          ("extra_type_id", I), ("extra_runs", I)),
    "wicket_taken": _schema(("match_id", L), ("innings_no", I), ("over_id", I), ("ball_id", I),
                            ("player_out", L), ("kind_out", I)),
    "batting_partner": _schema(("match_id", L), ("innings_no", I), ("over_id", I), ("ball_id", I),
                               ("non_striker", L)),
    "fielder_credit": _schema(("match_id", L), ("innings_no", I), ("over_id", I), ("ball_id", I),
                              ("fielder", L)),
}

# Read only by the reports that need them, so a league may lack them.
OPTIONAL_TABLES = ("batting_partner", "fielder_credit")
TABLE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name not in OPTIONAL_TABLES)

# One row per delivery in ball_by_ball; extras and wickets hang off it.
DELIVERY_KEY: list[str] = ["match_id", "innings_no", "over_id", "ball_id"]

# extra_type_id codes
LEG_BYES, WIDES, BYES, NO_BALLS, PENALTY = 1, 2, 3, 4, 5
# kind_out code of a batter who retired hurt (not a wicket on the scorecard)
RETIRED_HURT = 8
