"""Reports requested by name, with parameters given as text, in the order readers expect."""

from __future__ import annotations

import inspect
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.numbering import numbered
from crease.plans.report import ANALYSES
from crease.sources.tables import LeagueTables

# What a report is sorted by first; a minus sign sorts from high to low.  All
# other columns follow from low to high, so that every report has one order.
ORDER = {
    "top_strike_rates": ["-strike_rate"],
    "batting_average": ["-avg_runs"],
    "wickets_per_season": ["-avg_wickets_per_season"],
    "wickets_per_season_corrected": ["-avg_wickets_per_season"],
    "team_venue_record": ["-wins", "losses"],
    "wickets_by_style": ["-wicket_taken"],
    "wickets_by_style_corrected": ["-wicket_taken"],
    "team_runs_per_match": ["-avg_runs_per_match"],
    "team_wickets_per_match": ["-avg_wickets_per_match"],
    "team_wickets_per_match_corrected": ["-avg_wickets_per_match"],
    "team_run_rate": ["-run_rate"],
    "top_venue_batters": ["-total_runs"],
    "top_venue_bowlers": ["-total_wickets"],
    "venue_toss_impact": ["-win_percentage", "-total_matches"],
    "top_batters_per_match": ["-avg_runs_per_match"],
    "top_wicket_takers": ["-total_wickets"],
    "player_scorecard": ["-total_runs"],
    "player_scorecard_corrected": ["-total_runs"],
    "versatile_players": ["-strike_rate", "economy_rate"],
    "player_win_influence": ["-win_percentage"],
    "retention_shortlist": ["-win_percentage"],
    "retention_shortlist_corrected": ["-win_percentage"],
    "venue_scoring_rate": ["-avg_runs_per_ball"],
    "season_points_table": ["season_id", "position"],
    "team_strength": ["-strength"],
    "opponent_adjusted_ratings": ["role", "-adjusted_rate"],
    "strike_rate_intervals": ["-strike_rate"],
    "player_run_values": ["-total_value"],
}


def _parsed(text: str, kind: Any) -> Any:
    """``text`` as a value of the type ``kind``; lists are separated by commas."""
    if kind in (int, float):
        return kind(text)
    if get_origin(kind) in (list, tuple):
        return get_origin(kind)(_parsed(x, get_args(kind)[0]) for x in (text.split(",") if text else []))
    if kind is str or str in get_args(kind):
        return text
    raise ValueError(f"cannot read a {kind} from text")


def requested(t: LeagueTables, name: str, parameters: list[str]) -> DataFrame:
    """The report ``name`` with ``parameters`` such as ``min_matches=2`` or ``counted_extras=1,3``.

    An unknown report or parameter, or a value of the wrong type, raises
    ValueError; parameters left out keep their defaults.
    """
    if name not in ANALYSES:
        raise ValueError(f"unknown report {name!r}")
    report = ANALYSES[name]
    known, types = list(inspect.signature(report).parameters)[1:], get_type_hints(report)
    values = {}
    for parameter in parameters:
        key, given, text = parameter.partition("=")
        if not given or key not in known:
            raise ValueError(f"{name} has no parameter {key!r}; it takes {', '.join(known) or 'none'}")
        try:
            values[key] = _parsed(text, types[key])
        except ValueError:
            raise ValueError(f"{key} must be {getattr(types[key], '__name__', types[key])}, not {text!r}") from None
    return report(t, **values)


def order_of(name: str, result: DataFrame) -> list[Column]:
    """The columns that sort a report's result, most important first."""
    first = ORDER.get(name, [])
    rest = [c for c in result.columns if c not in {f.lstrip("-") for f in first}]
    return [F.col(c[1:]).desc() if c.startswith("-") else F.col(c).asc() for c in first + rest]


def run_report(t: LeagueTables, name: str, parameters: list[str]) -> DataFrame:
    """The rows of :func:`requested` with their ``position`` in the report, from 1."""
    result = requested(t, name, parameters)
    rows = numbered(t.spark, result, order_of(name, result))
    return rows.select((F.col("number") + 1).alias("position"), "row.*").orderBy("position")
