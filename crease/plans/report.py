"""Run every analysis over one set of tables and write each result to its own folder."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.plans import (
    approx,
    batting,
    bowling,
    cards,
    model,
    overview,
    par_scores,
    players,
    quality,
    ratings,
    scorecards,
    scoring,
    scouting,
    selection,
    standings,
    strength,
    teams,
    venues,
)
from crease.operators.cleaning import clean_deliveries
from crease.sources.store import TableStore
from crease.sources.tables import LeagueTables

# Every analysis of a table bundle, with its default parameters.
ANALYSES: dict[str, Callable[[LeagueTables], DataFrame]] = {
    "team_season_runs": overview.team_season_runs,
    "players_over_age": overview.players_over_age,
    "team_season_wins": overview.team_season_wins,
    "top_strike_rates": batting.top_strike_rates,
    "batting_average": batting.batting_average,
    "player_season_runs": batting.player_season_runs,
    "top_venue_batters": batting.top_venue_batters,
    "top_batters_per_match": batting.top_batters_per_match,
    "batting_summary": batting.batting_summary,
    "wickets_per_season": bowling.wickets_per_season,
    "wickets_per_season_corrected": bowling.wickets_per_season_corrected,
    "wickets_by_style": bowling.wickets_by_style,
    "wickets_by_style_corrected": bowling.wickets_by_style_corrected,
    "hand_wicket_rank": bowling.hand_wicket_rank,
    "player_season_wickets": bowling.player_season_wickets,
    "top_venue_bowlers": bowling.top_venue_bowlers,
    "top_wicket_takers": bowling.top_wicket_takers,
    "bowling_summary": bowling.bowling_summary,
    "dismissal_kinds": bowling.dismissal_kinds,
    "above_average_all_rounders": selection.above_average_all_rounders,
    "player_scorecard": selection.player_scorecard,
    "player_scorecard_corrected": selection.player_scorecard_corrected,
    "versatile_players": selection.versatile_players,
    "player_win_influence": selection.player_win_influence,
    "retention_shortlist": selection.retention_shortlist,
    "retention_shortlist_corrected": selection.retention_shortlist_corrected,
    "team_season_trend": teams.team_season_trend,
    "team_win_percentage": teams.team_win_percentage,
    "team_runs_per_match": teams.team_runs_per_match,
    "team_run_rate": teams.team_run_rate,
    "team_wickets_per_match": teams.team_wickets_per_match,
    "team_wickets_per_match_corrected": teams.team_wickets_per_match_corrected,
    "team_season_record": teams.team_season_record,
    "head_to_head_record": teams.head_to_head_record,
    "season_points_table": standings.season_points_table,
    "player_presence_effect": standings.player_presence_effect,
    "team_elo_ratings_by_season": standings.team_elo_ratings_by_season,
    "team_venue_record": venues.team_venue_record,
    "team_toss_impact": venues.team_toss_impact,
    "venue_toss_impact": venues.venue_toss_impact,
    "venue_scoring_rate": venues.venue_scoring_rate,
    "home_advantage": venues.home_advantage,
    "toss_decision_trend": venues.toss_decision_trend,
    "innings_totals": scorecards.innings_totals,
    "phase_scoring": scorecards.phase_scoring,
    "bowler_economy_by_phase": scorecards.bowler_economy_by_phase,
    "extras_by_type": scorecards.extras_by_type,
    "season_batting_leaders": scorecards.season_batting_leaders,
    "player_career_summary": scorecards.player_career_summary,
    "match_results_summary": scorecards.match_results_summary,
    "career_averages": scorecards.career_averages,
    "bowler_spells": scorecards.bowler_spells,
    "venue_first_innings_average": scorecards.venue_first_innings_average,
    "batter_boundaries": scoring.batter_boundaries,
    "bowler_dot_balls": scoring.bowler_dot_balls,
    "batter_bowler_matchups": scoring.batter_bowler_matchups,
    "innings_progression": scoring.innings_progression,
    "chase_success_by_target": scoring.chase_success_by_target,
    "highest_individual_scores": scoring.highest_individual_scores,
    "best_bowling_figures": scoring.best_bowling_figures,
    "match_margins": scoring.match_margins,
    "namesake_players": players.namesake_players,
    "player_appearances": players.player_appearances,
    "column_profile": quality.column_profile,
    "data_quality_report": quality.data_quality_report,
    "approx_distinct_batters_per_season": approx.approx_distinct_batters_per_season,
    "approx_innings_total_quantiles": approx.approx_innings_total_quantiles,
    "match_outcome_model": model.match_outcome_model,
    "team_strength": strength.team_strength,
    "opponent_adjusted_ratings": ratings.opponent_adjusted_ratings,
    "strike_rate_intervals": ratings.strike_rate_intervals,
    "par_score_by_resources": par_scores.par_score_by_resources,
    "match_scorecards": cards.match_scorecards,
    "restated_innings_totals": cards.restated_innings_totals,
    "player_run_values": cards.player_run_values,
    "similar_players": scouting.similar_players,
    "venue_specialists": scouting.venue_specialists,
}


def run_analysis_report(t: LeagueTables, store: TableStore,
                        analyses: dict[str, Callable[[LeagueTables], DataFrame]] | None = None,
                        concurrent_jobs: int = 4) -> DataFrame:
    """Write every analysis to ``<store>/report/<name>/<run>`` and list what was written.

    Each analysis runs as its own Spark job straight from the tables to its
    folder; up to ``concurrent_jobs`` are submitted at once so that small
    reports share the cluster instead of queueing.  The returned DataFrame
    (analysis, path, row_count) reads the written results back, so its
    counts are those of the stored files.

    The cleaned delivery feed is written once first (``report/clean_deliveries``)
    and every report that needs current deliveries reads it, instead of each
    re-deriving it with its own shuffle of the raw feed.  The written table
    also cuts the lineage, so a lost executor never forces a re-clean.
    """
    chosen = analyses or ANALYSES
    t = replace(t, current_deliveries=store.write("report/clean_deliveries", clean_deliveries(t).clean))

    def write(name: str) -> DataFrame:
        result = store.write(f"report/{name}", chosen[name](t))
        return (result.agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("analysis"),
                        F.lit(store.path(f"report/{name}")).alias("path"), "row_count"))

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        written = list(pool.map(write, chosen))
    return reduce(DataFrame.unionByName, written)
