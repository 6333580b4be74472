"""Command-level jobs: each takes a session and the folder holding the league tables.

A job loads the eleven tables (schemas checked against the file footers),
runs one analysis with its default parameters and returns the lazy result.
Jobs that keep results (cleaning, sinks, the full report) write them under
:func:`crease.session.output_root` in a folder of their own run and return
what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import cleaning, identities
from crease.plans import (
    approx,
    batting,
    bowling,
    cards,
    chase,
    facts,
    form,
    model,
    overview,
    pairs,
    par_scores,
    players,
    quality,
    ratings,
    report,
    request,
    scorecards,
    scoring,
    scouting,
    selection,
    standings,
    strength,
    teams,
    venues,
)
from crease.sources import sinks
from crease.sources.store import TableStore
from crease.sources.tables import load_tables, read_table


def _t(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir)


# Season facts
def team_season_runs(spark, data_dir):
    return overview.team_season_runs(_t(spark, data_dir))


def players_over_age(spark, data_dir):
    return overview.players_over_age(_t(spark, data_dir))


def team_season_wins(spark, data_dir):
    return overview.team_season_wins(_t(spark, data_dir))


# Batting
def top_strike_rates(spark, data_dir):
    return batting.top_strike_rates(_t(spark, data_dir))


def batting_average(spark, data_dir):
    return batting.batting_average(_t(spark, data_dir))


def player_season_runs(spark, data_dir):
    return batting.player_season_runs(_t(spark, data_dir))


def top_venue_batters(spark, data_dir):
    return batting.top_venue_batters(_t(spark, data_dir))


def top_batters_per_match(spark, data_dir):
    return batting.top_batters_per_match(_t(spark, data_dir))


def batting_summary(spark, data_dir):
    return batting.batting_summary(_t(spark, data_dir))


# Bowling
def wickets_per_season(spark, data_dir):
    return bowling.wickets_per_season(_t(spark, data_dir))


def wickets_per_season_corrected(spark, data_dir):
    return bowling.wickets_per_season_corrected(_t(spark, data_dir))


def wickets_by_style(spark, data_dir):
    return bowling.wickets_by_style(_t(spark, data_dir))


def wickets_by_style_corrected(spark, data_dir):
    return bowling.wickets_by_style_corrected(_t(spark, data_dir))


def hand_wicket_rank(spark, data_dir):
    return bowling.hand_wicket_rank(_t(spark, data_dir))


def player_season_wickets(spark, data_dir):
    return bowling.player_season_wickets(_t(spark, data_dir))


def top_venue_bowlers(spark, data_dir):
    return bowling.top_venue_bowlers(_t(spark, data_dir))


def top_wicket_takers(spark, data_dir):
    return bowling.top_wicket_takers(_t(spark, data_dir))


def bowling_summary(spark, data_dir):
    return bowling.bowling_summary(_t(spark, data_dir))


def dismissal_kinds(spark, data_dir):
    return bowling.dismissal_kinds(_t(spark, data_dir))


# Player selection
def above_average_all_rounders(spark, data_dir):
    return selection.above_average_all_rounders(_t(spark, data_dir))


def player_scorecard(spark, data_dir):
    return selection.player_scorecard(_t(spark, data_dir))


def player_scorecard_corrected(spark, data_dir):
    return selection.player_scorecard_corrected(_t(spark, data_dir))


def versatile_players(spark, data_dir):
    return selection.versatile_players(_t(spark, data_dir))


def player_win_influence(spark, data_dir):
    return selection.player_win_influence(_t(spark, data_dir))


def retention_shortlist(spark, data_dir):
    return selection.retention_shortlist(_t(spark, data_dir))


def retention_shortlist_corrected(spark, data_dir):
    return selection.retention_shortlist_corrected(_t(spark, data_dir))


# Teams
def team_season_trend(spark, data_dir):
    return teams.team_season_trend(_t(spark, data_dir))


def team_win_percentage(spark, data_dir):
    return teams.team_win_percentage(_t(spark, data_dir))


def team_runs_per_match(spark, data_dir):
    return teams.team_runs_per_match(_t(spark, data_dir))


def team_run_rate(spark, data_dir):
    return teams.team_run_rate(_t(spark, data_dir))


def team_wickets_per_match(spark, data_dir):
    return teams.team_wickets_per_match(_t(spark, data_dir))


def team_wickets_per_match_corrected(spark, data_dir):
    return teams.team_wickets_per_match_corrected(_t(spark, data_dir))


def team_season_record(spark, data_dir):
    return teams.team_season_record(_t(spark, data_dir))


def head_to_head_record(spark, data_dir):
    return teams.head_to_head_record(_t(spark, data_dir))


# Venues and toss
def team_venue_record(spark, data_dir):
    return venues.team_venue_record(_t(spark, data_dir))


def team_toss_impact(spark, data_dir):
    return venues.team_toss_impact(_t(spark, data_dir))


def venue_toss_impact(spark, data_dir):
    return venues.venue_toss_impact(_t(spark, data_dir))


def venue_scoring_rate(spark, data_dir):
    return venues.venue_scoring_rate(_t(spark, data_dir))


def home_advantage(spark, data_dir):
    return venues.home_advantage(_t(spark, data_dir))


def toss_decision_trend(spark, data_dir):
    return venues.toss_decision_trend(_t(spark, data_dir))


def venue_first_innings_average(spark, data_dir):
    return scorecards.venue_first_innings_average(_t(spark, data_dir))


# Scorecards over the cleaned feeds
def innings_totals(spark, data_dir):
    return scorecards.innings_totals(_t(spark, data_dir))


def phase_scoring(spark, data_dir):
    return scorecards.phase_scoring(_t(spark, data_dir))


def bowler_economy_by_phase(spark, data_dir):
    return scorecards.bowler_economy_by_phase(_t(spark, data_dir))


def extras_by_type(spark, data_dir):
    return scorecards.extras_by_type(_t(spark, data_dir))


def season_batting_leaders(spark, data_dir):
    return scorecards.season_batting_leaders(_t(spark, data_dir))


def player_career_summary(spark, data_dir):
    return scorecards.player_career_summary(_t(spark, data_dir))


def career_averages(spark, data_dir):
    return scorecards.career_averages(_t(spark, data_dir))


def bowler_spells(spark, data_dir):
    return scorecards.bowler_spells(_t(spark, data_dir))


def match_results_summary(spark, data_dir):
    return scorecards.match_results_summary(_t(spark, data_dir))


# Scoring patterns over the cleaned feeds
def batter_boundaries(spark, data_dir):
    return scoring.batter_boundaries(_t(spark, data_dir))


def bowler_dot_balls(spark, data_dir):
    return scoring.bowler_dot_balls(_t(spark, data_dir))


def batter_bowler_matchups(spark, data_dir):
    return scoring.batter_bowler_matchups(_t(spark, data_dir))


def innings_progression(spark, data_dir):
    return scoring.innings_progression(_t(spark, data_dir))


def chase_success_by_target(spark, data_dir):
    return scoring.chase_success_by_target(_t(spark, data_dir))


def highest_individual_scores(spark, data_dir):
    return scoring.highest_individual_scores(_t(spark, data_dir))


def best_bowling_figures(spark, data_dir):
    return scoring.best_bowling_figures(_t(spark, data_dir))


def match_margins(spark, data_dir):
    return scoring.match_margins(_t(spark, data_dir))


# Players and data quality
def namesake_players(spark, data_dir):
    return players.namesake_players(_t(spark, data_dir))


def player_appearances(spark, data_dir):
    return players.player_appearances(_t(spark, data_dir))


def column_profile(spark, data_dir):
    return quality.column_profile(_t(spark, data_dir))


def data_quality_report(spark, data_dir):
    return quality.data_quality_report(_t(spark, data_dir))


# Approximate dashboard figures
def approx_distinct_batters_per_season(spark, data_dir):
    return approx.approx_distinct_batters_per_season(_t(spark, data_dir))


def approx_innings_total_quantiles(spark, data_dir):
    return approx.approx_innings_total_quantiles(_t(spark, data_dir))


# Any report by name, numbered in its order
def run_report(spark, data_dir, name: str = "venue_toss_impact", parameters: tuple[str, ...] = ("min_matches=2",)):
    return request.run_report(_t(spark, data_dir), name, list(parameters))


# Season standings
def season_points_table(spark, data_dir):
    return standings.season_points_table(_t(spark, data_dir))


def player_presence_effect(spark, data_dir):
    return standings.player_presence_effect(_t(spark, data_dir))


def team_elo_ratings_by_season(spark, data_dir):
    return standings.team_elo_ratings_by_season(_t(spark, data_dir))


# Reports that need an optional table as well
def partnerships(spark, data_dir):
    return pairs.partnerships(_t(spark, data_dir), read_table(spark, data_dir, "batting_partner"))


def fielding_summary(spark, data_dir):
    return pairs.fielding_summary(_t(spark, data_dir), read_table(spark, data_dir, "fielder_credit"))


# Learned pre-match win probability
def match_outcome_model(spark, data_dir):
    return model.match_outcome_model(_t(spark, data_dir))


def in_play_win_probability(spark, data_dir):
    return chase.in_play_win_probability(_t(spark, data_dir))


def form_before_match(spark, data_dir):
    return form.form_before_match(_t(spark, data_dir))


# Full scorecards, ratings and par scores
def team_strength(spark, data_dir):
    return strength.team_strength(_t(spark, data_dir))


def opponent_adjusted_ratings(spark, data_dir):
    return ratings.opponent_adjusted_ratings(_t(spark, data_dir))


def strike_rate_intervals(spark, data_dir):
    return ratings.strike_rate_intervals(_t(spark, data_dir))


def par_score_by_resources(spark, data_dir):
    return par_scores.par_score_by_resources(_t(spark, data_dir))


def match_scorecards(spark, data_dir):
    return cards.match_scorecards(_t(spark, data_dir))


def restated_innings_totals(spark, data_dir):
    return cards.restated_innings_totals(_t(spark, data_dir))


def player_run_values(spark, data_dir):
    return cards.player_run_values(_t(spark, data_dir))


# Scouting
def similar_players(spark, data_dir):
    return scouting.similar_players(_t(spark, data_dir))


def venue_specialists(spark, data_dir):
    return scouting.venue_specialists(_t(spark, data_dir))


# Stored tables that later jobs build on
def delivery_facts(spark, data_dir):
    return facts.store_delivery_facts(_t(spark, data_dir), TableStore.for_session(spark))


def unify_team_and_venue_ids(spark, data_dir):
    """Write the match data with one id per team and venue; return which ids belong together."""
    unified, store = identities.unify_ids(_t(spark, data_dir)), TableStore.for_session(spark)
    for name, rows in unified.tables.items():
        store.write(f"unified/{name}", rows)
    return store.write("unified/identities", unified.identities)


# Cleaning jobs: write the kept rows and the quarantine, return the kept rows as stored.
def _write_cleaned(spark: SparkSession, name: str, cleaned: cleaning.Cleaned) -> DataFrame:
    store = TableStore.for_session(spark)
    store.write(f"{name}_quarantine", cleaned.quarantine)
    return store.write(name, cleaned.clean)


def clean_deliveries(spark, data_dir):
    return _write_cleaned(spark, "clean_deliveries", cleaning.clean_deliveries(_t(spark, data_dir)))


def clean_matches(spark, data_dir):
    return _write_cleaned(spark, "clean_matches", cleaning.clean_matches(_t(spark, data_dir)))


def clean_extra_runs(spark, data_dir):
    return _write_cleaned(spark, "clean_extra_runs", cleaning.clean_extra_runs(_t(spark, data_dir)))


def clean_wickets(spark, data_dir):
    return _write_cleaned(spark, "clean_wickets", cleaning.clean_wickets(_t(spark, data_dir)))


# Sinks and session views
def load_league_tables(spark, data_dir):
    """Read the eleven tables with declared schemas, register them as views, summarise them."""
    t = _t(spark, data_dir)
    t.register()
    return sinks.table_summary(t)


def save_venue_record(spark, data_dir, team_id: int = 2):
    t = _t(spark, data_dir)
    return sinks.save_venue_record(venues.team_venue_record(t, team_id), TableStore.for_session(spark))


def register_summaries(spark, data_dir):
    t = _t(spark, data_dir)
    return sinks.register_views(spark, {"batting_summary": batting.batting_summary(t),
                                        "bowling_summary": bowling.bowling_summary(t)})


def run_analysis_report(spark, data_dir):
    return report.run_analysis_report(_t(spark, data_dir), TableStore.for_session(spark))
