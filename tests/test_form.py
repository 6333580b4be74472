"""Form before a match equals a plain recount and never sees the day itself."""

from __future__ import annotations

from collections import defaultdict

from crease.plans.form import form_before_match
from crease.plans.scorecards import scored_deliveries


def test_form_equals_a_recount(odd):
    dates = {r.match_id: r.match_date for r in odd.matches.collect()}
    figures = defaultdict(lambda: [0] * 5)
    for r in scored_deliveries(odd).collect():
        batting, bowling = figures[r.match_id, r.striker], figures[r.match_id, r.bowler]
        batting[0] += r.bat_runs
        batting[1] += 1
        bowling[2] += 1
        bowling[3] += r.bat_runs
        bowling[4] += r.dismissed
    teams = {(r.match_id, r.player_id): r.team_id for r in odd.player_match.collect() if r.match_id in dates}
    career = defaultdict(list)
    for match, player in teams:
        career[player].append((dates[match], match))
    for last_matches in (2, 5):
        expected = {}
        for (match, player), team in teams.items():
            before = sorted(x for x in career[player] if x[0] < dates[match])[-last_matches:]
            totals = [sum(figures[m, player][i] for _, m in before) for i in range(5)]
            expected[match, player] = (team, dates[match], len(before), before[-1][0] if before else None, *totals)
        got = {(r.match_id, r.player_id): tuple(r)[2:] for r in form_before_match(odd, last_matches).collect()}
        assert got == expected
