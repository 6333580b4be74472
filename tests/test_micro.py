"""Hand-checked answers on a three-match league, one case per documented quirk."""

from __future__ import annotations

import pytest
from tests.conftest import make_tables, rows_of


@pytest.fixture(scope="module")
def micro(spark):
    return make_tables(spark)


def test_bowler_spells_split_on_a_gap_of_more_than_one_over(spark):
    from crease.plans.scorecards import bowler_spells
    # Bowler 3 bowls overs 1, 3, 5 (one spell), then 9 and 11 (a second spell).
    balls = [(1, 1, o, 1, 2, 1, 1, 3, 1) for o in (1, 3, 5, 9, 11)] + [(1, 1, 2, 1, 2, 1, 1, 4, 0)]
    t = make_tables(spark, ball_by_ball=balls, extra_runs=[(1, 1, 9, 1, 2, 1)],
                    wicket_taken=[(1, 1, 11, 1, 1, 2), (1, 1, 3, 1, 1, 4)])
    got = rows_of(bowler_spells(t).filter("bowler = 3").select(
        "spell_no", "first_over", "last_over", "overs", "legal_balls", "runs_conceded", "wickets"))
    # Over 9 had a wide (not a legal ball, 1 extra run); over 3's run out is not the bowler's.
    assert got == [(1, 1, 5, 3, 3, 3, 0), (2, 9, 11, 2, 1, 3, 1)]
