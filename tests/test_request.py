"""Reports by name: parameters as text, refusals, and the order of the rows."""

from __future__ import annotations

import pytest

from crease.__main__ import main
from crease.plans import request


@pytest.mark.parametrize("name, parameter", [
    ("no_such_report", "k=1"), ("venue_toss_impact", "matches=2"), ("venue_toss_impact", "min_matches"),
    ("venue_toss_impact", "min_matches=two"), ("venue_toss_impact", "min_matches=2.5"), ("venue_toss_impact", "t=1")])
def test_wrong_requests_fail(sf001, name, parameter):
    with pytest.raises(ValueError):
        request.requested(sf001, name, [parameter])


def test_every_order_names_columns_of_its_report(odd):
    for name, first in request.ORDER.items():
        assert {c.lstrip("-") for c in first} <= set(request.requested(odd, name, []).columns), name


def test_command_line_takes_parameters_and_prints_in_order(spark, data_root, capsys):
    assert main(["top_wicket_takers", f"{data_root}/sf0.001", "--set", "k=3"]) == 0
    printed = [int(line.split("|")[2]) for line in capsys.readouterr().out.splitlines()[3:-1] if line.startswith("|")]
    assert len(printed) == 3 and printed == sorted(printed, reverse=True)
    with pytest.raises(SystemExit):
        main(["top_wicket_takers", f"{data_root}/sf0.001", "--set", "k=many"])
