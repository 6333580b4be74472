"""The numeric helpers against exact Python arithmetic."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease.functions import completed_years, name_key, ratio, rounded_ratio


def _half_up(n: int, d: int, scale: int) -> float:
    """Exact ``scale * n / d`` rounded half up to 2 places (n >= 0)."""
    return math.floor(Fraction(n * scale, d) * 100 + Fraction(1, 2)) / 100


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**6)), min_size=50, max_size=200))
def test_rounded_ratio_is_half_up_from_the_exact_ratio(spark, pairs):
    # Exact halves and near-halves that floating point rounding gets wrong.
    pairs = pairs + [(201, 200), (1005, 1000), (2, 8), (1, 400), (0, 7), (12345, 1000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(rounded_ratio("n", "d").alias("r"), rounded_ratio("n", "d", scale=100).alias("p")).collect()
    for (n, d), row in zip(pairs, got):
        assert row.r == _half_up(n, d, 1)
        assert row.p == _half_up(n, d, 100)


def test_ratios_are_null_on_a_zero_or_null_divisor(spark):
    row = spark.createDataFrame([(5, 0, None)], "n long, z long, x long").select(
        rounded_ratio("n", "z").alias("a"), ratio("n", "z").alias("b"),
        rounded_ratio("n", "x").alias("c"), ratio("x", "n").alias("e")).first()
    assert (row.a, row.b, row.c, row.e) == (None, None, None, None)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(dt.date(1900, 1, 1), dt.date(2030, 12, 31)), min_size=30, max_size=100))
def test_completed_years_on_1_january(spark, born):
    born = born + [dt.date(1988, 1, 1), dt.date(1988, 1, 2), dt.date(2000, 2, 29)]
    on = dt.date(2014, 1, 1)
    got = spark.createDataFrame([(b,) for b in born], "b date").select(
        completed_years("b", F.make_date(F.lit(2014), F.lit(1), F.lit(1))).alias("y")).collect()
    for b, row in zip(born, got):
        assert row.y == on.year - b.year - ((on.month, on.day) < (b.month, b.day))


def test_name_key_trims_collapses_and_lowers(spark):
    # Made-up names with odd spacing and case.
    names = ["  Ravi  Kumar ", "ravi kumar", "RAVI\tKUMAR", "Ravi Kumar"]
    got = {r.k for r in spark.createDataFrame([(n,) for n in names], "n string").select(
        name_key("n").alias("k")).collect()}
    assert got == {"ravi kumar"}
