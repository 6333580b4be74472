"""Numeric rules and small column helpers.

Ratios are formed once from exact integer aggregates, so a result never
depends on the order in which partial sums were combined.  Rounded ratios use
integer arithmetic to round half up from the exact quotient, which floating
point ``round`` cannot promise (``round(201/200, 2)`` may give 1.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` as a double, NULL when the divisor is 0 or NULL.

    The scale is applied to the integer numerator before the single division,
    so percentages are exact up to that last rounding.
    """
    num = _col(numerator).cast("long") * scale if scale != 1 else _col(numerator).cast("long")
    return F.try_divide(num.cast("double"), _col(denominator).cast("double"))


def rounded_ratio(numerator: Column | str, denominator: Column | str,
                  places: int = 2, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half up (away from zero) to ``places``.

    Computed as ``floor((2·q·|n| + d) / (2·d)) / q`` on integers, ``q = 10^places``.
    NULL when either side is NULL or the divisor is not positive.
    """
    q = 10 ** places
    n = _col(numerator).cast("long") * scale
    d = _col(denominator).cast("long")
    a = F.abs(n) * (2 * q) + d
    b = d * 2
    whole = (a - a % b) / b  # exact: a - a % b is a multiple of b
    return F.when(d > 0, F.signum(n) * whole / q)


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark runs this as a per-partition top-k and one merge."""
    return df.orderBy(*order).limit(k)


def completed_years(born: Column | str, on: Column) -> Column:
    """Whole years from ``born`` to ``on``; a birthday on ``on`` counts as completed."""
    born = _col(born)
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def name_key(name: Column | str) -> Column:
    """A name with outer white space trimmed, inner runs of white space collapsed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_col(name), r"\s+", " ")))


# Innings phases by over number: powerplay overs 1-6, middle overs 7-15,
# death overs 16 onwards.
POWERPLAY_LAST_OVER = 6
MIDDLE_LAST_OVER = 15


def innings_phase(over_id: Column | str = "over_id") -> Column:
    over = _col(over_id)
    return (F.when(over <= POWERPLAY_LAST_OVER, F.lit("powerplay"))
            .when(over <= MIDDLE_LAST_OVER, F.lit("middle"))
            .otherwise(F.lit("death")))
