"""Numbering rows in an order without passing them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.session import stored


def numbered(spark: SparkSession, rows: DataFrame, order: list[str | Column],
             keep: list[str] | None = None) -> DataFrame:
    """``(row, number)``: each row as a struct, and its number from 0 without gaps in the order of ``order``.

    The struct holds all columns, or those named in ``keep``, whatever their
    names.  Rows are dealt into ranges and sorted within them; only one count
    per range is brought together to find where each range begins.
    """
    within = (1 << 33) - 1  # Spark's row ids hold the partition above the lowest 33 bits
    kept = F.struct(*(F.col(f"`{name}`") for name in keep or rows.columns))
    ranged = stored(spark, rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select(kept.alias("row"), F.monotonically_increasing_id().alias("id")), "ranges")
    place = F.shiftright("id", 33).alias("range")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = ranged.groupBy(place).count().select(
        "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begins"))
    # one row per range, so this side is always small
    return ranged.select("row", "id", place).join(F.broadcast(begins), "range").select(
        "row", (F.col("begins") + F.col("id").bitwiseAND(F.lit(within))).alias("number"))
