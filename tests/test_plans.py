"""Plan shape: built-in expressions only, no cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from crease.operators import cleaning


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scorecards_move_each_feed_once(spark, sf001):
    from crease.plans import scorecards
    # With broadcasts off (as when the match ids are too many to broadcast),
    # deliveries, extras, wickets and the match ids are each shuffled once by
    # match_id, and the per-innings totals need no further shuffle.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(scorecards.innings_totals(sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 4
    assert all("hashpartitioning(match_id#" in line and ", 8)" in line for line in exchanges)


@pytest.mark.parametrize("all_keys", ["false", "true"])
def test_joins_never_move_deliveries_again(spark, sf001, all_keys):
    """Whether or not the session lets a join on the delivery key use a layout by match."""
    from crease.plans import scorecards
    before = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                                   "spark.sql.requireAllClusterKeysForCoPartition")}
    try:
        for key, value in zip(before, ("-1", all_keys)):
            spark.conf.set(key, value)
        plans = [_plan(scorecards.innings_totals(sf001)), _plan(cleaning.clean_wickets(sf001).clean)]
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [4, 2]


def _nearest_exchange(plan: str, marker: str) -> list[str | None]:
    """For each scan line containing ``marker``: the first Exchange on its way to the root, if any."""
    lines = plan.splitlines()

    def depth(line: str) -> int:
        return next((i for i, ch in enumerate(line) if ch.isalnum()), len(line))

    found = []
    for i, line in enumerate(lines):
        if "FileScan" not in line or marker not in line:
            continue
        level, exchange = depth(line), None
        for above in reversed(lines[:i]):
            if above.strip() and depth(above) < level:
                level = depth(above)
                node = above.lstrip(" :+-")
                if "Exchange" in node.split(" ")[0]:
                    exchange = node.split(" ")[0]
                    break
        found.append(exchange)
    return found


def test_merge_scans_the_stored_table_without_shuffling_it(spark, sf001, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from crease.operators import cleaning
    cut = F.lit(dt.datetime(2026, 1, 1))
    location = f"{scratch}/merge-plan-target"
    cleaning.clean_deliveries(sf001).clean.filter(F.col("loaded_at") < cut).write.parquet(location)
    target = spark.read.parquet(location)
    batch = sf001.ball_by_ball.filter(F.col("loaded_at") >= cut)
    merged = cleaning.merge_deliveries(target, batch, sf001.matches).clean
    merged.write.format("noop").mode("overwrite").save()
    # Stored rows are only streamed through joins or, when Spark finds them
    # small, broadcast; they never enter a shuffle.
    nearest = _nearest_exchange(_plan(merged), "merge-plan-target")
    assert nearest and all(e in (None, "BroadcastExchange") for e in nearest)


def test_by_match_layout_has_no_hot_partition(spark, sf001):
    from pyspark.sql import functions as F

    from crease.operators.cleaning import by_match
    # One team bats in about a tenth of all deliveries, but a match holds only
    # a few hundred, so hashing by match spreads the feed evenly.  Coalescing
    # is switched off so the layout itself is measured, not the merged tasks.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sizes = [r["rows"] for r in by_match(sf001.ball_by_ball)
                 .groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("rows")).collect()]
    finally:
        spark.conf.set(key, before)
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(sizes) <= 1.5 * (sum(sizes) / len(sizes))
