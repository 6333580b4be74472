"""Merging a late batch into the stored deliveries rewrites only the blocks it touches."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from crease.operators import delivery_blocks
from crease.operators.cleaning import clean_deliveries
from tests.conftest import rows_of

CUT = dt.datetime(2026, 1, 1)


def _paths(spark, index):
    return {r.block: r.path for r in spark.read.parquet(index).collect()}


def test_merge_rewrites_touched_blocks_only(spark, sf001):
    late = F.col("loaded_at") >= F.lit(CUT)
    earlier = replace(sf001, ball_by_ball=sf001.ball_by_ball.filter(~late))
    batch = sf001.ball_by_ball.filter(late)
    before = delivery_blocks.create(spark, clean_deliveries(earlier).clean, matches_per_block=50)
    after = delivery_blocks.merge(spark, before, batch, sf001.matches, matches_per_block=50)
    whole = rows_of(clean_deliveries(sf001).clean)
    assert rows_of(delivery_blocks.read(spark, after)) == whole

    touched = {r.match_id // 50 for r in batch.join(sf001.matches, "match_id", "left_semi").select("match_id").distinct().collect()}
    old, new = _paths(spark, before), _paths(spark, after)
    assert touched and old.keys() - touched
    assert all((old.get(block) != path) == (block in touched) for block, path in new.items())

    again = delivery_blocks.merge(spark, after, batch, sf001.matches, matches_per_block=50)
    assert rows_of(delivery_blocks.read(spark, again)) == whole


def test_merge_into_an_empty_table_and_of_an_empty_batch(spark, odd):
    nothing = odd.ball_by_ball.limit(0)
    index = delivery_blocks.create(spark, nothing)
    assert delivery_blocks.read(spark, index).count() == 0
    full = delivery_blocks.merge(spark, index, odd.ball_by_ball, odd.matches)
    same = delivery_blocks.merge(spark, full, nothing, odd.matches)
    assert _paths(spark, same) == _paths(spark, full)
    assert rows_of(delivery_blocks.read(spark, same)) == rows_of(clean_deliveries(odd).clean)


def test_many_blocks_are_written_by_many_tasks(spark, sf001):
    """Each task holds few blocks, however many a merge touches."""
    index = delivery_blocks.create(spark, sf001.ball_by_ball.limit(0), matches_per_block=1)
    index = delivery_blocks.merge(spark, index, sf001.ball_by_ball, sf001.matches, matches_per_block=1)
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    tasks = delivery_blocks.read(spark, index).select(task).distinct().count()
    assert tasks > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
