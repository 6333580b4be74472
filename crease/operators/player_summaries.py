"""Batting and bowling totals per player that are kept current as late deliveries arrive.

A batch belongs to few matches.  For these the totals of the stored deliveries
are taken back and those of the merged ones are added, so a correction also
reaches the striker or bowler whom it replaces, and the rest of the archive is
never read.  Each version is a one-row table that names the deliveries and the
totals belonging together; a job that dies before writing it leaves the version
before in force, and applying a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import delivery_blocks
from crease.operators.cleaning import DELIVERY_COLUMNS
from crease.session import stored
from crease.sources.store import TableStore

TOTALS = ("balls_faced", "total_runs", "runs_known", "balls_bowled", "runs_conceded", "conceded_known")
TOTALS_SCHEMA = "player_id long, " + ", ".join(f"{c} long" for c in TOTALS)


def _totals(deliveries: DataFrame) -> DataFrame:
    """Both roles of every player; ``*_known`` counts deliveries whose runs are not null."""
    one, none = F.lit(1), F.lit(0)
    runs, known = F.coalesce("runs_scored", none), F.col("runs_scored").isNotNull().cast("int")
    roles = F.explode(F.array(F.struct(F.col("striker").alias("player_id"), one.alias("faced"), none.alias("bowled")),
                              F.struct(F.col("bowler").alias("player_id"), none.alias("faced"), one.alias("bowled"))))
    values = deliveries.select(roles.alias("role"), runs.alias("runs"), known.alias("known")).select(
        "role.*", "runs", "known").filter("player_id IS NOT NULL")
    sums = [F.sum(F.col(role) * value) for role in ("faced", "bowled") for value in (one, F.col("runs"), F.col("known"))]
    return values.groupBy("player_id").agg(*(s.cast("long").alias(c) for s, c in zip(sums, TOTALS)))


def _write(store: TableStore, deliveries: str, totals: DataFrame) -> str:
    store.write("player_totals", totals)
    store.write("player_summaries", store.spark.createDataFrame(
        [(deliveries, store.path("player_totals"))], "deliveries string, totals string").coalesce(1))
    return store.path("player_summaries")


def create(spark: SparkSession, clean: DataFrame, matches_per_block: int = 1000,
           partitions: int | None = None) -> str:
    """Store clean deliveries and their totals; returns the folder of the first version."""
    deliveries = delivery_blocks.create(spark, clean, matches_per_block, partitions)
    return _write(TableStore.for_session(spark), deliveries, _totals(delivery_blocks.read(spark, deliveries)))


def apply(spark: SparkSession, version: str, batch: DataFrame, matches: DataFrame,
          matches_per_block: int = 1000) -> str:
    """Merge a batch of delivery rows into the stored deliveries and totals; returns the new version's folder.

    A batch is often a filter over a large feed.  Its rows are picked out once
    and kept, since the merge and both counts read them several times.
    """
    batch = stored(spark, batch.select(*DELIVERY_COLUMNS), "late_deliveries")
    current = spark.read.parquet(version).first()
    merged = delivery_blocks.merge(spark, current.deliveries, batch, matches, matches_per_block)
    before, after = (_totals(delivery_blocks.read_matches(spark, index, batch)) for index in (current.deliveries, merged))
    taken_back = before.select("player_id", *((-F.col(c)).alias(c) for c in TOTALS))
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(current.totals).unionByName(taken_back).unionByName(after)
    return _write(TableStore.for_session(spark), merged,
                  totals.groupBy("player_id").agg(*(F.sum(c).alias(c) for c in TOTALS)))


def read(spark: SparkSession, version: str, player: DataFrame) -> DataFrame:
    """Runs and balls per player name in both roles, as ``version`` has them.

    Namesakes are merged and ids missing from ``player`` left out.  A sum of
    runs is null if no delivery in that role has any recorded.
    """
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(spark.read.parquet(version).first().totals)
    named = totals.join(player.select("player_id", "player_name"), "player_id").groupBy("player_name").agg(
        *(F.sum(c).alias(c) for c in TOTALS))
    return named.filter("balls_faced + balls_bowled > 0").select(
        "player_name", F.when(F.col("runs_known") > 0, F.col("total_runs")).alias("total_runs"), "balls_faced",
        "balls_bowled", F.when(F.col("conceded_known") > 0, F.col("runs_conceded")).alias("runs_conceded"))
