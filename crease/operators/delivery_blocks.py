"""Clean deliveries stored in blocks of neighbouring matches, so a late batch rewrites few of them.

Match ids rise with time and late rows belong to recent matches, so a batch
falls into a few blocks.  A merge reads and writes those only.  Each version of
the table is a small index, one row per block with the folder that holds it;
blocks that a merge leaves alone are shared with the version before.  Nothing
is overwritten, so readers of an older index are never disturbed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.cleaning import merge_deliveries
from crease.sources.schemas import SCHEMAS
from crease.sources.store import TableStore

INDEX_SCHEMA = "block long, matches_per_block long, path string"


def _block(matches_per_block: int) -> Column:
    return F.floor(F.col("match_id") / matches_per_block)


def _write(store: TableStore, rows: DataFrame, matches_per_block: int, unchanged: list[tuple],
           partitions: int | None) -> str:
    """Write ``rows`` by block, and an index of them and the ``unchanged`` blocks; returns the index's folder.

    A task sorts its rows by block, so ``partitions`` has to follow the number of blocks.
    """
    folder = store.path("delivery_blocks")
    blocks = rows.withColumn("block", _block(matches_per_block))
    many = (partitions or 0) > int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    (blocks.repartition(partitions, "block") if many else blocks.repartition("block")).write.partitionBy("block").parquet(folder)
    written = store.spark.read.schema(f"{SCHEMAS['ball_by_ball'].toDDL()}, block long").parquet(folder)
    # The names of the files tell the blocks, so no row is read for them.
    numbers = {int(file.rsplit("/block=", 1)[1].split("/")[0]) for file in written.inputFiles()}
    entries = [(block, matches_per_block, f"{folder}/block={block}") for block in sorted(numbers)]
    store.write("delivery_index", store.spark.createDataFrame(entries + unchanged, INDEX_SCHEMA).coalesce(1))
    return store.path("delivery_index")


def _read(spark: SparkSession, entries: list[tuple]) -> DataFrame:
    schema = SCHEMAS["ball_by_ball"]
    paths = [path for _, _, path in entries]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _index(spark: SparkSession, index: str) -> list[tuple]:
    """One entry per block: ``matches_per_block`` keeps their number small enough for the driver."""
    return [tuple(r) for r in spark.read.schema(INDEX_SCHEMA).parquet(index).collect()]


def create(spark: SparkSession, clean: DataFrame, matches_per_block: int = 1000,
           partitions: int | None = None) -> str:
    """Store clean deliveries as a new table; returns the folder of its index.

    A match has about 200 deliveries.  Choose ``matches_per_block`` so that a
    block fills a file or two; it stays fixed for the life of the table.  A
    large table is written in ``partitions`` tasks, about one for each block.
    """
    return _write(TableStore.for_session(spark), clean, matches_per_block, [], partitions)


def read(spark: SparkSession, index: str) -> DataFrame:
    """All deliveries of the version that ``index`` describes."""
    return _read(spark, _index(spark, index))


def _blocks_of(batch: DataFrame, matches_per_block: int) -> set[int]:
    return {r.block for r in batch.select(_block(matches_per_block).alias("block")).distinct().collect()}


def read_matches(spark: SparkSession, index: str, batch: DataFrame) -> DataFrame:
    """The stored deliveries of the matches in ``batch``; only blocks that hold one of them are read."""
    entries = _index(spark, index)
    touched = _blocks_of(batch, entries[0][1]) if entries else set()
    return _read(spark, [e for e in entries if e[0] in touched]).join(
        batch.select("match_id").distinct(), "match_id", "left_semi")


def merge(spark: SparkSession, index: str, batch: DataFrame, matches: DataFrame,
          matches_per_block: int = 1000) -> str:
    """Merge a late batch into the stored table, newest version winning; returns the new version's index.

    Only blocks with a match of the batch are read and written.  Batch rows of
    unknown matches are quarantined.  Merging a batch again changes no row.
    """
    entries = _index(spark, index)
    if any(width != matches_per_block for _, width, _ in entries):
        raise ValueError(f"the table was stored with matches_per_block={entries[0][1]}")
    touched = _blocks_of(batch.join(matches, "match_id", "left_semi"), matches_per_block)
    merged = merge_deliveries(_read(spark, [e for e in entries if e[0] in touched]), batch, matches)
    store = TableStore.for_session(spark)
    store.write("clean_deliveries_quarantine", merged.quarantine)
    return _write(store, merged.clean, matches_per_block, [e for e in entries if e[0] not in touched], len(touched))
