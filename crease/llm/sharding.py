"""Shuffle documents into shards by a keyed permutation of their row numbers.

Rows are numbered in ``doc_id`` order.  A Feistel network permutes the numbers
0 to ``total - 1``; a result outside that range is fed in again until it falls
inside (cycle walking), which keeps the mapping one to one.  Place ``p`` of the
shuffled order lies in shard ``p % shards`` at slot ``p // shards``, so shard
sizes differ by one at most, and where a row went, or which row is at a place,
can be computed from the key alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.numbering import numbered

ROUNDS = 4
# Odd multipliers of a 64-bit mixing function.
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _round_value(half: np.ndarray, round_no: int, key: int) -> np.ndarray:
    """A pseudo-random 64-bit value for each half, round and key."""
    x = half + np.uint64((key * 1_000_003 + round_no * 0x9E3779B97F4A7C15) % (1 << 64))
    for shift, factor in zip((30, 27), MIX):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, total: int, key: int, inverse: bool = False) -> np.ndarray:
    """The place of each of ``numbers`` in the shuffled order of 0 to ``total - 1``, or the way back."""
    half_bits = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    places = numbers.astype(np.uint64)
    walking = np.arange(len(places))
    while len(walking):
        left, right = places[walking] >> half_bits, places[walking] & mask
        for r in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                left, right = right ^ (_round_value(left, r, key) & mask), left
            else:
                left, right = right, left ^ (_round_value(right, r, key) & mask)
        places[walking] = (left << half_bits) | right
        walking = walking[places[walking] >= total]
    return places.astype(np.int64)


def shards(spark: SparkSession, rows: DataFrame, order: list[str | Column], count: int = 8, key: int = 20_240) -> DataFrame:
    """``rows`` with ``shard`` and ``slot`` added (columns of those names are replaced).

    Rows are numbered by the columns ``order``, nulls first.  Only rows that are
    equal in all of them can change places between runs.
    """
    ready = numbered(spark, rows.drop("shard", "slot"), order)
    total = ready.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, key))

    placed = ready.select("row.*", place("number").alias("slot"))
    return placed.withColumn("shard", (F.col("slot") % count).cast("int")).withColumn(
        "slot", F.floor(F.col("slot") / count))


def text_facts(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, text_crc32)``: UTF-8 bytes plus one, and checksum; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
