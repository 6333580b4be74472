"""Exact top-k inner products by KD-trees over shards of the vectors.

Vectors are dealt at random into shards of bounded size, queries into blocks,
and every block meets every shard in a task of its own.  A shard is a KD-tree:
median splits on the widest side, with the tight bounding box of every leaf.
The largest inner product that a query can reach in a box follows from the box
alone, so each query visits leaves from the best bound down and stops at the
first one that cannot beat the k-th score it already holds.

The k-th score travels: a first pass searches each query in one shard only, and
what it finds there is the score to beat in all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.session import stored

LEAF = 256
# Whole numbers below this, and sums of products below it, are exact in a double.
EXACT = float(1 << 53)
LARGEST = (1 << 63) - 1
SCORES = "query_id long, query_hash long, vec_id long, score long"


def scaled(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, v)``: each component times ``scale``, rounded down; only whole, finite vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < F.lit(float("inf"))))

    def whole(x: Column) -> Column:
        # doubles from ``EXACT`` on are whole, and may be too large for the long that floor returns
        return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)

    return vectors.filter("vec_id IS NOT NULL AND embedding IS NOT NULL").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: whole(x.cast("double") * scale)).alias("v"))


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Row numbers of each leaf: split at the median of the widest side until ``leaf`` rows remain."""
    done, work = [], [np.arange(len(points))]
    while work:
        rows = work.pop()
        if len(rows) <= leaf:
            done.append(rows)
            continue
        widest = int(np.argmax(np.ptp(points[rows], axis=0))) if points.shape[1] else 0
        middle = len(rows) // 2
        order = np.argpartition(points[rows, widest], middle) if points.shape[1] else np.arange(len(rows))
        work += [rows[order[:middle]], rows[order[middle:]]]
    return done


def search(queries: np.ndarray, query_ids: np.ndarray, beat: np.ndarray, points: np.ndarray,
           ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best ``points`` of every query, apart from itself and from those that score below ``beat``.

    Columns: ``query``, the query's row number, ``vec_id`` and ``score``.
    """
    leaves = kd_leaves(points)
    low = np.stack([points[rows].min(axis=0) for rows in leaves])
    high = np.stack([points[rows].max(axis=0) for rows in leaves])
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    best_first = np.argsort(-bound, axis=1)
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = best_first[active, turn]
        goes_on = bound[active, leaf] >= np.maximum(beat[active], scores[active, -1])
        active, leaf = active[goes_on], leaf[goes_on]
        if not len(active):
            break
        for one in np.unique(leaf):
            who, rows = active[leaf == one], leaves[one]
            got = queries[who] @ points[rows].T
            got[query_ids[who][:, None] == ids[rows][None, :]] = -np.inf
            all_scores = np.hstack([scores[who], got])
            all_ids = np.hstack([found[who], np.broadcast_to(ids[rows], got.shape)])
            top = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[who] = np.take_along_axis(all_scores, top, 1)
            found[who] = np.take_along_axis(all_ids, top, 1)
    kept = np.isfinite(scores) & (scores >= beat[:, None])
    return pd.DataFrame({"query": np.repeat(np.arange(len(queries)), k)[kept.ravel()], "vec_id": found[kept],
                         "score": scores[kept].astype(np.int64)})


def search_huge(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """What :func:`search` returns, for numbers of any size; scores outside the range of a long become its ends."""
    whole = np.array([[int(x) for x in p] for p in points], dtype=object).reshape(points.shape)
    found = []
    for row, query in enumerate(queries):
        scores = whole @ np.array([int(x) for x in query], dtype=object)
        scores = np.array([max(-LARGEST, min(LARGEST, s)) for s in scores], np.int64)
        others = np.flatnonzero(ids != query_ids[row])
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found.append(pd.DataFrame({"query": row, "vec_id": ids[best], "score": scores[best]}))
    return pd.concat(found)


def search_all(queries: np.ndarray, query_ids: np.ndarray, beat: np.ndarray, points: np.ndarray,
               ids: np.ndarray, k: int) -> pd.DataFrame:
    """:func:`search`, except for vectors so large that a double cannot hold their products exactly."""
    small = np.sqrt(EXACT / max(queries.shape[1], 1)) / 2
    huge_query, huge_point = np.abs(queries).max(axis=1, initial=0) > small, np.abs(points).max(axis=1, initial=0) > small
    found = []
    for q, p, one in ((~huge_query, ~huge_point, search), (~huge_query, huge_point, search_huge),
                      (huge_query, np.full(len(points), True), search_huge)):
        if q.any() and p.any():
            known = (beat[q],) if one is search else ()
            part = one(queries[q], query_ids[q], *known, points[p], ids[p], k)
            found.append(part.assign(query=np.flatnonzero(q)[part["query"].to_numpy(int)]))
    return pd.concat(found)


def top_k(spark: SparkSession, vectors: DataFrame, every: int = 50, k: int = 5,
          shard_rows: int = 20_000, block_rows: int = 20_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest integer inner products of each query.

    Queries are the rows of ``vectors(vec_id, embedding, ...)`` whose id
    ``every`` divides; candidates are all other rows of the same length.  Ties
    go to the smaller id.  Vectors that are null, or hold a null, a NaN or an
    infinity, take no part; a repeated id counts as one vector for the query
    itself and as several candidates for the others.  A repeated query row is
    answered once; different vectors under one id are each answered.  A score
    outside the range of a long is given as the nearest end of that range.

    A task holds one shard and one block.  Each block of queries meets a copy
    of all vectors, so blocks are as large as shards.
    """
    ready = stored(spark, scaled(vectors).withColumn("width", F.size("v")), "vectors")
    total = ready.count()
    shards = max(1, -(-total // shard_rows))
    blocks = max(1, -(-total // (every * block_rows)))
    place = F.xxhash64("vec_id")
    ready = ready.withColumn("shard", F.pmod(place, F.lit(shards)).cast("int"))
    queries = ready.filter(F.col("vec_id") % every == 0).distinct().withColumn(
        "block", F.pmod(F.xxhash64(place), F.lit(blocks)).cast("int")).withColumn("query_hash", F.xxhash64("v"))
    cell = ["width", "shard", "block"]

    def searched(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "query_hash": [], "vec_id": [], "score": []}).astype("int64")
        q, p = np.stack(asked["v"].to_numpy()), np.stack(held["v"].to_numpy())
        found = search_all(q, asked["vec_id"].to_numpy(), asked["beat"].to_numpy(), p, held["vec_id"].to_numpy(), k)
        of = found["query"].to_numpy()
        return pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[of], "query_hash": asked["query_hash"].to_numpy()[of],
                             "vec_id": found["vec_id"].to_numpy(), "score": found["score"].to_numpy()})

    def met(asked: DataFrame) -> DataFrame:
        # both sides stem from one table, so this one gets columns of its own
        held = ready.select(*(F.col(c).alias(c) for c in ("vec_id", "v", "width", "shard")),
                            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        return asked.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInPandas(searched, SCORES)

    first = stored(spark, met(queries.withColumn("beat", F.lit(float("-inf")))), "first-scores")
    if shards > 1:
        to_beat = first.groupBy("query_id", "query_hash").agg(
            F.when(F.count("*") >= k, F.min("score").cast("double")).alias("beat"))
        others = (queries.withColumnRenamed("shard", "own")
                  .join(to_beat.withColumnRenamed("query_id", "vec_id"), ["vec_id", "query_hash"], "left")
                  .withColumn("beat", F.coalesce("beat", F.lit(float("-inf"))))
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).filter("shard <> own"))
        first = first.union(met(others.select("vec_id", "query_hash", "v", "width", "shard", "block", "beat")))
    rank = F.row_number().over(Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id"))
    return first.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
