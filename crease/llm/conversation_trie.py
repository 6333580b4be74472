"""A prefix trie over conversations, with totals of every subtree.

*Nodes.*  The first ``d`` turns of a conversation are a node of depth ``d``,
shared by all conversations that begin with them.  A node is named by two sums
(exclusive or) of hashes of its turns, each hashed with its place, so the names
of a long conversation are found in stretches, side by side.

*Totals.*  Subtrees are summed by centroid decomposition.  A component's
centroid is its lowest node that more than half of the component's turns pass
through or follow.  The total below the centroid belongs to it and to every
node on the way up to the top of the component, which are just the nodes with
more than half of the turns.  Then the centroid goes, its component falls into
parts of at most half the turns, and each part is treated in the same way.  So
a chain of a million turns takes twenty rounds, not a million.  Components that
fit a task are finished there; larger ones are split by joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators.numbering import numbered
from crease.session import stored

ROOT = "0-0"
STRETCH = 4096  # turns of one conversation that are hashed in one go
PIECE = 10_000  # conversation ids joined to one text


def ordered_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, role, text)`` with each turn's place in its conversation, from 1.

    Turns follow each other by ``turn``, null first, then by role and text;
    repeated rows are turns of their own.  A null role or text becomes empty.
    Rows without ``conv_id`` belong to no conversation and are left out.
    """
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    placed = numbered(spark, rows, ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"],
                      keep=["conv_id", "role", "text"]).select("row.*", "number")
    first = placed.groupBy("conv_id").agg(F.min("number").alias("first"))
    return placed.join(first, "conv_id").select(
        "conv_id", (F.col("number") - F.col("first") + 1).alias("depth"), "role", "text")


def _prefixes(spark: SparkSession, ordered: DataFrame) -> DataFrame:
    """``(conv_id, depth, length, chars, node, parent, top)`` of every turn; ``top`` is the node of the first turn."""
    turns = stored(spark, ordered.select(
        "conv_id", "depth", F.char_length("text").cast("long").alias("chars"),
        F.floor((F.col("depth") - 1) / STRETCH).alias("stretch"),
        *(F.xxhash64(F.lit(seed), "depth", F.xxhash64(F.lit(seed), "role", F.length("role"), "text")).alias(name)
          for seed, name in ((1, "x"), (2, "y")))), "turns")
    lengths = turns.groupBy("conv_id").agg(F.max("depth").alias("length"))
    # stretches, not conversations, are dealt out, as one conversation may hold very many turns
    dealt = turns.join(lengths, "conv_id").repartition("conv_id", "stretch")
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hashed = dealt.select("*", *(F.expr(f"bit_xor({c})").over(so_far).alias(f"{c}_sum") for c in "xy"),
                          *(F.first(c).over(so_far).alias(f"{c}_first") for c in "xy"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    long = turns.join(lengths.filter(F.col("length") > STRETCH), "conv_id").groupBy("conv_id", "stretch").agg(
        *(F.expr(f"bit_xor({c})").alias(c) for c in "xy"),
        *(F.min_by(c, "depth").alias(f"{c}_top") for c in "xy"))
    before = long.select("conv_id", "stretch", *(F.expr(f"bit_xor({c})").over(earlier).alias(f"{c}_before") for c in "xy"),
                         *(F.first(f"{c}_top").over(earlier).alias(f"{c}_top") for c in "xy")).filter("stretch > 0")

    def total(c: str) -> Column:
        return F.col(f"{c}_sum").bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0)))

    def name(x: Column, y: Column) -> Column:
        return F.concat_ws("-", F.hex(x), F.hex(y))

    return hashed.join(before, ["conv_id", "stretch"], "left").select(
        "conv_id", "depth", "length", "chars", name(total("x"), total("y")).alias("node"),
        name(total("x").bitwiseXOR(F.col("x")), total("y").bitwiseXOR(F.col("y"))).alias("parent"),
        name(*(F.coalesce(f"{c}_top", f"{c}_first") for c in "xy")).alias("top"))


def trie(spark: SparkSession, ordered: DataFrame, conversations: DataFrame | None = None,
         task_nodes: int = 10_000) -> DataFrame:
    """One row per node of the trie over ``ordered(conv_id, depth, role, text)``, see :func:`ordered_turns`.

    ``conversations(conv_id)`` names all conversations if some have no turns.
    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children in the subtree), ``saved_tokens`` (characters that sharing
    saves in the subtree: the last text of each node once for every member but
    one) and ``ends_sha256`` (checksum of the sorted, comma-joined ids of the
    members that end here).  Without any conversation there is no node.
    """
    rows = stored(spark, _prefixes(spark, ordered), "prefixes")
    members = (rows if conversations is None else conversations).select("conv_id").filter("conv_id IS NOT NULL").distinct()
    root = members.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(ROOT).alias("top"),
        F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("chars"),
        F.lit(0).cast("long").alias("mass"))
    nodes = rows.groupBy("node").agg(
        *(F.min(c).alias(c) for c in ("parent", "top", "depth", "conv_id")), F.count("*").alias("n_convs"),
        F.min("chars").alias("chars"), F.sum(F.col("length") - F.col("depth") + 1).alias("mass"))
    nodes = stored(spark, nodes.unionByName(root), "nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(spark, nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "leaves": F.col("n_children").isNull().cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("chars")}), "nodes")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = rows.filter("depth = length").select("node", "conv_id").union(
        members.join(rows.filter("depth = 1"), "conv_id", "left_anti").select(F.lit(ROOT), "conv_id"))
    return (nodes.join(parents, "parent", "left").join(_subtree_totals(spark, nodes, rows, task_nodes), "node")
            .join(_joined_ids(ends), "node", "left").select(
                "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _subtree_totals(spark: SparkSession, nodes: DataFrame, rows: DataFrame, task_nodes: int) -> DataFrame:
    """``(node, n_leaves, saved_tokens)``: ``leaves`` and ``saved`` summed over the subtree of every node."""
    totals = [F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")]
    # all turns follow the root, so it is the first node to go, and first turns are the tops of what is left
    done = nodes.agg(*totals).filter("n_leaves IS NOT NULL").select(F.lit(ROOT).alias("node"), "*")
    zero = F.lit(0).cast("long")
    left = nodes.filter(F.col("node") != ROOT).select(
        "node", "parent", "depth", "conv_id", "mass", "leaves", "saved", F.col("top").alias("part"),
        zero.alias("n_leaves"), zero.alias("saved_tokens"))
    small = left.limit(0)
    while True:
        parts = left.groupBy("part").agg(F.count("*").alias("size"), F.max("mass").alias("whole"))
        large = stored(spark, parts.filter(F.col("size") > task_nodes).drop("size"), "large-parts")
        small = small.union(left.join(large, "part", "left_anti").select(small.columns))
        if large.isEmpty():
            break
        split = stored(spark, _without_centroids(left.join(large, "part"), rows).select(left.columns), "split-parts")
        done = done.union(split.filter("part IS NULL").select(done.columns))
        left = split.filter("part IS NOT NULL")
    left = small
    tasks = max(1, -(-left.count() // task_nodes))

    def finished(part: pd.DataFrame) -> pd.DataFrame:
        at = pd.Series(np.arange(len(part)), part["node"])
        own = np.arange(len(part))
        # a node whose parent is gone, or in another part, is the top of its part
        up = at.reindex(part["parent"]).to_numpy()
        up = np.where(np.isnan(up), own, up).astype(np.int64)
        same = part["part"].to_numpy()[up] == part["part"].to_numpy()
        sums = subtree_sums(np.where(same, up, own), part["depth"].to_numpy(), part["mass"].to_numpy(),
                            part[["leaves", "saved"]].to_numpy())
        return pd.DataFrame({"node": part["node"], "n_leaves": part["n_leaves"] + sums[:, 0],
                             "saved_tokens": part["saved_tokens"] + sums[:, 1]})

    return done.union(left.groupBy(F.pmod(F.xxhash64("part"), F.lit(tasks))).applyInPandas(
        finished, "node string, n_leaves long, saved_tokens long"))


def _without_centroids(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """One round over components with ``whole`` turns: totals below each centroid added, the centroid's ``part`` null.

    The nodes below a centroid form a part for each of its children.
    """
    centroids = nodes.filter("2 * mass > whole").groupBy("part").agg(
        F.max(F.struct("depth", "node", "mass")).alias("centroid"))
    follow = rows.select(F.col("conv_id"), F.col("parent").alias("centroid_node"), F.col("node").alias("branch")).join(
        centroids.select("part", F.col("centroid.node").alias("centroid_node")), "centroid_node").drop("centroid_node")
    placed = nodes.join(centroids, "part").join(follow, ["part", "conv_id"], "left")
    is_centroid = F.col("node") == F.col("centroid.node")
    below = F.col("branch").isNotNull() & (F.col("depth") > F.col("centroid.depth"))
    sums = placed.filter(below | is_centroid).groupBy("part").agg(
        F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"))
    above = F.expr("2 * mass > whole")
    return placed.join(sums, "part").withColumns({
        "n_leaves": F.col("n_leaves") + F.when(above, F.col("leaves_below")).otherwise(0),
        "saved_tokens": F.col("saved_tokens") + F.when(above, F.col("saved_below")).otherwise(0),
        "mass": F.col("mass") - F.when(above, F.col("centroid.mass")).otherwise(0),
        "part": F.when(is_centroid, F.lit(None)).when(below, F.col("branch")).otherwise(F.col("part"))})


def _tops(up: np.ndarray) -> np.ndarray:
    """The top that each node reaches, by doubling the steps."""
    while True:
        further = up[up]
        if (further == up).all():
            return up
        up = further


def subtree_sums(up: np.ndarray, depth: np.ndarray, mass: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` summed over the subtree of every node of a forest, by centroid decomposition.

    ``up`` holds the parent's place, or the own place at a top; ``mass`` any
    positive weight of the nodes summed over their subtrees.
    """
    sums, mass, own = np.zeros_like(values), mass.copy(), np.arange(len(up))
    left = np.ones(len(up), bool)
    while left.any():
        top = _tops(up)
        upper = np.flatnonzero(left & (2 * mass > mass[top]))  # the way from each centroid to its top
        upper = upper[np.argsort(depth[upper], kind="stable")]
        lowest = own.copy()
        lowest[top[upper]] = upper  # the deepest is written last
        centroid = lowest[top]
        gone = np.unique(centroid[upper])
        cut = up.copy()
        cut[gone] = gone
        below = left & (_tops(cut) == centroid)
        for column in range(values.shape[1]):
            total = np.zeros(len(up), values.dtype)
            np.add.at(total, centroid[below], values[below, column])
            sums[upper, column] += total[centroid[upper]]
        mass[upper] -= mass[centroid[upper]]
        left[gone] = False
        up = np.where(left & left[up], up, own)
    return sums


def _joined_ids(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` of the sorted, comma-joined conversation ids of each node in ``ends(node, conv_id)``.

    A node may hold very many ids.  Sorting them and writing them out is spread
    over all tasks, and the checksum is taken piece by piece.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["conv_id"].astype(str)
            chunk = np.arange(len(batch)) // PIECE
            yield (batch.assign(ids=ids).groupby([batch["node"], chunk], sort=False)
                   .agg(first=("conv_id", "min"), ids=("ids", ",".join)).reset_index(level=0))

    def checksums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            found = []
            for of, ids in zip(batch["node"], batch["ids"]):
                if of != node:
                    if node is not None:
                        found.append((node, digest.hexdigest()))
                    node, digest = of, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pd.DataFrame(found, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    return (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
            .mapInPandas(pieces, "node string, first long, ids string")
            .repartition("node").sortWithinPartitions("node", "first")
            .mapInPandas(checksums, "node string, ends_sha256 string"))
