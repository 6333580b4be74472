"""A manifest of hashes that proves which records a dataset holds.

Records are the leaves of one tree for each group.  Every ``FAN_OUT`` nodes in
a row are hashed to one node of the next level until one node is left, and
these top nodes, in order of their groups, are hashed to one root in the same way.

The *witness* of a record is what must be hashed with it to reach the root: at
every level, the digests of its elder and of its younger siblings.  Witnesses
grow while the tree does.  A node that is appended knows its elder siblings;
every sibling that is completed later extends the witnesses of the open run, and
a full run is closed and appended to the level above, where the same happens.

Blocks of ``FAN_OUT ** LEVELS`` leaves are built side by side.  Their tops are
appended to further blocks, and so on; on the way back every block hands its own
witness down to the nodes in it.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.numbering import numbered
from crease.session import stored

FAN_OUT = 16
LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field's length in bytes and its value, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column, elder: Column, younger: Column) -> Column:
    """The root that follows from a record's digest and its witness."""
    return F.aggregate(F.arrays_zip(elder.alias("elder"), younger.alias("younger")), digest,
                       lambda node, level: F.sha2(F.concat(level.elder, node, level.younger), 256))


@dataclass(slots=True)
class Node:
    digest: str
    elder: str  # digests of the siblings before it
    younger: str = ""  # and of those after it, as they are completed
    parent: Node | None = None


class OpenTree:
    """The right edge of a growing tree: one open run of siblings at every level."""

    def __init__(self, fan_out: int = FAN_OUT):
        self.fan_out = fan_out
        self.runs: list[list[Node]] = [[]]

    def append(self, digest: str, level: int = 0) -> Node:
        if level == len(self.runs):
            self.runs.append([])
        run = self.runs[level]
        node = Node(digest, "".join(n.digest for n in run))
        for elder in run:
            elder.younger += digest
        run.append(node)
        if len(run) == self.fan_out:
            self._close(level)
        return node

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        if run:
            parent = self.append(sha256("".join(n.digest for n in run).encode()).hexdigest(), level + 1)
            for node in run:
                node.parent = parent

    def top(self, levels: int | None) -> Node:
        """Close all runs below ``levels``, or else until one node is left, and return the last node there."""
        level = 0
        while level < levels if levels is not None else len(self.runs[level]) > 1 or any(self.runs[level + 1:]):
            self._close(level)
            level += 1
        return self.runs[level][-1]


def _built(block: pa.Table, levels: int) -> tuple[pa.Table, list[Node], Node]:
    """A block in order, its nodes and its top; in a tree of several blocks all of them are equally high."""
    block = block.sort_by("place")
    tree = OpenTree()
    nodes = [tree.append(d) for d in block["digest"].to_pylist()]
    return block, nodes, tree.top(levels if block["size"][0].as_py() > FAN_OUT ** levels else None)


def _block_top(block: pa.Table, levels: int) -> pa.Table:
    block, _, top = _built(block, levels)
    size = -(-block["size"][0].as_py() // FAN_OUT ** levels)
    return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "digest": [top.digest],
                     "size": pa.array([size], pa.int64())})


def _handed_down(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The nodes of a block with their witnesses: within the block, then the block's own."""
    block, nodes, top = _built(block, levels)
    witnesses = []
    for node in nodes:
        own = []
        while node is not top:
            own.append((node.elder, node.younger))
            node = node.parent
        witnesses.append(own)
    for side, name in enumerate(("elder", "younger")):
        rest = above[name][0].as_py()
        block = block.append_column(name, pa.array([[s[side] for s in own] + rest for own in witnesses], pa.list_(pa.string())))
    for name in ("subroot", "root"):
        block = block.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
    return block


def witnesses(spark: SparkSession, nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``nodes(tree, place, size, digest, ...)`` with ``elder``, ``younger``, ``subroot`` and ``root``.

    ``tree`` numbers the trees from 0, ``place`` the leaves of each, and
    ``size`` is the number of its leaves.  ``elder`` and ``younger`` hold one
    text of joined digests for each level up to the root.  A task builds blocks
    of ``levels`` levels.
    """
    def in_blocks(layer: DataFrame) -> DataFrame:
        return layer.withColumn("block", F.floor(F.col("place") / FAN_OUT ** levels))

    layers = [nodes]
    while (layers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        layers.append(stored(spark, in_blocks(layers[-1]).groupBy("tree", "block").applyInArrow(
            lambda block: _block_top(block, levels), "tree long, place long, digest string, size long"), "block-tops"))
    tops = layers[-1].select("tree", "digest")
    trees = tops.count()
    if trees > 1:
        above = witnesses(spark, tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                             F.lit(trees).cast("long").alias("size"), "digest"), levels)
        above = above.select(F.col("place").alias("tree"), "elder", "younger", F.col("digest").alias("subroot"), "root")
    else:
        none = F.array().cast("array<string>")
        above = tops.select("tree", none.alias("elder"), none.alias("younger"),
                            F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    if len(layers) == 1:
        return nodes.join(above, "tree")
    above = above.withColumn("place", F.lit(0).cast("long"))
    for layer in reversed(layers[:-1]):
        layer = in_blocks(layer)
        above = above.select("tree", F.col("place").alias("block"), "elder", "younger", "subroot", "root")
        above = layer.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
            lambda block, its: _handed_down(block, its, levels),
            ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layer.schema)
            + ", elder array<string>, younger array<string>, subroot string, root string").drop("block")
    return above


def manifest(spark: SparkSession, docs: DataFrame, also: dict[str, Column] | None = None,
             levels: int = LEVELS) -> DataFrame:
    """``(doc_id, source, leaf, elder, younger, subroot, root)`` for every row of ``docs``, and the columns ``also``.

    A leaf is the digest of ``doc_id``, ``source``, ``lang``, ``n_chars`` and
    ``text``.  Each source is a group; groups follow each other by name and
    leaves by ``doc_id``, null first, then by digest.  Repeated rows are leaves
    of their own.  Other columns of ``docs`` take no part.
    """
    also = also or {}
    leaves = stored(spark, docs.select("doc_id", "source", record_digest(*map(F.col, FIELDS)).alias("leaf"),
                                       *(c.alias(name) for name, c in also.items())), "leaves")
    placed = numbered(spark, leaves, ["source", "doc_id", "leaf"]).select("row.*", "number")
    groups = placed.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    groups = numbered(spark, groups, ["first"]).select(F.col("row.source").alias("of"), "row.first", "row.size",
                                                       F.col("number").alias("tree"))
    nodes = placed.join(groups, placed.source.eqNullSafe(groups.of)).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", F.col("leaf").alias("digest"),
        "doc_id", "source", *also)
    return witnesses(spark, nodes, levels).select("doc_id", "source", F.col("digest").alias("leaf"), "elder", "younger",
                                          "subroot", "root", *also)
