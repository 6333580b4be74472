"""Near-duplicate texts by SimHash fingerprints and a Gray-order hierarchical index.

A text's fingerprint takes, bit by bit, the majority of its shingles' hashes,
so texts that share most shingles get fingerprints that differ in few bits.
Fingerprints within ``max_bits`` of each other are linked, and every linked
chain of documents forms one component.

How the links are found:

* The 64 bits are cut into ``max_bits + 2`` blocks.  Two fingerprints within
  ``max_bits`` agree on at least two whole blocks, so they meet under a shared
  masked pattern: the root node of an index tree, and the key the fingerprints
  are shuffled by.
* Below a root the fingerprints are sorted by Gray rank, which puts equal
  leading bits next to each other: every run of equal leading bytes is a node.
  The search compares nodes, adds up the differing bits from the top down, and
  drops a pair of nodes, with all that lies below, once the sum passes
  ``max_bits``.
* Links are reduced to a spanning tree inside the task, so a group of near
  copies gives one row per member and never all its pairs.
* A root with more than ``root_limit`` fingerprints is dealt out over cells,
  each of which holds two of its parts, so that all pairs still meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.words import spaced_words
from crease.session import stored

HASH_SEED = 42
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a whole text; 0 for a text without words."""
    words = spaced_words(text)
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles, count = [b" ".join(words)], 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 1 << 16):
        octets = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, *others: Column) -> DataFrame:
    """``(doc_id, fingerprint)`` and ``others`` per document, the fingerprint as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        made = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(made.view(np.int64))

    return docs.select(F.col("doc_id"), fingerprints("text").alias("fingerprint"), *others)


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3,
                    max_bits: int = 2, root_limit: int = 20_000) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``max_bits`` differing bits reach.  A text that is null or has no words has
    fingerprint 0 and is linked like any other; repeated rows stay repeated; a
    row without a ``doc_id`` has a component only if others share its group.
    """
    prints = stored(spark, with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                      "distinct-fingerprints")
    links = fingerprint_links(distinct.filter("first_id IS NOT NULL"), max_bits, root_limit)
    found = connected_components(spark, links)
    groups = distinct.join(found, distinct.first_id == found.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_members(spark: SparkSession, docs: DataFrame, shingle_words: int = 3,
                  max_bits: int = 2, root_limit: int = 20_000) -> DataFrame:
    """``(doc_id, text_hash, copies, first)`` for every different id and text in ``docs(doc_id, text, ...)``.

    ``copies`` counts the rows that share both, and ``first`` marks one member
    of every group of near duplicates: the one with the smallest id, where a
    missing id comes last.  Groups link the fingerprints themselves, so a
    missing or repeated id neither hides a copy nor ties different texts.
    """
    prints = stored(spark, with_fingerprints(docs, shingle_words, F.xxhash64("text").alias("text_hash")), "fingerprints")
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = stored(spark, prints.groupBy("fingerprint").agg(F.min(member).alias("lowest")), "distinct-fingerprints")
    links = fingerprint_links(distinct.select(F.col("fingerprint").alias("first_id"), "fingerprint"), max_bits, root_limit)
    linked = stored(spark, distinct.join(connected_components(spark, links).withColumnRenamed("node", "fingerprint"),
                                         "fingerprint"), "linked-fingerprints")
    lowest = linked.groupBy("component").agg(F.min("lowest").alias("group_lowest"))
    groups = distinct.join(linked.join(lowest, "component").select("fingerprint", "group_lowest"), "fingerprint", "left")
    return (prints.groupBy("doc_id", "text_hash", "fingerprint").agg(F.count("*").alias("copies"))
            .join(groups, "fingerprint")
            .select("doc_id", "text_hash", "copies",
                    member.eqNullSafe(F.coalesce("group_lowest", "lowest")).alias("first")))


def fingerprint_links(distinct: DataFrame, max_bits: int, root_limit: int) -> DataFrame:
    """Links ``(a, b)`` between the ``first_id`` of distinct fingerprints that connect all within ``max_bits``."""
    masks = _root_masks(max_bits)
    rooted = distinct.select(
        "first_id", "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks)))
        .alias("mask", "pattern"))
    large = (rooted.groupBy("mask", "pattern").count().filter(F.col("count") > root_limit)
             .withColumn("parts", F.ceil(F.col("count") / root_limit).cast("int")).drop("count"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    celled = (rooted.join(large, ["mask", "pattern"], "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("mask", "pattern", F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high"), "fingerprint", "first_id"))
    root = ["mask", "pattern", "low", "high"]
    return (celled.repartition(*root).sortWithinPartitions(*root)
            .mapInPandas(lambda batches: _linked(batches, root, max_bits), "a long, b long"))


def _root_masks(max_bits: int) -> list[int]:
    """Every choice of two of ``max_bits + 2`` even blocks of the 64 bits, as signed masks."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(blocks, 2))]


def _linked(batches: Iterator[pd.DataFrame], root: list[str], max_bits: int) -> Iterator[pd.DataFrame]:
    """Spanning links of every root; rows arrive sorted by root, so only the last one is held back."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        same = (batch[root] == batch[root].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) - int(np.argmin(same[::-1])) if not same.all() else 0
        if cut or (held and not (held[-1][root].iloc[-1] == batch[root].iloc[0]).all()):
            yield _search(pd.concat([*held, batch.iloc[:cut]]), root, max_bits)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield _search(pd.concat(held), root, max_bits)


def _search(rows: pd.DataFrame, root: list[str], max_bits: int) -> pd.DataFrame:
    """Walk the index trees over ``rows`` from the roots down and return spanning links."""
    codes = rows["fingerprint"].to_numpy().view(np.uint64)
    ids = rows["first_id"].to_numpy()
    keys = rows[root].to_numpy()
    new_root = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)] if len(rows) else np.zeros(0, bool)
    tree = np.cumsum(new_root)
    order = np.lexsort((gray_rank(codes), tree))
    codes, ids, tree = codes[order], ids[order], tree[order]

    # starts[k]: first row of every node whose codes agree in the first k bytes of one tree
    starts, begins = [], np.r_[True, tree[1:] != tree[:-1]] if len(codes) else np.zeros(0, bool)
    for level in range(9):
        if level:
            lead = codes >> np.uint64(64 - 8 * level)
            begins = begins | np.r_[True, lead[1:] != lead[:-1]]
        starts.append(np.flatnonzero(begins))

    label = np.arange(len(codes))
    nodes = np.arange(len(starts[0]))
    size = np.diff(np.r_[starts[0], len(codes)])
    nodes = nodes[size > 1]
    work = [(0, nodes, nodes, np.zeros(len(nodes), np.int64))]
    while work:
        level, left, right, bits = work.pop()
        if level == 8:
            _join(label, starts[8][left], starts[8][right])
            continue
        first = np.searchsorted(starts[level + 1], np.r_[starts[level], len(codes)])
        wide = (first[left + 1] - first[left]) * (first[right + 1] - first[right])
        ends = np.cumsum(wide)
        for some in np.split(np.arange(len(left)), np.searchsorted(ends, np.arange(
                PAIRS_AT_ONCE, ends[-1] if len(ends) else 0, PAIRS_AT_ONCE))):
            if not len(some):
                continue
            pair = np.repeat(some, wide[some])
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(wide[some]) - wide[some], wide[some])
            across = first[right[pair] + 1] - first[right[pair]]
            a, b = first[left[pair]] + nth // across, first[right[pair]] + nth % across
            shift = np.uint64(56 - 8 * level)
            ca, cb = codes[starts[level + 1][a]], codes[starts[level + 1][b]]
            total = bits[pair] + np.bitwise_count(((ca ^ cb) >> shift) & np.uint64(255))
            keep = (total <= max_bits) & (a <= b)
            if level == 7:
                keep &= a < b
            if keep.any():
                work.append((level + 1, a[keep], b[keep], total[keep]))
    linked = np.flatnonzero(label != np.arange(len(codes)))
    return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets that ``a[i]`` and ``b[i]`` belong to; ``label`` names each set by its lowest row."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low < high
        if not apart.any():
            return
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label[:] = label[label]
