"""Prepare a corpus for training: drop toxic, repeated and contaminated documents, mix the sources, shard the rest.

``run(spark, data_dir)`` applies the stages to ``documents`` in the folder
``data_dir``.  Every stage reads what its predecessor kept, and its result is
stored before the next one begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from crease.session import stored


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under one half."""
    scored = toxicity.scorer(spark, queries.learned_toxicity(spark, docs, data_dir))
    return docs.filter(scored("text").score < 0.5)


def _same_document(docs: DataFrame, found: DataFrame) -> Column:
    """Whether id and text agree; ids alone may be missing or repeated."""
    return docs.doc_id.eqNullSafe(found.doc_id) & (F.xxhash64(docs.text) == found.text_hash)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id, or any if none has an id.

    Different texts under one id are documents of their own.
    """
    members = stored(spark, simhash.group_members(spark, docs, shingle_words=3, max_bits=2)
                     .filter("NOT first OR copies > 1"), "near-duplicates")
    repeated = members.filter("first")
    row = F.min(F.struct(*(F.col(c) for c in docs.columns))).alias("row")
    again = (docs.join(repeated, _same_document(docs, repeated), "left_semi")
             .groupBy("doc_id", F.xxhash64("text")).agg(row).select("row.*"))
    return docs.join(members, _same_document(docs, members), "left_anti").union(again)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    found = decontamination.contamination(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    dropped = stored(spark, found.filter("contaminated").select("doc_id", "text_hash").distinct(), "contaminated")
    return docs.join(dropped, _same_document(docs, dropped), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the wanted proportions of their sources; some are left out, some come twice."""
    return mixing.mixed(spark, docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard and slot in a reproducible shuffle."""
    return sharding.shards(spark, docs, ["doc_id", F.xxhash64("text")])


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mix", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the sharded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
