"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed place between 0 and 1: the hash of its id.  A source
that should give ``target`` words takes all its documents as often as they fit
whole, and for the rest those below a threshold on the hash.  The threshold is
found from histograms: sum the words by source and hash bucket, find the bucket
in which the budget runs out, and look only inside that bucket with finer
buckets, until it is one hash value.  Thresholds are nested, so a larger budget
keeps every document that a smaller one took.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.session import stored

WORD = r"[^\x20\x09-\x0D]+"
LEVELS, LEVEL_BITS = 4, 16  # together the 64 bits of a hash


def source_targets(sources: DataFrame, weights: list[float], budget_share: float,
                   most_repeats: float) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size)``, one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``budget_share`` of all sizes.  A target stops at ``most_repeats`` times its
    source's size; what it leaves is shared by the others by weight.

    With the sources ordered by cap per unit of weight, those before some point
    are capped and the rest get the same amount per unit of weight, so running
    sums over this small table give every target at once.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    capped = (sources.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) * F.lit(float(budget_share))
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    # what counts is the level at the first source that it does not fill
    all_rising = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    unfilled = F.when(F.col("level") <= F.col("full_at"), F.col("level"))
    shared = F.first(unfilled, ignorenulls=True).over(all_rising)
    return capped.withColumn("level", level).withColumn("shared", shared).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("shared"), F.col("full_at")) * F.col("weight")).alias("target"))


def _bucket(place: Column, level: int) -> Column:
    return F.shiftrightunsigned(place, 64 - LEVEL_BITS * (level + 1)).bitwiseAND(
        F.lit((1 << LEVEL_BITS) - 1))


def _unsigned(value: Column) -> Column:
    """Flips the sign bit, so that signed comparison orders values as unsigned ones."""
    return value.bitwiseXOR(F.lit(-(1 << 63)))


def sized(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size, place)`` of ``docs(doc_id, text, source, ...)``: words, and the hash that decides."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), place_of("doc_id", "text").alias("place"))


def place_of(doc_id: str, text: str) -> Column:
    """The fixed place of a document, a 64-bit hash; equal rows share theirs."""
    return F.xxhash64(doc_id, F.crc32(text))


def thresholds(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2),
               budget_share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """One row per source of ``docs``, a table made by :func:`sized`, with what decides how often it is taken.

    Columns: ``source``, ``source_size``, ``target``, ``whole`` (times that all
    documents are taken), ``left`` (words still wanted), ``edge`` (documents
    placed below it are taken once more) and ``with_edge`` (so are those at it).
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, list(weights), budget_share, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(spark, targets.withColumn("whole", whole).withColumn(
        "left", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    # One row per source: the hash prefix at which its budget runs out, and what is left there.
    edge = targets.select(F.col("source").alias("of"), F.col("left"), F.lit(0).cast("long").alias("prefix"))
    for level in range(LEVELS):
        inside = docs.join(edge, F.col("source").eqNullSafe(F.col("of")))
        if level:
            inside = inside.filter(F.shiftrightunsigned("place", 64 - LEVEL_BITS * level) == F.col("prefix"))
        counted = (inside.groupBy("of", "prefix", "left", _bucket(F.col("place"), level).alias("bucket"))
                   .agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        crossed = (counted.withColumn("upto", upto).filter("upto > left")
                   .groupBy("of", "prefix", "left")
                   .agg(F.min_by(F.struct("bucket", "upto", "words"), "bucket").alias("x")))
        edge = stored(spark, crossed.select(
            "of", (F.col("left") - F.col("x.upto") + F.col("x.words")).alias("left"),
            F.shiftleft("prefix", LEVEL_BITS).bitwiseOR(F.col("x.bucket")).alias("prefix"),
            F.col("x.words").alias("words")), "edge")
    # The documents at the edge itself come along if that ends nearer to the target.
    edge = edge.select("of", F.col("prefix").alias("edge"), (F.col("left") * 2 > F.col("words")).alias("with_edge"))
    return stored(spark, targets.join(edge, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "thresholds")


def copies(bounds: Column, place: Column) -> Column:
    """How often a document at ``place`` is taken, given its source's row of :func:`thresholds` as a struct.

    A source without an edge never runs out of budget and is taken whole.
    """
    below = (bounds.left > 0) & F.when(bounds.edge.isNull(), F.lit(True)).otherwise(
        (_unsigned(place) < _unsigned(bounds.edge)) | (bounds.with_edge & (place == bounds.edge)))
    return (bounds.whole + below.cast("long")).cast("int")


def mix(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, text, source, ...)``; options as for :func:`thresholds`.

    Columns: ``doc_id``, ``size`` (words, 0 for null), ``source``,
    ``source_size``, ``target`` and ``copies``.  The words taken from a source
    are within one document of its target.  Rows with equal ids and texts have
    one place and are taken or left together; a null source is a source of its
    own.
    """
    sizes = stored(spark, sized(docs), "sizes")
    bounds = thresholds(spark, sizes, **options).select(F.struct("*").alias("bounds"))
    return sizes.join(bounds, F.col("source").eqNullSafe(F.col("bounds.source"))).select(
        "doc_id", "size", "source", "bounds.source_size", "bounds.target",
        copies(F.col("bounds"), F.col("place")).alias("copies"))


def mixed(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns only."""
    bounds = thresholds(spark, stored(spark, sized(docs), "sizes"), **options).select(F.struct("*").alias("bounds"))
    times = copies(F.col("bounds"), place_of("row.doc_id", "row.text"))
    # rows travel as structs, so that no column of theirs can clash
    return docs.select(F.struct("*").alias("row")).join(
        bounds, F.col("row.source").eqNullSafe(F.col("bounds.source"))).select(F.inline(F.array_repeat("row", times)))
