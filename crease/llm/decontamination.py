"""Find benchmark passages inside training documents by winnowed word fingerprints.

A *window* is ``span`` consecutive words of a benchmark item; an item with
fewer words is one window as a whole.  Every word of a document that lies in an
occurrence of a window is *hit*.

1. Winnowing: of every ``span - gram + 1`` consecutive ``gram``-word hashes only
   the smallest is kept.  A shared span of ``span`` words selects the same hash
   on both sides, so joining the kept hashes misses none, while a document
   keeps about a fifth of its hashes.
2. Only documents with a shared hash are cut into words again.  Their hits are
   extended to all windows around them, and the windows are compared word for
   word with those of the benchmark.

Items shorter than ``span`` are winnowed with a window of one: documents then
keep every hash of those lengths, so no short item is missed either.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is evaluated once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def letter_words(text: Column) -> Column:
    """The words of a text: ASCII letters, digits and non-ASCII characters, A-Z lower-cased; none for null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, NOT_A_WORD), ""), F.array().cast("array<string>"))


def _runs(items: Column, length: int, merge: Callable[[Column, Column], Column]) -> Column:
    """``merge`` of every run of ``length`` neighbours, by merging runs of half that length."""
    def grown(base: Column, n: int) -> Column:
        if n == 1:
            return base
        doubled = _let(grown(base, n // 2), lambda half: F.zip_with(half, _after(half, n // 2), merge))
        return doubled if n % 2 == 0 else F.zip_with(doubled, _after(base, n - 1), merge)

    return _let(items, lambda base: F.slice(
        grown(base, length), F.lit(1), F.greatest(F.size(base) - (length - 1), F.lit(0))))


def _after(items: Column, count: int) -> Column:
    return F.slice(items, F.lit(count + 1), F.size(items))


def _hashes(words: Column, gram: int) -> Column:
    """The hash of every run of ``gram`` words."""
    return _runs(F.transform(words, lambda w: F.xxhash64(w)), gram, lambda a, b: F.xxhash64(a, b))


def _winnowed(words: Column, gram: int, window: int) -> Column:
    """The smallest ``gram``-word hash of every ``window`` neighbouring ones, each once."""
    return F.array_distinct(_runs(_hashes(words, gram), window, lambda a, b: F.least(a, b)))


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, span: int = 13,
                  gram: int = 6, least_share: float = 0.05) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)`` with what it shares with ``benchmark(item_id, text)``.

    Columns: ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``n_words``, ``n_hit`` (hit words), ``items`` (sorted
    ids of items with an occurring window), ``contaminated`` (some word is hit,
    and at least ``least_share`` of all words).  Null and word-less texts have
    no words and no hits; items without words or without an id match nothing;
    repeated rows each get their own result.
    """
    items = benchmark.filter("item_id IS NOT NULL").select("item_id", letter_words(F.col("text")).alias("words"))
    items = items.filter(F.size("words") > 0).withColumn("span", F.least(F.size("words"), F.lit(span)))
    short = [r[0] for r in items.filter(F.col("span") < span).select("span").distinct().collect()]
    # (window words, hashed words, hashes per choice); at most one entry per length below ``span``
    plans = [(span, min(gram, span), span - min(gram, span) + 1), *((n, n, 1) for n in sorted(short))]

    keys = ["doc_id", "text_hash"]
    with_key = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    prints = stored(spark, with_key.select(
        *keys, _let(letter_words(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.flatten(F.array(*(_winnowed(w, gram, window) for _, gram, window in plans))).alias("hashes"),
        )).alias("x")).select(*keys, "x.*"), "prints")

    item_hashes = None
    for words, hashed, window in plans:
        found = items.filter(F.col("span") == words).select(
            F.explode(_winnowed(F.col("words"), hashed, window)).alias("hash"))
        item_hashes = found if item_hashes is None else item_hashes.union(found)
    shared = (prints.select(*keys, F.explode("hashes").alias("hash"))
              .join(item_hashes.distinct(), "hash", "left_semi")
              .groupBy(*keys).agg(F.collect_set("hash").alias("shared")))

    same = _same_document(with_key, shared)
    candidates = with_key.join(shared, same).select(with_key.doc_id, with_key.text_hash, "shared", "text")
    windows = candidates.select(*keys, F.explode(_let(
        letter_words(F.col("text")),
        lambda w: F.flatten(F.array(*(_extended(w, F.col("shared"), *plan) for plan in plans))))).alias("window"))
    item_windows = items.select("item_id", F.explode(F.when(
        F.size("words") >= span, F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - (span - 1), F.lit(1))),
                                          lambda i: _joined(F.slice("words", i, span))))
        .otherwise(F.array(_joined(F.col("words"))))).alias("phrase"))
    item_windows = item_windows.groupBy("phrase").agg(F.collect_set("item_id").alias("item_ids"))
    hits = (windows.select(*keys, "window.*").join(item_windows, "phrase")
            .groupBy(*keys).agg(
                F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"))
            .select(*keys, _covered(F.col("spans")).alias("n_hit"), "items"))

    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return prints.join(hits, _same_document(prints, hits), "left").select(
        prints.doc_id, prints.text_hash, "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast(items.select(F.array("item_id")).schema[0].dataType)).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(least_share))).alias("contaminated"))


def _same_document(left: DataFrame, right: DataFrame) -> Column:
    return left.doc_id.eqNullSafe(right.doc_id) & left.text_hash.eqNullSafe(right.text_hash)


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _extended(words: Column, shared: Column, span: int, gram: int, window: int) -> Column:
    """All windows of ``span`` words around the shared hashes, as (start, end, phrase)."""
    last = F.size(words) - (span - 1)
    places = _let(_hashes(words, gram), lambda h: _places(h, shared))
    around = F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p - (window - 1), p))))
    return F.transform(F.filter(around, lambda s: (s >= 1) & (s <= last)), lambda s: F.struct(
        s.alias("start"), (s + span).alias("end"), _joined(F.slice(words, s, span)).alias("phrase")))


def _places(hashes: Column, shared: Column, before: Column | int = 0, parts: tuple[int, ...] = (65536, 2048, 64)) -> Column:
    """Where, counted from 1, ``hashes`` holds a value of ``shared``.

    The hashes are cut into parts and those into smaller ones.  Each part is
    handed only the shared values that it holds, so the time grows with the
    length of a text even if all of it is shared.
    """
    if not parts:
        return F.filter(F.transform(hashes, lambda x, i: F.when(F.array_contains(shared, x), i + 1 + before)),
                        lambda p: p.isNotNull())
    size, *smaller = parts
    starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - 1, F.lit(0)), F.lit(size))

    def inside(start: Column) -> Column:
        return _let(F.slice(hashes, start + 1, F.lit(size)), lambda part: _let(
            F.array_intersect(part, shared), lambda held: F.when(
                F.size(held) > 0, _places(part, held, start + before, tuple(smaller))).otherwise(F.array().cast("array<int>"))))

    return F.flatten(F.transform(starts, inside))


def _covered(spans: Column) -> Column:
    """How many words sorted (start, end) spans cover together."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(spans, start, lambda done, x: F.struct(
        (done.n + F.greatest(F.lit(0), x.end - F.greatest(done.upto, x.start))).cast("long").alias("n"),
        F.greatest(done.upto, x.end).alias("upto")), lambda done: done.n)
