"""The corpus operators as jobs over the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``.

Each job takes the session and the folder that holds the tables, works on whole
tables and whole texts, and returns one small row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (decontamination, language, licenses, mixing, nearest, pages, piece_tokens, sharding,
                        simhash, token_files, toxicity)
from crease.session import checkpoint_root, new_run_id

OUTRIGHT = ("mit license", "apache license", "general public license")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _id_remainder(divisor: int) -> Column:
    """A stable split of documents: the remainder of the checksum of the id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, and its length in code points."""
    found = pages.main_texts(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.char_length("main_text").cast("long").alias("n_chars"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as grammar-compressed token ids, read it back, and return each document's place and checksum."""
    path = f"{checkpoint_root(spark)}/token-files-{new_run_id()}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(spark, _table(spark, data_dir, "documents"), tokenizer, path)
    return token_files.read_token_files(spark, path)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most two differing bits."""
    found = simhash.near_duplicates(spark, _table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.contamination(spark, _table(spark, data_dir, "documents"),
                                          _table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _id_remainder(4) == 2
    model = language.learn(docs.filter(~held_out))
    return language.languages(spark, docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", "language.rejected")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest.top_k(spark, _table(spark, data_dir, "embeddings"), every=50, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    found = mixing.mix(spark, _table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over eight shards of equal row counts."""
    facts = sharding.text_facts(_table(spark, data_dir, "documents"))
    return sharding.shards(spark, facts, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def learned_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of four fifths of the labels; the rest is held out."""
    return toxicity.learn(spark, docs, _table(spark, data_dir, "labels").filter(_id_remainder(5) != 0))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, with the passages that show it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.scorer(spark, learned_toxicity(spark, docs, data_dir))
    return docs.select("doc_id", (_id_remainder(5) == 0).alias("held_out"), scored("text").alias("x")).select(
        "doc_id", "held_out", "x.score", (F.col("x.score") >= 0.5).cast("int").alias("predicted"), "x.passages")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: outright ones by place, all by label, with a score for the best match."""
    found = licenses.license_notices(_table(spark, data_dir, "documents").select("doc_id", "text"))
    notices = F.col("licenses.notices")
    outright = F.filter(notices, lambda n: n.notice.isin(*OUTRIGHT) & (n.edits == 0))
    starts = F.transform("outright", lambda n: n.first_word)
    best = F.array_max(F.transform(notices, lambda n: 1 - n.edits / F.char_length(n.notice)))
    return found.withColumn("outright", outright).select(
        "doc_id", "licenses.n_words", F.size("outright").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(F.col("outright")).alias("base_labels"), _labels(notices).alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"), notices.alias("notices"))


def piece_tokens_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and the checksum of the text that they decode to."""
    found = piece_tokens.encoded(spark, _table(spark, data_dir, "documents").select("doc_id", "text"),
                                 os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", (F.octet_length("pieces.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("pieces.ids", 256).alias("ids_sha256"), F.sha2("pieces.decoded", 256).alias("decoded_sha256"))


def _labels(notices: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n.label))), ",")
