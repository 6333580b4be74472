"""Language of a text by averaged subword embeddings.

Every run of two and three letters inside a word, and at its edges, is hashed
to a bucket with a small embedding.  A text is the mean of its embeddings, and
a linear softmax on it names the language.  Both layers are trained together by
stochastic gradient descent in numpy.  A text's mean of embeddings times the
softmax weights equals the mean of the products, so scoring needs one small
table of scores per bucket.

A temperature fitted on texts set aside makes the best language's probability
match how often it is right, and gives the score below which a text is
rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_BITS = 15
UNKNOWN = "und"
# Odd multipliers that spread a code point over 32 bits.
SPREAD = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subwords(text: str) -> tuple[np.ndarray, bool]:
    """The buckets of all two- and three-letter runs of a text, and whether it has a letter."""
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(0))
    two = codes[:-1] * SPREAD[0] + codes[1:] * SPREAD[1]
    three = two[:-1] + codes[2:] * SPREAD[2]
    some = letter[:-1] | letter[1:]
    buckets = np.concatenate([two[some], three[letter[1:-1]]]) * SPREAD[1] >> np.uint32(32 - BUCKET_BITS)
    return buckets, bool(letter.any())


@dataclass
class LanguageModel:
    langs: list[str]
    table: np.ndarray  # bucket x language
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.langs))
        for part in range(0, len(buckets), 1 << 18):
            total += self.table[buckets[part:part + (1 << 18)]].sum(axis=0, dtype=np.float64)
        return total / max(len(buckets), 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and its probability; ``und`` and 0 for a text without a letter."""
        buckets, has_letter = subwords(text or "")
        if not has_letter or not self.langs:
            return UNKNOWN, 0.0
        p = _softmax(self.logits(buckets) / self.temperature)
        best = int(np.argmax(p))
        return self.langs[best], float(p[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def excerpt(text: Column, chars: int) -> Column:
    """``text`` if it has at most ``chars`` characters, else that many from a place that its hash names."""
    spare = F.greatest(F.char_length(text) - chars, F.lit(0))
    return F.substring(text, (F.pmod(F.xxhash64(text), spare + 1) + 1).cast("int"), F.lit(chars))


def learn(docs: DataFrame, docs_per_lang: int = 250, least_precision: float = 0.99,
          chars_per_doc: int = 20_000) -> LanguageModel:
    """Fit a model on at most ``docs_per_lang`` rows of ``docs(doc_id, text, lang)`` for each language.

    The sample is the rows with the smallest hashes of ``doc_id``; rows without
    text or language teach nothing.  Longer texts teach by an excerpt of
    ``chars_per_doc`` characters, so a sample stays small whatever its texts.
    """
    place = F.xxhash64("doc_id")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id"))
    ids = (docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
           .withColumn("nth", nth).filter(F.col("nth") <= docs_per_lang))
    # at most docs_per_lang small rows for each of a few languages
    rows = docs.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id", "left_semi").filter(
        "lang IS NOT NULL AND text IS NOT NULL").select(
            excerpt(F.col("text"), chars_per_doc).alias("text"), "lang").toPandas().sort_values(["lang", "text"])
    return fit(rows["text"].tolist(), rows["lang"].tolist(), least_precision)


def fit(texts: list[str], labels: list[str], least_precision: float = 0.99, size: int = 16,
        epochs: int = 3, rate: float = 0.1, seed: int = 7) -> LanguageModel:
    """Train on passages of 1 to 64 words cut from ``texts``; every tenth text only calibrates."""
    rng = np.random.default_rng(seed)
    langs = sorted(set(labels))
    taught, kept = [], []
    for i in rng.permutation(len(texts)):
        words, at = texts[i].split(), 0
        while at < len(words):
            upto = at + int(2 ** rng.uniform(0, 6))
            buckets, has_letter = subwords(" ".join(words[at:upto]))
            if has_letter:
                (kept if i % 10 == 0 else taught).append((buckets, langs.index(labels[i])))
            at = upto
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, size))
    out, bias = np.zeros((size, len(langs))), np.zeros(len(langs))
    order = np.concatenate([rng.permutation(len(taught)) for _ in range(epochs)]) if taught else []
    for step, i in enumerate(order):
        buckets, y = taught[int(i)]
        mean = embed[buckets].mean(axis=0)
        error = _softmax(mean @ out + bias)
        error[y] -= 1
        pace = rate * (1 - step / len(order))
        pull = pace * (out @ error)
        out -= pace * np.outer(mean, error)
        bias -= 0.1 * pace * error
        embed[buckets] -= pull  # a bucket that occurs twice moves once
    model = LanguageModel(langs, (embed @ out).astype(np.float32), bias)
    if kept:
        logits = np.stack([model.logits(b) for b, _ in kept])
        y = np.array([y for _, y in kept])
        loss = {t: -np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean()
                for t in np.geomspace(0.05, 20, 60)}
        model.temperature = float(min(loss, key=loss.get))
        p = _softmax(logits / model.temperature)
        order = np.argsort(-p.max(axis=1))
        precision = np.cumsum((p.argmax(axis=1) == y)[order]) / np.arange(1, len(y) + 1)
        good = np.flatnonzero(precision >= least_precision)
        model.reject_below = float(p.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return model


def languages(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language(lang, score, rejected)`` added, from each row's whole ``text``.

    A null text, and one without a letter, is ``und`` with score 0 and rejected.
    """
    shared = spark.sparkContext.broadcast(model)  # one small table per language

    @F.pandas_udf("lang string, score double, rejected boolean")
    def named(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        found = pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])
        found["rejected"] = (found["score"] < model.reject_below) | (found["lang"] == UNKNOWN)
        return found

    return docs.withColumn("language", named("text"))
