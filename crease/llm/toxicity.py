"""Toxic passages by maximum-scoring segments over word log-odds.

*Weights.*  Labelled texts give every word the log-odds of a toxic text against
the average text.  The counts are smoothed by nested Dirichlet priors: a word
leans on its first eight bytes, those on the first seven, and so on down to four, then on
the average, so an unseen form of a known toxic stem still counts.  A constant
drift makes ordinary words negative.

*Passages.*  One linear scan finds every maximal segment of positive sum.

*Calibration.*  The best segment of a longer text is higher by chance alone.
Extreme-value theory gives the number of segments with at least score ``s``
that ``n`` ordinary words contain: ``K * n * exp(-lam * s)``.  A text's
evidence is the sum of its segments' chances against that number, and a logistic
curve fitted on labelled texts that gave no weights turns it into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.words import letter_words
from crease.session import stored

STEMS = (4, 5, 6, 7, 8)
PRIOR = 10.0
DRIFT = 2.0
REMEMBERED = 300_000  # words whose weight a worker keeps at hand
LAMBDAS = np.arange(1, 41) / 10


def pieces(word: bytes) -> list[bytes]:
    """The stems of a word, shortest first, then the word itself; stems end in ``*``."""
    return [word[:n] + b"*" for n in STEMS if len(word) >= n] + [word]


class WordWeights(dict):
    """Weight of each word, looked up by its longest known piece."""

    def __init__(self, known: dict[bytes, float]):
        super().__init__()
        self.known = known

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        weight = next((self.known[p] for p in reversed(pieces(word)) if p in self.known), -DRIFT)
        self[word] = weight
        return weight

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.float64, len(words))


def segments(weights: np.ndarray) -> list[tuple[float, int, int]]:
    """Every maximal scoring segment as (score, first word, word after the last), in text order.

    Each positive word opens a segment.  It is merged with the nearest earlier
    segment that begins lower, as long as that one also ends lower.  ``link``
    remembers the nearest earlier segment that begins lower, which keeps the
    whole scan linear.
    """
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    found: list[tuple[float, float, int, int, int]] = []  # begin sum, end sum, start, end, link
    for at in np.flatnonzero(weights > 0).tolist():
        begin, end, start = sums[at], sums[at + 1], at
        while True:
            link = len(found) - 1
            while link >= 0 and found[link][0] >= begin:
                link = found[link][4]
            if link < 0 or found[link][1] >= end:
                found.append((begin, end, start, at + 1, link))
                break
            begin, start = found[link][0], found[link][2]
            del found[link:]
    return [(float(e - b), s, t) for b, e, s, t, _ in found]


@dataclass
class ToxicityModel:
    """``weights`` has the columns ``piece`` and ``weight``; only tasks, which look words up, make a dictionary of it."""

    weights: pa.Table
    lam: float
    k: float
    slope: float
    offset: float

    @cached_property
    def known(self) -> dict[bytes, float]:
        return dict(zip(self.weights["piece"].to_pylist(), self.weights["weight"].to_pylist()))

    def evidence(self, scores: np.ndarray, n_words: int) -> float:
        """Log of the summed chances of the segments against ordinary text of that length."""
        top = max(0.0, self.lam * scores.max()) if len(scores) else 0.0
        total = np.exp(-top) + np.exp(self.lam * scores - top).sum()
        return top + float(np.log(total)) - float(np.log(self.k * max(n_words, 1)))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_docs: int = 5_000) -> ToxicityModel:
    """Fit the model on at most ``sample_docs`` rows of ``docs`` with a ``toxic`` label in ``labels``.

    The sample is the labelled ids with the smallest hashes.  Four fifths of it
    give the weights of all their pieces; the rest fits the calibration.  The
    sample bounds what the driver holds, however many labels there are: pieces
    are weighed in tasks and reach it as one compact table.  Without a label of
    each kind every score is 0.
    """
    place = F.xxhash64("doc_id")
    chosen = (labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(place, "doc_id").limit(sample_docs)
              .withColumn("calibrates", F.pmod(F.xxhash64(place), F.lit(5)) == 0))
    # at most sample_docs rows of two numbers, so this side always fits in memory
    sample = stored(spark, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select("text", "toxic", "calibrates"), "toxicity-sample")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, every = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                seen = {p for w in set(letter_words(text)) for p in pieces(w)}
                every.update(seen)
                if label:
                    toxic.update(seen)
        yield pd.DataFrame({"piece": list(every), "docs": list(every.values()),
                            "toxic": [toxic[p] for p in every]})

    fit = sample.filter("NOT calibrates")
    n_docs, n_toxic = fit.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n_docs:
        return ToxicityModel(pa.table({"piece": pa.array([], pa.binary()), "weight": pa.array([], pa.float64())}),
                             1.0, 1.0, 0.0, -30.0)

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if held:
            weights = _weights(pd.concat(held), n_toxic / n_docs)
            yield pd.DataFrame({"piece": list(weights), "weight": list(weights.values())})

    # a piece leans on shorter ones, which begin with the same bytes and so lie in the same partition
    counts = (fit.select("text", "toxic").mapInPandas(counted, "piece binary, docs long, toxic long")
              .withColumn("begin", F.substring("piece", 1, min(STEMS))).repartition("begin")
              .groupBy("begin", "piece").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")))
    weights = counts.select("piece", "docs", "toxic").mapInPandas(weighed, "piece binary, weight double")
    return _calibrated(weights.toArrow(), sample.filter("calibrates"))


def _weights(counts: pd.DataFrame, base: float) -> dict[bytes, float]:
    """Log-odds of each piece against the average, less the drift; shorter pieces are priors of longer ones.

    ``counts`` has a row per piece with the texts that hold it (``docs``) and the toxic ones among them.
    Their million or so pieces are held once: the dictionary of shares becomes that of the weights.
    """
    share: dict[bytes, float] = {}
    names, toxic_docs, all_docs = (counts[c].to_numpy() for c in ("piece", "toxic", "docs"))
    order = np.lexsort(([len(p) for p in names], [not p.endswith(b"*") for p in names]))
    for at in order:
        piece = bytes(names[at])
        word = piece.rstrip(b"*")
        shorter = [p for p in pieces(word) if p != piece and p in share]
        toxic, docs = int(toxic_docs[at]), int(all_docs[at])
        share[piece] = (toxic + PRIOR * (share[shorter[-1]] if shorter else base)) / (docs + PRIOR)
    average = np.log(base / (1 - base))
    for piece, s in share.items():
        share[piece] = float(np.log(s / (1 - s)) - average - DRIFT)
    return share


def _calibrated(weights: pa.Table, sample: DataFrame) -> ToxicityModel:
    model = ToxicityModel(weights, 1.0, 1.0, 1.0, 0.0)

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weigh = WordWeights(model.known)
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                weights = weigh.of(letter_words(text))
                rows.append((toxic, len(weights), [s for s, _, _ in segments(weights)],
                             np.exp(np.outer(LAMBDAS, weights)).sum(axis=1)))
            yield pd.DataFrame(rows, columns=["toxic", "n", "scores", "powers"])

    rows = sample.select("text", "toxic").mapInPandas(
        scanned, "toxic int, n long, scores array<double>, powers array<double>").toPandas()
    plain = rows[(rows["toxic"] == 0) & (rows["n"] > 0)]
    if len(plain):
        n = int(plain["n"].sum())
        # lam solves mean(exp(lam * weight)) = 1 over ordinary words
        model.lam = float(LAMBDAS[min(int(np.argmax(np.stack(plain["powers"]).sum(axis=0) / n >= 1)) or len(LAMBDAS) - 1,
                                      len(LAMBDAS) - 1)])
        chance = np.concatenate([np.asarray(s) for s in plain["scores"]])
        model.k = float(((chance >= 1).sum() + 1) * np.exp(model.lam) / n)
    if rows["toxic"].nunique() == 2:
        x = np.array([model.evidence(np.asarray(s), n) for s, n in zip(rows["scores"], rows["n"])])
        model.slope, model.offset = _logistic(x, rows["toxic"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by damped Newton steps."""
    features, w = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        grad = features.T @ (p - y) + penalty * w
        hess = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(2)
        step = np.linalg.solve(hess, grad)
        w -= step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
    return float(w[0]), float(w[1])


def scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """A function from a column of whole texts to a column ``(score, passages)``.

    ``passages`` lists the segments that ordinary text of this length would
    hold less than once in twenty, as (first_word, last_word, score).  Null and
    empty texts have no passages and the score of a text without evidence.
    """
    shared = spark.sparkContext.broadcast(model)  # bounded by the labelled sample

    @F.pandas_udf("score double, passages array<struct<first_word: int, last_word: int, score: double>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        weigh = WordWeights(model.known)
        for texts in batches:
            evidence, passages = [], []
            for text in texts:
                words = letter_words(text)
                found = segments(weigh.of(words))
                evidence.append(model.evidence(np.array([s for s, _, _ in found]), len(words)))
                rare = np.log(20 * model.k * max(len(words), 1)) / model.lam
                passages.append([{"first_word": a, "last_word": b - 1, "score": s} for s, a, b in found if s > rare])
            yield pd.DataFrame({"score": model.score(np.array(evidence)), "passages": passages})

    return scored
