"""Word weights of the toxicity model on invented words."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import pandas as pd

from crease.llm import toxicity


def test_weights_hold_each_piece_once():
    words = [f"{i:05d}{'x' * (i % 7)}".encode() for i in range(20_000)]
    found = sorted({p for w in words for p in toxicity.pieces(w)})
    counts = pd.DataFrame({"piece": found, "docs": 2, "toxic": [i % 3 for i in range(len(found))]})
    tracemalloc.start()
    try:
        weights = toxicity._weights(counts, 0.2)
        kept, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert weights.keys() == set(found)
    assert most < 2 * kept


def test_pieces_are_weighed_in_tasks(spark, monkeypatch):
    # made up for the test: every seventh text counts as toxic
    texts = [f"plain{i % 11} word{i % 13} ab{i % 3} {'vile' if i % 7 == 0 else 'kind'}ness" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(300)], "doc_id long, toxic int")
    samples, here = [], []
    stored, weigh = toxicity.stored, toxicity._weights
    monkeypatch.setattr(toxicity, "stored", lambda *a: samples.append(stored(*a)) or samples[-1])
    monkeypatch.setattr(toxicity, "_weights", lambda *a: here.append(a) or weigh(*a))
    model = toxicity.learn(spark, docs, labels)
    assert not here

    rows = samples[0].filter("NOT calibrates").collect()
    seen = [({p for w in r.text.encode().split() for p in toxicity.pieces(w)}, r.toxic) for r in rows]
    every, toxic = Counter(p for s, _ in seen for p in s), Counter(p for s, t in seen if t for p in s)
    counts = pd.DataFrame({"piece": list(every), "docs": list(every.values()), "toxic": [toxic[p] for p in every]})
    assert model.known == weigh(counts, sum(r.toxic for r in rows) / len(rows))
