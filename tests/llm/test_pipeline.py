"""The whole preparation of a corpus: columns of any name, repeated ids, empty tables and the same result again."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus import DOCS, ODD, prose


def _tables(spark, folder, rows):
    docs = spark.createDataFrame(rows, DOCS)
    docs.selectExpr("*", "1 AS range", "2 AS begins", "doc_id AS row_number").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # made-up labels: texts with the word zorglub stand for toxic ones
    labels = [(i, 1, int("zorglub" in (t or ""))) for i, t, *_ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_two_runs_agree_and_keep_all_columns(spark, scratch):
    texts = [*ODD, prose(900, 30), *(prose(i, 40) + " zorglub" * (i % 4 == 0) for i in range(200))]
    rows = [(i // 2 if i < 6 else i, t, "en", "ab"[i % 2], 0) for i, t in enumerate(texts)] + [(None, prose(77, 9), "en", "a", 0)]
    folder = _tables(spark, f"{scratch}/pipeline", rows)
    first, second = ([tuple(r) for r in corpus_pipeline.run(spark, folder).collect()] for _ in range(2))
    assert first and sorted(first, key=repr) == sorted(second, key=repr)
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns == [*DOCS.replace(",", "").split()[::2], "range", "begins", "row_number", "slot", "shard"]
    assert not {r[1] for r in first} & {prose(900, 30)}


def test_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, _tables(spark, f"{scratch}/nothing", [])).count() == 0
