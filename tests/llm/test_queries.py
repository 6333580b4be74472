"""Every corpus query over one small folder of invented tables: columns, whole results and plain recounts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from crease.llm import mixing, queries, sharding
from tests.llm.test_corpus import ODD, prose

LABELS = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@pytest.fixture(scope="module")
def texts():
    # made-up notices and one benchmark passage among ordinary prose
    rng = random.Random(8)
    notices = [f"{prose(i, 9)} {rng.choice(list(LABELS)).title()}. {prose(i, 5)} {rng.choice(list(LABELS))}" for i in range(20)]
    return [*ODD, *notices, f"{prose(900, 20)} tail", *(prose(i, 30 + i) for i in range(60))]


@pytest.fixture(scope="module")
def folder(spark, scratch, texts):
    path = f"{scratch}/corpus-tables"
    rows = [(i, t, "en" if i % 2 else "fr", [None, "a", "a", "b"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "benchmark": ([(7, prose(900, 20)), (11, prose(900, 20))], "item_id long, text string"),
              "labels": ([(i, 1, i % 3 == 0) for i in range(len(texts))], "doc_id long, quality int, toxic boolean"),
              "pages": ([(1, "u", "<article><p>Tom &amp; Ann</article>"), (2, None, None)], "page_id long, url string, html string"),
              "embeddings": ([(i, [i / 7, -i / 3]) for i in range(60)], "vec_id long, embedding array<float>")}
    for name, (data, schema) in tables.items():
        df = spark.createDataFrame(data, schema)
        (df.withColumn("toxic", df.toxic.cast("int")) if name == "labels" else df).write.parquet(f"{path}/{name}.parquet")
    return path


def results(query, spark, folder, columns):
    found = query(spark, folder).collect()
    return {r[0]: tuple(r[c] for c in columns.split()) for r in found}


def test_license_notices_equal_a_plain_search(spark, folder, texts):
    got = results(queries.license_notices, spark, folder, "n_words n_base first_word last_word base_labels")
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(s, LABELS[p]) for p in LABELS for n in [p.count(" ") + 1]
              for s in range(len(words) - n + 1) if words[s:s + n] == p.split()]
        starts = [s for s, _ in at]
        assert got[i] == (len(words), len(at), min(starts, default=None), max(starts, default=None),
                          ",".join(sorted({label for _, label in at})))


def test_shards_and_mix_recounted(spark, folder, texts):
    got = results(queries.document_shards, spark, folder, "size text_crc32 law shard slot grown_shard")
    assert {i: x[:3] for i, x in got.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows") for i, t in enumerate(texts)}
    assert len({x[3:5] for x in got.values()}) == len(texts) and all(x[5] is None for x in got.values())
    mix = results(queries.source_mix, spark, folder, "size source_size target taken source")
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    totals = {s: sum(sizes[i] for i, x in mix.items() if x[4] == s) for s in ("a", "b", None)}
    assert all(x[0] == sizes[i] and x[1] == totals[x[4]] and x[3] in (0, x[0], 2 * x[0]) for i, x in mix.items())
    for source, total in totals.items():
        rows = [x for x in mix.values() if x[4] == source]
        assert rows[0][2] <= 2 * total and abs(sum(x[3] for x in rows) - rows[0][2]) <= max(x[0] for x in rows)


def test_other_queries_fill_their_columns(spark, folder, texts):
    contaminated = results(queries.contaminated_documents, spark, folder, "n_hit n_items items_sha256 contaminated")
    passage = next(i for i, t in enumerate(texts) if t and t.endswith("tail"))
    assert contaminated[passage] == (20, 2, hashlib.sha256(b"11,7").hexdigest(), True)
    assert [i for i, x in contaminated.items() if x[3]] == [passage]
    groups = results(queries.near_duplicates, spark, folder, "fingerprint component_id")
    assert groups[9] == (groups[8][0], 8) and groups[0] == ("0" * 16, 0) and all(len(x[0]) == 16 for x in groups.values())
    for query, divisor, rest in ((queries.document_languages, 4, 2), (queries.toxic_documents, 5, 0)):
        got = results(query, spark, folder, "held_out score")
        assert {i: x[0] for i, x in got.items()} == {i: zlib.crc32(str(i).encode()) % divisor == rest for i in range(len(texts))}
        assert all(0 <= x[1] <= 1 for x in got.values())
    assert results(queries.main_text, spark, folder, "url text n_chars") == {1: ("u", "Tom & Ann", 9), 2: (None, "", 0)}
    assert queries.nearest_vectors(spark, folder).count() == 10


def test_mix_keeps_columns_of_any_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr(
        "*", "1 AS bounds", "2 AS range", "3 AS begins", "4 AS row_number", "5 AS row")
    assert mixing.mixed(spark, docs).columns == docs.columns
    placed = sharding.shards(spark, docs, ["doc_id"])
    assert placed.columns == [*docs.columns, "slot", "shard"] and placed.exceptAll(placed).isEmpty()
    assert {tuple(r) for r in placed.select("bounds", "range", "begins", "row_number", "row").distinct().collect()} == {(1, 2, 3, 4, 5)}
