"""The corpus operators against brute force, exact round trips and held-out labels, on small invented rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from crease.llm import (decontamination, language, licenses, mixing, nearest, pages, sharding, simhash,
                        token_files, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti") for b in ("ba", "ke", "lo", "mi", "n", "r", "s")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", "  \n", "!?", "word", "Über ñandú", prose(1, 30_000), "a" * 100_000, prose(2, 40), prose(2, 40)]


def test_page_text_keeps_the_article_only():
    tree = pages.grow(*pages.labelled())
    html = """<body><header><a href=/>Home</a></header><div class="cookie-notice">We use cookies</div><main>
      <h1>Tom &amp; Ann</h1><p>First <i>par</i>t<p>Short.<aside>More news</aside><form><p>Subscribe</form><p>End
      <section id="comments"><p>nice post</section></main><script>var x = "</p>";</script><footer>f</footer>"""
    assert pages.main_text(html, tree) == "Tom & Ann First part Short. End"
    assert [pages.main_text(h, tree) for h in (None, "", "<p", "<nav>a</nav></div>")] == [""] * 4


def test_misleading_names_do_not_decide_about_page_text():
    tree = pages.grow(*pages.labelled())
    a, b, c = prose(1, 60), prose(2, 45), prose(3, 80)
    links = "".join(f"<li><a href=/{i}>More {i}</a>" for i in range(5))
    body = f"<div>{a}</div><div>Short line.</div><div>{b}</div><div>{c}</div>"
    whole = f"{a} Short line. {b} {c}"
    for html in (f'<div class="logo-text">Site</div>{body}', f'<div class="has-sidebar">{body}</div>',
                 f'<ul class="post-list">{links}</ul>{body}', f"<article><div>{a}<p>Short line.<p>{b}<ul>{links}</ul>{c}</article>",
                 f'<main>{a}<div class="ad">Buy two hats and get one</div><p>Short line.<p>{b}</main><div>{c}</div>'):
        assert pages.main_text(html, tree) == whole


@pytest.mark.parametrize("start", ["<body>", "<div>", "<p>", "", "<img src=a>"])
def test_page_text_without_the_end_tag_of_the_head(start):
    tree = pages.grow(*pages.labelled())
    head = "<html><head><title>T</title><meta charset=utf-8><noscript><img src=b>Turn scripts on</noscript><link rel=x>"
    text = prose(4, 50)
    assert pages.main_text(f"{head}{start}{text}<article>", tree) == text


def test_token_files_round_trip(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "don't stop, STOP. a\x01b c\x1cd", "repeat me " * 500, "hello <|endoftext|> world",
             "Hello<|startoftext|>World, <|EndOfText|>", "hello world"]
    token_files.write_token_files(spark, documents(spark, texts), path, f"{scratch}/token-files")
    got = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, f"{scratch}/token-files").collect()}
    encoder, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_any_stretch_of_a_block_can_be_read(spark):
    ids = np.random.default_rng(3).integers(0, 9, 20_000).astype(np.uint32)
    block = next(token_files._block([ids[:7000], ids[7000:]], [1, 2], 0, 0).itertuples(index=False))
    assert len(block.symbols) < 2 * 20_000  # two bytes each
    for a, b in ((0, 1), (6990, 7010), (123, 19_999), (19_999, 20_000)):
        assert (token_files.ids_between(block, a, b) == ids[a:b]).all()


def test_small_blocks_are_compressed_and_rules_pay_for_themselves():
    rng = np.random.default_rng(4)
    phrase, starts = rng.integers(0, 40_000, 20), np.array([0])
    ids = np.concatenate([np.r_[phrase, rng.integers(0, 40_000, 3)] for _ in range(30)]).astype(np.uint32)
    symbols, _, rules, lengths, first = token_files.compress(ids, starts)
    assert 2 * len(symbols) + 12 * len(rules) < len(ids)  # half of two bytes each
    assert (token_files.expand(symbols, rules, lengths, first) == ids).all()
    # one place is left below the width of two bytes
    ids = np.r_[ids, np.uint32(token_files.NARROW - 2)]
    symbols, _, rules, lengths, first = token_files.compress(ids, starts)
    assert len(rules) == 1 and (token_files.expand(symbols, rules, lengths, first) == ids).all()


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(s, 60) for s in range(40)]
    texts = [*ODD, *base, *(b + " " + prose(99 + i, 1) for i, b in enumerate(base)), base[0], base[0]]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark, documents(spark, texts), root_limit=5).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    groups = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((groups[a], groups[b]))
                groups = [low if g == high else g for g in groups]
    assert [got[i].component_id for i in range(len(texts))] == groups
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints


def test_contamination_equals_brute_force(spark):
    long = prose(505, 5000)
    items = [prose(500 + i, 30) for i in range(5)] + ["short ITEM here", "!!", None, long]
    texts = [*ODD, long, f"{long[:9000]} changed {long[9000:]}", f"x {items[0][:90]} y", f"{items[1]} {items[2]}", "a short item here b", prose(7, 900) + " " + items[3]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(spark, documents(spark, texts), bench).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for i, item in enumerate(items):
        for s in range(max(1, len(words(item)) - 12)) if words(item) else ():
            windows.setdefault(tuple(words(item)[s:s + 13]), set()).add(i)
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for s in range(len(w) - n + 1):
                if same := windows.get(tuple(w[s:s + n])):
                    hit.update(range(s, s + n))
                    found |= same
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(w), len(hit), sorted(found))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_languages_of_unseen_texts():
    texts = [(f"{a} {prose(i, 20)} {a}" * 3, lang) for i in range(60) for a, lang in (("the ofth", "x"), ("ção ñez", "y"))]
    model = language.fit([t for t, _ in texts[:80]], [lang for _, lang in texts[:80]])
    assert np.mean([model.predict(t)[0] == lang for t, lang in texts[80:]]) > 0.9
    assert [model.predict(t) for t in (None, "", "123 !")] == [("und", 0.0)] * 3


def test_long_texts_teach_by_an_excerpt(spark):
    texts = ["", "short", "ñandú" * 4, prose(3, 500)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    cut = [r[0] for r in rows.select(language.excerpt(F.col("text"), 20)).collect()]
    assert cut[:3] == texts[:3] and len(cut[3]) == 20 and cut[3] in texts[3]


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=8).round(1).tolist() for _ in range(400)]
    vectors[3], vectors[4], vectors[5], vectors[7] = None, [None] * 8, [float("nan")] * 8, vectors[6]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in nearest.top_k(spark, rows, shard_rows=90, block_rows=3).collect())
    ids = [i for i in range(400) if i not in (3, 4, 5)]
    whole = {i: np.floor(256 * np.array(vectors[i], np.float32).astype(float)) for i in ids}
    expected = [(q, rank + 1, v, -s) for q in range(0, 400, 50) for rank, (s, v) in enumerate(
        sorted((-int(whole[q] @ whole[v]), v) for v in ids if v != q)[:5])]
    assert got == expected


def test_nearest_vectors_with_huge_components(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.integers(-9, 9, 4).astype(float).tolist() for _ in range(150)]
    # products beyond the exact range of a double, and beyond that of a long
    vectors[50], vectors[7], vectors[8], vectors[9] = [3e7, 1., 0., 2.], [2e6, 1., 1., 1.], [2e6, 1., 1., 2.], [1e30, 0., 0., 1.]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in nearest.top_k(spark, rows, shard_rows=40).collect())
    whole = [[int(256 * x) for x in v] for v in vectors]
    limit = (1 << 63) - 1
    expected = [(q, rank + 1, v, -s) for q in (0, 50, 100) for rank, (s, v) in enumerate(sorted(
        (-max(-limit, min(limit, sum(a * b for a, b in zip(whole[q], whole[v])))), v) for v in range(150) if v != q)[:5])]
    assert got == expected


def test_nearest_vectors_of_repeated_queries(spark):
    vectors = [[float(i % 13), float(i % 7)] for i in range(120)]
    rows = [*enumerate(vectors), (50, vectors[50]), (50, vectors[50]), (100, [-3.0, 2.0])]
    got = sorted(tuple(r) for r in nearest.top_k(
        spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>"), shard_rows=40).collect())
    expected = []
    for q, v in {(q, tuple(v)) for q, v in rows if q % 50 == 0}:
        scores = sorted((-int(65536 * np.dot(v, w)), i) for i, w in rows if i != q)
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]
    assert got == sorted(expected)


def test_mix_meets_its_targets(spark):
    texts = [None if i % 50 == 0 else prose(i, 1 + i % 37) for i in range(900)]
    sources = [None if i % 9 == 0 else "big" if i % 3 else f"s{i % 5}" for i in range(900)]
    rows = mixing.mix(spark, documents(spark, texts, sources)).toPandas()
    by_source = rows.assign(taken=rows["size"] * rows["copies"]).groupby("source", dropna=False)
    assert (abs(by_source["taken"].sum() - by_source["target"].first()) <= 37).all()
    assert rows["copies"].between(0, 2).all()
    assert by_source["target"].first().sum() == pytest.approx(1.5 * rows["size"].sum())
    assert mixing.mixed(spark, documents(spark, texts, sources)).count() == rows["copies"].sum()


@pytest.mark.parametrize("total", [1, 2, 7, 1000])
def test_permutation_has_an_inverse(total):
    places = sharding.permute(np.arange(total), total, 11)
    assert sorted(places) == list(range(total))
    assert (sharding.permute(places, total, 11, inverse=True) == np.arange(total)).all()


def test_shards_are_even_and_gapless(spark):
    facts = sharding.text_facts(documents(spark, ODD * 5))
    rows = sharding.shards(spark, facts, ["doc_id"], count=8).toPandas()
    sizes = rows.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all() and (sizes["nunique"] == sizes["count"]).all()


def test_segments_are_the_maximal_ones():
    # scores and expected segments of a worked example: 4 | 3 | 1 2 -2 2 -2 1 5
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert [(s, a, b) for s, a, b in toxicity.segments(scores)] == [(4, 0, 1), (3, 2, 3), (7, 4, 11)]
    assert toxicity.segments(np.array([])) == []


def test_toxicity_on_held_out_texts(spark):
    # invented insults stand for a toxic vocabulary
    texts = [prose(i, 60) + (f" zorglub{i % 7} {prose(i, 3)}" if i % 4 == 0 else "") for i in range(800)]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    scored = toxicity.scorer(spark, toxicity.learn(spark, docs, labels))
    got = docs.select("doc_id", (scored("text").score >= 0.5).alias("toxic")).collect()
    assert np.mean([r.toxic == (r.doc_id % 4 == 0) for r in got if 600 <= r.doc_id < 800]) > 0.95
    assert not any(r.toxic for r in got if r.doc_id >= 800 and len(ODD[r.doc_id - 800] or "") < 100)


def test_license_notices_with_errors(spark):
    texts = [*ODD, "Under the MIT License, and the mit licence", "the Appache License", "submit license"]
    got = [r.licenses.notices for r in licenses.license_notices(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [[(n.label, n.first_word, n.edits) for n in g] for g in got] == [[]] * len(ODD) + [
        [("mit", 2, 0), ("mit", 6, 1)], [("apache", 1, 1)], []]


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(spark, none).count() == 0
    assert decontamination.contamination(spark, none, bench).count() == 0
    assert mixing.mix(spark, none).count() == 0
    assert sharding.shards(spark, sharding.text_facts(none), ["doc_id"]).count() == 0
    assert nearest.top_k(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    model = toxicity.learn(spark, none, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert none.select(toxicity.scorer(spark, model)("text")).count() == 0


def test_pipeline_tells_documents_apart_by_id_and_text(spark, scratch):
    a, b, c, d, item = (prose(700 + i, 60) for i in range(5))
    rows = [(None, a), (None, a), (None, b), (3, b), (5, c), (5, d), (5, d), (6, c), (None, c)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], DOCS)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, scratch)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(None, a), (3, b), (5, c), (5, d)], key=str)

    folder = f"{scratch}/repeated-ids"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(None, item), (None, a), (None, None), (5, item), (5, b), (6, c)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], DOCS)
    kept = corpus_pipeline.without_benchmark_passages(spark, docs, folder)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [r for r in rows if r[1] != item], key=str)
