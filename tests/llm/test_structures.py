"""The prefix trie, the manifest and SentencePiece ids against brute force and the library, on small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from crease.llm import conversation_trie, merkle_manifest, piece_tokens, queries

TURNS = "conv_id long, turn long, role string, text string, depth string, node int"
DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf int, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, sums = defaultdict(list), defaultdict(int), defaultdict(lambda: [0, 0])
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, of in members.items():
        for d in range(len(node) + 1):
            sums[node[:d]][0] += not children[node]
            sums[node[:d]][1] += (len(of) - 1) * len(node[-1][1]) if node else 0
    return sorted((min(of), len(node), min(members[node[:-1]]) if node else None, len(of), children[node], *sums[node],
                   sha(",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(node))))
                  for node, of in members.items())


@pytest.mark.parametrize("task_nodes", [3, 10_000])
def test_trie_equals_brute_force(spark, task_nodes):
    # made-up chat turns: copies, shared beginnings, one long chain, ties and nulls
    rng = random.Random(5)
    rows = [(c, t, rng.choice("ab"), "x" * rng.randint(0, 2)) for c in range(60) for t in range(rng.randint(1, 5))]
    rows += [(c, t, "a", "same") for c in range(60, 90) for t in range(3)] + [(99, t, "a", "xx") for t in range(40)]
    rows += [(100, None, None, None), (100, None, "b", None), (100, 0, "a", "ü"), (100, 0, "a", "ü"), (None, 0, "a", "lost")]
    conversations = defaultdict(list)
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None),
                                         key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations[conv].append((role or "", text or ""))
    conversations[101] = []
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.trie(spark, conversation_trie.ordered_turns(spark, turns), ids, task_nodes)
    assert sorted(map(tuple, found.collect())) == expected_trie(conversations)


def test_long_conversations_are_hashed_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "STRETCH", 4)
    rows = [(c, t, "a", "b" if t < 9 else str(c)) for c in (1, 2) for t in range(11)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = conversation_trie.trie(spark, conversation_trie.ordered_turns(spark, turns)).collect()
    assert sorted(map(tuple, found)) == expected_trie({c: [(r[2], r[3]) for r in rows if r[0] == c] for c in (1, 2)})


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie.trie(spark, conversation_trie.ordered_turns(spark, none)).count() == 0


def test_centroid_sums_equal_plain_ones():
    rng = np.random.default_rng(2)
    n = 500
    up = np.array([max(0, i - int(rng.integers(1, 4))) if i % 90 else i for i in range(n)])
    depth, values = np.zeros(n, int), rng.integers(0, 9, (n, 2))
    mass, plain = np.ones(n, int), values.copy()
    for i in range(n):
        depth[i] = depth[up[i]] + (up[i] != i)
    for i in reversed(range(n)):
        if up[i] != i:
            mass[up[i]] += mass[i]
            plain[up[i]] += plain[i]
    assert (conversation_trie.subtree_sums(up, depth, mass, values) == plain).all()


def folded_levels(nodes: list[str]) -> tuple[str, list[str]]:
    """The top of a tree and every leaf's siblings, level by level."""
    siblings, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [slice(a, a + 16) for a in range(0, len(nodes), 16)]
        for run in runs:
            for i, leaves in enumerate(below[run]):
                for leaf in leaves:
                    siblings[leaf] += "".join(nodes[run][:i] + nodes[run][i + 1:])
        nodes, below = [sha("".join(nodes[r])) for r in runs], [sum(below[r], []) for r in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_brute_force(spark, levels):
    rows = [(i, f"tëxt {i}", "en", ["a", "a", "a", "b", None][i % 5], None, 1, "clash") for i in range(700)]
    rows += [(None, None, None, "lone", 5, 1, ""), (3, "twice", "en", "z", 0, 1, ""), (3, "twice", "en", "z", 0, 1, "")]
    docs = spark.createDataFrame(rows, DOCS)
    found = merkle_manifest.manifest(spark, docs, levels=levels).withColumns({
        "siblings": F.array_join(F.zip_with("elder", "younger", lambda a, b: F.concat(a, b)), ""),
        "folded": merkle_manifest.folded(F.col("leaf"), F.col("elder"), F.col("younger")),
        "other": merkle_manifest.folded(F.sha2("source", 256), F.col("elder"), F.col("younger"))}).collect()

    def leaf(r):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], r[1])))

    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: r[0] or 0) for s in (None, "a", "b", "lone", "z")]
    tops = [folded_levels([leaf(r) for r in g]) for g in groups]
    root, above = folded_levels([top for top, _ in tops])
    expected = [(r[0], r[3], leaf(r), top, root, own + rest) for g, (top, each), rest in zip(groups, tops, above)
                for r, own in zip(g, each)]
    got = [(r.doc_id, r.source, r.leaf, r.subroot, r.root, r.siblings) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert all(r.folded == root and r.other != root for r in found)
    assert merkle_manifest.manifest(spark, docs.limit(0)).count() == 0


def test_piece_ids_equal_the_library(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, rng = SentencePieceProcessor(model_file=path), random.Random(4)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, len(library))]
    texts = [None, "", " ", "  a", "a" + " " * 47 + "b", "▁▁x", "a\x00b\n\n", "日本 \U0001F600é", "x" * 100_000, " " * 5_000,
             *("".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(4_000))]
    rows = [(i, t, "en", "a", 0, 1, "") for i, t in enumerate([*texts, "a b"])]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/pieces/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in queries.piece_tokens_of_documents(spark, f"{scratch}/pieces").collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert got[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha(library.decode(ids)))
    none = piece_tokens.encoded(spark, spark.createDataFrame([], DOCS), path)
    assert none.count() == 0
