"""Token ids of a corpus in grammar-compressed files that can be read at any place.

Documents are dealt into ranges of ``doc_id``, encoded, and packed into blocks.
Each block is compressed by Re-Pair: pairs of neighbouring symbols that occur
often are replaced by new symbols, again and again, while that saves space.  A
block stores

* ``rules``: the pair that each new symbol stands for,
* ``lengths``: how many ids each new symbol expands to,
* ``symbols``: the compressed sequence, where no symbol spans two documents,
* ``doc_ids`` and ``doc_symbols``: where each document begins in it.

The lengths make any id reachable without expanding what lies before it.
Files are Parquet tables with one row per block, so any store that Spark knows
can hold them and a failed task leaves nothing behind.
"""

from __future__ import annotations

import string
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_IDS = 1 << 21
LEAST_USES = 7  # a rule takes 12 bytes, and each use saves a symbol of two
NARROW = 1 << 16  # symbols below this take two bytes, others four
REMEMBERED = 1_000_000  # words whose ids a worker keeps at hand
BREAK = "\x01"
WHOLE = BREAK + "\x1c\x1d\x1e\x1f"
LATIN_ENDS = "\u0250"  # letters before this one are lower-cased alike everywhere, but for a dotted capital I
# Byte-level vocabularies write each byte as one printable character: itself, or one from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
BLOCK = ("part int, ids_before long, n_ids long, first_symbol int, rules binary, lengths binary, symbols binary, "
         "doc_ids array<long>, doc_symbols array<int>")


class WordEncoder:
    """Encodes texts word by word, with a byte-level tokenizer that ignores case.

    It must never join ids across white space, nor letters with what follows
    them.  Each new word is encoded once: Latin letters go straight to the
    vocabulary's merges, all else passes the whole tokenizer, many words in one
    call with a control character between them.  A text with control characters that could be mistaken for
    that one, or that only some libraries take for white space, is encoded as
    it is; so is one that holds an added token such as an end marker, in any
    case, as those are found in the raw text.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.stop = self._ids(BREAK)
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        for kept in (self.known, self.stems):
            if len(kept) > REMEMBERED:
                kept.clear()
        found: list[np.ndarray | None] = []
        waiting = []  # (place of the text, ids of its words, places and names of new words)
        for text in texts:
            if self._whole(text):
                found.append(self._ids(text))
                continue
            words = text.split()
            ids = list(map(self.known.get, words))
            if None in ids:
                gaps = [i for i, x in enumerate(ids) if x is None]
                waiting.append((len(found), ids, gaps, [words[i] for i in gaps]))
                found.append(None)
            else:
                found.append(np.frombuffer(b"".join(ids), np.uint32))
        self._learn({w for *_, new in waiting for w in new})
        for place, ids, gaps, new in waiting:
            for i, word in zip(gaps, new):
                ids[i] = self.known[word]
            found[place] = np.frombuffer(b"".join(ids), np.uint32)
        return found

    def _learn(self, new: set[str]) -> None:
        parts = {w: self._stem(w) for w in new}
        stems, merged = [], self.tokenizer.model.tokenize
        for s in {s for pair in parts.values() for s in pair if s} - self.stems.keys():
            if s.isalpha() and max(s) < LATIN_ENDS and "\u0130" not in s:
                named = s if s.isascii() else s.lower().encode().decode("latin-1").translate(BYTE_NAMES)
                self.stems[s] = array("I", [token.id for token in merged(named)]).tobytes()
            else:
                stems.append(s)
        for at in range(0, len(stems), 50_000):
            self._learn_stems(stems[at:at + 50_000])
        self.stems[""] = b""
        self.known.update((w, self.stems[a] + self.stems[b]) for w, (a, b) in parts.items())

    def _whole(self, text: str) -> bool:
        """Whether a text cannot be encoded word by word."""
        if any(c in text for c in WHOLE):
            return True
        lowered = text.lower()
        return any(token in lowered for token in self.added)

    @staticmethod
    def _stem(word: str) -> tuple[str, str]:
        """The word without the punctuation that closes it, and that; the tokenizer cuts there too, and ignores case.

        It cuts behind letters only, and some letters turn into a letter and a
        mark when they are normalized or lower-cased.
        """
        stem = word.rstrip(string.punctuation)
        if not stem or not unicodedata.normalize("NFC", stem[-1].lower())[-1].isalpha():
            stem = word
        return stem.lower() if stem.isascii() else stem, word[len(stem):]

    def _learn_stems(self, words: list[str]) -> None:
        ids = self._ids(f" {BREAK} ".join(words))
        width = len(self.stop)
        hit = np.ones(max(0, len(ids) - width + 1), bool)
        for i, s in enumerate(self.stop):
            hit &= ids[i:len(ids) - width + 1 + i] == s
        stops = np.flatnonzero(hit)
        begins, ends = np.r_[0, stops + width], np.r_[stops, len(ids)]
        if len(begins) != len(words):
            self.stems.update((w, self._ids(w).tobytes()) for w in words)
            return
        raw = ids.tobytes()
        self.stems.update((w, raw[4 * a:4 * b]) for w, a, b in zip(words, begins.tolist(), ends.tolist()))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer_json)


def compress(ids: np.ndarray, starts: np.ndarray, least_uses: int = LEAST_USES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Re-Pair over a block: (symbols, document starts in them, rules, lengths, first new symbol).

    Every round replaces all pairs with at least a sixteenth of the count of the
    most frequent one; where chosen pairs overlap, the earlier wins.  A pair that
    is then replaced fewer than ``least_uses`` times gets no rule, and rules end
    where another one would make all symbols of the block wider.
    """
    first = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules, lengths = ids.astype(np.uint32), [], []
    size = np.ones(first, np.int64)
    begins = np.zeros(len(ids) + 1, bool)
    begins[starts] = True
    begins = begins[:-1]
    room = NARROW - first if first < NARROW else len(ids)
    # a pair of symbols as one number, and the factor that spreads such numbers over a million slots
    pair_type, half, spread = ((np.uint32, 16, 0x9E3779B1) if first < NARROW else (np.uint64, 32, 0x9E3779B97F4A7C15))
    spread, half, low = pair_type(spread), pair_type(half), pair_type((1 << half) - 1)
    to_slot = pair_type(8 * np.dtype(pair_type).itemsize - 20)
    while len(symbols) > 1 and room:
        keys = (symbols[:-1].astype(pair_type) << half) | symbols[1:]
        slot = (keys * spread >> to_slot).astype(np.int64)
        inner = ~begins[1:]
        counts = np.bincount(slot[inner], minlength=1 << 20)
        # a slot counts at least as much as each of its pairs, so pairs worth taking lie in full slots
        bar = max(least_uses, int(counts.max()) // 16)
        places = np.flatnonzero(inner & (counts[slot] >= bar))
        here = keys[places]
        pairs, count = np.unique(here, return_counts=True)
        chosen = count >= bar
        if not chosen.any():
            if bar == least_uses:
                break
            chosen = count == count.max()
            if count.max() < least_uses:
                break
        pairs = pairs[chosen]
        which = np.minimum(np.searchsorted(pairs, here), len(pairs) - 1)
        taken = pairs[which] == here
        places, which = places[taken], which[taken]
        run = np.flatnonzero(np.r_[True, np.diff(places) != 1])
        nth = np.arange(len(places)) - np.repeat(run, np.diff(np.r_[run, len(places)]))
        places, which = places[nth % 2 == 0], which[nth % 2 == 0]
        uses = np.bincount(which, minlength=len(pairs))
        chosen = uses >= least_uses
        if chosen.sum() > room:
            chosen[np.argsort(-uses, kind="stable")[room:]] = False
        if not chosen.any():
            break
        room -= int(chosen.sum())
        symbol = np.zeros(len(pairs), np.uint32)
        symbol[chosen] = first + sum(map(len, rules)) + np.arange(chosen.sum())
        taken = chosen[which]
        places, new = places[taken], symbol[which[taken]]
        pair = np.column_stack([pairs[chosen] >> half, pairs[chosen] & low]).astype(np.uint32)
        rules.append(pair)
        lengths.append(size[pair].sum(axis=1))
        size = np.concatenate([size, lengths[-1]])
        symbols[places] = new
        stays = np.ones(len(symbols), bool)
        stays[places + 1] = False
        symbols, begins = symbols[stays], begins[stays]
    return (symbols, np.flatnonzero(begins), np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32),
            np.concatenate(lengths) if lengths else np.zeros(0, np.int64), first)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """The ids that ``symbols`` stand for.

    All rules are written out once, in order, as each uses only earlier ones;
    then every symbol copies its stretch.
    """
    at = np.concatenate([np.arange(first), first + np.cumsum(lengths) - lengths]).astype(np.int64)
    size = np.concatenate([np.ones(first, np.int64), lengths.astype(np.int64)])
    out = np.empty(first + int(lengths.sum()), np.uint32)
    out[:first] = np.arange(first)
    for begin, (a, b), half in zip(at[first:].tolist(), rules.tolist(), size[rules[:, 0]].tolist()):
        out[begin:begin + half] = out[at[a]:at[a] + half]
        out[begin + half:begin + half + size[b]] = out[at[b]:at[b] + size[b]]
    sizes = size[symbols]
    ends = np.cumsum(sizes)
    return out[np.repeat(at[symbols] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2,
                      least_uses: int = LEAST_USES) -> None:
    """Encode every whole text of ``docs(doc_id, text, ...)`` and write the blocks to the new folder ``path``.

    Documents follow each other in ``doc_id`` order, rows with equal ids by
    text and rows without id first; each ends with ``end_id``.  A null text counts as empty.  The
    tokenizer file is read here and travels with the job.  A pair of symbols
    gets a rule if that replaces it ``least_uses`` times in its block.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, before = _encoder(shared.value), TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        names: list[int | None] = []
        size = 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at:at + 500]
                for name, ids in zip(some["name"], encoder.encode(some["text"].tolist())):
                    held.append(np.append(ids, np.uint32(end_id)))
                    names.append(int(name) if name else None)
                    size += len(held[-1])
                    if size >= BLOCK_IDS:
                        yield _block(held, names, part, before, least_uses)
                        before, size, held, names = before + size, 0, [], []
        if held:
            yield _block(held, names, part, before, least_uses)

    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     # as text, since pandas would turn ids beside a null into floating-point numbers
     .select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"), "text")
     .mapInPandas(packed, BLOCK).write.parquet(path))


def _block(held: list[np.ndarray], names: list[int], part: int, before: int,
           least_uses: int = LEAST_USES) -> pd.DataFrame:
    sizes = np.array([len(x) for x in held])
    symbols, starts, rules, lengths, first = compress(np.concatenate(held), np.cumsum(sizes) - sizes, least_uses)
    narrow = np.uint16 if first + len(rules) <= NARROW else np.uint32
    return pd.DataFrame([{
        "part": part, "ids_before": before, "n_ids": int(sizes.sum()), "first_symbol": first,
        "rules": rules.astype(np.uint32).tobytes(), "lengths": lengths.astype(np.uint32).tobytes(),
        "symbols": bytes([np.dtype(narrow).itemsize]) + symbols.astype(narrow).tobytes(),
        "doc_ids": names, "doc_symbols": starts}])


def _unpacked(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(symbols, rules, lengths, first new symbol) of a stored block."""
    symbols = np.frombuffer(row.symbols, np.uint16 if row.symbols[0] == 2 else np.uint32, offset=1)
    return (symbols, np.frombuffer(row.rules, np.uint32).reshape(-1, 2),
            np.frombuffer(row.lengths, np.uint32), row.first_symbol)


def ids_between(row, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one stored block, expanding only the symbols that cover them."""
    symbols, rules, lengths, first = _unpacked(row)
    ends = np.cumsum(np.concatenate([np.ones(first, np.int64), lengths])[symbols])
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, lengths, first)[start - skipped:stop - skipped]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document.

    ``start`` counts the ids of all documents before it; the checksum is over
    its ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        F.col("part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("parts_before"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                symbols, rules, lengths, first = _unpacked(row)
                raw = expand(symbols, rules, lengths, first).astype("<u4")
                sizes = np.concatenate([np.ones(first, np.int64), lengths])[symbols]
                starts = (np.cumsum(sizes) - sizes)[row.doc_symbols]
                ends = np.r_[starts[1:], len(raw)]
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "part": row.part, "start": starts + row.ids_before,
                    "n_tokens": ends - starts, "ids_crc32": [zlib.crc32(raw[a:b]) for a, b in zip(starts, ends)]})

    found = stored.mapInPandas(documents, "doc_id long, part int, start long, n_tokens long, ids_crc32 long")
    return found.join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("parts_before")).alias("start"), "n_tokens", "ids_crc32")
