"""SentencePiece encoding by a table of each prefix's last token.

The merge rule of a BPE model gives every prefix of a word one encoding, and so
one last token.  An automaton finds all tokens that end at a place; the right
one is the only token that fits behind the last token of the prefix before it.
Two tokens fit if the merge rule would keep them apart, which depends on these
two alone.  When the table is full, the ids are read off from the end of the
word backwards.  The work grows in proportion to a word's length, so a text
without a single blank is no harder than any other.

No token goes on beyond a blank, so words are encoded one by one and common
words are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"  # stands for a space in pieces
REMEMBERED = 1_000_000  # words whose ids a worker keeps at hand
LONGEST_REMEMBERED = 40
MARKS = ".,;:!?\n"  # common at the end of words, which are remembered without them
_WORDS = re.compile(f"{BLANK}({BLANK}*[^{BLANK}]*)")


class _Known(dict):
    """Ids of words, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class PieceEncoder:
    """Encodes texts exactly as the sentencepiece library does with a BPE model with byte fallback.

    Pieces must begin with their only blank or be runs of blanks, and only runs
    of blanks may share a score, which must be the lowest; other models are refused.
    """

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        usual = [i for i in range(len(library)) if not (
            library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.text = {i: library.id_to_piece(i) for i in usual}
        self.id_of = {text: i for i, text in self.text.items()}
        self.length = {i: len(text) for i, text in self.text.items()}
        self.packed = [i.to_bytes(4, "little") for i in range(len(library))]
        self.begin, self.end = self.packed[library.bos_id()], self.packed[library.eos_id()]
        self.bytes = [self.packed[library.piece_to_id(f"<0x{b:02X}>")] for b in range(256)]
        self.blanks = {len(text): i for i, text in self.text.items() if not text.strip(BLANK)}
        merged = [i for i, text in self.text.items() if len(text) > 1 and text.strip(BLANK)]
        scores = {library.get_score(i) for i in merged}
        if (any(BLANK in self.text[i][1:] for i in merged) or len(scores) < len(merged) or not all(library.is_byte(
                library.piece_to_id(f"<0x{b:02X}>")) for b in (0, 255))
                or any(library.get_score(i) >= min(scores) for n, i in self.blanks.items() if n > 1)):
            raise ValueError("this SentencePiece model is not supported")
        # neighbours that some token holds; a text can be cut between any others
        self.joined = {a + b for text in self.text.values() for a, b in zip(text, text[1:])}
        # a merge with a lower rank comes first; single characters are never merged
        self.rank = {i: -1 for i in usual}
        self.rank |= {i: n for n, i in enumerate(sorted(merged, key=library.get_score, reverse=True))}
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for i in sorted(set(usual) - {i for n, i in self.blanks.items() if n > 1}, key=self.rank.__getitem__):
            text = self.text[i]
            if len(text) == 1 or self._take_apart(i, text):
                self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.fitting: dict[int, bool] = {}
        self.known = _Known(self._word)
        self.marks = _Known(lambda marks: b"".join(self._encoded(marks)))

    def _take_apart(self, piece: int, text: str) -> bool:
        """Note the two tokens whose merge makes a piece; False if the merge rule never makes it."""
        parts = list(text)
        while len(parts) > 2:
            pairs = [self.rank.get(self.id_of.get(a + b), len(self.rank)) for a, b in zip(parts, parts[1:])]
            best = min(range(len(pairs)), key=pairs.__getitem__)
            if pairs[best] == len(self.rank):
                return False
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        if any(p not in self.id_of for p in parts):
            return False
        self.halves[piece] = self.id_of[parts[0]], self.id_of[parts[1]]
        return True

    def fits(self, left: int, right: int) -> bool:
        """Whether the merge rule keeps two tokens apart that stand side by side.

        Undoes their merges, the latest first, and looks whether the two tokens
        at the border would have been merged with each other before that.
        """
        undone = len(self.rank)
        on_the_left = True
        while True:
            across = self.rank.get(self.id_of.get(self.text[left] + self.text[right]))
            # of two equal merges, the one further left comes first
            if across is not None and (across < undone or (across == undone and not on_the_left)):
                return False
            a, b = self.rank[left], self.rank[right]
            if a < 0 and b < 0:
                return True
            on_the_left = a > b
            if on_the_left:
                undone, left = a, self.halves[left][1]
            else:
                undone, right = b, self.halves[right][0]

    def _encoded(self, word: str) -> list[bytes]:
        """The ids of each token of a word; a character that no piece holds becomes its bytes."""
        last = [-1] * len(word)
        fitting, length_of, tokens = self.fitting, self.length, len(self.packed)
        for end, token in self.automaton.iter(word):
            if last[end] < 0:
                before = end - length_of[token]
                if before >= 0 and (left := last[before]) >= 0:
                    pair = left * tokens + token
                    fit = fitting.get(pair)
                    if fit is None:
                        fit = fitting[pair] = self.fits(left, token)
                    if not fit:
                        continue
                last[end] = token
        found, at = [], len(word) - 1
        while at >= 0:
            token = last[at]
            if token < 0:
                found.append(b"".join(self.bytes[b] for b in word[at].encode()))
                at -= 1
            else:
                found.append(self.packed[token])
                at -= length_of[token]
        found.reverse()
        return found

    def _blank_run(self, length: int) -> list[bytes]:
        """The ids of a run of blanks, whose merges all rank alike and so begin at the left."""
        done: list[int] = []
        for _ in range(length):
            size = 1
            while done and done[-1] + size in self.blanks:
                size += done.pop()
            done.append(size)
        return [self.packed[self.blanks[size]] for size in done]

    def _word(self, word: str) -> bytes:
        """The ids of a blank and ``word``, which may begin with more blanks."""
        stem = word.rstrip(MARKS)
        if stem and len(stem) < len(word) and word[len(stem) - 1:len(stem) + 1] not in self.joined:
            return self.known[stem] + self.marks[word[len(stem):]]
        bare = word.lstrip(BLANK)
        tokens = self._encoded(BLANK + bare)
        if len(bare) == len(word) and bare:
            return b"".join(tokens)
        # the last blank is merged with the word, or else with the other blanks
        joined = tokens[0] != self.packed[self.blanks[1]]
        return b"".join(self._blank_run(len(word) - len(bare) + 1 - joined) + tokens[1 - joined:])

    def encode(self, text: str) -> bytes:
        """The ids of a text between begin and end id, as little-endian unsigned 32-bit integers."""
        if not text:
            words = []
        elif "  " in text or text[0] == " " or BLANK in text:
            words = _WORDS.findall(BLANK + text.replace(" ", BLANK))
        else:
            words = text.split(" ")
        return b"".join([self.begin, *map(self.known.__getitem__, words), self.end])

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each worker, which keeps its words from task to task."""
    return PieceEncoder(model)


def encoded(spark: SparkSession, docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``pieces(ids, decoded)`` added, from each row's whole ``text`` (a column of that name is replaced).

    ``ids`` holds the ids with begin and end id as little-endian unsigned 32-bit
    integers, ``decoded`` the text that they stand for.  A null text counts as
    empty.  The model file is read here and travels with the job.
    """
    with open(model_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("ids binary, decoded string")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        for texts in batches:
            ids = [encoder.encode(text or "") for text in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(x) for x in ids]})

    return docs.withColumn("pieces", pieces("text"))
