"""Licence notices in texts, found even when they are misspelt.

A notice of ``n`` allowed edits is cut into ``n + 1`` pieces.  Whoever copies
it with at most ``n`` edits leaves one piece untouched (pigeonhole), so one
automaton pass for all pieces of all notices finds every place worth a look.
There the ``regex`` library matches the whole notice with a bound on its
errors and reports the span and the edits.

Texts are searched as words joined by single spaces: A-Z lower-cased, with
everything but letters, digits and non-ASCII characters as separators.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.words import letter_words

# Notice, label, edits allowed.  The first three name a licence outright.
NOTICES = [
    ("mit license", "mit", 1),
    ("apache license", "apache", 2),
    ("general public license", "gpl", 2),
    ("bsd license", "bsd", 1),
    ("mozilla public license", "mpl", 2),
    ("licensed under cc by", "cc-by", 1),
    ("creative commons attribution", "cc-by", 3),
    ("released into the public domain", "public-domain", 3),
    ("all rights reserved", "all-rights-reserved", 2),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    ("redistribution and use in source and binary forms with or without modification", "bsd", 6),
    ("gnu lesser general public license", "lgpl", 2),
]


@dataclass
class Notice:
    text: str
    label: str
    edits: int
    pieces: list[tuple[int, str]] = field(init=False)

    def __post_init__(self) -> None:
        cuts = [len(self.text) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.pieces = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        literal = regex.escape(self.text, literal_spaces=True)
        self.exact = regex.compile(rf"(?<![^ ]){literal}(?![^ ])")
        self.fuzzy = regex.compile(rf"(?e)(?<![^ ])(?:{literal}){{e<={self.edits}}}(?![^ ])")

    def places(self, line: str, begin: int, end: int) -> Iterator[regex.Match]:
        """Matches between two word ends: all faultless ones, and the best others in the gaps that they leave."""
        for m in self.exact.finditer(line, begin, end):
            yield from self.fuzzy.finditer(line, begin, m.start())
            yield m
            begin = m.end()
        yield from self.fuzzy.finditer(line, begin, end)


@dataclass(frozen=True)
class Found:
    """One notice in a text: ``first_word`` and ``words`` give its span, ``edits`` its errors."""
    label: str
    notice: str
    first_word: int
    words: int
    edits: int


class NoticeFinder:
    """Finds a set of notices ``(text, label, edits)`` in texts."""

    def __init__(self, notices: list[tuple[str, str, int]]):
        self.notices = [Notice(*n) for n in notices]
        places: dict[str, list[tuple[Notice, int]]] = {}
        for notice in self.notices:
            for offset, piece in notice.pieces:
                places.setdefault(piece, []).append((notice, offset))
        self.seeds = ahocorasick.Automaton()
        for piece, known in places.items():
            self.seeds.add_word(piece, (len(piece), known))
        self.seeds.make_automaton()

    def find(self, line: str) -> list[Found]:
        """Every place of every notice in ``line``, words joined by single spaces; a notice's places never overlap."""
        near: dict[int, list[tuple[int, int]]] = {}
        by_id = {id(n): n for n in self.notices}
        for last, (length, known) in self.seeds.iter(line):
            for notice, offset in known:
                begin = last + 1 - length - offset
                end = line.find(" ", begin + len(notice.text) + notice.edits)
                near.setdefault(id(notice), []).append(
                    (line.rfind(" ", 0, max(0, begin - notice.edits)) + 1, end if end >= 0 else len(line)))
        found, blanks = [], [m.start() for m in re.finditer(" ", line)] if near else []
        for which, windows in near.items():
            notice = by_id[which]
            for begin, end in _merged(windows):
                for m in notice.places(line, begin, end):
                    first = bisect_left(blanks, m.start())
                    found.append(Found(notice.label, notice.text, first, m.group().count(" ") + 1,
                                       sum(m.fuzzy_counts)))
        return sorted(found, key=lambda f: (f.first_word, f.notice))


def _merged(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping stretches joined, in order."""
    joined: list[tuple[int, int]] = []
    for begin, end in sorted(windows):
        if joined and begin <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(joined[-1][1], end)
        else:
            joined.append((begin, end))
    return joined


FOUND = ("n_words long, notices array<struct<label: string, notice: string, first_word: long, "
         "words: long, edits: int>>")


def license_notices(docs: DataFrame, notices: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """``docs`` with ``licenses(n_words, notices)`` added, from each row's whole ``text``.

    Null and empty texts have no words and no notices.
    """
    wanted = notices or NOTICES

    @F.pandas_udf(FOUND)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(wanted)
        for texts in batches:
            rows = []
            for text in texts:
                words = letter_words(text)
                found = finder.find(b" ".join(words).decode("utf-8", "replace"))
                rows.append((len(words), [vars(f) for f in found]))
            yield pd.DataFrame(rows, columns=["n_words", "notices"])

    return docs.withColumn("licenses", scanned("text"))
