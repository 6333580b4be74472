"""Cutting texts into words, for the operators that work inside Python tasks.

Both cuts run on the UTF-8 bytes of a text, where every separator is a single
ASCII byte, so they cost a few nanoseconds per byte and need no regular
expression.
"""

from __future__ import annotations

import string

_LETTERS = string.ascii_letters + string.digits
# Lower-cases A-Z, keeps a-z, 0-9 and every byte of a non-ASCII character, and
# turns every other ASCII character into a space.
_TO_WORDS = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b) in _LETTERS else b if b >= 128 else 32
    for b in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased; none for null."""
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split() if text else []


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of characters between ASCII white space (tab to carriage return, space), A-Z lower-cased."""
    return text.encode("utf-8", "replace").lower().split() if text else []
