"""Terms of a text, split from its UTF-8 bytes.

Separators are ASCII characters only, so a run of other bytes is a run of
whole characters, and lower-casing the ASCII letters leaves all others alone.
"""

from __future__ import annotations


def _table(kept: bytes) -> bytes:
    return bytes(c if c > 127 or c in kept else ord(" ") for c in bytes(range(256)).lower())


_LOWER = bytes(range(ord("a"), ord("z") + 1))
#: Letters and all characters beyond ASCII; for ``WORDS_AND_NUMBERS`` digits too.
WORDS = _table(_LOWER)
WORDS_AND_NUMBERS = _table(_LOWER + b"0123456789")


def terms(text: bytes, table: bytes) -> list[bytes]:
    """All terms of a text in order, with repeats."""
    return text.translate(table).split()
