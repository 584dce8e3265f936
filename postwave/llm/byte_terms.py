"""Splitting UTF-8 texts into lower-case terms with one translation table."""

from __future__ import annotations

import string


def term_table(kept: str) -> bytes:
    """A table for ``bytes.translate``: A-Z become a-z, ASCII that isn't in ``kept`` a space.

    Bytes of characters beyond ASCII stay, so these always belong to terms.
    """
    table = bytearray(range(256))
    for code in range(128):
        table[code] = ord(chr(code).lower()) if chr(code) in kept else ord(" ")
    return bytes(table)


LETTERS = term_table(string.ascii_letters)
LETTERS_AND_DIGITS = term_table(string.ascii_letters + string.digits)


def split_terms(text: bytes | None, table: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order; null has none."""
    return text.translate(table).split() if text else []
