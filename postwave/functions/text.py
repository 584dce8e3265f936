"""Text functions: post cleaning, ASCII case folding and term extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

# A term is a maximal run of Unicode letters or digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def text_clean(col: Column | str, drop_returns: bool = False) -> Column:
    """Line feeds become spaces, then each literal '/r' is removed in one scan.

    The removal is a single left-to-right pass, so '//rr' becomes '/r'.  It is
    case-sensitive.  Carriage returns stay unless ``drop_returns`` is set.
    """
    c = F.col(col) if isinstance(col, str) else col
    if drop_returns:
        c = F.replace(c, F.lit("\r"), F.lit(""))
    return F.replace(F.replace(c, F.lit("\n"), F.lit(" ")), F.lit("/r"), F.lit(""))


def ascii_lower(col: Column | str) -> Column:
    """Fold only A-Z to a-z, leaving every other character (and the length) as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, UPPER_ASCII, LOWER_ASCII)


def terms(col: Column | str) -> Column:
    """Array of the lower-cased terms of a text; null text gives an empty array."""
    c = F.col(col) if isinstance(col, str) else col
    raw = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(TERM_PATTERN), F.lit(0))
    return F.transform(raw, lambda t: F.lower(t))


def term_counts(*cols: Column | str) -> Column:
    """Array of (term, n): each term of the texts together with its number of occurrences."""
    def starts(words: Column) -> Column:
        return F.array_compact(F.transform(words, lambda word, i: F.when(
            (i == 0) | (word != F.get(words, i - 1)), i)))

    def runs(words: Column, first: Column) -> Column:
        return F.transform(first, lambda at, i: F.struct(
            F.get(words, at).alias("term"),
            (F.coalesce(F.get(first, i + 1), F.size(words)) - at).alias("n")))

    # Equal terms stand together once sorted.  An array of one value names it, so that it is
    # made once and not again for each term.
    words = F.array_sort(F.concat(*[terms(c) for c in cols]))
    return F.flatten(F.transform(F.array(words), lambda w: F.flatten(
        F.transform(F.array(starts(w)), lambda first: runs(w, first)))))
