"""Text helpers, all native ``Column`` expressions (no Python on executors)."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for Unicode white space (space, tab, LF, CR, NBSP, ideographic
# space, ...). ``trim`` alone removes only U+0020.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark's standard 181-word English stop list (it includes `not`, `no`)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def strip_newlines(col: Column, replacement: str = "") -> Column:
    """Delete every line feed (U+000A); CR, tabs and spaces stay."""
    return F.replace(col, F.lit("\n"), F.lit(replacement))


def trim_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def letters_only(col: Column) -> Column:
    """Replace each character outside A-Z and a-z by one space, lower-case."""
    return F.lower(F.regexp_replace(col, "[^A-Za-z]", " "))


def split_words(col: Column) -> Column:
    """Split on single spaces, keeping the empty strings between runs."""
    return F.split(col, " ", -1)


def drop_stop_words(words: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Remove stop words from a lower-case word array, keeping order and repeats."""
    stops = list(stop_words or english_stop_words())
    return F.filter(words, lambda w: ~w.isin(stops))


def clean_text(col: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Letters-only, lower-cased text without stop words, rejoined by spaces.

    Empty strings produced by runs of spaces survive as extra spaces, so the
    result is the text the rating model's tokenizer reads.
    """
    return F.array_join(drop_stop_words(split_words(letters_only(col)), stop_words), " ")


def tokens(col: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Non-empty, non-stop words of ``col`` after ``letters_only``, in order."""
    words = drop_stop_words(split_words(letters_only(col)), stop_words)
    return F.filter(words, lambda w: w != F.lit(""))


def char_length(col: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col)
