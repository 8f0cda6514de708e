"""Porter (1980) stemming of review tokens as a corpus job.

Each review's token list is stemmed in place by an Arrow-batched pandas UDF, so
no token is shuffled. A worker remembers the stems of a bounded number of words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOWELS = frozenset("aeiou")


def _vowels(word: str) -> list[bool]:
    """Which letters are vowels; a ``y`` is one after a consonant."""
    found: list[bool] = []
    for letter in word:
        found.append(letter in _VOWELS or (letter == "y" and bool(found) and not found[-1]))
    return found


def _is_consonant(word: str, i: int) -> bool:
    return not _vowels(word)[i]


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    vowels = _vowels(stem)
    return sum(a and not b for a, b in zip(vowels, vowels[1:]))


def _has_vowel(stem: str) -> bool:
    return any(_vowels(stem))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1)


def _cvc(word: str) -> bool:
    """Ends consonant-vowel-consonant, the last not w, x or y."""
    if len(word) < 3:
        return False
    n = len(word)
    return (_is_consonant(word, n - 3) and not _is_consonant(word, n - 2)
            and _is_consonant(word, n - 1) and word[-1] not in "wxy")


def _replace_longest(word: str, rules: list[tuple[str, str]], min_measure: int) -> str:
    """Apply the rule with the longest matching suffix, if its stem is long enough."""
    for suffix, repl in sorted(rules, key=lambda r: -len(r[0])):
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + repl if _measure(stem) > min_measure else word
    return word


# Step 2 and step 3 suffix rules of the published algorithm (suffix, replacement).
_STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
          ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
          ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
          ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
          ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
_STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
          ("ful", ""), ("ness", "")]
# Step 4 suffixes removed when the measure of the stem exceeds 1.
_STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
          "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]


def porter_stem(word: str) -> str:
    """Stem one lower-case word."""
    w = word
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    extra = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, extra = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, extra = w[:-3], True
    if extra:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    w = _replace_longest(w, _STEP2, 0)
    w = _replace_longest(w, _STEP3, 0)
    # Step 4
    for suffix in sorted(_STEP4, key=len, reverse=True):
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            if _measure(stem) > 1 and (suffix != "ion" or stem.endswith(("s", "t"))):
                w = stem
            break
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


#: Words whose stems a task remembers at a time.
_REMEMBERED = 200_000


def _stem_lists(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    stems: dict[str, str] = {}
    for lists in batches:
        if len(stems) > _REMEMBERED:
            stems.clear()
        for word in {w for words in lists if words is not None for w in words}.difference(stems):
            stems[word] = porter_stem(word)
        yield lists.map(lambda words: None if words is None else [stems[w] for w in words])


def stem_tokens(token_table: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Replace each token by its stem, keeping order, repeats and list length."""
    stems = F.pandas_udf(_stem_lists, T.ArrayType(T.StringType()))
    return token_table.select(*(key or ["business_id", "user_id"]), stems("tokens").alias("stems"))
