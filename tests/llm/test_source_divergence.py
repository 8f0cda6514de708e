"""Source divergence against a plain recount. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from venuelens.llm import source_divergence

SCHEMA = "text string, lang string, source string, term string, digest int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _rows() -> list[tuple]:
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "The river Über ÉTÉ x naïve ΑΣ don't a1b İ".split() for b in ("", "s", ",", "ing", "É")]
    rows = [(" ".join(rng.choice(words[k % 9:k % 9 + 25]) for _ in range(rng.randrange(60))), lang, f"site{k % 5}")
            for k in range(120) for lang in ("en", "fr")]
    rows += [(None, None, None), ("", "en", "silent"), ("only once", "xx", "a"), ("1 2 3", "xx", "b"), rows[0], rows[0],
             ("same same same " * 20_000, "en", "site1"), ("null source", "en", None)]
    return [(*row, "extra", 1) for row in rows]


def _recount(rows: list[tuple], least: int, most: int) -> set[tuple]:
    found, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        found[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = set()
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= least]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        def divergence(p: dict, q: dict, term: str) -> int:
            return (p[term] - q[term]) ** 2 // q[term]

        sources = {source: shares(counts) for (at, source), counts in found.items() if at == lang}
        whole = shares(sum((counts for (at, _), counts in found.items() if at == lang), Counter()))
        for source, p in sources.items():
            pairs = [(-sum(divergence(p, q, t) for t in kept), other) for other, q in sources.items() if other != source]
            terms = [(-divergence(p, whole, t), t) for t in kept if found[lang, source][t] and p[t] > whole[t]]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                result |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(listed, 1)}
    return result


@pytest.mark.parametrize("bits", [64, 4], ids=["wide", "colliding"])
def test_equals_recount(spark, bits):
    rows = _rows()
    found = source_divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4), most=7, digest_bits=bits)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    listed = [tuple(r) for r in found.collect()]
    assert len(listed) == len(set(listed))
    assert set(listed) == _recount(rows, 3, 7)


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_very_large_counts():
    counts, total = [0, 5, 10**15, 4 * 10**15], 4 * 10**15 + 7
    found = source_divergence._shares(np.array(counts), np.array(total))
    assert found.tolist() == [1 + 10**9 * n // total for n in counts]
