"""Document quality learned from overlapping heuristic labellers, without labels.

Several simple labellers vote good or bad on each document, or abstain. From how
often they agree, expectation-maximisation estimates how accurate each one is and
how likely each combination of votes means a good document. It needs only the
number of documents per combination, so every document counts and the driver
holds a small table whatever the input.

These likelihoods then train a linear scorer on hashed features of the text, which
judges documents on which the labellers abstain or disagree as well.
"""

from __future__ import annotations

import string
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.encoding import texts_of

BUCKETS = 4096
#: For each labeller what it measures, up to where that is good and from where bad. They
#: overlap: every fault shows in two measures or more, which is how accuracies can be told.
LABELLERS = [
    ("symbols per character", 0.05, 0.09),
    ("capitals per character", 0.12, 0.30),
    ("words equal to the one before", 0.05, 0.20),
    ("words of a single symbol", 0.03, 0.15),
    ("words ending in two symbols", 0.03, 0.15),
    ("repeated words among 100", 0.65, 0.80),
]
#: Shares of fewer words than this say nothing.
FEWEST_WORDS = 10
_CAPITALS = string.ascii_uppercase.encode()
_PLAIN = string.ascii_letters.encode() + string.digits.encode() + string.whitespace.encode() + bytes(range(128, 256))
_SYMBOLS = bytes(32 if c in string.whitespace.encode() else c if c in _PLAIN else ord("#") for c in range(256))
#: Bytes by class: lower case, capital, digit, space, line feed, beyond ASCII; each symbol is its own.
_CLASS = np.arange(256, dtype=np.int64)
for _members, _name in ((string.ascii_lowercase, "a"), (string.ascii_uppercase, "A"), (string.digits, "0"), ("\t\r\v\f", " ")):
    _CLASS[list(_members.encode())] = ord(_name)
_CLASS[128:] = ord("a")


def measures(text: str) -> list[float]:
    """The labellers' measurements, in their order; not a number where the text has too few words."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    if len(words) < FEWEST_WORDS:
        return [float("nan")] * len(LABELLERS)
    repeated = [1 - len(set(part)) / len(part) for k in range(0, len(words), 100) if len(part := words[k:k + 100]) >= 50]
    line = b" %b " % b" ".join(words).translate(_SYMBOLS)
    return [len(raw.translate(None, _PLAIN)) / len(raw),
            (len(raw) - len(raw.translate(None, _CAPITALS))) / len(raw),
            sum(map(eq, words, words[1:])) / len(words),
            line.count(b" # ") / len(words),
            line.count(b"## ") / len(words),
            sum(repeated) / len(repeated) if repeated else float("nan")]


def votes(text: str) -> str:
    """One character per labeller: + good, - bad, 0 abstains, as on what was not measured."""
    return "".join("+" if m <= good else "-" if m >= bad else "0"
                   for m, (_, good, bad) in zip(measures(text), LABELLERS))


def estimate(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """How likely each combination of votes means a good document.

    Labellers are taken to err independently of each other. Each looks for one fault
    of many, so at the start it is taken to find three in ten bad documents, and to
    fault one good one in two hundred.
    """
    names = list(patterns)
    if not names:
        return {}
    n = np.array([patterns[p] for p in names], float)
    vote = np.array([["-0+".index(c) - 1 for c in p] for p in names])
    up, down = vote > 0, vote < 0
    right_good, right_bad, share = np.full(vote.shape[1], 0.995), np.full(vote.shape[1], 0.3), 0.8
    for _ in range(rounds):
        good = np.log(share) + up @ np.log(right_good) + down @ np.log(1 - right_good)
        bad = np.log(1 - share) + down @ np.log(right_bad) + up @ np.log(1 - right_bad)
        likely = 1 / (1 + np.exp(np.clip(bad - good, -50, 50)))
        g, b = n * likely, n * (1 - likely)
        right_good = np.clip((g @ up + 9.95) / (g @ (up | down) + 10), 0.95, 0.999)
        right_bad = np.clip((b @ down + 3) / (b @ (up | down) + 10), 0.05, 0.95)
        share = np.clip(g.sum() / n.sum(), 0.05, 0.95)
    return dict(zip(names, likely.tolist()))


def features(text: str) -> np.ndarray:
    """Hashed triples of character classes, and what the labellers measure; of length one."""
    codes = _CLASS[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    out = np.zeros(BUCKETS, np.float32)
    if len(codes) > 2:
        triples = (codes[:-2] * 16411 + codes[1:-1] * 257 + codes[2:]) % (BUCKETS - 8)
        out[:BUCKETS - 8] = np.sqrt(np.bincount(triples, minlength=BUCKETS - 8))
        out /= np.linalg.norm(out)
    for k, (m, (_, good, bad)) in enumerate(zip(measures(text), LABELLERS)):
        out[BUCKETS - 8 + k] = 0.0 if np.isnan(m) else min(1.0, max(0.0, (m - good) / (bad - good)))
    return out


def fit(x: np.ndarray, likely: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic weights for features ``x`` and soft labels, the intercept last."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, speed, size = np.zeros(x.shape[1], np.float32), 0.0, 0.0
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - likely
        slope = x.T @ error.astype(np.float32) / len(x) + 1e-5 * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        weights -= 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-6)
    return weights


def train(docs: DataFrame, text_col: str = "text", sample_rows: int = 4000) -> np.ndarray:
    """Weights of the scorer for ``docs``.

    The labellers' accuracies come from all documents. The scorer is fitted to about
    ``sample_rows`` of them, drawn over the whole table, in one task.
    """
    texts = docs.select(docs[text_col].cast("string").alias("text"))

    def voted(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([votes(t) for t in texts_of(batch.column(0))], pa.string())], ["votes"])

    counts = {r.votes: r.n for r in texts.mapInArrow(voted, "votes string").groupBy("votes")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return np.zeros(BUCKETS + 1, np.float32)
    likely = estimate(counts)

    def fitted(batches):
        x, y = [], []
        for batch in batches:
            for text in texts_of(batch.column(0)):
                x.append(features(text))
                y.append(likely.get(votes(text), 0.5))
        if x:
            yield pa.RecordBatch.from_arrays([pa.array([fit(np.array(x), np.array(y)).tobytes()])], ["weights"])

    drawn = texts.sample(min(1.0, sample_rows / sum(counts.values())), seed=11).repartition(1)
    found = drawn.mapInArrow(fitted, "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else np.zeros(BUCKETS + 1, np.float32)


def score(text: str, weights: np.ndarray) -> float:
    """How good ``text`` is, from 0 to 1."""
    return float(1 / (1 + np.exp(-np.clip(features(text) @ weights[:-1] + weights[-1], -30, 30))))


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """(``id_col``, votes, score, kept) of every row of ``docs``.

    kept tells whether the score reaches ``threshold``. Null texts count as empty;
    no labeller faults a text of few words; repeated rows score alike; an empty table
    gives an empty result. Other columns are ignored.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train(docs, text_col))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def scored(batches):
        for batch in batches:
            texts = list(texts_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([votes(t) for t in texts], pa.string()),
                 pa.array([score(t, weights.value) for t in texts], pa.float64())], ["id", "votes", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(scored, f"id {kind}, votes string, score double")
            .withColumn("kept", F.col("score") >= threshold).withColumnRenamed("id", id_col))


def drop_low_quality(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    weights = docs.sparkSession.sparkContext.broadcast(train(docs, text_col))
    at = docs.columns.index(text_col)

    def good(batches):
        for batch in batches:
            kept = [score(t, weights.value) >= threshold for t in texts_of(batch.column(at))]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(good, docs.schema)
