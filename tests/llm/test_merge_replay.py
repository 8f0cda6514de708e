"""Encoding by merge replay against the tokenizer library. All texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import struct
from collections import Counter

import pytest
import tiktoken

from venuelens.llm import merge_replay


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=merge_replay.SPLIT, mergeable_ranks=ranks, special_tokens={})


def _texts(library) -> list[str]:
    rng = random.Random(11)
    tokens = [library.decode_single_token_bytes(i).decode("utf-8", "ignore") for i in range(50_000)]
    letters = "aabth  \n\t\r'sé.,12İßあ漢\x1c\x85\0　😀"
    return [*("".join(rng.choice(tokens) for _ in range(rng.randrange(12))) for _ in range(4000)),
            *("".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(4000)),
            *("a" * n + " " * n for n in range(40)), "the" * 3000, "-" * 50_000, "<|endoftext|> <|endofprompt|>"]


def test_ids_equal_the_library_and_decode_back(path, library):
    ranks, texts = merge_replay.read_ranks(path), _texts(library)
    encoder = merge_replay.Encoder(ranks)
    found = [ids for at in range(0, len(texts), 3000) for ids in encoder.encode(texts[at:at + 3000])]
    for text, ids in zip(texts, found, strict=True):
        expected = library.encode_ordinary(text)
        assert ids == struct.pack(f"<{len(expected)}I", *expected), text
        assert merge_replay.decode(ids, ranks) == text.encode()


def test_forgetting_pieces_changes_nothing(path, monkeypatch):
    texts = ["one two three, four", "four three two one", "five one"]
    expected = merge_replay.Encoder(merge_replay.read_ranks(path)).encode(texts)
    monkeypatch.setattr(merge_replay, "_MOST", 2)
    encoder = merge_replay.Encoder(merge_replay.read_ranks(path))
    assert [encoder.encode([text])[0] for text in texts] == expected


def test_tables_with_odd_rows(spark, path, library):
    rows = [(1, "Some text here.", "x"), (1, "Some text here.", "x"), (None, None, None), (2, "", "y"), (3, "word " * 30_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)
    encoded = merge_replay.encode_texts(docs, path)
    assert encoded.columns == ["doc_id", "n_tokens", "token_ids"]
    decoded = merge_replay.decode_ids(encoded, path).collect()
    found = sorted((r["doc_id"] or 0, r["n_tokens"], r["decoded"].decode()) for r in decoded)
    assert found == sorted((i or 0, len(library.encode_ordinary(t or "")), t or "") for i, t, _ in rows)
    together = merge_replay.encode_texts(docs, path, decode_back=True).collect()
    assert Counter(map(tuple, together)) == Counter(map(tuple, decoded))
    assert merge_replay.decode_ids(merge_replay.encode_texts(docs.limit(0), path), path).count() == 0
