"""Exact tokenisation through caches of short pieces of text.

Two kinds of tokenizer never form a token across certain white space, so a text
can be cut there and each piece encoded once per worker:

- byte-level BPE with the usual split pattern starts a token at every space
  that a visible character follows; the space belongs to the piece behind it
- word BPE that drops white space can be cut at any white space

Any other tokenizer, and any text holding one of the special strings, is encoded
whole. All paths give the ids that the library gives for the whole text, without
begin, end or other added tokens.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterable

_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")
_SPACE_BEFORE_VISIBLE = re.compile(r" (?=\S)")
#: Pieces beyond this many characters are encoded but not remembered.
LONGEST_CACHED = 64


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text: a few MB at most, to be shipped with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _kind(spec: dict) -> str:
    pre, norm = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space") and not norm:
        return "space_led"
    steps = pre.get("pretokenizers") or [{}]
    if steps[0].get("behavior") == "Removed" and steps[0].get("invert") and (
            r"[^\s\p{L}\p{N}]+" in steps[0].get("pattern", {}).get("Regex", "")):
        return "space_free"
    return "whole"


_SYMBOLS = b".,;:!?%#&*$)]"


def _plain(word: str) -> bool:
    """Whether the word is letters that preparing it for the tokenizer would not change."""
    return word.isalpha() and (word.isascii() or unicodedata.is_normalized("NFC", word)) and word == word.lower()


class PieceEncoder:
    """Encodes texts piece by piece; one per worker and tokenizer.

    ``most`` bounds the remembered pieces. When they are full, all but the given
    frequent ones are forgotten, which costs time and never changes a result.
    """

    def __init__(self, spec: str, lengths_only: bool = False, most: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        parsed = json.loads(spec)
        self.kind = _kind(parsed)
        self.special = [t["content"] for t in parsed.get("added_tokens") or []]
        self.lowers = {"type": "Lowercase"} in (parsed.get("normalizer") or {}).get("normalizers", [])
        if self.kind == "space_free":
            # A run of lower-case letters is one token to split, so it needs no preparation.
            bare = {**parsed, "normalizer": None, "pre_tokenizer": parsed["pre_tokenizer"]["pretokenizers"][-1]}
            self.letters_only = Tokenizer.from_str(json.dumps(bare))
        self.lengths_only, self.most = lengths_only, most
        self.given: dict | None = None
        self.frequent: dict = {}
        self.known: dict = {}

    def start_from(self, table: dict[bytes, int]) -> None:
        """Begin with the token counts of frequent pieces, UTF-8 to number."""
        if self.given is not table:
            self.given = table
            self.frequent = {p.decode() if self.kind == "space_led" else p: n for p, n in table.items()}
            self.known = dict(self.frequent)

    def _encode(self, pieces: list[str], library=None) -> list:
        found = (library or self.library).encode_batch_fast(pieces, add_special_tokens=False)
        if self.lengths_only:
            return [len(e.ids) for e in found]
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in found]

    def pieces(self, text: str) -> tuple[str, list]:
        """What comes before the first cut, and the pieces behind each cut."""
        if self.kind == "space_free":
            raw = text.encode("utf-8", "surrogatepass")
            raw = raw.lower() if self.lowers else raw
            return (text, []) if any(s.encode() in raw for s in self.special) else ("", raw.split())
        if self.kind == "whole" or any(s in text for s in self.special):
            return text, []
        cut = _SPACE_BEFORE_VISIBLE.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        return cut[0], cut[1:]

    def values(self, pieces: list) -> list:
        """What each piece encodes to: its token count, or its ids as bytes."""
        try:
            return list(map(self.known.__getitem__, pieces))
        except KeyError:
            pass
        if len(self.known) > self.most:
            self.known = dict(self.frequent)
        known, new = self.known, list(set(pieces).difference(self.known))
        if self.kind == "space_led":
            known.update(zip(new, self._encode([" " + p for p in new])))
        else:
            new += self._learn_words(new)
        found = list(map(known.__getitem__, pieces))
        for p in new:
            if len(p) > LONGEST_CACHED:
                known.pop(p, None)
        return found

    def _learn_words(self, pieces: list[bytes]) -> list[bytes]:
        """Remember pieces without white space, encoding the symbols at a word's end apart from it.

        Returns the parts that are now remembered too.
        """
        known, cut, letters, others = self.known, [], {}, {}
        for piece in pieces:
            word = piece.rstrip(_SYMBOLS)
            text = word.decode("utf-8", "replace")
            if word != piece and b"'" not in piece and text.lower()[-1:].isalnum():
                end = piece[len(word):]
                cut.append((piece, word, end))
                if end not in known:
                    others[end] = end.decode()
            elif word != piece:
                word, text = piece, piece.decode("utf-8", "replace")
            if word not in known:
                (letters if self.lowers and _plain(text) else others)[word] = text
        known.update(zip(letters, self._encode(list(letters.values()), self.letters_only)))
        known.update(zip(others, self._encode(list(others.values()))))
        for piece, word, end in cut:
            known[piece] = known[word] + known[end]
        return [*letters, *others]

    def count(self, text: str) -> int:
        first, rest = self.pieces(text)
        return (self._encode([first])[0] if first else 0) + sum(self.values(rest))

    def ids(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit numbers."""
        first, rest = self.pieces(text)
        return (self._encode([first])[0] if first else b"") + b"".join(self.values(rest))


@functools.lru_cache(maxsize=4)
def worker_encoder(spec: str, lengths_only: bool) -> PieceEncoder:
    """The encoder of this worker process, kept between its tasks."""
    return PieceEncoder(spec, lengths_only)


def texts_of(column) -> Iterable[str]:
    """The strings of an Arrow column one by one, null as empty."""
    for value in column:
        yield value.as_py() or ""
