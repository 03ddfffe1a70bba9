"""Byte-level BPE vocabularies: splitting texts and encoding the pieces.

A tokenizer definition (the JSON file of the tokenizers library) says how a text is cut
into pre-tokens and how each pre-token's bytes are merged.  Texts of common scripts are
cut with one regular expression; a text with any other character is cut by the library,
whose Unicode tables then decide.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: Characters on which Python's classes agree with the tokenizers library's: Latin, Greek,
#: Cyrillic, general punctuation, currency signs, kana, common Han characters and Hangul.
PLAIN = "\x00-\x1b\x20-ԧ‐-‧‰-⁞₠-₿ぁ-ゖァ-ヺ一-龥가-힣"
_UNUSUAL = re.compile(f"[^{PLAIN}]")
_FRACTIONS = "²³¹¼½¾"
_PIECE = (
    rf" ?[^\W\d_{_FRACTIONS}]+|'(?:[stmd]|re|ve|ll)| ?[\d{_FRACTIONS}]+| ?(?:[^\s\w]|_)+"
    r"|\s+(?!\S)|\s+"
)
#: A single space between two words always begins a pre-token, so a text may be cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Texts are cut into parts of about this many characters, to bound the memory of one text.
PART_CHARS = 1_000_000
#: Pre-tokens remembered by one Python worker, and the characters of one that is worth it.
REMEMBERED = 400_000
REMEMBERED_CHARS = 100


def default_definition() -> str:
    """The path of the 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Remembered(dict):
    """Remembers the values of short strings; computes the others and forgets all when it is full."""

    def __init__(self, make: Callable, limit: int = REMEMBERED):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """One byte-level BPE definition: ``split`` cuts texts, ``piece_ids`` encodes a pre-token."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, added = parts["model"], parts["added_tokens"]
        cutter = parts["pre_tokenizer"] or {}
        if cutter.get("type") != "ByteLevel" or cutter.get("add_prefix_space") or parts["normalizer"]:
            raise ValueError("only byte-level definitions without normalizer and prefix space are supported")
        if any(a[k] for a in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens that match by context are not supported")
        special = {a["content"]: a["id"] for a in added}
        as_byte = _byte_characters()
        self.vocabulary = {bytes(as_byte[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
        ranked = sorted(self.vocabulary.values())
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != ranked[len(ranked) - len(merged) :]:
            raise ValueError("the vocabulary's ids must follow the order of its merges")
        self.special = special
        self._library = Tokenizer.from_str(definition)
        self._merger = tiktoken.Encoding(
            "pieces", pat_str=r"(?s:.+)", mergeable_ranks=self.vocabulary, special_tokens={}
        )
        marks = "|".join(re.escape(s) for s in sorted(special, key=len, reverse=True))
        self._special = re.compile(f"({marks})") if marks else None
        self._pieces = re.compile(_PIECE).findall

    def split(self, text: str) -> list[str]:
        """The pre-tokens of ``text`` in order; a special token's string is an item of its own."""
        if self._special and any(mark in text for mark in self.special):
            parts = self._special.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._plain_split(part))]
        return self._plain_split(text)

    def _plain_split(self, text: str) -> list[str]:
        if not _UNUSUAL.search(text):
            return self._pieces(text)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def piece_ids(self, piece: str) -> list[int]:
        """The ids of one item of ``split``."""
        if piece in self.special:
            return [self.special[piece]]
        return self._merger.encode_ordinary(piece)

    def whole_pieces(self) -> frozenset[str]:
        """Vocabulary strings proved to be one pre-token that merges into exactly one id."""
        found = set(self.special)
        for raw in self.vocabulary:
            try:
                text = raw.decode("utf-8")
            except UnicodeDecodeError:
                continue  # part of a character: never a pre-token
            if self.split(text) == [text] and len(self.piece_ids(text)) == 1:
                found.add(text)
        return frozenset(found)


def text_parts(text: str, size: int = PART_CHARS) -> list[str]:
    """``text`` in parts of about ``size`` characters whose pre-tokens are those of the whole."""
    parts, start = [], 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, packed as little-endian unsigned 32-bit numbers.

    Cached, so that a worker's later tasks go on with the pre-tokens it remembers; a task that
    may be the last should clear the cache, which takes a large part of a worker's memory.
    """
    bpe = ByteBpe(definition)

    def packed(piece: str) -> bytes:
        ids = bpe.piece_ids(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    known = Remembered(packed)
    return lambda text: b"".join(b"".join(map(known.__getitem__, bpe.split(p))) for p in text_parts(text))
