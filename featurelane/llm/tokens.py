"""Token ids of whole texts under a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
from array import array
from typing import NamedTuple

import regex
import tiktoken

# How the byte-level BPE vocabularies cut text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 600_000


class Vocabulary(NamedTuple):
    """Ids of byte strings that merging makes, and of the texts that always are one token."""

    merged: dict[bytes, int]
    added: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer's JSON file (byte-level BPE, ids in merge order).

    Added tokens that take in white space beside them or must be whole words are refused.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, added = content["model"]["vocab"], content.get("added_tokens") or []
    if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} has added tokens that depend on the text beside them")
    # Printable bytes stand for themselves; the others, in order, for the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    codes = {chr(b): b for b in plain}
    codes |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    added = {token["content"]: token["id"] for token in added}
    return Vocabulary({bytes(codes[c] for c in token): n for token, n in vocabulary.items()
                       if token not in added and all(c in codes for c in token)}, added)


class _Pieces(dict):
    """Ids of each piece of text that follows a space, found when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.marks = {mark: encode(mark) for mark in ".,"}

    def __missing__(self, piece: str) -> bytes:
        mark = self.marks.get(piece[-1:])
        # A word and the mark after it are merged apart from each other.
        ids = self[piece[:-1]] + mark if mark and piece[:-1].isalpha() else self.encode(" " + piece)
        self[piece] = ids
        return ids


class Encoder:
    """Encodes texts to little-endian 32-bit ids, remembering the pieces it has met.

    A text is cut at its single spaces; a piece after a space always gets the same
    ids, so most of a text is looked up. A text with more white space beside a space
    is encoded as a whole. Added tokens are found first, and the texts between them
    are encoded apart from each other.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._encode = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.merged,
                                         special_tokens={}).encode_ordinary
        self._added = {token: array("I", [n]).tobytes() for token, n in vocabulary.added.items()}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split
        self._irregular = regex.compile(r"\s $| \s|^ $").search
        self._pieces = _Pieces(self._bytes)

    def ids(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return b"".join(self._added.get(part) or self._plain(part) for part in self._cut(text) if part)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if self._irregular(text):
            return self._bytes(text)
        if len(self._pieces) > CACHED_PIECES:
            self._pieces.clear()
        first, *rest = text.split(" ")
        return self._bytes(first) + b"".join(map(self._pieces.__getitem__, rest))

    def _bytes(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()
