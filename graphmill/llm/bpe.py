"""Exact byte-pair encoding in linear time, and decoding through an offset table.

Merging pair by pair takes time that grows faster than a word. This encoder instead finds the longest token
at every position with an Aho-Corasick automaton, takes tokens from left to right and keeps one only if it is
compatible with the token before it: if merging their bytes would have given just these two. Otherwise it
tries the next shorter token, or steps back. The result is exactly that of merging in order of rank.

The tokenizer file is the JSON of a byte-level BPE model, without normalisation. Strings of added tokens are
recognised in a text wherever they stand. A null text is encoded as an empty one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from graphmill.llm.columns import add_columns

DEFAULT_FILE = "byte_bpe_50k.json"
# Entries of each table that one Python worker remembers.
REMEMBERED = 400_000
# Texts are decoded in slices of this many ids.
DECODED_AT_ONCE = 1 << 20

# Unicode white space. Python's \s has four control characters more.
_SPACE = r"\t-\r \x85\xa0  -     　"
# A space that isn't followed by a word.
_LOOSE = regex.compile(rf" (?:[{_SPACE}]|$)")
# The public split pattern of byte-level BPE: contractions, letters, numbers, other signs, white space.
_PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


@dataclass
class Vocabulary:
    """Tokens in the order in which merging makes them, single bytes first.

    token[i] is a token's bytes (as Latin-1 text), halves[i] the two tokens it is merged from (itself twice for a
    byte), ids[i] its id. `added` holds the strings that stand for one id of their own.
    """

    token: list[str]
    halves: list[tuple[int, int]]
    ids: list[int]
    added: dict[str, int]


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as f:
        spec = json.load(f)
    to_byte = byte_characters()
    vocab = spec["model"]["vocab"]
    order = [c for c in to_byte if c in vocab]
    at = {c: i for i, c in enumerate(order)}
    halves = [(i, i) for i in range(len(order))]
    for merge in spec["model"]["merges"]:
        left, right = merge if isinstance(merge, list) else merge.split(" ")
        if left + right not in at:
            at[left + right] = len(order)
            order.append(left + right)
            halves.append((at[left], at[right]))
    tokens = ["".join(chr(to_byte[c]) for c in t) for t in order]
    return Vocabulary(tokens, halves, [vocab[t] for t in order], {a["content"]: a["id"] for a in spec["added_tokens"]})


class Encoder:
    """Encodes texts with a vocabulary; remembers the pieces it has met, up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids = np.array(vocabulary.ids, dtype=np.int32)
        self.size = [len(t) for t in vocabulary.token]
        self.left = [a for a, _ in vocabulary.halves]
        self.right = [b for _, b in vocabulary.halves]
        self.merged = {pair: i for i, pair in enumerate(vocabulary.halves) if pair != (i, i)}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(vocabulary.token):
            self.automaton.add_word(token, (len(token) - 1, i))
        self.automaton.make_automaton()
        position = {t: i for i, t in enumerate(vocabulary.token)}
        # The next shorter token that begins a token, or -1.
        self.shorter = [next((position[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in position), -1) for t in vocabulary.token]
        self.pieces: dict[str, bytes] = _Remembered(self.pack_piece)
        self.spaced: dict[str, bytes] = _Remembered(lambda word: self.pack_text(f" {word}"))
        added = sorted(vocabulary.added, key=len, reverse=True)
        self.added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        parts = self.added.split(text) if self.added and any(a in text for a in self.vocabulary.added) else [text]
        packed = []
        for i, part in enumerate(parts):
            if i % 2:
                packed.append(np.int32(self.vocabulary.added[part]).tobytes())
            elif _LOOSE.search(part):
                packed.append(self.pack_text(part))
            else:  # text always splits before a space that a word follows
                first, *rest = part.split(" ")
                packed.append(self.pack_text(first))
                packed.extend(map(self.spaced.__getitem__, rest))
        return np.frombuffer(b"".join(packed), dtype=np.int32)

    def pack_text(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text)))

    def pack_piece(self, piece: str) -> bytes:
        if len(self.compatible) > REMEMBERED:
            self.compatible.clear()
        return self.ids[self.encode_piece(piece)].tobytes()

    def encode_piece(self, piece: str) -> list[int]:
        """Tokens of one piece, as positions in the vocabulary."""
        data = piece.encode().decode("latin-1")
        length, size, shorter, compatible = len(data), self.size, self.shorter, self.compatible
        longest = [-1] * (length + 1)
        for end, (back, token) in self.automaton.iter(data):
            longest[end - back] = token  # matches come by their end, so the last one is the longest
        out: list[int] = []
        dead = set()  # positions from which the rest can't be encoded
        at, last, token = 0, -1, longest[0]
        while at < length:
            while token >= 0:
                to = at + size[token]
                if to not in dead:
                    if last < 0:
                        break
                    fits = compatible.get((last, token))
                    if fits is None:
                        fits = compatible[last, token] = self.stays_apart(last, token)
                    if fits:
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at, last, token = to, token, longest[to]
            elif out:  # step back, and try a shorter token in place of the last one
                dead.add(at)
                undone = out.pop()
                at, last, token = at - size[undone], out[-1] if out else -1, shorter[undone]
            else:
                raise ValueError(f"the vocabulary lacks a byte of {piece!r}")
        return out

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two adjacent tokens gives these two tokens again.

        Merges next to the border are undone, latest first: no merge across it may have come before the one undone.
        """
        merged, lefts, rights, before = self.merged.get, self.left, self.right, len(self.size)
        while True:
            if merged((left, right), before) < before:
                return False
            inner_left, inner_right = rights[left], lefts[right]
            if inner_right == right:
                if inner_left == left:
                    return True
                before, left = left, inner_left
            elif inner_left != left and left > right:
                before, left = left, inner_left
            else:  # of equal merges the left one is made first, so one across may still precede the right one
                before, right = right + 1, inner_right


class _Remembered(dict):
    """Results of a function of a string, kept for short strings until the table is full."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        made = self.make(key)
        if len(key) <= 32:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = made
        return made


class Decoder:
    """All tokens' bytes in one row, with the offset at which each id begins."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = {i: t.encode("latin-1") for i, t in zip(vocabulary.ids, vocabulary.token)}
        tokens |= {i: t.encode() for t, i in vocabulary.added.items()}
        row = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
        self.data = np.frombuffer(b"".join(row), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in row], dtype=np.int64)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        parts = []
        for i in range(0, len(ids), DECODED_AT_ONCE):
            part = ids[i : i + DECODED_AT_ONCE]
            begin = self.offsets[part]
            size = self.offsets[part + 1] - begin
            before = np.cumsum(size) - size
            parts.append(self.data[np.repeat(begin - before, size) + np.arange(size.sum())].tobytes())
        return b"".join(parts)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Every row of `docs` with its token ids in a column `ids`; a column of that name is replaced."""
    shared = _share(docs.sparkSession, vocabulary)
    ready: list[Encoder] = []

    def encode(column: pa.Array) -> list[pa.Array]:
        if not ready:
            ready.append(Encoder(shared.value))
        return [_lists(ready[0].encode(t.as_py() or "") for t in column)]

    return add_columns(docs, text, encode, "ids array<int>")


def decode_ids(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Every row with the text of its ids in a column `decoded`; bytes that are no UTF-8 become U+FFFD."""
    shared = _share(rows.sparkSession, vocabulary)
    ready: list[Decoder] = []

    def decode(column: pa.ListArray) -> list[pa.Array]:
        if not ready:
            ready.append(Decoder(shared.value))
        values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        return [pa.array((ready[0].decode(values[a:b]).decode("utf-8", "replace") for a, b in zip(ends, ends[1:])), pa.string())]

    return add_columns(rows, ids, decode, "decoded string")


def _share(spark: SparkSession, vocabulary: Vocabulary):
    return spark.sparkContext.broadcast(vocabulary)


def _lists(rows: Iterable[np.ndarray]) -> pa.ListArray:
    parts = list(rows)
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    flat = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
