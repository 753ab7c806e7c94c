"""Byte-level BPE encoding and decoding with a segment tree over adjacent pair ranks.

The tree's leaves hold the merge rank of each adjacent pair of symbols, its inner
nodes the smallest rank below them. The root names the leftmost pair of lowest
rank; a merge changes three leaves and the nodes above them. This goes on until
no pair can be merged. Trees of many words are kept side by side in one array,
so that each step handles all of them; a word's result is remembered.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import with_fields

#: How a byte-level vocabulary splits text into words before merging.
WORDS = (r" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_NONE = np.int64(2**62)
#: Words remembered by one Python worker; beyond it, it forgets them all.
REMEMBERED = 400_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """The vocabulary and merges of a tokenizer file, and the words encoded so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *added.values()])
        self.bytes = [b""] * self.size
        for token, i in vocab.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        self.added = {token: np.array([i], "<u4").tobytes() for token, i in added.items()}
        for token, i in added.items():
            self.bytes[i] = token.encode()
        self.first = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.split = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self.words = regex.compile(WORDS)
        self.known: dict[str, bytes] = dict(self.added)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs; those that never merge, or lack a side (-1), get _NONE."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge rows of symbols (a power of two wide, -1 after the end) until no pair is left."""
        rows, width = symbols.shape
        nexts = np.tile(np.arange(1, width + 1), (rows, 1))
        before = nexts - 2
        tree = np.full((rows, 2 * width), _NONE)
        ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
        place = np.arange(width - 1)
        tree[:, width : 2 * width - 1] = np.where(ranks < _NONE, ranks * width + place, _NONE)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2],
                                                    tree[:, 2 * level + 1 : 4 * level : 2])

        def put(row: np.ndarray, leaf: np.ndarray, value: np.ndarray) -> None:
            node = leaf + width
            tree[row, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            gone = nexts[row, at]
            after, new = nexts[row, gone], self.made[rank]
            symbols[row, at], symbols[row, gone], nexts[row, at] = new, -1, after
            inner = after < width
            before[row[inner], after[inner]] = at[inner]
            put(row, gone, np.full(len(row), _NONE))
            right = np.where(inner, symbols[row, np.minimum(after, width - 1)], -1)
            rank = self._rank(new, right)
            put(row, at, np.where(rank < _NONE, rank * width + at, _NONE))
            has = before[row, at] >= 0
            back, place = row[has], before[row[has], at[has]]
            rank = self._rank(symbols[back, place], new[has])
            put(back, place, np.where(rank < _NONE, rank * width + place, _NONE))
            row = row[tree[row, 1] < _NONE]
        return symbols

    def learn(self, words: list[str]) -> None:
        """Encode words and remember them, those of like length together."""
        coded = [w.encode() for w in words]
        sizes = np.array([len(w) for w in coded])
        widths = np.array([1 << max(1, (int(n) - 1).bit_length()) for n in sizes], int)
        for width in np.unique(widths):
            group = np.flatnonzero(widths == width)
            for some in np.array_split(group, 1 + len(group) * int(width) // 200_000):
                if not len(some):
                    continue
                symbols = np.full((len(some), int(width)), -1, np.int64)
                inside = np.arange(width) < sizes[some][:, None]
                symbols[inside] = self.first[np.frombuffer(b"".join(coded[i] for i in some), np.uint8)]
                symbols = self._merge(symbols)
                kept = symbols >= 0
                ids = symbols[kept].astype("<u4").tobytes()
                ends = (4 * np.cumsum(kept.sum(1))).tolist()
                for i, start, end in zip(some.tolist(), [0, *ends], ends):
                    self.known[words[i]] = ids[start:end]

    def _words(self, text: str) -> list[str]:
        """The words of a text; added tokens stand for themselves and split it."""
        if not any(token in text for token in self.added):
            return self.words.findall(text)
        found, at = [], 0
        for token in self.split.finditer(text):
            found += [*self.words.findall(text[at : token.start()]), token[0]]
            at = token.end()
        return found + self.words.findall(text[at:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        New words of all the texts are encoded at once, which is faster than text by text.
        """
        if len(self.known) > REMEMBERED:
            self.known = dict(self.added)
        found = [self._words(text) for text in texts]
        self.learn(list(set().union(*found).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in found]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a tokenizer file, loaded once in each Python worker."""
    return Codec(path)


def encode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add token_ids (array of ints), replacing a column of this name. A null text has no tokens."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(tokenizer)
        for texts in batches:
            coded = [c for at in range(0, len(texts), 256)
                     for c in own.encode([t or "" for t in texts.slice(at, 256).to_pylist()])]
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(coded), "<i4")))

    return docs.withColumn("token_ids", ids(F.col(text)))


def decode(docs: DataFrame, tokenizer: str, token_ids: str = "token_ids") -> DataFrame:
    """Add decoded, the text of token_ids, replacing a column of this name. Null ids give an empty text."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(tokenizer)
        for lists in batches:
            # List by list: the ids of a whole batch as Python numbers would take hundreds of megabytes.
            ids = (x.values for x in lists)
            yield pa.array([own.decode(b"" if x is None else x.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
                            for x in ids], pa.string())

    return docs.withColumn("decoded", texts(F.col(token_ids)))


def round_trip(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Encode and decode each text in one pass and keep digests only.

    Adds n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (of the decoded text in UTF-8), replacing
    columns of these names. A null text counts as empty.
    """
    fields = ["n_tokens", "ids_sha256", "decoded_sha256"]

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(tokenizer)
        for texts in batches:
            out: list[tuple] = []
            for at in range(0, len(texts), 256):
                for ids in own.encode([t or "" for t in texts.slice(at, 256).to_pylist()]):
                    back = own.decode(ids).encode()
                    out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back).hexdigest()))
            columns = list(zip(*out)) or [[], [], []]
            yield pa.StructArray.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                fields)

    return with_fields(docs, fields, digests(F.col(text)))
