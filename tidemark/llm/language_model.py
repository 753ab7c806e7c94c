"""Language model scores from a trie of word pairs in Elias-Fano form.

The trie has two levels, split into shards by a word's hash. The first holds
every word of the training texts with its count; the second, for each word, the
words seen after it, be it once. Sorted hashes, running counts and pointers
to successors are monotone, so each is stored as Elias-Fano: low bits as they
are, high bits in unary. Probabilities are discounted, smoothed and quantised to
a byte. Executors map the shards into memory and look up whole batches at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.llm.columns import with_fields
from tidemark.llm.warc import _open_folder

END = np.uint64(0x5851F42D4C957F2D)
DISCOUNT = 0.75
#: Steps of a quantised probability for a factor of ten.
STEPS = 32
#: About so many different words and pairs go to a shard.
SHARD_ROWS = 1_000_000


class Monotone:
    """A non-decreasing sequence: 32 low bits of each value, and the rest in unary."""

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.high, self.low = high.view("<u8"), low.view("<u4")
        ones = np.bitwise_count(self.high).astype(np.int64)
        self.ones = np.append(0, np.cumsum(ones))
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    @staticmethod
    def pack(values: np.ndarray, shift: int) -> tuple[bytes, bytes]:
        """The unary and low parts; shift drops the lowest bits that 32 low and few high ones cannot hold."""
        values = values >> np.uint64(shift)
        upper = (values >> np.uint64(32)).astype(np.int64)
        bits = np.zeros((len(values) + int(upper.max(initial=0)) + 128) // 64 * 64, np.uint8)
        bits[upper + np.arange(len(values))] = 1
        return np.packbits(bits, bitorder="little").tobytes(), values.astype("<u4").tobytes()

    def _select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Where the k-th (from 0) one or zero stands in the unary part."""
        before = self.ones if ones else self.zeros
        word = np.searchsorted(before, k, side="right") - 1
        left = (k - before[word]).astype(np.int64)
        bits = self.high[np.minimum(word, len(self.high) - 1)]
        bits = bits if ones else ~bits
        at = np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            lower = np.bitwise_count((bits >> at.astype(np.uint64)) & np.uint64(2**width - 1)).astype(np.int64)
            skip = left >= lower
            left -= np.where(skip, lower, 0)
            at += np.where(skip, width, 0)
        return word * 64 + at

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at places i."""
        return (self._select(i, True) - i) << 32 | self.low[i].astype(np.int64)

    def bucket(self, upper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of values with these high bits, from the first up to the one after the last."""
        last = self.zeros[-1] - 1
        end = self._select(np.minimum(upper, last), False) - np.minimum(upper, last)
        start = np.where(upper > 0, self._select(np.clip(upper - 1, 0, last), False) - np.clip(upper - 1, 0, last), 0)
        return start, np.minimum(end, len(self.low))


def search(low: np.ndarray, start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in its own sorted range of low, or -1."""
    a, b = start.copy(), end.copy()
    for _ in range(int((end - start).max(initial=0)).bit_length()):
        middle = (a + b) // 2
        less = (a < b) & (low[np.minimum(middle, max(len(low) - 1, 0))] < wanted)
        a, b = np.where(less, middle + 1, a), np.where(less, b, middle)
    found = (a < end) & (low[np.minimum(a, max(len(low) - 1, 0))] == wanted) if len(low) else np.zeros(len(a), bool)
    return np.where(found, a, -1)


def _code(p: np.ndarray) -> bytes:
    return np.clip(np.round(-np.log10(np.maximum(p, 1e-9)) * STEPS), 0, 255).astype(np.uint8).tobytes()


class Shard:
    """One part of the trie, mapped from its file."""

    COLUMNS = ["words_high", "words_low", "counts_high", "counts_low", "successors_high", "successors_low",
               "next_words", "next_codes", "backoffs", "shift"]

    def __init__(self, source: fs.FileSystem, path: str):
        if isinstance(source, fs.LocalFileSystem):
            file = pa.memory_map(path)
        else:
            file = pa.BufferReader(source.open_input_file(path).read_buffer())
        table = pa.ipc.open_file(file).get_batch(0)
        parts = {c: np.frombuffer(table.column(c).buffers()[2], np.uint8)[: len(table.column(c)[0].as_buffer())]
                 if len(table.column(c)[0].as_buffer()) else np.zeros(0, np.uint8) for c in self.COLUMNS}
        self.words, self.counts, self.successors = (
            Monotone(parts[f"{x}_high"], parts[f"{x}_low"]) for x in ("words", "counts", "successors"))
        self.next_words, self.codes, self.backoffs = parts["next_words"].view("<u4"), parts["next_codes"], parts["backoffs"]
        self.shift = int(parts["shift"][0])

    @staticmethod
    def pack(words: pd.DataFrame, pairs: pd.DataFrame, bits: int) -> pa.RecordBatch:
        """words: hash and n; pairs: word, after (32 upper bits of hashes) and n. bits: of the shard's number."""
        hashed = words["hash"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashed)
        hashed, count = hashed[order] << np.uint64(bits), words["n"].to_numpy(np.int64)[order]
        shift = max(0, 32 - max(1, len(hashed)).bit_length())
        ids = (words["hash"].to_numpy(np.int64).view(np.uint64)[order] >> np.uint64(32)).astype(np.int64)
        first = pairs["word"].to_numpy(np.int64)
        after, n = pairs["after"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64)
        place = np.searchsorted(ids, first)
        known = (place < len(ids)) & (ids[np.minimum(place, len(ids) - 1)] == first)
        place, after, n = place[known], after[known], n[known]
        order = np.lexsort((after, place))
        place, after, n = place[order], after[order], n[order]
        share = (n - DISCOUNT) / np.maximum(count[place], n)
        rest = 1 - np.bincount(place, share, len(ids))
        pointers = np.append(0, np.cumsum(np.bincount(place, minlength=len(ids))))
        totals = np.append(0, np.cumsum(count))
        parts = [*Monotone.pack(hashed, shift), *Monotone.pack(totals.astype(np.uint64), 0),
                 *Monotone.pack(pointers.astype(np.uint64), 0), after.astype("<u4").tobytes(), _code(share), _code(rest), bytes([shift])]
        return pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in parts], Shard.COLUMNS)

    def find(self, hashed: np.ndarray) -> np.ndarray:
        """The places of words, by hashes without the shard's bits, or -1."""
        value = hashed >> np.uint64(self.shift)
        start, end = self.words.bucket((value >> np.uint64(32)).astype(np.int64))
        return search(self.words.low, start, end, value.astype(np.uint32))


def _sequence(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of all texts, an end after each text, and each token's text."""
    found = tokens.words(part, spaces=True)
    n = len(part)
    text = np.concatenate([found.text, np.arange(n)])
    order = np.argsort(text, kind="stable")
    return np.concatenate([found.hash, np.full(n, END)])[order], text[order]


def _counted(docs: DataFrame) -> DataFrame:
    """Counts of words and of pairs of words: key, pair and n. A pair's key joins the upper halves of two hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tokens.pieces(batch.column(0), max_bytes=1 << 21, max_rows=1 << 14):
                word, text = _sequence(part)
                half = word >> np.uint64(32)
                pairs = (half[:-1] << np.uint64(32) | half[1:])[text[:-1] == text[1:]]
                for pair, keys in ((False, word), (True, pairs)):
                    keys, n = np.unique(keys, return_counts=True)
                    for at in range(0, len(keys), 100_000):
                        some = keys[at : at + 100_000]
                        yield pa.RecordBatch.from_pydict({
                            "key": some.view(np.int64), "pair": np.full(len(some), pair), "n": n[at : at + 100_000].astype(np.int32)})

    return docs.select("text").mapInArrow(count, "key long, pair boolean, n int").groupBy("key", "pair").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Where the trie's shards are, the number of bits of a hash that name a shard, and the training totals."""

    folder: str
    bits: int
    tokens: int
    words: int


@lru_cache(maxsize=4096)
def _shard(folder: str, number: int) -> Shard | None:
    source, root = _open_folder(folder)
    path = f"{root}/shard-{number:06d}.arrow"
    return Shard(source, path) if source.get_file_info(path).type == fs.FileType.File else None


def train(docs: DataFrame, folder: str) -> LanguageModel:
    """Count the words and pairs of all texts and write the trie to a new folder that all executors can reach.

    Null texts count as empty: they hold only their end.
    """
    _counted(docs).write.parquet(f"{folder}/counts")
    counts = docs.sparkSession.read.parquet(f"{folder}/counts")
    total = counts.agg(F.coalesce(F.sum(F.when(~F.col("pair"), F.col("n"))), F.lit(0)),
                       F.count(F.when(~F.col("pair"), True)), F.count("*")).first()
    bits = max(1, (total[2] // SHARD_ROWS).bit_length())

    def store(rows: pd.DataFrame) -> pd.DataFrame:
        pair = rows["pair"].to_numpy(bool)
        keys = rows["key"].to_numpy(np.int64).view(np.uint64)
        words = pd.DataFrame({"hash": keys[~pair].view(np.int64), "n": rows["n"].to_numpy()[~pair]})
        pairs = pd.DataFrame({"word": (keys[pair] >> np.uint64(32)).astype(np.int64),
                              "after": (keys[pair] & np.uint64(2**32 - 1)).astype(np.int64), "n": rows["n"].to_numpy()[pair]})
        packed = Shard.pack(words, pairs, bits)
        target, root = _open_folder(folder)
        number, attempt = int(rows["shard"].iloc[0]), f"{root}/.{uuid.uuid4().hex}.tmp"
        with target.open_output_stream(attempt) as stream, pa.ipc.new_file(stream, packed.schema) as file:
            file.write_batch(packed)
        target.move(attempt, f"{root}/shard-{number:06d}.arrow")
        return pd.DataFrame({"shard": [number]})

    shard = F.shiftrightunsigned("key", 64 - bits)
    counts.withColumn("shard", shard).groupBy("shard").applyInPandas(store, "shard long").count()
    return LanguageModel(folder, bits, total[0], total[1])


def _scores(part: pa.Array, model: LanguageModel) -> np.ndarray:
    """Per text: tokens, known tokens, base score and score."""
    word, text = _sequence(part)
    unique, at = np.unique(word, return_inverse=True)
    number = (unique >> np.uint64(64 - model.bits)).astype(np.int64)
    count, rest = np.zeros(len(unique), np.int64), np.ones(len(unique))
    start, end = np.zeros(len(unique), np.int64), np.zeros(len(unique), np.int64)
    follows = np.append(False, text[1:] == text[:-1])
    before = np.append(0, at[:-1])
    paired = np.zeros(len(word))
    by_shard = np.argsort(number[before], kind="stable")
    edges = np.searchsorted(number[before][by_shard], np.arange(2**model.bits + 1))
    for shard in np.unique(number).tolist():
        trie = _shard(model.folder, shard)
        if trie is None:
            continue
        own = np.flatnonzero(number == shard)
        place = trie.find(unique[own] << np.uint64(model.bits))
        own, place = own[place >= 0], place[place >= 0]
        count[own] = trie.counts.get(place + 1) - trie.counts.get(place)
        start[own], end[own] = trie.successors.get(place), trie.successors.get(place + 1)
        rest[own] = 10.0 ** (-trie.backoffs[place].astype(float) / STEPS)
        here = by_shard[edges[shard] : edges[shard + 1]]
        here = here[follows[here] & (end[before[here]] > start[before[here]])]
        next_place = search(trie.next_words, start[before[here]], end[before[here]], (word[here] >> np.uint64(32)).astype(np.uint32))
        here, next_place = here[next_place >= 0], next_place[next_place >= 0]
        paired[here] = 10.0 ** (-trie.codes[next_place].astype(float) / STEPS)
    base = (count + 0.1) / (model.tokens + 0.1 * (model.words + 1))
    smooth = paired + np.where(follows, rest[before], 1.0) * base[at]
    n = len(part)
    return np.stack([np.bincount(text, minlength=n), np.bincount(text, count[at] > 0, n),
                     np.bincount(text, np.log10(base)[at], n), np.bincount(text, np.log10(np.minimum(smooth, 1)), n)], axis=1)


def score(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, base_score and score, replacing columns of these names.

    base_score is the log10 probability under word counts alone, score under the
    trie. A null text counts as empty and has one token, its end.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.concatenate([np.zeros((0, 4)), *(_scores(p, model) for p in tokens.pieces(texts, 1 << 21))])
            yield pa.StructArray.from_arrays(
                [*(pa.array(found[:, i].astype(np.int64)) for i in (0, 1)), *(pa.array(found[:, i]) for i in (2, 3))], names)

    return with_fields(docs, names, measure(F.col(text)))
