"""Benchmark decontamination by latent semantic retrieval.

Documents are cut into overlapping passages. Their TF-IDF vectors, over the
words of the benchmark that tell its items apart, are reduced by a
randomised singular value decomposition that runs over all passages. Passages
near a benchmark item in the latent space, or that hold enough of its weight
among other text, are candidates. A candidate counts if
enough of the item's words appear in it in order, or somewhat fewer together
with the item's end, which holds its answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import tokens

#: A passage starts at every so many words and holds twice the longest item's words, up to the next text.
STRIDE = 16
#: Items compared at once; a larger benchmark is taken in blocks.
BLOCK = 500
#: Words in more than this share of documents say little about an item.
COMMON = 0.05
#: So many of an item's rarest words count however common they are, and half of its words at least: an item that
#: leaked into many documents has made its own words common.
TELLING = 8
_LEAK = "array<struct<item_id:long,overlap:double>>"


def _common_order(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a bit for each word of a."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


class Vocabulary:
    """The benchmark's words and their places in vectors."""

    def __init__(self, items: list[str]):
        found = tokens.words(pa.array(items, pa.large_string()))
        self.words = np.unique(found.hash)
        self.items = [found.hash[a:b] for a, b in zip(found.first, found.first[1:])]
        # Most words of a text aren't in the vocabulary, and 20 bits of their hashes rule out nearly all of those.
        self.starts = np.zeros(1 << 20, bool)
        self.starts[self.words >> np.uint64(44)] = True

    def places(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are in the vocabulary, and their places."""
        known = np.flatnonzero(self.starts[hashed >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.words, hashed[known]), max(len(self.words) - 1, 0))
        same = self.words[at] == hashed[known]
        return known[same], at[same]


def _sum_by_row(rows: DataFrame, width: int, height: int) -> np.ndarray:
    """Element-wise sums of the arrays that tasks return for each row number: height x width."""
    total = np.zeros((height, width))
    # One row for each word of a block of items, whatever the size of the corpus.
    found = rows.groupBy("row").agg(*[F.sum(F.get("values", F.lit(i))).alias(f"v{i}") for i in range(width)]).toPandas()
    total[found["row"].to_numpy(int)] = found.drop(columns="row").to_numpy()
    return total


def _emit(total: np.ndarray) -> pa.RecordBatch:
    rows = np.flatnonzero(np.abs(total).sum(1))
    return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(list(total[rows]), pa.list_(pa.float64()))], ["row", "values"])


def _blocks(found: tokens.Words, vocabulary: Vocabulary, idf: np.ndarray, apart: int = 1):
    """Weighted vocabulary words, in order, and the block of STRIDE words that each is in.

    Blocks are numbered through all texts; at least apart numbers stay free between two texts.
    """
    known, place = vocabulary.places(found.hash)
    telling = idf[place] > 0
    known, place = known[telling], place[telling]
    base = np.append(0, np.cumsum(found.per_text() // STRIDE + 1 + apart))
    text = found.text[known]
    return base[text] + (known - found.first[text]) // STRIDE, place, known


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers starts; they are 0 or more."""
    return np.flatnonzero(np.diff(ordered, prepend=-1))


def _sums(rows: np.ndarray, place: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The sum of rows[place] for each run of places, which start at firsts.

    First words of all runs are added at once, then second ones, and so on: runs are short, and there are many.
    """
    counts = np.diff(np.append(firsts, len(place)))
    order = np.argsort(-counts, kind="stable")
    firsts, counts = firsts[order], counts[order]
    total = rows[place[firsts]]
    for i in range(1, counts.max(initial=0)):
        longer = np.searchsorted(-counts, -i)
        total[:longer] += rows[place[firsts[:longer] + i]]
    found = np.empty_like(total)
    found[order] = total
    return found


def leaks(docs: DataFrame, benchmark: DataFrame, near: float = 0.5, overlap: float = 0.7, rank: int = 64) -> DataFrame:
    """Add leaked: the benchmark items in each text and the share of their words found in order.

    benchmark has item_id and text; items of fewer than five words, and null
    ones, are left out. A text without a leak, a null one too, has an empty
    array. The benchmark itself is read into memory in blocks of BLOCK items.
    """
    items = [(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").filter(
        "item_id is not null and text is not null").distinct().orderBy("item_id", "text").toLocalIterator()]
    parts = [F.array().cast(_LEAK)]
    for at in range(0, len(items), BLOCK):
        parts.append(_leaks(docs, items[at : at + BLOCK], near, overlap, rank)(F.col("text")))
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "leaked"]
    return docs.select(*rest, F.concat(*parts).alias("leaked"))


def _leaks(docs: DataFrame, items: list[tuple], near: float, overlap: float, rank: int):
    vocabulary = Vocabulary([text for _, text in items])
    size = len(vocabulary.words)
    length = max([len(x) for x in vocabulary.items], default=0)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, 1))
        for batch in batches:
            for part in tokens.pieces(batch.column(0)):
                found = tokens.words(part)
                known, place = vocabulary.places(found.hash)
                total[:size, 0] += np.bincount(np.unique(found.text[known] * size + place) % size, minlength=size)
                total[size] += len(part)
        yield _emit(total)

    texts = docs.select("text")
    known = _sum_by_row(texts.mapInArrow(frequencies, "row long, values array<double>"), 1, size + 1)[:, 0]
    # A benchmark's own words stay telling in a small corpus, where each leak is a large share.
    telling = known[:size] <= max(COMMON * known[size], 20)
    for words in vocabulary.items:
        own = np.unique(np.searchsorted(vocabulary.words, words))
        telling[own[np.argsort(known[own], kind="stable")][: max(TELLING, (len(own) + 1) // 2)]] = True
    idf = np.where(telling, np.maximum(np.log((known[size] + 2) / (known[:size] + 1)), 0.1), 0)
    queries = np.zeros((len(items), size))
    for i, words in enumerate(vocabulary.items):
        np.add.at(queries[i], np.searchsorted(vocabulary.words, words), 1)
    queries = queries * idf
    weights = np.linalg.norm(queries, axis=1)
    queries /= np.maximum(weights[:, None], 1e-9)
    weighted = np.random.default_rng(5).normal(size=(size, rank)) * idf[:, None]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The passages' matrix, transposed and times itself, times random vectors."""
        total = np.zeros((size, rank))
        for batch in batches:
            for part in tokens.pieces(batch.column(0)):
                block, place, _ = _blocks(tokens.words(part), vocabulary, idf)
                if len(place):
                    firsts = _starts(block)
                    sums = _sums(weighted, place, firsts)
                    row = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(block))))
                    order = np.argsort(place, kind="stable")
                    firsts = _starts(place[order])
                    total[place[order][firsts]] += np.add.reduceat(sums[row[order]], firsts)
        total *= idf[:, None]
        yield _emit(total)

    ranged = _sum_by_row(texts.mapInArrow(gather, "row long, values array<double>"), rank, size)
    # The items' own directions join the corpus's, so that an item which leaked once is not lost among common topics.
    basis, values, _ = np.linalg.svd(np.hstack([ranged / max(np.abs(ranged).max(), 1e-9), queries.T]), full_matrices=False)
    basis = basis[:, values > 1e-6 * max(values.max(initial=0), 1e-9)].astype(np.float32)
    latent = (queries @ basis).astype(np.float32)
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    # What a word adds to the product of a passage's latent vector and each item's.
    adds = (basis * idf[:, None].astype(np.float32)) @ latent.T
    across = -(-length // STRIDE)
    weights = weights.astype(np.float32)
    words = [x.tolist() for x in vocabulary.items]
    ids = [i for i, _ in items]

    @F.arrow_udf(_LEAK)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64())]))
        for texts in batches:
            out: list[list[dict]] = []
            for part in tokens.pieces(texts):
                found = tokens.words(part)
                leaked: list[dict[int, float]] = [{} for _ in range(len(part))]
                block, place, word = _blocks(found, vocabulary, idf, across)
                if not len(block):
                    out += [[] for _ in leaked]
                    continue
                # A block's words are added up once for all the passages that it is in; the last row is for empty blocks.
                firsts = _starts(block)
                sums = np.append(_sums(adds, place, firsts), np.zeros((1, len(items)), np.float32), axis=0)
                row = np.full(block[-1] + across + 1, len(firsts))
                row[block[firsts]] = np.arange(len(firsts))
                # A passage holds the block that it is numbered by and those after it.
                back = np.arange(across)
                keep = (word - found.first[found.text[word]])[:, None] // STRIDE >= back
                passage = (block[:, None] - back)[keep]
                place, word = np.repeat(place, keep.sum(1)), np.repeat(word, keep.sum(1))
                order = np.argsort(passage * size + place)
                passage, place, word = passage[order], place[order], word[order]
                # Fewer than three telling words cannot make most of an item.
                counts = np.diff(np.append(_starts(passage), len(passage)))
                keep = np.repeat(counts >= 3, counts)
                passage, place, word = passage[keep], place[keep], word[keep]
                if not len(passage):
                    out += [[] for _ in leaked]
                    continue
                firsts = _starts(passage)
                # A word's repeats in a passage add up before they are squared.
                new = _starts(passage * size + place)
                weight = np.diff(np.append(new, len(passage))) * idf[place[new]]
                norm = np.sqrt(np.add.reduceat(weight**2, np.searchsorted(new, firsts))).astype(np.float32)
                begin, end = (f.reduceat(word, firsts) for f in (np.minimum, np.maximum))
                for at in range(0, len(firsts), 512):
                    numbers = passage[firsts[at : at + 512]]
                    alike = sums[row[numbers]]
                    for i in range(1, across):
                        alike += sums[row[numbers + i]]
                    # Beside a longer item, passages hold much more than a short one; that must not make them unlike it.
                    enough = near * np.maximum(np.minimum(norm[at : at + 512, None], weights), np.float32(1e-9))
                    for g, item in zip(*(x.tolist() for x in np.nonzero(alike >= enough))):
                        g += at
                        text = found.text[begin[g]]
                        if leaked[text].get(item, 0) >= 1:
                            continue
                        first = max(found.first[text], begin[g] - length)
                        last = min(found.first[text + 1], end[g] + length)
                        own = found.hash[first:last].tolist()
                        share = _common_order(words[item], own) / len(words[item])
                        answer = words[item][-5:]
                        told = share >= overlap - 0.2 and any(own[i : i + 5] == answer for i in range(len(own)))
                        if len(words[item]) >= 5 and (share >= overlap or told):
                            leaked[text][item] = max(share, leaked[text].get(item, 0))
                out += [[{"item_id": ids[i], "overlap": float(s)} for i, s in sorted(x.items())] for x in leaked]
            yield pa.array(out, kind)

    return search
