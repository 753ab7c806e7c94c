"""Periodic runs: stretches of a text that repeat the same few or many words over and over.

A run with period q is a longest stretch in which words q apart are the same.
Every run holds a Lyndon word of its period's length, which starts at one of its
words and ends before the next smaller suffix, under the order of the words or
the opposite one. So two candidates for each word are enough. A candidate is
extended in both directions with the longest common extensions that suffix trees
of the text and of its reversal give in constant time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.llm.columns import with_fields

_RUN = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]
_FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


class SuffixTree:
    """Ukkonen's suffix tree of whole numbers from 0, with the common extension of any two suffixes.

    Nodes are numbered from the root, 0. The leaves in the order of the tree's
    Euler tour are the sorted suffixes; the lowest common ancestor of two leaves
    is the shallowest node that the tour passes between them.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        text = [*symbols.tolist(), -1]
        factor, end = int(symbols.max(initial=0)) + 2, len(text)
        parent, start, stop, link, suffix = [0], [0], [0], [0], [-1]
        child: dict[int, int] = {}
        # The active point: a node, and a stretch of text below it; behind counts suffixes not yet in the tree.
        node = edge = length = behind = 0
        for i, symbol in enumerate(text):
            behind += 1
            unlinked = 0
            while behind:
                if not length:
                    edge = i
                key = node * factor + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(parent)
                    parent.append(node)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    at = start[below]
                    long = stop[below] - at
                    if length >= long:
                        edge += long
                        length -= long
                        node = below
                        continue
                    if text[at + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    middle = child[key] = len(parent)
                    parent.append(node)
                    start.append(at)
                    stop.append(at + length)
                    link.append(0)
                    suffix.append(-1)
                    start[below] = at + length
                    parent[below] = middle
                    child[middle * factor + text[at + length]] = below
                    child[middle * factor + symbol] = middle + 1
                    parent.append(middle)
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                start.append(i)
                stop.append(end)
                link.append(0)
                suffix.append(i - behind + 1)
                behind -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - behind + 1
        self.parent, self.suffix = np.array(parent), np.array(suffix)
        self.first = np.array(text)[start]
        self.depth = np.array(stop) - start
        up = self.parent
        while up.any():
            self.depth, up = self.depth + self.depth[up], up[up]
        self.rank, common = self._tour(self.first)
        self.common = [common]
        while 2 << (len(self.common) - 1) <= len(common):
            last, half = self.common[-1], 1 << (len(self.common) - 1)
            self.common.append(np.minimum(last[:-half], last[half:]))

    def _tour(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's place among the sorted ones, and the common depth of neighbours; order: of nodes' first symbols."""
        kids = np.lexsort((-order, self.parent))
        kids = kids[kids > 0]
        first = np.searchsorted(self.parent[kids], np.arange(len(order) + 1)).tolist()
        kids, waiting, tour = kids.tolist(), [0], []
        while waiting:
            node = waiting.pop()
            tour.append(node)
            if first[node] != first[node + 1]:
                waiting += kids[first[node] : first[node + 1]]
        tour = np.array(tour)
        leaves = np.flatnonzero(self.suffix[tour] >= 0)
        rank = np.empty(len(leaves), int)
        rank[self.suffix[tour[leaves]]] = np.arange(len(leaves))
        shallowest = np.minimum.reduceat(self.depth[self.parent[tour]], leaves[:-1] + 1) if len(leaves) > 1 else np.zeros(0, int)
        return rank, shallowest

    def opposite(self) -> np.ndarray:
        """Each suffix's place if greater symbols came first; the end of the text still comes before all."""
        return self._tour(np.where(self.first < 0, -self.size - self.first.max() - 1, -self.first))[0]

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from a and from b have in common, for arrays of different places."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.log2(high - low).astype(int)
        found = np.empty(len(a), int)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self.common[k][low[here]], self.common[k][high[here] - (1 << k)])
        return found


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix, where the next smaller one starts; the last entry, the end, is the smallest."""
    rank = rank.tolist()
    found = [0] * (len(rank) - 1)
    for i in range(len(rank) - 2, -1, -1):
        at, own = i + 1, rank[i]
        while rank[at] > own:
            at = found[at]
        found[i] = at
    return np.array(found, int)


def runs(symbols: np.ndarray, least: int, times: int) -> np.ndarray:
    """Rows of start, length and period: all runs of at least ``least`` symbols and ``times`` periods, by start."""
    n, tree, mirror = len(symbols), SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for rank in (tree.rank, tree.opposite()):
        root, end = np.arange(n), _next_smaller(rank)
        after, before = tree.extension(root, end), mirror.extension(n - root, n - end)
        long = end - root + after + before
        keep = long >= np.maximum(least, times * (end - root))
        found.append(np.stack([root - before, long, end - root], axis=1)[keep])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _stretches(words: np.ndarray, first: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """The text and range of disjoint stretches of words that hold all runs, with a word on each side.

    words are those of many texts, first[i] where text i starts. In a run of
    period q, every word but the last q comes again within q words.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(text * (int(words.max(initial=0)) + 1) + words, kind="stable")
    again = (words[order[1:]] == words[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    gap = np.full(len(words), len(words) + 1)
    gap[order[:-1][again]] = np.diff(order)[again]
    found, top = [], 1
    # Periods from over half of top up to top. A text's last word never comes again, so no stretch leaves its text.
    while top < 2 * int(np.bincount(text).max(initial=0)):
        far = np.append(-1, np.flatnonzero(gap > top))
        need = max(least - top, (times - 1) * (top // 2 + 1))
        held = np.flatnonzero(np.diff(far) > need)
        start, end = far[held], far[held + 1] + top + 1
        own = text[start + 1]
        found += zip(own.tolist(), np.maximum(start, first[own]).tolist(), np.minimum(end, first[own + 1]).tolist())
        top *= 2
    joined: list[tuple[int, int, int]] = []
    for own, a, b in sorted(found):
        if joined and joined[-1][0] == own and a < joined[-1][2]:
            joined[-1] = own, joined[-1][1], max(b, joined[-1][2])
        else:
            joined.append((own, a, b))
    return joined


def _search(texts: pa.Array, least: int, times: int) -> tuple[list, pa.Array]:
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    word, text = pc.list_flatten(split), pc.list_parent_indices(split)
    full = pc.greater(pc.binary_length(word), 0)
    word, text = word.filter(full), text.filter(full).to_numpy()
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    number = word.dictionary_encode().indices.to_numpy()
    found: list[list] = [[] for _ in texts]
    keep = np.ones(len(word), bool)
    for own, a, b in _stretches(number, first, least, times) if len(word) else ():
        symbols = np.unique(number[a:b], return_inverse=True)[1]
        for start, length, period in runs(symbols, least, times).tolist():
            start += a
            keep[start + period : start + length] = False
            found[own].append({"start": start - int(first[own]), "length": length, "period": period})
    offsets = np.searchsorted(text[keep], np.arange(len(texts) + 1))
    kept = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), word.filter(pa.array(keep)))
    return found, pc.binary_join(kept, pa.scalar(" ", pa.large_string()))


def find(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """docs with the periodic runs of each text, and the text with each run cut down to its first period.

    Words are what ASCII white space separates, numbered from 0. ``runs`` has
    start, length and smallest period (all in words) of every run of at least
    ``least`` words and ``times`` periods, by start, then period. ``collapsed``
    has the other words joined by one space. Null texts count as empty: no runs,
    an empty text. Columns with these names are replaced. Memory grows with the
    longest periodic stretch of one text.
    """

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        parts = [_search(part, least, times) for part in tokens.pieces(texts)]
        kind = pa.list_(pa.struct(_RUN))
        found = pa.array([r for runs, _ in parts for r in runs], kind)
        collapsed = pa.concat_arrays([c.cast(pa.string()) for _, c in parts]) if parts else pa.array([], pa.string())
        return pa.StructArray.from_arrays([found, collapsed], ["runs", "collapsed"])

    return with_fields(docs, ["runs", "collapsed"], search("text"))
