"""Toxicity scores from a learned lexicon, matched with spelling mistakes and read in context.

The lexicon holds words and word stems far more frequent in toxic texts. Its
trie is intersected with Levenshtein automata of distance one, which gives one
table of states; all words of a batch run through it together. A match inside
quotation marks, or near a verb of reporting, counts apart from a direct one.
Words that are common in harmless texts are no misspellings. A logistic regression turns the counts of a text into its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import tokens

#: Words that report what someone else said, in English, German, French and Spanish.
REPORTING = ["said", "says", "wrote", "quoted", "called", "according", "sagte", "schrieb", "laut", "zitat",
             "dit", "écrit", "selon", "dijo", "escribió", "según"]
#: Words on each side of a match in which a reporting word makes it a report.
CONTEXT = 5
#: Shorter words match only as they are spelt.
SHORTEST_MISSPELT = 5
STEMS = (4, 5, 6)


class Automaton:
    """The lexicon's trie intersected with Levenshtein automata, as one table: states by byte classes.

    Entries ending in `*` are stems: any word that starts so matches. Other
    entries match whole words, with one letter added, left out or changed if
    they are long enough.
    """

    EXACT, MISSPELT = 2, 1

    def __init__(self, entries: list[str]):
        children: list[dict[int, int]] = [{}]
        ends: list[str] = [""]
        roots = [0]
        for strict in (False, True):
            if strict:
                roots.append(len(children))
                children.append({})
                ends.append("")
            for entry in entries:
                word = entry.rstrip("*").encode()
                if (entry.endswith("*") or len(word) < SHORTEST_MISSPELT) != strict:
                    continue
                node = roots[-1]
                for byte in word:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                        ends.append("")
                    node = children[node][byte]
                ends[node] = "*" if entry.endswith("*") else ends[node] or "$"
        strict_from = roots[1]
        alphabet = sorted({b for c in children for b in c})
        self.byte_class = np.zeros(256, np.int64)
        self.byte_class[alphabet] = np.arange(1, len(alphabet) + 1)

        def follow(state: frozenset, byte: int) -> frozenset:
            out = set()
            for node, edits in state:
                if ends[node] == "*":
                    return frozenset([(node, 0)])
                if byte in children[node]:
                    out.add((children[node][byte], edits))
                if edits == 0 and node < strict_from:
                    out.add((node, 1))
                    for child in children[node].values():
                        out.add((child, 1))
                        if byte in children[child]:
                            out.add((children[child][byte], 1))
            return frozenset(x for x in out if x[1] == 0 or (x[0], 0) not in out)

        def accepts(state: frozenset) -> int:
            if any(ends[node] and edits == 0 for node, edits in state):
                return self.EXACT
            near = any(ends[node] or edits == 0 and node < strict_from and any(ends[c] for c in children[node].values())
                       for node, edits in state)
            return self.MISSPELT * near

        start = frozenset((r, 0) for r in roots)
        number, todo, rows = {frozenset(): 0, start: 1}, [start], [[0] * (len(alphabet) + 1)]
        while todo:
            row = []
            state = todo.pop(0)
            for byte in (-1, *alphabet):
                target = follow(state, byte)
                if target not in number:
                    number[target] = len(number)
                    todo.append(target)
                row.append(number[target])
            rows.append(row)
        self.table = np.array(rows, np.int32)
        self.accept = np.array([accepts(s) for s in number], np.int8)

    def match(self, words: tokens.Words) -> np.ndarray:
        """For each word EXACT, MISSPELT or 0."""
        state = np.ones(len(words.start), np.int32)
        live, at = np.arange(len(state)), words.start.copy()
        while len(live):
            state[live] = self.table[state[live], self.byte_class[words.data[at]]]
            at += 1
            on = (state[live] != 0) & (at < words.end[live])
            live, at = live[on], at[on]
        return self.accept[state]


def _quotes(words: tokens.Words) -> np.ndarray:
    """Whether each word stands between quotation marks of its text."""
    data = words.data
    marks = np.zeros(len(data) + 1, np.int64)
    marks[1:] = data == 0x22
    for lead, middle, lasts in ((0xE2, 0x80, (0x9C, 0x9D, 0x9E)),):
        at = np.flatnonzero(data[:-2] == lead)
        marks[at[(data[at + 1] == middle) & np.isin(data[at + 2], lasts)] + 1] = 1
    at = np.flatnonzero(data[:-1] == 0xC2)
    marks[at[np.isin(data[at + 1], (0xAB, 0xBB))] + 1] = 1
    marks = np.cumsum(marks)
    start, end = words.offsets[words.text], words.offsets[words.text + 1]
    return ((marks[words.start] - marks[start]) % 2 == 1) & (marks[end] > marks[words.end])


def features(texts: pa.Array, automaton: Automaton, ordinary: np.ndarray) -> np.ndarray:
    """Per text: logarithms of the counts of direct and reported matches, of the misspelt ones among them, and of the share.

    ordinary has the hashes of words that are spelt as they should be, though they look like an entry.
    """
    out = []
    reporting = tokens.words(pa.array([" ".join(REPORTING)])).hash
    for part in tokens.pieces(texts):
        words = tokens.words(part)
        hit = automaton.match(words)
        at = np.flatnonzero(hit)
        at = at[(hit[at] == Automaton.EXACT) | ~np.isin(words.hash[at], ordinary)]
        told = _quotes(words)[at]
        for step in range(-CONTEXT, CONTEXT + 1):
            near = np.clip(at + step, 0, max(len(hit) - 1, 0))
            told |= np.isin(words.hash[near], reporting) & (words.text[near] == words.text[at])
        kind = 2 * (hit[at] == Automaton.MISSPELT) + told
        counts = np.bincount(words.text[at] * 4 + kind, minlength=4 * len(part)).reshape(-1, 4)
        # Where nothing else is learned, a misspelt match weighs as much as an exact one.
        counts[:, :2] += counts[:, 2:]
        share = counts[:, :1] / np.maximum(words.per_text(), 20)[:, None]
        out.append(np.hstack([np.log1p(counts), np.log1p(100 * share), np.ones((len(part), 1))]))
    return np.concatenate(out) if out else np.zeros((0, 6))


@dataclass
class ToxicityModel:
    """The lexicon's automaton and the weights of the features."""

    entries: list[str]
    automaton: Automaton
    ordinary: np.ndarray
    weights: np.ndarray


def _lexicon(rows: DataFrame, size: int) -> list[str]:
    """Words and stems in at least one of 200 toxic texts and 20 times as frequent there as elsewhere.

    At most `size` of them differ in more than their endings. Beside a stem stand
    its whole words that are long enough to match misspelt.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,})")))
    stems = F.flatten(F.transform(words, lambda w: F.filter(
        F.array(w, *[F.when(F.length(w) >= n, F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS]),
        lambda x: x.isNotNull())))
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    found = (rows.select("toxic", F.explode(F.array_distinct(stems)).alias("entry"))
             .groupBy("entry").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
             .filter((F.col("bad") >= max(3, bad / 200))
                     & (F.col("bad") * max(good, 1) >= 20 * (F.col("good") + 0.5) * max(bad, 1)))
             .orderBy(F.desc("bad"), F.desc(F.length("entry")), "entry").limit(20 * size).collect())
    chosen: list[str] = []
    for entry in (r["entry"] for r in found):
        stem = entry.rstrip("*")
        # A longer or shorter form of a chosen entry adds nothing to what matches exactly.
        if len(chosen) < size and not any(stem.startswith(c.rstrip("*")) or c.startswith(stem) for c in chosen):
            chosen.append(entry)
    stems = tuple(c.rstrip("*") for c in chosen)
    return chosen + [w for w in (r["entry"] for r in found) if w not in chosen and not w.endswith("*")
                     and len(w.encode()) >= SHORTEST_MISSPELT and w.startswith(stems)]


def _ordinary(rows: DataFrame, automaton: Automaton) -> np.ndarray:
    """Hashes of words in two harmless texts or more that look like misspelt entries."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tokens.pieces(batch.column("text")):
                words = tokens.words(part)
                at = np.flatnonzero(automaton.match(words) == Automaton.MISSPELT)
                found = np.unique(np.stack([words.text[at], words.hash[at].view(np.int64)]), axis=1)[1]
                yield pa.RecordBatch.from_arrays([pa.array(found)], ["word"])

    found = rows.filter("toxic = 0").select("text").mapInArrow(near, "word long").groupBy("word").count().filter("count > 1")
    return found.select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64)


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)),
                               x.T @ (weight * (p - y)) + 0.1 * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, sample: int = 10_000, lexicon: int = 200) -> ToxicityModel:
    """Learn from about `sample` labelled texts of each class, chosen by a hash of their id.

    labels has doc_id and toxic (0 or 1; null rows do not count). The lexicon
    holds at most `lexicon` entries and the whole words of its stems. Without a label, every score is one half.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for value, count in sizes.items():
        share = F.when(F.col("toxic") == value, sample / count).otherwise(share)
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # The sample's bound is the bound of what is sent to every executor: ids and labels, a few hundred KB.
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic").checkpoint()
    entries = _lexicon(rows, lexicon)
    automaton = Automaton(entries)
    ordinary = _ordinary(rows, automaton)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch.column("text"), automaton, ordinary)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(list(found), pa.list_(pa.float64()))], ["toxic", "features"])

    fitted = rows.mapInArrow(measure, "toxic int, features array<double>").toPandas()
    if not len(fitted):
        return ToxicityModel(entries, automaton, ordinary, np.zeros(6))
    y = fitted["toxic"].to_numpy(float)
    # Each class weighs as much as it has labels, however many of them were chosen.
    weight = np.where(y == 1, sizes.get(1, 0) / max((y == 1).sum(), 1), sizes.get(0, 0) / max((y == 0).sum(), 1))
    return ToxicityModel(entries, automaton, ordinary, _fit(np.stack(fitted["features"]), y, weight / weight.mean()))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add score (0 to 1), replacing a column of this name. A null text counts as empty."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(1 / (1 + np.exp(-np.clip(features(texts, model.automaton, model.ordinary) @ model.weights, -30, 30))))

    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "score"]
    return docs.select(*rest, scores(F.col(text)).alias("score"))
