"""Repeated passages: near-duplicate stretches of text that documents share, found by compact windows.

For each of several hash functions, a text's shingles get min-hashes. A compact
window is a shingle with the stretch around it in which its hash is the least:
every passage inside that stretch which holds the shingle has this min-hash. A
Cartesian tree over the hashes gives these stretches; only those as long as a
passage count. Where windows of two functions overlap by a passage's length, the
passages in both have this pair of min-hashes. A document is compared, word by
word, with the first that has one of its pairs.

That first document may share only a part, such as a frequent line, and hide one
that has the whole passage. So stretches that it shares in part get new
min-hashes, of the shingles it lacks, by which the documents compared with it
meet again, until none do. A stretch inside a passage found with any earlier
document is settled. From the third time on, documents meet only where many
min-hashes agree: those that have a whole stretch in common always do, while a
large group of half alike texts falls apart instead of being compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.llm.columns import unused
from tidemark.session import work_dir

_SPANS = "array<struct<start:int,end:int>>"
_AGAIN = "array<struct<value:long,start:int,end:int>>"


def _minima(hashed: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that are the minimum of `least` shingles in a row: where the first such row starts, and their index."""
    n = len(hashed)
    if n < least:
        return (np.zeros(0, int),) * 2
    # The least of each row of `least` shingles and its place, by doubling; ties go to the left.
    mins, place_of, reach = hashed, np.arange(n), 1
    while reach < least:
        step = min(reach, least - reach)
        right = mins[step:] < mins[:-step]
        mins = np.where(right, mins[step:], mins[:-step])
        place_of = np.where(right, place_of[step:], place_of[:-step])
        reach += step
    starts = np.flatnonzero(text[: n - least + 1] == text[least - 1 :])
    nodes = place_of[starts]
    new = np.append(True, nodes[1:] != nodes[:-1])[: len(nodes)]
    return starts[new], nodes[new]


def _windows(hashed: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles that are the minimum of a stretch of at least `least` shingles of their text: index, start, end."""
    # A node of the tree whose stretch is long enough is the minimum of such a row; no other node cuts one off.
    nodes = _minima(hashed, text, least)[1]
    bounds = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1], [True]]))
    starts = bounds[np.searchsorted(bounds, nodes, side="right") - 1]
    ends = bounds[np.searchsorted(bounds, nodes, side="right")]
    left, right = starts.copy(), ends.copy()
    stack: list[int] = []
    values, owner, place = hashed[nodes].tolist(), starts.tolist(), nodes.tolist()
    for i, value in enumerate(values):
        while stack and (owner[stack[-1]] != owner[i] or values[stack[-1]] > value):
            top = stack.pop()
            if owner[top] == owner[i]:
                right[top] = place[i]
        if stack:
            left[i] = place[stack[-1]] + 1
        stack.append(i)
    return nodes, left, right


def _signatures(hashed: np.ndarray, text: np.ndarray, least: int, functions: int,
                passed: np.ndarray | None = None, joined: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and value of each stretch of `least` shingles that has other min-hashes than the one before it.

    Between them, where the next such stretch starts, in this text or a later one.

    Windows of `joined` hash functions are joined where they overlap by a whole
    stretch; the value names their min-hashes and the functions. Shingles
    that are passed over are a minimum only where there are no others; with them
    given, the minima are read off row by row, without the windows around them.
    """
    found = []
    for seed in tokens.mix(np.arange(1, functions + 1, dtype=np.uint64)):
        own = tokens.mix(hashed * (seed | np.uint64(1)))
        if passed is not None:
            own[passed] = np.uint64(2**64 - 1)
            first, nodes = _minima(own, text, least)
            found.append((first, own[nodes]))
            continue
        nodes, left, _ = _windows(own, text, least)
        # The first stretch of which this shingle is the minimum; the next window's first stretch ends the range.
        found.append((np.maximum(left, nodes - least + 1), own[nodes]))
    places, nexts, values = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, np.uint64)]
    for i in range(0, functions, joined):
        starts = np.unique(np.concatenate([at for at, _ in found[i : i + joined]]))
        value = np.full(len(starts), i, np.uint64)
        for at, minimum in found[i : i + joined]:
            value = tokens.mix(value) + minimum[np.searchsorted(at, starts, side="right") - 1]
        places.append(starts)
        nexts.append(np.append(starts[1:], len(hashed))[: len(starts)])
        values.append(tokens.mix(value))
    return np.concatenate(places), np.concatenate(nexts), np.concatenate(values)


def _lists(owner: np.ndarray, value: np.ndarray, rows: int) -> pa.ListArray:
    """The different values of each row."""
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (value[1:] != value[:-1]))[: len(owner)]
    owner, value = owner[new], value[new]
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=rows))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(value.view(np.int64)))


def windows(docs: DataFrame, words: int, k: int, functions: int) -> DataFrame:
    """What the compact windows of all documents say of their passages: doc_id and value, each once."""

    @F.arrow_udf("array<long>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            lists = []
            for part in tokens.pieces(texts):
                found = tokens.words(part)
                hashed, at = tokens.shingles(found, k)
                start, _, value = _signatures(hashed, found.text[at], max(1, words - k + 1), functions)
                lists.append(_lists(found.text[at][start], value, len(part)))
            yield pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64()))

    return docs.select("doc_id", F.explode(find(F.col("text"))).alias("value"))


@lru_cache(maxsize=64)
def _hashes(text: str, k: int) -> np.ndarray:
    """The different shingles of a text, remembered because many documents meet the same first one."""
    return np.unique(tokens.shingles(tokens.words(pa.array([text], pa.large_string())), k)[0])


@lru_cache(maxsize=2)
def _places(text: str, k: int) -> tuple[np.ndarray, ...]:
    """A text's shingles, their order by value, and the characters at which each starts and ends.

    Remembered because a long document meets many first ones in a row.
    """
    own = tokens.words(pa.array([text], pa.large_string()))
    mine, at = tokens.shingles(own, k)
    # Characters up to each byte: all bytes count but those that continue a character.
    chars = np.append(0, np.cumsum((own.data & 0xC0) != 0x80))
    order = np.argsort(mine)
    return mine, order, mine[order], chars[own.start[at]], chars[own.end[np.minimum(at + k, len(own.end)) - 1]]


def _shared(text: str, other: str, size: int, k: int, similarity: float) -> tuple[list[dict[str, int]], tuple[np.ndarray, ...]]:
    """Passages of the text, as character ranges, whose shingles the other text has as well.

    Also the stretches outside these passages that the other text has in part: all
    their shingles, which of them it has, the characters at which each starts and
    ends, and how many belong to each run of such stretches.
    """
    mine, order, ranked, starts, ends = _places(text, k)
    theirs, none = _hashes(other, k), (np.zeros(0, np.uint64), np.zeros(0, bool), *[np.zeros(0, int)] * 3)
    if len(mine) < size or not len(theirs):
        return [], none
    # The shorter text's shingles are looked up in the longer one's.
    if len(theirs) < len(mine):
        hit = np.zeros(len(mine), bool)
        hit[order[_ranges(np.searchsorted(ranked, theirs), np.searchsorted(ranked, theirs, "right"))]] = True
    else:
        hit = theirs[np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)] == mine
    # Stretches as long as the shortest passage, shared at both ends and mostly in between; those that meet are one.
    sums = np.append(0, np.cumsum(hit))
    held = sums[size:] - sums[:-size]
    good = np.flatnonzero(hit[: len(hit) - size + 1] & hit[size - 1 :] & (held >= similarity * size))
    new = np.diff(good) > size
    first, last = good[np.append(True, new)[: len(good)]], good[np.append(new, True)[: len(good)]]
    unsettled = (held > 0) & (held < size)
    unsettled[_ranges(first, last + 1)] = False
    partly, rest = np.flatnonzero(unsettled), none
    if len(partly):
        new = np.diff(partly) > 1
        low, high = partly[np.append(True, new)], partly[np.append(new, True)] + size
        index = _ranges(low, high)
        rest = mine[index], hit[index], starts[index], ends[index], high - low
    return [{"start": a, "end": b} for a, b in zip(starts[first].tolist(), ends[last + size - 1].tolist())], rest


def _compare(texts: pa.Array, others: pa.Array, words: int, k: int, similarity: float, functions: int, joined: int = 2) -> pa.StructArray:
    """For each text the spans it shares with the other one, and again: new values of what it shares in part, and where."""
    size, at, spans, again = max(1, words - k + 1), 0, [], []
    for part in tokens.pieces(texts):
        found = [_shared(x.as_py(), y.as_py(), size, k, similarity) for x, y in zip(part, others.slice(at, len(part)))]
        at += len(part)
        spans += [x for x, _ in found]
        hashed, hit, starts, ends, runs = (np.concatenate(x) for x in zip(*[rest for _, rest in found]))
        # Each run of stretches is hashed like a text of its own, those of many texts at once.
        run = np.repeat(np.arange(len(runs)), runs)
        start, following, value = _signatures(hashed, run, size, functions, hit, joined)
        # A value holds for all stretches up to the next one's first, or to the end of its run.
        last = np.minimum(following + size - 2, np.cumsum(runs)[run[start]] - 1)
        owner = np.repeat(np.arange(len(part)), [len(rest[0]) for _, rest in found])[start]
        order = np.argsort(owner, kind="stable")
        offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(part)))).astype(np.int32)
        rows = [pa.array(value[order].view(np.int64)), *(pa.array(x[order].astype(np.int32)) for x in (starts[start], ends[last]))]
        again.append(pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(rows, ["value", "start", "end"])))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    places = pa.list_(pa.struct([("value", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.StructArray.from_arrays(
        [pa.array(spans, kind), pa.concat_arrays(again) if again else pa.array([], places)], ["spans", "again"])


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each low up to its high, one range after the other."""
    sizes = high - low
    return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)


def _with_first(pairs: DataFrame, texts: DataFrame, most: int = 1000) -> DataFrame:
    """Pairs with first_text, the text of their first document; one that more than `most` others have goes to several tasks."""
    parts = pairs.groupBy("first_doc_id").agg(F.ceil(F.count("*") / most).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0)).cast("long")
    firsts = texts.toDF("first_doc_id", "first_text").join(parts, "first_doc_id").select(
        "first_doc_id", "first_text", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return pairs.join(parts.filter("parts > 1"), "first_doc_id", "left").withColumn("part", part).join(
        firsts, ["first_doc_id", "part"]).select("doc_id", "first_doc_id", "first_text")


def find(docs: DataFrame, words: int = 50, similarity: float = 0.8, k: int = 5, functions: int = 6) -> DataFrame:
    """Passages of at least `words` words that an earlier document has too: doc_id, first_doc_id and spans.

    docs has doc_id and text. first_doc_id is smaller than doc_id; spans are
    ranges of characters in doc_id's text, from start up to end, made of stretches
    of `words` words at least `similarity` of whose shingles the first document holds. A passage that several
    earlier documents have is linked to one of them at least, not to each. Null texts and rows
    without an id have no passages. Repeated ids give repeated rows at most.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    found = windows(docs, words, k, functions)

    @F.arrow_udf(f"spans {_SPANS}, again {_AGAIN}")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return _compare(a, b, words, k, similarity, functions)

    @F.arrow_udf(f"spans {_SPANS}, again {_AGAIN}")
    def compare_again(a: pa.Array, b: pa.Array) -> pa.Array:
        return _compare(a, b, words, k, similarity, 2 * functions, 2 * functions)

    compared = met = None
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows of a value pass in order of their document and only carry the first one along.
    earlier = Window.partitionBy("value").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    while True:
        pairs = found.withColumn("first_doc_id", F.first("doc_id").over(earlier)).filter(
            "first_doc_id < doc_id").select("doc_id", "first_doc_id").distinct()
        if compared is not None:
            pairs = pairs.join(compared.select("doc_id", "first_doc_id"), ["doc_id", "first_doc_id"], "left_anti")
        # Stored, so that Spark knows their size: where pairs are few, it moves no other texts.
        path = work_dir(spark, "pairs")
        pairs.write.parquet(path)
        pairs = spark.read.parquet(path)
        if compared is not None and pairs.isEmpty():
            met.unpersist()
            return compared.select("doc_id", "first_doc_id", "spans").filter(F.size("spans") > 0)
        if met is None:
            # No other documents meet in a later turn. Dealt out and sorted by id once, they need not move again.
            ids = pairs.select("doc_id").union(pairs.select("first_doc_id")).distinct()
            met = docs.repartition(tasks, "doc_id").join(ids, "doc_id", "left_semi").sortWithinPartitions("doc_id").persist()
        path = work_dir(spark, "compared")
        # Last by doc_id, in its order: a document is read once for all the first ones that it is compared with.
        _with_first(pairs, met).join(met.hint("merge"), "doc_id").select(
            "doc_id", "first_doc_id", (compare if compared is None else compare_again)("text", "first_text").alias("c")).select(
            "doc_id", "first_doc_id", "c.*").write.parquet(path)
        new = spark.read.parquet(path)
        compared = new if compared is None else compared.unionByName(new)
        settled = compared.filter(F.size("spans") > 0).groupBy("doc_id").agg(F.flatten(F.collect_set("spans")).alias("settled"))
        inside = F.exists("settled", lambda s: (s["start"] <= F.col("start")) & (F.col("end") <= s["end"]))
        found = new.select("doc_id", "first_doc_id", F.inline("again")).join(settled, "doc_id", "left").filter(
            ~F.coalesce(inside, F.lit(False))).select("doc_id", F.xxhash64("first_doc_id", "value").alias("value"))


def remove(docs: DataFrame, found: DataFrame) -> DataFrame:
    """docs with the found spans cut out of their text; every document stays, if only with an empty text.

    A cut leaves one space. n_chars, if there, counts the remaining characters.
    """
    key, spans = unused(docs, "cut_id"), unused(docs, "cut_spans")
    cuts = found.groupBy(F.col("doc_id").alias(key)).agg(F.flatten(F.collect_list("spans")).alias(spans))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, ranges in zip(texts.to_pylist(), spans.to_pylist()):
            if text and ranges:
                kept, at = [], 0
                for start, end in sorted((r["start"], r["end"]) for r in ranges):
                    if start > at:
                        kept.append(text[at:start].strip())
                    at = max(at, end)
                text = " ".join(x for x in [*kept, text[at:].strip()] if x)
            out.append(text)
        return pa.array(out, pa.string())

    left = docs.join(cuts, docs["doc_id"] == cuts[key], "left").withColumn("text", cut("text", spans))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast("long"))
    return left.select(*[F.col(f"`{c}`") for c in docs.columns])
