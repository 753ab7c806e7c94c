"""Phrases whose words come together far more often than their parts would by chance.

A shard of texts becomes a count transducer: an acyclic automaton that reads a
language and the words from some place in a text on, and whose weights say how
often they occur. It is built from the shard's sorted n-grams. Transducers are
cut at the same n-grams everywhere, so those of one prefix range can be united
on their own, their weights summed. The weight of a prefix, summed over all that
it leads to, is the count of that phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.session import work_dir

#: About how many words of text make up a shard, and a prefix range.
SHARD = RANGE = 1 << 21
#: N-grams that the driver gets to cut prefix ranges of like size.
SAMPLE = 100_000
_BREAK = np.arange(256, dtype=np.uint8)
_BREAK[[*b".,;:!?\n\v\f\r"]] = 10


def _words(texts: pa.Array) -> tuple[tokens.Words, np.ndarray]:
    """The words of texts and the piece of text that each lies in; pieces end at punctuation and line ends."""
    data, offsets = tokens.raw(texts)
    marked = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.tobytes()), pa.py_buffer(_BREAK[data].tobytes()))
    found = tokens.words(marked, spaces=True)
    return found, np.append(0, np.cumsum(found.data == 10))[found.start] + found.text


def _shards(batches: Iterator[pa.RecordBatch], take: Callable) -> Iterator[list]:
    """What take(texts, languages) returns for slices of whole texts, gathered up to SHARD words."""
    held, size = [], 0
    for batch in batches:
        at = 0
        for part in tokens.pieces(batch.column("text"), max_bytes=1 << 20):
            held.append(take(part, batch.column("language").slice(at, len(part)).to_numpy()))
            at, size = at + len(part), size + len(held[-1][0])
            if size >= SHARD:
                yield held
                held, size = [], 0
    if size:
        yield held


def _joined(held: list) -> list[np.ndarray]:
    """The columns of all slices, each in one array. Empties held on the way, so that no column is in memory twice for long."""
    columns = [list(c) for c in zip(*held)]
    held.clear()
    return [np.concatenate(columns.pop(0)) for _ in range(len(columns))]


def word_counts(texts: DataFrame) -> DataFrame:
    """language, word, hash and n of every word; texts has text and language (a hash)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def take(part: pa.Array, language: np.ndarray) -> tuple:
            found, _ = _words(part)
            spoken, language = np.unique(language, return_inverse=True)
            kinds, at, kind = np.unique(found.hash, return_index=True, return_inverse=True)
            pair, n = np.unique(language[found.text] * len(kinds) + kind, return_counts=True)
            data = found.data.tobytes()
            names = np.array([data[a:b] for a, b in zip(found.start[at].tolist(), found.end[at].tolist())], object)
            return kinds[pair % max(1, len(kinds))], spoken[pair // max(1, len(kinds))], names[pair % max(1, len(kinds))], n

        for held in _shards(batches, take):
            hashes, language, names, n = _joined(held)
            order = np.lexsort((hashes, language))
            new = np.flatnonzero(np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(language[order]) != 0)))
            first = order[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(language[first]), pa.array(hashes[first].view(np.int64)),
                 pa.array(names[first], pa.binary()).cast(pa.string()), pa.array(np.add.reduceat(n[order], new))],
                ["language", "hash", "word", "n"])

    found = texts.mapInArrow(count, "language long, hash long, word string, n long")
    return found.groupBy("language", "hash").agg(F.min("word").alias("word"), F.sum("n").alias("n"))


def _sorted(columns: list[np.ndarray], weight: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Different rows of the columns in order, with summed weights (without any: how often each occurs).

    All columns but the first hold at most 31 bits. Empties the list of columns, to free each once it is in order.
    """
    keys = [columns[0]]
    for i in range(1, len(columns), 2):
        keys.append(columns[i].astype(np.int64) << 31 | (columns[i + 1] if i + 1 < len(columns) else 0))
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    while keys:
        key = keys.pop()[order]
        new[1:] |= key[1:] != key[:-1]
    del key
    new = np.flatnonzero(new)
    if weight is None:
        weight = np.diff(np.append(new, len(order)))
    elif len(new):
        weight = np.add.reduceat(weight[order], new)
    order = order[new]
    return [columns.pop(0)[order] for _ in range(len(columns))], weight


def _starts(columns: list[np.ndarray]) -> list[np.ndarray]:
    """For each number of leading columns, the sorted rows at which these change."""
    new, found = np.arange(len(columns[0])) == 0, []
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
        found.append(np.flatnonzero(new))
    return found


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each first on, as many as its size, one range after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def transducer(columns: list[np.ndarray], weight: np.ndarray) -> list[np.ndarray]:
    """The automaton of sorted n-grams: per level, the number of arcs of each state, their labels and targets.

    States of a level whose only arc is the same are one state. Targets of the last level are weights.
    """
    starts, levels, target = _starts(columns), [], weight
    for level in reversed(range(len(columns))):
        label = columns[level][starts[level]].astype(np.int64)
        begin = np.searchsorted(starts[level], starts[level - 1]) if level else np.zeros(1, int)
        arcs = np.diff(np.append(begin, len(label)))
        shape = np.where(arcs == 1, label[begin] << 32 | target[begin], -1 - np.arange(len(begin))) if level else begin
        _, one, state = np.unique(shape, return_index=True, return_inverse=True)
        kept = _ranges(begin[one], arcs[one])
        levels = [arcs[one], label[kept], target[kept], *levels]
        target = state
    return levels


def ngrams(levels: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted n-grams that a transducer reads, column by column, and their weights."""
    state, columns = np.zeros(1, int), []
    for arcs, label, target in zip(levels[::3], levels[1::3], levels[2::3]):
        size = arcs[state]
        at = _ranges((np.cumsum(arcs) - arcs)[state], size)
        columns = [np.repeat(c, size) for c in columns] + [label[at] if not columns else label[at].astype(np.int32)]
        state = target[at]
    return columns, state


def _packed(levels: list[np.ndarray]) -> tuple[int, bytes]:
    """The size of the arrays' bytes, without leading zeros and like bytes side by side, and these compressed."""
    planes, shape = [], []
    for a in levels:
        width = 8 if a.min(initial=0) < 0 else max(1, (int(a.max(initial=0)).bit_length() + 7) // 8)
        shape += [len(a), width]
        planes.append(np.ascontiguousarray(a, "<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())
    data = b"".join([np.array(shape, "<i8").tobytes(), *planes])
    return len(data), pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(size: int, data: bytes, arrays: int) -> list[np.ndarray]:
    data = np.frombuffer(pa.decompress(data, size, codec="zstd"), np.uint8)
    at, levels = 16 * arrays, []
    for length, width in data[:at].view("<i8").reshape(-1, 2).tolist():
        a = np.zeros((length, 8), np.uint8)
        a[:, :width] = data[at : at + length * width].reshape(width, length).T
        levels.append(a.view("<i8")[:, 0])
        at += length * width
    return levels


def _place(columns: list[np.ndarray], row: list[int]) -> int:
    """Where a row belongs among sorted rows."""
    low, high = 0, len(columns[0])
    for column, value in zip(columns, row):
        part = column[low:high]
        low, high = low + int(np.searchsorted(part, value)), low + int(np.searchsorted(part, value, "right"))
    return low


def phrase_counts(texts: DataFrame, frequent: np.ndarray, total: int, words: int, min_count: int) -> DataFrame:
    """language, phrase (hashes of 1 to ``words`` words) and n of all phrases that occur min_count times.

    frequent has the sorted hashes of all words that do, total is the number of words in texts.
    """

    def take(part: pa.Array, language: np.ndarray) -> list[np.ndarray]:
        """Language and following words from each frequent word on; 0 from where the piece ends or a rare word comes."""
        found, piece = _words(part)
        hashes = found.hash.view(np.int64)
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        number = np.where(frequent[at] == hashes, at + 1, 0).astype(np.int32)
        columns = [language[found.text], number]
        for k in range(1, words):
            follows = np.zeros(len(number), np.int32)
            same = (piece[k:] == piece[:-k]) & (columns[-1][:-k] > 0)
            follows[:-k][same] = number[k:][same]
            columns.append(follows)
        return [c[number > 0] for c in columns]

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _shards(batches, take):
            columns = [np.concatenate(c)[::step].astype(np.int64) for c in zip(*held)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f"c{i}" for i in range(words + 1)])

    # Every text of a share of them, and every so manieth word in it.
    share = min(1.0, max(0.01, 20 * SAMPLE / total))
    step = max(1, int(total * share / SAMPLE))
    some = texts.sample(share, 1).mapInArrow(sampled, ", ".join(f"c{i} long" for i in range(words + 1))).toArrow()
    some, weight = _sorted([c.to_numpy() for c in some.columns])
    parts = -(-total // RANGE)
    at = np.searchsorted(np.cumsum(weight), np.arange(1, parts) * weight.sum() / parts) if len(weight) else np.zeros(0, int)
    cuts = np.stack([c[np.unique(at)] for c in some], axis=1).tolist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _shards(batches, take):
            columns, weight = _sorted(_joined(held))
            edges = [0, *(_place(columns, c) for c in cuts), len(weight)]
            rows = [(i, *_packed(transducer([c[a:b] for c in columns], weight[a:b])))
                    for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(
                zip(*rows) if rows else [[]] * 3, [pa.int32(), pa.int64(), pa.binary()])], ["part", "size", "automaton"])

    def unite(shards: pa.Table) -> pa.Table:
        read = (ngrams(_unpacked(s.as_py(), d.as_py(), 3 * words + 3)) for s, d in zip(shards["size"], shards["automaton"]))
        *columns, weight = _joined([[*c, w] for c, w in read])
        columns, weight = _sorted(columns, weight)
        found = []
        for size, start in enumerate(_starts(columns)[1:], 1):
            n = np.add.reduceat(weight, start)
            keep = n >= min_count
            # The first and last phrase may go on in other ranges.
            keep[[0, -1]] = True
            keep &= columns[size][start] > 0
            start = start[keep]
            phrase = frequent[np.stack([c[start] for c in columns[1 : size + 1]], axis=1) - 1]
            phrase = pa.ListArray.from_arrays(pa.array(np.arange(len(start) + 1) * size, pa.int32()), pa.array(phrase.ravel()))
            found.append(pa.table({"language": columns[0][start], "phrase": phrase, "n": n[keep]}))
        return pa.concat_tables(found)

    pieces = texts.mapInArrow(count, "part int, size long, automaton binary")
    found = pieces.groupBy("part").applyInArrow(unite, "language long, phrase array<long>, n long")
    return found.groupBy("language", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def mine(docs: DataFrame, words: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    docs has text (null: empty) and lang (null: ``und``). Texts are cut into
    pieces at .,;:!? and line ends, pieces into words at spaces and tabs; A-Z count
    as small letters. A phrase has 2 to ``words`` words and occurs a times, at
    least ``min_count``. Cut in two, with parts that occur l and r times among n
    words, it scores floor(1000 * a * n / (l * r)); its weakest cut counts (the
    first of equal ones). A phrase that only occurs inside one longer phrase is
    left out. Ranked by score, then a, then phrase, up to ``top`` for a language.
    All counts are exact, but words are told apart by 64-bit hashes. Every worker
    holds 8 bytes for each word that occurs min_count times.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select("text", F.xxhash64(lang).alias("language")).filter("text is not null")
    path = work_dir(spark, "word_counts")
    word_counts(texts).write.parquet(path)
    counts = spark.read.parquet(path)
    known = counts.filter(F.col("n") >= min_count)
    frequent = np.sort(known.select("hash").distinct().toArrow()["hash"].to_numpy())
    total = counts.agg(F.sum("n")).first()[0] or 0
    path = work_dir(spark, "phrase_counts")
    if len(frequent):
        phrase_counts(texts, frequent, total, words, min_count).write.parquet(path)
    else:
        spark.createDataFrame([], "language long, phrase array<long>, n long").write.parquet(path)
    phrases = spark.read.parquet(path)

    size = F.size("phrase")
    longer = phrases.filter(size > 2).select("language", "n", F.explode(F.array(
        F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1))).alias("phrase")).distinct()
    kept = phrases.filter(size > 1).join(longer, ["language", "phrase", "n"], "left_anti").withColumnRenamed("n", "a")
    k = F.col("k")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "*", F.slice("phrase", F.lit(1), k).alias("first"), F.slice("phrase", k + 1, size - k).alias("rest"))
    n = counts.groupBy("language").agg(F.sum("n").alias("n"))
    scored = (cuts.join(phrases.toDF("language", "first", "l"), ["language", "first"])
              .join(phrases.toDF("language", "rest", "r"), ["language", "rest"]).join(n, "language")
              .withColumn("score", F.expr("cast(1000 as decimal(38, 0)) * a * n div (cast(l as decimal(38, 0)) * r)"))
              .groupBy("language", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    names = known.groupBy("hash").agg(F.min("word").alias("word"))
    spelt = (scored.select("language", "phrase", "a", "n", "cut", F.posexplode("phrase").alias("at", "hash")).join(names, "hash")
             .groupBy("language", "phrase", "a", "n", "cut")
             .agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("spelling")))
    order = [F.desc("cut.score"), F.desc("a"), "spelling"]
    # The best of each share first, so that no task ranks all phrases of a language.
    shares = Window.partitionBy("language", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = spelt.withColumn("rank", F.row_number().over(shares)).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order)))
    languages = docs.select(lang.alias("lang")).distinct().withColumn("language", F.xxhash64("lang"))
    return best.filter(F.col("rank") <= top).join(languages, "language").select(
        "lang", "rank", F.col("spelling").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
