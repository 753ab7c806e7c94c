"""Vector search, periodic runs and collocations against plain counterparts, on small rows made up for the test."""

import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import collocations, periodicity, vector_search


def _best_products(queries, rows, k):
    found = set()
    for q, x in {(i, tuple(v)) for i, v in queries}:
        scores = {(-sum(a * b for a, b in zip(x, v)), i) for i, v in rows if i != q and len(v) == len(x)}
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(-900, 900, (6, 5))
    rows = [(i, (centres[i % 6] + rng.integers(-9, 9, 5)).tolist()) for i in range(400)]
    # A third of all rows hold one vector; some rows repeat, and some vectors have another length or huge numbers.
    rows += [(1000 + i, rows[0][1]) for i in range(200)] + rows[:9] + [(2000 + i, [i, 3]) for i in range(4)]
    rows += [(3000, [2**30] * 3), (3001, [2**30 + 1, 5, -(2**30)]), (3002, [7, 7, 7])]
    odd = [(None, [1, 2]), (5000, None), (5001, []), (5002, [1, None])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").withColumn("rank", F.lit("x"))
    queries = frame.filter("vec_id % 7 = 0 or vec_id is null or vec_id >= 2000")
    found = vector_search.nearest(queries, frame, 3, pivots=5, annulus=40, bundle=16).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == _best_products([r for r in rows if r[0] % 7 == 0 or r[0] >= 2000], rows, 3)
    assert vector_search.nearest(frame.limit(0), frame, 3).count() == 0
    assert vector_search.nearest(frame, frame.limit(0), 3).count() == 0


def test_nearest_vectors_in_distant_clusters(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [int(x) for x in rng.normal((i % 4) * 10_000 - 15_000, 5, 4)]) for i in range(400)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.nearest(frame.filter("vec_id = 3"), frame, 2, pivots=4, annulus=10)
    assert set(map(tuple, found.collect())) == _best_products([rows[3]], rows, 2)


def test_quantised_vectors(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([1.0, None],), ([float("-inf"), 0.0],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(vector_search.quantised(F.col("v")).alias("q")).collect()
    assert [r.q for r in found] == [[128, -1], None, None, None, None, []]


def _runs(words, least, times):
    found = {}
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, times * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((i, n, q) for (i, n), q in found.items())


def _repetitive(rng):
    words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
    if words and rng.random() < 0.7:
        at, period = rng.randrange(len(words)), rng.randint(1, 9)
        words = [w if i < at + period else words[at + (i - at) % period] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("least, times", [(2, 2), (6, 3), (12, 3)])
def test_periodic_runs_equal_brute_force(spark, least, times):
    rng = random.Random(least)
    texts = [None, "", " \n", "\x1c\xa0 é", "x " * 3000, *(rng.choice(" \n\t").join(_repetitive(rng)) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, `Runs` string")
    for row in periodicity.find(docs, least, times).collect():
        words = re.findall("[^ \t-\r]+", texts[row.doc_id] or "")
        expected = [(0, 3000, 1)] if row.doc_id == 4 else _runs(words, least, times)
        assert [tuple(r) for r in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_common_extensions_equal_brute_force():
    rng = np.random.default_rng(2)
    for n in (1, 2, 30, 60):
        symbols = rng.integers(0, 2, n)
        tree = periodicity.SuffixTree(symbols)
        a, b = (x.ravel() for x in np.meshgrid(np.arange(n + 1), np.arange(n + 1)))
        a, b = a[a != b], b[a != b]
        text = [*symbols.tolist(), -1]
        expected = [next(k for k in range(n + 1) if text[i + k] != text[j + k]) for i, j in zip(a.tolist(), b.tolist())]
        assert tree.extension(a, b).tolist() == expected


def _collocations(rows, words, least, top):
    counts, found = collections.defaultdict(collections.Counter), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if c < "\x80" else c for c in text or "")):
            piece = re.findall("[^ \t]+", piece)
            for i in range(len(piece)):
                for j in range(i + 1, min(i + words, len(piece)) + 1):
                    counts[lang or "und"][tuple(piece[i:j])] += 1
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        phrases = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p, c in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] == c}
        scored = []
        for p in set(phrases) - inside:
            cuts = [(1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, le, r, n, -s) for rank, (s, a, p, le, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_collocations_equal_brute_force(spark, monkeypatch):
    # Shards and prefix ranges so small that most phrases are counted in several of them.
    monkeypatch.setattr(collocations, "SHARD", 500)
    monkeypatch.setattr(collocations, "RANGE", 400)
    rng = random.Random(6)
    vocabulary = [*"abcdefgh", "É", "é", "New", "york", "日本"]
    rows = [(rng.choice([" ", "  ", "\t"]).join(rng.choices(vocabulary, range(1, 14), k=60)) + rng.choice(".,!\n") + " New York c",
             rng.choice(["en", "en", "de", None, "und"])) for _ in range(150)]
    rows += [("the same line, the same line of all", "en")] * 90 + [(None, "en"), ("", None), (" .,", "fr"), ("once", "es")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, language int")
    found = collocations.mine(docs, 4, 9, 40).collect()
    assert sorted(map(tuple, found)) == _collocations(rows, 4, 9, 40)
    assert collocations.mine(docs.limit(0)).count() == 0
    assert collocations.mine(docs, min_count=10**6).count() == 0


def test_transducers_keep_all_ngrams():
    rng = np.random.default_rng(3)
    columns = [rng.integers(-2, 2, 900), *(rng.integers(0, 3, 900).astype(np.int32) for _ in range(3))]
    columns, weight = collocations._sorted(columns, rng.integers(1, 4, 900))
    levels = collocations.transducer(columns, weight)
    read, weights = collocations.ngrams(collocations._unpacked(*collocations._packed(levels), len(levels)))
    assert all((a == b).all() for a, b in zip(read, columns)) and (weights == weight).all()
    single = collocations.transducer([np.zeros(50, int), np.arange(50), np.full(50, 7)], np.ones(50, int))
    assert len(single[6]) == 1 and pa.array(single[8]).to_pylist() == [1]


def test_sorting_ngrams_takes_little_memory_beside_them():
    rng = np.random.default_rng(4)
    tracemalloc.start()
    held = [[rng.integers(0, 3, 20_000), *(rng.integers(1, 2**31, 20_000, np.int32) for _ in range(5))] for _ in range(20)]
    size = sum(c.nbytes for columns in held for c in columns)
    columns, weight = collocations._sorted(collocations._joined(held))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(columns) == 6 and weight.sum() == 400_000 and peak < 3.5 * size, peak / size
