"""Language identification by the nearest of several clustered centroids per language.

A text becomes a TF-IDF vector of hashed byte trigrams of its letters, of unit
length. Document frequencies come from every training text; the centroids come
from spherical k-means over a bounded sample of each language. A text takes the
language of the centroid with the largest cosine; one much farther from it
than any sampled text of that language is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.llm.columns import with_fields

DIMENSIONS = 8192
UNKNOWN = "und"
#: Texts of fewer trigrams are farther from any centroid; their limit shrinks with the root of the size.
LONG_ENOUGH = 200
#: Texts turned into vectors at once: a row takes 64 KB while its trigrams are counted.
ROWS = 64
#: A text may have so much of the least cosine in the sample, which does not hold every kind of text.
SLACK = 0.5
RESULT = "lang_pred string, score double, rejected boolean"


def _counts(texts: pa.Array) -> np.ndarray:
    """Trigram counts of each text: letters only, every gap between words one space."""
    data, offsets = tokens.raw(texts)
    rows = len(offsets) - 1
    keep = tokens._LETTER[data]
    codes = np.where(keep, tokens.lowered(data), np.uint8(32)).astype(np.uint32)
    keep[1:] |= keep[:-1].copy()
    edges = offsets[:-1][offsets[:-1] < len(data)]
    keep[edges] = True
    at = np.flatnonzero(keep)
    text = np.searchsorted(offsets, at, side="right") - 1
    # A space before and after each text lets its first and last letters form trigrams.
    sizes = np.bincount(text, minlength=rows)
    shift = 2 * text + 1 if len(text) else text
    line = np.full(len(at) + 2 * rows, 32, np.uint32)
    line[np.arange(len(at)) + shift] = codes[at]
    owner = np.repeat(np.arange(rows), sizes + 2)
    gram = (line[:-2] << 16 | line[1:-1] << 8 | line[2:]) * np.uint32(2654435761) >> np.uint32(19)
    same = (owner[:-2] == owner[2:]) & ((line[:-2] != 32) | (line[1:-1] != 32))
    index = owner[:-2][same] * DIMENSIONS + gram[same]
    return np.bincount(index, minlength=rows * DIMENSIONS).reshape(rows, DIMENSIONS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    found = np.log1p(counts.astype(np.float32)) * idf
    return found / np.maximum(np.sqrt((found * found).sum(1, keepdims=True)), 1e-9)


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = tokens.raw(texts)
    letters = np.concatenate([[0], np.cumsum(tokens._LETTER[data] & (data < 128))])
    found = letters[offsets[1:]] > letters[offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py() or "")
    return found


@dataclass
class LanguageModel:
    """Inverse document frequencies, centroids (a row each), their languages and least accepted cosines."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def _cluster(clusters: int, idf: np.ndarray):
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(rows.sort_values("text")["text"], pa.large_string())
        # A text has few of all trigrams, so only features other than 0 are kept, and vectors are laid out a few at a time.
        packed = []
        for part in tokens.pieces(texts, max_rows=ROWS):
            x = _vectors(_counts(part), idf)
            at = np.flatnonzero(x)
            packed.append((len(x), at.astype(np.int32), x.ravel()[at]))

        def vectors() -> Iterator[np.ndarray]:
            for n, at, values in packed:
                x = np.zeros((n, DIMENSIONS), np.float32)
                np.put(x, at, values)
                yield x

        first = np.zeros(len(texts), bool)
        first[np.linspace(0, len(texts) - 1, min(clusters, len(texts))).astype(int)] = True
        ends = np.cumsum([n for n, _, _ in packed])
        centers = np.concatenate([x[first[end - len(x) : end]] for x, end in zip(vectors(), ends)])
        for _ in range(12):
            sums = np.zeros_like(centers)
            for x in vectors():
                # Row by row, so that rounding doesn't depend on how many vectors are laid out.
                for i, row in zip((x @ centers.T).argmax(1), x):
                    sums[i] += row
            norms = np.sqrt((sums * sums).sum(1, keepdims=True))
            centers = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centers).astype(np.float32)
        least = min(float((x @ centers.T).max(1).min()) for x in vectors())
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centers), "least": least})

    return fit


def train(docs: DataFrame, clusters: int = 4, sample_per_language: int = 2000) -> LanguageModel:
    """Learn from the texts of docs that have a language and a text.

    Frequencies cover all of them. Centroids are fitted on about
    sample_per_language different texts of each language, one at least, chosen by
    a hash of the text, so that a rerun chooses the same ones. Without any such row the model has no
    language, and every text is unknown.
    """
    known = docs.select("text", "lang").filter(F.col("text").isNotNull() & F.col("lang").isNotNull())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for part in tokens.pieces(batch.column(0), max_rows=ROWS):
                total += (_counts(part) > 0).sum(0)
                n += len(part)
        yield pa.RecordBatch.from_pydict({"feature": np.arange(-1, DIMENSIONS), "texts": np.concatenate([[n], total])})

    sums = known.select("text").mapInArrow(frequencies, "feature long, texts long").groupBy("feature").agg(
        F.sum("texts").alias("texts")).toPandas().sort_values("feature")["texts"].to_numpy(np.float64)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"), F.min(place).alias("least")).collect()
    if not sizes:
        return LanguageModel(np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32), [], np.zeros(0))
    idf = np.log((1 + sums[0]) / (1 + sums[1:])).astype(np.float32) + np.float32(0.1)
    limit = F.lit(0.0)
    for lang, texts, least in sizes:
        # Whatever the share of a language, its text of least hash counts.
        limit = F.when(F.col("lang") == lang, max(sample_per_language / max(texts, 1) * (1 << 20), least + 1.0)).otherwise(limit)
    # Copies have one hash and are chosen together; one of them is enough.
    chosen = known.filter(place < limit).distinct()
    fitted = chosen.groupBy("lang").applyInPandas(
        _cluster(clusters, idf), "lang string, centroid array<float>, least double").toPandas()
    fitted = fitted.sort_values("lang", kind="stable")
    return LanguageModel(idf, np.stack(fitted["centroid"]).astype(np.float32), list(fitted["lang"]),
                         fitted["least"].to_numpy())


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, score (the cosine, 0 to 1) and rejected, replacing columns of these names.

    A null text, or one without a letter, is `und` with score 0 and rejected.
    """

    @F.arrow_udf(RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNKNOWN], object)
        least = np.append(model.least * SLACK, 0.0)
        for texts in batches:
            best, cosine, sizes = [np.zeros(0, int)], [np.zeros(0)], [np.ones(0)]
            for part in tokens.pieces(texts, max_rows=ROWS):
                near = np.zeros((len(part), len(model.languages) + 1), np.float32)
                if model.languages:
                    counts = _counts(part)
                    near[:, :-1] = _vectors(counts, model.idf) @ model.centroids.T
                    near[:, -1] = -1
                    sizes.append(np.minimum(1, np.sqrt(counts.sum(1) / LONG_ENOUGH)))
                else:
                    sizes.append(np.ones(len(part)))
                near[~_has_letter(part)] = [0.0] * len(model.languages) + [2.0]
                best.append(near.argmax(1))
                cosine.append(near.max(1))
            at, score = np.concatenate(best), np.concatenate(cosine)
            yield pa.StructArray.from_arrays(
                [pa.array(names[at], pa.string()),
                 pa.array(np.where(at == len(model.languages), 0.0, np.clip(score, 0, 1)), pa.float64()),
                 pa.array((at == len(model.languages)) | (score < least[at] * np.concatenate(sizes)))],
                ["lang_pred", "score", "rejected"])

    return with_fields(docs, ["lang_pred", "score", "rejected"], predict(F.col(text)))
