"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

Shingles of five words weigh their count in the text times a damped inverse
document frequency. Improved consistent weighted sampling draws samples such
that two texts agree in each with the probability of their weighted Jaccard
similarity. Texts that agree in a whole band of samples are compared in full.

Equal texts form one class and are compared once. In each band's bucket every
class is compared with the one of least id, its hub, not with all others. So one
huge group costs one comparison for each member, and no step lists the pairs
within a group. Min-hashes of what sets each class apart from the hub then tell
which of them to compare in a second turn: what all texts of a bucket share, such
as a site's boilerplate, no longer counts, and only those alike beyond it meet.
Classes that are in one group by then aren't compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import groups, tokens
from tidemark.session import work_dir

#: Document frequencies are counted in so many hashed slots, however large the corpus.
SLOTS = 1 << 16
#: Weight of the rarest shingle over that of one in every document, less one. It is small, so that what
#: many documents share still counts: otherwise copies in a large group would look unlike each other.
DAMPING = 0.2
_DRAWS = 1 << 16
#: Min-hashes of what sets a text apart from a hub. Of texts 0.8 alike among others 0.7 alike, that is 0.23 alike, so
#: that all but one in 4,000 such pairs have one in common.
DIFFERENCES = 32


def _counted(part: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text index, hash and count, ordered by text."""
    words = tokens.words(part)
    hashed, at = tokens.shingles(words, k)
    # The text's index takes the upper 12 bits, enough for a slice, so that one sort groups by text and shingle.
    bits = np.uint64(12)
    keys = np.sort(words.text[at].astype(np.uint64) << (np.uint64(64) - bits) | hashed >> bits)
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return ((keys[new] >> (np.uint64(64) - bits)).astype(np.int64), tokens.mix(keys[new] << bits),
            np.diff(np.append(new, len(keys))))


def shingle_weights(docs: DataFrame, k: int = 5) -> np.ndarray:
    """The weight of each slot of shingles, from the share of all documents that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for part in tokens.pieces(batch.column(0)):
                total += np.bincount((_counted(part, k)[1] >> np.uint64(48)).astype(np.int64), minlength=SLOTS)
                n += len(part)
        yield pa.RecordBatch.from_pydict({"slot": np.arange(-1, SLOTS), "n": np.append(n, total)})

    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    n = np.zeros(SLOTS + 1)
    rows = found.toPandas()
    n[rows["slot"].to_numpy() + 1] = rows["n"]
    rarity = np.log((n[0] + 1) / (np.minimum(n[1:], n[0]) + 1)) / np.log(max(n[0], 1) + 1)
    return (1 + DAMPING * np.clip(rarity, 0, 1)).astype(np.float32)


def _weighted(part: pa.Array, k: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text, hashed, count = _counted(part, k)
    return text, hashed, count * weights[(hashed >> np.uint64(48)).astype(np.int64)]


class Sampler:
    """Draws consistent weighted samples; a shingle's random numbers come from a table by its hash."""

    def __init__(self, samples: int):
        random = np.random.default_rng(7)
        self.r = random.gamma(2, 1, _DRAWS).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, _DRAWS)).astype(np.float32)
        self.beta = random.random(_DRAWS, dtype=np.float32)
        self.factors = random.integers(1, 2**63, samples).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def draw(self, starts: np.ndarray, hashed: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each text (its shingles begin at starts) and sample, a number that names the chosen shingle and level."""
        log_w = np.log(weights).astype(np.float32)
        out = np.empty((len(starts), len(self.factors)), np.uint64)
        for i, factor in enumerate(self.factors):
            spread = hashed * factor
            at = (spread >> np.uint64(48)).astype(np.int64)
            r, beta = self.r[at], self.beta[at]
            level = np.floor(log_w / r + beta)
            rank = (self.log_c[at] - r * (level - beta + 1)).view(np.int32)
            # The bits of a float, made to sort like the float.
            rank = rank ^ ((rank >> 31) & 0x7FFFFFFF)
            named = (spread ^ (level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) & np.uint64(0xFFFFFFFF)
            out[:, i] = np.minimum.reduceat((rank.astype(np.int64) + 2**31).astype(np.uint64) << np.uint64(32) | named, starts)
        return out


def signatures(docs: DataFrame, weights: np.ndarray, bands: int, rows: int, k: int = 5) -> DataFrame:
    """For each doc_id a digest of its text and a number for each band; texts without words have no bands."""
    sampler = Sampler(bands * rows)

    @F.arrow_udf("array<long>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            lists = []
            for part in tokens.pieces(texts):
                text, hashed, weight = _weighted(part, k, weights)
                has, starts = np.unique(text, return_index=True)
                signed = np.zeros((len(has), bands), np.int64)
                if len(has):
                    drawn = sampler.draw(starts, hashed, weight).reshape(len(has), bands, rows)
                    total = np.zeros((len(has), bands), np.uint64)
                    for row in range(rows):
                        total = tokens.mix(total + drawn[:, :, row])
                    signed = total.view(np.int64)
                found = np.zeros(len(part), int)
                found[has] = bands
                lists.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(found)).astype(np.int32), signed.ravel()))
            yield pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64()))

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.md5(text).alias("digest"), sign(text).alias("bands"))


def _likeness(weights: np.ndarray, k: int):
    """A function of two texts: their weighted Jaccard similarity, and min-hashes of what sets the first apart."""
    seeds = tokens.mix(np.arange(1, DIFFERENCES + 1, dtype=np.uint64))

    @F.arrow_udf("likeness double, apart array<long>")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        out, lists = [np.zeros(0)], [pa.array([], pa.list_(pa.int64()))]
        for at in range(0, len(a), 64):
            n = len(a.slice(at, 64))
            sides = []
            for texts in (a, b):
                parts = list(tokens.pieces(texts.slice(at, 64), max_bytes=1 << 40))
                text, hashed, weight = _weighted(parts[0], k, weights)
                sides.append((tokens.mix(hashed + text.astype(np.uint64)), text, weight, hashed))
            (x, tx, wx, hx), (y, ty, wy, hy) = sides
            _, ix, iy = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            common = np.bincount(tx[ix], np.minimum(wx[ix], wy[iy]), minlength=n)
            total = np.bincount(tx, wx, minlength=n) + np.bincount(ty, wy, minlength=n) - common
            out.append(common / np.maximum(total, 1e-9))
            more, less = np.delete(np.arange(len(x)), ix), np.delete(np.arange(len(y)), iy)
            # An excerpt has little of its own; what it leaves out sets it apart.
            excerpt = 2 * np.bincount(tx[more], wx[more], n) < np.bincount(ty[less], wy[less], n)
            less = less[excerpt[ty[less]]]
            text, own = np.append(tx[more], ty[less]), np.append(hx[more], tokens.mix(hy[less]))
            order = np.argsort(text, kind="stable")
            has, starts = np.unique(text[order], return_index=True)
            drawn = np.zeros((len(has), DIFFERENCES), np.uint64)
            for i, seed in enumerate(seeds if len(has) else []):
                drawn[:, i] = np.minimum.reduceat(tokens.mix(own[order] + seed), starts)
            sizes = np.zeros(n, int)
            sizes[has] = DIFFERENCES
            lists.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), drawn.view(np.int64).ravel()))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(out)), pa.concat_arrays(lists)], ["likeness", "apart"])

    return compare


def find(docs: DataFrame, similarity: float = 0.8, bands: int = 12, rows: int = 4, k: int = 5) -> DataFrame:
    """The group of each document: doc_id, group_id (the least id of the group), links and copies.

    docs has doc_id and text; rows without an id are left out, and repeated ids
    count once. Two documents are linked if their texts are equal, null and empty
    ones included, or at least `similarity` alike; groups join what is linked.
    As with any sampling, some linked pairs are missed: those that share no band,
    and those that a third text, first in all their buckets, hides in both turns.
    links counts the other texts that a document's text was compared with and
    found alike, copies the documents with an equal text, itself included.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    weights = shingle_weights(docs, k)
    path = work_dir(spark, "signatures")
    signatures(docs, weights, bands, rows, k).write.parquet(path)
    signed = spark.read.parquet(path)
    classes = signed.groupBy("digest").agg(F.min("doc_id").alias("least"), F.count_distinct("doc_id").alias("copies"),
                                           F.min("bands").alias("bands")).checkpoint()
    members = classes.select("least", F.posexplode("bands").alias("band", "key")).select(
        "least", F.xxhash64("band", "key").alias("bucket"))
    compare = _likeness(weights, k)
    hubs = members.groupBy("bucket").agg(F.min("least").alias("hub"), F.max("least").alias("last"))
    met = members.join(hubs.filter("hub < last").drop("last"), "bucket").filter("least > hub").checkpoint()
    # All comparisons are among these documents, so the others' texts move only once.
    path = work_dir(spark, "candidate_texts")
    met.select(F.explode(F.array("least", "hub")).alias("doc_id")).distinct().join(
        docs, "doc_id").dropDuplicates(["doc_id"]).write.parquet(path)
    texts = spark.read.parquet(path)

    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("least", "text"), "least").join(texts.toDF("hub", "hub_text"), "hub")
        return both.select("least", "hub", compare("text", "hub_text").alias("c")).select(
            "least", "hub", (F.col("c.likeness") >= similarity).alias("alike"), "c.apart").checkpoint()

    # A document first meets one hub; its others matter only if that leaves them in different groups.
    tested = compared(met.groupBy("least").agg(F.min("hub").alias("hub")))
    first = tested.filter("alike").select("least", F.col("hub").alias("own"))
    others = met.join(first, "least", "left").join(first.toDF("hub", "other"), "hub", "left").filter(
        F.coalesce("own", "least") != F.coalesce("other", "hub")).select("least", "hub", "bucket").join(
        tested.filter("not alike").select("least", "hub"), ["least", "hub"], "left_anti").checkpoint()
    tested = tested.unionByName(compared(others.select("least", "hub").distinct()))

    # Those unlike their hub, or in a bucket with such, meet where they differ from it alike. Within a bucket
    # they are compared with the first one that the hub doesn't hide, unless both are in one group by now.
    def grouped() -> DataFrame:
        return groups.components(tested.filter("alike").select(F.col("least").alias("a"), F.col("hub").alias("b"))).toDF(
            "least", "group")

    again = tested.select("least", F.explode("apart").alias("key"), "hub").select(
        "least", F.xxhash64("hub", "key").alias("bucket")).unionByName(others.select("least", "bucket"))
    again = again.join(grouped(), "least", "left").withColumn("group", F.coalesce("group", "least"))
    hubs = again.groupBy("bucket").agg(F.min(F.struct("least", "group")).alias("h"), F.min("group").alias("a"),
                                       F.max("group").alias("b")).filter("a < b").select("bucket", "h")
    pairs = again.join(hubs, "bucket").filter(F.col("group") != F.col("h.group")).select("least", F.col("h.least").alias("hub"))
    pairs = pairs.distinct().join(tested.select("least", "hub"), ["least", "hub"], "left_anti")
    tested = tested.unionByName(compared(pairs))
    ends = tested.filter("alike").select(F.explode(F.array("least", "hub")).alias("least")).groupBy("least").agg(
        F.count("*").alias("links"))
    found = grouped()
    return (signed.select("doc_id", "digest").distinct().join(classes.drop("bands"), "digest")
            .join(found, "least", "left").join(ends, "least", "left")
            .select("doc_id", F.coalesce("group", "least").alias("group_id"),
                    F.coalesce("links", F.lit(0).cast("long")).alias("links"), "copies"))
