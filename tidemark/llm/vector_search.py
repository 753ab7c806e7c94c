"""Exact search for the vectors of greatest inner product, over an index of distances to pivots.

Every vector is keyed by its nearest pivot and its distance to it, and vectors
of neighbouring keys are stored together: a block is an annulus around its
pivot. A query first meets the annulus around its own key, which gives it k
scores to beat. Of all other annuli it meets only those that the triangle
inequality doesn't rule out: a vector whose distance to a pivot differs by g from
the query's is at least g away from the query, so with norms q and x their
product is at most (q² + x² - g²) / 2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_dir

#: Share of the squared norms by which a bound is widened, so that rounding rules nothing out.
_MARGIN = 1e-9
_BLOCK = "size int, pivot int, low double, high double, norm double, ids binary, kind string, vectors binary"
_ANSWER = "array<struct<query_id:long,vec_id:long,score:long>>"
_ANSWER_TYPE = pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))


def quantised(vector: Column, steps: int = 256) -> Column:
    """Each component x as floor(steps * x); null for a vector that is null or has null or non-finite components."""
    def unusable(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.when(~F.exists(vector, unusable), F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def choose_pivots(vectors: DataFrame, pivots: int, sample: int) -> dict[int, np.ndarray]:
    """For each length of vectors, pivots far from each other, out of ``sample`` rows chosen by a hash of their id."""
    by_size: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").collect():
        by_size.setdefault(len(row.vector), []).append(row.vector)
    chosen = {}
    for size, rows in by_size.items():
        rows = np.array(rows, float).reshape(len(rows), size)
        picked, away = [0], np.linalg.norm(rows - rows[0], axis=1)
        while len(picked) < pivots and away.max() > 0:
            picked.append(int(away.argmax()))
            away = np.minimum(away, np.linalg.norm(rows - rows[picked[-1]], axis=1))
        chosen[size] = rows[picked]
    return chosen


def _distances(vectors: np.ndarray, pivots: dict[int, np.ndarray]) -> np.ndarray:
    """From each vector to each pivot; vectors of a length that no pivot has are measured from the origin."""
    points = pivots.get(vectors.shape[1], np.zeros((1, vectors.shape[1])))
    return np.stack([np.linalg.norm(vectors - p, axis=1) for p in points], axis=1)


def blocks(vectors: DataFrame, pivots: dict[int, np.ndarray], rows: int) -> DataFrame:
    """All vectors in stored blocks of at most ``rows`` neighbours by length, nearest pivot and distance to it."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("vector")
            sizes = np.diff(found.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                x = part.column("vector").flatten().to_numpy().reshape(-1, size)
                away = _distances(x.astype(float), pivots)
                nearest = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(x), size, np.int32)), pa.array(nearest.astype(np.int32)),
                    pa.array(away[np.arange(len(x)), nearest]), part.column("vec_id"),
                    pa.array([v.tobytes() for v in x], pa.binary())],
                    ["size", "pivot", "distance", "vec_id", "vector"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, key, last = [], None, None

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting)
            x = np.frombuffer(b"".join(table["vector"].to_pylist()), np.int64)
            narrow = x.astype(np.promote_types(np.min_scalar_type(x.min()), np.min_scalar_type(x.max())))
            away, norm = table["distance"].to_numpy(), np.linalg.norm(x.reshape(-1, key[0]).astype(float), axis=1)
            row = [key[0], key[1], away[0], away[-1], norm.max(), table["vec_id"].to_numpy().tobytes(),
                   narrow.dtype.str, narrow.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        schema = pa.schema([("size", pa.int32()), ("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64()),
                            ("norm", pa.float64()), ("ids", pa.binary()), ("kind", pa.string()), ("vectors", pa.binary())])
        for batch in batches:
            if not len(batch):
                continue
            # Equal rows are neighbours.
            ids, x = batch.column("vec_id").to_numpy(), batch.column("vector")
            fresh = np.append(last != (ids[0], x[0].as_py()), ids[1:] != ids[:-1])
            for i in np.flatnonzero(~fresh[1:]) + 1:
                fresh[i] = x[i] != x[i - 1]
            last = ids[-1], x[-1].as_py()
            batch = batch.filter(pa.array(fresh))
            size, pivot = batch.column("size").to_numpy(), batch.column("pivot").to_numpy()
            at = 0
            while at < len(size):
                here, held = (int(size[at]), int(pivot[at])), sum(len(b) for b in waiting)
                if waiting and (here != key or held == rows):
                    yield block()
                    waiting, held = [], 0
                key = here
                other = np.flatnonzero((size[at:] != here[0]) | (pivot[at:] != here[1]))
                take = min(int(other[0]) if len(other) else len(size) - at, rows - held)
                waiting.append(batch.slice(at, take))
                at += take
        if waiting:
            yield block()

    order = ["size", "pivot", "distance", "vec_id", "vector"]
    found = vectors.mapInArrow(keyed, "size int, pivot int, distance double, vec_id long, vector binary")
    found = found.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(packed, _BLOCK)
    path = work_dir(vectors.sparkSession, "vector_blocks")
    found.withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _best(queries: np.ndarray, x: np.ndarray, ids: np.ndarray, y: np.ndarray, k: int) -> tuple[list, np.ndarray]:
    """Each query's k best vectors of a block, ties to smaller ids, never itself; and its k-th score, if there are k."""
    # Products of whole numbers are exact in the narrowest of these kinds that holds their sum.
    limit = float(np.abs(x.astype(float)).max()) * float(np.abs(y.astype(float)).max()) * x.shape[1]
    kind = np.float32 if limit < 2**24 else np.float64 if limit < 2**53 else np.int64
    taken = queries[:, None] != ids[None, :]
    scores = np.where(taken, (x.astype(kind) @ y.astype(kind).T).astype(np.int64), np.iinfo(np.int64).min)
    at = max(0, len(ids) - k)
    row, col = np.nonzero((scores >= np.partition(scores, at, axis=1)[:, at, None]) & taken)
    value = scores[row, col]
    order = np.lexsort((ids[col], -value, row))
    row, col, value = row[order], col[order], value[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    floor = np.full(len(queries), -np.inf)
    floor[row[place == k - 1]] = value[place == k - 1]
    row, col, value = row[place < k], col[place < k], value[place < k]
    return [{"query_id": q, "vec_id": v, "score": s} for q, v, s in
            zip(queries[row].tolist(), ids[col].tolist(), value.tolist())], floor


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, pivots: int = 16, sample: int = 2048,
            annulus: int = 8192, bundle: int = 1024) -> DataFrame:
    """The k vectors of greatest inner product with each query: query_id, rank (from 1), vec_id and score.

    Both tables have vec_id (long) and vector (array of long, see
    :func:`quantised`). Equal scores are ranked by smaller vec_id. A query's own
    id is no answer. Rows with a null id, or a vector that is null, empty or has
    a null in it, take no part; vectors of different lengths have no product;
    equal rows count once. ``pivots`` of them are chosen from ``sample`` rows,
    which bounds what the driver gets; ``annulus`` and ``bundle`` bound the rows
    of a stored block. Any choice gives the same answers, as long as scores fit
    64 bits.
    """
    spark = vectors.sparkSession
    vectors, queries = (t.select("vec_id", "vector").filter(
        "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)") for t in (vectors, queries))
    points = choose_pivots(vectors, pivots, sample)
    index = blocks(vectors, points, annulus).withColumnRenamed("block", "annulus")
    asked = blocks(queries, points, bundle).withColumnsRenamed({"ids": "q_ids", "kind": "q_kind", "vectors": "q_vectors"})

    @F.arrow_udf(f"found {_ANSWER}, floors binary, least double, near array<double>, far array<double>")
    def meet(size: pa.Array, q_ids: pa.Array, q_kind: pa.Array, q_vectors: pa.Array, floors: pa.Array, pivot: pa.Array,
             low: pa.Array, high: pa.Array, norm: pa.Array, ids: pa.Array, kind: pa.Array, vectors: pa.Array) -> pa.Array:
        """Answers of those queries that an annulus may improve, their new scores to beat, distances to all pivots."""
        out = []
        for i, n in enumerate(size.to_pylist()):
            asking = np.frombuffer(q_ids[i].as_py(), np.int64)
            x = np.frombuffer(q_vectors[i].as_py(), q_kind[i].as_py()).reshape(-1, n)
            away, found, floor = _distances(x.astype(float), points), [], np.full(len(x), -np.inf)
            if ids[i].is_valid:
                still = np.ones(len(x), bool)
                if floors[i].is_valid:
                    own, top, p = np.linalg.norm(x.astype(float), axis=1), norm[i].as_py(), pivot[i].as_py()
                    gap = np.maximum(0, np.maximum(low[i].as_py() - away[:, p], away[:, p] - high[i].as_py()))
                    # Equal scores may still win by id; the margin is for rounding.
                    most = (own**2 + top**2 - gap**2) / 2 + _MARGIN * (1 + own**2 + top**2)
                    still = most >= np.frombuffer(floors[i].as_py())
                if still.any():
                    y = np.frombuffer(vectors[i].as_py(), kind[i].as_py()).reshape(-1, n)
                    found, floor[still] = _best(asking[still], x[still], np.frombuffer(ids[i].as_py(), np.int64), y, k)
            out.append((found, floor.tobytes(), floor.min(), away.min(axis=0), away.max(axis=0)))
        kinds = [_ANSWER_TYPE, pa.binary(), pa.float64(), pa.list_(pa.float64()), pa.list_(pa.float64())]
        return pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*out) if out else [[]] * 5, kinds)],
                                          ["found", "floors", "least", "near", "far"])

    # Each bundle first meets the annulus around the middle of its own keys.
    outline = index.select("annulus", "size", "pivot", "low", "high", "norm")
    middle = asked.select("block", "size", "pivot", ((F.col("low") + F.col("high")) / 2).alias("middle"))
    gap = F.greatest(F.lit(0.0), F.col("low") - F.col("middle"), F.col("middle") - F.col("high"))
    home = middle.join(outline, ["size", "pivot"]).groupBy("block").agg(
        F.min_by("annulus", F.struct(gap, "annulus")).alias("annulus"))
    bundles = asked.select("block", "size", "q_ids", "q_kind", "q_vectors", F.col("norm").alias("q_norm"))
    arguments = ["size", "q_ids", "q_kind", "q_vectors", "floors", "pivot", "low", "high", "norm", "ids", "kind", "vectors"]
    path = work_dir(spark, "first_answers")
    (bundles.join(home, "block", "left").join(index.drop("size"), "annulus", "left")
     .withColumn("floors", F.lit(None).cast("binary"))
     .select("block", "size", F.col("annulus").alias("home"), "q_norm", meet(*arguments).alias("m"))
     .select("block", "size", "home", "q_norm", "m.*").write.parquet(path))
    first = spark.read.parquet(path)

    # Then all others that may hold a better answer for any of its queries. Outlines are small; they are
    # sent to every share of the bundles, so that one length of vectors doesn't end in one task.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = outline.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    at = F.col("pivot") + 1
    gap = F.greatest(F.lit(0.0), F.col("low") - F.element_at("far", at), F.element_at("near", at) - F.col("high"))
    squares = F.col("q_norm") ** 2 + F.col("norm") ** 2
    pairs = (first.withColumn("share", (F.col("block") % shares).cast("int")).join(sent, ["size", "share"])
             .filter((F.col("home").isNull() | (F.col("annulus") != F.col("home")))
                     & ((squares - gap**2) / 2 + _MARGIN * (1 + squares) >= F.col("least")))
             .select("block", "annulus", "floors"))
    rest = pairs.join(bundles, "block").join(index.drop("size"), "annulus").select(meet(*arguments)["found"].alias("found"))
    answers = first.select(F.inline("found")).unionByName(rest.select(F.inline("found")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
