"""Ordered scans over groups that may be very large.

Several catalog questions need, for each row, something about the rows before
it in a per-group order: the previous partition's end time, the greatest end
time so far (overlaps, gaps), the latest event time already seen on a stream.
A plain ``Window.partitionBy(group)`` puts a whole group into one task; one
version of the catalog can hold a large share of all partitions, so that task
would carry it alone.

``prefix_scan`` splits every group into contiguous, balanced chunks with a
range partitioning on (group, order), computes the answer inside each chunk with
a window over (group, chunk), and then carries each chunk's summary (its
maximum and its last value) forward over the earlier chunks of the same group.
The summary table has one row per (group, chunk), so it stays small however
skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_scan(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                chunks: int | None = None) -> DataFrame:
    """Add ``prior_max``, ``prev_value`` and ``position`` to every row.

    ``prior_max``: the greatest ``value`` over all rows before this one in its
    group (null for the first row; null values are ignored). ``prev_value``: the
    ``value`` of the row immediately before (null for the first).
    ``position``: the row's 1-based place in its group. Rows are
    ordered by the ``order`` columns ascending (nulls first), which must make
    the order total within a group. Group columns may hold nulls; a null forms
    its own group.

    The input is range-partitioned into ``chunks`` parts and checkpointed to
    pin the chunk ids, so a retried task sees the same chunks.
    """
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group, order = list(group), list(order)
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in group + order])
              .withColumn("_chunk", F.spark_partition_id())
              .checkpoint())
    w_local = Window.partitionBy(*group, "_chunk").orderBy(*order)
    local = (ranged
             .withColumn("_lmax", F.max(value).over(
                 w_local.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_lprev", F.lag(value).over(w_local))
             .withColumn("_lrn", F.row_number().over(w_local))
             .withColumn("_lfirst", F.col("_lrn") == 1))
    summary = ranged.groupBy(*group, "_chunk").agg(
        F.max(value).alias("_cmax"),
        F.count("*").alias("_ccount"),
        F.max_by(F.col(value), F.struct(*order)).alias("_clast"))
    w_chunks = Window.partitionBy(*group).orderBy("_chunk")
    carried = summary.select(
        *group, "_chunk",
        F.max("_cmax").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)).alias("_pmax"),
        F.lag("_clast").over(w_chunks).alias("_plast"),
        F.sum("_ccount").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)).alias("_pcount"),
        (F.row_number().over(w_chunks) == 1).alias("_gfirst"))
    carried = carried.select(*[F.col(c).alias(f"_g_{c}") for c in group], "_chunk", "_pmax",
                             "_plast", "_pcount", "_gfirst").withColumnRenamed("_chunk", "_g_chunk")
    cond = F.col("_chunk") == F.col("_g_chunk")
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    joined = local.join(carried, cond, "left")
    prior = F.greatest(F.col("_lmax"), F.col("_pmax"))
    prev = F.when(F.col("_lfirst") & ~F.col("_gfirst"), F.col("_plast")).otherwise(F.col("_lprev"))
    position = (F.col("_lrn") + F.coalesce(F.col("_pcount"), F.lit(0))).cast("bigint")
    drop = ["_chunk", "_lmax", "_lprev", "_lrn", "_lfirst", "_g_chunk", "_pmax", "_plast",
            "_pcount", "_gfirst"]
    drop += [f"_g_{c}" for c in group]
    return (joined.withColumn("prior_max", prior).withColumn("prev_value", prev)
            .withColumn("position", position).drop(*drop))
