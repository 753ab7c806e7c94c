"""Time ranges of partitions: predecessors, overlaps, gaps.

Partition ranges are half-open ``[start_time, end_time)``. All ordered scans go
through :func:`~tidemark.operators.ordered.prefix_scan`, which splits a very
large version into balanced chunks instead of one window task per version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.catalog import Catalog
from tidemark.functions.keys import VK, all_not_null
from tidemark.operators.common import distinct_ids, first_version_rows
from tidemark.operators.ordered import prefix_scan


def previous_end_time(cat: Catalog) -> DataFrame:
    """For every partition, the end time of the one before it by start time in its version.

    Deleted partitions are included. Order: start time ascending with nulls
    last, then id.
    """
    parts = (distinct_ids(cat.dataset_partitions, "id", *VK, "start_time", "end_time")
             .filter(all_not_null(*VK))
             .withColumn("_no_start", F.col("start_time").isNull()))
    scanned = prefix_scan(parts, VK, ["_no_start", "start_time", "id"], "end_time")
    return scanned.select(*VK, "id", "start_time", "end_time",
                          F.col("prev_value").alias("last_end_time"))


def timed_partitions(cat: Catalog) -> DataFrame:
    """Live partitions with a proper range: both bounds set and end after start."""
    return (distinct_ids(cat.dataset_partitions, "id", *VK, "partition_values", "start_time",
                         "end_time", "deleted_at")
            .filter(all_not_null(*VK, "start_time", "end_time") & F.col("deleted_at").isNull()
                    & (F.col("end_time") > F.col("start_time")))
            .select(*VK, "id", "partition_values", "start_time", "end_time"))


def _within_groups(cat: Catalog, parts: DataFrame, within: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add one column per ``within`` key: the partition's value at that key's position."""
    if not within:
        return parts, []
    keys = first_version_rows(cat).select(*VK, "partition_keys")
    out = parts.join(keys, VK, "left")
    names = []
    for i, key in enumerate(within):
        name = f"_within_{i}"
        pos = F.array_position(F.coalesce("partition_keys", F.array().cast("array<string>")), key)
        out = out.withColumn(name, F.when(pos > 0, F.try_element_at("partition_values", pos.cast("int"))))
        names.append(name)
    return out.drop("partition_keys"), names


def overlapping_partitions(cat: Catalog, within: Sequence[str] = ()) -> DataFrame:
    """Partitions that start before an earlier partition of their group has ended.

    The group is the version, refined by the values of the ``within`` partition
    keys. Within a group rows are ordered by start time, then id;
    ``prior_end`` is the greatest end time of all rows before. A running maximum
    (not just the previous row) catches ``[1,10) [2,3) [4,5)``: both later
    ranges lie inside the first.
    """
    parts, extra = _within_groups(cat, timed_partitions(cat), within)
    scanned = prefix_scan(parts, [*VK, *extra], ["start_time", "id"], "end_time")
    return (scanned.filter(F.col("start_time") < F.col("prior_max"))
            .select(*VK, "id", "start_time", F.col("prior_max").alias("prior_end")))


def partition_time_gaps(cat: Catalog) -> DataFrame:
    """Spans between a version's earliest start and latest end that no live partition covers."""
    scanned = prefix_scan(timed_partitions(cat), VK, ["start_time", "id"], "end_time")
    return (scanned.filter(F.col("start_time") > F.col("prior_max"))
            .select(*VK, F.col("prior_max").alias("gap_start"), F.col("start_time").alias("gap_end"),
                    F.floor((F.unix_micros("start_time") - F.unix_micros("prior_max")) / 1_000_000).cast("bigint")
                    .alias("gap_seconds")))


def check_no_overlap(cat: Catalog, within: Sequence[str] = ()) -> DataFrame:
    """Per version: passes if it allows overlap or has no overlapping live partitions.

    Versions that allow overlap are dropped before the scan, so only the
    versions that forbid it pay for it.
    """
    versions = first_version_rows(cat).select(*VK, "is_overlapping")
    strict = versions.filter(~F.coalesce("is_overlapping", F.lit(False))).select(*VK)
    strict_cat = cat.with_tables(dataset_partitions=cat.dataset_partitions.join(
        strict, VK, "left_semi"))
    failing = overlapping_partitions(strict_cat, within).select(*VK).distinct() \
        .withColumn("_fails", F.lit(True))
    return (versions.join(failing, VK, "left")
            .select(*VK, (F.coalesce("is_overlapping", F.lit(False))
                          | F.col("_fails").isNull()).alias("passed")))


def overlap_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_range: tuple[str, str],
                 right_range: tuple[str, str]) -> DataFrame:
    """Inner join on equal ``on`` columns and overlapping half-open time ranges.

    Ranges are non-empty; each pair of rows comes once. Rows meet in time bins: a
    range is sorted into bins about as long as itself, and into those of every
    longer kind of range that the tables hold. Two ranges meet in the bins of the
    longer one, so neither hours beside years nor a group with very many ranges
    makes rows meet that are far apart. All columns but ``on`` must differ.
    """
    def sized(df: DataFrame, bounds: tuple[str, str]) -> DataFrame:
        length = F.unix_micros(bounds[1]) - F.unix_micros(bounds[0])
        return df.withColumn("_kind", F.ceil(F.log2(length) / 3).cast("int"))

    left, right = sized(left, left_range), sized(right, right_range)
    # At most 21 kinds, each eight times as long as the one before.
    kinds = [r[0] for r in left.select("_kind").union(right.select("_kind")).distinct().collect()]

    def binned(df: DataFrame, bounds: tuple[str, str], own: str) -> DataFrame:
        wider = F.filter(F.array(*[F.lit(k) for k in sorted(kinds)]).cast("array<int>"), lambda k: k >= F.col("_kind"))
        width = F.expr("shiftleft(1L, 3 * _bin_kind)")
        first, last = F.unix_micros(bounds[0]), F.unix_micros(bounds[1]) - 1
        return (df.withColumn("_bin_kind", F.explode(wider))
                .withColumn("_bin", F.explode(F.sequence(F.floor(first / width), F.floor(last / width))))
                .withColumn(own, F.col("_kind") == F.col("_bin_kind")).drop("_kind"))

    pairs = binned(left, left_range, "_own_left").join(
        binned(right, right_range, "_own_right"), [*on, "_bin_kind", "_bin"])
    start = F.greatest(F.unix_micros(left_range[0]), F.unix_micros(right_range[0]))
    # Of the bins that both ranges touch, only the first counts.
    return pairs.filter((F.col("_own_left") | F.col("_own_right"))
                        & (F.col(left_range[0]) < F.col(right_range[1])) & (F.col(right_range[0]) < F.col(left_range[1]))
                        & (F.floor(start / F.expr("shiftleft(1L, 3 * _bin_kind)")) == F.col("_bin"))
                        ).drop("_bin_kind", "_bin", "_own_left", "_own_right")


def version_outages(cat: Catalog) -> DataFrame:
    """Periods in which a version had broken partitions, and how many.

    A partition is broken from an error report to its next ok report or its
    deletion; other reports change nothing. Periods of one version that overlap or
    touch are one outage. ``ended_at`` is null for an outage that lasts.
    """
    never = F.lit(dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc))
    parts = (cat.dataset_partitions.filter(all_not_null(*VK)).groupBy("id", *VK)
             .agg(F.min("deleted_at").alias("deleted_at")).withColumnRenamed("id", "partition_id"))
    reports = cat.status_reports.filter(F.col("status").isin("ok", "error")).select(
        "partition_id", "status", "updated_at", "report_id").distinct()
    order = Window.partitionBy("partition_id").orderBy("updated_at", "report_id")
    turns = reports.withColumn("before", F.lag("status").over(order)).filter("not status <=> before")
    broken = (turns.withColumn("next_at", F.lead("updated_at").over(order)).filter("status = 'error'").join(parts, "partition_id")
              .select(*VK, "partition_id", F.col("updated_at").alias("broken_at"),
                      F.least(F.coalesce("next_at", never), F.coalesce("deleted_at", never)).alias("mended_at"))
              .filter("broken_at < mended_at"))
    scanned = prefix_scan(broken, VK, ["broken_at", "partition_id"], "mended_at")
    starts = scanned.filter("prior_max is null or broken_at > prior_max").select(
        *VK, "broken_at", "prior_max", (-F.unix_micros("broken_at")).alias("back")).checkpoint()
    # An outage ends with the latest end before the next one starts, the last one with the latest end of all.
    latest = broken.groupBy(*VK).agg(F.max("mended_at").alias("latest"))
    outages = prefix_scan(starts, VK, ["back"], "prior_max").join(latest, VK).select(
        *VK, F.col("broken_at").alias("started_at"), F.coalesce("prev_value", "latest").alias("ended_at"))
    found = overlap_join(broken, outages, VK, ("broken_at", "mended_at"), ("started_at", "ended_at"))
    return (found.groupBy(*VK, "started_at", "ended_at").agg(F.countDistinct("partition_id").alias("n_partitions"))
            .select(*VK, "started_at", F.when(F.col("ended_at") < never, F.col("ended_at")).alias("ended_at"), "n_partitions"))
