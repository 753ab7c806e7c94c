"""Outdated partitions: those that derive from data registered after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.catalog import Catalog
from tidemark.functions.keys import CHILD, EDGE, PARENT, VK, all_not_null
from tidemark.operators.common import distinct_ids
from tidemark.operators.intervals import overlap_join
from tidemark.operators.lineage import fewest_steps
from tidemark.session import checkpoint_dir


def rebuild_plan(cat: Catalog) -> DataFrame:
    """Partitions to rebuild, with the distance to the nearest cause and the time of the newest input.

    A partition's inputs are the live partitions of its version's parents whose
    time ranges overlap its own. It is outdated if an input was registered after
    it (distance 1) or is outdated itself (one more than its nearest outdated
    input). All partitions of a version with one range have the same inputs, so
    ranges are compared, not partitions: a version split by many other keys costs
    no more than one split by time alone.
    """
    checkpoint_dir(cat.spark)
    parts = (distinct_ids(cat.dataset_partitions, "id", *VK, "path", "start_time", "end_time", "created_at", "deleted_at")
             .filter(all_not_null(*VK, "start_time", "end_time") & F.col("deleted_at").isNull()
                     & (F.col("end_time") > F.col("start_time"))).drop("deleted_at"))
    span = [*VK, "start_time", "end_time"]
    # Checkpointed so that the numbers of the ranges stay as they are.
    ranges = (parts.groupBy(*span).agg(F.min("created_at").alias("oldest_at"), F.max("created_at").alias("newest_at"))
              .withColumn("range_id", F.monotonically_increasing_id()).checkpoint())
    edges = cat.dependencies.select(*EDGE).dropna().distinct()
    same = [F.col(p) == F.col(c) for p, c in zip(PARENT, CHILD)]
    edges = edges.filter(~(same[0] & same[1] & same[2]))
    derived = ranges.select(*[F.col(v).alias(c) for v, c in zip(VK, CHILD)], "start_time", "end_time", "oldest_at",
                            F.col("range_id").alias("n_range_id")).join(edges, CHILD)
    given = ranges.select(*[F.col(v).alias(p) for v, p in zip(VK, PARENT)], F.col("start_time").alias("from_time"),
                          F.col("end_time").alias("to_time"), "newest_at", F.col("range_id").alias("f_n_range_id"))
    inputs = overlap_join(derived, given, PARENT, ("start_time", "end_time"), ("from_time", "to_time")).select(
        "f_n_range_id", "n_range_id", "oldest_at", "newest_at").checkpoint()
    newest = inputs.groupBy("n_range_id", "oldest_at").agg(F.max("newest_at").alias("newest_input_at"))
    late = newest.filter("newest_input_at > oldest_at").select("n_range_id")
    outdated = fewest_steps(inputs.select("f_n_range_id", "n_range_id"), late, ["n_range_id"])
    # A range's first partition may be older than its inputs while others are not; these look further.
    through = (inputs.join(outdated.withColumnRenamed("n_range_id", "f_n_range_id"), "f_n_range_id")
               .groupBy("n_range_id").agg((F.min("distance") + 2).alias("through")))
    found = (ranges.select(*span, F.col("range_id").alias("n_range_id")).join(newest, "n_range_id")
             .join(through, "n_range_id", "left").select(*span, "newest_input_at", "through"))
    distance = F.when(F.col("newest_input_at") > F.col("created_at"), 1).otherwise(F.col("through"))
    return (parts.join(found, span).withColumn("distance", distance.cast("int")).filter("distance is not null")
            .select("id", *VK, "path", "distance", "newest_input_at"))
