"""What the lake's files belong to: versions, partitions, or nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.catalog import Catalog
from tidemark.functions.keys import CHILD, DK, PARENT, VK
from tidemark.operators.common import current_published, current_status, version_keys
from tidemark.operators.lineage import distinct_edges, fewest_steps


def directory(path: Column | str) -> Column:
    """A directory's path without one trailing slash, as :func:`directories_above` writes it."""
    return F.regexp_replace(path, r"/\z", "")


def directories_above(path: Column | str) -> Column:
    """All directories that hold a file: what comes before each slash of its path."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def files(cat: Catalog) -> DataFrame:
    """path and size_bytes of every listed file, markers and temporary ones included."""
    return cat.lake_listing.filter(~F.col("is_dir")).select("path", "size_bytes").distinct()


def lake_storage_usage(cat: Catalog) -> DataFrame:
    """Files and bytes under each version's paths, split by whether a live, a deleted or no partition holds them.

    A file meets the directories above it by equality, so the work grows with the
    files and their depth, not with files times directories. Files under no
    version's path form one row without a version.
    """
    version = F.struct(*VK)
    roots = cat.dataset_versions.select(directory("path").alias("directory"), version.alias("vk"), F.lit(0).alias("kind"))
    live = F.when(F.col("deleted_at").isNull(), 2).otherwise(1)
    held = cat.dataset_partitions.dropna(subset=[*VK, "path"]).select(
        directory("path").alias("directory"), version.alias("vk"), live.alias("kind"))
    holders = roots.unionByName(held).groupBy("directory", "vk").agg(
        F.min("kind").alias("least"), F.max("kind").alias("most"))
    listed = files(cat)
    above = listed.filter(F.contains("path", F.lit("/"))).withColumn("directory", F.explode(directories_above("path")))
    owned = (above.join(holders, "directory").groupBy("path", "size_bytes", "vk")
             .agg(F.min("least").alias("least"), F.max("most").alias("most")).filter("least = 0"))
    state = F.element_at(F.array(F.lit("unregistered"), F.lit("deleted"), F.lit("live")), F.col("most") + 1)
    totals = [F.count("*").alias("n_files"), F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes")]
    used = owned.groupBy("vk", state.alias("state")).agg(*totals).select("vk.*", "state", "n_files", "size_bytes")
    current = current_published(cat).select(*VK, F.lit(True).alias("current"))
    used = used.join(current, VK, "left").withColumn("is_current", F.coalesce("current", F.lit(False)))
    orphans = listed.join(owned.select("path").distinct(), "path", "left_anti").agg(*totals).filter("n_files > 0")
    orphans = orphans.withColumn("state", F.lit("orphan"))
    return used.drop("current").unionByName(orphans, allowMissingColumns=True).select(
        *VK, "state", "is_current", "n_files", "size_bytes")


def retired_versions(cat: Catalog) -> DataFrame:
    """Versions that can be deleted, with the files and bytes that only such versions hold.

    Kept are the current and the never published versions of live datasets (all
    versions, if the current one isn't stored), and everything upstream of them.
    A file held by several retired versions counts for each.
    """
    versions = version_keys(cat)
    live = cat.datasets.filter("deleted_at is null").select("hub_id", F.col("id").alias("dataset_id")).distinct()
    current = current_published(cat).select(*VK)
    unstored = current.join(versions, VK, "left_anti").select(*DK)
    published = cat.published_versions.select(*VK).distinct()
    kept = versions.join(published, VK, "left_anti").union(current).union(versions.join(unstored, DK, "left_semi").select(*VK))
    kept = kept.join(live, DK, "left_semi").join(versions, VK, "left_semi").select(*VK)
    upstream = distinct_edges(cat).dropna().select(
        *[F.col(c).alias(f"f_{v}") for c, v in zip(CHILD, VK)], *[F.col(p).alias(v) for p, v in zip(PARENT, VK)])
    kept = fewest_steps(upstream.checkpoint(), kept, VK).select(*VK, F.lit(True).alias("kept"))
    roots = cat.dataset_versions.select(directory("path").alias("directory"), *VK).distinct().join(kept, VK, "left")
    above = files(cat).filter(F.contains("path", F.lit("/"))).withColumn("directory", F.explode(directories_above("path")))
    holders = above.join(roots, "directory").groupBy("path", "size_bytes").agg(
        F.max("kept").alias("kept"), F.collect_set(F.struct(*VK)).alias("versions"))
    freed = holders.filter("kept is null").select("size_bytes", F.explode("versions").alias("v")).groupBy("v").agg(
        F.count("*").alias("n_files"), F.sum("size_bytes").alias("size_bytes")).select("v.*", "n_files", "size_bytes")
    return versions.join(kept, VK, "left_anti").join(freed, VK, "left").select(
        *VK, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_files", "size_bytes")])


def read_manifest(cat: Catalog) -> DataFrame:
    """Every data file of the live datasets' current versions, once, with its partition's values and status.

    A file belongs to the partition whose directory is nearest above it, unless
    a name in between, or its own, begins with _ or a dot.
    """
    live = cat.datasets.filter("deleted_at is null").select("hub_id", F.col("id").alias("dataset_id")).distinct()
    current = current_published(cat).select(*VK).join(live, DK, "left_semi")
    parts = (cat.dataset_partitions.filter("deleted_at is null and path is not null").join(current, VK, "left_semi")
             .select(*VK, directory("path").alias("directory"), "created_at", F.col("id").alias("partition_id"), "partition_values"))
    names = F.split("path", "/")
    # Directories that have a hidden name below them don't count.
    hidden = F.transform(names, lambda n, i: F.when(n.startswith("_") | n.startswith("."), i + 1).otherwise(0))
    above = files(cat).filter(F.contains("path", F.lit("/"))).select(
        F.col("path").alias("file_path"), "size_bytes",
        F.explode(F.slice(directories_above("path"), F.greatest(F.array_max(hidden), F.lit(1)), F.size(names))).alias("directory"))
    nearest = F.struct(F.length("directory"), "created_at", "partition_id")
    owned = above.join(parts, "directory").groupBy(*VK, "file_path", "size_bytes").agg(
        F.max_by(F.struct("partition_id", "partition_values"), nearest).alias("p")).select(*VK, "file_path", "size_bytes", "p.*")
    status = current_status(cat).select("partition_id", "status")
    return owned.join(status, "partition_id", "left").select(
        *VK, "file_path", "size_bytes", "partition_id", "partition_values", F.coalesce("status", F.lit("unknown")).alias("status"))
