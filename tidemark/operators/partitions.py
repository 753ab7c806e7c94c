"""Partition directories: discovery, probing, registration and reconciliation.

Everything here works on a *listing* of the lake's storage, a DataFrame of
``(path, is_dir, size_bytes, modified_at)``: the catalog's ``lake_listing``
table, or a listing taken from a file system with
:func:`tidemark.sources.filesystem.list_tree`. Comparing the catalog with the
lake is then a handful of joins instead of one file-system call per path.

Discovery is the hive-style walk ``root/k1=v1/k2=v2/...``, one level per
declared partition key: each level joins the directories reached so far, of all
versions at once, to the listed directories right below them, and tells
partitions, intermediate levels, ignored names and layout errors apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.catalog import Catalog
from tidemark.functions.keys import VK, all_not_null
from tidemark.functions.paths import (
    decode_value,
    is_hidden,
    segment_has_key,
    segment_value,
    strip_trailing_slash,
)
from tidemark.operators.common import distinct_ids, first_version_rows



def _empty() -> Column:
    return F.array().cast("array<string>")


def listing_dirs(listing: DataFrame) -> DataFrame:
    """Directory paths of a listing, without trailing slash."""
    return (listing.filter(F.col("is_dir")).select(strip_trailing_slash(F.col("path")).alias("dir"))
            .dropna().distinct())


def _keys_upper_bound(versions: DataFrame) -> int:
    """The most partition keys any version declares (a one-row aggregate)."""
    n = versions.agg(F.max(F.size(F.coalesce("partition_keys", _empty())))).first()[0]
    return int(n or 0)


def discover_partitions(versions: DataFrame, listing: DataFrame) -> DataFrame:
    """Leaf partitions and layout errors of every version root in a listing.

    ``versions`` has VK, ``path`` (the root, trailing slash allowed) and
    ``partition_keys``. For each version row: if the root is not a listed
    directory, one ``missing_root`` error. Otherwise every directory the walk
    reaches at depth ``d`` (1..number of keys) below the root, through listed
    directories named ``k1=..``, ``k2=..`` in key order, is judged by its own
    name: ``k_d=value`` continues the walk (and is a partition at the last
    key); names beginning with ``_`` or ``.`` are ignored; anything else is a
    ``wrong_key`` error. Values are decoded from ``%XX`` escapes. With no keys
    the root itself is the one partition.
    """
    v = (versions.select(*VK, strip_trailing_slash(F.col("path")).alias("root"),
                         F.coalesce("partition_keys", _empty()).alias("keys"))
         .filter(F.col("root").isNotNull()))
    dirs = listing_dirs(listing)
    present = dirs.select(F.col("dir").alias("root"), F.lit(True).alias("_present"))
    rooted = v.join(present, "root", "left")
    no_array = F.lit(None).cast("array<string>")
    no_error = F.lit(None).cast("string")
    # Roots that are missing, and roots that are their own partition, in one pass.
    at_root = (rooted.filter(F.col("_present").isNull() | (F.size("keys") == 0))
               .select(*VK, "root", F.col("root").alias("path"),
                       F.when(F.col("_present").isNull(), no_array).otherwise(_empty())
                       .alias("partition_values"),
                       F.when(F.col("_present").isNull(), F.lit("missing_root")).otherwise(no_error)
                       .alias("error")))
    found = rooted.filter(F.col("_present").isNotNull() & (F.size("keys") > 0)).drop("_present")

    # One level at a time, from each directory reached to the listed directories right below it.
    max_keys = _keys_upper_bound(versions)
    name = F.substring_index("dir", "/", -1)
    below = dirs.select(F.col("dir").alias("path"), name.alias("_name"),
                        F.expr("left(dir, length(dir) - length(substring_index(dir, '/', -1)) - 1)").alias("_at"))
    here = found.select(*VK, "root", "keys", F.col("root").alias("_at"), _empty().alias("_values"))
    out = at_root
    for level in range(1, max_keys + 1):
        due = segment_has_key(F.col("_name"), F.element_at("keys", level))
        step = (here.filter(F.size("keys") >= level).join(below, "_at")
                .select(*VK, "root", "keys", "path", "_values", "_name", due.alias("_due")))
        values = F.concat("_values", F.array(segment_value(F.col("_name"))))
        leaf = F.col("_due") & (F.size("keys") == level)
        out = out.unionByName(step.filter(leaf | (~F.col("_due") & ~is_hidden(F.col("_name")))).select(
            *VK, "root", "path", F.when(leaf, values).otherwise(no_array).alias("partition_values"),
            F.when(leaf, no_error).otherwise(F.lit("wrong_key")).alias("error")))
        here = step.filter("_due").select(*VK, "root", "keys", F.col("path").alias("_at"), values.alias("_values"))
    return out


def discover_catalog_partitions(cat: Catalog) -> DataFrame:
    """Discovery over every dataset_versions row and the catalog's lake listing."""
    return discover_partitions(cat.dataset_versions, cat.lake_listing)


def probe_paths(paths: DataFrame, listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``status``: ``ok`` when the path (one trailing slash removed) is a listed
    directory, ``error`` when it is absent or a plain file. Contents are never read."""
    dirs = listing_dirs(listing).withColumn("_is_dir", F.lit(True))
    keyed = paths.withColumn("_probe", strip_trailing_slash(F.col(path_col)))
    return (keyed.join(dirs, keyed["_probe"] == dirs["dir"], "left")
            .withColumn("status", F.when(F.col("_is_dir"), F.lit("ok")).otherwise(F.lit("error")))
            .drop("_probe", "dir", "_is_dir"))


def probe_partition_paths(cat: Catalog) -> DataFrame:
    """Every distinct registered partition path (deleted rows included) with its probe status."""
    paths = cat.dataset_partitions.select("path").dropna().distinct()
    return probe_paths(paths, cat.lake_listing).select("path", "status")


def live_partitions(cat: Catalog) -> DataFrame:
    """Live partitions with a path and a full version key, one row per id."""
    return (distinct_ids(cat.dataset_partitions, "id", *VK, "path", "deleted_at")
            .filter(F.col("deleted_at").isNull() & all_not_null(*VK, "path")))


def verification_results(cat: Catalog) -> DataFrame:
    """(id, path, status) for every live partition, probed against the listing."""
    return probe_paths(live_partitions(cat).select("id", "path"), cat.lake_listing) \
        .select("id", "path", "status")


def check_partition_registered(cat: Catalog) -> DataFrame:
    """For every partition directory found on disk: is it registered, live, with the same values?"""
    found = discover_catalog_partitions(cat).filter(F.col("error").isNull()) \
        .select(*VK, "path", "partition_values")
    live = (cat.dataset_partitions.filter(F.col("deleted_at").isNull()
                                          & all_not_null(*VK, "path", "partition_values"))
            .select(*VK, "path", "partition_values").distinct()
            .withColumn("found", F.lit(True)))
    return (found.join(live, [*VK, "path", "partition_values"], "left")
            .select(*VK, "path", "partition_values", F.coalesce("found", F.lit(False)).alias("found")))


def new_partitions(cat: Catalog) -> DataFrame:
    """Directories of each version not yet registered, and the versions that register nothing.

    Discovery runs on the first row of each version key. A version with any
    layout error (or a missing root) registers nothing. A found directory is
    new unless a live partition of the version has the same path (trailing
    slash ignored) or the same values. Returns the discovery rows with a
    boolean ``is_new`` for leaves and the error rows as they are.
    """
    from tidemark.session import checkpoint_dir

    checkpoint_dir(cat.spark)
    # Discovery feeds both the error list and the new directories; take it once.
    found = discover_partitions(first_version_rows(cat), cat.lake_listing).checkpoint()
    bad = found.filter(F.col("error").isNotNull()).select(*VK).distinct()
    leaves = found.filter(F.col("error").isNull()).join(bad, VK, "left_anti")
    live = cat.dataset_partitions.filter(F.col("deleted_at").isNull() & all_not_null(*VK))
    by_path = (live.select(*VK, strip_trailing_slash(F.col("path")).alias("path"))
               .dropna().distinct())
    by_values = live.select(*VK, "partition_values").dropna().distinct()
    fresh = (leaves.join(by_path, [*VK, "path"], "left_anti")
             .join(by_values, [*VK, "partition_values"], "left_anti"))
    return fresh, found.filter(F.col("error").isNotNull())


def sync_partitions(cat: Catalog) -> DataFrame:
    """Rows to register for directories not yet in the catalog (count and times unknown)."""
    fresh, _errors = new_partitions(cat)
    return fresh.select(*VK, "path", "partition_values",
                        F.lit(None).cast("bigint").alias("row_count"),
                        F.lit(None).cast("timestamp").alias("start_time"),
                        F.lit(None).cast("timestamp").alias("end_time"))


def partition_id(batch: Column | str, *parts: Column) -> Column:
    """A stable id for a registered row, derived from a batch id and its key."""
    batch_col = F.lit(batch) if isinstance(batch, str) else batch
    return F.sha2(F.concat_ws("\u0000", batch_col, *[p.cast("string") for p in parts]), 256)


def lake_catalog_reconcile(cat: Catalog) -> DataFrame:
    """Registered live partitions without a directory, and leaf directories never registered."""
    live = live_partitions(cat)
    probed = probe_paths(live.select(*VK, "path", F.col("id").alias("partition_id")),
                         cat.lake_listing)
    missing = (probed.filter(F.col("status") == "error")
               .select(F.lit("missing").alias("kind"), *VK, "path", "partition_id"))
    found = discover_catalog_partitions(cat)
    bad = found.filter(F.col("error").isNotNull()).select(*VK, "root").distinct()
    leaves = found.filter(F.col("error").isNull()).join(bad, [*VK, "root"], "left_anti")
    registered = live.select(*VK, strip_trailing_slash(F.col("path")).alias("path")).distinct()
    unregistered = (leaves.join(registered, [*VK, "path"], "left_anti")
                    .select(F.lit("unregistered").alias("kind"), *VK, "path",
                            F.lit(None).cast("string").alias("partition_id"))
                    .distinct())
    return missing.unionByName(unregistered)


def parse_partition_paths(cat: Catalog) -> DataFrame:
    """Parse each registered path against its version's root and keys.

    ``error``: ``not_under_root``, ``wrong_depth`` or ``wrong_key``; otherwise
    ``values`` are the decoded segment values and ``matches`` says whether
    they equal the stored partition_values.
    """
    v = first_version_rows(cat).select(*VK, strip_trailing_slash(F.col("path")).alias("root"),
                                       F.coalesce("partition_keys", _empty()).alias("keys"))
    parts = (distinct_ids(cat.dataset_partitions, "id", *VK, "path", "partition_values")
             .filter(F.col("path").isNotNull())
             .select("id", *VK, "path", "partition_values")
             .join(v, VK, "inner"))
    p, root = F.col("path"), F.col("root")
    under = (p == root) | F.startswith(p, F.concat(root, F.lit("/")))
    rest = F.when(p == root, _empty()).otherwise(
        F.split(F.substring(p, F.length(root) + 2, 1 << 30), "/"))
    parsed = parts.withColumn("_segs", F.when(under, rest))
    keys_ok = F.forall(F.zip_with("_segs", "keys", lambda s, k: segment_has_key(s, k)),
                       lambda ok: ok)
    error = (F.when(~under, F.lit("not_under_root"))
             .when(F.size("_segs") != F.size("keys"), F.lit("wrong_depth"))
             .when(~keys_ok, F.lit("wrong_key")))
    values = F.transform("_segs", lambda s: decode_value(F.regexp_extract(s, "(?s)^[^=]*=(.*)$", 1)))
    return (parsed.withColumn("error", error)
            .withColumn("values", F.when(F.col("error").isNull(), values))
            .select("id", "values", "error",
                    F.coalesce(F.col("error").isNull() & (F.col("values") == F.col("partition_values")),
                               F.lit(False)).alias("matches")))
