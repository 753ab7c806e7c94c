"""Catalog listings: the read views a catalog browser shows.

Each function takes a :class:`~tidemark.catalog.Catalog` and returns a lazy
DataFrame for every key at once; filtering one hub or dataset is left to the
caller, and Catalyst pushes such a filter down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.catalog import Catalog
from tidemark.functions.keys import VK, all_not_null
from tidemark.operators.common import (
    current_published,
    current_role_rows,
    current_status,
    distinct_ids,
    live_memberships,
    pick_per_key,
)


def list_users(cat: Catalog) -> DataFrame:
    """All users, oldest first."""
    return cat.users.select("id", "email", "created_at").orderBy("created_at", "id")


def list_teams(cat: Catalog) -> DataFrame:
    """All teams, oldest first."""
    return cat.teams.select("id", "name", "created_at").orderBy("created_at", "id")


def list_hubs(cat: Catalog) -> DataFrame:
    """Hubs with their owning team's name, oldest first."""
    teams = cat.teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    return (cat.hubs.join(teams, "team_id", "inner")
            .select("id", "name", "team_id", "team_name", "created_at")
            .orderBy("created_at", "id"))


def current_published_versions(cat: Catalog) -> DataFrame:
    """The current published version of every dataset (latest publication wins)."""
    return current_published(cat).select("hub_id", "dataset_id", "version", "published_at")


def live_datasets_with_current(cat: Catalog) -> DataFrame:
    """Every live dataset with its current published version, null if never published.

    The publication log is reduced to one row per dataset (a map-side combined
    aggregate) before the join. Unordered.
    """
    cur = current_published(cat).withColumnRenamed("dataset_id", "id")
    return (cat.datasets.filter(F.col("deleted_at").isNull())
            .join(cur, ["hub_id", "id"], "left")
            .select("hub_id", "id", "name", "created_at", "version", "published_at"))


def list_datasets(cat: Catalog) -> DataFrame:
    """The catalog's main listing: live datasets with their current version, oldest first."""
    return live_datasets_with_current(cat).orderBy("created_at", "id")


def current_members(cat: Catalog) -> DataFrame:
    """Current memberships: newest live row per (team, user), with the user's email."""
    live = live_memberships(cat)
    newest = pick_per_key(live, ["team_id", "user_id"], ["created_at", "id"])
    users = cat.users.select(F.col("id").alias("user_id"), F.col("email").alias("user_email"))
    return newest.join(users, "user_id", "inner").select(
        "team_id", "user_id", "user_email", "created_at")


def current_roles(cat: Catalog) -> DataFrame:
    """The newest grant of every team on every existing hub, even a downgrade."""
    hubs = cat.hubs.select(F.col("id").alias("hub_id"), F.col("name").alias("hub_name"))
    return (current_role_rows(cat).join(hubs, "hub_id", "inner")
            .select("team_id", "hub_id", "hub_name", "access_level", "created_at"))


def versions_with_backend(cat: Catalog) -> DataFrame:
    """Versions with the module name of their (seeded) backend."""
    backends = cat.backends.select(F.col("id").alias("backend_id"), "module")
    return (cat.dataset_versions.join(F.broadcast(backends), "backend_id", "inner")
            .select("hub_id", "dataset_id", "version", "partition_keys", "module", "path",
                    "description", "is_overlapping", "created_at"))


def list_versions(cat: Catalog) -> DataFrame:
    """Every version with its backend and whether it is its dataset's current publication."""
    cur = current_published(cat).select(*VK, F.lit(True).alias("_cur"))
    return (versions_with_backend(cat).join(cur, VK, "left")
            .select("hub_id", "dataset_id", "version", "module", "path", "description",
                    "created_at", F.coalesce("_cur", F.lit(False)).alias("published"))
            .orderBy("hub_id", "dataset_id", "created_at", "version"))


def version_columns(cat: Catalog) -> DataFrame:
    """Declared schema of every version, one row per column of a seeded type, by position."""
    types = cat.types.select(F.col("id").alias("type_id"), F.col("name").alias("type_name"))
    cols = cat.dataset_versions.select(*VK, F.explode("columns").alias("c")).select(*VK, "c.*")
    return (cols.join(F.broadcast(types), "type_id", "inner")
            .select(*VK, "name", "type_name", "position", "description", "is_nullable",
                    "is_unique", "has_pii")
            .orderBy(*VK, "position"))


def partitions_with_status(cat: Catalog) -> DataFrame:
    """Every registered partition with its current status (``unknown`` if never checked).

    Ordered within a version by end time ascending (nulls last), then start time
    descending (nulls first), as the catalog's detail page lists them.
    """
    parts = distinct_ids(cat.dataset_partitions, "id", *VK, "partition_values", "path",
                         "row_count", "start_time", "end_time", "created_at").filter(all_not_null(*VK))
    status = current_status(cat).select("partition_id", "status", "updated_at")
    return (parts.join(status, parts["id"] == status["partition_id"], "left")
            .select("id", *VK, "partition_values", "path", "row_count", "start_time", "end_time",
                    "created_at", F.coalesce("status", F.lit("unknown")).alias("status"),
                    "updated_at")
            .orderBy(*VK, F.asc_nulls_last("end_time"), F.desc_nulls_first("start_time"), "id"))


def unhealthy_partitions(cat: Catalog) -> DataFrame:
    """Live partitions whose current status is not ok, including never checked ones."""
    parts = (distinct_ids(cat.dataset_partitions, "id", *VK, "path", "deleted_at")
             .filter(all_not_null(*VK) & F.col("deleted_at").isNull()))
    status = current_status(cat).select("partition_id", "status", "updated_at")
    return (parts.join(status, parts["id"] == status["partition_id"], "left")
            .select("id", *VK, "path", F.coalesce("status", F.lit("unknown")).alias("status"),
                    "updated_at")
            .filter(F.col("status") != "ok"))


def dataset_connections(cat: Catalog) -> DataFrame:
    """Every connection of every dataset with its (seeded) connector's name, newest first."""
    conns = (cat.datasets.select(F.col("hub_id"), F.col("id").alias("dataset_id"),
                                 F.explode("connections").alias("c"))
             .select("c.id", "hub_id", "dataset_id", "c.connector_id", "c.path", "c.created_at"))
    connectors = cat.connectors.select(F.col("id").alias("connector_id"),
                                       F.col("name").alias("connector_name"))
    return (conns.join(F.broadcast(connectors), "connector_id", "inner")
            .select("id", "hub_id", "dataset_id", "connector_id", "connector_name", "path",
                    "created_at")
            .orderBy(F.desc_nulls_last("created_at"), "id"))


def published_with_names(cat: Catalog) -> DataFrame:
    """Current published versions with hub and dataset display names."""
    hubs = cat.hubs.select(F.col("id").alias("hub_id"), F.col("name").alias("hub_name"))
    ds = cat.datasets.select("hub_id", F.col("id").alias("dataset_id"),
                             F.col("name").alias("dataset_name"))
    return (current_published(cat).join(hubs, "hub_id", "inner").join(ds, ["hub_id", "dataset_id"], "inner")
            .select("hub_id", "dataset_id", "version", "hub_name", "dataset_name", "published_at"))


def published_tree(cat: Catalog) -> DataFrame:
    """Current published versions nested as hub -> ``dataset_id:name`` -> versions.

    Two aggregation steps: versions per dataset, then a map per hub. The map of
    one hub is one row, so it grows with the hub's dataset count.
    """
    rows = published_with_names(cat)
    per_ds = (rows.groupBy("hub_id", "hub_name", "dataset_id", "dataset_name")
              .agg(F.array_sort(F.collect_list("version")).alias("versions")))
    return (per_ds.groupBy("hub_id", "hub_name")
            .agg(F.map_from_entries(F.collect_list(F.struct(
                F.concat_ws(":", "dataset_id", "dataset_name"), "versions"))).alias("datasets")))


def list_partitions(cat: Catalog) -> DataFrame:
    """Every registered partition of every version, newest first within a version."""
    return (distinct_ids(cat.dataset_partitions, "id", *VK, "path", "created_at")
            .filter(all_not_null(*VK))
            .select(*VK, "id", "path", "created_at")
            .orderBy(*VK, F.desc_nulls_last("created_at"), "id")
            .drop("created_at"))


def version_locations(cat: Catalog) -> DataFrame:
    """Where each version lives: backend, ordered partition keys and root path."""
    return cat.dataset_versions.select(*VK, "backend_id", "partition_keys", "path")


def lookup_names(cat: Catalog) -> DataFrame:
    """Hub, owning team and dataset display names for the ids partitions carry."""
    keys = (cat.dataset_partitions.select("hub_id", "dataset_id")
            .filter(all_not_null("hub_id", "dataset_id")).distinct())
    hubs = cat.hubs.select(F.col("id").alias("hub_id"), F.col("name").alias("hub_name"), "team_id")
    teams = cat.teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    hub_names = hubs.join(teams, "team_id", "left")
    ds = cat.datasets.select("hub_id", F.col("id").alias("dataset_id"),
                             F.col("name").alias("dataset_name"))
    return (keys.join(hub_names, "hub_id", "left").join(ds, ["hub_id", "dataset_id"], "left")
            .select("hub_id", "dataset_id", "hub_name", "team_id", "team_name", "dataset_name"))


def next_version(cat: Catalog) -> DataFrame:
    """The number a new version of each dataset would get: highest version + 1, or 1."""
    top = (cat.dataset_versions.groupBy("hub_id", F.col("dataset_id").alias("id"))
           .agg(F.max("version").alias("_top")))
    return (cat.datasets.select("hub_id", "id").join(top, ["hub_id", "id"], "left")
            .select("hub_id", "id", F.coalesce(F.col("_top") + 1, F.lit(1)).cast("int")
                    .alias("next_version")))


def dataset_detail(cat: Catalog) -> DataFrame:
    """One record per dataset with all its connections (connector names), newest first."""
    connectors = cat.connectors.select(F.col("id").alias("connector_id"),
                                       F.col("name").alias("connector_name"))
    conns = (cat.datasets.select(F.col("hub_id"), F.col("id").alias("dataset_id"),
                                 F.explode("connections").alias("c"))
             .select("hub_id", "dataset_id", "c.*")
             .join(F.broadcast(connectors), "connector_id", "inner"))
    # Sort key first so array_sort orders newest first, then by id.
    nested = (conns.groupBy("hub_id", "dataset_id")
              .agg(F.array_sort(F.collect_list(F.struct(
                  (-F.unix_micros("created_at")).alias("k"), F.col("id").alias("i"),
                  F.struct("id", "connector_id", "connector_name", "path", "created_at")
                  .alias("v")))).alias("_c"))
              .select(F.col("hub_id"), F.col("dataset_id").alias("id"),
                      F.transform("_c", lambda x: x["v"]).alias("connections")))
    empty = F.array().cast(
        "array<struct<id:string,connector_id:int,connector_name:string,path:string,"
        "created_at:timestamp>>")
    return (cat.datasets.select("hub_id", "id", "name").join(nested, ["hub_id", "id"], "left")
            .select("hub_id", "id", "name", F.coalesce("connections", empty).alias("connections")))


def hub_storage_summary(cat: Catalog) -> DataFrame:
    """Per hub: live datasets, versions, live partitions and claimed rows."""
    ds = (cat.datasets.filter(F.col("deleted_at").isNull()).groupBy("hub_id")
          .agg(F.count("*").alias("n_live_datasets")))
    vs = (cat.dataset_versions.select(*VK).distinct().groupBy("hub_id")
          .agg(F.count("*").alias("n_versions")))
    parts = (distinct_ids(cat.dataset_partitions, "id", "hub_id", "row_count", "deleted_at")
             .filter(F.col("deleted_at").isNull() & F.col("hub_id").isNotNull())
             .groupBy("hub_id")
             .agg(F.count("*").alias("n_live_partitions"),
                  F.sum(F.when(F.col("row_count") >= 0, F.col("row_count"))).alias("total_rows")))
    out = cat.hubs.select(F.col("id").alias("hub_id"), "name")
    for agg in (ds, vs, parts):
        out = out.join(agg, "hub_id", "left")
    return out.select(
        "hub_id", "name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_live_datasets", "n_versions", "n_live_partitions", "total_rows")])


def version_coverage_summary(cat: Catalog) -> DataFrame:
    """Per version: partition counts, claimed rows and the covered time span."""
    parts = distinct_ids(cat.dataset_partitions, "id", *VK, "row_count", "start_time", "end_time",
                         "deleted_at").filter(all_not_null(*VK))
    live = F.col("deleted_at").isNull()
    return parts.groupBy(*VK).agg(
        F.count(F.when(live, 1)).alias("n_live"),
        F.count(F.when(~live, 1)).alias("n_deleted"),
        F.count(F.when(live & (F.col("start_time").isNull() | F.col("end_time").isNull()), 1))
        .alias("n_without_times"),
        F.coalesce(F.sum(F.when(live & (F.col("row_count") >= 0), F.col("row_count"))), F.lit(0))
        .cast("bigint").alias("total_rows"),
        F.min(F.when(live, F.col("start_time"))).alias("min_start"),
        F.max(F.when(live, F.col("end_time"))).alias("max_end"),
    )



def resolve_emails(cat: Catalog, requests: DataFrame, email_col: str = "email") -> DataFrame:
    """Add ``user_id`` to requests that name users by email (exact text).

    Emails are not unique: a shared address resolves to every user holding it,
    so a request may come back once per matching user; an unknown address gets
    a null ``user_id``.
    """
    users = cat.users.select(F.col("email").alias(email_col), F.col("id").alias("user_id")) \
        .filter(F.col(email_col).isNotNull())
    return requests.join(users, email_col, "left")
