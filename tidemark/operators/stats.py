"""Summaries over the catalog: status histories, size quantiles, schema changes,
personal-data inventory, rendered connection commands and version details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.catalog import Catalog
from tidemark.functions.keys import DK, ROOT, VK, all_not_null
from tidemark.functions.templates import render_template
from tidemark.operators.common import (
    current_published,
    current_status,
    distinct_ids,
    first_version_rows,
    valid_status,
    version_keys,
)
from tidemark.operators.lineage import lineage_edges, published_roots
from tidemark.operators.ordered import prefix_scan
from tidemark.operators.views import partitions_with_status


def status_change_counts(cat: Catalog) -> DataFrame:
    """Per partition: reports received, status changes between consecutive reports, errors."""
    reports = (cat.status_reports.dropDuplicates(["report_id"])
               .filter(valid_status(F.col("status")))
               .select("partition_id", "status", "updated_at", "report_id"))
    scanned = prefix_scan(reports, ["partition_id"], ["updated_at", "report_id"], "status")
    changed = F.col("prev_value").isNotNull() & (F.col("prev_value") != F.col("status"))
    return scanned.groupBy("partition_id").agg(
        F.count("*").cast("bigint").alias("n_reports"),
        F.count(F.when(changed, 1)).cast("bigint").alias("n_changes"),
        F.count(F.when(F.col("status") == "error", 1)).cast("bigint").alias("n_errors"),
        F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"))


def partition_size_quantiles(cat: Catalog, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of claimed row counts of live partitions per version.

    ``percentile_approx`` is a mergeable sketch aggregate, so a version with
    millions of partitions is summarized map-side like any other; each
    quantile is an actual row count within ``1/accuracy`` of its rank.
    """
    parts = (distinct_ids(cat.dataset_partitions, "id", *VK, "row_count", "deleted_at")
             .filter(F.col("deleted_at").isNull() & all_not_null(*VK, "row_count")
                     & (F.col("row_count") >= 0)))
    q = F.percentile_approx("row_count", [0.5, 0.9, 0.99], accuracy)
    return (parts.groupBy(*VK).agg(F.count("*").cast("bigint").alias("n"), q.alias("_q"))
            .select(*VK, "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                for i, name in enumerate(["p50", "p90", "p99"])]))


def schema_diff(cat: Catalog) -> DataFrame:
    """Declared columns added, removed or retyped between consecutive versions of a dataset."""
    versions = first_version_rows(cat).select(*VK, "columns")
    order = prefix_scan(versions.select(*VK), DK, ["version"], "version") \
        .select(*DK, F.col("prev_value").alias("from_version"), F.col("version").alias("to_version")) \
        .filter(F.col("from_version").isNotNull())
    cols = (versions.select(*VK, F.posexplode("columns").alias("_i", "c"))
            .select(*VK, F.col("c.name").alias("column_name"), F.col("c.type_id").alias("type_id"),
                    F.col("c.position").alias("position"), "_i")
            .filter(F.col("column_name").isNotNull())
            .groupBy(*VK, "column_name")
            .agg(F.min_by("type_id", F.struct("position", "_i")).alias("type_id")))
    old = cols.select(*DK, F.col("version").alias("from_version"), "column_name",
                      F.col("type_id").alias("old_type_id"))
    new = cols.select(*DK, F.col("version").alias("to_version"), "column_name",
                      F.col("type_id").alias("new_type_id"))
    left = order.join(old, [*DK, "from_version"], "inner")
    right = order.join(new, [*DK, "to_version"], "inner")
    # Markers tell a column missing on one side from one declared with a null type.
    marked_left = left.withColumn("_l", F.lit(True))
    marked_right = right.withColumn("_r", F.lit(True))
    both = marked_left.join(marked_right, [*DK, "from_version", "to_version", "column_name"],
                            "full_outer")
    change = (F.when(F.col("_l").isNull(), F.lit("added"))
              .when(F.col("_r").isNull(), F.lit("removed"))
              .when(~F.col("old_type_id").eqNullSafe(F.col("new_type_id")), F.lit("type_changed")))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*DK, "from_version", "to_version", "column_name", "change",
                    F.when(F.col("change") != "added", F.col("old_type_id")).alias("old_type_id"),
                    F.when(F.col("change") != "removed", F.col("new_type_id")).alias("new_type_id")))


def pii_column_inventory(cat: Catalog) -> DataFrame:
    """Personal-data columns declared by the current published version of each live dataset."""
    live = cat.datasets.filter(F.col("deleted_at").isNull()).select(
        "hub_id", F.col("id").alias("dataset_id"), F.col("name").alias("dataset_name"))
    cur = current_published(cat).select(*VK).join(live, DK, "inner")
    cols = (cat.dataset_versions.select(*VK, F.explode("columns").alias("c"))
            .filter(F.coalesce(F.col("c.has_pii"), F.lit(False))))
    hubs = cat.hubs.select(F.col("id").alias("hub_id"), F.col("name").alias("hub_name"))
    return (cur.join(cols, VK, "inner").join(hubs, "hub_id", "left")
            .select("hub_id", "hub_name", "dataset_id", "dataset_name", "version",
                    F.col("c.name").alias("column_name"), F.col("c.type_id").alias("type_id"),
                    F.col("c.position").alias("position")))


def render_connections(cat: Catalog) -> DataFrame:
    """The client command of every connection whose connector is seeded."""
    conns = cat.datasets.select(F.explode("connections").alias("c")).select("c.id", "c.connector_id",
                                                                            "c.path")
    connectors = cat.connectors.select(F.col("id").alias("connector_id"), "config", "template")
    return (conns.join(F.broadcast(connectors), "connector_id", "inner")
            .select("id", render_template(F.col("template"), F.col("config"), F.col("path"))
                    .alias("connection")))


def version_detail(cat: Catalog, roots: DataFrame | None = None) -> DataFrame:
    """All there is to know about every version, one row per part of it.

    ``part`` says which column is filled: ``version`` (one row: backend, path,
    keys and the declared columns in order), ``partition`` (a row per registered
    partition, with its current status), or ``down`` and ``up`` (a row per edge of
    its whole lineage, ends named). Rows stay small however many partitions or
    edges a version has. With ``roots`` (root_hub_id, root_dataset_id,
    root_version), only these versions. Without, lineage is that of current
    published versions, because that of all versions grows with their square.
    """
    if roots is None:
        keys, roots = version_keys(cat), published_roots(cat)
    else:
        keys = roots.select(*[F.col(r).alias(v) for r, v in zip(ROOT, VK)]).distinct()
    column = F.transform("columns", lambda c: F.struct(
        *[c[f].alias(f) for f in ("position", "name", "type_id", "description", "is_nullable", "is_unique", "has_pii")]))
    version = (first_version_rows(cat).join(keys, VK, "left_semi").join(cat.backends.select(
        F.col("id").alias("backend_id"), "module"), "backend_id", "left").select(
        *VK, F.lit("version").alias("part"), F.struct(
            "module", "path", "partition_keys", "description", "is_overlapping", "created_at",
            F.array_sort(column).alias("columns")).alias("version_record")))
    partition = partitions_with_status(cat).join(keys, VK, "left_semi").select(
        *VK, F.lit("partition").alias("part"), F.struct(
            "id", "path", "partition_values", "row_count", "start_time", "end_time", "status",
            "updated_at").alias("partition"))
    edges = lineage_edges(cat, roots)
    ends = [c for c in edges.columns if c.startswith(("parent_", "child_"))]
    edge = edges.select(*[F.col(r).alias(v) for r, v in zip(ROOT, VK)], F.col("direction").alias("part"),
                        F.struct(*ends).alias("edge"))
    return version.unionByName(partition, allowMissingColumns=True).unionByName(edge, allowMissingColumns=True)


def dataset_freshness(cat: Catalog) -> DataFrame:
    """How far each live dataset's current published version reaches, and how verified it is.

    Per live dataset with a current publication: its live partitions, the
    latest end time they cover, how many are currently ``ok``, how many were
    never checked, and the latest status time. A staleness alert compares
    ``covered_until`` with the expected delivery time.
    """
    live = cat.datasets.filter(F.col("deleted_at").isNull()).select(
        "hub_id", F.col("id").alias("dataset_id"))
    cur = current_published(cat).select(*VK).join(live, DK, "inner")
    parts = (distinct_ids(cat.dataset_partitions, "id", *VK, "end_time", "deleted_at")
             .filter(F.col("deleted_at").isNull() & all_not_null(*VK))
             .join(cur, VK, "left_semi")
             .select("id", *VK, "end_time"))
    status = current_status(cat).select(F.col("partition_id").alias("id"), "status", "updated_at")
    per_version = (parts.join(status, "id", "left").groupBy(*VK).agg(
        F.count("*").alias("n_live_partitions"),
        F.max("end_time").alias("covered_until"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("n_ok"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("n_unverified"),
        F.max("updated_at").alias("last_verified_at")))
    return (cur.join(per_version, VK, "left")
            .select(*VK, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in ("n_live_partitions",)],
                    "covered_until",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_ok", "n_unverified")],
                    "last_verified_at"))


def hub_lineage_matrix(cat: Catalog) -> DataFrame:
    """Lineage between hubs: per (parent hub, child hub), edges and versions on each side.

    A dependency map for ownership reviews: which hubs feed which, and how
    widely. Distinct edges only; edges within one hub are included.
    """
    edges = cat.dependencies.distinct().filter(all_not_null("parent_hub_id", "child_hub_id"))
    parent = F.concat_ws(":", "parent_hub_id", "parent_dataset_id", F.col("parent_version").cast("string"))
    child = F.concat_ws(":", "child_hub_id", "child_dataset_id", F.col("child_version").cast("string"))
    return edges.groupBy("parent_hub_id", "child_hub_id").agg(
        F.count("*").cast("bigint").alias("n_edges"),
        F.countDistinct(parent).cast("bigint").alias("n_parent_versions"),
        F.countDistinct(child).cast("bigint").alias("n_child_versions"))


def publication_history(cat: Catalog) -> DataFrame:
    """Per dataset: how often and when it was published, and its current version."""
    pv = cat.published_versions
    cur = current_published(cat).select(*DK, F.col("version").alias("current_version"))
    hist = pv.groupBy(*DK).agg(
        F.count("*").cast("bigint").alias("n_publications"),
        F.countDistinct("version").cast("bigint").alias("n_versions_published"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"))
    return hist.join(cur, DK, "inner").select(
        *DK, "n_publications", "n_versions_published", "first_published_at", "last_published_at",
        "current_version")
