"""Catalog jobs that write tables: ingestion, exports, audits, verification, registration.

Each job takes the catalog and an output folder, writes with Spark's writers,
and returns the written rows read back, so what a caller sees is what was
committed. A replaced output is written as a new snapshot (the newest
committed snapshot is current; nothing is deleted); appends skip rows already
stored, so a rerun on the same input leaves the same current content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.catalog import Catalog, read_table
from tidemark.functions.keys import EDGE, VK, vk_text
from tidemark.operators import checks, intervals, partitions, views
from tidemark.session import checkpoint_dir
from tidemark.sources.sinks import SnapshotTable, append_new, join_path, replace_table


def load_catalog_summary(cat: Catalog) -> DataFrame:
    """Rows and top-level column count of every catalog table and seeded lookup.

    Every table is read with its declared schema (a stored schema that differs
    is an error). Counts are computed in one job over a union of per-table
    counts.
    """
    spark = cat.spark
    frames = [(t, cat.table(t)) for t in S.TABLE_NAMES]
    frames += [("types", cat.types), ("backends", cat.backends), ("connectors", cat.connectors)]
    out = None
    for name, df in frames:
        part = df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table"), F.col("rows").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"))
        out = part if out is None else out.unionByName(part)
    return out


def catalog_ingest(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Read raw catalog tables, quarantine broken or repeated rows, write clean tables.

    A row is quarantined when it breaks a row rule of its table; of identical
    rows all but one are quarantined as repeats. ``out/clean/<table>`` gets the
    clean rows with the table's own schema, which :func:`ingested_catalog`
    opens; ``out/quarantine/<table>`` gets each different quarantined ``row``
    with its table, the broken ``rule`` and how many ``copies`` it stands for.
    Both are new snapshots, so a rerun replaces them. Returns one row per table
    with rows read, clean and quarantined.
    """
    checkpoint_dir(spark)
    summary = None
    for t in S.TABLE_NAMES:
        df = read_table(spark, join_path(root, f"{t}.parquet"), S.TABLES[t])
        if t in checks.ROW_RULE_TABLES:
            failed = F.transform(checks.failed_rules(t, df),
                                 lambda f: F.concat_ws(":", f["column"], f["rule"]))
            rules = F.when(F.size(failed) > 0, F.array_join(failed, ","))
        else:
            rules = F.lit(None).cast("string")
        counted = (df.select(F.struct(*df.columns).alias("row"), rules.alias("rule"))
                   .groupBy("row", "rule").agg(F.count("*").alias("copies")).checkpoint())
        replace_table(counted.filter("rule is null").select("row.*"), join_path(out, "clean", t))
        spare = F.col("copies") - F.when(F.col("rule").isNull(), 1).otherwise(0)
        replace_table(counted.filter(spare > 0).select(
            F.lit(t).alias("table"), F.coalesce("rule", F.lit("repeat")).alias("rule"), spare.alias("copies"), "row"),
            join_path(out, "quarantine", t))
        total = [F.coalesce(F.sum(n), F.lit(0)).cast("bigint") for n in (F.col("copies"), F.col("copies") - spare, spare)]
        counts = counted.agg(*[n.alias(c) for n, c in zip(total, ("rows_read", "rows_clean", "rows_quarantined"))]) \
            .select(F.lit(t).alias("table"), "*")
        summary = counts if summary is None else summary.unionByName(counts)
    return replace_table(summary, join_path(out, "summary"))


def ingested_catalog(spark: SparkSession, out: str) -> Catalog:
    """The clean tables of the newest :func:`catalog_ingest` into ``out``, as a catalog."""
    return Catalog(spark, **{t: read_table(spark, SnapshotTable(spark, join_path(out, "clean", t)).current_path(),
                                           S.TABLES[t]) for t in S.TABLE_NAMES})


def export_dataset_listing(cat: Catalog, out: str) -> DataFrame:
    """Write the main listing (live datasets with current versions), partitioned by hub."""
    hubs = cat.hubs.select(F.col("id").alias("hub_id"), F.col("name").alias("hub_name"))
    listing = views.live_datasets_with_current(cat).join(hubs, "hub_id", "left").select(
        "hub_id", "hub_name", "id", "name", "version", "created_at", "published_at")
    written = replace_table(listing.sortWithinPartitions("hub_id"), out, ["hub_id"])
    return written.select("hub_id", "hub_name", "id", "name", "version", "created_at",
                          "published_at")


def integrity_findings(cat: Catalog) -> DataFrame:
    """Every finding of the row, key, reference and overlap checks, once each."""
    rows = checks.check_rows(cat).select(
        F.lit("rows").alias("check"), "table", F.concat_ws(":", "rule", "column").alias("rule"),
        "row_key")
    unique = checks.check_unique(cat).select(
        F.lit("unique").alias("check"), "table", "rule", F.col("key").alias("row_key"))
    refs = checks.check_references(cat).select(F.lit("references").alias("check"), "table",
                                                "rule", "row_key")
    overlap = (intervals.check_no_overlap(cat).filter(~F.col("passed"))
               .select(F.lit("overlap").alias("check"), F.lit("dataset_versions").alias("table"),
                       F.lit("overlap").alias("rule"),
                       vk_text("hub_id", "dataset_id", "version").alias("row_key")))
    return rows.unionByName(unique).unionByName(refs).unionByName(overlap).distinct()


def run_integrity_audit(cat: Catalog, out: str) -> DataFrame:
    """Write the findings table and per-check counts as new snapshots; return the findings."""
    findings = replace_table(integrity_findings(cat), join_path(out, "findings"))
    replace_table(findings.groupBy("check", "table").agg(F.count("*").alias("n")),
                  join_path(out, "counts"))
    return findings


def verify_partitions(cat: Catalog, statuses_path: str, now: Column | None = None) -> DataFrame:
    """Mark every live partition queued, probe its directory, record ok or error.

    The queued marks are committed to the status table before probing, then
    the probe results are merged over them with the run's time. Returns
    (id, path, status) per probed partition.
    """
    now = now if now is not None else F.current_timestamp()
    table = SnapshotTable(cat.spark, statuses_path)
    probed = partitions.live_partitions(cat).select("id", "path")
    queued = probed.select(F.col("id").alias("partition_id"), F.lit("queued").alias("status"),
                           now.alias("updated_at"), F.lit(None).cast("bigint").alias("report_id"))
    table.upsert(queued, ["partition_id"], ["updated_at"], S.PARTITION_STATUSES)
    results = partitions.verification_results(cat)
    final = results.select(F.col("id").alias("partition_id"), "status", now.alias("updated_at"),
                           F.lit(None).cast("bigint").alias("report_id"))
    table.upsert(final, ["partition_id"], ["updated_at"], S.PARTITION_STATUSES)
    return results


def register_new_partitions(cat: Catalog, partitions_path: str, batch: str,
                            new: DataFrame | None = None) -> DataFrame:
    """Append newly discovered partition directories to a stored partitions table.

    A directory that a live stored row already has is skipped, so a run
    repeated after a stop adds nothing; one whose rows are all deleted counts as
    new. Ids derive from ``batch``, version key and path, so each run needs a
    batch name of its own. Returns the appended rows.
    """
    new = new if new is not None else partitions.sync_partitions(cat)
    rows = new.select(
        partitions.partition_id(batch, *[F.col(c) for c in VK], F.col("path"))
        .alias("id"), *VK, "partition_values", "path", "row_count", "start_time", "end_time",
        F.current_timestamp().alias("created_at"), F.lit(None).cast("timestamp").alias("deleted_at"))
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in S.TABLES["dataset_partitions"].fields])
    return append_new(rows, partitions_path, [*VK, "path"], "deleted_at is null")


# Bulk changes as jobs: decide, commit the decisions, then append the accepted rows.
def _commit_decisions(decisions: DataFrame, out: str) -> DataFrame:
    """Write every decision (accepted or with its reason) and the refused ones apart."""
    written = replace_table(decisions, join_path(out, "decisions"))
    replace_table(written.filter(~F.col("accepted")), join_path(out, "rejected"))
    return written


def _append_accepted(requests: DataFrame, decisions: DataFrame, key: str, out: str, table: str) -> None:
    accepted = decisions.filter("accepted").select(F.col(key).alias("_key")).distinct()
    rows = requests.join(accepted, requests[key] == accepted["_key"], "left_semi")
    append_new(rows, join_path(out, table), [key])


def apply_members(cat: Catalog, out: str) -> DataFrame:
    """Decide membership requests and append the accepted memberships."""
    from tidemark.operators import changes

    decisions = _commit_decisions(changes.add_members(cat), out)
    _append_accepted(cat.team_members.distinct(), decisions, "id", out, "team_members")
    return decisions


def apply_datasets(cat: Catalog, out: str) -> DataFrame:
    """Decide dataset registrations and append the accepted datasets."""
    from tidemark.operators import changes

    decisions = _commit_decisions(changes.add_datasets(cat), out)
    _append_accepted(cat.datasets, decisions, "id", out, "datasets")
    return decisions


def apply_partitions(cat: Catalog, out: str) -> DataFrame:
    """Decide partition registrations, append the accepted ones, keep the refused with reasons."""
    from tidemark.operators import changes

    decisions = _commit_decisions(changes.add_partitions(cat), out)
    _append_accepted(cat.dataset_partitions.distinct(), decisions, "id", out, "dataset_partitions")
    return decisions


def apply_connections(cat: Catalog, out: str) -> DataFrame:
    """Decide connection bindings and append the accepted connections."""
    from tidemark.operators import changes

    decisions = _commit_decisions(changes.add_connections(cat), out)
    conns = (cat.datasets.select(F.col("hub_id"), F.col("id").alias("dataset_id"),
                                 F.explode("connections").alias("c"))
             .select("c.id", "hub_id", "dataset_id", "c.connector_id", "c.path", "c.created_at"))
    _append_accepted(conns, decisions, "id", out, "connections")
    return decisions


def apply_publications(cat: Catalog, out: str) -> DataFrame:
    """Replay publications, append the accepted ones and keep the refused with reasons."""
    from tidemark.operators import changes

    decisions = _commit_decisions(changes.publish_versions(cat), out)
    append_new(decisions.filter("accepted").select(*VK, "published_at"),
               join_path(out, "published_versions"), [*VK, "published_at"])
    return decisions


def apply_versions(cat: Catalog, out: str, requests: DataFrame | None = None,
                   edges: DataFrame | None = None) -> DataFrame:
    """Validate and number version requests; write versions, their columns and parent edges."""
    from tidemark.operators import changes

    numbered = changes.numbered_versions(cat, requests, edges)
    staged = replace_table(numbered, join_path(out, "numbered"))
    versions, columns, links = changes.version_rows(cat, staged, edges)
    append_new(versions, join_path(out, "dataset_versions"), [*VK, "path"])
    append_new(columns, join_path(out, "columns"), [*VK, "name", "position"])
    append_new(links, join_path(out, "dependencies"), EDGE)
    decisions = staged.select(*VK, "path", "accepted", "reason", "new_version")
    replace_table(decisions.filter(~F.col("accepted")), join_path(out, "rejected"))
    return decisions


def apply_clones(cat: Catalog, out: str) -> DataFrame:
    """Start new versions from current publications and hand them to version registration."""
    from tidemark.operators import changes

    clones = replace_table(changes.clone_versions(cat), join_path(out, "clones"))
    apply_versions(cat, join_path(out, "versions"),
                   changes.clone_requests(clones, F.current_timestamp()), cat.dependencies.filter("false"))
    return clones


def apply_statuses(cat: Catalog, statuses_path: str, out: str) -> DataFrame:
    """Apply status updates in report order to the status table; keep refused updates."""
    from tidemark.operators import changes

    current, rejected = changes.apply_statuses(cat)
    replace_table(rejected, join_path(out, "rejected"))
    table = SnapshotTable(cat.spark, statuses_path)
    accepted = replace_table(current, join_path(out, "accepted"))
    table.upsert(accepted, ["partition_id"], ["report_id"], S.PARTITION_STATUSES)
    return accepted


def queue_for_verification(cat: Catalog, statuses_path: str, now: Column | None = None) -> DataFrame:
    """Mark live partitions of local-file-system versions queued in the status table."""
    from tidemark.operators import changes

    now = now if now is not None else F.current_timestamp()
    queued = replace_table(changes.queue_partitions(cat, now), statuses_path.rstrip("/") + "-queued")
    rows = queued.select("partition_id", "status", "updated_at",
                         F.lit(None).cast("bigint").alias("report_id"))
    SnapshotTable(cat.spark, statuses_path).upsert(rows, ["partition_id"], ["updated_at"],
                                                   S.PARTITION_STATUSES)
    return queued


def sync_catalog_partitions(cat: Catalog, out: str) -> DataFrame:
    """Register new partition directories and report the versions with layout errors."""
    fresh, errors = partitions.new_partitions(cat)
    replace_table(errors.select(*VK, "root", "path", "error"), join_path(out, "layout_errors"))
    new = fresh.select(*VK, "path", "partition_values",
                       F.lit(None).cast("bigint").alias("row_count"),
                       F.lit(None).cast("timestamp").alias("start_time"),
                       F.lit(None).cast("timestamp").alias("end_time"))
    appended = register_new_partitions(cat, join_path(out, "dataset_partitions"), uuid.uuid4().hex, new)
    return appended.select(*VK, "path", "partition_values", "row_count", "start_time", "end_time")


def apply_hubs(cat: Catalog, requests: DataFrame, out: str, batch: str) -> DataFrame:
    """Decide hub requests; append accepted hubs and an admin grant for each, same time stamp.

    Ids derive from ``batch`` and the request's seq: every batch needs a name of
    its own, and a batch run again under its name adds nothing.
    """
    from tidemark.operators import changes

    decisions = _commit_decisions(changes.add_hubs(cat, requests), out)
    hubs, roles = changes.hub_rows(decisions, F.current_timestamp(), batch)
    # Both tables are written from one staged copy, so hub and grant share one time stamp.
    staged = replace_table(hubs.join(roles.select(F.col("hub_id").alias("id"),
                                                  F.col("id").alias("role_id")), "id"),
                           join_path(out, "staged_hubs"))
    append_new(staged.select("id", "team_id", "name", "created_at"), join_path(out, "hubs"), ["id"])
    append_new(staged.select(F.col("role_id").alias("id"), "team_id", F.col("id").alias("hub_id"),
                             F.lit("admin").alias("access_level"), "created_at"),
               join_path(out, "team_roles"), ["id"])
    return decisions.drop("seq")


def apply_principals(cat: Catalog, requests: DataFrame, out: str, batch: str) -> DataFrame:
    """Decide user and team requests; append accepted users (no passwords) and teams.

    Ids derive from ``batch`` and source_id; see :func:`apply_hubs`.
    """
    from tidemark.operators import changes

    decisions = _commit_decisions(changes.add_principals(cat, requests), out)
    accepted = decisions.filter("accepted")
    new_id = F.sha2(F.concat_ws("|", F.lit(batch), "kind", "source_id"), 256)
    append_new(accepted.filter(F.col("kind") == "user").select(
        new_id.alias("id"), F.col("value").alias("email"), F.current_timestamp().alias("created_at")),
        join_path(out, "users"), ["id"])
    append_new(accepted.filter(F.col("kind") == "team").select(
        new_id.alias("id"), F.col("value").alias("name"), F.current_timestamp().alias("created_at")),
        join_path(out, "teams"), ["id"])
    return decisions


# Tables worth laying out by hub: the large ones, filtered by hub or version key.
HUB_PARTITIONED = ("dataset_partitions", "dataset_versions", "datasets", "published_versions")


def store_catalog(cat: Catalog, out: str) -> Catalog:
    """Write every catalog table under ``out`` in a layout that prunes well, and open it.

    Tables keyed by hub are written partitioned by ``hub_id`` and sorted by
    version key inside each file, so a filter on a hub reads one folder and a
    filter on a version skips row groups by their min/max statistics. No
    shuffle: each task sorts its own rows. ``out`` must be a new folder. The
    result is a catalog root that :func:`tidemark.catalog.load_catalog` reads
    with the declared schemas.
    """
    for t in S.TABLE_NAMES:
        df = cat.table(t)
        path = join_path(out, f"{t}.parquet")
        if t in HUB_PARTITIONED:
            order = [c for c in ("dataset_id", "version") if c in df.columns]
            (df.sortWithinPartitions("hub_id", *order).write.mode("errorifexists")
             .partitionBy("hub_id").parquet(path))
        else:
            df.write.mode("errorifexists").parquet(path)
    return Catalog(cat.spark, out)
