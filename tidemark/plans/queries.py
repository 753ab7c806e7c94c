"""Catalog queries as runnable jobs: each takes a session and the folder holding
the catalog tables, and returns the query's DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
wrap take a :class:`~tidemark.catalog.Catalog` and DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import load_catalog as open_catalog
from tidemark.operators import access as A
from tidemark.operators import views as V
from tidemark.plans import jobs
from tidemark.session import work_dir


def _cat(spark: SparkSession, root: str):
    return open_catalog(spark, root)


# Listings.
def list_users(spark: SparkSession, root: str) -> DataFrame:
    return V.list_users(_cat(spark, root))


def list_teams(spark: SparkSession, root: str) -> DataFrame:
    return V.list_teams(_cat(spark, root))


def list_hubs(spark: SparkSession, root: str) -> DataFrame:
    return V.list_hubs(_cat(spark, root))


def list_datasets(spark: SparkSession, root: str) -> DataFrame:
    return V.list_datasets(_cat(spark, root))


def current_published(spark: SparkSession, root: str) -> DataFrame:
    return V.current_published_versions(_cat(spark, root))


def current_members(spark: SparkSession, root: str) -> DataFrame:
    return V.current_members(_cat(spark, root))


def current_roles(spark: SparkSession, root: str) -> DataFrame:
    return V.current_roles(_cat(spark, root))


def versions_with_backend(spark: SparkSession, root: str) -> DataFrame:
    return V.versions_with_backend(_cat(spark, root))


def list_versions(spark: SparkSession, root: str) -> DataFrame:
    return V.list_versions(_cat(spark, root))


def version_columns(spark: SparkSession, root: str) -> DataFrame:
    return V.version_columns(_cat(spark, root))


def partitions_with_status(spark: SparkSession, root: str) -> DataFrame:
    return V.partitions_with_status(_cat(spark, root))


def unhealthy_partitions(spark: SparkSession, root: str) -> DataFrame:
    return V.unhealthy_partitions(_cat(spark, root))


def dataset_connections(spark: SparkSession, root: str) -> DataFrame:
    return V.dataset_connections(_cat(spark, root))


def published_with_names(spark: SparkSession, root: str) -> DataFrame:
    return V.published_with_names(_cat(spark, root))


def published_tree(spark: SparkSession, root: str) -> DataFrame:
    return V.published_tree(_cat(spark, root))


def list_partitions(spark: SparkSession, root: str) -> DataFrame:
    return V.list_partitions(_cat(spark, root))


def version_locations(spark: SparkSession, root: str) -> DataFrame:
    return V.version_locations(_cat(spark, root))


def lookup_names(spark: SparkSession, root: str) -> DataFrame:
    return V.lookup_names(_cat(spark, root))


def next_version(spark: SparkSession, root: str) -> DataFrame:
    return V.next_version(_cat(spark, root))


def dataset_detail(spark: SparkSession, root: str) -> DataFrame:
    return V.dataset_detail(_cat(spark, root))


def hub_storage_summary(spark: SparkSession, root: str) -> DataFrame:
    return V.hub_storage_summary(_cat(spark, root))


def version_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    return V.version_coverage_summary(_cat(spark, root))


# Access.
def access_flags(spark: SparkSession, root: str) -> DataFrame:
    return A.access_flags(_cat(spark, root))


def effective_access(spark: SparkSession, root: str) -> DataFrame:
    return A.effective_access(_cat(spark, root))


def access_matrix_refresh(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.session import work_dir

    return A.refresh_access_matrix(_cat(spark, root), work_dir(spark, "access_matrix"))


def readable_hubs(spark: SparkSession, root: str) -> DataFrame:
    return A.readable_hubs(_cat(spark, root))


def team_non_members(spark: SparkSession, root: str) -> DataFrame:
    return A.team_non_members(_cat(spark, root))


def team_detail(spark: SparkSession, root: str) -> DataFrame:
    return A.team_detail(_cat(spark, root))


def pii_exposure(spark: SparkSession, root: str) -> DataFrame:
    return A.pii_exposure(_cat(spark, root))


def lineage_access_gaps(spark: SparkSession, root: str) -> DataFrame:
    return A.lineage_access_gaps(_cat(spark, root))


# Time ranges.
def previous_end_time(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import intervals

    return intervals.previous_end_time(_cat(spark, root))


def overlapping_partitions(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import intervals

    return intervals.overlapping_partitions(_cat(spark, root))


def partition_time_gaps(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import intervals

    return intervals.partition_time_gaps(_cat(spark, root))


def check_no_overlap(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import intervals

    return intervals.check_no_overlap(_cat(spark, root))


# Lineage, with the newest publication of each hub as roots.
def lineage_downstream(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import lineage

    cat = _cat(spark, root)
    return lineage.lineage_downstream(cat, lineage.newest_publication_roots(cat))


def lineage_upstream(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import lineage

    cat = _cat(spark, root)
    return lineage.lineage_upstream(cat, lineage.newest_publication_roots(cat))


def lineage_edges(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import lineage

    cat = _cat(spark, root)
    out = lineage.lineage_edges(cat, lineage.newest_publication_roots(cat))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def lineage_nodes(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import lineage

    cat = _cat(spark, root)
    return lineage.lineage_nodes(cat, lineage.newest_publication_roots(cat))


def downstream_impact_counts(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import lineage

    return lineage.downstream_impact_counts(_cat(spark, root))


def lineage_components(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import lineage

    return lineage.lineage_components(_cat(spark, root))


def approx_downstream_reach(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import lineage

    return lineage.approx_downstream_reach(_cat(spark, root))


# Integrity checks.
def check_rows(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import checks

    return checks.check_rows(_cat(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import checks

    return checks.check_unique(_cat(spark, root))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import checks

    return checks.check_references(_cat(spark, root))


def check_exists(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import checks

    return checks.check_exists(_cat(spark, root))


# Partition directories and the lake listing.
def discover_partitions(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import partitions

    return partitions.discover_catalog_partitions(_cat(spark, root))


def probe_paths(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import partitions

    return partitions.probe_partition_paths(_cat(spark, root))


def check_partition_registered(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import partitions

    return partitions.check_partition_registered(_cat(spark, root))


def lake_catalog_reconcile(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import partitions

    return partitions.lake_catalog_reconcile(_cat(spark, root))


def parse_partition_paths(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import partitions

    return partitions.parse_partition_paths(_cat(spark, root))


# Bulk changes decided against the stored catalog.
def add_members(spark: SparkSession, root: str) -> DataFrame:
    return jobs.apply_members(_cat(spark, root), work_dir(spark, "add_members"))


def add_datasets(spark: SparkSession, root: str) -> DataFrame:
    return jobs.apply_datasets(_cat(spark, root), work_dir(spark, "add_datasets"))


def add_partitions(spark: SparkSession, root: str) -> DataFrame:
    return jobs.apply_partitions(_cat(spark, root), work_dir(spark, "add_partitions"))


def add_connections(spark: SparkSession, root: str) -> DataFrame:
    return jobs.apply_connections(_cat(spark, root), work_dir(spark, "add_connections"))


def publish_versions(spark: SparkSession, root: str) -> DataFrame:
    return jobs.apply_publications(_cat(spark, root), work_dir(spark, "publish_versions"))


def add_versions(spark: SparkSession, root: str) -> DataFrame:
    return jobs.apply_versions(_cat(spark, root), work_dir(spark, "add_versions"))


def clone_versions(spark: SparkSession, root: str) -> DataFrame:
    return jobs.apply_clones(_cat(spark, root), work_dir(spark, "clone_versions"))


def queue_partitions(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import functions as F

    return jobs.queue_for_verification(_cat(spark, root), work_dir(spark, "partition_statuses"),
                                       F.current_timestamp())


def apply_statuses(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "apply_statuses")
    return jobs.apply_statuses(_cat(spark, root), f"{out}/statuses", out)


def sync_partitions(spark: SparkSession, root: str) -> DataFrame:
    return jobs.sync_catalog_partitions(_cat(spark, root), work_dir(spark, "sync_partitions"))


# Summaries.
def status_change_counts(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import stats

    return stats.status_change_counts(_cat(spark, root))


def partition_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import stats

    return stats.partition_size_quantiles(_cat(spark, root))


def schema_diff(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import stats

    return stats.schema_diff(_cat(spark, root))


def pii_column_inventory(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import stats

    return stats.pii_column_inventory(_cat(spark, root))


def render_connections(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import stats

    return stats.render_connections(_cat(spark, root))


def version_detail(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import stats

    return stats.version_detail(_cat(spark, root))


# Jobs that write; outputs go to a fresh folder under the session's shared output folder.
def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import jobs

    return jobs.load_catalog_summary(_cat(spark, root))


def catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import jobs
    from tidemark.session import work_dir

    return jobs.catalog_ingest(spark, root, work_dir(spark, "catalog_ingest"))


def dataset_listing_export(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import jobs
    from tidemark.session import work_dir

    return jobs.export_dataset_listing(_cat(spark, root), work_dir(spark, "dataset_listing"))


def catalog_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import jobs
    from tidemark.session import work_dir

    return jobs.run_integrity_audit(_cat(spark, root), work_dir(spark, "integrity_audit"))


def verify_partitions(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import jobs
    from tidemark.session import work_dir

    return jobs.verify_partitions(_cat(spark, root), work_dir(spark, "partition_statuses"))


# Streams, drained to completion.
def status_stream_apply(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.catalog import stream_source
    from tidemark.session import work_dir
    from tidemark.streaming import status

    out = work_dir(spark, "status_stream")
    cat = _cat(spark, root)
    return status.apply_status_stream(spark, stream_source(cat.path_of("status_reports")),
                                      f"{out}/tables", f"{out}/checkpoint")


def late_status_reports(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.catalog import stream_source
    from tidemark.session import work_dir
    from tidemark.streaming import status

    out = work_dir(spark, "late_reports")
    cat = _cat(spark, root)
    return status.late_reports_stream(spark, stream_source(cat.path_of("status_reports")),
                                      f"{out}/tables", f"{out}/checkpoint")


def listing_stream_register(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.catalog import stream_source
    from tidemark.session import work_dir
    from tidemark.streaming import listing

    out = work_dir(spark, "listing_stream")
    cat = _cat(spark, root)
    return listing.register_listing_stream(cat, stream_source(cat.path_of("lake_listing")),
                                           f"{out}/tables", f"{out}/checkpoint")


def dataset_freshness(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import stats

    return stats.dataset_freshness(_cat(spark, root))


def hub_lineage_matrix(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import stats

    return stats.hub_lineage_matrix(_cat(spark, root))


def publication_history(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import stats

    return stats.publication_history(_cat(spark, root))


def rebuild_plan(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import rebuild

    return rebuild.rebuild_plan(_cat(spark, root))


def access_history(spark: SparkSession, root: str) -> DataFrame:
    return A.access_history(_cat(spark, root))


def inherited_pii(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import lineage

    return lineage.inherited_pii(_cat(spark, root))


def lake_storage_usage(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import storage

    return storage.lake_storage_usage(_cat(spark, root))


def lineage_of_published(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import lineage

    return lineage.lineage_of_published(_cat(spark, root))


def upgrade_impact(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import lineage

    return lineage.upgrade_impact(_cat(spark, root))


def build_stages(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import lineage

    return lineage.build_stages(_cat(spark, root))


def version_outages(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import intervals

    return intervals.version_outages(_cat(spark, root))


def retired_versions(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import storage

    return storage.retired_versions(_cat(spark, root))


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import storage

    return storage.read_manifest(_cat(spark, root))
