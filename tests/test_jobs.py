"""Jobs that write: counts add up, reruns replace, statuses are recorded."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.catalog import load_catalog
from tidemark.operators import partitions
from tidemark.plans import jobs
from tidemark.sources.sinks import SnapshotTable, read_current


def _root():
    return os.path.join(data_dir(), "sf0.001")


def test_ingest_counts_add_up_and_rerun_replaces(spark, scratch_dir):
    out = os.path.join(scratch_dir, "ingest")
    first = {r.table: r for r in jobs.catalog_ingest(spark, _root(), out).collect()}
    again = {r.table: r for r in jobs.catalog_ingest(spark, _root(), out).collect()}
    assert first == again
    cat = load_catalog(spark, _root())
    for name, r in first.items():
        assert r.rows_read == cat.table(name).count()
        assert r.rows_read == r.rows_clean + r.rows_quarantined
    clean = jobs.ingested_catalog(spark, out)
    assert clean.status_reports.filter(~F.col("status").isin("queued", "ok", "error", "unknown")).count() == 0
    for name, r in first.items():
        assert clean.table(name).count() == r.rows_clean
        held = read_current(spark, os.path.join(out, "quarantine", name))
        assert (held.agg(F.sum("copies")).first()[0] or 0) == r.rows_quarantined
        assert {x.table for x in held.select("table").distinct().collect()} <= {name}


def test_export_is_partitioned_by_hub_and_replaced(spark, scratch_dir):
    out = os.path.join(scratch_dir, "listing")
    cat = load_catalog(spark, _root())
    first = jobs.export_dataset_listing(cat, out).count()
    assert jobs.export_dataset_listing(cat, out).count() == first
    current = SnapshotTable(spark, out).current_path()
    assert any(d.startswith("hub_id=") for d in os.listdir(current))


def test_verify_records_final_statuses(spark, scratch_dir):
    statuses = os.path.join(scratch_dir, "statuses")
    cat = load_catalog(spark, _root())
    results = jobs.verify_partitions(cat, statuses)
    table = SnapshotTable(spark, statuses)
    stored = {r.partition_id: r.status for r in table.read().collect()}
    assert stored == {r.id: r.status for r in results.collect()}
    assert set(stored.values()) <= {"ok", "error"}
    # The queued marks were committed first, as their own snapshot.
    assert len(table._versions()) == 2
    assert partitions.verification_results(cat).count() == len(stored)


def test_registration_rerun_appends_nothing(spark, scratch_dir):
    target = os.path.join(scratch_dir, "registered")
    cat = load_catalog(spark, _root())
    first = jobs.register_new_partitions(cat, target, "sync").count()
    second = jobs.register_new_partitions(cat, target, "sync").count()
    assert first > 0 and second == 0
    assert spark.read.parquet(target).count() == first


def test_stored_catalog_reads_back_the_same_rows(spark, scratch_dir):
    cat = load_catalog(spark, os.path.join(data_dir(), "odd"))
    stored = jobs.store_catalog(cat, os.path.join(scratch_dir, "catalog"))
    for name in ("dataset_partitions", "datasets", "status_reports"):
        a = cat.table(name)
        b = stored.table(name)
        assert b.columns == a.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    plan = stored.dataset_partitions.filter("hub_id = 'h'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(hub_id" in plan
