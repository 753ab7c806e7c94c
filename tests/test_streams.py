"""Streams fed in pieces, restarted in between, against the batch answer."""

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.catalog import load_catalog
from tidemark.operators import partitions
from tidemark.operators.common import current_status
from tidemark.streaming import listing, status


def _pieces(spark, df, order_col, n, folder):
    """Write ``df`` as ``n`` Parquet files cut along ``order_col``; return their paths in order."""
    ranked = df.withColumn("_piece", F.ntile(n).over(Window.orderBy(order_col, *df.columns[:1])))
    paths = []
    for i in range(1, n + 1):
        p = os.path.join(folder, f"piece-{i:03d}")
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(p)
        part = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        paths.append(os.path.join(p, part))
    return paths


def _feed(paths, source):
    for p in paths:
        shutil.copy(p, os.path.join(source, os.path.basename(os.path.dirname(p)) + ".parquet"))


def test_status_stream_survives_restart(spark, scratch_dir):
    root = os.path.join(data_dir(), "sf0.001")
    cat = load_catalog(spark, root)
    pieces = _pieces(spark, cat.status_reports, "received_at", 4, os.path.join(scratch_dir, "pieces"))
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _feed(pieces[:2], source)
    status.apply_status_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    _feed(pieces[2:], source)
    final = status.apply_status_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    want = current_status(cat).select("partition_id", "status", "updated_at", "report_id")
    assert sorted(final.collect()) == sorted(want.collect())
    invalid = cat.status_reports.filter("status not in ('queued', 'ok', 'error', 'unknown')")
    assert sorted(spark.read.parquet(os.path.join(out, "quarantine")).collect()) == sorted(invalid.collect())
    # A batch writes the partitions it reports on, not the whole table.
    written = [spark.read.parquet(f"{out}/changes/batch_id={n}").count() for n in range(4)]
    reported = [spark.read.parquet(p).filter("status in ('queued', 'ok', 'error', 'unknown')").select("partition_id").distinct().count()
                for p in pieces]
    assert sorted(written) == sorted(reported)


def test_late_reports_match_arrival_order_scan(spark, scratch_dir):
    root = os.path.join(data_dir(), "sf0.001")
    cat = load_catalog(spark, root)
    pieces = _pieces(spark, cat.status_reports, "received_at", 3, os.path.join(scratch_dir, "pieces"))
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _feed(pieces[:1], source)
    status.late_reports_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    _feed(pieces[1:], source)
    got = status.late_reports_stream(spark, source, out, ckpt, max_files_per_trigger=1)

    reports = pq.read_table(os.path.join(root, "status_reports.parquet")).to_pandas()
    reports = reports.drop_duplicates(subset=["report_id"]).sort_values(["received_at", "report_id"])
    seen, want = None, set()
    for r in reports.itertuples(index=False):
        if seen is not None and r.updated_at < seen - pd.Timedelta(hours=1):
            want.add((r.report_id, int((seen - r.updated_at).total_seconds() // 1)))
        seen = r.updated_at if seen is None else max(seen, r.updated_at)
    assert {(r.report_id, r.lateness_seconds) for r in got.collect()} == want


def test_listing_stream_matches_batch_sync(spark, scratch_dir):
    root = os.path.join(data_dir(), "sf0.001")
    cat = load_catalog(spark, root)
    pieces = _pieces(spark, cat.lake_listing, "modified_at", 3, os.path.join(scratch_dir, "pieces"))
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _feed(pieces[:2], source)
    listing.register_listing_stream(cat, source, out, ckpt, buckets=4, max_files_per_trigger=1)
    _feed(pieces[2:], source)
    got = listing.register_listing_stream(cat, source, out, ckpt, buckets=4, max_files_per_trigger=1)
    want = partitions.sync_partitions(cat)
    key = ["hub_id", "dataset_id", "version", "path"]
    assert sorted(got.select(*key).collect()) == sorted(want.select(*key).collect())
