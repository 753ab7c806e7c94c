"""Edge cases of access, time ranges, lineage, rendering and registration."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.catalog import Catalog, load_catalog
from tidemark.operators import access, intervals, lineage, partitions, stats
from tidemark.operators.ordered import prefix_scan

EDGES = ("parent_hub_id string, parent_dataset_id string, parent_version int, "
         "child_hub_id string, child_dataset_id string, child_version int")
ROOTS = "root_hub_id string, root_dataset_id string, root_version int"


def _ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_access_takes_highest_rank_and_latest_grant(spark):
    # Principals and grants invented for the test.
    users = spark.createDataFrame([("u1", "a@x", _ts(1)), ("u2", "b@x", _ts(1))],
                                  "id string, email string, created_at timestamp")
    members = spark.createDataFrame(
        [("m1", "admins", "u1", _ts(1), None), ("m2", "writers", "u1", _ts(1), None)],
        "id string, team_id string, user_id string, created_at timestamp, deleted_at timestamp")
    roles = spark.createDataFrame(
        [("r1", "admins", "h", "admin", _ts(1)), ("r2", "writers", "h", "writer", _ts(1)),
         ("r3", "admins", "g", "admin", _ts(1)), ("r4", "admins", "g", "reader", _ts(2)),
         ("r5", "nobody", "h", "admin", _ts(1))],
        "id string, team_id string, hub_id string, access_level string, created_at timestamp")
    cat = Catalog(spark, users=users, team_members=members, team_roles=roles)
    got = {(r.user_id, r.hub_id): r.access_level for r in access.effective_access(cat).collect()}
    assert got == {("u1", "h"): "admin", ("u1", "g"): "reader"}


def _parts(spark, rows):
    return spark.createDataFrame(
        [(f"p{i}", "h", "d", 1, [], f"/p{i}", 1, _ts(s), _ts(e), _ts(1), None)
         for i, (s, e) in enumerate(rows)],
        "id string, hub_id string, dataset_id string, version int, partition_values array<string>, "
        "path string, row_count bigint, start_time timestamp, end_time timestamp, "
        "created_at timestamp, deleted_at timestamp")


def test_overlap_uses_running_maximum(spark):
    touching = Catalog(spark, dataset_partitions=_parts(spark, [(1, 2), (2, 3)]))
    assert intervals.overlapping_partitions(touching).count() == 0
    nested = Catalog(spark, dataset_partitions=_parts(spark, [(1, 10), (2, 3), (4, 5)]))
    assert {r.id for r in intervals.overlapping_partitions(nested).collect()} == {"p1", "p2"}
    gaps = Catalog(spark, dataset_partitions=_parts(spark, [(1, 3), (2, 4), (6, 7)]))
    got = [(r.gap_start.day, r.gap_end.day, r.gap_seconds)
           for r in intervals.partition_time_gaps(gaps).collect()]
    assert got == [(4, 6, 2 * 86400)]


def test_chunked_scan_matches_window(spark):
    # Many rows in one group split over many chunks, against a plain window.
    rows = [(i % 3, (i * 7919) % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, k int, v int")
    fast = prefix_scan(df, ["g"], ["k", "v"], "v", chunks=16)
    w = Window.partitionBy("g").orderBy("k", "v")
    plain = (df.withColumn("prior_max", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("prev_value", F.lag("v").over(w)).withColumn("position", F.row_number().over(w).cast("long")))
    cols = ["g", "k", "v", "prior_max", "prev_value", "position"]
    assert sorted(fast.select(*cols).collect()) == sorted(plain.select(*cols).collect())


def test_lineage_ends_on_cycles_and_self_edges(spark):
    # A small graph invented for the test: a diamond, a self edge and a cycle.
    edges = spark.createDataFrame(
        [("h", "a", 1, "h", "b", 1), ("h", "a", 1, "h", "c", 1), ("h", "b", 1, "h", "d", 1),
         ("h", "c", 1, "h", "d", 1), ("h", "d", 1, "h", "d", 1), ("h", "d", 1, "h", "a", 1),
         ("h", "a", 1, "h", "b", 1)], EDGES)
    cat = Catalog(spark, dependencies=edges)
    roots = spark.createDataFrame([("h", "a", 1), ("h", "a", 1), ("h", "z", 1)], ROOTS)
    down = lineage.lineage_downstream(cat, roots).collect()
    assert len(down) == 6 and len(set(down)) == 6
    up = lineage.lineage_upstream(cat, spark.createDataFrame([("h", "b", 1)], ROOTS)).collect()
    assert {(r.parent_dataset_id, r.child_dataset_id) for r in up} == {
        ("a", "b"), ("d", "a"), ("b", "d"), ("c", "d"), ("d", "d"), ("a", "c")}


def test_approximate_reach_is_within_tolerance(spark):
    cat = load_catalog(spark, os.path.join(data_dir(), "sf0.01"))
    exact = {(r.hub_id, r.dataset_id, r.version): r.n_downstream
             for r in lineage.downstream_impact_counts(cat).collect()}
    est = {(r.hub_id, r.dataset_id, r.version): r.est_downstream
           for r in lineage.approx_downstream_reach(cat).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n + 1, (k, n, est[k])
        if n == 0:
            assert est[k] == 0


def test_render_substitutes_and_drops_one_newline(spark):
    # Connection rows invented for the test, with quotes and spaces in the table name.
    conns = spark.createDataFrame(
        [("d1", "h", "ds", _ts(1), None, [("c1", 1, "s.\"My T\"", _ts(1)), ("c2", 2, None, _ts(1)),
                                           ("c3", 3, "x", _ts(1))])],
        "id string, hub_id string, name string, created_at timestamp, deleted_at timestamp, "
        "connections array<struct<id:string,connector_id:int,path:string,created_at:timestamp>>")
    got = {r.id: r.connection for r in stats.render_connections(Catalog(spark, datasets=conns)).collect()}
    assert got == {
        "c1": "\npsql -h 'localhost' -d 'default' -U 'postgres' -c 'SELECT * FROM s.\"My T\"'",
        "c2": "\nmysql -h 'localhost' -u 'mysql' -p -e 'SELECT * FROM ' default",
    }


def test_sync_rerun_adds_nothing(spark):
    root = os.path.join(data_dir(), "sf0.001")
    cat = load_catalog(spark, root)
    new = partitions.sync_partitions(cat)
    rows = new.select(
        F.concat(F.lit("new-"), F.sha2(F.col("path"), 256)).alias("id"), "hub_id", "dataset_id",
        "version", "partition_values", "path", "row_count", "start_time", "end_time",
        F.current_timestamp().alias("created_at"), F.lit(None).cast("timestamp").alias("deleted_at"))
    grown = cat.with_tables(dataset_partitions=cat.dataset_partitions.unionByName(rows))
    assert new.count() > 0
    assert partitions.sync_partitions(grown).count() == 0


def test_emails_resolve_to_every_holder(spark):
    # Users and requests invented for the test; two users share one address.
    users = spark.createDataFrame([("u1", "a@x", _ts(1)), ("u2", "a@x", _ts(1)), ("u3", "b@x", _ts(1))],
                                  "id string, email string, created_at timestamp")
    from tidemark.operators import views

    req = spark.createDataFrame([("a@x",), ("c@x",)], "email string")
    got = sorted((r.email, r.user_id) for r in views.resolve_emails(Catalog(spark, users=users), req).collect())
    assert got == [("a@x", "u1"), ("a@x", "u2"), ("c@x", None)]
