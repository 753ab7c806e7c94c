"""What jobs store and how new requests meet the stored catalog. All rows here are made up for the tests."""

import datetime as dt
import os

import pytest

from tidemark import schema as S
from tidemark.catalog import Catalog, SchemaMismatch, read_table
from tidemark.operators import partitions, stats
from tidemark.plans import jobs
from tidemark.sources.sinks import append_rows, replace_table
from tidemark.streaming import status

T0 = dt.datetime(2024, 5, 1)


def rows(spark, table, *given):
    """Rows of a catalog table; columns not given are null."""
    names = S.TABLES[table].fieldNames()
    return spark.createDataFrame([tuple(g.get(n) for n in names) for g in given], S.TABLES[table])


def catalog(spark, **tables):
    return Catalog(spark, **{t: rows(spark, t, *tables.get(t, ())) for t in S.TABLE_NAMES})


def version(n, **more):
    return {"hub_id": "h", "dataset_id": "d", "version": n, "backend_id": 1, "path": f"/lake/d{n}",
            "created_at": T0, "partition_keys": [], "columns": [], **more}


@pytest.fixture(scope="module")
def stored(spark):
    return catalog(
        spark,
        teams=[{"id": "t", "name": "tide", "created_at": T0}],
        users=[{"id": "u", "email": "u@example.org", "created_at": T0}],
        hubs=[{"id": "h", "team_id": "t", "name": "harbour", "created_at": T0}],
        team_members=[{"id": "m", "team_id": "t", "user_id": "u", "created_at": T0}],
        datasets=[{"id": "d", "hub_id": "h", "name": "buoys", "created_at": T0, "connections": []},
                  {"id": "e", "hub_id": "h", "name": "wrecks", "created_at": T0, "deleted_at": T0, "connections": []}],
        dataset_versions=[version(1), version(2), version(3)],
        published_versions=[{"hub_id": "h", "dataset_id": "d", "version": 2, "published_at": T0}],
        dataset_partitions=[{"id": "p", "hub_id": "h", "dataset_id": "d", "version": 1, "path": "/lake/d1/a",
                             "partition_values": ["a"], "created_at": T0}],
        dependencies=[{"parent_hub_id": "h", "parent_dataset_id": "d", "parent_version": 1,
                       "child_hub_id": "h", "child_dataset_id": "d", "child_version": 2},
                      {"parent_hub_id": "h", "parent_dataset_id": "d", "parent_version": 2,
                       "child_hub_id": "h", "child_dataset_id": "d", "child_version": 3}])


def decisions(df, key="id"):
    return {r[key]: (r.accepted, r.reason) for r in df.collect()}


def test_clones_are_stored_under_their_numbers(spark, stored, scratch_dir):
    clones = jobs.apply_clones(stored, scratch_dir)
    assert [(r.source_version, r.new_version) for r in clones.collect()] == [(2, 4)]
    kept = spark.read.parquet(os.path.join(scratch_dir, "versions", "dataset_versions"))
    assert [(r.dataset_id, r.version) for r in kept.collect()] == [("d", 4)]


def test_a_second_batch_of_hubs_is_stored(spark, stored, scratch_dir):
    for batch, name in (("first", "north pier"), ("second", "south pier"), ("second", "south pier")):
        request = spark.createDataFrame([("t", name, 1)], "team_id string, name string, seq int")
        jobs.apply_hubs(stored, request, scratch_dir, batch)
    hubs = spark.read.parquet(os.path.join(scratch_dir, "hubs")).collect()
    grants = spark.read.parquet(os.path.join(scratch_dir, "team_roles")).collect()
    assert sorted(h.name for h in hubs) == ["north pier", "south pier"]
    assert {(h.id, h.created_at) for h in hubs} == {(g.hub_id, g.created_at) for g in grants}


def test_principals_are_stored_once(spark, stored, scratch_dir):
    made = [("user", "1", "a@example.org", 1), ("user", "2", "a@example.org", 2), ("user", "3", None, 3),
            ("team", "4", "tide", 4), ("team", "5", "crew", 5), ("team", "6", "crew", 6), ("team", "7", "x", 7)]
    request = spark.createDataFrame(made, "kind string, source_id string, value string, seq int")
    for _ in range(2):
        got = decisions(jobs.apply_principals(stored, request, scratch_dir, "one"), "source_id")
    assert got == {"1": (True, None), "2": (True, None), "3": (False, "invalid"), "4": (False, "taken"),
                   "5": (True, None), "6": (False, "taken"), "7": (False, "invalid")}
    assert spark.read.parquet(os.path.join(scratch_dir, "users")).count() == 2
    assert [r.name for r in spark.read.parquet(os.path.join(scratch_dir, "teams")).collect()] == ["crew"]


def lake(spark, *dirs):
    return rows(spark, "lake_listing", *[{"path": d, "is_dir": True} for d in dirs])


def test_a_directory_found_again_after_deletion_is_stored(spark, stored, scratch_dir):
    at = {"hub_id": "h", "dataset_id": "d", "version": 9}
    cat = stored.with_tables(
        dataset_versions=rows(spark, "dataset_versions", version(9, path="/lake/r", partition_keys=["k"])),
        lake_listing=lake(spark, "/lake/r", "/lake/r/k=1"))
    target = os.path.join(scratch_dir, "dataset_partitions")
    gone = rows(spark, "dataset_partitions", {**at, "id": "old", "path": "/lake/r/k=1", "partition_values": ["1"],
                                              "created_at": T0, "deleted_at": T0})
    append_rows(gone, target)
    assert [r.path for r in jobs.sync_catalog_partitions(cat, scratch_dir).collect()] == ["/lake/r/k=1"]
    assert jobs.sync_catalog_partitions(cat, scratch_dir).count() == 0
    kept = spark.read.parquet(target).collect()
    assert len(kept) == 2 and len({r.id for r in kept}) == 2


def test_every_level_must_be_listed(spark):
    versions = rows(spark, "dataset_versions", version(1, path="/lake/r", partition_keys=["a", "b"]))
    listing = lake(spark, "/lake/r", "/lake/r/a=1", "/lake/r/a=1/b=%41", "/lake/r/a=2/b=1", "/lake/r/a=1/c=1",
                   "/lake/r/_tmp", "/lake/r/a=1/b=1/deeper")
    got = {(r.path, tuple(r.partition_values or ()), r.error)
           for r in partitions.discover_partitions(versions, listing).collect()}
    assert got == {("/lake/r/a=1/b=%41", ("1", "A"), None), ("/lake/r/a=1/c=1", (), "wrong_key")}


def test_written_tables_keep_their_types(spark, scratch_dir):
    made = spark.createDataFrame([("007", 1), ("8", 2)], "hub_id string, n int")
    back = replace_table(made, scratch_dir, ["hub_id"])
    assert back.schema == made.schema and sorted(r.hub_id for r in back.collect()) == ["007", "8"]


def test_every_file_of_a_table_is_checked(spark, stored, scratch_dir):
    path = os.path.join(scratch_dir, "teams.parquet")
    stored.teams.write.parquet(path)
    stored.teams.write.mode("append").parquet(path)
    assert read_table(spark, path, S.TABLES["teams"]).count() == 2
    stored.teams.drop("name").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, S.TABLES["teams"])


def test_late_reports_follow_arrival_whatever_the_files(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")

    def day(n, hours=0):
        return T0 + dt.timedelta(days=n, hours=hours)

    def feed(*given):
        names = ("report_id", "updated_at", "received_at")
        rows(spark, "status_reports", *[dict(zip(names, g), partition_id="p", status="ok") for g in given]) \
            .coalesce(1).write.mode("append").parquet(source)
        return {r.report_id: r.lateness_seconds for r in status.late_reports_stream(
            spark, source, out, os.path.join(scratch_dir, "ckpt")).collect()}

    assert feed((1, day(3), day(3)), (2, day(4), day(4))) == {}
    # Received before the newest report seen, in a later file: late against report 1 alone.
    assert feed((3, day(2), day(3, 1))) == {3: 86400}
    # A second delivery after two days counts at its first arrival only.
    assert feed((2, day(4), day(6)), (4, day(5), day(5))) == {3: 86400}
    # A report from before all others makes the first one late.
    assert feed((5, day(3, 2), day(1))) == {1: 7200, 3: 93600}


def test_version_detail_holds_every_part(spark, stored):
    found = stats.version_detail(stored).collect()
    assert sorted(r.part for r in found) == ["down", "partition", "up", "version", "version", "version"]
    edges = {r.part: (r.edge.parent_key, r.edge.child_key) for r in found if r.edge}
    assert edges == {"up": ("h:d:1", "h:d:2"), "down": ("h:d:2", "h:d:3")}
    one = spark.createDataFrame([("h", "d", 1)], "root_hub_id string, root_dataset_id string, root_version int")
    parts = [r.partition for r in stats.version_detail(stored, one).collect() if r.part == "partition"]
    assert [(p.id, p.status) for p in parts] == [("p", "unknown")]
