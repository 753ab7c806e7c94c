"""Queries that follow lineage, time and storage, against plain Python versions over the small catalog."""

import datetime as dt
import os
import random

import pytest

from tests import plain
from tests.conftest import data_dir
from tidemark import schema as S
from tidemark.catalog import Catalog, load_catalog
from tidemark.operators import access, intervals, lineage, rebuild, storage


@pytest.fixture(scope="module")
def cat(spark):
    return load_catalog(spark, os.path.join(data_dir(), "sf0.01"))


@pytest.fixture(scope="module")
def tables(cat):
    return {t: plain.rows(cat.table(t)) for t in S.TABLE_NAMES}


def _same(df, expected):
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected and expected


def _day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(hours=n)


def test_overlapping_ranges_meet_once(spark):
    rng = random.Random(1)

    def ranges(n):
        starts = [rng.randrange(5000) for _ in range(n)]
        return [(i, i % 3, _day(s), _day(s + rng.choice([1, 24, 25, 700, 4000]))) for i, s in enumerate(starts)]

    a, b = ranges(150), ranges(170)
    pairs = intervals.overlap_join(
        spark.createDataFrame(a, "a int, g int, a_from timestamp, a_to timestamp"),
        spark.createDataFrame(b, "b int, g int, b_from timestamp, b_to timestamp"), ["g"], ("a_from", "a_to"), ("b_from", "b_to"))
    _same(pairs.select("a", "b"), {(x[0], y[0]) for x in a for y in b if x[1] == y[1] and x[2] < y[3] and y[2] < x[3]})


def test_rebuild_plan(cat, tables):
    _same(rebuild.rebuild_plan(cat), plain.rebuild_plan(tables["dataset_partitions"], tables["dependencies"]))


def test_rebuild_plan_in_a_cycle(spark):
    # Versions 1 to 4 in a chain that ends in a cycle; versions 5 and 6 are a cycle without late data.
    links = [(1, 2), (2, 3), (3, 4), (4, 3), (5, 6), (6, 5), (6, 6), (2, 3)]
    edges = spark.createDataFrame([("h", "d", a, "h", "d", b) for a, b in links], S.TABLES["dependencies"])
    made = {1: 9, 2: 5, 3: 9, 4: 9, 5: 1, 6: 1}
    parts = [(f"{v}-{i}", "h", "d", v, [str(i)], f"/{v}/{i}", 1, _day(0), _day(24), _day(created + i * (v < 5)), None)
             for v, created in made.items() for i in range(2)]
    parts += [("later", "h", "d", 2, [], "/2/x", 1, _day(24), _day(48), _day(0), None), parts[0]]
    small = Catalog(spark, dependencies=edges, dataset_partitions=spark.createDataFrame(parts, S.TABLES["dataset_partitions"]))
    found = {r.id: r.distance for r in rebuild.rebuild_plan(small).collect()}
    # 3-1 and 4-1 were made last, but their inputs are outdated or made in the same hour.
    assert found == {"2-0": 1, "2-1": 1, "3-0": 1, "3-1": 2, "4-0": 1, "4-1": 2}
    assert {r[0] for r in plain.rebuild_plan(plain.rows(small.dataset_partitions), plain.rows(edges))} == set(found)


def test_access_history(cat, tables):
    history = access.access_history(cat)
    _same(history, plain.access_history(tables["users"], tables["team_members"], tables["team_roles"]))
    now = history.filter("valid_to is null").select("user_id", "hub_id", "access_level")
    assert set(now.collect()) == set(access.effective_access(cat).collect())


def test_inherited_personal_data(cat, tables):
    _same(lineage.inherited_pii(cat), plain.inherited_pii(tables["dataset_versions"], tables["dependencies"]))


def test_storage_usage(cat, tables):
    _same(storage.lake_storage_usage(cat), plain.lake_storage_usage(
        *(tables[t] for t in ("lake_listing", "dataset_versions", "dataset_partitions", "published_versions"))))


def test_storage_of_odd_paths(spark, cat):
    version = dict.fromkeys(S.TABLES["dataset_versions"].fieldNames()) | {"hub_id": "h", "dataset_id": "d"}
    part = dict.fromkeys(S.TABLES["dataset_partitions"].fieldNames()) | {"hub_id": "h", "dataset_id": "d"}
    versions = [version | {"version": 1, "path": "/"}, version | {"version": 2, "path": "s3://a b/x//"}]
    parts = [part | {"id": "p", "version": 1, "path": "/x/y/"}, part | {"id": "q", "version": 2, "path": None},
             part | {"id": "r", "version": 1, "path": "/x", "deleted_at": _day(1)}]
    listing = [("/x/y/f", False, 1), ("/x/yy/f", False, 2), ("/f", False, None), ("s3://a b/x//f", False, 8),
               ("s3://a b/x/f", False, 16), ("f", False, 32), ("/x/y", True, None), ("/x/y/f", False, 1)]
    tables = {"dataset_versions": versions, "dataset_partitions": parts, "published_versions": [],
              "lake_listing": [dict(zip(("path", "is_dir", "size_bytes"), r), modified_at=None) for r in listing]}
    small = Catalog(spark, **{t: spark.createDataFrame([tuple(r[c] for c in S.TABLES[t].fieldNames()) for r in found], S.TABLES[t])
                              for t, found in tables.items()})
    _same(storage.lake_storage_usage(small), plain.lake_storage_usage(
        tables["lake_listing"], versions, parts, []))
    assert plain.lake_storage_usage(tables["lake_listing"], versions, parts, []) == {
        ("h", "d", 1, "live", False, 1, 1), ("h", "d", 1, "deleted", False, 1, 2), ("h", "d", 1, "unregistered", False, 1, 0),
        ("h", "d", 2, "unregistered", False, 1, 8), (None, None, None, "orphan", None, 2, 48)}


def test_lineage_of_published(cat, tables):
    _same(lineage.lineage_of_published(cat), plain.lineage_of_published(
        *(tables[t] for t in ("published_versions", "dependencies", "hubs", "datasets"))))


def test_upgrade_impact(cat, tables):
    _same(lineage.upgrade_impact(cat), plain.upgrade_impact(
        *(tables[t] for t in ("dependencies", "published_versions", "dataset_versions"))))


def test_build_stages(cat, tables):
    _same(lineage.build_stages(cat), plain.build_stages(tables["dataset_versions"], tables["dependencies"]))


def test_build_stages_between_cycles(spark):
    # Two cycles, one of them with an inner one, versions before, between and after them, and a self edge.
    links = [(1, 2), (2, 3), (3, 4), (4, 2), (3, 2), (4, 5), (5, 6), (6, 7), (7, 6), (7, 8), (9, 9), (1, 10), (10, 11), (1, 11)]
    edges = spark.createDataFrame([("h", "d", a, "h", "d", b) for a, b in links], S.TABLES["dependencies"])
    small = Catalog(spark, dependencies=edges, dataset_versions=spark.createDataFrame([], S.TABLES["dataset_versions"]))
    found = {r.version: (r.state, r.stage) for r in lineage.build_stages(small).collect()}
    expected = {v: ("cyclic", None) for v in (2, 3, 4, 6, 7, 9)} | {v: ("blocked", None) for v in (5, 8)}
    assert found == expected | {1: ("ordered", 0), 10: ("ordered", 1), 11: ("ordered", 2)}


def test_version_outages(cat, tables):
    _same(intervals.version_outages(cat), plain.version_outages(tables["status_reports"], tables["dataset_partitions"]))


def test_retired_versions(cat, tables):
    _same(storage.retired_versions(cat), plain.retired_versions(
        *(tables[t] for t in ("dataset_versions", "datasets", "published_versions", "dependencies", "lake_listing"))))


def test_read_manifest(cat, tables):
    _same(storage.read_manifest(cat), plain.read_manifest(
        *(tables[t] for t in ("published_versions", "datasets", "dataset_partitions", "status_reports", "lake_listing"))))
