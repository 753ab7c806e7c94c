"""Results of listings, registrations and the audit against plain Python versions over the small catalog."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from tests import plain
from tests.conftest import data_dir
from tidemark import schema as S
from tidemark.catalog import load_catalog
from tidemark.operators import checks, intervals, partitions, stats, views
from tidemark.plans import jobs


@pytest.fixture(scope="module")
def cat(spark):
    return load_catalog(spark, os.path.join(data_dir(), "sf0.01"))


@pytest.fixture(scope="module")
def tables(cat):
    return {t: plain.rows(cat.table(t)) for t in S.TABLE_NAMES}


def test_published_tree(cat, tables):
    hubs, names = {h["id"]: h["name"] for h in tables["hubs"]}, {(d["hub_id"], d["id"]): d["name"] for d in tables["datasets"]}
    expected = defaultdict(dict)
    for hub, dataset, version in plain.current_published(tables["published_versions"]):
        if hub in hubs and (hub, dataset) in names:
            expected[hub, hubs[hub]][f"{dataset}:{names[hub, dataset]}"] = [version]
    assert {(r.hub_id, r.hub_name): r.datasets for r in views.published_tree(cat).collect()} == expected


def test_dataset_detail(cat, tables):
    connectors = {c[0]: c[1] for c in S.CONNECTORS}
    expected = {}
    for d in tables["datasets"]:
        known = [(c["id"], c["connector_id"], connectors[c["connector_id"]], c["path"], c["created_at"])
                 for c in d["connections"] or [] if c["connector_id"] in connectors]
        known.sort(key=lambda c: c[0])
        expected[d["hub_id"], d["id"], d["name"]] = sorted(known, key=lambda c: c[4], reverse=True)
    found = views.dataset_detail(cat).collect()
    assert {(r.hub_id, r.id, r.name): [tuple(c) for c in r.connections] for r in found} == expected and len(found) == len(expected)


def test_registered_directories(cat, tables):
    live = {(*plain.vk(p), p["path"], tuple(p["partition_values"])) for p in tables["dataset_partitions"]
            if p["deleted_at"] is None and p["partition_values"] is not None}
    asked = partitions.discover_catalog_partitions(cat).filter("error is null").select(*plain.VK, "path", "partition_values")
    expected = Counter((*k, k in live) for k in ((*r[:4], tuple(r[4])) for r in asked.collect()))
    found = Counter((*r[:4], tuple(r[4]), r[5]) for r in partitions.check_partition_registered(cat).collect())
    assert found == expected and {k[-1] for k in found} == {True, False}


def test_partition_size_quantiles(cat, tables):
    sizes = defaultdict(list)
    for p in {p["id"]: p for p in tables["dataset_partitions"]}.values():
        if p["deleted_at"] is None and None not in (*plain.vk(p), p["row_count"]) and p["row_count"] >= 0:
            sizes[plain.vk(p)].append(p["row_count"])
    found = {plain.vk(r): r for r in plain.rows(stats.partition_size_quantiles(cat))}
    assert set(found) == set(sizes)
    for key, row in found.items():
        own = sorted(sizes[key])
        assert row["n"] == len(own)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            places = [i for i, v in enumerate(own, 1) if v == row[name]]
            assert any(abs(i - q * len(own)) <= 0.01 * len(own) + 1 for i in places)


def test_audit_findings(cat, scratch_dir):
    expected = {("rows", r.table, f"{r.rule}:{r.column}", r.row_key) for r in checks.check_rows(cat).collect()}
    expected |= {("unique", r.table, r.rule, r.key) for r in checks.check_unique(cat).collect()}
    expected |= {("references", *r) for r in checks.check_references(cat).select("table", "rule", "row_key").collect()}
    expected |= {("overlap", "dataset_versions", "overlap", ":".join(map(str, r[:3])))
                 for r in intervals.check_no_overlap(cat).filter("not passed").collect()}
    found = [tuple(r) for r in jobs.run_integrity_audit(cat, scratch_dir).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert {r[0] for r in found} == {"rows", "unique", "references", "overlap"}


def test_version_detail_covers_every_version(cat, tables):
    found = stats.version_detail(cat).select(*plain.VK, "part", "partition.id").collect()
    parts = defaultdict(Counter)
    for r in found:
        parts[r.part][r[:3]] += 1
    assert parts["version"] == Counter({plain.vk(v) for v in tables["dataset_versions"]})
    known = {(plain.vk(p), p["id"]) for p in tables["dataset_partitions"] if plain.vk(p) in parts["version"]}
    assert parts["partition"] == Counter(version for version, _ in known)
    edges = plain.lineage_of_published(*(tables[t] for t in ("published_versions", "dependencies", "hubs", "datasets")))
    assert parts["down"] + parts["up"] == Counter(e[:3] for e in edges)
