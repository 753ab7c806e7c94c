"""Discovery and probing against a plain level-by-level walk of the listing."""

import os
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from tests.compare import norm, sort_key
from tests.conftest import data_dir
from tidemark.catalog import load_catalog
from tidemark.operators import partitions

ROOTS = ["sf0.001", "odd"]


def _root(name):
    base = data_dir()
    path = os.path.join(base, name)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(base.rstrip("/")), name)


def _decode(raw):
    return unquote(raw, encoding="utf-8", errors="replace") if "%" in raw else raw


def walk(versions, listing):
    """The discovery walk, one directory level per key, as a reader would do it by hand."""
    dirs = {}
    for path, is_dir in zip(listing["path"], listing["is_dir"]):
        if is_dir and path is not None:
            p = path[:-1] if path.endswith("/") and len(path) > 1 else path
            parent, _, name = p.rpartition("/")
            dirs.setdefault(parent, []).append(name)
    all_dirs = {p[:-1] if p.endswith("/") and len(p) > 1 else p
                for p, d in zip(listing["path"], listing["is_dir"]) if d and p is not None}
    out = []
    for hub, ds, ver, path, keys in versions:
        if path is None:
            continue
        root = path[:-1] if path.endswith("/") and len(path) > 1 else path
        keys = keys or []
        if root not in all_dirs:
            out.append((hub, ds, ver, root, root, None, "missing_root"))
            continue
        if not keys:
            out.append((hub, ds, ver, root, root, (), None))
            continue
        level = [(root, ())]
        for i, key in enumerate(keys):
            nxt = []
            for cur, vals in level:
                for name in dirs.get(cur, []):
                    child = f"{cur}/{name}"
                    if name.startswith(key + "="):
                        value = name.split("=", 1)[1]
                        value = _decode(value)
                        nxt.append((child, vals + (value,)))
                    elif name.startswith("_") or name.startswith("."):
                        continue
                    else:
                        out.append((hub, ds, ver, root, child, None, "wrong_key"))
            level = nxt
        for child, vals in level:
            out.append((hub, ds, ver, root, child, vals, None))
    return out


@pytest.mark.parametrize("name", ROOTS)
def test_discovery_matches_walk(spark, name):
    root = _root(name)
    dv = pq.read_table(os.path.join(root, "dataset_versions.parquet")).to_pydict()
    listing = pq.read_table(os.path.join(root, "lake_listing.parquet")).to_pydict()
    versions = list(zip(dv["hub_id"], dv["dataset_id"], dv["version"], dv["path"],
                        dv["partition_keys"]))
    want = sorted((tuple(norm(x) for x in r) for r in walk(versions, listing)), key=sort_key)
    df = partitions.discover_catalog_partitions(load_catalog(spark, root))
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)
    assert got == want


def test_edge_layouts(spark):
    # Directory names invented for the test: escaped values, a wrong key, markers.
    rows = [
        ("/lake/a", True), ("/lake/a/k=a=b", True), ("/lake/a/k=007", True),
        ("/lake/a/k=a%2Fb", True), ("/lake/a/k=x+y", True), ("/lake/a/_SUCCESS", False),
        ("/lake/a/_temporary", True), ("/lake/a/region=x", True), ("/lake/a/k=007/part-0.parquet", False),
        ("/lake/b", True),
    ]
    listing = spark.createDataFrame([(p, d, None, None) for p, d in rows],
                                    "path string, is_dir boolean, size_bytes bigint, modified_at timestamp")
    versions = spark.createDataFrame(
        [("h", "d", 1, "/lake/a/", ["k"]), ("h", "d", 2, "/lake/b", []), ("h", "d", 3, "/lake/c", ["k"])],
        "hub_id string, dataset_id string, version int, path string, partition_keys array<string>")
    got = {(r.version, r.path, tuple(r.partition_values) if r.partition_values is not None else None, r.error)
           for r in partitions.discover_partitions(versions, listing).collect()}
    assert got == {
        (1, "/lake/a/k=a=b", ("a=b",), None),
        (1, "/lake/a/k=007", ("007",), None),
        (1, "/lake/a/k=a%2Fb", ("a/b",), None),
        (1, "/lake/a/k=x+y", ("x+y",), None),
        (1, "/lake/a/region=x", None, "wrong_key"),
        (2, "/lake/b", (), None),
        (3, "/lake/c", None, "missing_root"),
    }


def test_probe_statuses(spark):
    # A missing path, a plain file and an empty directory, invented for the test.
    listing = spark.createDataFrame(
        [("/lake/file", False, 10, None), ("/lake/empty", True, None, None)],
        "path string, is_dir boolean, size_bytes bigint, modified_at timestamp")
    paths = spark.createDataFrame([("/lake/missing",), ("/lake/file",), ("/lake/empty/",)], "path string")
    got = {(r.path, r.status) for r in partitions.probe_paths(paths, listing).collect()}
    assert got == {("/lake/missing", "error"), ("/lake/file", "error"), ("/lake/empty/", "ok")}


def parse_by_hand(root):
    """Parse registered paths against version roots and keys, one row at a time."""
    dv = pq.read_table(os.path.join(root, "dataset_versions.parquet")).to_pandas()
    first = {}
    for r in dv.sort_values(["created_at", "path"]).itertuples(index=False):
        first.setdefault((r.hub_id, r.dataset_id, r.version), r)
    parts = pq.read_table(os.path.join(root, "dataset_partitions.parquet")).to_pylist()
    out = {}
    for p in parts:
        vk = (p["hub_id"], p["dataset_id"], p["version"])
        if p["path"] is None or vk not in first:
            continue
        v = first[vk]
        base = v.path[:-1] if v.path.endswith("/") and len(v.path) > 1 else v.path
        keys = list(v.partition_keys) if v.partition_keys is not None else []
        path = p["path"]
        if path == base:
            segs = []
        elif path.startswith(base + "/"):
            segs = path[len(base) + 1:].split("/")
        else:
            out[p["id"]] = (None, "not_under_root", False)
            continue
        if len(segs) != len(keys):
            out[p["id"]] = (None, "wrong_depth", False)
            continue
        if any(not s.startswith(k + "=") for s, k in zip(segs, keys)):
            out[p["id"]] = (None, "wrong_key", False)
            continue
        values = tuple(_decode(s.split("=", 1)[1]) for s in segs)
        stored = p["partition_values"]
        out[p["id"]] = (values, None, stored is not None and tuple(stored) == values)
    return out


@pytest.mark.parametrize("name", ROOTS)
def test_path_parsing_matches_hand_parsing(spark, name):
    root = _root(name)
    got = {r.id: (tuple(r["values"]) if r["values"] is not None else None, r.error, r.matches)
           for r in partitions.parse_partition_paths(load_catalog(spark, root)).collect()}
    assert got == parse_by_hand(root)


@pytest.mark.parametrize("name", ROOTS)
def test_reconcile_matches_hand_walk(spark, name):
    root = _root(name)
    dv = pq.read_table(os.path.join(root, "dataset_versions.parquet")).to_pydict()
    listing = pq.read_table(os.path.join(root, "lake_listing.parquet")).to_pydict()
    versions = list(zip(dv["hub_id"], dv["dataset_id"], dv["version"], dv["path"], dv["partition_keys"]))
    found = walk(versions, listing)
    dirs = {p[:-1] if p.endswith("/") and len(p) > 1 else p
            for p, d in zip(listing["path"], listing["is_dir"]) if d and p is not None}
    parts = pq.read_table(os.path.join(root, "dataset_partitions.parquet")).to_pylist()
    live = [p for p in parts if p["deleted_at"] is None and p["path"] is not None
            and None not in (p["hub_id"], p["dataset_id"], p["version"])]

    def strip(p):
        return p[:-1] if p.endswith("/") and len(p) > 1 else p

    want = {("missing", p["hub_id"], p["dataset_id"], p["version"], p["path"], p["id"])
            for p in live if strip(p["path"]) not in dirs}
    bad = {(h, d, v, r) for h, d, v, r, _p, _vals, err in found if err is not None}
    registered = {(p["hub_id"], p["dataset_id"], p["version"], strip(p["path"])) for p in live}
    want |= {("unregistered", h, d, v, path, None) for h, d, v, r, path, _vals, err in found
             if err is None and (h, d, v, r) not in bad and (h, d, v, path) not in registered}
    got = {tuple(r) for r in partitions.lake_catalog_reconcile(load_catalog(spark, root)).collect()}
    assert got == want
