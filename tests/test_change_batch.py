"""A batch of mixed requests against stored rows, compared with a serial run in plain Python."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests import plain
from tests.conftest import data_dir
from tidemark.catalog import load_catalog
from tidemark.plans import change_batch


def _split(cat, root, cut):
    requests = {}
    for table in change_batch.KEYS:
        early = F.col("published_at" if table == "published_versions" else "created_at") < F.lit(cut)
        cat.table(table).filter(early).write.parquet(f"{root}/{table}.parquet")
        requests[table] = cat.table(table).filter(~early).distinct()
    cat.dependencies.filter("false").write.parquet(f"{root}/dependencies.parquet")
    return load_catalog(cat.spark, root), requests


def test_batch_equals_serial_run_and_can_be_run_again(spark, scratch_dir):
    cat = load_catalog(spark, os.path.join(data_dir(), "sf0.01"))
    stored, requests = _split(cat, f"{scratch_dir}/catalog", dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))
    before = {t: plain.rows(stored.table(t)) for t in change_batch.KEYS}
    whole = {t: plain.rows(cat.table(t)) for t in (*change_batch.KEYS, "teams", "users", "hubs", "dependencies")}
    expected = plain.change_batch(whole, before, {t: plain.rows(r) for t, r in requests.items()})
    assert {r[3] for r in expected} >= {None, "duplicate_path", "unknown_version", "invalid"}
    for _ in range(2):
        found = change_batch.apply_change_batch(cat, stored, requests, f"{scratch_dir}/batch")
        assert sorted(map(tuple, found.collect()), key=repr) == expected
        now = load_catalog(spark, f"{scratch_dir}/catalog")
        for table in change_batch.KEYS:
            accepted = sum(r[0] == table and r[2] for r in expected)
            assert now.table(table).count() == len(before[table]) + accepted, table
    numbers = {(r[1].rsplit(":", 1)[0], r[4]) for r in expected if r[4] is not None}
    kept = {(":".join(plain.vk(r)[:2]), r["version"]) for r in plain.rows(now.dataset_versions)}
    assert numbers and numbers <= kept
    parents = {(parent, r[1], r[4]) for r in expected if r[4] is not None
               for parent, child in plain.edges(whole["dependencies"]) if ":".join(map(str, child)) == r[1]}
    assert now.dependencies.count() == len(parents)
