"""Property tests: lineage against a plain breadth-first search, overlaps against pairs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark import schema as S
from tidemark.catalog import Catalog
from tidemark.operators import intervals, lineage

SLOW = settings(max_examples=4, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def bfs_edges(edges, root):
    seen, todo, out = {root}, [root], set()
    while todo:
        node = todo.pop()
        for p, c in edges:
            if p == node:
                out.add((p, c))
                if c not in seen:
                    seen.add(c)
                    todo.append(c)
    return out


@SLOW
@given(st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=1, max_size=25))
def test_downstream_matches_bfs(spark, pairs):
    edges = sorted(set(pairs))
    rows = [("h", f"d{p}", 1, "h", f"d{c}", 1) for p, c in pairs]
    cat = Catalog(spark, dependencies=spark.createDataFrame(rows, S.TABLES["dependencies"]))
    roots = spark.createDataFrame([("h", f"d{i}", 1) for i in range(8)],
                                  "root_hub_id string, root_dataset_id string, root_version int")
    got = {}
    for r in lineage.lineage_downstream(cat, roots).collect():
        got.setdefault(int(r.root_dataset_id[1:]), set()).add(
            (int(r.parent_dataset_id[1:]), int(r.child_dataset_id[1:])))
    for i in range(8):
        assert got.get(i, set()) == bfs_edges(edges, i)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6)), min_size=1, max_size=30))
def test_overlaps_match_pairwise(spark, ranges):
    parts = [(f"p{i:03d}", "h", "d", 1, [], f"/p{i}", 1, T0 + dt.timedelta(hours=s),
              T0 + dt.timedelta(hours=s + n), T0, None) for i, (s, n) in enumerate(ranges)]
    cat = Catalog(spark, dataset_partitions=spark.createDataFrame(parts, S.TABLES["dataset_partitions"]))
    got = {r.id for r in intervals.overlapping_partitions(cat).collect()}
    order = sorted(parts, key=lambda p: (p[7], p[0]))
    want = {p[0] for k, p in enumerate(order) if any(q[8] > p[7] for q in order[:k])}
    assert got == want
