"""Answers worked out by hand on a small catalog of river measurements, made up for the test."""

import datetime as dt

import pytest

from tidemark import schema as S
from tidemark.catalog import Catalog
from tidemark.operators import access, intervals, lineage

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
# Two versions of gauges and floods, one of the others; floods were modelled anew once soil data existed.
VERSIONS = [("rivers", "gauges", 1), ("rivers", "gauges", 2), ("rivers", "rainfall", 1), ("rivers", "soil", 1),
            ("forecasts", "floods", 1), ("forecasts", "floods", 2), ("forecasts", "alerts", 1)]
EDGES = [(1, 4), (2, 4), (2, 3), (3, 5), (4, 6), (5, 6)]


def _day(n):
    return START + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def cat(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, S.TABLES[name])

    spans = [(1, "north", 0, 1), (1, "north", 1, 2), (4, "north", 0, 2), (4, "south", 1, 3), (4, "north", 2, 4)]
    return Catalog(
        spark,
        users=table("users", [("ana", "ana@example.org", START), ("ben", "ben@example.org", START)]),
        teams=table("teams", [("crew", "Field crew", START), ("model", "Modellers", START)]),
        team_members=table("team_members", [("m1", "crew", "ana", START, None), ("m2", "model", "ana", START, None),
                                            ("m3", "model", "ben", START, None), ("m4", "crew", "ben", START, _day(1))]),
        hubs=table("hubs", [("rivers", "crew", "Rivers", START), ("forecasts", "model", "Forecasts", START)]),
        team_roles=table("team_roles", [("r1", "crew", "rivers", "admin", START), ("r2", "model", "rivers", "reader", START),
                                        ("r3", "model", "forecasts", "writer", START)]),
        datasets=table("datasets", [(d, h, d, START, None, []) for h, d in sorted({v[:2] for v in VERSIONS})]),
        dataset_versions=table("dataset_versions", [
            (h, d, v, 1, ["region", "day"], f"/lake/{d}/{v}", "", True, START, []) for h, d, v in VERSIONS]),
        dependencies=table("dependencies", [(*VERSIONS[a], *VERSIONS[b]) for a, b in EDGES]),
        published_versions=table("published_versions", [(*v, START) for v in VERSIONS]),
        dataset_partitions=table("dataset_partitions", [
            (f"p{i}", *VERSIONS[v], [region, str(a)], f"/lake/{i}", 10, _day(a), _day(b), START, None)
            for i, (v, region, a, b) in enumerate(spans)]))


@pytest.mark.parametrize("version,down,up", [
    (0, 0, 0),  # the first gauges fed nothing
    (1, 2, 0),  # floods 1, then alerts
    (2, 5, 0),  # everything but the edge from gauges
    (4, 1, 2),
    (6, 0, 6),
])
def test_lineage_counts(spark, cat, version, down, up):
    roots = spark.createDataFrame([VERSIONS[version]], "root_hub_id string, root_dataset_id string, root_version int")
    assert lineage.lineage_downstream(cat, roots).count() == down
    assert lineage.lineage_upstream(cat, roots).count() == up


def test_only_regions_overlap(cat):
    # South starts before north's first two days end, north's next two before south's end.
    assert {r.id for r in intervals.overlapping_partitions(cat).collect()} == {"p3", "p4"}
    assert intervals.overlapping_partitions(cat, within=["region"]).count() == 0


def test_highest_role_of_current_teams(cat):
    found = {(r.user_id, r.hub_id, r.access_level) for r in access.effective_access(cat).collect()}
    assert found == {("ana", "rivers", "admin"), ("ana", "forecasts", "writer"),
                     ("ben", "rivers", "reader"), ("ben", "forecasts", "writer")}
