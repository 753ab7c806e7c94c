"""Joins of iterative operators, on rows made up for the test."""

from tidemark.operators import lineage
from tidemark.operators.common import shuffle_join


def test_small_tables_are_not_sent_through_the_driver(spark):
    left, right = spark.range(9), spark.range(5)
    for how, n in (("inner", 5), ("left", 9), ("left_anti", 4), ("left_semi", 5)):
        joined = shuffle_join(left, right, ["id"], how)
        assert len(joined.collect()) == n
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_lineage_walk_moves_numbers_and_ends_at_nulls(spark):
    names = "parent_hub_id string, parent_dataset_id string, parent_version int, child_hub_id string, child_dataset_id string, child_version int"
    edges = spark.createDataFrame([("h", "a", 1, "h", "b", 1), ("h", "b", 1, "h", None, 1), ("h", None, 1, "h", "c", 1)], names)
    roots = spark.createDataFrame([("h", "a", 1), ("h", "a", 1), ("h", "z", None)], "root_hub_id string, root_dataset_id string, root_version int")
    pairs = lineage._closure(lineage._at_roots(roots), lineage._steps(edges, True), lineage.ROOT, lineage._N)[0]
    assert {kind for _, kind in pairs.dtypes} == {"bigint"}
    found = sorted(map(tuple, lineage.reachable_nodes(edges, roots).collect()), key=str)
    assert found == sorted([("h", "a", 1, "h", "a", 1), ("h", "a", 1, "h", "b", 1), ("h", "a", 1, "h", None, 1),
                            ("h", "z", None, "h", "z", None)], key=str)
