"""A batch of new memberships, datasets, versions, partitions and publications, applied to a stored catalog.

The batch's decisions are written first, then the accepted rows are appended.
Whoever runs an interrupted batch again, with the same folders, gets the
decisions of the first run and appends what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.catalog import Catalog
from tidemark.functions.keys import CHILD, EDGE, VK, vk_text
from tidemark.operators import changes
from tidemark.sources.sinks import append_new, join_path, read_current, replace_table

#: The tables a batch may hold, with the columns that tell whether a row is stored already.
KEYS = {"team_members": ["id"], "datasets": ["id"], "dataset_partitions": ["id"],
        "dataset_versions": [*VK, "path"], "published_versions": [*VK, "published_at"]}


def decide(cat: Catalog, table: str, requests: DataFrame, stored: DataFrame) -> DataFrame:
    """The requests for a table with accepted, reason and new_version (null but for accepted versions)."""
    if table == "dataset_versions":
        return changes.numbered_versions(cat, requests, stored=stored)
    if table == "published_versions":
        found = changes.publish_versions(cat, requests, stored).drop("is_current")
    else:
        judge = {"team_members": changes.add_members, "datasets": changes.add_datasets,
                 "dataset_partitions": changes.add_partitions}[table]
        found = requests.join(judge(cat, requests, stored), "id")
    return found.withColumn("new_version", F.lit(None).cast("int"))


def _store_versions(accepted: DataFrame, dependencies: DataFrame, root: str) -> None:
    """Store versions under their new numbers, columns in place from 0 on, and the edges from their parents."""
    kind = S.TABLES["dataset_versions"]["columns"].dataType
    columns = F.transform("columns", lambda c, i: c.withField("position", i)).cast(kind)
    rows = accepted.withColumn("columns", columns)
    links = dependencies.select(*EDGE).distinct().join(
        accepted.select(*[F.col(v).alias(c) for v, c in zip(VK, CHILD)], "new_version").distinct(), CHILD)
    append_new(rows.withColumn("version", F.col("new_version")).select(*S.TABLES["dataset_versions"].fieldNames()),
               join_path(root, "dataset_versions.parquet"), KEYS["dataset_versions"])
    append_new(links.withColumn("child_version", F.col("new_version")).select(*EDGE).distinct(),
               join_path(root, "dependencies.parquet"), EDGE)


def apply_change_batch(cat: Catalog, stored: Catalog, requests: dict[str, DataFrame], out: str) -> DataFrame:
    """Judge a batch against the stored catalog, append what is accepted to it, and report every request.

    ``requests`` has different rows for any of the tables in ``KEYS``. Each
    table's requests are judged as a serial run after all its stored rows would
    judge them. What they refer to in other tables, parent versions among them,
    is looked up in ``cat``. Under ``out``, ``decided`` gets each table's requests
    with their decisions and ``rejected`` the report of those refused. Returns
    table, request_key, accepted, reason and new_version.
    """
    spark, report = cat.spark, None
    decided = {}
    for table, rows in requests.items():
        path = join_path(out, "decided", table)
        found = read_current(spark, path)
        decided[table] = replace_table(decide(cat, table, rows, stored.table(table)), path) if found is None else found
    for table, found in decided.items():
        key = F.col("id") if "id" in found.columns else vk_text(*VK)
        rows = found.select(F.lit(table).alias("table"), key.alias("request_key"), "accepted", "reason", "new_version")
        report = rows if report is None else report.unionByName(rows)
    replace_table(report.filter(~F.col("accepted")), join_path(out, "rejected"))
    for table, found in decided.items():
        accepted = found.filter("accepted")
        if table == "dataset_versions":
            _store_versions(accepted, cat.dependencies, stored.root)
        else:
            append_new(accepted.select(*S.TABLES[table].fieldNames()), stored.path_of(table), KEYS[table])
    return report
