"""Integrity checks of the catalog: row rules, unique keys, references, existence.

The stored catalog enforces nothing, so every rule of the catalog schema is a
check that returns every violation as a row (rather than failing on the
first). Each check is one pass over its table: row rules are an array of
``when`` expressions exploded once; key checks are grouped counts; reference
checks are anti joins with null keys filtered out first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schema as S
from tidemark.catalog import Catalog
from tidemark.functions.access import is_valid_level
from tidemark.functions.keys import EDGE, VK, all_not_null, vk_text
from tidemark.operators.common import valid_status

ROW_RULE_TABLES = ("users", "teams", "hubs", "team_roles", "team_members", "datasets",
                   "dataset_versions", "published_versions", "dataset_partitions", "status_reports")


def row_key(table: str) -> Column:
    """The text that identifies a row of ``table`` in findings."""
    if table in ("dataset_versions", "published_versions"):
        return vk_text("hub_id", "dataset_id", "version")
    if table == "status_reports":
        return F.col("report_id").cast("string")
    if table == "dependencies":
        return F.concat_ws("|", *[F.col(c).cast("string") for c in EDGE])
    return F.col("id")


def _length_outside(col: Column, lo: int, hi: int) -> Column:
    n = F.char_length(col)
    return (n < lo) | (n > hi)


def _row_rules(table: str, df: DataFrame) -> list[tuple[str, str, Column]]:
    """(column, rule, violated) for every row rule of ``table``; null ``violated`` passes."""
    rules: list[tuple[str, str, Column]] = []
    for name in df.columns:
        if name not in S.NULLABLE.get(table, set()):
            rules.append((name, "required", F.col(name).isNull()))
    for name, (lo, hi) in S.LENGTH_RULES.get(table, {}).items():
        rules.append((name, "length", _length_outside(F.col(name), lo, hi)))
    if table in S.SOFT_DELETED:
        rules.append(("deleted_at", "order", F.col("deleted_at") <= F.col("created_at")))
    if table in ("dataset_versions", "published_versions", "dataset_partitions"):
        rules.append(("version", "negative", F.col("version") < 0))
    if table == "dataset_versions":
        lo, hi = S.DECLARED_COLUMN_NAME_LIMITS
        rules.append(("columns.name", "length",
                      F.exists("columns", lambda c: F.coalesce(_length_outside(c["name"], lo, hi),
                                                               F.lit(False)))))
        rules.append(("columns.position", "negative",
                      F.exists("columns", lambda c: F.coalesce(c["position"] < 0, F.lit(False)))))
    if table == "dataset_partitions":
        rules.append(("row_count", "negative", F.col("row_count") < 0))
        rules.append(("end_time", "time", F.col("end_time") <= F.col("start_time")))
    if table == "team_roles":
        rules.append(("access_level", "enum", ~is_valid_level(F.col("access_level"))))
    if table == "status_reports":
        rules.append(("status", "enum", ~valid_status(F.col("status"))))
    return rules


def failed_rules(table: str, df: DataFrame) -> Column:
    """Array of (column, rule) structs for every rule the row breaks; empty when clean."""
    checks = [F.when(F.coalesce(bad, F.lit(False)), F.struct(F.lit(col).alias("column"),
                                                            F.lit(rule).alias("rule")))
              for col, rule, bad in _row_rules(table, df)]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def row_violations(table: str, df: DataFrame) -> DataFrame:
    """(table, row_key, column, rule) for every rule a row of ``df`` breaks.

    All rules are evaluated in one projection; the failing ones are kept in an
    array and exploded, so a clean row produces nothing.
    """
    return (df.select(F.lit(table).alias("table"), row_key(table).alias("row_key"),
                      F.explode(failed_rules(table, df)).alias("_f"))
            .select("table", "row_key", "_f.column", "_f.rule"))


def check_rows(cat: Catalog, tables: Sequence[str] = ROW_RULE_TABLES) -> DataFrame:
    """Every row that breaks a required, length, order, range, time or enum rule."""
    out = None
    for t in tables:
        found = row_violations(t, cat.table(t))
        out = found if out is None else out.unionByName(found)
    return out.distinct()


# Unique keys: (table, key columns, live rows only).
UNIQUE_KEYS: list[tuple[str, tuple[str, ...], bool]] = [
    ("users", ("id",), False),
    ("teams", ("id",), False),
    ("hubs", ("id",), False),
    ("team_roles", ("id",), False),
    ("team_members", ("id",), False),
    ("datasets", ("id",), False),
    ("dataset_partitions", ("id",), False),
    ("teams", ("name",), False),
    ("hubs", ("name",), False),
    ("dataset_versions", ("hub_id", "dataset_id", "version"), False),
    ("published_versions", ("hub_id", "dataset_id", "version"), False),
    ("dependencies", tuple(EDGE), False),
    ("columns", ("hub_id", "dataset_id", "version", "name"), False),
    ("team_members", ("team_id", "user_id"), True),
    ("datasets", ("hub_id", "name"), True),
    ("dataset_partitions", ("hub_id", "dataset_id", "version", "path"), True),
    ("dataset_partitions", ("hub_id", "dataset_id", "version", "partition_values"), True),
]


def declared_columns(cat: Catalog) -> DataFrame:
    """One row per declared column of every dataset_versions row."""
    return (cat.dataset_versions.select(*VK, F.posexplode("columns").alias("ordinal", "c"))
            .select(*VK, "ordinal", "c.*"))


def _key_text(df: DataFrame, cols: Sequence[str]) -> Column:
    parts = []
    for c in cols:
        if isinstance(df.schema[c].dataType, T.ArrayType):
            parts.append(F.array_join(F.col(c), ","))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws("|", *parts)


def check_unique(cat: Catalog) -> DataFrame:
    """Values of primary, unique and live-only unique keys held by two or more rows.

    Exact repeated rows count. A key with any null part never collides. Each
    key is a grouped count, combined map-side, so a hot key costs no more than
    any other.
    """
    out = None
    for table, cols, live_only in UNIQUE_KEYS:
        df = declared_columns(cat) if table == "columns" else cat.table(table)
        if live_only:
            df = df.filter(F.col("deleted_at").isNull())
        found = (df.filter(all_not_null(*cols)).groupBy(*cols).agg(F.count("*").alias("n"))
                 .filter(F.col("n") > 1))
        found = found.select(F.lit(table).alias("table"), F.lit(",".join(cols)).alias("rule"),
                             _key_text(found, cols).alias("key"), F.col("n").cast("bigint"))
        out = found if out is None else out.unionByName(found)
    return out


def _missing(child: DataFrame, table: str, child_cols: Sequence[str], parent: DataFrame,
             parent_cols: Sequence[str], rule: str) -> DataFrame:
    keyed = child.filter(all_not_null(*child_cols))
    cond = [keyed[c] == parent[p] for c, p in zip(child_cols, parent_cols)]
    return (keyed.join(parent, cond, "left_anti")
            .select(F.lit(table).alias("table"), F.lit(rule).alias("rule"),
                    row_key(table).alias("row_key")))


def _ids(df: DataFrame, cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(n) for c, n in zip(cols, names)]).dropna().distinct()


def check_references(cat: Catalog) -> DataFrame:
    """Rows whose foreign key names a parent row that does not exist."""
    teams = _ids(cat.teams, ["id"], ["_p0"])
    users = _ids(cat.users, ["id"], ["_p0"])
    hubs = _ids(cat.hubs, ["id"], ["_p0"])
    datasets = _ids(cat.datasets, ["hub_id", "id"], ["_p0", "_p1"])
    versions = _ids(cat.dataset_versions, VK, ["_p0", "_p1", "_p2"])
    partitions = _ids(cat.dataset_partitions, ["id"], ["_p0"])
    spark = cat.spark
    backends = spark.createDataFrame([(b,) for b, _ in S.BACKENDS], "_p0 int")
    types = spark.createDataFrame([(t,) for t, _ in S.TYPES], "_p0 int")
    connectors = spark.createDataFrame([(c[0],) for c in S.CONNECTORS], "_p0 int")
    p1, p2, p3 = ["_p0"], ["_p0", "_p1"], ["_p0", "_p1", "_p2"]

    def rule(table: str, cols: Sequence[str]) -> str:
        return ",".join(f"{table}.{c}" for c in cols)

    declared = cat.dataset_versions.select(*VK, F.explode("columns.type_id").alias("type_id"))
    conns = cat.datasets.select("id", F.explode("connections.connector_id").alias("connector_id"))
    parts = [
        _missing(cat.team_members, "team_members", ["team_id"], teams, p1, rule("team_members", ["team_id"])),
        _missing(cat.team_members, "team_members", ["user_id"], users, p1, rule("team_members", ["user_id"])),
        _missing(cat.hubs, "hubs", ["team_id"], teams, p1, rule("hubs", ["team_id"])),
        _missing(cat.team_roles, "team_roles", ["team_id"], teams, p1, rule("team_roles", ["team_id"])),
        _missing(cat.team_roles, "team_roles", ["hub_id"], hubs, p1, rule("team_roles", ["hub_id"])),
        _missing(cat.datasets, "datasets", ["hub_id"], hubs, p1, rule("datasets", ["hub_id"])),
        _missing(cat.dataset_versions, "dataset_versions", ["hub_id", "dataset_id"], datasets, p2,
                 rule("dataset_versions", ["hub_id", "dataset_id"])),
        _missing(cat.dataset_versions, "dataset_versions", ["backend_id"], F.broadcast(backends), p1,
                 rule("dataset_versions", ["backend_id"])),
        _missing(declared, "dataset_versions", ["type_id"], F.broadcast(types), p1,
                 "dataset_versions.columns.type_id"),
        _missing(conns, "datasets", ["connector_id"], F.broadcast(connectors), p1,
                 "datasets.connections.connector_id"),
        _missing(cat.dependencies, "dependencies", EDGE[:3], versions, p3, rule("dependencies", EDGE[:3])),
        _missing(cat.dependencies, "dependencies", EDGE[3:], versions, p3, rule("dependencies", EDGE[3:])),
        _missing(cat.published_versions, "published_versions", VK, versions, p3,
                 rule("published_versions", VK)),
        _missing(cat.dataset_partitions, "dataset_partitions", VK, versions, p3,
                 rule("dataset_partitions", VK)),
        _missing(cat.status_reports, "status_reports", ["partition_id"], partitions, p1,
                 rule("status_reports", ["partition_id"])),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_exists(cat: Catalog) -> DataFrame:
    """For every version that lineage edges name as a parent: do its hub, dataset and version exist?"""
    asked = cat.dependencies.select(*[F.col(p).alias(v) for p, v in zip(EDGE[:3], VK)]).distinct()
    hubs = cat.hubs.select(F.col("id").alias("hub_id"), F.lit(True).alias("hub_found")).distinct()
    ds = cat.datasets.select("hub_id", F.col("id").alias("dataset_id"),
                             F.lit(True).alias("dataset_found")).distinct()
    vs = cat.dataset_versions.select(*VK, F.lit(True).alias("version_found")).distinct()
    return (asked.join(hubs, "hub_id", "left")
            .join(ds, ["hub_id", "dataset_id"], "left")
            .join(vs, VK, "left")
            .select(*VK, *[F.coalesce(c, F.lit(False)).alias(c)
                           for c in ("hub_found", "dataset_found", "version_found")]))
