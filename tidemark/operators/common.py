"""Building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.catalog import Catalog
from tidemark.functions.access import is_valid_level
from tidemark.functions.keys import VK
from tidemark.schema import STATUSES

def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 latest: bool = True) -> DataFrame:
    """Top-1 row per key: the greatest (or least) ``order`` tuple wins.

    Written as a grouped ``max_by`` / ``min_by`` over a struct of the whole row,
    so Spark combines map-side before the shuffle: a key holding a third of all
    rows costs one partial aggregate per task, not one giant window task.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    pick = F.max_by(row, ordering) if latest else F.min_by(row, ordering)
    return df.groupBy(*keys).agg(pick.alias("_row")).select("_row.*")


def shuffle_join(left: DataFrame, right: DataFrame, on: Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """A join for loops: both sides move between tasks only.

    Left to itself, Spark sends a side that looks small through the driver to all
    executors. In a loop this happens in every round, and adds up.
    """
    return left.join(right.hint("merge"), on, how)


def distinct_rows(df: DataFrame) -> DataFrame:
    """The different rows of a large table whose rows are mostly different.

    Rows are dealt out before they are compared. Otherwise each task that reads
    the table first remembers all different rows of its part of a file, which
    may be very large and has few repeats to drop.
    """
    return df.repartition(*[F.col(f"`{c}`") for c in df.columns]).distinct()


def distinct_ids(df: DataFrame, *cols: str) -> DataFrame:
    """One row per id for tables whose rows equal in id are exact copies.

    Only ``cols`` (which must include ``id``) are kept, so the scan reads just
    those columns; removing exact repeats of them leaves one row per id. Rows
    are dealt out by id first, as in distinct_rows, so that a join on the id
    finds them in place.
    """
    return (df.select(*cols) if cols else df).repartition("id").distinct()


def first_version_rows(cat: Catalog) -> DataFrame:
    """One dataset_versions row per version key: its first by created_at (then path)."""
    dv = cat.dataset_versions.filter(F.col("hub_id").isNotNull() & F.col("dataset_id").isNotNull()
                                     & F.col("version").isNotNull())
    return pick_per_key(dv, VK, ["created_at", "path"], latest=False)


def version_keys(cat: Catalog) -> DataFrame:
    """Distinct version keys of dataset_versions."""
    return cat.dataset_versions.select(*VK).dropna().distinct()


def current_published(cat: Catalog) -> DataFrame:
    """The current publication per dataset: latest published_at, ties to the higher version."""
    pv = cat.published_versions.select("hub_id", "dataset_id", "version", "published_at")
    return pick_per_key(pv, ["hub_id", "dataset_id"], ["published_at", "version"])


def live_memberships(cat: Catalog) -> DataFrame:
    """Live team_members rows (deleted_at null) of users that exist."""
    users = cat.users.select(F.col("id").alias("user_id")).distinct()
    return (cat.team_members.filter(F.col("deleted_at").isNull())
            .join(users, "user_id", "left_semi"))


def current_role_rows(cat: Catalog) -> DataFrame:
    """Newest valid grant per (team_id, hub_id), downgrades included; ties by greatest id."""
    roles = cat.team_roles.filter(is_valid_level(F.col("access_level")))
    return pick_per_key(roles, ["team_id", "hub_id"], ["created_at", "id"])


def valid_status(col: Column) -> Column:
    return col.isin(*STATUSES)


def current_status(cat: Catalog) -> DataFrame:
    """Current status per partition from the report log.

    The report with the greatest updated_at (ties: greatest report_id) among
    reports with a valid status.
    """
    reports = cat.status_reports.filter(valid_status(F.col("status"))).select(
        "partition_id", "status", "updated_at", "report_id")
    return pick_per_key(reports, ["partition_id"], ["updated_at", "report_id"])
