"""Access control: effective access of every user on every hub, and decisions from it.

A user's access on a hub is the highest current grant among the teams the user
currently belongs to. Grants are ranked none < reader < writer < admin (never
compared as text: ``writer`` sorts above ``admin``). A ``none`` grant never
lowers another team's grant.

The grant table is small (teams x hubs); Spark broadcasts it into the
membership join when its measured size is under the broadcast threshold (and
adaptive execution checks again at run time), and the per-(user, hub) maximum
is a map-side combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.catalog import Catalog
from tidemark.functions.access import access_rank, can_read, can_write, is_valid_level, level_of_rank
from tidemark.functions.keys import EDGE
from tidemark.operators.common import (
    current_published,
    current_role_rows,
    live_memberships,
    pick_per_key,
)
from tidemark.operators.views import current_members, current_roles, list_hubs
from tidemark.schema import ACCESS_LEVELS


def access_flags(cat: Catalog) -> DataFrame:
    """Rank every grant and derive whether it allows reading and writing."""
    rank = access_rank(F.col("access_level"))
    return cat.team_roles.select(
        "id", "access_level", rank.alias("rank"), can_read(rank).alias("can_read"),
        can_write(rank).alias("can_write"))


def effective_access(cat: Catalog) -> DataFrame:
    """Each user's effective access level per hub, from live memberships and current grants."""
    members = live_memberships(cat).select("team_id", "user_id").distinct()
    roles = current_role_rows(cat).select(
        "team_id", "hub_id", access_rank(F.col("access_level")).alias("rank"))
    return (members.join(roles, "team_id", "inner")
            .groupBy("user_id", "hub_id").agg(F.max("rank").alias("rank"))
            .select("user_id", "hub_id", level_of_rank(F.col("rank")).alias("access_level")))


def access_history(cat: Catalog) -> DataFrame:
    """The access level every user had on every hub, one row per longest period with one level.

    A membership and a grant give access while both last. Each such period adds
    one to its level's count when it starts and takes it away when it ends; the
    level at any time is the highest with a count. valid_to is exclusive, and null
    for a period without end.
    """
    users = cat.users.select(F.col("id").alias("user_id")).distinct()
    members = (cat.team_members.select("team_id", "user_id", "created_at", "deleted_at")
               .filter("deleted_at is null or deleted_at > created_at").join(users, "user_id", "left_semi").distinct())
    grants = pick_per_key(cat.team_roles.filter(is_valid_level(F.col("access_level"))),
                          ["team_id", "hub_id", "created_at"], ["id"])
    following = Window.partitionBy("team_id", "hub_id").orderBy("created_at")
    grants = grants.select("team_id", "hub_id", access_rank(F.col("access_level")).alias("rank"),
                           F.col("created_at").alias("granted_at"), F.lead("created_at").over(following).alias("ended_at"))
    periods = members.join(grants, "team_id").select(
        "user_id", "hub_id", "rank", F.greatest("created_at", "granted_at").alias("start"),
        F.least("deleted_at", "ended_at").alias("end")).filter("end is null or end > start")
    changes = periods.select("user_id", "hub_id", F.explode(F.array(
        F.struct(F.col("start").alias("at"), "rank", F.lit(1).alias("n")),
        F.struct(F.col("end").alias("at"), "rank", F.lit(-1).alias("n")))).alias("c")).select("user_id", "hub_id", "c.*")
    counts = [f"n{rank}" for rank in range(len(ACCESS_LEVELS))]
    moments = changes.filter("at is not null").groupBy("user_id", "hub_id", "at").agg(
        *[F.sum(F.when(F.col("rank") == i, F.col("n")).otherwise(0)).alias(c) for i, c in enumerate(counts)])
    order = Window.partitionBy("user_id", "hub_id").orderBy("at")
    held = [F.when(F.sum(c).over(order) > 0, i) for i, c in enumerate(counts)]
    levels = moments.select("user_id", "hub_id", "at", F.coalesce(*reversed(held)).alias("level"))
    turns = levels.withColumn("before", F.lag("level").over(order)).filter("not level <=> before")
    return (turns.withColumn("valid_to", F.lead("at").over(order)).filter("level is not null")
            .select("user_id", "hub_id", level_of_rank(F.col("level")).alias("access_level"),
                    F.col("at").alias("valid_from"), "valid_to"))


def access_matrix(cat: Catalog) -> DataFrame:
    """Effective access with rank and read/write flags, ready for authorization."""
    rank = access_rank(F.col("access_level"))
    return effective_access(cat).select(
        "user_id", "hub_id", "access_level", rank.alias("rank"),
        can_read(rank).alias("can_read"), can_write(rank).alias("can_write"))


def refresh_access_matrix(cat: Catalog, out: str) -> DataFrame:
    """Write the access matrix as the new current snapshot at ``out`` and return it.

    Written partitioned by hub so an authorization lookup for one hub reads one
    folder. Rows are only sorted by hub inside each task (no shuffle), so a hub
    holding most users is still written by every task.
    """
    from tidemark.sources.sinks import replace_table

    written = replace_table(access_matrix(cat).sortWithinPartitions("hub_id"), out, ["hub_id"])
    return written.select(
        "user_id", "hub_id", "access_level", "rank", "can_read", "can_write")


def authorize_requests(cat: Catalog, requests: DataFrame) -> DataFrame:
    """Decide (user_id, hub_id, action) requests; read needs reader, write needs writer.

    A user without a grant on the hub has level ``none``; an unknown action is
    refused.
    """
    access = effective_access(cat)
    rank = access_rank(F.col("access_level"))
    need = F.when(F.col("action") == "read", 1).when(F.col("action") == "write", 2)
    return (requests.join(access, ["user_id", "hub_id"], "left")
            .withColumn("access_level", F.coalesce("access_level", F.lit("none")))
            .select("user_id", "hub_id", "action", "access_level",
                    F.coalesce(rank >= need, F.lit(False)).alias("allowed")))


def readable_hubs(cat: Catalog) -> DataFrame:
    """For every user, the existing hubs the user may read, with hub and team names."""
    readers = (effective_access(cat).filter(access_rank(F.col("access_level")) >= 1)
               .select("user_id", F.col("hub_id").alias("id")))
    return (readers.join(list_hubs(cat), "id", "inner")
            .select("user_id", "id", "name", "team_id", "team_name", "created_at"))


def team_non_members(cat: Catalog) -> DataFrame:
    """For every team, the users who are not its current members.

    The result is by definition a product of teams and users minus live
    memberships. Teams are a small fixed dimension: when their measured size
    is under the broadcast threshold Spark broadcasts them and every user row
    is expanded where it lies; the membership anti join is shuffled by
    (team, user).
    """
    teams = cat.teams.select(F.col("id").alias("team_id"))
    users = cat.users.select("id", "email", "created_at")
    live = (cat.team_members.filter(F.col("deleted_at").isNull())
            .select("team_id", F.col("user_id").alias("id")).distinct())
    return (users.crossJoin(teams)
            .join(live, ["team_id", "id"], "left_anti")
            .select("team_id", "id", "email", "created_at"))


def team_detail(cat: Catalog) -> DataFrame:
    """One record per team: name, current members, current roles, count of non-members.

    The non-member count is derived as (users) - (users with a live membership),
    so the team x user product is never materialized.
    """
    members = (current_members(cat).groupBy("team_id")
               .agg(F.array_sort(F.collect_set("user_id")).alias("members")))
    roles = (current_roles(cat).groupBy("team_id")
             .agg(F.array_sort(F.collect_list(F.struct("hub_id", "hub_name", "access_level")))
                  .alias("roles")))
    users = cat.users.select(F.col("id").alias("user_id"))
    n_users = users.agg(F.count("*").alias("n_users"))
    member_counts = (cat.team_members.filter(F.col("deleted_at").isNull())
                     .select("team_id", "user_id").distinct()
                     .join(users, "user_id", "left_semi")
                     .groupBy("team_id").agg(F.count("*").alias("n_members")))
    empty_members = F.array().cast("array<string>")
    empty_roles = F.array().cast("array<struct<hub_id:string,hub_name:string,access_level:string>>")
    return (cat.teams.select(F.col("id"), "name")
            .join(members, F.col("id") == members["team_id"], "left").drop("team_id")
            .join(roles, F.col("id") == roles["team_id"], "left").drop("team_id")
            .join(member_counts, F.col("id") == member_counts["team_id"], "left").drop("team_id")
            .crossJoin(F.broadcast(n_users))
            .select("id", "name", F.coalesce("members", empty_members).alias("members"),
                    F.coalesce("roles", empty_roles).alias("roles"),
                    (F.col("n_users") - F.coalesce("n_members", F.lit(0))).cast("bigint")
                    .alias("n_non_members")))


def pii_datasets(cat: Catalog) -> DataFrame:
    """Live datasets whose current published version declares a personal-data column."""
    cur = current_published(cat).select("hub_id", "dataset_id", "version")
    live = (cat.datasets.filter(F.col("deleted_at").isNull())
            .select("hub_id", F.col("id").alias("dataset_id")))
    pii_versions = (cat.dataset_versions
                    .filter(F.exists("columns", lambda c: F.coalesce(c["has_pii"], F.lit(False))))
                    .select("hub_id", "dataset_id", "version").distinct())
    return (cur.join(live, ["hub_id", "dataset_id"], "left_semi")
            .join(pii_versions, ["hub_id", "dataset_id", "version"], "left_semi")
            .select("hub_id", "dataset_id"))


def pii_exposure(cat: Catalog) -> DataFrame:
    """For every user and readable hub, how many live datasets expose personal data."""
    readable = effective_access(cat).filter(access_rank(F.col("access_level")) >= 1)
    per_hub = pii_datasets(cat).groupBy("hub_id").agg(
        F.countDistinct("dataset_id").alias("n_pii_datasets"))
    return (readable.join(per_hub, "hub_id", "left")
            .select("user_id", "hub_id", "access_level",
                    F.coalesce("n_pii_datasets", F.lit(0)).cast("bigint").alias("n_pii_datasets")))


def lineage_access_gaps(cat: Catalog) -> DataFrame:
    """Cross-hub lineage edges whose child hub's owning team cannot read the parent hub."""
    edges = (cat.dependencies.distinct()
             .filter(F.col("parent_hub_id") != F.col("child_hub_id")))
    owners = cat.hubs.select(F.col("id").alias("child_hub_id"),
                             F.col("team_id").alias("child_team_id"))
    roles = current_roles(cat).select(F.col("team_id").alias("child_team_id"),
                                      F.col("hub_id").alias("parent_hub_id"),
                                      F.col("access_level").alias("parent_access_level"))
    return (edges.join(owners, "child_hub_id", "inner")
            .join(roles, ["child_team_id", "parent_hub_id"], "left")
            .filter(F.col("parent_access_level").isNull()
                    | (F.col("parent_access_level") == "none"))
            .select(*EDGE, "child_team_id", "parent_access_level"))
