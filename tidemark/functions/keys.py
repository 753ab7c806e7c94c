"""Key expressions: version keys and their text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VK = ["hub_id", "dataset_id", "version"]
DK = ["hub_id", "dataset_id"]
EDGE = [
    "parent_hub_id",
    "parent_dataset_id",
    "parent_version",
    "child_hub_id",
    "child_dataset_id",
    "child_version",
]
PARENT = EDGE[:3]
CHILD = EDGE[3:]
ROOT = ["root_hub_id", "root_dataset_id", "root_version"]


def vk_text(hub: Column | str, dataset: Column | str, version: Column | str) -> Column:
    """``hub_id:dataset_id:version``, the display and ordering key of a version."""
    return F.concat_ws(":", F.col(hub) if isinstance(hub, str) else hub,
                       F.col(dataset) if isinstance(dataset, str) else dataset,
                       (F.col(version) if isinstance(version, str) else version).cast("string"))


def is_live(deleted_at: str = "deleted_at") -> Column:
    return F.col(deleted_at).isNull()


def all_not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def without_trailing_slash(path: Column) -> Column:
    """Remove one trailing slash (a root ``/`` stays as it is)."""
    return F.regexp_replace(path, "(?<=.)/$", "")
