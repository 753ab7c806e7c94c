"""A listing of real storage, taken in parallel, in the shape of ``lake_listing``.

Discovery and probing work on a listing DataFrame. For a live lake the listing
is taken here: the version roots are spread over tasks and each task lists its
directories with ``pyarrow.fs`` (local paths, or any URI pyarrow can open),
one level per round, only as deep as partition keys go. Each round's
directories are repartitioned before listing, so one huge level is shared by
all executors, and each round is checkpointed: a listing is taken once and
never re-listed by a retried downstream stage, which could see a changed
file system.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.session import checkpoint_dir

# Listing runs in Python workers that may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = S.TABLES["lake_listing"]


def _filesystem(path: str):
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _info_rows(infos, prefix: str | None = None):
    from pyarrow import fs

    rows = []
    for info in infos:
        if info.type == fs.FileType.NotFound:
            continue
        is_dir = info.type == fs.FileType.Directory
        mtime = None if info.mtime is None else pd.Timestamp(info.mtime)
        if mtime is not None:
            mtime = mtime.tz_localize("UTC") if mtime.tzinfo is None else mtime.tz_convert("UTC")
        path = info.path if prefix is None else prefix + info.path
        rows.append((path, is_dir, None if is_dir else info.size, mtime))
    return rows


def _uri_prefix(path: str) -> str | None:
    if "://" not in path:
        return None
    return path.split("://", 1)[0] + "://"


def _stat_batches(batches):
    for pdf in batches:
        rows = []
        for path in pdf["path"].tolist():
            filesystem, inner = _filesystem(path)
            rows.extend(_info_rows([filesystem.get_file_info(inner)], _uri_prefix(path)))
        yield pd.DataFrame(rows, columns=["path", "is_dir", "size_bytes", "modified_at"])


def _list_batches(batches):
    from pyarrow import fs

    for pdf in batches:
        rows = []
        for path in pdf["path"].tolist():
            filesystem, inner = _filesystem(path)
            selector = fs.FileSelector(inner, allow_not_found=True, recursive=False)
            rows.extend(_info_rows(filesystem.get_file_info(selector), _uri_prefix(path)))
        yield pd.DataFrame(rows, columns=["path", "is_dir", "size_bytes", "modified_at"])


def list_tree(roots: DataFrame, depth: int, path_col: str = "path") -> DataFrame:
    """List ``roots`` and everything below them down to ``depth`` levels.

    Returns rows ``(path, is_dir, size_bytes, modified_at)``: the roots that
    exist, then every entry found level by level. Roots that do not exist are
    left out, as a listing would.
    """
    spark = roots.sparkSession
    checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    start = roots.select(F.regexp_replace(F.col(path_col), "(?<=.)/$", "").alias("path")).dropna().distinct()
    found = start.repartition(n).mapInPandas(_stat_batches, LISTING_SCHEMA).checkpoint()
    levels = [found]
    frontier = found.filter("is_dir").select("path")
    for _ in range(depth):
        level = frontier.repartition(n).mapInPandas(_list_batches, LISTING_SCHEMA).checkpoint()
        levels.append(level)
        frontier = level.filter("is_dir").select("path")
        if frontier.isEmpty():
            break
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out
