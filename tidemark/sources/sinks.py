"""Writing catalog tables: appends, keyed merges, snapshots and batch logs.

Nothing here deletes or overwrites stored data. Parquet cannot merge in place
or commit several tables at once, so every table that can be "replaced" is a
folder of numbered versions: a write adds the next version folder, and
readers take the newest one that carries Spark's ``_SUCCESS`` marker. A write
that fails midway leaves a version without the marker, which is never read,
and the next write takes a new number. Old versions stay for a retention job
to remove. One writer per table is assumed.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.catalog import SchemaMismatch, _strip_nullability


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _children(spark: SparkSession, path: str) -> list[tuple[str, str, bool]]:
    """(name, full path, committed) of the sub-folders of ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            p = status.getPath()
            out.append((p.getName(), p.toString(), bool(fs.exists(p.suffix("/_SUCCESS")))))
    return out


def _make_dir(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def _has_data(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return any(not s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
               for s in fs.listStatus(hpath))


def join_path(base: str, *parts: str) -> str:
    return os.path.join(base, *parts) if "://" not in base else "/".join([base.rstrip("/"), *parts])


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a stored Parquet table without rewriting its existing files.

    When the table exists, the rows must have its exact column names and
    types; nested values, nulls and timestamps are written unchanged.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        stored = spark.read.parquet(path).schema
        if _strip_nullability(stored) != _strip_nullability(df.schema):
            raise SchemaMismatch(f"{path}: rows {df.schema.simpleString()} do not match the "
                                 f"stored table {stored.simpleString()}")
    df.write.mode("append").parquet(path)


def append_new(df: DataFrame, path: str, keys: Sequence[str], live: str = "true") -> DataFrame:
    """Append the rows whose ``keys`` the stored table does not hold yet; return them.

    With keys derived deterministically from the request, a job that stopped
    after its append and is run again appends nothing the second time. Only
    stored rows that meet the condition ``live`` count.
    """
    from tidemark.session import checkpoint_dir

    spark = df.sparkSession
    rows = df
    if path_exists(spark, path):
        stored = spark.read.parquet(path).filter(live).select(*keys).distinct()
        rows = df.join(stored, list(keys), "left_anti").select(*df.columns)
    checkpoint_dir(spark)
    staged = rows.checkpoint()
    append_rows(staged, path)
    return staged


def latest_per_key(updates: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The last write per key: the greatest ``order`` tuple wins."""
    row = F.struct(*[F.col(c) for c in updates.columns])
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return updates.groupBy(*keys).agg(F.max_by(row, ordering).alias("_r")).select("_r.*")


def merge_keyed(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                order: Sequence[str | Column]) -> DataFrame:
    """Upsert: new keys are inserted; a matched key's row is replaced by its last update.

    Merging the same updates again changes nothing.
    """
    last = latest_per_key(updates, keys, order).select(*target.columns)
    kept = target.join(last.select(*keys), list(keys), "left_anti")
    return kept.unionByName(last)


def merge_greatest(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                   order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` among stored rows and updates.

    Unlike :func:`merge_keyed` an older update never replaces a newer stored
    row, so late and repeated updates are harmless and the merge is idempotent.
    """
    return latest_per_key(target.unionByName(updates.select(*target.columns)), keys, order)


class SnapshotTable:
    """A table stored as numbered snapshot folders; the newest committed one is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _numbers(self, committed_only: bool) -> list[int]:
        found = []
        for name, _full, committed in _children(self.spark, self.path):
            m = re.fullmatch(r"snapshot=(\d+)", name)
            if m and (committed or not committed_only):
                found.append(int(m.group(1)))
        return sorted(found)

    def _versions(self) -> list[int]:
        return self._numbers(committed_only=True)

    def current_path(self) -> str | None:
        v = self._versions()
        return f"{self.path}/snapshot={v[-1]:09d}" if v else None

    def read(self, schema=None) -> DataFrame | None:
        p = self.current_path()
        if p is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(p)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Commit ``df`` as a new snapshot (never reusing a number) and return its folder."""
        used = self._numbers(committed_only=False)
        nxt = f"{self.path}/snapshot={(used[-1] + 1) if used else 0:09d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(nxt)
        return nxt

    def upsert(self, updates: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               schema=None) -> DataFrame:
        """Merge ``updates`` into the newest snapshot, commit the result, and return it."""
        current = self.read(schema)
        if current is None:
            merged = latest_per_key(updates, keys, order)
            if schema is not None:
                merged = merged.select(*schema.fieldNames())
        else:
            merged = merge_keyed(current, updates, keys, order)
        written = self.write(merged)
        return self.spark.read.parquet(written)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the current content of the snapshot table at ``path``; read it back."""
    written = SnapshotTable(df.sparkSession, path).write(df, partition_by)
    # With its own schema, so that folder names such as hub_id=007 stay text.
    return df.sparkSession.read.schema(df.schema).parquet(written).select(*df.columns)


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The current snapshot of a table written by :func:`replace_table`."""
    return SnapshotTable(spark, path).read(schema)


class BatchLog:
    """Per-batch outputs of a stream, one folder per batch and attempt.

    A replayed batch writes a new attempt folder instead of overwriting the
    first; readers take one committed attempt per batch (the first by name),
    and every committed attempt of a batch holds the same rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        target = f"{self.path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)

    def chosen(self) -> list[tuple[int, str]]:
        picks = []
        for name, full, _c in _children(self.spark, self.path):
            m = re.fullmatch(r"batch_id=(\d+)", name)
            if not m:
                continue
            attempts = sorted(a for a, _p, committed in _children(self.spark, full) if committed)
            if attempts:
                picks.append((int(m.group(1)), attempts[0].split("=", 1)[1]))
        return picks

    def read(self, schema: T.StructType) -> DataFrame:
        picks = self.chosen()
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType()),
                                                   T.StructField("attempt", T.StringType())])
        if not picks:
            return self.spark.createDataFrame([], full)
        folders = [f"{self.path}/batch_id={batch}/attempt={attempt}" for batch, attempt in picks]
        return self.spark.read.schema(full).option("basePath", self.path).parquet(*folders)


class BucketedTable:
    """A keyed table hash-partitioned into bucket folders, merged bucket by bucket.

    Each merge writes new versions of only the buckets it touches, into a new
    ``merge=<n>`` folder; a bucket's current content is its folder in the
    newest committed merge that touched it. Readers therefore see whole merges
    or nothing, and a merge that failed midway is simply run again: every merge
    here is idempotent, so a replay converges to the same table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets

    def bucket(self, cols: Sequence[str] | None = None) -> Column:
        return F.pmod(F.xxhash64(*[F.col(c) for c in (cols or self.keys)]), F.lit(self.buckets))

    def _merges(self, committed_only: bool = True) -> list[tuple[int, str]]:
        found = []
        for name, full, committed in _children(self.spark, self.path):
            m = re.fullmatch(r"merge=(\d+)", name)
            if m and (committed or not committed_only):
                found.append((int(m.group(1)), full))
        return sorted(found)

    def _current(self) -> dict[int, str]:
        """Bucket -> folder of its newest committed version (metadata listing only)."""
        latest: dict[int, str] = {}
        for _n, full in self._merges():
            for name, sub, _c in _children(self.spark, full):
                m = re.fullmatch(r"bucket_id=(\d+)", name)
                if m:
                    latest[int(m.group(1))] = sub
        return latest

    def read(self, schema=None, buckets: Sequence[int] | None = None) -> DataFrame | None:
        current = self._current()
        if not current:
            return None
        wanted = current if buckets is None else {b: p for b, p in current.items() if b in buckets}
        paths = [p for p in wanted.values() if _has_data(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def _touched(self, frame: DataFrame) -> list[int]:
        # At most ``buckets`` small integers reach the driver.
        return sorted(r[0] for r in frame.select("bucket_id").distinct().collect())

    def _write(self, rows: DataFrame, touched: Sequence[int]) -> None:
        """Write the rows of the touched buckets as the next merge; empty buckets stay empty."""
        from tidemark.session import checkpoint_dir

        checkpoint_dir(self.spark)
        used = self._merges(committed_only=False)
        target = f"{self.path}/merge={(used[-1][0] + 1) if used else 0:09d}"
        for b in touched:
            _make_dir(self.spark, f"{target}/bucket_id={b}")
        staged = rows.checkpoint()
        # One group may hold most rows: a large bucket is written by several tasks.
        (staged.hint("rebalance", "bucket_id").write.mode("append").partitionBy("bucket_id")
         .parquet(target))

    def replace_groups(self, rows: DataFrame, groups: DataFrame, group_cols: Sequence[str],
                       schema=None) -> None:
        """Replace all stored rows of the given groups by ``rows`` (buckets by ``group_cols``)."""
        g = groups.select(*group_cols).distinct().withColumn(
            "bucket_id", self.bucket(group_cols).cast("int"))
        touched = self._touched(g)
        if not touched:
            return
        new = rows.withColumn("bucket_id", self.bucket(group_cols).cast("int"))
        current = self.read(schema, touched)
        if current is not None:
            kept = (current.join(g.drop("bucket_id"), list(group_cols), "left_anti")
                    .withColumn("bucket_id", self.bucket(group_cols).cast("int")))
            new = kept.unionByName(new.select(*current.columns, "bucket_id"))
        self._write(new, touched)
