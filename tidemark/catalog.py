"""The catalog: one DataFrame per catalog table, read with its declared schema."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schema as S


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


_VERIFIED: set[tuple[str, float, str]] = set()


def _one_per_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """One of the files for each different schema; tasks read the files' footers."""

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for uri in batch.column(0).to_pylist():
                source, path = pafs.FileSystem.from_uri(uri)
                found.setdefault(str(pq.read_schema(path, filesystem=source).remove_metadata()), uri)
            yield pa.RecordBatch.from_pydict({"kind": list(found), "file": list(found.values())},
                                             pa.schema([("kind", pa.string()), ("file", pa.string())]))

    rows = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 200))
    kinds = rows.mapInArrow(footers, "kind string, file string").groupBy("kind").agg(F.min("file").alias("file"))
    return [r.file for r in kinds.collect()]


def _verify(spark: SparkSession, path: str, schema: T.StructType) -> None:
    whole = spark.read.parquet(path)
    files = whole.inputFiles()
    several = len(files) > 1
    table = os.path.basename(path.rstrip("/"))
    for file in _one_per_schema(spark, files) if several else files[:1]:
        file = unquote(file)
        # Columns that folders name (hub_id=...) are in no file.
        folders = {part.split("=")[0] for part in file.rsplit(table, 1)[-1].split("/")[:-1] if "=" in part}
        stored = spark.read.parquet(file).schema if several or folders else whole.schema
        by_name = {f.name: _strip_nullability(f.dataType) for f in stored.fields}
        wanted = {f.name: _strip_nullability(f.dataType) for f in schema.fields if f.name not in folders}
        if by_name != wanted:
            raise SchemaMismatch(f"{file}: stored schema {stored.simpleString()} differs from declared "
                                 f"{schema.simpleString()}")


def read_table(spark: SparkSession, path: str, schema: T.StructType, verify: bool = True) -> DataFrame:
    """Read a Parquet table with a declared schema, never an inferred one.

    With ``verify`` the schema in every file's footer is compared with the
    declared one first (a metadata read, no data scan); a difference in names or
    types is an error rather than a silent cast or a column of nulls.
    """
    if verify:
        # A single local file that was verified and has not changed since is not read again.
        memo = (path, os.stat(path).st_mtime, schema.json()) if os.path.isfile(path) else None
        if memo is None or memo not in _VERIFIED:
            _verify(spark, path, schema)
            if memo is not None:
                _VERIFIED.add(memo)
    # A folder partitioned by a column reads it last; keep the declared order.
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class Catalog:
    """Holder of the catalog DataFrames.

    Tables are read lazily from ``root/<table>.parquet`` (a file or a folder of
    Parquet files) the first time an operator touches them, so a query only
    scans what it uses. Any table can be replaced by passing a DataFrame, which
    is how tests and bulk changes feed their own rows.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, verify: bool = True,
                 **frames: DataFrame):
        self.spark = spark
        self.root = root
        self.verify = verify
        unknown = set(frames) - set(S.TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown catalog tables: {sorted(unknown)}")
        self._frames: dict[str, DataFrame] = dict(frames)

    def path_of(self, name: str) -> str:
        if self.root is None:
            raise ValueError(f"table {name} was not given and the catalog has no root")
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in S.TABLES:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.path_of(name), S.TABLES[name], self.verify)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Catalog":
        """A copy of this catalog with some tables replaced."""
        merged = {**self._frames, **frames}
        return Catalog(self.spark, self.root, self.verify, **merged)

    # The twelve stored tables.
    @property
    def teams(self) -> DataFrame:
        return self.table("teams")

    @property
    def hubs(self) -> DataFrame:
        return self.table("hubs")

    @property
    def team_roles(self) -> DataFrame:
        return self.table("team_roles")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def team_members(self) -> DataFrame:
        return self.table("team_members")

    @property
    def datasets(self) -> DataFrame:
        return self.table("datasets")

    @property
    def dataset_versions(self) -> DataFrame:
        return self.table("dataset_versions")

    @property
    def dependencies(self) -> DataFrame:
        return self.table("dependencies")

    @property
    def published_versions(self) -> DataFrame:
        return self.table("published_versions")

    @property
    def dataset_partitions(self) -> DataFrame:
        return self.table("dataset_partitions")

    @property
    def status_reports(self) -> DataFrame:
        return self.table("status_reports")

    @property
    def lake_listing(self) -> DataFrame:
        return self.table("lake_listing")

    # Seeded lookups: tiny literal frames of a fixed size.
    @cached_property
    def types(self) -> DataFrame:
        return self.spark.createDataFrame(S.TYPES, S.TYPES_SCHEMA)

    @cached_property
    def backends(self) -> DataFrame:
        return self.spark.createDataFrame(S.BACKENDS, S.BACKENDS_SCHEMA)

    @cached_property
    def connectors(self) -> DataFrame:
        return self.spark.createDataFrame(S.CONNECTORS, S.CONNECTORS_SCHEMA)


def load_catalog(spark: SparkSession, root: str, verify: bool = True) -> Catalog:
    """Open the catalog stored under ``root`` (one Parquet table per name)."""
    return Catalog(spark, root, verify)


def stream_source(path: str) -> str:
    """A streaming source path for a stored table.

    A table stored as a folder of Parquet files is streamed from the folder. A
    table stored as a single file is matched by a glob naming exactly that
    file, since file streams read folders or globs.
    """
    if os.path.isdir(path) or "://" in path:
        return path
    head, name = os.path.split(path)
    return os.path.join(head, name[:-1] + f"[{name[-1]}]")
