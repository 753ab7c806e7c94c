"""Columns added to tables that may already have columns of any name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(df: DataFrame, name: str) -> str:
    """The name, with as many underscores after it as make it new to df."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_fields(df: DataFrame, fields: list[str], found: Column) -> DataFrame:
    """df with the fields of a struct as columns, in place of columns of these names."""
    rest = [F.col(f"`{c}`") for c in df.columns if c.lower() not in fields]
    name = unused(df, "found")
    return df.select(*rest, found.alias(name)).select(*rest, f"{name}.*")
