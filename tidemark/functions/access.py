"""Access levels as ranks: none < reader < writer < admin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schema import ACCESS_LEVELS


def access_rank(level: Column) -> Column:
    """0..3 for none, reader, writer, admin (exact text); null for anything else."""
    pos = F.array_position(F.array(*[F.lit(v) for v in ACCESS_LEVELS]), level)
    return F.when(pos > 0, (pos - 1).cast("int"))


def level_of_rank(rank: Column) -> Column:
    """The access level text of a rank 0..3."""
    return F.element_at(F.array(*[F.lit(v) for v in ACCESS_LEVELS]), rank.cast("int") + 1)


def can_read(rank: Column) -> Column:
    return F.coalesce(rank >= 1, F.lit(False))


def can_write(rank: Column) -> Column:
    return F.coalesce(rank >= 2, F.lit(False))


def is_valid_level(level: Column) -> Column:
    return level.isin(*ACCESS_LEVELS)
