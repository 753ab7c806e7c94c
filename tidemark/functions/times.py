"""Times typed as a date and an optional ``HH:MM`` clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_time_bound(date: Column, clock: Column) -> Column:
    """A UTC timestamp from ``YYYY-MM-DD`` and an optional ``HH:MM``.

    No date (null or empty) gives null; no clock gives midnight; seconds are
    zero. The zone is explicit, so the session time zone does not matter.
    Malformed text gives null rather than an error.
    """
    d = F.split(date, "-")
    has_clock = clock.isNotNull() & (clock != "")
    c = F.split(F.when(has_clock, clock).otherwise(F.lit("00:00")), ":")
    ts = F.try_make_timestamp(
        F.try_element_at(d, F.lit(1)).try_cast("int"), F.try_element_at(d, F.lit(2)).try_cast("int"),
        F.try_element_at(d, F.lit(3)).try_cast("int"), F.try_element_at(c, F.lit(1)).try_cast("int"),
        F.try_element_at(c, F.lit(2)).try_cast("int"), F.lit(0).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(date.isNotNull() & (date != ""), ts)
