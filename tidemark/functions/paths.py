"""Partition directory names: ``key=value`` segments with percent-escaped values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing_slash(path: Column) -> Column:
    """Remove one trailing slash; a bare ``/`` stays."""
    return F.regexp_replace(path, "(?<=.)/$", "")


def decode_value(raw: Column) -> Column:
    """Decode ``%XX`` escapes as UTF-8 and keep ``+`` as it is.

    A value with a malformed escape is kept as written.
    """
    return F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)


def segment_value(seg: Column) -> Column:
    """The text after the first ``=`` of a directory name, decoded."""
    return decode_value(F.regexp_extract(seg, "(?s)^[^=]*=(.*)$", 1))


def segment_has_key(seg: Column, key: Column) -> Column:
    """True when the name's text before its first ``=`` is exactly ``key``."""
    return F.startswith(seg, F.concat(key, F.lit("=")))


def is_hidden(seg: Column) -> Column:
    """Names beginning with ``_`` or ``.`` (markers, temporary folders)."""
    return F.startswith(seg, F.lit("_")) | F.startswith(seg, F.lit("."))
