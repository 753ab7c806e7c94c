"""Declared schemas of the catalog tables and the seeded lookup rows.

Every catalog table is read with the schema declared here, never an inferred
one. The rules that the catalog's row checks enforce (required columns, length
limits, enum domains) are declared here as data too, so that reading, checking
and quarantining all agree.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONNECTION = _struct(("id", _S), ("connector_id", _I), ("path", _S), ("created_at", _TS))

DECLARED_COLUMN = _struct(
    ("name", _S),
    ("type_id", _I),
    ("position", _I),
    ("description", _S),
    ("is_nullable", _B),
    ("is_unique", _B),
    ("has_pii", _B),
)

TABLES: dict[str, T.StructType] = {
    "teams": _struct(("id", _S), ("name", _S), ("created_at", _TS)),
    "hubs": _struct(("id", _S), ("team_id", _S), ("name", _S), ("created_at", _TS)),
    "team_roles": _struct(
        ("id", _S), ("team_id", _S), ("hub_id", _S), ("access_level", _S), ("created_at", _TS)
    ),
    "users": _struct(("id", _S), ("email", _S), ("created_at", _TS)),
    "team_members": _struct(
        ("id", _S), ("team_id", _S), ("user_id", _S), ("created_at", _TS), ("deleted_at", _TS)
    ),
    "datasets": _struct(
        ("id", _S),
        ("hub_id", _S),
        ("name", _S),
        ("created_at", _TS),
        ("deleted_at", _TS),
        ("connections", T.ArrayType(CONNECTION, True)),
    ),
    "dataset_versions": _struct(
        ("hub_id", _S),
        ("dataset_id", _S),
        ("version", _I),
        ("backend_id", _I),
        ("partition_keys", T.ArrayType(_S, True)),
        ("path", _S),
        ("description", _S),
        ("is_overlapping", _B),
        ("created_at", _TS),
        ("columns", T.ArrayType(DECLARED_COLUMN, True)),
    ),
    "dependencies": _struct(
        ("parent_hub_id", _S),
        ("parent_dataset_id", _S),
        ("parent_version", _I),
        ("child_hub_id", _S),
        ("child_dataset_id", _S),
        ("child_version", _I),
    ),
    "published_versions": _struct(
        ("hub_id", _S), ("dataset_id", _S), ("version", _I), ("published_at", _TS)
    ),
    "dataset_partitions": _struct(
        ("id", _S),
        ("hub_id", _S),
        ("dataset_id", _S),
        ("version", _I),
        ("partition_values", T.ArrayType(_S, True)),
        ("path", _S),
        ("row_count", _L),
        ("start_time", _TS),
        ("end_time", _TS),
        ("created_at", _TS),
        ("deleted_at", _TS),
    ),
    "status_reports": _struct(
        ("report_id", _L),
        ("partition_id", _S),
        ("status", _S),
        ("updated_at", _TS),
        ("received_at", _TS),
    ),
    "lake_listing": _struct(("path", _S), ("is_dir", _B), ("size_bytes", _L), ("modified_at", _TS)),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)

# The current-status table that status updates are merged into.
PARTITION_STATUSES = _struct(
    ("partition_id", _S), ("status", _S), ("updated_at", _TS), ("report_id", _L)
)

# Seeded lookup rows: declared column types, storage backends, and the
# database client connectors with their command templates.
TYPES = [(1, "int"), (2, "double"), (3, "string")]
BACKENDS = [(1, "backends.fs"), (2, "backends.s3")]
CONNECTORS = [
    (
        1,
        "Local Postgres",
        {"host": "localhost", "db": "default", "user": "postgres"},
        "\npsql -h '{{ host }}' -d '{{ db }}' -U '{{ user }}' -c 'SELECT * FROM {{ path }}'\n",
    ),
    (
        2,
        "Local MySQL",
        {"host": "localhost", "db": "default", "user": "mysql"},
        "\nmysql -h '{{ host }}' -u '{{ user }}' -p -e 'SELECT * FROM {{ path }}' {{ db }}\n",
    ),
]

TYPES_SCHEMA = _struct(("id", _I), ("name", _S))
BACKENDS_SCHEMA = _struct(("id", _I), ("module", _S))
CONNECTORS_SCHEMA = _struct(
    ("id", _I), ("name", _S), ("config", T.MapType(_S, _S, True)), ("template", _S)
)

# Access levels in rank order: none < reader < writer < admin.
ACCESS_LEVELS = ["none", "reader", "writer", "admin"]
# Partition verification statuses.
STATUSES = ["queued", "ok", "error", "unknown"]

# Row rules of the catalog schema. A null passes every rule but "required".
# Columns that may be null, per table; every other column is required.
NULLABLE: dict[str, set[str]] = {
    "users": set(),
    "teams": set(),
    "hubs": set(),
    "team_roles": set(),
    "team_members": {"deleted_at"},
    "datasets": {"deleted_at", "connections"},
    "dataset_versions": set(),
    "published_versions": set(),
    "dataset_partitions": {
        "hub_id",
        "dataset_id",
        "version",
        "partition_values",
        "row_count",
        "start_time",
        "end_time",
        "deleted_at",
    },
    "status_reports": set(),
    "dependencies": set(),
    "lake_listing": {"size_bytes"},
}

# Character-count limits (inclusive) on text columns.
LENGTH_RULES: dict[str, dict[str, tuple[int, int]]] = {
    "users": {"email": (2, 1027)},
    "teams": {"name": (2, 1027)},
    "hubs": {"name": (2, 1027)},
    "datasets": {"name": (2, 1027)},
}
DECLARED_COLUMN_NAME_LIMITS = (1, 1027)

# Tables whose rows carry a soft-delete time that must follow created_at.
SOFT_DELETED = ("team_members", "datasets", "dataset_partitions")
