"""Reading the external table a dataset connection names, through its database.

A connection binds a dataset to a table of a connector's database; the
connector's config gives host, database and user. The read is Spark's JDBC
source, split into parallel range reads on a numeric column when one is
given. The database's JDBC driver must be on the cluster's class path; no
driver ships with this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Connector id -> JDBC URL pattern, filled from the connector's config.
JDBC_URLS = {
    1: "jdbc:postgresql://{host}/{db}",
    2: "jdbc:mysql://{host}/{db}",
}


def connection_options(connector_id: int, config: dict[str, str], table: str) -> dict[str, str]:
    """Spark JDBC options for a connection of a seeded connector."""
    if connector_id not in JDBC_URLS:
        raise ValueError(f"connector {connector_id} has no JDBC form")
    opts = {"url": JDBC_URLS[connector_id].format(**config), "dbtable": table}
    if "user" in config:
        opts["user"] = config["user"]
    return opts


def read_connection(spark: SparkSession, connector_id: int, config: dict[str, str], table: str,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    **extra: str) -> DataFrame:
    """The whole external table, read in ``num_partitions`` range slices when a column is given."""
    reader = spark.read.format("jdbc").options(**connection_options(connector_id, config, table),
                                                **extra)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()
