"""A listing taken from a Spark-written tree, and JDBC options of connections."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import partitions
from tidemark.sources.filesystem import list_tree
from tidemark.sources.jdbc import connection_options


def test_listing_of_a_written_tree_is_discovered(spark, scratch_dir):
    lineitem = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "lineitem.parquet"))
    root = os.path.join(scratch_dir, "lake", "lineitem")
    (lineitem.select("l_orderkey", F.col("l_returnflag").alias("flag"),
                     F.year("l_shipdate").alias("year"))
     .write.partitionBy("flag", "year").parquet(root))
    os.makedirs(os.path.join(root, "flag=Z", "year=1999"))  # an empty leaf still counts
    roots = spark.createDataFrame([(root + "/",)], "path string")
    listing = list_tree(roots, depth=2)
    versions = spark.createDataFrame([("h", "d", 1, root, ["flag", "year"])],
                                     "hub_id string, dataset_id string, version int, path string, "
                                     "partition_keys array<string>")
    found = partitions.discover_partitions(versions, listing)
    got = {tuple(r.partition_values) for r in found.collect() if r.error is None}
    want = {(r.flag, str(r.year)) for r in lineitem.select(
        F.col("l_returnflag").alias("flag"), F.year("l_shipdate").alias("year")).distinct().collect()}
    assert got == want | {("Z", "1999")}
    assert found.filter(F.col("error").isNotNull()).count() == 0


def test_connection_options():
    opts = connection_options(1, {"host": "localhost", "db": "default", "user": "postgres"}, "s.t")
    assert opts == {"url": "jdbc:postgresql://localhost/default", "dbtable": "s.t", "user": "postgres"}
