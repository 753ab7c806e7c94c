"""Register partitions continuously as directories appear in the lake listing.

The listing arrives as a stream of (path, is_dir, size_bytes, modified_at)
rows. Of each micro-batch, the directories under a version's root are kept, in
folders by a hash of the version. Then only the versions with a directory in the
batch are discovered again, from the folders that hold theirs. Their registration
rows replace the previous ones in a table bucketed by version key, so a version
that turns out to have a layout error loses the directories registered before the
error arrived, and a directory is never registered twice however the stream is
split or restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schema as S
from tidemark.catalog import Catalog
from tidemark.functions.keys import VK
from tidemark.functions.paths import strip_trailing_slash
from tidemark.operators import partitions
from tidemark.operators.common import first_version_rows
from tidemark.sources.sinks import BatchLog, BucketedTable, join_path

_KEPT = T.StructType([*(S.TABLES["dataset_versions"][c] for c in VK), T.StructField("path", T.StringType()),
                      T.StructField("bucket", T.IntegerType())])


def _under_roots(roots: DataFrame, dirs: DataFrame) -> DataFrame:
    """The version key of each directory that is a version's root or lies under it, once for each such version."""
    segs = F.split(F.col("dir"), "/")
    above = dirs.select(F.col("dir").alias("path"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size(segs)), lambda i: F.array_join(F.slice(segs, 1, i), "/"))).alias("root"))
    return above.join(roots, "root").select(*VK, "path").distinct()


def register_listing_stream(cat: Catalog, source: str, out: str, checkpoint: str,
                            buckets: int = 64, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the registration stream over ``source`` until it is drained; return the registrations.

    A batch's work depends on the versions that it touches and on those that
    share their buckets; choose more ``buckets`` for more versions.
    """
    spark: SparkSession = cat.spark
    kept = BatchLog(spark, join_path(out, "directories"))
    table = BucketedTable(spark, join_path(out, "registered"), VK, buckets)
    roots = first_version_rows(cat).select(*VK, strip_trailing_slash(F.col("path")).alias("root")).checkpoint()

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = _under_roots(roots, partitions.listing_dirs(batch))
        kept.write(found.withColumn("bucket", table.bucket().cast("int")), batch_id, ["bucket"])
        seen = kept.read(_KEPT).filter(F.col("batch_id") <= batch_id)
        touched = seen.filter(F.col("batch_id") == batch_id).select(*VK, "bucket").distinct().checkpoint()
        # At most ``buckets`` numbers; Spark reads the folders of these only.
        read = [r[0] for r in touched.select("bucket").distinct().collect()]
        listing = seen.filter(F.col("bucket").isin(read)).join(touched.select(*VK), VK, "left_semi").select(
            "path", F.lit(True).alias("is_dir"), F.lit(None).cast("bigint").alias("size_bytes"),
            F.lit(None).cast("timestamp").alias("modified_at")).distinct()
        sub = cat.with_tables(dataset_versions=cat.dataset_versions.join(touched, VK, "left_semi"), lake_listing=listing)
        table.replace_groups(partitions.sync_partitions(sub), touched, VK, _schema())

    reader = spark.readStream.schema(S.TABLES["lake_listing"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    stored = table.read(_schema())
    if stored is None:
        return spark.createDataFrame([], _schema())
    return stored.select(*_schema().fieldNames())


def _schema() -> T.StructType:
    return T.StructType([
        T.StructField("hub_id", T.StringType()), T.StructField("dataset_id", T.StringType()),
        T.StructField("version", T.IntegerType()), T.StructField("path", T.StringType()),
        T.StructField("partition_values", T.ArrayType(T.StringType())),
        T.StructField("row_count", T.LongType()), T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType())])
