"""Partition status reports as a stream.

Reports arrive continuously (``received_at`` is the arrival time) and may be
hours or weeks behind the event they describe (``updated_at``); some are
delivered twice. Both jobs read a folder of Parquet report files with
Structured Streaming, keep their progress in a checkpoint folder, and write
each micro-batch idempotently, so stopping and restarting anywhere gives the
same final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schema as S
from tidemark.operators.common import pick_per_key, valid_status
from tidemark.operators.ordered import prefix_scan
from tidemark.sources.sinks import BatchLog, join_path, replace_table

REPORT_ORDER = ["updated_at", "report_id"]


def read_reports(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of status reports from Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(S.TABLES["status_reports"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def apply_status_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the current status of every partition from a stream of reports.

    Reports with a status outside queued/ok/error/unknown are appended to
    ``out/quarantine`` and never applied. Of the valid ones, Spark's state store
    keeps the one with the greatest (updated_at, report_id) for each partition,
    whatever order they arrive in, so late reports older than the applied one
    change nothing and repeated deliveries are harmless. A batch writes the
    status of the partitions that it reports on, and nothing else, to
    ``out/changes``; :func:`applied_statuses` reads the current table from there,
    which this returns. For very many partitions let the session keep state in
    RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    reports, valid = read_reports(spark, source, max_files_per_trigger), F.coalesce(valid_status(F.col("status")), F.lit(False))
    _run(reports.filter(~valid).writeStream.format("parquet").option("path", join_path(out, "quarantine")),
         join_path(checkpoint, "quarantine"))
    row = F.struct("status", "updated_at", "report_id")
    latest = reports.filter(valid).groupBy("partition_id").agg(F.max_by(row, F.struct(*REPORT_ORDER)).alias("last"))
    changes = BatchLog(spark, join_path(out, "changes"))
    _run(latest.select("partition_id", "last.*").writeStream.outputMode("update").foreachBatch(changes.write),
         join_path(checkpoint, "changes"))
    return applied_statuses(spark, out)


def applied_statuses(spark: SparkSession, out: str) -> DataFrame:
    """The current status of every partition that :func:`apply_status_stream` has applied reports to."""
    columns = S.PARTITION_STATUSES.fieldNames()
    changes = BatchLog(spark, join_path(out, "changes")).read(S.PARTITION_STATUSES)
    return pick_per_key(changes.select(*columns), ["partition_id"], REPORT_ORDER)


def late_reports_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        lateness: str = "1 hour", max_files_per_trigger: int | None = None) -> DataFrame:
    """Flag reports arriving more than ``lateness`` behind the event time already seen.

    The stream keeps every delivery in ``out/reports``. Once it is drained, the
    kept reports are judged in arrival order (received_at, then report_id), a
    repeated delivery only at its first arrival; ``seen`` is the greatest
    updated_at of all reports before. So the result depends on when reports
    arrived, not on how files or micro-batches cut them: a file that turns up days
    late is judged in its proper place, and changes what it makes late. The late
    reports become the current content of ``out/late``.
    """
    arrivals = T.StructType([S.TABLES["status_reports"][c]
                             for c in ("report_id", "partition_id", "updated_at", "received_at")])
    reports = BatchLog(spark, join_path(out, "reports"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        reports.write(batch.select(*arrivals.fieldNames()), batch_id)

    _run(read_reports(spark, source, max_files_per_trigger).writeStream.foreachBatch(keep), checkpoint)
    first = pick_per_key(reports.read(arrivals).select(*arrivals.fieldNames()), ["report_id"],
                         ["received_at", "updated_at", "partition_id"], latest=False)
    scanned = prefix_scan(first, [], ["received_at", "report_id"], "updated_at")
    seen = F.col("prior_max")
    late = scanned.filter(F.col("updated_at") < seen - F.expr(f"INTERVAL {lateness}")).select(
        *arrivals.fieldNames(),
        F.floor((F.unix_micros(seen) - F.unix_micros("updated_at")) / 1_000_000)
        .cast("bigint").alias("lateness_seconds"))
    return replace_table(late, join_path(out, "late"))
