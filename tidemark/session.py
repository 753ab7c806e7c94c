"""Session settings the operators rely on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings a catalog job wants on any cluster: adaptive execution with skew
# splitting (one version may hold a large share of all partitions), UTC
# session time and Arrow transfer for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tidemark", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative jobs (lineage closure, sketch propagation) cut their plan with
    reliable checkpoints written there. The folder must be on storage every
    executor and the driver can reach; it is read from the session, never
    invented here.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder on shared storage"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written output, under the shared checkpoint folder.

    Jobs that must write (materialized tables, stream checkpoints) and are run
    without an explicit destination write here. The name is unique per call, so
    a run never touches another run's files.
    """
    import uuid

    base = spark.conf.get("tidemark.output.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/tidemark/{name}/{uuid.uuid4().hex}"
