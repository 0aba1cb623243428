"""Spark session settings and the shared folder for written intermediates."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# coalesces small shuffles; skew-join splitting handles the one large area.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "areahealth") -> SparkSession:
    """Session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    It is read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh private folder; a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="areahealth-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one written intermediate."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for what one run leaves behind, apart from the intermediate tables."""
    return os.path.join(shared_dir(spark), "output", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str, **options: str):
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint but computes the input
    once (an eager checkpoint runs it twice: to count and to write). The
    files live in the cluster's shared folder, so a lost executor re-reads
    them instead of recomputing from the raw sources. ``options`` are the
    Parquet writer's.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.options(**options).mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
