"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, ANSI arithmetic, and AQE so
# shuffle partition counts, join strategies and skewed partitions are
# re-planned from runtime statistics.  Unions must not claim to keep their
# inputs' partitioning: Spark 4.1 then leaves out a shuffle that windows over
# such a union need, and rows of one key end up in different groups.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(master: str | None = None, app_name: str = "barsmith", **conf: str) -> SparkSession:
    """Create or fetch a session carrying :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder that jobs write tables and snapshots to.

    This is the cluster's ``spark.checkpoint.dir``, which every executor can
    reach.  Only a local session without one gets a fresh private folder, so
    tests and single-machine runs work without setup.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="barsmith-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder under :func:`shared_root` that no other run uses."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it from there.

    Used where one expensive result feeds several branches of a later plan:
    the branches then read the columns they need from the written copy
    instead of each recomputing it, and a lost executor re-reads files
    rather than computing again.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
