"""Spark session settings, job parameters and scratch locations.

Jobs never pick machine-local folders on their own. Lineage cuts and staged
writes go under the shared folder the cluster names in ``spark.checkpoint.dir``;
only when a session has none (a local test run) is a temporary folder made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (partition coalescing,
# skew-join splitting, runtime broadcast of small sides), UTC times, day
# partitions overwritten one at a time, and checkpoints removed once nothing
# refers to them (each connected-components round writes one).
JOB_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

PARAM_PREFIX = "spark.bidscope."


def build_session(app_name: str = "bidscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_SETTINGS, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def param(spark: SparkSession, name: str, default: str) -> str:
    """A job parameter from the session (``spark.bidscope.<name>``), else the default."""
    return spark.conf.get(PARAM_PREFIX + name, default)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from ``spark.checkpoint.dir``.

    Only a local-mode session without one gets a temporary folder; on a
    cluster every executor must reach the folder, so it has to be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster (e.g. on HDFS or S3)")
        configured = tempfile.mkdtemp(prefix="bidscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """Root for staged and written tables: ``spark.bidscope.scratch.dir`` or the checkpoint folder."""
    root = spark.conf.get(PARAM_PREFIX + "scratch.dir", None)
    if root:
        return root.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/bidscope"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the scratch root, one per call."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"
