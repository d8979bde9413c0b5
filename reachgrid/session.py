"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing and skew-join
# splitting for the hot switchboard contact), UTC wall clock, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "reachgrid", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:  # else the cluster's own setting holds
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Raises when the session names none: jobs never fall back to a
    machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder before running jobs")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when it names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark)


def job_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stable folder of ``job`` over the tables in ``data_dir``, from which a stream goes on.

    Lives in the shared checkpoint folder. Addresses of other stores count as
    given; only local paths depend on the working folder.
    """
    source = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/reachgrid_tables/{digest}/{job}"


def run_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """A new output folder for this run of ``job``: no other run or query writes to it."""
    return f"{job_folder(spark, data_dir, job)}/run-{uuid.uuid4().hex}"
