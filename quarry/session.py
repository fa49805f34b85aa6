"""Session construction and the shared locations jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamp_ntz arithmetic,
# ANSI semantics so overflow and division by zero fail instead of nulling, and
# adaptive execution so shuffle partition counts and skewed joins are re-planned
# from runtime statistics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_ROOT_KEY = "spark.quarry.output.dir"


def build_session(app_name: str = "quarry", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for reliable checkpoints.

    Read from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``). Only when the session names none, a ``_checkpoints``
    folder under the shared output root is used; never a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{output_root(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs.

    ``spark.quarry.output.dir`` if set, else the session's warehouse folder,
    which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Where job ``name`` keeps its tables for the input folder ``tables_dir``, apart from those of other inputs."""
    return f"{output_root(spark)}/{name}/{hashlib.md5(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"
