"""Session settings the jobs rely on."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Dates, date parts and ISO text are all computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` as the cluster configures it; only when
    that is unset and Spark runs on one machine is a fresh local scratch folder
    chosen and set as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="feedlake-ckpt-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    suffix = os.urandom(6).hex()
    return f"{root}/{name}-{suffix}"


def output_path(spark: SparkSession, name: str) -> str:
    """A new path for a table that a job stores, under ``spark.feedlake.output.dir`` (default: the checkpoint root).

    Names begin with the table's and the time of writing, so the latest sorts last.
    """
    root = spark.conf.get("spark.feedlake.output.dir", None) or checkpoint_root(spark)
    written = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{name}-{written}-{os.urandom(3).hex()}"
