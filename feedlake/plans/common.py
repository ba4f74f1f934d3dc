"""Shared pieces of the runnable jobs: table loading and the evaluation time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.session import output_path, use_utc
from feedlake.sources.tables import read_table

# Fixed evaluation time of the scheduled reports (replaces the wall clock).
AS_OF = _dt.datetime(2026, 4, 1, tzinfo=_dt.timezone.utc)

# The same instant as SQL text, for the SQL statements of the jobs.
AS_OF_SQL = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"


def tables(spark: SparkSession, base_dir: str, *names: str) -> tuple[DataFrame, ...]:
    """Typed scans of the named tables under ``base_dir``."""
    use_utc(spark)
    return tuple(read_table(spark, base_dir, n) for n in names)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder (see ``output_path``) and read it back.

    Used where a job's purpose includes storing a table; it also cuts lineage so
    later stages restart from the stored table if executors are lost.  With
    ``partition_by`` (the last columns), rows are gathered by partition first,
    so that each gets few files; Spark splits large ones.
    """
    path = output_path(df.sparkSession, name)
    writer = df.write.mode("error")
    if partition_by:
        writer = df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("error")
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
