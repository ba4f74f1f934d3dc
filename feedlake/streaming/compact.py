"""Compaction of the lake's topic tables: one file per date instead of one per streaming batch.

A compaction is a new folder beside the streamed table, which stays as it is,
so streams go on appending and readers are never in the way.  It holds the
rows, and last of all the list of the streamed files they come from.  A run
stopped midway leaves no such list, and readers stay with the compaction before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DATE = ["year", "month", "day"]


def read_lake_table(spark: SparkSession, table: str, schema: StructType, compacted: str | None = None) -> DataFrame:
    """Every row of a streamed ``table`` once: from its compaction, and from files streamed since."""
    streamed = spark.read.schema(schema).parquet(table)
    if compacted is None:
        return streamed
    included = {r.file for r in spark.read.parquet(f"{compacted}/sources").collect()}
    rows = spark.read.schema(schema).parquet(f"{compacted}/rows")
    later = [f for f in streamed.inputFiles() if f not in included]
    if not later:
        return rows
    return rows.unionByName(spark.read.schema(schema).option("basePath", table).parquet(*later))


def compact_table(spark: SparkSession, table: str, schema: StructType, target: str, previous: str | None = None) -> DataFrame:
    """Write all rows of a streamed ``table`` to the new folder ``target``, one file per date.

    ``previous`` is the compaction before, if any.  Rows without a date form a
    partition of their own.  Returns (year, month, day, row_count, file_count).
    """
    # Named first: files that a stream adds meanwhile are left to the next compaction.
    files = spark.read.schema(schema).parquet(table).inputFiles()
    if previous is None:
        rows = spark.read.schema(schema).option("basePath", table).parquet(*files) if files else spark.createDataFrame([], schema)
    else:
        included = {r.file for r in spark.read.parquet(f"{previous}/sources").collect()}
        rows = spark.read.schema(schema).parquet(f"{previous}/rows")
        later = [f for f in files if f not in included]
        if later:
            rows = rows.unionByName(spark.read.schema(schema).option("basePath", table).parquet(*later))
    (rows.repartition(*DATE).write.mode("error").option("maxRecordsPerFile", 0).partitionBy(*DATE).parquet(f"{target}/rows"))
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.mode("error").parquet(f"{target}/sources")
    return (spark.read.schema(schema).parquet(f"{target}/rows")
            .groupBy(*DATE).agg(F.count(F.lit(1)).alias("row_count"),
                                F.countDistinct("_metadata.file_path").cast("int").alias("file_count")))
