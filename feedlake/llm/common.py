"""Helpers shared by the corpus operators: stored tables, checked broadcasts, text measures."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.session import checkpoint_root, scratch_path

# Words are runs of characters other than space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The named columns of the documents table under ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, "documents.parquet")).select(*columns)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later reads don't recompute it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder; better than ``stored`` for wide rows."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most: int = 200_000, cells: Column | None = None) -> DataFrame:
    """``df`` (narrow and stored) marked for broadcast if it has at most ``most`` rows, or ``cells`` in all.

    A larger one stays as it is, and Spark shuffles both sides of the join.
    """
    n = df.count() if cells is None else df.agg(F.sum(cells)).first()[0] or 0
    return F.broadcast(df) if n <= most else df


def set_apart(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with ``in_`` before each name, so that no column an operator adds can clash; and the way back."""
    return docs.toDF(*(f"in_{c}" for c in docs.columns)), [F.col(f"`in_{c}`").alias(c) for c in docs.columns]


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def row_id(*columns: Column) -> Column:
    """Tells rows apart whose ids repeat: rows that agree in all columns share it."""
    return F.xxhash64(*columns)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the crc32 of the id's decimal text falls into one fold; a null id falls into none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
