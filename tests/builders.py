"""Small typed tables built in the tests; every row is made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.sources.tables import SCHEMAS, cast_to

AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def ts(days_before: float = 0.0, hours: float = 0.0) -> dt.datetime:
    """A time ``days_before`` days (plus ``hours``) before the evaluation time."""
    return AS_OF - dt.timedelta(days=days_before) + dt.timedelta(hours=hours)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table of ``name``'s schema; columns missing from the rows are null."""
    cols = SCHEMAS[name]
    data = [tuple(r.get(c) for c, _ in cols) for r in rows]
    ddl = ", ".join(f"`{c}` {'string' if t == 'binary' else t}" for c, t in cols)
    df = spark.createDataFrame(data, ddl)
    for c, t in cols:
        if t == "binary":
            df = df.withColumn(c, F.col(c).cast("binary"))
    return cast_to(df, name)


def article(cid: int, category: str = "a", tags: str | None = "[]", views: int = 0, likes: int = 0,
            age_days: float = 0.0, published: bool = True, featured: bool = False,
            difficulty: str | None = None, **extra) -> dict:
    row = dict(content_id=cid, title=f"t{cid}", category=category, tags=tags, view_count=views, like_count=likes,
               created_at=ts(age_days), updated_at=ts(age_days), published_at=ts(age_days),
               is_published=published, is_featured=featured, difficulty_level=difficulty)
    row.update(extra)
    return row


def interaction(iid: int, uid: int, cid: int, kind: str, days_before: float = 1.0, **extra) -> dict:
    row = dict(interaction_id=iid, user_id=uid, content_id=cid, interaction_type=kind,
               created_at=ts(days_before), updated_at=ts(days_before))
    row.update(extra)
    return row
