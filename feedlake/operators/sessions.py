"""Reading sessions: a user's events without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reading_sessions(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Sessions of events (user_id, time, content_id): user_id, session_start, session_end, events, articles.

    A session ends when more than ``pause_minutes`` pass without an event.  Events are
    put in order within each user's days, so that a very active user is many tasks'
    work; only the first and last times of the days are compared across midnight.
    """
    day, pause = ["user_id", "day"], F.make_dt_interval(mins=F.lit(pause_minutes))
    events = events.filter("user_id IS NOT NULL AND time IS NOT NULL").withColumn("day", F.to_date("time"))
    days = Window.partitionBy("user_id").orderBy("day")
    edges = events.groupBy(*day).agg(F.max("time").alias("last"))
    edges = edges.select(*day, F.lag("last").over(days).alias("day_before"))
    in_day = Window.partitionBy(*day).orderBy("time")
    before = F.coalesce(F.lag("time").over(in_day), "day_before")
    begins = F.when(before.isNull() | (F.col("time") > before + pause), F.col("time"))
    marked = events.join(edges, day).select(*day, "time", "content_id", begins.alias("begins"))
    # Events before the day's first new session belong to the latest one of the days before.
    open_before = F.last("latest", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    carried = marked.groupBy(*day).agg(F.max("begins").alias("latest")).select(*day, open_before.alias("carried"))
    start = F.coalesce(F.max("begins").over(in_day), "carried")
    return (marked.join(carried, day).select("user_id", start.alias("session_start"), "time", "content_id")
            .groupBy("user_id", "session_start").agg(F.max("time").alias("session_end"), F.count("*").alias("events"),
                                                     F.count_distinct("content_id").alias("articles")))
