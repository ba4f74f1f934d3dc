"""Small mergeable summaries of event streams: distinct counts as sketches, and the most frequent articles.

Both are stored per short period and merged into longer ones, so no stream keeps a
user's or an article's id longer than a moment, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.streaming.ingest import read_event_stream, write_partitioned
from feedlake.streaming.parse import INTERACTION_TOPICS, interaction_ids

# 4096 registers: a standard error below 2 %, and exact counts while they are small.
SKETCH_SIZE = 12
# A summary of n events misses at most n / (COUNTERS + 1) events of any article.
COUNTERS = 2000


def reach_summaries(envelopes: DataFrame) -> DataFrame:
    """Per five-minute window of broker time and interaction topic: events, and sketches of its users and articles.

    Takes a table, or a stream with a watermark on ``timestamp``, whose state is
    then one pair of sketches for each open window and topic.
    """
    sketches = [F.hll_sketch_agg(c, SKETCH_SIZE).alias(n) for c, n in (("user_id", "users"), ("content_id", "articles"))]
    rows = interaction_ids(envelopes).groupBy(F.window("timestamp", "5 minutes").alias("w"), "topic")
    return rows.agg(F.count("*").alias("event_count"), *sketches).select(
        F.col("w.start").alias("window_start"), "topic", "event_count", "users", "articles", F.to_date("w.start").alias("date"))


def run_reach_summaries(spark: SparkSession, source: str, base_path: str, trigger: str | None = "1 minute",
                        delay: str = "1 hour", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each window's summary to ``reach-summaries`` once no more of its events are expected."""
    stream = read_event_stream(spark, source, INTERACTION_TOPICS, max_files_per_trigger).withWatermark("timestamp", delay)
    return write_partitioned(reach_summaries(stream), f"{base_path}/reach-summaries", f"{base_path}/_checkpoints/reach-summaries",
                             trigger, partition_by=["date"])


def reach(summaries: DataFrame, period: str) -> DataFrame:
    """Events, users and articles per topic and ``period`` (such as hour or day), from stored summaries alone."""
    merged = summaries.groupBy(F.date_trunc(period, "window_start").alias("period_start"), "topic").agg(
        F.sum("event_count").alias("event_count"), *(F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("users", "articles")))
    return merged.select(F.lit(period).alias("period"), "period_start", "topic", "event_count",
                         F.col("users").alias("unique_users"), F.col("articles").alias("unique_content"))


def trimmed(counts: np.ndarray, size: int = COUNTERS) -> np.ndarray:
    """How much of each count stays when only ``size`` may: all lose what the next largest has."""
    return counts if len(counts) <= size else np.maximum(counts - np.partition(counts, -size - 1)[-size - 1], 0)


def article_counts(envelopes: DataFrame, size: int = COUNTERS) -> DataFrame:
    """Partial summaries of the articles in each hour's events: hour, content_id, n; the hour's total has no content_id.

    Every task counts the rows that it reads, in a table or a stream, and never has
    more than ``size`` counters for an hour after a batch of rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hours: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}

        def rows() -> pa.RecordBatch:
            parts = [(hour, [*ids.tolist(), None], [*n.tolist(), total]) for hour, (ids, n, total) in hours.items()]
            return pa.RecordBatch.from_arrays([
                pa.array([h for h, ids, _ in parts for _ in ids], pa.int64()), pa.array([i for _, ids, _ in parts for i in ids], pa.int64()),
                pa.array([x for *_, n in parts for x in n], pa.int64())], ["hour", "content_id", "n"])

        for batch in batches:
            of_row, ids = batch["hour"].to_numpy(), batch["content_id"].to_numpy()
            for hour in np.unique(of_row):
                own = ids[of_row == hour]
                before, n, total = hours.get(hour, (own[:0], own[:0], 0))
                known, place = np.unique(np.append(before, own), return_inverse=True)
                n = trimmed(np.bincount(place, np.append(n, np.ones(len(own)))).astype(np.int64), size)
                hours[hour] = known[n > 0], n[n > 0], total + len(own)
            if len(hours) > 200:
                yield rows()
                hours.clear()
        yield rows()

    events = interaction_ids(envelopes).filter("content_id IS NOT NULL")
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)).alias("hour")
    found = events.select(hour, "content_id").mapInArrow(count, "hour long, content_id long, n long")
    return found.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "content_id", "n")


def run_article_counts(spark: SparkSession, source: str, base_path: str, trigger: str | None = "1 minute",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each batch's partial summaries to ``article-counts``; late events simply add to their hour."""
    counts = article_counts(read_event_stream(spark, source, INTERACTION_TOPICS, max_files_per_trigger))
    return write_partitioned(counts.withColumn("date", F.to_date("hour")), f"{base_path}/article-counts",
                             f"{base_path}/_checkpoints/article-counts", trigger, partition_by=["date"])


def hourly_articles(partial: DataFrame, size: int = COUNTERS) -> DataFrame:
    """One summary of at most ``size`` articles per hour, and the hour's total, from partial ones."""
    sums = partial.groupBy("hour", "content_id").agg(F.sum("n").alias("n"))
    articles = sums.filter("content_id IS NOT NULL")
    order = Window.partitionBy("hour").orderBy(F.desc("n"), "content_id")
    # One row more than may stay: its count is what all others lose.
    first = articles.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size + 1)
    lost = F.coalesce(F.max(F.when(F.col("place") == size + 1, F.col("n"))).over(Window.partitionBy("hour")), F.lit(0))
    kept = first.withColumn("n", F.col("n") - lost).filter((F.col("place") <= size) & (F.col("n") > 0))
    return kept.select("hour", "content_id", "n").unionByName(sums.filter("content_id IS NULL"))


def frequent_articles(hourly: DataFrame, period: str, share: float = 0.01, size: int = COUNTERS) -> DataFrame:
    """The articles with at least ``share`` of a period's events, from stored hourly summaries alone.

    Counts may be too low by 1 / (size + 1) of the period's events, never too high.
    So every article that reaches the share is there, and some that miss it by less than that.
    """
    start = F.date_trunc(period, "hour").alias("period_start")
    sums = hourly.groupBy(start, "content_id").agg(F.sum("n").alias("events"))
    totals = sums.filter("content_id IS NULL").select("period_start", F.col("events").alias("period_events"))
    enough = F.col("events") >= F.col("period_events") * F.lit(share - 1 / (size + 1))
    return (sums.filter("content_id IS NOT NULL").join(totals, "period_start").filter(enough)
            .select(F.lit(period).alias("period"), "period_start", "content_id", "events", "period_events"))
