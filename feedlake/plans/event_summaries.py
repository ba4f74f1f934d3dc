"""Reading sessions, and reports from small stored summaries of the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import sessions
from feedlake.plans.common import materialize, tables
from feedlake.plans.lake import ENVELOPE_CTE
from feedlake.session import output_path
from feedlake.streaming import summaries
from feedlake.streaming.parse import INTERACTION_TOPICS, parse_events


def reading_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's reading sessions by payload time; retries and copies of an event count once."""
    (envelopes,) = tables(spark, base_dir, "envelopes")
    # A digest stands for the value, so that whole messages aren't shuffled.
    own = envelopes.filter(F.col("topic").isin(INTERACTION_TOPICS)).withColumn("key", F.sha2("value", 256).cast("binary"))
    events = parse_events(own).select("topic", F.col("key_text").alias("digest"), "user_id", F.col("event_time").alias("time"), "content_id")
    return sessions.reading_sessions(materialize(events, "interaction-events").distinct())


READING_SESSIONS_SQL = f"""
WITH {ENVELOPE_CTE},
e AS (
  SELECT DISTINCT topic, j, TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' AS t,
         TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) AS user_id, TRY_CAST(json_extract(j, '$.content_id') AS BIGINT) AS content_id
  FROM v WHERE topic IN ('content-views', 'content-reactions', 'user-interactions')
),
b AS (
  SELECT *, coalesce(t > lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE, true) AS begins
  FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL
),
s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events, count(DISTINCT content_id) AS articles
FROM s GROUP BY user_id, session
"""


def reach_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different users and articles per topic, hour and day, merged from stored five-minute summaries."""
    (envelopes,) = tables(spark, base_dir, "envelopes")
    stored = materialize(summaries.reach_summaries(envelopes), "reach-summaries")
    return summaries.reach(stored, "hour").unionByName(summaries.reach(stored, "day"))


def frequent_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The articles with a hundredth or more of a day's or month's events, from summaries of the event stream."""
    tables(spark, base_dir)
    path = output_path(spark, "frequent-articles")
    summaries.run_article_counts(spark, f"{base_dir.rstrip('/')}/envelopes.parquet", path, trigger=None).awaitTermination()
    partial = spark.read.schema("hour timestamp, content_id bigint, n bigint, date date").parquet(f"{path}/article-counts")
    hourly = materialize(summaries.hourly_articles(partial), "hourly-articles")
    return summaries.frequent_articles(hourly, "day").unionByName(summaries.frequent_articles(hourly, "month"))
