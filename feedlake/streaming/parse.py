"""Decoding event envelopes (Kafka rows) into typed, flattened per-topic rows.

Every function here is ``DataFrame -> DataFrame`` and works on batch and
streaming input alike.  Payloads are decoded strictly against the topic's
schema: a field of another JSON type is null, and a malformed value keeps its
row with null payload fields and null date parts, flagged by ``is_corrupt``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import json_type, strict_json

INTERACTION_TOPICS = ["content-views", "content-reactions", "user-interactions"]
LAKE_TOPICS = INTERACTION_TOPICS + ["new-content", "user-events", "search-events"]
SUBSCRIBED_TOPICS = LAKE_TOPICS + ["analytics-metrics"]

COMMON = "event_id string, timestamp string, source string"
PAYLOAD_SCHEMAS = {
    "interaction": ("user_id bigint, content_id bigint, interaction_type string, duration int, rating int, "
                    "session_id string, " + COMMON),
    "new-content": ("content_id bigint, title string, category string, author string, tags array<string>, "
                    "difficulty_level string, created_at string, " + COMMON),
    "user-events": "user_id bigint, event_type string, email string, name string, preferences array<string>, " + COMMON,
    "search-events": "user_id bigint, query string, category string, results_count int, " + COMMON,
    "analytics-metrics": "metric_name string, metric_value double, tags map<string,string>, user_id bigint, " + COMMON,
    "recommendations": ("user_id bigint, content_id bigint, recommended boolean, clicked boolean, position int, "
                        "feedback_type string, " + COMMON),
}

# Topics whose payload carries a user id / an article id.
USER_TOPICS = INTERACTION_TOPICS + ["user-events", "search-events", "analytics-metrics", "recommendations"]
CONTENT_TOPICS = INTERACTION_TOPICS + ["new-content", "recommendations"]


ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def event_time(text: F.Column) -> F.Column:
    """ISO date and time without zone, read as UTC (session zone), microseconds optional; null for any other text.

    A cast alone would also take a time without a date, as of today, or a year.
    """
    return F.regexp_extract(text, ISO_TIME, 0).try_cast("timestamp")


def _value_text(df: DataFrame) -> DataFrame:
    """Adds the value as JSON; null unless it is exactly one well-formed object."""
    value = strict_json(F.col("value").cast("string"))
    return df.withColumn("_json", value).withColumn("_json", F.when(json_type(F.col("_json")) == "object", F.col("_json")))


def _is_corrupt() -> F.Column:
    return F.col("_json").isNull()


class Payload:
    """The fields of a JSON value, each null when missing or of another JSON type than declared."""

    KINDS = {"bigint": "number", "int": "number", "double": "number", "boolean": "boolean", "string": "string"}

    def __init__(self, ddl: str) -> None:
        self.types = dict(re.findall(r"(\w+) (\w+(?:<[^>]*>)?)", ddl))

    def __getitem__(self, name: str) -> F.Column:
        kind, path = self.types[name], f"$.{name}"
        found = json_type(F.try_variant_get("_json", path, "variant"))
        expected = self.KINDS.get(kind, "list" if kind.startswith("array") else "object")
        value = F.try_variant_get("_json", path, kind)
        if kind in ("bigint", "int"):  # a fraction is no id
            value = F.when(F.schema_of_variant(F.try_variant_get("_json", path, "variant")) == "BIGINT", value)
        return F.when(found == expected, value)


def _payload(schema_name: str) -> Payload:
    return Payload(PAYLOAD_SCHEMAS[schema_name])


def _date_parts(ts: F.Column) -> list[F.Column]:
    return [F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day")]


def parse_events(envelopes: DataFrame) -> DataFrame:
    """Every envelope with its coordinates, payload identity fields and a corruption flag."""
    common = "user_id bigint, content_id bigint, " + COMMON
    p = Payload(common)
    topic = F.col("topic")
    return _value_text(envelopes).select(
        "topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"),
        F.col("key").cast("string").alias("key_text"), p["event_id"].alias("event_id"), p["source"].alias("source"),
        event_time(p["timestamp"]).alias("event_time"),
        F.when(topic.isin(USER_TOPICS), p["user_id"]).alias("user_id"),
        F.when(topic.isin(CONTENT_TOPICS), p["content_id"]).alias("content_id"),
        _is_corrupt().alias("is_corrupt"))


def _ingest_interactions(envelopes: DataFrame, topic: str, *more: str) -> DataFrame:
    p = _payload("interaction")
    ts = event_time(p["timestamp"])
    return (_value_text(envelopes.filter(F.col("topic") == topic))
            .select("topic", "partition", "offset", p["user_id"].alias("user_id"), p["content_id"].alias("content_id"),
                    p["interaction_type"].alias("interaction_type"), p["duration"].alias("duration"),
                    p["rating"].alias("rating"), p["session_id"].alias("session_id"), p["event_id"].alias("event_id"),
                    p["source"].alias("source"), ts.alias("timestamp"), F.col("timestamp").alias("kafka_timestamp"),
                    *more, *_date_parts(ts)))


def ingest_user_interactions(envelopes: DataFrame, *more: str) -> DataFrame:
    return _ingest_interactions(envelopes, "user-interactions", *more)


def ingest_content_views(envelopes: DataFrame, *more: str) -> DataFrame:
    return _ingest_interactions(envelopes, "content-views", *more)


def ingest_content_reactions(envelopes: DataFrame, *more: str) -> DataFrame:
    return _ingest_interactions(envelopes, "content-reactions", *more)


def ingest_new_content(envelopes: DataFrame, *more: str) -> DataFrame:
    """new-content rows, dated by the article's created_at."""
    p = _payload("new-content")
    created = event_time(p["created_at"])
    return (_value_text(envelopes.filter(F.col("topic") == "new-content"))
            .select("topic", "partition", "offset", p["content_id"].alias("content_id"), p["title"].alias("title"),
                    p["category"].alias("category"), p["author"].alias("author"), p["tags"].alias("tags"),
                    p["difficulty_level"].alias("difficulty_level"), created.alias("created_at"),
                    p["event_id"].alias("event_id"), p["source"].alias("source"),
                    F.col("timestamp").alias("kafka_timestamp"), *more, *_date_parts(created)))


def ingest_user_events(envelopes: DataFrame, *more: str) -> DataFrame:
    p = _payload("user-events")
    ts = event_time(p["timestamp"])
    return (_value_text(envelopes.filter(F.col("topic") == "user-events"))
            .select("topic", "partition", "offset", p["user_id"].alias("user_id"), p["event_type"].alias("event_type"),
                    p["email"].alias("email"), p["name"].alias("name"), p["preferences"].alias("preferences"),
                    ts.alias("timestamp"), p["event_id"].alias("event_id"), p["source"].alias("source"),
                    F.col("timestamp").alias("kafka_timestamp"), *more, *_date_parts(ts)))


def ingest_search_events(envelopes: DataFrame, *more: str) -> DataFrame:
    p = _payload("search-events")
    ts = event_time(p["timestamp"])
    return (_value_text(envelopes.filter(F.col("topic") == "search-events"))
            .select("topic", "partition", "offset", p["user_id"].alias("user_id"), p["query"].alias("query"),
                    p["category"].alias("category"), p["results_count"].alias("results_count"), ts.alias("timestamp"),
                    p["event_id"].alias("event_id"), p["source"].alias("source"),
                    F.col("timestamp").alias("kafka_timestamp"), *more, *_date_parts(ts)))


# Each takes the names of further envelope columns to keep.
INGESTERS = {
    "user-interactions": ingest_user_interactions,
    "content-views": ingest_content_views,
    "content-reactions": ingest_content_reactions,
    "new-content": ingest_new_content,
    "user-events": ingest_user_events,
    "search-events": ingest_search_events,
}


def interaction_ids(envelopes: DataFrame) -> DataFrame:
    """The envelopes of the interaction topics with the user and article of each: topic, timestamp, user_id, content_id."""
    p = Payload("user_id bigint, content_id bigint")
    return _value_text(envelopes.filter(F.col("topic").isin(INTERACTION_TOPICS))).select(
        "topic", "timestamp", p["user_id"].alias("user_id"), p["content_id"].alias("content_id"))


def _metric_rows(envelopes: DataFrame) -> DataFrame:
    return interaction_ids(envelopes).withColumn("w", F.window("timestamp", "5 minutes"))


def window_metrics(envelopes: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per 5-minute tumbling window of broker time and interaction topic: events, distinct users and articles.

    Exact distinct counts by default; ``approximate`` uses HyperLogLog++
    sketches (bounded state), capped at the event count.
    """
    rows = _metric_rows(envelopes)
    if approximate:
        users = F.approx_count_distinct("user_id", rsd)
        items = F.approx_count_distinct("content_id", rsd)
    else:
        users = F.count_distinct("user_id")
        items = F.count_distinct("content_id")
    agg = rows.groupBy("w", "topic").agg(F.count(F.lit(1)).alias("event_count"), users.alias("unique_users"),
                                         items.alias("unique_content"))
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "topic",
                     "event_count", F.col("unique_users").cast("long"), F.col("unique_content").cast("long"))
    if approximate:
        out = out.withColumn("unique_users", F.least("unique_users", "event_count")).withColumn(
            "unique_content", F.least("unique_content", "event_count"))
    return out


def watermarked_window_metrics(envelopes: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """window_metrics as a stateful streaming aggregation with a lateness bound (append mode).

    Exact distinct counts are kept as sets in state (``collect_set``), which
    grows with distinct ids per open window; ``window_metrics(approximate=True)``
    is the bounded-state alternative.
    """
    rows = _metric_rows(envelopes.withWatermark("timestamp", delay))
    agg = rows.groupBy("w", "topic").agg(F.count(F.lit(1)).alias("event_count"),
                                         F.size(F.collect_set("user_id")).alias("unique_users"),
                                         F.size(F.collect_set("content_id")).alias("unique_content"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "topic",
                      "event_count", F.col("unique_users").cast("long"), F.col("unique_content").cast("long"),
                      *_date_parts(F.col("w.start")))
