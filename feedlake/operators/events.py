"""Producer-side event encoding: tables and command outcomes to keyed JSON envelopes.

Every message carries ``event_id`` (derived by hashing the topic and the
message's identity, so a retried or rerun message keeps its id),
``timestamp`` (ISO text without zone, microseconds) and ``source``; payload
fields of those names are overridden, and nulls are written as JSON null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import col_or_name, iso_micros_text

SOURCE = "feed-api"
INTERACTION_PAYLOAD = ["user_id", "content_id", "interaction_type", "duration", "rating", "session_id"]


def stable_uuid(*parts) -> F.Column:
    """UUID-shaped text hashed from the given columns: identical on every rerun."""
    cols = [col_or_name(p).cast("string") for p in parts]
    h = F.sha2(F.concat_ws("\u0001", *[F.coalesce(c, F.lit("\u0000")) for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def interaction_topic(type_col: str = "interaction_type") -> F.Column:
    """view -> content-views; like, dislike -> content-reactions; anything else -> user-interactions."""
    t = F.col(type_col)
    return (F.when(t == "view", "content-views").when(t.isin("like", "dislike"), "content-reactions")
            .otherwise("user-interactions"))


def encode_value(payload_cols: list[str | F.Column], event_id: F.Column, timestamp: F.Column) -> F.Column:
    """UTF-8 JSON text of the payload (names or named columns) plus event_id, timestamp and source; nulls kept."""
    fields = [col_or_name(c) for c in payload_cols if not isinstance(c, str) or c not in ("event_id", "timestamp", "source")]
    return F.to_json(F.struct(*fields, event_id.alias("event_id"), iso_micros_text(timestamp).alias("timestamp"),
                              F.lit(SOURCE).alias("source")), {"ignoreNullFields": "false"})


def encode_envelope(df: DataFrame, topic: str, key: str | None, payload_cols: list[str], id_cols: list[str],
                    timestamp: str) -> DataFrame:
    """Rows as (topic, key, value) messages: ``key`` column as text (null when ``key`` is None), the
    payload columns as JSON with event_id (hashed from the topic and ``id_cols``), timestamp and source."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    value = encode_value(payload_cols, stable_uuid(F.lit(topic), *id_cols), F.col(timestamp))
    return df.select(F.lit(topic).alias("topic"), key_col.alias("key"), value.alias("value"))


def route_interactions(interactions: DataFrame) -> DataFrame:
    """Every stored interaction as the producer routes it: topic, key and payload fields."""
    return interactions.select(
        interaction_topic().alias("topic"), F.col("user_id").cast("string").alias("key"), "user_id", "content_id",
        "interaction_type", "duration", "rating",
        stable_uuid(F.lit("session"), "interaction_id").alias("session_id"),
        F.col("created_at").alias("timestamp"))


def interaction_messages(events: DataFrame) -> DataFrame:
    """(seq, topic, key, value) messages for interaction events (seq, user, content, type, ts)."""
    e = (events.withColumn("duration", F.lit(None).cast("int")).withColumn("rating", F.lit(None).cast("int"))
         .withColumn("session_id", stable_uuid(F.lit("session"), "seq"))
         .withColumn("topic", interaction_topic()))
    return e.select("seq", "topic", F.col("user_id").cast("string").alias("key"),
                    encode_value(INTERACTION_PAYLOAD, stable_uuid("topic", "seq"), F.col("ts")).alias("value"))


def encode_new_content(contents: DataFrame, tags: F.Column) -> DataFrame:
    return contents.select(
        F.lit("new-content").alias("topic"), F.col("content_id").cast("string").alias("key"), "content_id", "title",
        "category", "author", tags.alias("tags"), "difficulty_level", "created_at",
        stable_uuid(F.lit("new-content"), "content_id").alias("event_id"))


def envelope_rows(messages: DataFrame, ts: str) -> DataFrame:
    """Messages in Kafka's producer-record layout: key and value as UTF-8 bytes, topic."""
    return messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                           "topic", F.col(ts).alias("timestamp"))


def publish_events(envelopes: DataFrame, path: str, retries: int = 3) -> None:
    """Write envelopes to the sink, retrying a failed write up to ``retries`` times.

    The write is idempotent (overwrite of one path) and each message's
    event_id is derived from its identity, so a retry republishes identical
    messages.  A ``kafka://host:port`` path sends the rows to each row's
    topic with ``acks=all``, the retry count and one request in flight (needs
    the spark-sql-kafka package); any other path gets envelope Parquet
    partitioned by topic.
    """
    last = None
    for _ in range(retries + 1):
        try:
            if path.startswith("kafka://"):
                (envelopes.select("key", "value", "topic").write.format("kafka")
                 .option("kafka.bootstrap.servers", path[len("kafka://"):])
                 .option("kafka.acks", "all").option("kafka.retries", str(retries))
                 .option("kafka.max.in.flight.requests.per.connection", "1").save())
            else:
                envelopes.write.mode("overwrite").partitionBy("topic").parquet(path)
            return
        except Exception as exc:
            last = exc
    raise last
