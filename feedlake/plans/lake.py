"""Event-lake jobs: envelope parsing, per-topic ingestion and window metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import restore
from feedlake.plans.common import materialize, tables
from feedlake.session import output_path, use_utc
from feedlake.streaming import ingest as lake
from feedlake.streaming import parse as ps
from feedlake.streaming.deliveries import run_ingest_once


def _envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    (envelopes,) = tables(spark, base_dir, "envelopes")
    return envelopes


def parse_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every envelope decoded against its topic's schema."""
    return ps.parse_events(_envelopes(spark, base_dir))


def _lake_table(rows: DataFrame, topic: str) -> DataFrame:
    """A topic's rows written to its date-partitioned table and read back."""
    return materialize(rows, topic, partition_by=["year", "month", "day"])


def ingest_user_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake_table(ps.ingest_user_interactions(_envelopes(spark, base_dir)), "user-interactions")


def ingest_content_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake_table(ps.ingest_content_views(_envelopes(spark, base_dir)), "content-views")


def ingest_content_reactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake_table(ps.ingest_content_reactions(_envelopes(spark, base_dir)), "content-reactions")


def ingest_new_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake_table(ps.ingest_new_content(_envelopes(spark, base_dir)), "new-content")


def ingest_user_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake_table(ps.ingest_user_events(_envelopes(spark, base_dir)), "user-events")


def ingest_search_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake_table(ps.ingest_search_events(_envelopes(spark, base_dir)), "search-events")


def window_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 5-minute broker-time window and interaction topic: exact counts."""
    return ps.window_metrics(_envelopes(spark, base_dir))


def window_metrics_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """window_metrics with HyperLogLog++ distinct counts."""
    return ps.window_metrics(_envelopes(spark, base_dir), approximate=True)


WINDOW_METRICS_SQL = """
WITH v AS (
  SELECT topic, "timestamp",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM envelopes WHERE topic IN ('content-views', 'content-reactions', 'user-interactions')
), r AS (
  SELECT topic, time_bucket(INTERVAL 5 MINUTE, "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS ws,
         TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract(j, '$.content_id') AS BIGINT) AS content_id
  FROM v
)
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, topic, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT content_id) AS unique_content
FROM r GROUP BY ALL
"""


def topic_window_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watermarked streaming window metrics over all envelopes, read back from the date-partitioned table."""
    use_utc(spark)
    out = output_path(spark, "lake")
    query = lake.run_window_metrics(spark, f"{base_dir.rstrip('/')}/envelopes.parquet", out, trigger=None,
                                    state_partitions=spark.sparkContext.defaultParallelism)
    query.awaitTermination()
    # Without a closed window there is no file to take the columns from.
    schema = ps.watermarked_window_metrics(_envelopes(spark, base_dir)).schema
    return spark.read.schema(schema).parquet(f"{out}/topic-window-metrics").select(
        "window_start", "window_end", "topic", "event_count", "unique_users", "unique_content", "year", "month", "day")


def lake_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream all envelopes into the six topic tables; one row per written row."""
    use_utc(spark)
    out = output_path(spark, "lake")
    queries = lake.run_ingest(spark, f"{base_dir.rstrip('/')}/envelopes.parquet", out, trigger=None)
    errors = lake.await_all(queries)
    failed = {k: v for k, v in errors.items() if v}
    if failed:
        raise RuntimeError(f"lake sinks failed: {failed}")
    parts, env = [], _envelopes(spark, base_dir)
    for topic, ingest in ps.INGESTERS.items():
        t = spark.read.schema(ingest(env).schema).parquet(f"{out}/{topic}")
        parts.append(t.select(F.lit(topic).alias("sink"), "topic", "partition", "offset",
                              "year", "month", "day"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    flags = ps.parse_events(env).select("topic", "partition", "offset", (~F.col("is_corrupt")).alias("parse_ok"))
    flags = flags.dropDuplicates(["topic", "partition", "offset"])
    return rows.join(flags, ["topic", "partition", "offset"], "left").select(
        "sink", "topic", "partition", "offset", "parse_ok", "year", "month", "day")


def ingest_events_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream every event into its topic's lake table once; the written events, and repeats that came late."""
    use_utc(spark)
    out = output_path(spark, "lake")
    errors = lake.await_all(run_ingest_once(spark, f"{base_dir.rstrip('/')}/envelopes.parquet", out, trigger=None))
    failed = {k: v for k, v in errors.items() if v}
    if failed:
        raise RuntimeError(f"lake sinks failed: {failed}")
    schema = "topic string, partition int, offset bigint, kafka_timestamp timestamp, status string"
    return reduce(DataFrame.unionByName, [
        spark.read.schema(schema).parquet(f"{out}/{topic}").select("topic", "partition", "offset", "kafka_timestamp", "status")
        for topic in ps.INGESTERS])


INGEST_EVENTS_ONCE_SQL = """
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS t, value FROM envelopes
  WHERE topic IN ('content-views', 'content-reactions', 'user-interactions', 'new-content', 'user-events', 'search-events')
),
r AS (
  SELECT *, row_number() OVER w AS n, first_value(t) OVER w AS first
  FROM d WINDOW w AS (PARTITION BY topic, value ORDER BY t, "partition", "offset")
)
SELECT topic, "partition", "offset", t AS kafka_timestamp, CASE WHEN n = 1 THEN 'written' ELSE 'late_repeat' END AS status
FROM r WHERE n = 1 OR t > first + INTERVAL 1 HOUR
"""


def _json_field_sql(name: str, kind: str) -> str:
    """A payload field read strictly: null when missing, null or of another JSON type."""
    path = f"'$.{name}'"
    if kind == "bigint":
        return (f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract(j, {path}) AS BIGINT) END")
    if kind == "int":
        return (f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract(j, {path}) AS INTEGER) END")
    if kind == "list":
        return (f"CASE WHEN json_type(j, {path}) = 'ARRAY' "
                f"THEN CAST(json_extract_string(j, '$.{name}[*]') AS VARCHAR[]) END")
    if kind == "time":
        return f"(TRY_CAST(json_extract_string(j, {path}) AS TIMESTAMP) AT TIME ZONE 'UTC')"
    return f"json_extract_string(j, {path})"


ENVELOPE_CTE = """
v AS (
  SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                 THEN decode(value) END AS j
  FROM envelopes
)
"""


def _ingest_sql(topic: str, fields: list[tuple[str, str]], date_field: str) -> str:
    cols = ",\n       ".join(f"{_json_field_sql(n, k)} AS {n}" for n, k in fields)
    date = f"TRY_CAST(json_extract_string(j, '$.{date_field}') AS TIMESTAMP)"
    return f"""
WITH {ENVELOPE_CTE}
SELECT topic, "partition", "offset",
       {cols},
       "timestamp" AS kafka_timestamp,
       year({date}) AS year, month({date}) AS month, day({date}) AS day
FROM v WHERE topic = '{topic}'
"""


_INTERACTION_FIELDS = [("user_id", "bigint"), ("content_id", "bigint"), ("interaction_type", "str"),
                       ("duration", "int"), ("rating", "int"), ("session_id", "str"), ("event_id", "str"),
                       ("source", "str"), ("timestamp", "time")]


INGEST_USER_INTERACTIONS_SQL = _ingest_sql("user-interactions", _INTERACTION_FIELDS, "timestamp")
INGEST_CONTENT_VIEWS_SQL = _ingest_sql("content-views", _INTERACTION_FIELDS, "timestamp")
INGEST_CONTENT_REACTIONS_SQL = _ingest_sql("content-reactions", _INTERACTION_FIELDS, "timestamp")
INGEST_NEW_CONTENT_SQL = _ingest_sql("new-content", [
    ("content_id", "bigint"), ("title", "str"), ("category", "str"), ("author", "str"), ("tags", "list"),
    ("difficulty_level", "str"), ("created_at", "time"), ("event_id", "str"), ("source", "str")], "created_at")
INGEST_USER_EVENTS_SQL = _ingest_sql("user-events", [
    ("user_id", "bigint"), ("event_type", "str"), ("email", "str"), ("name", "str"), ("preferences", "list"),
    ("timestamp", "time"), ("event_id", "str"), ("source", "str")], "timestamp")
INGEST_SEARCH_EVENTS_SQL = _ingest_sql("search-events", [
    ("user_id", "bigint"), ("query", "str"), ("category", "str"), ("results_count", "int"),
    ("timestamp", "time"), ("event_id", "str"), ("source", "str")], "timestamp")

PARSE_EVENTS_SQL = f"""
WITH {ENVELOPE_CTE}
SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp, decode("key") AS key_text,
       {_json_field_sql('event_id', 'str')} AS event_id, {_json_field_sql('source', 'str')} AS source,
       {_json_field_sql('timestamp', 'time')} AS event_time,
       CASE WHEN topic IN ('content-views', 'content-reactions', 'user-interactions', 'user-events', 'search-events',
                           'analytics-metrics', 'recommendations') THEN {_json_field_sql('user_id', 'bigint')} END
         AS user_id,
       CASE WHEN topic IN ('content-views', 'content-reactions', 'user-interactions', 'new-content',
                           'recommendations') THEN {_json_field_sql('content_id', 'bigint')} END AS content_id,
       j IS NULL AS is_corrupt
FROM v
"""


TOPIC_WINDOW_METRICS_SQL = f"""
WITH w AS ({WINDOW_METRICS_SQL})
SELECT w.*, year(window_start AT TIME ZONE 'UTC') AS year, month(window_start AT TIME ZONE 'UTC') AS month,
       day(window_start AT TIME ZONE 'UTC') AS day
FROM w
WHERE window_end <= (SELECT max("timestamp") FROM envelopes
                     WHERE topic IN ('content-views', 'content-reactions', 'user-interactions')) - INTERVAL 10 MINUTE
"""

LAKE_INGEST_SQL = f"""
WITH {ENVELOPE_CTE},
d AS (
  SELECT topic, "partition", "offset", j IS NOT NULL AS parse_ok,
         TRY_CAST(json_extract_string(j, CASE WHEN topic = 'new-content' THEN '$.created_at' ELSE '$.timestamp' END)
                  AS TIMESTAMP) AS t
  FROM v WHERE topic IN ('content-views', 'content-reactions', 'user-interactions', 'new-content', 'user-events',
                         'search-events')
)
SELECT topic AS sink, topic, "partition", "offset", parse_ok, year(t) AS year, month(t) AS month, day(t) AS day
FROM d
"""


def restore_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A lost interactions table rebuilt from the lake; stores it, and unusable events with the reason."""
    users, contents = tables(spark, base_dir, "users", "contents")
    lake_tables = [ingest(spark, base_dir) for ingest in (ingest_content_views, ingest_content_reactions, ingest_user_interactions)]
    events = materialize(restore.check_events(reduce(DataFrame.unionByName, lake_tables), users, contents), "checked-events")
    materialize(events.filter("reject_reason IS NOT NULL"), "unusable-events")
    return materialize(restore.restore_interactions(events.filter("reject_reason IS NULL")), "interactions")


RESTORE_INTERACTIONS_SQL = f"""
WITH e AS (
  SELECT * FROM ({INGEST_CONTENT_VIEWS_SQL}) UNION ALL SELECT * FROM ({INGEST_CONTENT_REACTIONS_SQL})
  UNION ALL SELECT * FROM ({INGEST_USER_INTERACTIONS_SQL})
), r AS (
  SELECT user_id, content_id, interaction_type,
         arg_max(rating, ("timestamp", rating)) FILTER (WHERE rating IS NOT NULL) AS rating,
         arg_max(duration, ("timestamp", duration)) FILTER (WHERE duration IS NOT NULL) AS duration,
         min("timestamp") AS created_at,
         coalesce(max("timestamp") FILTER (WHERE rating IS NOT NULL OR duration IS NOT NULL), min("timestamp")) AS updated_at
  FROM e
  WHERE user_id IN (SELECT user_id FROM users) AND content_id IN (SELECT content_id FROM contents)
    AND interaction_type IN ('view', 'like', 'dislike', 'favorite', 'share', 'bookmark')
    AND (rating IS NULL OR rating BETWEEN 1 AND 5) AND "timestamp" IS NOT NULL
  GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY user_id, content_id, interaction_type) AS interaction_id, * FROM r
"""
