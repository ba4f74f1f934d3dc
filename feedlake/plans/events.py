"""Event jobs: encoding tables, command outcomes and searches as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.columns import as_of_literal, decode_json_list, iso_micros_text
from feedlake.operators import accounts as acc
from feedlake.operators import catalog as cat
from feedlake.operators import events as ev
from feedlake.operators import stats as st
from feedlake.operators import maintenance as mnt
from feedlake.plans.catalog import SEARCH_KEYS_CTE
from feedlake.plans.common import AS_OF, materialize, tables
from feedlake.plans.maintenance import REGISTER_USERS_SQL
from feedlake.plans.recommendations import PERSONALIZED_FEED_SQL, json_list_sql, personalized_feed_rows
from feedlake.session import output_path


def route_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored interaction routed to its topic, keyed by user."""
    (interactions,) = tables(spark, base_dir, "interactions")
    return ev.route_interactions(interactions)


def stable_uuid_sql(*parts: str) -> str:
    """The hashed message ids of ``stable_uuid`` in SQL: SHA-256 of the parts joined by chr(1)."""
    joined = " || chr(1) || ".join(f"coalesce(CAST({p} AS VARCHAR), chr(0))" for p in parts)
    h = f"sha256({joined})"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
            f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


ROUTE_INTERACTIONS_SQL = f"""
SELECT CASE WHEN interaction_type = 'view' THEN 'content-views'
            WHEN interaction_type IN ('like', 'dislike') THEN 'content-reactions' ELSE 'user-interactions' END AS topic,
       CAST(user_id AS VARCHAR) AS key, user_id, content_id, interaction_type, duration, rating,
       {stable_uuid_sql("'session'", "interaction_id")} AS session_id, created_at AS timestamp
FROM interactions
"""


def publish_interaction_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interaction events of the command log as (seq, topic, key, value), written to envelope files."""
    contents, interactions, commands = tables(spark, base_dir, "contents", "interactions", "commands")
    outcomes = mnt.replay_commands(interactions, contents, commands)["outcomes"]
    events = mnt.events_from_outcomes(commands, outcomes)
    messages = materialize(ev.interaction_messages(events).join(events.select("seq", "ts"), "seq"),
                           "interaction-messages")
    ev.publish_events(ev.envelope_rows(messages, "ts"), output_path(spark, "interaction-events"))
    return messages.select("seq", "topic", "key", "value")


def _published(rows: DataFrame, name: str, payload: list, identity: list[str], sent: F.Column) -> DataFrame:
    """Rows (with topic and key) stored once, and their JSON messages written to envelope files.

    ``identity`` names the columns that tell a topic's messages apart; ``sent`` is the
    message's timestamp, which ``identity`` can name as ``_sent``.
    """
    value = ev.encode_value(payload, ev.stable_uuid("topic", *identity), F.col("_sent"))
    stored = materialize(rows.withColumn("_sent", sent).withColumn("_value", value), f"{name}-messages")
    messages = stored.select("topic", "key", F.col("_value").alias("value"), "_sent")
    ev.publish_events(ev.envelope_rows(messages, "_sent"), output_path(rows.sparkSession, name))
    return stored.drop("_sent", "_value")


def encode_new_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every article's metadata as a new-content event; the messages are published."""
    (contents,) = tables(spark, base_dir, "contents")
    payload = ["content_id", "title", "category", "author", "tags", "difficulty_level",
               iso_micros_text("created_at").alias("created_at")]
    return _published(ev.encode_new_content(contents, decode_json_list("tags")), "new-content", payload, ["content_id"],
                      as_of_literal(AS_OF))


ENCODE_NEW_CONTENT_SQL = f"""
SELECT 'new-content' AS topic, CAST(content_id AS VARCHAR) AS key, content_id, title, category, author,
       {json_list_sql('tags')} AS tags, difficulty_level, created_at,
       {stable_uuid_sql("'new-content'", "content_id")} AS event_id
FROM contents
"""


def encode_user_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted signups and counted logins as user-events keyed by user; the messages are published."""
    users, signups, logins = tables(spark, base_dir, "users", "signups", "logins")
    signed = acc.register_users(users, signups).select(
        F.col("user_id").alias("seq"), "user_id", F.lit("signup").alias("event_type"), "email", "name",
        F.coalesce("preferences", F.array().cast("array<string>")).alias("preferences"),
        F.col("created_at").alias("timestamp"))
    logged = acc.counting_logins(users, logins).join(
        users.select("user_id", "email", "name", decode_json_list("preferences").alias("preferences")), "user_id"
    ).select("seq", "user_id", F.lit("login").alias("event_type"), "email", "name", "preferences",
             F.col("ts").alias("timestamp"))
    events = signed.unionByName(logged).select(
        F.lit("user-events").alias("topic"), F.col("user_id").cast("string").alias("key"), "seq", "user_id",
        "event_type", "email", "name", "preferences", "timestamp")
    return _published(events, "user-events", ["user_id", "event_type", "email", "name", "preferences"],
                      ["event_type", "seq"], F.col("timestamp"))


ENCODE_USER_EVENTS_SQL = f"""
WITH signup AS ({REGISTER_USERS_SQL}),
a AS (
  SELECT seq, ts, lower(regexp_replace(email, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) AS e
  FROM logins WHERE succeeded
),
login AS (
  SELECT a.seq, u.user_id, 'login' AS event_type, u.email, u.name, {json_list_sql('u.preferences')} AS preferences,
         a.ts AS "timestamp"
  FROM a JOIN users u ON u.email = a.e
  WHERE u.is_active AND regexp_full_match(a.e, '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{{2,}}$')
),
e AS (
  SELECT user_id AS seq, user_id, 'signup' AS event_type, email, name,
         coalesce(preferences, CAST([] AS VARCHAR[])) AS preferences, created_at AS "timestamp"
  FROM signup
  UNION ALL SELECT * FROM login
)
SELECT 'user-events' AS topic, CAST(user_id AS VARCHAR) AS key, seq, user_id, event_type, email, name, preferences,
       "timestamp"
FROM e
"""


def search_and_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted searches with their hit counts as search events; written to envelope files."""
    contents, searches = tables(spark, base_dir, "contents", "searches")
    answered = cat.search_contents(contents, searches).filter("accepted")
    keys = cat.search_keys(searches).select("search_id", "user_id", "category", "term", "ts")
    out = answered.join(keys, "search_id").select(
        "search_id", F.lit("search-events").alias("topic"), F.col("user_id").cast("string").alias("key"),
        "user_id", F.col("term").alias("query"), "category", F.col("total_hits").alias("results_count"),
        F.col("ts").alias("timestamp"))
    return _published(out, "search-events", ["user_id", "query", "category", "results_count"], ["search_id"], F.col("timestamp"))


SEARCH_AND_LOG_SQL = f"""
WITH {SEARCH_KEYS_CTE}
SELECT s.search_id, 'search-events' AS topic, CAST(s.user_id AS VARCHAR) AS key, s.user_id, s.term AS query,
       s.category, (SELECT count(*) FROM m WHERE m.search_id = s.search_id) AS results_count, s.ts AS "timestamp"
FROM s WHERE s.accepted
"""


def encode_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine platform counts as analytics-metrics events without a key; the messages are published."""
    users, contents, interactions = tables(spark, base_dir, "users", "contents", "interactions")
    stats = st.platform_stats(users, contents, interactions)
    stack = "stack({n}, {pairs}) as (metric_name, metric_value)".format(
        n=len(st.PLATFORM_COLUMNS), pairs=", ".join(f"'{c}', cast({c} as double)" for c in st.PLATFORM_COLUMNS))
    metrics = stats.selectExpr(stack).select(
        F.lit("analytics-metrics").alias("topic"), F.lit(None).cast("string").alias("key"), "metric_name",
        "metric_value", F.create_map().cast("map<string,string>").alias("tags"),
        F.lit(None).cast("long").alias("user_id"))
    return _published(metrics, "analytics-metrics", ["metric_name", "metric_value", "tags", "user_id"],
                      ["metric_name", "_sent"], as_of_literal(AS_OF))


ENCODE_METRICS_SQL = """
SELECT 'analytics-metrics' AS topic, CAST(NULL AS VARCHAR) AS key, metric_name, CAST(v AS DOUBLE) AS metric_value,
       MAP {}::MAP(VARCHAR, VARCHAR) AS tags, CAST(NULL AS BIGINT) AS user_id
FROM (UNPIVOT (
  SELECT (SELECT count(*) FROM users) AS total_users,
         (SELECT count(*) FROM users WHERE is_active) AS active_users,
         (SELECT count(*) FROM users WHERE is_admin) AS admin_users,
         (SELECT count(*) FROM contents) AS total_contents,
         (SELECT count(*) FROM contents WHERE is_published) AS published_contents,
         (SELECT count(*) FROM contents WHERE is_featured) AS featured_contents,
         (SELECT count(*) FROM interactions) AS total_interactions,
         (SELECT count(*) FROM interactions WHERE interaction_type = 'like') AS total_likes,
         (SELECT count(*) FROM interactions WHERE interaction_type = 'view') AS total_views
) ON COLUMNS(*) INTO NAME metric_name VALUE v)
"""


def encode_rec_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every personalised feed row as a recommendations feedback event; the messages are published."""
    feed = personalized_feed_rows(spark, base_dir)
    events = feed.select(
        F.lit("recommendations").alias("topic"), F.col("user_id").cast("string").alias("key"), "user_id",
        "content_id", F.lit(True).alias("recommended"), F.lit(False).alias("clicked"),
        F.col("rank").cast("int").alias("position"), F.lit("recommendation").alias("feedback_type"))
    return _published(events, "recommendations", ["user_id", "content_id", "recommended", "clicked", "position", "feedback_type"],
                      ["user_id", "content_id", "_sent"], as_of_literal(AS_OF))


ENCODE_REC_FEEDBACK_SQL = f"""
WITH feed AS ({PERSONALIZED_FEED_SQL})
SELECT 'recommendations' AS topic, CAST(user_id AS VARCHAR) AS key, user_id, content_id, true AS recommended,
       false AS clicked, CAST(rank AS INTEGER) AS position, 'recommendation' AS feedback_type
FROM feed
"""
