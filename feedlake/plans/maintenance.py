"""Maintenance jobs: the interaction command log, signups, logins, profile patches and article edits.

Jobs that store new snapshots write them under the shared checkpoint folder
(new paths, never overwriting their inputs) and return the rows the report
asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.columns import decode_json_list, encode_json_list
from feedlake.operators import accounts as acc
from feedlake.operators import events as ev
from feedlake.operators import maintenance as mnt
from feedlake.plans.common import materialize, tables
from feedlake.session import output_path
from feedlake.plans.recommendations import json_list_sql
from feedlake.streaming.changes import CHANGES_DDL, follow_commands

REPLAY_BATCHES = 10


def validate_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """First failing rule of every read, upsert and toggle command."""
    contents, commands = tables(spark, base_dir, "contents", "commands")
    return mnt.validate_interactions(commands, contents)


VALIDATE_INTERACTIONS_SQL = """
SELECT seq, op, reason IS NULL AS valid, reason AS reject_reason FROM (
  SELECT m.seq, m.op,
    CASE WHEN m.content_id IS NULL OR m.content_id = 0 THEN 'missing_field'
         WHEN m.op IN ('upsert', 'toggle') AND (m.user_id IS NULL OR m.interaction_type IS NULL
                                                OR m.interaction_type = '') THEN 'missing_field'
         WHEN m.op IN ('upsert', 'toggle') AND m.interaction_type NOT IN
              ('view', 'like', 'dislike', 'favorite', 'share', 'bookmark') THEN 'invalid_type'
         WHEN NOT coalesce(c.is_published, false) THEN 'not_found'
         WHEN m.rating IS NOT NULL AND (m.rating < 1 OR m.rating > 5) THEN 'invalid_rating' END AS reason
  FROM commands m LEFT JOIN contents c USING (content_id)
  WHERE m.op IN ('read', 'upsert', 'toggle'))
"""


def _replay(spark: SparkSession, base_dir: str, ops=("read", "upsert", "toggle", "delete")) -> dict:
    contents, interactions, commands = tables(spark, base_dir, "contents", "interactions", "commands")
    return mnt.replay_commands(interactions, contents, commands, ops)


def upsert_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot after only the valid upserts."""
    return _replay(spark, base_dir, ("upsert",))["snapshot"]


def toggle_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot after only the valid toggles."""
    return _replay(spark, base_dir, ("toggle",))["snapshot"]


def delete_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot after only the delete commands."""
    interactions, commands = tables(spark, base_dir, "interactions", "commands")
    return mnt.delete_interactions(interactions, commands)


DELETE_INTERACTIONS_SQL = """
WITH d AS (SELECT * FROM commands WHERE op = 'delete'),
gone AS (
  SELECT i.interaction_id FROM interactions i JOIN d
    ON d.interaction_id IS NOT NULL AND d.interaction_id = i.interaction_id AND d.user_id = i.user_id
  UNION
  SELECT i.interaction_id FROM interactions i JOIN d
    ON d.interaction_id IS NULL AND d.user_id = i.user_id AND d.content_id = i.content_id
   AND d.interaction_type = i.interaction_type
)
SELECT * FROM interactions WHERE interaction_id NOT IN (SELECT interaction_id FROM gone)
"""

UPSERT_INTERACTIONS_SQL = f"""
WITH v AS ({VALIDATE_INTERACTIONS_SQL}),
u AS (SELECT m.* FROM commands m JOIN v USING (seq) WHERE v.valid AND m.op = 'upsert'),
k AS (
  SELECT user_id, content_id, interaction_type, min(seq) AS first_seq, arg_min(ts, seq) AS first_ts,
         arg_max(rating, seq) FILTER (WHERE rating IS NOT NULL) AS rating,
         arg_max(duration, seq) FILTER (WHERE duration IS NOT NULL) AS duration,
         arg_max(ts, seq) FILTER (WHERE rating IS NOT NULL OR duration IS NOT NULL) AS touched
  FROM u GROUP BY ALL
)
SELECT coalesce(i.interaction_id, k.first_seq) AS interaction_id,
       coalesce(i.user_id, k.user_id) AS user_id, coalesce(i.content_id, k.content_id) AS content_id,
       coalesce(i.interaction_type, k.interaction_type) AS interaction_type,
       CASE WHEN k.rating IS NOT NULL THEN k.rating ELSE i.rating END AS rating,
       CASE WHEN k.duration IS NOT NULL THEN k.duration ELSE i.duration END AS duration,
       coalesce(i.created_at, k.first_ts) AS created_at,
       coalesce(k.touched, i.updated_at, k.first_ts) AS updated_at
FROM interactions i FULL JOIN k USING (user_id, content_id, interaction_type)
"""

# Each toggle flips presence; a re-added row is fresh (id and times of the toggle that added it).
TOGGLE_INTERACTIONS_SQL = f"""
WITH v AS ({VALIDATE_INTERACTIONS_SQL}),
t AS (SELECT m.* FROM commands m JOIN v USING (seq) WHERE v.valid AND m.op = 'toggle'),
k AS (
  SELECT user_id, content_id, interaction_type, count(*) AS n, max(seq) AS last_seq, arg_max(ts, seq) AS last_ts
  FROM t GROUP BY ALL
),
j AS (SELECT * FROM interactions i FULL JOIN k USING (user_id, content_id, interaction_type))
SELECT interaction_id, user_id, content_id, interaction_type, rating, duration, created_at, updated_at
FROM j WHERE n IS NULL
UNION ALL
SELECT last_seq, user_id, content_id, interaction_type, NULL, NULL, last_ts, last_ts
FROM j WHERE n IS NOT NULL AND ((interaction_id IS NULL AND n % 2 = 1) OR (interaction_id IS NOT NULL AND n % 2 = 0))
"""


def command_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One outcome per command of the whole log."""
    return _replay(spark, base_dir)["outcomes"]


def apply_command_log(contents: DataFrame, interactions: DataFrame, commands: DataFrame) -> dict[str, DataFrame]:
    """The whole log in one pass: new snapshots of interactions and contents, outcomes and events."""
    result = mnt.replay_commands(interactions, contents, commands)
    views = mnt.view_counters(contents, commands)
    likes = mnt.like_counters(contents, result["like_deltas"])
    new_contents = (contents.drop("view_count", "like_count")
                    .join(views, "content_id").join(likes, "content_id").select(*contents.columns))
    return {"interactions": result["snapshot"], "contents": new_contents, "outcomes": result["outcomes"],
            "events": mnt.events_from_outcomes(commands, result["outcomes"])}


def apply_interaction_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the whole command log; stores the new interactions and contents snapshots."""
    contents, interactions, commands = tables(spark, base_dir, "contents", "interactions", "commands")
    out = apply_command_log(contents, interactions, commands)
    materialize(out["contents"], "contents")
    materialize(out["outcomes"], "command-outcomes")
    events = out["events"]
    messages = ev.interaction_messages(events).join(events.select("seq", "ts"), "seq")
    ev.publish_events(ev.envelope_rows(messages, "ts"), output_path(spark, "interaction-events"))
    return materialize(out["interactions"], "interactions")


def interaction_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change that the command log makes to the interactions table, followed as a stream."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    path = output_path(spark, "interaction-changes")
    follow_commands(spark, f"{base_dir}/commands.parquet", contents, interactions, path, f"{path}-checkpoint", None,
                    state_partitions=spark.sparkContext.defaultParallelism).awaitTermination()
    return spark.read.schema(CHANGES_DDL).parquet(path)


def view_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """View counter of every article after the command log."""
    contents, commands = tables(spark, base_dir, "contents", "commands")
    return mnt.view_counters(contents, commands)


VIEW_COUNTERS_SQL = f"""
WITH v AS ({VALIDATE_INTERACTIONS_SQL}),
a AS (
  SELECT m.content_id, count(*) AS n FROM commands m JOIN v USING (seq)
  WHERE v.valid AND (m.op = 'read' OR (m.op = 'upsert' AND m.interaction_type = 'view')) GROUP BY m.content_id
)
SELECT c.content_id, coalesce(c.view_count, 0) + coalesce(a.n, 0) AS view_count
FROM contents c LEFT JOIN a USING (content_id)
"""


def like_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Like counter of every article after the command log, never below zero."""
    contents, interactions, commands = tables(spark, base_dir, "contents", "interactions", "commands")
    deltas = mnt.replay_commands(interactions, contents, commands)["like_deltas"]
    return mnt.like_counters(contents, deltas)


def events_from_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commands whose outcome emits an interaction event."""
    contents, interactions, commands = tables(spark, base_dir, "contents", "interactions", "commands")
    return apply_command_log(contents, interactions, commands)["events"]


def batched_command_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The command log applied in ten consecutive seq ranges, each on the previous snapshots."""
    contents, interactions, commands = tables(spark, base_dir, "contents", "interactions", "commands")
    bounds = commands.select(F.percentile_approx("seq", [i / REPLAY_BATCHES for i in range(1, REPLAY_BATCHES)],
                                                 10_000).alias("b")).first()["b"]
    edges = [None] + sorted(set(bounds)) + [None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("seq") <= F.lit(hi))
        out = apply_command_log(contents, interactions, commands.filter(cond))
        contents = materialize(out["contents"], "contents-batch")
        interactions = materialize(out["interactions"], "interactions-batch")
    return interactions


def register_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted signups as new users; stores the users snapshot with them appended."""
    users, signups = tables(spark, base_dir, "users", "signups")
    new = materialize(acc.register_users(users, signups), "new-users")
    materialize(acc.signup_outcomes(users, signups).select("seq", "accepted", "reject_reason"), "signup-outcomes")
    appended = users.unionByName(new.withColumn("preferences", encode_json_list("preferences")))
    materialize(appended, "users")
    payload = new.select("user_id", F.lit("signup").alias("event_type"), "email", "name",
                         F.coalesce("preferences", F.array().cast("array<string>")).alias("preferences"),
                         "created_at")
    signup_events = payload.select(
        F.lit("user-events").alias("topic"), F.col("user_id").cast("string").alias("key"), "created_at",
        ev.encode_value(["user_id", "event_type", "email", "name", "preferences"],
                        ev.stable_uuid(F.lit("user-events"), F.lit("signup"), "user_id"), F.col("created_at"))
        .alias("value"))
    ev.publish_events(ev.envelope_rows(signup_events, "created_at"), output_path(spark, "user-events"))
    return new


REGISTER_USERS_SQL = """
WITH s AS (
  SELECT seq, ts, lower(regexp_replace(email, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) AS e,
         regexp_replace(name, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') AS n, preferences
  FROM signups
), r AS (
  SELECT *, CASE WHEN e IS NULL OR e = '' OR n IS NULL OR n = '' THEN 'missing_field'
                 WHEN NOT regexp_full_match(e, '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{2,}$') THEN 'invalid_email'
                 WHEN preferences IS NULL OR len(preferences) = 0 THEN 'missing_preferences' END AS reason
  FROM s
), ok AS (
  SELECT * FROM r WHERE reason IS NULL AND e NOT IN (SELECT email FROM users)
  QUALIFY row_number() OVER (PARTITION BY e ORDER BY seq) = 1
)
SELECT seq AS user_id, e AS email, n AS name, preferences, false AS is_admin, true AS is_active,
       CAST(NULL AS VARCHAR) AS avatar, CAST(NULL AS TIMESTAMPTZ) AS last_login, ts AS created_at, ts AS updated_at
FROM ok
"""


def email_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every signup address labelled missing, invalid, taken or available."""
    users, signups = tables(spark, base_dir, "users", "signups")
    return acc.email_availability(users, signups)


EMAIL_AVAILABILITY_SQL = """
WITH s AS (
  SELECT seq, lower(regexp_replace(email, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) AS e FROM signups
)
SELECT seq, e AS email,
       CASE WHEN e IS NULL OR e = '' THEN 'missing'
            WHEN NOT regexp_full_match(e, '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{2,}$') THEN 'invalid'
            WHEN e IN (SELECT email FROM users) THEN 'taken' ELSE 'available' END AS status
FROM s
"""


def normalize_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised address and shape check of every signup and login attempt."""
    signups, logins = tables(spark, base_dir, "signups", "logins")
    return acc.normalize_emails(signups, logins)


NORMALIZE_EMAILS_SQL = """
WITH r AS (
  SELECT 'signups' AS source, seq, email AS raw FROM signups
  UNION ALL SELECT 'logins', seq, email FROM logins
), n AS (
  SELECT *, lower(regexp_replace(raw, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) AS email FROM r
)
SELECT source, seq, raw, email,
       coalesce(regexp_full_match(email, '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{2,}$'), false) AS is_valid
FROM n
"""


def record_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """last_login and updated_at of every user after the login log; stores the users snapshot."""
    users, logins = tables(spark, base_dir, "users", "logins")
    result = acc.record_logins(users, logins)
    snapshot = users.drop("last_login", "updated_at").join(result, "user_id").select(*users.columns)
    materialize(snapshot, "users")
    return result


RECORD_LOGINS_SQL = """
WITH a AS (
  SELECT ts, lower(regexp_replace(email, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) AS e
  FROM logins WHERE succeeded
), c AS (
  SELECT u.user_id, max(a.ts) AS ts FROM a JOIN users u ON u.email = a.e
  WHERE u.is_active AND regexp_full_match(a.e, '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{2,}$') GROUP BY u.user_id
)
SELECT u.user_id, coalesce(c.ts, u.last_login) AS last_login, coalesce(c.ts, u.updated_at) AS updated_at
FROM users u LEFT JOIN c USING (user_id)
"""


def apply_user_patches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The users snapshot after all profile patches; stores it and the outcomes."""
    users, patches = tables(spark, base_dir, "users", "user_patches")
    snap, outcomes = acc.apply_user_patches(users, patches)
    materialize(outcomes, "patch-outcomes")
    return materialize(snap, "users")


def insert_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """New articles from accepted admin insert requests."""
    (edits,) = tables(spark, base_dir, "content_edits")
    return acc.insert_contents(edits)


def _truthy_sql(expr: str) -> str:
    return f"coalesce({expr} NOT IN ('false', '0', '', '[]', '{{}}', '0.0', 'null'), false)"


INSERT_CONTENTS_SQL = f"""
WITH e AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM content_edits WHERE op = 'insert'
), ok AS (
  SELECT * FROM e
  WHERE j IS NOT NULL AND len(json_keys(j)) > 0
    AND coalesce(json_extract_string(j, '$.title'), '') <> '' AND coalesce(json_extract_string(j, '$.category'), '') <> ''
)
SELECT seq AS content_id, json_extract_string(j, '$.title') AS title, json_extract_string(j, '$.excerpt') AS excerpt,
       json_extract_string(j, '$.content') AS body, json_extract_string(j, '$.author') AS author,
       json_extract_string(j, '$.category') AS category,
       coalesce(CASE WHEN json_type(j, '$.tags') = 'ARRAY' THEN CAST(json_extract_string(j, '$.tags[*]') AS VARCHAR[])
                END, CAST([] AS VARCHAR[])) AS tags,
       json_extract_string(j, '$.image_url') AS image_url, json_extract_string(j, '$.external_url') AS external_url,
       CASE WHEN json_type(j, '$.duration') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.duration') AS INTEGER)
       END AS duration,
       json_extract_string(j, '$.difficulty_level') AS difficulty_level,
       CASE WHEN json_exists(j, '$.is_published') THEN {_truthy_sql("json_extract_string(j, '$.is_published')")}
            ELSE true END AS is_published,
       CASE WHEN json_exists(j, '$.is_featured') THEN {_truthy_sql("json_extract_string(j, '$.is_featured')")}
            ELSE false END AS is_featured,
       CAST(0 AS BIGINT) AS view_count, CAST(0 AS BIGINT) AS like_count, ts AS created_at, ts AS updated_at,
       ts AS published_at
FROM ok
"""


def patch_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue after every accepted admin patch."""
    contents, edits = tables(spark, base_dir, "contents", "content_edits")
    patches = (edits.filter(F.col("op") == "patch").join(contents.select("content_id"), "content_id", "left_semi")
               .filter(acc.patch_rejection().isNull()))
    return acc.apply_content_patches(contents, patches).withColumn("tags", decode_json_list("tags"))


def delete_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interactions left after deleting the named articles; stores the contents snapshot."""
    contents, interactions, edits = tables(spark, base_dir, "contents", "interactions", "content_edits")
    kept_contents, kept = mnt.delete_contents(contents, interactions, edits.filter(F.col("op") == "delete"))
    materialize(kept_contents, "contents")
    return kept


def _patched_sql(field: str, column: str, kind: str = "str") -> str:
    v = f"p.{field}.v"
    if kind == "int":
        v = f"TRY_CAST({v} AS INTEGER)"
    elif kind == "bool":
        v = f"CASE WHEN {v} IS NULL THEN NULL ELSE {_truthy_sql(v)} END"
    return f"CASE WHEN p.{field} IS NOT NULL THEN {v} ELSE c.{column} END AS {column}"


PATCH_CONTENTS_SQL = f"""
WITH e AS (
  SELECT m.*, CASE WHEN json_valid(m.body) AND json_type(m.body) = 'OBJECT' THEN m.body END AS j
  FROM content_edits m WHERE m.op = 'patch' AND m.content_id IN (SELECT content_id FROM contents)
), ok AS (
  SELECT * FROM e WHERE j IS NOT NULL AND len(json_keys(j)) > 0
    AND NOT (json_exists(j, '$.title') AND json_extract_string(j, '$.title') IS NULL)
    AND NOT (json_exists(j, '$.category') AND json_extract_string(j, '$.category') IS NULL)
), p AS (
  SELECT content_id, arg_max(ts, seq) AS ts,
         {", ".join(f"arg_max({{'v': json_extract_string(j, '$.{f}')}}, seq) FILTER (WHERE json_exists(j, '$.{f}')) AS {f}"
                    for f in acc.CONTENT_PATCH_FIELDS)}
  FROM ok GROUP BY content_id
)
SELECT c.content_id, {_patched_sql('title', 'title')}, {_patched_sql('excerpt', 'excerpt')},
       {_patched_sql('content', 'body')}, {_patched_sql('author', 'author')}, {_patched_sql('category', 'category')},
       {json_list_sql('c.tags')} AS tags, {_patched_sql('image_url', 'image_url')},
       {_patched_sql('external_url', 'external_url')}, {_patched_sql('duration', 'duration', 'int')},
       {_patched_sql('difficulty_level', 'difficulty_level')}, {_patched_sql('is_published', 'is_published', 'bool')},
       {_patched_sql('is_featured', 'is_featured', 'bool')}, c.view_count, c.like_count, c.created_at,
       coalesce(p.ts, c.updated_at) AS updated_at, c.published_at
FROM contents c LEFT JOIN p USING (content_id)
"""


DELETE_CONTENTS_SQL = """
SELECT * FROM interactions
WHERE content_id NOT IN (SELECT content_id FROM content_edits WHERE op = 'delete' AND content_id IS NOT NULL)
"""


def content_edit_log(contents: DataFrame, interactions: DataFrame, edits: DataFrame) -> dict[str, DataFrame]:
    """Inserts, patches and deletes in seq order, each seeing the state the earlier ones left."""
    inserted = acc.insert_contents(edits).withColumn("tags", encode_json_list("tags"))
    catalogue = contents.unionByName(inserted)
    born = (contents.select("content_id", F.lit(None).cast("long").alias("_born"))
            .unionByName(inserted.select("content_id", F.col("content_id").alias("_born"))))
    deletes = edits.filter(F.col("op") == "delete").select("seq", "content_id")
    first_delete = (deletes.join(born, "content_id")
                    .filter(F.col("_born").isNull() | (F.col("seq") > F.col("_born")))
                    .groupBy("content_id").agg(F.min("seq").alias("_gone")))
    alive = born.join(first_delete, "content_id", "left")
    patches = edits.filter(F.col("op") == "patch").join(alive, "content_id")
    live = ((F.col("_born").isNull() | (F.col("seq") > F.col("_born")))
            & (F.col("_gone").isNull() | (F.col("seq") < F.col("_gone"))))
    accepted = patches.filter(live & acc.patch_rejection().isNull()).select("seq", "ts", "content_id", "body")
    patched = acc.apply_content_patches(catalogue, accepted)
    gone = first_delete.select("content_id")
    final = patched.join(gone, "content_id", "left_anti")
    kept = interactions.join(gone, "content_id", "left_anti")
    reject = (F.when(F.col("op") == "insert", F.col("_insert_reason"))
              .when(F.col("_born_ok").isNull(), "not_found")
              .when(F.col("op") == "patch", F.when(~live, "not_found").otherwise(acc.patch_rejection()))
              .when(F.col("op") == "delete", F.when(F.col("_gone") != F.col("seq"), "not_found")))
    ins_reason = acc.insert_outcomes(edits).select("seq", F.col("reject_reason").alias("_insert_reason"))
    outcomes = (edits.join(ins_reason, "seq", "left")
                .join(alive.withColumn("_born_ok", F.lit(True)), "content_id", "left")
                .select("seq", "op", reject.alias("reject_reason")))
    return {"contents": final, "interactions": kept, "outcomes": outcomes}


def apply_content_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue after the admin edit log; stores both snapshots and the outcomes."""
    contents, interactions, edits = tables(spark, base_dir, "contents", "interactions", "content_edits")
    out = content_edit_log(contents, interactions, edits)
    materialize(out["outcomes"], "edit-outcomes")
    materialize(out["interactions"], "interactions")
    return materialize(out["contents"], "contents").withColumn("tags", decode_json_list("tags"))


_FIELD_AGGS = ", ".join(
    f"arg_max({{'v': json_extract_string(j, '$.{f}')}}, seq) FILTER (WHERE json_exists(j, '$.{f}')) AS {f}"
    for f in acc.CONTENT_PATCH_FIELDS)

APPLY_CONTENT_EDITS_SQL = f"""
WITH ins AS ({INSERT_CONTENTS_SQL}),
cat AS (
  SELECT content_id, title, excerpt, body, author, category, {json_list_sql('tags')} AS tags, image_url, external_url,
         duration, difficulty_level, is_published, is_featured, view_count, like_count, created_at, updated_at,
         published_at, CAST(NULL AS BIGINT) AS born
  FROM contents
  UNION ALL SELECT ins.*, ins.content_id AS born FROM ins
),
del AS (
  SELECT d.content_id, min(d.seq) AS gone FROM content_edits d JOIN cat USING (content_id)
  WHERE d.op = 'delete' AND (cat.born IS NULL OR d.seq > cat.born) GROUP BY d.content_id
),
e AS (
  SELECT m.*, CASE WHEN json_valid(m.body) AND json_type(m.body) = 'OBJECT' THEN m.body END AS j
  FROM content_edits m WHERE m.op = 'patch'
),
ok AS (
  SELECT e.* FROM e JOIN cat USING (content_id) LEFT JOIN del USING (content_id)
  WHERE e.j IS NOT NULL AND len(json_keys(e.j)) > 0
    AND NOT (json_exists(e.j, '$.title') AND json_extract_string(e.j, '$.title') IS NULL)
    AND NOT (json_exists(e.j, '$.category') AND json_extract_string(e.j, '$.category') IS NULL)
    AND (cat.born IS NULL OR e.seq > cat.born) AND (del.gone IS NULL OR e.seq < del.gone)
),
p AS (SELECT content_id, arg_max(ts, seq) AS ts, {_FIELD_AGGS} FROM ok GROUP BY content_id)
SELECT c.content_id, {_patched_sql('title', 'title')}, {_patched_sql('excerpt', 'excerpt')},
       {_patched_sql('content', 'body')}, {_patched_sql('author', 'author')}, {_patched_sql('category', 'category')},
       c.tags, {_patched_sql('image_url', 'image_url')},
       {_patched_sql('external_url', 'external_url')}, {_patched_sql('duration', 'duration', 'int')},
       {_patched_sql('difficulty_level', 'difficulty_level')}, {_patched_sql('is_published', 'is_published', 'bool')},
       {_patched_sql('is_featured', 'is_featured', 'bool')}, c.view_count, c.like_count, c.created_at,
       coalesce(p.ts, c.updated_at) AS updated_at, c.published_at
FROM cat c LEFT JOIN p USING (content_id)
WHERE c.content_id NOT IN (SELECT content_id FROM del)
"""


# (field, condition for a patch to set it, value it sets, stored value) for profile patches.
_PATCH_FIELDS = [
    ("name", "json_exists(j, '$.name') AND (mode = 'admin' OR {trim} <> '')",
     "{trim}", "u.name"),
    ("preferences", "json_type(j, '$.preferences') = 'ARRAY'",
     "CAST(json_extract_string(j, '$.preferences[*]') AS VARCHAR[])", json_list_sql("u.preferences")),
    ("avatar", "mode <> 'admin' AND json_exists(j, '$.avatar')", "json_extract_string(j, '$.avatar')", "u.avatar"),
    ("is_active", "mode = 'admin' AND json_exists(j, '$.is_active')",
     _truthy_sql("json_extract_string(j, '$.is_active')"), "u.is_active"),
    ("is_admin", "mode = 'admin' AND json_exists(j, '$.is_admin')",
     _truthy_sql("json_extract_string(j, '$.is_admin')"), "u.is_admin"),
]
_TRIM_NAME = "regexp_replace(json_extract_string(j, '$.name'), '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')"


def _patch_field_ctes() -> str:
    parts = []
    for f, cond, value, stored in _PATCH_FIELDS:
        cond, value = cond.replace("{trim}", _TRIM_NAME), value.replace("{trim}", _TRIM_NAME)
        parts.append(f"""s_{f} AS (
  SELECT ok.user_id, ok.seq, ok.ts, ok.mode, {value} AS v, {stored} AS stored
  FROM ok JOIN users u USING (user_id) WHERE {cond}
),
c_{f} AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY seq) = 1 THEN stored
                 ELSE lag(v) OVER (PARTITION BY user_id ORDER BY seq) END IS DISTINCT FROM v AS changed
  FROM s_{f}
),
l_{f} AS (SELECT user_id, arg_max({{'v': v}}, seq) AS last FROM s_{f} GROUP BY user_id)""")
    return ",\n".join(parts)


APPLY_USER_PATCHES_SQL = f"""
WITH e AS (
  SELECT p.*, CASE WHEN json_valid(p.patch) AND json_type(p.patch) = 'OBJECT' THEN p.patch END AS j
  FROM user_patches p
), ok AS (
  SELECT * FROM e
  WHERE user_id IN (SELECT user_id FROM users) AND j IS NOT NULL AND len(json_keys(j)) > 0
    AND NOT (json_exists(j, '$.name') AND json_extract_string(j, '$.name') IS NULL)
),
{_patch_field_ctes()},
ch AS (
  {" UNION ALL ".join(f"SELECT seq FROM c_{f} WHERE changed" for f, *_ in _PATCH_FIELDS)}
),
st AS (
  SELECT user_id, arg_max(ts, seq) AS ts FROM ok WHERE mode = 'admin' OR seq IN (SELECT seq FROM ch) GROUP BY user_id
)
SELECT u.user_id,
       CASE WHEN l_name.last IS NOT NULL THEN l_name.last.v ELSE u.name END AS name,
       CASE WHEN l_preferences.last IS NOT NULL THEN l_preferences.last.v ELSE {json_list_sql('u.preferences')} END
         AS preferences,
       CASE WHEN l_avatar.last IS NOT NULL THEN l_avatar.last.v ELSE u.avatar END AS avatar,
       CASE WHEN l_is_active.last IS NOT NULL THEN l_is_active.last.v ELSE u.is_active END AS is_active,
       CASE WHEN l_is_admin.last IS NOT NULL THEN l_is_admin.last.v ELSE u.is_admin END AS is_admin,
       coalesce(st.ts, u.updated_at) AS updated_at
FROM users u
LEFT JOIN l_name USING (user_id) LEFT JOIN l_preferences USING (user_id) LEFT JOIN l_avatar USING (user_id)
LEFT JOIN l_is_active USING (user_id) LEFT JOIN l_is_admin USING (user_id) LEFT JOIN st USING (user_id)
"""
