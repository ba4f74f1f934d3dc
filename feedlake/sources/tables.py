"""Typed scans of the platform's tables (Parquet snapshots).

Columns are cast to the platform's declared types so every job sees the
same schema whatever wrote the snapshot.  Filters and projections applied
by callers reach the Parquet scan (pushed filters, pruned columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.columns import decode_json_list
from feedlake.session import use_utc

USERS_SCHEMA = [
    ("user_id", "bigint"), ("email", "string"), ("name", "string"), ("preferences", "string"),
    ("is_admin", "boolean"), ("avatar", "string"), ("is_active", "boolean"),
    ("created_at", "timestamp"), ("updated_at", "timestamp"), ("last_login", "timestamp"),
]
CONTENTS_SCHEMA = [
    ("content_id", "bigint"), ("title", "string"), ("excerpt", "string"), ("body", "string"),
    ("author", "string"), ("category", "string"), ("tags", "string"), ("image_url", "string"),
    ("external_url", "string"), ("duration", "int"), ("difficulty_level", "string"),
    ("is_published", "boolean"), ("is_featured", "boolean"), ("view_count", "bigint"),
    ("like_count", "bigint"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ("published_at", "timestamp"),
]
INTERACTIONS_SCHEMA = [
    ("interaction_id", "bigint"), ("user_id", "bigint"), ("content_id", "bigint"),
    ("interaction_type", "string"), ("rating", "int"), ("duration", "int"),
    ("created_at", "timestamp"), ("updated_at", "timestamp"),
]
ENVELOPES_SCHEMA = [
    ("key", "binary"), ("value", "binary"), ("topic", "string"), ("partition", "int"),
    ("offset", "bigint"), ("timestamp", "timestamp"),
]
COMMANDS_SCHEMA = [
    ("seq", "bigint"), ("ts", "timestamp"), ("op", "string"), ("user_id", "bigint"),
    ("content_id", "bigint"), ("interaction_type", "string"), ("interaction_id", "bigint"),
    ("rating", "int"), ("duration", "int"),
]
SIGNUPS_SCHEMA = [
    ("seq", "bigint"), ("ts", "timestamp"), ("email", "string"), ("name", "string"),
    ("preferences", "array<string>"),
]
USER_PATCHES_SCHEMA = [
    ("seq", "bigint"), ("ts", "timestamp"), ("user_id", "bigint"), ("mode", "string"), ("patch", "string"),
]
LOGINS_SCHEMA = [("seq", "bigint"), ("ts", "timestamp"), ("email", "string"), ("succeeded", "boolean")]
CONTENT_EDITS_SCHEMA = [
    ("seq", "bigint"), ("ts", "timestamp"), ("op", "string"), ("content_id", "bigint"), ("body", "string"),
]
SEARCHES_SCHEMA = [
    ("search_id", "bigint"), ("ts", "timestamp"), ("user_id", "bigint"), ("query", "string"),
    ("category", "string"),
]

SCHEMAS = {
    "users": USERS_SCHEMA,
    "contents": CONTENTS_SCHEMA,
    "interactions": INTERACTIONS_SCHEMA,
    "envelopes": ENVELOPES_SCHEMA,
    "commands": COMMANDS_SCHEMA,
    "signups": SIGNUPS_SCHEMA,
    "user_patches": USER_PATCHES_SCHEMA,
    "logins": LOGINS_SCHEMA,
    "content_edits": CONTENT_EDITS_SCHEMA,
    "searches": SEARCHES_SCHEMA,
}


def ddl(name: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def cast_to(df: DataFrame, name: str) -> DataFrame:
    """Select the table's declared columns, cast to their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one table stored as ``{location}/{name}.{fmt}``."""
    use_utc(spark)
    path = f"{location.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{location.rstrip('/')}/{name}"
    return cast_to(spark.read.format(fmt).load(path), name)


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet"):
    """Users, contents and interactions with JSON lists left as text."""
    return tuple(read_table(spark, location, n, fmt) for n in ("users", "contents", "interactions"))


def typed_users(users: DataFrame) -> DataFrame:
    """Users with ``preferences`` decoded from JSON text into a list."""
    return users.withColumn("preferences", decode_json_list("preferences"))


def typed_contents(contents: DataFrame) -> DataFrame:
    """Contents with ``tags`` decoded from JSON text into a list."""
    return contents.withColumn("tags", decode_json_list("tags"))
