"""Past states of articles and profiles, rebuilt from the edit logs, and interactions joined to the state of their time.

A version holds from ``valid_from`` (null: from the beginning) until just before
``valid_to`` (null: until now).  An edit takes effect at its own time, but never
before earlier accepted edits of the same article or user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import decode_json_list
from feedlake.operators import accounts as acc

ARTICLE_FIELDS = ["category", "difficulty_level", "is_published"]
PROFILE_FIELDS = ["preferences", "is_active"]


def _timed(states: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """States in seq order (the stored one has no seq) with start and end; those that end as they begin are left out.

    Each field is a struct ``v`` where the state sets it, else null: the last value set still holds.
    """
    in_order = Window.partitionBy(key).orderBy(F.col("seq").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (states.select(key, "seq", "gone", F.max("ts").over(so_far).alias("valid_from"),
                          *[F.last(f, ignorenulls=True).over(so_far).v.alias(f) for f in fields])
            .withColumn("valid_to", F.lead("valid_from").over(in_order))
            .filter(~F.col("gone") & ~F.coalesce(F.col("valid_from") == F.col("valid_to"), F.lit(False)))
            .select(key, "valid_from", "valid_to", *fields))


def _set(column) -> F.Column:
    return F.struct(F.col(column).alias("v") if isinstance(column, str) else column.alias("v"))


def article_versions(contents: DataFrame, edits: DataFrame, fields: list[str] = ARTICLE_FIELDS) -> DataFrame:
    """Every state of ``fields`` an article has had: as stored or inserted, and after each accepted patch until it is deleted.

    A patch or delete of an article that doesn't exist at that point changes nothing.
    """
    stored = contents.select("content_id", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("ts"),
                             F.lit("stored").alias("op"), *[_set(f).alias(f) for f in fields])
    inserted = acc.insert_contents(edits).select("content_id", F.col("content_id").alias("seq"), F.col("created_at").alias("ts"),
                                                 F.lit("insert").alias("op"), *[_set(f).alias(f) for f in fields])
    is_patch = F.col("op") == "patch"
    later = (edits.filter(F.col("content_id").isNotNull() & ((F.col("op") == "delete") | (is_patch & acc.patch_rejection().isNull())))
             .select("content_id", "seq", "ts", "op", *[F.when(is_patch, acc.patched_field(f)).alias(f) for f in fields]))
    before = (Window.partitionBy("content_id").orderBy(F.col("seq").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    appears, is_delete = F.col("op").isin("stored", "insert"), F.col("op") == "delete"
    accepted = (stored.unionByName(inserted).unionByName(later)
                .withColumn("_born", F.coalesce(F.bool_or(appears).over(before), F.lit(False)))
                .withColumn("_deleted", F.coalesce(F.bool_or(is_delete & F.col("_born")).over(before), F.lit(False)))
                .filter(appears | (F.col("_born") & ~F.col("_deleted"))))
    return _timed(accepted.withColumn("gone", is_delete), "content_id", fields)


def profile_versions(users: DataFrame, patches: DataFrame) -> DataFrame:
    """Every state of a user's preferences and account status: as stored, and after each accepted patch that sets one."""
    stored = users.select("user_id", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("ts"),
                          _set(decode_json_list("preferences")).alias("preferences"), _set("is_active").alias("is_active"))
    accepted = acc.check_user_patches(users, patches).filter("reject_reason IS NULL")
    changes = accepted.select("user_id", "seq", "ts", acc.patched_preferences().alias("_preferences"),
                              acc.patched_is_active().alias("_is_active"))
    # Patches of other fields stay in: later ones never take effect before them.
    sets = changes.select("user_id", "seq", "ts", *[F.when(F.col(f"_{f}").isNotNull(), _set(f"_{f}")).alias(f)
                                                    for f in PROFILE_FIELDS])
    return _timed(stored.unionByName(sets).withColumn("gone", F.lit(False)), "user_id", PROFILE_FIELDS)


def join_version(rows: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """Each row with the version of ``key`` that held at its time ``at``; nulls if there was none or the time is null.

    An equi-join on the key: a row meets only the versions of its own article or user.
    """
    v = versions.withColumnRenamed(key, "_key")
    held = ((rows[key] == v["_key"]) & rows[at].isNotNull()
            & (v["valid_from"].isNull() | (v["valid_from"] <= rows[at]))
            & (v["valid_to"].isNull() | (v["valid_to"] > rows[at])))
    return rows.join(v, held, "left").drop("_key", "valid_from", "valid_to")


def interactions_as_they_were(interactions: DataFrame, articles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every interaction with its article and profile as they were when it was created."""
    rows = interactions.select("interaction_id", "user_id", "content_id", "created_at")
    rows = join_version(rows, articles, "content_id", "created_at")
    return join_version(rows, profiles, "user_id", "created_at").select("interaction_id", *ARTICLE_FIELDS, *PROFILE_FIELDS)
