"""The interactions table rebuilt from the event lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import INTERACTION_TYPES
from feedlake.operators.maintenance import KEY, ROW_COLUMNS
from feedlake.operators.ranking import rank_within


def check_events(events: DataFrame, users: DataFrame, contents: DataFrame) -> DataFrame:
    """Interaction events with ``reject_reason``: the first rule of the database that they break, else null."""
    known_users = users.select("user_id", F.lit(True).alias("_user"))
    known_articles = contents.select("content_id", F.lit(True).alias("_article"))
    reason = (F.when(F.col("_user").isNull(), "unknown_user")
              .when(F.col("_article").isNull(), "unknown_article")
              .when(~F.coalesce(F.col("interaction_type").isin(INTERACTION_TYPES), F.lit(False)), "invalid_type")
              .when(~F.col("rating").between(1, 5), "invalid_rating")
              .when(F.col("timestamp").isNull(), "no_time"))
    return (events.join(known_users, "user_id", "left").join(known_articles, "content_id", "left")
            .select(*events.columns, reason.alias("reject_reason")))


def restore_interactions(events: DataFrame) -> DataFrame:
    """One interaction per user, article and type from usable events, in whatever order and number they were delivered.

    Rating and duration are the latest given, the greater one on a tie.  Ids number the
    rows in key order.  Removals send no event, so removed interactions return.
    """
    def latest(value: str) -> F.Column:
        return F.max(F.when(F.col(value).isNotNull(), F.struct("timestamp", value)))[value].cast("int").alias(value)

    changed = F.max(F.when(F.col("rating").isNotNull() | F.col("duration").isNotNull(), F.col("timestamp")))
    rows = events.groupBy(*KEY).agg(latest("rating"), latest("duration"), F.min("timestamp").alias("created_at"),
                                    F.coalesce(changed, F.min("timestamp")).alias("updated_at"))
    return rank_within(rows, [], [F.col(c).asc() for c in KEY], "interaction_id").select(
        F.col("interaction_id").cast("long").alias("interaction_id"), *ROW_COLUMNS[1:])
