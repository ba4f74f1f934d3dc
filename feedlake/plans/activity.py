"""Activity jobs: per-user histories, saved lists, audits and status flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import activity as act
from feedlake.plans.common import tables


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's full interaction history, newest first, with the article attached."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return act.user_activity(interactions, contents)


USER_ACTIVITY_SQL = """
SELECT i.user_id, row_number() OVER (PARTITION BY i.user_id ORDER BY i.created_at DESC NULLS FIRST, i.interaction_id)
       AS rank, i.interaction_id, i.content_id, i.interaction_type, i.created_at, c.title, c.category
FROM interactions i LEFT JOIN contents c USING (content_id)
"""


def interaction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """All interactions newest first, paged by fifty, with user and article details."""
    users, contents, interactions = tables(spark, base_dir, "users", "contents", "interactions")
    return act.interaction_audit(interactions, users, contents, 50)


INTERACTION_AUDIT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, interaction_id) AS rank FROM interactions
)
SELECT r.rank, (r.rank - 1) // 50 + 1 AS page, r.interaction_id, r.user_id, r.content_id, r.interaction_type,
       u.name AS user_name, u.is_admin AS user_is_admin, c.title, c.category
FROM r LEFT JOIN users u USING (user_id) LEFT JOIN contents c USING (content_id)
"""


def liked_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published articles each user likes."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return act.liked_contents(interactions, contents)


LIKED_CONTENTS_SQL = """
SELECT DISTINCT i.user_id, i.content_id FROM interactions i JOIN contents c USING (content_id)
WHERE i.interaction_type = 'like' AND c.is_published
"""


def bookmarked_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's saved published articles, newest save first, paged by twenty."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return act.bookmarked_contents(interactions, contents, 20)


BOOKMARKED_CONTENTS_SQL = """
WITH s AS (
  SELECT i.user_id, i.content_id, max(i.created_at) AS saved_at
  FROM interactions i JOIN contents c USING (content_id)
  WHERE i.interaction_type IN ('bookmark', 'favorite') AND c.is_published
  GROUP BY ALL
), r AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY saved_at DESC NULLS FIRST, content_id) AS rank,
         content_id, count(*) OVER (PARTITION BY user_id) AS total
  FROM s
)
SELECT user_id, rank, content_id, (rank - 1) // 20 + 1 AS page, total FROM r
"""


def reading_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views newest first, paged by twenty before drafts are dropped."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return act.reading_history(interactions, contents, 20)


READING_HISTORY_SQL = """
WITH r AS (
  SELECT user_id, content_id,
         row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, interaction_id) AS rank,
         count(*) OVER (PARTITION BY user_id) AS total
  FROM interactions WHERE interaction_type = 'view'
)
SELECT r.user_id, r.rank, (r.rank - 1) // 20 + 1 AS page, r.content_id, r.total
FROM r JOIN contents c USING (content_id) WHERE c.is_published
"""


def interacted_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles each user viewed or liked, drafts included."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return act.interacted_contents(interactions, contents)


INTERACTED_CONTENTS_SQL = """
SELECT i.user_id, i.content_id, bool_or(i.interaction_type = 'view') AS viewed,
       bool_or(i.interaction_type = 'like') AS liked
FROM interactions i JOIN contents c USING (content_id)
WHERE i.interaction_type IN ('view', 'like')
GROUP BY ALL
"""


def history_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's history page: liked articles first, then the others, newest first."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return act.history_contents(interactions, contents)


HISTORY_CONTENTS_SQL = """
WITH h AS (
  SELECT i.user_id, i.content_id, bool_or(i.interaction_type = 'like') AS liked, max(i.created_at) AS latest
  FROM interactions i JOIN contents c USING (content_id) GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY liked DESC, latest DESC NULLS FIRST, content_id)
       AS rank, content_id, liked
FROM h
"""


def history_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: views, liked published articles and favorites."""
    users, contents, interactions = tables(spark, base_dir, "users", "contents", "interactions")
    return act.history_stats(users, interactions, contents)


HISTORY_STATS_SQL = """
SELECT u.user_id,
       (SELECT count(*) FROM interactions i WHERE i.user_id = u.user_id AND i.interaction_type = 'view') AS views,
       (SELECT count(DISTINCT i.content_id) FROM interactions i JOIN contents c USING (content_id)
         WHERE i.user_id = u.user_id AND i.interaction_type = 'like' AND c.is_published) AS liked_published,
       (SELECT count(*) FROM interactions i WHERE i.user_id = u.user_id AND i.interaction_type = 'favorite')
         AS favorites
FROM users u
"""


def recent_user_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's ten latest interactions."""
    (interactions,) = tables(spark, base_dir, "interactions")
    return act.recent_user_interactions(interactions, 10)


RECENT_USER_INTERACTIONS_SQL = """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, interaction_id)
       AS INTEGER) AS rank, interaction_id, content_id, interaction_type, created_at
FROM interactions QUALIFY rank <= 10
"""


def recent_content_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each published article's ten latest interactions, without the user."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return act.recent_content_interactions(interactions, contents, 10)


RECENT_CONTENT_INTERACTIONS_SQL = """
SELECT i.content_id,
       CAST(row_number() OVER (PARTITION BY i.content_id ORDER BY i.created_at DESC NULLS FIRST, i.interaction_id)
       AS INTEGER) AS rank, i.interaction_id, i.interaction_type, i.rating, i.duration, i.created_at
FROM interactions i JOIN contents c USING (content_id) WHERE c.is_published
QUALIFY rank <= 10
"""


def user_content_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (user, published article) touched: liked, saved, viewed, read time and last rating."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return act.user_content_status(interactions, contents)


USER_CONTENT_STATUS_SQL = """
SELECT i.user_id, i.content_id,
       bool_or(i.interaction_type = 'like') AS liked,
       bool_or(i.interaction_type IN ('bookmark', 'favorite')) AS bookmarked,
       bool_or(i.interaction_type = 'view') AS viewed,
       bool_or(i.interaction_type = 'view' AND coalesce(i.duration, 0) <> 0) AS has_duration,
       arg_max(i.rating, i.interaction_id) FILTER (WHERE coalesce(i.rating, 0) <> 0) AS last_rating
FROM interactions i JOIN contents c USING (content_id) WHERE c.is_published
GROUP BY ALL
"""
