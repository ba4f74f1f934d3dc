"""Catalogue and search jobs: typed scans, cards, listings and search over one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import catalog as cat
from feedlake.plans.common import AS_OF, tables
from feedlake.plans.recommendations import ENGAGEMENT_SQL, json_list_sql
from feedlake.sources.tables import typed_contents as _typed_contents
from feedlake.sources.tables import typed_users as _typed_users

# Parameters of the scheduled catalogue reports.
ADMIN_USER_SEARCH_TERM = "Ka"
SELECTED_TAGS = ["données", "c++"]


def iso_text_sql(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN epoch_us({col}) % 1000000 = 0 "
            f"THEN strftime({col} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') "
            f"ELSE strftime({col} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END")


TRIM_SQL = "regexp_replace({c}, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')"


def typed_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with preferences decoded into a list."""
    (users,) = tables(spark, base_dir, "users")
    return _typed_users(users)


TYPED_USERS_SQL = f"""
SELECT user_id, email, name, {json_list_sql('preferences')} AS preferences, is_admin, avatar, is_active,
       created_at, updated_at, last_login
FROM users
"""


def typed_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contents with tags decoded into a list."""
    (contents,) = tables(spark, base_dir, "contents")
    return _typed_contents(contents)


TYPED_CONTENTS_SQL = f"""
SELECT content_id, title, excerpt, body, author, category, {json_list_sql('tags')} AS tags, image_url,
       external_url, duration, difficulty_level, is_published, is_featured, view_count, like_count,
       created_at, updated_at, published_at
FROM contents
"""


def content_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Public card of every article."""
    (contents,) = tables(spark, base_dir, "contents")
    return cat.content_cards(contents, AS_OF)


CONTENT_CARDS_SQL = f"""
SELECT content_id, title, excerpt, author, category, {json_list_sql('tags')} AS tags, image_url, external_url,
       duration, difficulty_level, is_featured, view_count, like_count, {ENGAGEMENT_SQL} AS engagement_score,
       {iso_text_sql('created_at')} AS created_at_text, {iso_text_sql('published_at')} AS published_at_text
FROM contents
"""


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Public profile of every user, email withheld."""
    users, interactions = tables(spark, base_dir, "users", "interactions")
    return cat.user_profiles(users, interactions)


USER_PROFILES_SQL = f"""
SELECT u.user_id, CAST(NULL AS VARCHAR) AS email, u.name, {json_list_sql('u.preferences')} AS preferences,
       u.avatar, u.is_admin, u.is_active, {iso_text_sql('u.created_at')} AS created_at_text,
       {iso_text_sql('u.last_login')} AS last_login_text, coalesce(c.n, 0) AS interaction_count
FROM users u LEFT JOIN (SELECT user_id, count(*) AS n FROM interactions GROUP BY user_id) c USING (user_id)
"""


def read_article_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full article for every read request naming a published article."""
    contents, commands = tables(spark, base_dir, "contents", "commands")
    return cat.read_article_pages(contents, commands)


READ_ARTICLE_PAGES_SQL = """
SELECT m.seq, m.user_id, m.content_id, c.title, c.body, c.category
FROM commands m JOIN contents c USING (content_id)
WHERE m.op = 'read' AND c.is_published
"""


def browse_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published catalogue ranked and paged under each browse order."""
    (contents,) = tables(spark, base_dir, "contents")
    return cat.browse_contents(contents)


BROWSE_CONTENTS_SQL = """
WITH p AS (SELECT * FROM contents WHERE is_published), n AS (SELECT count(*) AS total FROM p),
r AS (
  SELECT 'recent' AS sort_by, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, content_id) AS rank, content_id FROM p
  UNION ALL
  SELECT 'popular', row_number() OVER (ORDER BY view_count DESC NULLS FIRST, content_id), content_id FROM p
  UNION ALL
  SELECT 'engagement', row_number() OVER (ORDER BY like_count DESC NULLS FIRST, content_id), content_id FROM p
  UNION ALL
  SELECT 'featured', row_number() OVER (ORDER BY is_featured DESC NULLS FIRST, created_at DESC NULLS FIRST, content_id),
         content_id FROM p
)
SELECT sort_by, rank, content_id, (rank - 1) // 20 + 1 AS page, total, CAST(ceil(total / 20) AS BIGINT) AS pages
FROM r, n
"""


def admin_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admin article list for each status filter, newest first."""
    (contents,) = tables(spark, base_dir, "contents")
    return cat.admin_contents(contents)


ADMIN_CONTENTS_SQL = """
WITH s AS (
  SELECT 'all' AS status, content_id, created_at FROM contents
  UNION ALL SELECT 'published', content_id, created_at FROM contents WHERE is_published
  UNION ALL SELECT 'draft', content_id, created_at FROM contents WHERE NOT coalesce(is_published, false)
  UNION ALL SELECT 'featured', content_id, created_at FROM contents WHERE is_featured
)
SELECT status, row_number() OVER (PARTITION BY status ORDER BY created_at DESC NULLS FIRST, content_id) AS rank,
       content_id
FROM s
"""


def contents_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every category's published articles, newest first."""
    (contents,) = tables(spark, base_dir, "contents")
    return cat.contents_by_category(contents)


CONTENTS_BY_CATEGORY_SQL = """
SELECT category, row_number() OVER (PARTITION BY category ORDER BY created_at DESC NULLS FIRST, content_id) AS rank,
       content_id
FROM contents WHERE is_published
"""


def filter_by_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles carrying any of the selected tags."""
    (contents,) = tables(spark, base_dir, "contents")
    return cat.filter_by_tags(contents, SELECTED_TAGS)


FILTER_BY_TAGS_SQL = f"""
SELECT content_id, m AS matched FROM (
  SELECT content_id, CAST(len(list_intersect({json_list_sql('tags')}, ['données', 'c++'])) AS INTEGER) AS m
  FROM contents) WHERE m > 0
"""


def search_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every search request: accepted or not, and its hit count over the published catalogue."""
    contents, searches = tables(spark, base_dir, "contents", "searches")
    return cat.search_contents(contents, searches)


SEARCH_KEYS_CTE = f"""
s AS (
  SELECT search_id, user_id, ts, category, t AS term,
         t <> '' AND NOT regexp_matches(t, '(^|[^\\\\])(\\\\\\\\)*\\\\$') AS accepted
  FROM (SELECT *, {TRIM_SQL.format(c='query')} AS t FROM searches)
),
m AS (
  SELECT s.search_id, c.content_id, c.created_at
  FROM s JOIN contents c
    ON s.accepted AND c.is_published
   AND (s.category IS NULL OR s.category = c.category)
   AND (c.title LIKE '%' || s.term || '%' ESCAPE '\\' OR c.excerpt LIKE '%' || s.term || '%' ESCAPE '\\'
        OR c.author LIKE '%' || s.term || '%' ESCAPE '\\')
)
"""

SEARCH_CONTENTS_SQL = f"""
WITH {SEARCH_KEYS_CTE}
SELECT s.search_id, s.accepted,
       CASE WHEN s.accepted THEN (SELECT count(*) FROM m WHERE m.search_id = s.search_id) END AS total_hits
FROM s
"""


def search_results_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty newest matching published articles for every accepted search."""
    contents, searches = tables(spark, base_dir, "contents", "searches")
    return cat.search_results_page(contents, searches)


SEARCH_RESULTS_PAGE_SQL = f"""
WITH {SEARCH_KEYS_CTE}
SELECT search_id, CAST(row_number() OVER (PARTITION BY search_id ORDER BY created_at DESC NULLS FIRST, content_id)
       AS INTEGER) AS rank, content_id
FROM m QUALIFY rank <= 20
"""


def search_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admin user search for the configured term."""
    users, interactions = tables(spark, base_dir, "users", "interactions")
    return cat.search_users(users, interactions, ADMIN_USER_SEARCH_TERM)


SEARCH_USERS_SQL = """
SELECT u.user_id, u.email, u.name, coalesce(c.n, 0) AS interaction_count
FROM users u LEFT JOIN (SELECT user_id, count(*) AS n FROM interactions GROUP BY user_id) c USING (user_id)
WHERE u.email LIKE '%Ka%' ESCAPE '\\' OR u.name LIKE '%Ka%' ESCAPE '\\'
"""


def lookup_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored interaction named by each upsert or toggle request."""
    interactions, commands = tables(spark, base_dir, "interactions", "commands")
    return cat.lookup_interactions(interactions, commands)


LOOKUP_INTERACTIONS_SQL = """
SELECT m.seq, i.interaction_id, i.rating, i.duration, i.created_at
FROM commands m JOIN interactions i USING (user_id, content_id, interaction_type)
WHERE m.op IN ('upsert', 'toggle')
"""
