"""Statistics jobs: platform counts, category figures, article stats and the admin dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.columns import encode_json_list
from feedlake.operators import accounts as acc
from feedlake.operators import running_stats as run
from feedlake.operators import stats as st
from feedlake.plans.common import AS_OF, materialize, tables
from feedlake.plans.recommendations import ENGAGEMENT_SQL, json_list_sql


def platform_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine platform-wide counts."""
    users, contents, interactions = tables(spark, base_dir, "users", "contents", "interactions")
    return st.platform_stats(users, contents, interactions)


PLATFORM_STATS_SQL = """
SELECT (SELECT count(*) FROM users) AS total_users,
       (SELECT count(*) FROM users WHERE is_active) AS active_users,
       (SELECT count(*) FROM users WHERE is_admin) AS admin_users,
       (SELECT count(*) FROM contents) AS total_contents,
       (SELECT count(*) FROM contents WHERE is_published) AS published_contents,
       (SELECT count(*) FROM contents WHERE is_featured) AS featured_contents,
       (SELECT count(*) FROM interactions) AS total_interactions,
       (SELECT count(*) FROM interactions WHERE interaction_type = 'like') AS total_likes,
       (SELECT count(*) FROM interactions WHERE interaction_type = 'view') AS total_views
"""


def recommender_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, published articles, interactions and zero-filled per-type counts."""
    users, contents, interactions = tables(spark, base_dir, "users", "contents", "interactions")
    return st.recommender_stats(users, contents, interactions)


RECOMMENDER_STATS_SQL = """
SELECT (SELECT count(*) FROM users) AS total_users,
       (SELECT count(*) FROM contents WHERE is_published) AS published_contents,
       (SELECT count(*) FROM interactions) AS total_interactions,
       (SELECT count(*) FROM interactions WHERE interaction_type = 'view') AS "view",
       (SELECT count(*) FROM interactions WHERE interaction_type = 'like') AS "like",
       (SELECT count(*) FROM interactions WHERE interaction_type = 'dislike') AS dislike,
       (SELECT count(*) FROM interactions WHERE interaction_type = 'favorite') AS favorite,
       (SELECT count(*) FROM interactions WHERE interaction_type = 'share') AS share,
       (SELECT count(*) FROM interactions WHERE interaction_type = 'bookmark') AS bookmark
"""


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published articles per category."""
    (contents,) = tables(spark, base_dir, "contents")
    return st.category_counts(contents)


CATEGORY_COUNTS_SQL = "SELECT category, count(*) AS count FROM contents WHERE is_published GROUP BY category"


def category_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published count and total stored views per category."""
    (contents,) = tables(spark, base_dir, "contents")
    return st.category_stats(contents)


CATEGORY_STATS_SQL = """
SELECT category, count(*) AS count, CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views
FROM contents WHERE is_published GROUP BY category
"""


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's published articles as a whole percentage of all articles."""
    (contents,) = tables(spark, base_dir, "contents")
    return st.category_share(contents)


CATEGORY_SHARE_SQL = """
SELECT category, CAST(floor((count(*) * 200 + (SELECT count(*) FROM contents))
                            / (2 * (SELECT count(*) FROM contents))) AS BIGINT) AS share_pct
FROM contents WHERE is_published GROUP BY category
"""


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten categories with the most total views over published articles."""
    (contents,) = tables(spark, base_dir, "contents")
    return st.top_categories(contents, 10)


TOP_CATEGORIES_SQL = f"""
WITH s AS ({CATEGORY_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, category) AS INTEGER) AS rank, category,
       count AS article_count, total_views
FROM s QUALIFY rank <= 10
"""


def content_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per article: counters, engagement and zero-filled interaction counts by type."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return st.content_stats(contents, interactions, AS_OF)


CONTENT_STATS_SQL = f"""
WITH t AS (
  SELECT content_id,
         count(*) FILTER (WHERE interaction_type = 'view') AS "view",
         count(*) FILTER (WHERE interaction_type = 'like') AS "like",
         count(*) FILTER (WHERE interaction_type = 'dislike') AS dislike,
         count(*) FILTER (WHERE interaction_type = 'favorite') AS favorite,
         count(*) FILTER (WHERE interaction_type = 'share') AS share,
         count(*) FILTER (WHERE interaction_type = 'bookmark') AS bookmark,
         count(*) AS total_interactions
  FROM interactions GROUP BY content_id
)
SELECT c.content_id, c.view_count, c.like_count, {ENGAGEMENT_SQL.replace('view_count', 'c.view_count')
                                                 .replace('like_count', 'c.like_count')
                                                 .replace('created_at', 'c.created_at')} AS engagement,
       coalesce(t."view", 0) AS "view", coalesce(t."like", 0) AS "like", coalesce(t.dislike, 0) AS dislike,
       coalesce(t.favorite, 0) AS favorite, coalesce(t.share, 0) AS share, coalesce(t.bookmark, 0) AS bookmark,
       coalesce(t.total_interactions, 0) AS total_interactions
FROM contents c LEFT JOIN t USING (content_id)
"""


def user_interaction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interactions per user, overall and likes only."""
    users, interactions = tables(spark, base_dir, "users", "interactions")
    return st.user_interaction_counts(users, interactions)


USER_INTERACTION_COUNTS_SQL = """
SELECT u.user_id, coalesce(c.n, 0) AS interaction_count, coalesce(c.l, 0) AS like_count
FROM users u LEFT JOIN (
  SELECT user_id, count(*) AS n, count(*) FILTER (WHERE interaction_type = 'like') AS l
  FROM interactions GROUP BY user_id) c USING (user_id)
"""


def tag_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct tags of the published catalogue."""
    (contents,) = tables(spark, base_dir, "contents")
    return st.tag_vocabulary(contents)


TAG_VOCABULARY_SQL = f"""
WITH t AS (SELECT DISTINCT unnest({json_list_sql('tags')}) AS tag FROM contents WHERE is_published)
SELECT row_number() OVER (ORDER BY tag) AS position, tag FROM t
"""


def admin_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The admin dashboard as one long table."""
    users, contents, interactions = tables(spark, base_dir, "users", "contents", "interactions")
    return st.admin_dashboard(users, contents, interactions)


ADMIN_DASHBOARD_SQL = f"""
WITH p AS ({PLATFORM_STATS_SQL}),
tv AS (
  SELECT content_id, view_count, row_number() OVER (ORDER BY view_count DESC NULLS FIRST, content_id) AS rank
  FROM contents WHERE is_published QUALIFY rank <= 5
),
cs AS ({CATEGORY_STATS_SQL}),
sh AS ({CATEGORY_SHARE_SQL})
SELECT 'platform' AS section, 'all' AS item, metric, value
FROM (UNPIVOT p ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL SELECT 'top_viewed', CAST(content_id AS VARCHAR), 'rank', rank FROM tv
UNION ALL SELECT 'top_viewed', CAST(content_id AS VARCHAR), 'view_count', view_count FROM tv
UNION ALL SELECT 'category', category, 'published', count FROM cs
UNION ALL SELECT 'category', category, 'views', total_views FROM cs
UNION ALL SELECT 'category', category, 'share_pct', share_pct FROM sh
"""


def dashboard_after_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored dashboard brought up to date after signups, profile patches, article edits and commands.

    Only rows that the logs name are counted again.
    """
    users, contents, interactions, signups, patches, edits, commands = tables(
        spark, base_dir, "users", "contents", "interactions", "signups", "user_patches", "content_edits", "commands")
    materialize(st.admin_dashboard(users, contents, interactions), "dashboard")
    totals = materialize(run.sums(users, contents, interactions), "dashboard-sums")
    leaders = materialize(run.most_viewed(contents), "most-viewed")

    old_users = users.join(patches.select("user_id"), "user_id", "left_semi")
    signed_up = acc.register_users(users, signups).withColumn("preferences", encode_json_list("preferences"))
    new_users, _ = acc.apply_user_patches(old_users.unionByName(signed_up), patches)
    old_articles, new_articles = run.article_changes(contents, edits, commands)
    new_articles = materialize(new_articles, "changed-articles")
    old_interactions, new_interactions = run.interaction_changes(interactions, old_articles, new_articles, commands)

    totals = materialize(run.update_sums(totals, run.sums(old_users, old_articles, old_interactions),
                                         run.sums(new_users, new_articles, new_interactions)), "dashboard-sums")
    updated = run.update_most_viewed(leaders, old_articles, new_articles)
    if updated is None:
        unchanged = contents.join(old_articles, "content_id", "left_anti").select(*new_articles.columns)
        updated = run.most_viewed(unchanged.unionByName(new_articles))
    return materialize(run.dashboard(totals, materialize(updated, "most-viewed")), "dashboard")
