"""Recommendation jobs over the platform tables in one folder.

Each function takes a SparkSession and the folder holding the Parquet
snapshots and returns the job's result as a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL (DuckDB dialect, tables as
views under their own names); the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.columns import age_days, as_of_literal, engagement_score
from feedlake.operators import recommend as rec
from feedlake.operators.learned import interaction_weights, learned_recommendations, measure_hits
from feedlake.operators.ranking import top_k
from feedlake.plans.common import AS_OF, materialize, tables


def trending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten articles by weighted interactions over the last seven days."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return rec.trending(interactions, contents, AS_OF, days=7, limit=10)


TRENDING_SQL = """
WITH w AS (
  SELECT content_id,
         sum(CASE interaction_type WHEN 'view' THEN 1e0 WHEN 'like' THEN 3e0
                                   WHEN 'favorite' THEN 3e0 WHEN 'share' THEN 4e0 END) AS score
  FROM interactions
  WHERE interaction_type IN ('view', 'like', 'favorite', 'share')
    AND created_at >= TIMESTAMPTZ '2026-03-25 00:00:00+00'
  GROUP BY content_id
), r AS (
  SELECT content_id, score, row_number() OVER (ORDER BY score DESC, content_id) AS rank
  FROM w QUALIFY rank <= 10
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.content_id, r.score, c.title, c.category
FROM r JOIN contents c USING (content_id)
"""


def engagement_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every article's engagement score at the evaluation time."""
    (contents,) = tables(spark, base_dir, "contents")
    return contents.select(
        "content_id", age_days("created_at", AS_OF).alias("age_days"),
        engagement_score("view_count", "like_count", "created_at", AS_OF).alias("score"))


# Engagement: 0 without views, else (likes/views*100 + views*0.1) * max(0.1, 1 - age/365).
ENGAGEMENT_SQL = """
CASE WHEN created_at IS NULL THEN NULL
     WHEN coalesce(view_count, 0) = 0 THEN 0e0
     ELSE (coalesce(like_count, 0)::DOUBLE / view_count::DOUBLE * 100e0 + view_count::DOUBLE * 1e-1)
          * greatest(1e-1, 1e0 - floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(created_at))
                                       / 86400000000)::DOUBLE / 365e0) END
"""
AGE_DAYS_SQL = ("CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(created_at))"
                " / 86400000000) AS INTEGER)")

ENGAGEMENT_SCORES_SQL = f"""
SELECT content_id, {AGE_DAYS_SQL} AS age_days, {ENGAGEMENT_SQL} AS score FROM contents
"""


def top_viewed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten published articles with the highest stored view counter."""
    (contents,) = tables(spark, base_dir, "contents")
    return rec.top_viewed(contents, 10)


TOP_VIEWED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY view_count DESC NULLS FIRST, content_id) AS INTEGER) AS rank,
       content_id, view_count
FROM contents WHERE is_published
QUALIFY rank <= 10
"""


def most_recent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most recently created published articles."""
    (contents,) = tables(spark, base_dir, "contents")
    pub = contents.filter(F.col("is_published")).select("content_id", "created_at")
    return top_k(pub, [F.col("created_at").desc_nulls_first(), F.col("content_id").asc()], 10).select(
        F.col("rank").cast("int"), "content_id", "created_at")


MOST_RECENT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, content_id) AS INTEGER) AS rank,
       content_id, created_at
FROM contents WHERE is_published
QUALIFY rank <= 10
"""


def featured_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten featured published articles, in id order."""
    (contents,) = tables(spark, base_dir, "contents")
    feat = contents.filter(F.col("is_published") & F.col("is_featured")).select("content_id")
    return top_k(feat, [F.col("content_id").asc()], 10).select(F.col("rank").cast("int"), "content_id")


FEATURED_CONTENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY content_id) AS INTEGER) AS rank, content_id
FROM contents WHERE is_published AND is_featured
QUALIFY rank <= 10
"""


def popular_by_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published articles by engagement, overall and per category."""
    (contents,) = tables(spark, base_dir, "contents")
    return rec.popular_by_engagement(contents, AS_OF, 10)


POPULAR_BY_ENGAGEMENT_SQL = f"""
WITH p AS (
  SELECT content_id, category, {ENGAGEMENT_SQL} AS engagement FROM contents WHERE is_published
), q AS (SELECT *, floor(engagement * 1e6 + 5e-1) AS k FROM p)
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS category,
       CAST(row_number() OVER (ORDER BY k DESC NULLS LAST, content_id) AS INTEGER) AS rank, content_id, engagement
FROM q QUALIFY rank <= 10
UNION ALL
SELECT 'category', category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY k DESC NULLS LAST, content_id) AS INTEGER),
       content_id, engagement
FROM q QUALIFY row_number() OVER (PARTITION BY category ORDER BY k DESC NULLS LAST, content_id) <= 10
"""


def category_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, the first ten published articles under three sort orders."""
    (contents,) = tables(spark, base_dir, "contents")
    return rec.category_recommendations(contents, AS_OF, 10)


CATEGORY_RECOMMENDATIONS_SQL = f"""
WITH p AS (
  SELECT content_id, category, created_at, view_count, floor(({ENGAGEMENT_SQL}) * 1e6 + 5e-1) AS k
  FROM contents WHERE is_published
)
SELECT category, 'recent' AS sort_by,
       CAST(row_number() OVER (PARTITION BY category ORDER BY created_at DESC NULLS FIRST, content_id) AS INTEGER) AS rank,
       content_id
FROM p QUALIFY rank <= 10
UNION ALL
SELECT category, 'popular',
       CAST(row_number() OVER (PARTITION BY category ORDER BY view_count DESC NULLS FIRST, content_id) AS INTEGER),
       content_id
FROM p QUALIFY row_number() OVER (PARTITION BY category ORDER BY view_count DESC NULLS FIRST, content_id) <= 10
UNION ALL
SELECT category, 'engagement',
       CAST(row_number() OVER (PARTITION BY category ORDER BY k DESC NULLS FIRST, content_id) AS INTEGER),
       content_id
FROM p QUALIFY row_number() OVER (PARTITION BY category ORDER BY k DESC NULLS FIRST, content_id) <= 10
"""


def implicit_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's three heaviest categories over the last thirty days."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return rec.implicit_categories(interactions, contents, AS_OF)


IMPLICIT_CATEGORIES_SQL = """
WITH w AS (
  SELECT i.user_id, c.category,
         sum(CASE i.interaction_type WHEN 'view' THEN 1e0 WHEN 'like' THEN 3e0
                                     WHEN 'favorite' THEN 3e0 WHEN 'bookmark' THEN 2.5e0 END) AS weight
  FROM interactions i JOIN contents c USING (content_id)
  WHERE i.interaction_type IN ('view', 'like', 'favorite', 'bookmark')
    AND i.created_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
  GROUP BY i.user_id, c.category
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, category) AS INTEGER) AS rank,
       category, weight
FROM w QUALIFY rank <= 3
"""


def interest_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, weighted category and tag scores over thirty days, top ones marked."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return rec.interest_profile(interactions, contents, AS_OF)


# JSON list text -> list of strings; anything else -> empty list.
def json_list_sql(col: str) -> str:
    return (f"CASE WHEN json_valid({col}) AND json_type({col}) = 'ARRAY' "
            f"THEN list_filter(CAST(json_extract_string({col}, '$[*]') AS VARCHAR[]), lambda x: x IS NOT NULL) "
            f"ELSE CAST([] AS VARCHAR[]) END")


INTEREST_PROFILE_SQL = f"""
WITH j AS (
  SELECT i.user_id, c.category, {json_list_sql('c.tags')} AS tags,
         CASE i.interaction_type WHEN 'view' THEN 1e0 ELSE 3e0 END AS weight
  FROM interactions i JOIN contents c USING (content_id)
  WHERE i.interaction_type IN ('view', 'like', 'favorite')
    AND i.created_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
), t AS (
  SELECT user_id, 'category' AS kind, category AS token, weight FROM j
  UNION ALL
  SELECT user_id, 'tag', unnest(tags), weight FROM j
), s AS (SELECT user_id, kind, token, sum(weight) AS score FROM t GROUP BY ALL)
SELECT user_id, kind, token, score,
       row_number() OVER (PARTITION BY user_id, kind ORDER BY score DESC, token)
         <= CASE kind WHEN 'category' THEN 5 ELSE 10 END AS is_top
FROM s
"""


def preferred_difficulty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each liking user's commonest difficulty among their first twenty likes."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    return rec.preferred_difficulty(interactions, contents)


PREFERRED_DIFFICULTY_SQL = """
WITH l AS (
  SELECT user_id, interaction_id, content_id FROM interactions WHERE interaction_type = 'like'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY interaction_id) <= 20
), lv AS (
  SELECT l.user_id, c.difficulty_level, count(*) AS n, min(l.interaction_id) AS first_id
  FROM l JOIN contents c USING (content_id) WHERE c.difficulty_level IS NOT NULL GROUP BY ALL
), best AS (
  SELECT user_id, difficulty_level FROM lv
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, first_id) = 1
)
SELECT u.user_id, b.difficulty_level FROM (SELECT DISTINCT user_id FROM l) u LEFT JOIN best b USING (user_id)
"""


# Per user: preference set (stated plus implicit categories) and preferred difficulty.
PROFILES_CTE = f"""
imp AS ({IMPLICIT_CATEGORIES_SQL}),
pd AS ({PREFERRED_DIFFICULTY_SQL}),
prof AS (
  SELECT u.user_id,
         list_distinct(list_concat({json_list_sql('u.preferences')}, coalesce(ic.cats, CAST([] AS VARCHAR[])))) AS prefs,
         pd.difficulty_level AS pdiff
  FROM users u
  LEFT JOIN (SELECT user_id, list(category) AS cats FROM imp GROUP BY user_id) ic USING (user_id)
  LEFT JOIN pd USING (user_id)
),
pub AS (
  SELECT content_id, category, difficulty_level, is_featured, view_count, {json_list_sql('tags')} AS tags,
         1e-1 * ({ENGAGEMENT_SQL}) AS engagement_part,
         5e-1 * greatest(0e0, 1e0 - ({AGE_DAYS_SQL})::DOUBLE / 30e0) AS recency_part,
         CASE WHEN is_featured THEN 5e-1 ELSE 0e0 END AS featured_part
  FROM contents WHERE is_published
)
"""

PAIR_TERMS_SQL = """
  CAST(len(list_intersect(prof.prefs, list_concat([pub.category], pub.tags))) AS INTEGER) AS pref_matches,
  pub.engagement_part, pub.recency_part,
  CASE WHEN pub.difficulty_level = prof.pdiff THEN 3e-1 ELSE 0e0 END AS difficulty_part,
  pub.featured_part
"""

SCORE_CANDIDATES_SQL = f"""
WITH {PROFILES_CTE},
pairs AS (SELECT DISTINCT user_id, content_id FROM interactions),
t AS (
  SELECT pairs.user_id, pairs.content_id, {PAIR_TERMS_SQL}
  FROM pairs JOIN prof USING (user_id) JOIN pub USING (content_id)
)
SELECT user_id, content_id, pref_matches, engagement_part, recency_part, difficulty_part, featured_part,
       2e0 * pref_matches + engagement_part + recency_part + difficulty_part + featured_part AS score
FROM t
"""

# The naive statement of the feed: every (user, published article) pair is scored.
PERSONALIZED_FEED_SQL = f"""
WITH {PROFILES_CTE},
seen AS (SELECT DISTINCT user_id, content_id FROM interactions),
t AS (
  SELECT prof.user_id, pub.content_id, pub.category, {PAIR_TERMS_SQL}
  FROM prof CROSS JOIN pub ANTI JOIN seen ON seen.user_id = prof.user_id AND seen.content_id = pub.content_id
),
s AS (
  SELECT user_id, content_id, category,
         2e0 * pref_matches + engagement_part + recency_part + difficulty_part + featured_part AS score
  FROM t
),
k AS (
  SELECT *, floor(score * 1e6 + 5e-1) AS k,
         count(*) OVER (PARTITION BY user_id) AS n,
         row_number() OVER (PARTITION BY user_id, category ORDER BY floor(score * 1e6 + 5e-1) DESC, content_id) AS cr
  FROM s
),
feed AS (
  SELECT user_id,
         CAST(row_number() OVER (PARTITION BY user_id
              ORDER BY CASE WHEN cr > 3 AND n > 10 THEN 1 ELSE 0 END, k DESC, content_id) AS INTEGER) AS rank,
         content_id, score
  FROM k QUALIFY rank <= 10
),
popular AS (
  SELECT CAST(row_number() OVER (ORDER BY view_count DESC NULLS FIRST, content_id) AS INTEGER) AS rank, content_id
  FROM pub QUALIFY rank <= 10
)
SELECT * FROM feed
UNION ALL
SELECT prof.user_id, popular.rank, popular.content_id, CAST(NULL AS DOUBLE)
FROM prof CROSS JOIN popular WHERE prof.user_id NOT IN (SELECT user_id FROM s)
"""


def score_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed score terms for every (user, published article) pair with interactions."""
    users, contents, interactions = tables(spark, base_dir, "users", "contents", "interactions")
    return rec.score_candidates(users, contents, interactions, AS_OF)


def personalized_feed_rows(spark: SparkSession, base_dir: str, limit: int = 10,
                           seed: int | None = None) -> DataFrame:
    users, contents, interactions = tables(spark, base_dir, "users", "contents", "interactions")
    return rec.personalized_feed(users, contents, interactions, AS_OF, limit=limit, seed=seed)


def personalized_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten unseen, diversified articles for every user; the feed table is stored and read back."""
    return materialize(personalized_feed_rows(spark, base_dir), "feed")


def noisy_personalized_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The personalised feed with seeded score noise within +-0.1."""
    return personalized_feed_rows(spark, base_dir, seed=42)


def feed_with_noise_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every article that the random noise can bring into a user's feed, and whether it is there in any case."""
    users, contents, interactions = tables(spark, base_dir, "users", "contents", "interactions")
    return rec.feed_noise_bounds(users, contents, interactions, AS_OF)


def annotated_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows flagged with whether the user already likes or favorited the article."""
    (interactions,) = tables(spark, base_dir, "interactions")
    feed = personalized_feed_rows(spark, base_dir)
    flags = (interactions.filter(F.col("interaction_type").isin("like", "favorite"))
             .groupBy("user_id", "content_id")
             .agg(F.bool_or(F.col("interaction_type") == "like").alias("is_liked"),
                  F.bool_or(F.col("interaction_type") == "favorite").alias("is_saved")))
    return feed.join(flags, ["user_id", "content_id"], "left").select(
        "user_id", "rank", "content_id",
        F.coalesce("is_liked", F.lit(False)).alias("is_liked"),
        F.coalesce("is_saved", F.lit(False)).alias("is_saved"))


def feed_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: feed size, featured items in it, liked published articles, catalogue categories."""
    contents, interactions = tables(spark, base_dir, "contents", "interactions")
    feed = personalized_feed_rows(spark, base_dir)
    pub = contents.filter(F.col("is_published"))
    sizes = (feed.join(contents.select("content_id", "is_featured"), "content_id", "left")
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("feed_size"),
                                     F.count_if(F.coalesce("is_featured", F.lit(False))).alias("featured_in_feed")))
    liked = (interactions.filter(F.col("interaction_type") == "like").select("user_id", "content_id")
             .join(pub.select("content_id"), "content_id", "left_semi")
             .groupBy("user_id").agg(F.countDistinct("content_id").alias("liked_published")))
    n_cat = pub.select(F.countDistinct("category")).first()[0]
    return sizes.join(liked, "user_id", "left").select(
        "user_id", "feed_size", "featured_in_feed",
        F.coalesce("liked_published", F.lit(0)).cast("long").alias("liked_published"),
        F.lit(n_cat).cast("long").alias("category_count"))


# The feed is replayed as of this date, and judged by what users read from then to the evaluation time.
BACKTEST_FROM = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def feed_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many articles of a past personalised feed each user went on to read."""
    users, contents, interactions = tables(spark, base_dir, "users", "contents", "interactions")
    return rec.feed_backtest(users, contents, interactions, BACKTEST_FROM, AS_OF)


FEED_BACKTEST_SQL = f"""
WITH feed AS (
  WITH contents AS (SELECT * FROM main.contents WHERE created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
  interactions AS (SELECT * FROM main.interactions WHERE created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00')
  SELECT * FROM ({PERSONALIZED_FEED_SQL.replace("2026-03-02", "2026-01-30").replace("2026-04-01", "2026-03-01")})
),
read AS (
  SELECT user_id, content_id FROM interactions GROUP BY user_id, content_id
  HAVING count(*) FILTER (created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00') = 0
     AND count(*) FILTER (interaction_type <> 'dislike' AND created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
                          AND created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00') > 0
),
f AS (
  SELECT feed.user_id, count(*) AS recommended, count(read.content_id) AS hits,
         min(feed.rank) FILTER (read.content_id IS NOT NULL) AS first_hit_rank
  FROM feed LEFT JOIN read ON read.user_id = feed.user_id AND read.content_id = feed.content_id GROUP BY feed.user_id
)
SELECT u.user_id, coalesce(f.recommended, 0) AS recommended,
       (SELECT count(*) FROM read WHERE read.user_id = u.user_id) AS read, coalesce(f.hits, 0) AS hits, f.first_hit_rank
FROM users u LEFT JOIN f ON f.user_id = u.user_id
"""


# The learned feed knows the interactions before this time; later ones measure it.
LEARNED_UNTIL = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def learned_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten untouched articles per user from a collaborative model; its hits on later interactions are stored beside it."""
    users, contents, interactions = tables(spark, base_dir, "users", "contents", "interactions")
    weights = interaction_weights(interactions.filter(F.col("created_at") < as_of_literal(LEARNED_UNTIL)))
    feed = materialize(learned_recommendations(users, contents, weights), "learned-feed")
    later = interactions.filter(F.col("created_at") >= as_of_literal(LEARNED_UNTIL))
    materialize(measure_hits(feed, contents, weights, later), "learned-feed-hits")
    return feed


ANNOTATED_FEED_SQL = f"""
WITH feed AS ({PERSONALIZED_FEED_SQL})
SELECT f.user_id, f.rank, f.content_id,
       coalesce(bool_or(i.interaction_type = 'like'), false) AS is_liked,
       coalesce(bool_or(i.interaction_type = 'favorite'), false) AS is_saved
FROM feed f LEFT JOIN interactions i ON i.user_id = f.user_id AND i.content_id = f.content_id
GROUP BY f.user_id, f.rank, f.content_id
"""

FEED_SUMMARY_SQL = f"""
WITH feed AS ({PERSONALIZED_FEED_SQL}),
lp AS (
  SELECT i.user_id, count(DISTINCT i.content_id) AS n FROM interactions i JOIN contents c USING (content_id)
  WHERE i.interaction_type = 'like' AND c.is_published GROUP BY i.user_id
)
SELECT f.user_id, count(*) AS feed_size, count(*) FILTER (WHERE coalesce(c.is_featured, false)) AS featured_in_feed,
       coalesce(any_value(lp.n), 0) AS liked_published,
       (SELECT count(DISTINCT category) FROM contents WHERE is_published) AS category_count
FROM feed f LEFT JOIN contents c USING (content_id) LEFT JOIN lp USING (user_id)
GROUP BY f.user_id
"""
