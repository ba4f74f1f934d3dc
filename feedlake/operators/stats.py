"""Platform, category and article statistics.

All are partial-then-final aggregates; several counts over different tables
are computed in one pass over a tagged union instead of separate jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import INTERACTION_TYPES, decode_json_list, engagement_score
from feedlake.operators.ranking import rank_within, top_k

PLATFORM_COLUMNS = ["total_users", "active_users", "admin_users", "total_contents", "published_contents",
                    "featured_contents", "total_interactions", "total_likes", "total_views"]


def _tagged(users: DataFrame, contents: DataFrame, interactions: DataFrame) -> DataFrame:
    """One narrow row per input row: which table, two flags and the interaction type."""
    u = users.select(F.lit("u").alias("t"), F.col("is_active").alias("f1"), F.col("is_admin").alias("f2"),
                     F.lit(None).cast("string").alias("it"))
    c = contents.select(F.lit("c").alias("t"), F.col("is_published").alias("f1"), F.col("is_featured").alias("f2"),
                        F.lit(None).cast("string").alias("it"))
    i = interactions.select(F.lit("i").alias("t"), F.lit(None).cast("boolean").alias("f1"),
                            F.lit(None).cast("boolean").alias("f2"), F.col("interaction_type").alias("it"))
    return u.unionByName(c).unionByName(i)


def platform_stats(users: DataFrame, contents: DataFrame, interactions: DataFrame) -> DataFrame:
    """Nine platform-wide counts in one row (null flags do not count)."""
    t, f1, f2, it = F.col("t"), F.coalesce(F.col("f1"), F.lit(False)), F.coalesce(F.col("f2"), F.lit(False)), F.col("it")
    return _tagged(users, contents, interactions).agg(
        F.count_if(t == "u").alias("total_users"),
        F.count_if((t == "u") & f1).alias("active_users"),
        F.count_if((t == "u") & f2).alias("admin_users"),
        F.count_if(t == "c").alias("total_contents"),
        F.count_if((t == "c") & f1).alias("published_contents"),
        F.count_if((t == "c") & f2).alias("featured_contents"),
        F.count_if(t == "i").alias("total_interactions"),
        F.count_if((t == "i") & (it == "like")).alias("total_likes"),
        F.count_if((t == "i") & (it == "view")).alias("total_views"))


def recommender_stats(users: DataFrame, contents: DataFrame, interactions: DataFrame) -> DataFrame:
    """Users, published articles, interactions and a zero-filled count per interaction type."""
    t, f1, it = F.col("t"), F.coalesce(F.col("f1"), F.lit(False)), F.col("it")
    return _tagged(users, contents, interactions).agg(
        F.count_if(t == "u").alias("total_users"),
        F.count_if((t == "c") & f1).alias("published_contents"),
        F.count_if(t == "i").alias("total_interactions"),
        *[F.count_if((t == "i") & (it == x)).alias(x) for x in INTERACTION_TYPES])


def category_counts(contents: DataFrame) -> DataFrame:
    """Published articles per category (exact strings)."""
    return contents.filter(F.col("is_published")).groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def category_stats(contents: DataFrame) -> DataFrame:
    """Published count and total stored views per category; an all-null sum is 0."""
    return contents.filter(F.col("is_published")).groupBy("category").agg(
        F.count(F.lit(1)).alias("count"), F.coalesce(F.sum("view_count"), F.lit(0)).cast("long").alias("total_views"))


def category_share(contents: DataFrame) -> DataFrame:
    """Published count of each category over all articles, as a whole percentage rounded half up."""
    per_cat = contents.groupBy("category").agg(
        F.count_if(F.col("is_published")).alias("published"), F.count(F.lit(1)).alias("rows"))
    total = contents.count()
    return per_cat.filter(F.col("published") > 0).select(
        "category", F.floor((F.col("published") * 200 + F.lit(total)) / F.lit(2 * total)).cast("long").alias(
            "share_pct"))


def top_categories(contents: DataFrame, limit: int = 10) -> DataFrame:
    """Categories ranked by total views over published articles."""
    stats = category_stats(contents)
    return top_k(stats, [F.col("total_views").desc(), F.col("category").asc()], limit).select(
        F.col("rank").cast("int"), "category", F.col("count").alias("article_count"), "total_views")


def type_counts(interactions: DataFrame, key: str) -> DataFrame:
    """Zero-filled counts per interaction type and overall, per ``key``."""
    t = F.col("interaction_type")
    return interactions.groupBy(key).agg(
        *[F.count_if(t == x).alias(x) for x in INTERACTION_TYPES],
        F.count(F.lit(1)).alias("total_interactions"))


def content_stats(contents: DataFrame, interactions: DataFrame, as_of) -> DataFrame:
    """Per article: stored counters, engagement and zero-filled interaction counts by type."""
    counts = type_counts(interactions, "content_id")
    cols = INTERACTION_TYPES + ["total_interactions"]
    return (contents.select("content_id", "view_count", "like_count",
                            engagement_score("view_count", "like_count", "created_at", as_of).alias("engagement"))
            .join(counts, "content_id", "left")
            .select("content_id", "view_count", "like_count", "engagement",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]))


def user_interaction_counts(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Interactions per user, overall and likes only; 0 when none."""
    counts = interactions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        F.count_if(F.col("interaction_type") == "like").alias("like_count"))
    return users.select("user_id").join(counts, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("interaction_count", "like_count")])


def tag_vocabulary(contents: DataFrame) -> DataFrame:
    """Sorted distinct tags of the published catalogue, numbered from 1 in code-point order."""
    tags = (contents.filter(F.col("is_published"))
            .select(F.explode(decode_json_list("tags")).alias("tag")).distinct())
    return rank_within(tags, [], [F.col("tag").asc()], "position").select("position", "tag")


def admin_dashboard(users: DataFrame, contents: DataFrame, interactions: DataFrame) -> DataFrame:
    """Platform counts, the top five viewed articles and per-category figures as one long table."""
    platform = platform_stats(users, contents, interactions)
    stack = "stack({n}, {pairs}) as (metric, value)".format(
        n=len(PLATFORM_COLUMNS), pairs=", ".join(f"'{c}', cast({c} as bigint)" for c in PLATFORM_COLUMNS))
    plat = platform.selectExpr(stack).select(
        F.lit("platform").alias("section"), F.lit("all").alias("item"), "metric", "value")
    pub = contents.filter(F.col("is_published")).select("content_id", "view_count")
    top5 = top_k(pub, [F.col("view_count").desc_nulls_first(), F.col("content_id").asc()], 5)
    top = top5.selectExpr("cast(content_id as string) as item",
                          "stack(2, 'rank', cast(rank as bigint), 'view_count', view_count) as (metric, value)"
                          ).select(F.lit("top_viewed").alias("section"), "item", "metric", "value")
    cats = category_stats(contents).join(category_share(contents), "category").selectExpr(
        "category as item",
        "stack(3, 'published', `count`, 'views', total_views, 'share_pct', share_pct) as (metric, value)"
    ).select(F.lit("category").alias("section"), "item", "metric", "value")
    return plat.unionByName(top).unionByName(cats)
