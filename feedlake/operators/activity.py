"""Per-user and per-article activity views: histories, saved lists, audits and status flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.ranking import page_columns, rank_within, top_k_per


def newest_first() -> list:
    """Newest interaction first (nulls first), ties by id."""
    return [F.col("created_at").desc_nulls_first(), F.col("interaction_id").asc()]


def _published_ids(contents: DataFrame) -> DataFrame:
    return contents.filter(F.col("is_published")).select("content_id")


def user_activity(interactions: DataFrame, contents: DataFrame, type_: str | None = None) -> DataFrame:
    """Every user's interactions (optionally of one type) newest first, with the article's title and category."""
    if type_ is not None:
        interactions = interactions.filter(F.col("interaction_type") == type_)
    ranked = rank_within(interactions.select("user_id", "interaction_id", "content_id", "interaction_type",
                                             "created_at"), ["user_id"], newest_first())
    return ranked.join(contents.select("content_id", "title", "category"), "content_id", "left").select(
        "user_id", "rank", "interaction_id", "content_id", "interaction_type", "created_at", "title", "category")


def interaction_audit(interactions: DataFrame, users: DataFrame, contents: DataFrame,
                      per_page: int = 50, type_: str | None = None) -> DataFrame:
    """All interactions (optionally of one type) newest first, paged, with user and article details."""
    per_page = max(1, min(200, per_page))
    if type_ is not None:
        interactions = interactions.filter(F.col("interaction_type") == type_)
    ranked = rank_within(interactions.select("interaction_id", "user_id", "content_id", "interaction_type",
                                             "created_at"), [], newest_first())
    return (ranked
            .join(users.select("user_id", F.col("name").alias("user_name"), F.col("is_admin").alias("user_is_admin")),
                  "user_id", "left")
            .join(contents.select("content_id", "title", "category"), "content_id", "left")
            .select("rank", page_columns("rank", per_page).alias("page"), "interaction_id", "user_id", "content_id",
                    "interaction_type", "user_name", "user_is_admin", "title", "category"))


def liked_contents(interactions: DataFrame, contents: DataFrame) -> DataFrame:
    """Published articles each user likes."""
    likes = interactions.filter(F.col("interaction_type") == "like").select("user_id", "content_id")
    return likes.join(_published_ids(contents), "content_id", "left_semi").select("user_id", "content_id").distinct()


def bookmarked_contents(interactions: DataFrame, contents: DataFrame, per_page: int = 20) -> DataFrame:
    """Saved published articles (bookmark or favorite, once each), newest save first, paged."""
    saves = (interactions.filter(F.col("interaction_type").isin("bookmark", "favorite"))
             .join(_published_ids(contents), "content_id", "left_semi")
             .groupBy("user_id", "content_id").agg(F.max("created_at").alias("saved_at")))
    ranked = rank_within(saves, ["user_id"], [F.col("saved_at").desc_nulls_first(), F.col("content_id").asc()])
    totals = saves.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return ranked.join(totals, "user_id").select(
        "user_id", "rank", "content_id", page_columns("rank", per_page).alias("page"), "total")


def reading_history(interactions: DataFrame, contents: DataFrame, per_page: int = 20) -> DataFrame:
    """Views newest first, paged before drafts and missing articles are dropped."""
    views = interactions.filter(F.col("interaction_type") == "view").select(
        "user_id", "interaction_id", "content_id", "created_at")
    ranked = rank_within(views, ["user_id"], newest_first())
    totals = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return (ranked.join(_published_ids(contents), "content_id", "left_semi").join(totals, "user_id")
            .select("user_id", "rank", page_columns("rank", per_page).alias("page"), "content_id", "total"))


def interacted_contents(interactions: DataFrame, contents: DataFrame) -> DataFrame:
    """Articles each user viewed or liked, drafts included, with which kinds exist."""
    return (interactions.filter(F.col("interaction_type").isin("view", "like"))
            .join(contents.select("content_id"), "content_id", "left_semi")
            .groupBy("user_id", "content_id")
            .agg(F.bool_or(F.col("interaction_type") == "view").alias("viewed"),
                 F.bool_or(F.col("interaction_type") == "like").alias("liked")))


# History page modes: the interaction types each shows ("all" is every type).
HISTORY_MODES = {"liked": ["like"], "viewed": ["view"], "favorite": ["favorite"], "all": None}


def history_contents(interactions: DataFrame, contents: DataFrame, mode: str = "all") -> DataFrame:
    """Per user, the distinct articles of the history page; in mode "all" liked ones come first."""
    kinds = HISTORY_MODES[mode]
    if kinds is not None:
        interactions = interactions.filter(F.col("interaction_type").isin(kinds))
    per_item = (interactions.join(contents.select("content_id"), "content_id", "left_semi")
                .groupBy("user_id", "content_id")
                .agg(F.bool_or(F.col("interaction_type") == "like").alias("liked"),
                     F.max("created_at").alias("latest")))
    ranked = rank_within(per_item, ["user_id"], [F.col("liked").desc(), F.col("latest").desc_nulls_first(),
                                                 F.col("content_id").asc()])
    return ranked.select("user_id", "rank", "content_id", "liked")


def history_stats(users: DataFrame, interactions: DataFrame, contents: DataFrame) -> DataFrame:
    """Per user: views, liked published articles and favorites."""
    pub_likes = (interactions.filter(F.col("interaction_type") == "like")
                 .join(_published_ids(contents), "content_id", "left_semi")
                 .groupBy("user_id").agg(F.countDistinct("content_id").alias("liked_published")))
    counts = (interactions.filter(F.col("interaction_type").isin("view", "favorite"))
              .groupBy("user_id").agg(F.count_if(F.col("interaction_type") == "view").alias("views"),
                                      F.count_if(F.col("interaction_type") == "favorite").alias("favorites")))
    return (users.select("user_id").join(counts, "user_id", "left").join(pub_likes, "user_id", "left")
            .select("user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("views", "liked_published", "favorites")]))


def recent_user_interactions(interactions: DataFrame, limit: int = 10, type_: str | None = None) -> DataFrame:
    """Each user's latest interactions (optionally of one type)."""
    i = interactions if type_ is None else interactions.filter(F.col("interaction_type") == type_)
    return top_k_per(i, "user_id", newest_first(), limit).select(
        "user_id", F.col("rank").cast("int"), "interaction_id", "content_id", "interaction_type", "created_at")


def recent_content_interactions(interactions: DataFrame, contents: DataFrame, limit: int = 10) -> DataFrame:
    """Each published article's latest interactions, without the user."""
    limit = max(1, min(100, limit))
    i = interactions.join(_published_ids(contents), "content_id", "left_semi")
    return top_k_per(i, "content_id", newest_first(), limit).select(
        "content_id", F.col("rank").cast("int"), "interaction_id", "interaction_type", "rating", "duration",
        "created_at")


def unseen_contents(candidates: DataFrame, interactions: DataFrame) -> DataFrame:
    """(user, article) candidates the user has no interaction of any type with, dislikes included."""
    seen = interactions.select("user_id", "content_id").distinct()
    return candidates.join(seen, ["user_id", "content_id"], "left_anti")


def user_content_status(interactions: DataFrame, contents: DataFrame) -> DataFrame:
    """Per (user, published article) touched: liked, saved, viewed, read time and last rating."""
    t = F.col("interaction_type")
    rated = F.col("rating").isNotNull() & (F.col("rating") != 0)
    return (interactions.join(_published_ids(contents), "content_id", "left_semi")
            .groupBy("user_id", "content_id")
            .agg(F.bool_or(t == "like").alias("liked"),
                 F.bool_or(t.isin("bookmark", "favorite")).alias("bookmarked"),
                 F.bool_or(t == "view").alias("viewed"),
                 F.bool_or((t == "view") & F.col("duration").isNotNull() & (F.col("duration") != 0)).alias(
                     "has_duration"),
                 F.max_by(F.when(rated, F.col("rating")), F.when(rated, F.col("interaction_id"))).alias(
                     "last_rating")))
