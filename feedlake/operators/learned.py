"""Recommendations of a model learned from interactions: matrix factorisation by alternating least squares."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.ranking import rank_within, top_k, top_k_per
from feedlake.session import checkpoint_root

# What an interaction says about a user's interest.
LEARNING_WEIGHTS = {"view": 1.0, "like": 3.0, "favorite": 3.0, "bookmark": 2.5, "share": 4.0, "dislike": -2.0}


def interaction_weights(interactions: DataFrame) -> DataFrame:
    """(user_id, content_id, weight): the summed weights of a user's interactions with an article."""
    table = F.create_map(*[F.lit(x) for pair in LEARNING_WEIGHTS.items() for x in pair])
    return (interactions.filter(F.col("interaction_type").isin(list(LEARNING_WEIGHTS)))
            .groupBy("user_id", "content_id").agg(F.sum(table[F.col("interaction_type")]).alias("weight")))


def _numbered(df: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct values of ``key``, numbered from 1: the model takes 32-bit ids only."""
    return rank_within(df.select(key).distinct(), None, [F.col(key).asc()], name).withColumn(name, F.col(name).cast("int"))


def learned_recommendations(users: DataFrame, contents: DataFrame, weights: DataFrame, limit: int = 10, rank: int = 16,
                            iterations: int = 10, seed: int = 7) -> DataFrame:
    """The ``limit`` published articles of highest predicted interest that each user hasn't touched.

    ``weights`` is the training data.  The model learns from published articles
    only, so all that it ranks may be recommended.  Users who touched nothing but
    drafts are unknown to it: they get the most touched articles, prediction 0.

    The model returns a fixed number of articles per call.  Users are therefore
    asked for in tiers by how many articles they have touched, each with enough
    room to pass over those.
    """
    checkpoint_root(weights.sparkSession)
    known = weights.join(users.select("user_id"), "user_id", "left_semi").select("user_id").distinct()
    train = weights.join(contents.filter(F.col("is_published")).select("content_id"), "content_id", "left_semi").checkpoint()
    if train.isEmpty():
        return known.limit(0).select("user_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("content_id"),
                                     F.lit(0.0).alias("score"))
    user_ids, item_ids = _numbered(train, "user_id", "_u"), _numbered(train, "content_id", "_i")
    model = ALS(userCol="_u", itemCol="_i", ratingCol="weight", implicitPrefs=True, rank=rank, maxIter=iterations,
                regParam=0.1, alpha=2.0, seed=seed).fit(
        train.join(user_ids, "user_id").join(item_ids, "content_id").select("_u", "_i", F.col("weight").cast("float")))

    touched = (train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).join(known, "user_id", "left_semi")
               .join(user_ids, "user_id").select("_u", "_n").checkpoint())
    most = touched.agg(F.max("_n")).first()[0] or 0
    tiers, low, high = [], 0, 16
    while low < most:
        tier = touched.filter((F.col("_n") > low) & (F.col("_n") <= high))
        tiers.append(model.recommendForUserSubset(tier, limit + min(high, most)))
        low, high = high, high * 8
    if tiers:
        ranked = (reduce(DataFrame.unionByName, tiers).select("_u", F.explode("recommendations").alias("_r"))
                  .select("_u", "_r._i", F.col("_r.rating").cast("double").alias("score"))
                  .join(user_ids, "_u").join(item_ids, "_i").select("user_id", "content_id", "score")
                  .join(train, ["user_id", "content_id"], "left_anti"))
        feed = top_k_per(ranked, "user_id", [F.col("score").desc(), F.col("content_id").asc()], limit)
    else:
        feed = known.limit(0).select("user_id", F.lit(0).cast("long").alias("content_id"), F.lit(0.0).alias("score"),
                                     F.lit(1).alias("rank"))
    # At most ``limit`` rows: the same list for every user that the model doesn't know.
    popular = top_k(train.groupBy("content_id").agg(F.count(F.lit(1)).alias("_n")),
                    [F.col("_n").desc(), F.col("content_id").asc()], limit).select("rank", "content_id")
    unknown = known.join(train, "user_id", "left_anti").crossJoin(F.broadcast(popular)).withColumn("score", F.lit(0.0))
    return feed.unionByName(unknown.select(*feed.columns)).select("user_id", F.col("rank").cast("int"), "content_id", "score")


def measure_hits(feed: DataFrame, contents: DataFrame, weights: DataFrame, later: DataFrame) -> DataFrame:
    """One row: recommended articles that their users went on to touch, and as many as chance would give.

    By chance, each user's articles are drawn at random from all published
    articles of the training data that the user hadn't touched.  Later dislikes don't count.
    """
    pair = ["user_id", "content_id"]
    choice = weights.join(contents.filter(F.col("is_published")).select("content_id"), "content_id", "left_semi")
    n_items = choice.select(F.countDistinct("content_id")).first()[0]
    taken = choice.groupBy("user_id").agg(F.count(F.lit(1)).alias("_taken"))
    wanted = (later.filter(F.col("interaction_type") != "dislike").select(*pair).distinct()
              .join(choice.select("content_id").distinct(), "content_id", "left_semi").join(weights, pair, "left_anti"))
    per_user = (feed.select(*pair, F.lit(1).alias("_fed"))
                .join(wanted.withColumn("_wanted", F.lit(1)), pair, "full").groupBy("user_id")
                .agg(F.count("_fed").alias("_fed"), F.count("_wanted").alias("_wanted"),
                     F.count_if(F.col("_fed").isNotNull() & F.col("_wanted").isNotNull()).alias("_hits"))
                .join(taken, "user_id", "left"))
    free = F.lit(n_items) - F.coalesce("_taken", F.lit(0))
    return per_user.agg(F.sum("_fed").alias("recommended"), F.sum("_hits").alias("hits"),
                        F.sum(F.when(free > 0, F.col("_fed") * F.col("_wanted") / free)).alias("expected_by_chance"))
