"""Recommenders over whole tables: trending, popularity, profiles and the personalised feed.

Each operator answers for every user or article at once.  ``as_of`` replaces
the wall clock so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import (
    age_days,
    as_of_literal,
    decode_json_list,
    engagement_score,
    quantize,
)
from feedlake.operators.ranking import diversify, rank_within, top_k, top_k_per
from feedlake.operators.similarity import join_on_hot_key
from feedlake.session import checkpoint_root

# Interaction weights of the three rankers; types not listed are ignored.
TRENDING_WEIGHTS = {"view": 1.0, "like": 3.0, "favorite": 3.0, "share": 4.0}
IMPLICIT_WEIGHTS = {"view": 1.0, "like": 3.0, "favorite": 3.0, "bookmark": 2.5}
PROFILE_WEIGHTS = {"view": 1.0, "like": 3.0, "favorite": 3.0}

# Score terms of the personalised feed.
PREFERENCE_POINTS = 2.0
ENGAGEMENT_FACTOR = 0.1
RECENCY_POINTS = 0.5
RECENCY_DAYS = 30.0
DIFFICULTY_POINTS = 0.3
FEATURED_POINTS = 0.5
NOISE_SPAN = 0.1

# Stands for the missing score of an article without a date while the feed is ranked.
UNDATED = -1e9

# Lookup tables of the feed up to this many rows are broadcast; larger ones are joined by shuffle.
MAX_BROADCAST_ROWS = 200_000


def _weight(weights: dict) -> F.Column:
    expr = None
    for t, w in weights.items():
        expr = F.when(F.col("interaction_type") == t, F.lit(w)) if expr is None else expr.when(
            F.col("interaction_type") == t, F.lit(w))
    return expr


def _recent(interactions: DataFrame, as_of, days: int, weights: dict) -> DataFrame:
    """Weighted interactions created at or after ``as_of - days`` (no upper bound)."""
    cutoff = as_of_literal(as_of) - F.make_dt_interval(F.lit(days))
    return (interactions
            .filter(F.col("interaction_type").isin(list(weights)))
            .filter(F.col("created_at") >= cutoff)
            .withColumn("weight", _weight(weights)))


def trending(interactions: DataFrame, contents: DataFrame, as_of, days: int = 7, limit: int = 10) -> DataFrame:
    """Articles with the most weighted interactions in the last ``days`` days, drafts included.

    ``days`` is clamped to 1..30.  Articles missing from the catalogue are
    dropped after ranking, without renumbering.
    """
    days = max(1, min(30, int(days)))
    scored = (_recent(interactions, as_of, days, TRENDING_WEIGHTS)
              .groupBy("content_id").agg(F.sum("weight").alias("score")))
    ranked = top_k(scored, [F.col("score").desc(), F.col("content_id").asc()], limit)
    return (ranked.join(contents.select("content_id", "title", "category"), "content_id")
            .select(F.col("rank").cast("int"), "content_id", "score", "title", "category"))


def with_base_score(contents: DataFrame, as_of) -> DataFrame:
    """Adds the article-only score terms: engagement, recency and featured parts."""
    age = age_days("created_at", as_of).cast("double")
    return (contents
            .withColumn("engagement", engagement_score("view_count", "like_count", "created_at", as_of))
            .withColumn("engagement_part", F.lit(ENGAGEMENT_FACTOR) * F.col("engagement"))
            .withColumn("recency_part", F.lit(RECENCY_POINTS) * F.greatest(
                F.lit(0.0), F.lit(1.0) - age / F.lit(RECENCY_DAYS)))
            .withColumn("featured_part", F.when(F.col("is_featured"), F.lit(FEATURED_POINTS)).otherwise(0.0)))


def popular_by_engagement(contents: DataFrame, as_of, limit: int = 10) -> DataFrame:
    """Published articles by engagement: overall (scope 'all') and within each category."""
    pub = (contents.filter(F.col("is_published"))
           .select("content_id", "category",
                   engagement_score("view_count", "like_count", "created_at", as_of).alias("engagement"))
           .withColumn("_q", quantize("engagement")))
    order = [F.col("_q").desc_nulls_last(), F.col("content_id").asc()]
    overall = top_k(pub, order, limit).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("category"), "rank", "content_id", "engagement")
    per_cat = top_k_per(pub, "category", order, limit).select(
        F.lit("category").alias("scope"), "category", "rank", "content_id", "engagement")
    return overall.unionByName(per_cat).withColumn("rank", F.col("rank").cast("int"))


def category_recommendations(contents: DataFrame, as_of, limit: int = 10) -> DataFrame:
    """Top published articles per category under the recent, popular and engagement orders."""
    pub = (contents.filter(F.col("is_published"))
           .select("content_id", "category", "created_at", "view_count",
                   quantize(engagement_score("view_count", "like_count", "created_at", as_of)).alias("_q")))
    orders = {
        "recent": F.col("created_at").desc_nulls_first(),
        "popular": F.col("view_count").desc_nulls_first(),
        "engagement": F.col("_q").desc_nulls_first(),
    }
    parts = [top_k_per(pub, "category", [o, F.col("content_id").asc()], limit)
             .select("category", F.lit(name).alias("sort_by"), F.col("rank").cast("int"), "content_id")
             for name, o in orders.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def implicit_categories(interactions: DataFrame, contents: DataFrame, as_of, days: int = 30,
                        top: int = 3) -> DataFrame:
    """Each user's ``top`` heaviest categories over recent weighted interactions (drafts count)."""
    w = (_recent(interactions, as_of, days, IMPLICIT_WEIGHTS)
         .select("user_id", "content_id", "weight")
         .join(contents.select("content_id", "category"), "content_id")
         .groupBy("user_id", "category").agg(F.sum("weight").alias("weight")))
    return top_k_per(w, "user_id", [F.col("weight").desc(), F.col("category").asc()], top).select(
        "user_id", F.col("rank").cast("int"), "category", "weight")


def interest_profile(interactions: DataFrame, contents: DataFrame, as_of, days: int = 30,
                     top_categories: int = 5, top_tags: int = 10) -> DataFrame:
    """Every category and tag score per user from recent interactions, with the top ones marked.

    A tag repeated within one article counts each time.  Rows per user are
    bounded by the category and tag vocabulary, not by the user's activity.
    """
    joined = (_recent(interactions, as_of, days, PROFILE_WEIGHTS)
              .select("user_id", "content_id", "weight")
              .join(contents.select("content_id", "category", "tags"), "content_id"))
    cats = joined.select("user_id", F.lit("category").alias("kind"), F.col("category").alias("token"), "weight")
    tags = joined.select("user_id", F.lit("tag").alias("kind"),
                         F.explode(decode_json_list("tags")).alias("token"), "weight")
    scores = cats.unionByName(tags).groupBy("user_id", "kind", "token").agg(F.sum("weight").alias("score"))
    w = Window.partitionBy("user_id", "kind").orderBy(F.col("score").desc(), F.col("token").asc())
    pos = F.row_number().over(w)
    is_top = F.when(F.col("kind") == "category", pos <= top_categories).otherwise(pos <= top_tags)
    return scores.withColumn("is_top", is_top)


def preferred_difficulty(interactions: DataFrame, contents: DataFrame, first_likes: int = 20) -> DataFrame:
    """Commonest difficulty among each liking user's first likes (lowest interaction ids).

    Likes of missing articles or without a level use a slot but contribute
    nothing; ties go to the level contributed first.  Null when nothing was
    contributed.
    """
    likes = interactions.filter(F.col("interaction_type") == "like").select(
        "user_id", "interaction_id", "content_id")
    first = top_k_per(likes, "user_id", [F.col("interaction_id").asc()], first_likes, "_slot")
    levels = (first.join(contents.select("content_id", "difficulty_level"), "content_id", "left")
              .filter(F.col("difficulty_level").isNotNull())
              .groupBy("user_id", "difficulty_level")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("interaction_id").alias("_first")))
    best = top_k_per(levels, "user_id", [F.col("_n").desc(), F.col("_first").asc()], 1, "_r").select(
        "user_id", "difficulty_level")
    likers = first.select("user_id").distinct()
    return likers.join(best, "user_id", "left")


def merged_preferences(users: DataFrame, implicit: DataFrame) -> DataFrame:
    """Set union of stated preferences and implicit categories, one row per user."""
    stated = users.select("user_id", decode_json_list("preferences").alias("stated"))
    extra = implicit.groupBy("user_id").agg(F.collect_list("category").alias("implicit"))
    return (stated.join(extra, "user_id", "left")
            .select("user_id", F.array_distinct(F.concat(
                "stated", F.coalesce("implicit", F.array().cast("array<string>")))).alias("prefs")))


def feed_profiles(users: DataFrame, contents: DataFrame, interactions: DataFrame, as_of) -> DataFrame:
    """Per user: preference set (stated plus implicit categories) and preferred difficulty."""
    prefs = merged_preferences(users, implicit_categories(interactions, contents, as_of))
    level = preferred_difficulty(interactions, contents).withColumnRenamed("difficulty_level", "pref_difficulty")
    return prefs.join(level, "user_id", "left")


def _personal_terms(df: DataFrame, seed: int | None = None) -> DataFrame:
    """Score of (profile, article) rows: the sum of its five terms (and optional noise)."""
    matches = F.size(F.array_intersect("prefs", F.concat(F.array("category"), F.col("tags"))))
    out = (df.withColumn("pref_matches", matches.cast("int"))
           .withColumn("difficulty_part", F.when(
               F.col("difficulty_level") == F.col("pref_difficulty"), F.lit(DIFFICULTY_POINTS)).otherwise(0.0)))
    score = (F.lit(PREFERENCE_POINTS) * F.col("pref_matches") + F.col("engagement_part")
             + F.col("recency_part") + F.col("difficulty_part") + F.col("featured_part"))
    if seed is not None:
        score = score + noise(seed)
    return out.withColumn("score", score)


def noise(seed: int) -> F.Column:
    """Deterministic noise within +-0.1, hashed from (seed, user, article)."""
    h = F.abs(F.xxhash64(F.lit(int(seed)), F.col("user_id"), F.col("content_id")) % F.lit(2_000_001))
    return (h.cast("double") / F.lit(1_000_000.0) - F.lit(1.0)) * F.lit(NOISE_SPAN)


def score_candidates(users: DataFrame, contents: DataFrame, interactions: DataFrame, as_of) -> DataFrame:
    """The feed score broken into its terms for every (user, published article) pair with interactions."""
    profiles = feed_profiles(users, contents, interactions, as_of)
    pub = with_base_score(
        contents.filter(F.col("is_published")).withColumn("tags", decode_json_list("tags")), as_of).select(
        "content_id", "category", "tags", "difficulty_level", "engagement_part", "recency_part", "featured_part")
    pairs = interactions.select("user_id", "content_id").distinct()
    rows = pairs.join(profiles, "user_id").join(pub, "content_id")
    return _personal_terms(rows).select(
        "user_id", "content_id", "pref_matches", "engagement_part", "recency_part", "difficulty_part",
        "featured_part", "score")


def top_viewed(contents: DataFrame, limit: int = 10) -> DataFrame:
    """Published articles by stored view counter (nulls first), ties by id."""
    pub = contents.filter(F.col("is_published")).select("content_id", "view_count")
    return top_k(pub, [F.col("view_count").desc_nulls_first(), F.col("content_id").asc()], limit).select(
        F.col("rank").cast("int"), "content_id", "view_count")


def _categories(pub: DataFrame, cap: int, slack: float) -> DataFrame:
    """One row per category, numbered by ``place`` from the one with the best article down.

    ``cat_n`` counts its articles, ``capped`` at most ``cap`` of them, ``levels`` its
    difficulty levels.  ``reach`` is the last place whose best article comes within
    ``slack`` of this category's.
    """
    best = (pub.groupBy("category").agg(F.count(F.lit(1)).alias("cat_n"), F.max(quantize("base")).alias("best"),
                                        F.countDistinct("difficulty_level").alias("levels"))
            .withColumn("capped", F.least(F.lit(cap), F.col("cat_n"))))
    near = Window.orderBy(F.col("best").desc()).rangeBetween(Window.unboundedPreceding, int(round(slack * 1e6)) + 2)
    return best.select("category", "cat_n", "capped", "levels",
                       F.row_number().over(Window.orderBy(F.col("best").desc(), "category")).alias("place"),
                       F.count(F.lit(1)).over(near).alias("reach"))


def _feed_candidates(users: DataFrame, contents: DataFrame, interactions: DataFrame, as_of, limit: int,
                     noisy: bool, seed: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Every (user, article) pair that can matter for a feed, and the users with their unseen articles (``_n_cand``).

    Pairs have their ``score``, with noise if ``seed`` is given, and ``score_key``, by which
    they are ranked.  A user's pairs are in one partition.

    This does without scoring every (user, article) pair.  Tag matches aside, a
    user's score of an article is its base score plus a category bonus plus a
    bonus for the preferred level.  So the best of a category are among the
    first of two lists in base order: all its articles, and those of that level.

    * How deep: the feed takes ``cap = max(1, limit // 3)`` articles per category
      first, and goes on to ``limit`` only where those heads hold fewer than
      ``limit`` unseen articles.  Seen and tag-matched articles are passed over,
      so each adds one to the depth.
    * Which categories: those the user has seen, prefers or matches by tag, and
      of the others those whose best article can still enter the feed.

    Articles matching a preferred tag are found by an equi-join.  Noise widens
    both cuts by its span.
    """
    spark = contents.sparkSession
    checkpoint_root(spark)
    cap = max(1, limit // 3)
    # Read five times below: one row per user.
    profiles = feed_profiles(users, contents, interactions, as_of).checkpoint()
    pub = with_base_score(
        contents.filter(F.col("is_published")).withColumn("tags", decode_json_list("tags")), as_of).select(
        "content_id", "category", "tags", "difficulty_level", "is_featured", "view_count",
        "engagement_part", "recency_part", "featured_part")
    # Articles without a date have no score and rank last, by id alone.
    undated = F.col("engagement_part").isNull()
    pub = pub.withColumns({"featured_part": F.when(undated, 0.0).otherwise(F.col("featured_part")),
                           "engagement_part": F.coalesce("engagement_part", F.lit(UNDATED))})
    pub = pub.withColumn("base", F.col("engagement_part") + F.col("recency_part") + F.col("featured_part"))

    slack = DIFFICULTY_POINTS + (2 * NOISE_SPAN if noisy else 0.0)
    categories = _categories(pub, cap, slack).checkpoint()
    n_categories, n_pub, n_capped, n_levels = (x or 0 for x in categories.agg(
        F.count(F.lit(1)), F.sum("cat_n"), F.sum("capped"), F.sum("levels")).first())

    def lookup(df: DataFrame, rows: int) -> DataFrame:
        return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df

    # Every article is on its category's list (level '') and on that of its own level.
    level_lists = F.array_compact(F.array(F.struct(F.lit(False).alias("own"), F.lit("").alias("level")), F.when(
        F.col("difficulty_level").isNotNull(), F.struct(F.lit(True).alias("own"), F.col("difficulty_level").alias("level")))))
    on_lists = pub.withColumn("_l", F.explode(level_lists)).select(*pub.columns, "_l.own", "_l.level")
    keys = ["category", "own", "level"]
    ranked = rank_within(on_lists, keys, [quantize("base").desc(), F.col("content_id").asc()], "brank")

    # What each user has to do with a category: articles seen, and articles to pass over on its lists.
    seen = interactions.select("user_id", "content_id").distinct()
    wishes = profiles.select("user_id", F.explode("prefs").alias("token"))
    tags = pub.select("content_id", "category", F.explode(F.array_distinct("tags")).alias("token"))
    tag_hits = (join_on_hot_key(wishes, tags, "token", "content_id")
                .select("user_id", "content_id", "category").distinct())
    marks = (seen.join(pub.select("content_id", "category"), "content_id")
             .select("user_id", "category", F.lit(1).alias("seen"), F.lit(1).alias("passed"))
             .unionByName(tag_hits.select("user_id", "category", F.lit(0).alias("seen"), F.lit(1).alias("passed")))
             .unionByName(wishes.select("user_id", F.col("token").alias("category"), F.lit(0).alias("seen"),
                                        F.lit(0).alias("passed"))))
    touched = (marks.groupBy("user_id", "category").agg(F.sum("seen").alias("seen"), F.sum("passed").alias("passed"))
               .join(lookup(categories.select("category", "cat_n", "capped"), n_categories), "category")
               .withColumn("lost", F.col("capped") - F.least(F.lit(cap), F.col("cat_n") - F.col("seen")))
               .select("user_id", "category", "seen", "passed", "lost").checkpoint())
    totals = touched.groupBy("user_id").agg(F.sum("seen").alias("_seen"), F.sum("lost").alias("_lost"),
                                            F.count(F.lit(1)).alias("_touched"))
    none = F.lit(0)
    user_side = (profiles.join(totals, "user_id", "left")
                 .withColumn("_n_cand", F.lit(n_pub) - F.coalesce("_seen", none))
                 .withColumn("_capped", F.lit(n_capped) - F.coalesce("_lost", none))
                 .withColumn("_depth", F.when((F.col("_n_cand") <= limit) | (F.col("_capped") < limit), limit).otherwise(cap))
                 # Of so many leading categories, ``limit`` are untouched: their best articles outdo what lies out of reach.
                 .withColumn("place", F.least(F.lit(limit) + F.coalesce("_touched", none), F.lit(n_categories)))
                 .drop("_seen", "_lost", "_touched", "_capped"))

    carried = ["user_id", "prefs", "pref_difficulty", "_n_cand"]
    leading = (user_side.select("user_id", "place").join(lookup(categories.select("place", "reach"), n_categories), "place")
               .select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), "reach")).alias("place"))
               .join(lookup(categories.select(F.col("place").cast("long"), "category"), n_categories), "place")
               .select("user_id", "category"))
    own_level = F.col("pref_difficulty").isNotNull()
    per_list = (leading.join(touched.select("user_id", "category", "passed"), ["user_id", "category"], "full")
                .join(user_side.select(*carried, "_depth"), "user_id")
                .withColumn("depth", F.col("_depth") + 1 + F.coalesce("passed", none))
                .withColumn("own", F.explode(F.when(own_level, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
                .withColumn("level", F.when(F.col("own"), F.col("pref_difficulty")).otherwise(""))
                .select(*carried, *keys, "depth"))
    if noisy:
        # Noise can lift an article by up to twice its span past the cut, so a cut
        # at rank r must reach every article whose base is within that of rank r.
        w = Window.partitionBy(*keys).orderBy(F.col("_bq").desc()).rangeBetween(
            Window.unboundedPreceding, int(round(2 * NOISE_SPAN * 1e6)) + 1)
        reach = (ranked.withColumn("_bq", quantize("base"))
                 .select(*keys, F.col("brank").alias("depth"), F.count(F.lit(1)).over(w).alias("_reach")))
        per_list = (per_list.join(reach, [*keys, "depth"], "left")
                    .withColumn("depth", F.greatest("depth", F.coalesce("_reach", "depth"))).drop("_reach"))
    wanted = per_list.select(*carried, *keys, F.explode(F.sequence(F.lit(1).cast("long"), F.col("depth").cast("long"))).alias("brank"))
    item_cols = ["content_id", "category", "tags", "difficulty_level", "engagement_part", "recency_part",
                 "featured_part"]
    listed = ranked.select("own", "level", F.col("brank").cast("long"), *item_cols)
    # Every user reads the heads of the leading lists: broadcast, they don't gather all users on a few hot keys.
    shallow = limit + 1
    head = lookup(listed.filter(F.col("brank") <= shallow), (n_categories + n_levels) * shallow)
    from_lists = (wanted.filter(F.col("brank") <= shallow).join(head, [*keys, "brank"]).select(*carried, *item_cols, "own")
                  .unionByName(wanted.filter(F.col("brank") > shallow).join(
                      listed.filter(F.col("brank") > shallow), [*keys, "brank"]).select(*carried, *item_cols, "own"))
                  # Articles of the preferred level come from its own list.
                  .filter(F.col("own") | ~F.col("difficulty_level").eqNullSafe(F.col("pref_difficulty"))
                          | F.col("pref_difficulty").isNull()))
    from_tags = (tag_hits.select("user_id", "content_id").join(user_side.select(*carried), "user_id")
                 .join(pub.select(*item_cols), "content_id"))
    # Scored before they are shuffled, pairs need few columns; they are shuffled once, by user.
    # A listed article that also matches by tag counts once, as a match, and seen ones not at all.
    rows = (_scored(from_lists, seed).withColumn("_kind", F.lit(0))
            .unionByName(_scored(from_tags, seed).withColumn("_kind", F.lit(1)))
            .unionByName(seen.dropna().withColumn("_kind", F.lit(2)), allowMissingColumns=True).repartition("user_id"))
    last = F.max("_kind").over(Window.partitionBy("user_id", "content_id"))
    cands = (rows.withColumn("_last", last).filter((F.col("_kind") < 2) & (F.col("_kind") == F.col("_last"))).drop("_kind", "_last")
             .withColumn("score_key", F.coalesce(quantize("score"), quantize(F.lit(UNDATED)))))
    return cands, user_side.select("user_id", "_n_cand")


def _scored(candidates: DataFrame, seed: int | None = None) -> DataFrame:
    """Candidates with ``score``, null for articles without a date."""
    return _personal_terms(candidates, seed).select(
        "user_id", "content_id", "category", F.when(F.col("score") > UNDATED / 2, F.col("score")).alias("score"), "_n_cand")


def _substitutes(unseen: DataFrame, contents: DataFrame, limit: int) -> DataFrame:
    """The most viewed articles, seen ones included, for every user without an unseen one: user_id, rank, content_id."""
    # At most ``limit`` rows: the same list for every such user.
    popular = [(int(r["rank"]), int(r["content_id"]))
               for r in top_viewed(contents, limit).select("rank", "content_id").collect()]
    listing = F.array(*[F.struct(F.lit(r).cast("int").alias("rank"), F.lit(c).cast("long").alias("content_id"))
                        for r, c in popular]) if popular else F.array().cast("array<struct<rank:int,content_id:bigint>>")
    return unseen.filter(F.col("_n_cand") <= 0).select("user_id", F.inline(listing))


def personalized_feed(users: DataFrame, contents: DataFrame, interactions: DataFrame, as_of,
                      limit: int = 10, seed: int | None = None) -> DataFrame:
    """Ten unseen published articles per user, scored and diversified across categories.

    With ``seed``, scores get random noise.  Users with nothing unseen get the most
    viewed articles, score null.
    """
    candidates, unseen = _feed_candidates(users, contents, interactions, as_of, limit, seed is not None, seed)
    feed = diversify(candidates, limit, n_candidates="_n_cand").select(
        "user_id", F.col("rank").cast("int"), "content_id", "score")
    return feed.unionByName(_substitutes(unseen, contents, limit).withColumn("score", F.lit(None).cast("double")))


def feed_noise_bounds(users: DataFrame, contents: DataFrame, interactions: DataFrame, as_of, limit: int = 10) -> DataFrame:
    """The articles that random noise can bring into each user's feed: user_id, content_id, score, certain.

    Every article's place gets better with its own noise and worse with that of the
    others.  So it can enter the feed if it does with the most noise while all others
    have the least, and it is ``certain`` if it does with the least while all others
    have the most.  Both are counted in one pass: each article is put into the order
    of all at its own score, and as a question at its score plus and minus twice the
    span; running totals say how many are ahead of a question.
    """
    cap, span = max(1, limit // 3), int(round(2 * NOISE_SPAN * 1e6))
    candidates, unseen = _feed_candidates(users, contents, interactions, as_of, limit, noisy=True)
    # All windows below need a user's rows together, and nothing more.
    rows = candidates.withColumn("_place", F.row_number().over(
        Window.partitionBy("user_id", "category").orderBy(F.desc("score_key"), "content_id")))
    # Articles without a score get no noise.
    reach = F.when(F.col("score").isNull(), 0).otherwise(span)
    roles = F.array(*(F.struct(F.lit(name).alias("role"), (F.col("score_key") + shift).alias("at"))
                      for name, shift in (("best", reach), ("worst", -reach), ("row", F.lit(0)))))
    rows = rows.withColumn("_r", F.explode(roles)).select("*", "_r.*").drop("_r")
    row, head = (F.col("role") == "row"), F.col("_place") <= cap
    user = Window.partitionBy("user_id")
    ordered = [F.desc("at"), F.asc("content_id"), F.asc("role")]
    ahead = user.orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
    ahead_own = Window.partitionBy("user_id", "category").orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "user_id", "content_id", "score", "role", "_n_cand", F.count_if(row & head).over(user).alias("heads"),
        F.count_if(row & head).over(ahead).alias("head"), F.count_if(row & ~head).over(ahead).alias("rest"),
        F.count_if(row & head).over(ahead_own).alias("own_head"), F.count_if(row & ~head).over(ahead_own).alias("own_rest"))
    # At its worst, an article is behind its own row too ("worst" sorts after "row").
    itself = F.when(F.col("role") == "worst", 1).otherwise(0)
    own = F.col("own_head") + F.col("own_rest") - itself
    in_heads = F.col("head") - F.col("own_head") + own < limit
    in_rest = F.col("heads") + F.col("rest") - F.col("own_rest") + own - cap < limit
    shown = (F.col("_n_cand") <= limit) | F.when(own < cap, in_heads).otherwise(in_rest)
    bounds = rows.filter(~row).groupBy("user_id", "content_id").agg(
        F.first("score").alias("score"), F.bool_or(shown & (F.col("role") == "best")).alias("possible"),
        F.bool_or(shown & (F.col("role") == "worst")).alias("certain"))
    bounds = bounds.filter("possible").select("user_id", "content_id", "score", "certain")
    return bounds.unionByName(_substitutes(unseen, contents, limit).select(
        "user_id", "content_id", F.lit(None).cast("double").alias("score"), F.lit(True).alias("certain")))


def feed_backtest(users: DataFrame, contents: DataFrame, interactions: DataFrame, start, end, limit: int = 10) -> DataFrame:
    """Per user, the feed as of ``start`` against what the user first touched from ``start`` to before ``end``.

    The feed sees only articles and interactions dated before ``start``.
    Dislikes don't count as reading, but an earlier one makes an article known.
    """
    def before(df: DataFrame) -> DataFrame:
        return df.filter(F.col("created_at") < as_of_literal(start))

    feed = personalized_feed(users, before(contents), before(interactions), start, limit=limit)
    reading = (F.col("interaction_type") != "dislike") & (F.col("created_at") >= as_of_literal(start))
    read = (interactions.filter(F.col("created_at") < as_of_literal(end))
            .groupBy("user_id", "content_id")
            .agg(F.min("created_at").alias("_first"), F.bool_or(reading).alias("_read"))
            .filter(F.col("_read") & (F.col("_first") >= as_of_literal(start))).select("user_id", "content_id"))
    # One row per user and article, from the feed, from reading or from both.
    both = (feed.select("user_id", "content_id", "rank")
            .join(read.withColumn("_read", F.lit(True)), ["user_id", "content_id"], "full"))
    hit = F.col("rank").isNotNull() & F.col("_read")
    counts = both.groupBy("user_id").agg(
        F.count("rank").alias("recommended"), F.count("_read").alias("read"), F.count_if(hit).alias("hits"),
        F.min(F.when(hit, F.col("rank"))).alias("first_hit_rank"))
    return users.select("user_id").join(counts, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("recommended", "read", "hits")],
        F.col("first_hit_rank").cast("int"))
