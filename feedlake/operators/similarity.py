"""Set-similarity recommenders: Jaccard over shared likes and shared tags, and what follows from them.

Pairs are found by self-joining (key, member) edges on the key.  The cost of
that join is the sum of squared key sizes, so one viral article or common tag
dominates; such hot keys are split into salt groups and joined block by
block (``co_occurrences``), so no task holds a hot key's whole square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import as_of_literal, decode_json_list, engagement_score, quantize
from feedlake.operators.ranking import top_k, top_k_per
from feedlake.session import checkpoint_root

# Members per salt group of a hot key: a block joins at most this many squared.
HOT_KEY_ROWS = 2_000

# Hot-key tables up to this many keys are broadcast; larger ones are joined by shuffle.
MAX_BROADCAST_HOT_KEYS = 1_000_000

# Likes in a group of users whose pairs are counted together, and common likes that are looked at in one go.
GROUP_LIKES, MATCHES_AT_ONCE = 40_000, 2_000_000

# The same for the search of nearest users, which keeps few pairs of a group.
SEARCH_LIKES = 500_000


def _hot_join(df: DataFrame, salts: DataFrame, key: str) -> DataFrame:
    """Attach each row's salt count (1 for ordinary keys); broadcast only a checked-size hot-key table."""
    n_hot = salts.count()
    side = F.broadcast(salts) if n_hot <= MAX_BROADCAST_HOT_KEYS else salts
    return df.join(side, key, "left").withColumn("_s", F.coalesce("_s", F.lit(1)))


def _salts(edges: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """(key, salts) for keys with more than ``hot_rows`` members.

    At most ``rows / hot_rows`` keys qualify, which bounds the broadcast.
    """
    return (edges.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > hot_rows)
            .select(key, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_s")))


def co_occurrences(edges: DataFrame, key: str, member: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Unordered member pairs sharing keys: (member_a, member_b, shared) with member_a < member_b.

    ``edges`` must hold distinct (key, member) rows.  Members of a hot key are
    hashed into ``s`` groups; the left copy of a row in group g is sent to
    blocks (g, 0..s-1) and the right copy to blocks (0..s-1, g), so each pair
    meets in exactly one block.
    """
    salted = (_hot_join(edges, _salts(edges, key, hot_rows), key)
              .withColumn("_g", F.pmod(F.xxhash64(F.col(member)), F.col("_s")).cast("int")))
    left = salted.select(key, F.col(member).alias("member_a"), F.col("_g").alias("_bi"),
                         F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_bj"))
    right = salted.select(key, F.col(member).alias("member_b"), F.col("_g").alias("_bj"),
                          F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_bi"))
    pairs = left.join(right, [key, "_bi", "_bj"]).filter(F.col("member_a") < F.col("member_b"))
    return pairs.groupBy("member_a", "member_b").agg(F.count(F.lit(1)).alias("shared"))


def join_on_hot_key(left: DataFrame, right: DataFrame, key: str, member: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``left`` joined to ``right`` on ``key``, with a hot key's ``right`` rows split into groups by ``member``.

    The left rows of such a key are repeated for each group, so they should be the fewer.
    """
    salts = _salts(right, key, hot_rows)
    split = (_hot_join(right, salts, key)
             .withColumn("_g", F.pmod(F.xxhash64(member), F.col("_s")).cast("int")).drop("_s"))
    repeated = (_hot_join(left, salts, key)
                .withColumn("_g", F.explode(F.sequence(F.lit(0), F.col("_s") - 1))).drop("_s"))
    return repeated.join(split, [key, "_g"]).drop("_g")


def liked_sets(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Distinct (user, content) like edges of known users, drafts and unknown articles included."""
    return (interactions.filter(F.col("interaction_type") == "like")
            .join(users.select("user_id"), "user_id", "left_semi")
            .select("user_id", "content_id").distinct())


def _count_matches(user: np.ndarray, left: np.ndarray, right: np.ndarray, first: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
    """(left user, right user, common likes) of all pairs with some, a few million likes at a time.

    Like ``left[x]`` meets the ``n[x]`` likes from ``right[first[x]]`` on.  ``left`` is in order of users.
    """
    starts, users = np.flatnonzero(np.diff(user[left], prepend=-1)), user.max(initial=0) + 1  # a user's likes stay together
    part = (n.cumsum() - n)[starts] // MATCHES_AT_ONCE
    cuts = starts[np.flatnonzero(np.diff(part, prepend=-1))]
    for a, b in zip(cuts, [*cuts[1:], len(left)]):
        ends = n[a:b].cumsum()
        met = right[np.arange(ends[-1]) + np.repeat(first[a:b] - ends + n[a:b], n[a:b])]
        pairs, shared = np.unique(np.repeat(user[left[a:b]], n[a:b]) * users + user[met], return_counts=True)
        yield *np.divmod(pairs, users), shared


def shared_likes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of a ``left`` and a ``right`` user of one block who share a like, some millions of matches at a time."""
    block = pa.Table.from_batches(list(batches))
    ids, user = np.unique(block["user_id"].to_numpy(), return_inverse=True)
    content, sizes = block["content_id"].to_numpy(), np.zeros(len(ids), np.int64)
    sizes[user] = block["size"].to_numpy()
    left, right = np.flatnonzero(block["left"].to_numpy()), np.flatnonzero(block["right"].to_numpy())
    within = len(left) == len(right) == len(user)
    left, right = left[np.argsort(user[left], kind="stable")], right[np.argsort(content[right], kind="stable")]
    first = np.searchsorted(content[right], content[left], "left")
    n = np.searchsorted(content[right], content[left], "right") - first
    for x, y, shared in _count_matches(user, left, right, first, n):
        if within:
            x, y, shared = x[x < y], y[x < y], shared[x < y]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
            ids[np.minimum(x, y)], ids[np.maximum(x, y)], shared, shared / (sizes[x] + sizes[y] - shared))],
            ["user_a", "user_b", "shared", "jaccard"])


def user_similarity(users: DataFrame, interactions: DataFrame, group_likes: int = GROUP_LIKES) -> DataFrame:
    """Jaccard of liked sets for every pair of users sharing at least one like.

    Users are dealt into groups of about ``group_likes`` likes, and each two groups
    are compared in one block.  Likes are shuffled once per group, pairs never.
    """
    likes = liked_sets(users, interactions)
    sizes = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    groups = likes.count() // group_likes + 1
    dealt = (likes.dropna(subset=["content_id"]).join(sizes, "user_id")
             .withColumn("_own", F.pmod(F.xxhash64("user_id"), F.lit(groups)))
             .withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))))
    blocks = dealt.select("user_id", "content_id", "size", F.least("_own", "_with").alias("_i"), F.greatest("_own", "_with").alias("_j"),
                          (F.col("_own") <= F.col("_with")).alias("left"), (F.col("_own") >= F.col("_with")).alias("right"))
    return blocks.groupBy("_i", "_j").applyInArrow(shared_likes, "user_a long, user_b long, shared long, jaccard double")


def _liked_groups(likes: DataFrame) -> DataFrame:
    """(user_id, set_id, size): users with equal liked sets share the lowest user id among them as ``set_id``.

    Sets are told apart by their size and 128 bits of hash.
    """
    prints = likes.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("content_id")).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit(1), "content_id")).alias("_h2"))
    key = ["size", "_h1", "_h2"]
    return prints.join(prints.groupBy(*key).agg(F.min("user_id").alias("set_id")), key).select("user_id", "set_id", "size")


def _nearest_in_block(threshold: float, k: int):
    """Gives each ``asked`` set of a block its ``k`` most similar others there, by id if equal.

    A set comes without its ``top`` article, which is in a column of its own. Pairs that
    share nothing else are left out.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(list(batches))
        ids, user = np.unique(block["id"].to_numpy(), return_inverse=True)
        articles, place = np.unique(np.concatenate([block["content_id"].to_numpy(), block["top"].to_numpy()]), return_inverse=True)
        content, sizes, tops = place[:len(user)], np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        sizes[user], tops[user] = block["size"].to_numpy(), place[len(user):]
        held = np.unique(user * len(articles) + content)

        def holds(x: np.ndarray, article: np.ndarray) -> np.ndarray:
            wanted = x * len(articles) + article
            return held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted

        asked = block["asked"].to_numpy()
        left, right = np.flatnonzero(asked), np.flatnonzero(~asked)
        left, right = left[np.argsort(user[left], kind="stable")], right[np.argsort(content[right], kind="stable")]
        first = np.searchsorted(content[right], content[left], "left")
        n = np.searchsorted(content[right], content[left], "right") - first
        for x, y, shared in _count_matches(user, left, right, first, n):
            # The top articles add one at most: the other set's is only held beside a more liked one.
            near = np.flatnonzero((shared + 1 > threshold * (sizes[x] + sizes[y] - shared - 1)) & (x != y))
            x, y, shared = x[near], y[near], shared[near]
            shared = shared + ((tops[x] == tops[y]) | holds(x, tops[y]) | holds(y, tops[x]))
            similarity = shared / (sizes[x] + sizes[y] - shared)
            near = np.flatnonzero(similarity > threshold)
            near = near[np.lexsort((y[near], -similarity[near], x[near]))]
            begins = np.searchsorted(x[near], x[near])
            near = near[np.arange(len(near)) - begins < k]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[x[near]], ids[y[near]], similarity[near])],
                                             ["set_id", "other", "similarity"])
    return search


def _nearest_sets(edges: DataFrame, asked: DataFrame, threshold: float, k: int, group_likes: int) -> DataFrame:
    """(set_id, other, similarity): the ``k`` sets most similar to each ``asked`` one (set_id), strictly above ``threshold``.

    ``edges`` (id, size, content_id) are the likes of distinct sets.  Sets that share
    one article only are the more similar the smaller they are, so the ``k + 1``
    smallest of each article will do (one is the set itself).  Sets that share more
    share an article that is not the most liked one, the top article, of either.  They
    are counted by those other articles, in blocks of two groups of sets, which give
    their nearest only.  So the many readers of a common article are hardly ever compared.
    """
    liked = edges.groupBy("content_id").agg(F.count(F.lit(1)).alias("_n"))
    tops = edges.join(liked, "content_id").groupBy("id").agg(F.max(F.struct("_n", "content_id")).alias("_top"))
    edges = edges.join(tops.select("id", F.col("_top.content_id").alias("top")), "id").checkpoint()
    own = edges.join(asked.select(F.col("set_id").alias("id")).distinct(), "id", "left_semi").checkpoint()
    is_rest = F.col("content_id") != F.col("top")

    def dealt(rows: DataFrame, column: str, groups: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(column, F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    i, j = own.filter(is_rest).count() // group_likes + 1, edges.filter(is_rest).count() // group_likes + 1
    blocks = (dealt(own.filter(is_rest), "_i", i, "_j", j).withColumn("asked", F.lit(True))
              .unionByName(dealt(edges.filter(is_rest), "_j", j, "_i", i).withColumn("asked", F.lit(False))))
    near = blocks.groupBy("_i", "_j").applyInArrow(_nearest_in_block(threshold, k), "set_id long, other long, similarity double")
    small = top_k_per(edges.select("content_id", F.col("id").alias("other"), F.col("size").alias("_size")), "content_id",
                      [F.col("_size").asc(), F.col("other").asc()], k + 1).drop("rank")
    alike = (own.join(small, "content_id").filter(F.col("id") != F.col("other"))
             .select(F.col("id").alias("set_id"), "other", (F.lit(1.0) / (F.col("size") + F.col("_size") - 1)).alias("similarity"))
             .filter(F.col("similarity") > F.lit(threshold)))
    # A pair found several times counts with what it really shares, which is most.
    best = (near.unionByName(alike).repartition("set_id").groupBy("set_id", "other")
            .agg(F.max("similarity").alias("similarity")))
    return top_k_per(best, "set_id", [F.col("similarity").desc(), F.col("other").asc()], k).drop("rank")


def nearest_users(users: DataFrame, interactions: DataFrame, threshold: float = 0.1, k: int = 10,
                  targets: DataFrame | None = None, group_likes: int = SEARCH_LIKES) -> DataFrame:
    """Each user's ``k`` most similar other users, by Jaccard of liked sets strictly above ``threshold``.

    ``targets`` (user_id) limits the answer to those users.  Equal liked sets
    are compared once.  Of each set the ``k + 1`` lowest user ids can be
    neighbours; one more than ``k``, as a user is found among its own.
    """
    likes = liked_sets(users, interactions)
    checkpoint_root(users.sparkSession)
    groups = _liked_groups(likes).checkpoint()  # read several times below: one narrow row per user
    edges = (likes.dropna(subset=["content_id"]).join(groups.filter(F.col("user_id") == F.col("set_id")).drop("set_id"), "user_id")
             .select(F.col("user_id").alias("id"), "size", "content_id"))
    asked = groups if targets is None else groups.join(targets.select("user_id").distinct(), "user_id", "left_semi")
    near = _nearest_sets(edges, asked, threshold, k + 1, group_likes)
    same = asked.select("set_id", F.col("set_id").alias("other"), F.lit(1.0).alias("similarity")).distinct()
    if threshold < 1.0:
        near = near.unionByName(same)
    members = top_k_per(groups.select(F.col("set_id").alias("other"), F.col("user_id").alias("neighbour_id")), "other",
                        [F.col("neighbour_id").asc()], k + 1).drop("rank")
    order = [F.col("similarity").desc(), F.col("neighbour_id").asc()]
    lists = (top_k_per(near.join(members, "other"), "set_id", order, k + 1)
             .groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("rank", "neighbour_id", "similarity"))).alias("_near")))
    others = F.slice(F.filter("_near", lambda n: n.neighbour_id != F.col("user_id")), 1, k)
    return (asked.join(lists, "set_id").select("user_id", F.posexplode(others).alias("_pos", "_n"))
            .select("user_id", (F.col("_pos") + 1).cast("int").alias("rank"), "_n.neighbour_id", "_n.similarity"))


def collaborative_feed(users: DataFrame, contents: DataFrame, interactions: DataFrame, threshold: float = 0.1,
                       neighbours: int = 10, limit: int = 10, targets: DataFrame | None = None) -> DataFrame:
    """Articles liked by each user's nearest neighbours and untouched by the user, by summed similarity.

    Ranked before unpublished or missing articles are dropped, so fewer than
    ``limit`` rows may remain.  ``targets`` (user_id) limits the answer to those users.
    """
    likes = liked_sets(users, interactions)
    near = nearest_users(users, interactions, threshold, neighbours, targets)
    seen = interactions.select("user_id", "content_id").distinct()
    votes = (near.select("user_id", F.col("neighbour_id"), "similarity")
             .join(likes.select(F.col("user_id").alias("neighbour_id"), "content_id"), "neighbour_id")
             .join(seen, ["user_id", "content_id"], "left_anti")
             .groupBy("user_id", "content_id").agg(F.sum("similarity").alias("score")))
    top = top_k_per(votes.withColumn("_q", quantize("score", 1e9)), "user_id",
                    [F.col("_q").desc(), F.col("content_id").asc()], limit)
    pub = contents.filter(F.col("is_published")).select("content_id")
    return top.join(pub, "content_id", "left_semi").select(
        "user_id", F.col("rank").cast("int"), "content_id", "score")


def refresh_collaborative_feed(stored: DataFrame, users: DataFrame, contents: DataFrame, interactions: DataFrame,
                               last_run) -> DataFrame:
    """The ``stored`` feed with the rows of users active since ``last_run`` computed anew.

    Only those users are compared with the others.  Active users for whom
    nothing is found lose their rows; everybody else keeps theirs.
    """
    active = interactions.filter(F.col("created_at") >= as_of_literal(last_run)).select("user_id").distinct()
    fresh = collaborative_feed(users, contents, interactions, targets=active)
    return (stored.join(active, "user_id", "left_anti").withColumn("refreshed", F.lit(False))
            .unionByName(fresh.withColumn("refreshed", F.lit(True))))


def _published_tags(contents: DataFrame) -> DataFrame:
    return (contents.filter(F.col("is_published"))
            .select("content_id", "category", F.array_distinct(decode_json_list("tags")).alias("tags")))


def tag_similarity(contents: DataFrame) -> DataFrame:
    """Jaccard of distinct tag sets for published articles of different categories sharing a tag."""
    pub = _published_tags(contents)
    edges = pub.select(F.explode("tags").alias("tag"), "content_id")
    pairs = co_occurrences(edges, "tag", "content_id")
    info = pub.select("content_id", "category", F.size("tags").alias("_n"))
    a = info.select(F.col("content_id").alias("member_a"), F.col("category").alias("_ca"), F.col("_n").alias("_na"))
    b = info.select(F.col("content_id").alias("member_b"), F.col("category").alias("_cb"), F.col("_n").alias("_nb"))
    return (pairs.join(a, "member_a").join(b, "member_b").filter(F.col("_ca") != F.col("_cb"))
            .select(F.col("member_a").alias("content_a"), F.col("member_b").alias("content_b"),
                    F.col("shared").cast("int"),
                    (F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared"))).alias("jaccard")))


def _category_heads(pub: DataFrame, order: list, depth: int) -> DataFrame:
    """Each category's first ``depth`` articles: bounded by categories x depth."""
    return top_k_per(pub, "category", order, depth, "_hr")


def similar_contents(contents: DataFrame, as_of, limit: int = 5) -> DataFrame:
    """For every published article: same-category peers, topped up by tag overlap, ordered by engagement.

    Never self-joins a whole category: an article's peers that can make its
    list are among its category's first ``limit + 1`` by engagement.  Tag
    matches are computed only for articles whose category is too short.
    """
    limit = max(1, min(20, limit))
    pub = _published_tags(contents).join(
        contents.select("content_id", engagement_score("view_count", "like_count", "created_at", as_of)
                        .alias("engagement")), "content_id")
    sizes = pub.groupBy("category").agg(F.count(F.lit(1)).alias("_cat_n"))
    heads = _category_heads(pub, [F.col("engagement").desc(), F.col("content_id").asc()], limit + 1).select(
        "category", F.col("content_id").alias("similar_id"), F.col("engagement").alias("_e"))
    peers = (pub.select("content_id", "category").join(heads, "category")
             .filter(F.col("similar_id") != F.col("content_id"))
             .select("content_id", "similar_id", F.col("_e").alias("engagement"),
                     F.lit(None).cast("double").alias("jaccard"), F.lit(0).alias("_tier")))
    short = (pub.join(sizes, "category").filter((F.col("_cat_n") - 1 < limit) & (F.size("tags") > 0))
             .select("content_id", "category", "tags", (F.lit(limit) - (F.col("_cat_n") - 1)).alias("_need")))
    t_edges = short.select("content_id", F.explode("tags").alias("tag"))
    o_edges = pub.select(F.col("content_id").alias("similar_id"), F.explode("tags").alias("tag"))
    shared = (join_on_hot_key(t_edges, o_edges, "tag", "similar_id")
              .groupBy("content_id", "similar_id").agg(F.count(F.lit(1)).alias("_sh")))
    other = pub.select(F.col("content_id").alias("similar_id"), F.col("category").alias("_oc"),
                       F.size("tags").alias("_on"), F.col("engagement"))
    matches = (shared.join(short, "content_id").join(other, "similar_id")
               .filter(F.col("_oc") != F.col("category"))
               .withColumn("jaccard", F.col("_sh") / (F.size("tags") + F.col("_on") - F.col("_sh"))))
    best = (top_k_per(matches, "content_id", [F.col("jaccard").desc(), F.col("similar_id").asc()], limit, "_jr")
            .filter(F.col("_jr") <= F.col("_need"))
            .select("content_id", "similar_id", "engagement", "jaccard", F.lit(1).alias("_tier")))
    combined = peers.unionByName(best)
    out = top_k_per(combined, "content_id",
                    [F.col("engagement").desc(), F.col("_tier").asc(), F.col("jaccard").desc_nulls_first(),
                     F.col("similar_id").asc()], limit)
    return out.select("content_id", F.col("rank").cast("int"), "similar_id", "engagement", "jaccard")


def related_contents(contents: DataFrame, limit: int = 5) -> DataFrame:
    """For every published article: same-category peers by id, then the newest of other categories.

    An article that needs filling has a category of at most ``limit`` articles, so
    the newest ``2 * limit`` of the catalogue hold enough of other categories.
    """
    limit = max(1, min(20, limit))
    pub = _published_tags(contents).join(contents.select("content_id", "created_at"), "content_id")
    sizes = pub.groupBy("category").agg(F.count(F.lit(1)).alias("_cat_n"))
    heads = _category_heads(pub, [F.col("content_id").asc()], limit + 1).select(
        "category", F.col("content_id").alias("related_id"))
    peers = (pub.select("content_id", "category").join(heads, "category")
             .filter(F.col("related_id") != F.col("content_id"))
             .select("content_id", "related_id", F.lit(0).alias("_tier"),
                     F.col("related_id").cast("long").alias("_place")))
    newest = top_k(pub.select("content_id", "category", "created_at"),
                   [F.col("created_at").desc_nulls_first(), F.col("content_id").asc()], 2 * limit)
    listing = F.array(F.lit(None).cast("struct<place:bigint,content_id:bigint,category:string>"), *[
        F.struct(F.lit(r["rank"]).cast("long").alias("place"), F.lit(r["content_id"]).cast("long").alias("content_id"),
                 F.lit(r["category"]).alias("category")) for r in newest.collect()])
    short = (pub.join(sizes, "category").filter((F.col("_cat_n") - 1 < limit) & (F.size("tags") > 0))
             .select("content_id", "category"))
    fill = (short.withColumn("_new", F.explode(listing)).filter(F.col("_new.category") != F.col("category"))
            .select("content_id", F.col("_new.content_id").alias("related_id"), F.lit(1).alias("_tier"),
                    F.col("_new.place").alias("_place")))
    out = top_k_per(peers.unionByName(fill), "content_id", [F.col("_tier").asc(), F.col("_place").asc()], limit)
    return out.select("content_id", F.col("rank").cast("int"), "related_id")


def _matching_readers(users: DataFrame, articles: DataFrame, hot_rows: int) -> DataFrame:
    """``articles`` (content_id, labels without nulls or repeats) with each user who states a label: adds user_id and matches.

    Users with equal preferences are compared once, in groups of about
    ``hot_rows``.  A pair is given where its first common label meets, so the
    pairs leave the join as they are and are never shuffled.
    """
    stated = (users.select("user_id", F.explode(decode_json_list("preferences")).alias("token")).dropna(subset=["token"])
              .groupBy("user_id").agg(F.array_sort(F.collect_set("token")).alias("wanted")))
    readers = (_hot_join(stated, _salts(stated, "wanted", hot_rows), "wanted")
               .groupBy("wanted", F.pmod(F.xxhash64("user_id"), F.col("_s")).alias("_part"))
               .agg(F.collect_list(F.struct("user_id")).alias("_readers")).drop("_part"))
    common = F.array_intersect("wanted", "labels")
    return (join_on_hot_key(readers.withColumn("token", F.explode("wanted")), articles.withColumn("token", F.explode("labels")),
                            "token", "content_id", hot_rows)
            .filter(F.get(common, F.lit(0)) == F.col("token"))
            .select(*articles.columns, F.size(common).alias("matches"), F.inline("_readers")))


def preference_similarity(users: DataFrame, contents: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Stated-preference matches for every (user, article) pair with at least one, drafts included.

    score = distinct matching preferences / (1 + number of tags, duplicates
    counted).
    """
    tags = contents.select("content_id", "category", decode_json_list("tags").alias("_tags")).filter("content_id IS NOT NULL")
    articles = tags.select("content_id", F.size("_tags").alias("_n"), F.array_distinct(F.array_compact(
        F.concat(F.array("category"), F.col("_tags")))).alias("labels"))
    return _matching_readers(users, articles, hot_rows).select(
        "user_id", "content_id", "matches", (F.col("matches") / (F.lit(1) + F.col("_n"))).alias("score"))


def relevant_contents(users: DataFrame, announcements: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """(user, article) pairs where some stated preference equals the category or a tag.

    ``announcements`` (content_id, category, tags as a list) may repeat an
    article; those without an id are left out.
    """
    labels = F.concat(F.array("category"), F.coalesce("tags", F.array().cast("array<string>")))
    articles = (announcements.filter(F.col("content_id").isNotNull())
                .select("content_id", F.explode(labels).alias("label"))
                .groupBy("content_id").agg(F.collect_set("label").alias("labels")))
    return _matching_readers(users, articles, hot_rows).select("user_id", "content_id")
