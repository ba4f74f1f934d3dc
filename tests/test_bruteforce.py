"""Pruned and salted operators against brute-force statements of the same result."""

import itertools
import random

import pyarrow as pa
from pyspark.sql import functions as F

from feedlake.functions.columns import decode_json_list, quantize
from feedlake.operators import recommend as rec
from feedlake.operators import similarity as sim
from feedlake.operators.ranking import diversify
from feedlake.plans.common import tables
from tests.builders import AS_OF, article, interaction, table
from tests.compare import data_dir


def test_salted_co_occurrence_equals_all_pairs(spark):
    rng = random.Random(5)
    # A hot key with 40 members, a warm one with 9 and some cold ones; salting starts above 4 members.
    edges = {(1, m) for m in range(40)} | {(2, m) for m in range(0, 90, 10)} | {
        (k, rng.randrange(60)) for k in range(3, 30) for _ in range(3)}
    df = spark.createDataFrame(sorted(edges), "k long, m long")
    got = {(r.member_a, r.member_b): r.shared for r in sim.co_occurrences(df, "k", "m", hot_rows=4).collect()}
    want = {}
    by_key = {}
    for k, m in edges:
        by_key.setdefault(k, set()).add(m)
    for members in by_key.values():
        for a, b in itertools.combinations(sorted(members), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_similar_users_of_many_groups_equal_all_pairs(spark):
    users, interactions = tables(spark, data_dir("sf0.001"), "users", "interactions")
    liked = {}
    for r in sim.liked_sets(users, interactions).collect():
        liked.setdefault(r.user_id, set()).add(r.content_id)
    want = [(a, b, len(liked[a] & liked[b]), len(liked[a] & liked[b]) / len(liked[a] | liked[b]))
            for a, b in itertools.combinations(sorted(liked), 2) if liked[a] & liked[b]]
    for group_likes in (7, 40_000):
        pairs = sim.user_similarity(users, interactions, group_likes)
        assert sorted(map(tuple, pairs.collect())) == want


def _likes_around_one_article(spark):
    """Users and likes of which most hold article 1; many users like the same articles."""
    rng = random.Random(3)
    liked = {u: {rng.choice((1, 1, 2, rng.randrange(3, 30))) for _ in range(rng.choice((1, 2, 3, 12)))} for u in range(1, 150)}
    users = table(spark, "users", [dict(user_id=u, email=f"{u}@x.test") for u in liked])
    likes = [interaction(100 * u + c, u, c, "like") for u, articles in liked.items() for c in articles]
    return liked, users, table(spark, "interactions", likes)


def _nearest(liked):
    """{user: [(neighbour, similarity)]} from every pair of users."""
    alike = {u: [(-len(a & b) / len(a | b), v) for v, b in liked.items() if v != u and 10 * len(a & b) > len(a | b)]
             for u, a in liked.items()}
    return {u: [(v, -s) for s, v in sorted(pairs)[:10]] for u, pairs in alike.items()}


def test_nearest_users_of_many_groups_equal_all_pairs(spark):
    liked, users, interactions = _likes_around_one_article(spark)
    want = [(u, rank, v, s) for u, near in _nearest(liked).items() for rank, (v, s) in enumerate(near, 1)]
    for group_likes in (60, 500_000):
        rows = sim.nearest_users(users, interactions, group_likes=group_likes).collect()
        assert sorted(map(tuple, rows)) == want


def test_sets_are_compared_without_their_most_liked_articles():
    # Set 1 likes 2 and 5, set 2 likes 1, 2 and 5; both come without their most liked article.
    rest = [(1, 2, 5, 2), (2, 3, 2, 1), (2, 3, 5, 1)]
    rows = [(*r, asked) for r in rest for asked in (True, False)]
    block = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["id", "size", "content_id", "top", "asked"])
    found = pa.Table.from_batches(sim._nearest_in_block(0.1, 10)(iter([block]))).to_pylist()
    assert found == [dict(set_id=1, other=2, similarity=2 / 3), dict(set_id=2, other=1, similarity=2 / 3)]


def test_collaborative_feed_equals_votes_of_all_pairs(spark):
    liked, users, interactions = _likes_around_one_article(spark)
    contents = table(spark, "contents", [article(c) for c in range(1, 30)])
    want = []
    for user, near in _nearest(liked).items():
        votes = {}
        for other, similarity in near:
            for c in liked[other] - liked[user]:
                votes[c] = votes.get(c, 0) + similarity
        best = sorted(votes, key=lambda c: (-round(votes[c], 9), c))[:10]
        want += [(user, rank, c, round(votes[c], 9)) for rank, c in enumerate(best, 1)]
    rows = sim.collaborative_feed(users, contents, interactions).collect()
    assert sorted((r.user_id, r.rank, r.content_id, round(r.score, 9)) for r in rows) == want


def test_nearest_users_of_some_users_are_those_of_all(spark):
    _, users, interactions = _likes_around_one_article(spark)
    some = users.filter("user_id % 7 = 0")
    rows = sim.nearest_users(users, interactions, targets=some, group_likes=60).collect()
    want = sim.nearest_users(users, interactions).filter("user_id % 7 = 0").collect()
    assert want and sorted(rows) == sorted(want)


def test_salted_preference_matches_equal_unsalted(spark):
    users, contents = tables(spark, data_dir("sf0.001"), "users", "contents")
    a = sorted(map(tuple, sim.preference_similarity(users, contents, hot_rows=3).collect()))
    b = sorted(map(tuple, sim.preference_similarity(users, contents).collect()))
    assert a == b


def test_noisy_feed_equals_scoring_every_pair(spark):
    users, contents, interactions = tables(spark, data_dir("sf0.001"), "users", "contents", "interactions")
    seed = 11
    got = sorted(map(tuple, rec.personalized_feed(users, contents, interactions, AS_OF, seed=seed).collect()))
    profiles = rec.feed_profiles(users, contents, interactions, AS_OF)
    pub = rec.with_base_score(contents.filter("is_published").withColumn("tags", decode_json_list("tags")), AS_OF)
    seen = interactions.select("user_id", "content_id").distinct()
    every_pair = (profiles.crossJoin(pub).join(seen, ["user_id", "content_id"], "left_anti"))
    scored = rec._personal_terms(every_pair, seed).withColumn("score_key", quantize("score"))
    n = scored.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n_all"))
    feed = diversify(scored.join(n, "user_id"), 10, n_candidates="_n_all").select(
        "user_id", F.col("rank").cast("int"), "content_id", "score")
    users_with_rows = feed.select("user_id").distinct().count()
    assert users_with_rows == profiles.count()
    want = sorted(map(tuple, feed.collect()))
    assert got == want


def test_feed_of_a_catalogue_with_very_many_categories(spark, monkeypatch):
    from tests.builders import article, interaction, table

    rng = random.Random(8)
    levels = [None, "beginner", "advanced"]
    contents = table(spark, "contents", [
        article(i, f"c{i % 21000}" if i % 5 else "c1", views=rng.randrange(60), likes=rng.randrange(9), age_days=rng.randrange(60),
                difficulty=rng.choice(levels), tags='["t1"]' if i % 4000 == 0 else None) for i in range(1, 24001)])
    users = table(spark, "users", [dict(user_id=u, preferences=p) for u, p in enumerate(
        ['["c1", "t1"]', '["c7"]', None, "[]", '["none"]'])])
    interactions = table(spark, "interactions", [
        interaction(n, n % 4, rng.randrange(1, 24001), rng.choice(["view", "like"])) for n in range(900)])
    profiles = rec.feed_profiles(users, contents, interactions, AS_OF)
    pub = rec.with_base_score(contents.withColumn("tags", decode_json_list("tags")), AS_OF)
    seen = interactions.select("user_id", "content_id").distinct()
    scored = rec._personal_terms(profiles.crossJoin(pub).join(seen, ["user_id", "content_id"], "left_anti")).withColumn(
        "score_key", quantize("score"))
    want = sorted(map(tuple, diversify(scored, 10).select("user_id", "rank", "content_id", "score").collect()))
    for most in (rec.MAX_BROADCAST_ROWS, 10):
        monkeypatch.setattr(rec, "MAX_BROADCAST_ROWS", most)
        assert sorted(map(tuple, rec.personalized_feed(users, contents, interactions, AS_OF).collect())) == want
