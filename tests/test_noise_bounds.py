"""Which articles noise can bring into a feed: against trying noises, and against the feeds themselves."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from feedlake.functions.columns import decode_json_list
from feedlake.operators import recommend as rec
from feedlake.plans.common import tables
from tests.builders import AS_OF, article, interaction, table
from tests.compare import data_dir

LOW, HIGH = -100_000, 100_000


def plain_feed(scores, noises, categories, limit):
    """The feed for one choice of noises; scores in millionths, None for articles without one."""
    order = sorted(scores, key=lambda c: (scores[c] is None, -(scores[c] or 0) - (noises[c] if scores[c] is not None else 0), c))
    if len(order) > limit:
        seen, late = {}, []
        for c in order:
            seen[categories[c]] = seen.get(categories[c], 0) + 1
            if seen[categories[c]] > max(1, limit // 3):
                late.append(c)
        order = [c for c in order if c not in late] + late
    return set(order[:limit])


def scores_of_every_pair(users, contents, interactions):
    profiles = rec.feed_profiles(users, contents, interactions, AS_OF)
    pub = rec.with_base_score(contents.filter("is_published").withColumn("tags", decode_json_list("tags")), AS_OF)
    pairs = profiles.crossJoin(pub).join(interactions.select("user_id", "content_id").distinct(), ["user_id", "content_id"], "left_anti")
    by_user = {}
    for r in rec._personal_terms(pairs).select("user_id", "content_id", "category", "score").collect():
        scores, categories = by_user.setdefault(r.user_id, ({}, {}))
        scores[r.content_id], categories[r.content_id] = None if r.score is None else round(r.score * 1e6), r.category
    return by_user


def compare(spark, users, contents, interactions, limit, feeds_of):
    found = {}
    for r in rec.feed_noise_bounds(users, contents, interactions, AS_OF, limit).collect():
        found.setdefault(r.user_id, {})[r.content_id] = r.certain
    every = scores_of_every_pair(users, contents, interactions)
    assert every
    for user, (scores, categories) in every.items():
        feeds = list(feeds_of(scores, categories))
        assert found[user] == {c: all(c in f for f in feeds) for c in set().union(*feeds)}, user


@pytest.mark.parametrize("seed", range(3))
def test_bounds_equal_trying_all_extreme_noises(spark, seed):
    chance = random.Random(seed)
    contents = table(spark, "contents", [
        article(i, chance.choice("abc"[:1 + seed]), views=chance.randrange(4), age_days=chance.randrange(4), featured=i == 3,
                **({"created_at": None} if i == 5 else {})) for i in range(1, 10)])
    users = table(spark, "users", [dict(user_id=u, preferences=p) for u, p in enumerate(['["a"]', None, "[]"])])
    interactions = table(spark, "interactions", [interaction(1, 1, 4, "view"), interaction(2, 2, 1, "like")])
    for limit in (3, 6):
        compare(spark, users, contents, interactions, limit, lambda scores, categories: (
            plain_feed(scores, dict(zip(scores, noises)), categories, limit)
            for noises in itertools.product((LOW, HIGH), repeat=len(scores))))


def test_bounds_on_whole_tables(spark):
    """Each article's place is worst and best at the two choices that favour it least and most."""
    users, contents, interactions = tables(spark, data_dir("sf0.001"), "users", "contents", "interactions")

    def feeds(scores, categories):
        for own, others in ((LOW, HIGH), (HIGH, LOW)):
            for c in scores:
                yield c, own, plain_feed(scores, {x: own if x == c else others for x in scores}, categories, 10)

    found = {}
    for r in rec.feed_noise_bounds(users, contents, interactions, AS_OF).collect():
        found.setdefault(r.user_id, {})[r.content_id] = r.certain
    every = scores_of_every_pair(users, contents, interactions)
    for user in sorted(every)[:12]:
        possible, certain = set(), set()
        for c, own, feed in feeds(*every[user]):
            if c in feed:
                (possible if own == HIGH else certain).add(c)
        assert found[user] == {c: c in certain for c in possible}, user
    feed = rec.personalized_feed(users, contents, interactions, AS_OF).select("user_id", "content_id", "score")
    bounds = rec.feed_noise_bounds(users, contents, interactions, AS_OF)
    assert feed.join(bounds.select("user_id", "content_id"), ["user_id", "content_id"], "left_anti").count() == 0
    assert bounds.filter("certain").groupBy("user_id").count().agg(F.max("count")).first()[0] <= 10
