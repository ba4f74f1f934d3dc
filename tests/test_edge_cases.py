"""Hand-computed cases for the behaviours that are easy to get wrong."""

import datetime as dt

from pyspark.sql import functions as F

from feedlake.functions.columns import decode_json_list, engagement_score
from feedlake.operators import activity as act
from feedlake.operators import catalog as cat
from feedlake.operators import recommend as rec
from feedlake.operators import similarity as sim
from feedlake.operators import stats as st
from feedlake.operators.ranking import diversify, rank_within
from tests.builders import AS_OF, article, interaction, table, ts


def test_json_lists_decode_to_empty_on_anything_but_a_list(spark):
    df = spark.createDataFrame([(None,), ("",), ("oops",), ('{"a":1}',), ('["x", "x", "y"]',), ('["unterminated',)],
                               "t string")
    got = [r[0] for r in df.select(decode_json_list("t")).collect()]
    assert got == [[], [], [], [], ["x", "x", "y"], []]


def test_engagement_scores(spark):
    as_of = AS_OF
    rows = [(1250, 89, 0), (892, 67, 30), (1456, 134, 73), (743, 56, 329), (634, 45, 400), (0, 5, 0), (10, 20, 0)]
    df = spark.createDataFrame([(v, lk, as_of - dt.timedelta(days=d)) for v, lk, d in rows]
                               + [(100, 10, as_of + dt.timedelta(hours=1))], "v long, l long, c timestamp")
    got = [round(r[0], 6) for r in df.select(engagement_score("v", "l", "c", as_of)).collect()]
    assert got == [132.12, 88.762344, 123.842637, 8.183701, 7.049779, 0.0, 201.0, 20.054795]


def test_diversify_appends_leftovers_after_the_category_cap(spark):
    scored = spark.createDataFrame(
        [(1, "a", 40, 1), (1, "a", 30, 2), (1, "a", 20, 3), (1, "b", 10, 4)],
        "user_id long, category string, score_key long, content_id long")
    # Cap is max(1, 3 // 3) = 1 per category while the list is longer than the limit.
    got = [r.content_id for r in diversify(scored, 3).orderBy("rank").collect()]
    assert got == [1, 4, 2]
    short = scored.filter(F.col("content_id") != 3)
    assert [r.content_id for r in diversify(short, 3).orderBy("rank").collect()] == [1, 2, 4]


def test_rank_within_splits_a_hot_key_across_partitions(spark):
    rows = [(1, i) for i in range(500)] + [(2, i) for i in range(7)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = rank_within(df, ["k"], [F.col("v").desc()], num_partitions=6).collect()
    for r in got:
        top = 500 if r.k == 1 else 7
        assert r["rank"] == top - r.v


def test_trending_cutoff_is_inclusive_and_drafts_stay(spark):
    contents = table(spark, "contents", [article(1), article(2, published=False)])
    cutoff = AS_OF - dt.timedelta(days=7)
    inter = table(spark, "interactions", [
        interaction(1, 10, 1, "view", created_at=cutoff),
        interaction(2, 11, 1, "like", created_at=cutoff - dt.timedelta(microseconds=1)),
        interaction(3, 10, 2, "share", days_before=1),
    ])
    got = {r.content_id: r.score for r in rec.trending(inter, contents, AS_OF).collect()}
    assert got == {1: 1.0, 2: 4.0}


def test_weights_of_the_three_rankers(spark):
    contents = table(spark, "contents", [article(1, tags='["x"]')])
    inter = table(spark, "interactions", [
        interaction(i + 1, 10, 1, kind) for i, kind in
        enumerate(["view", "like", "dislike", "favorite", "share", "bookmark"])])
    assert rec.trending(inter, contents, AS_OF).first().score == 11.0
    assert rec.implicit_categories(inter, contents, AS_OF).first().weight == 9.5
    prof = {(r.kind, r.token): r.score for r in rec.interest_profile(inter, contents, AS_OF).collect()}
    assert prof == {("category", "a"): 7.0, ("tag", "x"): 7.0}


def test_preferred_difficulty_counts_only_the_first_twenty_likes(spark):
    arts = [article(i, difficulty=None) for i in range(1, 21)] + [article(21, difficulty="advanced")]
    contents = table(spark, "contents", arts)
    inter = table(spark, "interactions", [interaction(i, 10, i, "like") for i in range(1, 22)])
    got = rec.preferred_difficulty(inter, contents).collect()
    assert [(r.user_id, r.difficulty_level) for r in got] == [(10, None)]


def _seed_tables(spark):
    cats = [("IA", 3, 8, "intermediate", True), ("DevOps", 4, 12, "advanced", False),
            ("Cyber", 4, 10, "intermediate", True), ("Mobile", 4, 15, "beginner", False),
            ("Frontend", 4, 7, "intermediate", False)]
    arts = []
    for i, (c, ntags, minutes, level, feat) in enumerate(cats, start=1):
        tags = "[" + ", ".join(f'"tag{i}_{k}"' for k in range(ntags)) + "]"
        arts.append(article(i, category=c, tags=tags, difficulty=level, featured=feat, duration=minutes))
    contents = table(spark, "contents", arts)
    users = table(spark, "users", [
        dict(user_id=1, email="one@example.test", preferences='["IA", "DevOps", "Cyber"]'),
        dict(user_id=2, email="two@example.test", preferences='["IA", "Mobile", "Frontend"]'),
    ])
    inter = table(spark, "interactions", [])
    return users, contents, inter


def test_personalized_feed_on_the_seed_catalogue(spark):
    users, contents, inter = _seed_tables(spark)
    rows = rec.personalized_feed(users, contents, inter, AS_OF).orderBy("user_id", "rank").collect()
    feed = {u: [(r.content_id, round(r.score, 6)) for r in rows if r.user_id == u] for u in (1, 2)}
    assert feed[1] == [(1, 3.0), (3, 3.0), (2, 2.5), (4, 0.5), (5, 0.5)]
    assert feed[2] == [(1, 3.0), (4, 2.5), (5, 2.5), (3, 1.0), (2, 0.5)]


def test_personalized_feed_falls_back_to_most_viewed_when_nothing_is_unseen(spark):
    contents = table(spark, "contents", [article(1, views=5), article(2, views=9), article(3, published=False)])
    users = table(spark, "users", [dict(user_id=1, email="a@b.test", preferences="[]")])
    inter = table(spark, "interactions", [interaction(1, 1, 1, "dislike"), interaction(2, 1, 2, "dislike")])
    rows = rec.personalized_feed(users, contents, inter, AS_OF).orderBy("rank").collect()
    assert [(r.content_id, r.score) for r in rows] == [(2, None), (1, None)]


def test_similar_contents_prefers_engagement_over_peer_status(spark):
    contents = table(spark, "contents", [
        article(1, category="a", tags='["t"]'),
        article(2, category="a", views=10, likes=0, age_days=0),            # peer, engagement 1
        article(3, category="b", tags='["t"]', views=90, likes=0, age_days=0),  # tag match, engagement 9
    ])
    rows = sim.similar_contents(contents, AS_OF, 2).filter("content_id = 1").orderBy("rank").collect()
    assert [r.similar_id for r in rows] == [3, 2]


def test_exactly_one_tenth_is_not_a_neighbour(spark):
    users = table(spark, "users", [dict(user_id=u, email=f"{u}@x.test") for u in (1, 2)])
    likes = [interaction(i, 1, i, "like") for i in range(1, 10)] + [interaction(100, 2, 1, "like"),
                                                                     interaction(101, 2, 50, "like")]
    inter = table(spark, "interactions", likes)
    pairs = sim.user_similarity(users, inter).collect()
    assert [(r.shared, r.jaccard) for r in pairs] == [(1, 0.1)]
    assert sim.nearest_users(users, inter).count() == 0


def test_collaborative_feed_drops_drafts_after_ranking(spark):
    users = table(spark, "users", [dict(user_id=u, email=f"{u}@x.test") for u in (1, 2)])
    contents = table(spark, "contents", [article(1), article(2, published=False)])
    inter = table(spark, "interactions", [interaction(1, 1, 1, "like"), interaction(2, 2, 1, "like"),
                                          interaction(3, 2, 2, "like")])
    assert sim.collaborative_feed(users, contents, inter, limit=1).filter("user_id = 1").count() == 0


def test_preference_similarity_counts_duplicate_tags_in_the_divisor(spark):
    users = table(spark, "users", [dict(user_id=1, email="a@x.test", preferences='["a", "b"]')])
    contents = table(spark, "contents", [article(1, category="a", tags='["a", "b", "b"]')])
    assert sim.preference_similarity(users, contents).first().score == 0.5


def test_search_terms_are_wildcard_patterns(spark):
    contents = table(spark, "contents", [article(1, title="abc")])
    searches = table(spark, "searches", [
        dict(search_id=1, ts=ts(), query="a_c"), dict(search_id=2, ts=ts(), query="ABC"),
        dict(search_id=3, ts=ts(), query="  \t"), dict(search_id=4, ts=ts(), query="b\\"),
        dict(search_id=5, ts=ts(), query="abc"), dict(search_id=6, ts=ts(), query="a\\bc"),
    ])
    got = {r.search_id: (r.accepted, r.total_hits) for r in cat.search_contents(contents, searches).collect()}
    assert got == {1: (True, 1), 2: (True, 0), 3: (False, None), 4: (False, None), 5: (True, 1), 6: (True, 1)}


def test_bookmark_and_favorite_on_one_article_give_one_row(spark):
    contents = table(spark, "contents", [article(1)])
    inter = table(spark, "interactions", [interaction(1, 1, 1, "bookmark"), interaction(2, 1, 1, "favorite")])
    assert act.bookmarked_contents(inter, contents).count() == 1


def test_reading_history_pages_before_dropping_drafts(spark):
    contents = table(spark, "contents", [article(1), article(2, published=False)])
    inter = table(spark, "interactions", [interaction(1, 1, 1, "view", days_before=2),
                                          interaction(2, 1, 2, "view", days_before=1)])
    rows = act.reading_history(inter, contents, per_page=1).collect()
    assert [(r["rank"], r.page, r.content_id, r.total) for r in rows] == [(2, 2, 1, 2)]


def test_category_share_uses_all_articles_as_the_total(spark):
    contents = table(spark, "contents", [article(1)] + [article(i, published=False) for i in range(2, 9)])
    assert st.category_share(contents).first().share_pct == 13


def _commands(spark, rows):
    return table(spark, "commands", [dict(ts=ts(hours=i), **r) for i, r in enumerate(rows)])


def test_malformed_event_is_kept_and_flagged(spark):
    from feedlake.streaming import parse as ps
    env = table(spark, "envelopes", [
        dict(key="7", value='{"user_id": 7, "content_id": 1, "timestamp": "2026-01-02T03:04:05"', topic="content-views",
             partition=0, offset=1, timestamp=ts())])
    row = ps.ingest_content_views(env).first()
    assert (row.user_id, row.year, row.month, row.day) == (None, None, None, None)
    assert ps.parse_events(env).first().is_corrupt


def test_paginate_numbers_pages_per_key(spark):
    from feedlake.operators.ranking import paginate
    df = spark.createDataFrame([(1, i) for i in range(5)] + [(2, 0)], "k long, v long")
    rows = paginate(df, ["k"], [F.col("v").asc()], per_page=2).orderBy("k", "rank").collect()
    assert [(r.k, r["rank"], r.page, r.total, r.pages) for r in rows] == [
        (1, 1, 1, 5, 3), (1, 2, 1, 5, 3), (1, 3, 2, 5, 3), (1, 4, 2, 5, 3), (1, 5, 3, 5, 3), (2, 1, 1, 1, 1)]
    assert paginate(df, [], [F.col("k").asc(), F.col("v").asc()], per_page=0).first().pages == 1


def test_operator_filters_and_helpers(spark):
    import json as _json
    from feedlake.operators import events as ev
    contents = table(spark, "contents", [article(1, category="a", title="Spark notes"), article(2, category="b"),
                                         article(3, category="a", published=False)])
    inter = table(spark, "interactions", [interaction(1, 1, 1, "like"), interaction(2, 1, 2, "view")])
    assert [r.content_id for r in cat.browse_contents(contents, category="a").filter("sort_by = 'recent'")
            .collect()] == [1]
    assert {r.content_id for r in cat.browse_contents(contents, search="park").collect()} == {1}
    assert {r.content_id for r in cat.admin_contents(contents, category="a").filter("status = 'all'")
            .collect()} == {1, 3}
    ids = spark.createDataFrame([(1,), (3,)], "content_id long")
    assert [r.content_id for r in cat.lookup_contents(contents, ids).collect()] == [1]
    assert [r.content_id for r in act.user_activity(inter, contents, "view").collect()] == [2]
    assert [r.content_id for r in act.history_contents(inter, contents, "liked").collect()] == [1]
    cands = spark.createDataFrame([(1, 1), (1, 3)], "user_id long, content_id long")
    assert [r.content_id for r in act.unseen_contents(cands, inter).collect()] == [3]
    msg = ev.encode_envelope(inter, "user-interactions", "user_id", ["user_id", "content_id"], ["interaction_id"],
                             "created_at").first()
    assert msg.key == "1" and _json.loads(msg.value)["source"] == "feed-api"
