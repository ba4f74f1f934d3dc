"""Strict JSON, missing dates and patches that arrive out of time order."""

from feedlake.functions.columns import decode_json_list, engagement_score, strict_json, truthy
from feedlake.operators import recommend as rec
from feedlake.streaming import parse

from .builders import AS_OF, table, ts


def test_json_lists_are_read_strictly(spark):
    cases = {'["a", 1, null, "b", "a"]': ["a", "b", "a"], "['a']": [], '["a"] junk': [], '["a"]]': [], '["a"]}': [], '"a"': [],
             '"a", "b"': [], '{"a": 1}': [], "[]": [], "": [], " [\"a\"] ": ["a"], '["a"': []}
    got = spark.createDataFrame([(c,) for c in [*cases, None]], "t string").select("t", decode_json_list("t")).collect()
    assert {r[0]: r[1] for r in got} == {**cases, None: []}


def test_truth_follows_the_json_type(spark):
    cases = {'"false"': True, "false": False, "true": True, "0": False, "0.0": False, "2": True, '""': False, "null": False,
             "[]": False, "[0]": True, "{}": False, "nonsense": False}
    got = spark.createDataFrame([(c,) for c in cases], "t string").select("t", truthy(strict_json("t"))).collect()
    assert {r[0]: r[1] for r in got} == cases


def test_payload_fields_of_another_type_are_null(spark):
    # Messages made up for the test.
    values = ['{"user_id": 7, "interaction_type": 5, "timestamp": 2026, "rating": 4.5, "session_id": "s"}',
              '{"user_id": "7", "timestamp": "2026-01-01T00:00:00"} tail', "{'user_id': 7}", "[1]"]
    rows = [{"topic": "user-interactions", "partition": 0, "offset": i, "value": v} for i, v in enumerate(values)]
    env = table(spark, "envelopes", rows)
    got = parse.ingest_user_interactions(env).orderBy("offset").collect()
    assert [r.user_id for r in got] == [7, None, None, None]
    assert (got[0].interaction_type, got[0].timestamp, got[0].rating, got[0].session_id) == (None, None, None, "s")
    assert [r.is_corrupt for r in parse.parse_events(env).orderBy("offset").collect()] == [False, True, True, True]


def test_articles_without_a_date_have_no_score_and_rank_last(spark):
    contents = table(spark, "contents", [
        {"content_id": i, "category": "ai", "is_published": True, "is_featured": i == 3, "view_count": 10 * i,
         "like_count": i, "created_at": None if i in (2, 3) else ts(5)} for i in range(1, 6)])
    scores = dict(contents.select("content_id", engagement_score("view_count", "like_count", "created_at", AS_OF)).collect())
    assert [i for i, s in scores.items() if s is None] == [2, 3]
    users = table(spark, "users", [{"user_id": 1, "preferences": "[]"}])
    feed = rec.personalized_feed(users, contents, table(spark, "interactions", []), AS_OF).orderBy("rank").collect()
    assert [r.content_id for r in feed][-2:] == [2, 3] and [r.score is None for r in feed] == [False] * 3 + [True] * 2
