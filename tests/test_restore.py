"""Interactions rebuilt from events: refused events, repeated deliveries and the latest values."""

import random

from feedlake.operators import restore
from tests.builders import article, table, ts

COLUMNS = "user_id bigint, content_id bigint, interaction_type string, rating int, duration int, timestamp timestamp"


def test_restored_rows_and_reasons(spark):
    # Made-up events.
    good = [(1, 1, "view", None, 5, ts(3)), (1, 1, "view", 4, None, ts(2)), (1, 1, "view", None, 7, ts(1)), (1, 1, "view", None, 9, ts(1)),
            (1, 1, "view", None, None, ts(0)), (2, 2, "like", None, None, ts(5)), (2, 2, "like", None, None, ts(4))]
    bad = {"unknown_user": (9, 1, "view", None, None, ts(1)), "unknown_article": (1, 9, "view", None, None, ts(1)),
           "invalid_type": (1, 1, "LIKE", None, None, ts(1)), "invalid_rating": (1, 1, "view", 6, None, ts(1)),
           "no_time": (1, 1, "view", 3, None, None)}
    users = table(spark, "users", [dict(user_id=1), dict(user_id=2)])
    contents = table(spark, "contents", [article(1), article(2, published=False)])
    results = []
    for seed in (1, 2):
        rows = good + list(bad.values()) + good[:3] * seed
        random.Random(seed).shuffle(rows)
        events = restore.check_events(spark.createDataFrame(rows, COLUMNS), users, contents)
        assert {r["reject_reason"] for r in events.collect()} == {None, *bad}
        got = restore.restore_interactions(events.filter("reject_reason IS NULL"))
        results.append([tuple(r) for r in got.selectExpr("interaction_id", "user_id", "rating", "duration", "datediff('2026-04-01', created_at)",
                                                         "datediff('2026-04-01', updated_at)").orderBy("interaction_id").collect()])
    assert results == [[(1, 1, 4, 9, 3, 1), (2, 2, None, None, 5, 5)]] * 2


def test_no_events(spark):
    assert restore.restore_interactions(spark.createDataFrame([], COLUMNS)).count() == 0
