"""Articles and profiles as they were: effective times, deletes, late inserts and unknown ids."""

import json

from feedlake.operators import versions as ver
from tests.builders import article, interaction, table, ts


def edit(seq, days, op, content_id=None, **body):
    return dict(seq=seq, ts=ts(days), op=op, content_id=content_id, body=json.dumps(body) if body else None)


def test_interactions_see_only_earlier_edits(spark):
    contents = table(spark, "contents", [article(1, "old", difficulty="beginner"), article(2, "kept")])
    users = table(spark, "users", [dict(user_id=1, preferences='["a"]', is_active=True)])
    edits = table(spark, "content_edits", [
        edit(100, 20, "patch", 1, category="new"), edit(101, 25, "patch", 1, difficulty_level=None),  # the second waits for the first
        edit(102, 10, "delete", 1), edit(103, 9, "patch", 1, category="too late"),
        edit(104, 8, "insert", title="t", category="late"), edit(105, 7, "delete", 999), edit(106, 7, "patch", 2, category=None)])
    patches = table(spark, "user_patches", [
        dict(seq=1, ts=ts(15), user_id=1, mode="admin", patch='{"is_active": false}'),
        dict(seq=2, ts=ts(12), user_id=1, mode="self", patch='{"preferences": ["b", "c"], "is_active": true}'),
        dict(seq=3, ts=ts(11), user_id=1, mode="self", patch="oops")])
    days = {1: (1, 1, 22), 2: (1, 1, 20), 3: (1, 1, 10), 4: (1, 104, 9), 5: (1, 104, 8), 6: (9, 2, 1), 7: (1, 77, 13), 8: (1, 1, 12)}
    rows = [interaction(i, u, c, "view", d) for i, (u, c, d) in days.items()]
    rows.append(dict(interaction_id=9, user_id=1, content_id=2, interaction_type="view", created_at=None))
    got = ver.interactions_as_they_were(table(spark, "interactions", rows), ver.article_versions(contents, edits),
                                        ver.profile_versions(users, patches))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {
        1: ("old", "beginner", True, ["a"], True), 2: ("new", None, True, ["a"], True),
        3: (None, None, None, ["b", "c"], False), 4: (None, None, None, ["b", "c"], False),
        5: ("late", None, True, ["b", "c"], False), 6: ("kept", None, True, None, None),
        7: (None, None, None, ["a"], False), 8: ("new", None, True, ["b", "c"], False), 9: (None,) * 5}


def test_each_moment_has_one_version(spark):
    contents = table(spark, "contents", [article(1, "a")])
    edits = table(spark, "content_edits", [edit(100 + n, 5 - n // 2, "patch", 1, category=str(n)) for n in range(6)])
    versions = sorted(ver.article_versions(contents, edits).collect(), key=lambda r: (r["valid_from"] is not None, r["valid_from"]))
    assert [r["category"] for r in versions] == ["a", "1", "3", "5"]
    assert [r["valid_to"] for r in versions] == [r["valid_from"] for r in versions[1:]] + [None]
