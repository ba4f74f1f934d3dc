"""Changes followed live equal the command log applied in one pass, whatever the batches and restarts."""

import tempfile

import pytest
from feedlake.plans.common import tables
from feedlake.streaming.changes import follow_commands
from tests.builders import article, interaction, table, ts
from tests.compare import diff


def follow(spark, contents, interactions, batches, restart_after=None):
    source, out, state = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("commands-", "changes-", "state-"))
    for number, batch in enumerate(batches):
        batch.coalesce(1).write.mode("append").parquet(source)
        if number == restart_after or number == len(batches) - 1:
            follow_commands(spark, source, contents, interactions, out, state, None, 1).awaitTermination()
    return spark.read.parquet(out)


def test_each_kind_of_change(spark):
    contents = table(spark, "contents", [article(1), article(2), article(3, published=False)])
    interactions = table(spark, "interactions", [interaction(10, 1, 1, "like"), interaction(11, 2, 1, "view", rating=2)])

    def command(seq, op, user, content=None, kind=None, **extra):
        return dict(seq=seq, ts=ts(0, seq), op=op, user_id=user, content_id=content, interaction_type=kind, **extra)

    first = [command(100, "toggle", 1, 1, "like"), command(101, "toggle", 1, 1, "like"), command(102, "read", 1, 2),
             command(103, "read", None, 2), command(104, "read", 1, 3), command(105, "upsert", 2, 1, "view", duration=9),
             command(106, "upsert", 2, 1, "view"), command(107, "delete", 1, interaction_id=10)]
    second = [command(108, "delete", 2, interaction_id=101), command(109, "delete", 1, 2, "share", interaction_id=101),
              command(110, "delete", 2, 1, "view"), command(111, "delete", 2, 1, "view"), command(112, "toggle", 1, 1, "love")]
    got = follow(spark, contents, interactions, [table(spark, "commands", first), table(spark, "commands", second)], restart_after=0)
    assert [tuple(r) for r in got.orderBy("seq").select("seq", "change", "interaction_id", "interaction_type", "rating", "duration").collect()] == [
        (100, "delete", 10, "like", None, None), (101, "insert", 101, "like", None, None), (102, "insert", 102, "view", None, None),
        (105, "update", 11, "view", 2, 9), (109, "delete", 101, "like", None, None), (110, "delete", 11, "view", 2, 9)]
