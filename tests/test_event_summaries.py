"""Summaries of event streams against exact counts, whole, in batches and after a restart; sessions against a plain walk."""

import datetime as dt
import json
import os
import random
import tempfile
from collections import Counter

from feedlake.operators.sessions import reading_sessions
from feedlake.plans import event_summaries, lake
from feedlake.streaming import summaries
from tests.builders import table
from tests.compare import data_dir

START = dt.datetime(2026, 1, 31, 22, tzinfo=dt.timezone.utc)


def view(offset, minute, user, article):
    """A made-up view event."""
    return dict(key=str(user), value=json.dumps(dict(user_id=user, content_id=article)), topic="content-views", partition=0,
                offset=offset, timestamp=START + dt.timedelta(minutes=minute))


def write_batch(spark, folder, number, rows):
    path = tempfile.mkdtemp(prefix="batch-", dir="/tmp") + "/rows"
    table(spark, "envelopes", rows).coalesce(1).write.parquet(path)
    (name,) = [n for n in os.listdir(path) if n.endswith(".parquet")]
    os.link(os.path.join(path, name), os.path.join(folder, f"part-{number:03d}.parquet"))
    os.utime(os.path.join(folder, f"part-{number:03d}.parquet"), (1_000_000 + number, 1_000_000 + number))


def test_reach_is_close_to_exact_counts(spark):
    exact = {(r.window_start, r.topic): r for r in lake.window_metrics(spark, data_dir("sf0.1")).collect()}
    stored = summaries.reach_summaries(lake.tables(spark, data_dir("sf0.1"), "envelopes")[0]).collect()
    assert {(r.window_start, r.topic): r.event_count for r in stored} == {k: r.event_count for k, r in exact.items()}
    rows = event_summaries.reach_rollup(spark, data_dir("sf0.1"))
    ids = summaries.interaction_ids(lake.tables(spark, data_dir("sf0.1"), "envelopes")[0])
    ids.createOrReplaceTempView("ids")
    plain = {(r.p, r.s, r.topic): r for p in ("hour", "day") for r in spark.sql(
        f"SELECT '{p}' p, date_trunc('{p}', timestamp) s, topic, count(*) n, count(DISTINCT user_id) u, count(DISTINCT content_id) c "
        "FROM ids GROUP BY ALL").collect()}
    found = {(r.period, r.period_start, r.topic): r for r in rows.collect()}
    assert found.keys() == plain.keys()
    off = 0
    for key, want in plain.items():
        got = found[key]
        assert got.event_count == want.n
        off += any(abs(a - b) > max(2 if b < 20 else 0, b / 10) for a, b in ((got.unique_users, want.u), (got.unique_content, want.c)))
    assert off <= len(plain) / 100


def test_streamed_reach_summaries_merge_to_the_batch_result(spark):
    source, out = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("source-", "out-"))
    rows = [view(i, i % 170, i % 37, i % 11) for i in range(600)]
    write_batch(spark, source, 0, rows[:250])
    pattern = os.path.join(source, "part-*.parquet")
    summaries.run_reach_summaries(spark, pattern, out, trigger=None, delay="4 hours").awaitTermination()
    write_batch(spark, source, 1, rows[250:])
    write_batch(spark, source, 2, [view(1000, 3000, 1, 1)])
    summaries.run_reach_summaries(spark, pattern, out, trigger=None, delay="4 hours", max_files_per_trigger=1).awaitTermination()
    schema = summaries.reach_summaries(spark.read.parquet(pattern)).schema
    streamed = spark.read.schema(schema).parquet(f"{out}/reach-summaries")
    for period in ("hour", "day"):
        assert sorted(map(tuple, summaries.reach(streamed, period).collect())) == sorted(
            map(tuple, summaries.reach(summaries.reach_summaries(table(spark, "envelopes", rows)), period).collect()))


def test_frequent_articles_are_found_whatever_the_batches(spark):
    chance, size = random.Random(6), 40
    rows = [view(i, chance.choice([5, 50, 130, 1500]) + chance.random() * 50, 1, int(chance.paretovariate(0.6)) % 3000) for i in range(6000)]
    source = tempfile.mkdtemp(prefix="source-", dir="/tmp")
    for n in range(3):
        write_batch(spark, source, n, rows[n::3])
    partial = summaries.article_counts(spark.read.parquet(os.path.join(source, "part-*.parquet")), size)
    hourly = summaries.hourly_articles(partial, size)
    assert hourly.groupBy("hour").count().filter(f"count > {size + 1}").isEmpty()
    for period, form in (("day", "%Y-%m-%d"), ("month", "%Y-%m")):
        exact = Counter((r["timestamp"].strftime(form), json.loads(r["value"])["content_id"]) for r in rows)
        totals = Counter(r["timestamp"].strftime(form) for r in rows)
        found = {(r.period_start.strftime(form), r.content_id): r for r in summaries.frequent_articles(hourly, period, 0.05, size).collect()}
        assert found.keys() >= {k for k, n in exact.items() if n >= 0.05 * totals[k[0]]}
        for (start, article), r in found.items():
            n, total = exact[start, article], totals[start]
            assert r.period_events == total and n - total / (size + 1) <= r.events <= n
            assert n >= (0.05 - 1 / (size + 1)) * total


def test_frequent_articles_of_the_stored_stream(spark):
    found = {(r.period, r.period_start, r.content_id): (r.events, r.period_events)
             for r in event_summaries.frequent_articles(spark, data_dir("sf0.01")).collect()}
    summaries.interaction_ids(lake.tables(spark, data_dir("sf0.01"), "envelopes")[0]).createOrReplaceTempView("ids")
    plain = spark.sql("SELECT p, date_trunc(p, timestamp) s, content_id, count(*) n, sum(count(*)) OVER (PARTITION BY p, date_trunc(p, timestamp)) "
                      "total FROM ids, (SELECT explode(array('day', 'month')) p) WHERE content_id IS NOT NULL GROUP BY ALL").collect()
    exact = {(r.p, r.s, r.content_id): (r.n, r.total) for r in plain}
    assert found.items() <= exact.items()
    assert found.keys() >= {k for k, (n, total) in exact.items() if n >= 0.01 * total}


def test_sessions_equal_a_plain_walk(spark):
    chance, pause = random.Random(7), dt.timedelta(minutes=30)
    rows = [(chance.choice([1, 1, 1, 2, None]), START + dt.timedelta(minutes=30 * chance.randrange(200), microseconds=chance.choice([0, 0, 1])),
             chance.choice([None, 1, 2, 3])) for _ in range(250)] + [(3, None, 1), (4, START, None), (4, START, None)]
    found = reading_sessions(spark.createDataFrame(rows, "user_id long, time timestamp, content_id long"))
    want = []
    for user in (1, 2, 4):
        own = sorted(((t, c) for u, t, c in rows if u == user), key=lambda x: x[0])
        groups = [[own[0]]]
        for before, event in zip(own, own[1:]):
            if event[0] - before[0] > pause:
                groups.append([])
            groups[-1].append(event)
        want += [(user, g[0][0], g[-1][0], len(g), len({c for _, c in g if c is not None})) for g in groups]
    got = [(r.user_id, r.session_start.astimezone(dt.timezone.utc), r.session_end.astimezone(dt.timezone.utc), r.events, r.articles)
           for r in found.collect()]
    assert sorted(got) == sorted(want)
