"""Profile patches, signups, the noisy feed, approximate window counts and event round trips."""

import json

from pyspark.sql import functions as F

from feedlake.functions.columns import decode_json_list
from feedlake.operators import events as ev
from feedlake.operators import recommend as rec
from feedlake.plans.common import tables
from feedlake.streaming import parse as ps
from tests.builders import AS_OF, table, ts
from tests.compare import data_dir


def _users(spark):
    return table(spark, "users", [
        dict(user_id=1, email="a@x.test", name="Ann", preferences='["ai"]', is_admin=False, is_active=True,
             updated_at=ts(100)),
        dict(user_id=2, email="b@x.test", name="Bob", preferences="oops", is_admin=False, is_active=True,
             updated_at=ts(100)),
    ])


def _patches(spark, rows):
    return table(spark, "user_patches", [dict(ts=ts(hours=i), **r) for i, r in enumerate(rows)])


def test_noisy_feed_stays_within_the_noise_span_and_reruns_agree(spark):
    users, contents, interactions = tables(spark, data_dir("sf0.001"), "users", "contents", "interactions")
    plain = rec.score_candidates(users, contents, interactions, AS_OF)
    noisy = rec.personalized_feed(users, contents, interactions, AS_OF, seed=7)
    again = rec.personalized_feed(users, contents, interactions, AS_OF, seed=7)
    assert sorted(map(tuple, noisy.collect())) == sorted(map(tuple, again.collect()))
    counts = noisy.groupBy("user_id").count().collect()
    assert all(r["count"] <= 10 for r in counts)
    from feedlake.operators.recommend import _personal_terms, feed_profiles, with_base_score
    prof = feed_profiles(users, contents, interactions, AS_OF)
    pub = with_base_score(contents.filter("is_published").withColumn("tags", decode_json_list("tags")), AS_OF)
    exact = _personal_terms(noisy.select("user_id", "content_id").join(prof, "user_id").join(pub, "content_id"))
    joined = noisy.join(exact.select("user_id", "content_id", F.col("score").alias("exact")), ["user_id", "content_id"])
    assert joined.filter(F.abs(F.col("score") - F.col("exact")) > 0.1 + 1e-9).count() == 0
    assert plain.count() > 0


def test_approximate_window_counts_stay_close_to_exact(spark):
    (env,) = tables(spark, data_dir("sf0.01"), "envelopes")
    exact = ps.window_metrics(env).alias("e")
    approx = ps.window_metrics(env, approximate=True).alias("a")
    j = exact.join(approx, ["window_start", "topic"])
    bad = j.filter(
        (F.col("a.event_count") != F.col("e.event_count"))
        | (F.col("a.unique_users") > F.col("a.event_count"))
        | ~((F.abs(F.col("a.unique_users") - F.col("e.unique_users")) <= F.greatest(
            F.lit(2.0), F.col("e.unique_users") * 0.1))))
    assert j.count() == exact.count()
    assert bad.count() <= 0.01 * j.count()


def test_encoded_messages_parse_back(spark):
    events = spark.createDataFrame([(1, 7, 3, "like", ts())], "seq long, user_id long, content_id long, "
                                   "interaction_type string, ts timestamp")
    msg = ev.interaction_messages(events).first()
    payload = json.loads(msg.value)
    assert msg.topic == "content-reactions" and msg.key == "7"
    assert payload["duration"] is None and payload["source"] == "feed-api" and payload["session_id"]
    env = ev.envelope_rows(ev.interaction_messages(events).join(events.select("seq", "ts"), "seq"), "ts").select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), "timestamp")
    row = ps.ingest_content_reactions(env).first()
    assert (row.user_id, row.content_id, row.interaction_type, row.event_id) == (7, 3, "like", payload["event_id"])
    assert row.timestamp == ts().replace(tzinfo=None)


def test_published_messages_parse_back(spark, tmp_path, monkeypatch):
    from feedlake.plans import events as jobs

    monkeypatch.setattr(jobs, "output_path", lambda spark, name: str(tmp_path / name))
    base = data_dir("sf0.001")
    for job, topic in ((jobs.encode_new_content, "new-content"), (jobs.encode_user_events, "user-events"),
                       (jobs.encode_metrics, "analytics-metrics"), (jobs.encode_rec_feedback, "recommendations")):
        rows = job(spark, base)
        sent = [json.loads(r.value) for r in spark.read.parquet(str(tmp_path / topic)).select("value").collect()]
        assert len(sent) == rows.count() == len({m["event_id"] for m in sent}) > 0
        assert all(m["source"] == "feed-api" and len(m["timestamp"]) == 26 for m in sent)
        assert set(rows.columns) - {"topic", "key", "seq"} <= set(sent[0])
    env = spark.read.parquet(str(tmp_path / "new-content")).withColumns(
        {"topic": F.lit("new-content"), "partition": F.lit(0), "offset": F.lit(0).cast("long")})
    cols = ["content_id", "title", "tags", "created_at", "event_id"]
    (contents,) = tables(spark, base, "contents")
    want = ev.encode_new_content(contents, decode_json_list("tags")).select(*cols)
    assert sorted(map(tuple, ps.ingest_new_content(env).select(*cols).collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr)
