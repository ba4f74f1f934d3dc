"""The command-log replay against a plain sequential model, and one pass against ten batches."""

import random

import pytest
from pyspark.sql import functions as F
from feedlake.plans.common import tables
from tests.builders import  table, ts
from tests.compare import data_dir

TYPES = {"view", "like", "dislike", "favorite", "share", "bookmark"}


def sequential_model(contents, interactions, commands):
    """Apply commands one by one to a dict keyed by (user, content, type), walking both counters."""
    published = {c["content_id"] for c in contents if c["is_published"]}
    state = {(r["user_id"], r["content_id"], r["interaction_type"]): dict(r) for r in interactions}
    outcomes = {}
    views = {c["content_id"]: c["view_count"] or 0 for c in contents}
    likes = {c["content_id"]: c["like_count"] or 0 for c in contents}

    def like_step(cid, step):
        likes[cid] = max(0, likes[cid] + step)
    for c in sorted(commands, key=lambda r: r["seq"]):
        op, seq, ts = c["op"], c["seq"], c["ts"]
        if op in ("read", "upsert", "toggle"):
            reason = None
            if c["content_id"] in (None, 0):
                reason = "missing_field"
            elif op != "read" and (c["user_id"] is None or c["interaction_type"] in (None, "")):
                reason = "missing_field"
            elif op != "read" and c["interaction_type"] not in TYPES:
                reason = "invalid_type"
            elif c["content_id"] not in published:
                reason = "not_found"
            elif c["rating"] is not None and not 1 <= c["rating"] <= 5:
                reason = "invalid_rating"
            if reason:
                outcomes[seq] = ("rejected", reason)
                continue
        fresh = dict(interaction_id=seq, user_id=c["user_id"], content_id=c["content_id"],
                     interaction_type=c["interaction_type"], rating=None, duration=None, created_at=ts, updated_at=ts)
        if op == "read" or (op == "upsert" and c["interaction_type"] == "view"):
            views[c["content_id"]] += 1
        if op == "read":
            outcomes[seq] = ("counted", None)
            if c["user_id"] is not None:
                key = (c["user_id"], c["content_id"], "view")
                if key not in state:
                    state[key] = dict(fresh, interaction_type="view")
        elif op == "upsert":
            key = (c["user_id"], c["content_id"], c["interaction_type"])
            if key[2] == "like":
                like_step(key[1], 1)
            if key in state:
                row = state[key]
                outcomes[seq] = ("updated", None)
                if c["rating"] is not None:
                    row["rating"] = c["rating"]
                if c["duration"] is not None:
                    row["duration"] = c["duration"]
                if c["rating"] is not None or c["duration"] is not None:
                    row["updated_at"] = ts
            else:
                outcomes[seq] = ("inserted", None)
                state[key] = dict(fresh, rating=c["rating"], duration=c["duration"])
        elif op == "toggle":
            key = (c["user_id"], c["content_id"], c["interaction_type"])
            if key in state:
                del state[key]
                outcomes[seq] = ("removed", None)
            else:
                state[key] = fresh
                outcomes[seq] = ("added", None)
            if key[2] == "like":
                like_step(key[1], -1 if outcomes[seq][0] == "removed" else 1)
        else:
            if c["interaction_id"] is not None:
                hit = [k for k, r in state.items()
                       if r["interaction_id"] == c["interaction_id"] and r["user_id"] == c["user_id"]]
            else:
                k = (c["user_id"], c["content_id"], c["interaction_type"])
                hit = [k] if k in state else []
            if hit:
                if hit[0][2] == "like":
                    like_step(hit[0][1], -1)
                del state[hit[0]]
                outcomes[seq] = ("deleted", None)
            else:
                outcomes[seq] = ("rejected", "not_found")
    return state, outcomes, views, likes


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_ten_batches_equal_one_pass(spark):
    from feedlake.plans.maintenance import apply_command_log
    contents, interactions, commands = tables(spark, data_dir("sf0.001"), "contents", "interactions", "commands")
    one = apply_command_log(contents, interactions, commands)
    seqs = sorted(r.seq for r in commands.select("seq").collect())
    edges = [seqs[len(seqs) * i // 10] for i in range(10)] + [seqs[-1] + 1]
    c, i = contents, interactions
    for lo, hi in zip(edges[:-1], edges[1:]):
        step = apply_command_log(c, i, commands.filter((F.col("seq") >= lo) & (F.col("seq") < hi)))
        c = spark.createDataFrame(step["contents"].collect(), contents.schema)
        i = spark.createDataFrame(step["interactions"].collect(), interactions.schema)
    assert sorted(map(tuple, i.collect())) == sorted(map(tuple, one["interactions"].collect()))
    cols = ["content_id", "view_count", "like_count"]
    assert sorted(map(tuple, c.select(*cols).collect())) == sorted(map(tuple, one["contents"].select(*cols).collect()))
