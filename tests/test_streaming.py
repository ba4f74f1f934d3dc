"""Streaming jobs on file sources: late rows, closed windows, restarts and batch/stream agreement."""

import datetime as dt
import json
import os
import tempfile

from feedlake.plans.common import materialize
from tests.builders import table

DAY = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def _at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def _write_batches(spark, folder, batches):
    """One Parquet file per batch, with rising modification times; rows are made up for the test."""
    offset = 0
    for i, rows in enumerate(batches):
        env = []
        for minute, user in rows:
            payload = {"user_id": user, "content_id": 1, "interaction_type": "view", "duration": None,
                       "rating": None, "session_id": "s", "event_id": f"e{offset}",
                       "timestamp": _at(minute).strftime("%Y-%m-%dT%H:%M:%S"), "source": "test"}
            env.append(dict(key=str(user), value=json.dumps(payload), topic="content-views", partition=0,
                            offset=offset, timestamp=_at(minute)))
            offset += 1
        path = os.path.join(folder, f"batch-{i}")
        table(spark, "envelopes", env).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"part-{i:03d}.parquet")
                os.link(os.path.join(path, name), target)
                os.utime(target, (1_000_000 + i * 100, 1_000_000 + i * 100))


def test_stored_tables_land_in_the_named_folder(spark):
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    spark.conf.set("spark.feedlake.output.dir", out)
    try:
        rows = materialize(spark.range(3), "numbers")
    finally:
        spark.conf.unset("spark.feedlake.output.dir")
    (name,) = os.listdir(out)
    assert name.startswith("numbers-") and spark.read.parquet(f"{out}/{name}").count() == rows.count() == 3
