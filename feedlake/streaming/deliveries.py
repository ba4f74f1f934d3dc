"""Writing every event to the lake once, although producers retry and the broker delivers some messages twice.

Each topic is a stream of its own.  Its state holds, for every event, when it was
first delivered and which late repeats have been reported; the file sink commits
each batch exactly once, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlake.streaming.ingest import read_event_stream, write_partitioned
from feedlake.streaming.parse import INGESTERS

DELIVERY = "value binary, topic string, partition int, offset bigint, timestamp timestamp, status string"

# The day that a payload names; a value without one has an empty day.
PAYLOAD_DAY = r'"(?:timestamp|created_at)"\s*:\s*"(\d{4}-\d{2}-\d{2})'

# What the state holds: the first delivery of each event, and the places of late repeats.
FIRST = np.dtype([("digest", "S16"), ("first", "i8")])
REPORTED = np.dtype([("digest", "S16"), ("partition", "i8"), ("offset", "i8")])


def first_deliveries(envelopes: DataFrame, within: str = "1 hour", slices: int = 8) -> DataFrame:
    """The first delivery of each event of a stream (``written``) and repeats that come later than ``within`` (``late_repeat``).

    Messages of a topic with equal values are one event.  Rows should arrive in the
    order of their timestamps, in whatever batches.  Earlier repeats give no row, and
    copies of a late one give one row.  An event's state is 24 bytes and, rarely, the
    places of its late repeats; it is kept for good, as a repeat may come at any time.

    Events are looked up together by the day in their payload and ``slices`` parts of
    that day.  A part's messages of one batch, and its state, should fit a task's memory.
    """
    limit = pd.Timedelta(within) // pd.Timedelta(microseconds=1)

    def choose(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        place = ["digest", "micros", "partition", "offset"]
        rows = pd.concat([frame.drop_duplicates(place) for frame in frames], ignore_index=True)
        rows = rows.sort_values(place[1:], kind="stable").drop_duplicates(place)
        firsts, reported = state.get if state.exists else (b"", b"")
        known = np.frombuffer(firsts, FIRST)
        event = pd.factorize(np.concatenate([known["digest"], np.array(rows["digest"].tolist(), "S16")]))[0]
        time = np.concatenate([known["first"], rows["micros"].to_numpy()])
        begins = np.unique(event, return_index=True)[1]  # events are numbered as they appear, the stored ones first
        written = np.isin(np.arange(len(known), len(event)), begins)
        late = rows[time[len(known):] > time[begins][event[len(known):]] + limit]
        late = late.drop_duplicates(["digest", "partition", "offset"])
        if reported and len(late):
            old = set(np.frombuffer(reported, REPORTED).tolist())
            places = np.array(list(zip(late["digest"], late["partition"], late["offset"])), REPORTED).tolist()
            late = late[[p not in old for p in places]]
        new = rows[written]
        if len(new) or len(late):
            add = np.array(list(zip(new["digest"], new["micros"])), FIRST).tobytes()
            more = np.array(list(zip(late["digest"], late["partition"], late["offset"])), REPORTED).tobytes()
            state.update((firsts + add, reported + more))
            yield pd.concat([new.assign(status="written"), late.assign(status="late_repeat")])[
                ["value", "topic", "partition", "offset", "timestamp", "status"]]

    digest = F.unhex(F.substring(F.coalesce(F.sha2("value", 256), F.lit("0" * 32)), 1, 32))
    rows = envelopes.select(
        "value", "topic", "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("micros"), digest.alias("digest"),
        F.coalesce(F.regexp_extract(F.col("value").cast("string"), PAYLOAD_DAY, 1), F.lit("")).alias("day"),
        F.pmod(F.xxhash64("value"), F.lit(slices)).alias("slice"))
    return rows.groupBy("topic", "day", "slice").applyInPandasWithState(
        choose, DELIVERY, "firsts binary, reported binary", "append", GroupStateTimeout.NoTimeout)


def run_ingest_once(spark: SparkSession, source: str, base_path: str, trigger: str | None = "30 seconds",
                    max_files_per_trigger: int | None = None) -> dict[str, StreamingQuery]:
    """Stream each lake topic to ``<topic>/status=written``, partitioned by date, and late repeats to ``<topic>/status=late_repeat``."""
    queries = {}
    for topic, ingest in INGESTERS.items():
        stream = first_deliveries(read_event_stream(spark, source, [topic], max_files_per_trigger))
        queries[topic] = write_partitioned(ingest(stream, "status"), f"{base_path}/{topic}", f"{base_path}/_checkpoints/{topic}", trigger,
                                           partition_by=["status", "year", "month", "day"])
    return queries
