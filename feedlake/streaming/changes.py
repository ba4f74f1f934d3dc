"""The command log followed live: every change to the interactions table as it happens.

The state holds the current interactions, spread over tasks by user and, so that one
very active user doesn't burden a single task, by ``SLICES`` slices of the articles.
A delete by id doesn't say which slice holds the row, so it goes to all slices of its user.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from feedlake.operators.maintenance import KEY, ROW_COLUMNS, check_commands
from feedlake.sources.tables import ddl
from feedlake.streaming.ingest import stream_path

SLICES = 16
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Times are microseconds inside the state.
_PLACE = "content_id bigint, interaction_type string"
_VALUES = "interaction_id bigint, rating int, duration int, created_at bigint, updated_at bigint"
_CHANGE = f"seq bigint, change string, user_id bigint, {_PLACE}, {_VALUES}"

CHANGES_DDL = f"seq bigint, change string, {ddl('interactions')}"


class CurrentRows(StatefulProcessor):
    """One user's current interactions on one slice of the articles, changed by commands in seq order."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rows = handle.getMapState("rows", _PLACE, _VALUES)
        self.places = handle.getMapState("places", "interaction_id bigint", _PLACE)

    def _store(self, place: tuple, values: tuple) -> None:
        self.rows.updateValue(place, values)
        self.places.updateValue((values[0],), place)

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        r = initialState
        self._store((r.content_id, r.interaction_type), (r.interaction_id, r.rating, r.duration, r.created_at, r.updated_at))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        for c in sorted(rows, key=lambda r: r.seq):
            place = (c.content_id, c.interaction_type)
            if c.target_id is not None:
                place = self.places.getValue((c.target_id,))
            found = self.rows.getValue(tuple(place)) if place is not None else None
            change = values = None
            if found is None:
                if c.op != "delete":
                    change, values = "insert", (c.seq, c.rating, c.duration, c.ts, c.ts)
                    self._store(place, values)
            elif c.op in ("toggle", "delete"):
                change, values = "delete", tuple(found)
                self.rows.removeKey(tuple(place))
                self.places.removeKey((values[0],))
            elif c.op == "upsert" and (c.rating is not None or c.duration is not None):
                row_id, rating, duration, created, _ = found
                change, values = "update", (row_id, rating if c.rating is None else c.rating,
                                            duration if c.duration is None else c.duration, created, c.ts)
                self._store(place, values)
            if change:
                yield Row(seq=c.seq, change=change, user_id=key[0], content_id=place[0], interaction_type=place[1],
                          interaction_id=values[0], rating=values[1], duration=values[2], created_at=values[3], updated_at=values[4])

    def close(self) -> None:
        pass


def _slice() -> F.Column:
    return F.pmod(F.hash("content_id"), F.lit(SLICES))


def interaction_changes(commands: DataFrame, contents: DataFrame, interactions: DataFrame) -> DataFrame:
    """Inserts, updates and deletes that a stream of commands makes to the given interactions.

    Commands must arrive in seq order, in whatever batches.  Rejected and anonymous
    ones change nothing.  ``interactions`` is read once, when the stream first starts.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package installed
    by_id = (F.col("op") == "delete") & F.col("interaction_id").isNotNull()
    is_read = F.col("op") == "read"
    routed = (check_commands(commands, contents).filter("reject_reason IS NULL AND user_id IS NOT NULL")
              .select("user_id", F.explode(F.when(by_id, F.sequence(F.lit(0), F.lit(SLICES - 1))).otherwise(F.array(_slice())))
                      .alias("slice"),
                      "seq", F.unix_micros("ts").alias("ts"), "op", "content_id",
                      F.when(is_read, "view").otherwise(F.col("interaction_type")).alias("interaction_type"),
                      F.when(by_id, F.col("interaction_id")).alias("target_id"),
                      F.when(~is_read, F.col("rating")).alias("rating"), F.when(~is_read, F.col("duration")).alias("duration")))
    current = interactions.select("user_id", _slice().alias("slice"), "content_id", "interaction_type", "interaction_id", "rating",
                                  "duration", F.unix_micros("created_at").alias("created_at"),
                                  F.unix_micros("updated_at").alias("updated_at"))
    changes = routed.groupBy("user_id", "slice").transformWithState(
        CurrentRows(), _CHANGE, "Append", "None", current.groupBy("user_id", "slice"))
    times = {c: F.timestamp_micros(c) for c in ("created_at", "updated_at")}
    return changes.withColumns(times).select("seq", "change", *ROW_COLUMNS)


def follow_commands(spark: SparkSession, source: str, contents: DataFrame, interactions: DataFrame, path: str, checkpoint: str,
                    trigger: str | None = "10 seconds", max_files_per_trigger: int | None = None,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Append the changes of the command files under ``source`` to the table at ``path``; resumes from ``checkpoint``.

    ``trigger=None`` processes what is available now and stops.  ``state_partitions``
    (default: the session's shuffle partitions) holds from the first start on.
    """
    reader = spark.readStream.schema(ddl("commands"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = interaction_changes(reader.parquet(stream_path(source)), contents, interactions)
    writer = changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    # Map state needs RocksDB; the query keeps the settings it starts with.
    settings = {STATE_STORE: ROCKSDB} | ({"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {})
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def apply_changes(interactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Bring a copy of the interactions up to date: the last change of each key counts."""
    last = changes.groupBy(*KEY).agg(F.max_by(F.struct("change", *[c for c in ROW_COLUMNS if c not in KEY]), "seq").alias("_last"))
    rows = last.filter("_last.change <> 'delete'").select(*KEY, "_last.*").select(*ROW_COLUMNS)
    return interactions.join(last, KEY, "left_anti").select(*ROW_COLUMNS).unionByName(rows)
