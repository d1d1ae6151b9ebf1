"""Streaming sessionization of each device's activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from calltrail.functions.common import with_pushdown_barrier
from calltrail.functions.times import time_label
from calltrail.operators.intervals import (
    span_merge_aggregates,
    aggregate_bursts,
    sessionize,
)
from calltrail.records.normalize import with_literal_fields
from calltrail.schema import LONG, TIMESTAMP_NTZ, STRING, build_schema
from calltrail.streaming.ledger import LEDGER_KEY, extract_timestamped_writes
from calltrail.streaming.live_table import LiveTable
from calltrail.streaming.upserts import UpsertTable

INACTIVITY_GAP = timedelta(minutes=30)

_DEVICE_KEY = ["device_id"]
_SPAN_COLUMNS = [*_DEVICE_KEY, "first_at", "last_at"]


class DeviceActivity(LiveTable):
    """Per-device sessions of calls with no gap longer than `pause`, including open sessions.

    A late call may merge two stored sessions. A session that was extended or merged is
    soft-deleted by setting its event count to zero. Each session is stored under every day on
    which a call could extend it, so a batch only has to look up its own day partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, pause: timedelta = INACTIVITY_GAP
    ):
        super().__init__(root)
        self._pause = pause
        call_schema = build_schema(
            LEDGER_KEY, device_id=STRING, started_at=TIMESTAMP_NTZ
        )
        key_schema = build_schema(
            day=STRING, device_id=STRING, first_at=TIMESTAMP_NTZ, last_at=TIMESTAMP_NTZ
        )
        session_schema = build_schema(key_schema, events=LONG)
        self._calls = UpsertTable(
            spark, f"{root}/calls", call_schema, call_schema.names, dated=True
        )
        self._stretches = UpsertTable(
            spark, f"{root}/stretches", session_schema, key_schema.names, dated=True
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        calls = with_literal_fields(extract_timestamped_writes(changes), "raw_metadata")
        device_calls = with_pushdown_barrier(calls, "device_id", col("device_id"))
        return device_calls.filter(col("device_id") != "").select(*self._calls.columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_calls = self._calls.insert_unseen(batch, batch_id)
        bursts = aggregate_bursts(
            new_calls, _DEVICE_KEY, "started_at", self._pause
        ).drop("slot")
        candidate_sessions = self._within_reach(new_calls, batch_id)
        existing = candidate_sessions.select(*bursts.columns).distinct()
        merged = (
            sessionize(bursts.union(existing), _DEVICE_KEY, self._pause)
            .groupBy(*_DEVICE_KEY, "stretch_no")
            .agg(*span_merge_aggregates())
        )
        padded_bounds = col("first_at") - lit(self._pause), col("last_at") + lit(
            self._pause
        )
        days = sequence(*(bound.cast("date") for bound in padded_bounds)).cast(
            "array<string>"
        )
        updates = (
            merged.join(
                existing.withColumnRenamed("events", "before"), _SPAN_COLUMNS, "full"
            )
            .filter(~col("events").eqNullSafe(col("before")))
            .fillna(0, ["events"])
            .withColumn("day", explode(days))
        )
        self._stretches.upsert(updates, batch_id)

    def read(self) -> DataFrame:
        is_first_day = col("day").cast("date") == col("first_at").cast("date")
        sessions = self._stretches.read().filter((col("events") > 0) & is_first_day)
        return sessions.select(*_SPAN_COLUMNS, col("events").alias("calls"))

    def _within_reach(self, calls: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions that `calls` might extend, matched by device and day."""
        days = calls.select(time_label("start_time", "day").alias("day"))
        sessions = self._stretches.on_days_of(days, batch_id)
        devices = calls.select(*_DEVICE_KEY).distinct()
        return sessions.filter(col("events") > 0).join(
            devices, _DEVICE_KEY, "left_semi"
        )
