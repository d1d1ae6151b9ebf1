"""Live tables for the change feed itself: deduplicated changes, a store mirror and ingest health.

Sequence numbers are stored as `pad_sequence` strings, so the tables accept any feed format.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, try_divide

from calltrail.functions.common import null_to_empty
from calltrail.functions.sequence import pad_sequence
from calltrail.functions.times import floor_time
from calltrail.jobs.store import item_states
from calltrail.operators.latest import first_row_per_key
from calltrail.records.normalize import is_unreadable, outcome_counts
from calltrail.schema import (
    CALL_KEY,
    CHANGE_SCHEMA,
    DOUBLE,
    BOOLEAN,
    LONG,
    TIMESTAMP_NTZ,
    STORE_SCHEMA,
    STRING,
    build_schema,
)
from calltrail.streaming.live_table import LiveTable
from calltrail.streaming.upserts import UpsertTable


class DistinctChanges(LiveTable):
    """The change feed without duplicates. The table also serves as the deduplication state."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        fields = {field.name: field.dataType for field in CHANGE_SCHEMA}
        schema = build_schema(**fields | {"seq": STRING}, change_day=STRING)
        key_columns = ["change_day", "seq"]
        self._changes = UpsertTable(
            spark, f"{root}/changes", schema, key_columns, dated=True
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        day = null_to_empty(col("changed_at").cast("date").cast("string"))
        keyed_changes = changes.withColumns(
            {"change_day": day, "seq": pad_sequence("seq")}
        )
        return keyed_changes.filter(~is_unreadable())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._changes.insert_unseen(batch, batch_id)

    def read(self) -> DataFrame:
        return self._changes.read().drop("change_day")


class StoreMirror(LiveTable):
    """The store's current items. Deletes leave tombstones, so late changes cannot undo them."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        schema = build_schema(STORE_SCHEMA, last_seq=STRING, removed=BOOLEAN)
        self._items = UpsertTable(
            spark, f"{root}/items", schema, CALL_KEY, newest_by="last_seq"
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        return item_states(changes).withColumn("last_seq", pad_sequence("last_seq"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._items.upsert(
            first_row_per_key(batch, CALL_KEY, desc("last_seq")), batch_id
        )

    def read(self) -> DataFrame:
        return self._items.read().filter(~col("removed")).drop("removed")


class IngestHealth(LiveTable):
    """Hourly counts of published, rejected and skipped records, including redeliveries.

    The state is one row per hour, so it needs no watermark and accepts arbitrarily late data.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        schema = build_schema(
            window_start=TIMESTAMP_NTZ,
            processed=LONG,
            errors=LONG,
            skipped=LONG,
            error_rate=DOUBLE,
        )
        self._hours = UpsertTable(spark, f"{root}/hours", schema, ["window_start"])

    def prepare(self, changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(
                floor_time("changed_at", timedelta(hours=1)).alias("window_start")
            )
            .agg(*outcome_counts())
            .withColumn(
                "error_rate", try_divide("errors", col("processed") + col("errors"))
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._hours.has_batch(batch_id):
            # Spark commits state only when a batch is consumed, so a replay must consume it too.
            batch.count()
        self._hours.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()
