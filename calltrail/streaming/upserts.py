"""A Parquet table that a stream upserts into by key, once per micro-batch.

The feed may redeliver or delay a change indefinitely, so no watermark could safely expire these
jobs' state. They store it in tables like this one rather than in executor state.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.types import StructType

from calltrail.functions.common import empty_to_null
from calltrail.functions.times import time_label
from calltrail.operators.latest import first_row_per_key, deduplicate_by_key
from calltrail.schema import LONG, STRING, build_schema
from calltrail.sources.files import FileSystemClient
from calltrail.sources.tables import empty_table
from calltrail.sources.versions import VersionLog

MERGE_WIDTH = 16

_BATCH_COLUMN = "micro_batch"
_DAY_COLUMN = "key_day"


@contextmanager
def cached_for_lookup(batch: DataFrame, batch_id: int) -> Iterator[None]:
    """Cache a batch used for both a lookup and a write. Batch 0 needs no lookup, so is skipped."""
    if batch_id:
        batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


class UpsertTable:
    """Keeps one row per key: the one with the highest `newest_by`, by default the last written.

    Each batch writes only its own rows. Every `merge_width` directories in the same size tier are
    compacted into one, so both write and read amplification are logarithmic.

    The first key column of a `dated` table is a valid timestamp, date or month string. The table
    is partitioned by that column's day, and lookups scan only the partitions a batch touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: str = _BATCH_COLUMN,
        merge_width: int = MERGE_WIDTH,
        dated: bool = False,
    ):
        self.columns, self.keys = schema.names, list(keys)
        self._spark, self._path = spark, path
        self._schema = build_schema(schema, **{_BATCH_COLUMN: LONG})
        self._newest_by = newest_by
        self._merge_width = merge_width
        self._dated = dated
        self._versions = VersionLog(spark, path)

    def read(
        self, before: int | None = None, days: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one before a batch. `days` filters a dated table."""
        segments = self._folders(before)
        df = self._scan(segments, days)
        return (self._newest(df) if len(segments) > 1 else df).drop(_BATCH_COLUMN)

    def on_days_of(self, df: DataFrame, before: int) -> DataFrame:
        """Read a dated table's pre-batch snapshot for the days in the first key column of `df`."""
        # Collects only one value per calendar day.
        days = df.select(self._day()).distinct().collect() if before else []
        return self.read(before, [day for (day,) in days])

    def matching(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows of the pre-batch snapshot whose keys appear in `df`."""
        existing = self.on_days_of(df, before) if self._dated else self.read(before)
        return existing.join(df.select(*self.keys).distinct(), self.keys, "left_semi")

    def has_batch(self, batch_id: int) -> bool:
        return batch_id in self._versions

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch with at most one row per key, and return its rows as stored.

        A batch replayed after a failure writes nothing and returns its original result.
        """
        if not self.has_batch(batch_id):
            self._write(
                df.select(*self.columns, lit(batch_id).alias(_BATCH_COLUMN)), batch_id
            )
        last_segment_df = self._scan(self._folders(batch_id + 1)[-1:])
        return last_segment_df.filter(col(_BATCH_COLUMN) == batch_id).drop(
            _BATCH_COLUMN
        )

    def insert_unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return one row for each key that is not already in the table."""
        with cached_for_lookup(df, batch_id):
            # Catalyst would push an anti-join below `deduplicate_by_key`, shuffling all duplicates.
            existing_keys = self.matching(df, batch_id).select(
                *self.keys, lit(True).alias("_seen")
            )
            joined = deduplicate_by_key(df, self.keys).join(
                existing_keys, self.keys, "left"
            )
            return self.upsert(joined.filter(col("_seen").isNull()), batch_id)

    def _write(self, df: DataFrame, batch_id: int) -> None:
        retained, to_compact, num_batches = self._folders(batch_id), [], 1
        num_segments = self._merge_width - 1
        while [segment["batches"] for segment in retained[-num_segments:]] == [
            num_batches
        ] * num_segments:
            retained, to_compact = (
                retained[:-num_segments],
                retained[-num_segments:] + to_compact,
            )
            num_batches *= self._merge_width
        df = df.to(self._schema)
        if to_compact:
            df = self._newest(
                self._scan(to_compact).union(df).repartitionByRange(*self.keys)
            )
        partition_columns = [_DAY_COLUMN] if self._dated else []
        if self._dated:
            df = df.withColumn(_DAY_COLUMN, self._day())
            df = df if to_compact else df.hint("rebalance", _DAY_COLUMN)
        segment_name = f"write={batch_id}-{uuid.uuid4().hex}"
        sorted_df = df.sortWithinPartitions(*partition_columns, *self.keys)
        sorted_df.write.partitionBy(partition_columns).parquet(
            f"{self._path}/{segment_name}"
        )
        self._versions.publish(
            batch_id, [*retained, {"name": segment_name, "batches": num_batches}]
        )

    def _folders(self, before: int | None) -> list[dict]:
        return self._versions.before(before) or []

    def _scan(
        self, segments: list[dict], days: Sequence[str] | None = None
    ) -> DataFrame:
        paths = [f"{self._path}/{segment['name']}" for segment in segments]
        if days is not None:
            partition_paths = (
                f"{path}/{_DAY_COLUMN}={day}" for path in paths for day in days
            )
            paths = list(
                filter(
                    FileSystemClient(self._spark, self._path).exists, partition_paths
                )
            )
        if not paths:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(build_schema(self._schema, write=STRING))
        return (
            reader.option("basePath", self._path)
            .parquet(*paths)
            .select(*self._schema.names)
        )

    def _day(self) -> Column:
        return coalesce(empty_to_null(time_label(self.keys[0], "day")), lit("none"))

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_row_per_key(df, self.keys, desc(self._newest_by))
