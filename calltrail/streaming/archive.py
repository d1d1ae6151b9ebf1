"""A columnar archive of a bucket's logs, kept beyond the bucket's retention period."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from calltrail.functions.common import null_to_false, null_to_empty
from calltrail.functions.times import call_date
from calltrail.operators.joins import join_aggregated
from calltrail.records.calls import line_fingerprint
from calltrail.records.normalize import has_key
from calltrail.schema import (
    CALL_KEY,
    DATE_COLUMNS,
    DATE_SCHEMA,
    INTEGER,
    LONG,
    TIMESTAMP_NTZ,
    PUBLISHED_COLUMNS,
    PUBLISHED_SCHEMA,
    STRING,
    build_schema,
)
from calltrail.sources import bucket
from calltrail.sources.feed import BYTES_PER_BATCH, file_stream_reader
from calltrail.streaming.live_table import BATCH_INTERVAL, LiveTable
from calltrail.streaming.upserts import UpsertTable

# Spark ignores files this much older than the newest file; logs expire well before that.
_MAX_FILE_AGE = "366d"

# The source location of a log line. Locations sort in write order.
_SOURCE_LOCATION_SCHEMA = build_schema(
    build_schema(written_at=TIMESTAMP_NTZ, object_key=STRING, line_no=INTEGER),
    DATE_SCHEMA,
)
_VERSION_SCHEMA = build_schema(start_day=STRING, content=STRING)


class CallArchive(LiveTable):
    """Deduplicated log lines partitioned by call date, with malformed lines stored separately.

    Consumes a stream of `bucket_objects`.
    """

    def __init__(self, spark: SparkSession, root: str, progress: str | None = None):
        super().__init__(progress or root)
        schema = build_schema(
            _VERSION_SCHEMA,
            PUBLISHED_SCHEMA,
            first=_SOURCE_LOCATION_SCHEMA,
            last=_SOURCE_LOCATION_SCHEMA,
            copies=LONG,
        )
        self._versions = UpsertTable(
            spark, f"{root}/calls", schema, _VERSION_SCHEMA.names, dated=True
        )
        self._bad = UpsertTable(
            spark,
            f"{root}/bad_lines",
            build_schema(_SOURCE_LOCATION_SCHEMA, line=STRING),
            _SOURCE_LOCATION_SCHEMA.names,
        )

    def prepare(self, objects: DataFrame) -> DataFrame:
        return bucket.parse_log_lines(bucket.filter_log_files(objects))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid_lines, malformed_lines = bucket.split_log_lines(batch.persist())
        try:
            self._bad.upsert(malformed_lines, batch_id)
            self._versions.upsert(self._merged(valid_lines, batch_id), batch_id)
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        """Return each call version with its first source location, `copies` and `is_current`."""
        versions = self._versions.read()
        latest_locations = (
            versions.filter(has_key())
            .groupBy(*CALL_KEY)
            .agg(F.max("last").alias("newest"))
        )
        return join_aggregated(versions, latest_locations, CALL_KEY, "left").select(
            "first.object_key",
            "first.line_no",
            *PUBLISHED_COLUMNS,
            *[f"first.{name}" for name in DATE_COLUMNS],
            "copies",
            null_to_false(col("last") == col("newest")).alias("is_current"),
        )

    def bad_lines(self) -> DataFrame:
        return self._bad.read()

    def _merged(self, lines: DataFrame, batch_id: int) -> DataFrame:
        location = struct(*_SOURCE_LOCATION_SCHEMA.names)
        occurrences = lines.select(
            null_to_empty(call_date("start_time").cast("string")).alias("start_day"),
            F.hex(line_fingerprint()).alias("content"),
            *PUBLISHED_COLUMNS,
            location.alias("first"),
            location.alias("last"),
            lit(1).cast("bigint").alias("copies"),
        )
        return (
            occurrences.unionByName(self._versions.matching(occurrences, batch_id))
            .groupBy(*_VERSION_SCHEMA.names, *PUBLISHED_COLUMNS)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("copies").alias("copies"),
            )
        )


def start_archive(
    spark: SparkSession,
    root: str,
    archive: str,
    progress: str,
    *,
    bytes_per_batch: int = BYTES_PER_BATCH,
    interval: timedelta | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Load each log file from the bucket at `root` into a `CallArchive` exactly once."""
    reader = file_stream_reader(spark, bytes_per_batch=bytes_per_batch).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    objects = bucket.load_log_objects(reader, f"{root}/{bucket.LOGS_PREFIX}")
    return CallArchive(spark, archive, progress).start(objects, interval)
