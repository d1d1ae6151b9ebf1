"""Streaming plans that process all available data and stop. Reuse a `target` to resume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from calltrail.functions.sequence import unpad_sequence
from calltrail.schema import CALL_KEY, DATE_COLUMNS, PUBLISHED_COLUMNS, TABLE_SCHEMAS
from calltrail.sources.bucket import read_published
from calltrail.sources.feed import file_stream_reader, stream_changes, to_stream_path
from calltrail.sources.tables import read_table, read_tables, table_path
from calltrail.sources.workspace import new_run_dir
from calltrail.streaming.activity import DeviceActivity
from calltrail.streaming.alerts import FailureAlerts, KeySpend, RateLimitAlerts
from calltrail.streaming.archive import CallArchive
from calltrail.streaming.feed_tables import DistinctChanges, IngestHealth, StoreMirror
from calltrail.streaming.ingest import start_ingest


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_changes(spark, table_path(data_dir, "call_changes"))


def _sequence_to_bigint(seq: str) -> Column:
    return unpad_sequence(seq).cast("bigint").alias(seq)


def stream_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the change feed as a stream from its oldest file and return the published log."""
    target = target or new_run_dir(spark, "bucket")
    source_path = table_path(data_dir, "call_changes")
    checkpoint_dir = f"{target}/_progress"
    start_ingest(
        spark, source_path, target, checkpoint_dir, interval=None, keep_seq=False
    ).awaitTermination()
    return read_published(spark, target).select(*PUBLISHED_COLUMNS, *DATE_COLUMNS)


def stream_dedup_deliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once change feed, regardless of how late duplicates arrive."""
    table = DistinctChanges(spark, target or new_run_dir(spark, "changes"))
    return table.catch_up(_read_change_stream(spark, data_dir)).select(
        _sequence_to_bigint("seq"),
        "batch_id",
        "changed_at",
        "event_name",
        col("item_keys.id.S").alias("id"),
        col("item_keys.startTime.S").alias("start_time"),
    )


def stream_store_mirror(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a mirror of the store's current items by applying upserts and deletes."""
    table = StoreMirror(spark, target or new_run_dir(spark, "mirror"))
    items_df = table.catch_up(_read_change_stream(spark, data_dir))
    return items_df.select(
        *CALL_KEY, _sequence_to_bigint("last_seq"), "model", "end_time", "raw_usage"
    )


def stream_ingest_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain hourly counts of published, rejected and skipped records."""
    table = IngestHealth(spark, target or new_run_dir(spark, "health"))
    return table.catch_up(_read_change_stream(spark, data_dir))


def stream_rate_limit_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Alert when an API key exceeds its per-minute request or token limit."""
    api_keys_df = read_table(spark, data_dir, "api_keys")
    table = RateLimitAlerts(spark, target or new_run_dir(spark, "alerts"), api_keys_df)
    return table.catch_up(_read_change_stream(spark, data_dir))


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Alert when a model has more than five failures in a minute."""
    table = FailureAlerts(spark, target or new_run_dir(spark, "alerts"))
    return table.catch_up(_read_change_stream(spark, data_dir))


def stream_key_spend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track each API key's monthly spend and flag keys that exceed a monthly budget."""
    api_keys_df, prices_df = read_tables(spark, data_dir, "api_keys", "model_prices")
    table = KeySpend(
        spark, target or new_run_dir(spark, "spend"), api_keys_df, prices_df
    )
    return table.catch_up(_read_change_stream(spark, data_dir))


def stream_device_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each device's activity, to detect unattended agents that run continuously."""
    table = DeviceActivity(spark, target or new_run_dir(spark, "activity"))
    return table.catch_up(_read_change_stream(spark, data_dir))


def archive_bucket_calls(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the bucket's log files into a columnar archive, deduplicated by call version."""
    source_path = to_stream_path(spark, table_path(data_dir, "bucket_objects"))
    objects_df = (
        file_stream_reader(spark)
        .schema(TABLE_SCHEMAS["bucket_objects"])
        .parquet(source_path)
    )
    return CallArchive(spark, target or new_run_dir(spark, "archive")).catch_up(
        objects_df
    )
