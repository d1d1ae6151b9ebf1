"""Plans that publish the change feed or run individual parsing steps on raw text fields."""

from pyspark.sql import DataFrame, SparkSession

from calltrail.jobs import ingest
from calltrail.records import normalize
from calltrail.reports import texts
from calltrail.schema import DATE_COLUMNS, PUBLISHED_COLUMNS, TOKEN_COLUMNS
from calltrail.sources.bucket import read_errors, read_published
from calltrail.sources.tables import read_table, table_path
from calltrail.sources.workspace import new_run_dir


def ingest_change_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the change feed into the date-partitioned audit table and return that table."""
    target = target or new_run_dir(spark, "bucket")
    ingest.ingest(spark, table_path(data_dir, "call_changes"), target, keep_seq=False)
    return read_published(spark, target).select(*PUBLISHED_COLUMNS, *DATE_COLUMNS)


def ingest_dead_letters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write records with missing keys as dead letters, with tracing metadata but no payload."""
    target = target or new_run_dir(spark, "bucket")
    ingest.quarantine(read_table(spark, data_dir, "call_changes"), target)
    return ingest.with_error_attributes(read_errors(spark, target))


def ingest_batch_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published, rejected and skipped records in each delivery batch."""
    return ingest.batch_counters(read_table(spark, data_dir, "call_changes"))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.extract_written_items(read_table(spark, data_dir, "call_changes"))


def extract_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five token counts from each written record's raw usage field."""
    return normalize.with_token_counts(_items(spark, data_dir)).select(
        "seq", *TOKEN_COLUMNS
    )


def extract_response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the finish reason and response preview from each written record."""
    items_df = normalize.with_response_fields(_items(spark, data_dir))
    return items_df.select("seq", "finish_reason", "response_preview")


def extract_tool_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tools called in each written record's response, in order of first use."""
    items_df = normalize.with_response_fields(_items(spark, data_dir))
    return items_df.select("seq", "has_tool_calls", "tool_names")


def extract_user_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each written record's message count and a preview of its last user message."""
    items_df = normalize.with_literal_fields(_items(spark, data_dir), "raw_messages")
    return items_df.select("seq", "message_count", "user_message_preview")


def extract_client_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the device ID, session ID and source IP from each written record."""
    items_df = normalize.with_literal_fields(_items(spark, data_dir), "raw_metadata")
    return items_df.select("seq", "device_id", "session_id", "source_ip")


def extract_model_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log row's request parameters into typed columns, to analyze client usage."""
    return texts.with_parameters(read_table(spark, data_dir, "audit_logs")).select(
        "log_seq", "readable", "max_tokens", "temperature", "top_p", "streamed"
    )


def request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each call's request into full messages, for inspection beyond the preview."""
    return texts.request_messages(read_table(spark, data_dir, "audit_logs"))


def parser_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each raw field is missing or unparseable, which defaults would mask."""
    return texts.parser_fallbacks(read_table(spark, data_dir, "call_changes"))


def call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's audit UI fields: model badge, status, cache ratio and duration."""
    return texts.screen_values(read_table(spark, data_dir, "audit_logs")).drop(
        "total_tokens"
    )
