"""Data quality and health checks for the audit log and related services."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from calltrail.reports import log_state, operations
from calltrail.sources.tables import read_table


def latest_call_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each call in the append-only log."""
    return log_state.get_latest_versions(read_table(spark, data_dir, "audit_logs"))


def call_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes between versions of a call, to distinguish recounts from tampering."""
    return log_state.find_rewrites(read_table(spark, data_dir, "audit_logs"))


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows per month partition, to verify that data is where searches expect it."""
    return log_state.monthly_partition_counts(read_table(spark, data_dir, "audit_logs"))


def search_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log rows that a search for their call date would miss, to diagnose empty results."""
    return log_state.find_search_blind_spots(read_table(spark, data_dir, "audit_logs"))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day partition with invalid timestamps, inconsistent tokens or defaults."""
    return log_state.data_quality_metrics(read_table(spark, data_dir, "audit_logs"))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily lag between calls completing and appearing in the log."""
    return log_state.ingest_lag(read_table(spark, data_dir, "audit_logs"))


def recent_store_items(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the store's size and latest items, to verify that the gateway is logging."""
    return operations.recent_items(read_table(spark, data_dir, "call_store"), count)


def sample_log_rows(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = 0
) -> DataFrame:
    """Sample log rows per model to spot-check the published data."""
    return log_state.sample(read_table(spark, data_dir, "audit_logs"), count, seed)


def recent_errors(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2026, 5, 21)
) -> DataFrame:
    """Return the past hour's ERROR entries from the service logs."""
    return operations.recent_errors(read_table(spark, data_dir, "service_logs"), now)


def query_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the search API's errors, slow requests and scan cost per hour and route."""
    return operations.search_api_health(read_table(spark, data_dir, "service_logs"))
