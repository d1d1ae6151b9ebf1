"""Client activity plans: sessions, devices, IP addresses and API key sharing."""

from pyspark.sql import DataFrame, SparkSession

from calltrail.reports import anomalies, key_sharing, sessions, usage
from calltrail.sources.tables import read_table, read_tables


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time span, size, models, tools and final status."""
    return sessions.summarize_sessions(read_table(spark, data_dir, "audit_logs"))


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each session's calls with idle time, context growth and cumulative token usage."""
    return sessions.build_session_timeline(read_table(spark, data_dir, "audit_logs"))


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sessions by deviation from their API key's usual call rate, tokens, tools and IPs."""
    return anomalies.rank_anomalous_sessions(read_table(spark, data_dir, "audit_logs"))


def top_devices(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top devices by token usage for each day."""
    return usage.top_devices(read_table(spark, data_dir, "audit_logs"), places)


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions, devices and IP addresses per day, per month and overall."""
    return usage.active_clients(read_table(spark, data_dir, "audit_logs"))


def approx_heavy_addresses(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Find IP addresses that account for at least `min_percent` percent of logged traffic."""
    return usage.heavy_hitter_addresses(
        read_table(spark, data_dir, "audit_logs"), min_percent
    )


def key_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each API key's IP addresses by first use, to detect shared, leaked or revoked keys."""
    return key_sharing.address_history(
        *read_tables(spark, data_dir, "audit_logs", "api_keys")
    )


def linked_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group API keys by shared devices, to detect clients that switch keys to evade limits."""
    return key_sharing.group_linked_keys(read_table(spark, data_dir, "audit_logs"))


def revoked_key_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active keys linked by shared devices to revoked or unknown keys, with their distance."""
    return key_sharing.find_exposed_keys(
        *read_tables(spark, data_dir, "audit_logs", "api_keys")
    )
