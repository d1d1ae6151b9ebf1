"""Maintenance and recovery plans for the call store, bucket and audit log."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from calltrail.jobs import log_files, maintenance, recovery, store
from calltrail.jobs.current_calls import CurrentCalls
from calltrail.schema import CALL_KEY, LIST_COLUMNS
from calltrail.sources.bucket import read_logs
from calltrail.sources.tables import read_table, read_tables
from calltrail.sources.workspace import new_run_dir

STORE_SNAPSHOT_DATE = date(2026, 4, 21)


def merge_changes_into_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a copy of the store with the change feed's inserts, updates and deletes applied."""
    items_df, changes_df = read_tables(spark, data_dir, "call_store", "call_changes")
    return store.merge_changes(
        items_df, changes_df, target or new_run_dir(spark, "store")
    )


def restore_store_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 5, 1),
    target: str | None = None,
) -> DataFrame:
    """Restore the store to a point in time and report how each item has changed since."""
    items_df, changes_df = read_tables(spark, data_dir, "call_store", "call_changes")
    restored_df = store.restore(
        items_df, changes_df, as_of, target or new_run_dir(spark, "store")
    )
    return restored_df.select(*CALL_KEY, "model", "end_time", "raw_usage", "fate")


def expire_store_items(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2026, 4, 28),
    target: str | None = None,
) -> DataFrame:
    """Write the store without items past their TTL and flag the expired items in the result."""
    items_df = read_table(spark, data_dir, "call_store")
    flagged_df = store.expire(items_df, now, target or new_run_dir(spark, "store"))
    return flagged_df.select(*CALL_KEY, "ttl", "expired")


def upsert_audit_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a table of each call's latest log row and upsert the change feed into it."""
    table = CurrentCalls(spark, target or new_run_dir(spark, "current"))
    table.load(read_table(spark, data_dir, "audit_logs"))
    table.merge(read_table(spark, data_dir, "call_changes"))
    return table.read().select(*LIST_COLUMNS, "origin")


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2026, 5, 21),
    target: str | None = None,
) -> DataFrame:
    """Copy the bucket, retaining logs for 90 days, errors for 180 days and results for 7 days."""
    objects_df = read_table(spark, data_dir, "bucket_objects")
    return maintenance.retain(objects_df, now, target or new_run_dir(spark, "objects"))


def read_log_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Read the bucket's log files as the audit table and quarantine malformed lines."""
    objects_df = read_table(spark, data_dir, "bucket_objects")
    return log_files.load(objects_df, target or new_run_dir(spark, "bad-lines"))


def compact_log_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact small per-batch log files into a few files per day, dropping duplicate lines."""
    objects_df = read_table(spark, data_dir, "bucket_objects")
    return log_files.compact(objects_df, target or new_run_dir(spark, "compacted"))


def reparse_log_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the log with derived fields reparsed from the raw text, and report the differences."""
    objects_df = read_table(spark, data_dir, "bucket_objects")
    return log_files.reparse(objects_df, target or new_run_dir(spark, "reparsed"))


def repair_partitions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each log row to its call date's partition so that date searches find it."""
    logs_df = read_table(spark, data_dir, "audit_logs")
    return maintenance.refile(logs_df, target or new_run_dir(spark, "log"))


def drop_replayed_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the log without duplicates from batch retries, preserving distinct call versions."""
    logs_df = read_table(spark, data_dir, "audit_logs")
    return maintenance.drop_duplicate_lines(
        logs_df, target or new_run_dir(spark, "log")
    )


def _read_published_keys(spark: SparkSession, data_dir: str, bucket: str) -> DataFrame:
    """Read call keys from the log and from earlier recovery runs, to avoid duplicate writes."""
    logs_df = read_table(spark, data_dir, "audit_logs")
    return logs_df.select(*CALL_KEY).union(read_logs(spark, bucket).select(*CALL_KEY))


def backfill_missing_logs(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STORE_SNAPSHOT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Backfill stored calls that are missing from the log and return the new rows."""
    target = target or new_run_dir(spark, "bucket")
    published_keys_df = _read_published_keys(spark, data_dir, target)
    return recovery.backfill(
        read_table(spark, data_dir, "call_store"), published_keys_df, run_date, target
    )


def redrive_dead_letters(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STORE_SNAPSHOT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Recover rejected records from the store by ID and report any that are unrecoverable."""
    target = target or new_run_dir(spark, "bucket")
    objects_df, items_df = read_tables(spark, data_dir, "bucket_objects", "call_store")
    published_keys_df = _read_published_keys(spark, data_dir, target)
    return recovery.redrive(objects_df, items_df, published_keys_df, run_date, target)


def reconcile_store_and_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile the log with the store and write the keys of calls with discrepancies."""
    items_df, logs_df = read_tables(spark, data_dir, "call_store", "audit_logs")
    return recovery.reconcile(items_df, logs_df, target or new_run_dir(spark, "faults"))
