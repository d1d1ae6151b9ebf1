"""Reconcile the audit log with the store and publish calls missing from the log."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from calltrail.functions.common import (
    eval_once,
    fingerprint,
    empty_to_null,
    null_to_empty,
)
from calltrail.functions.json_values import entries, get_entry, parse_json, text_of
from calltrail.functions.times import time_label
from calltrail.jobs.ingest import append_and_count
from calltrail.operators.joins import broadcast_if_small
from calltrail.records.calls import get_latest_calls
from calltrail.records.normalize import has_key, normalize, call_partition_columns
from calltrail.schema import CALL_KEY, DATE_COLUMNS, ERROR_SCHEMA, RAW_COLUMNS
from calltrail.sources.bucket import ERRORS_PREFIX, LOGS_PREFIX, parse_lines
from calltrail.sources.tables import rebalance_by_date
from calltrail.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

_KEY_COLUMNS = list(CALL_KEY)
_COPIED_COLUMNS = ("end_time", "call_type", "model", *RAW_COLUMNS)
_RECONCILE_STATUSES = ("matching", "differing", "store_only", "log_only")


def backfill(
    store: DataFrame, logs: DataFrame, run_date: date, target: str
) -> DataFrame:
    """Append stored calls missing from the log to the bucket at `target`, and return them.

    Calls without a valid start date go to the `run_date` partition. Backfilled lines have no
    `log_seq`, so any change record for the same call supersedes them.
    """
    return _publish(
        store, broadcast_if_small(_find_unlogged_keys(store, logs)), run_date, target
    )


def redrive(
    objects: DataFrame, store: DataFrame, logs: DataFrame, run_date: date, target: str
) -> DataFrame:
    """Publish the unlogged stored calls whose ids appear in a bucket's error lines.

    Lines without an id are written to a new table under `unidentified/`. Returns one row per id
    with its `outcome`: 'lost', 'recovered' or 'nothing_to_do'.
    """
    lines = checkpoint(_read_error_lines(objects))
    unidentified = lines.filter(col("id").isNull()).drop("id")
    unidentified.write.parquet(f"{target}/unidentified/{uuid.uuid4().hex}")

    errors = lines.filter(col("id").isNotNull()).select("id", "written_at")
    stored = checkpoint(
        store.select(*_KEY_COLUMNS).join(
            errors.select("id").distinct(), "id", "left_semi"
        )
    )
    recovered = _publish(
        store, broadcast_if_small(_find_unlogged_keys(stored, logs)), run_date, target
    )
    return _redrive_outcomes(errors, stored, recovered)


def _redrive_outcomes(
    errors: DataFrame, stored: DataFrame, recovered: DataFrame
) -> DataFrame:
    """Count error lines, stored items and recovered calls per id in a single aggregation."""
    kind = col("kind")
    combined = errors.withColumn("kind", lit("error"))
    for name, df in {"stored": stored, "recovered": recovered}.items():
        tagged = df.select("id", lit(name).alias("kind"))
        combined = combined.unionByName(tagged, allowMissingColumns=True)
    outcome = (
        when(col("store_items") == 0, "lost")
        .when(col("recovered") > 0, "recovered")
        .otherwise("nothing_to_do")
    )
    return (
        combined.groupBy("id")
        .agg(
            count_if(kind == "error").alias("error_lines"),
            F.min("written_at").alias("first_error_at"),
            count_if(kind == "stored").alias("store_items"),
            count_if(kind == "recovered").alias("recovered"),
        )
        .withColumn("outcome", outcome)
    )


def _read_error_lines(objects: DataFrame) -> DataFrame:
    """Extract the record `id` from each error line, keeping the text only for lines without one."""
    files = objects.filter(col("object_key").startswith(f"{ERRORS_PREFIX}/"))
    lines = parse_lines(files, entries(*ERROR_SCHEMA.names))
    id_attribute = parse_json(text_of(col("fields.raw_record")), entries("id"))["id"]
    return lines.withColumn(
        "id", empty_to_null(eval_once(get_entry(id_attribute, "S"), text_of))
    ).select(
        "object_key",
        "written_at",
        "id",
        when(col("id").isNull(), col("line")).alias("line"),
    )


def _find_unlogged_keys(store: DataFrame, logs: DataFrame) -> DataFrame:
    """Return valid store keys missing from the log, without reading raw text columns."""
    logged_keys = logs.select(*_KEY_COLUMNS).distinct()
    return (
        store.filter(has_key())
        .select(*_KEY_COLUMNS)
        .join(logged_keys, _KEY_COLUMNS, "left_anti")
    )


def _publish(
    store: DataFrame, keys: DataFrame, run_date: date, target: str
) -> DataFrame:
    partition_columns = call_partition_columns("start_time", lit(run_date))
    items = store.join(keys, _KEY_COLUMNS, "left_semi").withColumns(partition_columns)
    lines = checkpoint(normalize(rebalance_by_date(items), *DATE_COLUMNS))
    published_count = append_and_count(lines, target, LOGS_PREFIX)
    logger.info("Recovered %d calls into %s", published_count, target)
    return lines


def reconcile(store: DataFrame, logs: DataFrame, target: str) -> DataFrame:
    """Count matching, differing, store-only and log-only calls per start day.

    Writes the keys of store-only and differing calls to a new table at `target`. Log-only calls are
    expected, as store items expire. Rows are compared by fingerprint to avoid shuffling raw text.
    """
    row_hash = fingerprint(*[null_to_empty(name) for name in _COPIED_COLUMNS])
    stored = store.select(*_KEY_COLUMNS, row_hash.alias("stored"))
    logged = get_latest_calls(
        logs.select(*_KEY_COLUMNS, "log_seq", row_hash.alias("logged"))
    )
    status = (
        when(col("logged").isNull(), "store_only")
        .when(col("stored").isNull(), "log_only")
        .when(col("stored") == col("logged"), "matching")
        .otherwise("differing")
    )
    # Only discrepancies need their keys; other calls are just counted, keeping the checkpoint small.
    discrepancy_key = when(
        status.isin("store_only", "differing"), struct(*_KEY_COLUMNS)
    )
    status_counts = checkpoint(
        stored.join(logged, _KEY_COLUMNS, "full")
        .groupBy(
            time_label("start_time", "day").alias("start_day"),
            status.alias("verdict"),
            discrepancy_key.alias("fault"),
        )
        .count()
    )
    status_counts.filter(col("fault").isNotNull()).select(
        "fault.*", "verdict"
    ).write.parquet(target)
    return status_counts.groupBy("start_day").agg(
        *[
            F.sum(when(col("verdict") == name, col("count")).otherwise(0)).alias(name)
            for name in _RECONCILE_STATUSES
        ]
    )
