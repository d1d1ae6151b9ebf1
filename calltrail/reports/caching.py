"""Estimate response cache hits from identical requests within the cache TTL."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from calltrail.functions.common import fingerprint
from calltrail.functions.display import ERROR_REASON
from calltrail.functions.times import seconds_between
from calltrail.operators.ordered import with_running_totals_and_lags
from calltrail.operators.spacing import MAX_FOLD_EVENTS, count_throttled_events
from calltrail.records.calls import has_messages, get_timed_calls
from calltrail.schema import CALL_KEY
from calltrail.sources.workspace import checkpoint

CACHE_TTL = timedelta(seconds=3600)


def _fingerprint_requests(logs: DataFrame) -> DataFrame:
    """Return calls with a `request` fingerprint of their model, messages and parameters."""
    request_hash = fingerprint("model", "raw_messages", "raw_model_parameters")
    fingerprinted = logs.withColumn("request", when(has_messages(), request_hash))
    return get_timed_calls(fingerprinted).filter(col("request").isNotNull())


def find_repeated_requests(logs: DataFrame, ttl: timedelta = CACHE_TTL) -> DataFrame:
    """Return calls made within `ttl` of an earlier identical request from any caller."""
    order_by = ["started_at", "log_seq"]
    calls = _fingerprint_requests(logs).select(
        "request", *order_by, *CALL_KEY, "model", "total_tokens"
    )
    return (
        with_running_totals_and_lags(
            calls, ["request"], order_by, previous=["id", "started_at"]
        )
        .filter(col("started_at") <= col("previous.started_at") + lit(ttl))
        .select(
            *CALL_KEY,
            "model",
            col("previous.id").alias("previous_id"),
            seconds_between("previous.started_at", "started_at").alias("gap_seconds"),
            "total_tokens",
        )
    )


def estimate_cache_savings(
    logs: DataFrame, ttl: timedelta = CACHE_TTL, fold_limit: int = MAX_FOLD_EVENTS
) -> DataFrame:
    """Estimate cache hits, misses and saved tokens per model.

    A miss populates the cache, and hits do not refresh the TTL. Errors are never cached. Requests
    with more than `fold_limit` calls are distributed across tasks, with identical results.
    """
    calls = checkpoint(
        _fingerprint_requests(logs)
        .filter(col("finish_reason") != ERROR_REASON)
        .select("request", "model", "started_at", "log_seq", "total_tokens")
    )
    misses_by_request = count_throttled_events(
        calls,
        ["request", "model"],
        at="started_at",
        tiebreak="log_seq",
        weight="total_tokens",
        gap=ttl,
        fold_limit=fold_limit,
    )
    misses_by_model = misses_by_request.groupBy("model").agg(
        F.sum("picks").alias("misses"), F.sum("picked_weight").alias("missed_tokens")
    )
    return (
        calls.groupBy("model")
        .agg(count("*").alias("calls"), F.sum("total_tokens").alias("tokens"))
        .join(misses_by_model, "model")
        .select(
            "model",
            "calls",
            (col("calls") - col("misses")).alias("hits"),
            "misses",
            (col("tokens") - col("missed_tokens")).alias("saved_tokens"),
        )
    )
