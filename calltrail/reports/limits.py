"""Check each key's traffic against its limits. Limits are inclusive, and null means unlimited."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from calltrail.functions.common import null_to_false
from calltrail.functions.times import time_label
from calltrail.operators.intervals import peak_load
from calltrail.records.calls import get_timed_calls, with_caller

RATE_WINDOW = timedelta(seconds=60)


def rate_limit_flags(requests_col: str, tokens_col: str) -> list[Column]:
    """Return `over_rpm` and `over_tpm` flags comparing one minute's traffic to the key's limits."""
    return [
        null_to_false(col(requests_col) > col("rpm_limit")).alias("over_rpm"),
        null_to_false(col(tokens_col) > col("tpm_limit")).alias("over_tpm"),
    ]


def _keyed_calls(logs: DataFrame) -> DataFrame:
    return get_timed_calls(with_caller(logs)).filter(col("key_alias").isNotNull())


def find_rate_limit_breaches(logs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the one-minute tumbling windows in which a key exceeded its request or token limit."""
    usage_per_minute = (
        _keyed_calls(logs)
        .groupBy("key_alias", time_label("start_time", "minute").alias("start_minute"))
        .agg(count("*").alias("requests"), F.sum("total_tokens").alias("tokens"))
    )
    return (
        usage_per_minute.join(keys, "key_alias")
        .select(*usage_per_minute.columns, *rate_limit_flags("requests", "tokens"))
        .filter(col("over_rpm") | col("over_tpm"))
    )


def rolling_peaks(logs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each key's peak requests and tokens in 60-second sliding windows ending at a call."""
    # A call counts in every window that ends within 60 seconds of its start.
    start = col("started_at")
    weights = {"peak_requests": lit(1), "peak_tokens": col("total_tokens")}
    peaks = peak_load(
        _keyed_calls(logs), ["key_alias"], start, start + lit(RATE_WINDOW), weights
    )
    return peaks.join(keys, "key_alias").select(
        "key_alias", *weights, *rate_limit_flags(*weights)
    )


def peak_concurrency(logs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each key's peak concurrent calls. Back-to-back calls do not count as overlapping."""
    start = col("started_at")
    end = col("ended_at")
    valid_calls = _keyed_calls(logs).filter(end > start)
    peaks = peak_load(valid_calls, ["key_alias"], start, end, {"peak": lit(1)})
    return peaks.join(keys, "key_alias").select(
        "key_alias",
        col("spans").alias("calls"),
        "peak",
        "peak_at",
        null_to_false(col("peak") > col("max_parallel_requests")).alias("over_limit"),
    )
