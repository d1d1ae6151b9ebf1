"""Model reliability reports: failures, outages, retries and latency."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from calltrail.functions.common import fingerprint, null_to_false, empty_to_null
from calltrail.functions.display import ERROR_REASON, is_failure
from calltrail.functions.times import millis_between, time_label
from calltrail.operators.intervals import (
    span_merge_aggregates,
    aggregate_bursts,
    sessionize,
)
from calltrail.operators.ordered import with_running_totals_and_lags
from calltrail.records.calls import (
    count_distinct_non_empty,
    has_messages,
    get_timed_calls,
)
from calltrail.schema import CALL_KEY
from calltrail.sources.workspace import checkpoint

# The gateway's settings for failing backends.
ALLOWED_FAILURES = 5
COOLDOWN = timedelta(seconds=60)
REQUEST_TIMEOUT = timedelta(seconds=600)
ALLOWED_RETRIES = 3

_LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_PERCENTILE_ACCURACY = 2000


def find_failure_bursts(
    logs: DataFrame, allowed_failures: int = ALLOWED_FAILURES
) -> DataFrame:
    """Return the one-minute tumbling windows in which a model exceeded `allowed_failures`."""
    is_failed = is_failure("finish_reason")
    return (
        get_timed_calls(logs)
        .groupBy("model", time_label("start_time", "minute").alias("start_minute"))
        .agg(
            count("*").alias("calls"),
            count_if(is_failed).alias("failures"),
            (count_if(is_failed) / count("*")).alias("failure_rate"),
            count_distinct(when(is_failed, empty_to_null("device_id"))).alias(
                "devices_hit"
            ),
        )
        .filter(col("failures") > allowed_failures)
    )


def find_outages(
    logs: DataFrame,
    cooldown: timedelta = COOLDOWN,
    allowed_failures: int = ALLOWED_FAILURES,
) -> DataFrame:
    """Return each model's runs of more than `allowed_failures` failures at most `cooldown` apart."""
    failures = get_timed_calls(logs).filter(is_failure("finish_reason"))
    bursts = aggregate_bursts(failures, ["model", "session_id"], "started_at", cooldown)
    session_bursts = checkpoint(bursts)
    slot_key = ["model", "slot"]
    model_bursts = session_bursts.groupBy(*slot_key).agg(*span_merge_aggregates())
    incidents = sessionize(model_bursts, ["model"], cooldown)
    return (
        session_bursts.join(incidents.select(*slot_key, "stretch_no"), slot_key)
        .groupBy("model", "stretch_no")
        .agg(
            *span_merge_aggregates(),
            count_distinct_non_empty("session_id").alias("sessions_hit"),
        )
        .filter(col("events") > allowed_failures)
        .withColumnRenamed("events", "failures")
        .drop("stretch_no")
    )


def find_retry_chains(
    logs: DataFrame, retry_window: timedelta = REQUEST_TIMEOUT + COOLDOWN
) -> DataFrame:
    """Return chains of identical requests in a session, retried on error within `retry_window`."""
    is_comparable = has_messages() & (col("session_id") != "")
    request_hash = when(is_comparable, fingerprint("session_id", "raw_messages"))
    order_by = ["started_at", "log_seq"]
    calls = (
        get_timed_calls(logs.withColumn("request", request_hash))
        .filter(col("request").isNotNull())
        .withColumn("erred", col("finish_reason") == ERROR_REASON)
        .select("request", *order_by, *CALL_KEY, "session_id", "model", "erred")
    )
    in_retry_window = col("started_at") <= col("previous.started_at") + lit(
        retry_window
    )
    # Only errors and retries can belong to a chain.
    attempts = checkpoint(
        with_running_totals_and_lags(
            calls, ["request"], order_by, previous=["started_at", "erred"]
        )
        .withColumn("is_retry", null_to_false(col("previous.erred") & in_retry_window))
        .filter(col("erred") | col("is_retry"))
        .drop("previous")
    )
    chain_start_flag = (~col("is_retry")).cast("int")
    retry_count = count_if("is_retry")
    return (
        with_running_totals_and_lags(
            attempts, ["request"], order_by, totals={"chain_no": chain_start_flag}
        )
        .groupBy("request", "chain_no")
        .agg(
            min_by(struct(*CALL_KEY, "session_id"), struct(*order_by)).alias("first"),
            retry_count.alias("retries"),
            bool_or(~col("erred")).alias("recovered"),
            (F.min("model") != F.max("model")).alias("switched_model"),
            (retry_count > ALLOWED_RETRIES).alias("over_limit"),
        )
        .filter(col("retries") > 0)
        .select("first.*", "retries", "recovered", "switched_model", "over_limit")
    )


def latency_percentiles(logs: DataFrame) -> DataFrame:
    """Return exact call and timeout counts and approximate latency percentiles per model.

    The percentiles have a rank error of at most 0.05%.
    """
    duration = col("duration_ms")
    quantiles = percentile_approx(
        duration, list(_LATENCY_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        get_timed_calls(logs)
        .withColumn("duration_ms", millis_between("started_at", "ended_at"))
        .filter(duration >= 0)
        .groupBy("model")
        .agg(
            count("*").alias("calls"),
            count_if(duration >= REQUEST_TIMEOUT / timedelta(milliseconds=1)).alias(
                "timeouts"
            ),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_LATENCY_QUANTILES)
            ],
        )
    )
