"""Detect sessions that are anomalous relative to other sessions of the same API key."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log1p,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from calltrail.functions.times import seconds_between
from calltrail.operators.joins import with_group_aggregates
from calltrail.operators.ordered import with_global_row_number
from calltrail.records.calls import with_caller
from calltrail.reports.sessions import session_calls
from calltrail.sources.workspace import checkpoint

SESSION_METRICS = (
    "calls_per_minute",
    "tokens_per_call",
    "tool_share",
    "new_tools",
    "new_addresses",
)

# Each key's baseline is shrunk toward the global baseline, with a prior of this many sessions.
_PRIOR_SESSIONS = 3
# Variance floor: a log-scale difference below 0.1 is always less than one standard deviation.
_MIN_VARIANCE = 0.01
# A novel tool or IP address has weight 0.5 when the key's other sessions total this many calls.
_HALF_CONFIDENCE_CALLS = 10

_SESSION_KEY = ["key_alias", "session_id"]


def rank_anomalous_sessions(logs: DataFrame) -> DataFrame:
    """Rank sessions across all keys by anomaly `score`, with rank 1 the most anomalous.

    The metrics are call rate, tokens per call, share of tool calls, and the number of tools and
    IP addresses not seen in any other session of the key. Each metric is log-transformed and
    compared with a leave-one-out baseline of the key's *other* sessions, so an outlier cannot
    bias its own baseline. `score` is the L2 norm of these z-scores; `main_reason` is the metric
    with the largest absolute z-score and `main_deviation` is its signed value.

    Unreported token counts are null and do not affect the score. Every value is novel for a key
    with no history, so novelty is weighted by the number of calls in the key's other sessions.
    """
    sessions = checkpoint(_compute_session_metrics(logs))
    moments = [
        F.sum(F.pow(log1p(metric), power)).alias(f"{metric}_{power}")
        for metric in SESSION_METRICS
        for power in range(3)
    ]
    global_moments = sessions.agg(*moments).first()
    z_scores = {metric: col(f"{metric}_z") for metric in SESSION_METRICS}
    reasons = [
        struct(
            F.abs(z_scores[metric]),
            lit(metric).alias("main_reason"),
            z_scores[metric].alias("main_deviation"),
        )
        for metric in SESSION_METRICS
    ]
    scored = (
        with_group_aggregates(sessions, ["key_alias"], *moments)
        .withColumns(
            {
                f"{metric}_z": _z_score(metric, global_moments)
                for metric in SESSION_METRICS
            }
        )
        .withColumn("score", F.round(sqrt(sum(z * z for z in z_scores.values())), 4))
        .withColumn("largest", greatest(*reasons))
        .select(
            *sessions.columns, "score", "largest.main_reason", "largest.main_deviation"
        )
    )
    order_by = [desc("score"), *map(asc, _SESSION_KEY)]
    return with_global_row_number(scored, order_by, "rank").select(
        "rank", *scored.columns
    )


def _z_score(metric: str, global_moments: Row) -> Column:
    """Compute a session's leave-one-out z-score from the log metric's power sums (0, 1 and 2)."""
    log_value = log1p(metric)
    effective_count = col(f"{metric}_0") - 1 + _PRIOR_SESSIONS

    def baseline_moment(power: int) -> Column:
        prior = (global_moments[f"{metric}_{power}"] or 0.0) / (
            global_moments[f"{metric}_0"] or 1.0
        )
        return (
            col(f"{metric}_{power}") - F.pow(log_value, power) + prior * _PRIOR_SESSIONS
        ) / effective_count

    stddev = sqrt(
        greatest(baseline_moment(2) - F.pow(baseline_moment(1), 2), lit(_MIN_VARIANCE))
    )
    return coalesce(F.round((log_value - baseline_moment(1)) / stddev, 4), lit(0.0))


def _compute_session_metrics(logs: DataFrame) -> DataFrame:
    reported_tokens = when(col("total_tokens") > 0, col("total_tokens").cast("double"))
    # Pre-aggregate by session, IP address and tools; later steps do not need individual calls.
    call_groups = checkpoint(
        session_calls(with_caller(logs))
        .filter(col("key_alias").isNotNull())
        .groupBy(*_SESSION_KEY, "source_ip", "tool_names")
        .agg(
            count("*").alias("calls"),
            count_if("has_tool_calls").alias("tool_calls"),
            count(reported_tokens).alias("counted_calls"),
            F.sum(reported_tokens).alias("tokens"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
    )
    duration_minutes = seconds_between(F.min("first_at"), F.max("last_at")) / 60
    session_stats = call_groups.groupBy(*_SESSION_KEY).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("calls").alias("calls"),
        (F.sum("calls") / greatest(duration_minutes, lit(1.0))).alias(
            "calls_per_minute"
        ),
        try_divide(F.sum("tokens"), F.sum("counted_calls")).alias("tokens_per_call"),
        (F.sum("tool_calls") / F.sum("calls")).alias("tool_share"),
    )
    baseline_calls = col("key_calls") - col("calls")
    novelty_cols = [
        (
            coalesce(metric, lit(0))
            * baseline_calls
            / (baseline_calls + _HALF_CONFIDENCE_CALLS)
        ).alias(metric)
        for metric in ("new_tools", "new_addresses")
    ]
    return (
        with_group_aggregates(
            session_stats, ["key_alias"], F.sum("calls").alias("key_calls")
        )
        .join(_count_novel_values(call_groups), _SESSION_KEY, "left")
        .select(*session_stats.columns, *novelty_cols)
    )


def _count_novel_values(calls: DataFrame) -> DataFrame:
    """Count each session's tools and IP addresses that appear in no other session of its key."""
    exploded_values = posexplode(concat(array("source_ip"), "tool_names")).alias(
        "place", "value"
    )
    return (
        calls.select(*_SESSION_KEY, exploded_values)
        .filter(col("value") != "")
        .groupBy("key_alias", (col("place") == 0).alias("is_address"), "value")
        .agg(
            F.min("session_id").alias("session_id"),
            F.max("session_id").alias("other_session"),
        )
        .filter(col("session_id") == col("other_session"))
        .groupBy(*_SESSION_KEY)
        .agg(
            count_if(~col("is_address")).alias("new_tools"),
            count_if("is_address").alias("new_addresses"),
        )
    )
