"""Model usage, tool usage and client activity reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    first,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from calltrail.functions.common import empty_to_null
from calltrail.functions.display import is_failure
from calltrail.functions.times import partition_date, parse_time, time_label
from calltrail.operators.latest import top_per_key
from calltrail.records.calls import (
    count_distinct_non_empty,
    get_latest_calls,
    get_timed_calls,
)
from calltrail.schema import DATE_COLUMNS, TOKEN_COLUMNS
from calltrail.sources.workspace import checkpoint

_CLIENT_COUNTS = {
    "sessions": "session_id",
    "devices": "device_id",
    "addresses": "source_ip",
}

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_model_usage(logs: DataFrame) -> DataFrame:
    """Aggregate usage by start day, model and call type. Invalid start times map to 'unknown'."""
    has_valid_start = parse_time("start_time").isNotNull()
    start_day = when(has_valid_start, time_label("start_time", "day")).otherwise(
        "unknown"
    )
    prompt_tokens = F.sum("prompt_tokens")
    cached_share = when(
        prompt_tokens > 0, F.sum("cached_tokens") / prompt_tokens
    ).otherwise(0.0)
    return (
        get_latest_calls(logs)
        .groupBy(start_day.alias("start_day"), "model", "call_type")
        .agg(
            count("*").alias("calls"),
            count_if(is_failure("finish_reason")).alias("failures"),
            count_if("has_tool_calls").alias("tool_calls"),
            *[F.sum(name).alias(name) for name in TOKEN_COLUMNS],
            cached_share.alias("cached_share"),
            count_distinct_non_empty("session_id").alias("sessions"),
        )
    )


def tool_usage(logs: DataFrame) -> DataFrame:
    """Count calls, sessions and devices per model and tool, with its share of the model's calls."""
    # Append a null tool to every call so that per-model totals are computed in the same pass.
    tool_names = array_distinct(array_append("tool_names", lit(None).cast("string")))
    is_tool = col("tool_name").isNotNull()
    counts = checkpoint(
        get_latest_calls(logs)
        .withColumn("tool_name", explode(tool_names))
        .withColumns(
            {name: when(is_tool, col(name)) for name in ("session_id", "device_id")}
        )
        .groupBy("model", "tool_name")
        .agg(
            count("*").alias("calls"),
            count_distinct_non_empty("session_id").alias("sessions"),
            count_distinct_non_empty("device_id").alias("devices"),
        )
    )
    model_totals = counts.filter(~is_tool).select(
        "model", col("calls").alias("model_calls")
    )
    return (
        counts.filter(is_tool)
        .join(model_totals, "model")
        .select(
            *counts.columns, (col("calls") / col("model_calls")).alias("call_share")
        )
    )


def top_devices(logs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` devices by token usage, with their share of the daily total."""
    is_total = col("is_total")
    daily_usage = (
        get_timed_calls(logs)
        .withColumn("start_day", time_label("start_time", "day"))
        .groupingSets(
            [["start_day"], ["start_day", "device_id"]], "start_day", "device_id"
        )
        .agg(
            (grouping("device_id") == 1).alias("is_total"),
            count("*").alias("calls"),
            F.sum("total_tokens").alias("total_tokens"),
        )
        .filter(is_total | (col("device_id") != ""))
    )
    # Rank the daily total first so that device rows can read it with `first` over the window.
    sort_order = [is_total.desc(), desc("total_tokens"), asc("device_id")]
    day_tokens = first("total_tokens").over(
        Window.partitionBy("start_day").orderBy("place")
    )
    return (
        top_per_key(daily_usage, ["start_day"], sort_order, top_n + 1, "place")
        .withColumn("token_share", try_divide("total_tokens", day_tokens))
        .filter(~is_total)
        .withColumn("place", col("place") - 1)
        .select(
            "start_day", "place", "device_id", "calls", "total_tokens", "token_share"
        )
    )


def active_clients(logs: DataFrame) -> DataFrame:
    """Estimate distinct sessions, devices and IPs per daily partition, per month and overall.

    The log is scanned once into daily HyperLogLog sketches, which are merged for coarser grains.
    """

    def build_period(grain: str, label: Column) -> Column:
        return struct(lit(grain).alias("grain"), label.alias("span"))

    periods = array(
        build_period("day", partition_date()),
        build_period("month", concat_ws("-", "year", "month")),
        build_period("all", lit("all")),
    )
    sketches = [
        hll_sketch_agg(empty_to_null(column), _SKETCH_BITS).alias(name)
        for name, column in _CLIENT_COUNTS.items()
    ]
    estimates = [hll_sketch_estimate(hll_union_agg(n)).alias(n) for n in _CLIENT_COUNTS]
    return (
        logs.groupBy(*DATE_COLUMNS)
        .agg(count("*").alias("log_rows"), *sketches)
        .select("*", inline(periods))
        .groupBy("grain", "span")
        .agg(F.sum("log_rows").alias("log_rows"), *estimates)
    )


def heavy_hitter_addresses(logs: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the IPs that account for at least `min_percent` of log rows with a source IP.

    `estimated_rows` is an exact count. This is cheap enough because partial aggregation shuffles
    only one row per IP per task.
    """
    logs_with_ip = logs.filter(col("source_ip") != "")
    return (
        logs_with_ip.groupBy("source_ip")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", logs_with_ip.agg(count("*")).scalar())
        .filter(col("estimated_rows") * 100 >= col("total_rows") * min_percent)
    )
