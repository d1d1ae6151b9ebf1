"""Client session summaries and per-call timelines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from calltrail.functions.common import empty_to_null
from calltrail.functions.display import is_failure
from calltrail.functions.times import seconds_between
from calltrail.operators.ordered import with_running_totals_and_lags
from calltrail.records.calls import get_timed_calls
from calltrail.schema import CALL_KEY

_ORDER_COLUMNS = ("started_at", "log_seq")


def session_calls(logs: DataFrame) -> DataFrame:
    return get_timed_calls(logs).filter(col("session_id") != "")


def summarize_sessions(logs: DataFrame) -> DataFrame:
    """Summarize each session's time range, usage, models, tools, first message and last status."""

    def collect_sorted_distinct(column: str) -> Column:
        return sort_array(collect_set(empty_to_null(column)))

    # Tools are exploded so that `collect_set` gathers names rather than arrays. Count only the
    # first row of each call to avoid double counting.
    is_first_row = coalesce("tool_no", lit(0)) == 0
    sort_key = struct(*_ORDER_COLUMNS)
    return (
        session_calls(logs)
        .select("*", posexplode_outer("tool_names").alias("tool_no", "tool"))
        .groupBy("session_id")
        .agg(
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            count_if(is_first_row).alias("calls"),
            count_if(is_first_row & is_failure("finish_reason")).alias("failures"),
            F.sum(when(is_first_row, col("total_tokens"))).alias("total_tokens"),
            F.max("message_count").alias("max_message_count"),
            collect_sorted_distinct("model").alias("models"),
            collect_sorted_distinct("tool").alias("tools"),
            min_by("user_message_preview", sort_key).alias("opening_message"),
            max_by("finish_reason", sort_key).alias("last_finish_reason"),
        )
    )


def build_session_timeline(logs: DataFrame) -> DataFrame:
    """Return each call's step number, time gap, prompt growth and running tokens in its session."""
    calls = session_calls(logs).select(
        "session_id", *_ORDER_COLUMNS, *CALL_KEY, "prompt_tokens", "total_tokens"
    )
    steps = with_running_totals_and_lags(
        calls,
        ["session_id"],
        _ORDER_COLUMNS,
        totals={"step_no": lit(1), "running_tokens": col("total_tokens")},
        previous=["started_at", "prompt_tokens"],
    )
    return steps.select(
        "session_id",
        "step_no",
        *CALL_KEY,
        seconds_between("previous.started_at", "started_at").alias("gap_seconds"),
        (col("prompt_tokens") - col("previous.prompt_tokens")).alias("prompt_growth"),
        "running_tokens",
    )
