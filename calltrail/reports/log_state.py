"""Reports on the log table itself: versions, rewrites, partitions, data quality and ingest lag."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    size,
    struct,
    try_add,
    when,
    xxhash64,
)

from calltrail.functions.common import all_of, fingerprint, null_to_empty
from calltrail.functions.printed import UNKNOWN_FINISH_REASON
from calltrail.functions.times import (
    call_date,
    date_partition_values,
    micros_between,
    timedelta_to_micros,
    parse_time,
)
from calltrail.operators.joins import broadcast_if_small, with_group_aggregates
from calltrail.operators.latest import first_row_per_key, top_per_key
from calltrail.operators.ordered import with_running_totals_and_lags
from calltrail.schema import (
    CALL_KEY,
    DATE_COLUMNS,
    LIST_COLUMNS,
    PUBLISHED_COLUMNS,
    RAW_COLUMNS,
)
from calltrail.sources.bucket import is_declared

# A delivery batch closes after a minute; ten more seconds are allowed for writing it.
INGEST_LAG_TARGET = timedelta(seconds=70)

_LONG_TEXT_COLUMNS = (*RAW_COLUMNS, "response_preview", "user_message_preview")


def get_latest_versions(logs: DataFrame) -> DataFrame:
    """Return each call's latest `LIST_COLUMNS` values, log row count and first write time."""
    value_cols = [name for name in (*LIST_COLUMNS, "log_seq") if name not in CALL_KEY]
    return (
        logs.groupBy(*CALL_KEY)
        .agg(
            max_by(struct(*value_cols), "log_seq").alias("newest"),
            count("*").alias("log_rows"),
            F.min("written_at").alias("first_written_at"),
        )
        .select("*", "newest.*")
        .select(*LIST_COLUMNS, "log_seq", "log_rows", "first_written_at")
    )


def find_rewrites(logs: DataFrame) -> DataFrame:
    """Return log rows that differ from the call's previous version, with the changed columns.

    Only calls with multiple versions are sorted, and long text columns are hashed before shuffling.
    """
    compare_cols = sorted(set(PUBLISHED_COLUMNS) - set(CALL_KEY))
    duplicate_keys = (
        logs.groupBy(*CALL_KEY).count().filter(col("count") > 1).drop("count")
    )
    versions = (
        logs.withColumns({name: fingerprint(name) for name in _LONG_TEXT_COLUMNS})
        .join(broadcast_if_small(duplicate_keys), list(CALL_KEY))
        .select("log_seq", *PUBLISHED_COLUMNS)
    )
    previous = col("previous")
    changed_cols = [
        when(~col(name).eqNullSafe(previous[name]), name) for name in compare_cols
    ]
    return (
        with_running_totals_and_lags(
            versions, CALL_KEY, ["log_seq"], previous=["log_seq", *compare_cols]
        )
        .select(
            "log_seq",
            *CALL_KEY,
            previous["log_seq"].alias("previous_seq"),
            array_compact(array(*changed_cols)).alias("changed_columns"),
            (col("total_tokens") - previous["total_tokens"]).alias("token_change"),
        )
        .filter(col("previous_seq").isNotNull() & (size("changed_columns") > 0))
    )


def monthly_partition_counts(logs: DataFrame) -> DataFrame:
    """Count rows and day partitions per month, and flag the months the published table declares."""
    return (
        logs.groupBy("year", "month")
        .agg(count("*").alias("log_rows"), count_distinct("day").alias("day_folders"))
        .withColumn("projected", is_declared("year") & is_declared("month"))
    )


def find_search_blind_spots(logs: DataFrame) -> DataFrame:
    """Count the rows that a search by call date would miss, per month partition and `reason`.

    'undated': the start time does not begin with a valid date. 'other_month': the row is in the
    wrong month partition, which is fixed by moving it to the correct one.
    """
    expected_partition = date_partition_values(col("own_date"))
    in_wrong_partition = (expected_partition["year"] != col("year")) | (
        expected_partition["month"] != col("month")
    )
    reason = when(col("own_date").isNull(), "undated").when(
        in_wrong_partition, "other_month"
    )
    return (
        logs.withColumn("own_date", call_date("start_time"))
        .groupBy("year", "month", reason.alias("reason"))
        .agg(count("*").alias("log_rows"), F.max("log_seq").alias("last_log_seq"))
        .filter(col("reason").isNotNull())
    )


def sample(logs: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to `sample_size` rows per model by hash, so task retries are deterministic."""
    output_cols = ("log_seq", *CALL_KEY, "total_tokens", "finish_reason")
    hash_order = [xxhash64("log_seq", lit(seed)), col("log_seq")]
    row_counts = logs.groupBy("model").agg(count("*").alias("model_rows"))
    sampled = top_per_key(logs, ["model"], hash_order, sample_size, "slot")
    return sampled.join(row_counts, "model").select(
        "model", "slot", "model_rows", *output_cols
    )


def data_quality_metrics(logs: DataFrame) -> DataFrame:
    """Count rows with invalid times, inconsistent tokens or default values per day partition."""
    start = col("started_at")
    end = col("ended_at")
    expected_total = try_add("prompt_tokens", "completion_tokens")
    checks = {
        "bad_start": start.isNull(),
        "bad_end": end.isNull(),
        "ends_early": end < start,
        "total_mismatch": ~col("total_tokens").eqNullSafe(expected_total),
        "cached_over_prompt": col("cached_tokens") > col("prompt_tokens"),
        "unknown_finish": col("finish_reason") == UNKNOWN_FINISH_REASON,
        "no_messages": col("message_count") == 0,
        "anonymous": all_of(
            null_to_empty(c) == "" for c in ("device_id", "session_id", "source_ip")
        ),
    }
    timestamp_cols = {
        "started_at": parse_time("start_time"),
        "ended_at": parse_time("end_time"),
    }
    violation_counts = [
        count_if(condition).alias(name) for name, condition in checks.items()
    ]
    by_partition = logs.withColumns(timestamp_cols).groupBy(*DATE_COLUMNS)
    return by_partition.agg(count("*").alias("log_rows"), *violation_counts)


def ingest_lag(logs: DataFrame) -> DataFrame:
    """Summarize the lag from call completion to log write per day, using exact quantiles."""
    lag = col("lag")
    logs_with_lag = logs.withColumn(
        "lag", micros_between(parse_time("end_time"), "written_at")
    )
    first_seen = first_row_per_key(
        logs_with_lag.filter(lag.isNotNull()), CALL_KEY, asc("log_seq")
    ).select(
        col("written_at").cast("date").cast("string").alias("written_day"),
        "lag",
        "log_seq",
    )
    group_cols = ["written_day"]
    ranked = with_running_totals_and_lags(
        first_seen, group_cols, ["lag", "log_seq"], totals={"place": lit(1)}
    )

    def quantile(percent: int) -> Column:
        return F.min(when(col("place") * 100 >= col("calls") * percent, lag)) / 1e6

    return (
        with_group_aggregates(ranked, group_cols, count("*").alias("calls"))
        .groupBy("written_day", "calls")
        .agg(
            count_if(lag > timedelta_to_micros(INGEST_LAG_TARGET)).alias("late_calls"),
            quantile(50).alias("median_seconds"),
            quantile(99).alias("p99_seconds"),
            (F.max(lag) / 1e6).alias("max_seconds"),
        )
    )
