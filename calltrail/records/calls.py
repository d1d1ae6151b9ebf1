"""Deduplicate log records into calls.

The log is append-only: retries produce duplicate records, and an updated call has several
versions. A *call* is the latest record for a given id and start time. These DataFrames keep all
columns; with column pruning, Spark reads and shuffles only those that a downstream report uses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, desc, struct, to_json

from calltrail.functions.common import fingerprint, empty_to_null
from calltrail.functions.dict_entries import with_string_entries
from calltrail.functions.times import parse_time
from calltrail.operators.latest import first_row_per_key
from calltrail.schema import CALL_KEY, PUBLISHED_COLUMNS, PUBLISHED_SCHEMA, STRING


def get_latest_calls(logs_df: DataFrame) -> DataFrame:
    return first_row_per_key(logs_df, CALL_KEY, desc("log_seq"))


def get_timed_calls(logs_df: DataFrame) -> DataFrame:
    """Return the latest calls with a valid `started_at`; `ended_at` is null if unparseable."""
    timestamp_cols = {
        "started_at": parse_time("start_time"),
        "ended_at": parse_time("end_time"),
    }
    return get_latest_calls(logs_df.withColumns(timestamp_cols)).filter(
        col("started_at").isNotNull()
    )


def with_caller(rows: DataFrame) -> DataFrame:
    """Add `key_alias` and `called_name`, extracted from `raw_metadata` (null if missing).

    Apply this before deduplicating log records to keep the metadata out of the shuffle.
    """
    return with_string_entries(
        rows, "raw_metadata", key_alias="user_api_key_alias", called_name="model_group"
    )


def line_fingerprint() -> Column:
    """Return a fingerprint that two records share if and only if all published columns match."""
    string_cols = [field.name for field in PUBLISHED_SCHEMA if field.dataType == STRING]
    non_string_json = to_json(
        struct(*[name for name in PUBLISHED_COLUMNS if name not in string_cols])
    )
    return fingerprint(*string_cols, non_string_json)


def has_messages() -> Column:
    """Return whether the request messages were logged; requests without them cannot be compared."""
    return ~col("raw_messages").isin("", "None")


def count_distinct_non_empty(col_name: str) -> Column:
    """Count the distinct values of a client column, excluding nulls and empty strings."""
    return count_distinct(empty_to_null(col_name))
