"""Transform change records into published rows. Shared by the batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, size, struct, to_json, when

from calltrail.functions import printed
from calltrail.functions.common import null_to_false, null_to_empty
from calltrail.functions.literals import ANY_LIST, with_parsed_literals
from calltrail.functions.messages import conversation_summary
from calltrail.functions.metadata import CLIENT_ENTRIES, client_identity
from calltrail.functions.times import call_date, date_partition_values
from calltrail.schema import (
    DATE_COLUMNS,
    ITEM_ATTRIBUTES,
    PUBLISHED_COLUMNS,
    UNREADABLE_LINE_PREFIX,
)

# Event types that contain an item, the missing-key error, and the attributes kept in error records.
WRITE_EVENTS = ("INSERT", "MODIFY")
MISSING_KEY_ERROR = "Record missing required fields"
TRACE_ATTRIBUTES = ("id", "startTime", "model", "call_type")

# Maps each raw literal column to its parse schema and the function that extracts its fields.
_LITERAL_PARSERS = {
    "raw_messages": (ANY_LIST, conversation_summary),
    "raw_metadata": (CLIENT_ENTRIES, client_identity),
}


def image_columns() -> dict[str, Column]:
    """Return the unwrapped string attributes of a change record's new image, null if missing."""
    return {
        column: col(f"new_image.{name}.S") for name, column in ITEM_ATTRIBUTES.items()
    }


def has_key(id_col: str = "id", start_time_col: str = "start_time") -> Column:
    """Check that both call key columns are non-null and non-empty."""
    return null_to_false((col(id_col) != "") & (col(start_time_col) != ""))


def _is_write() -> Column:
    return null_to_false(col("event_name").isin(*WRITE_EVENTS))


def _image_has_key() -> Column:
    return has_key("new_image.id.S", "new_image.startTime.S")


def is_unreadable() -> Column:
    """Check whether a change feed row is a placeholder for an unparseable line."""
    return null_to_false(col("event_name").startswith(UNREADABLE_LINE_PREFIX))


def _is_rejected() -> Column:
    return (_is_write() & ~_image_has_key()) | is_unreadable()


def outcome_counts() -> list[Column]:
    """Return aggregates that count change records by outcome: `processed`, `errors`, `skipped`."""
    return [
        count_if(_is_write() & _image_has_key()).alias("processed"),
        count_if(_is_rejected()).alias("errors"),
        count_if(~_is_write() & ~is_unreadable()).alias("skipped"),
    ]


def extract_written_items(changes: DataFrame) -> DataFrame:
    """Return the item written by each insert or update, with its `seq` and `changed_at`."""
    item_cols = [value.alias(name) for name, value in image_columns().items()]
    return changes.filter(col("event_name").isin(*WRITE_EVENTS)).select(
        "seq", "changed_at", *item_cols
    )


def extract_accepted_items(changes: DataFrame) -> DataFrame:
    """Return the written items that have a valid key, with their date partition columns."""
    return (
        extract_written_items(changes)
        .filter(has_key())
        .withColumns(_change_partition_columns("start_time"))
    )


def with_item_columns(changes: DataFrame) -> DataFrame:
    """Add the `extract_accepted_items` columns and an `is_accepted` flag to every change record."""
    item_cols = image_columns() | {"is_accepted": _is_write() & _image_has_key()}
    return changes.withColumns(item_cols).withColumns(
        _change_partition_columns("start_time")
    )


def extract_rejected_records(changes: DataFrame) -> DataFrame:
    """Return error records for writes missing a key and unparseable lines, omitting the payload."""
    error = when(is_unreadable(), col("event_name")).otherwise(MISSING_KEY_ERROR)
    trace = struct(*[col(f"new_image.{name}") for name in TRACE_ATTRIBUTES])
    return (
        changes.filter(_is_rejected())
        .withColumns(_change_partition_columns("new_image.startTime.S"))
        .select(
            error.alias("error"),
            to_json(trace, {"ignoreNullFields": "true"}).alias("raw_record"),
            *DATE_COLUMNS,
        )
    )


def _change_partition_columns(start_time_col: str) -> dict[str, Column]:
    return call_partition_columns(start_time_col, col("changed_at").cast("date"))


def call_partition_columns(
    start_time_col: str, fallback_date: Column
) -> dict[str, Column]:
    """Return a call's partition columns, based on its start date so that date searches find it."""
    return date_partition_values(coalesce(call_date(start_time_col), fallback_date))


def with_token_counts(items: DataFrame) -> DataFrame:
    """Add the five token counts parsed from `raw_usage`."""
    return items.withColumns(printed.token_counts("raw_usage"))


def with_response_fields(items: DataFrame) -> DataFrame:
    """Add the finish reason, response preview and tool columns parsed from `raw_response`."""
    fields = {
        "finish_reason": printed.finish_reason("raw_response"),
        "response_preview": printed.response_preview("raw_response"),
        "tool_names": printed.tool_names("raw_response"),
    }
    return items.withColumns(fields).withColumn(
        "has_tool_calls", size("tool_names") > 0
    )


def with_literal_fields(items: DataFrame, *texts: str) -> DataFrame:
    """Add the published columns parsed from `raw_messages`, `raw_metadata`, or both."""
    literals, fields = {}, {}
    for raw_col in texts:
        schema, extract_fields = _LITERAL_PARSERS[raw_col]
        literals[f"_{raw_col}"] = (raw_col, schema)
        fields[f"_{raw_col}"] = extract_fields(col(f"_{raw_col}"))
    parsed = with_parsed_literals(items, **literals).withColumns(fields)
    return parsed.select(*items.columns, *[f"{name}.*" for name in fields])


def normalize(items: DataFrame, *carried: str) -> DataFrame:
    """Convert stored items to the published schema, followed by the `carried` passthrough columns.

    Each raw column is parsed independently, so a malformed value only causes the columns derived
    from it to fall back to defaults.
    """
    return (
        items.withColumns(
            {name: null_to_empty(name) for name in ITEM_ATTRIBUTES.values()}
        )
        .transform(with_literal_fields, *_LITERAL_PARSERS)
        .transform(with_token_counts)
        .transform(with_response_fields)
        .select(*PUBLISHED_COLUMNS, *carried)
    )
