"""Helpers for building small test tables and comparing rows regardless of order."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema

from calltrail.schema import (
    ITEM_ATTRIBUTES,
    PUBLISHED_SCHEMA,
    TABLE_SCHEMAS,
    STRING,
    TOKEN_COLUMNS,
)

NOON = datetime(2026, 4, 10, 12)


def at(seconds: float) -> str:
    """Return the timestamp string for `seconds` after `NOON`."""
    return (NOON + timedelta(seconds=seconds)).isoformat(" ", "microseconds")


def make_log_row(log_seq: int, key: str | None = None, **values: Any) -> dict:
    """Build an `audit_logs` row, by default a unique call at `NOON` partitioned by start date."""
    start_time = values.get("start_time", at(0))
    empty_strings = {
        field.name: "" for field in PUBLISHED_SCHEMA if field.dataType == STRING
    }
    defaults = {
        "log_seq": log_seq,
        "written_at": NOON,
        "id": f"call-{log_seq}",
        "start_time": start_time,
        "finish_reason": "stop",
        "has_tool_calls": False,
        "tool_names": [],
        "message_count": 1,
        "raw_metadata": repr({"user_api_key_alias": key}),
        "year": start_time[:4],
        "month": start_time[5:7],
        "day": start_time[8:10],
    }
    return empty_strings | dict.fromkeys(TOKEN_COLUMNS, 0) | defaults | values


def change(
    seq: int, event_name: str | None = "INSERT", **attributes: str | None
) -> dict:
    """Build a `call_changes` row, by default for a unique item. None attributes are omitted."""
    attributes = {"id": f"call-{seq}", "startTime": at(0)} | attributes
    image = {
        name: {"S": value} for name, value in attributes.items() if value is not None
    }
    return {
        "seq": seq,
        "batch_id": seq // 10,
        "changed_at": NOON + timedelta(days=1, seconds=seq),
        "event_name": event_name,
        "item_keys": {name: image.get(name) for name in ("id", "startTime")},
        "new_image": None if event_name == "REMOVE" else image,
    }


def unwrap_change_item(feed_row: dict) -> dict:
    """Extract the item from a change record's new image, using the store's column names."""
    image = feed_row["new_image"] or {}
    return {
        column: (image.get(name) or {}).get("S")
        for name, column in ITEM_ATTRIBUTES.items()
    }


def to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator incremented on each row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    count_read_udf = udf(
        lambda: read_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.where(count_read_udf()), read_counter


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all tables as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""

    def sort_key(row: dict) -> tuple:
        fields = sorted(row.items())
        non_float_fields = [
            field for field in fields if not isinstance(field[1], float)
        ]
        return repr(non_float_fields), [
            value for _, value in fields if isinstance(value, float)
        ]

    def is_close(actual_value: Any, expected_value: Any) -> bool:
        both_floats = isinstance(actual_value, float) and isinstance(
            expected_value, float
        )
        return both_floats and math.isclose(actual_value, expected_value)

    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        normalized_row = actual_row | {
            name: v
            for name, v in expected_row.items()
            if is_close(actual_row.get(name), v)
        }
        assert (
            normalized_row == expected_row
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"
