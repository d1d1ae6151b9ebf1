"""Fast path for jobs that need only top-level string values from a dict literal.

Most reports read only the key and the model name from each record's metadata. A single regex can
validate a whole dict repr and capture those entries at a fraction of the cost of parsing it.
Input that the regex does not support falls back to the full parser.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, regexp_replace, split, substring, when

from calltrail.functions.json_values import entries, text_of
from calltrail.functions.literals import with_parsed_literals

_UNESCAPED_PATTERN = r"[^'\\\n\r\x00]*"
_PLAIN_STRING_PATTERN = rf"'(?>{_UNESCAPED_PATTERN})'"
_STRING_PATTERN = rf"'(?>{_UNESCAPED_PATTERN})(?:\\[\\'nrt]{_UNESCAPED_PATTERN})*+'"
_SCALAR_PATTERN = rf"{_STRING_PATTERN}|None|True|False|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?"
_MAX_NESTING_DEPTH = 3


def with_string_entries(
    df: DataFrame, source_col: str, **keys_by_column: str
) -> DataFrame:
    """For each `column="key"`, add that key's value from the dict literal in `source_col`.

    The new column is null unless the input is a dict literal and the value is a string.
    """
    replacement = "\n".join(f"${group}" for group in range(1, len(keys_by_column) + 2))
    captures = split(
        regexp_replace(
            source_col, _dict_repr_pattern(keys_by_column.values()), replacement
        ),
        "\n",
    )
    is_fast_path = col("_captures")[len(keys_by_column)] == "}"

    def extract_value(index: int, key: str) -> Column:
        value_repr = col("_captures")[index]
        return when(~is_fast_path, text_of(col("_parsed")[key])).when(
            value_repr.startswith("'"), substring(value_repr, 2, length(value_repr) - 2)
        )

    df = df.withColumn("_captures", captures)
    df = df.withColumn("_left_over", when(~is_fast_path, col(source_col)))
    df = with_parsed_literals(
        df, _parsed=("_left_over", entries(*keys_by_column.values()))
    )
    columns = {
        column: extract_value(index, keys_by_column[column])
        for index, column in enumerate(keys_by_column)
    }
    return df.withColumns(columns).drop("_captures", "_left_over", "_parsed")


def _dict_repr_pattern(keys: Iterable[str]) -> str:
    """Build a regex that captures each key's last value in a dict repr, then the closing `}`.

    Unsupported input still matches, but the closing brace is not captured.
    """
    key_patterns = [re.escape(f"{key!r}: ") for key in keys]
    captured_entries = [
        f"{key_pattern}({_PLAIN_STRING_PATTERN}|None)" for key_pattern in key_patterns
    ]
    other_entry = f"(?!{'|'.join(key_patterns)}){_PLAIN_STRING_PATTERN}: {_value_repr_pattern(_MAX_NESTING_DEPTH)}"
    return (
        rf"(?s)\A(?:\{{{_items('|'.join([*captured_entries, other_entry]))}(\}}\z)|.*)"
    )


def _value_repr_pattern(depth: int) -> str:
    if depth == 0:
        return f"(?:{_SCALAR_PATTERN})"
    inner = _value_repr_pattern(depth - 1)
    return rf"(?:{_SCALAR_PATTERN}|\[{_items(inner)}\]|\{{{_items(f'{_STRING_PATTERN}: {inner}')}\}})"


def _items(item_pattern: str) -> str:
    return rf"(?:(?:{item_pattern})(?:, |(?=[\]}}])))*+"
