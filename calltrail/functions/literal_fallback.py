"""Python fallback parser for the few literals that have no direct JSON equivalent.

This module has no dependencies on the rest of the package and is pickled by value with the UDF,
so the package does not have to be installed on the executors.
"""

import ast
import json
import warnings

import pyarrow as pa


def literals_as_json(texts: pa.Array) -> pa.Array:
    """Convert each list or dict literal in a batch to JSON, and any other input to null."""
    with warnings.catch_warnings(action="ignore"):
        return pa.array(
            [_as_json(text) if text else None for text in texts.to_pylist()], pa.utf8()
        )


def _as_json(text: str) -> str | None:
    try:
        value = ast.literal_eval(text)
        return (
            json.dumps(_to_json_compatible(value))
            if isinstance(value, list | dict)
            else None
        )
    except (
        SyntaxError,
        ValueError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return None


def _to_json_compatible(value: object) -> object:
    """Replace non-JSON types (tuples, sets, bytes, etc.) with placeholders of equal truthiness."""
    match value:
        case None | str() | int() | float():
            return value
        case list():
            return [_to_json_compatible(item) for item in value]
        case dict():
            return {
                key if isinstance(key, str) else f"<{key!r}>": _to_json_compatible(item)
                for key, item in value.items()
            }
        case _:
            return {"<python>": type(value).__name__} if value else None
