"""Parse the messages, metadata and parameters that the gateway logs as Python literals.

A list or dict repr differs from JSON only in its quotes, three keywords and two escape sequences,
so nearly all values are converted to JSON and parsed in the JVM. Only the values rejected by that
path (tuples, sets, bytes, duplicate keys, truncated text) fall back to a Python UDF.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    create_map,
    decode,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from calltrail.functions import literal_fallback
from calltrail.functions.common import eval_once
from calltrail.functions.json_values import parse_json
from calltrail.schema import STRING

cloudpickle.register_pickle_by_value(literal_fallback)

ANY_LIST = ArrayType(VariantType())

_ASTRAL_DIGITS = r"00(?:0[1-9a-fA-F]|10)\p{XDigit}{4}"
_ESCAPE_PATTERN = (
    rf"""\\(?:[\\'"bfnrt]|x\p{{XDigit}}{{2}}|u\p{{XDigit}}{{4}}|U{_ASTRAL_DIGITS})"""
)
_STRING_PATTERN = "|".join(
    rf"{q}(?>[^{q}\\\n]*)(?:{_ESCAPE_PATTERN}[^{q}\\\n]*)*+{q}" for q in "'\""
)
_UNQUOTED_PATTERN = r"[\[\]{},: 0123456789.eE+\-]*"

# A run of punctuation, numbers and strings, matched without backtracking. Contains no newlines.
_PLAIN_RUN_PATTERN = (
    rf"(?>{_UNQUOTED_PATTERN})(?:(?:{_STRING_PATTERN}){_UNQUOTED_PATTERN})*+"
)

# Tokens that may follow a plain run, and their JSON equivalents. `_END_SENTINEL` is appended to
# terminate the last run.
_END_SENTINEL = ";"
_JSON_KEYWORDS = {"None": "null", "True": "true", "False": "false", _END_SENTINEL: ""}
_RUN_AND_KEYWORD_PATTERN = (
    rf"(?s)\G({_PLAIN_RUN_PATTERN})(?:(None|True|False|{_END_SENTINEL}\z)|.+)"
)


def with_parsed_literals(
    df: DataFrame, **column_specs: tuple[str, ArrayType | StructType]
) -> DataFrame:
    """For each `name=(source column, schema)`, add the parsed literal, or null on a mismatch.

    Use `ANY_LIST` as the schema for a list, or `entries(...)` to select keys from a dict.
    """
    fallback_udf = arrow_udf(literal_fallback.literals_as_json, STRING)
    fast_path_columns, final_columns = {}, {}
    for name, (source_col, schema) in column_specs.items():
        jvm_parsed = parse_json(_literal_to_json(col(source_col)), schema, lenient=True)
        fast_path_columns[name] = when(col(source_col).isNotNull(), jvm_parsed)
        fallback_json = fallback_udf(
            when(col(name).isNull(), make_valid_utf8(source_col))
        )
        fallback_parsed = parse_json(fallback_json, schema, lenient=True)
        final_columns[name] = when(fallback_json.isNull(), col(name)).otherwise(
            fallback_parsed
        )
    return df.withColumns(fast_path_columns).withColumns(final_columns)


def _literal_to_json(text: Column) -> Column:
    """Convert a Python literal to lenient JSON. Unsupported input produces invalid JSON."""
    tokenized = regexp_replace(
        concat(text, lit(_END_SENTINEL)), _RUN_AND_KEYWORD_PATTERN, "$1\n$2\n"
    )
    keyword_map = create_map(
        *[lit(keyword) for pair in _JSON_KEYWORDS.items() for keyword in pair]
    )

    def translate_token(token: Column, index: Column) -> Column:
        return when(index % 2 == 0, token).otherwise(try_element_at(keyword_map, token))

    tokens = transform(split(tokenized, "\n"), translate_token)
    return eval_once(array_join(tokens, "", null_replacement="?"), _with_json_escapes)


def _with_json_escapes(text: Column) -> Column:
    # Replace escaped backslashes first so every remaining backslash starts an escape sequence.
    unambiguous = replace(text, lit(r"\\"), lit(r"\u005c"))
    unicode_escaped = replace(unambiguous, lit(r"\x"), lit(r"\u00"))

    def decode_astral_escape(segment: Column, index: Column) -> Column:
        character = decode(unhex(segment.substr(1, 8)), "UTF-32")
        return when(index == 0, segment).otherwise(
            concat(character, substr(segment, lit(9)))
        )

    segments = transform(
        split(unicode_escaped, rf"\\U(?={_ASTRAL_DIGITS})"), decode_astral_escape
    )
    has_python_escapes = text.contains(r"\x") | text.contains(r"\U")
    return when(has_python_escapes, array_join(segments, "")).otherwise(text)
