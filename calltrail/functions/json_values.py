"""Strict JSON parsing and typed accessors for variant values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    is_variant_null,
    lit,
    map_keys,
    map_values,
    octet_length,
    repeat,
    replace,
    schema_of_variant,
    struct,
    substring_index,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, MapType, StructType, VariantType

from calltrail.functions.common import ColumnOrName, as_column, eval_once, null_to_false
from calltrail.schema import STRING, build_schema

# String representations of falsy variants, other than null and the empty string.
_FALSY_VALUES = ("false", "0", "0.0", "-0.0", "[]", "{}")

# Spark's variant functions are recursive and overflow the executor stack well before the JSON
# parser's depth limit. Deeper input is treated as unparseable, as it is for Python literals.
MAX_DEPTH = 200
_PARSER_MAX_DEPTH = 1000


def entries(*names: str) -> StructType:
    """Build a schema that reads only the named fields of an object, each as a variant."""
    return build_schema(**dict.fromkeys(names, VariantType()))


def parse_json(
    text: ColumnOrName, schema: DataType, *, lenient: bool = False
) -> Column:
    """Parse `text`, returning null unless it is exactly one JSON value matching `schema`.

    `from_json` alone ignores trailing content and returns partial results on a schema mismatch.
    Wrapping the input in an envelope exposes both errors. The envelope's two keys are derived
    from the input's hash, so the input cannot close it early or inject entries undetected. For
    duplicate keys, the last value is kept. `lenient` also allows single quotes and non-finite
    numbers.
    """
    envelope_schema = build_schema(parts=MapType(STRING, schema), misfit=STRING)
    options = {
        "columnNameOfCorruptRecord": "misfit",
        "allowSingleQuotes": str(lenient),
        "allowNonNumericNumbers": str(lenient),
    }

    def parse_with_envelope(content: Column) -> Column:
        hash_key = F.hex(xxhash64(content))
        fragments = [
            '{"parts":{"',
            hash_key,
            '":',
            content,
            ',"-',
            hash_key,
            '":null}}',
        ]

        def unwrap_value(parsed: Column) -> Column:
            has_expected_keys = map_keys(parsed["parts"]) == array(
                hash_key, concat(lit("-"), hash_key)
            )
            return when(
                has_expected_keys & parsed["misfit"].isNull(),
                map_values(parsed["parts"])[0],
            )

        envelope_json = when(
            _is_within_max_depth(content), concat(*map(lit, fragments))
        )
        return eval_once(
            from_json(envelope_json, envelope_schema, options), unwrap_value
        )

    return eval_once(as_column(text), parse_with_envelope)


def _is_within_max_depth(text: Column) -> Column:
    """Check whether a JSON string is nested at most `MAX_DEPTH` levels deep.

    Most inputs have too few brackets to exceed the limit. The rest are wrapped in enough arrays
    to leave only `MAX_DEPTH` levels before the parser's own depth limit. They go in a field that
    the parser skips, because skipping a value uses no stack.
    """
    without_open_brackets = replace(replace(text, lit("[")), lit("{"))
    padding = _PARSER_MAX_DEPTH - MAX_DEPTH - 1
    opening, closing = (repeat(lit(bracket), padding) for bracket in "[]")
    padded_json = concat(
        lit('{"skipped":'), opening, text, closing, lit(',"passed":true}')
    )
    has_few_brackets = (
        octet_length(text) - octet_length(without_open_brackets) <= MAX_DEPTH
    )
    return when(has_few_brackets, True).otherwise(
        from_json(padded_json, "passed boolean")["passed"]
    )


def parse_object_entries(text: Column, names: Sequence[str]) -> Column:
    """Parse fields like `parse_json` with `entries`, tolerating duplicate keys in nested values.

    Variants cannot hold duplicate keys, so such a value becomes an empty object without
    affecting the other fields.
    """

    def to_variant_struct(string_fields: Column) -> Column:
        def parse_field(name: str) -> Column:
            variant = coalesce(
                from_json(text, entries(name))[name], F.parse_json(lit("{}"))
            )
            return when(string_fields[name].isNotNull(), variant).alias(name)

        return when(string_fields.isNotNull(), struct(*map(parse_field, names)))

    return eval_once(
        parse_json(text, build_schema(**dict.fromkeys(names, STRING))),
        to_variant_struct,
    )


def get_entry(value: Column, name: str, target_type: str = "variant") -> Column:
    """Return a variant object's field, or null if it is missing or the value is not an object."""
    return try_variant_get(value, f"$['{name}']", target_type)


def is_present(value: Column) -> Column:
    """Check whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def is_truthy(value: Column) -> Column:
    """Check whether a variant is truthy: not missing, null, false, zero or empty."""
    text = value.cast("string")
    return null_to_false(
        when(is_string(value), text != "").otherwise(~text.isin(*_FALSY_VALUES))
    )


def text_of(value: Column) -> Column:
    """Return a variant's string value, or null for any other type."""
    return when(is_string(value), value.cast("string"))


def as_long(value: Column) -> Column:
    """Return a variant's 64-bit integer value, or null for other types, including 5.0 and "5"."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_double(value: Column) -> Column:
    """Return a numeric variant as a double, or null for any other type."""
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double"))


def as_boolean(value: Column) -> Column:
    """Return a variant's boolean value, or null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))
