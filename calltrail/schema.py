"""Schema definitions for the audit trail. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INTEGER = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(10, 4)


def build_schema(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema by concatenating the schemas in `parts` and appending `fields`."""
    extra_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([field for part in parts for field in part] + extra_fields)


# IDs can be reused across calls, so the key also includes the start time.
CALL_KEY = ("id", "start_time")

TOKEN_COLUMNS = (
    "completion_tokens",
    "prompt_tokens",
    "total_tokens",
    "cached_tokens",
    "reasoning_tokens",
)
RAW_COLUMNS = ("raw_messages", "raw_response", "raw_metadata", "raw_model_parameters")

# Partition values are zero-padded strings; type inference would turn "04" into 4.
DATE_COLUMNS = ("year", "month", "day")
DATE_SCHEMA = build_schema(**dict.fromkeys(DATE_COLUMNS, STRING))

# Search result schema: the published call fields without the raw payloads.
LIST_SCHEMA = build_schema(
    id=STRING,
    call_type=STRING,
    model=STRING,
    start_time=STRING,
    end_time=STRING,
    **dict.fromkeys(TOKEN_COLUMNS, LONG),
    finish_reason=STRING,
    response_preview=STRING,
    has_tool_calls=BOOLEAN,
    tool_names=STRING_ARRAY,
    message_count=INTEGER,
    user_message_preview=STRING,
    device_id=STRING,
    session_id=STRING,
    source_ip=STRING,
)
LIST_COLUMNS = tuple(LIST_SCHEMA.names)

PUBLISHED_SCHEMA = build_schema(LIST_SCHEMA, **dict.fromkeys(RAW_COLUMNS, STRING))
PUBLISHED_COLUMNS = tuple(PUBLISHED_SCHEMA.names)

# Maximum length of both preview columns, in code points. The raw columns are not truncated.
PREVIEW_LENGTH = 500

ERROR_SCHEMA = build_schema(error=STRING, raw_record=STRING)

# Maps the string attributes of a DynamoDB item to their flattened column names.
ITEM_ATTRIBUTES = {
    "id": "id",
    "startTime": "start_time",
    "endTime": "end_time",
    "call_type": "call_type",
    "model": "model",
    "messages": "raw_messages",
    "response": "raw_response",
    "usage": "raw_usage",
    "metadata": "raw_metadata",
    "modelParameters": "raw_model_parameters",
}
STORE_SCHEMA = build_schema(**dict.fromkeys(ITEM_ATTRIBUTES.values(), STRING), ttl=LONG)

# The change feed wraps each attribute in a type descriptor: S (string) or N (number as a string).
_ATTRIBUTE_VALUE_SCHEMA = build_schema(S=STRING, N=STRING)
ITEM_KEYS_SCHEMA = build_schema(
    id=_ATTRIBUTE_VALUE_SCHEMA, startTime=_ATTRIBUTE_VALUE_SCHEMA
)
IMAGE_SCHEMA = build_schema(
    **dict.fromkeys(ITEM_ATTRIBUTES, _ATTRIBUTE_VALUE_SCHEMA),
    ttl=_ATTRIBUTE_VALUE_SCHEMA,
)
CHANGE_SCHEMA = build_schema(
    seq=LONG,
    batch_id=LONG,
    changed_at=TIMESTAMP_NTZ,
    event_name=STRING,
    item_keys=ITEM_KEYS_SCHEMA,
    new_image=IMAGE_SCHEMA,
)

# Prefix of `event_name` in the placeholder row emitted for a malformed feed line.
UNREADABLE_LINE_PREFIX = "Unreadable line in feed file "

# A batch of change records in the native DynamoDB Streams format.
_STREAM_RECORD_SCHEMA = build_schema(
    SequenceNumber=STRING,
    ApproximateCreationDateTime=DOUBLE,
    Keys=ITEM_KEYS_SCHEMA,
    NewImage=IMAGE_SCHEMA,
)
DELIVERY_SCHEMA = build_schema(
    Records=ArrayType(build_schema(eventName=STRING, dynamodb=_STREAM_RECORD_SCHEMA))
)

_LOG_SCHEMA = build_schema(
    build_schema(log_seq=LONG, written_at=TIMESTAMP_NTZ), PUBLISHED_SCHEMA, DATE_SCHEMA
)
_ENTITLEMENT_SCHEMA = build_schema(
    models=STRING_ARRAY, max_budget=DOUBLE, budget_duration=STRING
)

TABLE_SCHEMAS = {
    "audit_logs": _LOG_SCHEMA,
    "failover_logs": _LOG_SCHEMA,
    "call_changes": CHANGE_SCHEMA,
    "call_store": STORE_SCHEMA,
    "bucket_objects": build_schema(
        object_key=STRING, written_at=TIMESTAMP_NTZ, body=STRING
    ),
    "service_logs": build_schema(
        line_id=LONG, logged_at=TIMESTAMP_NTZ, service=STRING, message=STRING
    ),
    "record_lookups": build_schema(
        lookup_id=LONG, received_at=TIMESTAMP_NTZ, record_id=STRING
    ),
    "search_requests": build_schema(
        request_id=LONG, received_at=TIMESTAMP_NTZ, body=STRING
    ),
    "api_keys": build_schema(
        build_schema(key_alias=STRING, team_id=LONG),
        _ENTITLEMENT_SCHEMA,
        max_parallel_requests=LONG,
        tpm_limit=LONG,
        rpm_limit=LONG,
    ),
    "teams": build_schema(
        build_schema(team_id=LONG, team_alias=STRING), _ENTITLEMENT_SCHEMA
    ),
    "model_routes": build_schema(
        route_id=LONG,
        model_name=STRING,
        model=STRING,
        region_name=STRING,
        weight=DOUBLE,
    ),
    "model_aliases": build_schema(alias_name=STRING, model_name=STRING),
    "model_fallbacks": build_schema(
        model_name=STRING, fallback_name=STRING, place=LONG
    ),
    "model_prices": build_schema(
        model=STRING, input_price=PRICE, cached_price=PRICE, output_price=PRICE
    ),
}
