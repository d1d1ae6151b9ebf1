"""Extract the client identity from call metadata parsed as a struct of variants."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    struct,
    substr,
    substring_index,
    when,
)

from calltrail.functions.common import WHITESPACE, eval_once, null_to_empty
from calltrail.functions.json_values import (
    entries,
    get_entry,
    is_string,
    is_truthy,
    parse_json,
    text_of,
)
from calltrail.schema import STRING, build_schema

CLIENT_ENTRIES = entries("user_id", "headers")

_CLIENT_IDS = build_schema(device_id=STRING, session_id=STRING)
_CLIENT_FIELDS = (*_CLIENT_IDS.names, "source_ip")
_TRIMMED_PATTERN = rf"(?s)[^{WHITESPACE}](?:.*[^{WHITESPACE}])?"


def client_identity(metadata: Column) -> Column:
    """Return a struct of `device_id`, `session_id` and `source_ip`, each '' if unknown.

    The IDs come from the JSON object in `user_id` and are null only if explicitly null there. The
    IP address is the first hop in `x-forwarded-for`. If that header has a truthy non-string
    value, all three fields are treated as untrusted and set to ''.
    """
    forwarded_for = get_entry(metadata["headers"], "x-forwarded-for")
    first_hop = substring_index(null_to_empty(text_of(forwarded_for)), ",", 1)

    def build_identity(ids: Column) -> Column:
        return struct(
            *[
                when(ids.isNull(), "").otherwise(ids[n]).alias(n)
                for n in _CLIENT_IDS.names
            ],
            regexp_extract(first_hop, _TRIMMED_PATTERN, 0).alias("source_ip"),
        )

    empty_identity = struct(*[lit("").alias(name) for name in _CLIENT_FIELDS])
    return when(
        ~is_string(forwarded_for) & is_truthy(forwarded_for), empty_identity
    ).otherwise(
        eval_once(
            eval_once(text_of(metadata["user_id"]), _parse_client_ids), build_identity
        )
    )


def _parse_client_ids(user_id: Column) -> Column:
    # Prepend defaults that the object's own keys override, to distinguish missing keys from nulls.
    with_defaults = concat(
        lit('{"device_id":"","session_id":"",'), substr(user_id, lit(2))
    )
    return parse_json(when(user_id.startswith("{"), with_defaults), _CLIENT_IDS)
