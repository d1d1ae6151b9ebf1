"""Extract fields from the reprs of usage and response objects.

Reprs such as `Usage(completion_tokens=82, ...)` are not literals, so fields are extracted with
regexes. Every regex runs in linear time: an unclosed opening delimiter consumes the rest of the
input instead of causing a retry at each later one.
All functions treat null as an empty string and never return null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from calltrail.functions.common import (
    WHITESPACE,
    WORD_CHARACTER,
    ColumnOrName,
    empty_to_null,
    null_to_empty,
)
from calltrail.schema import PREVIEW_LENGTH, TOKEN_COLUMNS

UNKNOWN_FINISH_REASON = "unknown"

# Providers put their own prefixes on these two counts, as in `provider_cached_tokens=5`.
_PREFIXED_COUNTS = ("cached_tokens", "reasoning_tokens")

# Patterns for fields in a response repr. Content is captured with its opening quote to
# distinguish empty content from missing content.
_FINISH_REASON_PATTERN = rf"finish_reason='({WORD_CHARACTER}+)'"
_MESSAGE_CONTENT_PATTERN = (
    rf"(?s)message=Message\(content=(?:('.*?)',{WHITESPACE}*role=|'.*)"
)
_ANY_CONTENT_PATTERN = r"content=('[^']*)'"
_TOOL_CALL_PATTERN = (
    rf"(?s)Function\(arguments=(?:.*?, name='({WORD_CHARACTER}+)'\)|.*)"
)


def _count_pattern(name: str) -> str:
    # The lookbehind follows the name so the regex engine can skip ahead to the name. Its length is
    # up to two because Java measures it in UTF-16 code units, and a letter may be a surrogate pair.
    lookbehind = (
        "" if name in _PREFIXED_COUNTS else rf"(?<!{WORD_CHARACTER}{{1,2}}{name}=)"
    )
    return rf"{name}={lookbehind}([0-9]+)"


def token_counts(usage: ColumnOrName) -> dict[str, Column]:
    """Extract the first value of each of the five token counts, or 0 if missing or out of range."""
    # Convert '' to null first, because Spark throws and catches an exception when casting ''.
    digits = {
        n: empty_to_null(regexp_extract(usage, _count_pattern(n), 1))
        for n in TOKEN_COLUMNS
    }
    return {
        name: coalesce(text.try_cast("bigint"), lit(0)) for name, text in digits.items()
    }


def has_total_tokens(usage: ColumnOrName) -> Column:
    return null_to_empty(usage).rlike(_count_pattern("total_tokens"))


def finish_reason(response: ColumnOrName) -> Column:
    """Extract the first choice's finish reason, or 'unknown' if it is missing."""
    reason = regexp_extract(response, _FINISH_REASON_PATTERN, 1)
    return coalesce(empty_to_null(reason), lit(UNKNOWN_FINISH_REASON))


def has_finish_reason(response: ColumnOrName) -> Column:
    return null_to_empty(response).rlike(_FINISH_REASON_PATTERN)


def response_preview(response: ColumnOrName) -> Column:
    """Return a preview of the first message's content, falling back to any content field.

    Escape sequences are not decoded.
    """
    quoted = coalesce(
        empty_to_null(regexp_extract(response, _MESSAGE_CONTENT_PATTERN, 1)),
        regexp_extract(null_to_empty(response), _ANY_CONTENT_PATTERN, 1),
    )
    return quoted.substr(2, PREVIEW_LENGTH)


def tool_names(response: ColumnOrName) -> Column:
    """Return the distinct names of the tools that a response calls, in order of first use."""
    names = regexp_extract_all(null_to_empty(response), lit(_TOOL_CALL_PATTERN), 1)
    return array_distinct(array_remove(names, ""))
