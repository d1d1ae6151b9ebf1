"""Validate search requests before reading any data and build their filter conditions."""

import json
import re
from dataclasses import dataclass, fields
from datetime import date, timedelta
from typing import Any, Self

from pyspark.sql import Column
from pyspark.sql.functions import col, lower

from calltrail.functions.common import all_of, any_of
from calltrail.functions.times import DATE_PATTERN
from calltrail.sources.bucket import MonthRange, in_month_range

# Page sizes, the default search window, and the columns that a request can filter on.
DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 200
DEFAULT_SEARCH_WINDOW = timedelta(days=7)
EQUALITY_FILTERS = (
    "model",
    "call_type",
    "session_id",
    "device_id",
    "source_ip",
    "finish_reason",
)
KEYWORD_COLUMNS = ("user_message_preview", "response_preview")

DATE_FIELDS = ("start_date", "end_date")
STRING_FIELDS = (*EQUALITY_FILTERS, "keyword")
INTEGER_FIELDS = ("page_size", "min_total_tokens")


class InvalidRequest(ValueError):
    """Raised when a request fails validation. `status` holds the error code."""

    def __init__(self, status: str, detail: str):
        super().__init__(f"{status}: {detail}")
        self.status = status


@dataclass(frozen=True)
class SearchRequest:
    """A search for calls from `start_date` (inclusive) to `end_date` (exclusive), as YYYY-MM-DD.

    All other filters are optional and combined with AND. Values are bound as literals, so they
    may contain any character. `keyword` is matched case-insensitively against either preview;
    with `wildcards`, `%` matches any sequence of characters and `_` any single character.
    `has_tool_calls=False` applies no filter. `page_size` is capped at 200.
    """

    start_date: str = ""
    end_date: str = ""
    model: str = ""
    call_type: str = ""
    session_id: str = ""
    device_id: str = ""
    source_ip: str = ""
    finish_reason: str = ""
    keyword: str = ""
    wildcards: bool = False
    has_tool_calls: bool = False
    min_total_tokens: int | None = None
    page_size: int = DEFAULT_PAGE_SIZE

    def __post_init__(self) -> None:
        dates = (self.start_date, self.end_date)
        if any(value in (None, "") for value in dates):
            raise InvalidRequest(
                "missing_dates", "start_date and end_date are required"
            )
        if not all(map(_is_date, dates)):
            raise InvalidRequest(
                "bad_date", f"{dates} are not two real YYYY-MM-DD dates"
            )
        if self.start_date > self.end_date:
            raise InvalidRequest("reversed", "start_date lies after end_date")
        invalid = [
            name for name in STRING_FIELDS if not isinstance(getattr(self, name), str)
        ]
        if not (self.min_total_tokens is None or _is_long(self.min_total_tokens)):
            invalid.append("min_total_tokens")
        if not _is_long(self.page_size) or self.page_size < 0:
            invalid.append("page_size")
        if invalid:
            raise InvalidRequest("bad_value", f"unusable {', '.join(invalid)}")

    @classmethod
    def from_json(cls, text: str | None) -> Self:
        """Parse a request from a JSON body, ignoring null values and unknown keys."""
        try:
            body = json.loads(text or "{}", parse_constant=_reject_json_constant)
        except (ValueError, RecursionError):
            body = None
        if not isinstance(body, dict):
            raise InvalidRequest("bad_body", "the body is not a JSON object")
        kwargs = {
            f.name: body[f.name] for f in fields(cls) if body.get(f.name) is not None
        }
        for name in INTEGER_FIELDS:
            value = kwargs.get(name)
            if isinstance(value, str) and (
                match := re.fullmatch("0*([0-9]{1,19})", value)
            ):
                kwargs[name] = int(match[1])
        return cls(**kwargs)

    @classmethod
    def opening(cls, today: date) -> Self:
        """Return the audit screen's default request, covering the seven days before today."""
        return cls((today - DEFAULT_SEARCH_WINDOW).isoformat(), today.isoformat())

    @property
    def rows_per_page(self) -> int:
        return min(self.page_size, MAX_PAGE_SIZE)

    @property
    def months(self) -> MonthRange:
        """The month partitions to read. Days are not pruned: a row may be in its batch's day."""
        return self.start_date[:7], self.end_date[:7]

    def condition(self) -> Column:
        """Build the row filter. The `year` and `month` predicates enable partition pruning."""
        predicates = [
            in_month_range(self.months),
            col("start_time") >= self.start_date,
            col("start_time") < self.end_date,
            *[
                col(name) == value
                for name in EQUALITY_FILTERS
                if (value := getattr(self, name))
            ],
        ]
        if self.has_tool_calls is True:
            predicates.append(col("has_tool_calls"))
        if self.min_total_tokens is not None:
            predicates.append(col("total_tokens") >= self.min_total_tokens)
        if self.keyword:
            predicates.append(
                any_of(self._has_keyword(lower(name)) for name in KEYWORD_COLUMNS)
            )
        return all_of(predicates)

    def _has_keyword(self, lower_col: Column) -> Column:
        keyword = self.keyword.lower()
        if self.wildcards is not True:
            return lower_col.contains(keyword)
        # Unlike LIKE, atomic groups commit to the first match of each segment, so a keyword with
        # many `%` cannot cause catastrophic backtracking. A substring check drops most rows first.
        segments = [
            "".join("." if char == "_" else rf"\x{{{ord(char):x}}}" for char in segment)
            for segment in keyword.split("%")
        ]
        pattern = r"(?s)\A" + "".join(
            f"(?>.*?{segment})" for segment in segments if segment
        )
        return lower_col.contains(
            max(re.split("[%_]", keyword), key=len)
        ) & lower_col.rlike(pattern)


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _is_date(value: Any) -> bool:
    try:
        return bool(re.fullmatch(DATE_PATTERN, value) and date.fromisoformat(value))
    except (TypeError, ValueError):
        return False


def _is_long(value: Any) -> bool:
    return type(value) is int and -(1 << 63) <= value < 1 << 63
