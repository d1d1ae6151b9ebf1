"""Row-by-row reference implementation of call parsing and publishing, without regex extraction."""

import ast
import json
import re
import warnings
from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime
from itertools import takewhile
from typing import Any

from calltrail.schema import DATE_COLUMNS, PUBLISHED_COLUMNS, TOKEN_COLUMNS
from tests.support import unwrap_change_item

LOG_KEY_PATTERN = (
    r"logs/year=(202[6-9]|2030)/month=(0[1-9]|1[0-2])/day=(0[1-9]|[12]\d|3[01])/[^/]+"
)


def parse_literal(text: str | None, expected_type: type) -> Any:
    try:
        with warnings.catch_warnings(action="ignore"):
            value = ast.literal_eval(text or "")
    except (SyntaxError, ValueError, TypeError):
        return None
    return value if isinstance(value, expected_type) else None


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(value: Any) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        value = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    canonical = value.isoformat(" ", "microseconds")
    return (
        value
        if text in [canonical[:length] for length in (19, *range(21, 27))]
        else None
    )


def get_latest_records(rows: Iterable[dict], order_by: str) -> list[dict]:
    return list(
        {
            (r["id"], r["start_time"]): r
            for r in sorted(rows, key=lambda r: r[order_by])
        }.values()
    )


def _is_word_char(character: str) -> bool:
    return character.isalnum() or character == "_"


def _take_prefix(text: str, predicate: Callable[[str], bool]) -> str:
    return "".join(takewhile(predicate, text))


def _iter_splits(text: str, marker: str) -> Iterator[tuple[str, str]]:
    """Yield the text before and after each occurrence of `marker`."""
    index = text.find(marker)
    while index >= 0:
        yield text[:index], text[index + len(marker) :]
        index = text.find(marker, index + 1)


def extract_token_count(usage: str, field_name: str) -> int | None:
    for before, after in _iter_splits(usage, f"{field_name}="):
        is_partial_match = field_name in TOKEN_COLUMNS[:3] and _is_word_char(
            before[-1:]
        )
        if (
            digits := _take_prefix(after, "0123456789".__contains__)
        ) and not is_partial_match:
            return int(digits)
    return None


def _words_between(text: str, prefix: str, suffix: str) -> Iterator[tuple[str, str]]:
    for _, after in _iter_splits(text, prefix):
        word = _take_prefix(after, _is_word_char)
        if word and after.startswith(word + suffix):
            yield word, after[len(word + suffix) :]


def stated_finish(response: str) -> str | None:
    return next(
        (word for word, _ in _words_between(response, "finish_reason='", "'")), None
    )


def usage_fields(usage: str) -> dict:
    counts = {name: extract_token_count(usage, name) or 0 for name in TOKEN_COLUMNS}
    return {name: count if count < 2**63 else 0 for name, count in counts.items()}


def _find_next_tool_call(text: str) -> tuple[str, str] | None:
    return next(
        _words_between(text.partition("Function(arguments=")[2], ", name='", "')"), None
    )


def response_fields(response: str) -> dict:
    message = response.partition("message=Message(content='")[2]
    contents = [
        text
        for text, rest in _iter_splits(message, "',")
        if rest.lstrip().startswith("role=")
    ]
    fallback_content, closing_quote, _ = response.partition("content='")[2].partition(
        "'"
    )
    tool_names, rest = [], response
    while tool_call := _find_next_tool_call(rest):
        name, rest = tool_call
        tool_names += [name] * (name not in tool_names)
    return {
        "finish_reason": stated_finish(response) or "unknown",
        "response_preview": [*contents, fallback_content if closing_quote else ""][0][
            :500
        ],
        "has_tool_calls": tool_names != [],
        "tool_names": tool_names,
    }


def extract_message_text(message: Any) -> Any:
    match message:
        case {"content": str(text)}:
            return text
        case {"content": list(blocks)}:
            for block in reversed(blocks):
                match block:
                    case {"type": "text"}:
                        return block.get("text")
    return None


def message_fields(text: str) -> dict:
    messages = parse_literal(text, list) or []
    for message in reversed(messages):
        match message, extract_message_text(message):
            case {"role": "user"}, str(content) if content:
                return {
                    "message_count": len(messages),
                    "user_message_preview": content[:500],
                }
            case {"role": "user"}, other if other:
                return {"message_count": 0, "user_message_preview": ""}
    return {"message_count": len(messages), "user_message_preview": ""}


def client_fields(text: str) -> dict:
    fields = {"device_id": "", "session_id": "", "source_ip": ""}
    metadata = parse_literal(text, dict)
    match metadata:
        case {"headers": {"x-forwarded-for": str(forwarded_for)}}:
            fields["source_ip"] = forwarded_for.partition(",")[0].strip()
        case {"headers": {"x-forwarded-for": other}} if other:
            return fields
    match metadata:
        case {"user_id": str(user_id)} if user_id[:1] == "{" and (
            ids := parse_json_object(user_id)
        ):
            fields |= {
                name: as_text(ids.get(name, "")) for name in ("device_id", "session_id")
            }
    return fields


def build_log_row(item: dict, fallback_date: date) -> dict:
    """Build the log row for a stored item."""
    row = {name: value or "" for name, value in item.items()}
    row |= usage_fields(row["raw_usage"]) | response_fields(row["raw_response"])
    row |= message_fields(row["raw_messages"]) | client_fields(row["raw_metadata"])
    partition_date = (
        parse_timestamp(row["start_time"][:10] + " 00:00:00") or fallback_date
    )
    partition = dict(
        zip(DATE_COLUMNS, partition_date.isoformat()[:10].split("-"), strict=True)
    )
    return {name: row[name] for name in PUBLISHED_COLUMNS} | partition


def filter_writes(changes: Iterable[dict]) -> list[dict]:
    return [row for row in changes if row["event_name"] in ("INSERT", "MODIFY")]


def build_feed_log_rows(changes: Iterable[dict]) -> list[dict]:
    """Build the log rows for a change feed, each with the `seq` of its change event."""
    rows = [
        build_log_row(unwrap_change_item(c), c["changed_at"]) | {"seq": c["seq"]}
        for c in filter_writes(changes)
    ]
    return [row for row in rows if row["id"] and row["start_time"]]


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def parse_log_line(text):
    """Return the published fields of a log line, or None if the line is malformed."""
    fields = parse_json_object(text)
    if fields is None:
        return None
    validators = {
        **dict.fromkeys(TOKEN_COLUMNS, lambda v: type(v) is int and abs(v) < 2**63),
        "message_count": lambda v: type(v) is int and abs(v) < 2**31,
        "has_tool_calls": lambda v: type(v) is bool,
        "tool_names": lambda v: type(v) is list
        and all(isinstance(n, str | None) for n in v),
    }
    if not all(
        fields.get(name) is None or is_valid(fields[name])
        for name, is_valid in validators.items()
    ):
        return None
    string_fields = {name: as_text(fields.get(name)) for name in PUBLISHED_COLUMNS}
    return string_fields | {name: fields.get(name) for name in validators}


def parse_log_files(objects: Iterable[dict]) -> Iterable[tuple[dict, dict, dict]]:
    """Yield each log file with its partition values and its parsed lines keyed by line number."""
    for file in objects:
        if key_match := re.fullmatch(LOG_KEY_PATTERN, file["object_key"]):
            numbered_lines = enumerate(file["body"].split("\n"), 1)
            lines = {
                n: parse_log_line(text)
                for n, text in numbered_lines
                if text.strip(" \t\r")
            }
            yield file, dict(zip(DATE_COLUMNS, key_match.groups(), strict=True)), lines
