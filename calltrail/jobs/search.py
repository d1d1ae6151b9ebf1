"""Search the audit log: paginated results (newest first), bulk exports and record lookups."""

import base64
import hashlib
import json
import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    inline,
    lit,
    lower,
    struct,
)

from calltrail.jobs.search_request import KEYWORD_COLUMNS, InvalidRequest, SearchRequest
from calltrail.operators.joins import broadcast_if_small, join_aggregated
from calltrail.operators.latest import first_row_per_key, top_rows
from calltrail.operators.ordered import with_global_row_number
from calltrail.schema import DATE_COLUMNS, LIST_COLUMNS, PUBLISHED_COLUMNS
from calltrail.sources.results import write_result
from calltrail.sources.tables import JSON_OPTIONS
from calltrail.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

ORDER_COLUMNS = ("start_time", "id", "log_seq")
RECORD_COLUMNS = (*PUBLISHED_COLUMNS, *DATE_COLUMNS)


def newest_first() -> list[Column]:
    return [desc(name) for name in ORDER_COLUMNS]


@dataclass(frozen=True)
class Page:
    """A materialized page of results. `next_token` is None on the last page."""

    rows: DataFrame
    count: int
    next_token: str | None


class _Cursor(NamedTuple):
    """Pagination state: the last sort key, and counts of rows returned with that key and in total."""

    start_time: str
    id: str
    log_seq: int | str
    copies_shown: int
    rows_shown: int


def search(logs: DataFrame, request: SearchRequest) -> DataFrame:
    """Return the first page of results as a lazy DataFrame with `row_no` and `LIST_COLUMNS`."""
    return _matches_after(logs, request, None, request.rows_per_page).drop("log_seq")


def run_search(
    logs: DataFrame,
    request: SearchRequest,
    *,
    token: str | None = None,
    results_path: str | None = None,
) -> Page:
    """Compute the first page, or the page for `token`, and write it to `results_path` if given.

    Uses keyset pagination: the token identifies the last row returned rather than an offset, so
    later pages cost no more than the first and newly arrived rows do not shift the results.
    """
    cursor = _decode_page_token(token, request) if token else None
    page_size = request.rows_per_page
    # Fetch one extra row to detect whether there is a next page.
    matches = checkpoint(_matches_after(logs, request, cursor, page_size + 1))
    sort_keys = sorted(
        map(tuple, matches.select(*ORDER_COLUMNS).collect()), reverse=True
    )
    page_keys = sort_keys[:page_size]
    rows_shown = len(page_keys) + (cursor.rows_shown if cursor else 0)

    next_token = None
    if page_keys and len(sort_keys) > page_size:
        last_key = page_keys[-1]
        tie_count = page_keys.count(last_key) + (
            cursor.copies_shown if cursor and cursor[:3] == last_key else 0
        )
        next_token = _encode_page_token(
            _Cursor(*last_key, tie_count, rows_shown), request
        )

    rows = matches.filter(col("row_no") <= rows_shown).drop("log_seq")
    if results_path:
        write_result(rows, results_path)
    logger.info("Search returned %d rows", len(page_keys))
    return Page(rows, len(page_keys), next_token)


def _matches_after(
    logs: DataFrame, request: SearchRequest, cursor: _Cursor | None, limit: int
) -> DataFrame:
    matches = logs.filter(request.condition()).select(*LIST_COLUMNS, "log_seq")
    if cursor is None:
        return top_rows(matches, newest_first(), limit, "row_no")
    start_time, call_id, log_seq = map(col, ORDER_COLUMNS)
    # Keep the first predicate separate so it can be pushed down to the scan.
    remaining = matches.filter(start_time <= cursor.start_time).filter(
        (start_time < cursor.start_time)
        | (call_id < cursor.id)
        | ((call_id == cursor.id) & (log_seq <= cursor.log_seq))
    )
    page = top_rows(
        remaining, newest_first(), limit, "row_no", skip=cursor.copies_shown
    )
    return page.withColumn("row_no", col("row_no") + cursor.rows_shown)


def _hash_filters(request: SearchRequest) -> str:
    filters = json.dumps(astuple(replace(request, page_size=0)))
    return hashlib.sha256(filters.encode()).hexdigest()[:16]


def _encode_page_token(cursor: _Cursor, request: SearchRequest) -> str:
    return base64.urlsafe_b64encode(
        json.dumps([_hash_filters(request), cursor]).encode()
    ).decode()


def _decode_page_token(token: str, request: SearchRequest) -> _Cursor:
    try:
        payload = json.loads(base64.urlsafe_b64decode(token))
    except ValueError:
        payload = None
    match payload:
        case [
            filter_hash,
            [str(), str(), int() | str(), int(), int()] as cursor_fields,
        ]:
            if filter_hash == _hash_filters(request):
                return _Cursor(*cursor_fields)
    raise InvalidRequest("bad_token", "the token does not continue this request")


def export_pages(
    logs: DataFrame, request: SearchRequest, results_path: str
) -> DataFrame:
    """Write and return all matches for a request, each with its `page_no` and `row_no`."""
    page_size = request.rows_per_page
    if page_size == 0:
        raise InvalidRequest("bad_value", "an export needs a positive page_size")
    matches = logs.filter(request.condition()).select("log_seq", *LIST_COLUMNS)
    row_offset = col("place") - 1
    pages = with_global_row_number(matches, newest_first(), "place").select(
        (call_function("div", row_offset, lit(page_size)) + 1).alias("page_no"),
        (row_offset % page_size + 1).cast("int").alias("row_no"),
        *matches.columns,
    )
    write_result(pages, results_path)
    return pages


def match_keywords(logs: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Search previews case-insensitively in one scan; return a row per matching keyword and log row."""
    in_user_message, in_response = (col(name).contains for name in KEYWORD_COLUMNS)
    keyword_checks = [
        struct(
            lit(keyword).alias("keyword"),
            in_user_message(keyword.lower()).alias("in_user_message"),
            in_response(keyword.lower()).alias("in_response"),
        )
        for keyword in dict.fromkeys(keywords)
    ]
    if not keyword_checks:
        raise ValueError("A watchlist needs at least one keyword")
    hits = F.filter(
        array(*keyword_checks), lambda hit: hit["in_user_message"] | hit["in_response"]
    )
    return (
        logs.withColumns({name: lower(name) for name in KEYWORD_COLUMNS})
        .select("log_seq", "id", "start_time", inline(hits))
        .select(
            "keyword", "log_seq", "id", "start_time", "in_user_message", "in_response"
        )
    )


def get_record(
    logs: DataFrame, record_id: str, within: SearchRequest | None = None
) -> Row | None:
    """Return the latest full record for an id, or None. `within` limits it to a search's matches."""
    if within:
        logs = logs.filter(within.condition())
    versions = logs.filter(col("id") == record_id)
    return (
        versions.orderBy(desc("log_seq"), desc("start_time"))
        .select(*RECORD_COLUMNS)
        .first()
    )


def get_records(lookups: DataFrame, logs: DataFrame) -> DataFrame:
    """Return a `found` flag and the latest full record for each (`lookup_id`, `record_id`)."""
    requested = lookups.withColumnRenamed("record_id", "id")
    # Identify the latest lines from two narrow columns, then fetch full rows only for those.
    lines = logs.join(
        broadcast_if_small(requested.select("id").distinct()), "id", "left_semi"
    )
    latest_keys = broadcast_if_small(
        lines.groupBy("id").agg(F.max("log_seq").alias("log_seq"))
    )
    latest_lines = logs.join(latest_keys, ["id", "log_seq"], "left_semi")
    records = first_row_per_key(latest_lines, ["id"], desc("start_time")).select(
        "id", struct(*RECORD_COLUMNS).alias("record")
    )
    # Force a sort-merge join: full records are too wide to broadcast based on their compressed size.
    return join_aggregated(requested, records.hint("merge"), ["id"], "left").select(
        "lookup_id", col("record").isNotNull().alias("found"), "record.*"
    )


def export_by_source_ip(logs: DataFrame, source_ip: str, path: str) -> DataFrame:
    """Export all full records for a source IP as JSON Lines and return them read back from `path`."""
    records = logs.filter(col("source_ip") == source_ip).select(
        "log_seq", *RECORD_COLUMNS
    )
    records.write.options(**JSON_OPTIONS).json(path)
    return logs.sparkSession.read.schema(records.schema).json(path)
