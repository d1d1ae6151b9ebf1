"""Plans for saved searches, incoming search requests, record lookups and exports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from calltrail.functions.display import format_as_strings
from calltrail.jobs import search, search_batch, search_files
from calltrail.jobs.ingest import ingest
from calltrail.jobs.search_request import SearchRequest
from calltrail.sources.bucket import read_logs
from calltrail.sources.tables import read_table, read_tables, table_path
from calltrail.sources.workspace import new_run_dir

WATCHED_ADDRESS = "192.0.2.10"
WATCHED_KEYWORDS = ("error", "update", "rate_limit", "100%", "ÉCHEC", "超时")

LARGE_TOOL_CALLS_SEARCH = SearchRequest(
    "2026-04-01",
    "2026-04-20",
    model="us.quill.aria-opus-r2-v1",
    call_type="anthropic_messages",
    min_total_tokens=1000,
    has_tool_calls=True,
)
WATCHED_CLIENT_SEARCH = SearchRequest(
    "2026-03-25",
    "2026-04-20",
    session_id="00000000-0000-4000-8000-0000000000b1",
    device_id="b1d0" * 16,
    source_ip=WATCHED_ADDRESS,
    page_size=100,
)
RATE_LIMIT_KEYWORD_SEARCH = SearchRequest(
    "2026-02-01",
    "2026-04-21",
    keyword="Cause%Rate_Limit",
    wildcards=True,
    page_size=200,
)
COMPLETED_CALLS_SEARCH = SearchRequest("2026-02-01", "2026-04-21", finish_reason="stop")
LARGE_CALLS_SEARCH = SearchRequest(
    "2026-02-01", "2026-04-21", min_total_tokens=1000, page_size=200
)
LARGE_SPRING_CALLS_SEARCH = SearchRequest(
    "2026-03-15", "2026-05-01", min_total_tokens=1000, page_size=200
)
RECENTLY_COMPLETED_SEARCH = SearchRequest(
    "2026-04-25", "2026-05-05", finish_reason="stop", page_size=9999
)


def search_calls(
    spark: SparkSession,
    data_dir: str,
    request: SearchRequest = LARGE_TOOL_CALLS_SEARCH,
    target: str | None = None,
) -> DataFrame:
    """Run a search and write its result page; defaults to one model's large calls using tools."""
    logs_df = read_table(spark, data_dir, "audit_logs")
    target = target or new_run_dir(spark, "results")
    return search.run_search(logs_df, request, results_path=target).rows


def search_default_window(
    spark: SparkSession, data_dir: str, today: date = date(2026, 4, 20)
) -> DataFrame:
    """Return the audit UI's default page: the latest calls from the seven days before `today`."""
    return search.search(
        read_table(spark, data_dir, "audit_logs"), SearchRequest.opening(today)
    )


def search_client_calls(
    spark: SparkSession, data_dir: str, request: SearchRequest = WATCHED_CLIENT_SEARCH
) -> DataFrame:
    """Return one client's latest calls, filtered by session, device and IP address."""
    return search.search(read_table(spark, data_dir, "audit_logs"), request)


def search_keyword_wildcards(
    spark: SparkSession,
    data_dir: str,
    request: SearchRequest = RATE_LIMIT_KEYWORD_SEARCH,
) -> DataFrame:
    """Return the latest calls whose previews match a keyword with `%` and `_` as wildcards."""
    return search.search(read_table(spark, data_dir, "audit_logs"), request)


def search_next_page(
    spark: SparkSession, data_dir: str, request: SearchRequest = COMPLETED_CALLS_SEARCH
) -> DataFrame:
    """Fetch the second page of a search using the first page's pagination token."""
    logs_df = read_table(spark, data_dir, "audit_logs")
    first_page = search.run_search(logs_df, request)
    if first_page.next_token is None:
        return first_page.rows.limit(0)
    return search.run_search(logs_df, request, token=first_page.next_token).rows


def export_search_pages(
    spark: SparkSession,
    data_dir: str,
    request: SearchRequest = LARGE_CALLS_SEARCH,
    target: str | None = None,
) -> DataFrame:
    """Export all matches as numbered pages and return each match's page and row number."""
    logs_df = read_table(spark, data_dir, "audit_logs")
    pages_df = search.export_pages(
        logs_df, request, target or new_run_dir(spark, "results")
    )
    return pages_df.select(
        "page_no", "row_no", "log_seq", "id", "start_time", "total_tokens"
    )


def ingest_then_search(
    spark: SparkSession,
    data_dir: str,
    request: SearchRequest = RECENTLY_COMPLETED_SEARCH,
    target: str | None = None,
) -> DataFrame:
    """Ingest the change feed, search the output table and return the saved page as strings."""
    target = target or new_run_dir(spark, "bucket")
    ingest(spark, table_path(data_dir, "call_changes"), target)
    logs_df = read_logs(spark, target, request.months)
    page = search.run_search(logs_df, request, results_path=f"{target}/results")
    return format_as_strings(page.rows)


def search_bucket(
    spark: SparkSession,
    data_dir: str,
    request: SearchRequest = LARGE_SPRING_CALLS_SEARCH,
    target: str | None = None,
) -> DataFrame:
    """Search the bucket's log files directly and write the page with each match's location."""
    objects_df = read_table(spark, data_dir, "bucket_objects")
    return search_files.search_objects(
        objects_df, request, target or new_run_dir(spark, "results")
    )


def keyword_watchlist(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = WATCHED_KEYWORDS
) -> DataFrame:
    """Return all log rows whose previews contain a watchlist keyword, without pagination."""
    return search.match_keywords(read_table(spark, data_dir, "audit_logs"), keywords)


def validate_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each search request and derive its page size and months without reading the log."""
    return search_batch.describe_requests(
        read_table(spark, data_dir, "search_requests")
    )


def answer_search_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a result page for each valid search request and quarantine invalid requests."""
    requests_df, logs_df = read_tables(spark, data_dir, "search_requests", "audit_logs")
    pages_df = search_batch.answer_requests(
        requests_df, logs_df, target or new_run_dir(spark, "results")
    )
    return pages_df.select("request_id", "row_no", "log_seq", "id", "start_time")


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows scanned, matched and returned per request to find costly or truncated searches."""
    requests_df, logs_df = read_tables(spark, data_dir, "search_requests", "audit_logs")
    return search_batch.count_matches(requests_df, logs_df)


def lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full record for each requested ID, including raw text fields."""
    return search.get_records(
        *read_tables(spark, data_dir, "record_lookups", "audit_logs")
    )


def export_address_records(
    spark: SparkSession,
    data_dir: str,
    address: str = WATCHED_ADDRESS,
    target: str | None = None,
) -> DataFrame:
    """Export all full records from one IP address as JSON Lines for an investigation."""
    logs_df = read_table(spark, data_dir, "audit_logs")
    return search.export_by_source_ip(
        logs_df, address, target or new_run_dir(spark, "export")
    )
