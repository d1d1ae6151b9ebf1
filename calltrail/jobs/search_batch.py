"""Validate and execute a table of search requests as a single batch.

Identical requests run once, only the requested months are scanned, and each log row is joined only
to requests whose date range covers its call date. There are two kinds of request:

* A *broad* request filters at most by model, call type, finish reason, tools and tokens. It is
  evaluated against pre-aggregated row counts (*cells*), whose number does not grow with the log.
  The counts also identify the days needed to fill its page, and only those days' rows are fetched.
* A *selective* request filters by session, device, source IP or keyword, and is evaluated per row.

Both also use an *anchor* as a join key: the request's most selective equality filter. Keywords
are always matched literally here.
"""

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    format_string,
    inline,
    least,
    lit,
    lower,
    month,
    regexp_extract,
    sequence,
    struct,
    to_json,
    when,
    year,
)

from calltrail.functions.common import (
    all_of,
    any_of,
    fingerprint,
    null_to_false,
    empty_to_null,
    null_to_empty,
    with_pushdown_barrier,
)
from calltrail.functions.json_values import (
    as_boolean,
    as_long,
    is_present,
    is_string,
    parse_object_entries,
    text_of,
)
from calltrail.functions.times import call_date, parse_date, time_label
from calltrail.jobs.search import newest_first
from calltrail.jobs.search_request import (
    DATE_FIELDS,
    DEFAULT_PAGE_SIZE,
    KEYWORD_COLUMNS,
    MAX_PAGE_SIZE,
    INTEGER_FIELDS,
    STRING_FIELDS,
)
from calltrail.operators.joins import broadcast_if_small, with_group_aggregates
from calltrail.operators.latest import top_per_key
from calltrail.schema import LIST_COLUMNS
from calltrail.sources.bucket import in_month_range
from calltrail.sources.results import write_result
from calltrail.sources.workspace import checkpoint

_REQUEST_FIELDS = (*DATE_FIELDS, *STRING_FIELDS, *INTEGER_FIELDS, "has_tool_calls")
_CLIENT_FILTERS = ("session_id", "device_id", "source_ip")
_CATEGORY_FILTERS = ("model", "finish_reason", "call_type")
_FILTERS_BY_SELECTIVITY = (*_CLIENT_FILTERS, *_CATEGORY_FILTERS)
_MONTH_KEY = ["year", "month"]
_DAY_KEY = [*_MONTH_KEY, "own_day"]
_NO_ANCHOR = len(_FILTERS_BY_SELECTIVITY)


class _SearchPlan(NamedTuple):
    """Log rows and aggregated cells for the requested months, and the searches per month and day."""

    rows: DataFrame
    cells: DataFrame
    by_month: DataFrame
    by_day: DataFrame
    anchor_kinds: list[int]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a validation `status` to each request and, if 'ok', an `asked` struct of its parameters."""
    body, params = col("entries"), col("asked")
    typed_params = struct(
        *[text_of(body[name]).alias(name) for name in DATE_FIELDS],
        *[empty_to_null(text_of(body[name])).alias(name) for name in STRING_FIELDS],
        *[_parse_long(body[name]).alias(name) for name in INTEGER_FIELDS],
        null_to_false(as_boolean(body["has_tool_calls"])).alias("has_tool_calls"),
    )
    type_mismatches = [
        is_present(body[name]) & ~is_string(body[name]) for name in STRING_FIELDS
    ]
    type_mismatches += [
        is_present(body[name]) & params[name].isNull() for name in INTEGER_FIELDS
    ]
    status = (
        when(body.isNull(), "bad_body")
        .when(
            any_of(~is_present(body[n]) | (params[n] == "") for n in DATE_FIELDS),
            "missing_dates",
        )
        .when(
            any_of(parse_date(params[name]).isNull() for name in DATE_FIELDS),
            "bad_date",
        )
        .when(params["start_date"] > params["end_date"], "reversed")
        .when(any_of(type_mismatches) | (params["page_size"] < 0), "bad_value")
        .otherwise("ok")
    )
    requested_page_size = coalesce(params["page_size"], lit(DEFAULT_PAGE_SIZE))
    effective_params = params.withField(
        "page_size", least(requested_page_size, lit(MAX_PAGE_SIZE)).cast("int")
    )
    parsed_body = parse_object_entries(
        coalesce(empty_to_null("body"), lit("{}")), _REQUEST_FIELDS
    )
    return (
        with_pushdown_barrier(
            requests.withColumn("entries", parsed_body), "asked", typed_params
        )
        .withColumn("status", status)
        .withColumn("asked", when(col("status") == "ok", effective_params))
        .drop("entries")
    )


def _parse_long(value: Column) -> Column:
    """Parse a 64-bit integer from a JSON number or a string of digits."""
    digits = empty_to_null(regexp_extract(text_of(value), r"\A[0-9]+\z", 0))
    return coalesce(as_long(value), digits.try_cast("bigint"))


def describe_requests(requests: DataFrame) -> DataFrame:
    """Return each request's status, dates, effective page size and number of months to scan."""
    first_month, last_month = _month_range()
    return validate_requests(requests).select(
        "request_id",
        "status",
        "asked.start_date",
        "asked.end_date",
        "asked.page_size",
        (last_month - first_month + 1).alias("month_count"),
    )


def count_matches(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """For each valid request, count the log rows in its months, the matches and the rows returned."""
    valid_requests = _with_search_ids(checkpoint(validate_requests(requests)))
    plan = _build_search_plan(valid_requests, logs)
    monthly_counts = plan.cells.groupBy(*_MONTH_KEY).agg(F.sum("rows").alias("rows"))
    scanned_months = plan.by_month.join(monthly_counts, _MONTH_KEY)
    scanned_counts = scanned_months.groupBy("search_id").agg(
        F.sum("rows").alias("scanned_rows")
    )
    selective_matches = _row_matches(plan, plan.by_day.filter(~_is_broad())).select(
        "search_id", lit(1)
    )
    all_matches = (
        _cell_matches(plan).select("search_id", "rows").union(selective_matches)
    )
    match_counts = all_matches.groupBy("search_id").agg(F.sum("rows").alias("matches"))
    return (
        valid_requests.join(scanned_counts, "search_id", "left")
        .join(match_counts, "search_id", "left")
        .fillna(0, ["scanned_rows", "matches"])
        .select(
            "request_id",
            "scanned_rows",
            "matches",
            least("matches", "asked.page_size").alias("returned"),
            (col("matches") > col("asked.page_size")).alias("cut_off"),
        )
    )


def answer_requests(requests: DataFrame, logs: DataFrame, target: str) -> DataFrame:
    """Write each valid request's result page to `pages/` and invalid requests to `rejected/`.

    Returns the pages with `request_id`, `row_no`, `log_seq` and `LIST_COLUMNS`.
    """
    validated = checkpoint(validate_requests(requests))
    validated.filter(col("status") != "ok").drop("asked").write.json(
        f"{target}/rejected"
    )
    valid_requests = _with_search_ids(validated)
    plan = _build_search_plan(valid_requests, logs)
    broad_searches = plan.by_day.join(
        _days_to_fill_page(plan), ["search_id", "own_day"], "left_semi"
    )
    matches = _row_matches(
        plan, plan.by_day.filter(~_is_broad()).unionByName(broad_searches)
    )
    candidates = matches.select(
        "search_id", "asked.page_size", "log_seq", *LIST_COLUMNS
    )
    top_matches = top_per_key(
        candidates, ["search_id"], newest_first(), MAX_PAGE_SIZE, "row_no"
    )
    pages = checkpoint(
        top_matches.filter(col("row_no") <= col("page_size"))
        .join(valid_requests, "search_id")
        .select("request_id", "row_no", "log_seq", *LIST_COLUMNS)
    )
    write_result(pages, f"{target}/pages")
    return pages


def _with_search_ids(validated: DataFrame) -> DataFrame:
    """Return the valid requests, assigning the same `search_id` to identical ones."""
    valid_requests = validated.filter(col("status") == "ok").select(
        "request_id", "asked", fingerprint(to_json("asked")).alias("filters")
    )
    search_id = F.min("request_id").alias("search_id")
    return checkpoint(
        with_group_aggregates(valid_requests, ["filters"], search_id).drop("filters")
    )


def _month_range() -> list[Column]:
    """Return a request's first and last month, expressed as months since year 0."""
    dates = [col("asked")[name].cast("date") for name in DATE_FIELDS]
    return [year(date) * 12 + month(date) - 1 for date in dates]


def _is_broad() -> Column:
    return all_of(col("asked")[name].isNull() for name in (*_CLIENT_FILTERS, "keyword"))


def _build_search_plan(valid_requests: DataFrame, logs: DataFrame) -> _SearchPlan:
    params = col("asked")
    month_no = col("month_no")
    day = col("own_day")
    anchor_kinds = [
        when(params[name].isNotNull(), kind)
        for kind, name in enumerate(_FILTERS_BY_SELECTIVITY)
    ]
    by_month = (
        valid_requests.filter(col("request_id") == col("search_id"))
        .withColumn("month_no", explode(sequence(*_month_range())))
        .select(
            "search_id",
            "month_no",
            params.withField("keyword", lower(params["keyword"])).alias("asked"),
            coalesce(*anchor_kinds, lit(_NO_ANCHOR)).alias("anchor_kind"),
            coalesce(
                *[params[name] for name in _FILTERS_BY_SELECTIVITY], lit("")
            ).alias("anchor"),
            format_string("%04d", floor(month_no / 12)).alias("year"),
            format_string("%02d", month_no % 12 + 1).alias("month"),
        )
    )
    # Safe to collect: at most one value per calendar month and one per filter.
    months, anchor_kinds = by_month.agg(
        collect_set(month_no), collect_set("anchor_kind")
    ).first()
    call_day = null_to_empty(call_date("start_time").cast("string"))
    rows = logs.filter(_in_any_month(months)).withColumn("own_day", call_day)
    cells = checkpoint(_aggregate_cells(rows, valid_requests))
    # Rows without a valid date may sort into any range, so every search must check them.
    is_candidate_day = (day == "") | (
        (day >= params["start_date"]) & (day < params["end_date"])
    )
    by_day = by_month.join(cells.select(*_DAY_KEY).distinct(), _MONTH_KEY).filter(
        is_candidate_day
    )
    return _SearchPlan(
        rows, cells, by_month, by_day, sorted(anchor_kinds) or [_NO_ANCHOR]
    )


def _in_any_month(month_numbers: list[int]) -> Column:
    consecutive_runs = groupby(
        enumerate(sorted(month_numbers)), key=lambda pair: pair[1] - pair[0]
    )
    month_ranges = (
        [f"{n // 12:04d}-{n % 12 + 1:02d}" for _, n in run]
        for _, run in consecutive_runs
    )
    return any_of(in_month_range((months[0], months[-1])) for months in month_ranges)


def _aggregate_cells(rows: DataFrame, valid_requests: DataFrame) -> DataFrame:
    """Count `rows` grouped by the dimensions that broad requests can filter on.

    Start times are truncated to dates, and tokens are bucketed by the highest requested minimum met.
    """
    token_thresholds = valid_requests.select(
        collect_set("asked.min_total_tokens")
    ).scalar()
    thresholds_met = F.filter(
        "minimums", lambda threshold: threshold <= col("total_tokens")
    )
    bucketed_columns = {
        "start_time": time_label("start_time", "day"),
        "total_tokens": array_max(thresholds_met),
    }
    return (
        rows.withColumn("minimums", token_thresholds)
        .withColumns(bucketed_columns)
        .groupBy(*_DAY_KEY, *bucketed_columns, *_CATEGORY_FILTERS, "has_tool_calls")
        .agg(count("*").alias("rows"))
    )


def _candidates(
    rows: DataFrame, searches: DataFrame, anchor_kinds: list[int]
) -> DataFrame:
    """Join rows or cells to candidate searches on day and anchor."""
    anchor_values = [*map(col, _FILTERS_BY_SELECTIVITY), lit("")]
    anchors = [
        struct(lit(kind).alias("anchor_kind"), anchor_values[kind].alias("anchor"))
        for kind in anchor_kinds
    ]
    exploded = rows.select("*", inline(array(*anchors)))
    return exploded.join(searches, [*_DAY_KEY, "anchor_kind", "anchor"])


def _matches_filters(equality_filters: tuple[str, ...]) -> Column:
    params = col("asked")
    min_tokens = params["min_total_tokens"]
    return (
        (col("start_time") >= params["start_date"])
        & (col("start_time") < params["end_date"])
        & (col("has_tool_calls") | ~params["has_tool_calls"])
        & (min_tokens.isNull() | (col("total_tokens") >= min_tokens))
        & all_of(
            params[name].isNull() | (col(name) == params[name])
            for name in equality_filters
        )
    )


def _cell_matches(plan: _SearchPlan) -> DataFrame:
    anchor_kinds = list(range(len(_CLIENT_FILTERS), _NO_ANCHOR + 1))
    candidates = _candidates(plan.cells, plan.by_day.filter(_is_broad()), anchor_kinds)
    return candidates.filter(_matches_filters(_CATEGORY_FILTERS))


def _row_matches(plan: _SearchPlan, searches: DataFrame) -> DataFrame:
    keyword = col("asked.keyword")
    lowercase_columns = {f"lower_{name}": lower(name) for name in KEYWORD_COLUMNS}
    matches_keyword = keyword.isNull() | any_of(
        col(name).contains(keyword) for name in lowercase_columns
    )
    candidates = _candidates(
        plan.rows.withColumns(lowercase_columns),
        broadcast_if_small(searches),
        plan.anchor_kinds,
    )
    return candidates.filter(
        _matches_filters(_FILTERS_BY_SELECTIVITY) & matches_keyword
    )


def _days_to_fill_page(plan: _SearchPlan) -> DataFrame:
    """Return the latest matching days needed to fill each broad search's page."""
    daily_counts = (
        _cell_matches(plan)
        .groupBy("search_id", "asked.page_size", "start_time", "own_day")
        .agg(F.sum("rows").alias("rows"))
    )
    latest_days = top_per_key(
        daily_counts, ["search_id"], [desc("start_time")], MAX_PAGE_SIZE, "place"
    )
    running_total = F.sum("rows").over(Window.partitionBy("search_id").orderBy("place"))
    return (
        latest_days.withColumn("newer_rows", running_total - col("rows"))
        .filter(col("newer_rows") < col("page_size"))
        .select("search_id", "own_day")
    )
