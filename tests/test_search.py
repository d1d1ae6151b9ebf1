"""Tests for search request validation, pagination, stored results and record lookups."""

import csv
import json
import os
from dataclasses import replace

import pytest

from calltrail.functions.display import format_as_strings
from calltrail.jobs import search_batch
from calltrail.jobs.search import (
    export_by_source_ip,
    export_pages,
    get_record,
    run_search,
    search,
)
from calltrail.jobs.search_request import InvalidRequest, SearchRequest
from calltrail.reports.log_state import find_search_blind_spots
from calltrail.schema import LIST_COLUMNS
from calltrail.sources.bucket import LOGS_PREFIX, append_lines, read_logs
from calltrail.sources.results import read_result
from calltrail.sources.tables import read_tables
from tests.support import assert_same_rows, at, make_log_row, collect_rows, table

APRIL_REQUEST = SearchRequest("2026-04-01", "2026-04-20")

# Synthetic text with the characters that serialization could corrupt.
EDGE_CASE_TEXT = ' "quoted", back\\slash\r\nline\x00\x1b 😀 '


def search_ids(logs, request):
    return sorted(row.id for row in search(logs, request).collect())


def get_request_status(body):
    try:
        SearchRequest.from_json(body)
    except InvalidRequest as exc:
        return exc.status
    return "ok"


@pytest.mark.parametrize(
    "values, status",
    [
        ({"start_date": ""}, "missing_dates"),
        ({"end_date": "2026-02-30"}, "bad_date"),
        ({"end_date": "20260420"}, "bad_date"),
        ({"start_date": "2026-04-21"}, "reversed"),
        ({"page_size": -1}, "bad_value"),
        ({"min_total_tokens": True}, "bad_value"),
        ({"model": ["m"]}, "bad_value"),
    ],
)
def test_invalid_request_raises_on_construction(values, status):
    with pytest.raises(InvalidRequest) as exc_info:
        replace(APRIL_REQUEST, **values)
    assert exc_info.value.status == status


def test_page_size_has_default_and_maximum():
    sizes = [
        replace(APRIL_REQUEST, page_size=size).rows_per_page for size in (0, 100, 9999)
    ]
    assert [APRIL_REQUEST.rows_per_page, *sizes] == [50, 0, 100, 200]


def test_batch_validation_matches_single_request_validation(spark, data_dir):
    (requests,) = read_tables(spark, data_dir, "search_requests")
    for row in search_batch.validate_requests(requests).collect():
        assert get_request_status(row.body) == row.status, row.body


def test_request_body_cannot_escape_json_wrapper(spark):
    body_prefix = '{"start_date": "2026-04-01", "end_date": "2026-04-02"'
    statuses = {
        body_prefix + '}],"closed":true} junk': "bad_body",
        body_prefix + '}],"seal":0} junk': "bad_body",
        body_prefix + '}],"other":[1': "bad_body",
        '{}],"values":[' + body_prefix + "}": "bad_body",
        body_prefix + ',"has_tool_calls":{"a":1,"a":2}}': "ok",
        body_prefix + ',"model":{"a":1,"a":2}}': "bad_value",
        body_prefix + ',"x":NaN}': "bad_body",
    }
    requests = table(spark, "search_requests", [{"body": body} for body in statuses])
    validated_df = search_batch.validate_requests(requests).select("body", "status")
    assert (
        dict(validated_df.collect())
        == statuses
        == {body: get_request_status(body) for body in statuses}
    )


def test_batch_search_matches_single_request_search(spark, awkward_dir, tmp_path):
    requests, logs = read_tables(spark, awkward_dir, "search_requests", "audit_logs")
    pages = search_batch.answer_requests(requests, logs, str(tmp_path)).drop("log_seq")
    results = collect_rows(pages)
    bodies = dict(requests.select("request_id", "body").collect())
    valid_ids = [
        request_id
        for request_id, body in bodies.items()
        if get_request_status(body) == "ok"
    ]
    for request_id in valid_ids[::4]:
        single_rows = collect_rows(
            search(logs, SearchRequest.from_json(bodies[request_id]))
        )
        batch_rows = [row for row in results if row["request_id"] == request_id]
        assert_same_rows(
            batch_rows, [row | {"request_id": request_id} for row in single_rows]
        )

    assert read_result(spark, f"{tmp_path}/pages").count() == len(results)
    rejected_df = spark.read.json(f"{tmp_path}/rejected").select("request_id", "status")
    expected_errors = {
        request_id: get_request_status(body)
        for request_id, body in bodies.items()
        if request_id not in valid_ids
    }
    assert dict(rejected_df.collect()) == expected_errors


def test_request_supports_maximum_date_range(spark):
    body = json.dumps({"start_date": "0001-01-01", "end_date": "9999-12-31"})
    logs = table(
        spark,
        "audit_logs",
        [make_log_row(1), make_log_row(2, start_time="0001-01-01 00:00:00")],
    )
    requests = table(spark, "search_requests", [{"request_id": 1, "body": body}])
    assert search_ids(logs, SearchRequest.from_json(body)) == ["call-1", "call-2"]
    assert search_batch.count_matches(requests, logs).first().matches == 2


def test_filter_values_are_literals_and_end_date_is_exclusive(spark):
    sql_injection = "'; DROP TABLE audit_logs; --"
    log_rows = [
        make_log_row(1, model=sql_injection, start_time="2026-04-01 00:00:00"),
        make_log_row(2, response_preview="Please UPDATE it"),
        make_log_row(3, start_time="2026-04-20 00:00:00"),
    ]
    logs = table(spark, "audit_logs", log_rows)
    assert search_ids(logs, APRIL_REQUEST) == ["call-1", "call-2"]
    assert search_ids(logs, replace(APRIL_REQUEST, model=sql_injection)) == ["call-1"]
    assert search_ids(logs, replace(APRIL_REQUEST, keyword="update")) == ["call-2"]


@pytest.mark.parametrize(
    "keyword, wildcards, expected",
    [
        ("a_b", False, ["a_b"]),
        ("A_B", True, ["a\\b", "a_b", "a😀b"]),
        ("a%b", True, ["a\n\nb", "a\\b", "a_b", "ab", "a😀b"]),
        ("a\\b", True, ["a\\b"]),
        ("a.b", True, []),
        ("a%" * 30 + "c", True, []),
    ],
)
def test_keyword_matching(spark, keyword, wildcards, expected):
    texts = ["ab", "a_b", "a😀b", "a\n\nb", "a\\b", "a" * 500]
    log_rows = [
        make_log_row(n, id=text, user_message_preview=text)
        for n, text in enumerate(texts)
    ]
    request = replace(APRIL_REQUEST, keyword=keyword, wildcards=wildcards)
    assert search_ids(table(spark, "audit_logs", log_rows), request) == expected


def test_pagination_has_no_gaps_or_overlaps_with_ties_and_duplicates(spark):
    log_rows = [
        make_log_row(n, id=f"c{n % 2}", start_time=at(n % 3), total_tokens=n)
        for n in range(9)
    ]
    logs = table(spark, "audit_logs", log_rows + [log_rows[4]] * 6)
    request = replace(APRIL_REQUEST, page_size=3)
    pages = [run_search(logs, request)]
    while pages[-1].next_token:
        pages.append(run_search(logs, request, token=pages[-1].next_token))
    assert [page.count for page in pages] == [3] * 5
    assert_same_rows(
        search(logs, APRIL_REQUEST),
        [row for page in pages for row in collect_rows(page.rows)],
    )

    for token, next_request in [
        (pages[0].next_token, replace(request, model="m")),
        ("junk", request),
    ]:
        with pytest.raises(InvalidRequest, match="bad_token"):
            run_search(logs, next_request, token=token)


def test_search_prunes_month_partitions(spark, tmp_path):
    log_rows = [make_log_row(1), make_log_row(2, start_time="2026-05-02 10:00:00")]
    append_lines(table(spark, "audit_logs", log_rows), str(tmp_path), LOGS_PREFIX)
    logs = read_logs(spark, str(tmp_path))
    for file in (tmp_path / "logs/year=2026/month=05").rglob("*.json"):
        file.write_text("damaged on purpose, so that its checksum fails")
    assert search_ids(logs, APRIL_REQUEST) == ["call-1"]


def test_csv_page_has_header_and_preserves_values(spark, tmp_path):
    log_row = make_log_row(
        1, response_preview=EDGE_CASE_TEXT, device_id=None, tool_names=["a", "b"]
    )
    page = run_search(
        table(spark, "audit_logs", [log_row]),
        APRIL_REQUEST,
        results_path=f"{tmp_path}/page",
    )
    (file,) = (tmp_path / "page").glob("*.csv")
    with file.open(newline="") as csv_file:
        (csv_row,) = csv.DictReader(csv_file)
    assert list(csv_row) == ["row_no", *LIST_COLUMNS]
    assert (csv_row["response_preview"], csv_row["device_id"]) == (EDGE_CASE_TEXT, "")
    assert (csv_row["tool_names"], csv_row["has_tool_calls"]) == ("[a, b]", "false")
    reloaded_df = read_result(spark, f"{tmp_path}/page").drop("row_no")
    assert_same_rows(
        reloaded_df, collect_rows(format_as_strings(page.rows).drop("row_no"))
    )


def test_export_writes_all_matches(spark, scattered, tmp_path):
    logs = table(spark, "audit_logs", [make_log_row(n, id="same") for n in range(25)])
    export_pages(logs, replace(APRIL_REQUEST, page_size=10), f"{tmp_path}/all")
    exported_rows = read_result(spark, f"{tmp_path}/all").collect()
    positions = {
        int(row.log_seq): (int(row.page_no), int(row.row_no)) for row in exported_rows
    }
    assert positions == {24 - n: (n // 10 + 1, n % 10 + 1) for n in range(25)}


def test_get_record_returns_latest_row_for_id(spark):
    log_rows = [
        make_log_row(1, id="a", raw_response="old"),
        make_log_row(2, id="a", raw_response="new", start_time="2026-03-01 00:00:00"),
    ]
    logs = table(spark, "audit_logs", log_rows)
    assert get_record(logs, "a").raw_response == "new"
    assert get_record(logs, "a", within=APRIL_REQUEST).raw_response == "old"
    assert get_record(logs, "A") is None


def test_rows_without_sequence_are_ordered_by_file_mtime(spark, tmp_path):
    partition_dir = tmp_path / "logs/year=2026/month=04/day=10"
    partition_dir.mkdir(parents=True)
    for mtime, model in [(2, "newer"), (1, "older")]:
        file = partition_dir / f"{model}.json"
        file.write_text(
            json.dumps({"id": "a", "start_time": at(0), "model": model}) + "\n{cut"
        )
        os.utime(file, (mtime, mtime))
    logs = read_logs(spark, str(tmp_path))
    assert get_record(logs, "a").model == "newer"
    assert [row.model for row in search(logs, APRIL_REQUEST).collect()] == [
        "newer",
        "older",
    ]


def test_exported_records_round_trip_unchanged(spark, tmp_path):
    log_row = make_log_row(
        1,
        source_ip="::1",
        raw_messages=EDGE_CASE_TEXT * 20_000,
        device_id=None,
        month="",
    )
    log_row["tool_names"] = ["b", None, ""]
    logs = table(spark, "audit_logs", [log_row, make_log_row(2)])
    del log_row["written_at"]
    assert_same_rows(export_by_source_ip(logs, "::1", f"{tmp_path}/export"), [log_row])


def test_blind_spot_report_counts_rows_missed_by_date_search(spark):
    log_rows = [
        make_log_row(1),
        make_log_row(2, day="09"),
        make_log_row(3, start_time="1970-01-01 00:00:05"),
        make_log_row(4, month="03"),
        make_log_row(5, start_time="None", year="2026", month="04", day="10"),
    ]
    logs = table(spark, "audit_logs", log_rows)
    requests = [
        SearchRequest("2026-04-10", "2026-04-11"),
        SearchRequest("1970-01-01", "1970-01-02"),
    ]
    assert [search_ids(logs, request) for request in requests] == [
        ["call-1", "call-2"],
        ["call-3"],
    ]
    expected = [("2026", "03", "other_month", 1, 4), ("2026", "04", "undated", 1, 5)]
    assert sorted(find_search_blind_spots(logs).collect()) == expected
