"""Tests for publishing the change feed and parsing full payloads. Chat messages are synthetic."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from calltrail.jobs.ingest import IngestCounts, count_written_lines, ingest
from calltrail.plans import live, publishing, searches
from calltrail.schema import DATE_COLUMNS, LIST_COLUMNS, PUBLISHED_COLUMNS
from calltrail.sources.bucket import read_errors, read_published
from calltrail.sources.feed import read_changes
from tests import by_hand
from tests.by_hand import select_columns
from tests.support import (
    assert_same_rows,
    at,
    change,
    read_table_rows,
    unwrap_change_item,
    write_tables,
)


def read_lines(directory: Path) -> list[str]:
    files = directory.rglob("*.json")
    return [line.decode() for file in files for line in file.read_bytes().splitlines()]


@pytest.mark.parametrize("plan", [publishing.ingest_change_feed, live.stream_ingest])
def test_published_table(spark, data_dir, tmp_path, plan):
    expected = by_hand.build_feed_log_rows(read_table_rows(data_dir, "call_changes"))
    published_df = plan(spark, data_dir, str(tmp_path))
    assert_same_rows(
        published_df, select_columns(expected, *PUBLISHED_COLUMNS, *DATE_COLUMNS)
    )
    assert all(
        tuple(json.loads(line)) == PUBLISHED_COLUMNS
        for line in read_lines(tmp_path / "logs")
    )


@pytest.mark.parametrize(
    "plan, by_rule, source",
    [
        (publishing.extract_user_message, by_hand.message_fields, "raw_messages"),
        (publishing.extract_client_identity, by_hand.client_fields, "raw_metadata"),
    ],
)
def test_extracts_fields_from_literals(spark, data_dir, plan, by_rule, source):
    writes = by_hand.filter_writes(read_table_rows(data_dir, "call_changes"))
    expected = [
        {"seq": row["seq"]} | by_rule(unwrap_change_item(row)[source]) for row in writes
    ]
    assert_same_rows(plan(spark, data_dir), expected)


def test_model_parameters(spark, data_dir):
    def parse_parameters(log_row):
        params = by_hand.parse_literal(log_row["raw_model_parameters"], dict)

        def get_param(name, *allowed_types):
            value = (params or {}).get(name)
            return allowed_types[0](value) if type(value) in allowed_types else None

        max_tokens = get_param("max_tokens", int)
        return {
            "log_seq": log_row["log_seq"],
            "readable": params is not None,
            "max_tokens": max_tokens if abs(max_tokens or 0) < 2**63 else None,
            "temperature": get_param("temperature", float, int),
            "top_p": get_param("top_p", float, int),
            "streamed": get_param("stream", bool),
        }

    expected = map(parse_parameters, read_table_rows(data_dir, "audit_logs"))
    assert_same_rows(publishing.extract_model_parameters(spark, data_dir), expected)


def test_request_messages(spark, data_dir):
    expected = []
    for call in by_hand.get_latest_records(
        read_table_rows(data_dir, "audit_logs"), "log_seq"
    ):
        for message_no, message in enumerate(
            by_hand.parse_literal(call["raw_messages"], list) or [], 1
        ):
            fields = message if isinstance(message, dict) else {}
            role = fields.get("role")
            content = fields.get("content")
            text = by_hand.extract_message_text(message)
            expected.append(
                {
                    "log_seq": call["log_seq"],
                    "message_no": message_no,
                    "role": role if isinstance(role, str) else None,
                    "message_text": text if isinstance(text, str) else "",
                    "block_count": len(content) if isinstance(content, list) else 0,
                }
            )
    assert_same_rows(publishing.request_messages(spark, data_dir), expected)


def test_parser_fallback_report(spark, data_dir):
    parsers = {
        "usage": lambda text: by_hand.extract_token_count(text, "total_tokens"),
        "response": by_hand.stated_finish,
        "messages": lambda text: by_hand.parse_literal(text, list),
        "metadata": lambda text: by_hand.parse_literal(text, dict),
    }
    writes = by_hand.filter_writes(read_table_rows(data_dir, "call_changes"))
    counters = {}
    for item in {row["seq"]: unwrap_change_item(row) for row in writes}.values():
        for attribute, parser in parsers.items():
            text = item[f"raw_{attribute}"]
            parse_failed = bool(text) and parser(text) is None
            counter = counters.setdefault(
                (item["call_type"] or "", attribute), Counter()
            )
            counter.update(
                records=1, absent=int(not text), unreadable=int(parse_failed)
            )
    expected = [
        {"call_type": call_type, "attribute": name, **c}
        for (call_type, name), c in counters.items()
    ]
    assert_same_rows(publishing.parser_fallback_report(spark, data_dir), expected)


def test_ingest_then_search(spark, data_dir):
    def format_value(value):
        if isinstance(value, list):
            return f"[{', '.join(value)}]"
        return by_hand.as_text(value) or ""

    matches = [
        row
        for row in by_hand.build_feed_log_rows(
            read_table_rows(data_dir, "call_changes")
        )
        if "2026-04-25" <= row["start_time"] < "2026-05-05"
        and row["finish_reason"] == "stop"
    ]
    matches.sort(
        key=lambda row: (row["start_time"], row["id"], row["seq"]), reverse=True
    )
    expected = [
        {"row_no": row_no} | {name: format_value(row[name]) for name in LIST_COLUMNS}
        for row_no, row in enumerate(matches[:200], 1)
    ]
    assert_same_rows(searches.ingest_then_search(spark, data_dir), expected)


def test_ingest_output_files_and_counts(spark, tmp_path):
    sensitive_messages = repr([{"role": "user", "content": "café 😀 secret"}])
    changes = [
        change(
            1,
            messages=sensitive_messages,
            metadata=repr({"user_id": '{"device_id": null}'}),
        ),
        change(2, "MODIFY", startTime="2026-03-05T08:00"),
        change(3, startTime="2026-02-30 10:00:00"),
        change(4, "REMOVE"),
        change(5, startTime=None, model="m", messages=sensitive_messages),
    ]
    source = (
        write_tables(tmp_path / "in", call_changes=changes) + "/call_changes.parquet"
    )
    bucket = tmp_path / "bucket"
    assert ingest(spark, source, str(bucket)) == IngestCounts(processed=3, errors=1)

    (line,) = read_lines(bucket / "logs/year=2026/month=04/day=10")
    assert "café 😀" in line
    assert list(json.loads(line)) == [*PUBLISHED_COLUMNS, "log_seq"]
    assert json.loads(line)["device_id"] is None
    assert [
        json.loads(line)
        for line in read_lines(bucket / "errors/year=2026/month=04/day=11")
    ] == [
        {
            "error": "Record missing required fields",
            "raw_record": '{"id":{"S":"call-5"},"model":{"S":"m"}}',
        }
    ]

    ingest(spark, source, str(bucket))
    assert sorted(map(tuple, count_written_lines(spark, str(bucket)).collect())) == [
        ("errors", "2026", "04", "11", 2, 0),
        ("logs", "2026", "03", "05", 2, 1),
        ("logs", "2026", "04", "10", 2, 1),
        ("logs", "2026", "04", "11", 2, 1),
    ]


def test_ingests_dynamodb_stream_records(spark, tmp_path):
    def make_stream_record(sequence_number, event_name, **attributes):
        new_image = {name: {"S": text} for name, text in attributes.items()}
        payload = {
            "SequenceNumber": sequence_number,
            "ApproximateCreationDateTime": 86400,
            "NewImage": new_image,
        }
        return {"eventName": event_name, "dynamodb": payload}

    records = [
        make_stream_record(
            "7", "INSERT", id="a", startTime=at(0), usage="total_tokens=3"
        ),
        make_stream_record("9" * 25, "MODIFY", id="b", startTime=at(1)),
        make_stream_record("8", "REMOVE"),
        make_stream_record("9", "INSERT", id="c"),
    ]
    source = tmp_path / "feed.json"
    bucket = str(tmp_path / "bucket")
    source.write_text(json.dumps({"Records": records}))
    assert ingest(spark, str(source), bucket, "deliveries") == IngestCounts(2, 1)
    published_df = read_published(spark, bucket).select(
        "id", "sequence_number", "total_tokens"
    )
    assert sorted(map(tuple, published_df.collect())) == [
        ("a", "7", 3),
        ("b", "9" * 25, 0),
    ]
    assert read_errors(spark, bucket).select(*DATE_COLUMNS).first() == (
        "1970",
        "01",
        "02",
    )


def test_read_changes_parses_json_lines_and_rejects_unknown_format(spark, tmp_path):
    source = tmp_path / "feed.json"
    source.write_text(json.dumps(change(1), default=datetime.isoformat))
    row = read_changes(spark, str(source), "json").first()
    assert (row.seq, row.changed_at, row.new_image.id.S) == (
        1,
        change(1)["changed_at"],
        "call-1",
    )
    with pytest.raises(ValueError, match="Unknown feed format"):
        read_changes(spark, str(source), "xml")
