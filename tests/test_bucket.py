"""Test searches, reports and maintenance against an on-disk bucket. Malformed lines are synthetic."""

import json
import os
from collections import defaultdict
from pathlib import Path

import pytest

from calltrail.jobs import log_files, maintenance
from calltrail.jobs.ingest import publish
from calltrail.jobs.search import get_record, run_search
from calltrail.jobs.search_files import search_folder
from calltrail.jobs.search_request import SearchRequest
from calltrail.plans import live, searches, upkeep
from calltrail.records.calls import get_latest_calls
from calltrail.schema import DATE_COLUMNS, LIST_COLUMNS, PUBLISHED_COLUMNS
from calltrail.sources import bucket
from calltrail.sources.results import read_result
from calltrail.sources.tables import read_table
from calltrail.streaming.archive import CallArchive, start_archive
from tests import by_hand
from tests.by_hand import select_columns
from tests.support import assert_same_rows, at, change, read_table_rows, table

APRIL_REQUEST = SearchRequest("2026-04-01", "2026-04-30")
APRIL_10_PARTITION = "year=2026/month=04/day=10"


def put_object(root: Path, key: str, *lines: dict | str, second: int = 1) -> Path:
    file = root / "logs" / key
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(
        "\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines)
    )
    os.utime(file, (second, second))
    return file


def make_call(call_id, **fields):
    return {"id": call_id, "start_time": at(0)} | fields


def good_lines(data_dir):
    """Return the dataset's valid bucket log records and their source locations, in write order."""
    files = sorted(
        read_table_rows(data_dir, "bucket_objects"), key=lambda file: file["object_key"]
    )
    files.sort(key=lambda file: file["written_at"])
    return [
        {"object_key": file["object_key"], "line_no": line_no}
        | record
        | partition_values
        for file, partition_values, records in by_hand.parse_log_files(files)
        for line_no, record in records.items()
        if record
    ]


@pytest.mark.parametrize("keep_seq", [True, False])
def test_updates_and_replays_are_deduplicated_in_published_bucket(
    spark, scattered, sample_dir, tmp_path, monkeypatch, keep_seq
):
    monkeypatch.setattr(bucket, "LINES_PER_FILE", 16)
    root = f"{tmp_path}/bucket"
    publish(
        read_table(spark, sample_dir, "call_changes").repartition(5),
        root,
        keep_seq=keep_seq,
    )
    logs_df = bucket.read_logs(spark, root)
    log_rows = by_hand.build_feed_log_rows(read_table_rows(sample_dir, "call_changes"))

    latest_rows = by_hand.get_latest_records(log_rows, "seq")
    calls_df = get_latest_calls(logs_df).select(*PUBLISHED_COLUMNS)
    assert_same_rows(calls_df, select_columns(latest_rows, *PUBLISHED_COLUMNS))
    superseded_ids = {row["id"] for row in log_rows if row not in latest_rows}
    latest_ids = [row["id"] for row in latest_rows]
    updated_row = next(
        row
        for row in latest_rows
        if row["id"] in superseded_ids and latest_ids.count(row["id"]) == 1
    )
    assert (
        get_record(logs_df, updated_row["id"]).asDict() | {"seq": updated_row["seq"]}
        == updated_row
    )

    distinct_rows = set(map(repr, select_columns(log_rows, *PUBLISHED_COLUMNS)))
    reported_count = maintenance.drop_duplicate_lines(
        logs_df, f"{tmp_path}/kept"
    ).count()
    assert (
        reported_count
        == spark.read.parquet(f"{tmp_path}/kept").count()
        == len(distinct_rows)
        < len(log_rows)
    )


def test_lines_are_ordered_by_sequence_mtime_object_key_and_line_number(
    spark, tmp_path
):
    put_object(
        tmp_path,
        f"{APRIL_10_PARTITION}/z.json",
        make_call("1"),
        make_call("7", log_seq=10),
        make_call("6", log_seq=9),
    )
    put_object(
        tmp_path,
        f"{APRIL_10_PARTITION}/a.json",
        *[""] * 8,
        make_call("2"),
        make_call("3"),
        second=2,
    )
    put_object(
        tmp_path,
        f"{APRIL_10_PARTITION}/b.json",
        make_call("4"),
        make_call("5", log_seq=-3),
        second=2,
    )
    put_object(
        tmp_path,
        f"{APRIL_10_PARTITION}/c.json",
        make_call("8", sequence_number="1" + "0" * 30),
    )
    logs_df = bucket.read_logs(spark, str(tmp_path))
    assert "".join(row.id for row in logs_df.orderBy("log_seq").collect()) == "12345678"


def test_malformed_lines_are_skipped(spark, tmp_path):
    malformed_lines = [
        '{"id": "cut',
        "[1]",
        make_call("typed", total_tokens="7"),
        make_call("tools", tool_names=[1]),
    ]
    put_object(
        tmp_path, f"{APRIL_10_PARTITION}/a.json", *malformed_lines, make_call("good")
    )
    logs_df = bucket.read_logs(spark, str(tmp_path))
    assert (logs_df.count(), logs_df.first().id) == (1, "good")


def test_partition_filter_prunes_other_files(spark, tmp_path):
    put_object(tmp_path, f"{APRIL_10_PARTITION}/a.json", make_call("wanted"))
    put_object(
        tmp_path, "year=2026/month=04/day=11/a.json.gz", "fails if it is ever opened"
    )
    assert bucket.read_logs(spark, str(tmp_path)).filter("day = '10'").count() == 1


def test_search_lists_only_requested_month_partitions(spark, tmp_path):
    def collect_matches(request, results_dir):
        page_df = search_folder(
            spark, str(tmp_path), request, f"{tmp_path}/{results_dir}"
        )
        assert (
            read_result(spark, f"{tmp_path}/{results_dir}").count() == page_df.count()
        )
        return [
            (row.object_key, row.line_no, row.matches)
            for row in sorted(page_df.collect())
        ]

    for partition in ("year=2026/month=03", "year=2026/month=4", "year=2027/month=04"):
        put_object(tmp_path, f"{partition}/day=10/a.json", make_call("elsewhere"))
    assert collect_matches(APRIL_REQUEST, "none") == []
    put_object(
        tmp_path, f"{APRIL_10_PARTITION}/a +%.json", "", make_call("a"), make_call("b")
    )
    put_object(tmp_path, "year=2026/month=04/day=32/a.json", make_call("undeclared"))
    key = f"logs/{APRIL_10_PARTITION}/a +%.json"
    assert collect_matches(APRIL_REQUEST, "two") == [(key, 3, 2), (key, 2, 2)]
    input_files = bucket.read_logs(
        spark, str(tmp_path), APRIL_REQUEST.months
    ).inputFiles()
    assert len(input_files) == 2 and all(
        "/year=2026/month=04/" in file for file in input_files
    )


def test_search_bucket_matches_reference(spark, data_dir):
    matches = [
        record
        for record in good_lines(data_dir)
        if record["year"] == "2026" and record["month"] in ("03", "04", "05")
        if "2026-03-15" <= (record["start_time"] or "") < "2026-05-01"
        if (record["total_tokens"] or 0) >= 1000
    ]
    matches.sort(key=lambda m: (m["object_key"], m["line_no"]), reverse=True)
    matches.sort(
        key=lambda m: (m["start_time"], m["id"] is not None, m["id"] or ""),
        reverse=True,
    )
    page = select_columns(matches[:200], "object_key", "line_no", *LIST_COLUMNS)
    expected = [
        {"row_no": n, "matches": len(matches)} | row for n, row in enumerate(page, 1)
    ]
    assert_same_rows(searches.search_bucket(spark, data_dir), expected)


def test_compacted_bucket_is_searchable_and_preserves_latest_version(spark, tmp_path):
    live_bucket = f"{tmp_path}/live"
    compacted_bucket = f"{tmp_path}/copy"
    versions = [change(seq, id="a", model=model) for seq, model in enumerate("xzyzx")]
    publish(table(spark, "call_changes", versions), live_bucket)
    objects_df = bucket.read_log_objects(spark, live_bucket)
    log_files.compact(objects_df, compacted_bucket)
    logs_df = bucket.read_logs(spark, compacted_bucket)
    assert [
        row.model for row in sorted(run_search(logs_df, APRIL_REQUEST).rows.collect())
    ] == list("xzy")
    with pytest.raises(FileExistsError):
        log_files.compact(objects_df, live_bucket)


def test_reparse_recomputes_derived_columns_and_is_idempotent(
    spark, data_dir, tmp_path
):
    parsers = {
        "raw_response": by_hand.response_fields,
        "raw_messages": by_hand.message_fields,
        "raw_metadata": by_hand.client_fields,
    }
    expected = []
    for record in good_lines(data_dir):
        reparsed = dict(record)
        for raw_column, parser in parsers.items():
            reparsed |= {} if record[raw_column] is None else parser(record[raw_column])
        expected.append(
            reparsed
            | {
                "changed_columns": sorted(
                    name for name in record if record[name] != reparsed[name]
                )
            }
        )

    report_df = upkeep.reparse_log_lines(spark, data_dir, str(tmp_path))
    assert_same_rows(report_df, select_columns(expected, *report_df.columns))
    rerun_df = log_files.reparse(
        bucket.read_log_objects(spark, str(tmp_path)), str(tmp_path)
    )
    assert rerun_df.filter("size(changed_columns) > 0").isEmpty()
    output_df = bucket.read_logs(spark, str(tmp_path)).drop("log_seq", "written_at")
    assert_same_rows(
        output_df, select_columns(expected, *PUBLISHED_COLUMNS, *DATE_COLUMNS)
    )


def test_archive_deduplicates_versions(spark, data_dir):
    records_by_content = defaultdict(list)
    latest_by_key = {}
    for record in good_lines(data_dir):
        content = latest_by_key[record["id"], record["start_time"]] = repr(
            select_columns([record], *PUBLISHED_COLUMNS)
        )
        records_by_content[content].append(record)
    current_versions = {content for key, content in latest_by_key.items() if all(key)}
    expected = [
        records[0] | {"copies": len(records), "is_current": content in current_versions}
        for content, records in records_by_content.items()
    ]
    assert_same_rows(live.archive_bucket_calls(spark, data_dir), expected)


def test_archive_ingests_each_file_once_and_retains_rows_after_deletion(
    spark, tmp_path
):
    root = tmp_path / "bucket"
    archive_dir = f"{tmp_path}/archive"
    archive = CallArchive(spark, archive_dir)

    def archive_and_collect():
        start_archive(
            spark, str(root), archive_dir, f"{tmp_path}/at", interval=None
        ).awaitTermination()
        rows = archive.read().collect()
        return sorted(
            (r.model, Path(r.object_key).name, r.copies, r.is_current) for r in rows
        )

    old_call = make_call("a", model="old")
    new_call = make_call("a", model="new")
    first_file = put_object(
        root, f"{APRIL_10_PARTITION}/first.json", old_call, "{cut", new_call, second=20
    )
    assert archive_and_collect() == [
        ("new", "first.json", 1, True),
        ("old", "first.json", 1, False),
    ]
    first_file.unlink()
    put_object(root, f"{APRIL_10_PARTITION}/late.json", new_call, second=10)
    put_object(root, "year=2026/month=04/day=11/next.json", old_call, second=30)
    expected = [("new", "late.json", 2, False), ("old", "first.json", 2, True)]
    assert archive_and_collect() == archive_and_collect() == expected
    assert archive.bad_lines().select("line_no", "line").collect() == [(2, "{cut")]
