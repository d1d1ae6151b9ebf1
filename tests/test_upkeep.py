"""Tests for the store, bucket and audit log maintenance jobs and their outputs."""

import json
from collections import Counter
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException

from calltrail.jobs import maintenance, recovery, store
from calltrail.jobs.current_calls import CurrentCalls
from calltrail.jobs.ingest import publish
from calltrail.jobs.log_files import compact
from calltrail.plans import upkeep
from calltrail.schema import DATE_COLUMNS, LIST_COLUMNS
from calltrail.sources.bucket import read_errors, read_log_objects, read_logs
from calltrail.sources.tables import read_table, read_tables
from tests import by_hand
from tests.by_hand import select_columns
from tests.support import (
    assert_same_rows,
    at,
    change,
    make_log_row,
    collect_rows,
    read_table_rows,
    table,
)


def call_key(row):
    return row["id"], row["start_time"]


def read_log_files(data_dir):
    """Yield the object key, partition values and parsed lines of each log file."""
    for file, partition, lines in by_hand.parse_log_files(
        read_table_rows(data_dir, "bucket_objects")
    ):
        yield file["object_key"], partition, list(lines.values())


def test_read_log_files_quarantines_malformed_lines(spark, data_dir, tmp_path):
    parsed_df = upkeep.read_log_files(spark, data_dir, f"{tmp_path}/bad")
    lines = [
        (key, partition, line)
        for key, partition, lines in read_log_files(data_dir)
        for line in lines
    ]
    assert_same_rows(
        parsed_df,
        [{"object_key": k} | line | partition for k, partition, line in lines if line],
    )
    quarantine_counts = Counter(
        row.object_key for row in spark.read.parquet(f"{tmp_path}/bad").collect()
    )
    assert quarantine_counts == Counter(key for key, _, line in lines if line is None)


def test_compaction_deduplicates_lines_and_overwrites_output(spark, data_dir, tmp_path):
    files_by_partition = {}
    for _, partition, lines in read_log_files(data_dir):
        files_by_partition.setdefault(json.dumps(partition), []).append(lines)
    expected_report, expected_rows = [], []
    for partition, files in files_by_partition.items():
        valid_lines = [json.dumps(line) for lines in files for line in lines if line]
        expected_rows += [
            json.loads(line) | json.loads(partition) for line in set(valid_lines)
        ]
        counts = {
            "files_before": len(files),
            "good_lines": len(valid_lines),
            "bad_lines": sum(map(len, files)) - len(valid_lines),
            "lines_after": len(set(valid_lines)),
            "files_after": min(len(valid_lines), 1),
        }
        expected_report.append(json.loads(partition) | counts)
    for _ in range(2):
        assert_same_rows(
            upkeep.compact_log_files(spark, data_dir, str(tmp_path)), expected_report
        )
    assert_same_rows(
        read_logs(spark, str(tmp_path)).drop("log_seq", "written_at"), expected_rows
    )
    assert spark.read.text(f"{tmp_path}/logs").count() == len(expected_rows)
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad_lines")
    assert quarantined_df.count() == sum(
        partition["bad_lines"] for partition in expected_report
    )


def test_compaction_splits_large_partition_into_multiple_files(
    spark, scattered, tmp_path
):
    for batch in range(3):
        changes = [change(seq) for seq in range(batch * 20, batch * 20 + 30)]
        publish(
            table(spark, "call_changes", changes).coalesce(1), f"{tmp_path}/a bucket"
        )
    objects = read_log_objects(spark, f"{tmp_path}/a bucket")
    (report,) = compact(objects, f"{tmp_path}/out", file_bytes=1000).collect()
    assert (report.files_before, report.good_lines, report.lines_after) == (
        objects.count(),
        90,
        70,
    )
    assert 1 < report.files_after <= report.files_before


def test_current_calls_upsert_matches_reference(spark, data_dir):
    latest_rows = by_hand.get_latest_records(
        read_table_rows(data_dir, "audit_logs"), "log_seq"
    )
    calls = {call_key(row): row | {"origin": "kept"} for row in latest_rows}
    for row in by_hand.get_latest_records(
        by_hand.build_feed_log_rows(read_table_rows(data_dir, "call_changes")), "seq"
    ):
        calls[call_key(row)] = row | {
            "origin": "updated" if call_key(row) in calls else "inserted"
        }
    expected = select_columns(calls.values(), *LIST_COLUMNS, "origin")
    assert_same_rows(upkeep.upsert_audit_table(spark, data_dir), expected)


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    calls = CurrentCalls(spark, str(tmp_path))
    calls.load(
        table(
            spark, "audit_logs", [make_log_row(1, day="09"), make_log_row(2, day="01")]
        )
    )
    initial_files = set(tmp_path.rglob("*.parquet"))

    def merge_and_collect(*changes):
        calls.merge(table(spark, "call_changes", changes))
        return sorted(
            map(tuple, calls.read().select("id", "model", "day", "origin").collect())
        )

    changes = [
        change(8, id="call-1", model="new"),
        change(9, "REMOVE", id="call-2"),
        change(5, id=""),
    ]
    expected = [("call-1", "new", "10", "updated"), ("call-2", "", "01", "kept")]
    assert merge_and_collect(*changes) == expected
    assert read_errors(spark, str(tmp_path)).count() == 1
    assert merge_and_collect(*changes, change(7, id="call-1", model="late")) == expected
    assert [
        file.parent.name for file in set(tmp_path.rglob("*.parquet")) - initial_files
    ] == ["day=10"]
    assert merge_and_collect(change(3)) == [*expected, ("call-3", "", "10", "inserted")]


def test_current_calls_keep_rows_with_null_keys_or_partitions(
    spark, scattered, tmp_path
):
    null_partition = {"year": None, "month": None, "day": None}
    log_rows = [
        make_log_row(1, id=None, model="no id"),
        make_log_row(2, id=None, model="no id"),
        make_log_row(3, model="no time") | {"start_time": None},
        make_log_row(4, model="stale", **null_partition),
        make_log_row(
            5, id="call-4", model="no folder", raw_messages=None, **null_partition
        ),
        make_log_row(6, model="replaced", **null_partition),
    ]
    calls = CurrentCalls(spark, str(tmp_path))
    calls.load(table(spark, "audit_logs", log_rows))
    calls.merge(table(spark, "call_changes", [change(4, "REMOVE"), change(7, id=None)]))
    calls.merge(table(spark, "call_changes", [change(6, model="fed")] * 2))
    assert sorted(calls.read().select("model", "day", "origin").collect()) == [
        ("fed", "10", "updated"),
        ("no folder", None, "kept"),
        ("no id", "10", "kept"),
        ("no id", "10", "kept"),
        ("no time", "10", "kept"),
    ]


def test_merge_changes_is_idempotent(spark, awkward_dir, tmp_path):
    items, changes = read_tables(spark, awkward_dir, "call_store", "call_changes")
    merged_df = store.merge_changes(items, changes, f"{tmp_path}/once")
    assert_same_rows(
        store.merge_changes(merged_df, changes, f"{tmp_path}/twice"),
        collect_rows(merged_df),
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.merge_changes(items, changes, f"{tmp_path}/once")


def test_expiry_writes_unexpired_items_and_honours_time_zones(spark, tmp_path):
    now = datetime(2026, 4, 28, 2, tzinfo=timezone(timedelta(hours=2)))
    now_epoch = int(datetime(2026, 4, 28, tzinfo=UTC).timestamp())
    rows = [
        {"id": str(n), "ttl": ttl}
        for n, ttl in enumerate([now_epoch, now_epoch + 1, None])
    ]
    items = table(spark, "call_store", rows)
    store.expire(items, now, f"{tmp_path}/live")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/live"), collect_rows(items)[1:])


def test_retention_copies_exactly_the_unexpired_objects(spark, awkward_dir, tmp_path):
    report = upkeep.apply_retention(spark, awkward_dir, target=f"{tmp_path}/kept")
    retained_keys = {row.object_key for row in report.collect() if not row.expired}
    objects = read_table_rows(awkward_dir, "bucket_objects")
    expected = [row for row in objects if row["object_key"] in retained_keys]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/kept"), expected)


def test_partition_repair_preserves_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    logs = read_table(spark, awkward_dir, "audit_logs")
    assert maintenance.refile(logs, f"{tmp_path}/once").count() > 0
    repaired_df = spark.read.schema(logs.schema).parquet(f"{tmp_path}/once")
    assert_same_rows(
        repaired_df.drop(*DATE_COLUMNS), collect_rows(logs.drop(*DATE_COLUMNS))
    )
    assert maintenance.refile(repaired_df, f"{tmp_path}/twice").isEmpty()


def test_drop_duplicate_lines_keeps_first_occurrence(spark, awkward_dir, tmp_path):
    logs = read_table(spark, awkward_dir, "audit_logs")
    first_seqs = {
        row.log_seq
        for row in maintenance.drop_duplicate_lines(logs, f"{tmp_path}/once").collect()
    }
    deduped_df = spark.read.schema(logs.schema).parquet(f"{tmp_path}/once")
    assert_same_rows(
        deduped_df, [row for row in collect_rows(logs) if row["log_seq"] in first_seqs]
    )
    assert maintenance.drop_duplicate_lines(
        deduped_df, f"{tmp_path}/twice"
    ).count() == len(first_seqs)


def test_backfill_publishes_missing_calls_and_is_idempotent(spark, data_dir, tmp_path):
    logged_keys = set(map(call_key, read_table_rows(data_dir, "audit_logs")))
    expected = [
        by_hand.build_log_row(item, date(2026, 4, 21))
        for item in read_table_rows(data_dir, "call_store")
        if all(call_key(item)) and call_key(item) not in logged_keys
    ]
    for new_rows in (expected, []):
        assert_same_rows(
            upkeep.backfill_missing_logs(spark, data_dir, target=str(tmp_path)),
            new_rows,
        )
        assert_same_rows(
            read_logs(spark, str(tmp_path)).drop("log_seq", "written_at"), expected
        )


def test_redrive_writes_each_recovered_call_once(spark, tmp_path):
    def make_error_line(call_id):
        return json.dumps(
            {"error": "x", "raw_record": json.dumps({"id": {"S": call_id}})}
        )

    body = "\n".join(
        [
            make_error_line("a"),
            make_error_line("a"),
            make_error_line("gone"),
            make_error_line(""),
            "{cut",
        ]
    )
    objects = [
        {
            "object_key": "errors/1.json",
            "written_at": datetime(2026, 4, 1),
            "body": body,
        }
    ]
    items = [
        {"id": i, "start_time": s}
        for i, s in [("a", at(0)), ("a", at(1)), ("b", at(2))]
    ]
    report = recovery.redrive(
        table(spark, "bucket_objects", objects),
        table(spark, "call_store", items),
        table(spark, "audit_logs", [make_log_row(1, id="a")]),
        date(2026, 4, 21),
        str(tmp_path),
    )
    assert dict(report.select("id", "outcome").collect()) == {
        "a": "recovered",
        "gone": "lost",
    }
    assert list(map(call_key, collect_rows(read_logs(spark, str(tmp_path))))) == [
        ("a", at(1))
    ]
    quarantined_rows = spark.read.parquet(f"{tmp_path}/unidentified/*").collect()
    assert {row.line for row in quarantined_rows} == {make_error_line(""), "{cut"}


def test_reconciliation_writes_mismatched_keys(spark, tmp_path):
    log_rows = [make_log_row(n, raw_metadata="") for n in (1, 2, 3)]
    items = [{"id": f"call-{n}", "start_time": at(0)} for n in (1, 2, 4)]
    items[1]["model"] = " "
    recovery.reconcile(
        table(spark, "call_store", items),
        table(spark, "audit_logs", log_rows),
        f"{tmp_path}/faults",
    )
    mismatches_df = spark.read.parquet(f"{tmp_path}/faults").select("id", "verdict")
    assert dict(mismatches_df.collect()) == {
        "call-2": "differing",
        "call-4": "store_only",
    }
