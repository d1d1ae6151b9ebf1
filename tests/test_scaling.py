"""Scalability tests: scan pruning, single-pass parsing, skew handling and shared storage."""

import io
import json
import re
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from calltrail.jobs import search_batch
from calltrail.jobs.current_calls import CurrentCalls
from calltrail.operators import joins
from calltrail.operators.day_ranges import repartition_by_day_range
from calltrail.operators.joins import with_group_aggregates
from calltrail.operators.latest import deduplicate_by_key
from calltrail.plans import all_plans
from calltrail.schema import DATE_SCHEMA, LONG, STRING, build_schema
from calltrail.session import temporary_settings
from calltrail.sources.versions import DatePartitionedTable
from calltrail.sources.workspace import ScratchSpace, new_run_dir, get_checkpoint_dir
from calltrail.streaming.upserts import UpsertTable
from tests.support import (
    at,
    change,
    with_read_counter,
    make_log_row,
    table,
    write_tables,
)


def get_explain_output(df):
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        with redirect_stdout(io.StringIO()) as output:
            df.explain("formatted")
    return output.getvalue()


def explain_named_plan(spark, data_dir, name):
    return get_explain_output(all_plans()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name, texts",
    [
        ("extract_token_usage", {"usage"}),
        ("extract_user_message", {"messages"}),
        ("ingest_batch_counters", set()),
        ("search_default_window", set()),
        ("team_chargeback", {"metadata"}),
    ],
)
def test_unused_text_columns_are_pruned(spark, sample_dir, name, texts):
    scans = " ".join(
        re.findall("ReadSchema: .*", explain_named_plan(spark, sample_dir, name))
    )
    assert (
        set(re.findall("(usage|messages|response|metadata|arameters):", scans)) == texts
    )


def test_search_pushes_down_filters_and_avoids_global_sort(spark, sample_dir):
    plan = explain_named_plan(spark, sample_dir, "search_client_calls")
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    for predicate in (
        "EqualTo(year",
        "GreaterThanOrEqual(start_time",
        "EqualTo(session_id",
    ):
        assert predicate in pushed_filters
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    ["access_review", "peak_concurrency", "parser_fallback_report", "request_messages"],
)
def test_literals_are_parsed_in_single_arrow_eval_node(spark, sample_dir, name):
    plan = explain_named_plan(spark, sample_dir, name)
    assert re.findall(r"^\(\d+\) (\w*Python)", plan, re.MULTILINE) == [
        "ArrowEvalPython"
    ]


@pytest.mark.parametrize(
    "name", ["access_review", "team_allowlist_gaps", "rolling_rate_peaks"]
)
def test_reports_avoid_raw_text_shuffles_and_cross_joins(
    spark, sample_dir, scattered, name
):
    plan = explain_named_plan(spark, sample_dir, name)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and "raw_" not in " ".join(shuffle_inputs)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_duplicates_are_partially_removed_before_shuffle(spark):
    duplicates_df = spark.range(100).select((col("id") % 2).alias("key"), "id")
    assert "1, Partial" in get_explain_output(
        deduplicate_by_key(duplicates_df, ["key"])
    )


def test_group_aggregates_split_skewed_key_across_tasks(spark, scattered):
    df = spark.range(0, 40_000, 1, 8).withColumn(
        "key", greatest(col("id") % 100, lit(90))
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with temporary_settings(spark, low_skew_thresholds):
        counts_df = with_group_aggregates(df, ["key"], F.count("*").alias("size"))
        result = counts_df.withColumn("task", spark_partition_id()).collect()
    skewed_rows = [row for row in result if row.key == 90]
    assert {row.size for row in skewed_rows} == {len(skewed_rows)}
    assert max(Counter(row.task for row in skewed_rows).values()) < len(skewed_rows) / 3


@pytest.mark.parametrize("broadcast_bytes, merge_shuffles", [(0, 2), (2000, 1)])
def test_current_calls_shuffle_raw_text_once_and_cluster_by_day(
    spark, scattered, tmp_path, monkeypatch, broadcast_bytes, merge_shuffles
):
    # A 2000-byte broadcast limit fits the keys of the 10 updated calls, but not all 60 upserts.
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    plans = []
    original_write = DatePartitionedTable._write
    monkeypatch.setattr(
        DatePartitionedTable,
        "_write",
        lambda *args: plans.append(get_explain_output(args[1]))
        or original_write(*args),
    )
    start_times = [at(86400 * (n % 3)) for n in range(110)]
    log_rows = [
        make_log_row(
            n, id=f"call-{n % 60}", start_time=start_times[n % 60], model=f"line-{n}"
        )
        for n in range(70)
    ]
    log_rows[0]["day"] = log_rows[55]["day"] = "11"
    changes = [change(n, startTime=start_times[n], model="fed") for n in range(50, 110)]

    calls = CurrentCalls(spark, str(tmp_path))
    calls.load(table(spark, "audit_logs", log_rows))
    calls.merge(table(spark, "call_changes", changes * 2))

    expected = [
        (f"call-{n % 60}", f"line-{n}", "kept")
        for n in [*range(10, 50), *range(60, 70)]
    ]
    expected += [
        (f"call-{n}", "fed", "updated" if n < 60 else "inserted")
        for n in range(50, 110)
    ]
    assert sorted(calls.read().select("id", "model", "origin").collect()) == sorted(
        expected
    )
    raw_shuffles = [
        len(re.findall(r"\) Exchange\nInput .*raw_messages", plan)) for plan in plans
    ]
    assert raw_shuffles == [1, merge_shuffles]
    assert (
        max(Counter(file.parent for file in tmp_path.rglob("*.parquet")).values()) == 2
    )


def test_current_calls_avoid_extra_scans_for_sizing_or_sampling(spark, tmp_path):
    log_rows = [make_log_row(n, id=f"call-{n % 8}") for n in range(10)]
    logs, log_reads = with_read_counter(table(spark, "audit_logs", log_rows))
    changes, feed_reads = with_read_counter(
        table(spark, "call_changes", map(change, range(5, 15)))
    )
    calls = CurrentCalls(spark, str(tmp_path))
    calls.load(logs)
    calls.merge(changes)
    assert calls.read().count() == 15
    assert (log_reads.value, feed_reads.value) == (30, 30)


def test_day_range_partitioning_balances_skewed_day_without_splitting_keys(spark):
    counts = {"2026-04-01": 6000} | {f"2026-04-{day:02d}": 200 for day in range(2, 12)}
    all_counts = counts | {"2026-05-01": 20}
    rows = [
        (*day.split("-"), n // 2)
        for day, count in all_counts.items()
        for n in range(count)
    ]
    df = spark.createDataFrame(
        [*rows, (None,) * 4], build_schema(DATE_SCHEMA, key=LONG)
    )
    partitioned_df = repartition_by_day_range(df, counts, ["key"], 8)
    result = partitioned_df.select(
        "month", "day", "key", spark_partition_id().alias("task")
    ).collect()

    sizes = Counter(row.task for row in result)
    assert (
        sizes.total() == len(rows) + 1
        and len(sizes) == 8
        and max(sizes.values()) < 1150
    )
    assert len(set(result)) == len(set(rows)) + 1
    tasks_per_day = Counter(
        row[:2] for row in {(row.month, row.day, row.task) for row in result}
    )
    assert (
        tasks_per_day.pop(("04", "01")) == 6
        and tasks_per_day["05", "01"] == 1
        and max(tasks_per_day.values()) <= 2
    )


def test_current_calls_partition_count_scales_with_text_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "_MOST_RANGE_BYTES", 100_000)
    text = "x" * 4000
    calls = CurrentCalls(spark, str(tmp_path))
    calls.load(
        table(
            spark,
            "audit_logs",
            [make_log_row(n, raw_response=text) for n in range(100)],
        )
    )
    changes = [change(n, startTime=at(86400), response=text) for n in range(200)]
    calls.merge(table(spark, "call_changes", changes))
    files_per_day = Counter(
        Path(file).parent.name for file in calls.read().inputFiles()
    )
    # Each row is about 4.5 KB, including its tag.
    assert files_per_day == {"day=10": 5, "day=11": 9}


def test_tagged_rows_are_sorted_with_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MOST_RANGE_BYTES", 50_000)
    keys = [None, 0, *range(400)]
    df = spark.createDataFrame(
        [(k, "x" * 1000) for k in keys[::-1]], build_schema(key=LONG, text=STRING)
    )
    tags = [(None, "a"), (0, "b"), (7, "c"), (7, "d"), (999, "e")]
    tags_df = spark.createDataFrame(tags, build_schema(key=LONG, mark=STRING))
    tagged_df = joins.sort_and_tag_rows(df, tags_df, ["key"], "mark")
    result = tagged_df.withColumn("task", spark_partition_id()).collect()
    assert [(row.key, row.mark) for row in result] == [
        (k, dict(tags).get(k)) for k in keys
    ]
    assert max(Counter(row.task for row in result).values()) <= 50


def test_batch_lookup_reads_only_matching_day_partitions(spark, tmp_path):
    schema = build_schema(start_time=STRING, id=LONG)
    hourly_rows = [(at(3600 * hour), hour) for hour in range(1000)]
    target = UpsertTable(spark, str(tmp_path), schema, schema.names, dated=True)
    target.upsert(spark.createDataFrame(hourly_rows, schema), 0)

    batch = [*hourly_rows[100:300], hourly_rows[900]]
    matched_df = target.matching(
        spark.createDataFrame([*batch, (at(-1e6), 0)], schema), before=1
    )
    assert sorted(matched_df.collect()) == batch
    scanned_partitions = {Path(file).parent.name for file in matched_df.inputFiles()}
    assert scanned_partitions == {f"key_day={start[:10]}" for start, _ in batch}


def test_batch_search_prunes_months_and_limits_join_candidates(
    spark, tmp_path, monkeypatch
):
    log_rows = [
        make_log_row(n, start_time=at(600 * n), session_id=f"s{n // 10}")
        for n in range(6000)
    ]
    dates = {"start_date": "2026-04-12", "end_date": "2026-04-30"}
    bodies = [dates | {"page_size": size} for size in range(1, 21)]
    bodies += [dates | {"session_id": f"s{n}"} for n in range(100)]
    requests = [
        {"request_id": n, "body": json.dumps(body)} for n, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, audit_logs=log_rows, search_requests=requests)

    candidate_dfs = []
    original_candidates = search_batch._candidates
    monkeypatch.setattr(
        search_batch,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[-1],
    )
    count_plan = explain_named_plan(spark, data_dir, "search_match_counts")
    explain_named_plan(spark, data_dir, "answer_search_requests")
    assert "LessThanOrEqual(month,04)" in re.search("PushedFilters: .*", count_plan)[0]
    # Cross joining April's rows with all requests would produce 355,000 pairs.
    assert sum(df.count() for df in candidate_dfs) < len(log_rows)


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = make_session("yarn", "hdfs://shared/")
    assert new_run_dir(cluster_session, "x").startswith("hdfs://shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session("yarn", None))
    assert Path(get_checkpoint_dir(make_session("local[2]", None))).is_dir()


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    with ScratchSpace(spark) as outer_scratch:
        outer_df = outer_scratch.table(spark.range(3))
        with pytest.raises(OSError), ScratchSpace(spark) as inner_scratch:
            file = Path(
                inner_scratch.table(outer_df).inputFiles()[0].removeprefix("file:")
            )
            raise OSError("failure staged by the test")
        assert not file.parent.exists() and outer_df.count() == 3
