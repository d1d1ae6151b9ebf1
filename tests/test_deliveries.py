"""JSON feeds lose nothing: not the order within a second, and not a cut line. Both are made up."""

import json
import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from calltrail.functions.sequence import unpad_sequence, pad_sequence
from calltrail.jobs.ingest import IngestCounts, ingest, line_outcomes
from calltrail.jobs.search import get_record
from calltrail.sources.bucket import read_errors, read_logs
from calltrail.sources.feed import stream_changes
from calltrail.streaming import ingest as streaming_ingest
from calltrail.streaming.alerts import RateLimitAlerts
from calltrail.streaming.feed_tables import DistinctChanges, IngestHealth, StoreMirror
from calltrail.streaming.ingest import get_batch_counts, start_ingest
from tests.support import change, table

BASE_SEQUENCE_NUMBER = 10**30


def make_delivery_line(*versions: tuple[int, str]) -> str:
    """A line of writes that all happened in the same second; each has its offset as its tokens."""
    records = []
    for offset, call_id in versions:
        texts = {
            "usage": f"total_tokens={offset + 10}",
            "metadata": "{'user_api_key_alias': 'k'}",
        }
        row = change(0, id=call_id, **texts)
        details = {
            "SequenceNumber": str(BASE_SEQUENCE_NUMBER + offset),
            "ApproximateCreationDateTime": 1_775_822_400,
            "Keys": row["item_keys"],
            "NewImage": row["new_image"],
        }
        records.append({"eventName": "MODIFY", "dynamodb": details})
    return json.dumps({"Records": records})


@pytest.fixture
def landing(tmp_path):
    # The newer versions land first, and their numbers have one digit more.
    newer = make_delivery_line((0, "a"), (1, "b"))
    older = make_delivery_line((-2, "b"), (-1, "a"))
    files = [f'{newer}\n\n{{"Records": []}}', f"{older[:-40]}\n{older}"]
    (tmp_path / "landing").mkdir()
    for second, content in enumerate(files, 1):
        (file := tmp_path / f"landing/{second}.json").write_text(content)
        os.utime(file, (second, second))
    return f"{tmp_path}/landing"


@pytest.mark.parametrize("as_stream", [False, True])
def test_versions_keep_their_order_and_a_cut_line_is_counted(
    spark, landing, tmp_path, as_stream
):
    bucket = f"{tmp_path}/bucket"
    progress = f"{tmp_path}/progress"
    if as_stream:
        options = {
            "feed_format": "deliveries",
            "bytes_per_batch": 100,
            "interval": None,
        }
        start_ingest(spark, landing, bucket, progress, **options).awaitTermination()
        assert sorted(get_batch_counts(spark, progress).collect()) == [
            (0, 2, 0),
            (1, 2, 1),
        ]
    else:
        assert ingest(spark, landing, bucket, "deliveries") == IngestCounts(4, 1)

    assert get_record(read_logs(spark, bucket), "a").total_tokens == 10
    errors = read_errors(spark, bucket).select("error", "raw_record")
    assert errors.collect() == [("Unreadable line in feed file 2.json", "{}")]
    outcomes = line_outcomes(spark, bucket).select(
        "outcome", "sequence_number", "version_no"
    )
    published = [
        ("published", str(BASE_SEQUENCE_NUMBER + n), 1 + (n >= 0)) for n in range(-2, 2)
    ]
    assert Counter(outcomes.collect()) == Counter(
        [*published, ("unreadable", None, None)]
    )


def test_a_stream_reads_each_line_once_and_keeps_odd_and_repeated_records(
    spark, tmp_path
):
    odd = [None, {}, {"eventName": "INSERT"}, {"eventName": "REMOVE", "dynamodb": None}]
    lines = [
        make_delivery_line((0, "a"), (0, "a"), (1, "")),
        json.dumps({"Records": odd}),
        "{",
    ] * 2
    source = tmp_path / "feed.json"
    bucket = f"{tmp_path}/bucket"
    progress = f"{tmp_path}/progress"
    source.write_text("\n".join(lines))
    options = {"feed_format": "deliveries", "interval": None}
    query = start_ingest(spark, str(source), bucket, progress, **options)
    query.awaitTermination()

    outcomes = Counter(row.outcome for row in line_outcomes(spark, bucket).collect())
    assert outcomes == {"published": 4, "rejected": 4, "unreadable": 2}
    assert get_batch_counts(spark, progress).collect() == [(0, 4, 6)]
    assert sum(batch.numInputRows for batch in query.recentProgress) == len(lines)


def test_parsed_lines_are_kept_on_disk_and_go_even_if_their_batch_fails(
    spark, landing, tmp_path, monkeypatch
):
    batches = []

    def failing(changes, *_):
        batches.append((changes, changes.storageLevel))
        raise OSError("failure staged by the test")

    monkeypatch.setattr(streaming_ingest, "publish_batch", failing)
    bucket = f"{tmp_path}/bucket"
    progress = f"{tmp_path}/progress"
    query = start_ingest(
        spark, landing, bucket, progress, feed_format="deliveries", interval=None
    )
    with pytest.raises(StreamingQueryException, match="staged by the test"):
        query.awaitTermination()
    ((changes, level),) = batches
    assert level.useDisk and not level.useMemory
    assert not changes.storageLevel.useDisk


def test_live_tables_tell_changes_of_one_second_apart(spark, landing, tmp_path):
    def caught_up(kind, *arguments):
        live_table = kind(spark, f"{tmp_path}/{kind.__name__}", *arguments)
        return live_table.catch_up(
            stream_changes(spark, landing, "deliveries", 1)
        ).collect()

    assert sorted(
        int(row.seq) - BASE_SEQUENCE_NUMBER for row in caught_up(DistinctChanges)
    ) == [-2, -1, 0, 1]
    assert sorted(
        int(row.last_seq) - BASE_SEQUENCE_NUMBER for row in caught_up(StoreMirror)
    ) == [0, 1]
    assert sum(row.errors for row in caught_up(IngestHealth)) == 1
    keys = table(spark, "api_keys", [{"key_alias": "k", "tpm_limit": 0}])
    assert [row.tokens for row in caught_up(RateLimitAlerts, keys)] == [10 + 11]


def test_a_cut_line_among_single_changes_is_counted(spark, tmp_path):
    line = json.dumps(change(1), default=datetime.isoformat)
    (tmp_path / "feed.json").write_text(f"{line}\n{line[:-9]}\n{line} junk")
    counts = ingest(spark, f"{tmp_path}/feed.json", f"{tmp_path}/bucket", "json")
    assert counts == IngestCounts(processed=1, errors=2)


def test_sequence_texts_sort_as_their_numbers_and_read_back(spark):
    numbers = list(map(str, [-(2**63), -10, -9, 0, 9, 10, 2**63 - 1, 10**40 - 1]))
    texts = spark.createDataFrame(numbers[::-1], "string").select(
        pad_sequence("value").alias("t")
    )
    assert [
        row[0] for row in texts.orderBy("t").select(unpad_sequence("t")).collect()
    ] == numbers
