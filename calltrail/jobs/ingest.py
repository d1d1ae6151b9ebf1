"""Publish a batch of change records to an audit bucket."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dense_rank,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    to_json,
    when,
)

from calltrail.functions.common import fingerprint
from calltrail.functions.sequence import unpad_sequence, pad_sequence
from calltrail.operators.day_ranges import (
    VolumeStats,
    VolumeObserver,
    repartition_by_day_range,
)
from calltrail.operators.joins import broadcast_if_small, estimate_row_bytes
from calltrail.records.normalize import (
    TRACE_ATTRIBUTES,
    extract_accepted_items,
    normalize,
    outcome_counts,
    extract_rejected_records,
    with_item_columns,
)
from calltrail.schema import (
    CALL_KEY,
    DATE_COLUMNS,
    IMAGE_SCHEMA,
    ITEM_ATTRIBUTES,
    STRING,
    UNREADABLE_LINE_PREFIX,
)
from calltrail.session import shuffle_partitions
from calltrail.sources.bucket import (
    ERRORS_PREFIX,
    LOGS_PREFIX,
    append_lines,
    read_marked_lines,
    read_errors,
    read_published,
)
from calltrail.sources.feed import read_changes
from calltrail.sources.tables import empty_table, rebalance_by_date
from calltrail.sources.workspace import checkpoint, kept_on_disk

logger = logging.getLogger(__name__)

# Target bytes per task, so small batches write few files. Tasks are capped at shuffle partitions.
_TASK_BYTES = 8 << 20


@dataclass(frozen=True)
class IngestCounts:
    """Counts of published and rejected records."""

    processed: int
    errors: int


def ingest(
    spark: SparkSession,
    source: str,
    target: str,
    feed_format: str = "parquet",
    *,
    keep_seq: bool = True,
) -> IngestCounts:
    """Append the changes at `source` to `logs/` and `errors/` in the bucket at `target`."""
    counts = publish(
        read_changes(spark, source, feed_format), target, keep_seq=keep_seq
    )
    logger.info(
        "Published %d records to %s, rejected %d",
        counts.processed,
        target,
        counts.errors,
    )
    return counts


def publish(
    changes: DataFrame, target: str, *, keep_seq: bool = True, mark: str = "part"
) -> IngestCounts:
    """Append a log line for each insert or update with a key, and an error line for the others.

    With `keep_seq`, each line includes the sequence number of its change. Otherwise, lines contain
    only the published fields and a call's versions follow write order: they are sorted by sequence
    number within a run, but a late-arriving change from a later run is treated as newer.
    """
    with _prepare_sink_rows(changes, keep_seq) as sinks:
        counts = [
            append_and_count(df, target, sink, mark) for sink, df in sinks.items()
        ]
    return IngestCounts(*counts)


def finish_publishing(
    changes: DataFrame, target: str, *, keep_seq: bool, mark: str
) -> IngestCounts:
    """Resume an interrupted `publish` with the same `mark`, appending only the missing lines."""
    spark, counts = changes.sparkSession, []
    with _prepare_sink_rows(changes, keep_seq) as sinks:
        for sink, df in sinks.items():
            # Any commit also picks up task output left by a crash, so commit an empty write first.
            append_lines(empty_table(spark, df.schema), target, sink, mark)
            expected = checkpoint(
                df.withColumn("_place", monotonically_increasing_id())
            )
            existing = read_marked_lines(spark, target, sink, mark, df.schema)
            append_lines(_find_missing_rows(expected, existing), target, sink, mark)
            counts.append(expected.count())
    return IngestCounts(*counts)


def quarantine(changes: DataFrame, target: str) -> int:
    """Append only the error lines and return their count. Does not read raw text columns."""
    return append_and_count(
        rebalance_by_date(extract_rejected_records(changes)), target, ERRORS_PREFIX
    )


def append_and_count(df: DataFrame, target: str, sink: str, mark: str = "part") -> int:
    """Append rows already partitioned by date, counting them in the same pass."""
    observation = Observation()
    append_lines(df.observe(observation, count("*").alias("lines")), target, sink, mark)
    return observation.get["lines"]


@contextmanager
def _prepare_sink_rows(
    changes: DataFrame, keep_seq: bool
) -> Iterator[dict[str, DataFrame]]:
    """Yield the output DataFrames keyed by sink, valid within the `with` block.

    The changes are scanned twice. The first pass persists the error lines and collects volume
    statistics, so the second can partition the items evenly without sampling.
    """
    items = extract_accepted_items(changes)
    observer = VolumeObserver()
    item_bytes = when(col("is_accepted"), estimate_row_bytes(items))
    observed = observer.watch(
        with_item_columns(changes).withColumn("bytes", item_bytes), "bytes"
    )
    with kept_on_disk(extract_rejected_records(observed)) as rejected:
        rejected.write.format("noop").mode("append").save()
        yield {
            LOGS_PREFIX: _build_log_lines(items, observer.volume(), keep_seq),
            ERRORS_PREFIX: rebalance_by_date(rejected),
        }


def _build_log_lines(
    items: DataFrame, volume: VolumeStats, keep_seq: bool
) -> DataFrame:
    # Equal-sized ranges balance parsing, limit files per day and co-locate a call's versions.
    num_partitions = min(
        volume.size // _TASK_BYTES + 1, shuffle_partitions(items.sparkSession)
    )
    items = repartition_by_day_range(items, volume.day_rows, CALL_KEY, num_partitions)
    lines = normalize(items, "seq", *DATE_COLUMNS).sortWithinPartitions(
        *DATE_COLUMNS, "seq"
    )
    if keep_seq and items.schema["seq"].dataType == STRING:
        lines = lines.withColumn("sequence_number", unpad_sequence("seq"))
    elif keep_seq:
        lines = lines.withColumn("log_seq", col("seq"))
    return lines.drop("seq")


def _find_missing_rows(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the multiset difference `expected` minus `existing`, preserving `_place` order."""
    row_hash = fingerprint(to_json(struct(*existing.columns))).alias("content")
    copy_no = row_number().over(Window.partitionBy("content").orderBy("_place"))
    already_written = (
        expected.select("_place", row_hash)
        .withColumn("copy_no", copy_no)
        .join(existing.groupBy(row_hash).count(), "content")
        .filter(col("copy_no") <= col("count"))
    )
    partition_id = shiftright("_place", 33)
    missing = expected.join(
        broadcast_if_small(already_written.select("_place")), "_place", "left_anti"
    )
    sorted_rows = missing.repartition(partition_id).sortWithinPartitions(
        *DATE_COLUMNS, "_place"
    )
    return sorted_rows.drop("_place")


def with_error_attributes(errors: DataFrame) -> DataFrame:
    """Extract each error line's trace attributes into columns, null where absent."""
    attributes = col("kept")
    return errors.withColumn("kept", from_json("raw_record", IMAGE_SCHEMA)).select(
        "error",
        "raw_record",
        *[
            attributes[name]["S"].alias(f"record_{ITEM_ATTRIBUTES[name]}")
            for name in TRACE_ATTRIBUTES
        ],
        *DATE_COLUMNS,
    )


def batch_counters(changes: DataFrame) -> DataFrame:
    """Count record outcomes per delivery batch. A batch delivered twice is counted twice."""
    return changes.groupBy("batch_id").agg(
        count("*").alias("records"),
        *outcome_counts(),
        count_distinct("seq").alias("distinct_changes"),
    )


def count_written_lines(spark: SparkSession, target: str) -> DataFrame:
    """Count a bucket's lines and distinct logged calls per sink and date partition."""
    logs = read_published(spark, target).select(
        lit(LOGS_PREFIX).alias("sink"), *DATE_COLUMNS, *CALL_KEY
    )
    errors = read_errors(spark, target).select(
        lit(ERRORS_PREFIX).alias("sink"), *DATE_COLUMNS
    )
    return (
        logs.unionByName(errors, allowMissingColumns=True)
        .groupBy("sink", *DATE_COLUMNS)
        .agg(count("*").alias("line_count"), count_distinct(*CALL_KEY).alias("calls"))
    )


def line_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """Classify each line delivered to a bucket as 'published', 'rejected' or 'unreadable'.

    A published line's `version_no` is the dense rank of its sequence number within its call.
    """
    version_window = Window.partitionBy(*CALL_KEY).orderBy(
        pad_sequence("sequence_number")
    )
    published = read_published(spark, target).select(
        lit("published").alias("outcome"),
        "sequence_number",
        *CALL_KEY,
        dense_rank().over(version_window).alias("version_no"),
        *("total_tokens", "finish_reason", "user_message_preview", *DATE_COLUMNS),
    )
    # Unreadable lines are partitioned by arrival date rather than event date, so null those dates.
    is_readable = ~col("error").startswith(UNREADABLE_LINE_PREFIX)
    quarantined = read_errors(spark, target).select(
        when(is_readable, "rejected").otherwise("unreadable").alias("outcome"),
        *[when(is_readable, col(name)).alias(name) for name in DATE_COLUMNS],
    )
    return published.unionByName(quarantined, allowMissingColumns=True)
