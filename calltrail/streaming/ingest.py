"""Publish the change feed continuously with exactly-once semantics.

Each micro-batch saves a file name prefix in a write-ahead marker, writes files with that prefix
directly to `logs/` and `errors/`, and then commits by writing a receipt. On restart, a batch with
a receipt is skipped. For a batch with only a marker, the job reads the files with its prefix and
appends the missing lines. Unlike with Spark's file sink, the bucket therefore holds plain files
that any reader can safely consume, and batch jobs can append to it.
"""

import logging
import uuid
from contextlib import nullcontext
from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from calltrail.jobs.ingest import finish_publishing, publish
from calltrail.schema import LONG, build_schema
from calltrail.sources.bucket import ERRORS_PREFIX, LOGS_PREFIX
from calltrail.sources.feed import BYTES_PER_BATCH, stream_changes
from calltrail.sources.files import FileSystemClient
from calltrail.sources.workspace import kept_on_disk
from calltrail.streaming.live_table import BATCH_INTERVAL, start_foreach_batch

logger = logging.getLogger(__name__)

_MARKERS_DIR = "marks"
_RECEIPTS = "receipts"


def start_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    *,
    feed_format: str = "parquet",
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    interval: timedelta | None = BATCH_INTERVAL,
    keep_seq: bool = True,
) -> StreamingQuery:
    """Publish the feed at `source`, oldest file first, into the bucket at `target`.

    Each batch reads `bytes_per_batch` of input, or `files_per_batch` files if set. With
    `interval=None` the query stops once it has caught up. For `keep_seq`, see `publish`.
    """
    fs = FileSystemClient(spark, target)
    for prefix in (LOGS_PREFIX, ERRORS_PREFIX):
        fs.make_folder(f"{target}/{prefix}")
    FileSystemClient(spark, progress).make_folder(f"{progress}/{_RECEIPTS}")
    # Publishing scans a batch more than once. Rereading Parquet is cheaper than persisting it,
    # while reparsing JSON is far more expensive.
    cache_context = nullcontext if feed_format == "parquet" else kept_on_disk

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cache_context(batch) as changes:
            publish_batch(changes, batch_id, target, progress, keep_seq)

    return start_foreach_batch(
        stream_changes(spark, source, feed_format, files_per_batch, bytes_per_batch),
        process_batch,
        progress,
        interval,
    )


def publish_batch(
    changes: DataFrame, batch_id: int, target: str, progress: str, keep_seq: bool
) -> None:
    """Append one micro-batch to the bucket, unless it is already committed."""
    fs = FileSystemClient(changes.sparkSession, progress)
    marker_path, receipt_path = (
        f"{progress}/{subdir}/{batch_id}.json" for subdir in (_MARKERS_DIR, _RECEIPTS)
    )
    if fs.exists(receipt_path):
        return
    is_retry = fs.exists(marker_path)
    if not is_retry:
        fs.write_note(marker_path, f"batch-{batch_id:09d}-{uuid.uuid4().hex[:12]}")
    publish_fn = finish_publishing if is_retry else publish
    counts = publish_fn(
        changes, target, keep_seq=keep_seq, mark=fs.read_note(marker_path)
    )
    fs.write_note(receipt_path, {"batch_id": batch_id} | asdict(counts))
    logger.info(
        "Batch %d: %d published, %d rejected", batch_id, counts.processed, counts.errors
    )


def get_batch_counts(spark: SparkSession, progress: str) -> DataFrame:
    """Return the published and rejected record counts for each micro-batch."""
    schema = build_schema(batch_id=LONG, processed=LONG, errors=LONG)
    return spark.read.schema(schema).json(f"{progress}/{_RECEIPTS}")
