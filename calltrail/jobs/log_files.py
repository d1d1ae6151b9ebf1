"""Load, compact and reparse log files. Each job parses lines once and quarantines invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from calltrail.records.normalize import normalize
from calltrail.schema import CALL_KEY, DATE_COLUMNS, PUBLISHED_COLUMNS
from calltrail.sources import bucket
from calltrail.sources.tables import date_partitioned_writer
from calltrail.sources.versions import replacing
from calltrail.sources.workspace import checkpoint

COMPACT_FILE_BYTES = 64 << 20
BAD_LINES = "bad_lines"

# Maps each published column that can be reparsed to its raw source column.
REPARSE_SOURCE_COLUMNS = {
    "finish_reason": "raw_response",
    "response_preview": "raw_response",
    "has_tool_calls": "raw_response",
    "tool_names": "raw_response",
    "message_count": "raw_messages",
    "user_message_preview": "raw_messages",
    "device_id": "raw_metadata",
    "session_id": "raw_metadata",
    "source_ip": "raw_metadata",
}

_PARTITION_COLUMNS = list(DATE_COLUMNS)


def load(objects: DataFrame, quarantine_path: str) -> DataFrame:
    """Load a bucket's published rows, writing invalid lines and their object keys to a new table."""
    valid, invalid = _parse_and_checkpoint(bucket.filter_log_files(objects))
    invalid.write.parquet(quarantine_path)
    return valid.select("object_key", *PUBLISHED_COLUMNS, *_PARTITION_COLUMNS)


def compact(
    objects: DataFrame, target: str, file_bytes: int = COMPACT_FILE_BYTES
) -> DataFrame:
    """Deduplicate a bucket's log lines and compact them into fewer files per partition.

    Writes a bucket at `target` with `logs/` and `bad_lines/`, replacing any previous output.
    Returns file and line counts per partition, before and after compaction.
    """
    files = bucket.filter_log_files(objects)
    valid, invalid = _parse_and_checkpoint(files)
    # At most one row for each of the table's 1,860 declared partitions.
    partition_stats = checkpoint(
        files.groupBy(*_PARTITION_COLUMNS).agg(
            count("*").alias("files_before"),
            ceil(F.sum(octet_length("body")) / file_bytes).alias("files_needed"),
        )
    )
    # All versions of a call go to the same file, ordered by each version's last occurrence.
    file_no = pmod(xxhash64(*CALL_KEY), least("files_before", "files_needed"))
    lines = (
        valid.join(broadcast(partition_stats), _PARTITION_COLUMNS)
        .withColumn("file_no", file_no)
        .repartition(*_PARTITION_COLUMNS, "file_no")
        .groupBy(*_PARTITION_COLUMNS, "file_no", *PUBLISHED_COLUMNS)
        .agg(F.max(bucket.line_sort_key()).alias("last_copy"))
        .sortWithinPartitions(*_PARTITION_COLUMNS, "last_copy")
        .select(*PUBLISHED_COLUMNS, *_PARTITION_COLUMNS)
    )
    with replacing(objects.sparkSession, target) as staging:
        date_partitioned_writer(lines, "json").save(f"{staging}/{bucket.LOGS_PREFIX}")
        invalid.write.parquet(f"{staging}/{BAD_LINES}")

    output_stats = (
        bucket.read_published(objects.sparkSession, target)
        .select(*_PARTITION_COLUMNS, "_metadata.file_path")
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            count("*").alias("lines_after"),
            count_distinct("file_path").alias("files_after"),
        )
    )
    return (
        partition_stats.drop("files_needed")
        .join(
            valid.groupBy(*_PARTITION_COLUMNS).agg(count("*").alias("good_lines")),
            _PARTITION_COLUMNS,
            "left",
        )
        .join(
            invalid.groupBy(*_PARTITION_COLUMNS).agg(count("*").alias("bad_lines")),
            _PARTITION_COLUMNS,
            "left",
        )
        .join(output_stats, _PARTITION_COLUMNS, "left")
        .fillna(0)
    )


def reparse(objects: DataFrame, target: str) -> DataFrame:
    """Copy a bucket's log, recomputing the columns in `REPARSE_SOURCE_COLUMNS` from raw text.

    A column is unchanged if its raw source is null. Writes a bucket at `target` as in `compact`.
    Returns each line's location, the reparsed columns, and the names of its `changed_columns`.
    """
    valid, invalid = _parse_and_checkpoint(bucket.filter_log_files(objects))
    # Log lines do not store the raw usage text, so the original token counts are preserved.
    passthrough_columns = {
        "before": struct(*PUBLISHED_COLUMNS),
        "place": bucket.line_sort_key(),
    }
    items = valid.repartitionByRange(*_PARTITION_COLUMNS, *CALL_KEY).withColumns(
        passthrough_columns
    )
    before = col("before")
    merged_columns = {name: before[name] for name in PUBLISHED_COLUMNS} | {
        name: when(before[raw_column].isNull(), before[name]).otherwise(col(name))
        for name, raw_column in REPARSE_SOURCE_COLUMNS.items()
    }
    changed_columns = [
        when(~before[n].eqNullSafe(col(n)), n) for n in sorted(REPARSE_SOURCE_COLUMNS)
    ]
    lines = checkpoint(
        items.drop(*REPARSE_SOURCE_COLUMNS)
        .withColumn("raw_usage", lit(""))
        .transform(
            normalize,
            "object_key",
            "line_no",
            *passthrough_columns,
            *_PARTITION_COLUMNS,
        )
        .withColumns(merged_columns)
        .withColumn("changed_columns", array_compact(array(*changed_columns)))
        .drop("before")
    )
    sorted_lines = lines.sortWithinPartitions(*_PARTITION_COLUMNS, "place").select(
        *PUBLISHED_COLUMNS, *_PARTITION_COLUMNS
    )
    with replacing(objects.sparkSession, target) as staging:
        bucket.append_lines(sorted_lines, staging, bucket.LOGS_PREFIX)
        invalid.write.parquet(f"{staging}/{BAD_LINES}")
    return lines.select(
        "object_key", "line_no", "id", *REPARSE_SOURCE_COLUMNS, "changed_columns"
    )


def _parse_and_checkpoint(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    return bucket.split_log_lines(checkpoint(bucket.parse_log_lines(files)))
