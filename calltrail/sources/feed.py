"""Batch and streaming readers for the store's change feed. Both produce the same rows.

Three landing formats are supported:

* `parquet` and `json`: one change record per row or line, in `CHANGE_SCHEMA`.
* `deliveries`: one JSON line per batch, in the DynamoDB Streams `{"Records": [...]}` format.
  Its sequence numbers exceed 64 bits, so `seq` is a zero-padded string.

Malformed JSON lines are not dropped. Each becomes a placeholder row with a null `seq`, the file's
modification time, and an `event_name` of `UNREADABLE_LINE_PREFIX` followed by the file name.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    posexplode_outer,
    size,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from calltrail.functions.common import is_blank, with_pushdown_barrier
from calltrail.functions.json_values import parse_json
from calltrail.functions.sequence import SEQUENCE_DIGITS, pad_sequence
from calltrail.functions.times import from_epoch_micros
from calltrail.schema import CHANGE_SCHEMA, DELIVERY_SCHEMA, UNREADABLE_LINE_PREFIX
from calltrail.sources.files import FileSystemClient

FEED_FORMATS = ("parquet", "json", "deliveries")
BYTES_PER_BATCH = 1 << 30


def read_changes(
    spark: SparkSession, path: str, feed_format: str = "parquet"
) -> DataFrame:
    """Read all change records at `path` as a batch."""
    return _load_feed(spark.read, path, feed_format)


def stream_changes(
    spark: SparkSession,
    path: str,
    feed_format: str = "parquet",
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream change records from `path`. See `file_stream_reader` for micro-batch sizing."""
    reader = file_stream_reader(spark, files_per_batch, bytes_per_batch)
    return _load_feed(reader, to_stream_path(spark, path), feed_format)


def file_stream_reader(
    spark: SparkSession,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataStreamReader:
    """Create a stream reader that processes the oldest files first.

    Micro-batches are limited by `files_per_batch` if set, otherwise by `bytes_per_batch`. Each
    includes at least one file, regardless of its size.
    """
    reader = spark.readStream.option("latestFirst", False)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", bytes_per_batch)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    return (
        re.sub(r"[^/]+$", r"{\g<0>}", path)
        if FileSystemClient(spark, path).is_file(path)
        else path
    )


def _load_feed(
    reader: DataFrameReader | DataStreamReader, path: str, feed_format: str
) -> DataFrame:
    if feed_format not in FEED_FORMATS:
        raise ValueError(
            f"Unknown feed format {feed_format!r}; choose from {FEED_FORMATS}"
        )
    if feed_format == "parquet":
        return reader.schema(CHANGE_SCHEMA).parquet(path)
    if feed_format == "json":
        return _to_change_rows(
            _parse_json_lines(reader.text(path), CHANGE_SCHEMA), col("parsed")
        )
    return _explode_deliveries(_parse_json_lines(reader.text(path), DELIVERY_SCHEMA))


def _parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    lines_with_metadata = lines.filter(~is_blank("value")).select(
        "value",
        "_metadata.file_name",
        unix_micros("_metadata.file_modification_time").alias("landed_micros"),
    )
    return with_pushdown_barrier(
        lines_with_metadata, "parsed", parse_json("value", schema)
    )


def _explode_deliveries(deliveries: DataFrame) -> DataFrame:
    records = col("parsed.Records")
    # `posexplode_outer` preserves a row for each line whose records array is null.
    records_df = deliveries.filter(records.isNull() | (size(records) > 0)).select(
        "file_name",
        "landed_micros",
        xxhash64("parsed.Records.dynamodb.SequenceNumber").alias("batch_id"),
        records.alias("records"),
    )
    records_df = records_df.select(
        "*", posexplode_outer("records").alias("place", "record")
    )
    stream_record = col("record.dynamodb")
    seq = stream_record["SequenceNumber"]
    is_valid_seq = seq.rlike(rf"\A[0-9]{{1,{SEQUENCE_DIGITS}}}\z")
    event_time_micros = (stream_record["ApproximateCreationDateTime"] * 1e6).try_cast(
        "bigint"
    )
    change = struct(
        when(is_valid_seq, pad_sequence(seq)).alias("seq"),
        "batch_id",
        from_epoch_micros(coalesce(event_time_micros, "landed_micros")).alias(
            "changed_at"
        ),
        col("record.eventName").alias("event_name"),
        stream_record["Keys"].alias("item_keys"),
        stream_record["NewImage"].alias("new_image"),
    )
    return _to_change_rows(records_df, when(col("place").isNotNull(), change))


def _to_change_rows(df: DataFrame, change: Column) -> DataFrame:
    """Flatten the `change` struct, emitting a malformed-line placeholder where it is null."""
    placeholders = {
        "event_name": concat(lit(UNREADABLE_LINE_PREFIX), "file_name"),
        "changed_at": from_epoch_micros(col("landed_micros")),
    }
    is_unreadable = col("change").isNull()
    return df.withColumn("change", change).select(
        *[
            when(is_unreadable, placeholders.get(name))
            .otherwise(col("change")[name])
            .alias(name)
            for name in CHANGE_SCHEMA.names
        ]
    )
