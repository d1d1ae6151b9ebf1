"""Join helpers for size-based broadcasting and skew handling."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from calltrail.operators.day_ranges import (
    RANGE_ID_COLUMN,
    VolumeStats,
    repartition_by_day_range,
)
from calltrail.sources.workspace import checkpoint

BROADCAST_BYTES = 32 << 20

# Hash table overhead per row.
_ENTRY_BYTES = 64

# Range partitions should be small enough to sort in memory and large enough to justify a task.
_MOST_RANGE_BYTES = 128 << 20
_MIN_RANGE_BYTES = 1 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for a join to a wide table, and hint a broadcast only if it is small.

    Spark only learns the size of a derived DataFrame after it has started shuffling both sides.
    Measuring first avoids shuffling the wide table. A larger DataFrame gets a sort-merge join,
    which can spill to disk and lets adaptive query execution (AQE) split skewed partitions.
    """
    checkpointed = checkpoint(df)
    return checkpointed.hint("broadcast" if can_broadcast(checkpointed) else "merge")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast. Triggers a scan of `df`."""
    return _estimate_dataframe_bytes(df) <= BROADCAST_BYTES


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return sum(map(_estimate_field_bytes, df.schema), lit(_ENTRY_BYTES))


def _estimate_dataframe_bytes(df: DataFrame) -> int:
    return df.select(F.sum(estimate_row_bytes(df))).first()[0] or 0


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size in bytes: a fixed-width slot plus any variable-length content."""
    if isinstance(field.dataType, StringType | BinaryType):
        content_bytes = octet_length(field.name)
    elif isinstance(field.dataType, ArrayType | MapType | StructType):
        content_bytes = octet_length(to_json(field.name))
    else:
        content_bytes = lit(0)
    return 8 + coalesce(content_bytes, lit(0))


def sort_and_tag_rows(
    df: DataFrame,
    tags: DataFrame,
    keys: Sequence[str],
    mark: str,
    volume: VolumeStats | None = None,
) -> DataFrame:
    """Sort `df` by `keys` and add the column named by `mark` from `tags`, or null if unmatched.

    A join followed by a sort would shuffle the wide rows twice. Instead, tags are unioned with the
    rows and range-partitioned in one shuffle, with the partition count based on the measured size.
    Key matching is null-safe, and the maximum tag is used if a key has several.

    Size estimation and range sampling each scan the input. Passing `volume` skips both scans, but
    requires keys that start with the date. Rows are then only sorted within each partition, and
    the output includes `RANGE_ID_COLUMN`.
    """
    combined = df.withColumn("_is_row", lit(True)).unionByName(
        tags.select(*keys, mark), allowMissingColumns=True
    )
    size_bytes = volume.size if volume else _estimate_dataframe_bytes(combined)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(size_bytes / _MOST_RANGE_BYTES),
        min(size_bytes // _MIN_RANGE_BYTES, parallelism),
        1,
    )
    if volume:
        partitioned = repartition_by_day_range(
            combined, volume.day_rows, keys, num_partitions
        )
        keys = [*keys, RANGE_ID_COLUMN]
    else:
        partitioned = combined.repartitionByRange(num_partitions, *keys)
    return (
        partitioned.withColumn(mark, F.max(mark).over(Window.partitionBy(*keys)))
        .filter("_is_row")
        .drop("_is_row")
    )


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to one that is aggregated by the join keys.

    AQE only splits a skewed partition if both sides come directly from a shuffle. The aggregate is
    already partitioned by its keys, so it needs a rebalance hint to be shuffled again.
    """
    return df.join(aggregated_df.hint("rebalance"), list(keys), how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without moving a group into one task, as a window would."""
    return join_aggregated(df, df.groupBy(*keys).agg(*aggregates), keys)
