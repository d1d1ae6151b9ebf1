"""Skew-resistant running totals, lags and row numbers.

A regular window sorts all rows of a key in a single task. These operators range-partition the
rows by key and sort order into evenly sized partitions, so a hot key spans many of them. Each
partition is processed independently, then adjusted by the carryover from preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from calltrail.functions.common import all_of
from calltrail.session import shuffle_partitions
from calltrail.sources.workspace import checkpoint

_RANGE_COLUMN = "_range"
_KEY_HASH_COLUMN = "_key_hash"


def with_running_totals_and_lags(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add running totals and lagged values per key, sorted ascending by `order_by`.

    `order_by` must have no ties within a key. Each entry of `totals` adds a column with the
    running sum of a non-null expression, including the current row. If `previous` lists columns,
    a struct column `previous` holds their values from the preceding row; it is null in a key's
    first row. Pass only the required columns, as the DataFrame is checkpointed.
    """
    totals = totals or {}
    # Range bounds are sampled, so checkpoint to give all consumers the same partitioning.
    partitioned_df = checkpoint(
        df.withColumn(_KEY_HASH_COLUMN, xxhash64(*keys))
        .repartitionByRange(_KEY_HASH_COLUMN, *keys, *order_by)
        .withColumn(_RANGE_COLUMN, spark_partition_id())
    )
    range_keys = [_RANGE_COLUMN, *keys]
    # Safe to broadcast: at most two rows per range, regardless of data size.
    carryover_df = broadcast(
        _compute_range_carryover(partitioned_df, keys, order_by, totals, previous)
    )
    carryover = col("_carry")
    # Use one task per range; hash partitioning could colocate several ranges of a hot key.
    joined_df = partitioned_df.repartitionById(
        shuffle_partitions(df.sparkSession), _RANGE_COLUMN
    ).join(
        carryover_df,
        all_of(col(name).eqNullSafe(carryover[name]) for name in range_keys),
        "left",
    )

    local_window = Window.partitionBy(_KEY_HASH_COLUMN, *range_keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = [
        (F.sum(expr).over(running_window) + coalesce(carryover[name], lit(0))).alias(
            name
        )
        for name, expr in totals.items()
    ]
    if previous:
        local_lag = lag(struct(*previous)).over(local_window)
        new_cols.append(coalesce(local_lag, carryover["previous"]).alias("previous"))
    return joined_df.select(*df.columns, *new_cols)


def _compute_range_carryover(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    previous: Sequence[str],
) -> DataFrame:
    """Compute the carryover for each range's boundary keys, as only those can span ranges."""
    boundaries_df = partitioned_df.groupBy(_RANGE_COLUMN).agg(
        explode(array(F.min(_KEY_HASH_COLUMN), F.max(_KEY_HASH_COLUMN))).alias(
            _KEY_HASH_COLUMN
        )
    )
    key_window = Window.partitionBy(*keys).orderBy(_RANGE_COLUMN)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    agg_exprs = [F.sum(expr).alias(name) for name, expr in totals.items()]
    carryover_cols = [F.sum(name).over(preceding_window).alias(name) for name in totals]
    if previous:
        agg_exprs.append(max_by(struct(*previous), struct(*order_by)).alias("previous"))
        carryover_cols.append(lag("previous").over(key_window).alias("previous"))
    return (
        partitioned_df.join(
            broadcast(boundaries_df), [_RANGE_COLUMN, _KEY_HASH_COLUMN], "left_semi"
        )
        .groupBy(_RANGE_COLUMN, *keys)
        .agg(*agg_exprs)
        .select(struct(_RANGE_COLUMN, *keys, *carryover_cols).alias("_carry"))
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number across the whole DataFrame, using a single shuffle."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _RANGE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    # One row per range. IDs are consecutive within a range, so each needs only one offset.
    cumulative_count = F.sum(count("*")).over(Window.orderBy(_RANGE_COLUMN))
    offsets_df = partitioned_df.groupBy(_RANGE_COLUMN).agg(
        (cumulative_count - F.max(output_col)).alias("_shift")
    )
    return partitioned_df.join(broadcast(offsets_df), _RANGE_COLUMN).select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )
