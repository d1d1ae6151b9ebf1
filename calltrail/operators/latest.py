"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit within each input partition before the shuffle, so a hot key
    contributes at most `limit` rows per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are identical."""
    return first_row_per_key(df, keys, col(keys[-1]))


def top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str, skip: int = 0
) -> DataFrame:
    """Return the first `limit` rows after offset `skip`, numbered from 1 in a leading `rank_col`.

    Each task keeps a heap of its top rows, so only the small final result is ranked.
    """
    top_df = df.orderBy(*order_by).offset(skip).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
