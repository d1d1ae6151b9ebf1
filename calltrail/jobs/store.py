"""Maintain a replica of the key-value store: CDC merge, point-in-time restore and TTL expiry."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, floor, lit, max_by, when

from calltrail.functions.common import null_to_false
from calltrail.functions.times import epoch_micros, timestamp_literal
from calltrail.operators.latest import first_row_per_key
from calltrail.records.normalize import WRITE_EVENTS, has_key, image_columns
from calltrail.schema import CALL_KEY, STORE_SCHEMA
from calltrail.sources.tables import write_table

REMOVE_EVENT = "REMOVE"


def item_states(changes_df: DataFrame) -> DataFrame:
    """Return the item state produced by each valid change event.

    Rows have the store's columns plus `last_seq` and `removed`. Items are identified by the
    event's keys, since a delete has no image. Events with no keys or an unknown type are dropped.
    """
    ttl = col("new_image.ttl.N")
    state_columns = image_columns() | {
        "id": col("item_keys.id.S"),
        "start_time": col("item_keys.startTime.S"),
        "ttl": when(ttl.rlike(r"\A[+-]?[0-9]+\z"), ttl.try_cast("bigint")),
        "last_seq": col("seq"),
        "removed": col("event_name") == REMOVE_EVENT,
    }
    return (
        changes_df.filter(col("event_name").isin(*WRITE_EVENTS, REMOVE_EVENT))
        .select(*[column.alias(name) for name, column in state_columns.items()])
        .filter(has_key())
    )


def apply_changes(store_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the store, adding `last_seq` (null for untouched items).

    The event with the highest `seq` is used for each key, so the merge is idempotent and is
    unaffected by duplicate or out-of-order events.
    """
    states_df = store_df.withColumn("removed", lit(False)).unionByName(
        item_states(changes_df), allowMissingColumns=True
    )
    latest_df = first_row_per_key(states_df, CALL_KEY, desc_nulls_last("last_seq"))
    return latest_df.filter(~col("removed")).select(*STORE_SCHEMA.names, "last_seq")


def merge_changes(store_df: DataFrame, changes_df: DataFrame, target: str) -> DataFrame:
    """Apply the changes to the store, write the result as a new table and return that table."""
    return write_table(apply_changes(store_df, changes_df), target)


def restore(
    store_df: DataFrame, changes_df: DataFrame, as_of: datetime, target: str
) -> DataFrame:
    """Write a snapshot of the store at `as_of` as a new table.

    Returns its items with their subsequent status in `fate`: 'removed', 'rewritten' or 'unchanged'.
    """
    is_applied = col("changed_at") <= timestamp_literal(as_of)
    restored_df = merge_changes(store_df, changes_df.filter(is_applied), target)
    status = when(max_by("removed", "last_seq"), "removed").otherwise("rewritten")
    status_df = (
        item_states(changes_df.filter(~is_applied))
        .groupBy(*CALL_KEY)
        .agg(status.alias("fate"))
    )
    return restored_df.join(status_df, list(CALL_KEY), "left").fillna(
        "unchanged", ["fate"]
    )


def is_expired(now: datetime) -> Column:
    """Check whether `ttl`, always read as Unix seconds, has passed. A null TTL never expires."""
    return null_to_false(
        col("ttl") <= floor(epoch_micros(timestamp_literal(now)) / 1e6)
    )


def expire(store_df: DataFrame, now: datetime, target: str) -> DataFrame:
    """Write items unexpired at `now` as a new table; return all items with an `expired` flag."""
    store_df.filter(~is_expired(now)).write.parquet(target)
    return store_df.withColumn("expired", is_expired(now))
