"""Peak load and sessionization over time intervals.

Both operators pre-aggregate to one row per key and time bucket, so the size of each per-key window
depends on the time range covered rather than on the number of events.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from calltrail.functions.common import null_to_false
from calltrail.functions.times import floor_time

_SWEEP_BUCKET_DURATION = timedelta(minutes=1)


def peak_load(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Compute the peak total weight of concurrent intervals, evaluated at each interval start.

    Intervals are half-open, [`start`, `end`), and `end` must be after `start`. Returns one row per
    key, with the interval count in `spans` and, for each weight, `<name>` and `<name>_at`: the
    peak and the earliest time it is reached.
    """

    def build_delta(timestamp: Column, sign: int) -> Column:
        changes = [
            (weight.cast("bigint") * sign).alias(name)
            for name, weight in weights.items()
        ]
        return struct(timestamp.alias("at"), lit(max(sign, 0)).alias("spans"), *changes)

    def aggregate_peak(name: str, load: Column, timestamp: Column) -> list[Column]:
        earliest_peak = F.min(
            when(load.isNotNull(), struct(-load, timestamp.alias("at")))
        )
        return [F.max(load).alias(name), earliest_peak["at"].alias(f"{name}_at")]

    deltas = (
        intervals.select(
            *keys, inline(array(build_delta(start, 1), build_delta(end, -1)))
        )
        .groupBy(*keys, "at")
        .agg(*[F.sum(name).alias(name) for name in ("spans", *weights)])
        .withColumn("slot", floor_time("at", _SWEEP_BUCKET_DURATION))
    )

    # Compute running totals within each bucket, starting from zero.
    bucket_window = Window.partitionBy("slot", *keys).orderBy("at")
    bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_start = col("spans") > 0
    running_totals = {
        f"{name}_level": when(is_start, F.sum(name).over(bucket_window))
        for name in weights
    }
    buckets = (
        deltas.withColumns(running_totals)
        .groupBy("slot", *keys)
        .agg(
            F.sum("spans").alias("spans"),
            *[F.sum(name).alias(f"{name}_net") for name in weights],
            *[
                agg
                for n in weights
                for agg in aggregate_peak(n, col(f"{n}_level"), col("at"))
            ],
        )
    )

    # Add the load carried over from earlier buckets to each bucket's peak.
    prior_buckets = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = {
        n: coalesce(F.sum(f"{n}_net").over(prior_buckets), lit(0)) for n in weights
    }
    return (
        buckets.withColumns({name: col(name) + carryover[name] for name in weights})
        .groupBy(*keys)
        .agg(
            F.sum("spans").alias("spans"),
            *[
                agg
                for n in weights
                for agg in aggregate_peak(n, col(n), col(f"{n}_at"))
            ],
        )
    )


def aggregate_bursts(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events to `first_at`, `last_at` and `events` per key and `slot` of length `gap`.

    Events in the same bucket are less than `gap` apart, so they always belong to the same session.
    """
    return events.groupBy(*keys, floor_time(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        count("*").alias("events"),
    )


def span_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several bursts or sessions into one."""
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("events").alias("events"),
    ]


def sessionize(bursts: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Add `stretch_no`, a per-key session number that increments when inactivity exceeds `gap`.

    Bursts may overlap or be nested, so the input can include previously computed sessions.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = ~null_to_false(col("first_at") <= prev_max_end + lit(gap))
    return bursts.withColumn("stretch_no", is_new_session.cast("int")).withColumn(
        "stretch_no", F.sum("stretch_no").over(window)
    )
