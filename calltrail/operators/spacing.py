"""Event throttling: select events separated by a minimum gap, like misses in a TTL cache.

Each selection depends on the previous one, so a window frame cannot express it. Events are
counted per key, and small keys are folded as a single array. For large keys, each event is linked
to the event that would be selected next, and the chain from the first event is traversed by
pointer jumping, in about log2(time span / gap) join iterations.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from calltrail.functions.times import epoch_micros, timedelta_to_micros
from calltrail.operators.joins import broadcast_if_small
from calltrail.operators.ordered import with_running_totals_and_lags
from calltrail.sources.workspace import ScratchSpace

MAX_FOLD_EVENTS = 50_000


def count_throttled_events(
    events_df: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    tiebreak: str,
    weight: str,
    gap: timedelta,
    fold_limit: int = MAX_FOLD_EVENTS,
) -> DataFrame:
    """Count each key's first event and each next event more than `gap` after the last selected.

    Returns one row per key with the selected events' count (`picks`) and summed `picked_weight`.
    `events_df` is read several times, so it should be cheap to compute or checkpointed.
    """
    timed_df = events_df.select(
        *keys,
        epoch_micros(at).alias("micros"),
        col(tiebreak).alias("tiebreak"),
        col(weight).cast("bigint").alias("weight"),
    )
    hot_keys_df = broadcast_if_small(
        timed_df.groupBy(*keys).count().filter(col("count") > fold_limit)
    )
    folded_df = _count_by_fold(
        timed_df.join(hot_keys_df, list(keys), "left_anti"),
        keys,
        timedelta_to_micros(gap),
    )
    if hot_keys_df.isEmpty():
        return folded_df
    links_df = _build_successor_links(
        timed_df.join(hot_keys_df, list(keys), "left_semi"),
        keys,
        timedelta_to_micros(gap),
    )
    with ScratchSpace(events_df.sparkSession) as scratch:
        return folded_df.unionByName(_count_by_pointer_jumping(links_df, keys, scratch))


def _count_by_fold(events_df: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    def build_state(
        last_micros: Column, selected_count: Column, selected_weight: Column
    ) -> Column:
        fields = {
            "last": last_micros,
            "picks": selected_count,
            "picked_weight": selected_weight,
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in fields.items()]
        )

    def update_state(acc: Column, event: Column) -> Column:
        return when(event["micros"] - acc["last"] <= gap, acc).otherwise(
            build_state(
                event["micros"],
                acc["picks"] + 1,
                acc["picked_weight"] + event["weight"],
            )
        )

    sorted_events = sort_array(collect_list(struct("micros", "tiebreak", "weight")))
    final_state = aggregate(
        sorted_events, build_state(lit(None), lit(0), lit(0)), update_state
    )
    return (
        events_df.groupBy(*keys)
        .agg(final_state.alias("outcome"))
        .select(*keys, "outcome.picks", "outcome.picked_weight")
    )


def _build_successor_links(
    events_df: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Rank a key's distinct timestamps (`place`) and link each to the first past its gap (`next`).

    A marker for the end of each gap is sorted with the timestamps. The running count of
    timestamps at that marker is the rank of the last timestamp within the gap.
    """
    is_gap_end = col("ends_gap")
    markers_df = (
        events_df.groupBy(*keys, "micros")
        .agg(min_by("weight", "tiebreak").alias("picked_weight"))
        .withColumn("ends_gap", explode(lit([False, True])))
        .withColumn("position", col("micros") + when(is_gap_end, gap).otherwise(0))
    )
    running_counts_df = with_running_totals_and_lags(
        markers_df,
        keys,
        ["position", "ends_gap"],
        totals={"instants": (~is_gap_end).cast("int")},
    )
    return (
        running_counts_df.groupBy(*keys, "micros", "picked_weight")
        .agg(F.min("instants").alias("place"), (F.max("instants") + 1).alias("next"))
        .select(
            *keys,
            "place",
            "next",
            lit(1).cast("bigint").alias("picks"),
            "picked_weight",
        )
    )


def _count_by_pointer_jumping(
    links_df: DataFrame, keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Sum counts and weights by pointer jumping until each key's first link spans its chain.

    Except for the first, nodes with no incoming link are unreachable and pruned each iteration.
    """
    is_first = col("place") == 1
    sum_cols = ("picks", "picked_weight")
    for iteration in count(1):
        links_df = scratch.loop_pass(links_df, iteration)
        if links_df.filter(is_first & col("next").isNotNull()).isEmpty():
            break
        targets_df = links_df.select(*keys, col("next").alias("place"))
        active_nodes_df = targets_df.unionByName(
            links_df.filter(is_first).select(*keys, "place")
        ).distinct()
        successors_df = links_df.select(
            *keys, col("place").alias("next"), struct("next", *sum_cols).alias("onward")
        )
        merged_sums = [
            (col(c) + coalesce(f"onward.{c}", lit(0))).alias(c) for c in sum_cols
        ]
        links_df = (
            links_df.join(active_nodes_df, [*keys, "place"], "left_semi")
            .join(successors_df, [*keys, "next"], "left")
            .select(*keys, "place", "onward.next", *merged_sums)
        )
    return links_df.filter(is_first).select(*keys, *sum_cols)
