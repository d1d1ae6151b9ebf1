"""Tests for generic operators against brute-force results, with hot keys spanning many partitions."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from calltrail.operators.graph import connected_components, find_nearest_sources
from calltrail.operators.intervals import (
    span_merge_aggregates,
    aggregate_bursts,
    sessionize,
    peak_load,
)
from calltrail.operators.joins import broadcast_if_small
from calltrail.operators.ordered import (
    with_global_row_number,
    with_running_totals_and_lags,
)
from calltrail.operators.spacing import count_throttled_events
from tests.support import NOON, assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("scattered")

EVENT_SCHEMA = "key string, n long, at timestamp_ntz, amount long"


def generate_events(count, duration_seconds, keys=("hot",) * 6 + ("a", "b", "")):
    """Generate time-ordered events at multiples of 10 seconds to produce many timestamp ties."""
    rng = Random(count)
    offsets = sorted(rng.randrange(0, duration_seconds, 10) for _ in range(count))
    return [
        {
            "key": rng.choice(keys),
            "n": n,
            "at": NOON + timedelta(seconds=offset),
            "amount": rng.randint(-3, 9),
        }
        for n, offset in enumerate(offsets)
    ]


def create_shuffled_events_df(spark, events):
    return spark.createDataFrame(Random(0).sample(events, len(events)), EVENT_SCHEMA)


def group_by_key(events):
    groups = defaultdict(list)
    for event in events:
        groups[event["key"]].append(event)
    return groups.items()


def test_running_totals_and_lags_cross_range_partitions(spark):
    events = generate_events(
        600, 300, keys=("hot",) * 9 + (None,) * 5 + tuple("abcdef")
    )
    expected = []
    for _, group in group_by_key(events):
        for index, event in enumerate(group):
            total = sum(e["amount"] for e in group[: index + 1])
            previous = {"n": group[index - 1]["n"]} if index else None
            expected.append(event | {"total": total, "previous": previous})
    result_df = with_running_totals_and_lags(
        create_shuffled_events_df(spark, events),
        ["key"],
        ["at", "n"],
        totals={"total": col("amount")},
        previous=["n"],
    )
    assert_same_rows(result_df, expected)


def test_running_totals_distribute_hot_key_with_identical_timestamps(spark):
    events_df = create_shuffled_events_df(spark, generate_events(800, 1, keys=("hot",)))
    result_df = with_running_totals_and_lags(
        events_df, ["key"], ["at", "n"], totals={"place": lit(1)}
    )
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.place == row.n + 1 for row in rows)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_rows_are_numbered_across_partitions(spark):
    events = generate_events(500, 100)
    numbered_df = with_global_row_number(
        create_shuffled_events_df(spark, events), [desc("at"), desc("n")], "place"
    )
    assert_same_rows(
        numbered_df, [event | {"place": 500 - event["n"]} for event in events]
    )


def test_peak_load(spark):
    def get_duration(event):
        return timedelta(seconds=10 + event["n"] % 40 * 10)

    events = generate_events(300, 3000)
    expected = []
    for key, group in group_by_key(events):
        load_by_time = {
            ts: sum(
                e["amount"] for e in group if e["at"] <= ts < e["at"] + get_duration(e)
            )
            for ts in (event["at"] for event in group)
        }
        peak_at = max(load_by_time, key=load_by_time.get)
        peak = {"top": load_by_time[peak_at], "top_at": peak_at}
        expected.append({"key": key, "spans": len(group)} | peak)
    end = col("at") + lit(timedelta(seconds=10)) * (col("n") % 40 + 1)
    peaks_df = peak_load(
        create_shuffled_events_df(spark, events),
        ["key"],
        col("at"),
        end,
        {"top": col("amount")},
    )
    assert_same_rows(peaks_df, expected)


def test_sessionize_splits_only_when_inactivity_exceeds_gap(spark):
    gap = timedelta(seconds=30)
    events = generate_events(300, 4000)
    expected = []
    for key, group in group_by_key(events):
        for previous, event in pairwise([None, *group]):
            if previous is None or event["at"] - previous["at"] > gap:
                expected.append({"key": key, "first_at": event["at"], "events": 0})
            expected[-1].update(last_at=event["at"], events=expected[-1]["events"] + 1)
    bursts_df = aggregate_bursts(
        create_shuffled_events_df(spark, events), ["key"], "at", gap
    )
    session_groups = sessionize(bursts_df, ["key"], gap).groupBy("key", "stretch_no")
    assert_same_rows(
        session_groups.agg(*span_merge_aggregates()).drop("stretch_no"), expected
    )


@pytest.mark.parametrize("fold_limit", [0, 150, 1000])
def test_throttled_event_counts_are_independent_of_fold_limit(spark, fold_limit):
    gap = timedelta(seconds=50)
    events = generate_events(500, 3000)
    expected = []
    for key, group in group_by_key(events):
        selected = group[:1]
        for event in group:
            if event["at"] - selected[-1]["at"] > gap:
                selected.append(event)
        weight = sum(e["amount"] for e in selected)
        expected.append({"key": key, "picks": len(selected), "picked_weight": weight})
    counts_df = count_throttled_events(
        create_shuffled_events_df(spark, events),
        ["key"],
        at="at",
        tiebreak="n",
        weight="amount",
        gap=gap,
        fold_limit=fold_limit,
    )
    assert_same_rows(counts_df, expected)


def generate_edges(chain_length):
    """Generate bipartite edges for a shuffled chain, a star and a sparse random graph."""
    rng = Random(chain_length)
    chain = rng.sample(range(1000, 1000 + chain_length), chain_length)
    edges = {
        (node, via) for via, pair in enumerate(pairwise(chain), 1000) for node in pair
    }
    edges |= {(node, -1) for node in range(500, 700)}
    return sorted(
        edges | {(rng.randrange(150), rng.randrange(150)) for _ in range(110)}
    )


def compute_distances(edges, source):
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        vias = {via for node, via in edges if node in frontier}
        frontier, hops = {
            node for node, via in edges if via in vias
        } - distances.keys(), hops + 1
    return distances


def test_connected_components_handles_long_chains(spark):
    edges = generate_edges(chain_length=300)
    roots = {}
    for node, _ in edges:
        if node not in roots:
            roots |= dict.fromkeys(compute_distances(edges, node), node)
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, via long")
    )
    assert_same_rows(
        components_df, [{"node": node, "root": root} for node, root in roots.items()]
    )


def test_find_nearest_sources(spark):
    edges = generate_edges(chain_length=12)
    sources = [1003, 1007, 600, 601, *range(0, 150, 9)]
    candidates = [
        (hops, src, node)
        for src in sources
        for node, hops in compute_distances(edges, src).items()
    ]
    expected = {}
    for hops, source, node in sorted(candidates):
        expected.setdefault(node, {"node": node, "origin": source, "hops": hops})
    nearest_df = find_nearest_sources(
        spark.createDataFrame(edges, "node long, via long"),
        spark.createDataFrame([(source,) for source in sources], "node long"),
    )
    assert_same_rows(nearest_df, expected.values())


def test_find_nearest_sources_handles_long_chains(spark):
    chain_df = spark.range(80).selectExpr("(id + 1) div 2 AS node", "id div 2 AS via")
    nearest_df = find_nearest_sources(chain_df, spark.range(1).toDF("node"))
    assert_same_rows(
        nearest_df, [{"node": n, "origin": 0, "hops": n} for n in range(41)]
    )


@pytest.mark.parametrize(
    "max_bytes, strategy", [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcasts_only_below_size_threshold(
    spark, capsys, monkeypatch, max_bytes, strategy
):
    monkeypatch.setattr("calltrail.operators.joins.BROADCAST_BYTES", max_bytes)
    joined_df = spark.range(1000).join(broadcast_if_small(spark.range(50)), "id")
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert len(collect_rows(joined_df)) == 50
