"""Detect potentially shared or leaked API keys from their IP addresses and shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from calltrail.functions.common import with_pushdown_barrier
from calltrail.operators.graph import connected_components, find_nearest_sources
from calltrail.operators.joins import join_aggregated
from calltrail.operators.ordered import with_running_totals_and_lags
from calltrail.records.calls import (
    count_distinct_non_empty,
    get_timed_calls,
    with_caller,
)
from calltrail.sources.workspace import checkpoint


def address_history(logs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each key's source IP addresses, numbered in order of first use."""
    ip_usage = (
        get_timed_calls(with_caller(logs))
        .filter(col("key_alias").isNotNull() & (col("source_ip") != ""))
        .groupBy("key_alias", "source_ip")
        .agg(
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            count("*").alias("calls"),
            count_distinct_non_empty("device_id").alias("devices"),
        )
    )
    known_keys = keys.select("key_alias", lit(True).alias("known_key"))
    order_by = ["first_at", "source_ip"]
    return (
        with_running_totals_and_lags(
            ip_usage, ["key_alias"], order_by, totals={"address_no": lit(1)}
        )
        .select(
            "key_alias",
            "source_ip",
            "address_no",
            "first_at",
            "last_at",
            "calls",
            "devices",
        )
        .join(known_keys, "key_alias", "left")
        .fillna(False, ["known_key"])
    )


def _device_links(logs: DataFrame) -> DataFrame:
    """Return the distinct edges between keys (`node`) and devices (`via`) in all call versions."""
    device_logs = with_caller(logs.filter(col("device_id") != ""))
    edges = with_pushdown_barrier(
        device_logs, "node", col("key_alias")
    ).withColumnRenamed("device_id", "via")
    return checkpoint(edges.select("node", "via").dropna().distinct())


def group_linked_keys(logs: DataFrame) -> DataFrame:
    """Group keys into connected components linked by shared devices."""
    edges = _device_links(logs)
    components = checkpoint(connected_components(edges))
    # A device belongs to exactly one component, so it can be counted under any one of its keys.
    device_counts = (
        edges.groupBy("via").agg(F.min("node").alias("node")).groupBy("node").count()
    )
    component_sizes = (
        components.join(device_counts, "node", "left")
        .groupBy("root")
        .agg(count("*").alias("group_keys"), F.sum("count").alias("group_devices"))
    )
    column_renames = {"node": "key_alias", "root": "group_key"}
    key_groups = join_aggregated(
        components, component_sizes, ["root"]
    ).withColumnsRenamed(column_renames)
    return key_groups.select("key_alias", "group_key", "group_keys", "group_devices")


def find_exposed_keys(logs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return active keys linked by shared devices to a revoked or unknown key, with hop counts."""
    edges = _device_links(logs)
    active_keys = keys.select(col("key_alias").alias("node"), "team_id")
    suspect_keys = (
        edges.select("node").distinct().join(active_keys, "node", "left_anti")
    )
    return (
        find_nearest_sources(edges, suspect_keys)
        .filter(col("hops") > 0)
        .join(active_keys, "node")
        .withColumnsRenamed({"node": "key_alias", "origin": "suspect_key"})
        .select("key_alias", "team_id", "hops", "suspect_key")
    )
