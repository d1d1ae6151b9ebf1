"""Reports on how requested model names resolve through aliases to backend routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    size,
    split,
    try_divide,
    when,
)

from calltrail.functions.display import is_failure
from calltrail.operators.latest import first_row_per_key
from calltrail.records.calls import get_latest_calls, with_caller
from calltrail.schema import CALL_KEY

_BACKEND_KEY = ["served_name", "model"]


def with_served_name(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `served_name` and `is_alias`. Aliases override catalogue names and are not recursive."""
    alias_lookup = aliases.select(col("alias_name").alias("called_name"), "model_name")
    return (
        df.join(alias_lookup, "called_name", "left")
        .withColumn("served_name", coalesce("model_name", "called_name"))
        .withColumn("is_alias", col("model_name").isNotNull())
        .drop("model_name")
    )


def with_route_count(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add `route_count`, the number of catalogue routes for each row's `served_name`."""
    counts = (
        split_routes(routes).groupBy("served_name").agg(count("*").alias("route_count"))
    )
    return df.join(counts, "served_name", "left").fillna(0, ["route_count"])


def split_routes(routes: DataFrame) -> DataFrame:
    """Split each route's `provider/backend` value so routes can be joined to calls on `model`."""
    parts = split("model", "/", 2)
    return routes.select(
        "route_id",
        col("model_name").alias("served_name"),
        when(size(parts) == 2, parts[0]).alias("provider"),
        element_at(parts, -1).alias("model"),
        coalesce("weight", lit(1.0)).alias("weight"),
    )


def resolve_called_names(
    logs: DataFrame, aliases: DataFrame, routes: DataFrame
) -> DataFrame:
    """Resolve each requested model name and report its route, call and token counts."""
    usage = (
        get_latest_calls(with_caller(logs))
        .filter(col("called_name").isNotNull())
        .groupBy("called_name")
        .agg(count("*").alias("calls"), F.sum("total_tokens").alias("total_tokens"))
    )
    return with_route_count(with_served_name(usage, aliases), routes).select(
        "called_name", "served_name", "is_alias", "route_count", "calls", "total_tokens"
    )


def match_call_routes(
    logs: DataFrame, aliases: DataFrame, routes: DataFrame
) -> DataFrame:
    """Left-join each call to the first route matching its served name and backend."""
    first_routes = first_row_per_key(
        split_routes(routes), _BACKEND_KEY, asc("route_id")
    )
    return (
        with_served_name(get_latest_calls(with_caller(logs)), aliases)
        .join(first_routes, _BACKEND_KEY, "left")
        .select(*CALL_KEY, "served_name", "route_id", "provider")
    )


def _backend_traffic(logs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count calls and failures per served name and backend, aggregating before the alias join."""
    call_counts = (
        get_latest_calls(with_caller(logs))
        .groupBy("called_name", "model")
        .agg(
            count("*").alias("calls"),
            count_if(is_failure("finish_reason")).alias("failures"),
        )
    )
    return (
        with_served_name(call_counts, aliases)
        .groupBy(*_BACKEND_KEY)
        .agg(F.sum("calls").alias("calls"), F.sum("failures").alias("failures"))
    )


def traffic_share(logs: DataFrame, aliases: DataFrame, routes: DataFrame) -> DataFrame:
    """Compare each backend's share of calls with its share of route weight, per served name."""
    name_window = Window.partitionBy("served_name")
    return (
        split_routes(routes)
        .groupBy(*_BACKEND_KEY)
        .agg(F.sum("weight").alias("weight"))
        .join(_backend_traffic(logs, aliases), _BACKEND_KEY, "left")
        .fillna(0, ["calls"])
        .select(
            col("served_name").alias("model_name"),
            col("model").alias("backend"),
            "calls",
            try_divide("weight", F.sum("weight").over(name_window)).alias(
                "expected_share"
            ),
            try_divide("calls", F.sum("calls").over(name_window)).alias("actual_share"),
        )
    )


def fallback_traffic(
    logs: DataFrame, aliases: DataFrame, routes: DataFrame
) -> DataFrame:
    """Report traffic for catalogue models served by a backend outside their own routes.

    `fallback_name` is the lexicographically first model name with a route to that backend, or
    null if there is none. Calls with no logged backend are excluded.
    """
    catalogue = split_routes(routes)
    fallback_names = catalogue.groupBy("model").agg(
        F.min("served_name").alias("fallback_name")
    )
    return (
        _unmatched_backend_traffic(logs, aliases, catalogue)
        .join(fallback_names, "model", "left")
        .withColumnsRenamed({"served_name": "model_name", "model": "backend"})
        .select("model_name", "backend", "fallback_name", "calls", "failures")
    )


def classify_fallbacks(
    logs: DataFrame, aliases: DataFrame, routes: DataFrame, fallback_config: DataFrame
) -> DataFrame:
    """Classify the traffic reported by `fallback_traffic` against the configured fallback lists.

    `verdict` is 'configured' if the backend belongs to a model in the served name's fallback list;
    `fallback_name` and `place` then identify the first matching entry. Otherwise it is 'stray' if
    the backend belongs to another model, or 'unknown_backend' if it is not in the catalogue.
    Fallback entries may be aliases.
    """
    catalogue = split_routes(routes)
    entries = fallback_config.select(
        col("model_name").alias("failing"),
        col("fallback_name").alias("called_name"),
        "place",
    )
    fallback_routes = with_served_name(entries, aliases).join(catalogue, "served_name")
    allowed_backends = first_row_per_key(
        fallback_routes, ["failing", "model"], asc("place")
    ).select(
        col("failing").alias("served_name"),
        "model",
        col("called_name").alias("fallback_name"),
        "place",
    )
    known_backends = catalogue.select("model", lit(True).alias("is_known")).distinct()
    verdict = (
        when(col("place").isNotNull(), "configured")
        .when(col("is_known"), "stray")
        .otherwise("unknown_backend")
    )
    return (
        _unmatched_backend_traffic(logs, aliases, catalogue)
        .join(allowed_backends, _BACKEND_KEY, "left")
        .join(known_backends, "model", "left")
        .select(
            *_BACKEND_KEY,
            verdict.alias("verdict"),
            "fallback_name",
            "place",
            "calls",
            "failures"
        )
        .withColumnsRenamed({"served_name": "model_name", "model": "backend"})
    )


def _unmatched_backend_traffic(
    logs: DataFrame, aliases: DataFrame, catalogue: DataFrame
) -> DataFrame:
    return (
        _backend_traffic(logs, aliases)
        .filter(col("model") != "")
        .join(catalogue, "served_name", "left_semi")
        .join(catalogue, _BACKEND_KEY, "left_anti")
    )
