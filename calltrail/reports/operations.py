"""Health checks for the gateway, the store and the search API."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from calltrail.functions.common import with_pushdown_barrier
from calltrail.functions.json_values import entries, as_long, parse_json, text_of
from calltrail.functions.times import floor_time, timestamp_literal, parse_time
from calltrail.operators.latest import top_rows

# Search service name, slow-request threshold, and price per terabyte scanned.
SEARCH_SERVICE = "query-api"
SLOW_REQUEST_MS = 10_000
USD_PER_TERABYTE = 5.0

_HOUR = timedelta(hours=1)
_NUMERIC_REQUEST_FIELDS = ("status", "latency_ms", "scanned_bytes")


def recent_items(store: DataFrame, limit: int = 5) -> DataFrame:
    """Return the items with the latest valid start times, each with the store's total row count."""
    valid_items = store.filter(parse_time("start_time").isNotNull()).select(
        "id", "model", "call_type", "start_time", "raw_usage"
    )
    latest_items = top_rows(
        valid_items, [desc("start_time"), desc("id")], limit, "row_no"
    )
    return latest_items.withColumn("store_items", store.agg(count("*")).scalar())


def recent_errors(
    service_logs: DataFrame, now: datetime, lookback: timedelta = _HOUR
) -> DataFrame:
    """Return the distinct log lines containing ERROR in the `lookback` window ending at `now`."""
    is_recent = col("logged_at").between(
        timestamp_literal(now - lookback), timestamp_literal(now)
    )
    return service_logs.filter(is_recent & col("message").contains("ERROR")).distinct()


def search_api_health(service_logs: DataFrame) -> DataFrame:
    """Aggregate search API requests, errors, slow requests and scan cost per hour and route."""
    request = parse_json("message", entries("route", *_NUMERIC_REQUEST_FIELDS))
    status = col("status")
    return (
        with_pushdown_barrier(
            service_logs.filter(col("service") == SEARCH_SERVICE), "request", request
        )
        .select(
            "line_id",
            floor_time("logged_at", _HOUR).alias("log_hour"),
            text_of(col("request.route")).alias("route"),
            *[
                as_long(col("request")[name]).alias(name)
                for name in _NUMERIC_REQUEST_FIELDS
            ],
        )
        .dropna(subset=["route", "status"])
        .distinct()
        .groupBy("log_hour", "route")
        .agg(
            count("*").alias("requests"),
            count_if(status.between(400, 499)).alias("client_errors"),
            count_if(status.between(500, 599)).alias("server_errors"),
            count_if(col("latency_ms") > SLOW_REQUEST_MS).alias("slow_requests"),
            coalesce(F.sum("scanned_bytes"), lit(0)).alias("scanned_bytes"),
        )
        .withColumn("scan_cost_usd", col("scanned_bytes") * USD_PER_TERABYTE / 1e12)
    )
