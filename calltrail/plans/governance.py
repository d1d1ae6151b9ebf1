"""Plans that audit traffic against the gateway's routes, allowlists, limits and budgets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from calltrail.reports import access, forecast, limits, routing, spend
from calltrail.sources.tables import read_tables

_ROUTING_TABLES = ("audit_logs", "model_aliases", "model_routes")
_ACCESS_TABLES = ("audit_logs", "api_keys", "teams", "model_aliases", "model_routes")
_KEY_SPEND_TABLES = ("audit_logs", "api_keys", "model_prices")
_TEAM_SPEND_TABLES = ("audit_logs", "api_keys", "teams", "model_prices")


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the model names that clients request and flag any that are unresolved."""
    return routing.resolve_called_names(*read_tables(spark, data_dir, *_ROUTING_TABLES))


def route_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each call to the catalog route and provider that served it."""
    return routing.match_call_routes(*read_tables(spark, data_dir, *_ROUTING_TABLES))


def traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each backend's share of calls with its load-balancing weight."""
    return routing.traffic_share(*read_tables(spark, data_dir, *_ROUTING_TABLES))


def route_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic that fell back to another model's backend or to an unlisted backend."""
    return routing.fallback_traffic(*read_tables(spark, data_dir, *_ROUTING_TABLES))


def failover_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each failover went to a backend in the gateway's fallback configuration."""
    table_names = ("failover_logs", "model_aliases", "model_routes", "model_fallbacks")
    return routing.classify_fallbacks(*read_tables(spark, data_dir, *table_names))


def team_allowlist_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls to models that are not on the team's allowlist."""
    return access.find_team_violations(
        *read_tables(spark, data_dir, "audit_logs", "api_keys", "teams")
    )


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each API key's model usage against key and team allowlists, aliases and routes."""
    return access.audit_key_access(*read_tables(spark, data_dir, *_ACCESS_TABLES))


def team_allowlist_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report models and aliases missing from restricted teams' allowlists, and calls to them."""
    return access.find_team_allowlist_gaps(
        *read_tables(spark, data_dir, *_ACCESS_TABLES)
    )


def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-minute tumbling windows in which an API key exceeded its request or token limit."""
    return limits.find_rate_limit_breaches(
        *read_tables(spark, data_dir, "audit_logs", "api_keys")
    )


def rolling_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each key's peak 60-second sliding window, to catch bursts across minute boundaries."""
    return limits.rolling_peaks(*read_tables(spark, data_dir, "audit_logs", "api_keys"))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each API key's peak concurrency with its parallel request limit."""
    return limits.peak_concurrency(
        *read_tables(spark, data_dir, "audit_logs", "api_keys")
    )


def call_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each call's cost and prompt caching savings from the price list."""
    return spend.call_costs(*read_tables(spark, data_dir, "audit_logs", "model_prices"))


def key_budget_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each API key's spend with its budget for each budget period."""
    return spend.key_budgets(*read_tables(spark, data_dir, *_KEY_SPEND_TABLES))


def team_budget_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the call that put each team over budget and count the subsequent calls."""
    return spend.budget_exhaustion(*read_tables(spark, data_dir, *_TEAM_SPEND_TABLES))


def team_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly spend by team and model, with team subtotals and monthly totals."""
    return spend.chargeback(*read_tables(spark, data_dir, *_KEY_SPEND_TABLES))


def forecast_team_spend(
    spark: SparkSession,
    data_dir: str,
    through: date | None = None,
    history_days: int = forecast.HISTORY_DAYS,
) -> DataFrame:
    """Forecast each team's month-end spend, to give early warning of budget overruns."""
    tables = read_tables(spark, data_dir, *_TEAM_SPEND_TABLES)
    return forecast.team_spend(*tables, through, history_days)
