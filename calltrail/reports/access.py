"""Audit calls against key and team allowlists, which are checked before alias resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    col,
    collect_list,
    count,
    explode,
    lit,
    when,
)

from calltrail.functions.common import null_to_false
from calltrail.operators.joins import broadcast_if_small
from calltrail.records.calls import get_latest_calls, with_caller
from calltrail.reports.routing import with_route_count, with_served_name
from calltrail.schema import CALL_KEY


def _has_allowlist(allowlist_col: str) -> Column:
    return null_to_false(array_size(allowlist_col) > 0)


def _is_model_allowed(allowlist_col: str) -> Column:
    """Check whether the allowlist permits `called_name`. A null or empty list allows any model."""
    return ~_has_allowlist(allowlist_col) | null_to_false(
        array_contains(allowlist_col, col("called_name"))
    )


def _named_calls(logs: DataFrame) -> DataFrame:
    return get_latest_calls(with_caller(logs)).dropna(
        subset=["key_alias", "called_name"]
    )


def _usage_by_called_name(logs: DataFrame) -> DataFrame:
    """Aggregate calls and tokens per key and called name, so hot keys do not skew later joins."""
    return (
        _named_calls(logs)
        .groupBy("key_alias", "called_name")
        .agg(count("*").alias("calls"), F.sum("total_tokens").alias("tokens"))
    )


def find_team_violations(
    logs: DataFrame, keys: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return calls to model names that are not on their team's allowlist."""
    allowlists = teams.select("team_id", "models").filter(_has_allowlist("models"))
    restricted_keys = broadcast_if_small(
        keys.select("key_alias", "team_id").join(allowlists, "team_id")
    )
    return (
        _named_calls(logs)
        .join(restricted_keys, "key_alias")
        .filter(~_is_model_allowed("models"))
        .select(*CALL_KEY, "key_alias", "team_id", "called_name", "finish_reason")
    )


def audit_key_access(
    logs: DataFrame,
    keys: DataFrame,
    teams: DataFrame,
    aliases: DataFrame,
    routes: DataFrame,
) -> DataFrame:
    """Check usage per known key and called name against key and team allowlists and routes."""
    team_allowlists = teams.select("team_id", col("models").alias("team_models"))
    allowlists = keys.join(team_allowlists, "team_id", "left")
    usage = with_route_count(
        with_served_name(_usage_by_called_name(logs), aliases), routes
    )
    is_admitted = col("key_allows") & col("team_allows") & col("has_route")
    return (
        usage.join(allowlists, "key_alias")
        .select(
            "key_alias",
            "called_name",
            "calls",
            _is_model_allowed("models").alias("key_allows"),
            _is_model_allowed("team_models").alias("team_allows"),
            (col("route_count") > 0).alias("has_route"),
            "tokens",
        )
        .withColumn("admitted", is_admitted)
        .withColumn(
            "tokens_outside_rules", when(is_admitted, 0).otherwise(col("tokens"))
        )
        .drop("tokens")
    )


def find_team_allowlist_gaps(
    logs: DataFrame,
    keys: DataFrame,
    teams: DataFrame,
    aliases: DataFrame,
    routes: DataFrame,
) -> DataFrame:
    """Return catalogue names and aliases missing from each team allowlist, with call counts."""
    kind = when(F.min("kind") == F.max("kind"), F.min("kind")).otherwise("both")
    required = (
        routes.select(
            col("model_name").alias("called_name"), lit("catalogue").alias("kind")
        )
        .union(aliases.select("alias_name", lit("alias")))
        .groupBy("called_name")
        .agg(kind.alias("kind"))
    )
    # The catalogue is gateway configuration, so it fits in one array regardless of traffic volume.
    required_names = required.select(collect_list("called_name")).scalar()
    gaps = (
        teams.filter(_has_allowlist("models"))
        .select("team_id", array_except(required_names, "models").alias("lacking"))
        .select("team_id", explode("lacking").alias("called_name"))
        .join(required, "called_name")
    )
    call_counts = (
        _usage_by_called_name(logs)
        .join(keys, "key_alias")
        .groupBy("team_id", "called_name")
        .agg(F.sum("calls").alias("calls"))
    )
    return (
        gaps.join(call_counts, ["team_id", "called_name"], "left")
        .select("team_id", col("called_name").alias("missing_name"), "kind", "calls")
        .fillna(0, ["calls"])
    )
