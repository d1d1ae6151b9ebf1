"""Boundary-condition tests for report logic, using small sets of synthetic calls."""

from datetime import timedelta
from decimal import Decimal

import pytest

from calltrail.reports import (
    access,
    caching,
    key_sharing,
    limits,
    log_state,
    reliability,
    routing,
    spend,
)
from tests.support import NOON, at, make_log_row, table

PRICE = {
    "model": "m",
    "input_price": Decimal("2"),
    "cached_price": Decimal("0.5"),
    "output_price": Decimal("10"),
}


@pytest.fixture
def logs(spark):
    """Return a factory for audit log DataFrames; each row's `start` and `end` are seconds after noon."""

    def make_row(log_seq, start=0, end=0, key="k", **values):
        return make_log_row(
            log_seq, key, start_time=at(start), end_time=at(end), **values
        )

    return lambda *rows: table(
        spark, "audit_logs", [make_row(n, **row) for n, row in enumerate(rows)]
    )


def cells(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def make_model_metadata(model_name):
    return {
        "raw_metadata": repr({"user_api_key_alias": "k", "model_group": model_name})
    }


def test_find_rewrites_lists_changed_columns_and_ignores_replays(logs):
    original = {"id": "a", "total_tokens": 10}
    updated = original | {"total_tokens": 7, "device_id": None, "raw_response": "x"}
    rewrites_df = log_state.find_rewrites(logs(original, original, updated))
    assert cells(
        rewrites_df, "log_seq", "previous_seq", "changed_columns", "token_change"
    ) == [(2, 1, ["device_id", "raw_response", "total_tokens"], -3)]


def test_alias_resolves_one_level_and_does_not_inherit_target_access(spark, logs):
    calls_df = logs(
        make_model_metadata("big"),
        make_model_metadata("nick"),
        make_model_metadata("twice"),
    )
    pairs = [("nick", "big"), ("twice", "nick")]
    aliases_df = table(
        spark, "model_aliases", [{"alias_name": a, "model_name": m} for a, m in pairs]
    )
    routes_df = table(
        spark, "model_routes", [{"route_id": 1, "model_name": "big", "model": "p/m"}]
    )
    resolved_df = routing.resolve_called_names(calls_df, aliases_df, routes_df)
    assert cells(resolved_df, "called_name", "served_name", "route_count") == [
        ("big", "big", 1),
        ("nick", "big", 1),
        ("twice", "nick", 0),
    ]

    keys_df = table(spark, "api_keys", [{"key_alias": "k", "team_id": 1}])
    teams_df = table(spark, "teams", [{"team_id": 1, "models": ["big", None]}])
    violations_df = access.find_team_violations(calls_df, keys_df, teams_df)
    assert cells(violations_df, "called_name") == [("nick",), ("twice",)]


def test_burst_across_minute_boundary_is_detected_only_by_rolling_window(spark, logs):
    calls_df = logs(*[{"start": second} for second in (58, 59, 60, 61, 120)])
    keys_df = table(spark, "api_keys", [{"key_alias": "k", "rpm_limit": 2}])
    assert limits.find_rate_limit_breaches(calls_df, keys_df).isEmpty()
    assert cells(
        limits.rolling_peaks(calls_df, keys_df), "peak_requests", "over_rpm"
    ) == [(4, True)]


def test_adjacent_calls_are_not_concurrent(spark, logs):
    calls_df = logs(
        {"end": 100_000}, {"start": 90, "end": 120}, {"start": 120, "end": 150}
    )
    keys_df = table(spark, "api_keys", [{"key_alias": "k", "max_parallel_requests": 2}])
    assert cells(
        limits.peak_concurrency(calls_df, keys_df), "peak", "peak_at", "over_limit"
    ) == [(2, NOON + timedelta(seconds=90), False)]


def test_billed_cached_tokens_are_capped_at_prompt_tokens(spark, logs):
    usage = {"prompt_tokens": 1000, "cached_tokens": 5000, "completion_tokens": 100}
    calls_df = logs(usage | {"model": "m"}, usage | {"model": "unlisted"})
    costs_df = spend.call_costs(calls_df, table(spark, "model_prices", [PRICE]))
    assert cells(costs_df, "model", "cost_usd", "cache_saving_usd") == [
        ("m", 0.0015, 0.0015),
        ("unlisted", None, None),
    ]


def test_spending_exactly_the_budget_does_not_exhaust_it(spark, logs):
    # With floating-point arithmetic, 3 * 0.1 would already exceed the 0.3 budget.
    calls_df = logs(
        *[{"start": n, "model": "m", "completion_tokens": 10_000} for n in range(5)]
    )
    exhausted_df = spend.budget_exhaustion(
        calls_df,
        table(spark, "api_keys", [{"key_alias": "k", "team_id": 1}]),
        table(spark, "teams", [{"team_id": 1, "max_budget": 0.3}]),
        table(spark, "model_prices", [PRICE]),
    )
    assert cells(exhausted_df, "id", "spend_then_usd", "calls_after") == [
        ("call-3", 0.4, 1)
    ]


def test_cache_hit_does_not_extend_ttl(logs):
    calls_df = logs(
        *[
            {"start": s, "raw_messages": "[]", "total_tokens": s}
            for s in (0, 3600, 3601)
        ]
    )
    assert cells(caching.find_repeated_requests(calls_df), "gap_seconds") == [
        (1.0,),
        (3600.0,),
    ]
    assert cells(
        caching.estimate_cache_savings(calls_df), "hits", "misses", "saved_tokens"
    ) == [(1, 2, 3600)]


@pytest.mark.parametrize("fold_limit", [0, 3])
def test_cache_savings_are_independent_of_fold_limit(spark, sample_dir, fold_limit):
    logs_df = spark.read.parquet(f"{sample_dir}/audit_logs.parquet")
    expected = sorted(caching.estimate_cache_savings(logs_df).collect())
    assert any(row.hits for row in expected)
    assert (
        sorted(caching.estimate_cache_savings(logs_df, fold_limit=fold_limit).collect())
        == expected
    )


def test_outage_requires_six_failures_with_gaps_within_cooldown(logs):
    starts = [0, 60, 120, 180, 240, 300, 360.000001, 361, 362, 363, 364]
    calls_df = logs(*[{"start": start, "finish_reason": "error"} for start in starts])
    assert cells(reliability.find_outages(calls_df), "first_at", "failures") == [
        (NOON, 6)
    ]
    assert reliability.find_failure_bursts(calls_df).isEmpty()


def test_retry_chain_ends_on_success_or_inactivity_timeout(logs):
    attempts = [
        (0, "error"),
        (660, "stop"),
        (661, "error"),
        (662, "error"),
        (1323, "stop"),
    ]
    request = {"session_id": "s", "raw_messages": "[]"}
    calls_df = logs(
        *[
            request | {"start": start, "finish_reason": reason}
            for start, reason in attempts
        ]
    )
    assert cells(
        reliability.find_retry_chains(calls_df), "id", "retries", "recovered"
    ) == [
        ("call-0", 1, True),
        ("call-2", 1, False),
    ]


def test_keys_are_linked_by_shared_devices_not_name_collisions(spark, logs):
    pairs = [("gone", "d1"), ("a", "d1"), ("a", "d2"), ("b", "d2"), ("d1", "a")]
    calls_df = logs(*[{"key": key, "device_id": device} for key, device in pairs])
    assert cells(key_sharing.group_linked_keys(calls_df), "*") == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("d1", "d1", 1, 1),
        ("gone", "a", 3, 2),
    ]
    keys_df = table(spark, "api_keys", [{"key_alias": key} for key in ("a", "b", "d1")])
    exposed_df = key_sharing.find_exposed_keys(calls_df, keys_df)
    assert cells(exposed_df, "key_alias", "hops") == [("a", 1), ("b", 2)]
