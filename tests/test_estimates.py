"""Tests for sampling, sketches, forecasts and ML models against exact or held-out values."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random
from statistics import mean

import pytest

from calltrail.plans import clients, governance, health
from calltrail.reports import anomalies, forecast
from calltrail.sources.tables import read_table
from tests import by_hand
from tests.support import (
    assert_same_rows,
    at,
    make_log_row,
    collect_rows,
    read_table_rows,
    table,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def read_finished_calls(data_dir):
    for call in by_hand.get_latest_records(
        read_table_rows(data_dir, "audit_logs"), "log_seq"
    ):
        start = by_hand.parse_timestamp(call["start_time"])
        end = by_hand.parse_timestamp(call["end_time"])
        if start and end and end >= start:
            yield call | {
                "start": start,
                "ms": (end - start) / timedelta(milliseconds=1),
            }


def test_sample_contains_distinct_source_rows(spark, data_dir):
    logs_by_seq = {
        log_row["log_seq"]: log_row
        for log_row in read_table_rows(data_dir, "audit_logs")
    }
    model_counts = Counter(log_row["model"] for log_row in logs_by_seq.values())
    sampled_rows = collect_rows(health.sample_log_rows(spark, data_dir))
    slots = sorted(
        (row["model"], row.pop("slot"), row.pop("model_rows")) for row in sampled_rows
    )
    expected = [
        (model, n + 1, count)
        for model, count in model_counts.items()
        for n in range(min(count, 5))
    ]
    assert slots == sorted(expected)
    for row in sampled_rows:
        log_row = logs_by_seq.pop(row["log_seq"])
        assert row == {name: log_row[name] for name in row}


def test_approx_active_clients_is_within_tolerance(spark, data_dir):
    logs_by_period = defaultdict(list)
    for log_row in read_table_rows(data_dir, "audit_logs"):
        month = f"{log_row['year']}-{log_row['month']}"
        for period in [
            ("day", f"{month}-{log_row['day']}"),
            ("month", month),
            ("all", "all"),
        ]:
            logs_by_period[period].append(log_row)
    for row in collect_rows(clients.approx_active_clients(spark, data_dir)):
        log_rows = logs_by_period.pop((row["grain"], row["span"]))
        assert row["log_rows"] == len(log_rows)
        columns = {
            "sessions": "session_id",
            "devices": "device_id",
            "addresses": "source_ip",
        }
        for metric, column in columns.items():
            exact = len({log_row[column] for log_row in log_rows if log_row[column]})
            assert abs(row[metric] - exact) <= (max(2, 0.05 * exact) if exact else 0)
    assert not logs_by_period


@pytest.mark.parametrize(
    "plan, column",
    [
        (governance.forecast_team_spend, "forecast_high_usd"),
        (clients.unusual_sessions, "score"),
    ],
)
def test_estimates_are_finite(spark, data_dir, plan, column):
    assert all(math.isfinite(row[column]) for row in plan(spark, data_dir).collect())


def test_forecast_models_weekly_seasonality_and_flags_budget_risk(spark):
    days = [date(2026, 3, 2) + timedelta(days=n) for n in range(60)]
    budgets = [(limit, "1mo") for limit in (None, 12.0, 20.0, 23.0, 40.0)] + [
        (40.0, None)
    ]
    log_rows = [
        make_log_row(
            team * 100 + n,
            f"k{team}",
            start_time=f"{day} 09:00:00",
            completion_tokens=10**6,
        )
        for team in range(len(budgets))
        for n, day in enumerate(days)
        if day.weekday() < 5
    ]
    teams = [
        {"team_id": team, "max_budget": limit, "budget_duration": duration}
        for team, (limit, duration) in enumerate(budgets)
    ]
    price = {"model": "", "input_price": Decimal(1), "output_price": Decimal(1)}
    forecasts = forecast.team_spend(
        table(spark, "audit_logs", log_rows),
        table(
            spark,
            "api_keys",
            [{"key_alias": f"k{n}", "team_id": n} for n in range(len(teams))],
        ),
        table(spark, "teams", teams),
        table(spark, "model_prices", [price]),
        through=date(2026, 4, 17),
    )
    forecasts = forecasts.orderBy("team_id").collect()
    # Spend is $1 on each of April's 22 business days, 13 of which have elapsed. Each day of the week
    # has four observations and is shrunk towards the mean of 5/7 with a prior weight of 0.25 days.
    remaining_spend = (9 * 4 + 13 * 0.25 * 5 / 7) / 4.25
    assert (forecasts[0].spend_usd, forecasts[0].forecast_usd) == pytest.approx(
        (13, 13 + remaining_spend)
    )
    outlooks = [
        "no_budget",
        "exceeded",
        "will_exceed",
        "at_risk",
        "on_track",
        "will_exceed",
    ]
    assert [row.outlook for row in forecasts] == outlooks
    # Seven business days and two weekends add up to $7.05, exceeding the remaining $7 of budget.
    assert forecasts[2].exhausted_on == date(2026, 4, 28)


def test_forecast_backtest_matches_monthly_actuals(spark, large_dir):
    def forecast_as_of(day):
        return governance.forecast_team_spend(
            spark, large_dir, date(2026, 3, day)
        ).collect()

    actual = {row.team_id: row.spend_usd for row in forecast_as_of(31)}
    rows = forecast_as_of(15)
    assert sum(row.forecast_usd for row in rows) == pytest.approx(
        sum(actual.values()), rel=0.15
    )
    coverage = mean(actual[row.team_id] <= row.forecast_high_usd for row in rows)
    standard_error = math.sqrt(forecast.COVERAGE * (1 - forecast.COVERAGE) / len(rows))
    assert coverage == pytest.approx(forecast.COVERAGE, abs=2 * standard_error)


def test_sessions_deviating_from_key_baseline_rank_first(spark):
    rng, log_rows = Random(5), []

    def add_session(
        key,
        session_id,
        gap_seconds=60,
        tokens=1000,
        source_ips=("10.0.0.1",),
        tools=("Read",),
    ):
        for n in range(8):
            values = {
                "session_id": session_id,
                "start_time": at(n * gap_seconds),
                "total_tokens": int(tokens * rng.uniform(0.8, 1.2)),
                "source_ip": source_ips[n % len(source_ips)],
                "tool_names": list(tools),
            }
            log_rows.append(make_log_row(len(log_rows), key, **values))

    for n in range(40):
        add_session("small", f"usual-{n}")
        add_session("large", f"usual-{n}", tokens=90_000)
    add_session("small", "hungry", tokens=90_000)
    add_session("small", "hasty", gap_seconds=1)
    add_session("large", "roaming", source_ips=[f"10.9.9.{n}" for n in range(4)])
    add_session("large", "curious", tools=["Shell", "Upload"])
    ranked_df = anomalies.rank_anomalous_sessions(table(spark, "audit_logs", log_rows))
    assert sorted(row.rank for row in ranked_df.collect()) == list(range(1, 85))
    expected_reasons = {
        "hungry": "tokens_per_call",
        "hasty": "calls_per_minute",
        "roaming": "new_addresses",
        "curious": "new_tools",
    }
    assert_same_rows(
        ranked_df.filter("rank <= 4").select("session_id", "main_reason"),
        [
            {"session_id": session_id, "main_reason": reason}
            for session_id, reason in expected_reasons.items()
        ],
    )


def test_session_dominating_key_traffic_is_still_scored_on_new_ips(spark):
    baseline = [
        {"session_id": f"usual-{n // 5}", "source_ip": "10.0.0.1"} for n in range(30)
    ]
    leaked = [
        {"session_id": "leaked", "source_ip": f"10.9.9.{n % 4}"} for n in range(300)
    ]
    logs_df = table(
        spark,
        "audit_logs",
        [make_log_row(n, "k", **c) for n, c in enumerate(baseline + leaked)],
    )
    top_session = anomalies.rank_anomalous_sessions(logs_df).filter("rank = 1").first()
    assert (top_session.session_id, top_session.new_addresses) == (
        "leaked",
        4 * 30 / 40,
    )


def test_forecast_prorates_partial_last_day(spark):
    timestamps = [
        datetime(2026, 4, 1) + timedelta(hours=hour)
        for hour in range(0, 9 * 24 + 12, 6)
    ]
    log_rows = [
        make_log_row(n, "k", start_time=str(t), prompt_tokens=10**6)
        for n, t in enumerate(timestamps)
    ]
    price = {"model": "", "input_price": Decimal(1), "output_price": Decimal(1)}
    team = forecast.team_spend(
        table(spark, "audit_logs", log_rows),
        table(spark, "api_keys", [{"key_alias": "k", "team_id": 1}]),
        table(spark, "teams", [{"team_id": 1}]),
        table(spark, "model_prices", [price]),
    ).first()
    assert (team.spend_usd, team.daily_usd, team.forecast_usd) == pytest.approx(
        (38, 4, 120)
    )
