"""Edge-case tests that run plans on small inputs and compare with hand-computed results."""

import json
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from calltrail.plans import all_plans
from tests.support import NOON, at, change, make_log_row, write_tables

MILLION = 10**6
PRICES = [{"model": "m", "input_price": Decimal(2), "output_price": Decimal(10)}]
ALIASES = [
    {"alias_name": "quick", "model_name": "fast"},
    {"alias_name": "q", "model_name": "quick"},
]
ROUTES = [
    {"route_id": 3, "model_name": "fast", "model": "west/f1", "weight": 2.0},
    {"route_id": 2, "model_name": "fast", "model": "east/f1"},
    {"route_id": 4, "model_name": "fast", "model": "hub/org/f2", "weight": 1.0},
    {"route_id": 5, "model_name": "slow", "model": "s1", "weight": 0.0},
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a plan on the given tables and asserts its output.

    Rows are compared as a multiset, optionally on a subset of columns.
    """

    def check_plan(plan_name, expected, columns="*", **tables):
        result_df = all_plans()[plan_name](spark, write_tables(tmp_path, **tables))
        actual = map(tuple, result_df.select(*columns.split()).collect())
        assert Counter(map(repr, actual)) == Counter(map(repr, expected))

    return check_plan


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def make_model_call(seq, model_group, key_alias="k", **overrides):
    metadata = repr({"user_api_key_alias": key_alias, "model_group": model_group})
    return make_log_row(seq, raw_metadata=metadata, **overrides)


class TestFeed:
    def test_batch_counters(self, check):
        no_image = change(4) | {"new_image": None}
        feed = [
            *[change(1)] * 2,
            change(2, id=""),
            change(3, "insert"),
            no_image,
            change(10, None),
        ]
        check(
            "ingest_batch_counters",
            [(0, 5, 2, 2, 1, 4), (1, 1, 0, 0, 1, 1)],
            call_changes=feed,
        )

    def test_deduplicates_deliveries(self, check):
        feed = [
            change(2, id="a"),
            change(1, id="a"),
            change(2, id="a"),
            change(3, None, id=None),
        ]
        expected = [(1, "INSERT", "a"), (2, "INSERT", "a"), (3, None, None)]
        check(
            "stream_dedup_deliveries", expected, "seq event_name id", call_changes=feed
        )

    def test_ingest_health(self, check):
        feed = [*[change(1)] * 3, change(3599, id=""), change(3600, "REMOVE")]
        expected = [
            (seconds_after_noon(86_400), 3, 1, 0, 0.25),
            (seconds_after_noon(90_000), 0, 0, 1, None),
        ]
        check("stream_ingest_health", expected, call_changes=feed)

    def test_failure_alerts(self, check):
        failure_fields = {"response": "finish_reason='max_tokens'"}
        six_failures = [change(n, startTime=at(59), **failure_fields) for n in range(6)]
        five_duplicated_failures = [
            change(n, startTime=at(60), **failure_fields) for n in range(10, 15)
        ] * 2
        success_update = change(
            20, id="call-0", startTime=at(59), response="finish_reason='stop'"
        )
        feed = [*six_failures, *five_duplicated_failures, success_update]
        check("stream_failure_alerts", [("", "2026-04-10 12:00", 6)], call_changes=feed)

    def test_key_spend(self, check):
        def make_usage_change(seq, key_alias, token_millions):
            usage = f"prompt_tokens={token_millions * MILLION}"
            metadata = {"user_api_key_alias": key_alias}
            return change(
                seq, id=key_alias, model="m", usage=usage, metadata=repr(metadata)
            )

        feed = [
            make_usage_change(2, "exact", 1),
            make_usage_change(1, "exact", 9),
            change(9, "REMOVE", id="over"),
        ]
        feed += [
            make_usage_change(3, "over", 2),
            make_usage_change(4, "lifelong", 2),
            make_usage_change(5, "revoked", 2),
        ]
        periods = {"exact": "1mo", "over": "1mo", "lifelong": None}
        keys = [
            {"key_alias": k, "max_budget": 2, "budget_duration": p}
            for k, p in periods.items()
        ]
        expected = [
            ("exact", "2026-04", 1, 2.0, False),
            ("over", "2026-04", 1, 4.0, True),
            ("lifelong", "2026-04", 1, 4.0, False),
        ]
        check(
            "stream_key_spend",
            expected,
            call_changes=feed,
            api_keys=keys,
            model_prices=PRICES,
        )

    def test_point_in_time_restore(self, check):
        def make_change(seq, offset_seconds, event, call_id):
            changed_at = datetime(2026, 5, 1) + timedelta(seconds=offset_seconds)
            return change(seq, event, id=call_id, model=f"v{seq}") | {
                "changed_at": changed_at
            }

        store = [
            {"id": call_id, "start_time": at(0), "model": "stored"} for call_id in "abc"
        ]
        feed = [make_change(1, 0, "MODIFY", "a"), make_change(2, 1, "REMOVE", "a")]
        feed += [make_change(3, -5, "REMOVE", "b"), make_change(4, 1, "INSERT", "b")]
        feed += [make_change(5, -1, "modify", "c")]
        feed += [make_change(6, -1, "INSERT", "d"), make_change(7, 1, "MODIFY", "d")]
        expected = [
            ("a", "v1", "removed"),
            ("c", "stored", "unchanged"),
            ("d", "v6", "rewritten"),
        ]
        check(
            "restore_store_as_of",
            expected,
            "id model fate",
            call_store=store,
            call_changes=feed,
        )


class TestFinding:
    def test_watchlist(self, check):
        log_rows = [
            make_log_row(
                1, user_message_preview="An échec", response_preview="TERRORS, Échec"
            ),
            make_log_row(2, user_message_preview="rate-limit at 1000"),
        ]
        expected = [("ÉCHEC", 1, True, True), ("error", 1, False, True)]
        columns = "keyword log_seq in_user_message in_response"
        check("keyword_watchlist", expected, columns, audit_logs=log_rows)

    def test_default_search_window(self, check):
        start_times = [
            "04-12 23:59:59",
            "04-13",
            "04-19T25",
            "04-19T25",
            "04-20 00:00:00",
        ]
        log_rows = [
            make_log_row(n, start_time=f"2026-{start}")
            for n, start in enumerate(start_times)
        ]
        log_rows.append(make_log_row(9, start_time="2026-04-15 00:00:00", month="03"))
        expected = [(1, "call-3"), (2, "call-2"), (3, "call-1")]
        check("search_default_window", expected, "row_no id", audit_logs=log_rows)

    def test_lookups(self, check):
        log_rows = [
            make_log_row(1, id="ab", start_time=at(9)),
            make_log_row(2, id="ab"),
        ]
        requested_ids = enumerate(["ab", "ab", "AB", "a%", "ab "])
        lookups = [
            {"lookup_id": n, "record_id": record_id} for n, record_id in requested_ids
        ]
        expected = [
            (0, True, at(0)),
            (1, True, at(0)),
            *[(n, False, None) for n in (2, 3, 4)],
        ]
        columns = "lookup_id found start_time"
        check(
            "lookup_records",
            expected,
            columns,
            audit_logs=log_rows,
            record_lookups=lookups,
        )

    def test_recent_store_items(self, check):
        call_keys = zip(
            "abcdefgh", [*map(at, (0, 1, 2, 3, 4, 4)), "2026-04-31 10:00:00", "None"]
        )
        store = [{"id": call_id, "start_time": start} for call_id, start in call_keys]
        expected = [(row_no, call_id, 8) for row_no, call_id in enumerate("fedcb", 1)]
        check("recent_store_items", expected, "row_no id store_items", call_store=store)

    def test_recent_errors(self, check):
        messages = [
            (-3601, "ERROR"),
            (-3600, "\nNO_ERRORS"),
            (-5, "error"),
            (0, "ERROR"),
            (1, "ERROR"),
        ]
        log_rows = [
            {
                "line_id": n,
                "logged_at": datetime(2026, 5, 21) + timedelta(seconds=s),
                "message": m,
            }
            for n, (s, m) in enumerate(messages)
        ]
        check("recent_errors", [(1,), (3,)], "line_id", service_logs=log_rows * 2)


class TestLogState:
    def test_latest_versions(self, check):
        log_rows = [
            make_log_row(1, id="a", device_id="d", written_at=seconds_after_noon(5)),
            make_log_row(
                7, id="a", device_id=None, written_at=seconds_after_noon(9), day="11"
            ),
            make_log_row(3, id="a", start_time=at(1)),
        ]
        expected = [(at(0), None, 7, 2, seconds_after_noon(5)), (at(1), "", 3, 1, NOON)]
        columns = "start_time device_id log_seq log_rows first_written_at"
        check("latest_call_versions", expected, columns, audit_logs=log_rows)

    def test_partition_counts(self, check):
        log_rows = [make_log_row(1), make_log_row(2), make_log_row(3, day="11")]
        log_rows += [make_log_row(4, month="4"), make_log_row(5, year="2031")]
        expected = [("2026", "04", 3, 2, True), ("2026", "4", 1, 1, False)]
        check(
            "partition_counts",
            [*expected, ("2031", "04", 1, 1, False)],
            audit_logs=log_rows,
        )

    def test_data_quality(self, check):
        log_rows = [
            make_log_row(1, end_time=at(0), source_ip="10.0.0.1"),
            make_log_row(
                2,
                end_time=at(-1),
                cached_tokens=1,
                finish_reason="unknown",
                device_id=None,
            ),
            make_log_row(
                3, start_time="2026-04-10T12:00:00", total_tokens=1, message_count=0
            ),
        ]
        expected = [("2026", "04", "10", 3, 1, 1, 1, 1, 1, 1, 1, 2)]
        check("log_quality_report", expected, audit_logs=log_rows)

    def test_ingest_lag(self, check):
        log_rows = [
            make_log_row(n, end_time=at(-lag))
            for n, lag in enumerate([-3, 70, 70.5, 100], 1)
        ]
        log_rows += [
            make_log_row(0, id="call-1"),
            make_log_row(9, id="call-1", end_time=at(-999)),
        ]
        check(
            "ingest_lag",
            [("2026-04-10", 4, 2, 70.0, 100.0, 100.0)],
            audit_logs=log_rows,
        )

    def test_api_health(self, check):
        payloads = [
            {"status": 200, "latency_ms": 10_000, "scanned_bytes": 5 * 10**11},
            {"status": 499, "latency_ms": 10_001},
            {"status": 500, "latency_ms": "99999", "scanned_bytes": 7.5},
            {"status": "500"},
        ]
        common_fields = {"logged_at": seconds_after_noon(3599), "service": "query-api"}
        log_rows = [
            common_fields
            | {"line_id": line_id, "message": json.dumps({"route": "/q"} | payload)}
            for line_id, payload in enumerate(payloads)
        ]
        log_rows += [log_rows[0], log_rows[0] | {"line_id": 9, "service": "gateway"}]
        check(
            "query_api_health",
            [(NOON, "/q", 3, 1, 1, 1, 5 * 10**11, 2.5)],
            service_logs=log_rows,
        )


class TestRouting:
    TABLES = {
        "model_aliases": ALIASES,
        "model_routes": ROUTES,
        "audit_logs": [
            make_model_call(1, "quick", model="f1", total_tokens=5),
            make_model_call(2, "fast", model="org/f2"),
            make_model_call(3, "q", model="f1", total_tokens=7),
            make_model_call(4, "fast", model="s1", finish_reason="error"),
            make_model_call(5, "fast", model="F1"),
            make_model_call(6, None, model="f1"),
        ],
    }

    def test_routes(self, check):
        expected = [("call-1", "fast", 2, "east"), ("call-2", "fast", 4, "hub")]
        unrouted = {
            "call-3": "quick",
            "call-4": "fast",
            "call-5": "fast",
            "call-6": None,
        }
        expected += [(call_id, name, None, None) for call_id, name in unrouted.items()]
        check(
            "route_calls", expected, "id served_name route_id provider", **self.TABLES
        )

    def test_traffic_share(self, check):
        expected = [("fast", "f1", 1, 0.75, 0.5), ("fast", "org/f2", 1, 0.25, 0.5)]
        check(
            "traffic_share", [*expected, ("slow", "s1", 0, None, None)], **self.TABLES
        )

    def test_fallbacks(self, check):
        expected = [("fast", "s1", "slow", 1, 1), ("fast", "F1", None, 1, 0)]
        check("route_fallbacks", expected, **self.TABLES)

    def test_failover_review(self, check):
        fallback_pairs = [
            ("fast", "fast"),
            ("fast", "slow"),
            ("fast", "slow"),
            ("slow", "Fast"),
        ]
        fallbacks = [
            {"model_name": name, "fallback_name": fallback, "place": priority}
            for priority, (name, fallback) in enumerate(fallback_pairs, 1)
        ]
        log_rows = [*self.TABLES["audit_logs"], make_model_call(7, "slow", model="f1")]
        expected = [
            ("fast", "s1", "configured", "slow", 2, 1, 1),
            ("fast", "F1", "unknown_backend", None, None, 1, 0),
            ("slow", "f1", "stray", None, None, 1, 0),
        ]
        tables = self.TABLES | {"failover_logs": log_rows, "model_fallbacks": fallbacks}
        check("failover_review", expected, **tables)

    def test_access_review(self, check):
        keys = [{"key_alias": "k", "team_id": 1, "models": []}]
        teams = [{"team_id": 1, "models": ["fast", "q", None]}]
        expected = [
            ("k", "fast", 3, True, True, True, True, 0),
            ("k", "quick", 1, True, False, True, False, 5),
            ("k", "q", 1, True, True, False, False, 7),
        ]
        check("access_review", expected, api_keys=keys, teams=teams, **self.TABLES)

    def test_allowlist_gaps(self, check):
        allowlists = [["fast", "fast", None, "Slow", "q"], [], None]
        tables = self.TABLES | {
            "teams": [
                {"team_id": team, "models": names}
                for team, names in enumerate(allowlists)
            ],
            "api_keys": [{"key_alias": "k", "team_id": 0}],
            "model_aliases": [*ALIASES, {"alias_name": "slow", "model_name": "fast"}],
        }
        check(
            "team_allowlist_gaps",
            [(0, "quick", "alias", 1), (0, "slow", "both", 0)],
            **tables,
        )


class TestSpendAndLimits:
    TABLES = {
        "model_prices": PRICES,
        "api_keys": [
            {
                "key_alias": "a",
                "team_id": 1,
                "max_budget": 10.0,
                "budget_duration": "1mo",
            },
            {"key_alias": "b", "team_id": 1, "max_budget": 0.0},
        ],
        "audit_logs": [
            make_log_row(1, "a", model="m", completion_tokens=MILLION, total_tokens=1),
            make_log_row(
                2, "a", model="free", completion_tokens=MILLION, total_tokens=2
            ),
            make_log_row(
                3, "b", model="m", prompt_tokens=MILLION, cached_tokens=MILLION
            ),
            make_log_row(
                4, "revoked", model="m", prompt_tokens=MILLION // 2, total_tokens=4
            ),
            make_log_row(
                5, "a", model="m", prompt_tokens=MILLION, start_time="2026-04-10"
            ),
        ],
    }

    def test_key_budgets(self, check):
        expected = [
            ("a", "2026-04", 2, 1, 10.0, 1.0, False),
            ("b", "all", 1, 0, 2.0, None, True),
        ]
        check("key_budget_use", expected, **self.TABLES)

    def test_chargeback(self, check):
        rows = [
            ("model", 1, "m", 2, 0, 1, 12.0),
            ("model", 1, "free", 1, 1, 2, 0.0),
            ("model", None, "m", 1, 0, 4, 1.0),
            ("team", 1, None, 3, 1, 3, 12.0),
            ("team", None, None, 1, 0, 4, 1.0),
            ("month", None, None, 4, 1, 7, 13.0),
        ]
        check("team_chargeback", [("2026-04", *row) for row in rows], **self.TABLES)

    def test_rate_limits(self, check):
        calls = [(0, 5), (59.9, 5), (60, 11), (120, 1), (121, 1), (122, 1)]
        log_rows = [
            make_log_row(int(s), "k", start_time=at(s), total_tokens=tokens)
            for s, tokens in calls
        ]
        keys = [{"key_alias": "k", "rpm_limit": 2, "tpm_limit": 10}]
        expected = [
            ("k", "2026-04-10 12:01", 1, 11, False, True),
            ("k", "2026-04-10 12:02", 3, 3, True, False),
        ]
        check("rate_limit_breaches", expected, audit_logs=log_rows, api_keys=keys)


class TestUsage:
    SESSION = [
        make_log_row(
            1, id="last", start_time=at(2.5), session_id="s", total_tokens=999
        ),
        make_log_row(
            2,
            session_id="s",
            model="b",
            prompt_tokens=9,
            total_tokens=10,
            tool_names=["b"],
        ),
        make_log_row(
            3, session_id="s", model="B", total_tokens=20, user_message_preview="second"
        ),
        make_log_row(
            4, id="last", start_time=at(2.5), session_id="s", finish_reason="error"
        ),
        make_log_row(5, session_id="s", start_time="None", message_count=50),
        make_log_row(6, session_id=""),
    ]

    def test_session_summary(self, check):
        expected = [
            (
                "s",
                NOON,
                seconds_after_noon(2.5),
                3,
                1,
                30,
                1,
                ["B", "b"],
                ["b"],
                "",
                "error",
            )
        ]
        check("session_summaries", expected, audit_logs=self.SESSION)

    def test_session_timeline(self, check):
        expected = [
            ("s", 1, "call-2", at(0), None, None, 10),
            ("s", 2, "call-3", at(0), 0.0, -9, 30),
            ("s", 3, "last", at(2.5), 2.5, 0, 30),
        ]
        check("session_timeline", expected, audit_logs=self.SESSION)

    def test_top_devices(self, check):
        devices = [*"kjihgfedcba", "k", "", None, None, None]
        log_rows = [
            make_log_row(n, device_id=device, total_tokens=1)
            for n, device in enumerate(devices)
        ]
        tied_rows = [
            (rank, device, 1, 1, 1 / 16) for rank, device in enumerate("abcdefghi", 2)
        ]
        expected = [("2026-04-10", *row) for row in [(1, "k", 2, 2, 1 / 8), *tied_rows]]
        check("top_devices", expected, audit_logs=log_rows)

    def test_heavy_hitter_addresses(self, check):
        addresses = ["busy"] * 296 + ["one percent"] * 3 + ["rare"] + [""] * 50
        log_rows = [
            make_log_row(n, id="same", source_ip=address)
            for n, address in enumerate(addresses)
        ]
        expected = [("busy", 296, 300), ("one percent", 3, 300)]
        check("approx_heavy_addresses", expected, audit_logs=log_rows)

    def test_address_history(self, check):
        calls = [
            ("k", "9", 0, "d"),
            ("k", "10", 0, ""),
            ("k", "9", 5, "e"),
            ("gone", "9", 1, None),
        ]
        log_rows = [
            make_log_row(
                n, key, source_ip=address, start_time=at(seconds), device_id=device
            )
            for n, (key, address, seconds, device) in enumerate(
                [*calls, ("k", "", 0, "")]
            )
        ]
        expected = [
            ("k", "10", 1, NOON, NOON, 1, 0, True),
            ("k", "9", 2, NOON, seconds_after_noon(5), 2, 2, True),
            ("gone", "9", 1, seconds_after_noon(1), seconds_after_noon(1), 1, 0, False),
        ]
        check(
            "key_address_history",
            expected,
            audit_logs=log_rows,
            api_keys=[{"key_alias": "k"}],
        )
