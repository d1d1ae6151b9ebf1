"""Small random tables with many ties, boundary values, skewed keys, nulls and malformed strings.

All keys, chat messages and malformed strings here are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from calltrail.plans.searches import LARGE_TOOL_CALLS_SEARCH, WATCHED_CLIENT_SEARCH
from calltrail.schema import PUBLISHED_COLUMNS, STORE_SCHEMA
from tests.support import change, make_log_row

MODELS = [LARGE_TOOL_CALLS_SEARCH.model] * 4 + [
    "GPT-1.5",
    "x/sonnet-v.",
    "half-priced",
    "",
]
MODEL_NAMES = ["big", "big", "Big", "small", "nick", "twice", "nowhere", "", None, 7]
KEY_ALIASES = ["hot"] * 8 + [
    "a",
    "b",
    "c",
    "d",
    "é",
    "😀",
    "\uffff",
    "",
    "revoked",
    "Revoked",
    None,
    5,
]
SESSION_IDS = [WATCHED_CLIENT_SEARCH.session_id] * 4 + ["s1", "s2", "", None]
SOURCE_IPS = [WATCHED_CLIENT_SEARCH.source_ip] * 2 + ["10.0.0.1", "10.0.0.2", "::1", ""]
FINISH_REASONS = [
    "stop",
    "stop",
    "stop",
    "error",
    "error",
    "max_tokens",
    "unknown",
    "Error",
]
PREVIEWS = [
    "",
    "BECAUSE of\na rate-limit",
    "Échec: 100% 超时",
    "please Update",
    "cause ratelimit",
]
TOOL_LISTS = [
    [],
    [],
    ["Read"],
    ["Read", "Bash", "Read"],
    ["Bash", "Read"],
    [None, "", "read"],
]
INVALID_TIMESTAMPS = [
    "None",
    "",
    "1775822400",
    "2026-04-15",
    "2026-04-15T10:00:00+00:00",
    "2026-02-30 10:00:00",
    "2026-04-15 24:00:00",
    "2026-04-15 10:00:60",
    "2026-04-15 10:00:00.1234567",
    "2026-04-15 10:00:00.",
    "2026-04-15 10:00:00\n",
    "2026-4-5 10:00:00",
]
MESSAGES = [
    *["[{'role': 'user', 'content': 'again'}]"] * 9,
    "[{'role': 'user', 'content': [{'type': 'text', 'text': 'a\\x1b'}, {'type': 'text'}]}, None]",
    "[{'role': 'user', 'content': [{'type': 'text', 'text': 7}]}, {'role': 3, 'content': ('x',)}]",
    "[{'role': 'user', 'content': 'cut",
    "({'role': 'user', 'content': 'tuple'},)",
    "None",
    "",
]
PARAMETERS = [
    *["{}"] * 8,
    "{'max_tokens': 64, 'temperature': 1, 'top_p': 0.9, 'stream': False}",
    "{'max_tokens': 64.0, 'temperature': True, 'top_p': '0.9', 'stream': 1}",
    "{'max_tokens': 9223372036854775808, 'temperature': 1e-05, 'stop': ('a',)}",
    "{'max_tokens': 1, 'max_tokens': -2, 'top_p': 10000000000000000000000}",
    "[]",
]

# Gaps between calls, in seconds, at and just around every threshold used by a report.
_GAP_SECONDS = [0, 0, 0, 1e-6, 0.5, 0.5, 1, 1, 20, 30, 30, 59.999999, 60, 60, 60.000001]
_LONG_GAP_SECONDS = [660, 660.000001, 1800, 1800, 1800.000001, 3600, 3600.000001]
_LOG_BURST_STARTS = [
    "1969-12-31 23:58",
    "2026-03-08 01:50",
    "2026-03-31 23:50",
    "2026-04-19 22:00",
]
_FEED_BURST_STARTS = ["1969-12-31 23:58", "2026-04-30 23:00", "2026-05-04 22:00"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    logs = _generate_audit_logs(rng)
    store = _generate_call_store(rng, logs)
    return {
        "audit_logs": logs,
        "call_store": store,
        "call_changes": _generate_call_changes(rng, store),
        "bucket_objects": _generate_bucket_objects(rng, logs, store),
        "service_logs": _generate_service_logs(rng),
        "search_requests": _generate_search_requests(rng),
        "record_lookups": [
            {
                "lookup_id": n,
                "received_at": datetime(2026, 5, 1),
                "record_id": record_id,
            }
            for n, record_id in enumerate(
                ["c1"] * 20 + ["c2", "C2", "c2 ", "", "%", "' OR ''='"]
            )
        ],
        **_generate_config_tables(rng),
    }


def _generate_timestamps(
    rng: Random, burst_starts: list[str], burst_size: int
) -> list[datetime]:
    timestamps = []
    for burst_start in burst_starts:
        ts = datetime.fromisoformat(burst_start)
        for _ in range(burst_size):
            ts += timedelta(
                seconds=rng.choice(
                    _GAP_SECONDS if rng.random() < 0.9 else _LONG_GAP_SECONDS
                )
            )
            timestamps.append(ts)
    return timestamps


def _format_timestamp(rng: Random, ts: datetime) -> str:
    if rng.random() < 0.08:
        return rng.choice(INVALID_TIMESTAMPS)
    text = ts.isoformat(" ", "microseconds")
    return rng.choice([text, text.rstrip("0").rstrip(".")])


def _generate_device_id(rng: Random) -> str | None:
    return rng.choice(
        [WATCHED_CLIENT_SEARCH.device_id] * 2 + ["", None, f"d{rng.randrange(40)}"]
    )


def _generate_metadata(rng: Random, key_alias: object, device_id: str | None) -> str:
    text = repr(
        {
            "inner": {"user_api_key_alias": "decoy", "flags": (True, None)},
            "user_id": json.dumps(
                {"device_id": device_id, "session_id": rng.choice(SESSION_IDS)}
            ),
            "user_api_key_alias": key_alias,
            "model_group": rng.choice(MODEL_NAMES),
            "headers": {
                "x-forwarded-for": rng.choice([" 10.0.0.1 ,x"] * 9 + [None, [], ["a"]])
            },
        }
    )
    plain = text.replace("(True, None)", "[]")
    return rng.choice(
        [plain] * 15 + [text] * 5 + [plain[:-1], plain + "}", f"[{plain}]"]
    )


def _generate_audit_logs(rng: Random) -> list[dict]:
    records = []
    traffic_spike = [
        datetime(2026, 4, 5, 23, 59) + timedelta(seconds=n) for n in range(150)
    ]
    for ts in _generate_timestamps(rng, _LOG_BURST_STARTS, 130) + traffic_spike:
        key_alias = rng.choice(KEY_ALIASES)
        duration = timedelta(seconds=rng.choice([-1, 600, *_GAP_SECONDS]))
        call = {
            "id": f"c{rng.randrange(300)}",
            "start_time": _format_timestamp(rng, ts),
            "end_time": _format_timestamp(rng, ts + duration),
            "model": rng.choice(MODELS),
            "call_type": rng.choice([LARGE_TOOL_CALLS_SEARCH.call_type] * 3 + [""]),
            "prompt_tokens": rng.choice([0, 16, 400, 2000, -3]),
            "cached_tokens": rng.choice([0, 1, 1, 23, 500, -1]),
            "completion_tokens": rng.choice([0, 600, 1000]),
            "total_tokens": rng.choice([0, 999, 1000, 1000, 3000, -500]),
            "finish_reason": rng.choice(FINISH_REASONS),
            "has_tool_calls": rng.random() < 0.6,
            "tool_names": rng.choice(TOOL_LISTS),
            "message_count": rng.randrange(3),
            "user_message_preview": rng.choice(PREVIEWS),
            "response_preview": rng.choice(PREVIEWS),
            "device_id": (
                _generate_device_id(rng)
                if key_alias == "hot"
                else f"d{rng.randrange(2500)}"
            ),
            "session_id": rng.choice(SESSION_IDS),
            "source_ip": rng.choice(SOURCE_IPS),
            "raw_messages": rng.choice(MESSAGES),
            "raw_metadata": _generate_metadata(rng, key_alias, None),
            "raw_model_parameters": rng.choice(PARAMETERS),
        }
        overrides = [
            {},
            {},
            {"total_tokens": 7},
            {"raw_response": "x"},
            {"session_id": None},
        ]
        for _ in range(250 if not records else rng.choice([1, 1, 1, 2, 3])):
            written_at = ts + timedelta(
                seconds=rng.choice([-5, 70, 70, 71, 130, 20 * 86400])
            )
            partition = dict(
                zip(
                    ("year", "month", "day"),
                    str(written_at.date()).split("-"),
                    strict=True,
                )
            )
            bad_partition = rng.choice(
                [{}] * 40 + [{"month": "4"}, {"month": "035"}, {"year": "2031"}]
            )
            records.append(
                call
                | rng.choice(overrides)
                | partition
                | bad_partition
                | {"written_at": written_at}
            )
    log_seqs = rng.sample(range(-100, 10**12), len(records))
    return [
        make_log_row(log_seq, **record)
        for log_seq, record in zip(log_seqs, records, strict=True)
    ]


def _generate_call_store(rng: Random, logs: list[dict]) -> list[dict]:
    items = {}
    for log_row in rng.sample(logs, 200):
        overrides = [
            {},
            {},
            {"raw_response": None},
            {"model": None},
            {"id": f"new{len(items) % 9}"},
        ]
        item = {name: log_row.get(name) for name in STORE_SCHEMA.names} | rng.choice(
            overrides
        )
        item["ttl"] = rng.choice([None, -1, 0, 1777334400, 1777334401, 1777334400000])
        items[item["id"], item["start_time"]] = item
    null_item = dict.fromkeys(STORE_SCHEMA.names)
    empty_key_items = [
        null_item | {"id": "", "start_time": "x"},
        null_item | {"id": "timeless", "start_time": ""},
    ]
    return [*items.values(), *empty_key_items]


def _generate_call_changes(rng: Random, store: list[dict]) -> list[dict]:
    start_times = _generate_timestamps(rng, _FEED_BURST_STARTS, 70)
    new_keys = [
        (f"f{rng.randrange(200)}", _format_timestamp(rng, ts)) for ts in start_times
    ]
    spike_keys = [(f"storm{n}", f"2026-05-02 09:00:{n:02d}") for n in range(40)]
    item_keys = (
        new_keys
        + spike_keys
        + [(item["id"], item["start_time"]) for item in store[::3]]
    )
    event_names = ["INSERT"] * 6 + ["MODIFY"] * 4 + ["REMOVE"] * 2 + ["insert", None]
    changes = []
    for seq in range(600):
        call_id, start_time = rng.choice(item_keys)
        usage = f"prompt_tokens={rng.choice([0, 400])}, total_tokens={rng.choice([1000, None, 5])}"
        response = f"finish_reason='{rng.choice(FINISH_REASONS)}', message=Message(content='é\\n', role="
        row = change(
            seq * 3,
            rng.choice(event_names),
            id=rng.choice([call_id] * 30 + [None, "", " "]),
            startTime=start_time,
            model=rng.choice([*MODELS, None]),
            usage=rng.choice(
                [f"{usage}, completion_tokens=20, x_cached_tokens=30"] * 5 + [None]
            ),
            response=response + rng.choice(["", "Function(arguments='', name='Réad')"]),
            messages=rng.choice(MESSAGES),
            metadata=_generate_metadata(
                rng, rng.choice(KEY_ALIASES), _generate_device_id(rng)
            ),
        )
        row["changed_at"] = datetime(2026, 5, 1) + timedelta(
            minutes=30 * rng.randint(-6, 6)
        )
        if row["new_image"]:
            ttl = {"ttl": {"N": rng.choice(["17", "-5", "1.5", "9" * 20, " 3", None])}}
            malformed_key = rng.choice(
                [{}] * 30 + [{"id": {"N": "17"}}, {"startTime": {}}]
            )
            row["new_image"] = (
                row["new_image"] | ttl | malformed_key if seq % 50 else None
            )
        changes += [row] * (rng.choice([1, 1, 1, 2]) if seq != 1 else 300)
    rng.shuffle(changes)
    return changes


def _generate_bucket_objects(
    rng: Random, logs: list[dict], store: list[dict]
) -> list[dict]:
    def generate_log_line() -> str:
        overrides = [{}] * 8 + [
            {"extra": {"a": 1}},
            {"model": {"z": [1, 2.5], "a": None}, "id": 5, "device_id": True},
            {"total_tokens": None, "tool_names": None},
            {"total_tokens": rng.choice(["5", 5.0, 2**63, True, ""])},
            {"message_count": 2**31},
            {"has_tool_calls": rng.choice([0, "true"])},
            {"tool_names": rng.choice(["Read", [1], {}])},
        ]
        log_row = rng.choice(logs[-4:])
        fields = {name: log_row[name] for name in PUBLISHED_COLUMNS} | rng.choice(
            overrides
        )
        text = json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
        )
        malformed = [
            text[:40],
            text + "x",
            text + text,
            f"[{text}]",
            "{'id': 'a'}",
            "7",
            "null",
        ]
        return rng.choice(
            [text] * 12 + [text + "\r", " " + text, "{}", "", " \t\r", *malformed]
        )

    def generate_error_line() -> str:
        typed_id = {
            "S": rng.choice(
                [rng.choice(store)["id"], "timeless", "gone", "new1", "", 5]
            )
        }
        raw_record = json.dumps(
            {"id": rng.choice([typed_id] * 5 + [{"N": "1"}, "bare"])}
        )
        text = json.dumps(
            {"error": "x", "raw_record": rng.choice([raw_record] * 8 + ["{", None])}
        )
        return rng.choice([text] * 8 + [text[:-1], ""])

    prefixes = [
        f"logs/year=2026/month=02/day={day}/" for day in ("01", "02", "31") * 4
    ] + [
        "logs/year=2025/month=02/day=01/",
        "logs/year=2026/month=2/day=01/",
        "logs/year=2026/month=02/day=32/",
        "Logs/year=2026/month=02/day=01/",
        "old/logs/year=2026/month=02/day=01/",
        "athena-results/",
        *["errors/"] * 6,
    ]
    objects = []
    for n, prefix in enumerate(prefixes * 2):
        generate_line = (
            generate_error_line if prefix == "errors/" else generate_log_line
        )
        age = timedelta(days=rng.choice([7, 90, 180]), microseconds=rng.choice([-1, 0]))
        body = "\n".join(generate_line() for _ in range(rng.randrange(14)))
        objects.append((f"{prefix}{n}.json", datetime(2026, 5, 21) - age, body))
    objects.append(
        ("logs/year=2030/month=12/day=31/empty.json", datetime(2026, 5, 1), "")
    )
    return [
        dict(zip(("object_key", "written_at", "body"), row, strict=True))
        for row in objects
    ]


def _generate_service_logs(rng: Random) -> list[dict]:
    lines = []
    for line_id in range(150):
        request = {
            "route": rng.choice(["search", "search", "record", "", 3, None]),
            "status": rng.choice([200, 399, 400, 499, 500, 599, 600, "200", 200.0]),
            "latency_ms": rng.choice([10000, 10001, 20000.5, "20000", None]),
            "scanned_bytes": rng.choice([10**12, 1, "5", None]),
        }
        text = json.dumps(request)
        line = {
            "line_id": line_id,
            "logged_at": datetime(2026, 5, 21)
            + timedelta(
                hours=rng.choice([0, -1, -1774]), microseconds=rng.randint(-1, 1)
            ),
            "service": rng.choice(["query-api"] * 4 + ["Query-API"]),
            "message": rng.choice(
                [text] * 6 + [text[:-1], text + "}", "ok\nNO_ERRORS", "error"]
            ),
        }
        lines += [line] * rng.choice([1, 1, 3])
    return lines


def _generate_search_requests(rng: Random) -> list[dict]:
    values_by_field = {
        "model": [*MODELS, None, 5],
        "call_type": [LARGE_TOOL_CALLS_SEARCH.call_type, ""],
        "session_id": SESSION_IDS,
        "device_id": [WATCHED_CLIENT_SEARCH.device_id, "'; DROP TABLE x; --"],
        "source_ip": SOURCE_IPS,
        "finish_reason": FINISH_REASONS,
        "keyword": ["ÉCHEC", "update", "100%", "rate_limit", " of", "", ["x"]],
        "has_tool_calls": [True, True, False, "true", 1],
        "min_total_tokens": [0, -1, 1000, "1000", "0999", None, "-1", 1.0, True, 2**63],
        "page_size": [0, 1, 3, "7", 201, 2**63 - 1, None, -1, "", "9" * 19],
        "unknown": [{"a": 1}],
    }
    start_dates = ["1969-12-01", "2026-03-08", "2026-03-31", "2026-04-01"] * 5
    end_dates = ["2026-03-31", "2026-04-01", "2026-04-20", "2031-12-31"] * 5
    bad_dates = ["", None, 20260401, "2026-02-30", "2026-4-1", "2026-04-01\n"]
    bodies = [None, "", " ", "null", "[]", "{}", '{"start_date": "2026-04-01"']
    for _ in range(160):
        body = {
            "start_date": rng.choice(start_dates + bad_dates[:3]),
            "end_date": rng.choice(end_dates + bad_dates[3:]),
        }
        body |= {
            name: rng.choice(values)
            for name, values in values_by_field.items()
            if rng.random() < 0.2
        }
        bodies += [json.dumps(body)] * rng.choice([1, 1, 2])
    return [
        {"request_id": n, "received_at": datetime(2026, 5, 1), "body": body}
        for n, body in enumerate(bodies)
    ]


def _generate_config_tables(rng: Random) -> dict[str, list[dict]]:
    def generate_entitlements() -> dict:
        return {
            "models": rng.choice(
                [None, [], ["big", "big"], [None], ["small", None, "nick", ""]]
            ),
            "max_budget": rng.choice([None, 0.0, 0.01, 0.1, 0.3]),
            "budget_duration": rng.choice(["1mo", "1mo", "1MO", None]),
        }

    def generate_rate_limits() -> dict:
        return {
            "rpm_limit": rng.choice([None, 0, 1, 2]),
            "tpm_limit": rng.choice([None, 1000, 2000]),
            "max_parallel_requests": rng.choice([None, 1, 3]),
        }

    def make_rows(columns: str, *values: tuple) -> list[dict]:
        return [dict(zip(columns.split(), row, strict=True)) for row in values]

    team_by_key = {
        "hot": 1,
        "a": 1,
        "b": 2,
        "c": None,
        "d": 99,
        "é": 3,
        "😀": 4,
        "\uffff": 5,
        "": 2,
    }
    return {
        "api_keys": [
            {"key_alias": key, "team_id": team}
            | generate_entitlements()
            | generate_rate_limits()
            for key, team in team_by_key.items()
        ],
        "teams": [
            {"team_id": n, "team_alias": "team"} | generate_entitlements()
            for n in range(1, 9)
        ],
        "model_routes": make_rows(
            "route_id model_name model weight",
            (4, "big", f"north/{MODELS[0]}", 0.5),
            (2, "big", f"south/{MODELS[0]}", None),
            (3, "big", "relay/x/sonnet-v.", 2.0),
            (1, "small", "GPT-1.5", 0.0),
            (5, "nick", "hidden/", None),
        ),
        "model_aliases": make_rows(
            "alias_name model_name",
            ("nick", "big"),
            ("twice", "nick"),
            ("nowhere", "retired"),
        ),
        "model_prices": make_rows(
            "model input_price cached_price output_price",
            (MODELS[0], Decimal("12.5"), Decimal("0.0425"), Decimal("10")),
            ("GPT-1.5", Decimal("2"), None, Decimal("100")),
            ("half-priced", Decimal("1"), Decimal("1"), None),
            ("", Decimal("0"), None, Decimal("3")),
        ),
    }
