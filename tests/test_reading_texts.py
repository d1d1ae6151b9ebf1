"""Tests for parsing a call's raw text fields. All chat messages and malformed inputs are synthetic."""

import json
import time
from random import Random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size, to_json

from calltrail.functions import literal_fallback
from calltrail.functions.dict_entries import with_string_entries
from calltrail.functions.literals import ANY_LIST, with_parsed_literals
from calltrail.records.normalize import normalize
from calltrail.schema import TOKEN_COLUMNS
from tests import by_hand
from tests.support import collect_rows, table

RESPONSE_COLUMNS = ("finish_reason", "response_preview", "has_tool_calls", "tool_names")
MESSAGE_COLUMNS = ("message_count", "user_message_preview")
CLIENT_COLUMNS = ("device_id", "session_id", "source_ip")
EMPTY_CLIENT = ("", "", "")


def read(spark, source_column, texts, output_columns):
    """Normalize the input texts and map each one to a tuple of its output column values."""
    texts = list(texts)
    items_df = table(
        spark,
        "call_store",
        [{"ttl": n, source_column: text} for n, text in enumerate(texts)],
    )
    rows = normalize(items_df, "ttl").select("ttl", *output_columns).collect()
    return {texts[row.ttl]: tuple(row[1:]) for row in rows}


def parse_message_lists(spark, texts):
    items_df = table(spark, "call_store", [{"raw_messages": text} for text in texts])
    parsed_df = with_parsed_literals(items_df, value=("raw_messages", ANY_LIST))
    rows = collect_rows(
        parsed_df.select("raw_messages", to_json("value").alias("value"))
    )
    return {
        row["raw_messages"]: row["value"] and json.loads(row["value"]) for row in rows
    }


def generate_random_texts(fragments, count=1500):
    rng = Random(7)
    return {"".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)}


def test_token_counts(spark):
    cases = {
        "Usage(completion_tokens=8, prompt_tokens=90, total_tokens=98, d=D(reasoning_tokens=3), "
        "p=P(audio_tokens=None, cached_tokens=64))": (8, 90, 98, 64, 3),
        "max_total_tokens=1, étotal_tokens=2, 𝐀total_tokens=3, -total_tokens=004": (
            0,
            0,
            4,
            0,
            0,
        ),
        "😀total_tokens=5": (0, 0, 5, 0, 0),
        "provider_cached_tokens=5, cached_tokens=6": (0, 0, 0, 5, 0),
        "prompt_tokens=None, prompt_tokens=-1, prompt_tokens=٣, prompt_tokens=7": (
            0,
            7,
            0,
            0,
            0,
        ),
        f"total_tokens={2**63}, total_tokens=1, prompt_tokens={2**63 - 1}": (
            0,
            2**63 - 1,
            0,
            0,
            0,
        ),
        "Total_Tokens=5": (0, 0, 0, 0, 0),
        None: (0, 0, 0, 0, 0),
    }
    assert read(spark, "raw_usage", cases, TOKEN_COLUMNS) == cases


def test_response_fields(spark):
    def make_tool_calls(*names):
        return ", ".join(
            f"Function(arguments='{{\n}}', name='{name}')" for name in names
        )

    prefix = "message=Message(content="
    cases = {
        f"finish_reason='stop', {prefix}'a\\nb', role='x'": (
            "stop",
            "a\\nb",
            False,
            [],
        ),
        f"other_content='no', {prefix}'', role=": ("unknown", "", False, []),
        f"{prefix}\"it's\", role='x', extra_content='aside'": (
            "unknown",
            "aside",
            False,
            [],
        ),
        f"{prefix}'{'😀' * 501}',\n role=": ("unknown", "😀" * 500, False, []),
        "finish_reason='a-b', finish_reason='完了'": ("完了", "", False, []),
        make_tool_calls("Run", "Open", "Run", "run"): (
            "unknown",
            "",
            True,
            ["Run", "Open", "run"],
        ),
        make_tool_calls("web-search", "Open", "a.b"): ("unknown", "", True, ["Open"]),
        "garbage": ("unknown", "", False, []),
        None: ("unknown", "", False, []),
    }
    assert read(spark, "raw_response", cases, RESPONSE_COLUMNS) == cases


def test_repeated_unterminated_prefixes_parse_in_linear_time(spark):
    unterminated = "Function(arguments=message=Message(content='" * 20_000
    terminated = unterminated + ", name='Last')"
    start_time = time.monotonic()
    actual = read(spark, "raw_response", [unterminated, terminated], RESPONSE_COLUMNS)
    assert time.monotonic() - start_time < 10
    assert [actual[text][-1] for text in (unterminated, terminated)] == [[], ["Last"]]


def test_large_and_deeply_nested_literals_do_not_raise(spark):
    escapes = "\\'\n\x1b\U000e0041" * 40_000
    messages = [{"role": "user", "content": "a", "seen": None}] * 20_000
    large_literal = repr([*messages, {"role": "user", "content": escapes}])
    template = repr([{"role": "user", "content": [{"type": "text", "text": None}]}])
    nested_literals = [
        template.replace("None", f"{left * depth}1{right * depth}")
        for left, right in [("[", "]"), ("{'a': ", "}")]
        for depth in (150, 990, 5000)
    ]
    cases = {large_literal: (20_001, escapes[:500])} | dict.fromkeys(
        nested_literals, (0, "")
    )
    assert read(spark, "raw_messages", cases, MESSAGE_COLUMNS) == cases

    metadata = repr({"history": messages, "note": "\\\n" * 100_000, "key": "last"})
    items_df = table(spark, "call_store", [{"raw_metadata": metadata}])
    assert (
        with_string_entries(items_df, "raw_metadata", found="key").first().found
        == "last"
    )


def test_invalid_utf8_does_not_raise(spark):
    malformed_df = spark.range(1).select(
        lit(b"[('\xff',)]").cast("string").alias("text")
    )
    assert with_parsed_literals(malformed_df, value=("text", ANY_LIST)).select(
        size("value")
    ).first() == (1,)


def test_message_fields(spark):
    def user_message(content):
        return {"role": "user", "content": content}

    def text_block(value):
        return {"type": "text", "text": value}

    edge_case_text = "None: True, \\x41 '\" \x1b\n\U000e0041"
    cases = {
        repr(
            [
                user_message([text_block("a")]),
                {"role": "assistant", "content": "b"},
                user_message("c"),
            ]
        ): (3, "c"),
        repr(
            [
                user_message(
                    [text_block("a"), text_block("b"), {"type": "image", "text": "c"}]
                )
            ]
        ): (1, "b"),
        repr(
            [
                user_message("a"),
                user_message([text_block("b"), {"type": "text"}]),
                user_message(""),
                user_message(None),
            ]
        ): (4, "a"),
        repr(
            [
                user_message("a"),
                *[
                    user_message([text_block(v)])
                    for v in (None, False, 0, 0.0, (), b"")
                ],
            ]
        ): (7, "a"),
        repr(
            [
                user_message("a"),
                user_message((text_block("in a tuple"),)),
                user_message(5),
                "bare",
                None,
            ]
        ): (5, "a"),
        repr([user_message("a"), user_message([text_block(5)])]): (0, ""),
        repr([user_message("a"), user_message([text_block(b"bytes")])]): (0, ""),
        repr([user_message([text_block(5)]), user_message(" ")]): (2, " "),
        repr([user_message("0"), {7: {1, 2}}]): (2, "0"),
        repr([user_message(json.dumps([text_block("x")]))]): (
            1,
            '[{"type": "text", "text": "x"}]',
        ),
        repr([user_message(edge_case_text)]): (1, edge_case_text),
        repr([user_message("😀" * 501)]): (1, "😀" * 500),
        "[{'role': 'system', 'role': 'user', 'content': 'a' 'b',},]": (1, "ab"),
        '[{"role": "user", "content": "a", "name": null}]': (0, ""),
        "[{'role': 'user', 'content': 'a'}] and more": (0, ""),
        "[{'role': 'user', 'content': 'a'}, Message()]": (0, ""),
        repr((user_message("a"),)): (0, ""),
        repr(user_message("a")): (0, ""),
        "[" * 5000: (0, ""),
        "[]": (0, ""),
        None: (0, ""),
    }
    assert read(spark, "raw_messages", cases, MESSAGE_COLUMNS) == cases


def test_client_fields(spark):
    def make_metadata(
        user_id='{"device_id": "d", "session_id": "s"}',
        forwarded_for="10.0.0.1, 10.0.0.2",
    ):
        return repr({"user_id": user_id, "headers": {"x-forwarded-for": forwarded_for}})

    ip_only = ("", "", "10.0.0.1")
    cases = {
        make_metadata(): ("d", "s", "10.0.0.1"),
        make_metadata(forwarded_for="\xa0\t a b\x1c\n,c"): ("d", "s", "a b"),
        make_metadata('{"device_id": null}'): (None, "", "10.0.0.1"),
        make_metadata('{"device_id": 1.0, "session_id": {"z": [1], "a": 2}}', ""): (
            "1.0",
            '{"z":[1],"a":2}',
            "",
        ),
        make_metadata('{"device_id": "old", "device_id": "new"}', ""): ("new", "", ""),
        make_metadata("{}"): ip_only,
        make_metadata(' {"device_id": "d"}'): ip_only,
        make_metadata('{"device_id": "d"} x'): ip_only,
        make_metadata('{"device_id": "d"'): ip_only,
        make_metadata("{'device_id': 'd'}"): ip_only,
        make_metadata({"device_id": "d"}): ip_only,
        **{
            make_metadata(forwarded_for=value): ("d", "s", "")
            for value in (None, False, 0, [], (), {}, ",a")
        },
        **{
            make_metadata(forwarded_for=value): EMPTY_CLIENT
            for value in (["a"], ("a",), {"a"}, b"a", 1, True)
        },
        "{'headers': {'X-Forwarded-For': 'a'}}": EMPTY_CLIENT,
        "{'headers': [('x-forwarded-for', 'a')]}": EMPTY_CLIENT,
        make_metadata()[:-1] + ", 'limit': inf}": EMPTY_CLIENT,
        f"[{make_metadata()}]": EMPTY_CLIENT,
        None: EMPTY_CLIENT,
    }
    assert read(spark, "raw_metadata", cases, CLIENT_COLUMNS) == cases


@pytest.mark.parametrize(
    "source, by_rule, fragments",
    [
        (
            "raw_usage",
            by_hand.usage_fields,
            [f"{n}=" for n in TOKEN_COLUMNS] + list("017_é𝐀, -"),
        ),
        (
            "raw_response",
            by_hand.response_fields,
            [
                "finish_reason='",
                "message=Message(content='",
                "content='",
                "',",
                "role=",
                "')",
            ]
            + [
                "Function(arguments=",
                ", name='",
                ", name='A')",
                "', role=",
                *"'a查- \n",
            ],
        ),
    ],
)
def test_regex_extraction_matches_reference_on_fuzzed_input(
    spark, source, by_rule, fragments
):
    texts = generate_random_texts(fragments)
    expected = {text: tuple(by_rule(text).values()) for text in texts}
    assert read(spark, source, texts, by_rule("")) == expected


def test_literal_parsing_matches_python_on_fuzzed_input(spark):
    fragments = "None True null true NaN 'a' 'a' 'a': 1 1 - . e".split()
    fragments += [
        *"[]{},,,: '\"\\\t\n\x01",
        "0",
        "'\\/'",
        "'\\x4'",
        "'\\\\x41'",
        "'\\U0001f600'",
    ]
    rng = Random(3)
    texts = {
        f"[{''.join(rng.choices(fragments, k=rng.randrange(6)))}]"
        for _ in range(30_000)
    }
    for text, actual in parse_message_lists(spark, texts).items():
        expected = by_hand.parse_literal(text, list)
        assert (actual is None) == (expected is None), text
        assert actual == expected or "<" in json.dumps(actual), text


def test_dict_entry_extraction_matches_python(spark):
    keys = ["'key'", "'key'", "'name'", "'other'", "'other'", '"key"', "'k\\x65y'", "7"]
    values = [
        *"'a' 'b' '' 'é😀' None True -1.5".split(),
        "[1, 'a']",
        "{'key': 'inner'}",
    ] * 3
    values += [
        "'a\\nb'",
        "'a\nb'",
        '"it\'s"',
        *"'None' 01 (1,) [[[[[]]]]] [1} null '".split(),
    ]
    rng = Random(4)
    texts = {None, ""}
    for _ in range(8000):
        items = [
            f"{rng.choice(keys)}: {rng.choice(values)}" for _ in range(rng.randrange(5))
        ]
        texts.add(
            "{"
            + ", ".join(items)
            + rng.choice(["}"] * 12 + ["", "}}", ", }", "}\n", "]"])
        )
    items = table(spark, "call_store", [{"raw_metadata": text} for text in texts])
    for row in with_string_entries(
        items, "raw_metadata", first="key", second="name"
    ).collect():
        parsed_values = map(
            (by_hand.parse_literal(row.raw_metadata, dict) or {}).get, ["key", "name"]
        )
        expected = [
            value if isinstance(value, str) else None for value in parsed_values
        ]
        assert [row.first, row.second] == expected, row.raw_metadata


_STRINGS = (
    st.text()
    | st.text("\\'\"xuU0N\x00\x1b\U000e0041")
    | st.sampled_from(["None", "True"])
)
_SCALARS = st.none() | st.booleans() | st.integers(-(2**63), 2**63) | _STRINGS
_VALUES = st.recursive(
    _SCALARS | st.floats(allow_nan=False, allow_infinity=False),
    lambda inner: st.lists(inner, max_size=4)
    | st.dictionaries(_STRINGS, inner, max_size=4),
    max_leaves=12,
)


def test_list_reprs_round_trip_without_python_fallback(spark, monkeypatch):
    values = []

    @settings(
        max_examples=600,
        database=None,
        derandomize=True,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(st.lists(_VALUES, max_size=4))
    def collect_examples(value):
        values.append(value)

    collect_examples()
    monkeypatch.setattr(literal_fallback, "_as_json", lambda text: None)
    assert parse_message_lists(spark, map(repr, values)) == {
        repr(value): value for value in values
    }


def test_rejects_list_literal_with_trailing_text(spark):
    list_literal = "[{'role':'user','content':'hi'}]"
    texts = [
        list_literal + "],'closed':True}",
        list_literal + "],'more':[1",
        "[]],'values':[" + list_literal,
    ]
    assert set(read(spark, "raw_messages", texts, MESSAGE_COLUMNS).values()) == {
        (0, "")
    }
