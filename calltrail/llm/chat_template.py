"""Column expressions that render and parse a lossless chat template.

A control token inside a text is escaped with a backslash after its first character; one that
already has backslashes there gets one more. Message text therefore cannot open or close a turn,
and everything else, such as code and markup, is left unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from calltrail.functions.common import eval_once

# Opening and closing delimiters per role. Other roles render as `[ROLE]name[TURN]text[/TURN]`.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_NAME_OPEN = "[ROLE]"
_NAME_CLOSE = "[TURN]"
_OTHER_CLOSE = "[/TURN]"

_CLOSING_DELIMITERS = [
    *(closer for _, closer in ROLE_DELIMITERS.values()),
    _OTHER_CLOSE,
]
_CONTROL_TOKENS = [
    *(opener for opener, _ in ROLE_DELIMITERS.values()),
    *_CLOSING_DELIMITERS,
    _NAME_OPEN,
    _NAME_CLOSE,
]
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in _CONTROL_TOKENS
)
_CLOSING_DELIMITER_PATTERN = "|".join(map(re.escape, _CLOSING_DELIMITERS))


def escape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_START_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn as a struct of `opener`, escaped `body` and `closer`."""
    opener = concat(lit(_NAME_OPEN), escape(role), lit(_NAME_CLOSE))
    closer = _OTHER_CLOSE
    for name, delimiters in ROLE_DELIMITERS.items():
        opener = when(role == name, delimiters[0]).otherwise(opener)
        closer = when(role == name, delimiters[1]).otherwise(closer)
    return struct(
        opener.alias("opener"), escape(text).alias("body"), closer.alias("closer")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""

    def build_turn(
        role: Column, segment: Column, opener_length: Column | int
    ) -> Column:
        text = unescape(substr(segment, lit(1) + opener_length))
        return struct(role.alias("role"), text.alias("text"))

    def parse(segment: Column) -> Column:
        parsed = eval_once(
            substring_index(segment, _NAME_CLOSE, 1),
            lambda header: build_turn(
                unescape(substr(header, lit(len(_NAME_OPEN) + 1))),
                segment,
                length(header) + len(_NAME_CLOSE),
            ),
        )
        for name, (opener, _) in ROLE_DELIMITERS.items():
            known_role_turn = build_turn(lit(name), segment, len(opener))
            parsed = when(segment.startswith(opener), known_role_turn).otherwise(parsed)
        return parsed

    return transform(
        array_remove(split(formatted, _CLOSING_DELIMITER_PATTERN), ""), parse
    )
