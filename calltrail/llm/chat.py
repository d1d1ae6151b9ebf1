"""Format conversations as training windows within a token budget, using only SQL functions.

Prefix sums give each turn its token offsets in the conversation. A fixed grid over those offsets
determines the window in which a turn is new, so windows are computed independently and a
conversation of any length can be distributed across tasks. Each window also includes the system
turn and as many immediately preceding turns as fit. These are context only: each assistant text
is a target exactly once. Planning uses only token counts. Texts are joined to the plan only for
multi-window conversations; the rest are shuffled once, for assembly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    every,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from calltrail.functions.common import null_to_empty
from calltrail.llm.chat_template import parse_turns, render_turn, unescape
from calltrail.operators.joins import broadcast_if_small
from calltrail.operators.latest import deduplicate_by_key
from calltrail.operators.ordered import with_running_totals_and_lags
from calltrail.sources.workspace import ScratchSpace, checkpoint

_DELIMITER_TOKENS = 2
_MAX_TURN = 2**63 - 1
_ORDER_COLUMNS = ["turn", "role", "text_hash"]
_CONTENT_KEY = ["conv_id", *_ORDER_COLUMNS]
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per run of up to four alphanumerics, and per other non-space character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}+|\S"))


def format_windows(
    conversations_df: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Format rows (`conv_id`, `turn`, `role`, `text`) as windows of at most `budget` tokens.

    A window repeats a leading system turn and up to `history` tokens of complete earlier turns.
    Its columns are `conv_id`, `first_turn` (zero-based index of its first new turn), `n_repeated`
    (number of context turns before that one), `n_tokens`, `over_budget`, `is_whole` (whether it is
    the conversation's only window), `text` and `loss_spans` (the zero-based `start` and `length`,
    in code points, of each new assistant text).

    Turns are never truncated: an oversized turn gets a window flagged `over_budget`. A null role
    or text is treated as ''. Null turn numbers sort last, ties are broken by role and text hash,
    and duplicate rows count as separate turns. Rows with a null `conv_id` are dropped, empty
    input produces no windows, and other columns are ignored.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be from 0 to below the budget")
    role = null_to_empty("role")
    text = null_to_empty("text")
    messages_df = conversations_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce("turn", lit(_MAX_TURN)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        xxhash64(text).alias("text_hash"),
    )
    n_tokens = (count_tokens(col("text")) + _DELIMITER_TOKENS).alias("tokens")
    # The temporary planning tables are deleted before any text is shuffled.
    with ScratchSpace(messages_df.sparkSession) as scratch:
        turns_df = scratch.table(
            _with_turn_positions(
                scratch.table(messages_df.select(*_CONTENT_KEY, n_tokens))
            )
        )
        system_df = turns_df.filter("is_system")
        offsets_df = _with_token_offsets(turns_df, system_df, budget, history)
        spans_df = scratch.table(_window_spans(offsets_df))
        split_ids_df = broadcast_if_small(
            spans_df.filter(col("first_turn") > 0).select("conv_id").distinct()
        )
        plan_inputs = (
            df.join(split_ids_df, "conv_id", "semi")
            for df in (offsets_df, spans_df, system_df)
        )
        plan_df = checkpoint(_assign_turns_to_windows(*plan_inputs))
        windows_df = checkpoint(spans_df.select("conv_id", "first_turn", "new_tokens"))
    return _assemble_windows(
        _window_texts(messages_df, plan_df, split_ids_df), windows_df, budget
    )


def parse_new_turns(windows_df: DataFrame) -> DataFrame:
    """Parse each window, adding its new `turns` (`role`, `text`) and `targets`, both unescaped."""

    def extract_target(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["length"]))

    turns = F.filter(
        parse_turns(col("text")), lambda _, index: index >= col("n_repeated")
    )
    return windows_df.withColumns(
        {"turns": turns, "targets": transform("loss_spans", extract_target)}
    )


def _with_turn_positions(counts_df: DataFrame) -> DataFrame:
    """Add each turn's index (`place`), running total of `tokens` (`end`) and `is_system` flag."""
    totals = {"end": col("tokens"), "so_far": lit(1)}
    totals_df = with_running_totals_and_lags(
        counts_df, ["conv_id"], _ORDER_COLUMNS, totals=totals
    )
    return totals_df.select(
        *_CONTENT_KEY,
        (col("so_far") - 1).alias("place"),
        "tokens",
        "end",
        ((col("so_far") == 1) & (col("role") == "system")).alias("is_system"),
    )


def _with_token_offsets(
    turns_df: DataFrame, system_df: DataFrame, budget: int, history: int
) -> DataFrame:
    """Add `start` and `end` offsets. The system turn has zero width but reduces capacity (`room`)."""
    reserved = coalesce("system_tokens", lit(0))
    capacity = greatest(budget - reserved, lit(1))
    system_tokens_df = system_df.select("conv_id", col("tokens").alias("system_tokens"))
    return turns_df.join(system_tokens_df, "conv_id", "left").withColumns(
        {
            "start": greatest(col("end") - col("tokens") - reserved, lit(0)),
            "end": col("end") - reserved,
            "room": capacity,
            "stride": capacity - least(lit(history), floor(capacity / 2)),
        }
    )


def _window_spans(offsets_df: DataFrame) -> DataFrame:
    """Compute each window's range of new turns and the start offset of its context (`since`).

    Grid cell c covers `room` tokens from c * stride, so cells overlap. A turn is new in the first
    cell that contains its end; if it starts before that cell, it gets its own window.
    """
    start, end, capacity, stride = map(col, ("start", "end", "room", "stride"))
    cell = greatest(ceil((end - capacity) / stride), lit(0))
    context_start = greatest(
        F.min(start) - (capacity - stride), F.max(end) - capacity, lit(0)
    )
    return offsets_df.groupBy(
        "conv_id", capacity, stride, cell, start < cell * stride
    ).agg(
        F.min("place").alias("first_turn"),
        F.max("place").alias("last_turn"),
        least(context_start, F.min(start)).alias("since"),
        F.max(start).alias("last_start"),
        F.sum("tokens").alias("new_tokens"),
    )


def _assign_turns_to_windows(
    offsets_df: DataFrame, spans_df: DataFrame, system_df: DataFrame
) -> DataFrame:
    """Return one row per turn in each window, using a range join bucketed by start offset."""

    def to_bucket(offset_col: str) -> Column:
        return floor(col(offset_col) / col("stride"))

    buckets = explode(sequence(to_bucket("since"), to_bucket("last_start"))).alias(
        "stretch"
    )
    windows_df = spans_df.select("conv_id", "first_turn", "last_turn", "since", buckets)
    in_window = (col("start") >= col("since")) & (col("place") <= col("last_turn"))
    non_system_df = offsets_df.filter(~col("is_system")).withColumn(
        "stretch", to_bucket("start")
    )
    window_turns_df = non_system_df.join(windows_df, ["conv_id", "stretch"]).filter(
        in_window
    )
    window_system_df = spans_df.select("conv_id", "first_turn").join(
        system_df, "conv_id"
    )
    columns = [*_CONTENT_KEY, "first_turn", "place", "tokens"]
    return window_turns_df.select(*columns).union(window_system_df.select(*columns))


def _window_texts(
    messages_df: DataFrame, plan_df: DataFrame, split_ids_df: DataFrame
) -> DataFrame:
    """Assign texts to windows. Split conversations follow `plan_df`; the rest get one window."""
    is_new = col("place") >= col("first_turn")
    texts_df = deduplicate_by_key(
        messages_df.join(split_ids_df, "conv_id", "semi"), _CONTENT_KEY
    )
    split_df = plan_df.join(texts_df, _CONTENT_KEY).select(
        *messages_df.columns,
        "first_turn",
        is_new.alias("is_new"),
        when(is_new, 0).otherwise(col("tokens")).alias("repeated_tokens"),
        lit(False).alias("is_whole"),
    )
    defaults = {"first_turn": 0, "is_new": True, "repeated_tokens": 0, "is_whole": True}
    unsplit_df = messages_df.join(split_ids_df, "conv_id", "anti")
    return split_df.unionByName(
        unsplit_df.withColumns({k: lit(v) for k, v in defaults.items()})
    )


def _assemble_windows(
    window_texts_df: DataFrame, windows_df: DataFrame, budget: int
) -> DataFrame:
    def format_turn(turn: Column) -> Column:
        return concat(*(turn["part"][name] for name in ("opener", "body", "closer")))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["part"]["opener"])
        span = struct(
            start.alias("start"), F.length(turn["part"]["body"]).alias("length")
        )
        spans = when(turn["is_target"], array_append(acc["spans"], span))
        length = acc["length"] + F.length(format_turn(turn))
        return struct(
            length.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    is_new = col("is_new")
    window_key = ["conv_id", "first_turn"]
    turn = struct(
        *_ORDER_COLUMNS,
        is_new,
        (is_new & (col("role") == "assistant")).alias("is_target"),
        render_turn(col("role"), col("text")).alias("part"),
    )
    initial_acc = struct(
        lit(0).alias("length"), array().cast(_SPANS_TYPE).alias("spans")
    )
    return (
        window_texts_df.repartition(*window_key)
        .groupBy(*window_key)
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            count_if(~is_new).alias("n_repeated"),
            F.sum("repeated_tokens").alias("repeated_tokens"),
            every("is_whole").alias("is_whole"),
        )
        .join(windows_df, window_key)
        .withColumn("n_tokens", col("new_tokens") + col("repeated_tokens"))
        .select(
            *("conv_id", "first_turn", "n_repeated", "n_tokens"),
            (col("n_tokens") > budget).alias("over_budget"),
            "is_whole",
            array_join(transform("turns", format_turn), "").alias("text"),
            aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
                "loss_spans"
            ),
        )
    )
