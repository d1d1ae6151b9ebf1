"""Column expressions for call costs and budgets.

Prices are USD per million tokens, so tokens times price is an exact decimal number of
micro-dollars. Amounts are summed in that unit and cast to floating point only for display.
Cost is linear in the billed tokens, so tokens can be aggregated per model before pricing.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, least, lit, when
from pyspark.sql.types import DecimalType

from calltrail.functions.common import ColumnOrName, as_column, null_to_false

# The widest type that can be scaled to dollars without precision loss.
MICRO_USD = DecimalType(31, 4)


def billed_tokens() -> dict[str, Column]:
    """Split a call's token counts by billing rate. Reasoning tokens are included in the output."""
    cached = least("cached_tokens", "prompt_tokens")
    return {
        "billed_input": col("prompt_tokens") - cached,
        "billed_cached": cached,
        "billed_output": col("completion_tokens"),
    }


def is_priced() -> Column:
    return col("input_price").isNotNull() & col("output_price").isNotNull()


def _cached_price() -> Column:
    return coalesce("cached_price", "input_price")


def cost() -> Column:
    """Return the cost in micro-dollars from billed tokens and prices, or null if unpriced."""
    return (
        col("billed_input") * col("input_price")
        + col("billed_cached") * _cached_price()
        + col("billed_output") * col("output_price")
    ).cast(MICRO_USD)


def spend() -> Column:
    """Return the micro-dollars charged against a budget: the cost, or 0 if unpriced."""
    return coalesce(cost(), lit(0).cast(MICRO_USD))


def cache_saving() -> Column:
    """Return the micro-dollars saved by prompt caching, or null if unpriced."""
    return when(
        is_priced(), col("billed_cached") * (col("input_price") - _cached_price())
    )


def to_usd(micro_usd: ColumnOrName) -> Column:
    return (as_column(micro_usd).cast(MICRO_USD) * lit(Decimal("0.000001"))).cast(
        "double"
    )


def exceeds_budget(micro_usd: ColumnOrName) -> Column:
    """Check whether an amount exceeds the row's `max_budget`. A null budget is unlimited."""
    return null_to_false(to_usd(micro_usd) > col("max_budget"))


def resets_monthly() -> Column:
    """Check whether the row's budget resets each calendar month. Other budgets never reset."""
    return col("budget_duration").eqNullSafe("1mo")
