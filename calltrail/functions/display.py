"""Display values for published calls in the audit UI."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, substring_index, when

from calltrail.functions.common import (
    ColumnOrName,
    as_column,
    empty_to_null,
    null_to_empty,
)
from calltrail.schema import LIST_COLUMNS

# Model families in order of precedence, and the finish reasons that count as failure or success.
MODEL_FAMILIES = ("opus", "sonnet", "haiku", "gpt", "gemini")
FAILED_REASONS = ("max_tokens", "error")
ERROR_REASON = "error"
OK_REASON = "stop"


def is_failure(finish_reason: ColumnOrName) -> Column:
    """Check whether a call ended in an error or hit the token limit."""
    return as_column(finish_reason).isin(*FAILED_REASONS)


def model_family(model: ColumnOrName) -> Column:
    matches = [when(lower(model).contains(family), family) for family in MODEL_FAMILIES]
    return coalesce(*matches, lit("other"))


def model_label(model: ColumnOrName) -> Column:
    """Strip the dotted region and vendor prefix and the `-v` version suffix from a model ID."""
    short_name = substring_index(substring_index(model, ".", -1), "-v", 1)
    return coalesce(empty_to_null(short_name), model)


def cached_percent(cached_tokens: ColumnOrName, prompt_tokens: ColumnOrName) -> Column:
    """Return the cached percentage of prompt tokens to one decimal place, or 0 with no prompt."""
    # Use decimals because floating-point division can round ties the wrong way.
    cached, prompt = (
        as_column(n).cast("decimal(19,0)") for n in (cached_tokens, prompt_tokens)
    )
    return when(
        prompt > 0, (F.round(cached / prompt, 3) * 100).cast("double")
    ).otherwise(0.0)


def format_as_strings(df: DataFrame) -> DataFrame:
    """Cast `LIST_COLUMNS` to strings in the result file format: `[a, b]`, `true`, '' for null."""
    return df.withColumns(
        {name: null_to_empty(col(name).cast("string")) for name in LIST_COLUMNS}
    )
