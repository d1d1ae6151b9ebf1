"""Cost, budget and monthly chargeback reports. Calls to unpriced models count as zero spend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, struct, when

from calltrail.functions import pricing
from calltrail.functions.times import time_label
from calltrail.operators.joins import broadcast_if_small
from calltrail.operators.ordered import with_running_totals_and_lags
from calltrail.records.calls import get_latest_calls, get_timed_calls, with_caller
from calltrail.schema import CALL_KEY


def with_prices(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the billed token counts and model prices required by the pricing functions."""
    return calls.withColumns(pricing.billed_tokens()).join(prices, "model", "left")


def priced_usage(logs: DataFrame, prices: DataFrame, unit: str) -> DataFrame:
    """Aggregate calls, tokens and spend by API key, model and `start_month` or `start_day`.

    `spend` is in micro-dollars. Aggregating before joining avoids skew from hot keys or models,
    and runs the decimal arithmetic only once per group.
    """
    metrics = pricing.billed_tokens() | {
        "total_tokens": col("total_tokens"),
        "calls": lit(1),
    }
    return (
        get_timed_calls(with_caller(logs))
        .groupBy(
            "key_alias", "model", time_label("start_time", unit).alias(f"start_{unit}")
        )
        .agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
        .join(prices, "model", "left")
        .withColumn(
            "unpriced_calls", when(pricing.is_priced(), 0).otherwise(col("calls"))
        )
        .withColumn("spend", pricing.spend())
    )


def _budget_period(month: Column) -> Column:
    return when(pricing.resets_monthly(), month).otherwise("all").alias("budget_period")


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def call_costs(logs: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each call's cost and prompt cache savings. Both are null for unpriced models."""
    return with_prices(get_latest_calls(logs), prices).select(
        *CALL_KEY,
        "model",
        pricing.to_usd(pricing.cost()).alias("cost_usd"),
        pricing.to_usd(pricing.cache_saving()).alias("cache_saving_usd"),
    )


def key_budgets(logs: DataFrame, api_keys: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each known API key's spend with its budget, per budget period."""
    budget = col("max_budget")
    return (
        priced_usage(logs, prices, "month")
        .join(api_keys, "key_alias")
        .groupBy("key_alias", _budget_period(col("start_month")), "max_budget")
        .agg(*_sums("calls", "unpriced_calls", "spend"))
        .withColumn("spend_usd", pricing.to_usd("spend"))
        .withColumn("used_share", when(budget > 0, col("spend_usd") / budget))
        .withColumn("over_budget", pricing.exceeds_budget("spend"))
        .drop("max_budget", "spend")
    )


def budget_exhaustion(
    logs: DataFrame, api_keys: DataFrame, teams: DataFrame, prices: DataFrame
) -> DataFrame:
    """Find the first call that took cumulative spend over budget, per team and budget period."""
    team_budgets = teams.select("team_id", "max_budget", "budget_duration").dropna(
        subset="max_budget"
    )
    budgets = broadcast_if_small(
        api_keys.select("key_alias", "team_id").join(team_budgets, "team_id")
    )
    charges = (
        with_prices(
            get_timed_calls(with_caller(logs)).join(budgets, "key_alias"), prices
        )
        .withColumn("spend", pricing.spend())
        .select(
            "team_id",
            _budget_period(time_label("start_time", "month")),
            "max_budget",
            *CALL_KEY,
            "spend",
        )
    )
    group_keys = ["team_id", "budget_period"]
    totals = {"call_no": lit(1), "spend_then": col("spend")}
    call_struct = struct("call_no", *CALL_KEY, "spend_then")
    over_budget_call = when(pricing.exceeds_budget("spend_then"), call_struct)
    return (
        with_running_totals_and_lags(
            charges, group_keys, ["start_time", "id"], totals=totals
        )
        .groupBy(*group_keys)
        .agg(
            F.min(over_budget_call).alias("crossing"),
            count("*").alias("calls"),
            *_sums("spend"),
        )
        .filter(col("crossing").isNotNull())
        .select(
            *group_keys,
            "crossing.id",
            "crossing.start_time",
            pricing.to_usd("crossing.spend_then").alias("spend_then_usd"),
            (col("calls") - col("crossing.call_no")).alias("calls_after"),
            pricing.to_usd("spend").alias("spend_usd"),
        )
    )


def chargeback(logs: DataFrame, api_keys: DataFrame, prices: DataFrame) -> DataFrame:
    """Roll up monthly spend by team and model. Calls with no team have a null `team_id`."""
    month_key = ["start_month"]
    grouping_sets = [
        month_key,
        [*month_key, "team_id"],
        [*month_key, "team_id", "model"],
    ]
    grain = (
        when(grouping("team_id") == 1, "month")
        .when(grouping("model") == 1, "team")
        .otherwise("model")
    )
    counts = ("calls", "unpriced_calls", "total_tokens")
    return (
        priced_usage(logs, prices, "month")
        .join(api_keys, "key_alias", "left")
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            grain.alias("grain"),
            *_sums(*counts),
            pricing.to_usd(F.sum("spend")).alias("spend_usd"),
        )
        .select("start_month", "grain", "team_id", "model", *counts, "spend_usd")
    )
