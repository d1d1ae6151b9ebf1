"""Forecast each team's month-end spend."""

import calendar
from datetime import date, datetime, time, timedelta
from itertools import accumulate
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    greatest,
    lit,
    percentile_approx,
    size,
    sqrt,
    try_divide,
    when,
)

from calltrail.functions import pricing
from calltrail.reports.spend import priced_usage
from calltrail.sources.workspace import checkpoint

HISTORY_DAYS = 28

# Target fraction of teams whose actual spend stays within the forecast's upper bound.
COVERAGE = 0.95

# Day-of-week factors are shrunk toward an average day, with a prior of this many observed days.
_PRIOR_DAYS = 0.25

_DAY = timedelta(days=1)


def team_spend(
    logs: DataFrame,
    keys: DataFrame,
    teams: DataFrame,
    prices: DataFrame,
    through: date | None = None,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Forecast month-end spend, one row per team, from calls up to and including `through`.

    `through` defaults to the date of the last log write, counting only the fraction of that day
    elapsed at the time. Each team's mean daily spend over `history_days` is extrapolated to the
    remaining days, weighted by day-of-week seasonality across all teams.
    `forecast_high_usd` adds the margin that would have covered `COVERAGE` of the teams in a
    backtest on the most recent days. Budgets that never reset also include prior months' spend.

    `outlook` is the first match among 'no_budget', 'exceeded', 'will_exceed' (based on the
    forecast), 'at_risk' (based on its upper bound) and 'on_track'. For 'will_exceed',
    `exhausted_on` is the date on which spend is expected to exceed the budget.
    """
    through, elapsed_fraction = (through, 1.0) if through else _get_log_cutoff(logs)
    daily_spend = checkpoint(
        priced_usage(logs, prices, "day")
        .join(keys, "key_alias")
        .groupBy("team_id", col("start_day").cast("date").alias("day"))
        .agg(pricing.to_usd(F.sum("spend")).alias("usd"))
    ).filter(col("day") <= through)
    days_left = calendar.monthrange(through.year, through.month)[1] - through.day
    # Collect one total per day, covering both the forecast and its backtest.
    recent_spend = daily_spend.filter(
        col("day") > through - (history_days + days_left) * _DAY
    )
    daily_totals = dict(recent_spend.groupBy("day").sum("usd").collect())

    weights, rates = _project_spend(
        daily_spend,
        teams,
        daily_totals,
        through,
        elapsed_fraction,
        history_days,
        days_left,
    )
    mtd_spend = col("spend_usd")
    rate = col("daily_usd")
    budget = col("max_budget")
    remaining_spend = rate * sum(weights)
    margin = col("spread") * _backtest(
        daily_spend, teams, daily_totals, through, history_days, days_left
    )
    carried_over = when(pricing.resets_monthly(), 0.0).otherwise(col("earlier_usd"))

    def exceeds_budget(additional_spend: Column) -> Column:
        # Round to micro-dollars so that floating-point summation order cannot break an exact tie.
        return F.round(carried_over + mtd_spend + additional_spend, 6) > budget

    outlook = (
        when(budget.isNull(), "no_budget")
        .when(exceeds_budget(lit(0.0)), "exceeded")
        .when(exceeds_budget(remaining_spend), "will_exceed")
        .when(exceeds_budget(remaining_spend + margin), "at_risk")
        .otherwise("on_track")
    )
    cumulative_weights = lit(list(accumulate(weights))).cast("array<double>")
    days_covered = size(
        F.filter(cumulative_weights, lambda weight: ~exceeds_budget(rate * weight))
    )
    exhausted_on = when(outlook == "will_exceed", date_add(lit(through), days_covered))
    amounts = {
        "spend_usd": mtd_spend,
        "daily_usd": rate,
        "forecast_usd": mtd_spend + remaining_spend,
        "forecast_high_usd": mtd_spend + remaining_spend + margin,
    }
    is_current_month = col("day") >= through.replace(day=1)
    spend_to_date = daily_spend.groupBy("team_id").agg(
        F.sum(when(is_current_month, col("usd"))).alias("spend_usd"),
        F.sum(when(~is_current_month, col("usd"))).alias("earlier_usd"),
    )
    return (
        rates.join(spend_to_date, "team_id", "left")
        .fillna(0.0, spend_to_date.columns[1:])
        .withColumns({"outlook": outlook, "exhausted_on": exhausted_on})
        .select(
            "team_id",
            "team_alias",
            lit(through).alias("through"),
            "max_budget",
            *[F.round(amount, 6).alias(name) for name, amount in amounts.items()],
            "outlook",
            "exhausted_on",
        )
    )


def _get_log_cutoff(logs: DataFrame) -> tuple[date, float]:
    """Return the date of the last log write and the fraction of that day elapsed at the time."""
    last_write = logs.agg(F.max("written_at")).first()[0] or datetime.now()
    return (
        last_write.date(),
        (last_write - datetime.combine(last_write.date(), time())) / _DAY,
    )


def _project_spend(
    daily_spend: DataFrame,
    teams: DataFrame,
    daily_totals: dict[date, float],
    through: date,
    elapsed_fraction: float,
    history_days: int,
    horizon_days: int,
) -> tuple[list[float], DataFrame]:
    """Return the forecast day weights, and teams with `daily_usd` and standard error (`spread`).

    A weight is a day's expected spend as a multiple of an average day. The first weight covers
    the remainder of `through`.
    """
    window = [through - offset * _DAY for offset in range(history_days)]
    start_date = max(window[-1], min([through, *daily_totals]))
    day_fractions = {day: 1.0 for day in window if day >= start_date} | {
        through: elapsed_fraction
    }
    observed_days = max(sum(day_fractions.values()), 1.0)
    mean = sum(daily_totals.get(day, 0.0) for day in day_fractions) / observed_days

    def weekday_factor(days_ahead: int) -> float:
        same_weekdays = [
            day for day in day_fractions if (day - through).days % 7 == days_ahead % 7
        ]
        relative_spend = sum(
            daily_totals.get(day, 0.0) / mean if mean else day_fractions[day]
            for day in same_weekdays
        )
        return (relative_spend + _PRIOR_DAYS) / (
            sum(map(day_fractions.get, same_weekdays)) + _PRIOR_DAYS
        )

    weights = [
        weekday_factor(0) * (1 - elapsed_fraction),
        *map(weekday_factor, range(1, horizon_days + 1)),
    ]
    usd, rate = col("usd"), col("daily_usd")
    recent_by_team = daily_spend.filter(
        col("day").between(start_date, through)
    ).groupBy("team_id")
    moments = recent_by_team.agg(
        (F.sum(usd) / observed_days).alias("daily_usd"),
        (F.sum(usd * usd) / observed_days).alias("daily_square"),
        avg(usd * usd).alias("burst_square"),
    )
    # Spend is bursty, and an inactive team may become active. Every team's variance therefore
    # includes one burst of the median size across teams.
    median_burst_square = (
        moments.agg(percentile_approx("burst_square", 0.5)).first()[0] or 0.0
    )
    variance = (
        greatest(col("daily_square") - rate * rate, lit(0.0))
        + median_burst_square / observed_days
    )
    # The standard error covers both day-to-day variance and uncertainty in the estimated mean.
    remaining_days = horizon_days + 1 - elapsed_fraction
    rates = teams.join(moments, "team_id", "left").fillna(0.0, moments.columns[1:])
    return weights, rates.withColumn(
        "spread", sqrt(variance * (remaining_days + remaining_days**2 / observed_days))
    )


def _backtest(
    daily_spend: DataFrame,
    teams: DataFrame,
    daily_totals: dict[date, float],
    through: date,
    history_days: int,
    horizon_days: int,
) -> float:
    """Return the `COVERAGE` quantile of teams' standardized forecast errors on recent days.

    The result is floored at the normal quantile, which is also the fallback without history.
    """
    holdout_days = min(
        horizon_days, (through - min(daily_totals, default=through)).days // 2
    )
    cutoff = through - holdout_days * _DAY
    weights, rates = _project_spend(
        daily_spend, teams, daily_totals, cutoff, 1.0, history_days, holdout_days
    )
    actual_spend = (
        daily_spend.filter(col("day") > cutoff)
        .groupBy("team_id")
        .agg(F.sum("usd").alias("usd"))
    )
    forecast_error = coalesce("usd", lit(0.0)) - col("daily_usd") * sum(weights)
    quantile = percentile_approx(try_divide(forecast_error, "spread"), COVERAGE)
    (empirical_quantile,) = (
        rates.join(actual_spend, "team_id", "left").agg(quantile).first()
    )
    return max(empirical_quantile or 0.0, NormalDist().inv_cdf(COVERAGE))
