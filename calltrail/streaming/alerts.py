"""Streaming alerts on failures, rate limits and budgets.

Each job maintains a narrow ledger of the calls it has counted, and a table of totals. A batch
applies only changes not yet in the ledger, and updates only the affected totals. Totals are
checked against the limits supplied at startup; restart the job to pick up new limits or prices.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from calltrail.functions import pricing, printed
from calltrail.functions.display import is_failure
from calltrail.records.calls import with_caller
from calltrail.records.normalize import with_token_counts
from calltrail.reports.limits import rate_limit_flags
from calltrail.reports.reliability import ALLOWED_FAILURES
from calltrail.reports.spend import with_prices
from calltrail.schema import BOOLEAN, LONG, STRING, build_schema
from calltrail.streaming.ledger import (
    LEDGER_KEY,
    CallLedger,
    extract_timestamped_writes,
    compute_updated_totals,
)
from calltrail.streaming.live_table import LiveTable
from calltrail.streaming.upserts import UpsertTable


def _writes_with_usage(changes: DataFrame) -> DataFrame:
    return (
        extract_timestamped_writes(changes)
        .transform(with_token_counts)
        .transform(with_caller)
    )


class FailureAlerts(LiveTable):
    """Minutes in which a model exceeded the failure limit. A call that ever failed counts once."""

    def __init__(
        self, spark: SparkSession, root: str, max_failures: int = ALLOWED_FAILURES
    ):
        super().__init__(root)
        self._allowed = max_failures
        group_schema = build_schema(start_minute=STRING, model=STRING)
        failure_schema = build_schema(LEDGER_KEY, group_schema)
        alert_schema = build_schema(group_schema, failures=LONG, raised=BOOLEAN)
        self._failures = UpsertTable(
            spark, f"{root}/calls", failure_schema, failure_schema.names, dated=True
        )
        self._alerts = UpsertTable(
            spark, f"{root}/alerts", alert_schema, group_schema.names, dated=True
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        is_failed = is_failure(printed.finish_reason("raw_response"))
        return (
            extract_timestamped_writes(changes)
            .filter(is_failed)
            .select(*self._failures.columns)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_failures = self._failures.insert_unseen(batch, batch_id)
        deltas = new_failures.select(*self._alerts.keys, lit(1).alias("failures"))
        totals = compute_updated_totals(self._alerts, deltas, batch_id)
        exceeds_limit = col("failures") > self._allowed
        self._alerts.upsert(totals.withColumn("raised", exceeds_limit), batch_id)

    def read(self) -> DataFrame:
        return (
            self._alerts.read()
            .filter("raised")
            .select("model", "start_minute", "failures")
        )


class RateLimitAlerts(LiveTable):
    """Minutes in which an API key exceeded a rate limit. An updated call corrects its alert."""

    def __init__(self, spark: SparkSession, root: str, keys: DataFrame):
        super().__init__(root)
        self._keys = keys
        group_schema = build_schema(start_minute=STRING, key_alias=STRING)
        metric_schema = build_schema(requests=LONG, tokens=LONG)
        alert_schema = build_schema(
            group_schema, metric_schema, over_rpm=BOOLEAN, over_tpm=BOOLEAN
        )
        self._ledger = CallLedger(spark, f"{root}/calls", group_schema, metric_schema)
        self._alerts = UpsertTable(
            spark, f"{root}/alerts", alert_schema, group_schema.names, dated=True
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        metrics = {"requests": lit(1), "tokens": col("total_tokens")}
        return self._ledger.entries(_writes_with_usage(changes).withColumns(metrics))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = compute_updated_totals(
            self._alerts, self._ledger.corrections(batch, batch_id), batch_id
        )
        totals_with_limits = totals.join(self._keys, "key_alias", "left")
        self._alerts.upsert(
            totals_with_limits.select("*", *rate_limit_flags("requests", "tokens")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return (
            self._alerts.read()
            .filter(col("over_rpm") | col("over_tpm"))
            .select(
                "key_alias",
                "start_minute",
                "requests",
                "tokens",
                "over_rpm",
                "over_tpm",
            )
        )


class KeySpend(LiveTable):
    """Monthly spend for each known API key. An updated call replaces its previous cost."""

    def __init__(
        self, spark: SparkSession, root: str, keys: DataFrame, prices: DataFrame
    ):
        super().__init__(root)
        self._keys = keys.withColumn("known_key", lit(True))
        self._prices = prices
        group_schema = build_schema(start_month=STRING, key_alias=STRING)
        metric_schema = build_schema(calls=LONG, spend=pricing.MICRO_USD)
        spend_schema = build_schema(
            group_schema, metric_schema, known_key=BOOLEAN, over_budget=BOOLEAN
        )
        self._ledger = CallLedger(spark, f"{root}/calls", group_schema, metric_schema)
        self._accounts = UpsertTable(
            spark, f"{root}/spend", spend_schema, group_schema.names, dated=True
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        priced_calls = with_prices(_writes_with_usage(changes), self._prices)
        metrics = {"calls": lit(1), "spend": pricing.spend()}
        return self._ledger.entries(priced_calls.withColumns(metrics))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = compute_updated_totals(
            self._accounts, self._ledger.corrections(batch, batch_id), batch_id
        )
        over_budget = pricing.resets_monthly() & pricing.exceeds_budget("spend")
        totals_with_budgets = totals.join(self._keys, "key_alias", "left")
        self._accounts.upsert(
            totals_with_budgets.withColumn("over_budget", over_budget), batch_id
        )

    def read(self) -> DataFrame:
        spend_usd = pricing.to_usd("spend").alias("spend_usd")
        return (
            self._accounts.read()
            .filter(col("known_key") & (col("calls") > 0))
            .select("key_alias", "start_month", "calls", spend_usd, "over_budget")
        )
