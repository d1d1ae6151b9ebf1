"""Incremental totals that count each call once, even if it is redelivered or updated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, struct
from pyspark.sql.types import StructType

from calltrail.functions.common import null_to_false, null_to_empty
from calltrail.functions.sequence import pad_sequence
from calltrail.functions.times import parse_time, time_label
from calltrail.operators.latest import first_row_per_key
from calltrail.records.normalize import has_key, extract_written_items
from calltrail.schema import STRING, build_schema
from calltrail.streaming.upserts import UpsertTable, cached_for_lookup

# `start_time` comes first so that a batch scans only the partitions for its calls' start dates.
LEDGER_KEY = build_schema(start_time=STRING, id=STRING)


def extract_timestamped_writes(changes: DataFrame) -> DataFrame:
    """Return written items with a key and a valid start time, adding the start month and minute."""
    time_columns = {
        f"start_{unit}": time_label("start_time", unit) for unit in ("month", "minute")
    }
    return (
        extract_written_items(changes)
        .withColumns(
            time_columns
            | {"started_at": parse_time("start_time"), "model": null_to_empty("model")}
        )
        .filter(has_key() & col("started_at").isNotNull())
    )


def compute_updated_totals(
    totals: UpsertTable, deltas: DataFrame, batch_id: int
) -> DataFrame:
    """Return the stored totals plus `deltas`, for the keys present in `deltas`."""
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas.columns if name not in totals.keys
    ]
    existing = totals.matching(deltas, batch_id).select(*deltas.columns)
    return deltas.unionByName(existing).groupBy(*totals.keys).agg(*sum_exprs)


class CallLedger:
    """Tracks the `metrics` that each call's latest version adds to totals keyed by `groups`."""

    def __init__(
        self, spark: SparkSession, path: str, groups: StructType, metrics: StructType
    ):
        self._groups = groups.names
        self._amounts = metrics.names
        self._entry = build_schema(groups, metrics, seq=STRING)
        schema = build_schema(LEDGER_KEY, entry=self._entry, replaced=self._entry)
        self._calls = UpsertTable(spark, path, schema, LEDGER_KEY.names, dated=True)

    def entries(self, writes: DataFrame) -> DataFrame:
        writes = writes.withColumn("seq", pad_sequence("seq"))
        return writes.select(
            *LEDGER_KEY.names, struct(*self._entry.names).alias("entry")
        )

    def corrections(self, entries: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return its deltas: new metrics, and retractions of replaced ones."""
        key_columns = LEDGER_KEY.names
        with cached_for_lookup(entries, batch_id):
            existing = self._calls.matching(entries, batch_id)
            upserted = self._calls.upsert(
                first_row_per_key(entries, key_columns, desc("entry.seq"))
                .join(
                    existing.select(*key_columns, col("entry").alias("replaced")),
                    key_columns,
                    "left",
                )
                .filter(~null_to_false(col("entry.seq") <= col("replaced.seq"))),
                batch_id,
            )

        def to_delta(entry: Column, sign: int) -> Column:
            metrics = [(entry[name] * sign).alias(name) for name in self._amounts]
            return struct(*[entry[name].alias(name) for name in self._groups], *metrics)

        deltas = array(to_delta(col("entry"), 1), to_delta(col("replaced"), -1))
        return upserted.select(inline(deltas)).dropna(subset=self._groups)
