"""Maintain a date-partitioned table of the latest row per call from the change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    col,
    collect_set,
    concat_ws,
    desc,
    lit,
    struct,
    when,
)

from calltrail.functions.common import null_to_false
from calltrail.functions.sequence import pad_sequence
from calltrail.functions.times import partition_date
from calltrail.jobs.ingest import quarantine
from calltrail.operators.day_ranges import RANGE_ID_COLUMN, VolumeStats, VolumeObserver
from calltrail.operators.joins import (
    can_broadcast,
    join_aggregated,
    sort_and_tag_rows,
    estimate_row_bytes,
)
from calltrail.operators.latest import first_row_per_key, deduplicate_by_key
from calltrail.records.normalize import extract_accepted_items, normalize
from calltrail.schema import (
    CALL_KEY,
    DATE_COLUMNS,
    DATE_SCHEMA,
    PUBLISHED_SCHEMA,
    STRING,
    build_schema,
)
from calltrail.session import temporary_settings
from calltrail.sources.versions import DatePartitionedTable
from calltrail.sources.workspace import ScratchSpace

_SCHEMA = build_schema(
    PUBLISHED_SCHEMA, build_schema(origin=STRING, change_seq=STRING), DATE_SCHEMA
)
_KEY_COLUMNS = list(CALL_KEY)

# Keys that identify a table row, a log record and a feed upsert. The date columns come first so
# that sorting by these keys clusters rows by date.
_PARTITIONED_CALL_KEY = [*DATE_COLUMNS, *CALL_KEY]
_LINE_KEY = [*DATE_COLUMNS, "log_seq"]
_UPSERT_KEY = [*DATE_COLUMNS, "change_seq", *CALL_KEY]

_WRITE_CONF = {
    # Each task writes few dates. One open writer per date avoids sorting and spilling raw payloads.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.parquet.compression.codec": "zstd",
}


class CurrentCalls:
    """Current-state table at `<root>/calls`. Keyless changes are quarantined in `<root>/errors`.

    `origin` is 'kept' for a row from the log, and 'inserted' or 'updated' for one from the feed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._table = DatePartitionedTable(spark, f"{root}/calls", _SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, logs_df: DataFrame) -> None:
        """Overwrite the table with the latest version of each call in the log."""
        default_columns = {"origin": lit("kept"), "change_seq": lit(None).cast(STRING)}
        volume_observer = VolumeObserver()
        with ScratchSpace(self._spark) as scratch, temporary_settings(
            self._spark, _WRITE_CONF
        ):
            superseded_df = scratch.table(
                _find_superseded_lines(logs_df, volume_observer)
            )
            latest_df = _exclude_keys(
                logs_df, superseded_df, _LINE_KEY, volume_observer.volume()
            )
            self._table.replace(latest_df.withColumns(default_columns))

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert the latest change for each call, rewriting only the affected date partitions.

        Changes that are no newer than a row's `change_seq` are skipped, so the merge is
        idempotent. Deletes are ignored because the audit trail retains calls deleted upstream.
        """
        quarantine(changes_df, self._root)
        current_df = self.read()
        # Plan the merge from keys and sequence numbers; shuffle raw payloads only once, to write.
        upserts_df = extract_accepted_items(changes_df).withColumn(
            "change_seq", pad_sequence("seq")
        )
        volume_observer = VolumeObserver()
        days_observation = Observation()
        with ScratchSpace(self._spark) as scratch, temporary_settings(
            self._spark, _WRITE_CONF
        ):
            pending_df = _find_pending_upserts(
                volume_observer.watch(_with_row_size(upserts_df, _UPSERT_KEY), "bytes"),
                current_df,
            )
            merge_plan_df = scratch.table(
                pending_df.observe(days_observation, _affected_days().alias("days"))
            )
            days = days_observation.get["days"]
            if days:
                partition_filter = partition_date().isin(days)
                retained_df = _retained_rows(
                    current_df.filter(partition_filter), _replaced_keys(merge_plan_df)
                )
                upserted_df = _upserted_rows(
                    upserts_df.filter(partition_filter),
                    merge_plan_df,
                    volume_observer.volume(days),
                )
                self._table.replace_days(retained_df.unionByName(upserted_df), days)


def _with_row_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `bytes` column estimating the size of each row plus a marker row with its keys."""
    return df.withColumn(
        "bytes", estimate_row_bytes(df) + estimate_row_bytes(df.select(*keys))
    )


def _find_superseded_lines(
    logs_df: DataFrame, volume_observer: VolumeObserver
) -> DataFrame:
    """Return the partition and `log_seq` of superseded records, observing the full log's volume."""
    seq_bounds = [F.min("log_seq").alias("oldest"), F.max("log_seq").alias("newest")]
    updated_calls_df = (
        logs_df.groupBy(*_KEY_COLUMNS)
        .agg(*seq_bounds)
        .filter(col("oldest") < col("newest"))
    )
    # Observe after the join: metrics collected before it would be lost if no call was updated.
    versions_df = volume_observer.watch(
        join_aggregated(
            _with_row_size(logs_df, _LINE_KEY), updated_calls_df, _KEY_COLUMNS, "left"
        ),
        "bytes",
    )
    return versions_df.filter(col("log_seq") < col("newest")).select(*_LINE_KEY)


def _find_pending_upserts(upserts_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each call's latest upsert if not yet applied, with its new and old partitions."""
    old_partition = struct(*DATE_COLUMNS).alias("old_folder")
    existing_df = current_df.select(
        *_KEY_COLUMNS, col("change_seq").alias("held"), old_partition
    )
    return (
        first_row_per_key(
            upserts_df.select(*_UPSERT_KEY), _KEY_COLUMNS, desc("change_seq")
        )
        .join(existing_df, _KEY_COLUMNS, "left")
        .filter(~null_to_false(col("change_seq") <= col("held")))
        .withColumn(
            "origin", when(col("old_folder").isNull(), "inserted").otherwise("updated")
        )
    )


def _affected_days() -> Column:
    """Aggregate pending upserts into the distinct partition dates that gain or lose a row."""
    old_day = concat_ws("-", *[f"old_folder.{column}" for column in DATE_COLUMNS])
    replaced_day = when(col("origin") == "updated", old_day)
    return array_union(collect_set(partition_date()), collect_set(replaced_day))


def _replaced_keys(merge_plan_df: DataFrame) -> DataFrame:
    """Return the partition and key of each existing row that an upsert replaces."""
    return merge_plan_df.filter(col("origin") == "updated").select(
        "old_folder.*", *_KEY_COLUMNS
    )


def _retained_rows(current_df: DataFrame, replaced_df: DataFrame) -> DataFrame:
    """Return the rows that are not replaced, still clustered by date."""
    keys_df = replaced_df.select(*_KEY_COLUMNS)
    if can_broadcast(keys_df):
        return current_df.join(broadcast(keys_df), _KEY_COLUMNS, "left_anti")
    return _exclude_keys(current_df, replaced_df, _PARTITIONED_CALL_KEY)


def _upserted_rows(
    upserts_df: DataFrame, merge_plan_df: DataFrame, volume: VolumeStats
) -> DataFrame:
    """Return deduplicated, normalized rows for the planned upserts, clustered by date."""
    tagged_df = sort_and_tag_rows(
        upserts_df, merge_plan_df, _UPSERT_KEY, "origin", volume
    )
    deduplicated_df = deduplicate_by_key(
        tagged_df.filter(col("origin").isNotNull()), [*_UPSERT_KEY, RANGE_ID_COLUMN]
    )
    return normalize(deduplicated_df, "origin", "change_seq", *DATE_COLUMNS)


def _exclude_keys(
    df: DataFrame,
    excluded_df: DataFrame,
    keys: Sequence[str],
    volume: VolumeStats | None = None,
) -> DataFrame:
    """Anti-join `df` against `excluded_df` on `keys`, returning rows clustered by date."""
    markers_df = excluded_df.withColumn("unwanted", lit(True))
    tagged_df = sort_and_tag_rows(df, markers_df, keys, "unwanted", volume)
    return tagged_df.filter(col("unwanted").isNull()).drop("unwanted")
