"""Balanced range partitioning by date, using row counts observed in an earlier pass.

`repartitionByRange` recomputes its whole input, including raw texts, in order to sample it. This
module instead splits the cumulative daily row counts into equal ranges, so a small day falls in
one or two partitions and a large day spans as many as it needs.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    create_map,
    floor,
    lit,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from calltrail.functions.times import partition_date

RANGE_ID_COLUMN = "_range_no"

# Corrupt rows can contain any number of distinct dates, so only the largest days are counted.
_MAX_DAYS = 2000


@dataclass(frozen=True)
class VolumeStats:
    """Row counts per day and total size in bytes."""

    day_rows: Mapping[str, int]
    size: int


class VolumeObserver:
    """Collects daily row counts and total size without an extra pass over the data."""

    def __init__(self):
        self._seen = Observation()

    def watch(self, df: DataFrame, size_col: str) -> DataFrame:
        """Attach the observation to `df`. `size_col` holds each row's bytes, or null to skip it."""
        day = when(col(size_col).isNotNull(), partition_date())
        day_counts = call_function("approx_top_k", day, lit(_MAX_DAYS))
        return df.observe(
            self._seen, day_counts.alias("days"), F.sum(size_col).alias("size")
        )

    def volume(self, days: Collection[str] | None = None) -> VolumeStats:
        """Return the observed statistics, optionally filtered to `days` with a prorated size.

        Call this only after an action has run on the observed DataFrame.
        """
        metrics = self._seen.get
        day_counts = {day: count for day, count in metrics["days"] if day is not None}
        selected = {
            day: count
            for day, count in day_counts.items()
            if days is None or day in days
        }
        fraction = (
            sum(selected.values()) / sum(day_counts.values()) if day_counts else 1
        )
        return VolumeStats(selected, round((metrics["size"] or 0) * fraction))


def repartition_by_day_range(
    df: DataFrame,
    day_counts: Mapping[str, int],
    keys: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Repartition into balanced ranges and add the partition id as `RANGE_ID_COLUMN`.

    `day_counts` holds the row count per `partition_date()`; a missing day goes to one partition.
    The counts only affect balance: rows with the same date and keys always share a partition.
    """
    map_entries, total = [], 0
    for day, count in day_counts.items():
        map_entries += [lit(day), struct(lit(total), lit(count))]
        total += count
    spans_by_day = create_map(*map_entries).cast(
        "map<string, struct<start: bigint, rows: bigint>>"
    )
    day_span = try_element_at(spans_by_day, partition_date())
    position = day_span["start"] + pmod(xxhash64(*keys), day_span["rows"])
    fallback_id = pmod(F.hash(partition_date()), lit(num_partitions))
    range_id = coalesce(
        floor(position * num_partitions / max(total, 1)), fallback_id
    ).cast("int")
    return df.withColumn(RANGE_ID_COLUMN, range_id).repartitionById(
        num_partitions, RANGE_ID_COLUMN
    )
