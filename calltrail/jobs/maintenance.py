"""Maintenance jobs for the audit bucket and log. Each writes a copy without modifying its input."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_dt_interval,
    min_by,
    octet_length,
    struct,
    when,
)

from calltrail.functions.times import (
    call_date,
    date_partition_values,
    partition_date,
    timestamp_literal,
)
from calltrail.operators.joins import broadcast_if_small
from calltrail.records.calls import line_fingerprint
from calltrail.schema import CALL_KEY, DATE_COLUMNS
from calltrail.sources.tables import write_partitioned_table
from calltrail.sources.workspace import checkpoint

# Retention period in days for each object key prefix.
RETENTION_DAYS = {"logs/": 90, "errors/": 180, "athena-results/": 7}


def retain(objects: DataFrame, now: datetime, target: str) -> DataFrame:
    """Copy unexpired objects to a new table and return the retention status of every object.

    Age is measured from `written_at`. Objects that match no retention rule never expire.
    """
    rules = [
        when(
            col("object_key").startswith(prefix),
            struct(lit(prefix).alias("prefix"), lit(days).alias("keep_days")),
        )
        for prefix, days in RETENTION_DAYS.items()
    ]
    is_past_retention = col("written_at") <= timestamp_literal(now) - make_dt_interval(
        "rule.keep_days"
    )
    flagged = objects.withColumn("rule", coalesce(*rules)).withColumn(
        "expired", col("rule").isNotNull() & is_past_retention
    )
    flagged.filter(~col("expired")).select(*objects.columns).write.parquet(target)
    return flagged.select(
        "object_key",
        "rule.*",
        "expired",
        octet_length("body").cast("bigint").alias("size_bytes"),
    )


def refile(logs: DataFrame, target: str) -> DataFrame:
    """Rewrite the log partitioned by call date and return the lines that changed partition.

    Lines whose `start_time` does not begin with a valid date stay in their current partition.
    """
    with_call_date = logs.withColumn("own_date", call_date("start_time"))
    partition_values = date_partition_values(col("own_date"))
    repaired = with_call_date.withColumns(
        {name: coalesce(partition_values[name], name) for name in DATE_COLUMNS}
    )
    write_partitioned_table(repaired.drop("own_date"), target)
    return with_call_date.select(
        "log_seq",
        "id",
        partition_date().alias("old_date"),
        col("own_date").cast("string").alias("new_date"),
        (
            (partition_values["year"] != col("year"))
            | (partition_values["month"] != col("month"))
        ).alias("crosses_month"),
    ).filter(col("old_date") != col("new_date"))


def drop_duplicate_lines(logs: DataFrame, target: str) -> DataFrame:
    """Write a deduplicated log, keeping each line's first occurrence, and count its `copies`.

    Duplicates match on all published columns, so distinct versions of a call are preserved. Lines
    are grouped by fingerprint, and the first occurrences are then fetched by their unique `log_seq`.
    """
    first_occurrences = checkpoint(
        logs.groupBy(*CALL_KEY, line_fingerprint())
        .agg(
            F.min("log_seq").alias("log_seq"),
            min_by("written_at", "log_seq").alias("written_at"),
            count("*").alias("copies"),
        )
        .select("log_seq", *CALL_KEY, "written_at", "copies")
    )
    deduplicated = logs.join(
        broadcast_if_small(first_occurrences.select("log_seq")), "log_seq", "left_semi"
    )
    write_partitioned_table(deduplicated, target)
    return first_occurrences
