"""Search a bucket's log files directly, reporting the file and line number of each match."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, desc, lit

from calltrail.jobs.search_request import SearchRequest
from calltrail.operators.latest import top_rows
from calltrail.schema import LIST_COLUMNS
from calltrail.sources import bucket
from calltrail.sources.results import write_result
from calltrail.sources.workspace import checkpoint

_ORDER_COLUMNS = ("start_time", "id", "object_key", "line_no")


def search_folder(
    spark: SparkSession, root: str, request: SearchRequest, results_path: str
) -> DataFrame:
    """Run `search_objects` on the bucket at `root`, listing files only for the requested months."""
    (first_month, last_month), years = (
        request.months,
        bucket.DECLARED_PARTITIONS["year"],
    )
    months = max(first_month, f"{years[0]}-01"), min(last_month, f"{years[-1]}-12")
    return search_objects(
        bucket.read_log_objects(spark, root, months), request, results_path
    )


def search_objects(
    objects: DataFrame, request: SearchRequest, results_path: str
) -> DataFrame:
    """Write and return the first page of matching valid lines from the declared partitions.

    Each row also includes the total count of `matches`, computed in the same pass.
    """
    files = bucket.filter_log_files(objects).filter(
        bucket.in_month_range(request.months)
    )
    lines, _ = bucket.split_log_lines(bucket.parse_log_lines(files))
    matches = lines.filter(request.condition()).select(
        "object_key", "line_no", *LIST_COLUMNS
    )
    observation = Observation()
    observed = matches.observe(observation, count("*").alias("matches"))
    page = checkpoint(
        top_rows(
            observed, list(map(desc, _ORDER_COLUMNS)), request.rows_per_page, "row_no"
        )
    )
    # Spark skips a plan that is known to be empty, so the observation would have no metrics.
    total_matches = 0 if page.isEmpty() else observation.get["matches"]
    page = page.withColumn("matches", lit(total_matches).cast("bigint"))
    write_result(page, results_path)
    return page
