"""Read and write search results as CSV files with a header."""

from pyspark.sql import DataFrame, SparkSession

from calltrail.functions.display import format_as_strings

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_result(df: DataFrame, path: str) -> None:
    """Write a DataFrame containing `LIST_COLUMNS` to a new directory as CSV."""
    format_as_strings(df).write.csv(path, quoteAll=True, **_CSV_OPTIONS)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved search result with all columns as strings."""
    return spark.read.csv(path, multiLine=True, lineSep="\n", **_CSV_OPTIONS).fillna("")
