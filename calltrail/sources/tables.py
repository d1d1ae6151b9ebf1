"""Parquet table I/O and the year/month/day layout shared by all date-partitioned outputs."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from calltrail.schema import DATE_COLUMNS, TABLE_SCHEMAS

# Include null fields in JSON output.
JSON_OPTIONS = {"ignoreNullFields": "false"}

# Enough shuffle partitions that few dates hash to the same one; AQE then coalesces or splits them.
_DAY_BUCKETS = 128


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` file or directory in `data_dir` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. The path must not exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance rows by date to avoid writing many small files per partition.

    Adaptive query execution splits large dates across tasks and coalesces small ones.
    """
    return df.hint("rebalance", _DAY_BUCKETS, *DATE_COLUMNS)


def date_partitioned_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a writer partitioned by year, month and day, for rows already clustered by date."""
    options = JSON_OPTIONS if file_format == "json" else {}
    return df.write.format(file_format).options(**options).partitionBy(*DATE_COLUMNS)


def write_partitioned_table(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write a new table partitioned by year, month and day. The path must not exist."""
    date_partitioned_writer(rebalance_by_date(df), file_format).save(path)
