"""Reads corpus tables and assigns documents to folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from calltrail.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `embeddings` or `conversations` table."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents in `fold`, based on the CRC-32 of `doc_id` as a string."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold
