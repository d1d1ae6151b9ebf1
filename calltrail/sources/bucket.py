"""Audit bucket I/O: JSON Lines under `logs/` and `errors/`, partitioned by `year=/month=/day=`.

Log files are read whole because line numbers are needed to order the versions of a call. The
writers in this module limit file size to keep that practical.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exists,
    lit,
    lpad,
    posexplode,
    regexp_extract,
    replace,
    split,
    unix_micros,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from calltrail.functions.common import (
    all_of,
    null_to_false,
    is_blank,
    with_pushdown_barrier,
)
from calltrail.functions.json_values import is_present, is_string, parse_json
from calltrail.functions.literals import ANY_LIST
from calltrail.functions.sequence import SEQUENCE_DIGITS, pad_sequence
from calltrail.functions.times import epoch_micros, from_epoch_micros
from calltrail.schema import (
    DATE_COLUMNS,
    DATE_SCHEMA,
    ERROR_SCHEMA,
    PUBLISHED_COLUMNS,
    PUBLISHED_SCHEMA,
    TABLE_SCHEMAS,
    STRING,
    build_schema,
)
from calltrail.sources.files import FileSystemClient
from calltrail.sources.tables import date_partitioned_writer, empty_table

LOGS_PREFIX = "logs"
ERRORS_PREFIX = "errors"

# A line may end with one of these fields to order a call's versions: a 64-bit integer, or the
# store's longer sequence number as a string. Readers using only the published schema ignore them.
SEQUENCE_FIELDS = ("log_seq", "sequence_number")

LINES_PER_FILE = 20_000

# Partition values declared by the published table. Files in other partitions are not part of it.
DECLARED_PARTITIONS = {
    "year": [str(year) for year in range(2026, 2031)],
    "month": [f"{month:02d}" for month in range(1, 13)],
    "day": [f"{day:02d}" for day in range(1, 32)],
}
_LOG_PATH_PATTERN = rf"{LOGS_PREFIX}/year=([^/]+)/month=([^/]+)/day=([^/]+)/[^/]+\z"

# Parse tool names as untyped values first; otherwise numbers would be coerced to strings.
_PERMISSIVE_LINE_SCHEMA = build_schema(
    **{field.name: field.dataType for field in PUBLISHED_SCHEMA}
    | {"tool_names": ANY_LIST},
    **dict.fromkeys(SEQUENCE_FIELDS, STRING),
)

# Inclusive (start, end) months in YYYY-MM format.
MonthRange = tuple[str, str]


def is_declared(level: str) -> Column:
    """Check whether a row's `year`, `month` or `day` is a declared partition value."""
    return col(level).isin(DECLARED_PARTITIONS[level])


def in_month_range(months: MonthRange) -> Column:
    """Build a range predicate on `year` and `month` that supports partition pruning."""
    year, month = col("year"), col("month")
    (first_year, first_month), (last_year, last_month) = (
        bound.split("-") for bound in months
    )
    return (
        year.isin([f"{n:04d}" for n in range(int(first_year), int(last_year) + 1)])
        & is_declared("month")
        & ((year > first_year) | (month >= first_month))
        & ((year < last_year) | (month <= last_month))
    )


def append_lines(df: DataFrame, root: str, sink: str, mark: str = "part") -> None:
    """Append rows already clustered by date to a bucket, using `mark` as the file name prefix."""
    options = {"maxRecordsPerFile": LINES_PER_FILE, "mapreduce.output.basename": mark}
    date_partitioned_writer(df, "json").options(**options).mode("append").save(
        f"{root}/{sink}"
    )


def read_marked_lines(
    spark: SparkSession, root: str, sink: str, mark: str, schema: StructType
) -> DataFrame:
    """Read the rows written by `append_lines` with the file name prefix `mark`."""
    return spark.read.schema(schema).json(f"{root}/{sink}", pathGlobFilter=f"{mark}-*")


def read_logs(
    spark: SparkSession, root: str, months: MonthRange | None = None
) -> DataFrame:
    """Read valid log lines with the `audit_logs` columns, optionally limited to `months`.

    The returned `log_seq` holds the string produced by `line_sort_key`.
    """
    valid_df, _ = split_log_lines(
        parse_log_lines(read_log_objects(spark, root, months))
    )
    sort_key = line_sort_key().alias("log_seq")
    return valid_df.select(sort_key, "written_at", *PUBLISHED_COLUMNS, *DATE_COLUMNS)


def line_sort_key() -> Column:
    """Build a string key that is unique per valid line and sorts a call's latest version last.

    Lines are ordered by sequence number (nulls first), then by file modification time, object key
    and line number.
    """
    return concat_ws(
        " ",
        coalesce(pad_sequence("sequence_number"), lit("")),
        lpad(epoch_micros("written_at"), 17, "0"),
        "object_key",
        lpad("line_no", 9, "0"),
    )


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read logs written exclusively by this library, which contain no malformed lines.

    Cheaper than `read_logs`: it parses only the required fields and computes no sort key.
    """
    schema = build_schema(PUBLISHED_SCHEMA, DATE_SCHEMA, sequence_number=STRING)
    return spark.read.schema(schema).json(f"{root}/{LOGS_PREFIX}")


def read_errors(spark: SparkSession, root: str) -> DataFrame:
    """Read a bucket's rejected records."""
    schema = build_schema(ERROR_SCHEMA, DATE_SCHEMA)
    errors_dir = f"{root}/{ERRORS_PREFIX}"
    if not FileSystemClient(spark, root).exists(errors_dir):
        return empty_table(spark, schema)
    return spark.read.schema(schema).json(errors_dir).filter(col("error").isNotNull())


def register_views(spark: SparkSession, root: str) -> None:
    """Register a bucket's current files as the `audit_logs` and `audit_errors` temp views."""
    read_logs(spark, root).createOrReplaceTempView("audit_logs")
    read_errors(spark, root).createOrReplaceTempView("audit_errors")


def read_log_objects(
    spark: SparkSession, root: str, months: MonthRange | None = None
) -> DataFrame:
    """Read a bucket's log files as `bucket_objects` rows with date partition columns.

    If `months` is given, partitions outside that range are neither listed nor read.
    """
    fs = FileSystemClient(spark, root)
    logs_dir = f"{root}/{LOGS_PREFIX}"
    paths = (
        _list_month_partitions(fs, logs_dir, months)
        if months
        else [logs_dir] * fs.exists(logs_dir)
    )
    if not paths:
        return empty_table(
            spark, build_schema(TABLE_SCHEMAS["bucket_objects"], DATE_SCHEMA)
        )
    return load_log_objects(spark.read, paths)


def load_log_objects(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Load one row per file from the daily partitions under `paths`, as a batch or a stream.

    Date columns are derived only from the file path, so filtering on them skips other files.
    """
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    key, *date_parts = (
        regexp_extract(path, _LOG_PATH_PATTERN, group) for group in range(4)
    )
    objects = reader.text(paths, wholetext=True, recursiveFileLookup=True).select(
        key.alias("object_key"),
        from_epoch_micros(unix_micros("_metadata.file_modification_time")).alias(
            "written_at"
        ),
        col("value").alias("body"),
        *[
            value.alias(name)
            for name, value in zip(DATE_COLUMNS, date_parts, strict=True)
        ],
    )
    return objects.filter(col("object_key") != "")


def _list_month_partitions(
    fs: FileSystemClient, logs_dir: str, months: MonthRange
) -> list[str]:
    first, last = (f"year={month[:4]}/month={month[5:]}" for month in months)
    first_year, last_year = (path.partition("/")[0] for path in (first, last))
    years = [year for year in fs.names_in(logs_dir) if first_year <= year <= last_year]
    partitions = (
        f"{year}/{month}"
        for year in years
        for month in fs.names_in(f"{logs_dir}/{year}")
    )
    is_month = re.compile(r"year=[0-9]{4}/month=(0[1-9]|1[0-2])").fullmatch
    return [
        f"{logs_dir}/{path}"
        for path in filter(is_month, partitions)
        if first <= path <= last
    ]


def filter_log_files(objects: DataFrame) -> DataFrame:
    """Keep objects in the published table's partitions, adding date columns from their paths."""
    partition_columns = {
        name: regexp_extract("object_key", rf"\A{_LOG_PATH_PATTERN}", group)
        for group, name in enumerate(DATE_COLUMNS, start=1)
    }
    return objects.withColumns(partition_columns).filter(
        col("object_key").startswith(f"{LOGS_PREFIX}/")
        & all_of(map(is_declared, DATE_COLUMNS))
    )


def parse_lines(files: DataFrame, schema: StructType) -> DataFrame:
    """Explode files into non-blank lines with `line_no` and parsed `fields` (null if malformed)."""
    lines = (
        files.select("*", posexplode(split("body", "\n")).alias("line_no", "line"))
        .drop("body")
        .filter(~is_blank("line"))
        .withColumn("line_no", col("line_no") + 1)
    )
    return with_pushdown_barrier(lines, "fields", parse_json("line", schema))


def parse_log_lines(files: DataFrame) -> DataFrame:
    """Parse valid log lines into `fields`, keeping the raw text of malformed ones in `line`.

    A line is malformed if it is not a JSON object, or if a count, `has_tool_calls` or `tool_names`
    has the wrong type. Missing fields are null, and unknown fields are ignored.
    """
    fields = col("fields")
    tools = col("fields.tool_names")
    has_invalid_tool = exists(tools, lambda name: is_present(name) & ~is_string(name))
    typed_fields = when(
        ~null_to_false(has_invalid_tool),
        fields.withField("tool_names", tools.cast("array<string>")),
    )
    parsed_df = parse_lines(files, _PERMISSIVE_LINE_SCHEMA).withColumn(
        "fields", typed_fields
    )
    return parsed_df.withColumn("line", when(fields.isNull(), col("line")))


def split_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into valid rows (published columns) and malformed rows (raw text)."""
    source_columns = ["object_key", "written_at", "line_no"]
    seq = coalesce(*[f"fields.{name}" for name in SEQUENCE_FIELDS])
    is_valid_seq = seq.rlike(rf"\A(-[0-9]{{1,18}}|[0-9]{{1,{SEQUENCE_DIGITS}}})\z")
    valid_df = lines.filter(col("fields").isNotNull()).select(
        *source_columns,
        *[f"fields.{name}" for name in PUBLISHED_COLUMNS],
        when(is_valid_seq, seq).alias("sequence_number"),
        *DATE_COLUMNS,
    )
    return valid_df, lines.filter(col("fields").isNull()).select(
        *source_columns, "line", *DATE_COLUMNS
    )
