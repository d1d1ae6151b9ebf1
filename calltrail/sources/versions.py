"""Versioned tables that are updated without overwriting any file.

Every update writes a new directory and then commits a small numbered manifest listing the current
directories. A failed run leaves the table unchanged, and readers never see a partial update.
Each table has one writer at a time. Directories that the latest manifest no longer references
remain available to in-flight readers until the table's owner removes them.
"""

import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat
from pyspark.sql.types import StructType

from calltrail.functions.times import partition_date
from calltrail.schema import STRING, build_schema
from calltrail.sources.files import FileSystemClient
from calltrail.sources.tables import date_partitioned_writer, empty_table

_MAX_VERSIONS = 1 << 30


class VersionLog:
    """A table's commit log: one manifest per version, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._files = FileSystemClient(spark, table_path)
        self._folder = f"{table_path}/_versions"

    def __contains__(self, version: int) -> bool:
        return self._files.exists(self._note(version))

    def __len__(self) -> int:
        # Use binary search, since a streaming job writes too many manifests to list.
        return bisect_left(
            range(_MAX_VERSIONS), True, key=lambda version: version not in self
        )

    def before(self, version: int | None = None) -> Any:
        """Return the manifest preceding `version` (the latest by default), or None if absent."""
        version = len(self) if version is None else version
        return self._files.read_note(self._note(version - 1)) if version else None

    def publish(self, version: int, manifest: Any) -> None:
        self._files.write_note(self._note(version), manifest)

    def _note(self, version: int) -> str:
        return f"{self._folder}/{version}.json"


class DatePartitionedTable:
    """A table partitioned by `year=/month=/day=` that supports full and per-day overwrites.

    Writes keep the input's partitioning, so callers should repartition by date first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self._spark, self._path = spark, path
        self._schema, self._format = schema, file_format
        self._versions = VersionLog(spark, path)

    def read(self) -> DataFrame:
        """Read the current snapshot. Partition pruning skips superseded days."""
        manifest = self._versions.before()
        if manifest is None:
            return empty_table(self._spark, self._schema)
        base, days = manifest["base"], manifest["days"]
        df = self._spark.read.load(
            [self._folder(write_id) for write_id in sorted({base, *days.values()})],
            format=self._format,
            schema=build_schema(self._schema, write=STRING),
            basePath=self._path,
        )
        is_unchanged = (col("write") == base) & ~partition_date().isin(list(days))
        is_replacement = concat("write", partition_date()).isin(
            [w + day for day, w in days.items()]
        )
        return df.filter(is_unchanged | is_replacement).select(*self._schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        version = len(self._versions)
        self._versions.publish(version, {"base": self._write(df), "days": {}})

    def replace_days(self, df: DataFrame, days: Collection[str]) -> None:
        """Overwrite the given YYYY-MM-DD partitions with `df`, leaving all others unchanged."""
        version = len(self._versions)
        write_id = self._write(df)
        manifest = self._versions.before(version) or {"base": write_id, "days": {}}
        self._versions.publish(
            version,
            manifest | {"days": manifest["days"] | dict.fromkeys(days, write_id)},
        )

    def _write(self, df: DataFrame) -> str:
        write_id = uuid.uuid4().hex
        date_partitioned_writer(df.select(*self._schema.names), self._format).save(
            self._folder(write_id)
        )
        return write_id

    def _folder(self, write_id: str) -> str:
        return f"{self._path}/write={write_id}"


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging directory whose subdirectories replace same-named ones under `target`.

    Use this for outputs that readers must find at a fixed path. The previous run's directories
    are moved to `_superseded/`. A directory not created by such a run is never modified.
    """
    fs = FileSystemClient(spark, target)
    superseded_dir = f"{target}/_superseded"
    if not fs.exists(superseded_dir) and fs.names_in(target):
        raise FileExistsError(
            f"{target} holds files that are not an earlier run's output"
        )
    fs.make_folder(superseded_dir)
    try:
        yield (staging_dir := fs.new_scratch_folder(f"{target}/_staging"))
        for name in fs.names_in(staging_dir):
            if fs.exists(f"{target}/{name}"):
                fs.move(
                    f"{target}/{name}", f"{superseded_dir}/{name}-{uuid.uuid4().hex}"
                )
            fs.move(f"{staging_dir}/{name}", f"{target}/{name}")
    finally:
        fs.remove_scratch_folders()
