"""The shared directory for checkpoints, scratch tables and outputs without an explicit target."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from calltrail.session import temporary_settings
from calltrail.sources.files import FileSystemClient

_ITERATIONS_PER_TABLE = 6

# Shuffle files are not needed once a table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which outlives any executor.

    Only a session on a single machine may leave it unset; it then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="calltrail-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a run under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def kept_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist a DataFrame for the duration of a `with` block.

    Data is stored on executor disks rather than in memory. Lost partitions are recomputed.
    """
    try:
        yield frame.persist(StorageLevel.DISK_ONLY)
    finally:
        frame.unpersist()


class ScratchSpace:
    """A job's intermediate tables in the checkpoint directory, removed when its `with` block ends.

    Any result needed after the block must be checkpointed or written inside it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = get_checkpoint_dir(spark)
        self._files = FileSystemClient(spark, self._parent)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.remove_scratch_folders()

    def table(self, frame: DataFrame) -> DataFrame:
        """Materialize like `checkpoint`, but as compressed Parquet, which allows column pruning."""
        path = self._files.new_scratch_folder(self._parent)
        with temporary_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            frame.write.mode("append").parquet(path, compression="zstd")
        return self._spark.read.schema(frame.schema).parquet(path)

    def loop_pass(self, frame: DataFrame, iteration: int) -> DataFrame:
        """Checkpoint the result of a loop iteration, where `iteration` is 1-based.

        A checkpoint retains its plan's size estimate, which every join multiplies. After about
        twenty iterations the estimate has millions of digits and planning stalls. Writing a
        table every few iterations resets the estimate to the actual size.
        """
        return checkpoint(
            frame if iteration % _ITERATIONS_PER_TABLE else self.table(frame)
        )
