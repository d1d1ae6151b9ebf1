"""Streaming query helpers and the base class for tables maintained from the change feed."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BATCH_INTERVAL = timedelta(seconds=60)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a `foreachBatch` query, resuming from `checkpoint_dir`.

    Without an `interval`, the query processes all available input and then stops.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode("update")
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval.total_seconds()} seconds")
    return writer.start(checkpointLocation=checkpoint_dir)


def stop_after_one_batch(query: StreamingQuery) -> None:
    """Stop a query after it completes one batch, leaving the remaining input for its next run."""
    try:
        while query.lastProgress is None and not query.awaitTermination(0.05):
            pass
    finally:
        query.stop()


class LiveTable(ABC):
    """A materialized table that is updated incrementally from the change feed.

    The table and the streaming checkpoint are both stored under `root`, so restarting with the
    same root resumes. The result does not depend on arrival order, lateness or batch sizes.
    """

    def __init__(self, root: str):
        self._progress = f"{root}/progress"

    def start(
        self, changes: DataFrame, interval: timedelta | None = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Start consuming a stream of changes in the background."""
        return start_foreach_batch(
            self.prepare(changes), self.apply, self._progress, interval
        )

    def catch_up(self, changes: DataFrame) -> DataFrame:
        """Apply all available changes and return the table."""
        self.start(changes, interval=None).awaitTermination()
        return self.read()

    @abstractmethod
    def prepare(self, changes: DataFrame) -> DataFrame:
        """Derive the table's input rows from the feed. Only the source data they need is read."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch of prepared rows to the table. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last applied batch."""
