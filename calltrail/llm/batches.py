"""Split Arrow batches into slices whose size does not depend on the Spark configuration."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from calltrail.llm.arrays import sizes_to_offsets

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def slice_rows(rows: Rows, sizes: pa.Array) -> Iterator[Rows]:
    """Yield slices bounded by total size and row count. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(rows):
        max_rows = np.searchsorted(offsets, offsets[start] + SLICE_BYTES) - 1 - start
        count = int(np.clip(max_rows, 1, SLICE_ROWS))
        yield rows.slice(start, count)
        start += count
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into bounded slices based on the byte length of their `text` column."""
    for batch in batches:
        yield from slice_rows(batch, pc.binary_length(batch["text"]))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text_col: str, return_type: str
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF, treating null as ''."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, slice_rows(texts, pc.binary_length(texts)))

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    return arrow_udf(map_slices, return_type).asNondeterministic()(
        coalesce(text_col, lit(""))
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `key` so that no group spans two batches.

    Unlike a grouped map, this yields many small groups per batch.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        last_group_start = pc.index(rows[key], rows[key][-1]).as_py()
        if last_group_start:
            yield rows.slice(0, last_group_start)
        buffered = [rows.slice(last_group_start)]
    yield from buffered
