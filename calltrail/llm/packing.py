"""Split tokenised documents into chunks and pack them into training sequences.

Only the histogram of chunk lengths, at most one row per possible length, is collected to the
driver. The resulting bin-packing plan is global, so no space is wasted at partition boundaries.
Chunks are then ranked by length in a distributed sort and assigned to slots by rank.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from calltrail.functions.common import null_to_empty
from calltrail.llm import arrays
from calltrail.llm.batches import slice_text_batches
from calltrail.llm.bin_packing import Bins, plan_bins
from calltrail.llm.segments import TOKEN_ID, SegmentEncoder, batch_segments
from calltrail.operators.ordered import with_global_row_number
from calltrail.sources.workspace import checkpoint

_SEGMENT_BATCH_SIZE = 64
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise documents (`doc_id`, `text`), append `end_id`, and split every `capacity` tokens.

    Each chunk has `doc_id`, `piece` (zero-based index), `start`, `length` and `token_ids` as
    little-endian unsigned 32-bit integers. Texts are not truncated, and a null or empty text
    produces only `end_id`. Every row is chunked, including duplicates and rows with a null id.
    Empty input returns no rows. Other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = SegmentEncoder(partial(_encode_segments, tokenizer))
    encoder.require_safe_cuts(map(str, tokenizer.get_added_tokens_decoder().values()))
    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    return texts.mapInArrow(
        partial(_chunk_batches, encoder, capacity, end_id), _CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    groups: int = 256,
    small_share: float = 0.25,
) -> DataFrame:
    """Bin-pack chunks into sequences without gaps, adding `sequence_id` and `offset` columns.

    `chunks` must have `doc_id`, `piece` and a `length` of at most `capacity`; see `plan_bins` for
    the other arguments. Ties in length are broken by `doc_id` and `piece`, and duplicate rows each
    get their own slot. Rows with a null or zero length are dropped, and empty input returns no
    rows. Existing `sequence_id` and `offset` columns are replaced; all others are preserved.
    """
    valid_chunks = chunks.filter(col("length") > 0).drop("sequence_id", "offset")
    valid_chunks = checkpoint(valid_chunks.select("length", struct("*").alias("row")))
    histogram = dict(valid_chunks.groupBy("length").count().collect())
    plan = plan_bins(histogram, capacity, groups, small_share)
    # Safe to broadcast: `capacity` bounds both the number of bin runs and the lengths per bin.
    slots = broadcast(chunks.sparkSession.createDataFrame(_build_slot_table(plan)))
    sort_keys = [col("length"), col("row.doc_id"), col("row.piece")]
    slot_index = col("rank") - col("first_rank")
    return (
        with_global_row_number(valid_chunks, sort_keys, "rank")
        .join(slots, "length")
        .filter((slot_index >= 0) & (slot_index < col("bins") * col("copies")))
        .select(
            "row.*",
            (col("first_sequence") + slot_index % col("bins")).alias("sequence_id"),
            (col("offset") + floor(slot_index / col("bins")) * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `token_ids` and chunk start `offsets`."""
    chunks = sort_array(collect_list(struct("offset", "token_ids")))
    token_ids = aggregate(chunks["token_ids"], lit(b""), lambda acc, x: concat(acc, x))
    return packed_chunks.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"), chunks["offset"].alias("offsets")
    )


def _encode_segments(tokenizer: Tokenizer, segments: list[str]) -> Iterator[bytes]:
    """Yield each segment's token ids as bytes.

    Segments are concatenated in batches because the tokenizer is much faster on one text than on
    its individual words.
    """
    for batch in batch_segments(segments, _SEGMENT_BATCH_SIZE):
        encoding = tokenizer.encode("".join(batch), add_special_tokens=False)
        token_bytes = pack(f"<{len(encoding)}I", *encoding.ids)
        token_starts = [start for start, _ in encoding.offsets]
        byte_offset = 0
        for end in accumulate(map(len, batch[:-1])):
            yield token_bytes[
                byte_offset : (
                    byte_offset := bisect_left(token_starts, end) * TOKEN_ID.itemsize
                )
            ]
        yield token_bytes[byte_offset:]


def _chunk_batches(
    encoder: SegmentEncoder,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // capacity)
        doc_index = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_index = arrays.concat_ranges(0, chunk_counts)
        lengths = np.minimum(token_counts[doc_index] - chunk_index * capacity, capacity)
        terminated_ids = np.insert(token_ids, offsets[1:], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": chunk_index * capacity,
                "length": lengths,
                "token_ids": arrays.to_binary(
                    terminated_ids, arrays.sizes_to_offsets(lengths)
                ),
            }
        )


def _build_slot_table(plan: list[Bins]) -> pa.Table:
    """Build the lookup table from chunk ranks to slots, with one row per bin run and length."""
    slots, sequence_id = [], 0
    for run in plan:
        offset = 0
        for length, copies in run.contents:
            slots.append((length, sequence_id, offset, run.count, copies))
            offset += length * copies
        sequence_id += run.count
    columns = np.array(sorted(slots), np.int64).reshape(-1, 5).T
    first_ranks = 1 + arrays.sizes_to_offsets(columns[3] * columns[4])[:-1]
    col_names = ["length", "first_sequence", "offset", "bins", "copies", "first_rank"]
    return pa.table([*columns, first_ranks], col_names)
