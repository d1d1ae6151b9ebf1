"""Corpus-wide n-gram counts for every token of every document.

Documents are encoded once, in blocks of a few megabytes. For each n-gram order, counts are
pre-aggregated per block and hash-partitioned into shards, and each shard returns the global
totals. An n-gram is therefore shuffled once per block regardless of its frequency, which avoids
hot keys, and no task holds more than one block or one shard. N-grams are identified by 64-bit
hashes and are never pruned.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from calltrail.llm import arrays
from calltrail.llm.batches import slice_text_batches
from calltrail.llm.text import split_words
from calltrail.session import shuffle_partitions

# A document's role in training: excluded, counted, or counted but held out during tuning.
UNSEEN, RETAINED, DELETED = range(3)

BLOCK_BYTES = 6 << 20
SHARD_TOKENS = 1 << 20

# Sentinel hashes for the start-of-text and end-of-text tokens.
_START, _END = np.uint64(1), np.uint64(2)

_BLOCK_SCHEMA = (
    "role int, n_docs long, n_tokens long, doc_ids array<long>, "
    "lengths binary, vocabulary binary, tokens binary"
)
_LOOKUP_REQUEST_SCHEMA = "shard long, block long, role int, keys binary, counts binary"
_SHARD_COUNTS_SCHEMA = (
    "shard long, block long, role int, new_keys long, counts binary, retained binary"
)


class CountedBlock(NamedTuple):
    """A block of documents with per-token n-gram counts.

    `counts[n - 1][i]` is the corpus count of the n-gram that ends with token `i`.
    """

    doc_ids: pa.Array
    offsets: np.ndarray
    counts: np.ndarray


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Encode rows (`doc_id`, `text`, `role`) into blocks that each contain a single role.

    Materialise the result before use, because block ids are non-deterministic.
    """
    blocks = docs.mapInArrow(partial(_build_blocks, BLOCK_BYTES), _BLOCK_SCHEMA)
    return blocks.withColumn("block", monotonically_increasing_id())


def count_ngrams(blocks: DataFrame, order: int, tokens: int) -> DataFrame:
    """Return corpus-wide n-gram counts for one order, with one row per shard and block.

    `tokens` is the corpus token count, used to choose the number of shards. `counts` covers all
    training documents. `DELETED` blocks also get `retained`, which covers only `RETAINED`
    documents. `new_keys` sums to the number of distinct training n-grams.
    """
    num_shards = max(shuffle_partitions(blocks.sparkSession), tokens // SHARD_TOKENS)
    return (
        blocks.drop("doc_ids")
        .mapInArrow(
            partial(_build_count_requests, order, num_shards), _LOOKUP_REQUEST_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(_aggregate_shard_counts, _SHARD_COUNTS_SCHEMA)
        .withColumn("order", lit(order))
    )


def map_counted_blocks(
    blocks: DataFrame,
    counts_by_order: Sequence[DataFrame],
    counts: str,
    func: Callable[[CountedBlock], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its n-gram counts and apply `func`.

    `counts_by_order` holds the `count_ngrams` results for orders 1 and up, and `counts` names
    the column to read from them.
    """

    def process_block(block: pa.Table, shard_counts: pa.Table) -> pa.Table:
        shard_counts = shard_counts.sort_by(
            [("order", "ascending"), ("shard", "ascending")]
        )
        totals = arrays.from_varints(shard_counts[counts])
        offsets, keys = _ngram_keys(block, max_order)
        per_token_counts = np.empty((max_order, offsets[-1]))
        for row, ngrams in zip(per_token_counts, keys, strict=True):
            unique_keys, inverse = np.unique(ngrams, return_inverse=True)
            row[:], totals = totals[inverse], totals[len(unique_keys) :]
        return func(CountedBlock(block["doc_ids"][0].values, offsets, per_token_counts))

    max_order = len(counts_by_order)
    all_counts = reduce(DataFrame.unionByName, counts_by_order).select(
        "block", "order", "shard", counts
    )
    return (
        blocks.groupBy("block")
        .cogroup(all_counts.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _build_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffers = defaultdict(list)
    for batch in slice_text_batches(batches):
        roles = batch["role"].to_numpy()
        for role in arrays.sorted_distinct(roles):
            buffers[role].append(batch.filter(roles == role))
            if sum(part.nbytes for part in buffers[role]) >= size:
                yield _encode_block(pa.concat_batches(buffers.pop(role)))
    for buffer in buffers.values():
        yield _encode_block(pa.concat_batches(buffer))


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    vocabulary = np.insert(words.vocabulary_hashes(), 0, _END)
    tokens = np.insert(words.ids + 1, words.offsets[1:], 0)
    return pa.record_batch(
        {
            "role": batch["role"][:1],
            "n_docs": [len(batch)],
            "n_tokens": [len(tokens)],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "lengths": arrays.to_varints(
                np.diff(words.offsets) + 1, np.array([0, len(batch)])
            ),
            "vocabulary": [vocabulary.tobytes()],
            "tokens": arrays.to_varints(tokens, np.array([0, len(tokens)])),
        }
    )


def _ngram_keys(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, list]:
    """Return a block's document offsets and per-token n-gram hashes for orders 1 to `order`."""
    offsets = arrays.sizes_to_offsets(arrays.from_varints(block["lengths"]))
    vocabulary, _ = arrays.from_binary(block["vocabulary"], np.uint64)
    keys = [vocabulary[arrays.from_varints(block["tokens"])]]
    for _ in range(1, order):
        contexts = np.roll(keys[-1], 1)
        contexts[offsets[:-1]] = _START
        keys.append(arrays.mix64(contexts) + keys[0])
    return offsets, keys


def _build_count_requests(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        keys, counts = np.unique(_ngram_keys(block, order)[1][-1], return_counts=True)
        shard_ids = ((keys >> 32) * shards >> 32).astype(np.int64)
        request_offsets = arrays.run_offsets(shard_ids)
        yield pa.record_batch(
            {
                "shard": shard_ids[request_offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(request_offsets) - 1),
                "role": pa.repeat(block["role"][0], len(request_offsets) - 1),
                "keys": arrays.to_binary(keys, request_offsets),
                "counts": arrays.to_varints(counts, request_offsets),
            }
        )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    keys, request_offsets = arrays.from_binary(questions["keys"], np.uint64)
    counts = arrays.from_varints(questions["counts"])
    request_sizes = np.diff(request_offsets)
    request_roles = questions["role"].to_numpy()
    roles = np.repeat(request_roles, request_sizes)
    _, inverse = np.unique(keys, return_inverse=True)
    train_counts = np.bincount(inverse, counts * (roles != UNSEEN)).astype(np.int64)
    retained_counts = np.bincount(inverse, counts * (roles == RETAINED)).astype(
        np.int64
    )
    held_out_offsets = arrays.sizes_to_offsets(
        request_sizes * (request_roles == DELETED)
    )
    return pa.table(
        {
            **{name: questions[name] for name in ("shard", "block", "role")},
            "new_keys": np.pad(
                [np.count_nonzero(train_counts)], (0, len(request_sizes) - 1)
            ),
            "counts": arrays.to_varints(train_counts[inverse], request_offsets),
            "retained": arrays.to_varints(
                retained_counts[inverse[roles == DELETED]], held_out_offsets
            ),
        }
    )
