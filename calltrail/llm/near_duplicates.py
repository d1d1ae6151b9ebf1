"""Group near-duplicate texts using MinHash LSH, b-bit estimates and exact verification.

Candidate pairs are never materialised as rows. Texts with identical shingle sets are deduplicated
first. Each LSH bucket is then split into tiles of bounded size, so a hot bucket is spread over
many tasks. Each tile filters its pairs by packed signature, fetches only the texts that pass, and
emits at most one verified edge per text. This runs in two passes:

1. Compare each bucket's most central text with the other members. This connects a large cluster
   of near-duplicates at a cost linear in its size.
2. Compare the texts still outside their bucket's largest component with the whole bucket. After
   this, any two texts that share a band are either connected or have been compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from calltrail.llm import arrays
from calltrail.llm.batches import slice_text_batches, rebatch_by_key
from calltrail.llm.minhash import MinHash
from calltrail.operators.graph import find_component_roots
from calltrail.operators.joins import broadcast_if_small, join_aggregated
from calltrail.sources.workspace import ScratchSpace, checkpoint

# Approximate number of texts on each side (probes and targets) of a comparison tile.
TILE_SIDE = 256

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, text_hash long, digest binary, "
    "buckets array<long>, bands binary, signature binary"
)
_CANDIDATE_SCHEMA = "tile binary, doc_id long, component long, partners binary"


def near_duplicate_groups(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Group documents (`doc_id`, `text`) that match under `scheme` into connected components.

    Returns one row per id: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    component) and `kept` (whether `doc_id` equals `component_id`). Every edge is verified on the
    full shingle sets of the untruncated texts.

    Null texts and texts without words never match. Rows with the same id are deduplicated,
    keeping the text with the most shingles, and rows with a null id are dropped. Empty input
    returns no rows. Other columns are ignored.
    """
    return _groups(docs, scheme).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, per group found by `near_duplicate_groups`."""
    canonical_keys = _groups(docs, scheme).filter("kept").select("doc_id", "text_hash")
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    # Most rows are retained, so use a sort-merge join that shares a shuffle with the deduplication.
    deduplicated = keyed_docs.dropDuplicates(canonical_keys.columns)
    return deduplicated.join(
        canonical_keys.hint("merge"), canonical_keys.columns
    ).select("row.*")


def _groups(docs: DataFrame, scheme: MinHash) -> DataFrame:
    docs = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    docs = docs.filter(col("doc_id").isNotNull())
    with ScratchSpace(docs.sparkSession) as scratch:
        raw_sketches = docs.mapInArrow(
            partial(_compute_sketches, scheme), _SKETCH_SCHEMA
        )
        max_shingles_sketch = max_by(
            struct("*"), struct("n_shingles", "text_hash")
        ).alias("sketch")
        sketches = scratch.table(
            raw_sketches.groupBy("doc_id").agg(max_shingles_sketch).select("sketch.*")
        )
        min_id_sketch = min_by(struct("*"), "doc_id").alias("sketch")
        unique_sketches = (
            sketches.filter(col("n_shingles") > 0).groupBy("digest").agg(min_id_sketch)
        )
        unique_sketches = scratch.table(unique_sketches.select("sketch.*"))

        members = scratch.table(_bucket_members(unique_sketches))
        texts = scratch.table(_get_member_texts(members, docs))
        roots = find_component_roots(
            _find_edges(_centres_as_probes(members), texts, scheme)
        )
        second_pass_edges = _find_edges(
            _outsiders_as_probes(members, roots), texts, scheme
        )
        roots = find_component_roots(
            roots.toDF("node", "parent").unionByName(second_pass_edges)
        )

        component_by_digest = _with_component(
            unique_sketches.select("doc_id", "digest"), roots
        ).drop("doc_id")
        component = coalesce("component", "doc_id")
        return checkpoint(
            sketches.join(component_by_digest, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                (component == col("doc_id")).alias("kept"),
                "text_hash",
            )
        )


def _get_member_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one text per bucket member.

    The join keys are broadcast when small enough, which avoids shuffling the other texts.
    """
    keys = members.select("doc_id", "text_hash").distinct()
    return docs.join(
        broadcast_if_small(keys), keys.columns, "left_semi"
    ).dropDuplicates(keys.columns)


def _compute_sketches(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = scheme.shingle_sets(batch["text"])
        minhashes = scheme.minima(shingle_sets)
        band_keys = scheme.band_keys(minhashes)
        signatures = scheme.pack(minhashes)
        row_offsets = np.arange(len(batch) + 1)
        key_offsets = row_offsets * band_keys.shape[1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "text_hash": batch["text_hash"],
                "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "buckets": pa.ListArray.from_arrays(
                    key_offsets, band_keys.ravel().view(np.int64)
                ),
                "bands": arrays.to_binary(
                    band_keys.ravel().astype(np.uint32), key_offsets
                ),
                "signature": arrays.to_binary(
                    signatures.ravel(), row_offsets * signatures[0].size
                ),
            }
        )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per sketch and LSH bucket, excluding singleton buckets.

    `reach` is the total size of the shared buckets that a sketch belongs to.
    """
    entries = sketches.select("doc_id", posexplode("buckets").alias("band", "bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    return (
        join_aggregated(entries, shared_buckets, ["bucket"])
        .withColumn("reach", F.sum("count").over(Window.partitionBy("doc_id")))
        .drop("count")
        .join(sketches.select("doc_id", "text_hash", "bands", "signature"), "doc_id")
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _centres_as_probes(members: DataFrame) -> DataFrame:
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        min_by("doc_id", struct(-col("reach"), "doc_id")).alias("centre"),
    )
    is_centre = col("doc_id") == col("centre")
    return join_aggregated(members, bucket_stats, ["bucket"]).withColumns(
        {"component": col("doc_id"), "probes": lit(1), "is_probe": is_centre}
    )


def _outsiders_as_probes(members: DataFrame, roots: DataFrame) -> DataFrame:
    members = _with_component(members, roots)
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("probes"),
            max_by("component", struct("count", "component")).alias("largest"),
        )
        .filter(col("probes") > 0)
    )
    is_outside_largest = col("component") != col("largest")
    return join_aggregated(members, bucket_stats, ["bucket"]).withColumn(
        "is_probe", is_outside_largest
    )


def _find_edges(members: DataFrame, texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Compare each bucket's probes with all its members and return verified component edges."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("tile").sortWithinPartitions("tile", "doc_id")

    candidates = partition_by_tile(_assign_tiles(members)).mapInArrow(
        partial(_screen_candidates, scheme), _CANDIDATE_SCHEMA
    )
    with_texts = candidates.join(texts.select("doc_id", "text"), "doc_id")
    return partition_by_tile(with_texts).mapInArrow(
        partial(_verify_candidates, scheme), "node long, parent long"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split each bucket into a grid of tiles.

    Each probe is replicated across one grid row, and every member across one grid column.
    """
    num_rows, num_cols = (
        ceil(col(count_col) / TILE_SIDE) for count_col in ("probes", "size")
    )
    grid_row, grid_col = (
        pmod(xxhash64("doc_id"), count) for count in (num_rows, num_cols)
    )

    def build_cell_ids(count: Column, start: Column, stride: Column | int) -> Column:
        return transform(sequence(lit(0), count - 1), lambda i: start + i * stride)

    target_cells = build_cell_ids(num_rows, grid_col, num_cols)
    probe_cells = when(
        col("is_probe"), build_cell_ids(num_cols, grid_row * num_cols, 1)
    ).otherwise(array())
    cell = col("cell")
    return members.withColumn(
        "cell", explode(array_union(target_cells, probe_cells))
    ).select(
        concat_ws("/", F.hex("bucket"), "band", "cell").cast("binary").alias("tile"),
        (col("is_probe") & (cell - cell % num_cols == grid_row * num_cols)).alias(
            "is_probe"
        ),
        (cell % num_cols == grid_col).alias("is_target"),
        col("is_probe").alias("probes_somewhere"),
        *("band", "doc_id", "component", "bands", "signature"),
    )


def _screen_candidates(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter each tile's pairs by estimated similarity and yield the documents in those that pass.

    For a probe, `partners` holds the ids of its candidate matches.
    """
    min_estimate = scheme.least_estimate
    for batch in rebatch_by_key(batches, "tile"):
        col_names = (
            "doc_id",
            "component",
            "band",
            "is_probe",
            "is_target",
            "probes_somewhere",
        )
        doc_ids, component, band, is_probe, is_target, is_bucket_probe = (
            np.asarray(batch[c]) for c in col_names
        )
        bands = arrays.from_binary(batch["bands"], np.uint32)[0].reshape(len(batch), -1)
        signatures, _ = arrays.from_binary(batch["signature"], np.uint64)
        signatures = signatures.reshape(len(batch), scheme.bits, -1)
        pairs = []
        for start, end in _tile_bounds(batch):
            pair_mask = np.outer(is_probe[start:end], is_target[start:end])
            a, b = np.array(np.nonzero(pair_mask)) + start
            # Compare each pair only once: in one direction, and in the first band that it shares.
            needs_check = (component[a] != component[b]) & (
                ~is_bucket_probe[b] | (doc_ids[a] < doc_ids[b])
            )
            a, b = a[needs_check], b[needs_check]
            is_first_band = np.argmax(bands[a] == bands[b], axis=1) == band[start]
            if is_first_band.any():
                a, b = a[is_first_band], b[is_first_band]
                is_candidate = (
                    scheme.estimate(signatures[a], signatures[b]) >= min_estimate
                )
                pairs.append(np.stack([a, b])[:, is_candidate])
        if pairs:
            a, b = np.hstack(pairs)
            partners = arrays.to_binary(
                doc_ids[b], np.searchsorted(a, np.arange(len(batch) + 1))
            )
            candidates = batch.select(["tile", "doc_id", "component"]).append_column(
                "partners", partners
            )
            yield candidates.take(arrays.sorted_distinct(np.concatenate([a, b])))


def _verify_candidates(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's pairs by exact Jaccard similarity, skipping those already connected."""
    for batch in rebatch_by_key(slice_text_batches(batches), "tile"):
        shingle_sets = scheme.shingle_sets(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        partners, offsets = arrays.from_binary(batch["partners"], np.int64)
        component = np.array(batch["component"])
        for start, end in _tile_bounds(batch):
            tile_components = component[start:end]
            for a in range(start, end):
                partner_indices = start + doc_ids[start:end].searchsorted(
                    partners[offsets[a] : offsets[a + 1]]
                )
                for b in partner_indices.tolist():
                    if component[a] != component[b] and scheme.are_alike(
                        shingle_sets[a], shingle_sets[b]
                    ):
                        low, high = sorted(component[[a, b]])
                        tile_components[tile_components == high] = low
        yield pa.record_batch({"node": batch["component"], "parent": component})


def _tile_bounds(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    tile_ids = batch["tile"].dictionary_encode().indices.to_numpy()
    return pairwise(arrays.run_offsets(tile_ids).tolist())
