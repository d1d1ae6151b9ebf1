"""Groups near-duplicate embeddings with one HNSW graph per shard.

Identical vectors are deduplicated first. The distinct vectors of each label are hash-partitioned
into shards of bounded size, so a skewed label spans many shards, and each shard's graph is built
once. Every vector then queries every shard of its label. Each task searches a pair of shards in
both directions and emits link counts and a spanning forest; the links are never shuffled.
"""

import io
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from calltrail.functions.common import null_to_false
from calltrail.llm.hnsw import BLOCK_SIZE, Hnsw, paired_dot_products
from calltrail.operators.graph import find_component_roots
from calltrail.operators.joins import with_group_aggregates
from calltrail.sources.workspace import ScratchSpace, checkpoint

# The search may traverse vectors this far below the threshold to reach further matches.
_DETOUR = 0.01

# Every Nth query is also answered by brute force to estimate recall.
_RECALL_SAMPLE_STRIDE = 50

_BLOCKING_KEY = ["label", "dimensions"]
_GRAPH_SCHEMA = "label string, dimensions int, shard long, shards long, content binary"
_SEARCH_RESULT_SCHEMA = "node long, parent long, n_links long, recall double"


@dataclass(frozen=True)
class GraphSearchConfig:
    """Settings for linking vectors with a cosine similarity of at least `threshold`.

    `shard_rows` is the approximate maximum shard size; a task needs one byte per vector pair
    across its two shards. `degree` and `beam` control graph construction. A search starts at that
    beam width and doubles it until the recall measured against brute force reaches `recall`.
    """

    threshold: float = 0.98
    shard_rows: int = 8192
    degree: int = 16
    beam: int = 32
    recall: float = 0.995

    def __post_init__(self) -> None:
        if not (-1 <= self.threshold <= 1 and 0 <= self.recall <= 1):
            raise ValueError("threshold must be a cosine, and recall a share")
        if self.degree < 2 or min(self.beam, self.shard_rows) < 1:
            raise ValueError(
                "degree must be at least 2, and beam and shard_rows at least 1"
            )


class _Shard(NamedTuple):
    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: Hnsw


def embedding_groups(
    embeddings: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Group rows (`vec_id`, `embedding`, `label`) that have the same label and similar vectors.

    Returns, for each row, `vec_id`, `n_links` (the number of other rows directly linked to it),
    `component_id` (the smallest id in its connected component), `kept` (whether `vec_id` equals
    `component_id`) and `recall` (the lowest measured recall of the searches involving the row).
    Every link is verified in double precision.

    A row has no links if its label is null or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths are not compared. Duplicate rows are linked
    to each other, and rows with a null id are dropped. Empty input returns no rows. Other
    columns are ignored.
    """
    with ScratchSpace(embeddings.sparkSession) as scratch:
        keyed_df = _with_vector_key(embeddings)
        distinct_df = scratch.table(
            keyed_df.filter(col("key").isNotNull())
            .groupBy("key", *_BLOCKING_KEY)
            .agg(
                F.min("vec_id").alias("node"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
        )
        results_df = scratch.table(
            _search_all_shard_pairs(_build_shard_graphs(distinct_df, config), config)
        )
        node_stats_df = results_df.groupBy("node").agg(
            F.sum("n_links").alias("n_links"), F.min("recall").alias("recall")
        )
        components_df = (
            distinct_df.select("key", "node", "copies")
            .join(node_stats_df, "node")
            .join(find_component_roots(results_df), "node", "left")
        )
        component_id = coalesce("root", "node", "vec_id")
        return checkpoint(
            keyed_df.join(components_df, "key", "left").select(
                "vec_id",
                coalesce(col("n_links") + col("copies") - 1, lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
                "recall",
            )
        )


def _with_vector_key(embeddings: DataFrame) -> DataFrame:
    """Add `key`, a 128-bit hash of label and vector that is null if the row cannot be linked."""
    vector = col("embedding").cast("array<double>")
    label = col("label").cast("string")
    is_valid = (
        label.isNotNull()
        & forall(vector, lambda value: null_to_false(F.abs(value) < float("inf")))
        & exists(vector, lambda value: value != 0)
    )
    hashes = [
        xxhash64(lit(salt), label, vector).alias(salt) for salt in ("high", "low")
    ]
    return embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        label.alias("label"),
        size(vector).alias("dimensions"),
        vector.alias("vector"),
        when(is_valid, struct(*hashes)).alias("key"),
    )


def _build_shard_graphs(distinct_df: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Return one row per shard, with its vectors and graph serialized in `content`."""

    def build_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
        vectors = _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))
        graph = Hnsw.build(vectors.astype(np.float32), config.degree, config.beam)
        np.savez(
            content := io.BytesIO(),
            table["node"],
            table["copies"],
            vectors,
            *graph.layers,
        )
        header = table.select([*_BLOCKING_KEY, "shard", "shards"]).slice(0, 1)
        return header.append_column("content", [[content.getvalue()]])

    n_shards = ceil(count("*") / config.shard_rows).alias("shards")
    return (
        with_group_aggregates(distinct_df.drop("key"), _BLOCKING_KEY, n_shards)
        .withColumn("draw", xxhash64("node"))
        .withColumn("shard", pmod("draw", "shards"))
        .groupBy(*_BLOCKING_KEY, "shard")
        .applyInArrow(build_graph, _GRAPH_SCHEMA)
    )


def _search_all_shard_pairs(
    graphs_df: DataFrame, config: GraphSearchConfig
) -> DataFrame:
    other_shard = explode(sequence(lit(0), col("shards") - 1))
    return (
        graphs_df.withColumn("other", other_shard)
        .withColumns(
            {"low": least("shard", "other"), "high": greatest("shard", "other")}
        )
        .groupBy(*_BLOCKING_KEY, "low", "high")
        .applyInArrow(
            lambda table: _search_shard_pair(table, config), _SEARCH_RESULT_SCHEMA
        )
    )


def _search_shard_pair(table: pa.Table, config: GraphSearchConfig) -> pa.Table:
    """Search a pair of shards, or one against itself. Links found in either direction count."""
    shards = [_load_shard(content) for content in table["content"].to_pylist()]
    left, right = shards[0], shards[-1]
    adjacency = np.zeros((len(left.ids), len(right.ids)), bool)
    recall = _mark_links(left, right, adjacency, config)
    if left is right:
        for start in range(0, len(adjacency), BLOCK_SIZE):
            adjacency[start : start + BLOCK_SIZE] |= adjacency[
                :, start : start + BLOCK_SIZE
            ].T
        np.fill_diagonal(adjacency, False)
    else:
        recall = min(recall, _mark_links(right, left, adjacency.T, config))

    ids = np.concatenate([shard.ids for shard in shards])
    parents = ids.copy()
    n_links = np.zeros_like(ids)
    right_offset = len(ids) - len(right.ids)
    for node in np.flatnonzero(adjacency.any(axis=1)):
        neighbours = np.flatnonzero(adjacency[node])
        n_links[node] += right.copies[neighbours].sum()
        if left is not right:
            n_links[right_offset + neighbours] += left.copies[node]
        roots = np.append(parents[right_offset + neighbours], parents[node])
        if roots.min() != roots.max():
            parents[np.isin(parents, roots)] = roots.min()
    recalls = np.full(len(ids), recall)
    return pa.table(
        {"node": ids, "parent": parents, "n_links": n_links, "recall": recalls}
    )


def _load_shard(content: bytes) -> _Shard:
    ids, copies, vectors, *layers = np.load(io.BytesIO(content)).values()
    return _Shard(ids, copies, vectors, Hnsw(vectors.astype(np.float32), layers))


def _mark_links(
    source: _Shard, target: _Shard, adjacency: np.ndarray, config: GraphSearchConfig
) -> float:
    """Record each source vector's target matches in `adjacency` and return the measured recall."""
    search = partial(
        _mark_matches, target, target.graph.two_way_links(), config.threshold
    )
    query_sets = [
        source.vectors[::_RECALL_SAMPLE_STRIDE],
        _borderline_queries(target, config.threshold),
    ]
    ground_truths = [
        queries @ target.vectors.T >= config.threshold for queries in query_sets
    ]
    beam = config.beam
    while True:
        recall = min(
            map(
                _mean_recall,
                (search(queries, beam) for queries in query_sets),
                ground_truths,
            )
        )
        if recall >= config.recall or beam >= len(target.ids):
            break
        beam *= 2
    for start in range(0, len(source.ids), BLOCK_SIZE):
        adjacency[start : start + BLOCK_SIZE] |= search(
            source.vectors[start : start + BLOCK_SIZE], beam
        )
    return recall


def _mark_matches(
    shard: _Shard,
    links: tuple[np.ndarray, ...],
    threshold: float,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return a mask of each query's graph matches, verified by exact cosine similarity."""
    queries_f32 = queries.astype(np.float32)
    found = shard.graph.flood(
        queries_f32, shard.graph.nearest(queries_f32, beam), threshold - _DETOUR, links
    )
    pairs = np.divmod(np.flatnonzero(found), found.shape[1])
    found[pairs] = paired_dot_products(queries, shard.vectors, *pairs) >= threshold
    return found


def _borderline_queries(shard: _Shard, threshold: float) -> np.ndarray:
    """Generate synthetic queries by perturbing sampled vectors to near the similarity threshold.

    True duplicates may be too rare to estimate recall from a sample of real queries.
    """
    originals = shard.vectors[:: len(shard.ids) // BLOCK_SIZE + 1]
    directions = _l2_normalize(np.random.default_rng(0).normal(size=originals.shape))
    return _l2_normalize(originals + 0.99 * np.sqrt(1 - threshold**2) * directions)


def _mean_recall(found: np.ndarray, truth: np.ndarray) -> float:
    """Macro-average recall over queries with matches, so a large cluster cannot hide misses."""
    n_expected = truth.sum(axis=1)
    recalls = (found & truth).sum(axis=1)[n_expected > 0] / n_expected[n_expected > 0]
    return float(recalls.mean()) if len(recalls) else 1.0


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
