"""Tests for HNSW graph search against brute-force cosine similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, lit

from calltrail.llm.embedding_duplicates import GraphSearchConfig, embedding_groups
from calltrail.llm.hnsw import Hnsw
from tests.llm.corpus import create_df, find_component_roots

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_with_duplicates(seed):
    """Generate unrelated vectors, near-threshold pairs, exact duplicates, a chain and a cluster.

    The cluster holds about a third of the vectors.
    """
    rng = np.random.default_rng(seed)
    base_vectors = normalize_vectors(rng.normal(size=(700, 32)))
    angles = np.arange(0, 3, 0.15)
    parts = [
        base_vectors,
        3 * (base_vectors[:150] + 0.034 * rng.normal(size=(150, 32))),
        np.repeat(base_vectors[148:152], 10, axis=0),
        np.outer(np.cos(angles), base_vectors[200])
        + np.outer(np.sin(angles), base_vectors[201]),
        base_vectors[300] + 0.022 * rng.normal(size=(450, 32)),
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize("shard_rows", [300, 8192])
def test_groups_match_brute_force(spark, scattered, shard_rows):
    vectors = generate_vectors_with_duplicates(6)
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = find_component_roots(len(vectors), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, root, root == n) for n, root in enumerate(roots)
    ]

    df = create_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    groups = sorted(
        embedding_groups(df, GraphSearchConfig(shard_rows=shard_rows)).collect()
    )
    assert [row[:4] for row in groups] == expected
    assert min(row.recall for row in groups) >= 0.995


def test_widens_beam_when_recall_is_below_target(spark):
    rng = np.random.default_rng(7)
    originals = normalize_vectors(rng.normal(size=(800, 48)))
    vectors = np.vstack(
        [originals, originals + 0.01 * rng.normal(size=originals.shape)]
    )
    df = create_df(
        spark, ((n, vector, 0) for n, vector in enumerate(vectors.tolist())), SCHEMA
    )

    def measure_recall(target_recall):
        config = GraphSearchConfig(
            shard_rows=800, degree=2, beam=1, recall=target_recall
        )
        return embedding_groups(df, config).agg(avg("n_links")).first()[0]

    assert measure_recall(0) < 0.9 < 0.99 <= measure_recall(0.995)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [(30, [1.0, 2.0], 1)] * 2 + [(31, [1e300, 2e300], 1), (None, [1.0, 2.0], 1)]
    df = create_df(spark, rows, SCHEMA).withColumns(
        {"key": lit(1), "n_links": lit("x")}
    )
    groups = [row[:4] for row in sorted(embedding_groups(df).collect())]
    assert groups == [
        *singletons,
        (30, 2, 30, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(create_df(spark, [], SCHEMA)).collect() == []


def test_hnsw_finds_most_nearest_neighbours():
    rng = np.random.default_rng(8)
    vectors, queries = (
        normalize_vectors(rng.normal(size=(n, 24))).astype(np.float32)
        for n in (3000, 100)
    )
    graph = Hnsw.build(vectors, degree=12, beam=32)
    assert [layer.shape for layer in graph.layers] == [
        (3000, 24),
        (250, 12),
        (20, 12),
        (1, 12),
    ]
    exact_neighbours = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(list(map(np.isin, exact_neighbours, graph.nearest(queries, 48))))
        >= 0.95
    )
