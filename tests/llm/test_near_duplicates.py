"""Test MinHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from calltrail.llm import near_duplicates, plans
from calltrail.llm.exact_sql import TEXT_DUPLICATES_SQL
from calltrail.llm.minhash import MinHash
from calltrail.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    find_component_roots,
    prose,
)


def make_numbered_text(start, end, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def reference_near_duplicates(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = find_component_roots(len(texts), edges)
    return [(n, len(shingle_sets[n]), root, root == n) for n, root in enumerate(roots)]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("tile_side", [3, 256])
def test_groups_match_brute_force_reference(spark, scattered, monkeypatch, tile_side):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", tile_side)
    rng = random.Random(5)
    base_text = prose(rng, 120)
    shared_prefix = prose(rng, 60)
    long_text = prose(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Short  TEXT", "short\ntext", "short text here", "É b", "é b"],
        # Pairs exactly at the threshold (80 of 100 shingles shared) and just below it.
        *[
            make_numbered_text(0, 103, "a"),
            make_numbered_text(0, 83, "a"),
            make_numbered_text(0, 103, "b"),
            make_numbered_text(0, 82, "b"),
        ],
        # A transitive chain whose first and last documents share no shingles.
        *(make_numbered_text(start, start + 100) for start in range(0, 200, 8)),
        # One large cluster with many pairs near the threshold.
        *[base_text] * 30,
        *(apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(120)),
        *(f"{shared_prefix} {prose(rng, rng.randint(4, 25))}" for _ in range(60)),
        *[
            long_text,
            apply_random_edits(rng, long_text, 100),
            long_text[: len(long_text) // 2] + prose(rng, 10_000),
        ],
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, texts).withColumns(
        {"kept": lit(0), "text_hash": lit("x")}
    )
    groups_df = near_duplicate_groups(docs_df, MinHash(shingle_words=4))
    assert sorted(groups_df.collect()) == reference_near_duplicates(texts, 4)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_numbered_text(0, 100)
    rows = [
        (2, text, 1),
        (2, text, 1),
        (2, "shorter", 2),
        (3, f"{text} more", 3),
        (4, None, 4),
    ]
    rows += [(5, None, 5), (None, "no id", 6)]
    docs_df = create_df(spark, rows, "doc_id int, text string, row int")
    deduplicated_rows = sorted(drop_near_duplicates(docs_df).collect())
    assert deduplicated_rows == [(2, text, 1), (4, None, 4), (5, None, 5)]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared", [0, 50, 90, 100])
def test_jaccard_estimates_correct_for_hash_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    left, right = (
        pa.array(
            [
                make_numbered_text(start, start + 100, f"t{trial}-")
                for trial in range(200)
            ]
        )
        for start in (0, 100 - shared)
    )
    signatures = [
        minhash.pack(minhash.minima(minhash.shingle_sets(texts)))
        for texts in (left, right)
    ]
    assert signatures[0][0].nbytes == 256 * bits // 8
    similarity = shared / (200 - shared)
    assert np.mean(minhash.estimate(*signatures)) == pytest.approx(
        similarity, abs=0.015
    )


def test_rows_per_band_depend_on_threshold():
    assert [MinHash(percent=percent).band_rows for percent in (50, 80, 100)] == [
        2,
        6,
        256,
    ]
    with pytest.raises(ValueError):
        MinHash(percent=0)


def test_text_duplicates_plan_matches_reference_sql(spark, sample_dir):
    docs = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    expected = docs.query("documents", TEXT_DUPLICATES_SQL).fetchall()
    assert sorted(plans.text_duplicates(spark, sample_dir).collect()) == sorted(
        expected
    )
