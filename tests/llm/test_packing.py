"""Test that packed sequences are valid, match the reference tokenizer and are near-optimal."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from calltrail.llm import plans
from calltrail.llm.bin_packing import best_fit_decreasing, linear_groups, plan_bins
from calltrail.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from calltrail.llm.segments import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    documents,
    create_df,
    prose,
)
from tests.support import read_table_rows


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path("word_bpe_49k.json")


def reference_pieces(vocabulary, rows, capacity):
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def collect_validated_sequences(packed_rows, capacity):
    """Group chunks by sequence in offset order, asserting they are contiguous and fit `capacity`."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    return sequences


def count_bins(bins):
    return sum(bin_group.count for bin_group in bins)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 20),
    st.sampled_from([0, 0.1, 0.25, 0.5, 1]),
)
def test_plan_bins_assigns_each_item_exactly_once(histogram, num_groups, small_share):
    assigned_counts = Counter()
    for bin_group in plan_bins(histogram, 60, num_groups, small_share):
        assert (
            bin_group.count > 0
            and 0
            <= bin_group.free
            == 60 - sum(a * b for a, b in bin_group.contents)
            < 60
        )
        for length, copies in bin_group.contents:
            assigned_counts[length] += bin_group.count * copies
    assert assigned_counts == Counter(histogram)


def test_linear_groups_splits_evenly_and_rounds_lengths_up():
    groups = linear_groups({90: 1, 80: 3, 70: 1, 60: 1, 50: 2}, 3)
    expected = {90: [(90, 1), (80, 2)], 80: [(80, 1), (70, 1), (60, 1)], 50: [(50, 2)]}
    assert {size: list(members) for size, members in groups.items()} == expected


def test_plan_bins_improves_on_best_fit_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_bins(best_fit_decreasing([], histogram, 1000)) == 1100
    assert count_bins(plan_bins(histogram, 1000, groups=5, small_share=0.2)) == 900


def test_plan_bins_reclaims_capacity_lost_to_rounding():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 0.7, 50_000).astype(int).clip(40, 2048)
    )
    histogram = Counter(lengths.tolist())
    baseline_count = count_bins(best_fit_decreasing([], histogram, 2048))
    assert (
        count_bins(plan_bins(histogram, 2048, groups=256, small_share=0.25))
        <= 1.001 * baseline_count
    )


def test_edge_case_rows_are_chunked_packed_and_assembled(spark, scattered, vocabulary):
    rng = random.Random(18)
    fuzzed_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 40)))
        for _ in range(400)
    ]
    boundary_texts = ["a " * 63, "a " * 64, "a " * 127]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *boundary_texts,
        *["the same length"] * 200,
        prose(rng, 9000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs_df = create_df(spark, rows, "doc_id int, text string").withColumn(
        "length", lit("x")
    )
    chunks_df = chunk_documents(docs_df, vocabulary, capacity=64)
    packed_df = pack_chunks(
        chunks_df.withColumns({"rank": lit(7), "offset": lit("x")}), capacity=64
    )

    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        reference_pieces(vocabulary, rows, 64)
    )
    assert {row.rank for row in packed_rows} == {7}
    expected = [
        (
            sequence_id,
            b"".join(row.token_ids for row in rows),
            [row.offset for row in rows],
        )
        for sequence_id, rows in collect_validated_sequences(packed_rows, 64).items()
    ]
    assert sorted(assemble_sequences(packed_df).collect()) == sorted(expected)


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        pack_chunks(chunk_documents(documents(spark, []), vocabulary)).collect() == []
    )


def test_packed_sequences_plan_is_within_one_percent_of_lower_bound(
    spark, sample_dir, vocabulary
):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (*fields, zlib.crc32(ids))
        for *fields, ids in reference_pieces(vocabulary, rows, 2048)
    ]
    packed_rows = plans.packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        len(collect_validated_sequences(packed_rows, 2048))
        <= 1.01 * sum(row.length for row in packed_rows) / 2048
    )
