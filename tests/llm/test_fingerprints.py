"""Tests for bottom-k sketch estimates against exact set statistics."""

import pytest
from pyspark.sql.functions import lit, struct

from calltrail.llm import fingerprints
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, documents, create_df


def make_shingle_text(start, end):
    """Build a text with one five-word shingle for each index in [start, end)."""
    return " ".join(f"w{n}" for n in range(start, end + 4))


def estimate_similarities(spark, pairs, k):
    pairs_df = create_df(
        spark, ((n, *pair) for n, pair in enumerate(pairs)), "n int, a string, b string"
    )
    sketches_df = pairs_df.withColumns(
        {side: fingerprints.sketch(side, k) for side in "ab"}
    )
    estimates = struct(
        fingerprints.resemblance("a", "b", k),
        fingerprints.containment("a", "b", k),
        fingerprints.estimate_distinct_shingles("a", k),
    )
    return [
        tuple(row)
        for row in collect_column(
            sketches_df.withColumn("found", estimates), "found", "n"
        )
    ]


def test_estimates_are_exact_for_small_sets(spark):
    cases = {
        (make_shingle_text(0, 40), make_shingle_text(10, 60)): (0.5, 0.75, 40),
        ("Two  Words", "two\nwords"): (1, 1, 1),
        ("two words", "words two"): (0, 0, 1),
        ("la " * 500, "la " * 5): (1, 1, 1),
        (None, " "): (1, 1, 0),
        ("", "text"): (0, 1, 0),
        ("text", None): (0, 0, 1),
        ("far too small to tell", make_shingle_text(0, 50_000)): (0, None, 1),
    }
    assert estimate_similarities(spark, cases, 128) == list(cases.values())


def test_estimates_are_within_tolerance_for_large_sets(spark):
    text = make_shingle_text(0, 30_000)
    pairs = [
        (text, make_shingle_text(15_000, 45_000)),
        (make_shingle_text(20_000, 30_000), text),
        (text, text),
    ]
    expected = [(1 / 3, 0.5, 30_000), (1 / 3, 1, 10_000), (1, 1, 30_000)]
    assert estimate_similarities(spark, pairs, 1024) == [
        pytest.approx(values, rel=0.12) for values in expected
    ]


def test_merged_chunk_sketches_match_full_document_sketch(spark, scattered):
    chunks = [
        ("book", make_shingle_text(start, start + 500))
        for start in range(0, 10_000, 500)
    ]
    chunks_df = create_df(
        spark, [*chunks * 2, ("blank", None)], "source string, text string"
    )
    merged_df = fingerprints.merge_sketches_by_group(
        fingerprints.fingerprint_documents(chunks_df), ["source"]
    )
    full_doc_df = fingerprints.fingerprint_documents(
        documents(spark, [make_shingle_text(0, 10_000)])
    )
    assert dict(merged_df.collect()) == {
        "blank": [],
        "book": full_doc_df.first().sketch,
    }


def test_edge_case_fingerprints_round_trip_through_hex(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS * 2).withColumn("sketch", lit("x"))
    sketches_df = fingerprints.fingerprint_documents(docs_df)
    sketches = collect_column(sketches_df, "sketch")
    assert (
        sketches[:3] == [[], [], []]
        and sketches == sketches[: len(EDGE_CASE_TEXTS)] * 2
    )
    round_tripped = fingerprints.from_hex(fingerprints.to_hex("sketch"))
    assert (
        collect_column(sketches_df.withColumn("sketch", round_tripped), "sketch")
        == sketches
    )
    assert fingerprints.fingerprint_documents(documents(spark, [])).collect() == []
