"""Tests for the BPE automaton against the `tokenizers` library and a reference implementation."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from calltrail.llm import bpe, plans
from calltrail.llm.bpe_automaton import BpeAutomaton
from calltrail.llm.segments import SegmentEncoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    collect_column,
    documents,
    create_df,
    sha256,
)
from tests.support import read_table_rows

ABC_VOCABULARY = {letter: letter.encode() for letter in "abc"}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def compiled():
    return bpe.ByteBpe(tokenizer_path("byte_bpe_50k.json"))


def reference_bpe_merge(word, merges):
    tokens = list(word)
    for left, right in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = list(ABC_VOCABULARY)
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(tokens, [len(token) ** -3 for token in tokens], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    automaton = BpeAutomaton(ABC_VOCABULARY, merges)
    for length in range(200):
        word = "".join(rng.choices("aaabbc", k=length % 40))
        assert [
            automaton.tokens[s] for s in automaton.run(word)
        ] == reference_bpe_merge(word, merges)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join)
)
def test_token_ids_match_tokenizers_library(library, compiled, text):
    ids, _ = SegmentEncoder(compiled.encode_segments).encode(pa.array([text]))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_edge_case_rows_round_trip(spark, library, compiled):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a<|endoftext|>b",
        "ab" * 100_000,
        "many words. " * 200_000,
    ]
    docs_df = documents(spark, texts).withColumns(
        {"token_ids": lit(1), "decoded": lit(2)}
    )
    rows = sorted(bpe.decode(bpe.encode(docs_df, compiled), compiled).collect())
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert [row.token_ids for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert sorted(bpe.round_trip(docs_df, compiled).collect()) == rows
    assert (
        bpe.decode(bpe.encode(documents(spark, []), compiled), compiled).collect() == []
    )


def test_decode_handles_invalid_token_ids(spark, library, compiled):
    rng = random.Random(9)
    id_lists = [
        [rng.randrange(100, 256) for _ in range(6)] + [50_256, 70_000]
        for _ in range(100)
    ]
    df = create_df(
        spark,
        enumerate([*id_lists, None, [None, -1, 64]]),
        "doc_id long, ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_column(bpe.decode(df, compiled, "ids"), "decoded") == [
        *expected,
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer_and_out_of_order_merges():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="older"):
        BpeAutomaton(ABC_VOCABULARY, [("ab", "c"), ("a", "b")])


def test_plan_matches_tokenizers_library(spark, sample_dir, library):
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        ids = library.encode(doc["text"]).ids
        digests = sha256(",".join(map(str, ids))), sha256(doc["text"])
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(plans.token_round_trips(spark, sample_dir).collect()) == sorted(
        expected
    )
