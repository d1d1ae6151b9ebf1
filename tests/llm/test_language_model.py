"""Tests for the deleted-interpolation language model against a pure-Python reference."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from calltrail.llm import ngram_counts, plans
from calltrail.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, prose


def extract_token_ngrams(text, order):
    """Return the n-grams ending at each token, from the unigram up to `order`."""
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    padded = ["start"] * (order - 1) + words + ["end"]
    ends = range(order, len(padded) + 1)
    return [[tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        all_ngrams = [
            ngram
            for text in texts
            for ngrams in extract_token_ngrams(text, order)
            for ngram in ngrams
        ]
        self.counts = Counter(all_ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in all_ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.counts)

    def score(self, text, weights):
        log_prob = 0.0
        for ngrams in extract_token_ngrams(text, len(weights)):
            prob = 1 / (self.vocabulary + 1)
            for ngram, bucket_weights in zip(ngrams, weights, strict=True):
                if context_count := self.contexts[ngram[:-1]]:
                    weight = bucket_weights[context_count.bit_length()]
                    prob = (
                        weight * self.counts[ngram] / context_count
                        + (1 - weight) * prob
                    )
            log_prob += math.log10(prob)
        return log_prob


def test_scores_match_reference_model(spark, scattered, monkeypatch):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 2000)
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, rng.randint(1, 80)) for _ in range(150))]
    texts += [*texts[20:40], "la " * 30_000, prose(rng, 20_000)]
    docs_df = documents(spark, texts).withColumns({"score": lit("x"), "role": lit(9)})
    scores_df, weights = score_documents(
        docs_df, train=col("doc_id") % 5 != 0, deleted_share=0.3
    )

    model = ReferenceLanguageModel([text for n, text in enumerate(texts) if n % 5], 3)
    token_count = model.contexts[()]
    smoothed_total = token_count + 0.1 * (model.vocabulary + 1)
    for row, text in zip(sorted(scores_df.collect()), texts, strict=True):
        unigram_counts = [
            model.counts[ngrams[0]] for ngrams in extract_token_ngrams(text, 1)
        ]
        base_score = sum(math.log10((c + 0.1) / smoothed_total) for c in unigram_counts)
        assert row[1:4] == (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            token_count,
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, model.score(text, weights))
        )

    # The fitted highest-order weights should maximise the likelihood of the deleted split
    # under a model trained on the retained split.
    train_df = docs_df.filter("doc_id % 5 != 0")
    is_deleted = pmod(xxhash64("doc_id"), lit(1000)) < 300
    deleted_texts = [row.text for row in train_df.filter(is_deleted).collect()]
    retained_model = ReferenceLanguageModel(
        [row.text for row in train_df.filter(~is_deleted).collect()], 3
    )
    retained_model.vocabulary = model.vocabulary
    log_likelihoods = {
        power: sum(
            retained_model.score(text, [*weights[:2], weights[2] ** power])
            for text in deleted_texts
        )
        for power in (0.5, 1, 2)
    }
    assert max(log_likelihoods, key=log_likelihoods.get) == 1


def test_recovers_known_mixture_weights():
    higher_order = np.array([0.9, 0.1, 0.0])
    lower_order = np.array([0.2, 0.3, 0.5])
    counts = [
        1e6 * (weight * higher_order + (1 - weight) * lower_order)
        for weight in (0.25, 0.8)
    ]
    weights = fit_mixture_weights(
        np.repeat([1, 4], 3), np.tile(higher_order / lower_order, 2), np.hstack(counts)
    )
    assert weights[:5] == pytest.approx([0, 0.25, 0.5, 0.5, 0.8], abs=1e-4)


def test_counts_include_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a b", True), (1, "a b", True), (None, "a", True), (2, "a c", None)]
    docs_df = create_df(spark, rows, "doc_id int, text string, train boolean")
    scores = score_documents(docs_df, col("train"), order=1).scores.collect()
    expected = {(1, 3, 3, 8): 2, (None, 2, 2, 8): 1, (2, 3, 2, 8): 1}
    assert Counter(row[:4] for row in scores) == expected


@pytest.mark.parametrize("texts", [[], ["nothing is trained", None]])
def test_scores_are_zero_without_training_rows(spark, texts):
    scores_df = score_documents(documents(spark, texts), lit(False), order=2).scores
    assert [(row.n_known, row.score) for row in scores_df.collect()] == [
        (0, 0.0)
    ] * len(texts)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = plans.language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
