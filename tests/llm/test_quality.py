"""Test line-level CRF marginals against enumeration, and quality scores on synthetic junk text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from calltrail.llm import plans
from calltrail.llm.crf import Crf
from calltrail.llm.quality import fit_quality, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    create_df,
    prose,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(rng, words):
    return rng.choice(["### ", "!! ", " | "]).join(prose(rng, words).upper().split())


def generate_page(rng, line_generators):
    return "\n".join(
        generate_line(rng, rng.randint(10, 60)) for generate_line in line_generators
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    good_pages = [generate_page(rng, [prose] * rng.randint(1, 6)) for _ in range(150)]
    bad_pages = [
        generate_page(rng, [prose] * (n % 3 == 0) + [junk] * rng.randint(1, 6))
        for n in range(100)
    ]
    labels = [(n, int(n < 150)) for n in range(253)] + [(0, 1), (7, None), (None, 0)]
    return fit_quality(
        documents(spark, [*good_pages, *bad_pages, None, " "]),
        create_df(spark, labels, LABEL_SCHEMA),
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(15)
    offsets = np.array([0, 1, 1, 7, 10])
    features = rng.normal(size=(10, 3))
    crf = Crf(rng.normal(size=3), 0.8)
    label_probs, agreement_probs = [], []
    for start, end in pairwise(offsets):
        labels = np.array(list(product([0, 1], repeat=end - start)))
        same_as_previous = labels[:, 1:] == labels[:, :-1]
        weights = np.exp(
            labels @ features[start:end] @ crf.weights
            + crf.coupling * same_as_previous.sum(1)
        )
        label_probs += list(weights @ labels / weights.sum())
        agreement_probs += list(weights @ same_as_previous / weights.sum())
    assert np.hstack(crf.marginals(features, offsets)) == pytest.approx(
        label_probs + agreement_probs
    )


def test_lines_are_classified_and_score_is_length_weighted(spark, model):
    rng = random.Random(16)
    lines = [
        prose(rng, 150),
        prose(rng, 40),
        junk(rng, 10),
        junk(rng, 12),
        prose(rng, 30),
    ]
    (prediction,) = collect_column(
        score_quality(documents(spark, ["\n\n".join(lines)]), model), "quality"
    )
    assert model.coupling > 0
    assert [prob > 0.5 for prob in prediction.lines] == [True, True, False, False, True]
    assert prediction.score == pytest.approx(
        np.average(prediction.lines, weights=list(map(len, lines)))
    )


def test_scores_edge_case_documents(spark, model):
    rng = random.Random(17)
    trailing_junk_page = generate_page(rng, [prose] * 500 + [junk] * 2000)
    docs_df = documents(spark, [*EDGE_CASE_TEXTS * 2, trailing_junk_page]).withColumn(
        "quality", lit(1)
    )
    *edge_scores, trailing_junk_score = collect_column(
        score_quality(docs_df, model), "quality.score"
    )
    assert (
        edge_scores[:3] == [0, 0, 0]
        and edge_scores[: len(EDGE_CASE_TEXTS)] == edge_scores[len(EDGE_CASE_TEXTS) :]
    )
    assert (
        all(0 <= score <= 1 for score in edge_scores)
        and 0.1 < trailing_junk_score < 0.25
    )


def test_empty_training_set_defaults_to_high_quality(spark):
    model = fit_quality(documents(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert collect_column(
        score_quality(documents(spark, ["###"]), model), "quality.score"
    ) > [0.99]
    assert score_quality(documents(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = plans.quality_scores(spark, sample_dir).filter("held_out")
    pass_rates = dict(
        scores_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .avg("predicted")
        .collect()
    )
    assert pass_rates[0] <= 0.1 and pass_rates[1] >= 0.98
