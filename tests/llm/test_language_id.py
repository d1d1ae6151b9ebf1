"""Tests for language identification on synthetic languages and held-out sample documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr, lit

from calltrail.llm import plans
from calltrail.llm.language_id import (
    fit_language_identifier,
    fit_svm,
    identify_languages,
)
from tests.llm.corpus import collect_column, documents, create_df, prose

# Related languages differ in two syllables only.
SYLLABLES = {
    "es": "ra do mi que es ta la cio ña",
    "pt": "ra do mi que es ta la ção nh",
    "it": "ra do mi que es ta la zio gl",
    "da": "sk er den og hv et ing øj æg",
    "sv": "sk er den og hv et ing öj äg",
    "xx": "жу ка ло ми",
}
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    langs = list(SYLLABLES) * 30
    rows = [(n, prose(rng, 40, SYLLABLES[lang]), lang) for n, lang in enumerate(langs)]
    edge_cases = [
        (900, None, "es"),
        (901, "abc", None),
        (None, "abc", "zz"),
        (902, "42", "da"),
        rows[0],
    ]
    return fit_language_identifier(
        create_df(spark, rows + edge_cases, SCHEMA).withColumn("label", lit(1))
    )


def test_model_classifies_by_family_then_language(model):
    assert model.families.names == ["germanic", "romance", "xx"]
    per_family = [
        (classifier.names, len(classifier.machines)) for classifier in model.languages
    ]
    assert per_family == [(["da", "sv"], 1), (["es", "it", "pt"], 3), (["xx"], 0)]


def test_distinguishes_closely_related_languages(spark, model):
    rng = random.Random(3)
    langs = list(SYLLABLES) * 20
    docs_df = documents(
        spark, [prose(rng, 25, SYLLABLES[lang]).upper() for lang in langs]
    )
    predictions = collect_column(identify_languages(docs_df, model), "language")
    assert [prediction.lang for prediction in predictions] == langs
    assert all(0.25 < prediction.score <= 1 for prediction in predictions)


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(4)
    mostly_swedish = prose(rng, 3000, SYLLABLES["es"]) + prose(
        rng, 60_000, SYLLABLES["sv"]
    )
    docs_df = documents(spark, [None, "", "12 + 34 😀", mostly_swedish, mostly_swedish])
    result_df = identify_languages(docs_df.withColumn("language", lit(7)), model)
    predictions = collect_column(result_df, "language")
    assert result_df.columns == ["doc_id", "text", "language"]
    assert predictions[:3] == [("und", "und", 0.0)] * 3
    assert predictions[3] == predictions[4] and predictions[3].lang == "sv"


@pytest.mark.parametrize("rows, lang", [([], "und"), ([(1, "only one", "en")], "en")])
def test_handles_fewer_than_two_training_languages(spark, rows, lang):
    model = fit_language_identifier(create_df(spark, rows, SCHEMA))
    assert collect_column(
        identify_languages(documents(spark, ["text"]), model), "language.lang"
    ) == [lang]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_svm_maximises_margin():
    # For unit vectors at +/-30 degrees from the first axis, its max-margin weight is 1 / cos(30).
    cos, sin = np.cos(np.pi / 6), np.sin(np.pi / 6)
    examples = [
        (np.arange(2), np.array(v)) for v in ([cos, sin], [cos, -sin], [1.0, 0.0])
    ]
    assert fit_svm(examples, 2) == pytest.approx([1 / cos, 0], abs=0.03)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        plans.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.97
