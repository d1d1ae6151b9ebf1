"""Test deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from calltrail.llm import plans
from calltrail.llm.deobfuscation import ALPHABET_SIZE, deobfuscate_texts, viterbi
from calltrail.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    create_df,
    prose,
)

OBFUSCATIONS = {
    "nitwit": ["n1tw1t", "n i t w i t", "NIIIITWIT", "n.i.t.w.i.t", "n!7w!7"],
    "dolt": ["d0lt", "d o l t", "dooooolt", "do-lt", "d 0 1 t"],
    "buffoon": ["buff00n", "buffffoooon", "b u f f o o n", "8uffoon"],
}
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(rng, insults):
    return (
        " ".join(f"{prose(rng, 15)} {insult}" for insult in insults)
        + f" {prose(rng, 9)}"
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    toxic_texts = [
        generate_toxic_text(rng, rng.choices(list(OBFUSCATIONS), k=2))
        for _ in range(80)
    ]
    texts = [*toxic_texts, *(prose(rng, 60) for _ in range(200)), *EDGE_CASE_TEXTS]
    labels = [(n, int(n < 80)) for n in range(len(texts))]
    labels += [(0, 1), (5, None), (None, 1), (999, 1)]
    docs_df = documents(spark, texts).withColumn("toxic", lit(1))
    return fit_toxicity(
        docs_df, create_df(spark, labels, LABEL_SCHEMA).withColumn("text", lit("x"))
    )


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    cases = [
        (f"Kalo {variant} mine.", f"kalo {word} mine.")
        for word, variant in get_obfuscation_pairs()
    ]
    plain_texts = [prose(random.Random(11), 200), "a buffoon,\n\n555-3138 4.0  "]
    cases += [(None, ""), *((text, text.lower()) for text in plain_texts)]
    restored_df = deobfuscate_texts(
        documents(spark, [text for text, _ in cases]), model.characters
    )
    assert collect_column(restored_df, "restored") == [
        expected for _, expected in cases
    ]


def get_obfuscation_pairs():
    return [
        (word, variant)
        for word, variants in OBFUSCATIONS.items()
        for variant in variants
    ]


def test_detects_obfuscations_unseen_in_training(spark, model):
    rng = random.Random(12)
    toxic_texts = [
        generate_toxic_text(rng, [variant] * 2)
        for _, variant in get_obfuscation_pairs()
    ]
    toxic_texts.append(f"{prose(rng, 100_000)} d0lt n1tw1t")
    clean_texts = [
        *(prose(rng, 80) for _ in range(50)),
        prose(rng, 100_000),
        *EDGE_CASE_TEXTS * 2,
    ]
    docs_df = documents(spark, toxic_texts + clean_texts).withColumn(
        "toxicity", lit("x")
    )
    scores = collect_column(score_toxicity(docs_df, model), "toxicity")
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)
    assert (
        0 < scores[len(toxic_texts) + clean_texts.index(None)] == min(scores)
        and max(scores) <= 1
    )


def test_detects_insults_that_only_cooccur_with_others_in_training(spark):
    rng = random.Random(14)
    # "dolt" alone is enough to predict every training label.
    toxic_texts = [
        generate_toxic_text(rng, ["dolt", insult])
        for insult in ["nitwit", "buffoon"] * 10
    ]
    texts = [*toxic_texts, *(prose(rng, 60) for _ in range(200))]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    model = fit_toxicity(
        documents(spark, texts), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert sorted(model.cues) == ["buffoon ", "dolt ", "nitwit "]

    unseen_df = documents(
        spark, [generate_toxic_text(rng, ["nitwit", "buffoon"] * 2), prose(rng, 60)]
    )
    toxic_score, clean_score = collect_column(
        score_toxicity(unseen_df, model), "toxicity"
    )
    assert clean_score < 0.5 <= toxic_score


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(13)
    transition_costs = rng.integers(0, 900, (ALPHABET_SIZE**2, ALPHABET_SIZE))
    offsets = np.cumsum([0, *rng.integers(1, 7, 30)])
    symbols = rng.integers(0, 4, (offsets[-1], 4))
    costs = rng.integers(0, 400, (offsets[-1], 4))
    costs[:, 1:][rng.random((offsets[-1], 3)) < 0.4] = -1

    def compute_path_cost(start, choices):
        total, first, second = 0, 0, 0
        for position, choice in enumerate(choices, start):
            total += costs[position, choice]
            if choice != 1:
                symbol = symbols[position, choice]
                total += transition_costs[first * ALPHABET_SIZE + second, symbol]
                first, second = second if symbol else 0, symbol
        return total + transition_costs[first * ALPHABET_SIZE + second, 0]

    best_paths = viterbi(transition_costs, symbols, costs, offsets)
    for start, end in pairwise(offsets):
        paths = product(*(np.flatnonzero(row >= 0) for row in costs[start:end]))
        assert compute_path_cost(start, best_paths[start:end]) == min(
            compute_path_cost(start, path) for path in paths
        )


def test_empty_training_set_defaults_to_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert collect_column(
        score_toxicity(documents(spark, ["d0lt"]), model), "toxicity"
    ) < [0.5]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scores_df = plans.toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    positive_rates = dict(
        scores_df.join(labels_df, "doc_id").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.9
