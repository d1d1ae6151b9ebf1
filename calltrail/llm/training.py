"""Shared classifier training utilities: stratified sampling and an Rprop optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from calltrail.functions.common import null_to_empty
from calltrail.operators.joins import broadcast_if_small
from calltrail.operators.latest import top_per_key

_SAMPLES_PER_BUCKET = 100


def sample_per_label(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_label: int
) -> DataFrame:
    """Sample at most `max_per_label` documents per label and return their `label` and `text`.

    `labels` has `doc_id` and the column named by `label_col`. Sampling hashes `doc_id` and uses
    only the id and label columns, so it is deterministic and avoids shuffling the corpus. Null
    labels and empty texts are dropped, and texts are deduplicated within each label.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).alias("label"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    # Split each label's quota across hash buckets so a frequent label is not ranked in one task.
    id_hash = xxhash64("doc_id")
    num_buckets = -(-max_per_label // _SAMPLES_PER_BUCKET)
    bucketed = valid_labels.withColumn("lane", pmod(id_hash, lit(num_buckets)))
    sampled_ids = top_per_key(
        bucketed, ["label", "lane"], [id_hash], max_per_label // num_buckets, "place"
    )
    texts = docs.select("doc_id", "text").filter(null_to_empty("text") != "")
    sampled_docs = texts.join(
        broadcast_if_small(sampled_ids.select("doc_id", "label")), "doc_id"
    )
    return sampled_docs.select("label", "text").distinct()


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray],
    num_weights: int,
    lower: np.ndarray | float = -np.inf,
    num_iterations: int = 120,
) -> np.ndarray:
    """Minimise a convex loss with Rprop, starting from zero and bounding weights below by `lower`.

    Each weight has its own step size, which grows while its gradient keeps the same sign, so
    features need no scaling and the loss need not be smooth.
    """
    weights = np.zeros(num_weights)
    prev_sign = np.zeros(num_weights)
    step_size = np.full(num_weights, 0.05)
    for _ in range(num_iterations):
        grad_sign = np.sign(gradient(weights))
        grad_sign[(weights <= lower) & (grad_sign > 0)] = 0
        sign_product = grad_sign * prev_sign
        step_size = np.clip(
            step_size
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1e-6,
            0.5,
        )
        prev_sign = np.where(sign_product < 0, 0, grad_sign)
        weights = np.maximum(weights - step_size * prev_sign, lower)
    return weights
