"""Score documents with a word n-gram model smoothed by deleted interpolation.

Following Jelinek and Mercer (1980), each order interpolates its maximum-likelihood estimate with
the next lower order, down to a uniform distribution over the training vocabulary plus one
unknown word:

    p[n](w | h) = weight * count(h w) / count(h) + (1 - weight) * p[n - 1](w | h[1:])

The weight depends on the order and on the bucket of count(h). Weights are fitted by holding out
("deleting") a fraction of the training documents and maximising their likelihood under the
remaining counts with expectation-maximisation. Final scores use all training counts.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from calltrail.functions.common import null_to_false
from calltrail.llm import ngram_counts
from calltrail.llm.arrays import row_sums
from calltrail.llm.ngram_counts import DELETED, RETAINED, UNSEEN, CountedBlock
from calltrail.sources.workspace import ScratchSpace, checkpoint

# Context counts are bucketed by bit length; bucket 0 holds unseen contexts.
NUM_BUCKETS = 64

# Held-out tokens are aggregated by bucket and likelihood ratio. Ratios are quantised to 32 steps
# per doubling from 2**-64 to 2**64, which bounds the size of the histogram used to fit the weights.
_RATIO_STEPS, _RATIO_LIMIT = 32, 2.0**64

_BASE_PSEUDO_COUNT = 0.1
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class ScoredCorpus(NamedTuple):
    """Document scores and the fitted interpolation weights.

    `weights[n - 1][b]` is the weight of order n for contexts in bucket b.
    """

    scores: DataFrame
    weights: list[np.ndarray]


class _CorpusTotals(NamedTuple):
    documents: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame, train: Column, order: int = 3, deleted_share: float = 0.1
) -> ScoredCorpus:
    """Fit the model on rows where `train` is true and score all documents (`doc_id`, `text`).

    Each text is tokenised into words, with A-Z lowercased, followed by one end token. The scores
    contain `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score`
    (log10 probability), `perplexity` and `base_score` (a unigram baseline with add-0.1 smoothing).

    A null or empty text consists of the end token only, and long texts are not truncated. Every
    row is counted and scored, including duplicates and rows with a null id. A null `train` is
    treated as false. With no training rows every score is 0, and empty input returns no scores.
    Other columns are ignored.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    is_held_out = pmod(xxhash64("doc_id"), lit(1000)) < 1000 * deleted_share
    role = (
        when(~null_to_false(train), UNSEEN)
        .when(is_held_out, DELETED)
        .otherwise(RETAINED)
    )
    docs_with_role = docs.select(col("doc_id").cast("long"), "text", role.alias("role"))
    with ScratchSpace(docs.sparkSession) as scratch:
        blocks = scratch.table(ngram_counts.encode_blocks(docs_with_role))
        role_totals = (
            blocks.groupBy("role")
            .agg(_sum_or_zero("n_docs"), _sum_or_zero("n_tokens"))
            .collect()
        )
        total_tokens = sum(row.n_tokens for row in role_totals)
        counts_by_order = [
            scratch.table(ngram_counts.count_ngrams(blocks, n, total_tokens))
            for n in range(1, order + 1)
        ]
        vocab_size = (
            counts_by_order[0].select(_sum_or_zero("new_keys")).first().new_keys
        )
        weights = _fit_interpolation_weights(
            blocks,
            counts_by_order,
            _compute_totals(role_totals, {RETAINED}, vocab_size),
        )
        score_fn = partial(
            _score_block,
            _compute_totals(role_totals, {RETAINED, DELETED}, vocab_size),
            weights,
        )
        scores = checkpoint(
            ngram_counts.map_counted_blocks(
                blocks, counts_by_order, "counts", score_fn, _SCORE_SCHEMA
            )
        )
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    return ScoredCorpus(scores.withColumn("perplexity", perplexity), weights)


def fit_mixture_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight for the higher of two orders using expectation-maximisation.

    `ratios` holds likelihood ratios of the higher order to the lower, and `counts` the number of
    held-out tokens at each. A pseudo-count of one per order keeps the fitted weights strictly
    between 0 and 1.
    """
    weights = np.full(NUM_BUCKETS, 0.5)
    bucket_totals = np.bincount(buckets, counts, NUM_BUCKETS)
    for _ in range(1000):
        prior = weights[buckets]
        posterior = prior * ratios / (prior * ratios + 1 - prior)
        expected_counts = np.bincount(buckets, counts * posterior, NUM_BUCKETS)
        weights, prev_weights = (expected_counts + 1) / (bucket_totals + 2), weights
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    weights[0] = 0
    return weights


def _sum_or_zero(col_name: str) -> Column:
    return coalesce(F.sum(col_name), lit(0)).alias(col_name)


def _compute_totals(
    role_totals: list[Row], roles: set[int], vocab_size: int
) -> _CorpusTotals:
    selected = [row for row in role_totals if row.role in roles]
    return _CorpusTotals(
        sum(row.n_docs for row in selected),
        sum(row.n_tokens for row in selected),
        vocab_size,
    )


def _fit_interpolation_weights(
    blocks: DataFrame, counts_by_order: list[DataFrame], totals: _CorpusTotals
) -> list:
    """Fit the weights of each order on all held-out tokens, starting from the lowest order."""
    blocks, *counts_by_order = (
        df.filter(col("role") == DELETED) for df in (blocks, *counts_by_order)
    )
    weights = []
    for order in range(1, len(counts_by_order) + 1):
        count_fn = partial(_held_out_counts, totals, weights)
        block_histograms = ngram_counts.map_counted_blocks(
            blocks,
            counts_by_order[:order],
            "retained",
            count_fn,
            "cell long, tokens long",
        )
        histogram = (
            block_histograms.groupBy("cell")
            .agg(_sum_or_zero("tokens"))
            .toArrow()
            .sort_by("cell")
        )
        steps, buckets = np.divmod(histogram["cell"].to_numpy(), NUM_BUCKETS)
        ratios = np.exp2(steps / _RATIO_STEPS)
        weights = [
            *weights,
            fit_mixture_weights(buckets, ratios, histogram["tokens"].to_numpy()),
        ]
    return weights


def _mle_estimates(
    totals: _CorpusTotals, block: CountedBlock, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's context bucket and maximum-likelihood estimate for the given order."""
    if order == 1:
        context_counts = np.full(block.offsets[-1], float(totals.tokens))
    else:
        # The context is the (n - 1)-gram that ends at the previous token.
        context_counts = np.roll(block.counts[order - 2], 1)
        context_counts[block.offsets[:-1]] = totals.documents
    return np.frexp(context_counts)[1], block.counts[order - 1] / np.maximum(
        context_counts, 1
    )


def _interpolated_probabilities(
    totals: _CorpusTotals, weights: list, block: CountedBlock
) -> np.ndarray:
    probabilities = np.full(block.offsets[-1], 1 / (totals.vocabulary + 1))
    for order, bucket_weights in enumerate(weights, 1):
        buckets, estimates = _mle_estimates(totals, block, order)
        probabilities += bucket_weights[buckets] * (estimates - probabilities)
    return probabilities


def _held_out_counts(
    totals: _CorpusTotals, lower_weights: list, block: CountedBlock
) -> pa.Table:
    buckets, estimates = _mle_estimates(totals, block, len(lower_weights) + 1)
    ratios = estimates / _interpolated_probabilities(totals, lower_weights, block)
    steps = np.rint(
        _RATIO_STEPS * np.log2(np.clip(ratios, 1 / _RATIO_LIMIT, _RATIO_LIMIT))
    )
    cells, token_counts = np.unique(
        steps.astype(np.int64) * NUM_BUCKETS + buckets, return_counts=True
    )
    return pa.table({"cell": cells, "tokens": token_counts})


def _score_block(totals: _CorpusTotals, weights: list, block: CountedBlock) -> pa.Table:
    unigram_counts = block.counts[0]
    smoothed_total = totals.tokens + _BASE_PSEUDO_COUNT * (totals.vocabulary + 1)
    baseline_log_probs = np.log10(
        (unigram_counts + _BASE_PSEUDO_COUNT) / smoothed_total
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": np.diff(block.offsets),
            "n_known": row_sums(unigram_counts > 0, block.offsets),
            "train_tokens": np.full(len(block.doc_ids), totals.tokens),
            "base_score": row_sums(baseline_log_probs, block.offsets),
            "score": row_sums(
                np.log10(_interpolated_probabilities(totals, weights, block)),
                block.offsets,
            ),
        }
    )
