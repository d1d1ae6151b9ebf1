"""Scores toxicity on text deobfuscated by the noisy-channel decoder.

Cues are words and prefixes overrepresented in documents labelled toxic. A document is scored by
its most toxic passage: the log odds are a bias plus the maximum sum of cue weights in any window
of `WORDS_PER_PASSAGE` words. Clean padding therefore cannot dilute the score, and spurious matches
do not accumulate over a long text. There is no built-in word list; all cues are learned.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, log

from calltrail.llm import arrays
from calltrail.llm.batches import map_texts, slice_text_batches
from calltrail.llm.deobfuscation import fit_character_model, restore, deobfuscate_texts
from calltrail.llm.text import Words, split_words
from calltrail.llm.training import sample_per_label, minimise
from calltrail.sources.workspace import checkpoint

WORDS_PER_PASSAGE = 200

# Prefix lengths. A trailing space marks a whole word.
_STEM_LENGTHS = range(3, 9)

# Minimum ratio of a stem's frequency in toxic text to its frequency in clean text.
_MIN_LIFT = 4

# L1 penalties. Cues seen in few texts may be spurious, so they are penalised more.
_WEIGHT_PENALTY, _RARITY_PENALTY = 0.1, 3.0

# Cues that reach this log-likelihood ratio are significant and get only the L2 penalty.
_SURE_EVIDENCE, _SQUARE_PENALTY = 12, 0.01

_MATCHES_SCHEMA = "label int, positions binary, cues binary"

# Per-stem counts: toxic texts, occurrences, and `*_witnesses`, which count a word once per text.
_STEM_COUNT_COLUMNS = ("texts", "toxic", "clean", "toxic_witnesses", "clean_witnesses")


class ToxicityModel(NamedTuple):
    characters: np.ndarray
    cues: list[str]
    weights: np.ndarray
    bias: float


class _CueMatches:
    """Cue matches in a batch of texts, ordered by text and word position."""

    def __init__(self, positions: np.ndarray, cues: np.ndarray, offsets: np.ndarray):
        self.positions = positions
        self.cues = cues
        self.offsets = offsets
        self._text = arrays.row_indices(offsets)
        sort_keys = (self._text << 32) + positions
        self._passage_ends = np.searchsorted(sort_keys, sort_keys + WORDS_PER_PASSAGE)

    def worst_passages(self, weights: np.ndarray) -> np.ndarray:
        """Return a mask of the matches in each text's highest-scoring passage."""
        # Integer weights keep the sums exact; ties go to the passage with more matches.
        prefix_sums = arrays.sizes_to_offsets(
            np.rint(weights * 1e6).astype(np.int64)[self.cues] + 1
        )
        scores = prefix_sums[self._passage_ends] - prefix_sums[:-1]
        run_offsets = arrays.run_offsets(self._text)
        max_scores = np.repeat(
            np.maximum.reduceat(scores, run_offsets[:-1]), np.diff(run_offsets)
        )
        max_idx = np.flatnonzero(scores == max_scores)
        best_start = np.repeat(
            max_idx[np.searchsorted(max_idx, run_offsets[:-1])], np.diff(run_offsets)
        )
        match_idx = np.arange(len(best_start))
        return (best_start <= match_idx) & (match_idx < self._passage_ends[best_start])

    def chances(self, weights: np.ndarray, bias: float, mask: np.ndarray) -> np.ndarray:
        return arrays.sigmoid(
            bias + arrays.row_sums(weights[self.cues] * mask, self.offsets)
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_label: int = 5000, max_cues: int = 4096
) -> ToxicityModel:
    """Train on documents (`doc_id`, `text`) and labels (`doc_id`, `toxic`: 0 or 1).

    The character model is fitted on all documents. The classifier uses at most `max_per_label`
    documents per label and the `max_cues` most discriminative stems. Null labels and labels
    without a matching document are ignored. Without toxic examples, every text is scored as clean.
    """
    char_model = fit_character_model(docs)
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    sample = deobfuscate_texts(
        sample_per_label(docs, binary_labels, "toxic", max_per_label), char_model
    )
    sample = checkpoint(sample.select("label", col("restored").alias("text")))
    penalties = _select_candidate_cues(sample, max_cues)
    cues = list(penalties)
    match_table = sample.mapInArrow(
        partial(_match_cues_in_batches, cues), _MATCHES_SCHEMA
    ).toArrow()
    weights, bias = _fit_weights(match_table, np.array(list(penalties.values())))
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel(
        char_model, [cues[i] for i in nonzero_idx], weights[nonzero_idx], bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, computed from the full text.

    Null or empty texts match no cues and get the minimum score. All rows and columns are preserved,
    including duplicates, and empty input gives empty output. An existing `toxicity` column is
    replaced.
    """
    return docs.withColumn(
        "toxicity", map_texts(partial(_score_texts, model), text_col, "double")
    )


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    matches = _find_cue_matches(model.cues, restore(model.characters, texts))
    return pa.array(
        matches.chances(
            model.weights, model.bias, matches.worst_passages(model.weights)
        )
    )


def _extract_stems(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the stems of the vocabulary's letter runs and the source word id of each stem."""
    letter_runs = pc.ascii_split_whitespace(
        pc.replace_substring_regex(words.vocabulary, r"\PL+", " ")
    )
    word_ids = pc.list_parent_indices(letter_runs).to_numpy()
    whole_words = pc.binary_join_element_wise(letter_runs.flatten(), "", " ")
    lengths = pc.utf8_length(whole_words).to_numpy()
    stems = [whole_words.filter(lengths > _STEM_LENGTHS[-1])]
    stem_word_ids = [word_ids[lengths > _STEM_LENGTHS[-1]]]
    for length in _STEM_LENGTHS:
        stems.append(
            pc.utf8_slice_codeunits(whole_words.filter(lengths >= length), 0, length)
        )
        stem_word_ids.append(word_ids[lengths >= length])
    return pa.concat_arrays(stems), np.concatenate(stem_word_ids)


def _find_occurrences(
    words: Words, stem_word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join `words.ids` to `stem_word_ids` on word id and return the matching index pairs."""
    stem_counts = np.bincount(stem_word_ids, minlength=len(words.vocabulary))
    token_idx = np.flatnonzero((stem_counts > 0)[words.ids])
    starts = arrays.sizes_to_offsets(stem_counts)[words.ids[token_idx]]
    counts = stem_counts[words.ids[token_idx]]
    sort_order = np.argsort(stem_word_ids, kind="stable")
    return (
        np.repeat(token_idx, counts),
        sort_order[arrays.concat_ranges(starts, counts)],
    )


def _find_cue_matches(cues: list[str], texts: pa.Array) -> _CueMatches:
    words = split_words(texts)
    stems, stem_word_ids = _extract_stems(words)
    cue_ids = pc.index_in(stems, pa.array(cues, pa.string())).fill_null(-1).to_numpy()
    token_idx, stem_idx = _find_occurrences(words, stem_word_ids[cue_ids >= 0])
    offsets = np.searchsorted(token_idx, words.offsets)
    positions = token_idx - np.repeat(words.offsets[:-1], np.diff(offsets))
    return _CueMatches(
        positions.astype(np.int32), cue_ids[cue_ids >= 0][stem_idx], offsets
    )


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        stems, stem_word_ids = _extract_stems(words)
        stems = stems.dictionary_encode()
        token_idx, stem_idx = _find_occurrences(words, stem_word_ids)
        stem_ids = stems.indices.to_numpy()[stem_idx]
        text_idx = arrays.row_indices(words.offsets)[token_idx]
        is_toxic = batch["label"].to_numpy()[text_idx] == 1
        num_stems = len(stems.dictionary)
        once_per_text = arrays.sorted_distinct(
            (text_idx * num_stems + stem_ids)[is_toxic]
        ) % max(num_stems, 1)
        is_first_use = words.first_uses()[token_idx]
        yield pa.record_batch(
            {
                "stem": stems.dictionary,
                "texts": np.bincount(once_per_text, minlength=num_stems),
                "toxic": np.bincount(stem_ids[is_toxic], minlength=num_stems),
                "clean": np.bincount(stem_ids[~is_toxic], minlength=num_stems),
                "toxic_witnesses": np.bincount(
                    stem_ids[is_toxic & is_first_use], minlength=num_stems
                ),
                "clean_witnesses": np.bincount(
                    stem_ids[~is_toxic & is_first_use], minlength=num_stems
                ),
            }
        )


def _log_likelihood_ratio(
    toxic: Column, clean: Column, toxic_fraction: float
) -> Column:
    """Return the log-likelihood ratio of two counts against a split proportional to text length."""

    def term(observed: Column, fraction: float) -> Column:
        return observed * log(greatest(observed, lit(1)) / ((toxic + clean) * fraction))

    return term(toxic, toxic_fraction) + term(clean, 1 - toxic_fraction)


def _select_candidate_cues(sample: DataFrame, max_cues: int) -> dict[str, float]:
    """Return the most discriminative stems, mapped to their L1 penalties."""

    def lift(toxic: Column, clean: Column) -> Column:
        return toxic / (clean + 1) * clean_to_toxic_ratio

    chars_by_label = dict(
        sample.groupBy("label").agg(F.sum(F.length("text"))).collect()
    )
    clean_to_toxic_ratio = (chars_by_label.get(0, 0) + 1) / (
        chars_by_label.get(1, 0) + 1
    )
    distinct_counts = F.sum("toxic_witnesses"), F.sum("clean_witnesses")
    llr = _log_likelihood_ratio(*distinct_counts, 1 / (1 + clean_to_toxic_ratio))
    schema = ", ".join(
        ["stem string", *(f"{name} long" for name in _STEM_COUNT_COLUMNS)]
    )
    ranked = (
        sample.mapInArrow(_count_stems, schema)
        .groupBy("stem")
        .agg(
            F.sum("texts").alias("texts"),
            lift(F.sum("toxic"), F.sum("clean")).alias("lift"),
            ((lift(*distinct_counts) >= _MIN_LIFT) & (llr >= _SURE_EVIDENCE)).alias(
                "is_sure"
            ),
        )
        .filter((col("texts") > 1) & (col("lift") >= _MIN_LIFT))
        .orderBy(desc(col("texts") * log("lift")), "stem")
    )
    rows = ranked.limit(max_cues).collect()
    # Drop stems that only occur as a prefix of a longer stem; they only add false positives.
    redundant = {(row.stem[: _STEM_LENGTHS[-1] + 1][:-1], *row[1:]) for row in rows}
    return {
        row.stem: 0.0 if row.is_sure else _WEIGHT_PENALTY + _RARITY_PENALTY / row.texts
        for row in rows
        if row not in redundant
    }


def _match_cues_in_batches(
    cues: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        matches = _find_cue_matches(cues, batch["text"])
        yield pa.record_batch(
            {
                "label": batch["label"],
                "positions": arrays.to_binary(matches.positions, matches.offsets),
                "cues": arrays.to_binary(matches.cues, matches.offsets),
            }
        )


def _fit_weights(
    match_table: pa.Table, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights on each text's highest-scoring passage.

    The L1 `penalties` keep weak cues at 0 unless they are needed. The L2 penalty spreads weight
    across significant cues that co-occur, so each still contributes when it appears alone.
    """
    match_table = match_table.sort_by(
        [(name, "ascending") for name in match_table.column_names]
    )
    positions, offsets = arrays.from_binary(match_table["positions"], np.int32)
    matches = _CueMatches(
        positions, arrays.from_binary(match_table["cues"], np.int32)[0], offsets
    )
    labels = match_table["label"].to_numpy()
    num_cues = len(penalties)

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], -params[-1]
        mask = matches.worst_passages(weights)
        errors = matches.chances(weights, bias, mask) - labels
        loss_grad = np.bincount(
            matches.cues, np.repeat(errors, np.diff(offsets)) * mask, num_cues
        )
        weight_grad = loss_grad + penalties + 2 * _SQUARE_PENALTY * weights
        return np.append(weight_grad, _WEIGHT_PENALTY - errors.sum())

    # Cap the bias at -1 so a text without cues is scored as clean regardless of class balance.
    params = minimise(gradient, num_cues + 1, lower=np.append(np.zeros(num_cues), 1))
    return params[:-1], -float(params[-1])
