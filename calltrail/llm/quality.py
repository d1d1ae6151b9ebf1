"""Scores document quality by labelling every line good or bad with a conditional random field.

Each line is represented by its own shape features and those of its two neighbours. No vocabulary
features are used, so the model is language-independent. The document score is the length-weighted
mean of the lines' forward-backward marginals: the expected fraction of the text that is good.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from calltrail.llm import arrays
from calltrail.llm.batches import map_texts, slice_text_batches
from calltrail.llm.crf import Crf
from calltrail.llm.text import as_strings, code_points, map_characters, split_words
from calltrail.llm.training import sample_per_label, minimise

_CHAR_CLASSES = _LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(6)
_PROSE_PUNCTUATION = ".,;:?'\"()-–—’“”«»。，、"
_NUM_SHAPE_FEATURES = len(_CHAR_CLASSES) + 7


class _LineFeatures(NamedTuple):
    """Shape features and length of each non-blank line in a batch of texts."""

    shapes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def features(self) -> np.ndarray:
        """Return each line's shape features and their deltas to the previous and next lines."""
        text_idx = arrays.row_indices(self.offsets)
        line_idx = np.arange(len(self.lengths))
        prev_idx = np.maximum(line_idx - 1, self.offsets[text_idx])
        next_idx = np.minimum(line_idx + 1, self.offsets[text_idx + 1] - 1)
        deltas = [
            self.shapes[neighbour] - self.shapes for neighbour in (prev_idx, next_idx)
        ]
        boundary_flags = [prev_idx == line_idx, next_idx == line_idx]
        return np.column_stack(
            [np.ones(len(line_idx)), self.shapes, *deltas, *boundary_flags]
        )

    def shares(self) -> np.ndarray:
        """Return each line's length as a fraction of the total for its text."""
        totals = arrays.row_sums(self.lengths, self.offsets)
        return self.lengths / np.repeat(totals, np.diff(self.offsets))


def fit_quality(docs: DataFrame, labels: DataFrame, max_per_label: int = 2000) -> Crf:
    """Train the quality model on at most `max_per_label` documents (`doc_id`, `text`) per label.

    `labels` has `doc_id` and `quality`: 1 for good, 0 for bad. Null labels and labels without a
    matching document are ignored. Without bad examples, the model labels every line good.
    """
    binary_labels = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("good")
    )
    sample = sample_per_label(docs, binary_labels, "good", max_per_label)
    table = sample.mapInArrow(
        _extract_features, "good boolean, shapes binary, lengths binary"
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    shapes, _ = arrays.from_binary(table["shapes"], np.float32)
    lengths, offsets = arrays.from_binary(table["lengths"], np.int64)
    lines = _LineFeatures(shapes.reshape(-1, _NUM_SHAPE_FEATURES), lengths, offsets)
    in_good_text = np.repeat(table["good"].to_numpy(), np.diff(offsets))
    features = lines.features()
    if in_good_text.all():
        return Crf(np.pad([10.0], (0, features.shape[1] - 1)), 0.0)
    return Crf.fit(features, _infer_line_labels(lines, in_good_text), offsets)


def score_quality(docs: DataFrame, model: Crf, text_col: str = "text") -> DataFrame:
    """Add a `quality` struct with a `score` from 0 to 1 and the per-line marginals in `lines`.

    Blank lines are ignored, and null or blank texts score 0. All rows and columns are preserved,
    including duplicates, and empty input gives empty output. An existing `quality` column is
    replaced.
    """
    result_type = "struct<score: double, lines: array<double>>"
    return docs.withColumn(
        "quality", map_texts(partial(_score_texts, model), text_col, result_type)
    )


def _score_texts(model: Crf, texts: pa.Array) -> pa.Array:
    lines = _featurize_lines(texts)
    marginals, _ = model.marginals(lines.features(), lines.offsets)
    scores = np.minimum(arrays.row_sums(marginals * lines.shares(), lines.offsets), 1)
    line_scores = pa.ListArray.from_arrays(lines.offsets, marginals)
    return pa.StructArray.from_arrays([scores, line_scores], ["score", "lines"])


def _infer_line_labels(lines: _LineFeatures, in_good_text: np.ndarray) -> np.ndarray:
    """Infer line labels from document labels.

    All lines of a good document are good, but a bad document may also contain good lines. These
    are identified by a line-level logistic regression, weighted by relative line length.
    """
    features = np.column_stack([np.ones(len(lines.lengths)), lines.shapes])
    sample_weights = lines.shares()

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = arrays.sigmoid(features @ weights) - in_good_text
        return (sample_weights * errors) @ features + 0.05 * weights

    predicted_good = features @ minimise(gradient, features.shape[1]) > 0
    return (in_good_text | predicted_good).astype(np.int64)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        lines = _featurize_lines(batch["text"])
        yield pa.record_batch(
            {
                "good": batch["label"],
                "shapes": arrays.to_binary(
                    lines.shapes.ravel(), lines.offsets * _NUM_SHAPE_FEATURES
                ),
                "lengths": arrays.to_binary(lines.lengths, lines.offsets),
            }
        )


def _featurize_lines(texts: pa.Array) -> _LineFeatures:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    non_blank = pc.not_equal(lines, "")
    lines = lines.filter(non_blank)
    text_idx = pc.list_parent_indices(line_lists).filter(non_blank).to_numpy()

    codepoints, char_offsets = code_points(as_strings(lines))
    char_classes = map_characters(codepoints, _classify_char)
    lengths = np.diff(char_offsets) - 1
    class_ratios = [
        arrays.row_sums(char_classes == c, char_offsets) / (lengths + 1)
        for c in _CHAR_CLASSES
    ]

    words = split_words(lines)
    word_counts = np.diff(words.offsets)
    line_word_keys = arrays.row_indices(words.offsets) << 32 | words.ids
    adjacent_repeat_ratio, duplicate_word_ratio = (
        arrays.row_sums(np.diff(keys, prepend=-1) == 0, words.offsets) / word_counts
        for keys in (line_word_keys, np.sort(line_word_keys))
    )
    text_line_keys = text_idx << 32 | lines.dictionary_encode().indices.to_numpy()
    _, inverse, line_counts = np.unique(
        text_line_keys, return_inverse=True, return_counts=True
    )

    shapes = [
        *np.sqrt(class_ratios),
        adjacent_repeat_ratio,
        np.sqrt(adjacent_repeat_ratio),
        duplicate_word_ratio,
        1 - 1 / line_counts[inverse],
        np.log(lengths) / 8,
        np.log(lengths / word_counts) / 2,
        char_classes[char_offsets[1:] - 2] == _PUNCTUATION,
    ]
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return _LineFeatures(np.column_stack(shapes).astype(np.float32), lengths, offsets)


def _classify_char(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character in _PROSE_PUNCTUATION:
        return _PUNCTUATION
    return _DIGIT if character.isdigit() else _SPACE if character.isspace() else _SYMBOL
