"""Identifies languages in two stages: first the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed
character n-grams. The SVM for two related languages is trained on only those two, so its weights
focus on the features that distinguish them. Each SVM is trained in its own task.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from calltrail.llm import arrays
from calltrail.llm.batches import map_texts, slice_text_batches
from calltrail.llm.text import as_strings, code_points, map_characters
from calltrail.llm.training import sample_per_label
from calltrail.sources.workspace import checkpoint

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "indic": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3

# Short texts are harder to classify, so augment the training data with excerpts of each text.
_EXCERPTS, _EXCERPT_LENGTH = 3, 40

_SVM_COST = 1.0
_MAX_EPOCHS = 40
_FULL_EPOCH_EVERY = 10
_TOLERANCE = 0.005


class OneVsOneClassifier(NamedTuple):
    """One binary SVM per pair of classes; a positive margin is a vote for the first class."""

    names: list[str]
    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class index with the most votes and a confidence from its minimum margin."""
        margins = np.full((len(features), len(self.names), len(self.names)), np.inf)
        first, second = np.triu_indices(len(self.names), 1)
        margins[:, first, second] = np.einsum("df,mf->dm", features, self.machines)
        margins[:, second, first] = -margins[:, first, second]
        confidence = arrays.sigmoid(3 * margins.min(axis=2))
        predictions = np.argmax((margins > 0).sum(axis=2) + confidence / 2, axis=1)
        return predictions, confidence[np.arange(len(features)), predictions]


class LanguageIdentifier(NamedTuple):
    """A family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]


def fit_language_identifier(
    docs: DataFrame,
    max_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageIdentifier:
    """Train on at most `max_per_language` documents (`doc_id`, `text`, `lang`) of each language.

    Rows with a null in any of these columns, or with an empty text, are ignored.
    """
    sample_df = sample_per_label(docs, docs, "lang", max_per_language)
    examples_df = checkpoint(
        sample_df.mapInArrow(
            _build_examples, "lang string, slots binary, values binary"
        )
    )
    family_by_lang = {
        lang: family for family, langs in families.items() for lang in langs
    }
    langs_by_family = defaultdict(list)
    for (lang,) in sorted(examples_df.select("lang").distinct().collect()):
        langs_by_family[family_by_lang.get(lang, lang)].append(lang)

    class_maps = [
        langs_by_family,
        *({lang: [lang] for lang in langs} for langs in langs_by_family.values()),
    ]
    class_pairs = [list(combinations(classes.values(), 2)) for classes in class_maps]
    weights = _train_pairwise_svms(
        examples_df, [pair for pairs in class_pairs for pair in pairs]
    )
    bounds = pairwise(arrays.sizes_to_offsets([len(pairs) for pairs in class_pairs]))
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(list(classes), weights[start:end])
        for classes, (start, end) in zip(class_maps, bounds, strict=True)
    )
    return LanguageIdentifier(family_classifier, language_classifiers)


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add a `language` struct column with `family`, `lang` and a confidence `score` from 0 to 1.

    The full text is used. Null texts and texts with no letters get 'und' with score 0, as do all
    texts if the model has no languages. Ties resolve to the first class. All rows (including
    duplicates) and other columns are preserved; an existing `language` column is replaced.
    """
    schema = "struct<family: string, lang: string, score: double>"
    return docs.withColumn(
        "language", map_texts(partial(_identify_batch, model), text_col, schema)
    )


def fit_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], n_features: int
) -> np.ndarray:
    """Fit hinge-loss SVM weights to sparse unit vectors (indices, values signed by label).

    Uses dual coordinate descent (Hsieh et al., 2008) with a target margin of 1. Most epochs visit
    only the support vectors.
    """
    weights = np.zeros(n_features)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for epoch in range(_MAX_EPOCHS):
        is_full_epoch = epoch % _FULL_EPOCH_EVERY == 0
        max_delta = 0.0
        active_set = (
            np.arange(len(examples)) if is_full_epoch else np.flatnonzero(duals)
        )
        for i in rng.permutation(active_set).tolist():
            indices, values = examples[i]
            unclipped = duals[i] + 1 - float(weights[indices] @ values)
            if delta := min(max(unclipped, 0.0), _SVM_COST) - duals[i]:
                duals[i] += delta
                weights[indices] += delta * values
                max_delta = max(max_delta, abs(delta))
        if is_full_epoch and max_delta < _TOLERANCE:
            break
    return weights


def _extract_features(texts: Sequence[str]) -> np.ndarray:
    """Return a unit vector of sqrt-scaled n-gram counts per text, or zeros if it has no letters."""
    points, offsets = code_points(texts)
    letters = map_characters(
        points, lambda c: ord(c.lower()[0]) if c.isalpha() else 0, np.uint32
    )
    # Collapse each run of non-letters to a single 0. N-grams do not cross this word boundary.
    keep_mask = (letters > 0) | (np.roll(letters, 1) > 0)
    letters = letters[keep_mask]
    row_starts = np.repeat(
        np.arange(len(texts)) * _NUM_FEATURES, arrays.row_sums(keep_mask, offsets)
    )
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    ngrams = np.zeros_like(letters)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        prefix_hashes = np.roll(ngrams * (letters > 0), 1)
        ngrams = (prefix_hashes + letters + (length << 21)) * np.uint32(0x9E3779B1)
        np.add.at(counts, row_starts + (ngrams >> (32 - _FEATURE_BITS)), np.float32(1))
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = as_strings(batch["text"])
        excerpts = [
            [text[len(text) * i // _EXCERPTS :][:_EXCERPT_LENGTH] for text in texts]
            for i in range(_EXCERPTS)
        ]
        for features in map(_extract_features, [texts, *excerpts]):
            row_indices, feature_indices = np.nonzero(features > 0)
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "lang": batch["label"],
                    "slots": arrays.to_binary(
                        feature_indices.astype(np.uint16), offsets
                    ),
                    "values": arrays.to_binary(
                        features[row_indices, feature_indices], offsets
                    ),
                }
            )


def _train_pairwise_svms(
    examples_df: DataFrame, class_pairs: list[tuple[list[str], list[str]]]
) -> np.ndarray:
    """Train one binary SVM per pair of language sets and return the weight matrix."""
    labels = [
        (lang, svm_id, sign)
        for svm_id, pair in enumerate(class_pairs)
        for sign, langs in zip((1.0, -1.0), pair, strict=True)
        for lang in langs
    ]
    labels_df = examples_df.sparkSession.createDataFrame(
        labels, "lang string, machine int, sign double"
    )
    svm_table = (
        examples_df.join(broadcast(labels_df), "lang")
        .groupBy("machine")
        .applyInArrow(_train_binary_svm, "machine int, weights binary")
        .toArrow()
        .sort_by("machine")
    )
    return arrays.from_binary(svm_table["weights"], np.float32)[0].reshape(
        len(class_pairs), _NUM_FEATURES
    )


def _train_binary_svm(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in ("slots", "values", "sign")])
    indices, offsets = arrays.from_binary(rows["slots"], np.uint16)
    signs = np.repeat(rows["sign"].to_numpy(), np.diff(offsets))
    indices, values = (
        indices.astype(np.intp),
        signs * arrays.from_binary(rows["values"], np.float32)[0],
    )
    examples = [
        (indices[start:end], values[start:end]) for start, end in pairwise(offsets)
    ]
    weights = fit_svm(examples, _NUM_FEATURES).astype(np.float32)
    return pa.table({"machine": rows["machine"][:1], "weights": [weights.tobytes()]})


def _identify_batch(model: LanguageIdentifier, texts: pa.Array) -> pa.Array:
    family, lang = np.full((2, len(texts)), UNDETERMINED, object)
    score = np.zeros(len(texts))
    if model.languages:
        features = _extract_features(as_strings(texts))
        family_ids, family_confidence = model.families.decide(features)
        family_ids[~features.any(axis=1)] = -1
        for family_id, classifier in enumerate(model.languages):
            in_family = family_ids == family_id
            lang_ids, lang_confidence = classifier.decide(features[in_family])
            family[in_family] = model.families.names[family_id]
            lang[in_family] = np.array(classifier.names, object)[lang_ids]
            score[in_family] = family_confidence[in_family] * lang_confidence
    return pa.StructArray.from_arrays(
        [family, lang, score], ["family", "lang", "score"]
    )
