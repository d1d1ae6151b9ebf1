"""Restores obfuscated words, such as `l0s3r`, `l o s e r` or `loooser`, with a noisy channel model.

Each character has a few candidates: keep it, replace it with a letter, or drop it. The candidates
form a lattice. The channel model scores each candidate, a character trigram model scores the
resulting text, and the Viterbi algorithm finds the lowest-cost path. Texts are decoded in batches,
and each distinct span in a batch is decoded only once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail.functions.common import null_to_empty
from calltrail.llm import arrays
from calltrail.llm.batches import map_texts, slice_text_batches
from calltrail.llm.text import as_strings, code_points, map_characters

# The letters that each character may stand for in leetspeak.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}

# The model's alphabet: 0 is a word boundary, 1 to 26 are a to z, and other letters share the rest.
ALPHABET_SIZE = 96

# Costs are negative log probabilities, in hundredths of a nat.
_COST_PER_NAT = 100
_SUBSTITUTION_COST = 250
_KEEP_LEET_COST = 300
_DROP_SEPARATOR_COST = 100
_KEEP_SPACED_OUT_COST = 150
_DROP_DOUBLE_COST = 600
_DROP_ELONGATED_COST = 30
_IMPOSSIBLE = -1

# Longer spans are decoded in chunks to bound the number of Viterbi steps.
_MAX_SPAN_LENGTH = 64
_COST_BITS = 20

_MARK, _SPACE, _LEET, _LETTER = range(4)
_KEEP, _DROP = range(2)


def fit_character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Fit a trigram model. Entry [a * ALPHABET_SIZE + b, c] is the cost of c given a b."""
    texts = docs.select(null_to_empty(text_col).alias("text"))
    partial_counts = texts.mapInArrow(_count_trigrams, "trigram long, count long")
    table = (
        partial_counts.groupBy("trigram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((ALPHABET_SIZE,) * 3)
    counts.flat[table["trigram"].to_numpy()] = table["count"].to_numpy()

    # Witten-Bell smoothing, interpolating from the uniform distribution up to trigrams.
    probs = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
    for freqs in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        n_types = np.count_nonzero(freqs, axis=-1, keepdims=True) + 1
        probs = (freqs + n_types * probs) / (
            freqs.sum(axis=-1, keepdims=True) + n_types
        )
    # Floor the probabilities so a large corpus cannot make unseen words cost more than any edit.
    costs = np.rint(-_COST_PER_NAT * np.log(np.maximum(probs, 1e-5))).astype(np.int16)
    costs[:, 0, 0] = 0
    return costs.reshape(ALPHABET_SIZE**2, ALPHABET_SIZE)


def deobfuscate_texts(
    docs: DataFrame, model: np.ndarray, text_col: str = "text"
) -> DataFrame:
    """Add `restored`, the most likely lowercase decoding of the full text ('' for null)."""
    return docs.withColumn(
        "restored", map_texts(partial(restore, model), text_col, "string")
    )


def restore(model: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return the most likely lowercase decoding of each text in a batch."""
    points, offsets = code_points([text.lower() for text in as_strings(texts)])
    span_offsets = _span_boundaries(points)
    spans = arrays.to_binary(points, span_offsets).dictionary_encode()
    decoded, bounds = _decode(model, *arrays.from_binary(spans.dictionary, np.uint32))
    restored = arrays.to_binary(decoded, bounds).take(spans.indices)
    points, bounds = arrays.from_binary(restored, np.uint32)
    joined = str(points, "utf-32-le")
    ends = bounds[np.searchsorted(span_offsets, offsets)]
    return pa.array(
        [joined[a : b - 1] for a, b in zip(ends, ends[1:], strict=False)], pa.string()
    )


def _symbol_id(character: str) -> int:
    if not character.isalpha():
        return 0
    return (
        ord(character) % 32
        if character.isascii()
        else 27 + ord(character) % (ALPHABET_SIZE - 27)
    )


def _character_class(character: str) -> int:
    if character.isalpha():
        return _LETTER
    return _LEET if character in LEET else _SPACE if character.isspace() else _MARK


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ALPHABET_SIZE**3, np.int64)
    for batch in slice_text_batches(batches):
        points, _ = code_points(as_strings(batch["text"]))
        third = map_characters(points, lambda c: _symbol_id(c.lower()[0]), np.int32)
        second = np.roll(third, 1)
        first = np.roll(third, 2) * (second > 0)
        counts += np.bincount(
            (first * ALPHABET_SIZE + second) * ALPHABET_SIZE + third,
            minlength=len(counts),
        )
    counts[0] = 0
    yield pa.record_batch(
        {"trigram": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _span_boundaries(points: np.ndarray) -> np.ndarray:
    """Return span offsets, splitting after whitespace except in runs of 3+ isolated characters."""
    classes = map_characters(points, _character_class)
    is_letter = classes == _LETTER
    is_separator = (classes < _LEET) & (points != ord("\n"))
    is_isolated = (classes >= _LEET) & ~np.roll(is_letter, 1) & ~np.roll(is_letter, -1)
    is_joiner = is_separator & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    is_spaced_out = is_joiner & (np.roll(is_joiner, 2) | np.roll(is_joiner, -2))
    offsets = np.insert(np.flatnonzero((classes == _SPACE) & ~is_spaced_out) + 1, 0, 0)
    long_spans = np.flatnonzero(np.diff(offsets) > _MAX_SPAN_LENGTH)
    n_splits = (offsets[long_spans + 1] - offsets[long_spans] - 1) // _MAX_SPAN_LENGTH
    splits = np.repeat(
        offsets[long_spans], n_splits
    ) + _MAX_SPAN_LENGTH * arrays.concat_ranges(1, n_splits)
    return np.insert(offsets, np.repeat(long_spans + 1, n_splits), splits)


def _build_lattice(
    points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidates (keep, drop, two substitutions) and channel costs."""
    classes = map_characters(points, _character_class)
    span = arrays.row_indices(offsets)
    is_word_char = classes >= _LEET
    prefix_sums = arrays.sizes_to_offsets(is_word_char)
    is_inner = (prefix_sums[:-1] > prefix_sums[offsets[span]]) & (
        prefix_sums[1:] < prefix_sums[offsets[span + 1]]
    )
    is_repeat = (
        is_word_char & (points == np.roll(points, 1)) & (span == np.roll(span, 1))
    )

    candidates = np.repeat(points[:, None], 4, axis=1)
    costs = np.full(candidates.shape, _IMPOSSIBLE, np.int16)
    is_likely_leet = (classes == _LEET) & (is_inner | (points != ord("!")))
    costs[:, _KEEP] = _KEEP_LEET_COST * (is_likely_leet & ~is_repeat)
    costs[is_inner & (classes == _SPACE), _KEEP] = _KEEP_SPACED_OUT_COST
    costs[is_inner & ~is_word_char, _DROP] = _DROP_SEPARATOR_COST
    costs[is_repeat, _DROP] = _DROP_DOUBLE_COST
    costs[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)), _DROP] = (
        _DROP_ELONGATED_COST
    )
    leet_positions = np.flatnonzero(classes == _LEET)
    for character, letters in LEET.items():
        positions = leet_positions[points[leet_positions] == ord(character)]
        for slot, letter in enumerate(letters, _DROP + 1):
            candidates[positions, slot], costs[positions, slot] = (
                ord(letter),
                _SUBSTITUTION_COST,
            )
    # A span with no letters, such as a number, is not an obfuscated word.
    costs[(arrays.row_sums(classes == _LETTER, offsets) == 0)[span], _DROP:] = (
        _IMPOSSIBLE
    )
    return candidates, costs


def _decode(
    model: np.ndarray, points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best decoding of each span, skipping the search for single-path lattices."""
    candidates, costs = _build_lattice(points, offsets)
    is_ambiguous = (costs[:, _DROP] != _IMPOSSIBLE) | (
        costs[:, _DROP + 1] != _IMPOSSIBLE
    )
    ambiguous_spans = np.flatnonzero(arrays.row_sums(is_ambiguous, offsets))
    lengths = np.diff(offsets)[ambiguous_spans]
    positions = arrays.concat_ranges(offsets[ambiguous_spans], lengths)
    symbols = map_characters(candidates[positions], _symbol_id)
    choices = np.full(len(points), _KEEP)
    choices[positions] = viterbi(
        model, symbols, costs[positions], arrays.sizes_to_offsets(lengths)
    )
    emitted = np.flatnonzero(choices != _DROP)
    return candidates[emitted, choices[emitted]], np.searchsorted(emitted, offsets)


def viterbi(
    model: np.ndarray, symbols: np.ndarray, costs: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each character's candidate index on the lowest-cost path through its span's lattice.

    The search is vectorized across spans. A path's state is its last two symbols, and only the
    lowest-cost path for each (span, state) is extended.
    """
    lengths = np.diff(offsets)
    span = np.arange(len(lengths))
    state, path_cost = np.zeros((2, len(span)), np.int64)
    active, backpointers = span, []
    for step in range(lengths.max(initial=0)):
        path, choice = np.nonzero(costs[offsets[span[active]] + step] != _IMPOSSIBLE)
        path = active[path]
        span, state, position = span[path], state[path], offsets[span[path]] + step
        symbol = symbols[position, choice]
        emits = choice != _DROP
        path_cost = (
            path_cost[path] + costs[position, choice] + emits * model[state, symbol]
        )
        state = np.where(
            emits,
            (state % ALPHABET_SIZE * ALPHABET_SIZE + symbol) * (symbol > 0),
            state,
        )

        # At the end of a span, add the end-of-word cost and merge its paths into one final state.
        is_final = lengths[span] == step + 1
        path_cost[is_final] += model[state[is_final], 0]
        state[is_final] = 0
        state_key = span * ALPHABET_SIZE**2 + state
        order = np.argsort(state_key << _COST_BITS | path_cost, kind="stable")
        best = order[arrays.run_offsets(state_key[order])[:-1]]
        span = span[best]
        state = state[best]
        path_cost = path_cost[best]
        active = np.flatnonzero(~is_final[best])
        finished = np.flatnonzero(is_final[best])
        backpointers.append((path[best], position[best], choice[best], finished))

    choices = np.empty(len(symbols), np.int64)
    backtrace = np.empty(0, np.int64)
    for path, position, choice, finished in reversed(backpointers):
        backtrace = np.concatenate([backtrace, finished])
        choices[position[backtrace]] = choice[backtrace]
        backtrace = path[backtrace]
    return choices
