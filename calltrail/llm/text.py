"""Converts batches of texts to arrays of words or code points."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from xxhash import xxh3_64_intdigest

from calltrail.llm.arrays import sizes_to_offsets, row_indices


class Words(NamedTuple):
    """Dictionary-encoded words: text `i` contains `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        return np.fromiter(map(xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64)

    def first_uses(self) -> np.ndarray:
        """Return a mask of the first occurrence of each word within each text."""
        _, first_indices = np.unique(
            row_indices(self.offsets) << 32 | self.ids, return_index=True
        )
        return np.bincount(first_indices, minlength=len(self.ids)) > 0


def split_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace. Null texts produce no words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(counts)
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the texts, with a line feed appended to each text."""
    codepoints = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return codepoints, sizes_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)


def map_characters(
    codepoints: np.ndarray, func: Callable[[str], int], dtype: DTypeLike = np.uint8
) -> np.ndarray:
    """Map characters through a lookup table, calling `func` once per distinct character."""
    lookup = np.zeros(max(128, int(codepoints.max(initial=0)) + 1), dtype)
    present = [*range(128), *np.flatnonzero(np.bincount(codepoints[codepoints >= 128]))]
    lookup[present] = [func(chr(codepoint)) for codepoint in present]
    return lookup.take(codepoints)
