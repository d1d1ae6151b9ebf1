"""Tokenises texts segment by segment, with a cache so a task encodes each distinct segment once."""

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from calltrail.llm import arrays
from calltrail.llm.text import as_bytes

TOKEN_ID = np.dtype("<u4")

_SEGMENT_CACHE_SIZE = 500_000

# Covers every kind of split point; used to check tokenizer compatibility.
_PROBE_TEXT = "It's  one, Two.\n\nDéjà vu... 3.14,\t?! end \n"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Caching wrapper for `encode_segments`, which returns each string's token ids as bytes."""

    def __init__(self, encode_segments: Callable[[list[str]], Iterable[bytes]]):
        self._encode_segments = encode_segments
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their token ids as values and offsets."""
        data, offsets = arrays.from_binary(texts, np.uint8)
        split_points = _find_split_points(data, offsets)
        segments = arrays.to_binary(data, split_points).dictionary_encode()
        distinct = as_bytes(segments.dictionary)
        if len(self._known) > _SEGMENT_CACHE_SIZE:
            self._known.clear()
        encoded = list(map(self._known.get, distinct))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        new_ids = self._encode_segments(
            [distinct[i].decode(errors="replace") for i in cache_misses]
        )
        for i, ids in zip(cache_misses, new_ids, strict=True):
            encoded[i] = self._known[distinct[i]] = ids
        ids_by_segment = pa.array(encoded, pa.binary()).take(segments.indices)
        ids, id_offsets = arrays.from_binary(ids_by_segment, TOKEN_ID)
        return ids, id_offsets[np.searchsorted(split_points, offsets)]

    def require_safe_cuts(self, added_tokens: Iterable[str]) -> None:
        """Raise `ValueError` if segmented and whole-text encoding produce different token ids."""
        for text in (_PROBE_TEXT, *added_tokens):
            (expected_ids,) = self._encode_segments([text])
            if self.encode(pa.array([text]))[0].tobytes() != expected_ids:
                raise ValueError(
                    f"The tokenizer does not split at the ends of words: {text!r}"
                )


def batch_segments(segments: list[str], max_batch_size: int) -> Iterator[list[str]]:
    """Yield batches of segments that are safe to concatenate: each boundary stays a split point."""
    batch: list[str] = []
    for segment in segments:
        if batch and (
            len(batch) == max_batch_size
            or segment[0] not in " \n"
            or batch[-1][-1].isspace()
        ):
            yield batch
            batch = []
        batch.append(segment)
    if batch:
        yield batch


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where any word-splitting tokenizer splits, plus text boundaries.

    Splits occur before a space or line feed that follows a visible character, and before a full
    stop or comma that follows an ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)  # U+00C0 to U+07FF
    after_letter = (previous | 0x20 >= ord("a")) & (previous | 0x20 <= ord("z"))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_split[1:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    is_split[offsets] = True
    return np.flatnonzero(is_split)
