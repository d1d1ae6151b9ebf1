"""Word-shingle sets and their b-bit MinHash signatures, following Li and König (2010)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from calltrail.llm import arrays
from calltrail.llm.text import split_words

# Maximum probability that LSH banding, or the b-bit estimate, misses a pair right at the threshold.
_MAX_FALSE_NEGATIVE_RATE = 1e-5

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """A b-bit MinHash scheme for near-duplicate detection.

    Texts match if their shingle sets have a Jaccard similarity of at least `percent` percent.
    A shingle is `shingle_words` consecutive words. A signature keeps the lowest `bits` bits of
    each of `permutations` MinHash values.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )
        if self.permutations < 1 or self.permutations % 64 or not 1 <= self.bits <= 32:
            raise ValueError(
                "permutations must be a multiple of 64, and bits from 1 to 32"
            )

    @property
    def band_rows(self) -> int:
        """The largest (most selective) LSH band size within the false-negative limit."""
        threshold = self.percent / 100
        num_perm = self.permutations
        valid_sizes = (
            r
            for r in range(1, num_perm + 1)
            if (1 - threshold**r) ** (num_perm // r) <= _MAX_FALSE_NEGATIVE_RATE
        )
        return max(valid_sizes, default=1)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be verified, from the binomial tail."""
        collision_prob = 0.5**self.bits
        num_perm = self.permutations
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        pmf = np.polynomial.polynomial.polypow(
            [1 - match_prob, match_prob], num_perm, maxpower=num_perm
        )
        min_matches = np.searchsorted(np.cumsum(pmf), _MAX_FALSE_NEGATIVE_RATE)
        return ((min_matches - 0.5) / num_perm - collision_prob) / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than `shingle_words` produces a single shingle.
        """
        words = split_words(texts)
        word_hashes = words.vocabulary_hashes()[words.ids]
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        starts = arrays.concat_ranges(words.offsets[:-1], shingle_counts)
        available_words = np.repeat(word_counts, shingle_counts)
        shingles = word_hashes[starts]
        for step in range(1, self.shingle_words):
            extended = arrays.mix64(shingles) + word_hashes.take(
                starts + step, mode="clip"
            )
            shingles = np.where(step < available_words, extended, shingles)
        bounds = pairwise(arrays.sizes_to_offsets(shingle_counts))
        return [arrays.sorted_distinct(shingles[start:end]) for start, end in bounds]

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash value per permutation, rehashed so all bits are unbiased."""
        seeds = arrays.mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        increments = (seeds >> 32).astype(np.uint32)
        minhashes = np.full(
            (len(shingle_sets), self.permutations), 0xFFFFFFFF, np.uint32
        )
        for running_min, shingles in zip(minhashes, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                    np.uint32
                )
                permuted = batch * multipliers
                permuted += increments
                np.minimum(running_min, permuted.min(axis=0), out=running_min)
        return arrays.mix64(minhashes + seeds)

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per LSH band for each row of MinHash values."""
        rows_per_band = self.band_rows
        num_bands = self.permutations // rows_per_band
        return (
            minhashes[:, : num_bands * rows_per_band]
            .reshape(len(minhashes), num_bands, rows_per_band)
            .sum(axis=2)
        )

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack MinHash values into signatures of shape (texts, bits, words).

        Each retained bit is stored as one bit plane of 64-bit words.
        """
        bit_planes = np.stack(
            [(minhashes >> bit) & 1 == 1 for bit in range(self.bits)], axis=1
        )
        return np.packbits(bit_planes, axis=2).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for random collisions."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=-2)).sum(
            axis=-1
        )
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two non-empty sorted sets against the threshold."""
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )
