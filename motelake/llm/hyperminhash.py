"""HyperMinHash sketches of shingle sets (Yu and Weber, 2017).

Shingle hashes are partitioned into buckets, and each bucket's minimum is stored in a compact floating-point format:
its leading zero count and the bits after the first set bit. This takes 16 bits per bucket, compared with MinHash's 64.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from motelake.llm.arrays import (
    TokenizedTexts,
    sizes_to_bounds,
    expand_groups,
    mix64,
    ngram_hashes,
)

BUCKET_BITS = 7
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 9
# Number of hash bits used after the bucket bits, limited to what a double represents exactly.
VALUE_BITS = 53
DENSIFIED_FLAG = 1 << 15
REGISTER_BYTES = 2
REGISTERS_PER_BAND = 4
NUM_BANDS = NUM_BUCKETS // REGISTERS_PER_BAND
# A pair is verified unless its estimate lies this many standard errors below the threshold.
SAFETY_MARGIN = 5


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets, where set ``t`` is the sorted 64-bit hashes ``hashes[bounds[t]:bounds[t + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], shingle_words: int) -> ShingleSets:
        """Hash each text's distinct ``shingle_words``-grams. A shorter text gives one shingle, a blank one none."""
        words = TokenizedTexts.of(texts)
        # Pad with zeros between texts so that a short text's shingle does not extend into the next text.
        padding = shingle_words - 1
        ngrams = ngram_hashes(
            np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0),
            shingle_words,
        )
        counts = np.diff(words.bounds)
        counts = np.maximum(counts - padding, counts > 0)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        hashes = np.concatenate(
            [
                ngrams[:0],
                *(np.sort(ngrams[i : i + count]) for i, count in zip(starts, counts)),
            ]
        )
        bounds = sizes_to_bounds(counts)
        distinct = _run_starts(hashes, bounds)
        return cls(hashes[distinct], np.searchsorted(distinct, bounds))

    def __getitem__(self, number: int) -> np.ndarray:
        return self.hashes[self.bounds[number] : self.bounds[number + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)


def compute_sketches(sets: ShingleSets) -> np.ndarray:
    """Return one row of registers per set.

    Sketches are densified (Shrivastava, 2017): an empty bucket copies the first non-empty one in its own random probe
    order and is marked with ``DENSIFIED_FLAG``, so that the bands of short texts collide as often as those of long
    ones. An empty set gives all zeros.
    """
    buckets = (sets.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint8)
    min_idx = _run_starts(buckets, sets.bounds)
    values = (
        sets.hashes[min_idx] << np.uint64(BUCKET_BITS) >> np.uint64(64 - VALUE_BITS)
    )
    fraction, bit_length = np.frexp(np.maximum(values, 1))
    leading_zeros = VALUE_BITS - bit_length
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(int)
    registers = np.zeros((len(sets.sizes), NUM_BUCKETS), np.uint16)
    set_idx = np.searchsorted(sets.bounds, min_idx, "right") - 1
    registers[set_idx, buckets[min_idx]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa

    densified = registers.copy()
    row, bucket = np.nonzero((registers == 0) & (sets.sizes > 0)[:, None])
    for probes in (
        mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
        .reshape(NUM_BUCKETS, NUM_BUCKETS)
        .argsort(axis=0)
    ):
        candidate = registers[row, probes[bucket]]
        densified[row, bucket] = candidate | DENSIFIED_FLAG
        row = row[candidate == 0]
        bucket = bucket[candidate == 0]
    return densified


def decode_registers(sketches: Sequence[bytes]) -> np.ndarray:
    """Decode serialised sketches into rows of registers."""
    return np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, NUM_BUCKETS)


def estimate_jaccard(
    first: np.ndarray,
    second: np.ndarray,
    first_sizes: np.ndarray,
    second_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise Jaccard estimate, corrected for chance collisions, and the number of buckets it uses."""
    union_buckets = ((first < DENSIFIED_FLAG) | (second < DENSIFIED_FLAG)).sum(axis=-1)
    matching_buckets = ((first == second) & (first < DENSIFIED_FLAG)).sum(axis=-1)
    return (
        matching_buckets - expected_collisions(first_sizes, second_sizes)
    ) / union_buckets, union_buckets


def expected_collisions(
    first_sizes: np.ndarray, second_sizes: np.ndarray
) -> np.ndarray:
    """Return the expected number of registers that match due to rounding, for two disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed, with a rate equal to the shingles per bucket. For
    each leading zero count, the product of the two densities is integrated over that range and multiplied by the width
    of a mantissa step.
    """
    rate_a = np.asarray(first_sizes)[..., None] / NUM_BUCKETS
    rate_b = np.asarray(second_sizes)[..., None] / NUM_BUCKETS
    low = 0.5 ** np.arange(1, VALUE_BITS - MANTISSA_BITS)
    total_rate = rate_a + rate_b
    integral = (
        rate_a
        * rate_b
        / total_rate
        * (np.exp(-total_rate * low) - np.exp(-2 * total_rate * low))
    )
    return NUM_BUCKETS * (integral * low / 2**MANTISSA_BITS).sum(axis=-1)


def may_reach_threshold(
    threshold: float, estimate: np.ndarray, num_buckets: np.ndarray
) -> np.ndarray:
    """Return whether the true similarity could reach ``threshold``, given an estimate from ``num_buckets`` buckets."""
    return (
        estimate
        >= threshold
        - SAFETY_MARGIN * np.sqrt(threshold * (1 - threshold) / num_buckets)
        - 1 / num_buckets
    )


def has_matching_band(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return whether each pair of register rows has at least one identical band."""
    return (
        (first == second)
        .reshape(-1, NUM_BANDS, REGISTERS_PER_BAND)
        .all(axis=2)
        .any(axis=1)
    )


def meets_jaccard_threshold(
    threshold: float, query: np.ndarray, sets: ShingleSets, indices: np.ndarray
) -> np.ndarray:
    """Return whether each selected set's exact Jaccard similarity to the non-empty ``query`` reaches ``threshold``."""
    sizes = sets.bounds[indices + 1] - sets.bounds[indices]
    group, position = expand_groups(sizes)
    shingles = sets.hashes[sets.bounds[indices][group] + position]
    shared = np.bincount(
        group,
        query.take(np.searchsorted(query, shingles), mode="clip") == shingles,
        len(indices),
    )
    return shared / (len(query) + sizes - shared) >= threshold


def _run_starts(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the positions at which a group begins or the value changes."""
    is_start = np.zeros(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[bounds] = True
    return np.flatnonzero(is_start[:-1])
