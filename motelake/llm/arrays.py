"""NumPy helpers for tokenization, hashing and ragged arrays, sized for the few megabytes of text in a task's chunk."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Lookup tables for ``bytes.translate`` that flag the word bytes in lowercased UTF-8.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, with A-Z lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]`` and contains the words from
    ``bounds[t]`` (inclusive) to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], word_byte_table: bytes = NON_SPACE
    ) -> TokenizedTexts:
        """Split ``texts`` into maximal runs of the bytes flagged in ``word_byte_table``."""
        data = b" ".join([*texts, b" " * 8]).lower()
        offsets = sizes_to_bounds([len(text) + 1 for text in texts])
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_byte_table), bool), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word: the sum of its 8-byte blocks, each mixed with its position."""
        blocks = sliding_uint64_view(self.data)

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            return mix64(
                mix64(blocks[positions] << excess_bits)
                + GOLDEN_RATIO_64 * remaining_bytes.view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        group_idx, block_idx = expand_groups((lengths[long_words] - 1) // 8)
        word_idx = long_words[group_idx]
        byte_offset = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + byte_offset, lengths[word_idx] - byte_offset
            ),
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte of ``data``, except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the array."""
    combined = hashes.copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_RATIO_64
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of uint64 hashes. Presorts them, as nearly sorted input is much faster."""
    order = _approx_argsort(hashes)
    return order[np.argsort(hashes[order], kind="stable")]


def searchsorted_hashes(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Run ``np.searchsorted`` on uint64 hashes. Presorts the lookups, as nearly sorted ones are much faster."""
    order = _approx_argsort(hashes)
    indices = np.empty(len(hashes), np.int64)
    indices[order] = np.searchsorted(sorted_hashes, hashes[order])
    return indices


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index and within-group index of each element, given the sizes of consecutive groups."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_bounds(sizes)[group_idx]


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each consecutive group of ``values``. Empty groups sum to zero."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open intervals and merge those that overlap. Adjacent intervals are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_group_start], max_ends[np.roll(is_group_start, -1)]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert consecutive groups of ``values`` to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def byte_to_char_offsets(data: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 ``data`` to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def _approx_argsort(hashes: np.ndarray) -> np.ndarray:
    """Argsort by high bits, then by index, using a plain sort with each index packed into the low bits."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    return (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
