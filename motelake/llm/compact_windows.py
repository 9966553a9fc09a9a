"""Compute MinHash signatures for all long passages of a text using compact windows (Peng, Wang and Deng, 2023).

The tokens of a text are its word shingles. In the Cartesian tree over their hashes, each node is the minimum of the
interval spanned by its subtree, so all passages within that interval that contain the node have the same MinHash.
A node and its interval form a *compact window*. A text of ``n`` tokens has quadratically many passages, but only about
``2 n / w`` windows that are wide enough for a passage of ``w`` tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from motelake.llm.arrays import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    sizes_to_bounds,
    expand_groups,
    mix64,
    ngram_hashes,
    searchsorted_hashes,
    stable_argsort,
)

POSITION_BITS = np.uint64(32)
PASSAGE_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for near-duplicate passage detection.

    Passages of ``min_words`` words match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Words are split on ASCII whitespace, with A-Z lowercased. Two passages form a candidate pair if all ``band_hashes``
    MinHashes agree in at least one of the LSH ``bands``, which always holds for identical passages.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 3
    band_hashes: int = 2

    @property
    def width(self) -> int:
        """The number of tokens in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


@dataclass(frozen=True)
class Passages:
    """The passages in a batch of texts.

    ``tokens`` holds the shingle hash starting at each of the ``words``, and ``starts`` holds the word indices at which
    a full-length passage begins.
    """

    rule: PassageMatchConfig
    words: TokenizedTexts
    tokens: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Sequence[bytes],
        config: PassageMatchConfig,
        groups: np.ndarray | None = None,
    ) -> Passages:
        """Build all minimum-length passages. Optional ``groups`` salt the hashes so that groups share no tokens."""
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        word_counts = np.diff(words.bounds)
        if groups is not None:
            hashes ^= np.repeat(mix64(groups.view(np.uint64)), word_counts)
        text_idx, word_offset = expand_groups(
            np.maximum(word_counts - config.min_words + 1, 0)
        )
        return cls(
            config,
            words,
            ngram_hashes(hashes, config.shingle_words),
            words.bounds[text_idx] + word_offset,
        )

    def only(self, text_idx: int) -> Passages:
        """Return the passages of a single text, excluding tokens that extend into the next text."""
        words, (start, end) = self.words, self.words.bounds[text_idx : text_idx + 2]
        word_spans = words.starts[start:end], words.ends[start:end]
        words = TokenizedTexts(
            words.data,
            words.offsets[text_idx : text_idx + 2],
            *word_spans,
            np.array([0, end - start]),
        )
        tokens = self.tokens[start : end - self.rule.shingle_words + 1]
        return Passages(
            self.rule, words, tokens, np.arange(end - start - self.rule.min_words + 1)
        )

    @cached_property
    def order(self) -> np.ndarray:
        """The word indices sorted by token, with ties broken by position."""
        return stable_argsort(self.tokens)

    def signatures(self, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage signatures for one LSH band, each with the start and end word of the span it covers.

        This is an interval join of the compact windows of the band's hash functions. When one window per function
        shares a passage, all passages in their intersection that contain all their minima have the same signature.
        """
        if not len(self.starts):
            return np.empty((3, 0), np.int64)
        seeds = band * self.rule.band_hashes + np.arange(
            1, self.rule.band_hashes + 1, dtype=np.uint64
        )
        windows = [
            find_compact_windows(self.tokens * (mix64(seed) | 1), self.rule.width)
            for seed in seeds[:, None]
        ]
        is_breakpoint = np.zeros(len(self.tokens) + 1, bool)
        is_breakpoint[self.words.bounds] = True
        breakpoints = [
            np.maximum(left, min_pos - self.rule.width + 1)
            for left, min_pos, _ in windows
        ]
        is_breakpoint[np.concatenate(breakpoints)] = True
        positions = self.starts[is_breakpoint[self.starts]]

        text_idx = self.text_of(positions)
        signature = np.full(len(positions), band, np.uint64)
        start = self.words.bounds[text_idx]
        end = self.words.bounds[text_idx + 1]
        for hash_breakpoints, (left, min_pos, right) in zip(breakpoints, windows):
            window_idx = np.searchsorted(hash_breakpoints, positions, "right") - 1
            signature = mix64(
                signature * GOLDEN_RATIO_64 + self.tokens[min_pos[window_idx]]
            )
            start = np.maximum(start, left[window_idx])
            end = np.minimum(end, right[window_idx] + self.rule.shingle_words - 1)
        # Collapse consecutive duplicate signatures, which are common in repetitive text.
        run_starts = np.flatnonzero(
            np.append(
                True,
                (signature[1:] != signature[:-1]) | (text_idx[1:] != text_idx[:-1]),
            )
        )
        return (
            signature[run_starts].view(np.int64),
            np.minimum.reduceat(start, run_starts),
            np.maximum.reduceat(end, run_starts),
        )

    def digests(self) -> np.ndarray:
        """Return a hash of each passage's tokens."""
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.tokens))
        return (
            prefix_sums[self.starts + self.rule.width] - prefix_sums[self.starts]
        ).view(np.int64)

    def count(self, token_mask: np.ndarray) -> np.ndarray:
        """Count the tokens in each passage for which ``token_mask`` is true."""
        prefix_sums = sizes_to_bounds(token_mask)
        return prefix_sums[self.starts + self.rule.width] - prefix_sums[self.starts]

    def sizes(self) -> np.ndarray:
        """Count the distinct tokens in each passage."""
        width = self.rule.width
        num_bins = len(self.tokens) + 1
        order = self.order
        is_duplicate = (np.diff(self.tokens[order]) == 0) & (np.diff(order) < width)
        if not is_duplicate.any():
            return np.full(len(self.starts), width)
        start = np.maximum(order[1:][is_duplicate] - width + 1, 0)
        end = order[:-1][is_duplicate] + 1
        duplicate_counts = np.cumsum(
            np.bincount(start, minlength=num_bins)
            - np.bincount(end, minlength=num_bins)
        )
        return width - duplicate_counts[self.starts]

    def repeats_of(self, source: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word of each passage that is a near-duplicate of a passage in ``source``.

        Each passage is aligned with the source on a shared shingle and verified on the full shingle sets. Matches are
        trimmed to their outermost shared shingles so that adjacent words are not reported as part of the duplicate.
        """
        width = self.rule.width
        threshold = self.rule.threshold
        insertion_idx = np.searchsorted(
            source.tokens[source.order], self.tokens[self.order]
        )
        source_positions = np.empty(len(self.tokens), np.int64)
        source_positions[self.order] = source.order.take(insertion_idx, mode="clip")
        is_shared = source.tokens[source_positions] == self.tokens
        shared_positions = np.flatnonzero(is_shared)
        shared_prefix_sums = sizes_to_bounds(is_shared)
        low = shared_prefix_sums[self.starts]
        high = shared_prefix_sums[self.starts + width] - 1
        shared_counts = high - low + 1
        sizes = self.sizes()
        source_sizes = source.sizes()
        is_candidate = (
            _similarity_upper_bound(shared_counts, sizes, source_sizes.min())
            >= threshold
        )

        is_match = shared_counts == width
        digests = self.digests()[is_match].view(np.uint64)
        source_digests = np.sort(source.digests().view(np.uint64))
        is_match[shared_counts == width] = (
            source_digests.take(
                searchsorted_hashes(source_digests, digests), mode="clip"
            )
            == digests
        )
        for anchors in ((low + high) // 2, low, high):
            candidates = np.flatnonzero(
                ~is_match & is_candidate & (shared_counts >= threshold * width)
            )
            for batch_start in range(0, len(candidates), PASSAGE_BATCH_SIZE):
                batch = candidates[batch_start : batch_start + PASSAGE_BATCH_SIZE]
                anchor = shared_positions[anchors[batch]]
                source_idx = _nearest_indices(
                    source.starts,
                    source_positions[anchor] - (anchor - self.starts[batch]),
                )
                can_match = (
                    _similarity_upper_bound(
                        shared_counts[batch], sizes[batch], source_sizes[source_idx]
                    )
                    >= threshold
                )
                batch = batch[can_match]
                source_idx = source_idx[can_match]
                token_rows = self._token_rows(self.starts[batch]), source._token_rows(
                    source.starts[source_idx]
                )
                is_match[batch] = _meets_jaccard_threshold(
                    *token_rows,
                    sizes[batch],
                    sizes[batch] + source_sizes[source_idx],
                    threshold,
                )
        return (
            shared_positions[low[is_match]],
            shared_positions[high[is_match]] + self.rule.shingle_words,
        )

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.words.bounds, word_idx, "right") - 1

    def in_bytes(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert word spans to ``(text index, start byte, end byte)``, with offsets relative to each text."""
        text_idx = self.text_of(start)
        offsets = self.words.offsets[text_idx]
        return (
            text_idx,
            self.words.starts[start] - offsets,
            self.words.ends[end - 1] - offsets,
        )

    def _token_rows(self, starts: np.ndarray) -> np.ndarray:
        shape = len(self.tokens) - self.rule.width + 1, self.rule.width
        return np.ndarray(
            shape, self.tokens.dtype, self.tokens, strides=self.tokens.strides * 2
        )[starts]


def find_compact_windows(
    hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(left, position, exclusive right)`` for the Cartesian tree nodes spanning at least ``width``, in order.

    Hashes are compared by their upper 32 bits, and the leftmost wins ties. A node spans at least ``width`` if and only
    if it is the minimum of a sliding window of that size. Its ancestors then qualify too, so the tree is built from
    the sliding-window minima alone.
    """
    sort_keys = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        span = span + step
    minima = sort_keys[np.append(True, sort_keys[1:] != sort_keys[:-1])]
    positions = np.concatenate([[-1], minima.astype(np.uint32), [len(hashes)]])
    prev_smaller = _previous_smaller_indices(minima)
    next_smaller = len(minima) + 1 - _previous_smaller_indices(minima[::-1])[::-1]
    return positions[prev_smaller] + 1, positions[1:-1], positions[next_smaller]


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the 1-based index of each value's previous smaller value (its lowest left ancestor), or 0 if none."""
    values = np.append(np.uint64(0), values)
    pointers = np.arange(-1, len(values) - 1)
    pending = np.arange(1, len(values))
    while len(pending := pending[values[pointers[pending]] > values[pending]]):
        pointers[pending] = pointers[pointers[pending]]
    return pointers[1:]


def _nearest_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of the value nearest to each target, preferring the lower index on ties."""
    right = np.minimum(np.searchsorted(sorted_values, targets), len(sorted_values) - 1)
    return right - (
        (right > 0) & (sorted_values[right - 1] + sorted_values[right] >= 2 * targets)
    )


def _similarity_upper_bound(
    shared_counts: np.ndarray, sizes: np.ndarray, min_other_sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the Jaccard similarity between sets of ``sizes`` and of at least ``min_other_sizes``."""
    intersection = np.minimum(shared_counts, sizes)
    return intersection / (sizes + np.maximum(min_other_sizes - intersection, 0))


def _meets_jaccard_threshold(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    total_sizes: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Check whether the token sets in each pair of rows have a Jaccard similarity of at least ``threshold``.

    ``left_sizes`` holds the left set sizes and ``total_sizes`` the sum of both set sizes. Element-wise matches give a
    lower bound that usually meets the threshold, so only the remaining rows are sorted for an exact count.
    """
    intersection = np.count_nonzero(left == right, axis=1) - (
        left.shape[1] - left_sizes
    )
    unresolved = np.flatnonzero(intersection / (total_sizes - intersection) < threshold)
    merged = np.sort(np.hstack([left[unresolved], right[unresolved]]), axis=1)
    intersection[unresolved] = (
        total_sizes[unresolved]
        - np.count_nonzero(merged[:, 1:] != merged[:, :-1], axis=1)
        - 1
    )
    return intersection / (total_sizes - intersection) >= threshold
