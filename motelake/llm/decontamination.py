"""Detect and remove benchmark passages that have leaked into training documents.

Texts are tokenised into words: runs of ASCII letters, digits and characters of other scripts, with A-Z lower-cased.
Each document's words are streamed through a generalised suffix automaton of the benchmark items, which gives the
longest passage ending at each word that also occurs in an item.

A passage counts as leaked when it reaches the length limit or covers enough of a short item. An item's passages of
exactly that length are its *windows*.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.llm import spans
from motelake.llm.arrays import (
    ALPHANUMERIC,
    TokenizedTexts,
    byte_to_char_offsets,
    expand_groups,
    to_list_array,
    merge_intervals,
)
from motelake.llm.automaton import SuffixAutomaton
from motelake.llm.batches import ColumnData, to_utf8_bytes, apply_text_udf
from motelake.llm.corpus import left_join_results, temp_column_name, text_hash
from motelake.session import written

SHARD_BYTES = 2 << 20
SHARDS_PER_PASS = 4
MATCHES_SCHEMA = "n_words long, spans array<struct<start:int,end:int,first_word:int,end_word:int>>, items array<string>"
NO_INDEX = -1
WINDOWS_PER_LANE = 24
REDACTION_MARKER = "[…]"


@dataclass(frozen=True)
class BenchmarkIndex:
    """Suffix automaton and windows of a set of benchmark items, stored as flat arrays.

    An edge's key is ``state * len(vocabulary) + word``. ``longest_window`` maps a state to the longest window that its
    passages can end with, and ``shorter_window`` links each window to the next one that is its suffix.
    """

    vocabulary: pa.Array
    edge_keys: np.ndarray
    edge_targets: np.ndarray
    link: np.ndarray
    length: np.ndarray
    longest_window: np.ndarray
    shorter_window: np.ndarray
    window_words: np.ndarray
    window_items: pa.Array

    @classmethod
    def of(
        cls,
        ids: Sequence[str | None],
        texts: Sequence[bytes],
        max_words: int,
        max_coverage: float,
    ) -> BenchmarkIndex:
        """Build an index from item ids and texts."""
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        items = to_list_array(encoded.indices, words.bounds).to_pylist()
        automaton = SuffixAutomaton(items)

        ids_by_window = defaultdict(set)
        for item_id, item in zip(ids, items):
            size = min(max_words, math.ceil(max_coverage * len(item)))
            for state in _iter_window_states(automaton, item, size):
                ids_by_window[state, size].add(item_id)
        windows = sorted(ids_by_window)
        windows_by_state = defaultdict(list)
        for window_idx, (state, _) in enumerate(windows):
            windows_by_state[state].append(window_idx)

        longest = np.full(len(automaton.link), NO_INDEX)
        shorter = np.full(len(windows), NO_INDEX)
        for state in np.argsort(automaton.length)[1:]:
            longest[state] = longest[automaton.link[state]]
            for window_idx in windows_by_state.get(state, ()):
                shorter[window_idx], longest[state] = longest[state], window_idx

        vocab_size = len(encoded.dictionary)
        edges = [
            (state * vocab_size + word, dst)
            for state, row in enumerate(automaton.edges)
            for word, dst in row.items()
        ]
        keys, targets = np.array(sorted(edges), np.int64).reshape(-1, 2).T.copy()
        return cls(
            vocabulary=encoded.dictionary,
            edge_keys=keys,
            edge_targets=targets,
            link=np.array(automaton.link),
            length=np.array(automaton.length),
            longest_window=longest,
            shorter_window=shorter,
            window_words=np.array([size for _, size in windows], np.int64),
            window_items=pa.array(
                [sorted(ids_by_window[window] - {None}) for window in windows],
                pa.list_(pa.string()),
            ),
        )

    def search(
        self, strings: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, dict[int, list[str]]]:
        """Search a flat array of words, split into texts by ``bounds``, for leaked passages.

        Returns the start and end word indices of the leaked spans, and the matched item ids of each text with a match.
        """
        tokens = (
            pc.index_in(strings, value_set=self.vocabulary)
            .fill_null(NO_INDEX)
            .to_numpy()
        )
        last, window = self._occurrences(*self._stream(tokens, bounds))
        items = {}
        match_bounds = np.searchsorted(last, bounds)
        for text_idx in np.flatnonzero(np.diff(match_bounds)):
            text_windows = np.unique(
                window[match_bounds[text_idx] : match_bounds[text_idx + 1]]
            )
            items[text_idx] = (
                self.window_items.take(text_windows).flatten().unique().to_pylist()
            )
        return (
            np.stack(merge_intervals(last + 1 - self.window_words[window], last + 1)),
            items,
        )

    def _lanes(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the word ranges (lanes) that can be scanned independently.

        An out-of-vocabulary word resets the automaton, and segments between such words are skipped if they are too
        short for any window. Long segments are split into lanes that overlap by one window.
        """
        splits = np.zeros(len(tokens) + 1, bool)
        splits[bounds] = True
        splits[1:-1] |= np.diff(tokens == NO_INDEX)
        splits = np.flatnonzero(splits)
        can_match = (tokens[splits[:-1]] != NO_INDEX) & (
            np.diff(splits) >= self.window_words.min(initial=len(tokens) + 1)
        )
        overlap = self.window_words.max(initial=1)
        stride = WINDOWS_PER_LANE * overlap
        segment, lane = expand_groups(can_match * -(-np.diff(splits) // stride))
        starts = splits[segment] + lane * stride
        return starts, np.minimum(starts + stride + overlap, splits[segment + 1])

    def _stream(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the automaton state and length of the longest match within a lane after each word.

        All lanes advance in lockstep: each follows an edge, or falls back along a suffix link if there is none.
        """
        pos, end = self._lanes(tokens, bounds)
        state, match_len = np.zeros((2, len(pos)), np.int64)
        states, lengths = np.zeros((2, len(tokens)), np.int64)
        while len(pos):
            key = state * len(self.vocabulary) + tokens[pos]
            edge = np.minimum(
                np.searchsorted(self.edge_keys, key), len(self.edge_keys) - 1
            )
            has_edge = self.edge_keys[edge] == key
            state = np.where(has_edge, self.edge_targets[edge], self.link[state])
            match_len = np.where(has_edge, match_len + 1, self.length[state])
            is_longer = has_edge & (match_len > lengths[pos])
            states[pos[is_longer]], lengths[pos[is_longer]] = (
                state[is_longer],
                match_len[is_longer],
            )
            pos = pos + has_edge
            is_active = pos < end
            pos = pos[is_active]
            end = end[is_active]
            state = state[is_active]
            match_len = match_len[is_active]
        return states, lengths

    def _occurrences(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the last word index and window index of every window occurrence, sorted by last word."""
        pos = np.flatnonzero(lengths)
        window = self.longest_window[states[pos]]
        matches = [np.empty((2, 0), np.int64)]
        while (has_window := window != NO_INDEX).any():
            pos, window = pos[has_window], window[has_window]
            matches.append(
                np.stack([pos, window])[:, self.window_words[window] <= lengths[pos]]
            )
            window = self.shorter_window[window]
        matches = np.hstack(matches)
        return matches[:, np.argsort(matches[0])]


def match(indexes: Sequence[BenchmarkIndex], texts: list[bytes]) -> ColumnData:
    """Return each text's word count, leaked spans and matched item ids across all ``indexes``."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC)
    strings = words.strings()
    intervals, items_per_index = zip(
        *(index.search(strings, words.bounds) for index in indexes)
    )
    first, end = merge_intervals(*np.hstack(intervals))

    text_idx = np.searchsorted(words.bounds, first, "right") - 1
    byte_offsets = np.stack(
        [words.offsets[text_idx], words.starts[first], words.ends[end - 1]]
    )
    text_start, start, stop = byte_to_char_offsets(words.data, byte_offsets)
    fields = [
        start - text_start,
        stop - text_start,
        first - words.bounds[text_idx],
        end - words.bounds[text_idx],
    ]
    leaked_spans = pa.StructArray.from_arrays(
        np.array(fields, np.int32), ["start", "end", "first_word", "end_word"]
    )
    return {
        "n_words": np.diff(words.bounds),
        "spans": to_list_array(leaked_spans, np.searchsorted(first, words.bounds)),
        "items": [
            [item for items in items_per_index for item in items.get(i, ())]
            for i in range(len(texts))
        ],
    }


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    max_words: int = 10,
    max_coverage: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
    shards_per_pass: int = SHARDS_PER_PASS,
) -> DataFrame:
    """Add or replace the columns ``n_words``, ``n_leaked``, ``leaked_spans`` and ``leaked_items`` (sorted).

    ``items`` has the columns ``item_id`` and ``text``. A passage is leaked if it matches ``max_words`` consecutive
    words of an item, or the fraction ``max_coverage`` of a shorter item. Spans contain code point offsets (``start``,
    ``end``) and word indices.

    A null or empty text has no words, in either table. An item with a null id is matched but not listed, and items
    that share an id are listed once. Texts are not truncated, duplicate documents are preserved, and either table may
    be empty.

    One automaton is built per ``shard_bytes`` of items and uses about twenty times that much memory. A task holds up
    to ``shards_per_pass`` automata. A benchmark that fits in those needs a single scan of the documents and no shuffle.
    A larger one needs additional passes, whose spans may overlap.
    """
    if min(max_words, shards_per_pass) < 1 or not 0 < max_coverage <= 1:
        raise ValueError(
            "max_words and shards_per_pass must be at least 1, and max_coverage above 0 and at most 1."
        )

    def build_index(shard: DataFrame) -> BenchmarkIndex:
        rows = shard.toArrow()
        return BenchmarkIndex.of(
            rows["item_id"].to_pylist(),
            to_utf8_bytes(rows["text"]),
            max_words,
            max_coverage,
        )

    def match_shards(batch: Sequence[DataFrame]) -> Column:
        return apply_text_udf(
            partial(match, [build_index(shard) for shard in batch]), MATCHES_SCHEMA
        )

    shards = _shard_items(items, shard_bytes)
    first_batch, *extra_batches = (
        shards[i : i + shards_per_pass] for i in range(0, len(shards), shards_per_pass)
    )
    first_col = temp_column_name()
    extra_col = temp_column_name()
    matches = F.array(first_col)
    if extra_batches:
        passes = (
            docs.select(text_hash().alias("key"), match_shards(batch).alias("found"))
            for batch in extra_batches
        )
        hits = reduce(
            DataFrame.union,
            (written(df.filter("size(found.spans) > 0").distinct()) for df in passes),
        )
        docs = left_join_results(
            docs,
            text_hash(),
            hits.groupBy("key").agg(F.collect_list("found").alias(extra_col)),
        )
        matches = F.concat(matches, F.coalesce(extra_col, F.array()))
    leaked_spans = F.sort_array(F.flatten(matches["spans"]))
    results = {
        "n_words": F.col(first_col).n_words,
        "n_leaked": _count_covered_words(leaked_spans),
        "leaked_spans": leaked_spans,
        "leaked_items": F.sort_array(F.array_distinct(F.flatten(matches["items"]))),
    }
    return (
        docs.withColumn(first_col, match_shards(first_batch))
        .withColumns(results)
        .drop(first_col, extra_col)
    )


def remove_leaks(
    docs: DataFrame, max_leaked_share: float = 0.5, mark: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each leaked span of ``text`` with ``mark``, given the output of :func:`find_leaks`.

    The default marker counts as a word. With whitespace alone, the words on either side could form a new leak.

    A document with more than ``max_leaked_share`` of its words leaked is dropped, since the rest is likely the answer.
    Clean documents, including null and empty texts, are returned unchanged.
    """
    redacted = spans.replace(
        F.col("text"), F.col("leaked_spans"), lambda _: F.lit(mark)
    )
    return docs.filter(
        F.col("n_leaked") <= max_leaked_share * F.col("n_words")
    ).withColumn("text", redacted)


def _shard_items(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into as many shards as their total size requires."""
    items = written(items.select(F.col("item_id").cast("string"), "text").distinct())
    num_shards = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == i)
        for i in range(num_shards)
    ]


def _iter_window_states(
    automaton: SuffixAutomaton, item: list[int], size: int
) -> Iterator[int]:
    """Yield the state of each passage of ``size`` words in ``item``, which must be in the automaton."""
    state = 0
    for words_read, word in enumerate(item, start=1):
        state = automaton.edges[state][word]
        while automaton.length[automaton.link[state]] >= size:
            state = automaton.link[state]
        if words_read >= size:
            yield state


def _count_covered_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc[1], span.end_word)
        return F.array(acc[0] + max_end - F.greatest(acc[1], span.first_word), max_end)

    return F.aggregate(sorted_spans, F.array(F.lit(0), F.lit(0)), add_span)[0].cast(
        "long"
    )
