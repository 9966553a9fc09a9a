"""Tests for the NumPy helpers and the suffix automaton against pure-Python references."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from motelake.llm.arrays import (
    ALPHANUMERIC,
    TokenizedTexts,
    byte_to_char_offsets,
    to_list_array,
    merge_intervals,
    searchsorted_hashes,
    stable_argsort,
)
from motelake.llm.automaton import SuffixAutomaton
from tests.llm.building import tokenize

TEXTS = st.lists(st.text("aB0 \t\n\x0b\x00\x1c.é 𝄞", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    encoded = [text.encode() for text in texts]
    for tokenized, pattern in (
        (TokenizedTexts.of(encoded), r"[^\x20\x09-\x0D]+"),
        (TokenizedTexts.of(encoded, ALPHANUMERIC), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        expected = [
            [word.encode() for word in tokenize(text, pattern)] for text in texts
        ]
        assert (
            to_list_array(tokenized.strings(), tokenized.bounds).to_pylist() == expected
        )


@settings(deadline=None)
@given(st.lists(st.text("a\x00", min_size=1, max_size=26)))
def test_hashes_are_equal_iff_words_are_equal(words):
    hashes = TokenizedTexts.of([" ".join(words).encode()]).hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_merges_overlapping_but_not_adjacent_intervals():
    starts, ends = merge_intervals(np.array([9, 0, 1, 5]), np.array([12, 5, 2, 10]))
    assert (starts.tolist(), ends.tolist()) == ([0, 5], [5, 12])


def test_converts_byte_offsets_to_char_offsets():
    assert byte_to_char_offsets(
        "aé𝄞b".encode(), np.array([0, 1, 3, 7, 8])
    ).tolist() == [0, 1, 2, 3, 4]


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=9), max_size=4))
def test_automaton_accepts_exactly_the_substrings(sequences):
    automaton = SuffixAutomaton(sequences)

    def accepted_strings(state: int, prefix: str) -> set[str]:
        return {prefix}.union(
            *(
                accepted_strings(next_state, prefix + symbol)
                for symbol, next_state in automaton.edges[state].items()
            )
        )

    substrings = {
        seq[start:end]
        for seq in sequences
        for end in range(len(seq) + 1)
        for start in range(end)
    }
    assert accepted_strings(0, "") == substrings | {""}
    assert len(automaton.edges) <= 2 * sum(map(len, sequences)) + 1


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), max_size=40))
def test_hash_sort_and_search_are_exact_when_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    assert stable_argsort(hashes).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    indices = searchsorted_hashes(np.sort(hashes[::2]), hashes)
    assert indices.tolist() == [
        sum(other < value for other in values[::2]) for value in values
    ]
