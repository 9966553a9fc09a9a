"""Tests for compact windows and repeated passage removal."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motelake.llm import crowded_passages
from motelake.llm.compact_windows import (
    PassageMatchConfig,
    Passages,
    find_compact_windows,
)
from motelake.llm.passages import remove_repeated_passages
from motelake.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.building import (
    collect_sorted_by_id,
    documents,
    random_words,
    text,
    replace_words,
    with_conflicting_columns,
    tokenize,
)

PASSAGE = random_words(100, 120)


def pad_with_random_text(seed: int, words: list[str]) -> str:
    return f"{text(seed, 30 + seed % 50)} {' '.join(words)} {text(-seed, 40)}"


@settings(deadline=None)
@given(st.lists(st.integers(1, 6), min_size=8, max_size=60), st.integers(1, 8))
def test_compact_windows_match_cartesian_tree_nodes_of_at_least_min_width(
    values, min_width
):
    def cartesian_tree_nodes(left, right):
        if right - left < min_width:
            return []
        min_index = min(range(left, right), key=values.__getitem__)
        return [
            *cartesian_tree_nodes(left, min_index),
            (left, min_index, right),
            *cartesian_tree_nodes(min_index + 1, right),
        ]

    windows = find_compact_windows(
        np.array(values, np.uint64) << np.uint64(32), min_width
    )
    assert list(zip(*windows)) == cartesian_tree_nodes(0, len(values))


@settings(deadline=None)
@given(st.lists(st.text("abcd", max_size=25).map(" ".join), min_size=1, max_size=3))
def test_every_passage_is_covered_by_a_segment_with_the_same_signature(texts):
    config = PassageMatchConfig(min_words=6, shingle_words=2)
    passages = Passages.of([content.encode() for content in texts], config)
    segments = list(zip(*passages.signatures(1)))
    words = " ".join(texts).split()
    for start in passages.starts:
        (expected,), _, _ = Passages.of(
            [" ".join(words[start : start + 6]).encode()], config
        ).signatures(1)
        assert any(
            signature == expected and first <= start and start + 6 <= end
            for signature, first, end in segments
        )


@settings(deadline=None)
@given(
    st.text("abcdefg", min_size=8, max_size=8),
    st.text("abcdefg", min_size=8, max_size=8),
)
def test_repeat_detection_uses_exact_jaccard_similarity(passage_words, origin_words):
    config = PassageMatchConfig(min_words=8, shingle_words=1)
    passage, origin = (
        Passages.of([" ".join(words).encode()], config)
        for words in (passage_words, origin_words)
    )
    is_similar = len(set(passage_words) & set(origin_words)) >= 0.75 * len(
        set(passage_words + origin_words)
    )
    assert len(passage.repeats_of(origin)[0]) == (
        is_similar and sum(word in origin_words for word in passage_words) >= 6
    )


def test_removes_only_exact_and_near_duplicate_passages(spark):
    texts = [
        pad_with_random_text(1, PASSAGE),
        pad_with_random_text(2, PASSAGE),
        pad_with_random_text(3, [word.replace("k", "K") for word in PASSAGE[30:80]]),
        pad_with_random_text(4, replace_words(PASSAGE, [38, 79], "near")),
        pad_with_random_text(5, PASSAGE[:35]),
        pad_with_random_text(6, replace_words(PASSAGE, range(0, 120, 12), "far")),
        f"{text(7, 60)} {text(7, 60)}",
        f"{text(8, 100_000)}\n{' '.join(PASSAGE)}",
        "",
        None,
    ]
    rows = collect_sorted_by_id(remove_repeated_passages(documents(spark, texts)))
    expected = [
        texts[0],
        pad_with_random_text(2, []),
        pad_with_random_text(3, []),
        pad_with_random_text(4, []),
        *texts[4:7],
        f"{text(8, 100_000)}\n",
        "",
        None,
    ]
    assert [
        row.deduplicated_text == expected_text
        for row, expected_text in zip(rows, expected)
    ] == [True] * len(texts)
    (span,) = rows[1].repeated_spans
    assert (texts[1][span.start : span.end], span.origin_id) == (" ".join(PASSAGE), 0)
    assert [row.repeated_by for row in rows] == [4] + [0] * 9


def test_passages_are_unique_across_documents_despite_earlier_partial_quotes(
    spark, configure
):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    rng, texts = random.Random(0), []
    for group in range(1, 41):
        passage, offset = random_words(1000 + group, 50), rng.randrange(12)
        texts += [
            pad_with_random_text(3 * group, passage[offset : offset + 38]),
            *(pad_with_random_text(3 * group + n, passage) for n in (1, 2)),
        ]
    texts += [
        "la " * 3000,
        "la " * 70,
        pad_with_random_text(200, ["to", "and", "fro"] * 40),
        pad_with_random_text(201, ["to", "and", "fro"] * 30),
    ]
    rows = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), PassageMatchConfig(bands=1))
    )

    assert [bool(row.repeated_spans) for row in rows] == [False, False, True] * 40 + [
        False,
        True,
    ] * 2
    doc_id_by_passage = {}
    for row in rows:
        words = tokenize(row.deduplicated_text)
        for start in range(len(words) - 49):
            assert (
                doc_id_by_passage.setdefault(
                    tuple(words[start : start + 50]), row.doc_id
                )
                == row.doc_id
            )


@pytest.mark.parametrize(
    "block_bytes", [crowded_passages.BLOCK_BYTES, 400], ids=["one tile", "many tiles"]
)
def test_detects_near_duplicates_despite_earlier_partial_quotes(
    spark, monkeypatch, block_bytes
):
    def compute_signatures(words):
        passages = Passages.of([" ".join(words).encode()], PassageMatchConfig())
        return {passages.signatures(band)[0][0] for band in range(passages.rule.bands)}

    monkeypatch.setattr(crowded_passages, "BLOCK_BYTES", block_bytes)
    texts, expected = [], {}
    for group in range(1, 101):
        passage = random_words(1000 + group, 50)
        near_duplicate = replace_words(passage, [5 + group % 40], group)
        variants = [passage[:38], passage[6:44], passage[12:], passage, near_duplicate]
        texts += [
            pad_with_random_text(5 * group + n, words)
            for n, words in enumerate(variants)
        ]
        if compute_signatures(passage) & compute_signatures(near_duplicate):
            expected[len(texts) - 1] = pad_with_random_text(5 * group + 4, [])
    rows = collect_sorted_by_id(remove_repeated_passages(documents(spark, texts)))

    assert sum(bool(row.repeated_spans) for row in rows[4::5]) >= 95
    assert {doc_id: rows[doc_id].deduplicated_text for doc_id in expected} == expected
    assert all(
        (row.doc_id % 5, span.origin_id) == (4, row.doc_id - 1)
        for row in rows
        for span in row.repeated_spans
    )


def make_tile(origins: list[str], candidate: str, keep_mask: list[bool]) -> pa.Table:
    """Build a tile of origins followed by an open candidate segment; ``keep_mask`` flags its words not yet removed."""
    segments = [*((origin, b"") for origin in origins), (candidate, bytes(keep_mask))]
    return pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "version": 0,
                "start": 0,
                "text": content.encode(),
                "kept": flags,
                "is_open": bool(flags),
            }
            for doc_id, (content, flags) in enumerate(segments)
        ]
    )


def test_comparing_repetitive_texts_uses_bounded_memory():
    # The repetitive texts are synthetic test data.
    candidate = " ".join(["la"] * 1000)
    tile = make_tile(
        [f"{'la ' * 60}end{i}" for i in range(300)], candidate, [True] * 1000
    )
    tracemalloc.start()
    try:
        matches = list(crowded_passages._compare_tile(tile, PassageMatchConfig()))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches == [(300, 0, 0, 0, 0, len(candidate))]
    assert peak_bytes < 30e6


def test_frequent_shingle_does_not_trigger_comparison_with_every_origin(monkeypatch):
    # The repetitive texts are synthetic test data.
    candidate = f"{text(1, 20)} {' '.join(['la'] * 30)}"
    compared_origins = []
    original_repeats_of = Passages.repeats_of
    monkeypatch.setattr(
        Passages,
        "repeats_of",
        lambda self, origin: compared_origins.append(origin)
        or original_repeats_of(self, origin),
    )
    monkeypatch.setattr(crowded_passages, "CELLS_AT_ONCE", 500)
    tile = make_tile(
        [*(f"{'la ' * 60}end{i}" for i in range(50)), candidate], candidate, [True] * 50
    )
    assert list(crowded_passages._compare_tile(tile, PassageMatchConfig())) == [
        (51, 0, 50, 0, 0, len(candidate.encode()))
    ]
    assert len(compared_origins) == 1


def test_batched_tile_comparison_matches_per_tile_results():
    passage = " ".join(PASSAGE)
    near_duplicate = " ".join(replace_words(PASSAGE, [38, 79], "near"))
    tiles = [
        make_tile([text(1, 60), passage], near_duplicate, [True] * 120),
        make_tile([text(2, 60), text(3, 60), text(4, 60)], passage, [True] * 120),
        make_tile([passage], passage, [False] * 120),
        make_tile([], passage, [True] * 120),
        make_tile([near_duplicate], passage, [False] * 100 + [True] * 20),
    ]
    per_tile_matches = [
        list(crowded_passages._compare_tile(tile, PassageMatchConfig()))
        for tile in tiles
    ]
    assert [len(matches) for matches in per_tile_matches] == [1, 0, 0, 0, 1]
    tile_ids = np.repeat(np.arange(len(tiles)), [len(tile) for tile in tiles])
    assert list(
        crowded_passages._compare_tile(
            pa.concat_tables(tiles), PassageMatchConfig(), tile_ids
        )
    ) == sum(per_tile_matches, [])


def test_overlapping_segments_are_materialised_without_duplicating_text(
    spark, monkeypatch
):
    materialised_dfs = []
    original_written = crowded_passages.written
    monkeypatch.setattr(
        crowded_passages,
        "written",
        lambda df: materialised_dfs.append(original_written(df))
        or materialised_dfs[-1],
    )
    words = random_words(7, 600)
    quotes = [
        pad_with_random_text(start, words[start : start + 38])
        for start in range(1, 560, 12)
    ]
    texts = [
        *quotes,
        " ".join(words),
        " ".join(replace_words(words, range(20, 600, 45), "near")),
    ]
    assert collect_sorted_by_id(remove_repeated_passages(documents(spark, texts)))[
        -1
    ].repeated_spans

    stored_bytes = sum(
        len(row.text)
        for df in materialised_dfs
        if "text" in df.columns
        for row in df.collect()
    )
    assert 0 < stored_bytes <= sum(len(content.encode()) for content in texts)


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), min_size=8, max_size=40), st.integers(1, 8))
def test_sliding_distinct_counts_count_each_flagged_token_once_per_window(
    tokens, width
):
    expected = [
        len({1, 3, 5} & set(tokens[start : start + width]))
        for start in range(len(tokens) - width + 1)
    ]
    assert (
        crowded_passages._sliding_distinct_counts(
            np.array(tokens) % 2 == 1, np.array(tokens), width
        ).tolist()
        == expected
    )


def test_detects_passage_preceded_by_partial_quote_in_same_origin(spark):
    texts = []
    for pair in range(1, 41):
        passage = random_words(1000 + pair, 50)
        texts += [
            f"{pad_with_random_text(3 * pair, passage[6:44])} {pad_with_random_text(3 * pair + 1, passage)}",
            " ".join(passage),
        ]
    rows = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), PassageMatchConfig(bands=1))
    )
    assert [row.deduplicated_text for row in rows[1::2]] == [""] * 40


def test_recall_is_high_for_min_length_passages_with_one_changed_word(spark):
    texts = []
    for pair in range(1, 101):
        passage = random_words(1000 + pair, 50)
        texts += [
            pad_with_random_text(2 * pair, passage),
            pad_with_random_text(
                2 * pair + 1, replace_words(passage, [5 + pair % 40], pair)
            ),
        ]
    rows = collect_sorted_by_id(remove_repeated_passages(documents(spark, texts)))
    assert not any(row.repeated_spans for row in rows[0::2])
    assert sum(bool(row.repeated_spans) for row in rows[1::2]) >= 95


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    duplicate_text = text(1, 60)
    unique_text = text(2, 60)
    docs = documents(
        spark,
        [
            duplicate_text,
            duplicate_text,
            duplicate_text,
            duplicate_text,
            unique_text,
            duplicate_text,
        ],
        ids=[1, 1, 2, 2, 2, None],
    )
    result_df = remove_repeated_passages(
        with_conflicting_columns(docs, "repeated_spans", "version", "origin_id")
    )
    actual = sorted(
        (row.doc_id or 0, row.deduplicated_text, row.version)
        for row in result_df.collect()
    )
    assert actual == [
        (*pair, "mine")
        for pair in (
            (0, duplicate_text),
            (1, duplicate_text),
            (1, duplicate_text),
            (2, ""),
            (2, ""),
            (2, unique_text),
        )
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
