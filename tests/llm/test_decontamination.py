"""Tests for benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motelake.llm.decontamination import BenchmarkIndex, find_leaks, match, remove_leaks
from tests.llm.building import (
    collect_sorted_by_id,
    documents,
    random_words,
    text,
    with_conflicting_columns,
    tokenize,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = random_words(1, 30)
BENCHMARK_ITEMS = {
    2: " ".join(QUESTION),
    10: " ".join(QUESTION[15:]),
    7: "Two words",
    8: None,
    9: "?!",
    None: "nameless item",
}
TEXTS = [
    f"𝄞é {text(2, 40)} <{', '.join(QUESTION[12:27]).title()}> {text(3, 40)}".replace(
        "Ö", "ö"
    ).replace("Ç", "ç"),
    " ".join(QUESTION[:9]),
    " ".join(QUESTION[9:19]),
    "just TWO-words and a nameless item " + text(4, 20),
    text(5, 150_000) + " " + " ".join(QUESTION[:10]),
    "",
    None,
]


def reference_contamination(content, items, max_words=10, max_coverage=1.0):
    words = tokenize(content, WORD_PATTERN)
    leaked_positions = set()
    matched_ids = set()
    for item_id, item in items.items():
        item = tokenize(item, WORD_PATTERN)
        ngram_size = min(max_words, math.ceil(max_coverage * len(item)))
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in ngrams:
                leaked_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        leaked_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def make_benchmark_df(spark, items):
    return documents(spark, list(items.values()), list(items)).withColumnRenamed(
        "doc_id", "item_id"
    )


@settings(deadline=None, max_examples=200)
@given(
    *[st.lists(st.text("abc", max_size=14).map(" ".join), max_size=4)] * 2,
    st.integers(1, 6),
    st.floats(0.1, 1),
)
def test_automaton_finds_all_ngram_occurrences(items, texts, max_words, max_coverage):
    items = {str(i): item for i, item in enumerate(items)}
    index = BenchmarkIndex.of(
        list(items), [item.encode() for item in items.values()], max_words, max_coverage
    )
    matches = match([index], [content.encode() for content in texts])
    for content, n_words, spans, matched_ids in zip(
        texts, matches["n_words"], matches["spans"].to_pylist(), matches["items"]
    ):
        leaked_positions = {
            position
            for span in spans
            for position in range(span["first_word"], span["end_word"])
        }
        assert (
            n_words,
            leaked_positions,
            sorted(matched_ids),
        ) == reference_contamination(content, items, max_words, max_coverage)


def test_finds_all_ngrams_in_long_text_of_only_benchmark_words():
    rng = random.Random(0)
    items = {"long": " ".join(rng.choices("ab", k=60)), "short": "b a a a a b b b"}
    content = " ".join(rng.choices("ab", k=20_000))
    matches = match(
        [
            BenchmarkIndex.of(
                list(items), [item.encode() for item in items.values()], 10, 1
            )
        ],
        [content.encode()],
    )
    leaked_positions = {
        position
        for span in matches["spans"][0].as_py()
        for position in range(span["first_word"], span["end_word"])
    }
    assert leaked_positions == reference_contamination(content, items)[1]


@pytest.mark.parametrize(
    "sharding",
    [
        {},
        {"shard_bytes": 150},
        {"shard_bytes": 150, "shards_per_pass": 1},
        {"shard_bytes": 90, "shards_per_pass": 2},
    ],
    ids=["one automaton", "three in one pass", "three passes", "two in each pass"],
)
def test_find_leaks_matches_brute_force_search(spark, sharding):
    leaks_df = find_leaks(
        documents(spark, TEXTS), make_benchmark_df(spark, BENCHMARK_ITEMS), **sharding
    ).drop("text")
    expected = [
        (n_words, len(leaked_positions), matched_ids)
        for n_words, leaked_positions, matched_ids in (
            reference_contamination(content, BENCHMARK_ITEMS) for content in TEXTS
        )
    ]
    assert [
        (row.n_words, row.n_leaked, row.leaked_items)
        for row in collect_sorted_by_id(leaks_df)
    ] == expected
    assert [n_leaked for _, n_leaked, _ in expected] == [
        15,
        0,
        10,
        4,
        10,
        0,
        0,
    ] and expected[0][2] == ["10", "2"]


def test_shards_in_one_pass_merge_spans_without_a_join(spark):
    docs = documents(spark, [" ".join(QUESTION)])
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    leaks_df = find_leaks(docs, benchmark_df, shard_bytes=60, shards_per_pass=20)
    assert "Join" not in leaks_df._jdf.queryExecution().optimizedPlan().toString()
    assert [
        (span.first_word, span.end_word) for span in leaks_df.first().leaked_spans
    ] == [(0, 30)]


def test_removes_leaked_spans_and_drops_mostly_leaked_documents(spark):
    leaks_df = find_leaks(
        documents(spark, TEXTS), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    cleaned_texts = {row.doc_id: row.text for row in remove_leaks(leaks_df).collect()}
    assert cleaned_texts[0] == f"𝄞é {text(2, 40)} <[…]> {text(3, 40)}"
    assert 2 not in cleaned_texts and (
        cleaned_texts[1],
        cleaned_texts[5],
        cleaned_texts[6],
    ) == (TEXTS[1], "", None)


def test_removing_a_span_does_not_create_a_new_leak(spark):
    interrupted_text = " ".join(
        [text(6, 20), *QUESTION[:6], "two words", *QUESTION[6:12], text(7, 20)]
    )
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    leaks_df = find_leaks(documents(spark, [interrupted_text]), benchmark_df)
    assert leaks_df.first().n_leaked == 2
    assert (
        find_leaks(remove_leaks(leaks_df, mark="\n"), benchmark_df).first().n_leaked
        == 12
    )
    assert find_leaks(remove_leaks(leaks_df), benchmark_df).first().n_leaked == 0


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["two words"] * 3, ids=[1, 1, None]),
        "n_words",
        "leaked_items",
        "found",
    )
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    rows = find_leaks(docs, benchmark_df.union(benchmark_df)).collect()
    assert [(row.n_words, row.leaked_items, row.key) for row in rows] == [
        (2, ["7"], "mine")
    ] * 3


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert find_leaks(documents(spark, ["a b"]), make_benchmark_df(spark, {})).select(
        "n_words", "n_leaked"
    ).first() == (2, 0)
