"""Tests for language identification by cross parsing, and for sampling its training data."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motelake.llm import language
from motelake.llm.language import BLOCK_BYTES, LanguageModel, Parser
from motelake.llm.sampling import sample_texts_by_label
from tests.llm.building import (
    collect_sorted_by_id,
    documents,
    text,
    with_conflicting_columns,
)

# The first two languages share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "te", "su"),
    "bb": ("ki", "la", "mu", "to", "se"),
    "cc": ("ка", "ло", "ми", "тэ"),
}


def reference_phrase_count(content: bytes, sample: list[bytes]) -> int:
    count = 0
    for block in (
        content[offset : offset + BLOCK_BYTES]
        for offset in range(0, len(content), BLOCK_BYTES)
    ):
        while block:
            length = 1
            while length < len(block) and any(
                block[: length + 1] in sample_text for sample_text in sample
            ):
                length += 1
            block, count = block[length:], count + 1
    return count


@pytest.fixture(scope="module")
def model(spark):
    labels = ["aa"] * 60 + ["bb"] * 8 + ["cc"] * 8
    texts = [text(i, 30, SYLLABLES[label]) for i, label in enumerate(labels)]
    docs = documents(
        spark, [*texts, texts[0], None, "12 34"], lang=[*labels, None, "dd", "ee"]
    )
    return language.fit(with_conflicting_columns(docs), bytes_per_language=6000)


@settings(deadline=None, max_examples=50)
@given(
    sample=st.lists(st.text("abé ", max_size=30), max_size=3),
    texts=st.lists(st.text("abéz ", max_size=40), min_size=1, max_size=3),
)
def test_phrase_counts_match_greedy_reference(sample, texts):
    sample, texts = [sample_text.encode() for sample_text in sample], [
        content.encode() * 9 for content in texts
    ]
    counts = LanguageModel({"only": Parser.of(sample)}).phrases(texts)[:, 0]
    assert counts.tolist() == [
        reference_phrase_count(content, sample) for content in texts
    ]


def test_detects_language_of_held_out_texts(spark, model):
    labels = list(SYLLABLES) * 30
    texts = [
        text(1000 + i, 4, SYLLABLES[label]).upper() for i, label in enumerate(labels)
    ]
    rows = collect_sorted_by_id(
        language.detect_language(documents(spark, texts), model)
    )
    assert (
        list(model.parsers) == list(SYLLABLES)
        and [row.language for row in rows] == labels
    )
    assert all(0.5 < row.language_score <= 1 for row in rows)


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    long_text = f"{text(1, 30_000, SYLLABLES['aa'])} {text(2, 90_000, SYLLABLES['bb'])}"
    docs = documents(
        spark,
        [None, "", "42 — €!", long_text, "kalo", "kalo"],
        ids=[0, 1, 2, 3, None, None],
    )
    rows = collect_sorted_by_id(
        language.detect_language(
            with_conflicting_columns(docs, "language"), model
        ).drop("text")
    )
    assert [row.language for row in rows] == ["und", "und", "und", "bb", "aa", "aa"]
    assert [row.language_score for row in rows[:4]] == [0, 0, 0, 1]


def test_tie_resolves_to_first_language():
    prediction = LanguageModel(
        {"x": Parser.of([b"ab"]), "y": Parser.of([b"ab"])}
    ).classify([b"abba\xff"])
    assert (prediction["language"][0], prediction["language_score"][0]) == ("x", 0.5)


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], lang=[])
    untrained_model = language.fit(empty_df)
    assert language.detect_language(empty_df, untrained_model).collect() == []
    assert (
        language.detect_language(documents(spark, ["kalo"]), untrained_model)
        .first()
        .language
        == "und"
    )


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    texts = [text(i, 10) for i in range(300)] + ["copied"] * 300 + [text(0, 5000)]
    labelled_df = documents(
        spark, texts, label=["many"] * 300 + ["copies"] * 300 + ["giant"]
    )
    sample = sample_texts_by_label(labelled_df, 2000)
    assert {
        label: sum(map(len, label_texts)) for label, label_texts in sample.items()
    } == {"many": 2000, "copies": 6, "giant": 2000}
    assert (
        sample_texts_by_label(labelled_df.repartition(7), 2000)
        == sample
        != sample_texts_by_label(labelled_df, 2000, seed=1)
    )
