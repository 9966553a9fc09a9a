"""Tests for the PPM and unigram models against reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from motelake.llm import ppm, unigram
from tests.llm.building import (
    collect_sorted_by_id,
    documents,
    text,
    with_conflicting_columns,
    tokenize,
)

TRAINING_TEXTS = [
    text(1, 80),
    text(1, 80),
    text(2, 50).upper(),
    "abracadabra",
    "",
    None,
]
SCORING_TEXTS = [*TRAINING_TEXTS, text(3, 40), "abraXcad\n𝄞\x00", "abra " * 4000 + "z"]


def context_symbol_pairs(content, order):
    data = b"\xff" * order + (content or "").encode().lower() + b"\xfe"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def reference_ppm_scorer(training_texts, order):
    trie = defaultdict(Counter)
    for context, byte in (
        pair
        for content in training_texts
        for pair in context_symbol_pairs(content, order)
    ):
        for backoff in range(order + 1):
            trie[context[backoff:]][byte] += 1

    def probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                symbol: count
                for symbol, count in trie[context[backoff:]].items()
                if symbol not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    return lambda content: sum(
        math.log10(probability(*pair)) for pair in context_symbol_pairs(content, order)
    )


@pytest.fixture(scope="module")
def model(spark):
    return ppm.train(documents(spark, TRAINING_TEXTS))


@pytest.mark.parametrize(
    "common_events",
    [10**6, 40, 0],
    ids=["all in the tasks", "some joined", "all joined"],
)
def test_ppm_scores_match_trie_reference(spark, model, common_events):
    rows = collect_sorted_by_id(
        ppm.score(documents(spark, SCORING_TEXTS), model, common_events)
    )
    assert [row.ppm.log10_probability for row in rows] == pytest.approx(
        list(map(reference_ppm_scorer(TRAINING_TEXTS, 4), SCORING_TEXTS))
    )
    assert [row.ppm.events for row in rows] == [
        len((content or "").encode()) + 1 for content in SCORING_TEXTS
    ]
    assert rows[0].bits_per_byte < rows[6].bits_per_byte < rows[7].bits_per_byte


def test_byte_probabilities_sum_to_one_per_context(spark, model):
    contexts = [
        int.from_bytes(b"\x01" + context) << 8
        for context in (b"abra", b"zzra", b"zzzz", b"\xff" * 4)
    ]
    events_df = (
        spark.range(256)
        .select(F.explode(F.lit(contexts)), "id")
        .selectExpr("col + id AS event")
    )
    totals_df = (
        ppm.price(model, events_df)
        .groupBy(F.shiftright("event", 8))
        .agg(F.sum(F.pow(F.lit(10), "log10_probability")))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1] * 4)


def test_unigram_scores_match_additive_smoothing_formula(spark):
    counts = Counter(
        token for content in TRAINING_TEXTS for token in [*tokenize(content), None]
    )
    unigram_model = unigram.train(documents(spark, TRAINING_TEXTS))
    assert (unigram_model.tokens, unigram_model.vocabulary) == (
        counts.total(),
        len(counts),
    )
    for row in unigram.score(
        documents(spark, SCORING_TEXTS), unigram_model, common_events=20
    ).collect():
        token_counts = [counts[token] for token in [*tokenize(row.text), None]]
        expected = sum(
            math.log10((count + 0.1) / (unigram_model.tokens + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert tuple(row.unigram) == pytest.approx(
            (expected, len(token_counts), sum(map(bool, token_counts)))
        )


def test_untrained_model_scores_eight_bits_per_byte_and_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, ["ab", "ab", None], ids=[1, 1, None]),
        "ppm",
        "event",
        "bits_per_byte",
    )
    untrained_model = ppm.train(docs.limit(0), order=2)
    scored_df = ppm.score(docs, untrained_model)
    assert scored_df.columns == docs.columns
    assert [row.bits_per_byte for row in scored_df.collect()] == pytest.approx([8] * 3)
    assert ppm.score(docs.limit(0), untrained_model).collect() == []
