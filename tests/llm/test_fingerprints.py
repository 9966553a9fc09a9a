"""Tests for I-Match fingerprints."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from motelake.llm.fingerprints import (
    build_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.building import (
    collect_sorted_by_id,
    documents,
    random_words,
    text,
    with_conflicting_columns,
)

BASE_WORDS = random_words(0, 400)
TEXTS = [
    "the " + " ".join(BASE_WORDS),
    "THE, " + "; ".join(reversed(BASE_WORDS + BASE_WORDS)).upper(),
    "onceonly " + " ".join(BASE_WORDS),
    "the " + " ".join(BASE_WORDS[:-6]),
    "the " + " ".join(BASE_WORDS[:200] + random_words(1, 200)),
    "the " + text(1, 400),
    "the " + text(1, 400),
    "the",
    "the the",
    "",
    None,
    *(f"the filler{i}" for i in range(20)),
]
IDF_RANGE = {"min_idf": 0.5, "max_idf": 3.0}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS), **IDF_RANGE)


@pytest.fixture(scope="module")
def prints(spark, lexicon):
    return [
        row.fingerprint
        for row in collect_sorted_by_id(
            with_fingerprint(documents(spark, TEXTS), lexicon)
        )
    ]


def test_fingerprints_are_equal_iff_terms_in_idf_range_are_equal(lexicon, prints):
    term_sets = [
        set((content or "").lower().replace(",", "").replace(";", "").split())
        for content in TEXTS
    ]
    doc_freqs = Counter(term for doc_terms in term_sets for term in doc_terms)
    lexicon_terms = {
        term
        for term, doc_freq in doc_freqs.items()
        if 0.5 <= math.log(len(TEXTS) / doc_freq) <= 3.0
    }
    assert (
        lexicon.size == len(lexicon_terms) and not {"the", "onceonly"} & lexicon_terms
    )
    dedup_keys = [
        doc_terms & lexicon_terms or (content or "")
        for doc_terms, content in zip(term_sets, TEXTS)
    ]
    for a, b in combinations(range(len(TEXTS)), 2):
        assert (prints[a] == prints[b]) == (dedup_keys[a] == dedup_keys[b])
    assert (
        prints[0] == prints[1] == prints[2]
        and prints[9] == prints[10]
        and prints[7] != prints[8]
    )


def test_similarity_decreases_as_more_text_changes(spark, prints):
    similarities = [
        fingerprint_similarity(F.lit(prints[0]), F.lit(prints[other]))
        for other in (1, 3, 4, 5)
    ]
    same, trimmed, half_replaced, unrelated = (
        spark.range(1).select(*similarities).first()
    )
    assert same == 1 > trimmed > 0.7 > half_replaced > unrelated >= 0


def test_lexicon_too_large_to_inline_gives_same_fingerprints(spark, lexicon, prints):
    joined_df = with_fingerprint(documents(spark, TEXTS), lexicon, inline_terms=10)
    assert [row.fingerprint for row in collect_sorted_by_id(joined_df)] == prints


def test_fingerprints_long_text_without_truncation_or_python_udfs(spark, lexicon):
    padding = "the " * 200_000
    result_df = with_fingerprint(
        documents(spark, [padding + BASE_WORDS[0], padding + BASE_WORDS[1]]), lexicon
    )
    assert (
        len({row.fingerprint for row in result_df.select("fingerprint").collect()}) == 2
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b", "a b", "c"], ids=[1, 1, None]), "fingerprint", "id"
    )
    result_df = with_fingerprint(docs, build_lexicon(docs, 0, 9))
    first, second, third = collect_sorted_by_id(result_df)
    assert (
        result_df.columns == docs.columns
        and first == second
        and third.fingerprint not in (first.fingerprint, "mine")
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert with_fingerprint(docs, build_lexicon(docs)).collect() == []
