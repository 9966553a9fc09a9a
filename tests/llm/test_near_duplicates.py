"""Tests for HyperMinHash and near-duplicate grouping, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from motelake.llm import hyperminhash
from motelake.llm.hyperminhash import ShingleSets
from motelake.llm.near_duplicates import (
    SimilarityConfig,
    find_duplicate_groups,
    keep_one_per_group,
)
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


def shingles(content):
    words = tokenize(content)
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_components(texts):
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def sketch_pairs(pairs):
    shingle_sets = ShingleSets.of(
        [" ".join(words).encode() for pair in pairs for words in pair], 1
    )
    registers = hyperminhash.compute_sketches(shingle_sets)
    return (
        registers[0::2],
        registers[1::2],
        shingle_sets.sizes[0::2],
        shingle_sets.sizes[1::2],
    )


@pytest.mark.parametrize("union", [4, 40, 2000])
def test_pairs_at_threshold_have_unbiased_estimates_and_become_candidates(union):
    word_lists = [[f"{pair}-{i}" for i in range(union)] for pair in range(300)]
    sketches = sketch_pairs([(words, words[: union * 3 // 4]) for words in word_lists])
    estimates, buckets = hyperminhash.estimate_jaccard(*sketches)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert (
        hyperminhash.has_matching_band(*sketches[:2]).all()
        and hyperminhash.may_reach_threshold(0.75, estimates, buckets).all()
    )


def test_expected_collisions_match_observed_collisions_for_disjoint_sets():
    hashes = np.sort(
        np.random.default_rng(0).integers(0, 2**64, (6000, 500), np.uint64)
    )
    registers = hyperminhash.compute_sketches(
        ShingleSets(hashes.ravel(), 500 * np.arange(6001))
    )
    first, second = registers[0::2], registers[1::2]
    observed = ((first == second) & (first < hyperminhash.DENSIFIED_FLAG)).sum()
    assert observed == pytest.approx(
        3000 * hyperminhash.expected_collisions(500, 500), rel=0.25
    )


def test_duplicate_groups_match_brute_force_including_near_threshold(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    rng = random.Random(0)
    base = random_words(1, 120)
    template = random_words(2, 100)
    chain = random_words(3, 400)
    texts = [
        " ".join(replace_words(base, rng.sample(range(120), rng.randint(1, 5)), n))
        for n in range(120)
    ]
    # Pages that share a template hash to the same buckets, but only some pairs overlap enough to be linked.
    texts += [
        " ".join(
            template
            + random_words(10 + n // 2, 2 * (n % 3 > 0))
            + random_words(500 + n, 16)
        )
        for n in range(150)
    ]
    texts += [" ".join(template + random_words(900 + n, 80)) for n in range(30)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        text(4, 8),
        text(4, 7),
        text(5, 103),
        text(5, 78),
        "A  b",
        "a\tB",
        "a b c",
        "É",
        "é",
        " ",
        " ",
        "",
        None,
    ]
    texts += [text(6, 60_000), text(6, 59_000), text(6, 30_000) + " " + text(7, 30_000)]
    rng.shuffle(texts)
    rows = collect_sorted_by_id(
        find_duplicate_groups(
            documents(spark, texts), SimilarityConfig(block_shingles=12_000)
        )
    )
    assert [row.n_shingles for row in rows] == [
        len(shingles(content)) for content in texts
    ]
    assert [row.component_id for row in rows] == brute_force_components(texts)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (5, text(1, 99)),
        (3, text(1, 100)),
        (None, text(1, 100)),
        (7, text(2, 9)),
        (7, text(2, 9)),
    ]
    rows += [
        (7, text(3, 9)),
        (None, text(4, 9)),
        (None, text(4, 9)),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [content for _, content in rows], [doc_id for doc_id, _ in rows]
        ),
        "group",
        "kept",
    )
    deduplicated_df = keep_one_per_group(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [rows[i] for i in (1, 3, 5, 6, 8, 9, 10)]
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=repr
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
