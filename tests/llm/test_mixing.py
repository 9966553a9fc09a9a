"""Tests for apportionment and source mixing."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motelake.llm import mixing
from motelake.llm.mixing import (
    MixConfig,
    apportion_seats,
    capped_targets,
    apply_mix_plan,
    plan_mix,
    build_inventory,
)
from motelake.llm.queries import source_mix
from tests.comparing import get_broadcast_plans, get_executed_plan
from tests.llm.building import (
    collect_sorted_by_id,
    documents,
    text,
    with_conflicting_columns,
    tokenize,
)

SOURCES = (
    ["web"] * 60
    + ["books"] * 20
    + ["Rare"] * 3
    + [None] * 10
    + ["unwanted"] * 5
    + ["blank"] * 2
)
TEXTS = [text(i, 3000 if i == 0 else 5 + i * 7 % 90) for i in range(98)] + [" ", None]
RECIPE = MixConfig(
    {"web": 3, "books": 1.5, "Rare": 5, None: 0.5, "blank": 1},
    5000,
    block_words=16,
    shard_blocks=40,
)


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        documents(spark, TEXTS, source=SOURCES), "taken", "epoch", "pieces"
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(build_inventory(docs), RECIPE).checkpoint()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 50), st.integers(0, 40)), min_size=1, max_size=6)
)
def test_apportionment_matches_sequential_sainte_lague(parties):
    votes, limits = np.array(parties).T
    seats = [0] * len(parties)
    for total_seats in range(1, limits.sum() + 1):
        eligible_parties = [
            party for party in range(len(parties)) if seats[party] < limits[party]
        ]
        seats[
            max(
                eligible_parties,
                key=lambda party: votes[party] / (2 * seats[party] + 1),
            )
        ] += 1
        assert apportion_seats(votes, limits, total_seats).tolist() == seats


def test_capped_targets_redistributes_excess():
    assert capped_targets(
        np.array([5.0, 2, 1, 0]), np.array([10, 50, 900, 900]), 100
    ).tolist() == [10, 50, 40, 0]
    assert capped_targets(np.array([1.0, 1]), np.array([3, 4]), 100).tolist() == [3, 4]


def test_each_source_is_within_one_block_of_its_target(plan):
    rows = collect_sorted_by_id(plan)
    words_by_source = Counter()
    assert [row.size for row in rows] == [len(tokenize(content)) for content in TEXTS]
    for row in rows:
        words_by_source[row.source] += row.taken
        assert row.taken <= 2 * row.size
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(5000) and targets[
        "web"
    ] == pytest.approx(6 * targets[None])
    assert (
        words_by_source["Rare"] == targets["Rare"] == 2 * rows[80].source_size
        and words_by_source["unwanted"] == words_by_source["blank"] == 0
    )
    assert all(
        abs(words_by_source[source] - target) <= 16
        for source, target in targets.items()
    )


def test_shards_have_equal_sized_blocks_and_preserve_source_proportions(plan):
    words_by_block, targets = Counter(), {}
    for row in plan.collect():
        targets[row.source] = row.target
        for piece in row.pieces:
            words_by_block[piece.shard, row.source, piece.seat] += piece.words
    assert {
        source for (_, source, _), n_words in words_by_block.items() if n_words != 16
    } <= {"Rare"}
    for shard in range(len(words_by_block) // 40):
        quotas = Counter(
            source for block_shard, source, _ in words_by_block if block_shard == shard
        )
        assert quotas.total() == 40
        assert all(
            abs(quotas[source] - 40 * target / 5000) < 2
            for source, target in targets.items()
        )


def test_plan_depends_on_seed_but_not_partitioning(docs, plan):
    inventory = build_inventory(docs.repartition(5, "text"))
    assert (
        collect_sorted_by_id(plan_mix(inventory, RECIPE))
        == collect_sorted_by_id(plan)
        != collect_sorted_by_id(plan_mix(inventory, replace(RECIPE, seed=1)))
    )


def test_mixed_texts_match_planned_word_ranges(docs, plan):
    words_by_doc = Counter()
    for row in apply_mix_plan(docs, plan).collect():
        words = TEXTS[row.doc_id].split()
        assert row.text.split() == [
            word
            for piece in row.pieces
            for word in words[piece.first_word :][: piece.words]
        ]
        assert row.text == TEXTS[row.doc_id] or row.taken < len(words)
        words_by_doc[row.doc_id] += len(row.text.split())
    assert words_by_doc == {
        row.doc_id: row.taken for row in plan.collect() if row.taken
    }


def test_treats_duplicate_rows_and_null_ids_as_separate_documents(spark):
    docs = documents(spark, ["a b c"] * 4, ids=[1, 1, None, None], source=["s"] * 4)
    plan = plan_mix(build_inventory(docs), MixConfig({"s": 1}, 100))
    assert [(row.taken, row.target) for row in plan.collect()] == [(6, 24)] * 4
    assert apply_mix_plan(docs, plan).count() == 8


def test_handles_empty_input_and_rejects_too_many_sources(spark, docs):
    empty_df = documents(spark, [], source=[])
    assert (
        apply_mix_plan(empty_df, plan_mix(build_inventory(empty_df), RECIPE)).collect()
        == []
    )
    with pytest.raises(ValueError, match="more than 3 sources"):
        build_inventory(docs, max_sources=3)


def test_plan_does_not_broadcast_per_block_rows(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    broadcast_plans = get_broadcast_plans(source_mix(spark, str(tmp_path)))
    assert broadcast_plans and not [
        subplan for subplan in broadcast_plans if "Generate" in subplan
    ]


def test_plan_broadcasts_only_the_sources_table(docs):
    broadcast_plans = get_broadcast_plans(plan_mix(build_inventory(docs), RECIPE))
    assert broadcast_plans and not [
        subplan
        for subplan in broadcast_plans
        if re.search("range_start|first_seat|FileScan", subplan)
    ]


def test_partition_count_scales_with_mix_size(docs, plan, monkeypatch):
    monkeypatch.setattr(mixing, "PIECES_PER_TASK", 20)
    repartitioned_plan = plan_mix(build_inventory(docs), RECIPE)
    partition_counts = re.findall(
        r"hashpartitioning\(number#\w+, run#\w+, (\d+)\), REPARTITION_BY_NUM",
        get_executed_plan(repartitioned_plan),
    )
    assert (
        partition_counts
        and min(map(int, partition_counts))
        >= sum(len(row.pieces) for row in plan.collect()) / 20
    )
    assert collect_sorted_by_id(repartitioned_plan) == collect_sorted_by_id(plan)


def test_each_seat_is_filled_once_in_its_assigned_shard(spark, docs, plan):
    allocations = mixing._build_source_allocations(
        build_inventory(docs).source_sizes, RECIPE
    )
    expected = {
        (allocations["source"][quota.number].as_py(), seat, quota.shard)
        for quota in mixing.shard_quotas(
            spark, allocations, RECIPE.shard_blocks
        ).collect()
        for seat in range(quota.first_seat, quota.first_seat + quota.quota)
    }
    words_by_seat = Counter()
    for row in plan.collect():
        for piece in row.pieces:
            words_by_seat[row.source, piece.seat, piece.shard] += piece.words
    assert (
        set(words_by_seat) == expected
        and max(words_by_seat.values()) == RECIPE.block_words
    )
