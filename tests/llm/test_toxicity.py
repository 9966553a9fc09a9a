"""Tests for the subword toxicity classifier, evaluated on held-out texts."""

from __future__ import annotations

import numpy as np
import pytest

from motelake.llm import toxicity
from motelake.llm.toxicity import SubwordBags
from tests.llm.building import (
    collect_sorted_by_id,
    documents,
    text,
    with_conflicting_columns,
)

# These insults are synthetic test data.
INSULTS = ("grumblewort", "snarfface", "fizzwhack")


def example(seed: int, insult: str | None) -> str:
    return f"{text(seed, 20)} {insult or ''} {text(-seed, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [example(i, INSULTS[i % 3] if i % 4 == 0 else None) for i in range(300)] + [
        None,
        "",
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(302)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (3, 1),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "toxic")
    return toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_classifies_held_out_texts(model):
    clean_scores = model.probabilities(
        [example(i, None).encode() for i in range(1000, 1200)]
    )
    toxic_scores = model.probabilities(
        [example(i, INSULTS[i % 3].upper()).encode() for i in range(1000, 1200)]
    )
    assert clean_scores.max() < 0.5 < toxic_scores.min()


def test_detects_misspellings_not_seen_in_training(model):
    misspellings = ["grumblew0rt", "snarffaces", "fizzzwhack"]
    assert (
        model.probabilities(
            [example(2000, insult).encode() for insult in misspellings]
        ).min()
        > 0.5
    )


def test_backward_pass_is_transpose_of_forward_pass():
    bags = SubwordBags.of([b"abc abd abc", b"", "x é abd".encode()], bucket_bits=12)
    row_weights = np.random.default_rng(0).normal(size=bags.rows.max() + 1)
    text_gradients = np.array([2.0, 5.0, -1.0])
    assert bags.mean(row_weights) @ text_gradients == pytest.approx(
        bags.spread(text_gradients) @ row_weights
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    texts = [
        None,
        "",
        "...",
        text(1, 100_000),
        text(1, 100_000) + " snarfface" * 5000,
        "snarfface",
        "snarfface",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[0, 1, 2, 3, 4, None, None]), "toxicity"
    )
    scored_df = toxicity.score(docs, model)
    scores = [row.toxicity for row in collect_sorted_by_id(scored_df.drop("text"))]
    assert scored_df.columns == docs.columns
    assert (
        0 < scores[0] == scores[1] == scores[2] < 0.5
        and scores[3] < 0.5 < scores[4] <= scores[5] == scores[6] <= 1
    )


def test_predicts_zero_when_training_data_lacks_both_classes(spark):
    empty_df = documents(spark, [])
    untrained_model = toxicity.fit(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert untrained_model.probabilities([b"snarfface", b""]).tolist() == [0, 0]
    assert toxicity.score(empty_df, untrained_model).collect() == []


def test_predicts_class_prior_when_no_subword_is_informative():
    for clean_texts, toxic_texts in (([b"a b"], [b"b a"]), ([b"!"], [b"?"])):
        assert toxicity.train(clean_texts, toxic_texts, 0.2).probabilities(
            [b"a", b""]
        ) == pytest.approx([0.2, 0.2], abs=0.02)
