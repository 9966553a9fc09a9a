"""A word unigram model with additive smoothing, used as a baseline for other language models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.llm import scoring
from motelake.llm.arrays import TokenizedTexts
from motelake.llm.corpus import left_join_results, text_hash

END = 0


@dataclass(frozen=True)
class UnigramModel:
    """Per-token ``counts`` from the training texts, with the total token count and the vocabulary size."""

    counts: DataFrame
    tokens: int
    vocabulary: int


def train(docs: DataFrame) -> UnigramModel:
    """Count the words (with A-Z lower-cased) plus one end token per text. Null texts are treated as empty."""
    counts = scoring.count_events(docs, _tokenise)
    total_tokens, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts, total_tokens or 0, vocab_size)


def score(
    docs: DataFrame,
    model: UnigramModel,
    smoothing: float = 0.1,
    common_events: int = scoring.MAX_COMMON_EVENTS,
) -> DataFrame:
    """Add (or replace) the ``unigram`` struct column. All unseen tokens share one extra vocabulary entry."""
    return left_join_results(
        docs,
        text_hash(),
        text_scores(docs, model, smoothing, common_events),
        are_rare=False,
    )


def text_scores(
    docs: DataFrame,
    model: UnigramModel,
    smoothing: float = 0.1,
    common_events: int = scoring.MAX_COMMON_EVENTS,
) -> DataFrame:
    """Return the struct that :func:`score` adds, with one row per distinct text, identified by ``key``."""

    def log10_probability(count: Column) -> Column:
        return F.log10(
            (count + smoothing) / (model.tokens + smoothing * (model.vocabulary + 1))
        )

    def score_unseen(events: DataFrame) -> DataFrame:
        return events.withColumn("log10_probability", log10_probability(F.lit(0)))

    seen_events = model.counts.withColumn(
        "log10_probability", log10_probability(F.col("count"))
    )
    return scoring.compute_log_probabilities(
        docs, _tokenise, seen_events, score_unseen, "unigram", common_events
    )


def _tokenise(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(texts)
    return np.insert(
        words.hashes().view(np.int64), words.bounds[1:], END
    ), words.bounds + np.arange(len(texts) + 1)
