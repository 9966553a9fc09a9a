"""Count events in a corpus and sum a language model's log probabilities over each text.

An event is a 64-bit key representing a word or a byte in its context. Counts are stored in tables and have no size
limit. For scoring, the most frequent events are sent to every task, so nearly all occurrences and all hot keys are
resolved map-side; only the remaining rare events are joined. The split affects performance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.llm.arrays import group_sums, to_list_array
from motelake.llm.batches import ChunkIterator, ColumnData, map_chunks
from motelake.llm.corpus import text_hash
from motelake.session import written

MAX_COMMON_EVENTS = 1_000_000
MAX_BUFFERED_EVENTS = 1_500_000

# Maps a batch of texts to a flat array of event keys and the offsets delimiting each text's events.
EventExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def count_events(docs: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Compute and materialise the ``count`` of each ``event``, pre-aggregating in each task before the shuffle."""

    def count_partition(chunks: ChunkIterator) -> Iterator[ColumnData]:
        keys, counts = np.empty((2, 0), np.int64)
        for _, texts in chunks:
            keys, counts = _merge_counts(
                keys, counts, *np.unique(extract_events(texts)[0], return_counts=True)
            )
            if len(keys) > MAX_BUFFERED_EVENTS:
                yield {"event": keys, "count": counts}
                keys, counts = np.empty((2, 0), np.int64)
        yield {"event": keys, "count": counts}

    partial_counts = map_chunks(
        docs.select("text"), count_partition, "event long, count long"
    )
    return written(partial_counts.groupBy("event").agg(F.sum("count").alias("count")))


def compute_log_probabilities(
    docs: DataFrame,
    extract_events: EventExtractor,
    known_events: DataFrame,
    score_unseen: Callable[[DataFrame], DataFrame],
    output_col: str,
    common_events: int = MAX_COMMON_EVENTS,
) -> DataFrame:
    """Return a struct ``output_col`` per text ``key``, with its ``log10_probability``, ``events`` and ``known`` counts.

    ``known_events`` holds the ``count`` and ``log10_probability`` of each ``event`` seen in training. ``score_unseen``
    adds ``log10_probability`` to a DataFrame of unseen events. At most ``common_events`` rows (16 bytes each) are sent
    to the tasks.
    """
    common_lookup = (
        _most_frequent_events(known_events, common_events)
        .select("event", "log10_probability")
        .toArrow()
    )
    keys = common_lookup["event"].to_numpy()
    log_probs = np.append(common_lookup["log10_probability"].to_numpy(), 0.0)

    def score_common_events(chunks: ChunkIterator) -> Iterator[ColumnData]:
        index = pd.Index(keys)
        for rows, texts in chunks:
            event_keys, bounds = extract_events(texts)
            lookup_indices = index.get_indexer(event_keys)
            rare_indices = np.flatnonzero(lookup_indices < 0)
            yield {
                "key": rows["key"],
                "events": np.diff(bounds),
                "log10_probability": group_sums(log_probs[lookup_indices], bounds),
                "rare": to_list_array(
                    event_keys[rare_indices], np.searchsorted(rare_indices, bounds)
                ),
            }

    schema = "key binary, events long, log10_probability double, rare array<long>"
    partial_scores = map_chunks(
        docs.select(text_hash().alias("key"), "text"), score_common_events, schema
    )
    partial_scores = written(partial_scores.dropDuplicates(["key"]))
    rare_events = partial_scores.select("key", F.explode("rare").alias("event"))
    rare_lookup = written(
        rare_events.select("event").distinct().join(known_events, "event", "left")
    )
    unseen_scores = score_unseen(
        rare_lookup.where(F.col("count").isNull()).select("event")
    )
    rare_scores = rare_lookup.where(F.col("count").isNotNull()).unionByName(
        unseen_scores, allowMissingColumns=True
    )

    rare_contributions = rare_events.join(rare_scores, "event").selectExpr(
        "key", "log10_probability", "0", "int(count IS NOT NULL)"
    )
    contributions = partial_scores.selectExpr(
        "key", "log10_probability", "events", "events - size(rare) AS known"
    ).union(rare_contributions)
    # Sum as decimals so that the result does not depend on row order.
    total_log_prob = (
        F.sum(F.col("log10_probability").cast("decimal(28,12)"))
        .cast("double")
        .alias("log10_probability")
    )
    totals = F.struct(
        total_log_prob, F.sum("events").alias("events"), F.sum("known").alias("known")
    )
    return contributions.groupBy("key").agg(totals.alias(output_col))


def _most_frequent_events(known_events: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent events, using a histogram to avoid a global sort."""
    count_bucket = F.floor(4 * F.log2("count"))
    min_bucket, cumulative_rows = None, 0
    for bucket, bucket_size in sorted(
        known_events.groupBy(count_bucket).count().collect(), reverse=True
    ):
        cumulative_rows += bucket_size
        if cumulative_rows <= limit:
            min_bucket = bucket
    return known_events.where(count_bucket >= F.lit(min_bucket))


def _merge_counts(*keys_and_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge alternating arrays of sorted keys and their counts, summing the counts of equal keys."""
    keys = np.concatenate(keys_and_counts[0::2])
    counts = np.concatenate(keys_and_counts[1::2])
    sort_order = np.argsort(keys, kind="stable")
    keys = keys[sort_order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[group_starts], np.add.reduceat(counts[sort_order], group_starts)
