"""Score texts with a pretrained prediction by partial matching (PPM) model (Cleary and Witten, 1984).

Each byte is coded in the longest context of up to ``order`` bytes in which it occurred during training. Every longer
context seen in training first incurs an escape, whose count is the context's number of distinct successors (Moffat's
method C). After an escape, that context's successors are ruled out and so are excluded from the shorter contexts.
Below the empty context, the model falls back to a uniform distribution over the remaining bytes. Texts have A-Z
lowercased and are padded with begin markers and one end marker; both markers are bytes that never occur in UTF-8.

The context trie is stored as an edge table and a node table. A path is packed into an integer, oldest byte most
significant, with a leading 1 bit that encodes its length. A context's successors are also successors of its suffix,
so exclusions can be precomputed at training time and any byte's probability can be computed with joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.llm import scoring
from motelake.llm.arrays import sizes_to_bounds
from motelake.llm.corpus import left_join_results, text_hash
from motelake.session import written

BEGIN, END = b"\xff", b"\xfe"
ALPHABET_SIZE = 256
MAX_ORDER = 6


@dataclass(frozen=True)
class PpmModel:
    """A trie of all contexts of up to ``order`` bytes.

    ``edges`` holds the ``count`` of each ``path`` (a context and its next byte). ``nodes`` holds, for each ``context``,
    its ``total`` count, its number of distinct ``successors``, and ``excluded``: the count of those successors in the
    context's suffix, which is subtracted from the suffix's total after an escape.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame


def train(docs: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model by counting every byte in all its contexts, without sampling or pruning.

    Null text is treated as empty and contributes only its end marker. Duplicate rows are counted each time. Empty
    input produces a uniform model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
    full_path_counts = scoring.count_events(docs, partial(_paths, order=order))
    suffixes = F.array(
        *(_path_suffix(F.col("event"), F.lit(depth + 1)) for depth in range(order + 1))
    )
    edges = full_path_counts.select(
        F.posexplode(suffixes).alias("depth", "path"), "count"
    )
    edges = written(edges.groupBy("depth", "path").agg(F.sum("count").alias("count")))
    suffix_counts = edges.select(
        F.col("path").alias("suffix"), F.col("count").alias("in_suffix")
    )
    nodes = (
        edges.withColumn("suffix", _path_suffix(F.col("path"), F.col("depth")))
        .join(suffix_counts, "suffix", "left")
        .groupBy(F.shiftright("path", 8).alias("context"))
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("successors"),
            F.sum("in_suffix").alias("excluded"),
        )
    )
    return PpmModel(order, edges, written(nodes))


def score(
    docs: DataFrame, model: PpmModel, common_events: int = scoring.MAX_COMMON_EVENTS
) -> DataFrame:
    """Add or overwrite ``bits_per_byte`` and the ``ppm`` struct.

    The struct holds the text's total ``log10_probability``, its number of ``events`` (bytes plus the end marker), and
    how many were ``known`` in their full context. Null text is scored as empty, on its end marker alone. Identical
    texts get identical scores, duplicate rows are preserved, and empty input produces empty output.
    """
    return left_join_results(
        docs,
        text_hash(),
        score_distinct_texts(docs, model, common_events),
        are_rare=False,
    )


def score_distinct_texts(
    docs: DataFrame, model: PpmModel, common_events: int = scoring.MAX_COMMON_EVENTS
) -> DataFrame:
    """Return the :func:`score` columns per distinct text ``key``, so models can be joined without shuffling text."""
    known_events = (
        model.edges.filter(F.col("depth") == model.order)
        .join(model.nodes, F.shiftright("path", 8) == F.col("context"))
        .selectExpr(
            "path AS event",
            "count",
            "log10(count / (total + successors)) AS log10_probability",
        )
    )
    extract_paths = partial(_paths, order=model.order)
    scores = scoring.compute_log_probabilities(
        docs,
        extract_paths,
        written(known_events),
        partial(price, model),
        "ppm",
        common_events,
    )
    return scores.withColumn(
        "bits_per_byte", F.expr("-ppm.log10_probability * log2(10) / ppm.events")
    )


def price(model: PpmModel, events: DataFrame) -> DataFrame:
    """Compute the ``log10_probability`` of each distinct ``event`` (a full-length path) with escapes and exclusion."""
    backoff_steps = (
        events.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(model.order))))
        .withColumn("path", _path_suffix(F.col("event"), F.col("depth") + 1))
        .join(model.nodes, F.shiftright("path", 8) == F.col("context"), "left")
        .join(model.edges.drop("depth"), "path", "left")
        .groupBy("event")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("depth", "count", "total", "successors", "excluded")
                )
            ).alias("steps")
        )
    )

    def get_longer_context_field(step: Column, field: str) -> Column:
        return F.coalesce(F.get("steps", step.depth + 1)[field], F.lit(0))

    def step_probability(step: Column) -> Column:
        successors = step.successors - get_longer_context_field(step, "successors")
        total = step.total - get_longer_context_field(step, "excluded")
        is_context_used = (get_longer_context_field(step, "count") == 0) & (
            successors > 0
        )
        return F.when(
            is_context_used,
            F.coalesce(step["count"], successors) / (total + successors),
        ).otherwise(1.0)

    root = F.col("steps")[0]
    uniform_fallback = F.when(
        root["count"].isNull(),
        1 / (ALPHABET_SIZE - F.coalesce(root.successors, F.lit(0))),
    ).otherwise(1.0)
    probability = F.aggregate(
        "steps", uniform_fallback, lambda acc, step: acc * step_probability(step)
    )
    return backoff_steps.select(
        "event", F.log10(probability).alias("log10_probability")
    )


def _path_suffix(path: Column, length: Column) -> Column:
    """Return the packed path for the last ``length`` bytes of ``path``."""
    length_bit = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * length)
    return path.bitwiseAND(length_bit - 1).bitwiseOR(length_bit)


def _paths(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-length path of every byte and end marker, and the offsets delimiting each text's paths."""
    data = b"".join(BEGIN * order + text + END for text in texts).lower()
    bounds = sizes_to_bounds([len(text) + 1 for text in texts])
    # Reverse the buffer so that each little-endian integer has the newest byte in the least significant position.
    reversed_windows = np.ndarray(len(data), "<i8", data[::-1] + bytes(8), strides=(1,))
    length_bit = 256 ** (order + 1)
    paths = reversed_windows[::-1] & (length_bit - 1)
    paths |= length_bit
    begin_marker_indices = (bounds[:-1] + order * np.arange(len(texts)))[
        :, None
    ] + np.arange(order)
    return np.delete(paths, begin_marker_indices.ravel()), bounds
