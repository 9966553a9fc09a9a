"""Substring deduplication: remove passages that are exact or near duplicates of a passage in an earlier document.

1. Compact windows identify the segments of each text in which all passages share a MinHash signature.
2. Each segment is joined to the segments with the same signature in the first document containing it, its *origin*. A
   passage shared by a million documents therefore produces a million candidates rather than all pairs.
3. The segments of each document pair are merged, extracted from both texts, and verified on their shingle sets.
4. An origin may contain only part of a passage, which masks a match between two later copies. Unmatched passages from
   pairs with a signature that occurs in more than two rows therefore get a second, exact-match pass.
5. Any remaining passages are compared with all earlier documents that share their signature and could be similar
   enough, in :mod:`motelake.llm.crowded_passages`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.llm import spans
from motelake.llm.arrays import expand_groups, merge_intervals, mix64
from motelake.llm.batches import ChunkIterator, ColumnData, map_chunks
from motelake.llm.compact_windows import PassageMatchConfig, Passages
from motelake.llm.corpus import left_join_results, prompt_shuffle_cleanup
from motelake.llm.crowded_passages import (
    DOCUMENT,
    PAIR,
    REPEATS,
    find_additional_repeats,
)
from motelake.session import staged, written

MATCH_FIELDS = (*REPEATS, "is_repeat", "digest")
PAIR_BATCH_SIZE = 64
# Maximum keys per task on the build side of a hash join, which cannot spill to disk.
MAX_HASHED_KEYS = 500_000


def remove_repeated_passages(
    docs: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Add or replace ``repeated_spans``, ``deduplicated_text`` (the text without those spans) and ``repeated_by``.

    Each span has ``start`` and ``end`` offsets in code points, and the ``origin_id`` of a document with a smaller id
    that also contains the passage. Spans with different origins may overlap. The first document containing a passage
    keeps it, and ``repeated_by`` counts the documents that reference it as an origin. Repeats within one document, or
    between rows with the same id, are not removed.

    Null texts, texts shorter than a passage and rows with a null id have no spans and are unchanged. A row with a null
    id is never an origin. Texts are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    version = F.hash("text").cast("long")
    texts = docs.select(
        F.col("doc_id").cast("long"), version.alias("version"), "text"
    ).dropna()
    with prompt_shuffle_cleanup(docs.sparkSession):
        with staged(_extract_segments(texts, config)) as segments:
            shared_segments = _filter_shared_keys(segments, "signature")
        match_results = written(
            _verify_candidates(
                _attach_excerpts(texts, _build_candidate_pairs(shared_segments)), config
            )
        )
        known_repeats = match_results.filter("is_repeat = 1").unionByName(
            _find_residual_repeats(match_results.filter("is_repeat = 0"))
        )
        known_repeats = written(known_repeats.select(*REPEATS))
        repeats = known_repeats.union(
            find_additional_repeats(
                texts,
                shared_segments.filter("doc_id > origin_id AND rows > 2"),
                known_repeats,
                config,
            )
        )
        annotated = left_join_results(
            docs,
            F.array(F.col("doc_id").cast("long"), version),
            _merge_spans_per_document(repeats),
        )

    code_point_spans = spans.to_code_point_offsets(
        F.col("text"), F.col("repeated_spans")
    )
    annotated = annotated.withColumn(
        "repeated_spans", F.coalesce(code_point_spans, F.array())
    )
    deduplicated_text = spans.replace(
        F.col("text"), F.col("repeated_spans"), lambda _: F.lit("")
    )
    return annotated.withColumns(
        {
            "deduplicated_text": deduplicated_text,
            "repeated_by": F.coalesce("repeated_by", F.lit(0)),
        }
    )


def _extract_segments(texts: DataFrame, config: PassageMatchConfig) -> DataFrame:
    """Return one row per ``signature`` and text segment, with the segment's ``start`` and ``length`` in bytes."""

    def generate_segments(chunks: ChunkIterator) -> Iterator[ColumnData]:
        for rows, chunk in chunks:
            passages = Passages.of(chunk, config)
            for band in range(config.bands):
                signature, first, last = passages.signatures(band)
                text_idx, start, end = passages.in_bytes(first, last)
                doc_keys = {name: rows[name].take(text_idx) for name in DOCUMENT}
                yield {
                    "signature": signature,
                    "start": start,
                    "length": end - start,
                    **doc_keys,
                }

    return map_chunks(
        texts,
        generate_segments,
        "signature long, doc_id long, version long, start int, length int",
    )


def _filter_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Materialise rows whose ``key`` is in multiple documents, adding its first ``origin_id`` and ``rows`` count."""
    key_stats = rows.groupBy(key).agg(
        F.min("doc_id").alias("origin_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("rows"),
    )
    key_stats = written(key_stats.filter("origin_id < last_id").drop("last_id"))
    # Most rows have no match, so prefer a hash join to avoid sorting them.
    fits_in_memory = key_stats.count() <= MAX_HASHED_KEYS * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return written(
        rows.join(key_stats.hint("shuffle_hash" if fits_in_memory else "merge"), key)
    )


def _build_candidate_pairs(shared_segments: DataFrame) -> DataFrame:
    """Collect the segments on both sides of each (document, origin) pair that shares a signature."""
    segment = F.expr("struct(start, start + length AS end)")
    origins = shared_segments.filter("doc_id = origin_id").groupBy(
        "signature", F.col("version").alias("origin_version")
    )
    # A pair's signatures are spread across all partitions, so partial aggregation before the shuffle would not help.
    return (
        shared_segments.filter("doc_id > origin_id")
        .join(
            origins.agg(F.collect_list(segment).alias("in_origin")).hint("merge"),
            "signature",
        )
        .repartition(*PAIR)
        .groupBy(*PAIR)
        .agg(
            F.collect_list(segment).alias("own"),
            F.flatten(F.collect_set("in_origin")).alias("theirs"),
            F.expr("max(rows) > 2 AS has_company"),
        )
    )


def _attach_excerpts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Attach the segment bytes for both sides of each candidate pair, in a single scan of the texts."""

    def build_request(
        is_own: bool, doc_id_col: str, version_col: str, segments_col: str
    ) -> Column:
        doc_key = F.col(doc_id_col).alias("doc_id"), F.col(version_col).alias("version")
        return F.struct(
            F.lit(is_own).alias("is_own"),
            *doc_key,
            spans.merged(F.col(segments_col)).alias("stretches"),
        )

    def slice_segments(text_bytes: Column) -> Column:
        return F.transform(
            "stretches",
            lambda segment: F.substr(
                text_bytes, segment.start + 1, segment.end - segment.start
            ),
        )

    sides = F.array(
        build_request(True, *DOCUMENT, "own"),
        build_request(False, "origin_id", "origin_version", "theirs"),
    )
    requests = candidates.select(
        F.struct(*PAIR, "has_company").alias("pair"), F.inline(sides)
    )
    excerpts = spans.let(F.col("text").cast("binary"), slice_segments)
    return (
        texts.join(written(requests), list(DOCUMENT))
        .select(
            "pair",
            "is_own",
            F.col("stretches.start").alias("starts"),
            excerpts.alias("pieces"),
        )
        .repartition("pair")
        .groupBy("pair")
        .agg(
            F.max_by("starts", "is_own").alias("starts"),
            F.max_by("pieces", "is_own").alias("own"),
            F.min_by("pieces", "is_own").alias("theirs"),
        )
        .select("pair.*", "starts", "own", "theirs")
    )


def _verify_candidates(excerpts: DataFrame, config: PassageMatchConfig) -> DataFrame:
    """Return the verified repeats and the unmatched passages, both with ``start`` and ``end`` byte offsets."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), PAIR_BATCH_SIZE):
                yield _compare_pairs(batch.slice(offset, PAIR_BATCH_SIZE), config)

    return excerpts.mapInArrow(
        verify_batches, ", ".join(f"{name} long" for name in MATCH_FIELDS)
    )


def _compare_pairs(pairs: pa.RecordBatch, config: PassageMatchConfig) -> pa.RecordBatch:
    """Compare a batch of documents with their origins and return the ``MATCH_FIELDS`` columns."""

    def parse_excerpts(name: str) -> tuple[np.ndarray, Passages, Passages]:
        """Return each excerpt's pair index, the passages, and a copy salted so tokens match only within a pair."""
        pair_indices, _ = expand_groups(pairs[name].value_lengths().to_numpy())
        unsalted = Passages.of(pairs[name].flatten().to_pylist(), config)
        salt = np.repeat(
            mix64(pair_indices.view(np.uint64)), np.diff(unsalted.words.bounds)
        )
        return pair_indices, unsalted, replace(unsalted, tokens=unsalted.tokens ^ salt)

    pair_indices, passages, salted = parse_excerpts("own")
    match_starts, match_ends = merge_intervals(
        *salted.repeats_of(parse_excerpts("theirs")[2])
    )
    covered_until = np.append(0, match_ends)[
        np.searchsorted(match_starts, passages.starts, "right")
    ]
    has_other_candidates = np.asarray(pairs["has_company"])[
        pair_indices[passages.text_of(passages.starts)]
    ]
    is_residual = (
        covered_until < passages.starts + config.min_words
    ) & has_other_candidates
    residual_starts = passages.starts[is_residual]

    excerpt_idx, start, end = passages.in_bytes(
        np.append(match_starts, residual_starts),
        np.append(match_ends, residual_starts + config.min_words),
    )
    offset = pairs["starts"].flatten().to_numpy()[excerpt_idx]
    is_repeat = np.repeat([1, 0], [len(match_starts), len(residual_starts)])
    digests = np.append(
        np.zeros(len(match_starts), np.int64), passages.digests()[is_residual]
    )
    pair_keys = (pairs[name].take(pair_indices[excerpt_idx]) for name in PAIR)
    return pa.record_batch(
        [*pair_keys, offset + start, offset + end, is_repeat, digests],
        names=MATCH_FIELDS,
    )


def _find_residual_repeats(unmatched: DataFrame) -> DataFrame:
    """Find unmatched passages that exactly match an unmatched passage in an earlier document."""
    shared = _filter_shared_keys(
        unmatched.drop("origin_id", "origin_version"), "digest"
    )
    origins = (
        shared.filter("doc_id = origin_id")
        .groupBy("digest")
        .agg(F.min("version").alias("origin_version"))
    )
    return (
        shared.filter("doc_id > origin_id")
        .join(written(origins), "digest")
        .select(*MATCH_FIELDS)
    )


def _merge_spans_per_document(repeats: DataFrame) -> DataFrame:
    """Return each document's merged ``repeated_spans`` and the number of other documents that repeat it."""
    merged_spans = spans.merged(F.collect_list(F.struct("start", "end")))
    pairs = written(repeats.groupBy(*PAIR).agg(merged_spans.alias("spans")))
    duplicate_rows = pairs.select(
        F.array(*DOCUMENT).alias("key"), F.explode("spans").alias("span"), "origin_id"
    )
    origin_rows = pairs.select(F.array("origin_id", "origin_version").alias("key"))
    span = F.col("span").withField("origin_id", F.col("origin_id"))
    return (
        duplicate_rows.unionByName(origin_rows, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(span)).alias("repeated_spans"),
            F.count_if(span.isNull()).alias("repeated_by"),
        )
    )
