"""Find near-duplicate passages that are missed by comparing each document only with the first one per signature.

1. A signature is *unresolved* if one of its later documents has a span that the known repeats do not cover.
2. A passage can be a duplicate or an origin only if most of its shingles occur in other documents, which excludes
   texts that merely share a line. It is *open* if most occur in earlier documents and some of those are not yet
   removed.
3. Every open span is compared with every distinct span of the same signature, in tiles of bounded size. Spans overlap
   heavily, so they are represented by offsets, and text is extracted only for those that a tile needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from motelake.llm import spans
from motelake.llm.arrays import (
    TokenizedTexts,
    sizes_to_bounds,
    expand_groups,
    merge_intervals,
    mix64,
    searchsorted_hashes,
    stable_argsort,
)
from motelake.llm.batches import ChunkIterator, ColumnData, to_utf8_bytes, map_chunks
from motelake.llm.compact_windows import PassageMatchConfig, Passages
from motelake.operators.joins import sized_lookup
from motelake.session import written

# The version is a hash of the text and distinguishes rows with the same id.
DOCUMENT = ("doc_id", "version")
PAIR = (*DOCUMENT, "origin_id", "origin_version")
REPEATS = (*PAIR, "start", "end")
REGION = (*DOCUMENT, "start")
# Target text size for one side of a tile.
BLOCK_BYTES = 1 << 20
# Most tiles have only a few spans, so they are compared in bundles of about this many bytes.
BUNDLE_BYTES = 1 << 19
STRETCHES_AT_ONCE = 4096
# Limit on the (origin, open span word) pairs held in memory at a time.
CELLS_AT_ONCE = 1 << 17
# Floating-point tolerance, so that rounding does not exclude a passage exactly at the threshold.
SLACK = 1e-9


def find_additional_repeats(
    texts: DataFrame, later: DataFrame, known: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return ``REPEATS`` rows among the signatures' ``later`` occurrences that ``known`` does not already cover."""
    covered = known.groupBy(*DOCUMENT).agg(
        spans.merged(F.collect_list(F.struct("start", "end"))).alias("covered")
    )
    covered = written(covered)
    regions = written(_build_unresolved_regions(texts, later, covered))
    tile_spans = written(
        _assign_tile_blocks(written(_find_candidate_spans(regions, config)))
    )
    return _filter_uncovered_spans(
        _find_tile_repeats(regions, tile_spans, config), covered
    ).select(*REPEATS)


def _filter_uncovered_spans(spans_df: DataFrame, covered: DataFrame) -> DataFrame:
    """Return the spans that are not contained in any of their document's ``covered`` spans."""
    nearest = F.get(
        "covered",
        spans.bisect_last_at_most(
            F.col("covered"), lambda span: span.start <= F.col("start")
        ),
    )
    is_covered = spans.let(
        nearest,
        lambda span: (span.start <= F.col("start")) & (span.end >= F.col("end")),
    )
    return spans_df.join(covered, list(DOCUMENT), "left").filter(
        ~F.coalesce(is_covered, F.lit(False))
    )


def _build_unresolved_regions(
    texts: DataFrame, later: DataFrame, covered: DataFrame
) -> DataFrame:
    """Merge the spans of unresolved signatures into regions with ``start``, binary ``text`` and ``covered`` spans."""

    def to_region(data: Column, bounds: Column) -> Column:
        overlapping = F.filter(
            "covered",
            lambda span: (span.start < bounds.end) & (span.end > bounds.start),
        )
        region_text = F.substr(data, bounds.start + 1, bounds.end - bounds.start)
        return F.struct(
            bounds.start.alias("start"),
            region_text.alias("text"),
            overlapping.alias("covered"),
        )

    later = later.select("signature", *REGION, F.expr("start + length AS end"))
    unresolved = (
        later.join(
            written(
                _filter_uncovered_spans(later, covered).select("signature").distinct()
            ),
            "signature",
        )
        .groupBy(*DOCUMENT)
        .agg(spans.merged(F.collect_list(F.struct("start", "end"))).alias("stretches"))
        .join(covered, list(DOCUMENT), "left")
    )
    regions = spans.let(
        F.col("text").cast("binary"),
        lambda data: F.transform("stretches", lambda x: to_region(data, x)),
    )
    return texts.join(sized_lookup(unresolved), list(DOCUMENT)).select(
        *DOCUMENT, F.inline(regions)
    )


def _find_first_occurrences(
    regions: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return per region the positions of first-seen shingles (``new``) and of those in no other document (``own``)."""

    def aggregate_tokens(chunks: ChunkIterator) -> Iterator[ColumnData]:
        """Yield each distinct token per chunk, with its first position and last document in that chunk."""
        for rows, chunk in chunks:
            passages = Passages.of(chunk, config)
            bounds = passages.words.bounds
            text_idx, position = expand_groups(
                np.maximum(np.diff(bounds) - config.shingle_words + 1, 0)
            )
            tokens = passages.tokens[bounds[text_idx] + position]
            order = stable_argsort(tokens)
            is_first = np.append(True, np.diff(tokens[order]) != 0)
            first, last = order[is_first], order[np.roll(is_first, -1)]
            region_cols = {
                name: rows[name].take(text_idx[first]) for name in (*REGION, "rank")
            }
            last_id = rows["doc_id"].take(text_idx[last])
            yield {
                "token": tokens[first].view(np.int64),
                "place": position[first],
                "last_id": last_id,
                **region_cols,
            }

    # A numeric rank lets Spark use hash aggregation. Taking the minimum of a struct would require two sorts.
    ranked = (
        regions.drop("covered")
        .orderBy(*REGION)
        .withColumn("rank", F.monotonically_increasing_id())
    )
    first_aggs = (
        F.min_by(name, "rank").alias(name) for name in ("version", "start", "place")
    )
    schema = "token long, doc_id long, version long, start int, place int, rank long, last_id long"
    return (
        map_chunks(ranked, aggregate_tokens, schema)
        .repartition("token")
        .groupBy("token")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *first_aggs,
            F.max("last_id").alias("last_id"),
        )
        .groupBy(*REGION)
        .agg(
            F.collect_list("place").alias("new"),
            F.expr("collect_list(if(doc_id = last_id, place, null)) AS own"),
        )
    )


def _find_candidate_spans(regions: DataFrame, config: PassageMatchConfig) -> DataFrame:
    """Return the spans of passages that share enough shingles with other documents, with ``signature`` and ``is_open``.

    A span is identified by its region, its byte ``offset`` and ``length`` within it, and a ``digest`` of those bytes.
    """
    max_missing = (1 - config.threshold) * config.width + SLACK

    def find_shared_passages(
        passages: Passages, unshared: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of passages within the limit on ``unshared`` positions, and all shared positions."""
        text_idx, position = _flatten_list_column(unshared)
        is_missing = np.zeros(len(passages.tokens), bool)
        is_missing[passages.words.bounds[text_idx] + position.to_numpy()] = True
        return passages.starts[
            passages.count(is_missing) <= max_missing
        ], np.flatnonzero(~is_missing)

    def find_open_passages(passages: Passages, rows: pa.RecordBatch) -> np.ndarray:
        """Return the index of the first word of each open passage."""
        starts, seen = find_shared_passages(passages, rows["new"])
        first = seen[np.searchsorted(seen, starts)]
        last = seen[np.searchsorted(seen, starts + config.width) - 1]
        kept_before = sizes_to_bounds(_uncovered_word_mask(passages.words, rows))
        return starts[kept_before[last + config.shingle_words] > kept_before[first]]

    def generate_spans(chunks: ChunkIterator) -> Iterator[ColumnData]:
        for rows, chunk in chunks:
            all_passages = Passages.of(chunk, config)
            starts, _ = find_shared_passages(all_passages, rows["own"])
            run_starts, run_ends = merge_intervals(starts, starts + config.min_words)
            region, byte_starts, byte_ends = all_passages.in_bytes(run_starts, run_ends)
            runs = [
                chunk[i][low:high]
                for i, low, high in zip(region, byte_starts, byte_ends)
            ]
            passages = Passages.of(runs, config)
            open_starts = find_open_passages(all_passages, rows)
            for band in range(config.bands):
                signature, first, last = passages.signatures(band)
                run, start, end = passages.in_bytes(first, last)
                first, last = (
                    np.stack([first, last])
                    - passages.words.bounds[run]
                    + run_starts[run]
                )
                open_low, open_high = np.searchsorted(
                    open_starts, [first, last - config.min_words + 1]
                )
                span_texts = (
                    runs[i][low:high]
                    for i, low, high in zip(run.tolist(), start.tolist(), end.tolist())
                )
                yield {
                    "signature": signature,
                    **{name: rows[name].take(region[run]) for name in REGION},
                    "offset": byte_starts[run] + start,
                    "length": end - start,
                    "digest": np.fromiter(
                        map(xxh3_64_intdigest, span_texts), np.uint64, len(run)
                    ).view(np.int64),
                    "is_open": open_low < open_high,
                }

    annotated = regions.join(
        written(_find_first_occurrences(regions, config)), list(REGION), "left"
    )
    location_schema = "doc_id long, version long, start int, offset int, length int"
    return map_chunks(
        annotated,
        generate_spans,
        f"signature long, {location_schema}, digest long, is_open boolean",
    )


def _flatten_list_column(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning the row index of each element and the elements."""
    return (
        expand_groups(column.value_lengths().fill_null(0).to_numpy())[0],
        column.flatten(),
    )


def _uncovered_word_mask(words: TokenizedTexts, regions: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the words that lie outside their region's ``covered`` spans."""
    text_idx, covered = _flatten_list_column(regions["covered"])
    low = words.offsets[text_idx]
    high = words.offsets[text_idx + 1]
    deltas = np.zeros(len(words.starts) + 1, np.int64)
    for boundary, delta in (("start", 1), ("end", -1)):
        offsets = np.clip(
            covered.field(boundary).to_numpy()
            - regions["start"].to_numpy()[text_idx]
            + low,
            low,
            high,
        )
        np.add.at(deltas, np.searchsorted(words.starts, offsets), delta)
    return np.cumsum(deltas) == 0


def _assign_tile_blocks(candidates: DataFrame) -> DataFrame:
    """Return open spans and distinct earlier spans, with their signature's ``open_blocks`` and ``blocks`` counts."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("length"))) / BLOCK_BYTES)

    is_open = F.col("is_open")
    buckets = candidates.groupBy("signature").agg(
        count_blocks(is_open).alias("open_blocks"),
        count_blocks(F.lit(True)).alias("blocks"),
        F.min("doc_id").alias("first_id"),
        F.max(F.when(is_open, F.col("doc_id"))).alias("last_open_id"),
    )
    members = written(
        candidates.join(written(buckets.filter("first_id < last_open_id")), "signature")
    )
    origins = (
        members.filter("doc_id < last_open_id")
        .groupBy("signature", "digest", "length", "open_blocks", "blocks")
        .agg(F.min(F.struct(*REGION, "offset")).alias("first"))
        .select(
            "signature",
            "open_blocks",
            "blocks",
            "first.*",
            "length",
            F.lit(False).alias("is_open"),
        )
    )
    return origins.union(
        members.filter("is_open AND doc_id > first_id").select(*origins.columns)
    )


def _extract_span_texts(regions: DataFrame, tile_spans: DataFrame) -> DataFrame:
    """Return each span with its own ``start`` and ``text``. Open spans also get a ``kept`` mask, one byte per word."""
    passthrough_cols = ("signature", "open_blocks", "blocks", "is_open")

    def slice_spans(chunks: ChunkIterator) -> Iterator[ColumnData]:
        for rows, chunk in chunks:
            words, (region_idx, flat_spans) = TokenizedTexts.of(
                chunk
            ), _flatten_list_column(rows["sides"])
            kept_mask = _uncovered_word_mask(words, rows).tobytes()
            for pos in range(0, len(flat_spans), STRETCHES_AT_ONCE):
                region, batch = region_idx[
                    pos : pos + STRETCHES_AT_ONCE
                ], flat_spans.slice(pos, STRETCHES_AT_ONCE)
                start, length, is_open = (
                    np.asarray(batch.field(name))
                    for name in ("offset", "length", "is_open")
                )
                first, end = np.searchsorted(
                    words.starts, words.offsets[region] + [start, start + length]
                )
                yield {
                    **{name: batch.field(name) for name in passthrough_cols},
                    **{name: rows[name].take(region) for name in DOCUMENT},
                    "start": rows["start"].to_numpy()[region] + start,
                    "text": [
                        chunk[i][low:high]
                        for i, low, high in zip(region, start, start + length)
                    ],
                    "kept": [
                        kept_mask[low:high]
                        for low, high in zip(first, np.where(is_open, end, first))
                    ],
                }

    by_region = tile_spans.groupBy(*REGION).agg(
        F.collect_set(F.struct("offset", "length", *passthrough_cols)).alias("sides")
    )
    schema = "signature long, open_blocks long, blocks long, is_open boolean, doc_id long, version long, start long"
    return map_chunks(
        regions.join(by_region.hint("merge"), list(REGION)),
        slice_spans,
        f"{schema}, text binary, kept binary",
    )


def _find_tile_repeats(
    regions: DataFrame, tile_spans: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Compare each block of a signature's open spans with each block of its distinct origin spans."""

    def compare_bundle(rows: pa.Table) -> pa.Table:
        repeats = np.array(
            list(_compare_tile(rows, config, rows["tile"].to_numpy())), np.int64
        ).reshape(-1, len(REPEATS))
        return pa.table(list(repeats.T.copy()), names=REPEATS)

    def explode_blocks(count_col: str, is_partitioned: Column) -> Column:
        hash_block = F.array(F.pmod(F.xxhash64(*REGION), F.col(count_col)))
        return F.explode(
            F.when(is_partitioned, hash_block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    tiled_bytes = (
        tile_spans.agg(
            F.expr("sum(length * if(is_open, blocks, open_blocks))")
        ).first()[0]
        or 1
    )
    return (
        _extract_span_texts(regions, tile_spans)
        .withColumn("open_block", explode_blocks("open_blocks", F.col("is_open")))
        .withColumn("block", explode_blocks("blocks", ~F.col("is_open")))
        .select(
            F.xxhash64("signature", "open_block", "block").alias("tile"),
            *REGION,
            "text",
            "kept",
            "is_open",
        )
        .withColumn(
            "bundle", F.pmod("tile", F.lit(math.ceil(tiled_bytes / BUNDLE_BYTES)))
        )
        .groupBy("bundle")
        .applyInArrow(compare_bundle, ", ".join(f"{name} long" for name in REPEATS))
    )


def _compare_tile(
    rows: pa.Table, config: PassageMatchConfig, tile: np.ndarray | int = 0
) -> Iterator[tuple[int, ...]]:
    """Yield ``REPEATS`` rows for a tile's open spans. Origins are tried in order and reported if they cover new words.

    If ``tile`` gives a tile id per row, several tiles are processed in one call, each independently.
    """
    is_open = rows["is_open"].to_numpy()
    keys = np.column_stack([rows[name].to_numpy() for name in REGION])
    if is_open.all() or not is_open.any():
        return
    tiles, tile = np.unique(np.broadcast_to(tile, len(rows)), return_inverse=True)
    # Sort a document's open spans before its origins, so that all preceding origins belong to earlier documents.
    order = np.lexsort([keys[:, 2], keys[:, 1], ~is_open, keys[:, 0], tile])
    query_rows = order[is_open[order]]
    origin_rows = order[~is_open[order]]
    origins_before = np.cumsum(~is_open[order])[is_open[order]]
    query_keys = keys[query_rows]
    origin_keys = keys[origin_rows]
    query_texts, origin_texts = (
        to_utf8_bytes(rows["text"].take(side)) for side in (query_rows, origin_rows)
    )
    queries = Passages.of(query_texts, config, tile[query_rows])
    origins = Passages.of(origin_texts, config, tile[origin_rows])
    origin_sizes = np.minimum.reduceat(
        origins.sizes(), np.searchsorted(origins.starts, origins.words.bounds[:-1])
    )
    min_tile_sizes = np.full(len(tiles), config.width)
    np.minimum.at(min_tile_sizes, tile[origin_rows], origin_sizes)
    # The intersection of two similar sets is at least this fraction of the sum of their sizes.
    min_overlap_ratio = config.threshold / (1 + config.threshold) - SLACK

    def has_enough_overlap(
        overlap: np.ndarray, sizes: np.ndarray, min_other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether each passage shares enough distinct shingles, given the size of the smallest other set."""
        return overlap >= min_overlap_ratio * (
            sizes + np.maximum(min_other_size, overlap)
        )

    index = _InvertedIndex(queries, origins)
    query_sizes = queries.sizes()
    get_origin = cache(origins.only)
    text_idx, _ = expand_groups(np.diff(queries.words.bounds))
    is_seen = index.first_holders() < origins_before[text_idx]
    kept_mask = np.frombuffer(
        b"".join(to_utf8_bytes(rows["kept"].take(query_rows))), bool
    )
    pending_mask = _sliding_window_sums(kept_mask, config.shingle_words) > 0
    pending_mask &= is_seen[: len(pending_mask)]
    # A token may be already seen for one text but new for the adjacent one, so count tokens separately per text.
    seen_counts = _sliding_distinct_counts(
        is_seen, queries.tokens ^ mix64(text_idx.view(np.uint64)), config.width
    )[queries.starts]
    candidate_mask = has_enough_overlap(
        seen_counts,
        query_sizes,
        min_tile_sizes[tile[query_rows]][text_idx[queries.starts]],
    )
    candidate_mask &= (
        _sliding_window_sums(pending_mask, config.width)[queries.starts] > 0
    )
    passage_bounds = np.searchsorted(queries.starts, queries.words.bounds)

    for i in np.flatnonzero(
        np.logical_or.reduceat(candidate_mask, passage_bounds[:-1])
    ):
        query, (doc_id, version, offset) = queries.only(i), query_keys[i]
        words = np.arange(
            queries.words.bounds[i],
            queries.words.bounds[i + 1] - config.shingle_words + 1,
        )
        passages = slice(passage_bounds[i], passage_bounds[i + 1])
        sizes, is_candidate = query_sizes[passages], candidate_mask[passages]
        is_kept = kept_mask[
            queries.words.bounds[i] : queries.words.bounds[i + 1]
        ].copy()
        # Look up only the words of candidate passages. Any other window over them gets infinite size and cannot match.
        positions = np.flatnonzero(_window_coverage_mask(is_candidate, config.width))
        words, is_pending = words[positions], pending_mask[words[positions]]
        sizes = np.where(is_candidate, sizes, np.inf)[
            positions[: len(positions) - config.width + 1]
        ]
        queue = index.holders(words[is_pending], origins_before[i])
        batch_size = max(CELLS_AT_ONCE // len(words), 1)
        while len(queue) and is_pending.any():
            batch = queue[:batch_size]
            queue = queue[batch_size:]
            has_token = index.table(batch, words)
            overlap = _sliding_distinct_counts(
                has_token, queries.tokens[words], config.width
            )
            # An origin can remove only shingles that it contains, within passages that overlap it enough.
            removable = has_token & _window_coverage_mask(
                has_enough_overlap(overlap, sizes, origin_sizes[batch, None]),
                config.width,
            )
            while len(hits := np.flatnonzero(removable[:, is_pending].any(axis=1))):
                origin_idx, removable[hits[0]] = batch[hits[0]], False
                first, end = merge_intervals(*query.repeats_of(get_origin(origin_idx)))
                for first_word, end_word, _, start, stop in zip(
                    first, end, *query.in_bytes(first, end)
                ):
                    if is_kept[first_word:end_word].any():
                        is_kept[first_word:end_word] = False
                        is_pending &= (
                            _sliding_window_sums(is_kept, config.shingle_words)[
                                positions
                            ]
                            > 0
                        )
                        yield doc_id, version, *origin_keys[
                            origin_idx, :2
                        ], offset + start, offset + stop


class _InvertedIndex:
    """Inverted index from the token at each word of ``queries`` to the texts in ``origins`` that contain it.

    Postings are deduplicated per token and text, so a lookup never yields the cross product of two texts' repetitions.
    """

    def __init__(self, queries: Passages, origins: Passages):
        self._texts = len(origins.words.bounds) - 1
        tokens = origins.tokens[origins.order]
        text_ids = expand_groups(np.diff(origins.words.bounds))[0][origins.order]
        is_first = np.append(
            True, (tokens[1:] != tokens[:-1]) | (text_ids[1:] != text_ids[:-1])
        )
        tokens = tokens[is_first]
        self._holders = text_ids[is_first]
        starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        counts = np.diff(starts, append=len(tokens))
        self._keys = np.repeat(starts, counts) * self._texts + self._holders
        nearest = np.minimum(
            searchsorted_hashes(tokens[starts], queries.tokens), len(starts) - 1
        )
        self._from = starts[nearest]
        self._counts = np.where(
            tokens[self._from] == queries.tokens, counts[nearest], 0
        )

    def first_holders(self) -> np.ndarray:
        """Return the first text containing each query word's token, or the number of texts if there is none."""
        return np.where(
            self._counts > 0, self._holders.take(self._from, mode="clip"), self._texts
        )

    def holders(self, words: np.ndarray, before: int) -> np.ndarray:
        """Return the sorted text ids below ``before`` that contain any token of ``words``. All must be indexed."""
        starts, distinct = np.unique(self._from[words], return_index=True)
        token_idx, position = expand_groups(self._counts[words[distinct]])
        return np.flatnonzero(
            np.bincount(self._holders[starts[token_idx] + position])[:before]
        )

    def table(self, texts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of whether each of ``texts`` (rows) contains the token of each of ``words``."""
        keys = self._from[words, None] * self._texts + texts
        return (
            self._keys.take(np.searchsorted(self._keys, keys), mode="clip") == keys
        ).T & (self._counts[words] > 0)


def _sliding_window_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Return the sum of each sliding window of ``width`` along the last axis."""
    totals = np.cumsum(values, axis=-1, dtype=np.int32)
    return (
        totals[..., width - 1 :]
        - (totals - values)[..., : values.shape[-1] - width + 1]
    )


def _sliding_distinct_counts(
    mask: np.ndarray, tokens: np.ndarray, width: int
) -> np.ndarray:
    """Count the distinct tokens selected by ``mask`` per sliding window. Equal tokens must have equal mask values."""
    order = stable_argsort(tokens.view(np.uint64))
    is_duplicate = (tokens[order[1:]] == tokens[order[:-1]]) & (
        order[1:] - order[:-1] < width
    )
    entries, exits = mask.copy(), mask.copy()
    entries[..., order[1:][is_duplicate]] = exits[..., order[:-1][is_duplicate]] = False
    exits_before = exits.cumsum(axis=-1, dtype=np.int32) - exits
    return (
        entries.cumsum(axis=-1, dtype=np.int32)[..., width - 1 :]
        - exits_before[..., : len(tokens) - width + 1]
    )


def _window_coverage_mask(is_start: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions on the last axis covered by windows of ``width`` beginning at ``is_start``."""
    padding = np.zeros((*is_start.shape[:-1], width - 1), bool)
    return (
        _sliding_window_sums(
            np.concatenate([padding, is_start, padding], axis=-1), width
        )
        > 0
    )
