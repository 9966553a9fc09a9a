"""Near-duplicate detection using LSH banding on HyperMinHash sketches, verified against the full shingle sets.

Documents with identical shingle sets are first collapsed into one *node*. Nodes that match on a band of registers share
a *bucket* and become candidates; with 32 bands of 4, a pair with similarity 0.75 is missed about five times in a
million. Buckets are neither capped nor expanded into all pairs:

1. Each node is compared with one pivot per bucket. This connects nearly every duplicate cluster in linear time.
2. A bucket is resolved once its nodes are in one connected component. In other buckets, a node can gain an edge only if
   enough of its shingles occur in other components, which prunes pages that only share boilerplate.
3. The remaining nodes are compared in tiles of bounded size, which emit only edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.llm import hyperminhash
from motelake.llm.arrays import to_list_array
from motelake.llm.batches import ChunkIterator, ColumnData, to_utf8_bytes, map_chunks
from motelake.llm.corpus import (
    left_join_results,
    prompt_shuffle_cleanup,
    temp_column_name,
    text_hash,
)
from motelake.llm.hyperminhash import (
    REGISTERS_PER_BAND,
    NUM_BANDS,
    REGISTER_BYTES,
    ShingleSets,
)
from motelake.operators.components import with_connected_components
from motelake.operators.joins import sized_lookup
from motelake.session import written

EDGE_SCHEMA = "a long, b long"
# Fixed per-node overhead added to the shingle count, which also bounds the number of very short texts per tile.
NODE_WEIGHT = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose ``shingle_words``-word shingle sets reach a Jaccard ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased. Each side of a tile holds about ``block_shingles``
    shingles, which affects performance but not the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    block_shingles: int = 200_000


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, text ``key`` and ``group`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it is the row's own id.
    Null and blank texts have no shingles, group or edges. A row with a null id is matched like any other but never
    supplies the component id. Duplicate rows are preserved, texts are not truncated, empty input gives empty output,
    and other columns are not read.
    """
    with prompt_shuffle_cleanup(docs.sparkSession):
        sketches = written(_compute_text_sketches(docs, config))
        nodes = written(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("set_key", "n_shingles", "registers")
            .agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id"))
        )
        members = _find_candidate_buckets(nodes)
        candidate_keys = sketches.selectExpr("row AS node", "key").join(
            members, "node", "left_semi"
        )
        texts = (
            docs.select(text_hash().alias("key"), "text")
            .join(sized_lookup(candidate_keys), "key")
            .dropDuplicates(["node"])
        )
        texts = written(
            texts.join(nodes, "node").select("node", "n_shingles", "registers", "text")
        )

        edges = written(_find_pivot_edges(members, texts, config))
        unresolved = _filter_unresolved_members(
            with_connected_components(members.filter("size > 2"), "node", edges),
            texts,
            config,
        )
        labelled = with_connected_components(
            nodes, "node", edges.union(_find_tile_edges(unresolved, texts, config))
        )
        component_ids = labelled.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        groups = written(
            labelled.join(sized_lookup(component_ids), "component").select(
                "set_key", "component", "component_id"
            )
        )

    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(groups, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "key",
        F.col("component").alias("group"),
    )


def keep_one_per_group(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per near-duplicate group, preserving all columns.

    Keeps the row with the smallest id, nulls last, and only one copy if it is duplicated. All null and blank texts stay.
    """
    rows = written(
        find_duplicate_groups(docs, config)
        .filter(F.col("group").isNotNull())
        .select("doc_id", "key", "group")
    )
    row_counts = rows.groupBy("group", "doc_id", "key").count()
    first_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("is_null"), "doc_id", "key", "count")
    )
    groups = row_counts.groupBy("group").agg(
        first_row.alias("winner"), F.sum("count").alias("rows")
    )
    canonical_rows = written(groups.filter("rows > 1"))

    canonical_col = temp_column_name()
    is_canonical_col = temp_column_name()
    lookup = rows.select("key", "group").distinct().join(canonical_rows, "group")
    lookup = lookup.select(
        "key",
        F.col("winner").alias(canonical_col),
        F.expr("key = winner.key").alias(is_canonical_col),
    )
    joined = left_join_results(docs, text_hash(), lookup)
    deduped = joined.filter(
        F.col(is_canonical_col).isNull()
        | F.col(is_canonical_col)
        & F.col("doc_id").eqNullSafe(F.col(canonical_col).doc_id)
    )
    if not canonical_rows.filter("winner.count > 1").isEmpty():
        is_duplicated = F.coalesce(F.col(canonical_col)["count"] > 1, F.lit(False))
        deduped = deduped.filter(~is_duplicated).union(
            deduped.filter(is_duplicated).dropDuplicates([canonical_col])
        )
    return deduped.drop(canonical_col, is_canonical_col)


def _compute_text_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_chunks(chunks: ChunkIterator) -> Iterator[ColumnData]:
        for rows, texts in chunks:
            shingle_sets = ShingleSets.of(texts, config.shingle_words)
            yield {
                "doc_id": rows["doc_id"],
                "key": rows["key"],
                "n_shingles": shingle_sets.sizes,
                "set_key": [
                    xxhash.xxh3_128_digest(shingle_sets[i]) for i in range(len(texts))
                ],
                "registers": [
                    registers.tobytes()
                    for registers in hyperminhash.compute_sketches(shingle_sets)
                ],
            }

    keyed = docs.select(F.col("doc_id").cast("long"), text_hash().alias("key"), "text")
    schema = (
        "doc_id long, key binary, n_shingles long, set_key binary, registers binary"
    )
    return map_chunks(keyed, sketch_chunks, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` in each multi-node LSH ``bucket``, with the bucket's ``size`` and ``pivot``."""
    band_bytes = REGISTERS_PER_BAND * REGISTER_BYTES
    bands = (
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(NUM_BANDS)
    )
    members = nodes.select("node", F.explode(F.array(*bands)).alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("pivot")
    )
    return written(members.join(sized_lookup(buckets.filter("size > 1")), "bucket"))


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between nodes and their bucket pivots. Texts are joined only for pairs that pass the sketch filter."""

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            node_regs, pivot_regs = (
                hyperminhash.decode_registers(to_utf8_bytes(pairs[name]))
                for name in ("registers", "pivot_registers")
            )
            sizes = pairs["n_shingles"].to_numpy(), pairs["pivot_shingles"].to_numpy()
            estimates = hyperminhash.estimate_jaccard(node_regs, pivot_regs, *sizes)
            yield pairs.select(["node", "pivot"]).filter(
                hyperminhash.may_reach_threshold(config.threshold, *estimates)
            )

    def verify_pairs(chunks: ChunkIterator) -> Iterator[ColumnData]:
        for pairs, node_texts in chunks:
            pivot_texts = pairs["pivot_text"].dictionary_encode()
            node_sets = ShingleSets.of(node_texts, config.shingle_words)
            pivot_sets = ShingleSets.of(
                to_utf8_bytes(pivot_texts.dictionary), config.shingle_words
            )
            is_match = [
                hyperminhash.meets_jaccard_threshold(
                    config.threshold, node_sets[i], pivot_sets, pivot_idx
                )[0]
                for i, pivot_idx in enumerate(pivot_texts.indices.to_numpy()[:, None])
            ]
            edges = pairs.select(["node", "pivot"]).filter(
                pa.array(is_match, pa.bool_())
            )
            yield {"a": edges["node"], "b": edges["pivot"]}

    sketches = texts.select("node", "n_shingles", "registers")
    candidates = (
        members.filter("node <> pivot")
        .select("node", "pivot")
        .distinct()
        .join(sketches, "node")
        .join(sketches.toDF("pivot", "pivot_shingles", "pivot_registers"), "pivot")
        .mapInArrow(filter_by_sketch, "node long, pivot long")
    )
    full_texts = texts.select("node", "text")
    return map_chunks(
        candidates.join(full_texts, "node").join(
            full_texts.toDF("pivot", "pivot_text"), "pivot"
        ),
        verify_pairs,
        EDGE_SCHEMA,
    )


def _filter_unresolved_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the bucket members that may still have an edge to another component.

    Such an edge requires at least a ``threshold`` fraction of the node's shingles to occur in other components.
    """

    def compute_shingles(chunks: ChunkIterator) -> Iterator[ColumnData]:
        for rows, node_texts in chunks:
            shingle_sets = ShingleSets.of(node_texts, config.shingle_words)
            hashes = to_list_array(
                shingle_sets.hashes.view(np.int64), shingle_sets.bounds
            )
            yield {
                "node": rows["node"],
                "component": rows["component"],
                "shingles": hashes,
            }

    def filter_multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
        mixed_keys = (
            rows.groupBy(key)
            .agg((F.min("component") != F.max("component")).alias("is_mixed"))
            .filter("is_mixed")
        )
        return rows.join(sized_lookup(mixed_keys.select(key)), key, "left_semi")

    members = written(
        filter_multi_component_keys(members, "bucket").select(
            "bucket", "node", "component"
        )
    )
    candidates = texts.select("node", "text").join(
        members.select("node", "component").distinct(), "node"
    )
    shingle_sets = written(
        map_chunks(
            candidates,
            compute_shingles,
            "node long, component long, shingles array<long>",
        )
    )
    postings = shingle_sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_counts = (
        filter_multi_component_keys(postings, "shingle").groupBy("node", "size").count()
    )
    high_overlap_nodes = shared_counts.filter(
        F.col("count") / F.col("size") >= config.threshold
    )
    return written(members.join(high_overlap_nodes, "node", "left_semi"))


def _find_tile_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find enough edges to produce the same components as an all-pairs comparison within each bucket.

    Buckets with the same largest component (their ``anchor``) are processed together, so a cluster's texts are shuffled
    once rather than once per band. Nodes in the anchor are already connected, so they are compared only with blocks of
    non-anchor nodes.
    """

    def compare_tile(tile_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _link_components(rows, tile_key[1].as_py(), tile_key[2].as_py(), config)

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("n_shingles") + NODE_WEIGHT).otherwise(0))
            / config.block_shingles
        )

    anchors = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("anchor"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    candidates = (
        members.join(written(anchors), "bucket")
        .select("anchor", "node", "component")
        .distinct()
    )
    candidates = written(candidates.join(texts.select("node", "n_shingles"), "node"))

    is_non_anchor = F.col("component") != F.col("anchor")
    conditions = {"outside": is_non_anchor, "inside": ~is_non_anchor}
    block_counts = candidates.groupBy("anchor").agg(
        *(count_blocks(cond).alias(name) for name, cond in conditions.items())
    )
    block = F.expr(
        "if(component <> anchor, pmod(xxhash64(node), outside), outside + pmod(xxhash64(node), inside))"
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.col("outside") + F.when(is_non_anchor, F.col("inside")).otherwise(0) - 1,
    )
    return (
        candidates.join(sized_lookup(block_counts), "anchor")
        .join(texts.drop("n_shingles"), "node")
        .withColumns({"block": block, "other": F.explode(paired_blocks)})
        .withColumns(
            {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
        )
        .groupBy("anchor", "first", "second")
        .applyInArrow(compare_tile, EDGE_SCHEMA)
    )


def _link_components(
    rows: pa.Table, left_block: int, right_block: int, config: SimilarityConfig
) -> pa.Table:
    """Find edges between the nodes of ``left_block`` and ``right_block``, skipping pairs that are already connected."""
    nodes, blocks, components = (
        rows[name].to_numpy().copy() for name in ("node", "block", "component")
    )
    registers = hyperminhash.decode_registers(to_utf8_bytes(rows["registers"]))
    shingle_sets = ShingleSets.of(to_utf8_bytes(rows["text"]), config.shingle_words)
    sizes = shingle_sets.sizes
    is_candidate = blocks == right_block
    edges = []
    for i in np.flatnonzero(blocks == left_block):
        is_candidate[i] = False
        candidates = np.flatnonzero(is_candidate & (components != components[i]))
        candidates = candidates[
            hyperminhash.has_matching_band(registers[i], registers[candidates])
        ]
        estimates = hyperminhash.estimate_jaccard(
            registers[i], registers[candidates], sizes[i], sizes[candidates]
        )
        candidates = candidates[
            hyperminhash.may_reach_threshold(config.threshold, *estimates)
        ]
        candidates = candidates[
            hyperminhash.meets_jaccard_threshold(
                config.threshold, shingle_sets[i], shingle_sets, candidates
            )
        ]
        matched_components, first_indices = np.unique(
            components[candidates], return_index=True
        )
        edges += [
            (nodes[i], neighbour) for neighbour in nodes[candidates[first_indices]]
        ]
        components[np.isin(components, matched_components)] = components[i]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T.copy()
    return pa.table({"a": a, "b": b})
