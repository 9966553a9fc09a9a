"""Weighted source mixing using Sainte-Lague (Webster) apportionment.

Each source's documents are shuffled with a seed and concatenated into one word stream, which repeats for each epoch.
The stream is split into fixed-length blocks. The output is a sequence of one-block slots, called *seats*: the next seat
is allocated to the source with the highest ``target / (2 * allocated seats + 1)``. A source's allocation never shrinks
as the total grows, so splitting the sequence into shards gives integer quotas close to the weights, both per shard and
for every prefix of shards. A seeded permutation then selects the blocks that fill each source's seats.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motelake.llm.arrays import TokenizedTexts
from motelake.llm.batches import ChunkIterator, ColumnData, map_chunks
from motelake.llm.corpus import temp_column_name, text_hash
from motelake.llm.spans import let
from motelake.operators.joins import null_safe_join
from motelake.session import written

ORDER_RANGE_BITS = 12
PIECES_PER_TASK = 250_000
# Caps the number of seats that share a join key in the shard lookup, and therefore land in one task.
LONGEST_RUN = 4096
WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``total_words`` split by ``weights``, reading each source at most ``max_epochs`` times.

    Sources without a weight are not sampled. Use the key ``None`` for the null source.
    """

    weights: Mapping[str | None, float]
    total_words: float
    max_epochs: int = 2
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class CorpusInventory:
    """Materialised document metadata (``row``, ``doc_id``, ``source``, text ``key``, ``size``) and source sizes."""

    rows: DataFrame
    source_sizes: dict[str | None, int]


def build_inventory(docs: DataFrame, max_sources: int = 10_000) -> CorpusInventory:
    """Count the words per document and source, splitting each full text on ASCII whitespace. Null texts count as 0.

    Sources are sorted by code point, nulls last. Each needs a weight, so they are collected to the driver. Raises
    ``ValueError`` if there are more than ``max_sources``.
    """

    def count_words(chunks: ChunkIterator) -> Iterator[ColumnData]:
        for batch, chunk in chunks:
            yield {
                "size": np.diff(TokenizedTexts.of(chunk).bounds),
                **{name: batch[name] for name in key_schema.names},
            }

    texts = docs.select(
        "doc_id", F.col("source").cast("string"), text_hash().alias("key"), "text"
    )
    key_schema = texts.drop("text").schema
    # With a scalar UDF, Spark would buffer the texts on the heap until their counts are returned.
    word_counts = map_chunks(
        texts, count_words, f"{key_schema.toNullable().toDDL()}, size long"
    )
    rows = written(word_counts.withColumn("row", F.monotonically_increasing_id()))
    totals = (
        rows.groupBy("source")
        .sum("size")
        .orderBy(F.asc_nulls_last("source"))
        .limit(max_sources + 1)
        .collect()
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"There are more than {max_sources} sources; group them or raise max_sources."
        )
    return CorpusInventory(rows, dict(totals))


def plan_mix(inventory: CorpusInventory, config: MixConfig) -> DataFrame:
    """Return the inventory rows with ``source_size``, source ``target``, sampled word count ``taken``, and ``pieces``.

    A piece is the part of a document within one block, described by its ``epoch``, ``first_word``, ``words``, ``shard``
    and ``seat``. Each source's contribution is within about one block of its target, and no word is sampled more than
    ``max_epochs`` times. The plan depends on the seed but not on partitioning.

    Each input row is a document, even with a null or duplicate id; rows with the same id and text are interchangeable.
    Documents without words contribute nothing, empty input gives an empty plan, and other columns are not read.
    """
    spark = inventory.rows.sparkSession
    sources = _build_source_allocations(inventory.source_sizes, config)
    allocations = F.broadcast(spark.createDataFrame(sources))
    rows = null_safe_join(
        inventory.rows,
        allocations.select("source", "number", "source_size", "target"),
        ["source"],
    )

    pieces = _split_into_blocks(
        _with_offsets(rows.filter("size > 0"), config.seed), config
    ).join(allocations, "number")
    max_pieces = (
        sum(sources["seats"].to_pylist()) + config.max_epochs * inventory.rows.count()
    )
    quotas = shard_quotas(spark, sources, config.shard_blocks).join(
        allocations, "number"
    )
    sampled = (
        _assign_shards(_assign_seats(pieces), quotas, max_pieces)
        .groupBy("row")
        .agg(
            F.sum("words").alias("taken"),
            F.sort_array(
                F.collect_list(
                    F.struct("epoch", "first_word", "words", "shard", "seat")
                )
            ).alias("pieces"),
        )
    )
    filled_columns = {
        "taken": F.coalesce("taken", F.lit(0)),
        "pieces": F.coalesce("pieces", F.array()),
    }
    return (
        rows.join(sampled.hint("merge"), "row", "left")
        .withColumns(filled_columns)
        .drop("row", "number")
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a mix plan, returning one row per sampled document and ``epoch``, with ``taken`` and ``pieces``.

    A fully sampled document keeps its ``text``. Otherwise ``text`` holds only the sampled words, each with its trailing
    whitespace. Existing columns with the same names as the new ones are replaced. Input rows are deduplicated on id,
    source and text, with an arbitrary duplicate supplying the other columns.
    """
    join_key_col = temp_column_name()
    selection_col = temp_column_name()

    def build_epoch_selection(epoch: Column) -> Column:
        pieces = F.filter("pieces", lambda piece: piece.epoch == epoch)
        word_count = F.aggregate(
            pieces, F.lit(0).cast("long"), lambda total, piece: total + piece.words
        )
        return F.struct(
            epoch.alias("epoch"),
            word_count.alias("taken"),
            pieces.alias("pieces"),
            F.col("size"),
        )

    def build_excerpt(words: Column) -> Column:
        pieces = F.col(selection_col).pieces
        indices = F.transform(
            pieces,
            lambda piece: F.sequence(
                piece.first_word, piece.first_word + piece.words - 1
            ),
        )
        return F.array_join(
            F.transform(F.flatten(indices), lambda index: words[index]), ""
        )

    def build_join_key(text_key: Column) -> Column:
        return F.to_json(
            F.struct(
                "doc_id",
                F.col("source").cast("string").alias("source"),
                text_key.alias("key"),
            )
        )

    epochs = F.explode(
        F.transform(F.array_distinct(F.col("pieces").epoch), build_epoch_selection)
    )
    selections = plan.select(
        build_join_key(F.col("key")).alias(join_key_col), epochs.alias(selection_col)
    )
    is_fully_sampled = F.col(selection_col).taken == F.col(selection_col)["size"]
    all_words = F.regexp_extract_all("text", F.lit(WORD_AND_SPACE), 0)
    text = F.when(is_fully_sampled, F.col("text")).otherwise(
        let(all_words, build_excerpt)
    )
    return (
        docs.withColumn(join_key_col, build_join_key(text_hash()))
        .dropDuplicates([join_key_col])
        .join(selections.hint("merge"), join_key_col)
        .withColumns(
            {
                "text": text,
                **{
                    name: F.col(selection_col)[name]
                    for name in ("epoch", "taken", "pieces")
                },
            }
        )
        .drop(join_key_col, selection_col)
    )


def capped_targets(weights: np.ndarray, caps: np.ndarray, total: float) -> np.ndarray:
    """Split ``total`` by ``weights``, redistributing any excess over ``caps`` until no cap is exceeded."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = is_active & (targets > caps)
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def apportion_seats(
    weights: np.ndarray, limits: np.ndarray, total_seats: int
) -> np.ndarray:
    """Allocate ``total_seats`` by highest quotient, up to each source's limit. Ties go to the lowest index."""
    if total_seats == 0:
        return np.zeros(len(weights), np.int64)
    # Start from a guaranteed lower bound, which leaves about two seats per source to allocate one at a time.
    seats = np.minimum(
        (weights / weights.sum() * max(total_seats - len(weights), 0)).astype(np.int64),
        limits,
    )

    def make_heap_entry(source_idx: int) -> tuple[float, int]:
        return -weights[source_idx] / (2 * seats[source_idx] + 1), source_idx

    heap = sorted(
        make_heap_entry(source_idx)
        for source_idx in np.flatnonzero((weights > 0) & (seats < limits))
    )
    for _ in range(total_seats - seats.sum()):
        _, source_idx = heapq.heappop(heap)
        seats[source_idx] += 1
        if seats[source_idx] < limits[source_idx]:
            heapq.heappush(heap, make_heap_entry(source_idx))
    return seats


def shard_quotas(
    spark: SparkSession, sources: pa.Table, shard_blocks: int
) -> DataFrame:
    """Return the ``quota`` and ``first_seat`` for each ``shard`` and each source ``number`` with seats in it."""
    weights = sources["target"].to_numpy()
    seats = sources["seats"].to_numpy()
    total_seats = int(seats.sum())

    def compute_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            before, after = (
                apportion_seats(weights, seats, min(n * shard_blocks, total_seats))
                for n in (shard, shard + 1)
            )
            source_ids = np.flatnonzero(after > before)
            columns = [
                np.full(len(source_ids), shard),
                source_ids,
                before[source_ids],
                (after - before)[source_ids],
            ]
            yield pa.record_batch(
                columns, names=["shard", "number", "first_seat", "quota"]
            )

    shards = spark.range(math.ceil(total_seats / shard_blocks))
    return shards.mapInArrow(
        compute_quotas, "shard long, number long, first_seat long, quota long"
    )


def _build_source_allocations(
    source_sizes: Mapping[str | None, int], config: MixConfig
) -> pa.Table:
    """Compute each source's target, seat count and seat-to-block mapping.

    ``certain`` counts the blocks of completed epochs, which are always included. The remaining seats are sampled from
    the ``pool`` of next-epoch blocks by the permutation ``(seat * stride + shift) % pool``, which is reversed with the
    stride's modular ``inverse``. Any ``run_seats`` consecutive seats of a source span only a few shards.
    """
    sizes = np.array(list(source_sizes.values()), np.int64)
    weights = np.array(
        [config.weights.get(source, 0.0) for source in source_sizes], float
    )
    if (
        (weights < 0).any()
        or config.total_words < 0
        or min(config.max_epochs, config.block_words) < 1
    ):
        raise ValueError(
            "Weights and the total must not be negative; epochs and block length must be positive."
        )
    caps = config.max_epochs * sizes
    block_words = config.block_words
    targets = capped_targets(weights, caps, config.total_words)
    # Round a capped source's weight up to whole blocks so that its final partial block is included.
    limits = -(-caps // block_words)
    seat_weights = np.where(targets == caps, limits * block_words, targets)
    seats = apportion_seats(
        seat_weights, limits, round(seat_weights.sum() / block_words)
    )
    full_epochs = np.minimum(
        seats * block_words // np.maximum(sizes, 1), config.max_epochs
    )
    full_epoch_blocks = -(-full_epochs * sizes // block_words)
    pool_sizes = np.maximum(
        np.maximum(seats, (full_epochs + 1) * sizes // block_words) - full_epoch_blocks,
        1,
    )
    run_seats = seats * min(config.shard_blocks, LONGEST_RUN) // max(seats.sum(), 1) + 1

    inverses, shifts = [], []
    for source, pool_size in zip(source_sizes, pool_sizes.tolist()):
        rng = random.Random(f"{config.seed}:{source!r}")
        while math.gcd(stride := rng.randint(1, pool_size), pool_size) > 1:
            continue
        inverses.append(pow(stride, -1, pool_size))
        shifts.append(rng.randrange(pool_size))
    int_columns = {
        "source_size": sizes,
        "seats": seats,
        "certain": full_epoch_blocks,
        "pool": pool_sizes,
    }
    int_columns |= {
        "number": range(len(sizes)),
        "inverse": inverses,
        "shift": shifts,
        "run_seats": run_seats,
    }
    columns = {
        name: pa.array(values, pa.int64()) for name, values in int_columns.items()
    }
    return pa.table(
        {"source": pa.array(source_sizes, pa.string()), "target": targets, **columns}
    )


def _with_offsets(rows: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` within its source's stream.

    The cumulative sum is partitioned by ranges of the sort key, so no single task sorts an entire source.
    """
    ordered = rows.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "key"))
    ordered = ordered.withColumn("range", F.shiftright("order", 64 - ORDER_RANGE_BITS))
    ranges = ordered.groupBy("number", "range").agg(F.sum("size").alias("size"))
    source_window = Window.partitionBy("number").orderBy("range")
    starts = ranges.select(
        "number",
        "range",
        (F.sum("size").over(source_window) - F.col("size")).alias("range_start"),
    )
    range_window = Window.partitionBy("number", "range").orderBy(
        "order", "doc_id", "row"
    )
    offset = F.col("range_start") + F.sum("size").over(range_window) - F.col("size")
    return ordered.join(starts.hint("merge"), ["number", "range"]).withColumn(
        "offset", offset
    )


def _split_into_blocks(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Explode each document into one row per epoch and stream ``block`` that it overlaps."""
    block_words = config.block_words
    return (
        rows.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .withColumn("start", F.col("epoch") * F.col("source_size") + F.col("offset"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words}))"
            ),
        )
        .withColumn(
            "first_word", F.expr(f"int(greatest(block * {block_words} - start, 0))")
        )
        .withColumn(
            "words",
            F.expr(
                f"int(least((block + 1) * {block_words} - start, size) - first_word)"
            ),
        )
        .select("row", "number", "block", "epoch", "first_word", "words")
    )


def _assign_seats(pieces: DataFrame) -> DataFrame:
    """Keep the pieces whose block is sampled into the mix, and add that block's ``seat``."""
    pool_idx = F.col("block") - F.col("certain")
    permuted_idx = F.pmod(
        (pool_idx - F.col("shift")).cast("decimal(19,0)") * F.col("inverse"),
        F.col("pool"),
    ).cast("long")
    seat = F.when(pool_idx < 0, F.col("block")).when(
        pool_idx < F.col("pool"), F.col("certain") + permuted_idx
    )
    return pieces.withColumn("seat", seat).filter("seat < seats")


def _assign_shards(pieces: DataFrame, quotas: DataFrame, max_pieces: int) -> DataFrame:
    """Add the ``shard`` whose quota range contains each piece's seat.

    This is a binned range join: seats are binned into runs, so a piece joins only the few quotas overlapping its run.
    """
    runs = F.expr(
        "explode(sequence(first_seat div run_seats, (first_seat + quota - 1) div run_seats))"
    )
    quotas = quotas.select("number", runs.alias("run"), "shard", "first_seat", "quota")
    pieces = pieces.selectExpr(
        "number",
        "seat div run_seats AS run",
        "seat",
        "row",
        "epoch",
        "first_word",
        "words",
    )
    # Pieces compress so well that sizing partitions by shuffle bytes would put millions of rows in one task.
    num_partitions = max(
        math.ceil(max_pieces / PIECES_PER_TASK),
        pieces.sparkSession.sparkContext.defaultParallelism,
    )
    pieces, quotas = (
        df.repartition(num_partitions, "number", "run") for df in (pieces, quotas)
    )
    # Force a sort-merge join: Spark estimates one quota row per shard and would broadcast them at any mix size.
    return pieces.join(quotas.hint("merge"), ["number", "run"]).filter(
        "seat - first_seat BETWEEN 0 AND quota - 1"
    )
