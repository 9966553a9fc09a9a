"""Connected components by iterative graph contraction.

In each iteration, every task finds the components of one bounded partition of the edges and proposes each
component's lowest-hash node as the merge target of its members. Each node is merged into its lowest-hash candidate,
and the edges are relabelled. Even if no two edges in a partition are adjacent, this is the randomised contraction of
Bögeholz, Brand and Todor ("In-database connected component analysis", ICDE 2020), which shrinks any graph by a
constant factor per iteration. Edges are partitioned by both endpoints together, so high-degree nodes cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.operators.joins import sized_lookup
from motelake.session import written

EDGES_PER_TASK = 500_000


def with_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component``, a label that rows share if and only if a path in ``edges`` connects their ``node_col`` values.

    ``edges`` is undirected, with string or numeric columns ``a`` and ``b``. The label is an arbitrary node of
    the component, and an isolated node is its own label.
    """
    merge_maps = []
    while True:
        edges = written(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        num_tasks = math.ceil(edges.count() / edges_per_task)
        if num_tasks > 0:
            partitioned_edges = (
                edges.coalesce(1)
                if num_tasks == 1
                else edges.repartition(num_tasks, "a", "b")
            )
            merge_maps.append(
                sized_lookup(
                    _compute_merge_targets(partitioned_edges, seed=len(merge_maps))
                )
            )
        if num_tasks <= 1:
            break
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", merge_maps[-1]), "b", merge_maps[-1]
        )

    labelled = df.withColumn("component", F.col(node_col))
    if not merge_maps:
        return labelled
    # Later mappings are smaller, so composing them in reverse order joins the full node set only once.
    roots = reduce(
        lambda acc, merge_map: sized_lookup(_relabel_nodes(merge_map, "target", acc)),
        reversed(merge_maps),
    )
    return _relabel_nodes(labelled, "component", roots)


def _compute_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in ``edges`` to the ``target`` node it is merged into."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = list(batches)
        if not partition:
            return
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in partition]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(nodes), dtype=np.int64)
        hashes[node_indices] = np.concatenate(
            [
                batch[column].to_numpy()
                for column in ("hash_a", "hash_b")
                for batch in partition
            ]
        )
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[node_indices], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            [nodes.take(hash_order), nodes.take(hash_order[root])],
            names=["node", "target"],
        )

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
        )
        .mapInArrow(find_local_roots, f"node {node_type}, target {node_type}")
        .groupBy("node")
        .agg(F.expr(f"min_by(target, xxhash64({seed}, target)) AS target"))
    )


def _relabel_nodes(df: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving unmapped nodes unchanged."""
    joined = df.join(
        merge_map.toDF("_from", "_to"), F.col(column) == F.col("_from"), "left"
    )
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")
