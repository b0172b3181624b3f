"""Distributed connected components for a graph of duplicate pairs.

Each task contracts its edges into stars, pointing every node at the smallest node reachable within
the partition. Rounds of large-star and small-star operations (Kiveris et al., 2014) then merge the
stars. No step collects a node's adjacency list, so one component may span most of the graph.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.execution import checkpoint_and_clean_shuffles


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each node to the smallest node in its component, given (``node``, ``root``) edges.

    The result has one row per node, excluding the smallest node of each component.
    """
    edges = checkpoint_and_clean_shuffles(
        edges.select("node", "root").where("node != root")
    )
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    stars = _contract_edges(edges.coalesce(num_partitions))
    while not _are_stars_disjoint(stars):
        stars = _contract_edges(
            _compress_paths(stars).repartition(num_partitions, "node")
        )
    return stars


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs in place in ``roots``, which maps each element to the minimum of its set."""
    while (needs_union := roots[left] != roots[right]).any():
        left = roots[left[needs_union]]
        right = roots[right[needs_union]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if endpoints := [np.stack([batch["node"], batch["root"]]) for batch in batches]:
            nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = np.arange(len(nodes))
            union_sets(roots, *node_indices.reshape(2, -1))
            is_leaf = nodes[roots] != nodes
            yield pa.record_batch(
                {"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]}
            )

    return checkpoint_and_clean_shuffles(
        edges.mapInArrow(contract_partition, "node long, root long")
    )


def _compress_paths(stars: DataFrame) -> DataFrame:
    # Checkpoint first: Spark's skew join optimization applies only when it shuffles both sides.
    parents = checkpoint_and_clean_shuffles(
        stars.groupBy("node").agg(F.min("root"))
    ).toDF("root", "parent")
    joined = stars.join(parents, "root", "left")
    return joined.select("node", F.coalesce("parent", "root").alias("root"))


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return whether every node belongs to only one star."""
    endpoints = stars.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.bool_or("is_leaf").alias("leaf")
    )
    return degrees.where("leaf AND links > 1").count() == 0
