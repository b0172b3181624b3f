"""Near-duplicate embedding detection with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity ``c`` are ``sqrt(2 - 2c)`` apart, which defines epsilon. Vectors
are sorted by their cell in an epsilon-wide grid on the leading principal axes. Two intervals of the
sorted sequence are joined by recursive splitting, and pruned if their bounding boxes are more than
epsilon apart. Projection never increases distances, so pruning cannot lose a match. Spark joins run
the recursion down to block level, and tasks continue it within the candidate blocks.

The result is exact, but pruning depends on the data: vectors spread evenly over many axes fall into
adjacent cells on all of them, in which case the cost is quadratic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.arguments import require_positive
from feedlens.llm.arrays import (
    Texts,
    from_lists,
    lengths_to_offsets,
    offsets_to_run_ids,
    to_lists,
)
from feedlens.llm.components import connected_components, union_sets
from feedlens.llm.execution import checkpoint_and_clean_shuffles, use_small_batches

_FAN_OUT = 16
_LEAF_SIZE = 256
_BAND_BYTES = 16 << 20
# Exceeds the rounding error of a coordinate, even in single precision.
_FLOAT_TOLERANCE = 1e-6


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    axes: int = 24,
    block_size: int = 4096,
) -> DataFrame:
    """Match all pairs of rows whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that
    id). The number of grid ``axes`` and the ``block_size`` used to shuffle vectors do not affect
    the result.

    Identical vectors, including duplicate rows, are deduplicated before the join and match each
    other. A row has no matches if its id is null, or its vector is null, empty or zero or has a
    null or non-finite component. Vectors of different dimensions never match.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above 0 and at most 1, not {min_cosine}")
    require_positive(axes=axes, block_size=block_size)
    use_small_batches(embeddings.sparkSession)
    vec_id = F.col("vec_id").cast("long")
    unit_vector = _normalize_embedding(
        F.when(vec_id.isNotNull(), F.col("embedding").cast("array<double>"))
    )
    normalized = checkpoint_and_clean_shuffles(
        embeddings.select(vec_id, unit_vector.alias("unit"))
    )
    normalized = normalized.withColumn("digest", F.unhex(F.sha2("unit", 256)))
    deduplicated = checkpoint_and_clean_shuffles(
        normalized.where("length(unit) > 0")
        .groupBy("digest", "unit")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    edge_dfs = [deduplicated.selectExpr("node", "node AS root", "0L AS links").limit(0)]
    for (n_bytes,) in deduplicated.select(F.length("unit")).distinct().collect():
        vectors = deduplicated.where(F.length("unit") == n_bytes).select(
            "node", "copies", "unit"
        )
        grid = _Grid(
            _compute_principal_axes(vectors, n_bytes // 8)[:, :axes], min_cosine
        )
        edge_dfs.append(_find_similarity_edges(vectors, grid, block_size))
    edges = checkpoint_and_clean_shuffles(reduce(DataFrame.union, edge_dfs))

    results_by_digest = (
        deduplicated.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "digest", "copies - 1 + coalesce(links, 0) AS links", "root", "node"
        )
    )
    component_id = F.coalesce("root", "node", "vec_id")
    return normalized.join(results_by_digest, "digest", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _Grid:
    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine) + _FLOAT_TOLERANCE

    def coordinates(self, vector_col: str) -> Column:
        @F.arrow_udf("array<double>")
        def project(unit_vectors: pa.Array) -> pa.Array:
            points = _to_matrix(unit_vectors) @ self.axes
            return to_lists(
                points.ravel(), np.arange(len(points) + 1) * points.shape[1]
            )

        return project(vector_col)

    def box(self, low_col: str, high_col: str) -> list[Column]:
        """Return aggregate expressions for the bounding box of the given corner columns."""
        axis_indices = range(self.axes.shape[1])
        return [
            F.expr(
                f"array({', '.join(f'min({low_col}[{axis}])' for axis in axis_indices)}) AS low"
            ),
            F.expr(
                f"array({', '.join(f'max({high_col}[{axis}])' for axis in axis_indices)}) AS high"
            ),
        ]


def _to_matrix(unit_vectors: pa.Array) -> np.ndarray:
    return Texts.of(unit_vectors).data.view(np.float64).reshape(len(unit_vectors), -1)


def _normalize_embedding(embedding: Column) -> Column:
    """L2-normalize a vector and pack it as float64 bytes; invalid vectors give empty bytes."""

    @F.arrow_udf("binary")
    def normalize(vectors: pa.Array) -> pa.Array:
        values, offsets = from_lists(vectors)
        row_ids = offsets_to_run_ids(offsets)
        max_abs = np.zeros(len(vectors))
        np.maximum.at(
            max_abs, row_ids, np.where(np.isfinite(values), np.abs(values), np.inf)
        )
        is_valid = (max_abs > 0) & (max_abs < np.inf)
        values = values[is_valid[row_ids]]
        row_ids = row_ids[is_valid[row_ids]]
        values = values / max_abs[row_ids]
        values /= np.sqrt(np.bincount(row_ids, values**2))[row_ids]
        return Texts(
            values.view(np.uint8), 8 * lengths_to_offsets(np.diff(offsets) * is_valid)
        ).to_arrow()

    return normalize(embedding)


def _compute_principal_axes(vectors: DataFrame, n_dims: int) -> np.ndarray:
    """Return the covariance matrix's eigenvectors as columns, in descending order of variance."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_to_matrix(batch["unit"]), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        nonzero_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": nonzero_indices, "moment": moments.ravel()[nonzero_indices]}
        )

    partial_sums = vectors.select("unit").mapInArrow(
        compute_moments, "cell long, moment double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["moment"].to_numpy()
    moments /= moments[-1, -1]
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1]


def _find_similarity_edges(
    vectors: DataFrame, grid: _Grid, block_size: int
) -> DataFrame:
    """Return each matched ``node`` with its ``links`` count and union-find ``root`` per band pair.

    A band is a range of consecutive blocks. A block is shuffled once per band that contains a
    candidate block for it, rather than once per candidate block.
    """
    blocks, n_blocks = _build_sorted_blocks(vectors, grid, block_size)
    max_band_size = _BAND_BYTES // (8 * len(grid.axes) * block_size)
    # This many bands gives two band pairs per core.
    min_bands = 2 * math.sqrt(vectors.sparkSession.sparkContext.defaultParallelism)
    band_size = max(1, min(max_band_size, math.ceil(n_blocks / min_bands)))
    block_assignments = checkpoint_and_clean_shuffles(
        _find_candidate_block_pairs(
            blocks.select("block", "low", "high"), n_blocks, grid
        )
        .selectExpr(
            f"left DIV {band_size} AS left_band",
            f"right DIV {band_size} AS right_band",
            "explode(array(left, right)) AS block",
        )
        .distinct()
    )
    return (
        block_assignments.join(blocks.select("block", "members").hint("merge"), "block")
        .withColumn("is_left", F.expr(f"block DIV {band_size} = left_band"))
        .groupBy("left_band", "right_band")
        .applyInArrow(
            lambda group: _join_bands(group, grid), "node long, root long, links long"
        )
    )


def _build_sorted_blocks(
    vectors: DataFrame, grid: _Grid, block_size: int
) -> tuple[DataFrame, int]:
    """Return numbered blocks of vectors in grid order with bounding boxes, and the block count."""
    projected = vectors.withColumn("point", grid.coordinates("unit"))
    cells = F.transform("point", lambda coordinate: F.floor(coordinate / grid.epsilon))
    sorted_vectors = checkpoint_and_clean_shuffles(
        projected.orderBy(cells, "node").withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_vectors.groupBy("part").agg(F.min("serial"), F.count("*")).collect()
    )
    rank_offsets = np.zeros(partition_stats[-1][0] + 1, np.int64)
    total_rows = 0
    for partition_id, min_serial, n_rows in partition_stats:
        rank_offsets[partition_id], total_rows = (
            total_rows - min_serial,
            total_rows + n_rows,
        )
    ranked = sorted_vectors.withColumn(
        "rank", F.col("serial") + F.get(F.lit(rank_offsets), F.col("part"))
    )
    members = F.sort_array(F.collect_list(F.struct("rank", "node", "copies", "unit")))
    blocks = ranked.groupBy(F.expr(f"rank DIV {block_size}").alias("block")).agg(
        members.alias("members"), *grid.box("point", "point")
    )
    return checkpoint_and_clean_shuffles(blocks), math.ceil(total_rows / block_size)


def _find_candidate_block_pairs(
    boxes: DataFrame, n_blocks: int, grid: _Grid
) -> DataFrame:
    """Return block pairs with ``left <= right`` whose bounding boxes are within epsilon.

    Pruning is recursive: blocks are compared only if their parent intervals are within epsilon.
    """
    if n_blocks == 1:
        return boxes.selectExpr("block AS left", "block AS right")
    boxes = checkpoint_and_clean_shuffles(
        boxes.withColumn("interval", F.expr(f"block DIV {_FAN_OUT}"))
    )
    parent_boxes = boxes.groupBy(F.col("interval").alias("block")).agg(
        *grid.box("low", "high")
    )
    pairs = _find_candidate_block_pairs(
        parent_boxes, math.ceil(n_blocks / _FAN_OUT), grid
    )
    pairs = pairs.toDF("left_interval", "right_interval")
    for side in ("left", "right"):
        child_boxes = boxes.toDF(
            side, f"{side}_low", f"{side}_high", f"{side}_interval"
        )
        pairs = pairs.join(child_boxes, f"{side}_interval")
    squared_distance = " + ".join(
        f"pow(greatest(left_low[{i}] - right_high[{i}], right_low[{i}] - left_high[{i}], 0), 2)"
        for i in range(grid.axes.shape[1])
    )
    candidates = pairs.where("left <= right").where(
        F.expr(squared_distance) <= grid.epsilon**2
    )
    return candidates.select("left", "right")


def _join_bands(blocks: pa.Table, grid: _Grid) -> pa.Table:
    """Similarity-join the left and right bands, or self-join if all blocks are in the left band."""
    blocks = blocks.sort_by("block")
    member_lists = blocks["members"].combine_chunks()
    members = member_lists.flatten()
    nodes, copy_counts = (members.field(name).to_numpy() for name in ("node", "copies"))
    left = slice(
        0,
        int(
            member_lists.value_lengths().to_numpy()[blocks["is_left"].to_numpy()].sum()
        ),
    )
    right = left if left.stop == len(nodes) else slice(left.stop, len(nodes))
    roots = np.arange(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for i, j in _find_similar_pairs(
        _to_matrix(members.field("unit")), left, right, grid
    ):
        np.add.at(match_counts, i, copy_counts[j])
        np.add.at(match_counts, j, copy_counts[i])
        union_sets(roots, i, j)
    return pa.table(
        {"node": nodes, "root": nodes[roots], "links": match_counts}
    ).filter(match_counts > 0)


def _find_similar_pairs(
    unit_vectors: np.ndarray, left: slice, right: slice, grid: _Grid
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of matching vectors, each pair once with the lower index first.

    Assuming that two vectors' residuals outside the grid's axes point the same way gives a cheap
    upper bound on their cosine similarity. Full vectors are compared only where that bound meets
    the threshold.
    """
    points = unit_vectors @ grid.axes
    residual_norms = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
    reduced_vectors = np.column_stack([points, residual_norms]).astype(np.float32)
    threshold = grid.min_cosine - _FLOAT_TOLERANCE * reduced_vectors.shape[1]
    for left_leaf, right_leaf in find_candidate_intervals(
        points, left, right, grid.epsilon
    ):
        is_candidate = (
            reduced_vectors[left_leaf] @ reduced_vectors[right_leaf].T >= threshold
        )
        if is_candidate.any():
            rows = left_leaf.start + np.flatnonzero(is_candidate.any(axis=1))
            columns = right_leaf.start + np.flatnonzero(is_candidate.any(axis=0))
            is_match = unit_vectors[rows] @ unit_vectors[columns].T >= grid.min_cosine
            i, j = np.nonzero(is_match & (rows[:, None] < columns))
            yield rows[i], columns[j]


def find_candidate_intervals(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of leaf intervals whose bounding boxes are within ``epsilon``.

    Together they pair each point in ``left`` with every later point in ``right`` within that distance.
    """

    @cache
    def get_bounds(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        return points[start:stop].min(axis=0), points[start:stop].max(axis=0)

    def search(a: slice, b: slice) -> Iterator[tuple[slice, slice]]:
        (a_low, a_high), (b_low, b_high) = get_bounds(a.start, a.stop), get_bounds(
            b.start, b.stop
        )
        gaps = np.maximum(np.maximum(a_low - b_high, b_low - a_high), 0)
        if a.start >= b.stop or gaps @ gaps > epsilon**2:
            return
        if max(a.stop - a.start, b.stop - b.start) <= _LEAF_SIZE:
            yield a, b
            return
        for subintervals in product(_split_interval(a), _split_interval(b)):
            yield from search(*subintervals)

    return search(left, right)


def _split_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_SIZE:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
