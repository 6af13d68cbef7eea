"""Near-duplicate embedding detection using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t lie within ε = sqrt(2 - 2t) of each other, as do
their projections onto any orthonormal axes. Vectors are sorted by grid cell, of width ε, on the
leading principal axes. Ranges of that order are then joined recursively, and a pair of ranges is
pruned if their bounding boxes are more than ε apart. The upper levels of the recursion are joins
on small bounding box tables; the lower levels run within a task for each candidate block pair.

The result is exact. Pruning depends on how much variance the leading axes explain: for vectors
spread evenly over many dimensions, few pairs are pruned and the cost is quadratic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, floor, transform

from spendlens.llm.components import connected_components, union_components
from spendlens.llm.sampling import hash_uniform
from spendlens.operators.ranking import number_rows_by_range
from spendlens.storage.lookup import join_lookup
from spendlens.storage.scratch import materialize, scratch_scope

GRID_AXES = 16
LEAF_VECTORS = 512

# Maximum vector components per block, so task memory does not grow with the embedding dimension.
BLOCK_COMPONENTS = 2**22

_AXIS_INDICES = range(GRID_AXES)

# Number of subranges a range is split into at each upper level of the recursion.
_FAN_OUT = 16

# Tolerance added to ε, so rounding in the projection cannot prune a pair right at the threshold.
_EPSILON = 1e-6

_VALID_VECTOR_FILTER = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> nvl(abs(x) < double('inf'), false))"""


@dataclass(frozen=True)
class Grid:
    """Projection ``axes`` (orthonormal or zero columns) and the cosine similarity threshold."""

    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        """Upper bound on the Euclidean distance between linked unit vectors."""
        return math.sqrt(2 - 2 * self.threshold) + _EPSILON

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the axes. Distances never increase, regardless of dimension."""
        common_dim = min(unit_vectors.shape[1], len(self.axes))
        return unit_vectors[:, :common_dim] @ self.axes[:common_dim]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    block_size: int = 2**16,
    sample_size: int = 4096,
) -> DataFrame:
    """Link all rows whose ``embedding`` cosine similarity, in float64, is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest id in the connected component) and ``kept`` for every row. Each task holds two
    blocks of at most ``block_size`` distinct vectors. The axes are estimated from ``sample_size``
    distinct vectors. Both parameters affect only performance.

    Vectors that are null, empty, zero, or have a null or non-finite element are never linked.
    Neither are rows with a null id, which are kept with a null ``component_id``. Vectors of
    different dimensions never link. Duplicate rows link to each other. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold must be from -1 to 1")
    fingerprint = "unhex(format_string('%016x%016x', xxhash64(embedding), xxhash64(1, embedding)))"
    rows = vectors.selectExpr(
        "vec_id",
        "embedding",
        f"if({_VALID_VECTOR_FILTER}, {fingerprint}, NULL) AS fingerprint",
    )
    with scratch_scope(vectors.sparkSession) as keep:
        points = materialize(
            rows.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(
                expr("bigint(min(vec_id)) AS node"),
                expr("count(*) AS line_count"),
                expr("first(embedding) AS embedding"),
            )
        )
        grid = Grid(_compute_principal_axes(points, sample_size), threshold)
        links = materialize(_join_blocks(assign_blocks(points, grid, block_size), grid))
        duplicates = materialize(
            points.join(
                links.groupBy("node").agg(expr("sum(links) AS links")), "node", "left"
            )
            .join(connected_components(links), "node", "left")
            .selectExpr(
                "fingerprint",
                "line_count",
                "line_count - 1 + nvl(links, 0) AS links",
                "nvl(component_id, node) AS root",
            )
            .filter("links > 0")
        )
        return keep(
            join_lookup(
                rows, duplicates, ["fingerprint"], duplicates, "left"
            ).selectExpr(
                "vec_id",
                "nvl(links, 0) AS n_links",
                "nvl(root, vec_id) AS component_id",
                "nvl(root = vec_id, true) AS kept",
            )
        )


def assign_blocks(points: DataFrame, grid: Grid, block_size: int) -> DataFrame:
    """Add each point's projection (``place``), its ``dim``, and its ``block`` within that ``dim``.

    Blocks are split by row count, so a dense cell spans as many blocks as it needs. A block is
    shuffled once per nearby block, so blocks are as large as task memory allows, unless that would
    leave fewer than two block pairs per core.
    """

    @arrow_udf("array<double>")
    def project_embeddings(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        coords = np.empty((len(dims), GRID_AXES))
        for dim in np.unique(dims):
            coords[dims == dim] = grid.project(
                _l2_normalize(_to_scaled_matrix(embeddings.filter(dims == dim)))
            )
        offsets = np.arange(len(dims) + 1, dtype=np.int32) * GRID_AXES
        return pa.ListArray.from_arrays(offsets, coords.ravel())

    projected = points.select("node", "line_count", "embedding").withColumns(
        {"dim": F.size("embedding"), "place": project_embeddings("embedding")}
    )
    cells = transform(
        "place", lambda coordinate: floor(coordinate / grid.epsilon).cast("int")
    )
    numbered = number_rows_by_range(
        projected.withColumn("cells", cells), ["dim"], ["cells", "node"]
    )
    target_blocks = math.ceil(
        2 * math.sqrt(points.sparkSession.sparkContext.defaultParallelism)
    )
    target_size_expr = f"greatest(ceil(group_size / {target_blocks}), {LEAF_VECTORS})"
    size_expr = f"least({block_size}, greatest({BLOCK_COMPONENTS} DIV dim, 1), {target_size_expr})"
    return numbered.withColumn("block", expr(f"(pos - 1) DIV {size_expr}"))


def find_candidate_block_pairs(blocked: DataFrame, grid: Grid) -> DataFrame:
    """Return the block pairs ``a <= b`` of each ``dim`` whose bounding boxes are within epsilon."""
    levels = [
        _compute_bounding_boxes(
            blocked.selectExpr("dim", "block AS run", "place AS low", "place AS high")
        )
    ]
    max_range_id = levels[0].agg(F.max("run")).first()[0] or 0
    while max_range_id >= _FAN_OUT:
        levels.append(
            _compute_bounding_boxes(
                levels[-1].withColumn("run", expr(f"run DIV {_FAN_OUT}"))
            )
        )
        max_range_id //= _FAN_OUT

    gaps = (
        f"greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0)"
        for i in _AXIS_INDICES
    )
    within_epsilon = (
        expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= grid.epsilon**2
    )
    pairs = levels[-1].filter("run = 0").selectExpr("dim", "0L AS a", "0L AS b")
    for boxes in reversed(levels):
        for side in "ab":
            children_expr = (
                f"explode(sequence({side} * {_FAN_OUT}, ({side} + 1) * {_FAN_OUT} - 1))"
            )
            side_boxes = boxes.toDF("dim", side, f"low_{side}", f"high_{side}")
            pairs = pairs.withColumn(side, expr(children_expr)).join(
                side_boxes, ["dim", side]
            )
        pairs = materialize(
            pairs.filter("a <= b").filter(within_epsilon).select("dim", "a", "b")
        )
    return pairs


def _compute_bounding_boxes(child_boxes: DataFrame) -> DataFrame:
    low = array(*(F.min(col("low")[axis]) for axis in _AXIS_INDICES)).alias("low")
    high = array(*(F.max(col("high")[axis]) for axis in _AXIS_INDICES)).alias("high")
    return materialize(child_boxes.groupBy("dim", "run").agg(low, high))


def _compute_principal_axes(points: DataFrame, sample_size: int) -> np.ndarray:
    """Return the leading PCA axes for a sample's most common dimension, padded with zero columns."""
    sample_key = hash_uniform("fingerprint")
    candidates = points.filter(sample_key * points.count() < 2 * sample_size).orderBy(
        sample_key
    )
    sample = candidates.select("embedding").limit(sample_size).toArrow()["embedding"]
    if not len(sample):
        return np.zeros((1, GRID_AXES))
    dims = pc.list_value_length(sample).to_numpy()
    unit_vectors = _l2_normalize(
        _to_scaled_matrix(
            sample.combine_chunks().filter(dims == np.bincount(dims).argmax())
        )
    )
    axes = (
        np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0), full_matrices=False)
        .Vh[:GRID_AXES]
        .T
    )
    return np.pad(axes, [(0, 0), (0, GRID_AXES - axes.shape[1])])


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors as float64, scaled by exact powers of two to avoid overflow."""
    rows = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _join_blocks(blocked: DataFrame, grid: Grid) -> DataFrame:
    """Per block pair, return each linked ``node``, its ``links`` count and local root ``other``."""
    pair_blocks = find_candidate_block_pairs(blocked, grid).selectExpr(
        "*", "explode(array_distinct(array(a, b))) AS block"
    )
    return (
        blocked.select("dim", "block", "pos", "node", "line_count", "embedding")
        .join(pair_blocks, ["dim", "block"])
        .groupBy("dim", "a", "b")
        .applyInArrow(
            lambda rows: _Tile(rows, grid).links(), "node long, other long, links long"
        )
    )


class _Tile:
    """An in-memory similarity join of two blocks, or a self-join of one block."""

    def __init__(self, rows: pa.Table, grid: Grid):
        rows = rows.sort_by("pos")
        self.grid = grid
        self.blocks = rows["block"].to_numpy()
        self.nodes = rows["node"].to_numpy()
        self.copies = rows["line_count"].to_numpy()
        self.vectors = _to_scaled_matrix(rows["embedding"].combine_chunks())
        self.squares = np.square(self.vectors).sum(axis=1)
        unit_vectors = _l2_normalize(self.vectors)
        coords = grid.project(unit_vectors)
        self.rough = unit_vectors.astype(np.float32)
        self.box_of = cache(
            lambda run: (coords[run].min(axis=0), coords[run].max(axis=0))
        )
        self.rough_threshold = (
            grid.threshold - (unit_vectors.shape[1] + 4) * np.finfo(np.float32).eps
        )
        self.counts = np.zeros(len(rows), np.int64)
        self.roots = np.arange(len(rows))

    def links(self) -> pa.Table:
        size = len(self.nodes)
        b_start = int(np.searchsorted(self.blocks, self.blocks[-1]))
        for a, b in self._close_leaves(slice(0, b_start or size), slice(b_start, size)):
            self._compare(a, b)
        linked = np.flatnonzero(self.counts)
        columns = [
            self.nodes[linked],
            self.nodes[self.roots[linked]],
            self.counts[linked],
        ]
        return pa.table(columns, ["node", "other", "links"])

    def _close_leaves(self, a: slice, b: slice) -> Iterator[tuple[slice, slice]]:
        (low_a, high_a), (low_b, high_b) = self.box_of(a), self.box_of(b)
        gaps = np.maximum(low_a - high_b, low_b - high_a).clip(0)
        if np.linalg.norm(gaps) > self.grid.epsilon:
            return
        if max(a.stop - a.start, b.stop - b.start) <= LEAF_VECTORS:
            yield a, b
            return
        for child_a in _bisect_slice(a):
            for child_b in _bisect_slice(b):
                if child_a.start <= child_b.start:
                    yield from self._close_leaves(child_a, child_b)

    def _compare(self, a: slice, b: slice) -> None:
        """Prefilter pairs in float32, allowing for rounding error, then verify links in float64."""
        candidates = self.rough[a] @ self.rough[b].T >= self.rough_threshold
        if a == b:
            candidates = np.triu(candidates, 1)
        if not candidates.any():
            return
        left = a.start + np.flatnonzero(candidates.any(1))
        right = b.start + np.flatnonzero(candidates.any(0))
        norms = np.sqrt(np.outer(self.squares[left], self.squares[right]))
        linked = (
            self.vectors[left] @ self.vectors[right].T / norms >= self.grid.threshold
        )
        linked &= left[:, None] < right
        self.counts[left] += linked @ self.copies[right]
        self.counts[right] += self.copies[left] @ linked
        rows, columns = np.nonzero(linked)
        union_components(self.roots, left[rows], right[columns])


def _bisect_slice(run: slice) -> list[slice]:
    if run.stop - run.start <= LEAF_VECTORS:
        return [run]
    middle = (run.start + run.stop) // 2
    return [slice(run.start, middle), slice(middle, run.stop)]
