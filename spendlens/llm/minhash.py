"""Detect near-duplicates with SuperMinHash (Ertl, 2017), LSH banding, verification and union-find.

Documents with identical shingle sets are first collapsed into one node. Nodes whose signatures
match on a band share a bucket, and any two nodes in a bucket either end up in the same component or
are compared on their full sets. Instead of enumerating candidate pairs, verification runs in tiles
of bounded size, each of which emits at most one edge per member:

1. Each node is compared within its pivot tile: nodes that share the same most central neighbor.
   This shuffles each text once and resolves duplicate clusters of any size.
2. A bucket that still spans multiple components and pivot tiles is split into blocks. All pairs of
   blocks are compared, except those where both belong to the bucket's largest component.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from spendlens.llm.batches import (
    hash_texts,
    mix64,
    sizes_to_offsets,
    split_words,
    text_udf,
)
from spendlens.llm.components import connected_components, union_components
from spendlens.storage.lookup import (
    apply_bloom_filter,
    join_lookup,
    with_keys,
    without_keys,
)
from spendlens.storage.scratch import materialize, scratch_scope

SIGNATURE_SLOTS = 256

# Target shingles per block. Short texts get a minimum weight, which also bounds the rows per block.
BLOCK_SHINGLES = 500_000
_MIN_WEIGHT = 1000

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 40
_MATRIX_CELLS = 4_000_000
_TRACED_RANKS = 24


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_miss_rate: float = 1e-4,
) -> DataFrame:
    """Cluster documents transitively connected by a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept``
    for every row. Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle. Every edge is verified on the full sets of 64-bit
    shingle hashes. For pairs at the threshold, the LSH false negative rate is below
    ``max_miss_rate``.

    Null or blank texts never match. Rows with a null id never match either; they are kept and have
    a null component. Duplicate rows get the same result. Other columns are ignored.
    """
    sketch_fn = partial(
        _compute_sketches,
        width=shingle_words,
        rows=rows_per_band(threshold, max_miss_rate),
    )
    sketch_schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    sketch_col = text_udf(lambda: sketch_fn, sketch_schema, max_bytes=2**19)(
        "text"
    ).alias("sketch")
    with scratch_scope(docs.sparkSession) as keep_result:
        sketches = materialize(
            docs.select("doc_id", sketch_col).selectExpr(
                "doc_id",
                "sketch.n_shingles",
                "if(doc_id IS NOT NULL, sketch.fingerprint, NULL) AS fingerprint",
                "sketch.buckets",
            )
        )
        nodes = materialize(
            sketches.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(
                expr("bigint(min(doc_id)) AS node"),
                expr("count(*) AS line_count"),
                expr(f"greatest(max(n_shingles), {_MIN_WEIGHT}) AS weight"),
                expr("first(buckets) AS buckets"),
            )
        )
        components = _assign_components(docs, nodes, threshold, shingle_words)
        duplicate_roots = materialize(
            nodes.join(components, "node", "left")
            .filter("line_count > 1 OR component_id != node")
            .selectExpr("fingerprint", "line_count", "nvl(component_id, node) AS root")
        )
        return keep_result(
            join_lookup(
                sketches, duplicate_roots, ["fingerprint"], duplicate_roots, "left"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "nvl(root, doc_id) AS component_id",
                "nvl(root = doc_id, true) AS kept",
            )
        )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the lowest-id document of each cluster, with all columns, deduplicated by ``doc_id``."""
    duplicates = materialize(
        near_duplicates(docs, threshold)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("count(*) AS line_count"), expr("bool_or(kept) AS kept"))
        .filter("line_count > 1 OR NOT kept")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = without_keys(rows, duplicates.select("doc_id"))
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.count():
        deduplicated = deduplicated.union(
            with_keys(rows, repeated_ids).dropDuplicates(["doc_id"])
        )
    return deduplicated.select("row.*")


def rows_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest band size whose miss rate at the threshold is within ``max_miss_rate``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    band_sizes = range(SIGNATURE_SLOTS, 0, -1)
    valid_sizes = (
        n
        for n in band_sizes
        if (1 - threshold**n) ** (SIGNATURE_SLOTS // n) <= max_miss_rate
    )
    return next(valid_sizes, 1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.append(
        hash_texts(words.distinct)[words.codes], np.zeros(width, np.uint64)
    )
    n_words = len(words.codes)
    words_left = np.repeat(words.offsets[1:], words.counts) - np.arange(n_words)
    window_hashes = np.zeros(n_words, np.uint64)
    for i, multiplier in enumerate(_odd_hash_multipliers(width)):
        window_hashes += hashes[i : i + n_words] * multiplier * (words_left > i)
    is_shingle = words_left >= width
    is_shingle[words.firsts] = True
    shingles = window_hashes[is_shingle]
    offsets = sizes_to_offsets(is_shingle)[words.offsets]

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], sizes_to_offsets(is_new[:-1])[offsets]


def super_minhash(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a SuperMinHash signature for each set.

    Each element generates its own permutation of the slots and gives the slot at rank j the value
    j plus a random fraction. Each slot keeps its minimum. One element can therefore be the minimum
    of only a few slots, which gives lower variance than independent hashes. Each Fisher-Yates step
    is vectorized across all sets. A set stops early once all its slots are filled, because later
    ranks cannot produce a smaller value.
    """
    sizes = np.diff(offsets)
    signatures = np.full((len(sizes), SIGNATURE_SLOTS), _EMPTY_SLOT, np.uint64)
    active_sets = np.flatnonzero(sizes)
    signature_offsets = np.repeat(np.arange(len(sizes)) * SIGNATURE_SLOTS, sizes)
    permutations = _SlotPermutations()
    for rank, seed in enumerate(_odd_hash_multipliers(SIGNATURE_SLOTS)):
        hashes = mix64(elements + seed)
        fraction = hashes & (2**_FRACTION_BITS - 1)
        high_bits = (hashes >> _FRACTION_BITS).view(np.int64)
        positions = rank + (
            high_bits * (SIGNATURE_SLOTS - rank) >> (64 - _FRACTION_BITS)
        )
        slots = signature_offsets + permutations.swap(rank, positions)
        np.minimum.at(
            signatures.reshape(-1), slots, fraction | (rank << _FRACTION_BITS)
        )

        has_empty_slot = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slot.any():
            break
        if not has_empty_slot.all():
            mask = np.repeat(has_empty_slot, sizes[active_sets])
            active_sets = active_sets[has_empty_slot]
            elements = elements[mask]
            signature_offsets = signature_offsets[mask]
            permutations.keep(mask)
    return signatures


class _SlotPermutations:
    """Vectorized Fisher-Yates permutations of the signature slots, one per element.

    Most sets finish within a few steps, during which a slot is found by replaying earlier swaps in
    reverse. Only elements of small sets need more steps, and their permutations are then
    materialized at one byte per slot.
    """

    def __init__(self):
        self.traced = []
        self.orders = self.starts = None

    def swap(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Swap each permutation's slot at ``positions`` into ``rank`` and return those slots."""
        if rank < _TRACED_RANKS:
            slots = positions.astype(np.uint8)
            self.traced.append(slots.copy())
            for prev_rank in reversed(range(rank)):
                slots[slots == self.traced[prev_rank]] = prev_rank
            return slots
        if rank == _TRACED_RANKS:
            self.orders = np.tile(
                np.arange(SIGNATURE_SLOTS, dtype=np.uint8), len(positions)
            )
            self.starts = np.arange(len(positions)) * SIGNATURE_SLOTS
            for prev_rank, prev_positions in enumerate(self.traced):
                self._swap_in_orders(prev_rank, prev_positions)
        return self._swap_in_orders(rank, positions)

    def keep(self, mask: np.ndarray) -> None:
        """Keep only the permutations selected by ``mask``."""
        if self.starts is None:
            self.traced = [positions[mask] for positions in self.traced]
        else:
            self.starts = self.starts[mask]

    def _swap_in_orders(self, rank: int, positions: np.ndarray) -> np.ndarray:
        indices = self.starts + positions
        slots, self.orders[indices] = (
            self.orders[indices],
            self.orders[self.starts + rank],
        )
        return slots


def _odd_hash_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def _compute_sketches(texts: pa.Array, width: int, rows: int) -> pa.Array:
    shingles, offsets = shingle_sets(texts, width)
    n_bands = SIGNATURE_SLOTS // rows
    slot_hashes = mix64(
        super_minhash(shingles, offsets) + _odd_hash_multipliers(SIGNATURE_SLOTS)
    )
    buckets = (
        slot_hashes[:, : n_bands * rows].reshape(-1, rows).sum(axis=1).view(np.int64)
    )
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[start:end].tobytes()) if start < end else None
        for start, end in pairwise(offsets.tolist())
    ]
    bucket_offsets = np.arange(len(offsets), dtype=np.int32) * n_bands
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(offsets)),
            pa.array(fingerprints, pa.binary()),
            pa.ListArray.from_arrays(bucket_offsets, buckets),
        ],
        ["n_shingles", "fingerprint", "buckets"],
    )


def _assign_components(
    docs: DataFrame, nodes: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return the ``component_id`` of every ``node`` that has at least one edge."""
    bucket_entries = nodes.selectExpr("node", "weight", "explode(buckets) AS bucket")
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket")
        .agg(expr("count(*) AS line_count"))
        .filter("line_count > 1")
    )
    candidates = apply_bloom_filter(bucket_entries, shared_buckets.select("bucket"))
    centrality = F.sum("line_count").over(Window.partitionBy("node"))
    members = materialize(
        join_lookup(candidates, shared_buckets, ["bucket"], shared_buckets).select(
            "bucket", "node", "weight", centrality.alias("centrality")
        )
    )
    pivot_tiles = _assign_pivot_tiles(members)
    candidate_docs = with_keys(
        docs.selectExpr("bigint(doc_id) AS node", "text"), pivot_tiles.select("node")
    )
    texts = materialize(candidate_docs.filter("text IS NOT NULL").distinct())

    def find_edges(tiles: DataFrame) -> DataFrame:
        texts_by_tile = join_lookup(materialize(tiles), texts, ["node"]).groupBy("tile")
        return texts_by_tile.applyInArrow(
            lambda tile: _verify_tile(tile, threshold, width),
            "node bigint, other bigint",
        )

    tiles_with_pivots = pivot_tiles.selectExpr(
        "tile", "explode(array(node, pivot)) AS node"
    ).distinct()
    components = connected_components(find_edges(tiles_with_pivots))
    assignments = members.join(
        pivot_tiles.join(components, "node", "left"), "node"
    ).selectExpr(
        "bucket", "node", "weight", "tile", "nvl(component_id, node) AS component_id"
    )
    return connected_components(
        find_edges(_assign_remaining_tiles(materialize(assignments))).union(components)
    )


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign each ``node`` the most central ``pivot`` in its buckets and a per-pivot ``tile``."""
    bucket_pivots = materialize(
        members.groupBy("bucket").agg(
            expr("max(struct(centrality, node)) AS best"),
            expr("count(*) AS line_count"),
        )
    )
    node_pivots = materialize(
        join_lookup(members, bucket_pivots, ["bucket"], bucket_pivots)
        .groupBy("node")
        .agg(expr("max(best).node AS pivot"), expr("max(weight) AS weight"))
    )
    pivot_sizes = materialize(
        node_pivots.groupBy("pivot").agg(
            expr("count(*) AS line_count"),
            expr(f"ceil(sum(weight) / {BLOCK_SHINGLES}) AS blocks"),
        )
    )
    return materialize(
        join_lookup(node_pivots, pivot_sizes, ["pivot"], pivot_sizes).selectExpr(
            "node", "pivot", "xxhash64(pivot, pmod(xxhash64(node), blocks)) AS tile"
        )
    )


def _assign_remaining_tiles(assignments: DataFrame) -> DataFrame:
    """Return ``tile`` and ``node`` rows that cover every unresolved candidate pair in each bucket.

    Blocks outside a bucket's largest component are numbered first. A tile is a pair of blocks whose
    members are all compared, so no block needs to be paired with itself. Buckets with identical
    members are deduplicated.
    """
    component_stats = assignments.groupBy("bucket", "component_id").agg(
        expr("count(*) AS line_count"),
        expr("sum(weight) AS weight"),
        expr("min(tile) AS first_tile"),
        expr("max(tile) AS last_tile"),
        expr("bit_xor(xxhash64(node)) AS roster"),
    )
    unresolved_buckets = materialize(
        component_stats.groupBy("bucket")
        .agg(
            expr("count(*) > 1 AND min(first_tile) != max(last_tile) AS is_open"),
            expr("sum(line_count) AS size"),
            expr("bit_xor(roster) AS roster"),
            expr("max(struct(weight, component_id)).component_id AS largest"),
            expr(f"ceil(max(weight) / {BLOCK_SHINGLES}) AS settled"),
            expr(f"ceil((sum(weight) - max(weight)) / {BLOCK_SHINGLES}) AS loose"),
        )
        .filter("is_open")
        .dropDuplicates(["roster", "size"])
    )
    block_expr = """if(component_id = largest,
        loose + pmod(xxhash64(node), settled), pmod(xxhash64(node), loose)) AS block"""
    partners_expr = "sequence(0, loose - 1 + if(component_id = largest, 0, settled))"
    return (
        join_lookup(assignments, unresolved_buckets, ["bucket"])
        .selectExpr(
            "bucket", "node", block_expr, f"explode({partners_expr}) AS partner"
        )
        .filter("block != partner")
        .selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            "node",
        )
    )


def _verify_tile(tile: pa.Table, threshold: float, width: int) -> pa.Table:
    """Cluster a tile by exact Jaccard similarity and link nodes to their cluster's smallest id."""
    tile = tile.sort_by("node")
    shingles, offsets = shingle_sets(tile["text"].combine_chunks(), width)
    sizes = np.diff(offsets)
    intersections = _intersection_sizes(shingles, sizes)
    is_similar = (
        intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)
        >= threshold
    )
    roots = np.arange(len(sizes))
    union_components(roots, *np.nonzero(np.triu(is_similar, 1)))
    nodes = tile["node"].to_numpy()
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "other": nodes[roots][is_non_root]})


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, chunking the incidence matrix."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_repeat = np.zeros(len(sorted_shingles) + 1, bool)
    is_repeat[1:-1] = sorted_shingles[1:] == sorted_shingles[:-1]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)))
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, n_columns, chunk_size):
        lo, hi = np.searchsorted(columns, [start, start + chunk_size])
        chunk = np.zeros((len(sizes), min(chunk_size, n_columns - start)), np.float32)
        chunk[set_ids[lo:hi], columns[lo:hi] - start] = 1
        intersections += chunk @ chunk.T
    return intersections
