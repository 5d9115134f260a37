"""Near-duplicate detection for embeddings using a pivot-permutation index (Amato and Savino, 2008)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.components import connected_components, local_connected_components
from rollbook.llm.tables import hash_bucket, keeping_only_result
from rollbook.llm.texts import Ragged
from rollbook.llm.tiles import assign_to_tiles, group_by_tile
from rollbook.llm.vectors import get_matrix_shape, deduplicate_embeddings, to_matrix
from rollbook.scratch import materialize

_PIVOTS_PER_SQRT_ROWS = 8
_COSINE_BATCH_SIZE = 1 << 21
_FLOAT32_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """Index settings. A vector's signature is its `described` nearest pivots, ordered by distance.

    Each vector is posted to the inverted lists of its first `listed` pivots. Two vectors in the same list are verified
    if their signatures have at least `shared` pivots in common. Pivots are a sample of 8 √n vectors, capped at
    `pivot_values` elements in total. A task processes two blocks of a list, each of about `block_rows` rows. The
    defaults suit thresholds of 0.95 and above; increase `listed` for lower thresholds.
    """

    described: int = 16
    listed: int = 5
    shared: int = 4
    pivot_values: int = 1 << 22
    block_rows: int = 512


@keeping_only_result
def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return n_links, component_id (the smallest connected id) and kept for each id in (vec_id, embedding).

    A link is a candidate pair from the index whose double-precision cosine similarity is at least `threshold`.
    Identical vectors are always linked and are indexed once. Pairs are counted in the task that finds them and are
    never shuffled. Vectors within half the threshold angle of the same pivot are guaranteed to be linked, so a dense
    cluster of near duplicates is counted without enumerating its pairs.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Rows with a null id are
    dropped, and the rest are deduplicated by id. Short vectors are zero-padded. Other columns are ignored, and empty
    input produces empty output.
    """
    digest = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    is_usable = F.coalesce(
        F.exists("embedding", lambda value: value != 0), F.lit(False)
    )
    vectors = materialize(
        deduplicate_embeddings(embeddings).withColumns(
            {"digest": digest, "usable": is_usable}
        )
    )
    aggs = (
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    unique_vectors = materialize(vectors.where("usable").groupBy("digest").agg(*aggs))

    pivots = choose_pivots(unique_vectors, threshold, index)
    indexed = materialize(
        _assign_nearest_pivots(unique_vectors.drop("digest"), pivots, threshold, index)
    )
    matches = materialize(
        _search_inverted_lists(indexed, pivots.shape[1], threshold, index).union(
            _link_within_pivot_clusters(indexed)
        )
    )
    roots = connected_components(
        matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    digest_stats = unique_vectors.join(degrees, "node", "left").join(
        roots, "node", "left"
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    digest_stats = materialize(
        digest_stats.select(
            "digest", n_links, F.coalesce("root", "node").alias("component_id")
        )
    )

    linked = (
        vectors.where("usable")
        .join(digest_stats, "digest")
        .select("vec_id", "n_links", "component_id")
    )
    result = linked.union(
        vectors.where("NOT usable").select("vec_id", F.lit(0), "vec_id")
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def choose_pivots(
    unique_vectors: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Sample unit-length pivots by id hash, averaging any within twice the threshold angle of an earlier one into it.

    Near-duplicate pivots would be ranked by noise, which would send similar vectors to different inverted lists.
    """
    n_rows, dimensions = get_matrix_shape(unique_vectors)
    n_pivots = max(
        1,
        min(
            math.ceil(_PIVOTS_PER_SQRT_ROWS * math.sqrt(n_rows)),
            index.pivot_values // dimensions,
        ),
    )
    candidates = unique_vectors.withColumn(
        "draw", hash_bucket(max(n_rows, 1), "node")
    ).where(F.col("draw") < 2 * n_pivots + 32)
    sample = candidates.orderBy("draw", "node").limit(n_pivots).toArrow()
    pivots = _to_normalized_matrix(sample["embedding"], dimensions).astype(np.float32)
    merged = np.zeros_like(pivots)
    chunk_size = max(1, _COSINE_BATCH_SIZE // n_pivots)
    for start in range(0, len(pivots), chunk_size):
        is_similar = pivots[start : start + chunk_size] @ pivots[
            : start + chunk_size
        ].T >= min(2 * threshold**2 - 1, 0.999)
        np.add.at(merged, is_similar.argmax(axis=1), pivots[start : start + chunk_size])
    merged = merged[merged.any(axis=1)]
    return merged / np.linalg.norm(merged, axis=1, keepdims=True)


def _to_normalized_matrix(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    matrix = to_matrix(column, dimensions, np.float64)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_nearest_pivots(
    unique_vectors: DataFrame, pivots: np.ndarray, threshold: float, index: PivotIndex
) -> DataFrame:
    """Add `nearest` (the nearest pivots in order) and `label` (the first one, if within half the threshold angle)."""
    broadcast_pivots = unique_vectors.sparkSession.sparkContext.broadcast(pivots)
    k = min(index.described, len(pivots))
    chunk_size = max(1, _COSINE_BATCH_SIZE // max(pivots.shape))
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _FLOAT32_TOLERANCE

    def rank_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                rows = batch.slice(start, chunk_size)
                normalized = _to_normalized_matrix(
                    rows["embedding"], broadcast_pivots.value.shape[1]
                )
                distances = -normalized.astype(np.float32) @ broadcast_pivots.value.T
                nearest = np.argpartition(distances, k - 1, axis=1)[:, :k].astype(
                    np.int32
                )
                nearest = np.take_along_axis(
                    nearest,
                    np.argsort(np.take_along_axis(distances, nearest, 1), axis=1),
                    1,
                )
                signatures = Ragged(
                    nearest.ravel(), np.arange(len(rows) + 1) * k
                ).to_lists()
                labels = pa.array(
                    nearest[:, 0],
                    mask=np.vecdot(normalized, broadcast_pivots.value[nearest[:, 0]])
                    < half_angle_cosine,
                )
                yield rows.append_column("nearest", signatures).append_column(
                    "label", labels
                )

    new_columns = {
        "nearest": F.lit(None).cast("array<int>"),
        "label": F.lit(None).cast("int"),
    }
    return unique_vectors.mapInArrow(
        rank_pivots, unique_vectors.withColumns(new_columns).schema
    )


def _link_within_pivot_clusters(indexed: DataFrame) -> DataFrame:
    """Return (node, links, root) for vectors that share a label, which are all linked by the triangle inequality."""
    members = indexed.where(F.col("label").isNotNull())
    clusters = materialize(
        members.groupBy("label").agg(
            F.sum("copies").alias("crowd"), F.min("node").alias("root")
        )
    )
    return members.join(clusters, "label").select(
        "node", F.col("crowd") - F.col("copies"), "root"
    )


def _search_inverted_lists(
    indexed: DataFrame, dimensions: int, threshold: float, index: PivotIndex
) -> DataFrame:
    """Search each tile of each inverted list and return tile-local (node, links, root) rows for its linked vectors."""

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("node"), dimensions, threshold, index)

    postings = indexed.withColumn(
        "pivot", F.explode(F.slice("nearest", 1, index.listed))
    )
    tiles = assign_to_tiles(postings, "pivot", "node", F.lit(1), index.block_rows)
    return group_by_tile(tiles, "pivot").applyInArrow(
        search, "node long, links long, root long"
    )


def _search_tile(
    tile: pa.Table, dimensions: int, threshold: float, index: PivotIndex
) -> pa.Table:
    pivot, low_block, high_block = (
        tile[name][0].as_py() for name in ("pivot", "low_block", "high_block")
    )
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    nearest = to_matrix(tile["nearest"], len(tile["nearest"][0]), np.int32)
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)

    candidates = _count_shared_pivots(nearest, left, right) >= min(
        index.shared, nearest.shape[1]
    )
    labels = tile["label"].fill_null(-1).to_numpy()
    candidates &= (labels[left, None] != labels[right]) | (labels[right] < 0)
    if low_block == high_block:
        candidates = np.triu(candidates, 1)
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    candidates = candidates[row_mask][:, column_mask]
    # Deduplicate pairs that appear in several inverted lists: count each only under its lowest pivot id.
    posting_pivots = nearest[:, : index.listed]
    candidates &= (
        _count_shared_pivots(
            np.where(posting_pivots < pivot, posting_pivots, -1), left, right
        )
        == 0
    )

    normalized = _to_normalized_matrix(tile["embedding"], dimensions)
    src, dst = np.nonzero(
        candidates & (normalized[left] @ normalized[right].T >= threshold)
    )
    src, dst = left[src], right[dst]
    degrees = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    roots = nodes[local_connected_components(len(nodes), src, dst)]
    return pa.table(
        {"node": nodes, "links": degrees.astype(np.int64), "root": roots}
    ).filter(degrees > 0)


def _count_shared_pivots(
    pivots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the pivots that each left row shares with each right row. Negative pivot ids are ignored."""
    pivot_ids, columns = np.unique(pivots, return_inverse=True)
    membership = np.zeros((len(pivots), len(pivot_ids)), np.float32)
    np.put_along_axis(membership, columns.reshape(pivots.shape), pivots >= 0, axis=1)
    return membership[left] @ membership[right].T
