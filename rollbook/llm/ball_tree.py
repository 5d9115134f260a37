"""Exact top-k inner-product search: a ball tree per shard, searched by branch and bound (Ram and Gray, 2012)."""

import heapq
import io
import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.tables import hash_bucket, explode_range
from rollbook.llm.vectors import get_matrix_shape, deduplicate_embeddings, to_matrix
from rollbook.scratch import materialize

SHARD_VALUES = 1 << 19
_LEAF_ROWS = 128
_QUERY_BLOCK_ROWS = 4096
_WAVE_GROWTH = 16
_LONG = np.iinfo(np.int64)
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return (vec_id, embedding) with each component x quantized to the integer floor(scale * x).

    Drops rows with a null id, a null vector, a null or non-finite component, or values large enough for an inner
    product to overflow 64 bits. Rows are deduplicated by id.
    """
    scaled = F.transform("embedding", lambda value: value.cast("double") * scale)
    fits_int64 = (
        F.aggregate(
            scaled, F.lit(0.0), lambda acc, value: acc + (F.abs(value) + 1) ** 2
        )
        < 9e18
    )
    quantized = F.transform(scaled, lambda value: F.floor(value)).alias("embedding")
    return (
        deduplicate_embeddings(embeddings).where(fits_int64).select("vec_id", quantized)
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    values_per_shard: int = SHARD_VALUES,
) -> DataFrame:
    """Return the top `k` candidates per query as (query_id, rank, vec_id, score). Both inputs come from `quantize`.

    Candidates are hash-partitioned into shards of about `values_per_shard` values, and queries into blocks. Shards are
    searched in waves that grow by a factor of 16. Each query's current k-th score is passed to the next wave as a
    threshold, so its shards prune nodes that cannot beat it and return only results that do.

    Ties are broken by the smaller vec_id and self-matches are excluded. A query gets all candidates if there are fewer
    than `k`. Shorter vectors are zero-padded. Other columns are ignored, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = queries.select(F.col("vec_id").alias("query_id"), "embedding")
    (num_candidates, candidate_dim), (num_queries, query_dim) = get_matrix_shape(
        candidates
    ), get_matrix_shape(queries)
    dimensions = max(candidate_dim, query_dim)
    num_shards = max(1, math.ceil(num_candidates * dimensions / values_per_shard))
    num_blocks = max(1, math.ceil(num_queries / _QUERY_BLOCK_ROWS))

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["vec_id"].to_numpy(),
            to_matrix(shard["embedding"], dimensions, np.int64),
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    def search_shard(tree_table: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = np.empty((3, 0), np.int64)
        if len(tree_table) and len(query_block):
            query_state = (
                query_block[name].to_numpy()
                for name in ("query_id", "kth_score", "kth_id")
            )
            tree = BallTree.from_bytes(tree_table["tree"][0].as_py())
            matches = tree.search(
                to_matrix(query_block["embedding"], dimensions, np.int64),
                *query_state,
                k,
            )
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    sharded = candidates.select(
        "vec_id", "embedding", hash_bucket(num_shards, "vec_id").alias("shard")
    )
    trees = materialize(
        sharded.groupBy("shard").applyInArrow(build_tree, "shard long, tree binary")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k = queries.sparkSession.createDataFrame(
        [], f"{_RESULT_SCHEMA}, rank int"
    ).limit(0)
    start_shard = 0
    while start_shard < num_shards:
        end_shard = min(num_shards, max(1, start_shard * _WAVE_GROWTH))
        wave_queries = queries.join(
            top_k.where(F.col("rank") == k), "query_id", "left"
        ).select(
            "query_id",
            "embedding",
            F.coalesce("score", F.lit(_LONG.min)).alias("kth_score"),
            F.coalesce("vec_id", F.lit(_LONG.max)).alias("kth_id"),
            hash_bucket(num_blocks, "query_id").alias("block"),
            F.explode(
                F.sequence(F.lit(start_shard).cast("long"), F.lit(end_shard - 1))
            ).alias("shard"),
        )
        wave_trees = trees.where(
            F.col("shard").between(start_shard, end_shard - 1)
        ).withColumn("block", explode_range(num_blocks))
        matches = (
            wave_trees.groupBy("shard", "block")
            .cogroup(wave_queries.groupBy("shard", "block"))
            .applyInArrow(search_shard, _RESULT_SCHEMA)
        )
        top_k = materialize(
            matches.union(top_k.drop("rank"))
            .withColumn("rank", rank)
            .where(F.col("rank") <= k)
        )
        start_shard = end_shard
    return top_k.select("query_id", "rank", "vec_id", "score")


class BallTree(NamedTuple):
    """Array-backed ball tree in which node `i` bounds `points[start:end]`.

    `nodes[i]` is (start, end, left child index or 0 for a leaf, minimum id). The right child follows the left one.
    """

    ids: np.ndarray
    points: np.ndarray
    nodes: np.ndarray
    centers: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int = _LEAF_ROWS
    ) -> Self:
        """Build a tree by splitting each node at the median along the axis between two distant points."""
        order = np.argsort(ids)
        nodes = [[0, len(ids), 0, 0]]
        centers = []
        radii = []
        for node in nodes:
            start, end = node[:2]
            node_points = points[order[start:end]].astype(np.float64)
            distances = np.linalg.norm(
                node_points - (center := node_points.mean(axis=0)), axis=1
            )
            centers.append(center)
            radii.append(distances.max())
            node[3] = ids[order[start:end]].min()
            if end - start > leaf_rows:
                pivot = node_points[distances.argmax()]
                axis = (
                    node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
                    - pivot
                )
                order[start:end] = order[start:end][
                    np.argsort(node_points @ axis, kind="stable")
                ]
                node[2], middle = len(nodes), (start + end) // 2
                nodes += [[start, middle, 0, 0], [middle, end, 0, 0]]
        compact_dtype = np.min_scalar_type(-np.abs(points).max() - 1)
        return cls(
            ids[order],
            points[order].astype(compact_dtype),
            np.array(nodes),
            np.array(centers),
            np.array(radii),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        kth_scores: np.ndarray,
        kth_ids: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query id, id, score) for up to `k` points per query that outrank its current k-th result.

        Queries traverse the tree as a batch, visiting the node with the highest mean upper bound first. A node is
        pruned for a query when its bound, dot(query, center) + norm(query) * radius, cannot beat the k-th result.
        """
        scores = np.repeat(kth_scores[:, None], k, axis=1)
        ids = np.repeat(kth_ids[:, None], k, axis=1)
        float_queries = queries.astype(np.float64)
        query_norms = np.linalg.norm(float_queries, axis=1)
        point_norm_bound = np.linalg.norm(self.centers[0]) + self.radii[0]
        # Prefer float64: it multiplies fastest and is exact for integers in this range.
        exact_queries = (
            float_queries if query_norms.max() * point_norm_bound < 2.0**52 else queries
        )
        heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while heap:
            _, node, rows, bounds = heapq.heappop(heap)
            start, end, left_child, min_id = self.nodes[node]
            rows = rows[_ranks_higher(bounds, min_id, scores[rows, -1], ids[rows, -1])]
            if left_child and len(rows):
                for child in (left_child, left_child + 1):
                    radius = self.radii[child] + 1e-9 * point_norm_bound
                    bounds = np.floor(
                        float_queries[rows] @ self.centers[child]
                        + query_norms[rows] * radius
                    )
                    heapq.heappush(heap, (-bounds.mean(), child, rows, bounds))
            elif len(rows):
                products, leaf_ids = (
                    self.products(exact_queries[rows], start, end),
                    self.ids[start:end],
                )
                is_better = _ranks_higher(
                    products, leaf_ids, scores[rows, -1:], ids[rows, -1:]
                )
                is_better &= leaf_ids != query_ids[rows, None]
                rows, products, is_better = (
                    array[is_better.any(axis=1)]
                    for array in (rows, products, is_better)
                )
                all_scores = np.hstack(
                    [scores[rows], np.where(is_better, products, _LONG.min)]
                )
                all_ids = np.hstack(
                    [ids[rows], np.where(is_better, leaf_ids, _LONG.max)]
                )
                top_indices = np.lexsort((all_ids, ~all_scores))[:, :k]
                scores[rows], ids[rows] = np.take_along_axis(
                    all_scores, top_indices, 1
                ), np.take_along_axis(all_ids, top_indices, 1)
        is_new = _ranks_higher(scores, ids, kth_scores[:, None], kth_ids[:, None])
        return query_ids[np.nonzero(is_new)[0]], ids[is_new], scores[is_new]

    def products(self, queries: np.ndarray, start: int, end: int) -> np.ndarray:
        return (queries @ self.points[start:end].astype(queries.dtype).T).astype(
            np.int64
        )


def _ranks_higher(
    score: np.ndarray, vec_id: np.ndarray, other_score: np.ndarray, other_id: np.ndarray
) -> np.ndarray:
    return (score > other_score) | ((score == other_score) & (vec_id < other_id))
