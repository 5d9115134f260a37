"""Tests for near-duplicate vector detection and top-k inner product search against brute force."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rollbook.llm.ball_tree import BallTree, quantize, top_inner_products
from rollbook.llm.pivot_index import PivotIndex, near_duplicate_vectors
from rollbook.llm.tiles import assign_to_tiles, group_by_tile
from rollbook.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    create_embeddings_df,
    find_component_roots,
)

EDGE_CASE_ROWS = [(-1 - i, vector) for i, vector in enumerate(EDGE_CASE_VECTORS * 2)]
INT64_INFO = np.iinfo(np.int64)


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def compute_exact_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = normalize(vectors.astype(np.float64))
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_links_and_groups_match_brute_force_with_dense_cluster_and_edge_cases(spark):
    rng = np.random.default_rng(8)
    base = normalize(rng.normal(size=(300, 32)))
    dense_cluster = np.vstack(
        [
            rotate_to_cosine(rng, base[[0] * 200], 0.995),
            rotate_to_cosine(rng, base[[0] * 30], 0.986),
        ]
    )
    parts = [
        base,
        rotate_to_cosine(rng, base[1:40], 0.99) * 1e30,
        rotate_to_cosine(rng, base[40:80], 0.949),
        dense_cluster,
        base[[0, 90] * 30],
    ]
    vectors = np.vstack(parts).astype(np.float32)
    rows = [
        *enumerate(vectors.tolist()),
        *EDGE_CASE_ROWS,
        (1, vectors[1].tolist()),
        (2, None),
        (None, vectors[3].tolist()),
    ]
    actual = near_duplicate_vectors(
        create_embeddings_df(spark, rows), index=PivotIndex(block_rows=64)
    ).collect()

    adjacency = compute_exact_adjacency(vectors)
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert sorted(map(tuple, actual)) == sorted(
        expected + [(vec_id, 0, vec_id, True) for vec_id, _ in EDGE_CASE_ROWS]
    )


def test_tiles_skip_same_label_pairs_and_cover_other_pairs_once(spark):
    input_df = spark.range(1_030, numPartitions=2).selectExpr(
        "id", "1 AS list", "if(id < 1000, 7, null) AS label"
    )
    tiles = defaultdict(list)
    for row in assign_to_tiles(input_df, "list", "id", F.lit(1), 20).collect():
        tiles[row.low_block, row.high_block].append((row.id, row.block))
    pair_counts = Counter()
    for tile, members in tiles.items():
        pair_counts.update(
            (a, b)
            for (a, block_a), (b, block_b) in combinations(sorted(members), 2)
            if {block_a, block_b} == {*tile}
        )
    assert pair_counts == Counter((a, b) for b in range(1_000, 1_030) for a in range(b))
    assert max(map(len, tiles.values())) < 70


def test_tiles_of_one_list_are_distributed_across_tasks_without_broadcast(
    spark, as_if_large
):
    input_df = spark.range(200, numPartitions=2).selectExpr(
        "id", "id DIV 1000 AS list", "CAST(null AS int) AS label"
    )
    tiles = group_by_tile(assign_to_tiles(input_df, "list", "id", F.lit(1), 20), "list")
    tasks = tiles.applyInArrow(
        lambda _: pa.table({"task": [TaskContext.get().partitionId()]}), "task long"
    ).collect()
    assert len(tasks) == 55 and max(Counter(tasks).values()) < 20


def test_recall_of_pairs_just_above_the_threshold(spark):
    rng = np.random.default_rng(9)
    base = normalize(rng.normal(size=(1_500, 64)))
    vectors = np.vstack([base, rotate_to_cosine(rng, base, 0.9501)]).astype(np.float32)
    rows = near_duplicate_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist()))
    ).collect()
    actual = np.array([row.n_links for row in sorted(rows)])
    expected = compute_exact_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 0


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [3.0])]])
def test_fewer_than_two_valid_vectors_produce_no_links(spark, rows):
    actual = near_duplicate_vectors(create_embeddings_df(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [
        (vec_id, 0, vec_id, True) for vec_id, _ in rows
    ]


def brute_force_top_k(
    quantized: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    top_k = []
    for query_id in sorted(query_ids):
        scored = [
            (-sum(a * b for a, b in zip(quantized[query_id], vector)), vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        ]
        top_k += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return top_k


@pytest.mark.parametrize(
    ("count", "shard_values"), [(1_200, 1 << 19), (1_200, 200), (3, 200)]
)
def test_top_inner_products_match_brute_force_with_ties_large_values_and_edge_cases(
    spark, count, shard_values
):
    vectors = (
        (np.random.default_rng(10).integers(-3, 4, (count, 4)) / 3)
        .astype(np.float32)
        .tolist()
    )
    valid_vectors = {
        **dict(enumerate(vectors)),
        5_000: [9e6, -0.001],
        5_001: [-9e6, 0.5, 0.5, 0.5, 0.5],
    }
    rows = [
        *valid_vectors.items(),
        (0, vectors[0]),
        (None, vectors[1]),
        (6_000, [1e30]),
    ]
    if count > 3:
        rows += EDGE_CASE_ROWS
        valid_vectors |= {
            vec_id: vector
            for vec_id, vector in EDGE_CASE_ROWS
            if vector in ([], [0.0, 0.0])
        }
    quantized = {
        vec_id: [int(np.floor(256 * float(np.float32(x)))) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    quantized_df = materialize(quantize(create_embeddings_df(spark, rows)))
    actual = top_inner_products(
        quantized_df.where(F.col("vec_id") % 8 == 0), quantized_df, 5, shard_values
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        quantized, [vec_id for vec_id in quantized if vec_id % 8 == 0], 5
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = quantize(create_embeddings_df(spark, []))
    assert top_inner_products(empty_df, empty_df, 5).collect() == []


def test_bounds_and_shared_score_threshold_prune_most_leaves():
    visited = []

    class InstrumentedBallTree(BallTree):
        def products(self, queries, first, last):
            visited.append(first)
            return super().products(queries, first, last)

    points = np.random.default_rng(11).integers(-1_000, 1_000, (4_096, 3))
    tree = InstrumentedBallTree.build(np.arange(4_096), points, leaf_rows=16)
    query = np.array([[5, -2, 9]])
    _, _, scores = tree.search(
        query, np.array([-1]), np.array([INT64_INFO.min]), np.array([INT64_INFO.max]), 3
    )
    assert (
        scores.tolist() == sorted(points @ query[0])[:-4:-1] and len(visited) < 256 / 10
    )

    visited.clear()
    _, _, scores = tree.search(
        query, np.array([-1]), np.array([10**6]), np.array([0]), 3
    )
    assert len(scores) == len(visited) == 0
