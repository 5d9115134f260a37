"""Size-balanced sharding that co-locates linked documents, using balanced label propagation (Ugander and
Backstrom, 2013).

Nodes and edges stay distributed. Quotas are computed from aggregates whose size depends only on the number of shards.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.tables import (
    hash_bucket,
    document_id,
    document_text,
    keeping_only_result,
    explode_copies,
    get_shuffle_partitions,
)
from rollbook.scratch import materialize

ROW_OVERHEAD_BYTES = 16
_BUCKETS_PER_SHARD = 256
_MOVE_GROUPS = 1 << 16
_MOVE_GROUP_COLUMNS = ["source", "target", "follows", "ticket"]


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. `shards` is the shard count; moves keep each shard within `tolerance` of the mean size.

    Propagation stops after `rounds` rounds, or once a round reduces the edge cut by at most the fraction `least_gain`
    of all edges.
    """

    shards: int
    tolerance: float = 0.02
    rounds: int = 12
    least_gain: float = 0.001

    def __post_init__(self):
        if self.shards < 1:
            raise ValueError("there must be a shard")


@keeping_only_result
def shard_documents(documents: DataFrame, balance: ShardingConfig) -> DataFrame:
    """Return doc_id, size, text_crc32, shard, slot and row_key (a hash of id and text) for each (doc_id, text) row.

    Identical texts are linked to one representative, so they share a shard as far as its quota allows. Slots are
    consecutive from 0 within a shard. Size is the text's UTF-8 byte length plus 16, and null text is treated as empty.
    A text larger than a shard is never split, so its shard exceeds the quota. Duplicate (id, text) rows, including
    those with null ids, are assigned individually like any other identical texts. Ties are broken by hash, so the
    result doesn't depend on partitioning. Other columns are ignored, and empty input produces empty output.
    """
    size = (F.octet_length(document_text()).cast("long") + ROW_OVERHEAD_BYTES).alias(
        "size"
    )
    rows = documents.select(
        *_identity(), size, F.xxhash64(document_text()).alias("text_key")
    )
    rows = explode_copies(
        materialize(rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))),
        "row_key",
    )
    rows = rows.withColumn("node", F.xxhash64("row_key", "copy"))
    text_keys = ["text_key", "text_crc32"]
    hubs = materialize(
        rows.groupBy(*text_keys)
        .agg(F.min("node").alias("b"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    links = rows.join(hubs, text_keys).select(F.col("node").alias("a"), "b")
    assignments = propagate_labels(
        rows.groupBy("node").agg(F.sum("size").alias("size")), links, balance
    )
    return _with_slots(rows.join(assignments, "node")).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "row_key"
    )


def write_shards(documents: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write (slot, doc_id, text) as Parquet to a new directory, partitioned by shard and sorted by slot."""
    join_key = F.struct("doc_id", "text_crc32", "row_key").alias("row")
    texts = (
        documents.select(*_identity(), F.col("text").cast("string"))
        .select(join_key, "text")
        .dropDuplicates(["row"])
    )
    assigned = assignments.select(join_key, "shard", "slot", "doc_id").join(
        texts, "row"
    )
    ordered = (
        assigned.drop("row")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(path)


def propagate_labels(
    nodes: DataFrame, links: DataFrame, balance: ShardingConfig
) -> DataFrame:
    """Return (node, shard) assignments for a graph of distinct nodes (node, size) and links (a, b).

    Linked nodes start evenly distributed and move each round to the shard that holds most of their neighbours.
    Isolated nodes are assigned last, to even out the shard sizes.
    """
    nodes = materialize(nodes)
    edges = _ranked_edges(links)
    # Spark cannot split a skewed right side of a semi join, so deduplicate the keys of high-degree nodes first.
    linked = nodes.join(edges.select("node").distinct(), "node", "left_semi")
    assignments, loads = _assign_to_least_loaded(linked, np.zeros(balance.shards))
    total_size = nodes.agg(F.sum("size")).first()[0] or 0
    edge_count = edges.count()
    assignments = materialize(assignments)
    for iteration in range(balance.rounds):
        proposals = materialize(
            _propose_moves(
                edges, assignments, iteration, max(1, _MOVE_GROUPS // balance.shards**2)
            )
        )
        move_groups = proposals.groupBy(*_MOVE_GROUP_COLUMNS).agg(
            F.sum("size").alias("bytes"), F.sum("gain").alias("gain")
        )
        move_groups = move_groups.toArrow().to_pandas()
        # Move either followers or leaders in each round; two neighbours moving at once would just swap shards.
        plans = [
            select_moves_within_quota(
                move_groups[move_groups["follows"] == follows],
                loads,
                total_size,
                balance,
            )
            for follows in (True, False)
        ]
        accepted = max(plans, key=lambda plan: plan["gain"].sum())
        if accepted.empty:
            break
        accepted_keys = F.broadcast(
            nodes.sparkSession.createDataFrame(
                pa.Table.from_pandas(accepted, columns=_MOVE_GROUP_COLUMNS)
            )
        )
        moves = proposals.join(accepted_keys, _MOVE_GROUP_COLUMNS, "left_semi").select(
            "node", "target"
        )
        updated = assignments.join(moves, "node", "left").withColumn(
            "shard", F.coalesce("target", "shard")
        )
        assignments, loads = materialize(updated.drop("target")), _loads_after_moves(
            accepted, loads
        )
        if accepted["gain"].sum() <= balance.least_gain * edge_count / 2:
            break
    isolated, _ = _assign_to_least_loaded(
        nodes.join(assignments, "node", "left_anti"), loads
    )
    return assignments.unionByName(isolated).select("node", "shard")


def select_moves_within_quota(
    moves: pd.DataFrame, loads: np.ndarray, total_size: int, balance: ShardingConfig
) -> pd.DataFrame:
    """Return the moves (source, target, bytes, gain) that fit the quotas, given each shard's load of linked nodes.

    All moves are accepted initially, so that opposite flows cancel. Those with the lowest gain per byte are then
    rejected while any shard exceeds its maximum load, or the shards' deficit is more than the isolated nodes (the
    remainder of `total_size`) can fill.
    """
    mean_load = total_size / balance.shards
    isolated_size = total_size - loads.sum()
    max_loads = np.maximum(mean_load * (1 + balance.tolerance), loads)
    min_load = mean_load * (1 - balance.tolerance)
    moves = moves.assign(worth=moves["gain"] / moves["bytes"]).sort_values(
        ["worth", *_MOVE_GROUP_COLUMNS]
    )
    while True:
        new_loads = _loads_after_moves(moves, loads)
        deficit = np.maximum(min_load - new_loads, 0)
        uncovered_deficit = np.minimum(
            deficit * max(0, 1 - isolated_size / max(deficit.sum(), 1)),
            loads - new_loads,
        )
        overflow_mask = _covering_prefix_mask(moves, "target", new_loads - max_loads)
        rejected = (
            overflow_mask
            if overflow_mask.any()
            else _covering_prefix_mask(moves, "source", uncovered_deficit)
        )
        if not rejected.any():
            return moves
        moves = moves[~rejected]


def _identity() -> list[Column]:
    """Return the key columns used to join a document to its shard assignment."""
    row_key = F.xxhash64(document_id(), F.col("text").cast("string")).alias("row_key")
    return [document_id(), F.crc32(document_text()).alias("text_crc32"), row_key]


def _covering_prefix_mask(
    moves: pd.DataFrame, shard_col: str, required_bytes: np.ndarray
) -> pd.Series:
    return (
        moves.groupby(shard_col)["bytes"].cumsum() - moves["bytes"]
        < required_bytes[moves[shard_col]]
    )


def _loads_after_moves(moves: pd.DataFrame, loads: np.ndarray) -> np.ndarray:
    inflow, outflow = (
        np.bincount(moves[shard_col], moves["bytes"], len(loads))
        for shard_col in ("target", "source")
    )
    return loads + inflow - outflow


def _ranked_edges(links: DataFrame) -> DataFrame:
    """Return each link in both directions as (node, neighbour, follows). The lower-degree endpoint is the follower."""
    bidirectional = (
        links.select("a", "b").union(links.select("b", "a")).toDF("node", "neighbour")
    )
    edges = materialize(
        bidirectional.where(F.col("node") != F.col("neighbour")).distinct()
    )
    degrees = materialize(edges.groupBy("node").agg(F.count("*").alias("own")))
    ranked = edges.join(degrees, "node").join(
        degrees.toDF("neighbour", "theirs"), "neighbour"
    )
    follows = F.struct("own", "node") < F.struct(
        F.col("theirs").alias("own"), F.col("neighbour").alias("node")
    )
    return materialize(ranked.select("node", "neighbour", follows.alias("follows")))


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, iteration: int, n_buckets: int
) -> DataFrame:
    """Propose a move for each node with more neighbours in another shard than in its own; `gain` is the difference."""
    neighbour_shards = edges.join(
        assignments.select(
            F.col("node").alias("neighbour"), F.col("shard").alias("target")
        ),
        "neighbour",
    )
    votes = neighbour_shards.groupBy("node", "target").agg(
        F.count("*").alias("votes"), F.max("follows").alias("follows")
    )
    votes = votes.join(assignments.withColumnRenamed("shard", "source"), "node")
    is_same_shard = F.col("target") == F.col("source")
    candidate = F.struct(
        "votes",
        "follows",
        F.xxhash64("node", "target", F.lit(iteration)).alias("lot"),
        "target",
    )
    vote_summary = votes.groupBy("node", "source", "size").agg(
        F.max(F.when(~is_same_shard, candidate)).alias("best"),
        F.sum(F.when(is_same_shard, F.col("votes")).otherwise(0)).alias("home"),
    )
    gain = F.col("best.votes") - F.col("home")
    bucket = hash_bucket(n_buckets, "node", F.lit(iteration))
    output_cols = [
        "node",
        "size",
        "source",
        "best.target",
        "best.follows",
        bucket.alias("ticket"),
        gain.alias("gain"),
    ]
    return vote_summary.where(gain > 0).select(*output_cols)


def _assign_to_least_loaded(
    nodes: DataFrame, loads: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Hash nodes into small buckets and assign each, largest first, to the least loaded shard. Also return the loads."""
    bucketed = materialize(
        nodes.withColumn("parcel", hash_bucket(_BUCKETS_PER_SHARD * len(loads), "node"))
    )
    sizes = bucketed.groupBy("parcel").sum("size").collect()
    buckets = sorted(((size, bucket) for bucket, size in sizes), reverse=True)
    load_heap, loads, shards = (
        sorted((load, shard) for shard, load in enumerate(loads)),
        loads.copy(),
        [],
    )
    for size, _ in buckets:
        shards.append(shard := load_heap[0][1])
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
    lookup = {
        "parcel": pa.array([bucket for _, bucket in buckets], pa.int64()),
        "shard": pa.array(shards, pa.int32()),
    }
    assigned = bucketed.join(
        F.broadcast(nodes.sparkSession.createDataFrame(pa.table(lookup))), "parcel"
    )
    return assigned.drop("parcel"), loads


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number each shard's rows in pseudorandom order: the position within a hash bucket plus that bucket's offset."""
    rows = materialize(
        rows.withColumn(
            "lane", hash_bucket(get_shuffle_partitions(rows), "node", "shard")
        )
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    bucket_offsets = rows.groupBy("shard", "lane").count().withColumn("before", offset)
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("node", "doc_id")
    )
    return rows.join(bucket_offsets, ["shard", "lane"]).withColumn(
        "slot", F.col("before") + row_number - 1
    )
