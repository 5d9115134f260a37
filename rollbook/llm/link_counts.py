"""Count the similarity links of each shingle set without shuffling candidate pairs.

Jaccard distance is a metric, so any two sets within half the distance threshold of the same anchor are similar. Links
within such a dense cluster are derived from its size. All other candidate pairs are compared locally within tiles.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.parity_sketches import JaccardSimilarity, fold_sketches
from rollbook.llm.texts import Ragged
from rollbook.llm.tiles import assign_to_tiles, group_by_tile
from rollbook.scratch import materialize


def count_links_per_set(
    sets: DataFrame,
    blocks: DataFrame,
    shingles: DataFrame,
    similarity: JaccardSimilarity,
    block_shingles: int,
) -> DataFrame:
    """Return (set_id, n_links), where n_links is the number of other rows similar to any one row of the set.

    `sets` is the materialized (set_id, copies) table. `blocks` holds the candidates (anchor, set_id, doc_id, weight),
    partitioned into blocks that each include their anchor. `shingles` holds their (doc_id, set_id, shingles).
    """

    def count_links(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile.sort_by("block"), similarity)

    copies = sets.select("set_id", "copies")
    members = blocks.select("anchor", "set_id", "doc_id", "weight").distinct()
    # The collected list is bounded: a set has no more anchors than signatures.
    anchors = members.groupBy("set_id").agg(F.collect_list("anchor").alias("anchors"))
    set_metadata = materialize(
        anchors.join(copies, "set_id").join(
            _label_dense_clusters(blocks, shingles, similarity), "set_id", "left"
        )
    )

    clustered = set_metadata.where(F.col("label").isNotNull())
    cluster_sizes = materialize(
        clustered.groupBy("label").agg(F.sum("copies").alias("crowd"))
    )
    cluster_links = clustered.join(cluster_sizes, "label").select(
        "set_id", F.col("crowd") - F.col("copies")
    )

    tiles = assign_to_tiles(
        materialize(members.join(set_metadata, "set_id")),
        "anchor",
        "set_id",
        F.col("weight"),
        block_shingles,
    )
    grouped_tiles = group_by_tile(tiles.join(shingles, ["doc_id", "set_id"]), "anchor")
    tile_links = grouped_tiles.applyInArrow(count_links, "set_id long, links long")
    all_links = tile_links.union(cluster_links).union(
        copies.select("set_id", F.col("copies") - 1)
    )
    return all_links.groupBy("set_id").agg(F.sum("links").alias("n_links"))


def _label_dense_clusters(
    blocks: DataFrame, shingles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return (set_id, label) for sets within half the distance threshold of an anchor that has multiple blocks.

    The label is the qualifying anchor with the most blocks.
    """

    def filter_near_anchor(block: pa.Table) -> pa.Table:
        sets = _index_shingles(_unpack_shingles(block))
        anchor_row = block["set_id"].index(block["anchor"][0]).as_py()
        overlap = _count_common_shingles(sets, anchor_row, np.arange(len(sets)))
        union = sets.lengths + sets.lengths[anchor_row] - overlap
        return block.select(["set_id", "anchor", "blocks"]).filter(
            200 * overlap >= (100 + similarity.percent) * union
        )

    large_groups = group_by_tile(
        blocks.where("blocks > 1").join(shingles, ["doc_id", "set_id"]), "anchor"
    )
    neighbors = large_groups.applyInArrow(
        filter_near_anchor, "set_id long, anchor long, blocks long"
    )
    return neighbors.groupBy("set_id").agg(
        F.max_by("anchor", F.struct("blocks", "anchor")).alias("label")
    )


def _count_tile_links(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Count each set's links to the tile's other block. A pair is counted only under its lowest shared anchor."""
    anchor, low_block, high_block = (
        tile[name][0].as_py() for name in ("anchor", "low_block", "high_block")
    )
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    hashes = _unpack_shingles(tile)
    labels = tile["label"].fill_null(0).to_numpy()
    unlabelled = tile["label"].is_null().to_numpy()
    lower_anchors = [
        {other for other in anchors if other < anchor}
        for anchors in tile["anchors"].to_pylist()
    ]
    sets = _index_shingles(hashes)
    right_start = np.searchsorted(blocks, high_block)
    links = np.zeros(len(tile), np.int64)
    sizes = sets.lengths
    sketches = fold_sketches(hashes)
    for row in range(np.searchsorted(blocks, low_block, side="right")):
        candidates = np.arange(max(row + 1, right_start), len(tile))
        candidates = candidates[
            unlabelled[row]
            | unlabelled[candidates]
            | (labels[candidates] != labels[row])
        ]
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
        candidates = candidates[
            similarity.allows(distances, sizes[candidates] + sizes[row])
        ]
        candidates = candidates[
            [
                lower_anchors[row].isdisjoint(lower_anchors[other])
                for other in candidates.tolist()
            ]
        ]
        if len(candidates):
            size_sums = sizes[candidates] + sizes[row]
            linked = candidates[
                similarity.allows(
                    size_sums - 2 * _count_common_shingles(sets, row, candidates),
                    size_sums,
                )
            ]
            links[row] += copies[linked].sum()
            links[linked] += copies[row]
    return pa.table({"set_id": tile["set_id"], "links": links}).filter(links > 0)


def _unpack_shingles(table: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(packed, np.uint64) for packed in table["shingles"].to_pylist()
    ]


def _index_shingles(hashes: list[np.ndarray]) -> Ragged:
    """Return the sets with each distinct shingle hash replaced by a dense, zero-based index."""
    return Ragged.from_lengths(
        pd.factorize(np.concatenate(hashes))[0], [len(shingles) for shingles in hashes]
    )


def _count_common_shingles(
    sets: Ragged, row: int, candidates: np.ndarray
) -> np.ndarray:
    membership_mask = np.zeros(len(sets.values), bool)
    candidate_sets = sets.take(candidates)
    membership_mask[sets[row]] = True
    return np.add.reduceat(
        membership_mask[candidate_sets.values],
        candidate_sets.offsets[:-1],
        dtype=np.int64,
    )
