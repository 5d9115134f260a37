"""Group near-duplicate documents using an exact Jaccard similarity join over parity sketches.

1. Documents with identical shingle sets are deduplicated into one set.
2. A set that differs from a similar set by at most d shingles shares one of its d + 1 rarest segment signatures with
   it (prefix filtering). Most sets have that many unique signatures and are pruned.
3. Sets that share such a signature form a candidate group, keyed by its most representative set, the anchor.
4. Each candidate group is verified in blocks of bounded size. Only sets still outside the group's largest component
   are then compared across blocks, so the cost of a very large group of near-duplicates is linear in its size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.components import connected_components
from rollbook.llm.link_counts import count_links_per_set
from rollbook.llm.parity_sketches import JaccardSimilarity
from rollbook.llm.tables import (
    broadcast_if_small,
    hash_bucket,
    document_id,
    document_text,
    keeping_only_result,
    most_frequent,
    get_shuffle_partitions,
)
from rollbook.llm.texts import Ragged, run_start_mask, mix64, iter_text_slices
from rollbook.llm.tiles import assign_to_tiles, group_by_tile
from rollbook.scratch import materialize

BLOCK_SHINGLES = 1_000_000
_MIN_WEIGHT = 1_000
_BUCKET_SHINGLES = 1_000_000
_MAX_HOT_SIGNATURES = 1 << 16
_HOT_BATCH_THRESHOLD = 3
_BATCH_BYTES = 16 << 20
_SET_KEY_COLUMNS = ["set_id", "set_check"]


@keeping_only_result
def near_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest id in its group) for each (doc_id, text) row.

    The result is exact, barring 64-bit hash collisions, and the similarity threshold is inclusive. Texts that are null
    or have no words never match. Neither do rows with a null doc_id, which get a null component_id. Duplicate rows are
    all returned, and texts that share an id belong to the same component. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.

    `count_links` adds n_links, the number of other rows with a similar text. Grouping needs only enough links to
    connect each component, but counting needs all of them, so its cost is quadratic for a loosely connected group.
    """
    texts = documents.select(document_id(), document_text())
    profiles = materialize(_profile_sets(texts, similarity))
    is_linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    aggregations = (
        F.min(name).alias(name)
        for name in ("doc_id", "n_shingles", "spare_even", "spare_odd")
    )
    sets = materialize(
        profiles.where(is_linkable)
        .groupBy(*_SET_KEY_COLUMNS)
        .agg(*aggregations, F.count("*").alias("copies"))
    )

    total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = max(
        math.ceil(total_shingles / _BUCKET_SHINGLES), 4 * get_shuffle_partitions(texts)
    )
    shared_signatures = _find_shared_signatures(
        texts, similarity, _find_hot_signatures(profiles), num_buckets
    )
    members = materialize(_group_candidates(shared_signatures, sets))
    shingles = materialize(_compute_member_shingles(texts, members, similarity))
    exact_matches = profiles.where(is_linkable).join(
        sets.select(*_SET_KEY_COLUMNS, F.col("doc_id").alias("first")), _SET_KEY_COLUMNS
    )
    diagonal_tiles = _assign_diagonal_tiles(members, block_shingles)
    within_block_edges = _verify_candidates(diagonal_tiles, shingles, similarity)
    roots = connected_components(
        within_block_edges.union(exact_matches.select("doc_id", "first"))
    )
    cross_block_tiles = materialize(
        _assign_cross_block_tiles(members, roots, block_shingles)
    )
    if not cross_block_tiles.isEmpty():
        merged = connected_components(
            _verify_candidates(cross_block_tiles, shingles, similarity)
        )
        relabelled = roots.join(merged.toDF("root", "above"), "root", "left")
        roots = merged.union(relabelled.select("node", F.coalesce("above", "root")))
    with_roots = profiles.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
    ]
    if not count_links:
        return with_roots.select(*columns)
    with_counts = with_roots.join(
        materialize(
            count_links_per_set(
                sets, diagonal_tiles, shingles, similarity, block_shingles
            )
        ),
        "set_id",
        "left",
    )
    return with_counts.select(
        *columns, F.when(is_linkable, F.col("n_links")).otherwise(0).alias("n_links")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row per group, the one with the smallest id, with all its columns. Rows with a null id are kept.

    If several rows share that id, the one whose text sorts last is kept, with ties broken by the other columns.
    """
    groups = (
        near_duplicate_groups(documents, similarity)
        .where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    dedup_status = groups.agg(
        (F.min("component_id") == F.col("doc_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    dedup_status = materialize(
        dedup_status.where(~F.col("stays") | (F.col("rows") > 1))
    )
    unique_rows = documents.join(
        broadcast_if_small(dedup_status.select("doc_id")), "doc_id", "left_anti"
    )
    row_structs = documents.select("doc_id", F.struct("*").alias("row"))
    duplicate_id_rows = row_structs.join(
        broadcast_if_small(dedup_status.where("stays").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    max_row = F.max_by("row", F.struct("row.text", F.col("row").cast("string"))).alias(
        "row"
    )
    return (
        duplicate_id_rows.groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
        .unionByName(unique_rows)
    )


def _set_ids(sets: Ragged) -> np.ndarray:
    return sets.reduce(np.add).view(np.int64)


def _profile_sets(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute each row's set size, 128-bit set digest and spare signature counts.

    The first row of each batch also lists that batch's hot signatures.
    """

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_text_slices(batches, _BATCH_BYTES):
            profile_chunks = []
            signature_chunks = []
            seen = set()
            for _, text_slice in iter_text_slices([batch]):
                sets = similarity.shingles(text_slice)
                ids = _set_ids(sets)
                signatures = similarity.signatures(sets)
                checksums = _set_ids(Ragged(mix64(sets.values), sets.offsets))
                profile_chunks.append(
                    np.column_stack([sets.lengths, ids, checksums, signatures.spare])
                )
                signature_chunks.append(
                    signatures.values[
                        _mark_first_seen(ids, seen)[signatures.owners]
                    ].astype(np.int32)
                )
            values, counts = np.unique(
                np.concatenate(signature_chunks), return_counts=True
            )
            hot_signatures = pa.StructArray.from_arrays(
                [values, counts], ["signature", "sets"]
            ).filter(counts >= _HOT_BATCH_THRESHOLD)
            hot_column = pa.ListArray.from_arrays(
                [0, *[len(hot_signatures)] * len(batch)], hot_signatures
            )
            yield pa.record_batch(
                [batch.column("doc_id"), *np.concatenate(profile_chunks).T, hot_column],
                [*columns, "hot"],
            )

    columns = ["doc_id", "n_shingles", *_SET_KEY_COLUMNS, "spare_even", "spare_odd"]
    schema = ", ".join(
        [
            *(f"{name} long" for name in columns),
            "hot array<struct<signature int, sets long>>",
        ]
    )
    return texts.mapInArrow(profile_partition, schema)


def _mark_first_seen(ids: np.ndarray, seen: set[int]) -> np.ndarray:
    """Return a mask marking the first occurrence of each unseen id, and add all ids to `seen`."""
    is_first = np.zeros(len(ids), bool)
    for row, value in enumerate(ids.tolist()):
        is_first[row] = value not in seen
        seen.add(value)
    return is_first


def _find_hot_signatures(profiles: DataFrame) -> pd.Series:
    """Map the most frequent signatures to frequency levels (`crowd`) above that of any exactly counted signature."""
    totals = (
        profiles.select(F.inline("hot"))
        .groupBy("signature")
        .agg(F.sum("sets").alias("sets"))
    )
    hot_signatures = most_frequent(
        materialize(totals), "sets", _MAX_HOT_SIGNATURES
    ).toArrow()
    return pd.Series(
        64 + np.log2(hot_signatures["sets"].to_numpy()).astype(np.int8),
        hot_signatures["signature"].to_numpy(),
    )


def _find_shared_signatures(
    texts: DataFrame,
    similarity: JaccardSimilarity,
    hot_signatures: pd.Series,
    num_buckets: int,
) -> DataFrame:
    """Run the pigeonhole join, returning a row for each signature of a set that is hot or shared with another set.

    `crowd` increases with the number of sets that have the signature, and all of them get the same `mark`. Signatures
    are packed into 12 bytes each for the shuffle. Hot signatures need no counting, so they are partitioned by set id.
    """
    broadcast_hot = texts.sparkSession.sparkContext.broadcast(hot_signatures)

    def bucket_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_text_slices(batches, _BATCH_BYTES):
            chunks, seen = [], set()
            for _, text_slice in iter_text_slices([batch]):
                sets = similarity.shingles(text_slice)
                sets = sets.take(np.flatnonzero(_mark_first_seen(_set_ids(sets), seen)))
                signatures, set_indices, _ = similarity.signatures(sets)
                signatures32, ids = (
                    signatures.astype(np.int32),
                    _set_ids(sets)[set_indices],
                )
                partition_keys = np.where(
                    broadcast_hot.value.index.get_indexer(signatures32) < 0,
                    signatures.view(np.int64) >> 32,
                    ids,
                )
                chunks.append(
                    (
                        (partition_keys % num_buckets).astype(
                            np.min_scalar_type(num_buckets)
                        ),
                        signatures32,
                        ids,
                    )
                )
            bucket_ids, signatures32, ids = (
                np.concatenate(column) for column in zip(*chunks)
            )
            order = np.argsort(bucket_ids, kind="stable")
            bounds = np.append(
                np.flatnonzero(run_start_mask(bucket_ids[order])), len(order)
            )
            packed = [
                Ragged(column[order], bounds).to_binary()
                for column in (signatures32, ids)
            ]
            yield pa.record_batch(
                [bucket_ids[order[bounds[:-1]]].astype(np.int64), *packed],
                ["bucket", "short", "ids"],
            )

    def match_bucket(bucket: pa.Table) -> pa.Table:
        signatures32 = np.frombuffer(b"".join(bucket["short"].to_pylist()), np.int32)
        return _match_signatures(
            signatures32,
            np.frombuffer(b"".join(bucket["ids"].to_pylist()), np.int64),
            broadcast_hot.value,
        )

    bucketed = texts.where(F.col("doc_id").isNotNull()).mapInArrow(
        bucket_signatures, "bucket long, short binary, ids binary"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        match_bucket, "set_id long, odd boolean, crowd byte, mark long"
    )


def _match_signatures(
    signatures: np.ndarray, ids: np.ndarray, hot_signatures: pd.Series
) -> pa.Table:
    hot_indices = hot_signatures.index.get_indexer(signatures)
    order = np.flatnonzero(
        (hot_indices >= 0) | pd.Index(signatures).duplicated(keep=False)
    )
    order = order[np.lexsort((ids[order], signatures[order]))]
    order = order[run_start_mask(signatures[order]) | run_start_mask(ids[order])]
    signatures = signatures[order]
    ids = ids[order]
    hot_indices = hot_indices[order]
    starts = np.flatnonzero(run_start_mask(signatures))
    counts = np.diff(starts, append=len(ids))
    freq_levels = np.repeat(np.log2(counts).astype(np.int8), counts)
    group_keys = np.repeat(ids[starts], counts)
    freq_levels[hot_indices >= 0], group_keys[hot_indices >= 0] = (
        hot_signatures.to_numpy()[hot_indices[hot_indices >= 0]],
        signatures[hot_indices >= 0],
    )
    return pa.table(
        {
            "set_id": ids,
            "odd": signatures % 2 == 1,
            "crowd": freq_levels,
            "mark": group_keys,
        }
    ).filter(freq_levels > 0)


def _group_candidates(shared_signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """Return candidate groups as (anchor, set_id, doc_id, weight), such that any two similar sets share an anchor."""
    signature_counts = (
        shared_signatures.groupBy("set_id", "odd", "crowd", "mark")
        .count()
        .join(sets, "set_id")
    )
    band_window = Window.partitionBy(*_SET_KEY_COLUMNS, "odd")
    # Remaining length of the rarest-first prefix after excluding signatures unique to this set.
    prefix_length = F.when(F.col("odd"), F.col("spare_odd")).otherwise(
        F.col("spare_even")
    ) + F.sum("count").over(band_window)
    num_rarer = F.sum("count").over(band_window.orderBy("crowd", "mark")) - F.col(
        "count"
    )
    prefixes = signature_counts.select(
        "mark",
        "set_id",
        "doc_id",
        "n_shingles",
        prefix_length.alias("room"),
        num_rarer.alias("rarer"),
    )
    prefixes = materialize(prefixes.where("rarer < room"))
    anchor = F.max_by("set_id", F.struct("room", "set_id")).alias("anchor")
    anchors = materialize(
        prefixes.groupBy("mark")
        .agg(anchor, F.count("*").alias("sets"))
        .where("sets > 1")
    )
    weight = (F.col("n_shingles") + _MIN_WEIGHT).alias("weight")
    return (
        prefixes.join(anchors, "mark")
        .select("anchor", "set_id", "doc_id", weight)
        .distinct()
    )


def _compute_member_shingles(
    texts: DataFrame, members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_slice in iter_text_slices(batches):
            sets = similarity.shingles(text_slice)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "set_id": _set_ids(sets),
                    "shingles": sets.to_binary(),
                }
            )

    member_texts = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    return member_texts.mapInArrow(
        compute_shingles, "doc_id long, set_id long, shingles binary"
    ).dropDuplicates(["doc_id", "set_id"])


def _assign_diagonal_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set to one block of its candidate group, and replicate the anchor to every block."""
    block_counts = materialize(
        members.groupBy("anchor").agg(
            F.ceil(F.sum("weight") / block_shingles).alias("blocks")
        )
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = F.array(hash_bucket(F.col("blocks"), "set_id", "anchor"))
    block = F.explode(
        F.when(F.col("set_id") == F.col("anchor"), all_blocks).otherwise(hashed_block)
    )
    assignments = members.join(block_counts, "anchor").withColumn("block", block)
    return assignments.withColumns(
        {
            "label": F.col("doc_id"),
            "low_block": F.col("block"),
            "high_block": F.col("block"),
        }
    )


def _assign_cross_block_tiles(
    members: DataFrame, roots: DataFrame, block_shingles: int
) -> DataFrame:
    """Tile multi-block candidate groups so each set outside the largest component is compared with all the others."""
    large_groups = (
        members.groupBy("anchor")
        .agg(F.sum("weight").alias("all"))
        .where(F.col("all") > block_shingles)
    )
    labelled = members.join(materialize(large_groups), "anchor", "left_semi").join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    labelled = materialize(labelled.withColumn("label", F.coalesce("root", "doc_id")))
    return assign_to_tiles(
        labelled, "anchor", "set_id", F.col("weight"), block_shingles
    )


def _verify_candidates(
    assignments: DataFrame, shingles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return edges (a, b) connecting the labels of similar sets. Each tile emits fewer edges than it has rows."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        blocks = tile["block"].to_numpy()
        labels = tile["label"].to_numpy()
        left_end = np.searchsorted(blocks, tile["low_block"][0].as_py(), side="right")
        sets = [
            np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
        ]
        merged = similarity.merge_labels(
            sets,
            labels,
            left_end,
            np.searchsorted(blocks, tile["high_block"][0].as_py()),
        )
        return pa.table({"a": labels[merged != labels], "b": merged[merged != labels]})

    columns = ["anchor", "low_block", "high_block", "block", "label", "shingles"]
    candidates = assignments.join(shingles, ["doc_id", "set_id"]).select(*columns)
    return group_by_tile(candidates, "anchor").applyInArrow(
        verify_tile, "a long, b long"
    )
