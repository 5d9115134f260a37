"""Tests that sharding balances shard sizes, co-locates linked documents and assigns contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict

from rollbook.llm.sharding import (
    ShardingConfig,
    propagate_labels,
    shard_documents,
    write_shards,
)
from rollbook.llm.tables import explode_copies
from rollbook.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


def test_shards_are_balanced_and_colocate_duplicates(spark, out):
    rng = random.Random(12)
    texts = [generate_prose(rng, rng.randint(1, 8)) for _ in range(1_000)]
    hot_text = texts[0]
    texts += (
        [hot_text] * 600
        + texts[1:60] * 2
        + EDGE_CASE_TEXTS
        + [generate_prose(rng, 400)]
    )
    rows = [*enumerate(texts), (70, texts[70]), (None, "no id"), (None, "no id")]
    assignments_df = materialize(
        shard_documents(documents(spark, rows), ShardingConfig(shards=8))
    )
    assignments = assignments_df.collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded
    )
    shard_sizes = Counter()
    slots = defaultdict(list)
    shard_sizes_by_checksum = defaultdict(Counter)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        shard_sizes_by_checksum[row.text_crc32][row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.03 * min(shard_sizes.values())
    assert max(
        shard_sizes_by_checksum.pop(zlib.crc32(hot_text.encode())).values()
    ) > 0.8 * min(shard_sizes.values())
    assert sum(len(shards) > 1 for shards in shard_sizes_by_checksum.values()) <= 2

    write_shards(documents(spark, rows), assignments_df, out)
    assert Counter(
        map(tuple, spark.read.parquet(out).select("doc_id", "text").collect())
    ) == Counter(rows)


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    rows = [(i, f"text {i:04}") for i in range(1_000)] + [(None, "text same")] * 500
    assignments = shard_documents(
        documents(spark, rows), ShardingConfig(shards=10, rounds=2)
    ).collect()
    rows_per_shard = Counter(row.shard for row in assignments)
    assert Counter(row.doc_id for row in assignments) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert len(rows_per_shard) == 10 and all(
        145 <= count <= 155 for count in rows_per_shard.values()
    )


def test_exploded_copies_are_numbered_contiguously_across_runs(spark):
    counts = {"none": 0, "one": 1, "a run": 4, "runs and a rest": 11}
    exploded_df = explode_copies(
        spark.createDataFrame(counts.items(), "name string, copies long"),
        "name",
        run_length=4,
    )
    expected = [(name, copy) for name, count in counts.items() for copy in range(count)]
    assert sorted(map(tuple, exploded_df.collect())) == sorted(expected)


def test_write_preserves_rows_with_same_id_and_colliding_checksums(spark, out):
    rows = [(None, "plumless"), (None, "buckeroo"), (1, None), (1, "")]
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    write_shards(
        documents(spark, rows),
        shard_documents(documents(spark, rows), ShardingConfig(shards=2)),
        out,
    )
    assert Counter(
        map(tuple, spark.read.parquet(out).select("doc_id", "text").collect())
    ) == Counter(rows)


def test_label_propagation_reduces_edge_cut_within_balance_tolerance(spark):
    rng = random.Random(13)
    edges = [
        (node, node - node % 20 + rng.randrange(20))
        for node in range(800)
        for _ in range(4)
    ]
    nodes_df = spark.range(800, numPartitions=2).selectExpr("id AS node", "10L AS size")
    config = ShardingConfig(shards=4, tolerance=0.1, rounds=5)
    shards = dict(
        propagate_labels(
            nodes_df, spark.createDataFrame(edges, "a long, b long"), config
        ).collect()
    )
    assert len(shards) == 800 and all(
        180 <= count <= 220 for count in Counter(shards.values()).values()
    )
    assert sum(shards[a] != shards[b] for a, b in edges) < 0.25 * len(edges)


def test_empty_input_returns_no_assignments(spark):
    assert (
        shard_documents(documents(spark, []), ShardingConfig(shards=3)).collect() == []
    )
