"""Pack documents into training sequences with minimal padding and balanced compute cost."""

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.byte_pairs import CachedWordEncoder
from rollbook.llm.tables import broadcast_model, hash_bucket, document_id, document_text
from rollbook.llm.texts import Ragged, iter_text_slices

_ENCODE_BATCH_BYTES = 2 << 20
_CHUNK_SCHEMA = (
    "doc_id long, text_key long, salt long, start long, doc_tokens long, ids binary"
)
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Sequences hold `capacity` tokens, and `end_id` is the end-of-document token.

    Documents are packed in pools (hash buckets) of about `pool_bytes` of text, which bounds memory per task.
    Total padding per pool is less than one sequence.
    """

    capacity: int = 2048
    end_id: int = 1
    hidden_size: int = 2048
    pool_bytes: int = 4 << 20

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the compute cost of `length` tokens, normalized so that the linear cost per token is 1.

        For L tokens, a layer of hidden size d takes 24 d^2 L FLOPs, plus 4 d L^2 for attention.
        """
        return length + length * length / (6 * self.hidden_size)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize (doc_id, text) and assign every token to exactly one sequence. Token ids are shuffled once.

    Returns one row per document piece: doc_id, start (token offset in the document), length, doc_tokens,
    sequence_id (unique, not consecutive), offset (in the sequence), cost, and ids (little-endian uint32).

    A null or empty text yields only the end-of-document token. Texts of any length are split to fit. Duplicate rows
    are packed once per occurrence, and a null doc_id stays null. Ties in length are broken by doc_id. Other columns
    are ignored, and empty input returns no rows.
    """
    encoder = CachedWordEncoder.load(tokenizer_path)
    dtype = np.min_scalar_type(max(encoder.id_count, config.end_id))
    broadcast_encoder = broadcast_model(documents.sparkSession, encoder)
    texts = documents.select(
        document_id(), F.make_valid_utf8(document_text()).alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 1
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch, data in iter_text_slices(batches, _ENCODE_BATCH_BYTES):
            yield _chunk_documents(
                batch,
                _salt_duplicates(batch, seen),
                broadcast_encoder.value.encode(data),
                dtype,
                config,
            )

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, dtype, config)

    chunks = texts.withColumn("text_key", F.xxhash64("doc_id", "text")).mapInArrow(
        tokenize_and_chunk, _CHUNK_SCHEMA
    )
    pool_id = hash_bucket(
        math.ceil(total_bytes / config.pool_bytes), "text_key", "salt", "start"
    )
    return (
        chunks.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded token ids, piece lengths (for the attention mask) and cost."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("cost").alias("cost")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths"), "cost"
    )


def assign_to_sequences(
    lengths: list[int], config: PackingConfig
) -> list[tuple[int, int, int, int, int]]:
    """Greedily assign items, longest first, to the lowest-cost sequence with enough free capacity.

    Uses the minimum number of sequences that hold all tokens. An item that fits in none fills the sequence with the
    most free capacity, and the remainder is requeued. Returns (item, offset in the item, length, sequence, offset in
    the sequence) for each piece.
    """
    queue = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(queue)
    capacity_heap = [
        (-config.capacity, 0.0, sequence)
        for sequence in range(math.ceil(sum(lengths) / config.capacity))
    ]
    cost_heap, pieces = [], []
    while queue:
        neg_length, item, item_offset = heapq.heappop(queue)
        # Lengths are non-increasing, so a sequence with capacity for this item also has capacity for any later one.
        while capacity_heap and capacity_heap[0][0] <= neg_length:
            neg_free_capacity, cost, sequence = heapq.heappop(capacity_heap)
            heapq.heappush(cost_heap, (cost, sequence, neg_free_capacity))
        if cost_heap:
            cost, sequence, neg_free_capacity = heapq.heappop(cost_heap)
        else:
            neg_free_capacity, cost, sequence = heapq.heappop(capacity_heap)
            heapq.heappush(
                queue,
                (neg_length - neg_free_capacity, item, item_offset - neg_free_capacity),
            )
        length = min(-neg_length, -neg_free_capacity)
        pieces.append(
            (item, item_offset, length, sequence, config.capacity + neg_free_capacity)
        )
        if neg_free_capacity + length:
            heapq.heappush(
                capacity_heap,
                (neg_free_capacity + length, cost + config.cost(length), sequence),
            )
    return pieces


def _salt_duplicates(batch: pa.RecordBatch, seen: Counter) -> np.ndarray:
    """Return salts that spread duplicate rows across pools: 0 for a task's first occurrence, then a new value each."""
    partition_prefix = TaskContext.get().partitionId() << 32
    salts = []
    for key in batch.column("text_key").to_pylist():
        salts.append(partition_prefix + seen[key] if key in seen else 0)
        seen[key] += 1
    return np.array(salts, np.int64)


def _chunk_documents(
    batch: pa.RecordBatch,
    salts: np.ndarray,
    encoded: list[np.ndarray],
    dtype: np.dtype,
    config: PackingConfig,
) -> pa.RecordBatch:
    """Append the end-of-document token to each document and split it into chunks of at most `capacity` tokens."""
    end_token = np.array([config.end_id], dtype)
    ids = np.concatenate(
        [part for document in encoded for part in (document, end_token)]
    )
    doc_lengths = np.array([len(document) + 1 for document in encoded])
    chunk_starts = [
        (row, start)
        for row, length in enumerate(doc_lengths)
        for start in range(0, length, config.capacity)
    ]
    row_indices, starts = np.array(chunk_starts).T
    return pa.record_batch(
        {
            "doc_id": batch.column("doc_id").take(row_indices),
            "text_key": batch.column("text_key").take(row_indices),
            "salt": salts[row_indices],
            "start": starts,
            "doc_tokens": doc_lengths[row_indices],
            "ids": Ragged.from_lengths(
                ids, np.minimum(doc_lengths[row_indices] - starts, config.capacity)
            ).to_binary(),
        }
    )


def _pack_pool(pool: pa.Table, dtype: np.dtype, config: PackingConfig) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_key", "start")]
    )
    chunks = [np.frombuffer(ids, dtype) for ids in pool["ids"].to_pylist()]
    items, starts, lengths, sequences, offsets = np.array(
        assign_to_sequences([len(ids) for ids in chunks], config)
    ).T
    ids = np.concatenate(
        [
            chunks[item][start : start + length]
            for item, start, length in zip(items, starts, lengths)
        ],
        dtype="<u4",
    )
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(items),
            "start": pool["start"].to_numpy()[items] + starts,
            "length": lengths,
            "doc_tokens": pool["doc_tokens"].take(items),
            "sequence_id": (pool["pool"][0].as_py() << 32) + sequences,
            "offset": offsets,
            "cost": config.cost(lengths),
            "ids": Ragged.from_lengths(ids, lengths).to_binary(),
        }
    )
