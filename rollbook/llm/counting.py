"""Count 64-bit keys, such as words or byte n-grams, across a corpus, and sum lookup table values per text."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.tables import document_id, document_text, most_frequent
from rollbook.llm.texts import Ragged, run_start_mask, iter_text_slices

KeyExtractor = Callable[[Ragged], Ragged]

MAX_BROADCAST_KEYS = 1 << 19
_MAX_BUFFERED_KEYS = 1 << 21
# Multiples of this step sum exactly in a double, so results don't depend on summation order.
_QUANTIZATION_STEP = 2.0**-32


def count_keys(
    documents: DataFrame, extract_keys: KeyExtractor, train_filter: Column
) -> DataFrame:
    """Count each distinct key across all rows (`uses`) and across rows matching `train_filter` (`learned`).

    Counts are pre-aggregated map-side, so even the most frequent key is shuffled only a few times per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = []
        for batch, texts in iter_text_slices(batches):
            keys = extract_keys(texts)
            train_mask = np.repeat(
                batch.column("learn").to_numpy(zero_copy_only=False), keys.lengths
            )
            for is_train in (True, False):
                unique_keys, counts = np.unique(
                    keys.values[train_mask == is_train], return_counts=True
                )
                buffered_counts.append(
                    (
                        unique_keys,
                        counts.astype(np.uint32),
                        (counts * is_train).astype(np.uint32),
                    )
                )
            if sum(len(chunk[0]) for chunk in buffered_counts) > _MAX_BUFFERED_KEYS:
                buffered_counts = [_merge_counts(buffered_counts)]
                if len(buffered_counts[0][0]) > _MAX_BUFFERED_KEYS // 2:
                    yield pa.record_batch(
                        list(buffered_counts.pop()), ["key", "uses", "learned"]
                    )
        if buffered_counts:
            yield pa.record_batch(
                list(_merge_counts(buffered_counts)), ["key", "uses", "learned"]
            )

    flagged = documents.select(
        document_text(), F.coalesce(train_filter, F.lit(False)).alias("learn")
    )
    partial_counts = flagged.mapInArrow(
        count_partition, "key long, uses long, learned long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("learned").alias("learned")
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, ...]:
    keys, *counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(keys := keys[order]))
    return keys[run_starts], *(
        np.add.reduceat(column[order], run_starts, dtype=np.int64) for column in counts
    )


def sum_over_keys(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    lookup: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """For each distinct (doc_id, text), sum its keys' values from a materialized lookup table (key, uses, values...).

    Up to `max_broadcast_keys` of the most frequent keys are broadcast and looked up map-side. The rest are joined, so
    the table can be any size and hot keys cannot skew the join. Returns doc_id, text_key (a hash of id and text),
    copies (the row's occurrence count), n_keys and a sum for each value column.
    """
    value_columns = [name for name in lookup.columns if name not in ("key", "uses")]
    lookup = lookup.withColumns(
        {
            name: F.rint(F.col(name) / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
            for name in value_columns
        }
    )
    hot_keys = (
        most_frequent(lookup, "uses", max_broadcast_keys)
        .select("key", *value_columns)
        .toArrow()
    )
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        (
            pd.Index(hot_keys["key"].to_numpy()),
            [np.append(hot_keys[name].to_numpy(), 0.0) for name in value_columns],
        )
    )
    columns = ["doc_id", "text_key", "key", "copies", "n_keys", *value_columns]

    def look_up_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, values = broadcast_lookup.value
        for batch, texts in iter_text_slices(batches):
            keys, row_ids = extract_keys(texts), batch.select(["doc_id", "text_key"])
            positions = index.get_indexer(keys.values)
            sums = [
                Ragged(column[positions], keys.offsets).reduce(np.add)
                for column in values
            ]
            # Use text_key as the join key for each row's partial sums to distribute them evenly.
            summary_arrays = [
                batch.column("text_key"),
                np.ones(len(keys), np.int64),
                keys.lengths,
                *sums,
            ]
            yield pa.record_batch([*row_ids.columns, *summary_arrays], columns)
            rare_keys = keys.where(positions < 0)
            null_arrays = [
                pa.nulls(len(rare_keys.values), dtype)
                for dtype in (pa.int64(), pa.int64(), *[pa.float64()] * len(sums))
            ]
            yield pa.record_batch(
                [
                    *row_ids.take(rare_keys.owners).columns,
                    rare_keys.values,
                    *null_arrays,
                ],
                columns,
            )

    schema = ", ".join(
        f"{name} {'double' if name in value_columns else 'long'}" for name in columns
    )
    keyed = documents.select(document_id(), document_text()).withColumn(
        "text_key", F.xxhash64("doc_id", "text")
    )
    partial_sums = keyed.mapInArrow(look_up_keys, schema).join(
        lookup.select("key", F.struct(*value_columns).alias("found")), "key", "left"
    )
    num_copies = F.sum("copies")
    return partial_sums.groupBy("doc_id", "text_key").agg(
        num_copies.alias("copies"),
        (F.sum("n_keys") / num_copies).cast("long").alias("n_keys"),
        *(
            (F.sum(F.coalesce(name, F.col("found")[name])) / num_copies).alias(name)
            for name in value_columns
        ),
    )
