"""Size estimation and hot key detection for deciding when to broadcast or salt a join.

These statistics only affect the execution plan, never the result.
"""

import math
import re
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from rollbook.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.rollbook.hotKeyMinRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Expected sample count for a key at the hot key threshold, which estimates its size to within about 10%.
_SAMPLED_ROWS_PER_SLICE = 100

# In-memory size of each field in a row, excluding variable-length string data.
_BYTES_PER_VALUE = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. It triggers no job, but is far too high after a filter or an aggregate."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan is an unfiltered file scan, whose measured size could only exceed the estimate."""
    return _get_plan_operators(rows) <= {"Project", "Relation", "Union"}


def materialize_if_shuffled(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame if recomputing it would repeat a shuffle."""
    return (
        materialize(rows)
        if _get_plan_operators(rows) & {"Aggregate", "Join", "Window"}
        else rows
    )


def _get_plan_operators(rows: DataFrame) -> set[str]:
    return set(
        re.findall(
            r"^[ :+-]*(\w+)",
            rows._jdf.queryExecution().optimizedPlan().treeString(),
            re.MULTILINE,
        )
    )


def measured_bytes(rows: DataFrame) -> int:
    """Scan the DataFrame to measure its uncompressed size in bytes."""
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in rows.schema), F.lit(8).cast("bigint")
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # A nested value takes at least two characters of JSON for each eight-byte slot in memory.
        return 8 + 4 * F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return F.lit(8)


def find_hot_keys(rows: DataFrame, key: str) -> dict[Hashable, int]:
    """Return the salt bucket count for each key with too many rows for one shuffle partition.

    Per-key and total row counts are estimated in one sampling pass over the key column. Each hot key fills a
    partition, so the number of hot keys is roughly bounded by the number of shuffle partitions.
    """
    num_partitions, min_rows = _get_skew_settings(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / min_rows)
    observation = Observation()
    key_counts = (
        rows.select(key)
        .sample(fraction, seed=1)
        .groupBy(key)
        .agg((F.count("*") / fraction).alias("_rows"))
    )
    candidates = materialize(
        key_counts.observe(observation, F.sum("_rows").alias("total")).where(
            F.col("_rows") > min_rows
        )
    )
    rows_per_partition = max(
        (observation.get.get("total") or 0) / num_partitions, min_rows
    )
    return {
        value: _compute_salt_buckets(row_count, rows_per_partition)
        for value, row_count in candidates.where(
            F.col("_rows") > rows_per_partition
        ).collect()
    }


class SkewJoinPlan(NamedTuple):
    """The partition count for a multi-way join and, in `slices`, each table's salt bucket count per hot key.

    `partitions` is None if the session's shuffle partitions suffice and the join adds too few rows to mislead adaptive
    execution. Otherwise it is at least the shuffle partition count, since a lower value would trigger a second shuffle.
    """

    partitions: int | None
    slices: list[dict[Hashable, int]]


def plan_skew_join(children: Sequence[DataFrame], key: str) -> SkewJoinPlan:
    """Plan a multi-way join on one key based on its output size, which adaptive execution cannot predict.

    Skew is measured by a key's output rows, the product of its per-table row counts, since modest counts can fan out
    to more than a task can write. Counts are exact, so a key is only salted in tables where it has rows. At most one
    key per partition is collected to the driver.

    Each task sorts its share of the input, so input size determines the partition count: one for every
    `spark.sql.files.maxPartitionBytes` in memory. With a fixed count, large tables would spill entirely to disk.
    """
    spark = children[0].sparkSession
    shuffle_partitions, min_rows = _get_skew_settings(spark)
    value_count = sum(
        F.col("_row_counts")[i] * len(df.columns) for i, df in enumerate(children)
    )
    metrics = (
        F.sum("_input").alias("in"),
        F.sum("_output").alias("out"),
        F.sum(value_count).alias("values"),
    )
    # Compute totals and hot key candidates in one pass; the totals then determine which candidates are hot.
    observation = Observation()
    join_sizes = _compute_join_sizes(children, key).observe(observation, *metrics)
    candidates = materialize(
        join_sizes.where(F.col("_output") > min_rows).drop("_input")
    )
    total_input_rows, total_output_rows, total_values = (
        observation.get.get(name) or 0 for name in ("in", "out", "values")
    )
    max_partition_bytes = spark._jconf.filesMaxPartitionBytes()
    num_partitions = max(
        shuffle_partitions,
        math.ceil(total_values * _BYTES_PER_VALUE / max_partition_bytes),
    )
    rows_per_partition = max(total_output_rows / num_partitions, min_rows)

    salt_buckets = [{} for _ in children]
    for value, row_counts, output_rows in candidates.where(
        F.col("_output") > rows_per_partition
    ).collect():
        for child_buckets, num_buckets in zip(
            salt_buckets,
            _allocate_salt_buckets(
                row_counts, cells=_compute_salt_buckets(output_rows, rows_per_partition)
            ),
        ):
            if num_buckets > 1:
                child_buckets[value] = num_buckets
    has_high_fanout = (
        total_output_rows - total_input_rows
        > min_rows * spark.sparkContext.defaultParallelism
    )
    return SkewJoinPlan(
        (
            num_partitions
            if num_partitions > shuffle_partitions
            or has_high_fanout
            or any(salt_buckets)
            else None
        ),
        salt_buckets,
    )


def _compute_join_sizes(children: Sequence[DataFrame], key: str) -> DataFrame:
    """Return each key's per-table `_row_counts`, their sum as `_input`, and its left join row count as `_output`."""
    keys = reduce(
        DataFrame.union,
        (df.select(key, F.lit(i).alias("_no")) for i, df in enumerate(children)),
    )
    row_counts = [F.count_if(F.col("_no") == i) for i in range(len(children))]
    output_rows = math.prod(
        F.greatest(count.cast("double"), F.lit(1.0)) for count in row_counts
    )
    grouped = keys.dropna().groupBy(key)
    return grouped.agg(
        F.array(*row_counts).alias("_row_counts"),
        sum(row_counts).alias("_input"),
        output_rows.alias("_output"),
    )


def _allocate_salt_buckets(row_counts: Sequence[int], cells: int) -> list[int]:
    """Return per-table bucket counts that multiply to `cells`, splitting the largest buckets to limit replication."""
    bucket_counts = [1] * len(row_counts)
    while math.prod(bucket_counts) < cells:
        largest_index = max(
            range(len(bucket_counts)), key=lambda i: row_counts[i] / bucket_counts[i]
        )
        bucket_counts[largest_index] *= 2
    return bucket_counts


def get_salt_bucket_count(key: str, hot_keys: Mapping[Hashable, int]) -> Column:
    """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    keys_by_bucket_count = defaultdict(list)
    for value, num_buckets in hot_keys.items():
        if value is not None:
            keys_by_bucket_count[num_buckets].append(value)
    result = F.when(F.col(key).isNull(), hot_keys.get(None, 1))
    for num_buckets, values in keys_by_bucket_count.items():
        result = result.when(F.col(key).isin(values), num_buckets)
    return result.otherwise(1)


def _get_skew_settings(spark: SparkSession) -> tuple[int, int]:
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    return int(spark.conf.get("spark.sql.shuffle.partitions")), max(min_rows, 1)


def _compute_salt_buckets(rows: float, rows_per_partition: float) -> int:
    """Return a bucket count that caps each bucket at 1/8 of a partition, since several may hash to the same partition.

    Rounding up to a power of two keeps the expression built by `get_salt_bucket_count` short.
    """
    return 2 ** math.ceil(math.log2(8 * rows / rows_per_partition))
