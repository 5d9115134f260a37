"""Partition the pairwise comparisons within each group into tiles, to bound task size."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rollbook.llm.tables import hash_bucket, explode_range
from rollbook.scratch import materialize


def assign_to_tiles(
    df: DataFrame, group_col: str, row_id: str, weight: Column, block_weight: int
) -> DataFrame:
    """Split each group of a materialized table into blocks; replicate each `block` to its tiles (low_block, high_block).

    Each pair of rows in a group is covered by exactly one tile, unless they share a `label`, which means they need no
    comparison. If the largest label exceeds one block, its blocks are never paired with each other, so the cost of a
    group that is mostly duplicates is linear in its size rather than quadratic.
    """
    label_weights = df.groupBy(group_col, "label").agg(F.sum(weight).alias("all"))
    large_label = F.when(
        F.col("label").isNotNull() & (F.col("all") > block_weight),
        F.struct("all", "label"),
    )
    largest_weight = F.coalesce(F.max(large_label)["all"], F.lit(0))
    layouts = label_weights.groupBy(group_col).agg(
        F.max(large_label)["label"].alias("largest"),
        F.ceil(largest_weight / block_weight).alias("inner"),
        F.ceil((F.sum("all") - largest_weight) / block_weight).alias("outer"),
    )
    has_largest_label = F.col("label") == F.col("largest")
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    block = F.when(
        has_largest_label, num_outer + hash_bucket(num_inner, row_id)
    ).otherwise(hash_bucket(num_outer, row_id))
    with_block = df.join(materialize(layouts), group_col).withColumn("block", block)
    paired = with_block.withColumn(
        "partner",
        explode_range(
            F.when(has_largest_label, num_outer).otherwise(num_outer + num_inner)
        ),
    )
    tile_cols = (
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
    )
    return paired.select(*df.columns, "block", *tile_cols)


def group_by_tile(tiled_df: DataFrame, group_col: str) -> GroupedData:
    """Group rows by tile. Without the repartition, a join's shuffle on `group_col` would leave a group in one task."""
    tile_cols = [group_col, "low_block", "high_block"]
    return tiled_df.repartition(*tile_cols).groupBy(*tile_cols)
