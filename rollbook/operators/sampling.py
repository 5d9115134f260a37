"""Deterministic stratified sampling with a fixed sample size per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join


def sample_per_group(
    df: DataFrame, group_column: str, row_id: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` rows uniformly per group, or all rows of a smaller group, and add the exact `group_size`.

    Rows with the lowest hashes of their unique id are selected, so the sample doesn't depend on the physical layout.
    To avoid sorting a whole group in one task, hashes are first counted in log2 buckets. Only the lowest buckets
    needed to cover `sample_size` rows are ranked, which is at most about twice that many rows.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(row_id, F.lit(seed)), 11)
    hashed = df.withColumns(
        {"_ticket": row_hash, "_magnitude": F.floor(F.log2(row_hash + 1))}
    )

    group_window = Window.partitionBy(group_column)
    histogram = hashed.groupBy(group_column, "_magnitude").count()
    preceding_count = F.sum("count").over(group_window.orderBy("_magnitude")) - F.col(
        "count"
    )
    cutoffs = (
        histogram.withColumn("_lower", preceding_count)
        .groupBy(group_column)
        .agg(
            F.max(F.when(F.col("_lower") < sample_size, F.col("_magnitude"))).alias(
                "_cutoff"
            ),
            F.sum("count").alias("group_size"),
        )
    )

    with_cutoffs = lookup_join(
        hashed, cutoffs, group_column, row_id=[row_id], match_nulls=True
    )
    candidates = with_cutoffs.where(F.col("_magnitude") <= F.col("_cutoff"))
    ranked = candidates.withColumn(
        "_rank", F.row_number().over(group_window.orderBy("_ticket", row_id))
    )
    return ranked.where(F.col("_rank") <= sample_size).select(*df.columns, "group_size")
