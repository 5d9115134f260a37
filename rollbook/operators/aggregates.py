"""Grouped means and row counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.functions.values import nan_to_null
from rollbook.operators.columns import union_with_labels


def group_mean(
    df: DataFrame, key: str, value_col: str, *, count: str, mean: str
) -> DataFrame:
    """Return the row count and the mean of `value_col` for each non-null key. The mean ignores null and NaN."""
    groups = df.dropna(subset=[key]).groupBy(key)
    return groups.agg(
        F.count("*").alias(count), F.avg(nan_to_null(value_col)).alias(mean)
    )


def row_counts(
    dfs: Mapping[str, DataFrame], label_col: str, count: str = "row_count"
) -> DataFrame:
    """Return one row per named DataFrame with its row count, or 0 if it is empty."""
    return union_with_labels(
        {name: df.agg(F.count("*").alias(count)) for name, df in dfs.items()}, label_col
    )


class RowCounter:
    """Counts rows as they are written to a sink, to avoid re-reading the output."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._observation, F.count("*").alias("rows"))

    @property
    def count(self) -> int:
        """The row count, available once the observed DataFrame is written. It is 0 if the optimizer proved it empty."""
        return self._observation.get.get("rows", 0)


def content_digest(df: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order and file layout."""
    hashes = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)")
    count, hash_sum = df.agg(F.count("*"), F.sum(hashes)).first()
    return f"{count}-{int(hash_sum or 0) % 2**64:016x}"
