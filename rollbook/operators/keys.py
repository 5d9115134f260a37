"""Deduplication by key and key constraint validation.

All operations are aggregates, so hot keys are reduced by map-side partial aggregation before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.columns import union_with_labels, nullify_nans


class KeyViolation(ValueError):
    """Raised when rows violate a primary key or unique constraint."""


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order`."""
    return _pick_per_key(df, key_columns, order, F.min_by)


def last_per_key(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order`."""
    return _pick_per_key(df, key_columns, order, F.max_by)


def _pick_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in key_columns))
    deduplicated = df.groupBy(*key_columns).agg(
        agg_func(payload, F.struct(*order)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in key_columns else f"_row.{name}" for name in df.columns)
    )


def find_key_violations(
    df: DataFrame, key: str, value_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the duplicate and null values of `key`, which violate a primary key constraint.

    `row_count` counts each key's rows and `version_count` their distinct `value_columns`. NaN is treated as null.
    """
    versions = (
        nullify_nans(df.select(key, *value_columns))
        .groupBy(key, *value_columns)
        .count()
    )
    key_counts = versions.groupBy(key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("version_count")
    )
    return key_counts.where((F.col("row_count") > 1) | F.col(key).isNull())


def require_no_violations(violations: DataFrame) -> None:
    """Raise `KeyViolation`, listing the most frequent keys, if a `find_key_violations` result is not empty."""
    if examples := violations.orderBy(F.desc("row_count")).take(5):
        raise KeyViolation(
            f"null or repeated keys, such as {[row.asDict() for row in examples]}"
        )


def require_unique_keys(keys: Mapping[str, DataFrame]) -> None:
    """Raise `KeyViolation` if any of the named single-column DataFrames contains nulls or duplicates."""
    string_value = F.col("value").cast("string")
    violations = {
        name: find_key_violations(df.toDF("value"), "value").select(
            string_value, "row_count"
        )
        for name, df in keys.items()
    }
    require_no_violations(union_with_labels(violations, "key"))
