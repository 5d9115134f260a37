"""Set-based updates, deletes and upserts. Each is a lazy transformation, so several can be chained into one write."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.values import holds
from rollbook.operators.joins import reconcile

_NEW = "_new"


def update_where(
    target: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Set columns to constants or expressions on matching rows. All expressions use the pre-update values."""
    return target.withColumns(
        {
            name: F.when(condition, F.lit(value)).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows that match `condition`. Rows where it evaluates to null are kept."""
    return target.where(~holds(condition))


def delete_keys(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Drop the rows, one per key, whose key is listed. Null, absent and repeated keys do nothing."""
    return target.join(keys.select(key).distinct(), key, "left_anti").select(
        *target.columns
    )


def update_from(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Update matching rows with the columns in `updates`, which must have one row per key. Add an `updated` flag."""
    update_columns = [name for name in updates.columns if name != key]
    joined = target.join(
        updates.select(key, F.struct(*update_columns).alias(_NEW)), key, "left"
    )
    is_match = F.col(_NEW).isNotNull()
    updated = update_where(
        joined, is_match, {name: F.col(_NEW)[name] for name in update_columns}
    )
    return updated.select(*target.columns, is_match.alias("updated"))


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows from `source` by key. Add an `outcome` column: kept, replaced or inserted."""
    joined = reconcile(target, source.select(*target.columns), key, _NEW)
    merged = update_where(
        joined,
        F.col("in_right"),
        {name: F.col(name + _NEW) for name in target.columns if name != key},
    )
    outcome = (
        F.when(~F.col("in_right"), "kept")
        .when(F.col("in_left"), "replaced")
        .otherwise("inserted")
    )
    return merged.select(*target.columns, outcome.alias("outcome"))
