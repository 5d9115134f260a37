"""Assign surrogate keys to categorical values in order of first appearance. Null is treated as a regular value."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.operators.numbering import get_next_id, number_rows


@dataclass(frozen=True)
class Dimension:
    """A dimension table (`key`, `name`) for the source column `value`. The unique `order` column gives arrival order."""

    value: str
    order: str
    key: str
    name: str

    def build(self, df: DataFrame) -> DataFrame:
        """Assign keys starting at 1 to the distinct values, with each value's row count in `record_count`."""
        numbered = number_rows(self._appearances(df), self.key, ["_first"])
        return numbered.select(self.key, self.name, "record_count")

    def additions(self, dim_df: DataFrame, df: DataFrame) -> DataFrame:
        """Return the new values to append to an existing dimension, with keys continuing from its maximum."""
        existing = dim_df.select(F.col(self.name).alias("_known"))
        new_values = self._appearances(df).join(
            existing, F.col(self.name).eqNullSafe(F.col("_known")), "left_anti"
        )
        return number_rows(
            new_values, self.key, ["_first"], get_next_id(dim_df, self.key)
        ).select(self.key, self.name)

    def attach(self, df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Add each row's surrogate key. If a name is duplicated in the dimension, its lowest key is used."""
        key_lookup = dim_df.groupBy(F.col(self.name).alias(self.value)).agg(
            F.min(self.key).alias(self.key)
        )
        return lookup_join(
            df, key_lookup, self.value, "left", row_id=[self.order], match_nulls=True
        )

    def _appearances(self, df: DataFrame) -> DataFrame:
        by_value = df.groupBy(F.col(self.value).alias(self.name))
        return by_value.agg(
            F.min(self.order).alias("_first"), F.count("*").alias("record_count")
        )
