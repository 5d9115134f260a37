"""Normalize column names, types and missing values across sources, and union the results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Missing dict keys become null.

    Uses Arrow, which, unlike a plain list, starts no Python worker and gives the optimizer size statistics.
    """
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def to_arrow_table(rows: Iterable[Sequence | Mapping], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising `ValueError` if any would collide."""
    names = [name.lower() for name in df.columns]
    if collisions := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"column names collide when case is ignored: {collisions}")
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to a schema by name, ignoring case and order, and cast them. Raises on missing or extra columns."""
    df = lowercase_columns(df)
    expected_cols = {name.lower() for name in schema.names}
    if expected_cols != set(df.columns):
        raise ValueError(f"expected the columns {schema.names}, got {df.columns}")
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        *(
            F.col(field.name.lower()).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def nullify_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return _replace_with_null(df, math.nan, "double")


def nullify_blanks(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, so missing values have a single representation."""
    return _replace_with_null(nullify_nans(df), "", "string")


def _replace_with_null(
    df: DataFrame, value: float | str, column_type: str
) -> DataFrame:
    return df.replace(
        value, None, [name for name, dtype in df.dtypes if dtype == column_type]
    )


def suffix_colliding_columns(
    df: DataFrame, other_cols: Iterable[str], join_key: str, suffix: str
) -> DataFrame:
    """Add a suffix to non-key columns whose names also appear on the other side of a join."""
    return df.withColumnsRenamed(
        {name: name + suffix for name in other_cols if name != join_key}
    )


def union_by_name(
    spark: SparkSession, dfs: Iterable[DataFrame], default_schema: StructType
) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates.

    Returns an empty DataFrame with `default_schema` if there are no inputs.
    """
    dfs = list(dfs) or [create_local_dataframe(spark, [], default_schema)]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union one or more named DataFrames, adding a leading column with the name of each row's source."""
    labeled = [df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()]
    return union_by_name(labeled[0].sparkSession, labeled, labeled[0].schema)
