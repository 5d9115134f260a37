"""Global ranking without a single-partition window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.operators.numbering import number_rows


def rank_descending(
    df: DataFrame, value_column: str, rank_column: str, row_id: str
) -> DataFrame:
    """Rank rows by `value_column` in descending order with nulls last. Ties share a rank, as in 1, 2, 2, 4.

    Rows are numbered in order, using the unique `row_id` as a tiebreaker so that a frequent value can span many
    partitions. A value's rank is then its minimum row number.
    """
    numbered = number_rows(df, "_position", [F.desc_nulls_last(value_column), row_id])
    ranks = numbered.groupBy(value_column).agg(F.min("_position").alias(rank_column))
    return lookup_join(
        numbered, ranks, value_column, row_id=[row_id], match_nulls=True
    ).drop("_position")
