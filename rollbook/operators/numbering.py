"""Consecutive row numbering without moving all rows to a single partition.

Rows are materialized in sorted range partitions, and a row's number is its partition's offset plus its position in
that partition. Only one count per shuffle partition is collected. Materialization comes first because range
boundaries are sampled and could differ between the counting pass and a later one.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.scratch import materialize

SLICE, PLACE = "_slice", "_place"

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_ROW_POSITION_MASK = (1 << 33) - 1
_NAME_DIGITS = 20


def sorted_slices(
    df: DataFrame, order: Sequence[Column | str], count: int | None = None
) -> DataFrame:
    """Range-partition and sort rows, adding the partition id (`SLICE`) and position in it (`PLACE`), both 0-based.

    Uses `count` partitions, or lets Spark choose. `order` must end in a unique column so that otherwise tied rows can
    span partitions. Range boundaries can change on recomputation, so materialize the result before use.
    """
    position = F.monotonically_increasing_id().bitwiseAND(_ROW_POSITION_MASK)
    sorted_df = (
        df.repartitionByRange(count, *order).sortWithinPartitions(*order)
        if count
        else df.orderBy(*order)
    )
    return sorted_df.withColumns({SLICE: F.spark_partition_id(), PLACE: position})


def number_rows(
    df: DataFrame, output_column: str, order: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers beginning at `start`. `order` must have no ties."""
    return number_slices(materialize(sorted_slices(df, order)), output_column, start)


def number_slices(
    partitioned_df: DataFrame, output_column: str, start: int = 1
) -> DataFrame:
    """Replace `SLICE` and `PLACE` in a materialized `sorted_slices` result with a consecutive row number."""
    return partitioned_df.withColumn(
        output_column, _slice_offset(partitioned_df, F.count("*"), start) + F.col(PLACE)
    ).drop(SLICE, PLACE)


def _slice_offset(partitioned_df: DataFrame, size_expr: Column, start: int) -> Column:
    """Return each row's partition offset: `start` plus the sizes of all preceding partitions."""
    sizes = dict(partitioned_df.groupBy(SLICE).agg(size_expr).collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE}]")


def get_next_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id plus one, or 1 for an empty table."""
    max_id = df.agg(F.max(id_column)).first()[0]
    return 1 if max_id is None else max_id + 1


def top_rows(
    df: DataFrame, output_column: str, order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows, numbered from 1 in a leading column. Each task keeps only its local top rows."""
    top_df = df.orderBy(*order).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias(output_column), "*"
    )


def with_file_block(df: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each row of a batch or streaming file scan."""
    return df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_block": F.col("_metadata.file_block_start"),
        }
    )


def number_in_file_order(df: DataFrame, output_column: str) -> DataFrame:
    """Number the rows of a file scan from 1, by file name and then position in the file, without shuffling them."""
    return _number_blocks(with_file_block(df), output_column, per_file=False).drop(
        "_file"
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Convert a text scan annotated by `with_file_block` to `file_id` (the file path), `line_no` and `line_text`."""
    numbered = _number_blocks(text_df, "line_no", per_file=True)
    return numbered.select(
        F.col("_file").alias("file_id"), "line_no", F.col("value").alias("line_text")
    )


def natural_sort_keys(path_column: str) -> list[Column]:
    """Return sort keys that compare digit sequences numerically, so that part-100000 follows part-99999."""
    padded = F.regexp_replace(path_column, "[0-9]+", "0" * _NAME_DIGITS + "$0")
    return [
        F.regexp_replace(padded, f"0*([0-9]{{{_NAME_DIGITS},}})", "$1"),
        F.col(path_column),
    ]


def _number_blocks(df: DataFrame, output_column: str, per_file: bool) -> DataFrame:
    """Number rows by offsetting each block by the row count of preceding blocks, per file or across all files."""
    materialized = materialize(
        df.withColumn(PLACE, F.monotonically_increasing_id()), compression="zstd"
    )
    blocks = materialized.groupBy("_file", "_block").agg(
        F.min(PLACE).alias("_first"), F.count("*").alias("_size")
    )
    if per_file:
        start = F.lit(1)
        window = Window.partitionBy("_file").orderBy("_block")
    else:
        blocks = materialize(
            sorted_slices(blocks, [*natural_sort_keys("_file"), "_block"])
        )
        start = _slice_offset(blocks, F.sum("_size"), 1)
        window = Window.partitionBy(SLICE).orderBy(PLACE)
    offset = start + F.sum("_size").over(window) - F.col("_size") - F.col("_first")

    # Spark knows the offsets' size and broadcasts them only if they fit. No key is hot, as a block is read by one task.
    with_offsets = materialized.join(
        materialize(blocks.select("_file", "_block", offset.alias("_shift"))),
        ["_file", "_block"],
    )
    return with_offsets.withColumn(output_column, F.col(PLACE) + F.col("_shift")).drop(
        "_block", "_shift", PLACE
    )
