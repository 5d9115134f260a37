"""Clustered Parquet tables that speed up range scans through partition pruning and data skipping."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.values import above, nan_to_null
from rollbook.operators import skew
from rollbook.operators.columns import union_by_name
from rollbook.sources.outputs import create_overwrite_writer, write_parquet
from rollbook.sources.stored_table import StoredTable

RANGE_PARTITION_COLUMN = "up_to"


class ClusteredTable(StoredTable):
    """A stored table whose writes are range-partitioned on a numeric column and sorted within partitions.

    Each partition directory is named after its upper bound, such as `up_to=5.0`, so scans need no extra layout metadata
    and `bounds` may differ between writes. Rows with missing values go to a separate partition.
    """

    gather_below_bytes = 16 << 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        bounds: Sequence[float],
        *,
        initial: DataFrame | None = None,
        compression: str | None = None,
    ):
        super().__init__(spark, path, schema, initial=initial, compression=compression)
        self.column = column
        self.bounds = [*sorted(map(float, bounds)), math.inf]

    def read_above(self, threshold: float) -> DataFrame:
        """Return rows whose value exceeds the threshold, pruning partitions whose upper bound is at or below it."""
        writes = self._current()
        pruned_df = self._with_ranges(
            [write.folder for write in writes], self.schema
        ).where(F.col(RANGE_PARTITION_COLUMN) > threshold)
        return self._with_initial(pruned_df.drop(RANGE_PARTITION_COLUMN), writes).where(
            above(F.col(self.column), threshold)
        )

    def rebuild(self) -> None:
        """Rewrite the table in a single write to compact the small files left by appends. The data is unchanged."""
        self._lay_out(
            self.read(),
            self._new_folder("replace", None),
            self.compression,
            gather=True,
        )
        self.release_old_versions()

    def write_folder(
        self, rows: DataFrame, folder: str, compression: str | None = None
    ) -> None:
        """Write clustered rows, skipping the shuffle for large plain scans, whose tasks are already balanced."""
        is_balanced = (
            skew.is_plain_scan(rows)
            and skew.estimate_size_bytes(rows) >= self.gather_below_bytes
        )
        self._lay_out(rows, folder, compression, gather=not is_balanced)

    def _lay_out(
        self, rows: DataFrame, folder: str, compression: str | None, *, gather: bool
    ) -> None:
        """Write sorted range partitions. With `gather`, rebalance to split large ranges and coalesce small ones."""
        when_clauses = " ".join(
            f"WHEN `{self.column}` <= double('{bound}') THEN double('{bound}')"
            for bound in self.bounds
        )
        binned_df = rows.withColumn(
            RANGE_PARTITION_COLUMN, F.expr(f"CASE {when_clauses} END")
        )
        sorted_df = (
            binned_df.hint("rebalance", RANGE_PARTITION_COLUMN) if gather else binned_df
        ).sortWithinPartitions(RANGE_PARTITION_COLUMN, self.column)
        create_overwrite_writer(sorted_df, folder, compression).partitionBy(
            RANGE_PARTITION_COLUMN
        ).parquet(folder)

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        return self._with_ranges(folders, schema).drop(RANGE_PARTITION_COLUMN)

    def _with_ranges(self, folders: list[str], schema: StructType) -> DataFrame:
        read_schema = StructType([*schema]).add(RANGE_PARTITION_COLUMN, "double")
        return union_by_name(
            self.spark,
            [self.spark.read.schema(read_schema).parquet(folder) for folder in folders],
            read_schema,
        )


def write_clustered(
    rows: DataFrame, folder: str, column: str, id_column: str, num_ranges: int = 16
) -> DataFrame:
    """Overwrite a table, sorted by a numeric column, in at most `num_ranges` partitions of roughly equal size.

    Each file covers a narrow value range, so range filters can skip files using Parquet statistics. Rows with missing
    values go to `range_no` 0, since a single NaN invalidates a file's statistics. Repartitioning by value and then by
    the unique `id_column` spreads a large range or a skewed value across many tasks. Returns the data as read back.
    """
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    bounds = sorted(
        set(
            rows.approxQuantile(
                column, probabilities, relativeError=1 / (50 * num_ranges)
            )
        )
    )
    value = nan_to_null(column)
    range_no = sum(((value > bound).cast("int") for bound in bounds), F.lit(1))
    binned_df = rows.withColumn(
        "range_no", F.when(value.isNull(), 0).otherwise(range_no)
    )
    sorted_df = binned_df.repartitionByRange(
        "range_no", column, id_column
    ).sortWithinPartitions("range_no", column)
    return write_parquet(sorted_df, folder, partition_by=["range_no"])


def describe_ranges(clustered_df: DataFrame, column: str) -> DataFrame:
    """Return the minimum, maximum and row count of each range in a clustered table."""
    value = nan_to_null(column)
    return clustered_df.groupBy("range_no").agg(
        F.min(value).alias(f"min_{column}"),
        F.max(value).alias(f"max_{column}"),
        F.count("*").alias("row_count"),
    )
