"""Writers that overwrite an output directory and return the written data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rollbook import filesystem

# Readers rely on the _SUCCESS marker to detect a completed write, so enable it even if the cluster disables it.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "ignoreNullFields": "false",
}

# Codecs for large outputs: gzip for text, since it needs no native library, and Zstandard for Parquet.
GZIP, ZSTD = "gzip", "zstd"
_COMPRESSION_EXTENSIONS = {GZIP: "gz", ZSTD: "zstd.parquet"}


def create_overwrite_writer(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrameWriter:
    """Create a writer that overwrites a previous output in `folder`. Raise if the path contains anything else."""
    spark = rows.sparkSession
    if filesystem.exists(spark, folder) and not filesystem.is_output_folder(
        spark, folder
    ):
        raise FileExistsError(
            f"{folder} is not an earlier output and will not be replaced"
        )
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **WRITE_OPTIONS
    )
    return writer.option("compression", compression) if compression else writer


def detect_compression(spark: SparkSession, folder: str) -> str | None:
    """Detect an output's compression codec from its file extensions. Returns `GZIP`, `ZSTD` or None."""
    for compression, extension in _COMPRESSION_EXTENSIONS.items():
        if any(
            filesystem.has_glob_match(
                spark, f"{folder}/{partition_glob}part-*.{extension}"
            )
            for partition_glob in ("", "*=*/")
        ):
            return compression
    return None


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    *,
    replace: bool = True,
    compression: str | None = None,
) -> DataFrame:
    """Write a Parquet table and read it back. For irreplaceable data, set `replace=False` to fail if `folder` exists."""
    if not replace and filesystem.exists(rows.sparkSession, folder):
        raise FileExistsError(f"{folder} exists and will not be replaced")
    create_overwrite_writer(rows, folder, compression).partitionBy(
        *partition_by
    ).parquet(folder)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return written_df.select(*rows.columns) if partition_by else written_df


def rebalance_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance partitions to avoid writing many small files after a selective filter on a large table."""
    return rows.hint("rebalance")


def write_rejects(rows: DataFrame, folder: str) -> DataFrame:
    """Write rejected or flagged rows as Parquet, rebalancing first since the output is usually, but not always, small."""
    return write_parquet(rebalance_partitions(rows), folder)


def write_json_lines(rows: DataFrame, folder: str) -> DataFrame:
    """Write JSON Lines, including null fields, and return the data as read back."""
    create_overwrite_writer(rows, folder).json(folder)
    return rows.sparkSession.read.schema(rows.schema).json(folder, mode="FAILFAST")


def write_lines(
    lines: DataFrame,
    folder: str,
    lines_per_file: int = 0,
    *,
    compression: str | None = None,
) -> None:
    """Write a single string column as text files, with no line limit unless `lines_per_file` is set."""
    create_overwrite_writer(lines, folder, compression).option(
        "maxRecordsPerFile", lines_per_file
    ).text(folder)
