"""Hard deletion of students from every stored dataset, including earlier versions.

A regular edit only adds a version, leaving the student in the earlier ones. Instead, each directory that contains a
requested student is rewritten in place: the retained rows are written to a staging directory and then overwrite the
original. Concurrent writes to the datasets aren't allowed, and after an interrupted erasure readers may find a
directory missing until it is rerun.
"""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rollbook import filesystem
from rollbook.operators.columns import create_local_dataframe
from rollbook.operators.joins import (
    KeyMatches,
    build_bloom_filter,
    match_keys,
    anti_join_keys,
)
from rollbook.operators.numbering import number_in_file_order
from rollbook.schemas import TEXT, WHOLE, build_schema
from rollbook.scratch import materialize, scratch_scope
from rollbook.session import map_concurrently
from rollbook.sources.csv_files import read_csv, write_csv
from rollbook.sources.outputs import (
    ZSTD,
    detect_compression,
    create_overwrite_writer,
    write_lines,
    write_parquet,
)
from rollbook.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

_REPORT_SCHEMA = build_schema(
    dataset=TEXT, removed_count=WHOLE, erased_students=WHOLE, remaining_count=WHOLE
)
_PENDING, _DONE = "pending", "done"

_STAGING_WRITE_OPTIONS = {
    # Spark sizes tasks by bytes and file count, so cap rows per file to keep well compressed data from overloading one.
    "maxRecordsPerFile": 125_000,
    # Ids and other high-cardinality text compress better in large pages than with dictionary encoding.
    "parquet.page.row.count.limit": 125_000,
    "parquet.dictionary.page.size": 16 << 10,
}


class OutputDataset(NamedTuple):
    """A directory of CSV (with headers), Parquet or text. `student_id` is a SQL expression for a row's student id."""

    path: str
    file_format: str = "csv"
    student_id: str = "student_id"
    partition_by: tuple[str, ...] = ()
    ordered: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dataset. CSV columns are read as strings so that values round-trip unchanged."""
        if self.file_format == "csv":
            return read_csv(spark, self.path, infer=False, multiline=True)
        return spark.read.load(self.path, self.file_format)

    def write(self, rows: DataFrame, **options: str) -> None:
        writers = {"csv": write_csv, "text": write_lines}
        writer = writers.get(
            self.file_format, partial(write_parquet, partition_by=self.partition_by)
        )
        writer(rows, self.path, **options)

    def student_ids(self, spark: SparkSession) -> DataFrame:
        if not filesystem.has_data_files(spark, self.path):
            return create_local_dataframe(spark, [], build_schema(student_id=WHOLE))
        return self.read(spark).selectExpr(f"bigint({self.student_id}) AS student_id")


Dataset = StoredTable | OutputDataset


@scratch_scope()
def erase_students(
    datasets: Mapping[str, Dataset], requests: DataFrame, work_dir: str
) -> DataFrame:
    """Delete all rows for each `student_id` in `requests` from the datasets, preserving their file formats.

    Returns `removed_count`, `erased_students` and `remaining_count` per `dataset`, counted from the stored data.
    Row order is preserved for documents and `ordered` outputs, and compression for gzipped text and Zstandard Parquet.
    Null and duplicate requests are ignored, and directories with no matching rows aren't rewritten. To resume an
    interrupted erasure, rerun it with the same `work_dir`. That directory is only removed by the run that created it.
    """
    spark = requests.sparkSession
    ids = materialize(requests.select("student_id").dropna().distinct()).toDF("_id")
    bloom = build_bloom_filter(ids, "_id")
    owned_work_dir = (
        None
        if filesystem.exists(spark, work_dir)
        else filesystem.NewFolder(spark, work_dir)
    )
    counts = map_concurrently(
        spark,
        datasets,
        lambda name, dataset: _erase_from_dataset(
            dataset, ids, bloom, f"{work_dir}/{name}"
        ),
    )
    if owned_work_dir:
        owned_work_dir.remove()
    else:
        log.warning(
            "%s holds working copies that are no longer needed; please remove it",
            work_dir,
        )
    return create_local_dataframe(
        spark, [(name, *metrics) for name, metrics in counts.items()], _REPORT_SCHEMA
    )


def _erase_from_dataset(
    dataset: Dataset, ids: DataFrame, bloom: DataFrame | None, work_dir: str
) -> tuple[int, int, int]:
    spark = ids.sparkSession
    is_table = isinstance(dataset, StoredTable)

    def commit_staged_rows(name: str) -> None:
        output = _resolve_output(dataset, name)
        rows = spark.read.parquet(f"{work_dir}/{name}/rows")
        rows = rows.orderBy("_no").drop("_no") if output.ordered else rows
        codec_path = f"{work_dir}/{name}/compression"
        compression = filesystem.exists(spark, codec_path) and filesystem.read_text(
            spark, codec_path
        )
        options = {"compression": compression} if compression else {}
        if is_table and output.file_format == dataset.file_format:
            dataset.write_folder(rows, output.path, **options)
        else:
            output.write(rows, **options)
        filesystem.write_text(spark, f"{work_dir}/{name}/state", _DONE)

    def read_stored_ids() -> DataFrame:
        return (
            dataset.read().select("student_id")
            if is_table
            else dataset.student_ids(spark)
        )

    for state_path in filesystem.glob(spark, f"{work_dir}/*/state"):
        if filesystem.read_text(spark, state_path) == _PENDING:
            commit_staged_rows(state_path.split("/")[-2])
    total_matches = _count_matches(read_stored_ids(), ids, bloom)

    folder_names, sole_folder = (
        (dataset.filled_folders(), dataset.sole_folder())
        if is_table
        else (["whole"], "whole")
    )
    for name in folder_names:
        output = _resolve_output(dataset, name)
        matches = (
            total_matches
            if name == sole_folder
            else _count_matches(output.student_ids(spark), ids, bloom)
        )
        if matches.row_count:
            rows = (
                number_in_file_order(output.read(spark), "_no")
                if output.ordered
                else output.read(spark)
            )
            keyed = rows.selectExpr("*", f"bigint({output.student_id}) AS _id")
            retained = anti_join_keys(
                keyed, ids, "_id", row_id=rows.columns, bloom=bloom, matches=matches
            ).drop("_id")
            staging_dir = f"{work_dir}/{name}/rows"
            create_overwrite_writer(retained, staging_dir, ZSTD).options(
                **_STAGING_WRITE_OPTIONS
            ).parquet(staging_dir)
            # Save the codec now, since an interrupted overwrite may leave no files to detect it from.
            filesystem.write_text(
                spark,
                f"{work_dir}/{name}/compression",
                detect_compression(spark, output.path) or "",
            )
            filesystem.write_text(spark, f"{work_dir}/{name}/state", _PENDING)
            commit_staged_rows(name)
    return total_matches.row_count, total_matches.key_count, read_stored_ids().count()


def _count_matches(
    stored_ids: DataFrame, ids: DataFrame, bloom: DataFrame | None
) -> KeyMatches:
    """Count the rows and distinct students that match `ids`."""
    return match_keys(stored_ids.toDF("_id"), ids, "_id", bloom=bloom)


def _resolve_output(dataset: Dataset, name: str) -> OutputDataset:
    """Return one write directory of a stored table, or an output as is. JSON is read as text to preserve its lines."""
    if isinstance(dataset, OutputDataset):
        return dataset
    if dataset.file_format == "json":
        return OutputDataset(
            f"{dataset.path}/{name}",
            "text",
            "get_json_object(value, '$.student_id')",
            ordered=True,
        )
    return OutputDataset(f"{dataset.path}/{name}", dataset.file_format)
