"""CSV readers and writers. Strings round-trip exactly, except that CSV cannot distinguish empty strings from null."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from rollbook import filesystem
from rollbook.functions.numbers import NULL_MARKERS
from rollbook.operators.columns import lowercase_columns, union_by_name, nullify_nans
from rollbook.operators.numbering import number_lines, with_file_block
from rollbook.sources.outputs import GZIP, create_overwrite_writer

# Exports may contain quoted newlines, so their files are not splittable. This caps the rows that one task must read.
ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# `charToEscapeQuoteEscaping` defaults to NUL, which would strip NUL characters from quoted strings.
READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "charToEscapeQuoteEscaping": '"',
    **_DIALECT,
}
# Exports are discovered by file extension, which a cluster's default compression codec would change.
_WRITE_OPTIONS = {"compression": "none", **_DIALECT}
_EXPORT_FILE_GLOB = "*.{csv,csv.gz}"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer: bool = True,
    multiline: bool = False,
    null_labels: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file with a header row, or a directory of files with the same header.

    With a schema, columns are matched by header name regardless of case and order. In numeric columns, null markers
    such as NA become null and other unparseable values fail the read; in string columns, only `null_labels` become
    null. Without a schema, Spark infers the types, or reads every column as a string if `infer=False`. Set `multiline`
    if quoted fields can contain newlines; this makes the files non-splittable.
    """
    if not filesystem.has_glob_match(spark, path):
        raise FileNotFoundError(f"no input at {path}")
    rows = _create_reader(spark, multiline).csv(
        path, header=True, inferSchema=infer and schema is None
    )
    if schema is None:
        return rows
    rows = lowercase_columns(rows)
    if missing_columns := [name for name in schema.names if name not in rows.columns]:
        raise ValueError(f"the header of {path} lacks {missing_columns}")
    typed_df = nullify_nans(
        rows.select(*(cast_field(field.name, field.dataType) for field in schema))
    )
    return typed_df.replace(list(null_labels), None) if null_labels else typed_df


def write_csv(
    rows: DataFrame, folder: str, *, header: bool = True, compression: str | None = None
) -> DataFrame:
    """Overwrite a CSV directory and return the data as read back. Sort order is preserved across files.

    Files are uncompressed by default, or written as `.csv.gz` if `compression` is `GZIP`.
    """
    if compression not in (None, GZIP):
        raise ValueError(f"an export is plain or {GZIP}, not {compression!r}")
    # Without quoting, a leading U+FEFF in a file's first value would be stripped as a byte-order mark.
    quote_all = not header and rows.schema[0].dataType == StringType()
    writer = create_overwrite_writer(rows, folder).options(
        maxRecordsPerFile=ROWS_PER_FILE, **_WRITE_OPTIONS
    )
    writer.csv(folder, header=header, quoteAll=quote_all, compression=compression)
    return read_export(rows.sparkSession, folder, rows.schema, header=header)


def write_single_csv(
    rows: DataFrame, folder: str, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like `write_csv`, but write one file with a header. Runs as one task, so the data must fit on one machine."""
    sorted_df = rows.repartition(1).sortWithinPartitions(*order).select(*columns)
    create_overwrite_writer(sorted_df, folder).options(
        maxRecordsPerFile=0, **_WRITE_OPTIONS
    ).csv(folder, header=True)
    return read_export(rows.sparkSession, folder, sorted_df.schema)


def read_export(
    spark: SparkSession,
    folder: str | list[str],
    schema: StructType,
    *,
    header: bool = True,
) -> DataFrame:
    """Read all CSV files written to a directory by `write_csv`. Fails if a header does not match the schema."""
    # Without a header, a newline embedded in the first row could mislead line separator detection.
    line_separator = None if header else "\n"
    return _create_reader(spark, True).csv(
        folder,
        schema,
        header=header,
        lineSep=line_separator,
        pathGlobFilter=_EXPORT_FILE_GLOB,
    )


def union_exports(
    spark: SparkSession, folders: Iterable[str], schema: StructType
) -> DataFrame:
    """Union the CSV exports in several directories by header name, filling missing columns with nulls.

    Columns not in `schema` are read as strings. Non-CSV files and directories without CSV files are ignored.
    """
    fields_by_name = {field.name: field for field in schema}

    def read_folder(folder: str) -> DataFrame:
        column_names = lowercase_columns(
            _create_reader(spark, True).csv(
                folder, header=True, pathGlobFilter=_EXPORT_FILE_GLOB
            )
        ).columns
        fields = [
            fields_by_name.get(name, StructField(name, StringType()))
            for name in column_names
        ]
        return read_export(spark, folder, StructType(fields))

    csv_folders = [
        folder
        for folder in folders
        if filesystem.has_glob_match(spark, f"{folder}/{_EXPORT_FILE_GLOB}")
    ]
    return union_by_name(spark, [read_folder(folder) for folder in csv_folders], schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read input files as raw lines with columns `file_id` (the file path), `line_no` (1-based) and `line_text`."""
    return number_lines(with_file_block(spark.read.text(path)))


def _create_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(multiLine=multiline, **READ_OPTIONS)


def cast_field(name: str, data_type: DataType) -> Column:
    """Cast a string column to `data_type`. Null markers become null, and other unparseable values fail the read.

    The expression is deliberately short: longer ones push the scan's generated method past the JVM's compilation limit.
    """
    raw_value = F.col(name)
    if data_type == StringType():
        return raw_value
    cast_error = F.raise_error(
        F.concat(F.lit(f"{name} is not a {data_type.simpleString()}: "), raw_value)
    )
    return F.coalesce(
        raw_value.try_cast(data_type),
        F.when(~raw_value.isin(*NULL_MARKERS), cast_error),
    ).alias(name)
