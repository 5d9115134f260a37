"""CSV exports of the student records: the cleaned table and three independent grade extracts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.numbers import parse_decimal
from rollbook.operators.columns import lowercase_columns, nullify_blanks, nullify_nans
from rollbook.operators.headers import bind_by_header
from rollbook.operators.numbering import top_rows
from rollbook.plans.loading import GENDER_DIMENSION
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import CLEANED_SCHEMA, FIELDS, RECORD_SCHEMA
from rollbook.session import cached, map_concurrently
from rollbook.sources.csv_files import (
    read_csv,
    union_exports,
    write_csv,
    write_single_csv,
)

TOP_PERFORMERS, GRADE_FEED, SORTED = EXTRACTS = (
    "top_performers",
    "grade_feed",
    "sorted",
)


def get_grade_sort_order(tiebreaker_col: str = "record_no") -> list[Column]:
    """Return the sort order: grade descending, then student id ascending, with nulls last.

    The unique tiebreaker lets otherwise equal rows be spread across partitions.
    """
    return [
        F.desc_nulls_last("grades"),
        F.asc_nulls_last("student_id"),
        F.asc(tiebreaker_col),
    ]


def get_top_records(records: DataFrame, count: int = 20) -> DataFrame:
    """Return the first `count` rows of the sorted extract without a full sort."""
    return top_rows(
        nullify_nans(records), "sort_position", get_grade_sort_order(), count
    )


def export_cleaned(
    records: DataFrame,
    folder: str,
    *,
    single_file: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Export records with lowercase column names and a gender key.

    Single-file output is uncompressed and ordered by `record_no`.
    """
    records = nullify_blanks(lowercase_columns(records))
    with_gender_key = GENDER_DIMENSION.attach(records, GENDER_DIMENSION.build(records))
    if single_file:
        return write_single_csv(
            with_gender_key, folder, CLEANED_SCHEMA.names, order=["record_no"]
        )
    return write_csv(
        with_gender_key.select(*CLEANED_SCHEMA.names), folder, compression=compression
    )


def build_grade_extracts(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return the three extracts by name, each built from the full input. The `record_no` tiebreaker is dropped."""
    records = nullify_nans(records)
    return {
        TOP_PERFORMERS: top_performers(records, rules).drop("record_no"),
        GRADE_FEED: records.select("student_id", "grades"),
        SORTED: records.orderBy(*get_grade_sort_order()).drop("record_no"),
    }


def top_performers(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the full records that meet the top grade threshold. Also supports streaming DataFrames."""
    return nullify_blanks(records.where(rules.is_top_performer()))


def write_extracts(
    extracts: Mapping[str, DataFrame],
    out_dir: str,
    *,
    header: bool = True,
    compression: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite one CSV directory per extract, and return the extracts as read back."""
    spark = next(iter(extracts.values())).sparkSession
    write = partial(write_csv, header=header, compression=compression)
    return map_concurrently(
        spark, extracts, lambda name, df: write(df, f"{out_dir}/{name}")
    )


def extract_csv(
    spark: SparkSession,
    path: str,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    *,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Write the three extracts from a student CSV with a header row, parsing it only once."""
    records = read_csv(spark, path, RECORD_SCHEMA, multiline=multiline)
    # These ids are stable across task retries because they are generated directly on a file scan.
    with cached(
        records.withColumn("record_no", F.monotonically_increasing_id())
    ) as numbered:
        return write_extracts(build_grade_extracts(numbered, rules), out_dir)


def extract_text(
    lines: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Write the three extracts from raw input lines, without headers and with all values preserved verbatim.

    Only `student_id` and `grades` are required. Full rows have the nine fields in canonical order, regardless of the
    file's column order, followed by any others in `extra_fields`. Grades are compared numerically, so "10.0" ranks
    above "9.9".
    """
    raw_fields = bind_by_header(lines, FIELDS, required=["student_id", "grades"]).drop(
        "line_text"
    )
    with cached(
        raw_fields.withColumn("_grade", parse_decimal(F.col("grades")))
    ) as parsed:
        valid = parsed.where(F.col("fault").isNull())
        output_cols = [*FIELDS, "extra_fields"]
        extracts = {
            TOP_PERFORMERS: valid.where(F.col("_grade") >= rules.top_grade).select(
                *output_cols
            ),
            GRADE_FEED: valid.select("student_id", "grades"),
            SORTED: valid.orderBy(
                F.desc_nulls_last("_grade"), "file_id", "line_no"
            ).select(*output_cols),
        }
        return write_extracts(extracts, out_dir, header=False)


def union_extracts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Union all files of the three extracts under `out_dir` into one DataFrame. The files must have headers."""
    return union_exports(
        spark, [f"{out_dir}/{name}" for name in EXTRACTS], CLEANED_SCHEMA
    )
