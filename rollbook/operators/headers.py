"""Map raw CSV lines to columns using each file's own header.

The input has `file_id`, a 1-based `line_no` and `line_text`, and line 1 of a file is its header. Files may have
different schemas, which Spark's CSV reader cannot handle in one scan. Each header is reduced to its field positions
and joined to the file's lines, so a whole file is never collected in one task.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.csv_text import split_fields
from rollbook.functions.numbers import marker_to_null, parse_decimal, parse_integer
from rollbook.functions.values import holds
from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize

BAD_HEADER, BAD_SHAPE = "bad_header", "bad_shape"

# Ordered from narrowest to widest: a column gets the widest type that any of its values needs.
_TYPES = ("bigint", "double", "string")


def bind_by_header(
    lines: DataFrame, column_names: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Parse non-empty data lines into the named string columns and a `fault`. Header matching is case-insensitive.

    `fault` is bad_header unless the header has each required column exactly once, else bad_shape for malformed quoting
    or a field count that differs from the header's, else null. Columns missing from the header are null.
    `extra_fields` holds any other fields as a JSON list of name-value pairs, or null; it is only computed if selected.
    """
    headers = _extract_headers(lines).select(
        "*", F.array_size("_names").alias("_width"), *map(_header_matches, column_names)
    )
    positions = {
        name: (F.array_position(name, True) - 1).cast("int") for name in column_names
    }
    header_fields = F.transform(
        "_names", lambda name, index: F.struct(name.alias("name"), index.alias("at"))
    )
    required_checks = [F.size(F.array_remove(name, False)) == 1 for name in required]
    layouts = headers.select(
        "file_id",
        "_width",
        F.array_min(F.array(F.lit(True), *required_checks)).alias("_usable"),
        *(position.alias(f"_at_{name}") for name, position in positions.items()),
        F.filter(
            header_fields, lambda field: ~field["at"].isin(*positions.values())
        ).alias("_extras"),
    )
    fault = F.when(
        ~holds(F.col("_usable") & F.col("_width").isNotNull()), BAD_HEADER
    ).when(~_has_expected_field_count(), BAD_SHAPE)
    fields = [
        F.get("_fields", F.col(f"_at_{name}")).alias(name) for name in column_names
    ]
    extra_fields = F.transform(
        "_extras", lambda field: F.array(field["name"], F.get("_fields", field["at"]))
    )
    fields.append(
        F.when(F.size("_extras") > 0, F.to_json(extra_fields)).alias("extra_fields")
    )
    return _parse_data_lines(lines, layouts).select(
        "file_id", "line_no", "line_text", fault.alias("fault"), *fields
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer each file's schema, returning `column_no`, `column_name`, `inferred_type` and `value_count` per column.

    Uses every well-formed line whose field count matches the header. Missing-value markers are ignored.
    """
    headers = _extract_headers(lines)
    parsed_lines = _parse_data_lines(
        lines, headers.select("file_id", F.array_size("_names").alias("_width"))
    )
    cells = parsed_lines.select(
        "file_id",
        F.posexplode(F.when(_has_expected_field_count(), F.col("_fields"))).alias(
            "_at", "_text"
        ),
    )
    text = F.col("_text")
    type_index = (
        F.when(parse_integer(text).isNotNull(), 0)
        .when(parse_decimal(text).isNotNull(), 1)
        .otherwise(2)
    )
    column_stats = (
        cells.where(marker_to_null(text).isNotNull())
        .groupBy("file_id", "_at")
        .agg(F.max(type_index).alias("_type"), F.count("*").alias("value_count"))
    )
    columns = headers.select(
        "file_id", F.posexplode("_names").alias("_at", "column_name")
    )
    return columns.join(column_stats, ["file_id", "_at"], "left").select(
        "file_id",
        (F.col("_at") + 1).alias("column_no"),
        "column_name",
        F.coalesce(F.get(F.lit(list(_TYPES)), F.col("_type")), F.lit("string")).alias(
            "inferred_type"
        ),
        F.zeroifnull("value_count").alias("value_count"),
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header fields. Headers are materialized to avoid rescanning all lines on every use."""
    header_lines = lines.where(
        (F.col("line_no") == 1) & (F.col("line_text") != "")
    ).select("file_id", "line_text")
    return materialize(header_lines.hint("rebalance")).select(
        "file_id", split_fields(F.col("line_text")).alias("_names")
    )


def _header_matches(name: str) -> Column:
    """Return a boolean array marking the header fields that match `name`, ignoring case."""
    return F.transform(
        "_names", lambda field: field.rlike(rf"(?i)\A{re.escape(name)}\z")
    ).alias(name)


def _parse_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    # Filter after the join so that hot key detection only needs to read `file_id`.
    with_layout = lookup_join(lines, layouts, "file_id", "left", row_id=["line_no"])
    data_lines = with_layout.where((F.col("line_no") > 1) & (F.col("line_text") != ""))
    return data_lines.withColumn("_fields", split_fields(F.col("line_text")))


def _has_expected_field_count() -> Column:
    return holds(F.array_size("_fields") == F.col("_width"))
