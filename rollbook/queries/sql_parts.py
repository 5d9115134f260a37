"""DuckDB SQL fragments shared by the `*_SQL` statements."""

from collections.abc import Iterable

from rollbook.schemas import ACTIVITY_HOURS, FIELDS, MEASURES


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


RECORD_COLUMNS = ", ".join(FIELDS)
# Avoid nullif: DuckDB evaluates `= 'NaN'` as false when a Parquet file's statistics don't include NaN.
_NAN_TO_NULL_TEMPLATE = "CASE WHEN NOT isnan(@) THEN @ END AS @"
_EMPTY_LABELS_TO_NULL = expand_template(
    "nullif(@, '') AS @", ("stress_level", "gender")
)

# Source tables with NaN converted to null. NULL_NORMALIZED_RECORDS also converts empty strings to null.
RECORDS = f"(SELECT * REPLACE ({expand_template(_NAN_TO_NULL_TEMPLATE, MEASURES)}) FROM student_records)"
NULL_NORMALIZED_RECORDS = f"(SELECT * REPLACE ({_EMPTY_LABELS_TO_NULL}) FROM {RECORDS})"
DOCUMENTS = f"(SELECT * REPLACE ({expand_template(_NAN_TO_NULL_TEMPLATE, MEASURES)}) FROM student_docs)"
GRADES = f"(SELECT * REPLACE ({expand_template(_NAN_TO_NULL_TEMPLATE, ['grade_value'])}) FROM student_grades)"
ACTIVITIES = f"(SELECT * REPLACE ({expand_template(_NAN_TO_NULL_TEMPLATE, ACTIVITY_HOURS)}) FROM daily_activities)"
PRUNED_DOCUMENTS = f"(SELECT * FROM {DOCUMENTS} WHERE grades IS NULL OR grades > 2)"

# The latest record and the latest document per student.
_LATEST_PER_STUDENT_TEMPLATE = "WHERE student_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY @ DESC) = 1"
LATEST_RECORDS = f"(SELECT * FROM {RECORDS} {expand_template(_LATEST_PER_STUDENT_TEMPLATE, ['record_no'])})"
LATEST_DOCUMENTS = f"(SELECT * FROM {DOCUMENTS} {expand_template(_LATEST_PER_STUDENT_TEMPLATE, ['doc_id'])})"

COHORT_PREDICATES = {
    "scholarship": "grades >= 7",
    "counseling": "stress_level IN ('Moderate', 'High')",
    "sports": "physical_activity_hours_per_day >= 5",
}

# Predicate template for `expand_template`: checks that a measure is within its valid range.
IN_RANGE_TEMPLATE = "(@ BETWEEN 0 AND if('@' = 'grades', 10, 24))"

NULL_MARKERS = "('', 'NA', 'N/A', 'NaN', 'None', 'null')"


def try_cast_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS BIGINT) END"


def try_cast_double(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS DOUBLE) END"


def extract_json_fields(json_expr: str) -> str:
    """Build a select list that extracts the nine typed fields from a JSON object."""
    extract_template = f"json_extract_string({json_expr}, '$.@')"
    label_template = f"CASE WHEN json_type({json_expr}, '$.@') = 'VARCHAR' THEN {extract_template} END"
    field_templates = dict.fromkeys(FIELDS, label_template) | dict.fromkeys(
        MEASURES, try_cast_double(extract_template)
    )
    field_templates["student_id"] = try_cast_integer(extract_template)
    return ", ".join(
        expand_template(f"{template} AS @", [name])
        for name, template in field_templates.items()
    )


# Deduplicated messages, each with its JSON object (null if malformed) and nine typed fields.
MESSAGES = f"""(
    SELECT *, {extract_json_fields("object")} FROM (
        SELECT DISTINCT *,
            CASE WHEN json_valid(doc_json) THEN CASE WHEN json_type(doc_json) = 'OBJECT' THEN doc_json END END AS object
        FROM doc_feed))"""

# Non-empty CSV lines split into unquoted fields. `fields` is null if the quoting is malformed.
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
SPLIT_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})+') THEN list_transform(
        regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) END AS fields
    FROM intake_lines WHERE line_text <> '')"""

# Non-empty data lines, each with its file's lowercased header and the nine fields as strings.
HEADER_MAPPED_LINES = f"""(
    SELECT *, {expand_template("fields[list_position(header, '@')] AS @", FIELDS)}
    FROM {SPLIT_LINES} LEFT JOIN (
        SELECT file_id, list_transform(fields, lambda name: lower(name)) AS header FROM {SPLIT_LINES} WHERE line_no = 1
    ) USING (file_id)
    WHERE line_no > 1)"""


def header_has_columns_once(columns: Iterable[str]) -> str:
    """Build a predicate that checks each column appears exactly once in the header of a HEADER_MAPPED_LINES row."""
    return expand_template(
        "len(list_filter(header, lambda name: name = '@')) = 1", columns, " AND "
    )
