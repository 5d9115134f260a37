"""Schemas for the inputs, the stores and the combined dataset."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

WHOLE = LongType()
NUMBER = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, as accepted by `build_schema`."""
    return {field.name: field.dataType for field in schema}


ACTIVITY_HOURS = (
    "study_hours",
    "extracurricular_hours",
    "sleep_hours",
    "social_hours",
    "physical_activity_hours",
)
DAILY_HOURS = tuple(f"{name}_per_day" for name in ACTIVITY_HOURS)
MEASURES = (*DAILY_HOURS, "grades")
LABELS = ("gender", "stress_level")

# The nine student fields shared by CSV rows and documents.
RECORD_SCHEMA = build_schema(
    student_id=WHOLE,
    **dict.fromkeys(DAILY_HOURS, NUMBER),
    stress_level=TEXT,
    gender=TEXT,
    grades=NUMBER,
)
FIELDS = tuple(RECORD_SCHEMA.names)

STUDENT_RECORDS_SCHEMA = build_schema(
    record_no=WHOLE, **get_column_types(RECORD_SCHEMA)
)
INTAKE_LINES_SCHEMA = build_schema(file_id=WHOLE, line_no=WHOLE, line_text=TEXT)
DOC_FEED_SCHEMA = build_schema(message_id=WHOLE, sent_at=TIME, doc_json=TEXT)
DOC_STORE_FILES_SCHEMA = build_schema(file_id=WHOLE, file_text=TEXT)

GENDERS_SCHEMA = build_schema(gender_id=WHOLE, gender_name=TEXT)
STUDENTS_SCHEMA = build_schema(student_id=WHOLE, gender_id=WHOLE, stress_level=TEXT)
STUDENT_GRADES_SCHEMA = build_schema(
    grade_id=WHOLE, student_id=WHOLE, grade_value=NUMBER
)
DAILY_ACTIVITIES_SCHEMA = build_schema(
    activity_id=WHOLE, student_id=WHOLE, **dict.fromkeys(ACTIVITY_HOURS, NUMBER)
)
STUDENT_CHANGES_SCHEMA = build_schema(
    change_id=WHOLE,
    changed_at=TIME,
    change_kind=TEXT,
    **get_column_types(STUDENTS_SCHEMA),
)
STUDENT_DOCS_SCHEMA = build_schema(doc_id=WHOLE, **get_column_types(RECORD_SCHEMA))

CLEANED_SCHEMA = build_schema(**get_column_types(RECORD_SCHEMA), gender_id=WHOLE)
COMBINED_SCHEMA = build_schema(
    **get_column_types(STUDENTS_SCHEMA)
    | get_column_types(STUDENT_GRADES_SCHEMA)
    | get_column_types(DAILY_ACTIVITIES_SCHEMA),
    **dict.fromkeys(DAILY_HOURS, NUMBER),
    stress_level_nosql=TEXT,
    gender=TEXT,
    grades=NUMBER,
    top_performer=FLAG,
)
