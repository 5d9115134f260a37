"""Read and write the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook import schemas
from rollbook.operators.columns import conform_to_schema
from rollbook.sources.outputs import write_parquet

TABLE_SCHEMAS = {
    "student_records": schemas.STUDENT_RECORDS_SCHEMA,
    "intake_lines": schemas.INTAKE_LINES_SCHEMA,
    "doc_feed": schemas.DOC_FEED_SCHEMA,
    "student_changes": schemas.STUDENT_CHANGES_SCHEMA,
    "genders": schemas.GENDERS_SCHEMA,
    "students": schemas.STUDENTS_SCHEMA,
    "student_grades": schemas.STUDENT_GRADES_SCHEMA,
    "daily_activities": schemas.DAILY_ACTIVITIES_SCHEMA,
    "student_docs": schemas.STUDENT_DOCS_SCHEMA,
    "doc_store_files": schemas.DOC_STORE_FILES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def write_table(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    """Conform `df` to the table schema, overwrite `<data_dir>/<table_name>.parquet` and return the stored rows."""
    return write_parquet(
        conform_to_schema(df, TABLE_SCHEMAS[table_name]),
        f"{data_dir}/{table_name}.parquet",
    )
