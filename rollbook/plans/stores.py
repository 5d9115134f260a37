"""The four-table relational store and the document collection."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.operators.joins import lookup_join
from rollbook.operators.sql import run_sql
from rollbook.schemas import (
    DAILY_ACTIVITIES_SCHEMA,
    GENDERS_SCHEMA,
    RECORD_SCHEMA,
    STUDENT_GRADES_SCHEMA,
    STUDENTS_SCHEMA,
)
from rollbook.session import map_concurrently
from rollbook.sources.layout import ClusteredTable
from rollbook.sources.stored_table import KeyedTable, StoredTable
from rollbook.sources.tables import read_table

# Range partition boundaries for activities. A scan starting at one of these whole hours reads only matching rows.
STUDY_HOUR_BOUNDS = range(4, 11)


class Tables(NamedTuple):
    """A snapshot of the four tables. Primary keys are assumed valid; referential integrity is not required."""

    genders: DataFrame
    students: DataFrame
    student_grades: DataFrame
    daily_activities: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Tables":
        """Read the four Parquet tables from `data_dir`."""
        return cls(*(read_table(spark, data_dir, name) for name in cls._fields))

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run a SQL query that references the tables by name. `grades` is an alias for `student_grades`."""
        tables_by_name = self._asdict() | {"grades": self.student_grades}
        return run_sql(
            self.students.sparkSession, statement, tables_by_name, parameters
        )


def with_gender_name(
    students: DataFrame, genders: DataFrame, how: str = "left"
) -> DataFrame:
    """Return `student_id`, `gender_name` and `stress_level`. An inner join drops null or unmatched gender ids."""
    joined = lookup_join(students, genders, "gender_id", how, row_id=["student_id"])
    return joined.select("student_id", "gender_name", "stress_level")


class RelationalStore:
    """Storage for the four tables, each in a subdirectory of `path` named after the table.

    Activities are clustered by study hours as a substitute for an index. See `StoredTable` for `initial` and
    `compression`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: Tables | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        options = (
            {"initial": df, "compression": compression}
            for df in initial or (None, None, None, None)
        )
        gender_opts, student_opts, grade_opts, activity_opts = options
        self.genders = StoredTable(
            spark, f"{path}/genders", GENDERS_SCHEMA, **gender_opts
        )
        self.students = KeyedTable(
            spark, f"{path}/students", STUDENTS_SCHEMA, ["student_id"], **student_opts
        )
        self.student_grades = StoredTable(
            spark, f"{path}/student_grades", STUDENT_GRADES_SCHEMA, **grade_opts
        )
        self.daily_activities = ClusteredTable(
            spark,
            f"{path}/daily_activities",
            DAILY_ACTIVITIES_SCHEMA,
            "study_hours",
            STUDY_HOUR_BOUNDS,
            **activity_opts,
        )
        self.tables: dict[str, StoredTable] = {
            name: getattr(self, name) for name in Tables._fields
        }

    def student_tables(self) -> dict[str, StoredTable]:
        """Return the three tables that have a `student_id` column, keyed by name."""
        return {
            name: table
            for name, table in self.tables.items()
            if "student_id" in table.schema.names
        }

    def read(self) -> Tables:
        """Read the current contents of all four tables."""
        return Tables(*(table.read() for table in self.tables.values()))

    def read_above(self, study_hours: float) -> Tables:
        """Read all four tables, keeping only activities above `study_hours`. Lower range partitions are skipped."""
        other_tables = (
            table.read() for table in (self.genders, self.students, self.student_grades)
        )
        return Tables(*other_tables, self.daily_activities.read_above(study_hours))

    def reload(self, tables: Tables) -> None:
        """Recreate the four tables from `tables`, matching columns by name. A table whose write fails is unchanged."""
        map_concurrently(
            self.spark, tables._asdict(), lambda name, df: self.tables[name].reload(df)
        )


def open_document_collection(
    spark: SparkSession,
    path: str,
    schema: StructType = RECORD_SCHEMA,
    initial: DataFrame | None = None,
    compression: str | None = None,
) -> StoredTable:
    """Open a document collection stored as JSON Lines. No key constraint is enforced."""
    return StoredTable(
        spark,
        path,
        schema,
        file_format="json",
        initial=initial,
        compression=compression,
    )
