"""Edits to the students table: single-row operations, bulk operations and mixed change logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.changelog import DELETE, INSERT, REPLACE, UPDATE, ChangeLog
from rollbook.operators.columns import create_local_dataframe, union_with_labels
from rollbook.operators.keys import first_per_key, last_per_key, require_unique_keys
from rollbook.operators.mutations import (
    delete_keys,
    delete_where,
    update_from,
    update_where,
    upsert,
)
from rollbook.plans.stores import Tables
from rollbook.plans.summaries import with_child_totals
from rollbook.rules import DEFAULT_EDITS, Edits, Student
from rollbook.schemas import STUDENTS_SCHEMA
from rollbook.scratch import materialize, scratch_scope
from rollbook.session import run_concurrently
from rollbook.sources.outputs import write_parquet
from rollbook.sources.stored_table import KeyedTable, StoredTable

STUDENT_CHANGE_LOG = ChangeLog(
    key="student_id",
    change_id="change_id",
    time="changed_at",
    kind="change_kind",
    updatable=("stress_level",),
)


def find_student(students: DataFrame, student_id: int) -> DataFrame:
    """Return the student's row, or an empty DataFrame. The id filter is pushed down to the file scan."""
    return students.where(F.col("student_id") == student_id)


def set_stress_level(students: KeyedTable, student_id: int, level: str | None) -> None:
    """Update one student's stress level. No-op if the id doesn't exist."""
    students.merge(
        find_student(students.read(), student_id).withColumn(
            "stress_level", F.lit(level)
        )
    )


def upsert_student(students: KeyedTable, student: Student) -> None:
    """Insert one student, replacing any existing row with the same id."""
    students.merge(create_local_dataframe(students.spark, [student], STUDENTS_SCHEMA))


def remove_student(students: KeyedTable, student_id: int) -> None:
    """Delete one student. No-op if the id doesn't exist."""
    students.merge(
        create_local_dataframe(
            students.spark, [{"student_id": student_id}], STUDENTS_SCHEMA
        ),
        deleted=F.lit(True),
    )


def run_crud_sequence(students: KeyedTable, edits: Edits = DEFAULT_EDITS) -> DataFrame:
    """Write the edits one at a time. Returns the affected row as read after each `step`, plus the final table."""
    trial_id = edits.trial_student.student_id
    steps = {"read": find_student(students.read(), edits.updated_id)}
    set_stress_level(students, edits.updated_id, edits.updated_level)
    steps["updated"] = find_student(students.read(), edits.updated_id)
    upsert_student(students, edits.trial_student)
    steps["created"] = find_student(students.read(), trial_id)
    remove_student(students, trial_id)
    final = students.read()
    return union_with_labels(
        steps | {"deleted": find_student(final, trial_id), "final": final}, "step"
    )


def apply_edits(students: DataFrame, edits: Edits = DEFAULT_EDITS) -> DataFrame:
    """Apply the net effect of `run_crud_sequence`, so that a load can store its rows and the edits in one write."""
    updated = update_where(
        students,
        F.col("student_id") == edits.updated_id,
        {"stress_level": edits.updated_level},
    )
    return delete_where(updated, F.col("student_id") == edits.trial_student.student_id)


@scratch_scope()
def insert_students(
    students: StoredTable, changes: DataFrame, out_dir: str
) -> DataFrame:
    """Append the earliest insert for each new id, and write all other inserts to `refused`. Returns the added rows."""
    inserts = changes.where(STUDENT_CHANGE_LOG.is_kind(INSERT))
    earliest = first_per_key(
        _filter_changes_by_kind(changes, INSERT),
        ["student_id"],
        STUDENT_CHANGE_LOG.order,
    )
    existing_ids = students.read().select("student_id")
    accepted = materialize(earliest.join(existing_ids, "student_id", "left_anti"))
    require_unique_keys(
        {"students.student_id": existing_ids.union(accepted.select("student_id"))}
    )
    rejected = inserts.dropDuplicates(["change_id"]).join(
        accepted, "change_id", "left_anti"
    )
    inserted, _ = run_concurrently(
        students.spark,
        lambda: students.append(accepted.select(*STUDENTS_SCHEMA.names)),
        lambda: write_parquet(rejected, f"{out_dir}/refused"),
    )
    return inserted


def update_stress_levels(students: StoredTable, changes: DataFrame) -> DataFrame:
    """Apply each student's latest stress level update. Returns the stored table with an `updated` flag."""
    latest = last_per_key(
        _filter_changes_by_kind(changes, UPDATE),
        ["student_id"],
        STUDENT_CHANGE_LOG.order,
    )
    updated = update_from(
        students.read(), latest.select("student_id", "stress_level"), "student_id"
    )
    return students.replace(updated, notes=["updated"])


def delete_students(students: StoredTable, changes: DataFrame) -> DataFrame:
    """Apply the deletes in `changes` and return the stored table. Deletes don't cascade to child rows."""
    return students.replace(
        delete_keys(
            students.read(), _filter_changes_by_kind(changes, DELETE), "student_id"
        )
    )


def build_deletion_report(before: Tables, remaining: DataFrame) -> DataFrame:
    """Return each student in `before` with a `deleted` flag and the counts of child rows orphaned by the deletion."""
    remaining_ids = remaining.select("student_id", F.lit(True).alias("_remains"))
    is_deleted = F.col("_remains").isNull()
    return with_child_totals(
        before.students.join(remaining_ids, "student_id", "left"), before
    ).select(
        *STUDENTS_SCHEMA.names,
        is_deleted.alias("deleted"),
        F.when(is_deleted, F.col("grade_count")).otherwise(0).alias("orphaned_grades"),
        F.when(is_deleted, F.col("activity_count"))
        .otherwise(0)
        .alias("orphaned_activities"),
    )


def upsert_students(students: StoredTable, changes: DataFrame) -> DataFrame:
    """Upsert each student's latest replacement row. Returns the stored table with each row's `outcome`."""
    latest = last_per_key(
        _filter_changes_by_kind(changes, REPLACE),
        ["student_id"],
        STUDENT_CHANGE_LOG.order,
    )
    return students.replace(
        upsert(students.read(), latest, "student_id"), notes=["outcome"]
    )


def apply_changes(students: StoredTable, changes: DataFrame, out_dir: str) -> DataFrame:
    """Apply a mixed change log and return the stored table. Changes lacking a known kind or id go to `quarantine`."""
    stored, _ = run_concurrently(
        students.spark,
        lambda: students.replace(STUDENT_CHANGE_LOG.apply(students.read(), changes)),
        lambda: write_parquet(
            STUDENT_CHANGE_LOG.invalid(changes), f"{out_dir}/quarantine"
        ),
    )
    return stored


def _filter_changes_by_kind(changes: DataFrame, kind: str) -> DataFrame:
    return changes.where(STUDENT_CHANGE_LOG.is_kind(kind)).dropna(subset=["student_id"])
