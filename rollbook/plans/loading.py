"""Normalize wide student records into the four tables, by full reload or incremental batch load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook import filesystem
from rollbook.operators.aggregates import content_digest
from rollbook.operators.columns import (
    conform_to_schema,
    create_local_dataframe,
    nullify_blanks,
    nullify_nans,
)
from rollbook.operators.dimensions import Dimension
from rollbook.operators.keys import last_per_key, require_unique_keys
from rollbook.operators.mutations import upsert
from rollbook.operators.numbering import get_next_id, number_in_file_order, number_rows
from rollbook.plans.csv_intake import IntakeResult, load_lines
from rollbook.plans.edits import apply_edits
from rollbook.plans.quality import find_duplicate_students, find_orphan_rows
from rollbook.plans.stores import RelationalStore, Tables
from rollbook.plans.summaries import query_study_and_stress, write_summary
from rollbook.rules import DEFAULT_EDITS, DEFAULT_RULES, Edits, Rules
from rollbook.schemas import (
    ACTIVITY_HOURS,
    CLEANED_SCHEMA,
    DAILY_HOURS,
    RECORD_SCHEMA,
    STUDENT_RECORDS_SCHEMA,
    STUDENTS_SCHEMA,
    TEXT,
    WHOLE,
    build_schema,
    get_column_types,
)
from rollbook.scratch import materialize, scratch_scope
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import read_csv, read_lines
from rollbook.sources.outputs import write_parquet, write_rejects
from rollbook.sources.stored_table import StoredTable, validate_batch_name

GENDER_DIMENSION = Dimension(
    value="gender", order="record_no", key="gender_id", name="gender_name"
)

_VALIDATED_SCHEMA = build_schema(
    record_no=WHOLE,
    load_no=WHOLE,
    **get_column_types(CLEANED_SCHEMA),
    reason=TEXT,
    fate=TEXT,
)


@dataclass(frozen=True)
class IntakeOptions:
    """CSV ingestion options. By default, a malformed line fails the load and records with invalid ids are quarantined.

    With `multiline`, quoted fields may contain line breaks. With `by_line`, each file is parsed using its own header
    and malformed lines are also quarantined. With `strict`, a null or duplicate student id fails the load.
    """

    multiline: bool = False
    by_line: bool = False
    strict: bool = False

    def __post_init__(self) -> None:
        if self.multiline and self.by_line:
            raise ValueError("fields that span lines cannot be read line by line")


DEFAULT_INTAKE_OPTIONS = IntakeOptions()


def read_records(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read the student CSV and assign `record_no` in file order. NaNs and empty strings become null."""
    return nullify_blanks(
        number_in_file_order(
            read_csv(spark, path, RECORD_SCHEMA, multiline=multiline), "record_no"
        )
    )


@scratch_scope()
def accept_csv(
    spark: SparkSession,
    path: str,
    out_dir: str,
    options: IntakeOptions = DEFAULT_INTAKE_OPTIONS,
) -> DataFrame:
    """Read a student CSV and pass it through `accept_records`. With `by_line`, per-line results go to `lines`."""
    if options.by_line:
        records = _read_valid_records(spark, path, f"{out_dir}/lines")
    else:
        records = read_records(spark, path, multiline=options.multiline)
    if options.strict:
        find_duplicate_students({"records": records}, strict=True)
    return accept_records(records, out_dir)


@scratch_scope()
def accept_records(records: DataFrame, out_dir: str) -> DataFrame:
    """Accept each student's first record and quarantine the rest with a reason, in a single write to `records`.

    Returns the accepted records with a 1-based `load_no` and their `gender_id`. Both are computed from a narrow
    three-column projection, so full records are shuffled only once.
    """
    by_student = records.dropna(subset=["student_id"]).groupBy("student_id")
    first_records = by_student.agg(
        F.min("record_no").alias("record_no"),
        F.min_by("gender", "record_no").alias("gender"),
    )
    numbered = _with_load_no(first_records.drop("student_id"))
    validated = records.join(
        GENDER_DIMENSION.attach(numbered, GENDER_DIMENSION.build(numbered)).drop(
            "gender"
        ),
        "record_no",
        "left",
    )
    is_rejected = F.col("load_no").isNull()
    reason = F.when(F.col("student_id").isNull(), "no_student_id").when(
        is_rejected, "repeated_student_id"
    )
    validated = validated.withColumns(
        {
            "reason": reason,
            "fate": F.when(is_rejected, "quarantine").otherwise("accepted"),
        }
    )
    write_parquet(
        conform_to_schema(validated, _VALIDATED_SCHEMA),
        f"{out_dir}/records",
        partition_by=["fate"],
    )
    return read_intake(records.sparkSession, out_dir).loaded


def read_intake(spark: SparkSession, out_dir: str) -> IntakeResult:
    """Read the accepted and quarantined records written by `accept_records`."""
    if not filesystem.is_complete(spark, f"{out_dir}/records"):
        raise FileNotFoundError(f"no finished intake at {out_dir}")

    def read_partition(partition_value: str, columns: list[str]) -> DataFrame:
        partition_dir = f"{out_dir}/records/fate={partition_value}"
        schema = StructType([_VALIDATED_SCHEMA[name] for name in columns])
        if not filesystem.exists(spark, partition_dir):
            return create_local_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(partition_dir)

    accepted_cols = ["record_no", "load_no", *CLEANED_SCHEMA.names]
    rejected_cols = [*STUDENT_RECORDS_SCHEMA.names, "reason"]
    return IntakeResult(
        read_partition("accepted", accepted_cols),
        read_partition("quarantine", rejected_cols),
    )


def normalize(accepted: DataFrame) -> Tables:
    """Split accepted records into the four tables, with one grade row and one activity row per student."""
    return Tables(
        genders=accepted.select(
            "gender_id", F.col("gender").alias("gender_name")
        ).distinct(),
        students=accepted.select(*STUDENTS_SCHEMA.names),
        student_grades=_build_grade_rows(accepted, first_id=1),
        daily_activities=_build_activity_rows(accepted, first_id=1),
    )


def validate_keys(tables: Tables) -> None:
    """Raise `KeyViolation` if any primary key is null or duplicated, or any gender name is duplicated."""
    keys = {
        f"{name}.{df.columns[0]}": df.select(df.columns[0])
        for name, df in tables._asdict().items()
    }
    require_unique_keys(
        keys | {"genders.gender_name": tables.genders.select("gender_name").dropna()}
    )


@scratch_scope()
def reload_store(
    accepted: DataFrame, store: RelationalStore, edits: Edits | None = DEFAULT_EDITS
) -> Tables:
    """Overwrite the four tables, applying `edits`. A key violation fails the load before the store is modified."""
    tables = normalize(accepted)
    # Materialize this small dimension: two checks and a write use it, and each would otherwise rescan all records.
    tables = tables._replace(genders=materialize(tables.genders))
    validate_keys(tables)
    store.reload(
        tables._replace(students=apply_edits(tables.students, edits))
        if edits
        else tables
    )
    return store.read()


def write_load_reports(
    store: RelationalStore, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the `orphans`, `study_stress` and `summary` reports for a reloaded store, and return the summary.

    Orphans are reported, not rejected. A reload leaves one row per student per table, so hot-key detection is skipped.
    """
    tables = store.read()
    heavy_study = store.read_above(rules.heavy_study_hours)
    summary, *_ = run_concurrently(
        store.spark,
        lambda: write_summary(tables, f"{out_dir}/summary"),
        lambda: write_parquet(
            query_study_and_stress(heavy_study, rules, unique_ids=True),
            f"{out_dir}/study_stress",
        ),
        lambda: write_rejects(
            find_orphan_rows(tables, unique_ids=True), f"{out_dir}/orphans"
        ),
    )
    return summary


def load_csv(
    spark: SparkSession,
    path: str,
    out_dir: str,
    edits: Edits | None = DEFAULT_EDITS,
    options: IntakeOptions = DEFAULT_INTAKE_OPTIONS,
) -> DataFrame:
    """Rebuild the store in `out_dir` and its reports from a student CSV. Returns the summary with the generated ids."""
    store = RelationalStore(spark, out_dir)
    tables = reload_store(accept_csv(spark, path, out_dir, options), store, edits)
    return (
        tables.students.select("student_id", "gender_id")
        .join(tables.student_grades.select("student_id", "grade_id"), "student_id")
        .join(tables.daily_activities.select("student_id", "activity_id"), "student_id")
        .join(write_load_reports(store, out_dir), "student_id")
    )


def extend_genders(
    records: DataFrame, genders: StoredTable, batch: str | None = None
) -> DataFrame:
    """Append new gender values to the stored dimension, and return the records with their `gender_id`."""
    genders.append(GENDER_DIMENSION.additions(genders.read(), records), batch=batch)
    return GENDER_DIMENSION.attach(records, genders.read())


@scratch_scope()
def append_activities(
    records: DataFrame, activities: StoredTable, batch: str | None = None
) -> None:
    """Append one row per record with a student id, continuing the table's id sequence in `record_no` order."""
    with_id = records.dropna(subset=["student_id"]).select(
        "record_no", "student_id", *DAILY_HOURS
    )
    activities.append(
        _build_activity_rows(
            _with_load_no(with_id), get_next_id(activities.read(), "activity_id")
        ),
        batch=batch,
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each student in a batch, by `record_no`."""
    return last_per_key(
        records.dropna(subset=["student_id"]), ["student_id"], ["record_no"]
    )


@scratch_scope()
def load_batch(
    records: DataFrame, store: RelationalStore, out_dir: str, batch: str | None = None
) -> DataFrame:
    """Merge a batch into the store, and return all students with their `outcome`: inserted, replaced or kept.

    Each student's latest record upserts the student and appends a grade and an activity. Every table tracks batches by
    name (a content digest by default), so reruns are idempotent and a restart completes only the missing writes.
    Records without a student id go to `batch_quarantine`.
    """
    batch = validate_batch_name(batch or content_digest(records))
    without_id = records.where(F.col("student_id").isNull())

    def upsert_students(latest_records: DataFrame) -> DataFrame:
        merged = upsert(
            store.students.read(),
            extend_genders(latest_records, store.genders, batch),
            "student_id",
        )
        return store.students.replace(merged, batch=batch, notes=["outcome"])

    def append_child_rows(latest_records: DataFrame) -> None:
        numbered = _with_load_no(latest_records)
        for table, build_rows in (
            (store.student_grades, _build_grade_rows),
            (store.daily_activities, _build_activity_rows),
        ):
            table.append(
                build_rows(numbered, get_next_id(table.read(), table.schema.names[0])),
                batch=batch,
            )

    latest_records = materialize(get_latest_records(records))
    students, *_ = run_concurrently(
        store.spark,
        lambda: upsert_students(latest_records),
        lambda: append_child_rows(latest_records),
        lambda: write_rejects(without_id, f"{out_dir}/batch_quarantine/batch={batch}"),
    )
    return students


def _read_valid_records(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read the valid lines as records. Raises if there are none, to avoid overwriting a store with empty tables."""
    valid_records = load_lines(read_lines(spark, path), out_dir).loaded
    if valid_records.isEmpty():
        raise ValueError(
            f"no line of {path} can be loaded; the reasons are in {out_dir}/records/fate=quarantine"
        )
    return number_rows(valid_records, "record_no", ["file_id", "line_no"]).select(
        *STUDENT_RECORDS_SCHEMA.names
    )


def _with_load_no(records: DataFrame) -> DataFrame:
    return number_rows(records, "load_no", ["record_no"])


def _build_grade_rows(numbered: DataFrame, first_id: int) -> DataFrame:
    grade_id = (F.col("load_no") + (first_id - 1)).alias("grade_id")
    return nullify_nans(
        numbered.select(grade_id, "student_id", F.col("grades").alias("grade_value"))
    )


def _build_activity_rows(numbered: DataFrame, first_id: int) -> DataFrame:
    activity_id = (F.col("load_no") + (first_id - 1)).alias("activity_id")
    hour_cols = [
        F.col(source_name).alias(target_name)
        for source_name, target_name in zip(DAILY_HOURS, ACTIVITY_HOURS)
    ]
    return nullify_nans(numbered.select(activity_id, "student_id", *hour_cols))
