"""Join and reconcile the relational tables, the documents and the extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.filesystem import write_metrics
from rollbook.functions.values import round_half_even
from rollbook.operators.aggregates import RowCounter
from rollbook.operators.columns import (
    suffix_colliding_columns,
    nullify_blanks,
    nullify_nans,
)
from rollbook.operators.joins import (
    ChildTable,
    flag_members,
    join_children,
    find_orphans,
    reconcile,
)
from rollbook.operators.keys import last_per_key
from rollbook.plans.loading import get_latest_records
from rollbook.plans.stores import Tables, with_gender_name
from rollbook.plans.summaries import with_child_totals
from rollbook.schemas import COMBINED_SCHEMA, FIELDS, RECORD_SCHEMA
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import union_exports, write_csv
from rollbook.sources.outputs import GZIP, write_rejects

DOCUMENT_SUFFIX = "_nosql"


def build_combined_dataset(
    tables: Tables,
    documents: DataFrame,
    top_performers: DataFrame,
    *,
    unique_ids: bool = False,
) -> DataFrame:
    """Build the combined dataset, with one row per combination of a student's grades, activities and documents.

    Students without documents and documents without a student are both kept, padded with nulls. Spark cannot split a
    skewed key in a full outer join, so this uses a left join and unions in the unmatched documents. Set `unique_ids`
    when no student is known to have many rows; it skips hot-key detection and does not affect the result.
    """
    documents = suffix_colliding_columns(
        nullify_blanks(documents),
        tables.students.columns,
        "student_id",
        DOCUMENT_SUFFIX,
    )
    doc_id_cols = ["doc_id"] if "doc_id" in documents.columns else documents.columns
    children = [
        ChildTable(documents, doc_id_cols),
        ChildTable(nullify_nans(tables.student_grades), ["grade_id"]),
        ChildTable(nullify_nans(tables.daily_activities), ["activity_id"]),
    ]
    if unique_ids:
        doc_id_cols, children = ["student_id"], [
            ChildTable(child.rows, ["student_id"]) for child in children
        ]
    students = nullify_blanks(tables.students)
    flagged_students = flag_members(
        students, top_performers, "student_id", "top_performer", row_id=["student_id"]
    )
    orphan_docs = find_orphans(documents, students, "student_id", row_id=doc_id_cols)
    flagged_orphan_docs = flag_members(
        orphan_docs, top_performers, "student_id", "top_performer", row_id=doc_id_cols
    )
    joined = join_children(flagged_students, children, "student_id")
    return joined.unionByName(flagged_orphan_docs, allowMissingColumns=True).select(
        *COMBINED_SCHEMA.names
    )


def write_combined(
    tables: Tables,
    documents: DataFrame,
    top_performers_dir: str,
    out_dir: str,
    *,
    unique_ids: bool = False,
) -> DataFrame:
    """Overwrite the `combined` CSV directory, write its row count to `counts.json`, and return the data as read back.

    All files of the top-performer extract are read; if there are none, no student is flagged. Documents without a
    student id go to `quarantine`. The output is gzipped because every combination repeats its student's values, which
    uncompressed would be many times the size of the tables. With `unique_ids` nothing repeats, so it is not compressed.
    """
    spark = documents.sparkSession
    counter = RowCounter()
    compression = None if unique_ids else GZIP
    combined = build_combined_dataset(
        tables,
        documents,
        union_exports(spark, [top_performers_dir], RECORD_SCHEMA),
        unique_ids=unique_ids,
    )
    stored, _ = run_concurrently(
        spark,
        lambda: write_csv(
            counter.watch(combined), f"{out_dir}/combined", compression=compression
        ),
        lambda: write_rejects(
            documents.where(F.col("student_id").isNull()), f"{out_dir}/quarantine"
        ),
    )
    write_metrics(spark, f"{out_dir}/counts.json", combined=counter.count)
    return stored


def compute_mean_grade_by_stress(tables: Tables, documents: DataFrame) -> DataFrame:
    """Compute the combined dataset's mean grade per relational stress level, without building the dataset.

    The join fans out each grade once per combination of activity and document, so that count is used as a weight.
    """
    students = tables.students.select("student_id", "stress_level").dropna(
        subset=["stress_level"]
    )
    doc_counts = documents.groupBy("student_id").agg(F.count("*").alias("doc_count"))
    totals = with_child_totals(students, tables).join(doc_counts, "student_id", "left")
    weight = F.greatest("activity_count", F.lit(1)).cast("double") * F.greatest(
        "doc_count", F.lit(1)
    )
    weighted_mean = F.try_divide(
        F.sum(weight * F.col("grade_sum")), F.sum(weight * F.col("graded_count"))
    )
    mean_grades = totals.groupBy("stress_level").agg(weighted_mean.alias("mean_grade"))
    return mean_grades.withColumn(
        "rounded_grade", round_half_even(F.col("mean_grade"), 2)
    )


def compare_stores(
    students: DataFrame, genders: DataFrame, documents: DataFrame
) -> DataFrame:
    """Report, per student, whether the relational tables and the latest document agree on stress level and gender."""
    latest_values = F.max_by(F.struct("stress_level", "gender"), "doc_id").alias(
        "_newest"
    )
    per_student = (
        documents.dropna(subset=["student_id"])
        .groupBy("student_id")
        .agg(latest_values, F.count("*").alias("docs"))
    )
    latest_docs = per_student.select("student_id", "_newest.*", "docs")
    reconciled = reconcile(
        with_gender_name(students, genders), latest_docs, "student_id", DOCUMENT_SUFFIX
    )
    stress_level_matches = F.col("stress_level").eqNullSafe(F.col("stress_level_nosql"))
    status = (
        F.when(~F.col("in_right"), "relational_only")
        .when(~F.col("in_left"), "documents_only")
        .when(
            stress_level_matches & F.col("gender_name").eqNullSafe(F.col("gender")),
            "agree",
        )
        .otherwise("differ")
    )
    value_cols = ["stress_level", "stress_level_nosql", "gender_name", "gender"]
    return reconciled.select(
        "student_id",
        status.alias("status"),
        *value_cols,
        F.zeroifnull("docs").alias("doc_count"),
    )


def compute_reload_diff(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the students a reload would add, drop or change, by comparing their latest record and latest document."""
    latest_docs = last_per_key(
        documents.dropna(subset=["student_id"]), ["student_id"], ["doc_id"]
    )
    reconciled = reconcile(
        nullify_nans(get_latest_records(records)),
        nullify_nans(latest_docs),
        "student_id",
        DOCUMENT_SUFFIX,
    )
    compared_cols = sorted(name for name in FIELDS if name != "student_id")
    mismatched_fields = F.concat_ws(
        ",",
        *(
            F.when(~F.equal_null(name, name + DOCUMENT_SUFFIX), name)
            for name in compared_cols
        ),
    )
    change_type = (
        F.when(~F.col("in_right"), "added")
        .when(~F.col("in_left"), "dropped")
        .otherwise("changed")
    )
    changed_fields = F.when(
        F.col("in_left") & F.col("in_right"), mismatched_fields
    ).alias("changed_fields")
    differences = reconciled.select(
        "student_id", change_type.alias("difference"), changed_fields
    )
    return differences.where(~F.col("changed_fields").eqNullSafe(""))
