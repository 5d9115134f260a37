"""Data quality checks to run before and after a load: keys, counts, categories and value ranges."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.columns import union_with_labels, nullify_nans
from rollbook.operators.dimensions import Dimension
from rollbook.operators.joins import find_orphans
from rollbook.operators.keys import find_key_violations, require_no_violations
from rollbook.plans.stores import Tables
from rollbook.rules import STRESS_LEVELS, is_plausible, null_if_out_of_range
from rollbook.schemas import FIELDS, LABELS, MEASURES
from rollbook.session import map_concurrently

# All Unicode whitespace characters; the highest code point is the ideographic space (U+3000).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


class ForeignKey(NamedTuple):
    """A child table's primary key, its foreign key column, and the parent table it references."""

    own_id: str
    column: str
    parent: str


FOREIGN_KEYS = {
    "students": ForeignKey("student_id", "gender_id", "genders"),
    "student_grades": ForeignKey("grade_id", "student_id", "students"),
    "daily_activities": ForeignKey("activity_id", "student_id", "students"),
}


def find_duplicate_students(
    tables: Mapping[str, DataFrame], *, strict: bool = False
) -> DataFrame:
    """Report null and duplicate student ids in each nine-field table. `strict` raises `KeyViolation` if any exist."""
    value_cols = [name for name in FIELDS if name != "student_id"]
    reports = {
        name: find_key_violations(df, "student_id", value_cols)
        for name, df in tables.items()
    }
    report = union_with_labels(reports, "table_name")
    if strict:
        require_no_violations(report)
    return report


def find_orphan_rows(tables: Tables, *, unique_ids: bool = False) -> DataFrame:
    """Report rows with no parent, checking each foreign key independently. `unique_ids` skips hot-key detection."""
    tables_by_name = tables._asdict()
    unique_key = ["student_id"] if unique_ids else None
    reports = {
        child: find_orphans(
            tables_by_name[child],
            tables_by_name[parent],
            foreign_key,
            row_id=unique_key or [primary_key],
        ).select(
            F.col(primary_key).alias("child_id"),
            F.col(foreign_key).alias("missing_key"),
        )
        for child, (primary_key, foreign_key, parent) in FOREIGN_KEYS.items()
    }
    return union_with_labels(reports, "child_table")


def count_students_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, null student id count and exact distinct student count."""
    aggregations = [
        F.zeroifnull(F.sum("count")).alias("row_count"),
        F.zeroifnull(F.sum(F.when(F.col("student_id").isNull(), F.col("count")))).alias(
            "null_id_count"
        ),
        F.count("student_id").alias("student_count"),
    ]
    counts = {
        name: df.groupBy("student_id").count().agg(*aggregations)
        for name, df in tables.items()
    }
    return union_with_labels(counts, "table_name")


def profile_categories(
    records: DataFrame, columns: Sequence[str] = LABELS
) -> DataFrame:
    """Return the distinct values of each column with their frequencies, numbered by first appearance."""
    dimensions = {
        name: Dimension(name, order="record_no", key="category_id", name="category")
        for name in columns
    }
    profiles = map_concurrently(
        records.sparkSession, dimensions, lambda _, dimension: dimension.build(records)
    )
    return union_with_labels(profiles, "column_name")


def find_label_variants(
    records: DataFrame, columns: Sequence[str] = LABELS
) -> DataFrame:
    """Find labels that differ from the canonical spelling only in case, padding, Unicode form or invisible characters.

    Rules and dimensions compare strings exactly, so each variant misses its cohort or gets its own key. The canonical
    spelling of a standard stress level is the standard one, even if no record uses it; otherwise it is the most common.
    """
    labels = records.unpivot([], list(columns), "column_name", "label").dropna()
    label_counts = labels.groupBy("column_name", "label").agg(
        F.count("*").alias("record_count")
    )
    normalized_label = F.collate(F.btrim("label", F.lit(WHITE_SPACE)), "UNICODE_CI")
    spellings = label_counts.withColumn("_folded", normalized_label)
    most_common = F.min_by("label", F.struct(-F.col("record_count"), "label")).alias(
        "_commonest"
    )
    with_most_common = spellings.join(
        spellings.groupBy("column_name", "_folded").agg(most_common),
        ["column_name", "_folded"],
    )
    is_stress_level = F.col("column_name") == "stress_level"
    standard_labels = (
        F.when(is_stress_level & (F.col("_folded") == level), level)
        for level in STRESS_LEVELS
    )
    with_canonical = with_most_common.select(
        *label_counts.columns,
        F.coalesce(*standard_labels, "_commonest").alias("usual_label"),
    )
    return with_canonical.where(F.col("label") != F.col("usual_label"))


def find_duplicate_rows(tables: Tables) -> DataFrame:
    """Find grade and activity rows that are identical except for their primary key, and may have been loaded twice.

    Each group of duplicates is reported once, with its student id, lowest primary key and row count.
    """

    def find_duplicate_groups(df: DataFrame, primary_key: str) -> DataFrame:
        grouped = (
            nullify_nans(df)
            .dropna(subset=["student_id"])
            .groupBy(*df.drop(primary_key).columns)
        )
        group_counts = grouped.agg(
            F.min(primary_key).alias("first_id"), F.count("*").alias("row_count")
        )
        return group_counts.where(F.col("row_count") > 1).select(
            "student_id", "first_id", "row_count"
        )

    duplicate_grades = find_duplicate_groups(tables.student_grades, "grade_id")
    duplicate_activities = find_duplicate_groups(tables.daily_activities, "activity_id")
    return union_with_labels(
        {"student_grades": duplicate_grades, "daily_activities": duplicate_activities},
        "table_name",
    )


def profile_measures(records: DataFrame) -> DataFrame:
    """Return each measure's missing, invalid and valid counts, its min and max, and the mean of its valid values."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("missing_count"),
            F.count_if(~is_plausible(name)).alias("invalid_count"),
            F.count_if(is_plausible(name)).alias("valid_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.avg(null_if_out_of_range(name)).alias("valid_mean"),
        )
        for name in MEASURES
    ]
    return (
        nullify_nans(records)
        .agg(F.array(*profiles).alias("_profiles"))
        .select(F.inline("_profiles"))
    )


def compute_drift(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Measure each field's distribution drift between a new batch and the stored rows.

    Labels are compared as is. Measures are bucketed by whole hour or grade point, plus `missing` and `impossible`
    buckets. `moved_share` is the total variation distance (0 to 1): the share of rows that must change for the two to
    match. `most_moved` is the value whose share differs most, given with both shares. Empty if either input is empty.
    """
    value_cols = [*(_bucket_measure(name).alias(name) for name in MEASURES), *LABELS]
    combined = union_with_labels(
        {"batch": batch.select(*FIELDS), "stored": stored.select(*FIELDS)}, "_side"
    )
    unpivoted = (
        nullify_nans(combined)
        .select("_side", *value_cols)
        .unpivot("_side", None, "column_name", "most_moved")
    )

    def compute_share(side: str, df: DataFrame) -> Column:
        row_count = df.agg(F.count("*")).scalar()
        return F.try_divide(F.count_if(F.col("_side") == side), row_count).alias(
            f"{side}_share"
        )

    shares = unpivoted.groupBy("column_name", "most_moved").agg(
        compute_share("batch", batch), compute_share("stored", stored)
    )
    share_diff = F.abs(F.col("batch_share") - F.col("stored_share"))
    most_drifted = F.min_by(
        F.struct("most_moved", "batch_share", "stored_share"),
        F.struct(-share_diff, "most_moved"),
    )
    by_field = shares.where(share_diff.isNotNull()).groupBy("column_name")
    drift = by_field.agg(
        (F.sum(share_diff) / 2).alias("moved_share"), most_drifted.alias("_widest")
    )
    return drift.select("column_name", "moved_share", "_widest.*")


def _bucket_measure(column_name: str) -> Column:
    bucket = F.when(F.col(column_name).isNull(), "missing").when(
        is_plausible(column_name), F.floor(column_name).cast("string")
    )
    return bucket.otherwise("impossible")
