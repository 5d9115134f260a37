"""Test queries against hand-computed results for a synthetic school of six students."""

import csv
from pathlib import Path

import pytest

from rollbook.queries import (
    documents,
    extracts,
    intake,
    integration,
    quality,
    repairs,
    reports,
    summaries,
)
from tests.made_up import write_tables
from tests.support import NAN, bag, column


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


# Student 1 has two grades and two activity rows, 2 has no grade, 3 a null gender name, 4 an unmatched gender ID, and 5 no activity.
SCHOOL_TABLES = {
    "genders": [(1, "Female"), (2, "Male"), (3, None)],
    "students": [
        (1, 1, "Low"),
        (2, 2, "High"),
        (3, 3, "Low"),
        (4, 9, "High"),
        (5, 1, "Low"),
        (6, 2, None),
    ],
    "student_grades": [
        (10, 1, 5),
        (11, 1, 9),
        (12, 3, None),
        (13, 3, 4),
        (14, 3, NAN),
        (15, 5, 10),
        (16, 8, 1),
    ],
    "daily_activities": rows_to_dicts(
        "activity_id student_id study_hours",
        *[
            (20, 1, 1.0),
            (21, 1, 4.0),
            (22, 2, 10.0),
            (23, 3, 30.0),
            (24, 4, 6.0),
            (25, None, 7.0),
            (26, 6, NAN),
        ],
    ),
    "student_docs": rows_to_dicts(
        "doc_id student_id stress_level gender grades physical_activity_hours_per_day",
        (30, 1, "High", "Female", 2.0, 1.0),
        (31, 1, "Low", "Female", 7.0, 1.0),
        (32, 2, "high", "Male", 3.0, 5.0),
        (33, 3, "Low", None, NAN, 0.0),
        (34, 4, "Moderate", "Male", 1.5, 6.0),
        (35, 7, "Low", "Male", 6.0, 0.0),
        (36, None, "High", "Male", 0.0, 0.0),
    ),
    "student_records": rows_to_dicts(
        "record_no student_id stress_level gender grades physical_activity_hours_per_day study_hours_per_day",
        (1, 1, "HIGH", "Female", 9.75, 1.0, 8.0),
        (2, 1, "HIGH", "Female", 10.0, 1.0, 5.0),
        (3, 1, "Low", "Female", 7.0, 1.0, None),
        (4, 2, "high", "male", 9.7, 5.0, None),
        (5, 3, "Low", None, None, 0.0, None),
        (6, None, "moderate", "Male", 10.0, 0.0, 9.0),
        (7, 8, "Low\t", "Male", 10.0, 0.0, 9.0),
        (8, 8, "Low ", "low", NAN, 0.0, None),
    ),
    "student_changes": rows_to_dicts(
        "change_id change_kind student_id",
        *[
            (1, "delete", 1),
            (1, "delete", 1),
            (2, "delete", 8),
            (3, "DELETE", 2),
            (4, "delete", None),
        ],
    ),
    "intake_lines": [
        *(
            (1, line_no, text)
            for line_no, text in enumerate(
                ["Student_ID,Grades,Note", "﻿7,10.0,a", "8, 9.9,NA", "9,x"], 1
            )
        ),
        *(
            (2, line_no, text)
            for line_no, text in enumerate(
                ["grades,student_id", '"9,8",1', ", 2 ", "NA,3"], 1
            )
        ),
    ],
}

EXPECTED_ROWS = {
    summaries.student_facts: [
        (1, "Female", "Low", 20, 1.0, 10, 5.0),
        (1, "Female", "Low", 20, 1.0, 11, 9.0),
        (1, "Female", "Low", 21, 4.0, 10, 5.0),
        (1, "Female", "Low", 21, 4.0, 11, 9.0),
        (2, "Male", "High", 22, 10.0, None, None),
        (3, None, "Low", 23, 30.0, 12, None),
        (3, None, "Low", 23, 30.0, 13, 4.0),
        (3, None, "Low", 23, 30.0, 14, None),
        (6, "Male", None, 26, None, None, None),
    ],
    summaries.student_summary: [
        (1, "Female", "Low", (1 + 4) * 2, 7),
        (2, "Male", "High", 10, None),
        (3, None, "Low", 30 * 3, 4),
        (6, "Male", None, None, None),
    ],
    summaries.student_summary_top20: [
        (1, 3, None, "Low", 90, 4),
        (2, 1, "Female", "Low", 10, 7),
        (3, 2, "Male", "High", 10, None),
        (4, 6, "Male", None, None, None),
    ],
    summaries.indexed_store_run: [
        ("scan", 22, 2, 10, None),
        ("scan", 23, 3, 30, None),
        ("scan", 24, 4, 6, None),
        ("scan", 25, None, 7, None),
        ("join", 22, 2, 10, "High"),
        ("join", 23, 3, 30, "Low"),
        ("join", 24, 4, 6, "High"),
        ("join", 27, 1, 8, "Low"),
    ],
    # Join fan-out: student 1 has two activity rows and two documents, so each grade is counted four times.
    integration.mean_grade_by_stress: [
        ("Low", (4 * 5 + 4 * 9 + 4 + 10) / 10, 7.0),
        ("High", None, None),
    ],
    integration.store_reconciliation: [
        (1, "agree", "Low", "Low", "Female", "Female", 2),
        (2, "differ", "High", "high", "Male", "Male", 1),
        (3, "agree", "Low", "Low", None, None, 1),
        (4, "differ", "High", "Moderate", None, "Male", 1),
        (5, "relational_only", "Low", None, "Female", None, 0),
        (6, "relational_only", None, None, "Male", None, 0),
        (7, "documents_only", None, "Low", None, "Male", 1),
    ],
    integration.document_reload_diff: [
        (2, "changed", "gender,grades"),
        (4, "dropped", None),
        (7, "dropped", None),
        (8, "added", None),
    ],
    integration.student_erasure: [
        ("students", 1, 1, 5),
        ("student_grades", 3, 2, 4),
        ("daily_activities", 2, 1, 5),
        ("student_docs", 2, 1, 5),
        ("cleaned", 5, 2, 3),
        ("grade_feed", 5, 2, 3),
        ("sorted", 5, 2, 3),
        ("top_performers", 3, 2, 1),
        ("combined", 2 * 2 * 2, 1, 1 + 3 + 1 + 1 + 1 + 1),
    ],
    reports.top_performer_share: [
        ("Female", "Low", 2, 1, 0.5),
        ("Male", "High", 1, 0, 0),
        (None, "Low", 1, 0, 0),
        (None, "High", 1, 0, 0),
        ("Male", None, 1, 0, 0),
    ],
    documents.cohort_overlap: [
        (True, True, False, 1),
        (False, False, True, 1),
        (False, True, True, 1),
        (False, False, False, 2),
    ],
    documents.removal_threshold_review: [
        (2, "all", 7, 3, 1),
        (3, "all", 7, 4, 2),
        (2, "counseling", 3, 3, 2),
        (3, "counseling", 3, 3, 2),
        (2, "sports", 2, 1, 1),
        (3, "sports", 2, 2, 2),
    ],
    intake.csv_schema_inference: [
        (1, 1, "Student_ID", "string", 2),
        (1, 2, "Grades", "double", 2),
        (1, 3, "Note", "string", 1),
        (2, 1, "grades", "string", 1),
        (2, 2, "student_id", "bigint", 3),
    ],
    extracts.text_extracts_headerless: [
        *(("top_performers", *row, None) for row in [("﻿7", "10.0"), ("8", " 9.9")]),
        *(
            ("grade_feed", *row, None)
            for row in [("﻿7", "10.0"), ("8", " 9.9"), ("1", "9,8"), (" 2 ", None)]
        ),
        ("grade_feed", "3", "NA", None),
        ("sorted", "﻿7", "10.0", 1),
        ("sorted", "8", " 9.9", 2),
        ("sorted", "1", "9,8", 3),
        ("sorted", " 2 ", None, 4),
        ("sorted", "3", "NA", 5),
    ],
    quality.label_variants: [
        ("stress_level", "HIGH", 2, "High"),
        ("stress_level", "high", 1, "High"),
        ("stress_level", "moderate", 1, "Moderate"),
        ("stress_level", "Low\t", 1, "Low"),
        ("stress_level", "Low ", 1, "Low"),
        ("gender", "male", 1, "Male"),
    ],
}


@pytest.fixture(scope="module")
def school(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("school"), SCHOOL_TABLES)


@pytest.mark.parametrize("query", EXPECTED_ROWS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, school, query):
    assert bag(query(spark, school)) == bag(EXPECTED_ROWS[query])


def test_mean_grade_is_weighted_by_activity_and_document_counts(spark, tmp_path):
    tables = SCHOOL_TABLES | {
        "student_grades": [(10, 1, 5.0), (15, 5, 10.0), (13, 3, 4.0)]
    }
    mean_grades_df = integration.mean_grade_by_stress(
        spark, write_tables(tmp_path, tables)
    ).where("stress_level = 'Low'")
    assert mean_grades_df.first()[1:] == pytest.approx(((4 * 5 + 10 + 4) / 6, 5.67))


def test_hours_by_group_exclude_invalid_values_and_include_subtotals(spark, school):
    result_df = reports.hours_by_gender_and_stress(spark, school)
    assert bag(row[:6] for row in result_df.collect()) == bag(
        [
            ("both", "Female", "Low", 2, 1, 2.5),
            ("both", "Male", "High", 1, 1, 10),
            ("both", None, "Low", 1, 1, None),
            ("both", None, "High", 1, 1, 6),
            ("both", "Male", None, 1, 1, None),
            ("gender", "Female", None, 2, 1, 2.5),
            ("gender", "Male", None, 2, 2, 10),
            ("gender", None, None, 2, 2, 6),
            ("stress", None, "Low", 3, 2, 2.5),
            ("stress", None, "High", 2, 2, 8),
            ("stress", None, None, 1, 1, None),
            ("all", None, None, 6, 5, (1 + 4 + 10 + 6) / 4),
        ]
    )


def test_sorted_extract_preserves_extra_source_columns(spark, school, out):
    extracts.text_extracts_headerless(spark, school, out)
    csv_text = "".join(
        file.read_text(encoding="utf-8")
        for file in sorted(Path(out, "sorted").glob("*.csv"))
    )
    extra_fields = [row[-1] for row in csv.reader(csv_text.splitlines())]
    assert extra_fields == ['[["Note","a"]]', '[["Note","NA"]]', "", "", ""]


def test_stress_levels_are_normalized_to_canonical_labels_absent_from_input(
    spark, school
):
    stress_levels = column(
        repairs.records_repair(spark, school).orderBy("record_no"), "stress_level"
    )
    assert stress_levels == [
        "High",
        "High",
        "Low",
        "High",
        "Low",
        "Moderate",
        "Low",
        "Low",
    ]


def test_document_sync_copies_stress_levels_and_known_genders_from_tables(
    spark, school
):
    synced_df = documents.document_store_sync(spark, school).select(
        "doc_id", "outcome", "stress_level", "gender"
    )
    assert sorted(synced_df.collect()) == [
        (30, "updated", "Low", "Female"),
        (31, "kept", "Low", "Female"),
        (32, "updated", "High", "Male"),
        (33, "kept", "Low", None),
        (34, "updated", "High", "Male"),
        (35, "unmatched", "Low", "Male"),
        (36, "unmatched", "High", "Male"),
    ]


def test_catalog_tables_are_queryable_and_overwritten_on_republish(
    spark, school, empty_dir
):
    for data_dir, expected_count in ((school, 6), (empty_dir, 0)):
        summaries.catalog_publish(spark, data_dir, database="term")
        assert (
            spark.sql("SELECT count(*) FROM Term.Students").first()[0] == expected_count
        )
