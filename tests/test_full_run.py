"""End-to-end pipeline tests on fifteen students with known results."""

import json
import os
from pathlib import Path

import pytest

from rollbook.plans import cohorts, extracts
from rollbook.plans.full_run import STAGES, FullPipeline
from rollbook.rules import Rules
from tests.support import bag, column, count_row_reads

CSV_HEADER = (
    "Student_ID,Study_Hours_Per_Day,Extracurricular_Hours_Per_Day,Sleep_Hours_Per_Day,Social_Hours_Per_Day,"
    "Physical_Activity_Hours_Per_Day,Stress_Level,Gender,Grades\n"
)
# Sample records with known results: ten typical students, then five top performers, the last exactly at the threshold.
STUDENT_CSV_ROWS = """\
1,6.9,3.8,8.7,2.8,1.8,Moderate,Male,7.48
2,5.3,3.5,8.0,4.2,3.0,Low,Female,6.88
3,5.1,3.9,9.2,1.2,4.6,Low,Male,6.68
4,6.5,2.1,7.2,1.7,6.5,Moderate,Male,7.2
5,8.1,0.6,6.5,2.2,6.6,High,Male,8.78
6,6.0,2.1,8.0,0.3,7.6,Moderate,Female,7.12
7,8.0,0.7,5.3,5.7,4.3,High,Male,7.7
8,8.4,1.8,5.6,3.0,5.2,High,Male,8.0
9,5.2,3.6,6.3,4.0,4.9,Low,Male,7.05
10,7.7,0.7,9.8,4.5,1.3,Moderate,Female,6.9
52,9.0,2.6,8.5,3.1,0.8,High,Female,10.0
871,9.7,0.1,5.8,5.3,3.1,High,Male,9.8
1230,9.8,1.9,5.3,3.3,3.7,High,Male,9.82
1455,9.4,1.8,9.5,2.5,0.8,High,Male,9.78
1589,9.8,3.0,9.1,0.1,2.0,High,Male,9.75
"""
# Synthetic edge cases: the CRUD test student's ID, a low grade, a duplicate ID and a missing ID.
EDGE_CASE_STUDENT_CSV_ROWS = "2001,6,1,8,2,1,Low,,8\n3000,1,1,8,2,6,High,Male,2\n2,9,9,9,9,9,High,Other,10\n,1,1,1,1,1,Low,Male,5\n"


def write_student_csv(directory: Path, csv_rows: str) -> str:
    (directory / "students.csv").write_text(CSV_HEADER + csv_rows)
    return str(directory / "students.csv")


def collect_outputs(pipeline: FullPipeline) -> dict:
    return {name: bag(df) for name, df in pipeline.outputs().items()}


def read_parquet_output(pipeline: FullPipeline, name: str):
    return pipeline.spark.read.parquet(f"{pipeline.out_dir}/{name}")


def read_output_lines(pipeline: FullPipeline, name: str) -> list[str]:
    return [
        line
        for file in sorted(Path(pipeline.out_dir, name).glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def run_full_pipeline(spark, directory: Path, csv_rows: str) -> FullPipeline:
    pipeline = FullPipeline(
        spark, write_student_csv(directory, csv_rows), str(directory / "out")
    )
    assert pipeline.run() == list(STAGES)
    return pipeline


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory):
    return run_full_pipeline(spark, tmp_path_factory.mktemp("plain"), STUDENT_CSV_ROWS)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return run_full_pipeline(
        spark,
        tmp_path_factory.mktemp("odd"),
        STUDENT_CSV_ROWS + EDGE_CASE_STUDENT_CSV_ROWS,
    )


def test_surrogate_keys_follow_file_order(plain):
    tables = plain.store.read()
    assert sorted(tables.genders.collect()) == [(1, "Male"), (2, "Female")]
    student_ids = [int(line.split(",")[0]) for line in STUDENT_CSV_ROWS.splitlines()]
    for child_df in (tables.student_grades, tables.daily_activities):
        assert sorted(row[:2] for row in child_df.collect()) == list(
            enumerate(student_ids, start=1)
        )


def test_stress_level_update_affects_only_relational_store(plain):
    hours = (6.9, 3.8, 8.7, 2.8, 1.8)
    relational_values = (1, 1, "Medium", 1, 7.48, 1, *hours)
    document_values = (*hours, "Moderate", "Male", 7.48)
    assert min(plain.combined().collect()) == (
        *relational_values,
        *document_values,
        False,
    )
    mean_grades = dict(
        read_parquet_output(plain, "integration/mean_grade_by_stress")
        .drop("mean_grade")
        .collect()
    )
    assert mean_grades == {"High": 9.2, "Low": 6.87, "Medium": 7.48, "Moderate": 7.07}
    chart_data = dict(
        read_parquet_output(plain, "dashboard/chart").drop("doc_count").collect()
    )
    assert chart_data == pytest.approx(
        {"High": 9.20375, "Low": 6.87, "Moderate": 7.175}
    )


def test_cohort_sizes_and_report_lines(plain):
    cohort_sizes = dict(
        read_parquet_output(plain, "documents/cohorts")
        .groupBy("cohort")
        .count()
        .collect()
    )
    assert cohort_sizes == {"scholarship": 12, "counseling": 12, "sports": 4}
    assert "Student ID: 52, GPA: 10.0" in read_output_lines(
        plain, "documents/lists/scholarship"
    )
    assert "Student ID: 1, Stress Level: Moderate" in read_output_lines(
        plain, "documents/lists/counseling"
    )
    assert "Student ID: 8, Physical Activity: 5.2 hours" in read_output_lines(
        plain, "documents/lists/sports"
    )


def test_outputs_preserve_sort_order_on_disk(plain):
    assert [
        int(line.split(",")[0])
        for line in read_output_lines(plain, "extracts/sorted")[1:6]
    ] == [52, 1230, 871, 1455, 1589]
    assert column(read_parquet_output(plain, "relational/summary"), "student_id")[
        :3
    ] == [1230, 1589, 871]
    assert sorted(column(plain.combined().where("top_performer"), "student_id")) == [
        52,
        871,
        1230,
        1455,
        1589,
    ]
    assert read_parquet_output(plain, "dashboard/extracts").count() == 35


def test_export_single_files(plain):
    plain.export_single_files()
    header, first_row, *_ = read_output_lines(plain, "single_files/cleaned")
    assert (header, first_row) == (
        f"{CSV_HEADER.strip().lower()},gender_id",
        f"{STUDENT_CSV_ROWS.split()[0]},1",
    )
    assert len(read_output_lines(plain, "single_files/combined")) == 16


def test_edge_case_records_are_quarantined_orphaned_or_pruned(odd):
    rejected_df = read_parquet_output(odd, "intake/records/fate=quarantine").select(
        "record_no", "reason"
    )
    assert dict(rejected_df.collect()) == {
        18: "repeated_student_id",
        19: "no_student_id",
    }
    assert bag(read_parquet_output(odd, "relational/orphans")) == bag(
        [("student_grades", 16, 2001), ("daily_activities", 16, 2001)]
    )
    grades_df = (
        odd.combined()
        .where("student_id > 2000")
        .select("student_id", "grade_value", "grades")
    )
    assert bag(grades_df) == bag([(2001, None, 8.0), (3000, 2.0, None)])
    pruned_member_df = read_parquet_output(odd, "documents/cohorts").where(
        "student_id = 3000"
    )
    assert sorted(column(pruned_member_df, "cohort")) == ["counseling", "sports"]
    assert json.loads(Path(odd.out_dir, "documents/counts.json").read_text()) == {
        "before": 17,
        "remaining": 16,
    }
    assert json.loads(Path(odd.out_dir, "integration/counts.json").read_text()) == {
        "combined": 17
    }


def test_genders_and_cohort_members_are_computed_only_once(
    spark, odd, out, monkeypatch
):
    pipeline = FullPipeline(spark, odd.input_path, out)
    rows_read = spark.sparkContext.accumulator(0)
    original_accepted = FullPipeline._accepted
    monkeypatch.setattr(
        FullPipeline,
        "_accepted",
        lambda self: count_row_reads(original_accepted(self), rows_read),
    )
    record_count = original_accepted(odd).count()

    pipeline.run(stop_after="relational")
    table_count, id_check_count = 4, 3
    assert rows_read.value <= (table_count + id_check_count) * record_count
    assert bag(pipeline.store.genders.read()) == bag(
        [(1, "Male"), (2, "Female"), (3, None)]
    )

    rows_read.value = 0
    pipeline.run(resume=True, stop_after="documents")
    assert (
        rows_read.value <= len(["collection", "cohorts", "quarantine"]) * record_count
    )


@pytest.mark.parametrize(
    "rows",
    # Synthetic inputs: the second has no cohort members and the third has no valid students.
    [
        STUDENT_CSV_ROWS + EDGE_CASE_STUDENT_CSV_ROWS + "4000,,,,,NaN,High,,NaN\n",
        "1,,,,,,,,\n",
        ",1,1,1,1,9,High,Male,9\n",
    ],
    ids=["odd", "no members", "no students"],
)
def test_reports_from_stored_cohorts_match_reports_from_records(
    spark, tmp_path, out, rows
):
    rules = Rules(scholarship_grade=9.0, counseling_levels=("High",), removal_grade=9.5)
    pipeline = FullPipeline(spark, write_student_csv(tmp_path, rows), out, rules)
    pipeline.run(stop_after="documents")
    for cohort, members_df in cohorts.build_report_lines(
        pipeline._accepted(), rules
    ).items():
        assert sorted(
            read_output_lines(pipeline, f"documents/lists/{cohort}")
        ) == sorted(column(members_df, "report_line"))
    assert pipeline.run(resume=True, stop_after="documents") == []


def test_missing_input_fails_before_any_write(spark, tmp_path, out):
    with pytest.raises(FileNotFoundError):
        FullPipeline(spark, str(tmp_path / "absent.csv"), out).run()
    assert not os.path.exists(out)


def test_resume_after_stop_or_failure_matches_uninterrupted_run(
    spark, odd, out, monkeypatch
):
    pipeline = FullPipeline(spark, odd.input_path, out)
    assert pipeline.run(stop_after="relational") == ["intake", "relational"]

    def fail_after_partial_write(exports, out_dir):
        extracts.write_csv(exports["cleaned"].limit(1), f"{out_dir}/cleaned")
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(extracts, "write_extracts", fail_after_partial_write)
        pipeline.run(resume=True)
    assert pipeline.run(resume=True) == ["extracts", "integration", "dashboard"]
    assert pipeline.run(resume=True) == []

    Path(out, "documents/cohorts/_SUCCESS").unlink()
    Path(out, "relational/students/000001-reload/_SUCCESS").unlink()
    assert pipeline.run(resume=True) == [
        "relational",
        "documents",
        "integration",
        "dashboard",
    ]
    assert collect_outputs(pipeline) == collect_outputs(odd)


def test_changed_input_or_rules_trigger_full_refresh(spark, plain, tmp_path):
    pipeline = run_full_pipeline(spark, tmp_path, EDGE_CASE_STUDENT_CSV_ROWS)
    write_student_csv(tmp_path, STUDENT_CSV_ROWS)
    assert pipeline.run(resume=True) == list(STAGES)
    assert collect_outputs(pipeline) == collect_outputs(plain)
    stricter_pipeline = FullPipeline(
        spark, pipeline.input_path, pipeline.out_dir, Rules(removal_grade=3.0)
    )
    assert stricter_pipeline.run(resume=True, stop_after="intake") == ["intake"]
