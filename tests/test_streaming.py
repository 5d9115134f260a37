"""Test that streaming jobs match their batch equivalents after out-of-order input, a restart and a batch replay."""

import json
import os
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rollbook.operators.columns import nullify_blanks
from rollbook.plans import cohorts, csv_intake, json_intake
from rollbook.plans.stores import Tables
from rollbook.queries import sql_parts as sql
from rollbook.queries.edits import STUDENTS_AFTER_CHANGES_SQL
from rollbook.queries.extracts import RECORDS_BY_GRADE_SQL
from rollbook.queries.intake import LOADED_LINES_SQL, REJECTED_LINES_SQL
from rollbook.queries.summaries import STUDENT_SUMMARY_SQL
from rollbook.schemas import FIELDS, STUDENT_RECORDS_SCHEMA, WHOLE
from rollbook.sources.csv_files import write_csv
from rollbook.sources.tables import TABLE_SCHEMAS, read_table
from rollbook.streaming import runner
from rollbook.streaming.changes import StudentChangesJob
from rollbook.streaming.extracts import (
    CsvExtractsJob,
    GradeFeedJob,
    SortedSnapshotJob,
    TopPerformersJob,
)
from rollbook.streaming.intake import CsvIntakeJob
from rollbook.streaming.reports import (
    CohortListsJob,
    DailyStressReportJob,
    StressChartJob,
    StudentSummaryJob,
)
from tests.support import assert_matches_sql, bag, column, settings


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def table(spark, awkward_dir):
    return lambda table_name: read_table(spark, awkward_dir, table_name)


@pytest.fixture
def follow(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table through a job in three micro-batches, failing and restarting after the second is written."""
    input_dir = tmp_path / "inbox"
    original_each_batch = runner.each_batch
    input_dir.mkdir()

    def failing_each_batch(stream_df, write_batch, *args):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up crash")

        return original_each_batch(stream_df, write_then_fail, *args)

    def run_job(table_name, make_job, split_fn=None):
        source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        batches = (
            split_fn(source_table)
            if split_fn
            else [source_table[offset::3] for offset in range(3)]
        )
        stream_df = runner.read_file_stream(
            spark,
            str(input_dir),
            TABLE_SCHEMAS[table_name],
            "parquet",
            maxFilesPerTrigger=1,
        )
        pq.write_table(batches[0], input_dir / "0.parquet")
        pq.write_table(batches[1], input_dir / "1.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(runner, "each_batch", failing_each_batch)
            make_job().start(stream_df).awaitTermination()
        pq.write_table(batches[2], input_dir / "2.parquet")
        make_job().start(stream_df).awaitTermination()
        return make_job()

    return run_job


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_top_performers_are_appended_exactly_once(
    spark, table, tmp_path, out, file_format
):
    records_df = table("student_records")
    input_dir = str(tmp_path / "inbox")
    assert TopPerformersJob(spark, out).read().isEmpty()
    for batch_id, batch_df in enumerate(records_df.randomSplit([1.0, 1.0], seed=1)):
        if file_format == "csv":
            write_csv(batch_df, f"{input_dir}/{batch_id}")
        else:
            batch_df.write.json(f"{input_dir}/{batch_id}")
        stream_df = runner.read_file_stream(
            spark,
            input_dir,
            STUDENT_RECORDS_SCHEMA,
            file_format,
            multiLine=file_format == "csv",
        )
        for _ in range(2):
            TopPerformersJob(spark, out).start(stream_df).awaitTermination()
    assert bag(TopPerformersJob(spark, out).read()) == bag(
        nullify_blanks(records_df).where("grades >= 9.75")
    )


def test_files_are_ingested_regardless_of_modification_time(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    job = TopPerformersJob(spark, out)
    input_dir.mkdir()
    for record_no, mtime in enumerate([1_700_000_000, 1_600_000_000]):
        (input_dir / f"{record_no}.json").write_text(
            json.dumps({"record_no": record_no, "grades": 10.0})
        )
        os.utime(input_dir / f"{record_no}.json", (mtime, mtime))
        job.start(
            runner.read_file_stream(spark, str(input_dir), STUDENT_RECORDS_SCHEMA)
        ).awaitTermination()
    assert sorted(column(job.read(), "record_no")) == [0, 1]


def test_csv_stream_parses_na_as_null_and_quarantines_malformed_rows(
    spark, tmp_path, out
):
    # Synthetic records: one with NA, one with text in a numeric column, and one truncated.
    lines = [
        ",".join(STUDENT_RECORDS_SCHEMA.names),
        "1,4,NA,1,8,2,1,Low,F,10",
        "2,5,six,1,8,2,1,Low,F,10",
        "3,6",
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.csv").write_text("\n".join(lines))
    valid_df, rejected_df = runner.read_csv_stream(
        spark, str(tmp_path / "inbox"), STUDENT_RECORDS_SCHEMA
    )
    TopPerformersJob(spark, out).start(valid_df).awaitTermination()
    runner.start_quarantine_query(rejected_df, out).awaitTermination()
    assert [row[:3] for row in TopPerformersJob(spark, out).read().collect()] == [
        (1, 4, None)
    ]
    assert sorted(
        column(spark.read.parquet(f"{out}/unreadable/rows"), "record_no")
    ) == ["2", "3"]


def test_csv_extracts_job_writes_all_three_extracts_after_restart(
    spark, tmp_path, out, monkeypatch
):
    # Synthetic data. The second file to arrive sorts first and has its columns in reverse order.
    input_dir = tmp_path / "inbox"
    header = [name.title() for name in FIELDS]
    input_dir.mkdir()
    (input_dir / "10.csv").write_text(
        f"{','.join(header)}\n4,NA,1,8,2,1,Low,late,10\nbad line\n5,6,1,8,2,1,NA,F,NA\n"
    )
    failing_job = CsvExtractsJob(spark, out)
    monkeypatch.setattr(failing_job.sorted, "publish", None)
    with pytest.raises(StreamingQueryException):
        failing_job.start(
            runner.read_text_stream(spark, str(input_dir))
        ).awaitTermination()
    (input_dir / "9.csv").write_text(
        f"{','.join(header[::-1])}\n7,M,Low,1,2,8,1,6,6\n10,early,Low,1,2,8,1,6,4\n"
    )
    job = CsvExtractsJob(spark, out)
    job.start(runner.read_text_stream(spark, str(input_dir))).awaitTermination()

    assert bag(
        job.top_performers.read().select("study_hours_per_day", "gender")
    ) == bag([(None, "late"), (6, "early")])
    assert bag(job.grade_feed.read()) == bag([(4, 10), (4, 10), (5, None), (6, 7)])
    sorted_df = job.read().where("extract_name = 'sorted'").orderBy("sort_position")
    assert column(sorted_df, "gender") == ["early", "late", "M", "F"]
    assert column(job.quarantine.read(), "line_text") == ["bad line"]


def test_grade_feed_deduplicates_and_quarantines_invalid_messages(
    spark, follow, table, out
):
    job = follow("doc_feed", lambda: GradeFeedJob(spark, out))
    valid_df, invalid_df = json_intake.split_validated_messages(
        json_intake.validate_messages(table("doc_feed").distinct())
    )
    assert bag(job.read()) == bag(valid_df.select("message_id", "student_id", "grades"))
    assert (
        bag(job.quarantine.read()) == bag(invalid_df)
        and not Path(out, "checkpoint/state").exists()
    )


def test_sorted_snapshot_contains_all_records_in_order(
    spark, as_if_large, follow, awkward_dir, out
):
    job = follow("student_records", lambda: SortedSnapshotJob(spark, out))
    files = sorted(job.snapshot.read().inputFiles())
    on_disk_order = [
        record_no
        for file in files
        for record_no in column(spark.read.parquet(file), "record_no")
    ]
    assert len(files) > 1 and on_disk_order == column(
        job.read().orderBy("sort_position"), "record_no"
    )
    expected_sql = (
        f"SELECT * EXCLUDE (stress_level, gender) FROM ({RECORDS_BY_GRADE_SQL})"
    )
    assert_matches_sql(
        job.read().drop("stress_level", "gender"), awkward_dir, expected_sql
    )


def test_csv_intake_loads_complete_files_and_maintains_ledger(
    spark, follow, table, awkward_dir, out
):
    def split_by_file(lines_table):
        return [
            lines_table.filter(pc.field("file_id").isin(range(offset, 99, 3)))
            for offset in range(3)
        ]

    job = follow(
        "intake_lines", lambda: CsvIntakeJob(spark, out, file_id=WHOLE), split_by_file
    )
    lines_df = table("intake_lines")
    assert_matches_sql(job.records.read(), awkward_dir, LOADED_LINES_SQL)
    assert_matches_sql(job.quarantine.read(), awkward_dir, REJECTED_LINES_SQL)
    assert bag(job.read()) == bag(
        csv_intake.ledger(lines_df, csv_intake.validate_lines(lines_df))
    )


def test_cohort_lists_include_late_arriving_documents(spark, follow, table, out):
    grouped_members = (
        cohorts.explode_cohorts(table("student_docs"))
        .dropna(subset="student_id")
        .groupBy("cohort", "student_id")
    )
    job = follow("student_docs", lambda: CohortListsJob(spark, out))
    assert bag(job.read()) == bag(grouped_members.agg(F.min("doc_id"), F.count("*")))


def test_stress_chart_uses_latest_record_per_student(spark, follow, awkward_dir, out):
    expected_sql = f"""
        SELECT stress_level, count(*) AS student_count, avg(grades) AS mean_grade
        FROM {sql.LATEST_RECORDS} WHERE stress_level IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        follow("student_records", lambda: StressChartJob(spark, out)).read(),
        awkward_dir,
        expected_sql,
    )


@pytest.mark.parametrize("batches_per_compaction", [1, 16])
def test_late_and_duplicate_changes_match_in_order_result(
    follow, table, awkward_dir, out, batches_per_compaction
):
    job = follow(
        "student_changes",
        lambda: StudentChangesJob(table("students"), out, batches_per_compaction),
    )
    assert_matches_sql(job.read(), awkward_dir, STUDENTS_AFTER_CHANGES_SQL)


def test_streaming_summary_matches_batch_summary(spark, follow, awkward_dir, out):
    job = follow(
        "daily_activities",
        lambda: StudentSummaryJob(Tables.from_folder(spark, awkward_dir), out),
    )
    assert_matches_sql(job.read(), awkward_dir, STUDENT_SUMMARY_SQL)


def test_daily_stress_report_updates_counts_regardless_of_session_time_zone(
    spark, follow, awkward_dir, out
):
    expected_sql = f"""
        SELECT sent_at::DATE AS sent_date, count(*) AS doc_count,
            count(*) FILTER (stress_level IN ('Moderate', 'High')) AS counseling_count
        FROM {sql.MESSAGES} WHERE student_id IS NOT NULL GROUP BY ALL"""
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_sql(
            follow("doc_feed", lambda: DailyStressReportJob(spark, out)).read(),
            awkward_dir,
            expected_sql,
        )


def test_running_stream_publishes_after_each_batch_and_deletes_old_versions(
    spark, tmp_path, out
):
    input_dir = tmp_path / "inbox"
    job = StressChartJob(spark, out)
    input_dir.mkdir()
    query = job.start(
        runner.read_file_stream(spark, str(input_dir), STUDENT_RECORDS_SCHEMA),
        every="100 milliseconds",
    )
    try:
        for record_no, level, expected_level in [
            (5, "Low", "Low"),
            (7, "High", "High"),
            (6, "Low", "High"),
            (8, None, None),
        ]:
            record = {
                "record_no": record_no,
                "student_id": 1,
                "stress_level": level,
                "grades": 8.0,
            }
            (tmp_path / "draft").write_text(json.dumps(record))
            (tmp_path / "draft").rename(input_dir / f"{record_no}.json")
            query.processAllAvailable()
            assert job.read().collect() == (
                [(expected_level, 1, 8.0)] if expected_level else []
            )
    finally:
        query.stop()
    assert len({file.parent for file in Path(out, "chart").glob("*/part-*")}) == 2
    assert len(list(Path(out, "chart").glob("*/"))) == 2
