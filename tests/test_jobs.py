"""Tests for job behavior beyond the main result: side outputs, idempotency and parameters."""

import csv
import gzip
import json
from pathlib import Path

import pytest

from rollbook.operators.columns import nullify_nans
from rollbook.operators.keys import KeyViolation, require_unique_keys
from rollbook.plans import (
    csv_intake,
    documents,
    edits,
    extracts,
    integration,
    json_intake,
    loading,
    summaries,
)
from rollbook.plans.stores import RelationalStore, Tables, open_document_collection
from rollbook.queries import sql_parts as sql
from rollbook.queries.documents import counseling_cohort
from rollbook.queries.intake import REJECTED_LINES_SQL
from rollbook.queries.integration import (
    COMBINED_SQL,
    combined_dataset,
    dashboard_datasets,
)
from rollbook.queries.quality import duplicate_key_report
from rollbook.queries.summaries import STUDENT_SUMMARY_SQL
from rollbook.rules import Edits, Rules, Student
from rollbook.schemas import (
    COMBINED_SCHEMA,
    RECORD_SCHEMA,
    STUDENT_DOCS_SCHEMA,
    STUDENT_RECORDS_SCHEMA,
    STUDENTS_SCHEMA,
)
from rollbook.sources.csv_files import read_export
from rollbook.sources.stored_table import KeyedTable, StoredTable
from rollbook.sources.tables import read_table
from tests.support import NAN, assert_matches_sql, bag, column, create_df, settings


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables.from_folder(spark, awkward_dir)


@pytest.fixture
def students(spark, table, out):
    return StoredTable(
        spark, f"{out}/students", STUDENTS_SCHEMA, initial=table("students")
    )


@pytest.fixture
def assert_stored(spark, awkward_dir, out):
    return lambda name, query: assert_matches_sql(
        spark.read.parquet(f"{out}/{name}"), awkward_dir, query
    )


def test_rejected_lines_are_quarantined_with_raw_text(spark, table, awkward_dir, out):
    rejected_df = csv_intake.load_lines(table("intake_lines"), out).rejected
    quarantine_df = spark.read.parquet(f"{out}/records/fate=quarantine").select(
        *rejected_df.columns
    )
    assert_matches_sql(quarantine_df, awkward_dir, REJECTED_LINES_SQL)
    assert bag(rejected_df) == bag(quarantine_df)


def test_load_lines_overwrites_previous_load(table, out):
    lines_df = table("intake_lines")
    assert all(df.count() for df in csv_intake.load_lines(lines_df, out))
    assert not any(
        df.count() for df in csv_intake.load_lines(lines_df.where("line_no = 1"), out)
    )


@pytest.mark.parametrize(
    "edit", [edits.update_stress_levels, edits.delete_students, edits.upsert_students]
)
def test_bulk_edits_are_idempotent(students, table, edit):
    edit(students, table("student_changes"))
    first_result = bag(students.read())
    edit(students, table("student_changes"))
    assert bag(students.read()) == first_result != bag(table("students"))


def test_inserts_are_applied_or_rejected_and_idempotent(spark, students, table, out):
    changes_df = table("student_changes")
    inserted_count = edits.insert_students(students, changes_df, out).count()
    rejected_count = spark.read.parquet(f"{out}/refused").count()
    assert (
        inserted_count > 0
        and inserted_count + rejected_count
        == changes_df.where("change_kind = 'insert'").distinct().count()
    )
    assert edits.insert_students(students, changes_df, out).isEmpty()


def test_invalid_changes_are_quarantined_once(students, table, out, assert_stored):
    edits.apply_changes(students, table("student_changes"), out)
    valid_predicate = "student_id IS NOT NULL AND change_kind IN ('insert', 'update', 'replace', 'delete')"
    assert_stored(
        "quarantine",
        f"SELECT DISTINCT * FROM student_changes WHERE ({valid_predicate}) IS NOT TRUE",
    )


def test_crud_ids_and_values_are_configurable(spark, out):
    students_df = create_df(spark, [(5, 1, "Low"), (6, 2, "High")], STUDENTS_SCHEMA)
    edit_config = Edits(5, None, Student(6, None, "x"))
    keyed_table = KeyedTable(spark, out, STUDENTS_SCHEMA, ["student_id"])
    keyed_table.replace(students_df)
    expected_steps = [
        ("read", 5, 1, "Low"),
        ("updated", 5, 1, None),
        ("created", 6, None, "x"),
        ("final", 5, 1, None),
    ]
    assert bag(edits.run_crud_sequence(keyed_table, edit_config)) == bag(expected_steps)
    assert bag(edits.apply_edits(students_df, edit_config)) == bag(keyed_table.read())
    edits.set_stress_level(keyed_table, 404, "Low")
    assert keyed_table.count() == 1


def test_normalize_then_denormalize_restores_records(spark, table, out):
    accepted_df = loading.accept_records(nullify_nans(table("student_records")), out)
    profiles_df = summaries.build_student_profiles(
        loading.reload_store(accepted_df, RelationalStore(spark, out), edits=None)
    )
    restored_df = profiles_df.withColumnsRenamed(
        {"gender_name": "gender", "average_grade": "grades"}
    )
    assert bag(restored_df.select(*RECORD_SCHEMA.names)) == bag(
        accepted_df.select(*RECORD_SCHEMA.names)
    )


def test_key_violation_fails_load_before_writing_to_store(spark, table, out):
    accepted_df = loading.accept_records(table("student_records"), out)
    store = RelationalStore(spark, out)
    with pytest.raises(KeyViolation):
        loading.reload_store(accepted_df.union(accepted_df), store)
    assert not store.students.exists()


def test_strict_duplicate_report_raises_only_on_key_violation(
    spark, awkward_dir, empty_dir
):
    assert duplicate_key_report(spark, empty_dir, strict=True).isEmpty()
    with pytest.raises(KeyViolation):
        duplicate_key_report(spark, awkward_dir, strict=True)


def test_batch_is_loaded_exactly_once_after_failure_and_retry(
    spark, table, tables, out, monkeypatch
):
    baseline_store = RelationalStore(spark, f"{out}/unbroken")
    store = RelationalStore(spark, f"{out}/store")
    records_df = table("student_records")
    baseline_store.reload(tables)
    store.reload(tables)
    loading.load_batch(records_df, baseline_store, out)

    def simulate_failure(*_, **__):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(store.daily_activities, "append", simulate_failure)
        patch.setattr(store.students, "replace", simulate_failure)
        loading.load_batch(records_df, store, out)
    for retry_df in (records_df, records_df.repartition(3)):
        loading.load_batch(retry_df, store, out)
        assert list(map(bag, store.read())) == list(map(bag, baseline_store.read()))

    new_genders_df = store.genders.read().exceptAll(tables.genders)
    assert not set(column(new_genders_df, "gender_name")) & set(
        column(tables.genders, "gender_name")
    )
    require_unique_keys(
        {name: df.select(df.columns[0]) for name, df in store.read()._asdict().items()}
    )
    initial_ids = column(tables.student_grades, "grade_id")
    current_ids = column(store.student_grades.read(), "grade_id")
    assert sorted(current_ids)[len(initial_ids) :] == list(
        range(max(initial_ids) + 1, max(current_ids) + 1)
    )
    assert (
        spark.read.parquet(f"{out}/batch_quarantine").count()
        == records_df.where("student_id IS NULL").count()
    )


def test_incremental_summary_refresh_matches_full_recompute(
    spark, tables, awkward_dir, out
):
    def get_batch(batch_id):
        grades_df = tables.student_grades.where(f"grade_id % 3 = {batch_id}")
        return grades_df, tables.daily_activities.where(f"activity_id % 3 = {batch_id}")

    summary = summaries.IncrementalSummary(spark, out)
    summary.rebuild(Tables(tables.genders, tables.students, *get_batch(0)))
    for batch_id in (1, 2, 1):
        summary.refresh(*get_batch(batch_id), batch=f"part-{batch_id}")
    assert_matches_sql(
        summary.read().drop("last_batch"), awkward_dir, STUDENT_SUMMARY_SQL
    )


@pytest.mark.parametrize(
    "threshold, remaining", [(2.0, [2.01, 3.0, 3.01]), (3.0, [3.01])]
)
def test_pruning_keeps_missing_grades_and_runs_after_cohort_selection(
    spark, out, threshold, remaining
):
    grades = [2.0, 2.01, 3.0, 3.01, NAN, None]
    records = [
        {"student_id": i, "grades": grade, "stress_level": "High"}
        for i, grade in enumerate(grades)
    ]
    collection = open_document_collection(spark, f"{out}/collection")
    for _ in range(2):
        records_df = create_df(
            spark, [*records, {"record_no": 9}], STUDENT_RECORDS_SCHEMA
        )
        result_sets_df = documents.reload_collection(
            records_df, collection, out, Rules(removal_grade=threshold)
        )
    assert bag(collection.read().select("grades")) == bag(zip([*remaining, None, None]))
    assert result_sets_df.where("result_set = 'counseling'").count() == len(grades)
    assert column(spark.read.parquet(f"{out}/quarantine"), "record_no") == [9]
    assert json.loads(Path(out, "counts.json").read_text()) == {
        "before": 6,
        "remaining": len(remaining) + 2,
    }


def test_upsert_messages_is_idempotent(spark, table, out, assert_stored):
    initial_df = documents.with_lineage(table("student_docs"), "stored", "doc_id")
    collection = open_document_collection(
        spark, f"{out}/collection", documents.LINEAGE_DOCS_SCHEMA, initial_df
    )
    first_result = bag(documents.upsert_messages(collection, table("doc_feed"), out))
    assert (
        bag(documents.upsert_messages(collection, table("doc_feed"), out))
        == first_result
    )
    columns = "message_id, sent_at, doc_json, if(object IS NULL, 'malformed', 'bad_id') AS status"
    assert_stored(
        "quarantine", f"SELECT {columns} FROM {sql.MESSAGES} WHERE student_id IS NULL"
    )


def test_sync_with_students_is_idempotent(spark, table, tables, out):
    collection = open_document_collection(
        spark, out, STUDENT_DOCS_SCHEMA, table("student_docs")
    )
    results = [
        documents.sync_with_students(collection, tables.students, tables.genders)
        for _ in range(2)
    ]
    assert ["updated" in column(synced_df, "outcome") for synced_df in results] == [
        True,
        False,
    ]


def test_small_batches_write_one_file_regardless_of_shuffle_partitions(
    spark, students, table, tables, out
):
    store = RelationalStore(spark, f"{out}/store", tables)
    records_df = table("student_records")
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        outputs = [
            json_intake.load_messages(table("doc_feed"), f"{out}/feed").loaded,
            edits.insert_students(students, table("student_changes"), out),
            loading.accept_records(records_df, out),
            loading.load_batch(records_df, store, out),
        ]
    assert [len(df.inputFiles()) for df in outputs] == [1] * len(outputs)


def test_cohort_rules_are_configurable(spark, awkward_dir):
    cohort_df = counseling_cohort(spark, awkward_dir, Rules(counseling_levels=("Low",)))
    assert set(column(cohort_df, "stress_level")) == {"Low"}


def test_top_performer_is_false_when_extract_is_missing(
    spark, table, tables, out, assert_stored
):
    combined_df = integration.write_combined(
        tables, table("student_docs"), f"{out}/absent", out
    )
    assert set(column(combined_df, "top_performer")) == {False}
    assert json.loads(Path(out, "counts.json").read_text()) == {
        "combined": combined_df.count()
    }
    assert_stored("quarantine", "FROM student_docs WHERE student_id IS NULL")


def test_dashboard_publishes_all_rows_from_gzipped_combined_csv(
    spark, awkward_dir, out
):
    [row_count] = column(
        dashboard_datasets(spark, awkward_dir, out).where("dataset = 'combined'"),
        "row_count",
    )
    assert {file.suffix for file in Path(out, "combined").glob("part-*")} == {".gz"}
    published_rows = bag(spark.read.parquet(f"{out}/dashboard/combined"))
    assert (
        published_rows == bag(read_export(spark, f"{out}/combined", COMBINED_SCHEMA))
        and published_rows.total() == row_count > 0
    )


def test_combined_csv_is_complete_compressed_and_has_headers(spark, awkward_dir, out):
    assert_matches_sql(
        combined_dataset(spark, awkward_dir, out), awkward_dir, COMBINED_SQL
    )
    compressed = [file.read_bytes() for file in Path(out, "combined").glob("part-*")]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert {text.partition(b"\n")[0].decode() for text in decompressed} == {
        ",".join(COMBINED_SCHEMA.names)
    }
    assert 3 * sum(map(len, compressed)) < sum(map(len, decompressed))


def test_single_file_export_lowercases_header_and_preserves_load_order(
    as_if_large, table, out
):
    records_df = table("student_records")
    extracts.export_cleaned(
        records_df.toDF(*(name.title() for name in records_df.columns)),
        out,
        single_file=True,
    )
    [path] = Path(out).glob("*.csv")
    with path.open(encoding="utf-8", newline="") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert header == [*RECORD_SCHEMA.names, "gender_id"]
    assert [int(row[0]) if row[0] else None for row in rows] == column(
        records_df.orderBy("record_no"), "student_id"
    )
