"""End-to-end CLI tests, from input files to printed output. All student records and file contents are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.cli import main
from rollbook.cli.queries import QUERIES
from rollbook.cli.streams import STREAMS
from rollbook.plans.stores import RelationalStore, open_document_collection
from rollbook.schemas import FIELDS
from rollbook.sources.tables import read_table
from rollbook.streaming.intake import CsvIntakeJob
from tests.support import assert_matches_sql

CSV_HEADER = ",".join(FIELDS) + "\n"


@pytest.fixture
def rollbook(spark, capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def file(tmp_path):
    def write_file(name: str, text: str) -> Path:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
        return tmp_path / name

    return write_file


def test_load_append_edit_and_query_store(spark, rollbook, file, out):
    initial_csv = file(
        "first.csv", CSV_HEADER + "1,6,1,8,2,1,Low,F,7\n2001,4,1,8,2,1,Low,M,3\n"
    )
    store = f"{out}/relational"
    stdout = rollbook(
        "run",
        initial_csv,
        out,
        "--no-edits",
        "--removal-grade",
        3,
        "--stop-after",
        "documents",
    )
    assert stdout == "stages run: intake, relational, documents\n"
    assert json.loads(Path(out, "documents/counts.json").read_text())["remaining"] == 1

    assert "inserted" in rollbook(
        "load-batch", file("second.csv", CSV_HEADER + "3,9,1,6,2,1,High,X,9\n"), store
    )
    change = {
        "change_id": 1,
        "changed_at": "2025-09-01T08:00:00",
        "change_kind": "delete",
        "student_id": 1,
    }
    assert (
        rollbook("edit", file("edits.json", json.dumps(change)), store, f"{out}/edits")
        == "students stored: 2\n"
    )

    statement = "SELECT Student_ID, Gender_Name, Grade_ID FROM Students NATURAL JOIN Genders NATURAL JOIN Grades"
    rollbook("sql", store, statement, "--out", f"{out}/answer")
    assert sorted(spark.read.parquet(f"{out}/answer").collect()) == [
        (3, "X", 3),
        (2001, "M", 2),
    ]


def test_full_run_prints_report(rollbook, file, out):
    stdout = rollbook(
        "run",
        file(
            "students.csv", CSV_HEADER + "4,6,1,8,2,1,Low,F,7\n5,4,1,8,2,1,Low,M,3.25\n"
        ),
        out,
    )
    assert "|Low|5.12|" in stdout.replace(" ", "")


def test_sync_propagates_edit_and_erase_removes_student_from_all_files(
    spark, rollbook, file, out
):
    students_csv = file(
        "students.csv", CSV_HEADER + "1,6,1,8,2,1,Low,F,7\n987654,9,1,8,2,6,High,M,10\n"
    )
    rollbook("run", students_csv, out, "--single-files")
    store = f"{out}/relational"
    collection = f"{out}/documents/collection"
    assert "|updated|1|" in rollbook("sync-documents", store, collection).replace(
        " ", ""
    )
    rollbook("rebuild-layout", store)
    assert rollbook("superseded", store) == f"{store}/daily_activities/000001-reload\n"

    def count_files_with_student() -> int:
        files = Path(out).rglob("part-*")
        contents = (
            (
                pq.ParquetFile(f).read().to_pylist()
                if f.suffix == ".parquet"
                else f.read_text()
            )
            for f in files
        )
        return sum("987654" in str(content) for content in contents)

    assert count_files_with_student() > 20
    rollbook("erase", file("ids.csv", "Student_ID\n987654\n"), out)
    assert count_files_with_student() == 0 and "Medium" in rollbook(
        "search", collection, "student_id = 1"
    )


def test_run_by_line_quarantines_bad_records_and_writes_queryable_output(
    spark, rollbook, file, out
):
    file(
        "inbox/a.csv",
        CSV_HEADER
        + "9,6,1,8,2,1,Low,F,7\n8,six,1,8,2,1,Low,X,7\n5,4,1,8,2,1,High,M,1\n",
    )
    input_dir = file(
        "inbox/b.csv",
        ",".join(FIELDS[::-1]) + "\n9,F,High,1,2,8,1,6,9\n8,X,Low,1,2,8,1,6,3\n",
    ).parent
    rollbook("run", input_dir, out, "--by-line", "--data-folder")
    records_path = f"{out}/intake/lines/records"
    assert [
        row.reason
        for row in spark.read.parquet(f"{records_path}/fate=quarantine").collect()
    ] == ["bad_number"]
    assert sorted(read_table(spark, f"{out}/data", "student_grades").collect()) == [
        (1, 9, 7),
        (2, 5, 1),
        (3, 3, 8),
    ]

    rollbook("query", "store_reconciliation", f"{out}/data", "--out", f"{out}/answer")
    statuses = dict(
        spark.read.parquet(f"{out}/answer").select("student_id", "status").collect()
    )
    assert statuses == {9: "agree", 5: "relational_only", 3: "agree"}

    rollbook("erase", file("ids.csv", "Student_ID\n8\n"), out)
    assert sorted(
        row.student_id for row in spark.read.parquet(records_path).collect()
    ) == [3, 5, 9, 9]


@pytest.mark.parametrize(
    "options, complaint", [([], "can be loaded"), (["--multiline"], "line by line")]
)
def test_unreadable_input_leaves_store_unchanged(
    spark, rollbook, capsys, file, out, options, complaint
):
    rollbook("load", file("good.csv", CSV_HEADER + "4,6,1,8,2,1,Low,F,7\n"), out)
    assert (
        main(
            [
                "load",
                str(file("other.csv", "id,mark\n4,7\n")),
                out,
                "--by-line",
                *options,
            ]
        )
        == 1
    )
    assert (
        complaint in capsys.readouterr().err
        and RelationalStore(spark, out).students.count() == 1
    )


@pytest.mark.parametrize("options, stored", [([], 1), (["--no-edits"], 2)])
def test_no_edits_flag_skips_standard_edits(rollbook, file, out, options, stored):
    students_csv = file(
        "students.csv", CSV_HEADER + "1,6,1,8,2,1,Low,F,7\n2001,4,1,8,2,1,Low,M,3\n"
    )
    assert (
        rollbook("load", students_csv, out, *options) == f"students stored: {stored}\n"
    )


def test_validates_csv_files_in_batch_and_streaming_modes(spark, rollbook, file, out):
    input_dir = file(
        "inbox/a.csv", CSV_HEADER + "1,6,1,8,2,1,Low,F,7\n\nx,6,1,8,2,1,Low,F,7\n"
    ).parent
    rollbook("stream", "csv-intake", input_dir, f"{out}/stream")
    file("inbox/b.csv", "no,header\n1,2\n")
    rollbook("stream", "csv-intake", input_dir, f"{out}/stream")
    job = CsvIntakeJob(spark, f"{out}/stream")
    assert sorted((Path(row[0]).name, *row[1:]) for row in job.read().collect()) == [
        ("a.csv", 1, 1),
        ("b.csv", 0, 1),
    ]
    assert sorted(row[1:3] for row in job.quarantine.read().collect()) == [
        (2, "bad_header"),
        (4, "bad_id"),
    ]
    assert rollbook("check-csv", input_dir, out) == "lines loaded: 1, rejected: 2\n"


@pytest.mark.parametrize("job", STREAMS)
def test_stream_starts_with_empty_input_dir(spark, rollbook, tmp_path, out, job):
    (tmp_path / "inbox").mkdir()
    RelationalStore(spark, str(tmp_path / "store")).students.truncate()
    store_args = ["--store", tmp_path / "store"] if STREAMS[job].from_store else []
    rollbook(
        "stream", job, tmp_path / "inbox", out, "--files-per-batch", 5, *store_args
    )
    assert Path(out, "checkpoint").is_dir()


def test_imports_document_store_file(rollbook, file, out):
    store_file = file(
        "store.json",
        json.dumps({"_default": {"1": {"student_id": 5}, "2": {}}}, indent=2),
    )
    assert (
        rollbook("import-store", store_file, out)
        == "documents imported: 2, files rejected: 0\n"
    )
    rollbook("import-store", store_file, out, "--into", f"{out}/collection")
    assert "|5|" in rollbook("search", f"{out}/collection", "student_id > 0").replace(
        " ", ""
    )


def test_edit_students_then_purge_cluster_and_publish(spark, rollbook, file, out):
    store = f"{out}/store"
    rollbook(
        "load",
        file("students.csv", CSV_HEADER + "4,6,1,8,2,1,Low,F,7\n5,4,1,8,2,1,Low,M,3\n"),
        store,
    )
    assert "Low" in rollbook("student", store, 4)
    assert "High" in rollbook("student", store, 4, "--set-stress", "High")
    assert "Moderate" in rollbook("student", store, 6, "--put", 99, "Moderate")
    assert "Low" not in rollbook("student", store, 5, "--delete")

    rollbook("purge-orphans", store, f"{out}/purge")
    rollbook("cluster", store, f"{out}/clustered")
    assert [
        row.student_id for row in spark.read.parquet(f"{out}/clustered").collect()
    ] == [4]
    rollbook("publish", store, "campus", f"{out}/catalog")
    assert sorted(spark.table("campus.students").collect()) == [
        (4, 1, "High"),
        (6, None, "Moderate"),
    ]


def test_add_search_and_export_documents(spark, rollbook, file, out):
    collection = f"{out}/collection"
    open_document_collection(spark, collection).truncate()
    students_csv = file(
        "students.csv",
        CSV_HEADER + "4,6,1,8,2,1,Low,F,7\n5,4,1,8,2,1,High,M,3\n6,4,1,8,2,1,High,X,\n",
    )
    stdout_lines = rollbook(
        "add-documents", students_csv, collection, out, "--removal-grade", 3
    ).splitlines()
    assert {"appended: 3", "counseling: 2", "remaining: 2"} <= set(stdout_lines)

    rollbook("search", collection, "grades < 9", "--out", f"{out}/found")
    assert [row.student_id for row in spark.read.parquet(f"{out}/found").collect()] == [
        4
    ]
    assert rollbook("export-store", collection, f"{out}/files") == "files written: 1\n"
    assert (
        rollbook("import-store", f"{out}/files", f"{out}/back")
        == "documents imported: 2, files rejected: 0\n"
    )


def test_extract_uses_given_grade_threshold(spark, rollbook, file, out):
    students_csv = file(
        "students.csv", CSV_HEADER + "4,6,1,8,2,1,Low,F,7\n5,4,1,8,2,1,Low,M,3\n"
    )
    rollbook("extract", students_csv, out, "--top-grade", 7)
    assert [
        row.student_id
        for row in spark.read.csv(f"{out}/top_performers", header=True).collect()
    ] == ["4"]


def test_query_saves_model_and_rejects_existing_dir(
    rollbook, capsys, file, awkward_dir, out
):
    rollbook("query", "grade_prediction", awkward_dir, "--keep", out)
    assert "predicted_grade" in rollbook(
        "score", f"{out}/model", file("new.csv", CSV_HEADER + "4,6,1,8,2,1,Low,F,\n")
    )
    assert main(["query", "grade_prediction", awkward_dir, "--keep", out]) == 1
    assert "exists already" in capsys.readouterr().err


def test_missing_model_is_reported_without_traceback(spark, capsys, file, out):
    assert main(["score", out, str(file("new.csv", CSV_HEADER))]) == 1
    assert "no saved model" in capsys.readouterr().err


def test_help_and_readme_document_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, query in QUERIES.items():
        assert (
            name in help_text
            and f"| `{name}` | {query.__doc__.splitlines()[0]} |" in readme
        )


def test_query_prints_result(rollbook, awkward_dir):
    assert "daily_activities" in rollbook("query", "store_row_counts", awkward_dir)


def test_accepts_query_specific_options(spark, rollbook, awkward_dir, out):
    assert "|42 " in rollbook(
        "query", "adhoc_sql_query", awkward_dir, "--statement", "SELECT '42 rows'"
    )
    rollbook(
        "query",
        "scholarship_cohort",
        awkward_dir,
        "--scholarship-grade",
        9.75,
        "--out",
        out,
    )
    statement = "SELECT doc_id, student_id, grades FROM student_docs WHERE grades >= 9.75 AND NOT isnan(grades)"
    assert_matches_sql(spark.read.parquet(out), awkward_dir, statement)


@pytest.mark.parametrize("command", ["run", "load"])
@pytest.mark.parametrize(
    "rows, complaint",
    [
        ("4,six,1,8,2,1,Low,F,7\n", "not a double: six"),
        ("4,6,1,8,2,1,Low,F,7\n" * 2, "repeated keys"),
    ],
)
def test_strict_load_reports_error_and_writes_no_tables(
    spark, capsys, file, out, command, rows, complaint
):
    assert (
        main([command, str(file("students.csv", CSV_HEADER + rows)), out, "--strict"])
        == 1
    )
    assert complaint in capsys.readouterr().err and not list(Path(out).rglob("part-*"))


@pytest.mark.parametrize("command", ["run", "sql", "search", "export-store"])
def test_missing_input_is_reported_without_traceback(spark, capsys, out, command):
    assert main([command, f"{out}/absent", out]) == 1
    assert "absent" in capsys.readouterr().err
