"""Test that erasure covers all table versions, preserves file formats and row order, and resumes after a failure."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.operators.joins import flag_candidates, match_keys, anti_join_keys
from rollbook.plans import erasure
from rollbook.plans.stores import RelationalStore, open_document_collection
from rollbook.queries.integration import student_erasure
from rollbook.schemas import DAILY_ACTIVITIES_SCHEMA, RECORD_SCHEMA, STUDENTS_SCHEMA
from rollbook.scratch import materialize
from rollbook.sources.csv_files import write_csv
from rollbook.sources.layout import ClusteredTable
from rollbook.sources.outputs import GZIP
from rollbook.sources.stored_table import KeyedTable
from tests.support import (
    bag,
    column,
    create_df,
    get_query_plan,
    settings,
    count_row_reads,
)

# Synthetic test data.
SAMPLE_ROWS = [
    (3, "c"),
    (7, "private"),
    (None, 'two\nlines, "é"'),
    (1, " a "),
    (7, "private"),
    (2, None),
]


@pytest.fixture
def erase(spark, out):
    requests_df = create_df(spark, zip([7, 7, None, 404]), "student_id long")
    return lambda datasets: bag(
        erasure.erase_students(datasets, requests_df, f"{out}/erasing")
    )


def read_part_files(folder: str) -> str:
    return "".join(
        file.read_text(encoding="utf-8")
        for file in sorted(Path(folder).rglob("part-*"))
    )


def test_erases_student_from_all_table_versions(spark, erase, out):
    store = RelationalStore(spark, out)
    collection = open_document_collection(spark, f"{out}/docs")
    for level in ("Low", "High"):
        store.students.replace(
            create_df(spark, [(7, 1, level), (1, 1, level)], STUDENTS_SCHEMA)
        )
        collection.replace(
            create_df(
                spark,
                [
                    {"student_id": student_id, "gender": text}
                    for student_id, text in SAMPLE_ROWS
                ],
                RECORD_SCHEMA,
            )
        )
    store.students.merge(
        create_df(spark, [(7, 2, "Low"), (1, 2, "Low")], STUDENTS_SCHEMA)
    )
    activity_rows = [
        {"activity_id": i, "student_id": i, "study_hours": i} for i in (1, 7, 9)
    ]
    store.daily_activities.append(
        create_df(spark, activity_rows, DAILY_ACTIVITIES_SCHEMA)
    )

    datasets = {
        **RelationalStore(spark, out).student_tables(),
        "docs": open_document_collection(spark, f"{out}/docs"),
    }
    expected_counts = [
        ("students", 1, 1, 1),
        ("student_grades", 0, 0, 0),
        ("daily_activities", 1, 1, 2),
        ("docs", 2, 1, 4),
    ]
    assert erase(datasets) == bag(expected_counts) and not Path(out, "erasing").exists()
    recursive_reader = spark.read.option("recursiveFileLookup", True).schema(
        "student_id long"
    )
    assert set(
        column(
            recursive_reader.parquet(f"{out}/students", f"{out}/daily_activities"),
            "student_id",
        )
    ) == {1, 9}
    assert "private" not in read_part_files(
        f"{out}/docs"
    ) and store.students.read().collect() == [(1, 2, "Low")]
    assert column(store.daily_activities.read_above(5), "student_id") == [9]

    files_before_rerun = set(Path(out).rglob("part-*"))
    assert erase(datasets) == bag(
        (name, 0, 0, remaining) for name, _, _, remaining in expected_counts
    )
    assert set(Path(out).rglob("part-*")) == files_before_rerun


def test_resumed_erasure_preserves_row_order(spark, erase, out, monkeypatch):
    write_csv(
        create_df(spark, SAMPLE_ROWS, "student_id long, note string").coalesce(1),
        f"{out}/sorted",
    )
    datasets = {"sorted": erasure.OutputDataset(f"{out}/sorted", ordered=True)}

    def fail_after_partial_write(df, folder):
        write_csv(df.limit(1), folder)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(erasure, "write_csv", fail_after_partial_write)
        erase(datasets)
    assert erase(datasets) == bag([("sorted", 0, 0, 4)])
    assert (
        read_part_files(f"{out}/sorted")
        == 'student_id,note\n3,c\n,"two\nlines, ""é"""\n1, a \n2,\n'
    )


def test_erasure_preserves_compression_for_all_datasets(spark, awkward_dir, out):
    assert all(
        column(
            student_erasure(spark, awkward_dir, out).where(
                "dataset != 'top_performers'"
            ),
            "removed_count",
        )
    )
    files = [
        file for file in Path(out).rglob("part-*") if file.parent.name != "quarantine"
    ]
    assert {"".join(file.suffixes[-2:]) for file in files} == {
        ".csv.gz",
        ".txt.gz",
        ".zstd.parquet",
    }


def test_resumed_erasure_preserves_compression(spark, erase, out, monkeypatch):
    write_csv(
        create_df(spark, SAMPLE_ROWS, "student_id long, note string").coalesce(1),
        f"{out}/sorted",
        compression=GZIP,
    )
    datasets = {"sorted": erasure.OutputDataset(f"{out}/sorted", ordered=True)}

    def fail_after_uncompressed_write(df, folder, **options):
        write_csv(df.limit(1), folder)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(erasure, "write_csv", fail_after_uncompressed_write)
        erase(datasets)
    assert erase(datasets) == bag([("sorted", 0, 0, 4)])
    [file] = Path(out, "sorted").glob("part-*")
    assert (
        gzip.decompress(file.read_bytes()).decode()
        == 'student_id,note\n3,c\n,"two\nlines, ""é"""\n1, a \n2,\n'
    )


@pytest.mark.parametrize(
    "threshold, is_shuffled", [("24k", False), ("1k", True), ("-1", True)]
)
def test_anti_join_is_exact_when_keys_exceed_broadcast_threshold(
    spark, threshold, is_shuffled
):
    df = materialize(
        spark.range(0, 30_000, 1, 2).selectExpr(
            "id AS no", "if(id % 100 = 1, NULL, xxhash64(id)) AS key"
        )
    )
    keys_df = materialize(df.where("no % 5 = 0").select("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            flag_candidates(df, keys_df, "key", "flagged").where("flagged").count()
            > keys_df.count()
        )
        remaining_df = anti_join_keys(df, keys_df, "key", row_id=["no"])
        assert ("SortMergeJoin" in get_query_plan(remaining_df)) == is_shuffled
        assert bag(remaining_df) == bag(df.where("no % 5 != 0"))


def test_flag_candidates_uses_broadcast_join_for_small_key_set(spark):
    keys_df = materialize(create_df(spark, zip([7, 7, None, 404]), "key long"))
    flagged_df = flag_candidates(
        materialize(create_df(spark, SAMPLE_ROWS, "key long, note string")),
        keys_df,
        "key",
        "flagged",
    )
    assert "BroadcastHashJoin" in get_query_plan(
        flagged_df
    ) and ") Exchange" not in get_query_plan(flagged_df)
    assert bag(flagged_df) == bag((key, note, key == 7) for key, note in SAMPLE_ROWS)


@pytest.mark.parametrize("threshold", ["10m", "24k", "1k", "-1"])
@pytest.mark.parametrize(
    "listed, counts", [([5, 5, None, 10, 11], (3, 2)), ([None], (0, 0)), ([], (0, 0))]
)
def test_match_keys_counts_duplicates_and_ignores_nulls(
    spark, threshold, listed, counts
):
    keys_df = materialize(spark.range(0, 100_000, 5, 1).toDF("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            match_keys(
                materialize(create_df(spark, zip(listed), "key long")), keys_df, "key"
            )[:2]
            == counts
        )


@pytest.mark.parametrize("threshold", ["10m", "24k"])
def test_erasure_scans_output_for_matches_only_once(spark, out, monkeypatch, threshold):
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        "if(id % 100 = 1, NULL, xxhash64(id % 10000)) AS student_id", "id"
    )
    written = write_csv(df, f"{out}/rows")
    datasets = {"rows": erasure.OutputDataset(f"{out}/rows")}
    requests_df = spark.range(0, 30_000, 5).selectExpr("xxhash64(id) AS student_id")
    rows_read = spark.sparkContext.accumulator(0)
    original_read = erasure.OutputDataset.read
    monkeypatch.setattr(
        erasure.OutputDataset,
        "read",
        lambda dataset, session: count_row_reads(
            original_read(dataset, session), rows_read
        ),
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert erasure.erase_students(
            datasets, requests_df, f"{out}/work"
        ).collect() == [("rows", 4_000, 2_000, 16_000)]
        search_reads = 20_000
        copy_reads = 20_000
        count_reads = 16_000
        assert rows_read.value == search_reads + copy_reads + count_reads
        rows_read.value = 0
        assert erasure.erase_students(
            datasets, requests_df, f"{out}/work"
        ).collect() == [("rows", 0, 0, 16_000)]
        assert rows_read.value == 2 * count_reads
    assert bag(spark.read.csv(f"{out}/rows", written.schema, header=True)) == bag(
        df.where("id % 5 != 0")
    )


@pytest.mark.parametrize("is_stored", [False, True])
def test_erasure_preserves_logically_deleted_rows_of_other_students(
    spark, out, is_stored
):
    students_df = materialize(
        spark.range(30_000)
        .selectExpr("xxhash64(id)", "id", "'Low'")
        .toDF(*STUDENTS_SCHEMA.names)
    )
    table = KeyedTable(
        spark, f"{out}/students", STUDENTS_SCHEMA, ["student_id"], initial=students_df
    )
    if is_stored:
        table.replace(students_df)
    table.merge(students_df, deleted=students_df["gender_id"] >= 10)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "24k"}):
        erasure.erase_students(
            {"students": table}, students_df.where("gender_id % 5 = 0"), f"{out}/work"
        )
    for folder in table.filled_folders():
        remaining_df = spark.read.schema(STUDENTS_SCHEMA).parquet(
            f"{table.path}/{folder}"
        )
        assert bag(remaining_df) == bag(students_df.where("gender_id % 5 != 0"))


def test_large_input_is_clustered_per_task_and_erasure_preserves_clustering(
    spark, erase, out, monkeypatch
):
    monkeypatch.setattr(ClusteredTable, "gather_below_bytes", 0)
    activity_rows = [
        {"activity_id": i, "student_id": i % 10, "study_hours": 5 - i / 100}
        for i in range(40)
    ]
    activities_df = materialize(
        create_df(spark, activity_rows, DAILY_ACTIVITIES_SCHEMA).repartition(2)
    )
    table = RelationalStore(spark, out).daily_activities
    table.reload(activities_df)
    assert len(list(Path(table.path).rglob("part-*"))) == 2

    assert erase({"days": table}) == bag([("days", 4, 1, 36)])
    assert bag(table.read_above(4)) == bag(activities_df.where("student_id != 7"))
    hours_per_file = [
        pq.ParquetFile(file).read()["study_hours"].to_pylist()
        for file in Path(table.path).rglob("part-*")
    ]
    assert len(hours_per_file) == 2 and all(
        hours == sorted(hours) for hours in hours_per_file
    )

    table.rebuild()
    assert len(list(Path(table.path).glob("*-replace/up_to=5.0/part-*"))) == 1
