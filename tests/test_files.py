"""Tests for CSV and JSON round trips, the clustered layout and the catalog. All file contents are synthetic."""

import json
import math
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.operators.numbering import number_in_file_order
from rollbook.plans import json_intake
from rollbook.queries.intake import keyed_store_export, records_to_json
from rollbook.queries.sql_parts import DOCUMENTS, RECORD_COLUMNS, RECORDS
from rollbook.queries.summaries import study_hours_layout
from rollbook.schemas import (
    DOC_STORE_FILES_SCHEMA,
    FIELDS,
    GENDERS_SCHEMA,
    STUDENT_DOCS_SCHEMA,
    STUDENT_RECORDS_SCHEMA,
)
from rollbook.sources.catalog import publish_tables, drop_external_tables
from rollbook.sources.csv_files import read_csv, read_lines, union_exports, write_csv
from rollbook.sources.layout import write_clustered
from rollbook.sources.outputs import write_parquet, write_rejects
from rollbook.sources.tables import read_table
from tests.made_up import write_tables
from tests.support import NAN, bag, column, run_duckdb_query, create_df, settings

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "1",
}


def put(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_text(text, encoding="utf-8", newline="")
    return str(directory)


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_is_lossless(spark, out, header):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices('a,"\\ \t\r\n#é😀\x00﻿', k=rng.randrange(1, 6)))
        for _ in range(1000)
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, 1e300, math.inf, -math.inf, -1.0]
    rows = [
        (2**62 + i, text, rng.choice(numbers), text)
        for i, text in enumerate([*texts, "NA", "x" * 30_000])
    ]
    rows += [(None, None, None, None)] * 2
    assert bag(
        write_csv(
            create_df(spark, rows, "a long, b string, c double, d string"),
            out,
            header=header,
        )
    ) == bag(rows)


def test_csv_export_ignores_cluster_compression_default(spark, out):
    with settings(spark, {"mapreduce.output.fileoutputformat.compress": "true"}):
        assert write_csv(spark.range(5), out).count() == 5


def test_read_csv_supports_inferred_string_and_explicit_schemas(spark, tmp_path):
    path = put(
        tmp_path,
        {"a.csv": '﻿Gender_Name,Extra,GENDER_ID\r\nNA,1.5, 7 \r\n" a,""b",2,NA\r\n'},
    )
    assert read_csv(spark, path).dtypes == [
        ("Gender_Name", "string"),
        ("Extra", "double"),
        ("GENDER_ID", "string"),
    ]
    assert column(read_csv(spark, path, infer=False), "Extra") == ["1.5", "2"]
    assert read_csv(spark, path, GENDERS_SCHEMA).collect() == [
        (7, "NA"),
        (None, ' a,"b'),
    ]
    assert read_csv(spark, path, GENDERS_SCHEMA, null_labels=["NA"]).first() == (
        7,
        None,
    )


@pytest.mark.parametrize(
    "files, complaint",
    [
        ({"a.csv": "gender_id\n1\n"}, "lacks"),
        (
            {"a.csv": "gender_id,gender_name\nseven,x\n"},
            "gender_id is not a bigint: seven",
        ),
        (
            {
                "a.csv": "gender_id,gender_name\n1,2\n",
                "b.csv": "gender_name,gender_id\n1,2\n",
            },
            "header",
        ),
        ({"a.csv": "gender_id,gender_name\n1,x,y\n"}, "MALFORMED"),
    ],
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, files, complaint):
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, put(tmp_path, files), GENDERS_SCHEMA).collect()


def test_rows_and_lines_are_numbered_across_files_and_blocks(spark, tmp_path):
    ids_by_file = {
        "part-99999.csv": range(1, 400),
        "part-100000.csv": range(400, 410),
        "part-100001.csv": range(410, 900),
    }
    path = put(
        tmp_path,
        {name: "\n".join(["id", *map(str, ids)]) for name, ids in ids_by_file.items()},
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert bag(number_in_file_order(read_csv(spark, path), "no")) == bag(
            (i, i) for i in range(1, 900)
        )
        lines = [
            (Path(file).name, line_no, text)
            for file, line_no, text in read_lines(spark, path).collect()
        ]
    assert bag(lines) == bag(
        (name, i, str(text))
        for name in ids_by_file
        for i, text in enumerate(["id", *ids_by_file[name]], 1)
    )


def test_numbering_small_files_does_not_collect_one_row_per_file(
    spark, as_if_large, tmp_path, monkeypatch
):
    df = read_csv(
        spark,
        put(
            tmp_path,
            {f"day-{i}.csv": f"id\n{2 * i + 1}\n{2 * i + 2}" for i in range(120)},
        ),
    )
    original_collect, collected = type(df).collect, []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(df),
            "collect",
            lambda self: collected.append(original_collect(self)) or collected[-1],
        )
        numbered_df = number_in_file_order(df, "no")
    assert (
        bag(numbered_df) == bag((i, i) for i in range(1, 241))
        and 1 < max(map(len, collected)) <= 8
    )


def test_union_exports_reads_only_csv_files(spark, tmp_path):
    export_dirs = [
        put(
            tmp_path / "wide",
            {
                "0.csv": "gender_id,gender_name\n",
                "1.csv": "gender_id,gender_name\n1,a\n,\n",
            },
        ),
        put(
            tmp_path / "narrow",
            {"0.csv": "Gender_ID\r\n2\r\n", "notes.txt": "gender_id\n3\n"},
        ),
        put(tmp_path / "bare", {"notes.txt": "x"}),
        str(tmp_path / "absent"),
    ]
    assert bag(union_exports(spark, export_dirs, GENDERS_SCHEMA)) == bag(
        [(1, "a"), (None, None), (2, None)]
    )
    assert union_exports(spark, export_dirs[2:], GENDERS_SCHEMA).isEmpty()


def test_write_parquet_overwrites_only_previous_output(spark, tmp_path, out):
    write_parquet(spark.range(5), out)
    assert write_parquet(spark.range(2), out).count() == 2
    unrelated_dir = put(tmp_path / "precious", {"thesis.txt": "keep"})
    for path in (
        unrelated_dir,
        f"{unrelated_dir}/thesis.txt",
        put(Path(out), {"notes.txt": "keep"}),
    ):
        with pytest.raises(FileExistsError):
            write_parquet(spark.range(2), path)
    assert Path(unrelated_dir, "thesis.txt").read_text() == "keep"


def test_write_rejects_compacts_small_output_into_one_file(spark, out):
    rejected_df = write_rejects(spark.range(0, 4000, 1, 40).where("id % 100 = 0"), out)
    assert (rejected_df.count(), len(rejected_df.inputFiles())) == (40, 1)


def test_json_export_round_trips_records(spark, data_dir):
    exported = {
        row.record_no: json.loads(row.doc_json)
        for row in records_to_json(spark, data_dir).collect()
    }
    records = run_duckdb_query(
        data_dir, f"FROM {RECORDS} WHERE student_id IS NOT NULL"
    ).to_pylist()
    assert exported == {record.pop("record_no"): record for record in records}


def test_exported_json_lines_are_standard_json(spark, out):
    record = {
        "student_id": 1,
        "grades": math.inf,
        "sleep_hours_per_day": -math.inf,
        "study_hours_per_day": NAN,
    }
    json_intake.export_json(
        create_df(spark, [record, {"grades": 1.0}], STUDENT_RECORDS_SCHEMA), out
    )
    [line] = column(spark.read.text(out), "value")
    assert json.loads(line) == dict.fromkeys(FIELDS) | {"student_id": 1}


def test_store_files_contain_all_documents_in_order(spark, data_dir):
    files = sorted(keyed_store_export(spark, data_dir).collect())
    stores = [json.loads(file.file_text)["_default"] for file in files]
    assert [list(store) for store in stores] == [
        [str(i + 1) for i in range(file.doc_count)] for file in files
    ]
    expected = run_duckdb_query(
        data_dir, f"SELECT {RECORD_COLUMNS} FROM {DOCUMENTS} ORDER BY doc_id"
    ).to_pylist()
    assert [document for store in stores for document in store.values()] == expected


def test_store_files_round_trip_and_truncated_file_is_quarantined(
    spark, awkward_dir, out
):
    documents_df = create_df(
        spark,
        run_duckdb_query(awkward_dir, f"FROM {DOCUMENTS}").to_pylist(),
        STUDENT_DOCS_SCHEMA,
    )
    json_intake.export_store_files(documents_df, f"{out}/files", documents_per_file=7)
    put(Path(out, "files"), {"cut.json": '{"_default": {"1": {'})
    loaded_df, rejected_df = json_intake.import_store_files(
        json_intake.read_store_files(spark, f"{out}/files"), out
    )
    assert bag(loaded_df.select(*FIELDS)) == bag(documents_df.select(*FIELDS))
    assert column(rejected_df, "file_text") == ['{"_default": {"1": {']


def test_documents_in_large_store_file_are_parsed_in_parallel(spark, as_if_large, out):
    text = json.dumps({"_default": {str(i): {"student_id": i} for i in range(2000)}})
    loaded_df, _ = json_intake.import_store_files(
        create_df(spark, [(1, text)], DOC_STORE_FILES_SCHEMA), out
    )
    rows_per_task = Counter(column(loaded_df, "_metadata.file_name"))
    assert rows_per_task.total() == 2000 and max(rows_per_task.values()) < 2000 / 4


def assert_valid_layout(spark, data_dir):
    hours = column(read_table(spark, data_dir, "daily_activities"), "study_hours")
    ranges = sorted(study_hours_layout(spark, data_dir).collect())
    non_null_ranges = [row for row in ranges if row.range_no]
    assert sum(row.row_count for row in ranges) == len(hours)
    assert all(row[1:3] == (None, None) for row in ranges if not row.range_no)
    assert [row.range_no for row in non_null_ranges] == list(
        range(1, len(non_null_ranges) + 1)
    ) and len(non_null_ranges) <= 16
    assert all(
        lower.max_study_hours < upper.min_study_hours
        for lower, upper in zip(non_null_ranges, non_null_ranges[1:])
    )
    for _, min_hours, max_hours, row_count in non_null_ranges:
        value_counts = Counter(
            value
            for value in hours
            if value is not None and min_hours <= value <= max_hours
        )
        assert (
            row_count == value_counts.total()
            and row_count - max(value_counts.values()) <= len(hours) / 8
        )


def test_layout_ranges_are_disjoint_complete_and_balanced(spark, data_dir):
    assert_valid_layout(spark, data_dir)


@pytest.mark.parametrize(
    "hours",
    [
        [None, NAN],
        [5.0],
        [1.0, 2.0, 3.0],
        [-math.inf, -0.0, 0.0, math.inf],
        [*range(17)],
        [*range(400), *[200] * 300],
    ],
)
def test_layout_handles_edge_case_distributions(spark, as_if_large, tmp_path, hours):
    activities = [
        {"activity_id": i, "study_hours": value} for i, value in enumerate(hours)
    ]
    assert_valid_layout(spark, write_tables(tmp_path, {"daily_activities": activities}))


def test_clustered_file_statistics_enable_data_skipping(spark, sample_dir, out):
    write_clustered(
        read_table(spark, sample_dir, "daily_activities"),
        out,
        "study_hours",
        "activity_id",
    )
    footers = [
        pq.read_metadata(path) for path in Path(out).glob("range_no=[1-9]*/*.parquet")
    ]
    max_values = [
        footer.row_group(0)
        .column(footer.schema.names.index("study_hours"))
        .statistics.max
        for footer in footers
    ]
    assert sum(value > 9 for value in max_values) <= len(max_values) / 4


def test_catalog_tables_are_replaced_and_dropped_without_deleting_files(spark, out):
    for row_count in (5, 3):
        published = publish_tables({"numbers": spark.range(row_count)}, "school", out)
        assert spark.sql("SELECT count(ID) FROM School.Numbers").first()[0] == row_count
    files = published["numbers"].inputFiles()
    drop_external_tables(spark, "school", ["numbers", "absent"])
    assert (
        not spark.catalog.tableExists("school.numbers")
        and spark.read.parquet(*files).count() == 3
    )

    spark.range(1).write.saveAsTable("school.managed")
    with pytest.raises(ValueError, match="managed"):
        publish_tables({"managed": spark.range(2)}, "school", out)
