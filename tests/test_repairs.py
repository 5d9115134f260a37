"""Tests for drift, repairs and history, using small synthetic datasets that can be verified by hand."""

from datetime import date, datetime

import pytest

from rollbook.plans import history, quality, repairs
from rollbook.plans.edits import STUDENT_CHANGE_LOG
from rollbook.plans.stores import RelationalStore, Tables
from rollbook.schemas import (
    STUDENT_CHANGES_SCHEMA,
    STUDENT_RECORDS_SCHEMA,
    STUDENTS_SCHEMA,
)
from rollbook.sources.tables import read_table
from tests.support import NAN, bag, column, create_df, settings


def records(spark, column_name, values):
    return create_df(
        spark,
        [{"record_no": i, column_name: value} for i, value in enumerate(values)],
        STUDENT_RECORDS_SCHEMA,
    )


@pytest.mark.parametrize(
    "name, given, mended",
    [
        (
            "grades",
            [10.0, 85.0, 11.0, 101.0, -1.0, None],
            [10.0, 8.5, None, None, None, None],
        ),
        (
            "sleep_hours_per_day",
            [24.0, 450.0, 25.0, 1441.0, 0.0],
            [24.0, 7.5, None, None, 0.0],
        ),
        (
            "stress_level",
            ["High", "High", " high", "Medium", None],
            ["High", "High", "High", "Medium", None],
        ),
        ("stress_level", ["LOW", "LOW", "Low"], ["Low", "Low", "Low"]),
        (
            "gender",
            ["female", "female", "Female", "\N{ZERO WIDTH SPACE}female"],
            ["female"] * 4,
        ),
    ],
)
def test_repair_records_fixes_values_and_lists_repaired_fields(
    spark, out, name, given, mended
):
    repaired_df = repairs.repair_records(records(spark, name, given), out).orderBy(
        "record_no"
    )
    assert column(repaired_df, name) == mended
    assert column(repaired_df, "repaired_fields") == [
        name if old != new else "" for old, new in zip(given, mended)
    ]


def test_repair_records_is_idempotent(spark, awkward_dir, out):
    first_pass_df = repairs.repair_records(
        read_table(spark, awkward_dir, "student_records"), f"{out}/once"
    )
    second_pass_df = repairs.repair_records(
        first_pass_df.drop("repaired_fields"), f"{out}/twice"
    )
    assert (
        set(column(second_pass_df, "repaired_fields"))
        == {""}
        != set(column(first_pass_df, "repaired_fields"))
    )
    assert set(column(quality.profile_measures(second_pass_df), "invalid_count")) == {0}


def test_purge_quarantines_all_orphans_without_data_loss(spark, awkward_dir, out):
    original_tables = Tables.from_folder(spark, awkward_dir)
    store = RelationalStore(spark, f"{out}/store", original_tables)
    repairs.purge_orphans(store, f"{out}/purge")
    assert quality.find_orphan_rows(store.read()).isEmpty()
    assert bag(store.students.read().drop("gender_id")) == bag(
        original_tables.students.drop("gender_id")
    )

    with pytest.raises(FileExistsError):
        repairs.purge_orphans(store, f"{out}/purge")
    for table_name in ("student_grades", "daily_activities"):
        purged_rows = bag(spark.read.parquet(f"{out}/purge/purged/{table_name}"))
        assert purged_rows and purged_rows + bag(
            store.tables[table_name].read()
        ) == bag(getattr(original_tables, table_name))


def test_drift_is_reported_only_for_column_with_changed_unit(spark):
    batch_df = records(spark, "grades", [7.2, 65.0, 81.0, NAN])
    baseline_df = records(spark, "grades", [7.9, 6.5, 8.1, None] * 2)
    report = {
        row.column_name: row[1:]
        for row in quality.compute_drift(batch_df, baseline_df).collect()
    }
    assert report.pop("grades") == (0.5, "impossible", 0.5, 0.0)
    assert [drift_score for drift_score, *_ in report.values()] == [0.0] * 7


def test_point_in_time_snapshot_matches_change_log_replay(spark, awkward_dir):
    students_df, changes_df = (
        read_table(spark, awkward_dir, table_name)
        for table_name in ("students", "student_changes")
    )
    history_df = history.build_student_history(students_df, changes_df)
    timestamps = sorted(column(changes_df, "changed_at"))
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        for as_of in (
            datetime(2020, 1, 1),
            timestamps[len(timestamps) // 2],
            timestamps[-1],
        ):
            changes_as_of_df = changes_df.where(
                f"changed_at <= TIMESTAMP_NTZ '{as_of}'"
            )
            assert bag(history.get_students_as_of(history_df, as_of)) == bag(
                STUDENT_CHANGE_LOG.apply(students_df, changes_as_of_df)
            )


def test_stress_trend_includes_only_days_with_net_change(spark):
    students_df = create_df(spark, [(1, 1, "Low"), (2, 1, "Low")], STUDENTS_SCHEMA)
    changes = [
        (1, datetime(2025, 9, 1, 8), "update", 1, None, "Moderate"),
        (2, datetime(2025, 9, 1, 9), "update", 1, None, "High"),
        (3, datetime(2025, 9, 2), "update", 2, None, "Low"),
        (4, datetime(2025, 9, 3), "delete", 2, None, None),
    ]
    trend_df = history.compute_stress_trend(
        history.build_student_history(
            students_df, create_df(spark, changes, STUDENT_CHANGES_SCHEMA)
        )
    )
    first_day = date(2025, 9, 1)
    third_day = date(2025, 9, 3)
    assert sorted(trend_df.collect()) == [
        ("High", first_day, 1, 1),
        ("Low", first_day, -1, 1),
        ("Low", third_day, -1, 0),
    ]
