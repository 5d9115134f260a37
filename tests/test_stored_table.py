"""Verify that stored table writes are atomic, and that scratch directories use shared storage and are cleaned up."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollbook import filesystem
from rollbook.plans.stores import RelationalStore, Tables
from rollbook.schemas import GENDERS_SCHEMA
from rollbook.scratch import create_scratch_dir, scratch_scope
from rollbook.session import run_concurrently
from rollbook.sources.snapshot import Snapshot
from rollbook.sources.stored_table import AppendOnlyTable, KeyedTable, StoredTable
from tests.support import bag, create_df

FIRST = [(1, "Male"), (2, ""), (3, None)]
SECOND = [(4, 'two\nlines, "é"')]


def create_failing_df(spark):
    """Return a DataFrame whose last task fails after other tasks have written their output."""
    name_col = F.when(F.col("id") == 99, F.raise_error("made-up failure")).otherwise(
        "x"
    )
    return spark.range(0, 100, 1, 4).select(
        F.col("id").alias("gender_id"), name_col.alias("gender_name")
    )


@pytest.fixture(params=["parquet", "json"])
def table(request, spark, out):
    table = StoredTable(spark, out, GENDERS_SCHEMA, file_format=request.param)
    table.replace(create_df(spark, FIRST, GENDERS_SCHEMA))
    return table


def test_append_resolves_columns_by_name_and_preserves_earlier_reads(spark, table):
    before_df = table.read()
    table.append(
        create_df(
            spark, [row[::-1] for row in SECOND], "GENDER_NAME string, Gender_Id int"
        )
    )
    assert (bag(before_df), bag(table.read()), table.count()) == (
        bag(FIRST),
        bag(FIRST + SECOND),
        4,
    )


def test_table_supports_self_overwrite_and_truncate(table):
    table.replace(table.read().where("gender_id = 1"))
    assert bag(table.read()) == bag(FIRST[:1])
    table.truncate()
    assert (table.exists(), table.count(), table.read().schema) == (
        True,
        0,
        GENDERS_SCHEMA,
    )


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.append])
def test_failed_write_preserves_previous_version_and_can_be_retried(
    spark, table, write
):
    with pytest.raises(Exception, match="made-up failure"):
        write(table, create_failing_df(spark), batch="monday")
    assert bag(table.read()) == bag(FIRST)
    table.append(create_df(spark, SECOND, GENDERS_SCHEMA), batch="monday")
    assert bag(table.read()) == bag(FIRST + SECOND)


def test_append_is_idempotent_only_with_batch_id(spark, table):
    for batch_id in ("monday", "monday", None, None):
        reopened_table = StoredTable(
            spark, table.path, GENDERS_SCHEMA, file_format=table.file_format
        )
        assert bag(
            reopened_table.append(
                create_df(spark, SECOND, GENDERS_SCHEMA), batch=batch_id
            )
        ) == bag(SECOND)
    assert bag(table.read()) == bag(FIRST + SECOND * 3)
    with pytest.raises(ValueError):
        table.append(create_df(spark, SECOND, GENDERS_SCHEMA), batch="../elsewhere")


def test_truncate_clears_batch_history(spark, table):
    table.append(create_df(spark, SECOND, GENDERS_SCHEMA), batch="monday")
    table.truncate()
    table.append(create_df(spark, SECOND, GENDERS_SCHEMA), batch="monday")
    assert bag(table.read()) == bag(SECOND)


def test_initial_rows_are_included_until_first_replace(spark, out):
    table = StoredTable(
        spark, out, GENDERS_SCHEMA, initial=create_df(spark, FIRST, GENDERS_SCHEMA)
    )
    table.append(create_df(spark, SECOND, GENDERS_SCHEMA))
    assert bag(table.read()) == bag(FIRST + SECOND)
    table.truncate()
    assert table.count() == 0


def test_cleanup_deletes_only_old_versions_written_by_same_instance(spark, table):
    reopened_table = StoredTable(
        spark, table.path, GENDERS_SCHEMA, file_format=table.file_format
    )
    for _ in range(4):
        reopened_table.truncate()
    reopened_table.release_old_versions()
    assert sorted(
        int(version_dir.name[:6]) for version_dir in Path(table.path).iterdir()
    ) == [1, 4, 5]


def test_named_batch_stays_idempotent_after_cleanup(spark, table):
    table.append(create_df(spark, SECOND, GENDERS_SCHEMA), batch="monday")
    for _ in range(2):
        table.replace(table.read())
    table.release_old_versions()
    table.append(create_df(spark, SECOND, GENDERS_SCHEMA), batch="monday")
    assert bag(table.read()) == bag(FIRST + SECOND) and not list(
        Path(table.path).glob("*monday/part-*")
    )


def test_streaming_batch_is_idempotent_and_fully_removed_by_cleanup(spark, table):
    for batch_id in (0, 0):
        table.append(create_df(spark, SECOND, GENDERS_SCHEMA), batch=batch_id)
    assert bag(table.read()) == bag(FIRST + SECOND)
    for batch_id in (1, 2):
        table.replace(table.read(), batch=batch_id)
    table.release_old_versions()
    assert sorted(version_dir.name for version_dir in Path(table.path).iterdir()) == [
        "000003-replace-1",
        "000004-replace-2",
    ]


def test_deleted_key_can_be_reinserted(spark, out):
    table = KeyedTable(spark, out, GENDERS_SCHEMA, ["gender_id"])
    table.append(create_df(spark, FIRST, GENDERS_SCHEMA))
    table.merge(create_df(spark, FIRST[:1], GENDERS_SCHEMA), deleted=F.lit(True))
    assert bag(table.append(create_df(spark, [(1, "back")], GENDERS_SCHEMA))) == bag(
        [(1, "back")]
    )
    assert bag(table.read()) == bag([(1, "back"), *FIRST[1:]])


def test_merges_are_applied_on_read_and_compacted(spark, out):
    table, expected = KeyedTable(
        spark, out, GENDERS_SCHEMA, ["gender_id"], merges_per_version=3
    ), dict(FIRST)
    table.replace(create_df(spark, FIRST, GENDERS_SCHEMA))
    for changes in (
        {1: "gone", 4: "a"},
        {4: None, 2: "b"},
        {1: "back", 9: "gone"},
        {2: "gone"},
        {2: "c", 1: "gone"},
    ):
        table.merge(
            create_df(spark, changes.items(), GENDERS_SCHEMA),
            deleted=F.col("gender_name") == "gone",
        )
        expected = {
            key: name for key, name in (expected | changes).items() if name != "gone"
        }
        assert bag(table.read()) == bag(expected.items())
    assert table.writes_since_replace() == 2


def test_failed_reload_preserves_tables_and_successful_reload_clears_batch_history(
    spark, awkward_dir, out
):
    store = RelationalStore(spark, out)
    tables = Tables.from_folder(spark, awkward_dir)
    store.reload(tables)
    store.genders.append(create_df(spark, SECOND, GENDERS_SCHEMA), batch="monday")
    rows_before = list(map(bag, store.read()))
    with pytest.raises(Exception, match="made-up failure"):
        store.reload(tables._replace(genders=create_failing_df(spark)))
    assert list(map(bag, store.read())) == rows_before
    store.genders.reload(tables.genders)
    store.genders.append(create_df(spark, SECOND, GENDERS_SCHEMA), batch="monday")
    assert bag(store.genders.read()) == rows_before[0]


def test_replace_cleans_up_own_versions_and_lists_earlier_runs_as_superseded(
    spark, table
):
    reopened_table = StoredTable(
        spark, table.path, GENDERS_SCHEMA, file_format=table.file_format
    )
    for _ in range(4):
        reopened_table.replace(reopened_table.read())
    assert sorted(
        int(version_dir.name[:6]) for version_dir in Path(table.path).iterdir()
    ) == [1, 4, 5]
    assert [Path(version_dir).name for version_dir in reopened_table.superseded()] == [
        "000001-replace",
        "000004-replace",
    ]


def test_appends_are_compacted_and_replayed_batches_are_deduplicated(spark, out):
    table = AppendOnlyTable(spark, out, GENDERS_SCHEMA, file_format="csv")
    table.appends_per_fold = 2
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.append(
            create_df(spark, [(batch_id, "x")], GENDERS_SCHEMA), batch=batch_id
        )
    assert bag(table.read()) == bag((batch_id, "x") for batch_id in range(5))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert not list(Path(out).glob("*-append-[01]"))


def test_restarts_retain_two_snapshots_and_failed_publish_preserves_latest(spark, out):
    for batch_id in (0, 1, 2, 2, 3, 4):
        snapshot = Snapshot(spark, out, GENDERS_SCHEMA)
        snapshot.publish(
            snapshot.read().union(create_df(spark, [(batch_id, "x")], GENDERS_SCHEMA)),
            batch_id,
        )
    with pytest.raises(Exception, match="made-up failure"):
        snapshot.publish(create_failing_df(spark), 5)
    assert (
        bag(snapshot.read()) == bag((batch_id, "x") for batch_id in range(5))
        and len(list(Path(out).glob("*/"))) == 2
    )


def test_scratch_scope_cleans_up_its_dirs_across_threads(spark):
    unscoped_dir = create_scratch_dir(spark, "test")
    with scratch_scope():
        scoped_dirs = [
            create_scratch_dir(spark, "test"),
            *run_concurrently(spark, lambda: create_scratch_dir(spark, "test")),
        ]
        assert all(filesystem.exists(spark, path) for path in scoped_dirs)
    assert [
        filesystem.exists(spark, path) for path in (unscoped_dir, *scoped_dirs)
    ] == [True, False, False]


def test_create_scratch_dir_requires_shared_storage_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
