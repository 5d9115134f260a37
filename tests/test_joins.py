"""Tests that every join strategy matches a plain join and that hot keys are distributed across tasks."""

import itertools

import pytest
from pyspark.sql import functions as F

from rollbook.operators import skew
from rollbook.operators.joins import (
    ChildTable,
    flag_members,
    join_children,
    lookup_join,
    find_orphans,
    reconcile,
)
from tests.support import bag, create_df, largest_task_share, get_query_plan, settings

FACT_ROWS = [
    (i, 7 if i % 3 == 0 else None if i % 3 == 1 else i % 50) for i in range(900)
]
NAMES_BY_KEY = {key: f"name {key}" for key in [None, *range(0, 40), 99]}


@pytest.fixture
def facts(spark):
    return create_df(spark, FACT_ROWS, "id long, key long")


@pytest.fixture
def names(spark):
    return create_df(spark, NAMES_BY_KEY.items(), "key long, name string")


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_large, facts, names, how, match_nulls):
    joined_rows = [
        (row_id, key, NAMES_BY_KEY.get(key) if key is not None or match_nulls else None)
        for row_id, key in FACT_ROWS
    ]
    expected = {
        "left": joined_rows,
        "inner": [row for row in joined_rows if row[2]],
        "left_semi": [row[:2] for row in joined_rows if row[2]],
        "left_anti": [row[:2] for row in joined_rows if not row[2]],
    }
    assert bag(
        lookup_join(facts, names, "key", how, row_id=["id"], match_nulls=match_nulls)
    ) == bag(expected[how])


def test_hot_keys_are_detected_and_distributed_across_tasks(as_if_large, facts, names):
    assert set(skew.find_hot_keys(facts, "key")) == {7, None}
    assert largest_task_share(facts.join(names, "key", "left")) > 1 / 3
    assert (
        largest_task_share(lookup_join(facts, names, "key", "left", row_id=["id"]))
        < 1 / 4
    )


@pytest.mark.parametrize("name_length, is_broadcast", [(10, True), (10_000, False)])
def test_dimension_is_broadcast_only_if_measured_size_is_below_threshold(
    spark, name_length, is_broadcast
):
    fact_df = spark.range(100_000).withColumn("key", F.col("id") % 5)
    dimension_df = fact_df.groupBy("key").agg(
        F.repeat(F.min("id").cast("string"), name_length).alias("name")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert (
            "BroadcastHashJoin"
            in get_query_plan(lookup_join(fact_df, dimension_df, "key", row_id=["id"]))
        ) == is_broadcast


def test_profiled_join_inputs_are_not_recomputed(spark, facts, names):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        plan = get_query_plan(
            lookup_join(facts.distinct(), names.distinct(), "key", row_id=["id"])
        )
    assert "Aggregate" not in plan and plan.split("\n\n")[0].count("Scan parquet") == 2


def test_large_table_scan_skips_size_measurement(spark, facts, names, out, monkeypatch):
    names.write.parquet(out)
    monkeypatch.delattr(skew, "measured_bytes")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in get_query_plan(
            lookup_join(facts, spark.read.parquet(out), "key", row_id=["id"])
        )


def test_lookup_join_rejects_full_outer_join(facts, names):
    with pytest.raises(ValueError):
        lookup_join(facts, names, "key", "full", row_id=["id"])


@pytest.mark.parametrize(
    "sizes",
    [
        {
            1: (600, 1, 0),
            2: (0, 500, 1),
            3: (2, 2, 2),
            4: (0, 0, 0),
            9: (400, 0, 0),
            None: (300, 2, 2),
        },
        {1: (12, 11, 10), 2: (1, 1, 1)},
        {1: (3, 2, 0)},
    ],
    ids=["hot in one child", "hot as a product", "fewer rows than slices"],
)
def test_join_children_produces_each_combination_once(spark, as_if_large, sizes):
    parent_keys = [1, 2, 3, 4]
    child_rows = {
        name: [(key, i) for key in sizes for i in range(sizes[key][child_idx])]
        for child_idx, name in enumerate("abc")
    }
    children = [
        ChildTable(create_df(spark, child_rows[name], f"key long, {name} long"), [name])
        for name in child_rows
    ]
    expected = [
        (key, *combination)
        for key in parent_keys
        for combination in itertools.product(
            *(range(size) or [None] for size in sizes.get(key, (0, 0, 0)))
        )
    ]
    joined_df = join_children(
        create_df(spark, zip(parent_keys), "key long"), children, "key"
    )
    assert bag(joined_df) == bag(expected)
    assert len(expected) < 100 or largest_task_share(joined_df) < 1 / 4


@pytest.mark.parametrize("keys", [2_000, 8_000])
def test_join_partition_count_scales_with_input_size(spark, keys):
    days_df = spark.range(4 * keys).selectExpr("id AS day", f"id % {keys} AS key")
    max_partition_bytes, row_bytes = 8_000, 16
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
    ):
        joined_df = join_children(
            spark.range(keys + 1).toDF("key"), [ChildTable(days_df, ["day"])], "key"
        )
        assert get_query_plan(joined_df).count(") Exchange") == 2
        assert (
            largest_task_share(joined_df) * days_df.count() * row_bytes
            < 1.5 * max_partition_bytes
        )
        assert bag(joined_df) == bag(
            [*((day % keys, day) for day in range(4 * keys)), (keys, None)]
        )


def test_find_orphans_returns_rows_with_unmatched_non_null_keys(facts, names):
    assert bag(find_orphans(facts, names, "key", row_id=["id"])) == bag(
        row for row in FACT_ROWS if row[1] not in NAMES_BY_KEY
    )


def test_flag_members_does_not_fan_out_on_duplicate_keys(spark):
    df = create_df(spark, zip([1, 2, None]), "key long")
    members_df = create_df(spark, zip([1, 1, None]), "key long")
    flagged_df = flag_members(df, members_df, "key", "is_in", row_id=["key"])
    assert bag(flagged_df) == bag([(1, True), (2, False), (None, False)])


def test_reconcile_keeps_both_sides_and_suffixes_conflicting_columns(spark):
    left_df = create_df(spark, [(1, "a"), (2, None)], "key long, level string")
    right_df = create_df(
        spark, [(2, "b", 0), (3, None, None)], "key long, level string, other long"
    )
    reconciled_df = reconcile(left_df, right_df, "key", "_new").select(
        "key", "level", "level_new", "other", "in_left", "in_right"
    )
    assert sorted(reconciled_df.collect()) == [
        (1, "a", None, None, True, False),
        (2, None, "b", 0, True, True),
        (3, None, None, None, False, True),
    ]
