"""Tests for the generic operators: columns, keys, mutations, numbering, dimensions, sampling and SQL."""

import random
from collections import Counter

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from rollbook.operators.columns import (
    conform_to_schema,
    create_local_dataframe,
    lowercase_columns,
    union_by_name,
    nullify_blanks,
)
from rollbook.operators.dimensions import Dimension
from rollbook.operators.keys import (
    KeyViolation,
    find_key_violations,
    require_unique_keys,
)
from rollbook.operators.mutations import (
    delete_keys,
    delete_where,
    update_from,
    update_where,
    upsert,
)
from rollbook.operators.numbering import number_rows
from rollbook.operators.ranking import rank_descending
from rollbook.operators.sampling import sample_per_group
from rollbook.operators.sql import run_sql
from rollbook.schemas import GENDERS_SCHEMA
from tests.support import NAN, bag, column, create_df, largest_task_share

KEY_VALUE_SCHEMA = "key long, value string"
COLOR_DIMENSION = Dimension(
    value="color", order="no", key="color_id", name="color_name"
)


def test_lowercase_columns_rejects_name_collisions(spark):
    assert lowercase_columns(
        create_df(spark, [], "Student_ID long, Grades double")
    ).columns == ["student_id", "grades"]
    with pytest.raises(ValueError, match="grades"):
        lowercase_columns(create_df(spark, [], "GRADES double, Grades double"))


def test_conform_to_schema_resolves_columns_by_name_and_casts(spark):
    conformed_df = conform_to_schema(
        create_df(spark, [("Male", 1)], "Gender_Name string, GENDER_ID int"),
        GENDERS_SCHEMA,
    )
    assert (conformed_df.schema, conformed_df.collect()) == (
        GENDERS_SCHEMA,
        [(1, "Male")],
    )
    for schema in ("gender_id long", "gender_id long, gender_name string, extra long"):
        with pytest.raises(ValueError):
            conform_to_schema(create_df(spark, [], schema), GENDERS_SCHEMA)


def test_create_local_dataframe_accepts_tuples_and_dicts(spark):
    df = create_local_dataframe(
        spark, [(2**62, 'é "\\'), {"gender_id": 2}], GENDERS_SCHEMA
    )
    assert df.collect() == [(2**62, 'é "\\'), (2, None)]


def test_nullify_blanks_replaces_only_nan_and_empty_strings(spark):
    df = create_df(spark, [(NAN, "", 0), (0.0, " ", 1)], "a double, b string, c long")
    assert bag(nullify_blanks(df)) == bag([(None, None, 0), (0.0, " ", 1)])
    assert bag(nullify_blanks(df.select("c"))) == bag([(0,), (1,)])


def test_union_by_name_fills_missing_columns_and_keeps_duplicates(spark):
    wide_df = create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    narrow_df = create_df(spark, [("a",)], "value string")
    assert bag(
        union_by_name(spark, [wide_df, narrow_df, wide_df], GENDERS_SCHEMA)
    ) == bag([(1, "a"), (None, "a"), (1, "a")])
    assert union_by_name(spark, [], GENDERS_SCHEMA).collect() == []


def test_key_violations_distinguish_exact_duplicates_from_conflicts(spark):
    df = create_df(
        spark,
        [(1, NAN), (1, None), (2, 1.0), (2, 2.0), (3, 1.0), (None, 1.0)],
        "key long, value double",
    )
    assert bag(find_key_violations(df, "key", ["value"])) == bag(
        [(1, 2, 1), (2, 2, 2), (None, 1, 1)]
    )


@pytest.mark.parametrize("broken", [[1, 1], [1, None]])
def test_key_violation_error_identifies_offending_table(spark, broken):
    valid_df = create_df(spark, zip([1, 2]), "key long")
    require_unique_keys({"first": valid_df, "second": valid_df})
    with pytest.raises(KeyViolation, match="second"):
        require_unique_keys(
            {"first": valid_df, "second": create_df(spark, zip(broken), "key long")}
        )


def test_update_and_delete_skip_rows_with_null_condition(spark):
    df = create_df(spark, [(1, 2), (5, 6), (None, 7)], "a long, b long")
    swapped_df = update_where(df, F.col("a") < 3, {"a": F.col("b"), "b": F.col("a")})
    assert bag(swapped_df) == bag([(2, 1), (5, 6), (None, 7)])
    assert bag(delete_where(df, F.col("a") < 3)) == bag([(5, 6), (None, 7)])


def test_update_upsert_and_delete_by_key(spark):
    target_df = create_df(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA)
    source_df = create_df(spark, [(2, None), (3, "c")], KEY_VALUE_SCHEMA)
    assert bag(update_from(target_df, source_df, "key")) == bag(
        [(1, "a", False), (2, None, True)]
    )
    assert bag(upsert(target_df, source_df, "key")) == bag(
        [(1, "a", "kept"), (2, None, "replaced"), (3, "c", "inserted")]
    )
    assert bag(delete_keys(target_df, source_df.union(source_df), "key")) == bag(
        [(1, "a")]
    )


def test_numbering_is_consecutive_across_tasks_and_splits_ties(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (rng.choice([5, rng.randrange(100), None]), row_id)
        for row_id in rng.sample(range(-(2**60), 2**60), 3000)
    ]
    order_by = [F.desc_nulls_last("grade"), "no"]
    numbered_df = number_rows(
        create_df(spark, rows, "grade long, no long"), "place", order_by, start=2**40
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert bag(numbered_df) == bag(
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=2**40)
    )
    assert (
        max(Counter(column(numbered_df, "_metadata.file_name")).values())
        < len(rows) / 4
    )


def test_ties_get_equal_rank_without_partition_skew(spark, as_if_large):
    rng = random.Random(8)
    grades = [
        rng.choice([7.5, 7.5, rng.randrange(100) / 10, None]) for _ in range(2000)
    ]
    ranked_df = rank_descending(
        create_df(spark, enumerate(grades), "no long, grade double"),
        "grade",
        "rank",
        "no",
    )
    sorted_grades = sorted(grades, key=lambda grade: (grade is None, -(grade or 0)))
    assert bag(ranked_df) == bag(
        (row_id, grade, sorted_grades.index(grade) + 1)
        for row_id, grade in enumerate(grades)
    )
    assert largest_task_share(ranked_df) < 1 / 3


def test_surrogate_keys_are_assigned_in_first_seen_order(spark, as_if_large):
    df = create_df(
        spark,
        [(9, "blue"), (2, "red"), (5, None), (7, "red"), (8, "Red")],
        "no long, color string",
    )
    dimension_df = COLOR_DIMENSION.build(df)
    assert sorted(dimension_df.collect()) == [
        (1, "red", 2),
        (2, None, 1),
        (3, "Red", 1),
        (4, "blue", 1),
    ]
    assert dict(
        COLOR_DIMENSION.attach(df, dimension_df).select("no", "color_id").collect()
    ) == {2: 1, 5: 2, 7: 1, 8: 3, 9: 4}
    assert COLOR_DIMENSION.additions(dimension_df, df).isEmpty()


def test_stratified_sample_is_uniform_capped_and_independent_of_partitioning(
    spark, as_if_large
):
    group_sizes = {"big": 20_000, None: 900, "exact": 500, "": 3}
    groups = [group for group, size in group_sizes.items() for _ in range(size)]
    df = create_df(spark, enumerate(groups), "id long, level string")
    sampled_rows = sample_per_group(df, "level", "id", 500).collect()

    assert Counter(row.level for row in set(sampled_rows)) == {
        group: min(size, 500) for group, size in group_sizes.items()
    }
    assert all(
        row.level == groups[row.id] and row.group_size == group_sizes[row.level]
        for row in sampled_rows
    )
    assert (
        0.43
        < sum(row.id for row in sampled_rows if row.level == "big")
        / 500
        / group_sizes["big"]
        < 0.57
    )
    assert bag(sample_per_group(df.repartition(3), "level", "id", 500)) == bag(
        sampled_rows
    )
    assert bag(sample_per_group(df, "level", "id", 500, seed=1)) != bag(sampled_rows)


def test_run_sql_is_case_insensitive_and_leaks_no_temp_views(spark):
    tables = {
        "pairs": create_df(spark, [(1, "a"), (2, "b"), (3, "c")], KEY_VALUE_SCHEMA)
    }
    views_before = spark.catalog.listTables()
    statement = """
        WITH big AS (SELECT * FROM PAIRS WHERE Key > :least)
        SELECT '{' || VALUE || '}' FROM big ORDER BY key DESC; """
    assert run_sql(spark, statement, tables, {"least": 1}).collect() == [
        ("{c}",),
        ("{b}",),
    ]
    assert (
        run_sql(spark, "SELECT count(*) FROM pairs -- all of them", tables).first()[0]
        == 3
    )
    assert spark.catalog.listTables() == views_before
    with pytest.raises(ParseException):
        run_sql(spark, "DROP TABLE pairs", tables)
