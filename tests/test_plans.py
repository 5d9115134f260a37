"""Verify that the physical query plans retain the optimizations needed to scale."""

import re
from pathlib import Path

import pytest

from rollbook.operators.skew import HOT_KEY_ROWS_SETTING
from rollbook.plans import integration, json_intake
from rollbook.plans.stores import RelationalStore, Tables
from rollbook.plans.summaries import get_heavy_study_days_with_stress
from rollbook.queries import documents, extracts, summaries
from rollbook.queries.integration import mean_grade_by_stress
from rollbook.queries.reports import hours_by_gender_and_stress
from rollbook.rules import Rules
from rollbook.sources.tables import read_table
from tests.support import bag, get_query_plan, settings


def get_plan_operators(df) -> list[str]:
    """Return the plan's operator tree, one line per operator, with parents before their children."""
    return get_query_plan(df).split("\n\n")[0].splitlines()


@pytest.mark.parametrize(
    "query, pushed",
    [
        (summaries.heavy_study_scan, "GreaterThan(study_hours,5.0)"),
        (summaries.study_stress_join, "GreaterThan(study_hours,5.0)"),
        (summaries.heavy_study_clustered, "GreaterThan(study_hours,5.0)"),
        (documents.scholarship_cohort, "GreaterThanOrEqual(grades,7.0)"),
        (documents.counseling_cohort, "In(stress_level, [High,Moderate])"),
    ],
)
def test_filters_are_pushed_down_to_scan(
    spark, as_if_large, awkward_dir, query, pushed
):
    assert pushed in "".join(
        re.findall(r"PushedFilters: .*", get_query_plan(query(spark, awkward_dir)))
    )


def test_scans_and_joins_prune_partitions_of_existing_table(spark, awkward_dir, out):
    store = RelationalStore(spark, out)
    tables = Tables.from_folder(spark, awkward_dir)
    store.reload(
        tables._replace(
            daily_activities=tables.daily_activities.where("activity_id % 2 = 0")
        )
    )
    store.daily_activities.append(tables.daily_activities.where("activity_id % 2 = 1"))
    files_before = set(Path(out).rglob("*"))
    for threshold in (-2.0, 5.0, 7.25, 400.0):
        rules = Rules(heavy_study_hours=threshold)
        scan_df = summaries.heavy_study_clustered(spark, "unused", out, rules)
        assert bag(scan_df) == bag(
            tables.daily_activities.where(rules.is_heavy_study())
        )
        for df in (scan_df, get_heavy_study_days_with_stress(store, rules)):
            assert re.search(
                rf"PartitionFilters: .*up_to#\d+ > {threshold}", get_query_plan(df)
            )
    assert set(Path(out).rglob("*")) == files_before

    store.daily_activities.rebuild()
    assert bag(store.daily_activities.read()) == bag(tables.daily_activities)


def test_summary_prunes_unused_activity_columns(spark, awkward_dir):
    plan = get_query_plan(summaries.student_summary_top20(spark, awkward_dir))
    assert "ReadSchema: struct<student_id:bigint,study_hours:double>" in plan


@pytest.mark.parametrize(
    "query",
    [
        summaries.student_summary_top20,
        summaries.student_profiles,
        mean_grade_by_stress,
        hours_by_gender_and_stress,
    ],
)
def test_activities_are_aggregated_before_any_shuffle_or_join(
    spark, as_if_large, sample_dir, query
):
    df = query(spark, sample_dir)
    [scan_id] = re.findall(
        r"\((\d+)\) Scan parquet[^(]*Location: [^\n]*daily_activities",
        get_query_plan(df),
    )
    operators = get_plan_operators(df)
    operators_above_scan = reversed(
        operators[
            : next(
                i for i, line in enumerate(operators) if line.endswith(f"({scan_id})")
            )
        ]
    )
    assert "HashAggregate" in next(
        line for line in operators_above_scan if not re.search("Filter|Project", line)
    )


@pytest.mark.parametrize(
    "query", [summaries.student_summary_top20, extracts.grade_preview_top20]
)
def test_top20_queries_avoid_global_sort(spark, awkward_dir, query):
    plan = get_query_plan(query(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "partitions, hot_rows", [("8", "1"), ("200", "500"), ("200", "50000")]
)
def test_combined_dataset_is_not_shuffled_after_join_fanout(
    spark, as_if_large, awkward_dir, partitions, hot_rows
):
    tables = Tables.from_folder(spark, awkward_dir)
    docs_df = read_table(spark, awkward_dir, "student_docs")
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": partitions, HOT_KEY_ROWS_SETTING: hot_rows},
    ):
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput[^\n]*",
            get_query_plan(
                integration.build_combined_dataset(tables, docs_df, docs_df)
            ),
        )
    assert sum("activity_id" in columns for columns in shuffle_inputs) == 1
    assert sum("grade_id" in columns for columns in shuffle_inputs) == 1


def test_messages_are_parsed_once_without_python_udfs(spark, awkward_dir):
    plan = get_query_plan(
        json_intake.validate_messages(read_table(spark, awkward_dir, "doc_feed"))
    )
    assert plan.count("from_json") == 1 and "Python" not in plan
