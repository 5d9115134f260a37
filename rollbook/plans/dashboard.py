"""Dashboard datasets, published as Parquet directories that any front end can read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.aggregates import group_mean, row_counts
from rollbook.operators.columns import nullify_nans
from rollbook.operators.sampling import sample_per_group
from rollbook.plans.extracts import union_extracts
from rollbook.schemas import COMBINED_SCHEMA
from rollbook.session import map_concurrently
from rollbook.sources.csv_files import read_export
from rollbook.sources.outputs import write_parquet

DATASETS = ("students", "documents", "extracts", "combined", "chart")


def build_stress_chart(documents: DataFrame, count: str = "doc_count") -> DataFrame:
    """Compute the document count and mean grade for each stress level."""
    return group_mean(
        documents, "stress_level", "grades", count=count, mean="mean_grade"
    )


def publish(
    students: DataFrame,
    documents: DataFrame,
    extracts_dir: str,
    combined_dir: str,
    out_dir: str,
) -> dict[str, DataFrame]:
    """Fully refresh the five datasets from the upstream stage outputs, and return the written datasets by name."""
    spark = students.sparkSession
    tables = {
        "students": students,
        "documents": documents,
        "extracts": union_extracts(spark, extracts_dir),
        "combined": read_export(spark, combined_dir, COMBINED_SCHEMA),
    }
    published = map_concurrently(
        spark, tables, lambda name, df: write_parquet(df, f"{out_dir}/{name}")
    )
    # Reading the chart's two columns from the new Parquet output is much cheaper than parsing the documents again.
    return published | {
        "chart": write_parquet(
            build_stress_chart(published["documents"]), f"{out_dir}/chart"
        )
    }


def build_overview(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return the published chart rows, plus one row with the `row_count` of each other `dataset`."""
    chart = published["chart"].select(
        F.lit("chart").alias("dataset"),
        "stress_level",
        F.col("doc_count").alias("row_count"),
        "mean_grade",
    )
    dataset_counts = row_counts(
        {name: df for name, df in published.items() if name != "chart"}, "dataset"
    )
    return chart.unionByName(dataset_counts, allowMissingColumns=True)


def sample_by_stress_level(documents: DataFrame, size: int = 500) -> DataFrame:
    """Return a small, deterministic sample of each stress level for display, with the level's total row count."""
    return nullify_nans(sample_per_group(documents, "stress_level", "doc_id", size))
