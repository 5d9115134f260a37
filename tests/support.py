"""Helpers for building small DataFrames and comparing results."""

import contextlib
import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.columns import create_local_dataframe
from rollbook.operators.skew import HOT_KEY_ROWS_SETTING
from rollbook.sources.tables import TABLE_SCHEMAS

NAN = math.nan
DATASET_NAMES = ("sample", "awkward", "empty")

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "1",
}


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become null."""
    return create_local_dataframe(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset of tuples for order-independent comparison, treating NaN values as equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(value if value == value else NAN for value in row) for row in rows
    )


def column(rows: DataFrame, name: str) -> list:
    return [row[0] for row in rows.select(name).collect()]


def get_query_plan(rows: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def largest_task_share(rows: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in rows.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def count_row_reads(rows: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the same rows, incrementing `accumulator` each time a job reads one."""

    def record_read() -> bool:
        accumulator.add(1)
        return True

    return rows.where(F.udf(record_read, "boolean").asNondeterministic()())


def run_duckdb_query(
    data_dir: str, statement: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            source = f"read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {name} AS FROM {source}")
        return pa.table(connection.sql(statement))


def assert_matches_sql(
    result_df: DataFrame,
    data_dir: str,
    statement: str,
    tables: Iterable[str] = TABLE_SCHEMAS,
) -> None:
    """Assert that columns, types and rows match DuckDB, ignoring row order and rounding error from summation order."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(data_dir, statement, tables)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
