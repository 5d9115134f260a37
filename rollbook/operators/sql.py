"""Run SQL queries on DataFrames using caller-defined table names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a query against the named `tables`, binding `:name` parameter markers from `parameters`.

    Tables are exposed as CTEs scoped to the statement, which avoids conflicts with session views and rejects anything
    other than a query. Table names are case-insensitive unless the session enables `spark.sql.caseSensitive`.
    """
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{table_{i}}})" for i, name in enumerate(tables)
    )
    query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    table_bindings = {f"table_{i}": df for i, df in enumerate(tables.values())}
    return spark.sql(
        f"WITH {ctes} (\n{query}\n)", dict(parameters or {}), **table_bindings
    )
