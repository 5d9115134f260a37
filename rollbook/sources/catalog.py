"""Publish tables to the session catalog so that SQL clients can query them by name."""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import map_concurrently


def publish_tables(
    tables: Mapping[str, DataFrame], database: str, location: str
) -> dict[str, DataFrame]:
    """Drop and recreate each table as `database.name`, and return the tables as read from the catalog.

    All data is written to a new directory under `location` before any catalog entry is replaced, so a failed write
    leaves the existing tables intact. The tables are external: dropping one never deletes its files.
    """
    spark = next(iter(tables.values())).sparkSession
    version_dir = f"{location}/{uuid.uuid4().hex}"
    map_concurrently(
        spark, tables, lambda name, df: df.write.parquet(f"{version_dir}/{name}")
    )
    create_database_sql = (
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER({database}) LOCATION {folder}"
    )
    spark.sql(
        create_database_sql, database=database, folder=f"{location}/{database}.db"
    )
    drop_external_tables(spark, database, tables)
    return {
        name: spark.catalog.createTable(
            f"{database}.{name}", f"{version_dir}/{name}", "parquet", df.schema
        )
        for name, df in tables.items()
    }


def drop_external_tables(
    spark: SparkSession, database: str, names: Iterable[str]
) -> None:
    """Drop the named tables if they exist. Raise if any is not external, since dropping it would delete its data."""
    existing_tables = [
        f"{database}.{name}"
        for name in names
        if spark.catalog.tableExists(f"{database}.{name}")
    ]
    if non_external := [
        table
        for table in existing_tables
        if spark.catalog.getTable(table).tableType != "EXTERNAL"
    ]:
        raise ValueError(
            f"{non_external} are not external tables and will not be dropped"
        )
    for table in existing_tables:
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
