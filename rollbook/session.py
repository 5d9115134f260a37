"""SparkSession setup, with concurrency and caching helpers for jobs that have multiple outputs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Not required for correctness. These keep large streaming state off-heap and speed up planning and code generation.
SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Set the master and resources through `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName("rollbook")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before returning their results or raising the first error.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    items: Mapping[str, Item],
    action: Callable[[str, Item], Result],
) -> dict[str, Result]:
    """Call `action(key, item)` concurrently for every entry, and return the results under the same keys."""
    return dict(
        zip(
            items,
            run_concurrently(
                spark, *(partial(action, *entry) for entry in items.items())
            ),
        )
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost cache blocks are recomputed from lineage.

    Intended for parsed scans. After a shuffle, use `materialize`: caching keeps every shuffle partition, however small.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
