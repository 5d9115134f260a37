"""Corpus table readers and DataFrame helpers shared by all operators."""

import os
import pickle
from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.skew import estimate_size_bytes
from rollbook.scratch import materialize, create_scratch_dir, scratch_scope

# With an id and one or two flags per row, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000
_BYTES_PER_CORE = 2 << 20
_COPIES_PER_RUN = 1 << 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`: documents, labels, embeddings or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A small table may be a single Parquet row group, so it is repartitioned for parallelism."""
    documents = read_corpus_table(spark, data_dir, "documents")
    num_partitions = estimate_size_bytes(documents) // _BYTES_PER_CORE + 1
    return (
        documents.repartition(num_partitions)
        if 1 < num_partitions <= spark.sparkContext.defaultParallelism
        else documents
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash the column values to a deterministic bucket in [0, `num_buckets`)."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a narrow table and broadcast it if it is small, to avoid shuffling the texts joined to it."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def explode_range(count: int | Column) -> Column:
    """Explode a row into one row per index from 0 to `count` - 1. The row is dropped if `count` is 0."""
    count = F.lit(count).cast("long")
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def explode_copies(
    df: DataFrame, key: str, run_length: int = _COPIES_PER_RUN
) -> DataFrame:
    """Replicate each row of a materialized table `copies` times, replacing that column with a 0-based `copy` index.

    Copies beyond the first `run_length` are split into runs and repartitioned by `key` and run, so no single task
    generates all of them.
    """
    multi_run = df.where(F.col("copies") > run_length).withColumn(
        "run", explode_range(F.ceil(F.col("copies") / run_length))
    )
    runs = df.withColumn("run", F.lit(0)).union(
        multi_run.where("run > 0").repartition(key, "run")
    )
    offset = F.col("run") * run_length
    numbered = runs.withColumn(
        "copy", explode_range(F.least(F.col("copies") - offset, F.lit(run_length)))
    )
    return materialize(
        numbered.withColumn("copy", offset + F.col("copy")).drop("run", "copies")
    )


def most_frequent(df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most `limit` rows of a materialized table, taking whole log-scale bins of `count_col` from the top.

    Only a histogram of a few hundred bins is collected, whereas a sort would collect `limit` rows from every task.
    """
    log_bin = F.floor(F.log2(count_col) * 4)
    cumulative_rows = 0
    for bin_id, bin_size in sorted(df.groupBy(log_bin).count().collect(), reverse=True):
        if (cumulative_rows := cumulative_rows + bin_size) > limit:
            return df.where(log_bin > bin_id)
    return df


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator to write its result to the shared scratch directory and then release its intermediate data."""

    @wraps(operator)
    def wrapper(df: DataFrame, /, *args: object, **kwargs: object) -> DataFrame:
        path = f"{create_scratch_dir(df.sparkSession, 'result')}/rows"
        with scratch_scope():
            result = operator(df, *args, **kwargs)
            result.write.parquet(path)
        return df.sparkSession.read.schema(result.schema).parquet(path)

    return wrapper


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
