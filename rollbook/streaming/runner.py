"""Helpers for reading file streams and running checkpointed micro-batch queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rollbook.functions.numbers import marker_to_null
from rollbook.operators.numbering import with_file_block
from rollbook.schemas import TEXT, build_schema
from rollbook.scratch import scratch_scope
from rollbook.sources.csv_files import READ_OPTIONS, cast_field

# By default Spark skips files more than a week older than the newest one, which could drop late-arriving files.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def read_file_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    file_format: str = "json",
    **options: object,
) -> DataFrame:
    """Stream rows from JSON Lines, CSV (with headers) or Parquet files found recursively under `inbox`.

    Files must be complete when they appear. `options`, such as `maxFilesPerTrigger`, are passed to the reader. CSV is
    cast as in `read_csv`, so missing-value markers become null. A malformed row fails the query; see `read_csv_stream`.
    """
    if file_format == "csv":
        return _cast_to_schema(
            _read_raw_csv_stream(spark, inbox, schema.names, options), schema
        )
    return spark.readStream.load(
        inbox,
        file_format,
        schema,
        **_FILE_SOURCE_OPTIONS | {"mode": "FAILFAST"} | options,
    )


def read_csv_stream(
    spark: SparkSession, inbox: str, schema: StructType, **options: object
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with headers as two streams: valid rows, and malformed rows for `start_quarantine_query`."""
    permissive_options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "broken_line",
    }
    raw_df = _read_raw_csv_stream(
        spark, inbox, [*schema.names, "broken_line"], permissive_options | options
    )
    column_types = [(F.col(field.name), field.dataType) for field in schema]
    cast_failures = (
        F.when(col.try_cast(data_type).isNull(), marker_to_null(col))
        for col, data_type in column_types
    )
    is_valid = F.coalesce("broken_line", *cast_failures).isNull()
    return _cast_to_schema(raw_df.where(is_valid), schema), raw_df.where(
        ~is_valid
    ).select("_metadata.file_path", "*")


def start_quarantine_query(
    malformed_df: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends malformed rows to `<out_dir>/unreadable/rows` exactly once."""
    quarantine_dir = f"{out_dir}/unreadable"
    return start(
        malformed_df.writeStream.format("parquet").option(
            "path", f"{quarantine_dir}/rows"
        ),
        quarantine_dir,
        every,
    )


def _read_raw_csv_stream(
    spark: SparkSession, inbox: str, names: list[str], options: dict[str, object]
) -> DataFrame:
    reader_options = _FILE_SOURCE_OPTIONS | READ_OPTIONS | {"header": True} | options
    return spark.readStream.load(
        inbox, "csv", build_schema(**dict.fromkeys(names, TEXT)), **reader_options
    )


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    return raw_df.select(*(cast_field(field.name, field.dataType) for field in schema))


def read_text_stream(spark: SparkSession, inbox: str, **options: object) -> DataFrame:
    """Stream raw lines from files anywhere under `inbox`, with the metadata needed to number them in each batch."""
    return with_file_block(
        spark.readStream.load(inbox, "text", **_FILE_SOURCE_OPTIONS | options)
    )


def deduplicate_stream(rows: DataFrame, key: str) -> DataFrame:
    """Emit each key once, in the first batch that contains it, however late duplicates arrive. Use with `each_batch`.

    Streaming `dropDuplicates` would shuffle all duplicates of a key to one task, whereas an aggregation combines them
    map-side. A key is new if it has been seen at only one batch timestamp. Rows that share a key must be identical.
    """
    value_exprs = [F.first(name).alias(name) for name in rows.columns if name != key]
    is_new = F.min("_batch_time") == F.max("_batch_time")
    by_key = rows.withColumn("_batch_time", F.current_timestamp()).groupBy(key)
    return (
        by_key.agg(*value_exprs, is_new.alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def start(writer: DataStreamWriter, out_dir: str, every: str | None) -> StreamingQuery:
    """Start a query with its checkpoint under `out_dir`, so that progress is stored alongside the outputs.

    `every` is the trigger interval, such as "1 minute". Without it, the query processes the available files and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def each_batch(
    rows: DataFrame,
    store: Callable[[DataFrame, int], None],
    out_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `store` with each micro-batch of new or updated rows and its batch ID.

    On restart Spark replays the last batch with the same ID, and stored tables commit each batch only once.
    After a stateful operator, `store` must consume the full batch exactly once, even on replay, or the state is not
    committed. It should either `materialize` the batch or merge it by key without the batch ID, which is idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            store(batch_df, batch_id)

    return start(
        rows.writeStream.outputMode("update").foreachBatch(process_batch),
        out_dir,
        every,
    )
