"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from rollbook.operators.numbering import number_lines
from rollbook.plans.csv_intake import validate_lines, ledger, split_validated_lines
from rollbook.schemas import RECORD_SCHEMA, TEXT, WHOLE, build_schema, get_column_types
from rollbook.session import cached, run_concurrently
from rollbook.sources.outputs import rebalance_partitions
from rollbook.sources.stored_table import AppendOnlyTable
from rollbook.streaming import runner


class CsvIntakeJob:
    """Appends valid lines to a typed table, quarantines invalid lines, and records per-file counts in a ledger.

    The input is either `runner.read_text_stream`, where a file's ID is its path, or rows of `file_id`, `line_no` and
    `line_text` with IDs of the given type. Either way a file and its header arrive in one batch, so no state is needed.
    """

    def __init__(self, spark: SparkSession, out_dir: str, file_id: DataType = TEXT):
        self.spark, self.out_dir = spark, out_dir
        line_key_types = {"file_id": file_id, "line_no": WHOLE}
        self.records = AppendOnlyTable(
            spark,
            f"{out_dir}/records",
            build_schema(**line_key_types, **get_column_types(RECORD_SCHEMA)),
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{out_dir}/quarantine",
            build_schema(**line_key_types, reason=TEXT, line_text=TEXT),
        )
        ledger_schema = build_schema(
            file_id=file_id, loaded_count=WHOLE, rejected_count=WHOLE
        )
        self.ledger = AppendOnlyTable(spark, f"{out_dir}/ledger", ledger_schema)

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of lines in either supported input format."""
        return runner.each_batch(lines_df, self._store, self.out_dir, every)

    def read(self) -> DataFrame:
        """Return `loaded_count` and `rejected_count` per file. The lines are stored in `records` and `quarantine`."""
        return self.ledger.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        with cached(validate_lines(lines_df)) as validated_df:
            valid_df, invalid_df = split_validated_lines(validated_df)
            run_concurrently(
                self.spark,
                lambda: self.records.append(valid_df, batch=batch_id),
                lambda: self.quarantine.append(
                    rebalance_partitions(invalid_df), batch=batch_id
                ),
            )
            self.ledger.append(ledger(lines_df, validated_df), batch=batch_id)
