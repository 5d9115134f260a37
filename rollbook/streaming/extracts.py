"""Streaming jobs that update the three grade extracts as records and documents arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from rollbook import filesystem
from rollbook.operators.columns import (
    create_local_dataframe,
    union_with_labels,
    nullify_blanks,
)
from rollbook.operators.numbering import (
    PLACE,
    SLICE,
    natural_sort_keys,
    number_in_file_order,
    number_lines,
    number_slices,
    sorted_slices,
)
from rollbook.plans import csv_intake
from rollbook.plans.extracts import (
    GRADE_FEED,
    SORTED,
    TOP_PERFORMERS,
    get_grade_sort_order,
    top_performers,
)
from rollbook.plans.json_intake import validate_messages, split_validated_messages
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import (
    DOC_FEED_SCHEMA,
    FIELDS,
    NUMBER,
    RECORD_SCHEMA,
    STUDENT_RECORDS_SCHEMA,
    TEXT,
    WHOLE,
    build_schema,
    get_column_types,
)
from rollbook.scratch import materialize
from rollbook.session import cached, run_concurrently
from rollbook.sources.outputs import rebalance_partitions
from rollbook.sources.snapshot import Snapshot
from rollbook.sources.stored_table import AppendOnlyTable
from rollbook.streaming import runner


class TopPerformersJob:
    """Appends each incoming top-grade record exactly once, relying on the commit log of Spark's file sink."""

    def __init__(self, spark: SparkSession, out_dir: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.out_dir = out_dir
        self.rules = rules

    def start(self, records_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of `STUDENT_RECORDS_SCHEMA` rows."""
        writer = top_performers(records_df, self.rules).writeStream.format("parquet")
        return runner.start(
            writer.option("path", f"{self.out_dir}/extract"), self.out_dir, every
        )

    def read(self) -> DataFrame:
        """Return the full records of the top performers written so far."""
        if not filesystem.exists(self.spark, f"{self.out_dir}/extract"):
            return create_local_dataframe(self.spark, [], STUDENT_RECORDS_SCHEMA)
        return self.spark.read.schema(STUDENT_RECORDS_SCHEMA).parquet(
            f"{self.out_dir}/extract"
        )


class GradeFeedJob:
    """Appends the student ID and grade of each valid message, and quarantines invalid messages.

    An anti-join against the outputs drops redelivered messages however late they arrive, so the stream is stateless.
    IDs increase over time, so Parquet statistics let Spark skip files older than a batch's oldest message.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir
        self.feed = AppendOnlyTable(
            spark,
            f"{out_dir}/feed",
            build_schema(message_id=WHOLE, student_id=WHOLE, grades=NUMBER),
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{out_dir}/quarantine",
            build_schema(**get_column_types(DOC_FEED_SCHEMA), status=TEXT),
        )

    def start(self, messages_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of `DOC_FEED_SCHEMA` rows."""
        validated_df = validate_messages(
            messages_df.select(*DOC_FEED_SCHEMA.names), ["student_id", "grades"]
        )
        return runner.each_batch(validated_df, self._store, self.out_dir, every)

    def read(self) -> DataFrame:
        """Return `message_id`, `student_id` and `grades` for each valid message received so far."""
        return self.feed.read()

    def _store(self, validated_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = materialize(validated_df.dropDuplicates(["message_id"]))
        valid_df, invalid_df = split_validated_messages(deduplicated_df)
        is_recent = F.col("message_id") >= F.lit(
            deduplicated_df.agg(F.min("message_id")).first()[0]
        )

        def append_new_rows(table: AppendOnlyTable, df: DataFrame) -> None:
            new_df = df.join(
                table.read().where(is_recent), "message_id", "left_anti"
            ).select(*table.schema.names)
            table.append(rebalance_partitions(new_df), batch=batch_id)

        run_concurrently(
            self.spark,
            lambda: append_new_rows(self.feed, valid_df),
            lambda: append_new_rows(self.quarantine, invalid_df),
        )


class SortedSnapshotJob:
    """Publishes a snapshot of all received records after each batch, sorted by grade within and across files.

    One new record can shift every position, so each batch sorts the full history. Set the trigger interval accordingly.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out_dir = out_dir
        self.received = AppendOnlyTable(
            spark, f"{out_dir}/received", STUDENT_RECORDS_SCHEMA
        )
        snapshot_schema = build_schema(
            **get_column_types(STUDENT_RECORDS_SCHEMA),
            **{SLICE: IntegerType(), PLACE: WHOLE},
        )
        self.snapshot = Snapshot(spark, f"{out_dir}/snapshot", snapshot_schema)

    def start(self, records_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of `STUDENT_RECORDS_SCHEMA` rows."""
        return runner.each_batch(
            nullify_blanks(records_df), self._store, self.out_dir, every
        )

    def read(self) -> DataFrame:
        """Return the latest snapshot with a 1-based `sort_position` for each record."""
        return number_slices(self.snapshot.read(), "sort_position").select(
            "record_no", "sort_position", *FIELDS
        )

    def _store(self, records_df: DataFrame, batch_id: int) -> None:
        self.received.append(records_df, batch=batch_id)
        self.snapshot.publish(
            sorted_slices(self.received.read(), get_grade_sort_order()), batch_id
        )


class CsvExtractsJob:
    """Maintains all three extracts as CSV with headers, directly from incoming student CSV files.

    Each file is parsed using its own header, ignoring column order and case, and needs no record numbers. Malformed
    lines go to `quarantine` without failing the query. Grade ties are broken by student ID, file name and line number.
    """

    def __init__(self, spark: SparkSession, out_dir: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.out_dir = out_dir
        self.rules = rules
        line_key_types = {"file_id": TEXT, "line_no": WHOLE}
        feed_schema = build_schema(student_id=WHOLE, grades=NUMBER)
        self.received = AppendOnlyTable(
            spark,
            f"{out_dir}/received",
            build_schema(**line_key_types, **get_column_types(RECORD_SCHEMA)),
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{out_dir}/quarantine",
            build_schema(**line_key_types, reason=TEXT, line_text=TEXT),
        )
        self.top_performers = AppendOnlyTable(
            spark, f"{out_dir}/{TOP_PERFORMERS}", RECORD_SCHEMA, file_format="csv"
        )
        self.grade_feed = AppendOnlyTable(
            spark, f"{out_dir}/{GRADE_FEED}", feed_schema, file_format="csv"
        )
        self.sorted = Snapshot(spark, f"{out_dir}/{SORTED}", RECORD_SCHEMA, as_csv=True)

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream from `runner.read_text_stream`."""
        return runner.each_batch(lines_df, self._store, self.out_dir, every)

    def read(self) -> DataFrame:
        """Return the union of all three extracts, labeled by `extract_name`. Sorted rows have a `sort_position`."""
        sorted_df = self.sorted.read()
        if self.sorted.exists():
            sorted_df = number_in_file_order(sorted_df, "sort_position")
        top_performers_df = self.top_performers.read().withColumn(
            "sort_position", F.lit(None).cast(WHOLE)
        )
        extracts = {
            TOP_PERFORMERS: top_performers_df,
            GRADE_FEED: self.grade_feed.read(),
            SORTED: sorted_df,
        }
        return union_with_labels(extracts, "extract_name").select(
            "extract_name", "sort_position", *FIELDS
        )

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        with cached(csv_intake.validate_lines(number_lines(lines_df))) as validated_df:
            valid_df, invalid_df = csv_intake.split_validated_lines(validated_df)
            appended_df, _ = run_concurrently(
                self.spark,
                lambda: self.received.append(valid_df, batch=batch_id),
                lambda: self.quarantine.append(
                    rebalance_partitions(invalid_df), batch=batch_id
                ),
            )
        sort_keys = [
            F.desc_nulls_last("grades"),
            "student_id",
            *natural_sort_keys("file_id"),
            "line_no",
        ]
        run_concurrently(
            self.spark,
            lambda: self.top_performers.append(
                top_performers(appended_df, self.rules).select(*FIELDS), batch=batch_id
            ),
            lambda: self.grade_feed.append(
                appended_df.select("student_id", "grades"), batch=batch_id
            ),
            lambda: self.sorted.publish(
                self.received.read().orderBy(*sort_keys).select(*FIELDS), batch_id
            ),
        )
