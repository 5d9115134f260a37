"""Streaming jobs that maintain cohort lists and reports.

Each is a streaming aggregation in update mode: rows are partially aggregated before the shuffle, Spark keeps one state
row per key, and only the keys updated by a batch are emitted to the stored table. No watermark is set, since late rows
must never be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from rollbook.operators.keys import last_per_key
from rollbook.plans.cohorts import explode_cohorts
from rollbook.plans.dashboard import build_stress_chart
from rollbook.plans.json_intake import LOADED, validate_messages
from rollbook.plans.stores import Tables
from rollbook.plans.summaries import (
    aggregate_activities,
    get_students_with_grade_totals,
    select_summary_columns,
)
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import NUMBER, TEXT, WHOLE, build_schema
from rollbook.scratch import materialize
from rollbook.sources.snapshot import Snapshot
from rollbook.sources.stored_table import KeyedTable, StoredTable
from rollbook.streaming import runner


class CohortListsJob:
    """Maintains one row per cohort and student, with the lowest matching `doc_id` and the match count."""

    def __init__(self, spark: SparkSession, out_dir: str, rules: Rules = DEFAULT_RULES):
        self.out_dir, self.rules = out_dir, rules
        schema = build_schema(
            cohort=TEXT, student_id=WHOLE, first_doc_id=WHOLE, doc_count=WHOLE
        )
        self.lists = KeyedTable(
            spark, f"{out_dir}/lists", schema, ["cohort", "student_id"]
        )

    def start(
        self, documents_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of `STUDENT_DOCS_SCHEMA` rows."""
        by_member = explode_cohorts(
            documents_df.dropna(subset=["student_id"]), self.rules
        ).groupBy("cohort", "student_id")
        members_df = by_member.agg(
            F.min("doc_id").alias("first_doc_id"), F.count("*").alias("doc_count")
        )
        return runner.each_batch(
            members_df,
            lambda updates_df, _: self.lists.merge(updates_df),
            self.out_dir,
            every,
        )

    def read(self) -> DataFrame:
        """Return one row per cohort and student with at least one matching document."""
        return self.lists.read()


class StressChartJob:
    """Publishes the mean grade per stress level, using each student's latest record by `record_no`.

    The chart is recomputed from one narrow row per student. Subtracting superseded grades would be cheaper, but
    would accumulate rounding errors over the lifetime of the stream.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out_dir = out_dir
        latest_schema = build_schema(
            student_id=WHOLE, record_no=WHOLE, stress_level=TEXT, grades=NUMBER
        )
        self.latest = KeyedTable(
            spark, f"{out_dir}/latest", latest_schema, ["student_id"]
        )
        chart_schema = build_schema(
            stress_level=TEXT, student_count=WHOLE, mean_grade=NUMBER
        )
        self.chart = Snapshot(spark, f"{out_dir}/chart", chart_schema)

    def start(self, records_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of `STUDENT_RECORDS_SCHEMA` rows."""
        projected_df = records_df.dropna(subset=["student_id"]).select(
            *self.latest.schema.names
        )
        return runner.each_batch(
            last_per_key(projected_df, ["student_id"], ["record_no"]),
            self._store,
            self.out_dir,
            every,
        )

    def read(self) -> DataFrame:
        """Return `student_count` and `mean_grade` for each stress level that has students."""
        return self.chart.read()

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self.latest.merge(updates_df)
        self.chart.publish(
            build_stress_chart(self.latest.read(), count="student_count"), batch_id
        )


class StudentSummaryJob:
    """Updates the student summary as activities arrive. Only activities from the stream are included.

    The other three tables are treated as static. The data derived from them is computed once, on the first start, and
    stored for reuse across batches and restarts.
    """

    def __init__(self, tables: Tables, out_dir: str):
        spark = tables.students.sparkSession
        self.out_dir = out_dir
        self._graded = get_students_with_grade_totals(tables)
        self.students = StoredTable(spark, f"{out_dir}/students", self._graded.schema)
        schema = build_schema(
            student_id=WHOLE,
            gender_name=TEXT,
            stress_level=TEXT,
            total_study_hours=NUMBER,
            average_grade=NUMBER,
        )
        self.summary = KeyedTable(spark, f"{out_dir}/summary", schema, ["student_id"])

    def start(
        self, activities_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of `DAILY_ACTIVITIES_SCHEMA` rows."""
        self.students.replace(self._graded, batch="first-start")
        return runner.each_batch(
            aggregate_activities(activities_df), self._store, self.out_dir, every
        )

    def read(self) -> DataFrame:
        """Return the summary for students with at least one daily activity record."""
        return self.summary.read()

    def _store(self, totals_df: DataFrame, batch_id: int) -> None:
        self.summary.merge(
            select_summary_columns(
                self.students.read().join(materialize(totals_df), "student_id")
            ),
            batch=batch_id,
        )


class DailyStressReportJob:
    """Counts deduplicated valid messages, and those matching the counseling rule, by sent date."""

    def __init__(self, spark: SparkSession, out_dir: str, rules: Rules = DEFAULT_RULES):
        self.out_dir, self.rules = out_dir, rules
        schema = build_schema(
            sent_date=DateType(), doc_count=WHOLE, counseling_count=WHOLE
        )
        self.days = Snapshot(spark, f"{out_dir}/days", schema)

    def start(self, messages_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of `DOC_FEED_SCHEMA` rows."""
        flagged_df = validate_messages(
            messages_df, ["student_id", "stress_level"]
        ).select(
            "message_id",
            F.col("sent_at").cast("date").alias("sent_date"),
            (F.col("status") == LOADED).alias("is_valid"),
            self.rules.cohorts()["counseling"].alias("is_counseled"),
        )
        return runner.each_batch(
            runner.deduplicate_stream(flagged_df, "message_id"),
            self._store,
            self.out_dir,
            every,
        )

    def read(self) -> DataFrame:
        """Return `doc_count` and `counseling_count` per `sent_date`. Late messages add to earlier dates' counts."""
        return self.days.read()

    def _store(self, messages_df: DataFrame, batch_id: int) -> None:
        by_day = messages_df.where("is_valid").groupBy("sent_date")
        increments_df = materialize(
            by_day.agg(
                F.count("*").alias("doc_count"),
                F.count_if("is_counseled").alias("counseling_count"),
            )
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("doc_count", "counseling_count")
        ]
        self.days.publish(
            self.days.read()
            .unionByName(increments_df)
            .groupBy("sent_date")
            .agg(*sum_exprs),
            batch_id,
        )
