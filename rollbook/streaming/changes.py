"""Apply a change data capture (CDC) stream to the students table."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.joins import lookup_join
from rollbook.plans.edits import STUDENT_CHANGE_LOG
from rollbook.schemas import STUDENT_CHANGES_SCHEMA, STUDENTS_SCHEMA
from rollbook.scratch import materialize
from rollbook.session import run_concurrently
from rollbook.sources.stored_table import AppendOnlyTable, KeyedTable, StoredTable
from rollbook.streaming import runner


class StudentChangesJob:
    """Applies changes in event order, tolerating late and duplicate delivery.

    A late change can alter the effect of later ones, so the log is retained and each batch recomputes the affected
    students from their initial rows. The log is a table rather than per-key state, so no student's history has to fit
    in one task. Every `batches_per_compaction` batches it is compacted to the changes that can still affect the result.
    `students` is copied on the first start and ignored afterwards. Invalid changes are quarantined once per batch in
    which they appear.
    """

    def __init__(
        self, students: DataFrame, out_dir: str, batches_per_compaction: int = 16
    ):
        self.spark = students.sparkSession
        self.out_dir = out_dir
        self._given_students = students
        self.batches_per_compaction = batches_per_compaction
        self.starting_rows = StoredTable(
            self.spark, f"{out_dir}/starting_rows", STUDENTS_SCHEMA
        )
        self.log = StoredTable(self.spark, f"{out_dir}/log", STUDENT_CHANGES_SCHEMA)
        self.quarantine = AppendOnlyTable(
            self.spark, f"{out_dir}/quarantine", STUDENT_CHANGES_SCHEMA
        )

    @cached_property
    def students(self) -> KeyedTable:
        """The target table. The initial rows are copied on first access."""
        initial_df = self.starting_rows.replace(
            self._given_students, batch="first-start"
        )
        return KeyedTable(
            self.spark,
            f"{self.out_dir}/students",
            STUDENTS_SCHEMA,
            ["student_id"],
            initial=initial_df,
        )

    def start(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of `STUDENT_CHANGES_SCHEMA` rows."""
        return runner.each_batch(
            changes_df, partial(self._store, self.students), self.out_dir, every
        )

    def read(self) -> DataFrame:
        """Return the students table after applying all changes received so far."""
        return self.students.read()

    def _store(
        self, students: KeyedTable, changes_df: DataFrame, batch_id: int
    ) -> None:
        appended_df, _ = run_concurrently(
            self.spark,
            lambda: self.log.append(
                changes_df.where(STUDENT_CHANGE_LOG.is_valid()).distinct(),
                batch=batch_id,
            ),
            lambda: self.quarantine.append(
                STUDENT_CHANGE_LOG.invalid(changes_df), batch=batch_id
            ),
        )
        affected_ids_df = appended_df.select("student_id").distinct()
        # Computing the final states takes several passes. Materialize the history to avoid rescanning the full log.
        history_df = materialize(
            lookup_join(
                self.log.read(),
                affected_ids_df,
                "student_id",
                "left_semi",
                row_id=["change_id"],
            )
        )
        final_states_df = STUDENT_CHANGE_LOG.end_states(
            self.starting_rows.read().join(affected_ids_df, "student_id", "left_semi"),
            history_df,
        )
        students.merge(final_states_df, deleted=~F.col("is_present"), batch=batch_id)
        if self.log.writes_since_replace() >= self.batches_per_compaction:
            self.log.replace(STUDENT_CHANGE_LOG.compact(self.log.read()))
