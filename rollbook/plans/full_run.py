"""The end-to-end pipeline from the student CSV to the dashboard, checkpointed so that a run can be resumed."""

import json
import logging
import time
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from rollbook import filesystem
from rollbook.plans import (
    cohorts,
    dashboard,
    documents,
    erasure,
    extracts,
    integration,
    loading,
)
from rollbook.plans.stores import RelationalStore, Tables, open_document_collection
from rollbook.rules import DEFAULT_EDITS, DEFAULT_RULES, Edits, Rules
from rollbook.schemas import (
    CLEANED_SCHEMA,
    COMBINED_SCHEMA,
    NUMBER,
    STUDENT_RECORDS_SCHEMA,
    WHOLE,
    build_schema,
)
from rollbook.scratch import scratch_scope
from rollbook.session import cached, map_concurrently, run_concurrently
from rollbook.sources.csv_files import read_export, write_single_csv
from rollbook.sources.outputs import write_parquet
from rollbook.sources.stored_table import StoredTable
from rollbook.sources.tables import write_table

log = logging.getLogger(__name__)

# Stages in execution order. Stages in a group depend only on earlier groups, so they run concurrently.
STAGE_GROUPS = (
    ("intake",),
    ("relational", "documents", "extracts"),
    ("integration",),
    ("dashboard",),
)
STAGES = tuple(stage for group in STAGE_GROUPS for stage in group)

# Each stage writes under a directory named after it. A `*` stands for the latest write to a stored table.
STAGE_OUTPUTS = {
    "intake": ("records",),
    "relational": (
        *(f"{name}/*" for name in Tables._fields),
        "orphans",
        "study_stress",
        "summary",
    ),
    "documents": (
        "collection/*",
        "cohorts",
        *(f"lists/{name}" for name in cohorts.COHORT_REPORT_FORMATS),
    ),
    "extracts": ("cleaned", *extracts.EXTRACTS),
    "integration": ("combined", "mean_grade_by_stress"),
    "dashboard": dashboard.DATASETS,
}


class _RunCheckpoint:
    """A checkpoint file listing a run's finished stages. `fingerprint` identifies the run's input and settings."""

    def __init__(self, spark: SparkSession, path: str, fingerprint: str):
        self._spark = spark
        self._path = path
        self._identity = fingerprint
        self._finished: list[str] = []
        self._lock = Lock()

    def read(self) -> list[str]:
        """Return the finished stages, or an empty list if the file is missing, truncated or from a different run."""
        if not filesystem.exists(self._spark, self._path):
            return []
        try:
            state = json.loads(filesystem.read_text(self._spark, self._path))
        except json.JSONDecodeError:
            return []
        return state["finished"] if state["run"] == self._identity else []

    def reset(self, finished: list[str]) -> None:
        self._finished = finished
        filesystem.write_text(
            self._spark,
            self._path,
            json.dumps({"run": self._identity, "finished": finished}),
        )

    def add(self, stage: str) -> None:
        with self._lock:
            self.reset([*self._finished, stage])


@dataclass(frozen=True)
class FullPipeline:
    """All pipeline stages for one input. Stages share only their stored outputs, so a run can restart from any of them.

    `edits` are applied only to the relational store.
    """

    spark: SparkSession
    input_path: str
    out_dir: str
    rules: Rules = DEFAULT_RULES
    edits: Edits | None = DEFAULT_EDITS
    intake: loading.IntakeOptions = loading.DEFAULT_INTAKE_OPTIONS

    def run(self, *, resume: bool = False, stop_after: str | None = None) -> list[str]:
        """Run the stages, overwriting their outputs, and return the names of those that ran.

        With `resume`, stages finished by an earlier run are skipped, provided that the input files and settings are
        unchanged and all their outputs are still complete. A missing input fails before anything is written.
        """
        if stop_after is not None and stop_after not in STAGES:
            raise ValueError(f"the stages are {STAGES}, not {stop_after!r}")
        if not filesystem.has_glob_match(self.spark, self.input_path):
            raise FileNotFoundError(f"no input at {self.input_path}")

        fingerprint = repr(
            (
                filesystem.fingerprint(self.spark, self.input_path),
                self.rules,
                self.edits,
                self.intake,
            )
        )
        checkpoint = _RunCheckpoint(
            self.spark, f"{self.out_dir}/progress.json", fingerprint
        )
        reusable = self._intact(checkpoint.read()) if resume else []
        checkpoint.reset(reusable)
        pending = [
            stage
            for stage in STAGES[: STAGES.index(stop_after or STAGES[-1]) + 1]
            if stage not in reusable
        ]
        for group in STAGE_GROUPS:
            run_concurrently(
                self.spark,
                *(
                    partial(self._run_stage, stage, checkpoint)
                    for stage in group
                    if stage in pending
                ),
            )
        return pending

    @property
    def store(self) -> RelationalStore:
        """The run's four relational tables, for queries and further edits."""
        return RelationalStore(self.spark, f"{self.out_dir}/relational")

    @property
    def collection(self) -> StoredTable:
        """The run's document collection."""
        return open_document_collection(
            self.spark, f"{self.out_dir}/documents/collection"
        )

    def combined(self) -> DataFrame:
        """Read the combined dataset of a finished run."""
        return read_export(
            self.spark, f"{self.out_dir}/integration/combined", COMBINED_SCHEMA
        )

    def mean_grades(self) -> DataFrame:
        """Read the final report of a finished run: the mean grade per stress level, ordered by level."""
        return self.spark.read.parquet(
            f"{self.out_dir}/integration/mean_grade_by_stress"
        ).orderBy("stress_level")

    def outputs(self) -> dict[str, DataFrame]:
        """Read the stored row-level outputs of a finished run."""
        tables = self.store.read()
        schemas = dict.fromkeys(STAGE_OUTPUTS["extracts"], CLEANED_SCHEMA)
        schemas[extracts.GRADE_FEED] = build_schema(student_id=WHOLE, grades=NUMBER)
        return {
            "quarantine": loading.read_intake(
                self.spark, f"{self.out_dir}/intake"
            ).rejected,
            "genders": tables.genders,
            "students": tables.students,
            "grades": tables.student_grades,
            "daily_activities": tables.daily_activities,
            "documents": self.collection.read(),
            **{
                name: read_export(
                    self.spark, f"{self.out_dir}/extracts/{name}", schemas[name]
                )
                for name in schemas
            },
            "combined": self.combined(),
        }

    def export_single_files(self) -> None:
        """Export the cleaned and combined tables of a finished run as one CSV file each, under `single_files`."""
        folder = f"{self.out_dir}/single_files"
        write_single_csv(
            self._accepted(),
            f"{folder}/cleaned",
            CLEANED_SCHEMA.names,
            order=["record_no"],
        )
        write_single_csv(
            self.combined(),
            f"{folder}/combined",
            COMBINED_SCHEMA.names,
            order=["student_id"],
        )

    def export_data_folder(self) -> str:
        """Export a finished run's records, tables and documents to a directory that the built-in queries can read."""
        folder = f"{self.out_dir}/data"
        with scratch_scope():
            tables = self.store.read()._asdict() | {
                "student_records": self._accepted().select(
                    *STUDENT_RECORDS_SCHEMA.names
                ),
                "student_docs": documents.with_doc_ids(self.collection),
            }
            map_concurrently(
                self.spark, tables, lambda name, df: write_table(df, folder, name)
            )
        return folder

    def erase(self, requests: DataFrame) -> DataFrame:
        """Erase students from every output of a finished run that references them. See `erase_students`.

        Input files, quarantined lines without a parseable id, and averages are left unchanged.
        """

        def build_output(
            name: str, *args: str, **kwargs: object
        ) -> tuple[str, erasure.OutputDataset]:
            is_sorted = name.endswith((extracts.SORTED, "summary")) or name.startswith(
                "single_files"
            )
            return name, erasure.OutputDataset(
                f"{self.out_dir}/{name}", *args, ordered=is_sorted, **kwargs
            )

        tables = self.store.student_tables()
        csv_outputs = [
            *(f"extracts/{name}" for name in STAGE_OUTPUTS["extracts"]),
            "integration/combined",
        ]
        csv_outputs += ["single_files/cleaned", "single_files/combined"]
        parquet_outputs = ["relational/summary", "relational/study_stress"]
        parquet_outputs += [
            f"dashboard/{name}" for name in dashboard.DATASETS if name != "chart"
        ]
        parquet_outputs += [
            f"data/{name}.parquet"
            for name in (*tables, "student_records", "student_docs")
        ]
        outputs = [
            *map(build_output, csv_outputs),
            *(build_output(name, "parquet") for name in parquet_outputs),
            *(
                build_output(
                    f"documents/lists/{name}", "text", cohorts.REPORT_STUDENT_ID_EXPR
                )
                for name in cohorts.COHORT_REPORT_FORMATS
            ),
            *(
                build_output(name, "parquet", partition_by=("fate",))
                for name in ("intake/lines/records", "intake/records")
            ),
            build_output("documents/cohorts", "parquet", partition_by=("cohort",)),
            build_output(
                "relational/orphans",
                "parquet",
                "if(child_table = 'students', child_id, missing_key)",
            ),
        ]
        datasets = {**tables, "documents/collection": self.collection, **dict(outputs)}
        return erasure.erase_students(datasets, requests, f"{self.out_dir}/erasing")

    def _intact(self, finished: list[str]) -> list[str]:
        """Return the finished stages whose outputs are all complete and whose upstream groups don't need a rerun."""
        reusable = []
        for group in STAGE_GROUPS:
            reusable += [
                stage
                for stage in group
                if stage in finished and self._is_complete(stage)
            ]
            if not set(group) <= set(reusable):
                break
        return reusable

    def _is_complete(self, stage: str) -> bool:
        matches = (
            filesystem.glob(self.spark, f"{self.out_dir}/{stage}/{output}")
            for output in STAGE_OUTPUTS[stage]
        )
        return all(
            folders and filesystem.is_complete(self.spark, folders[-1])
            for folders in matches
        )

    def _run_stage(self, stage: str, checkpoint: _RunCheckpoint) -> None:
        stage_runners = {
            "intake": self._run_intake,
            "relational": self._run_relational,
            "documents": self._run_documents,
            "extracts": self._run_extracts,
            "integration": self._run_integration,
            "dashboard": self._run_dashboard,
        }
        start_time = time.monotonic()
        log.info("stage %s started", stage)
        with scratch_scope():
            stage_runners[stage](f"{self.out_dir}/{stage}")
        checkpoint.add(stage)
        log.info("stage %s finished in %.1f s", stage, time.monotonic() - start_time)

    def _run_intake(self, folder: str) -> None:
        """Parse the CSV once and deduplicate it for all downstream stages, keeping each student's first record."""
        loading.accept_csv(self.spark, self.input_path, folder, self.intake)

    def _run_relational(self, folder: str) -> None:
        """Reload the four tables, apply the edits and write the load reports."""
        loading.reload_store(self._accepted(), self.store, self.edits)
        loading.write_load_reports(self.store, folder, self.rules)

    def _run_documents(self, folder: str) -> None:
        """Reload the collection and its cohorts, and write text reports from the stored cohorts."""
        result_sets = documents.reload_collection(
            self._accepted(), self.collection, folder, self.rules
        )
        cohorts.write_report_lines(result_sets, f"{folder}/lists", label="result_set")

    def _run_extracts(self, folder: str) -> None:
        """Write the cleaned CSV and the three extracts, all unaffected by edits and pruning."""
        records = self._accepted().drop("load_no")
        exports = {
            "cleaned": records.drop("record_no")
        } | extracts.build_grade_extracts(records, self.rules)
        extracts.write_extracts(exports, folder)

    def _run_integration(self, folder: str) -> None:
        """Combine the outputs of the three upstream stages, and write the mean grade report."""
        tables = self.store.read()
        top_performers_dir = f"{self.out_dir}/extracts/{extracts.TOP_PERFORMERS}"
        with cached(self.collection.read()) as stored_docs:
            mean_grades = integration.compute_mean_grade_by_stress(tables, stored_docs)
            run_concurrently(
                self.spark,
                lambda: integration.write_combined(
                    tables, stored_docs, top_performers_dir, folder, unique_ids=True
                ),
                lambda: write_parquet(mean_grades, f"{folder}/mean_grade_by_stress"),
            )

    def _run_dashboard(self, folder: str) -> None:
        """Publish the dashboard datasets."""
        extracts_dir = f"{self.out_dir}/extracts"
        combined_dir = f"{self.out_dir}/integration/combined"
        dashboard.publish(
            self.store.students.read(),
            self.collection.read(),
            extracts_dir,
            combined_dir,
            folder,
        )

    def _accepted(self) -> DataFrame:
        return loading.read_intake(self.spark, f"{self.out_dir}/intake").loaded
