"""Queries that modify the students table or report on its change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans import edits, history
from rollbook.plans.stores import Tables
from rollbook.rules import DEFAULT_EDITS, Edits
from rollbook.schemas import STUDENTS_SCHEMA
from rollbook.scratch import create_job_dir
from rollbook.sources.stored_table import KeyedTable, StoredTable
from rollbook.sources.tables import read_table


def _open_students_table(
    spark: SparkSession, data_dir: str, out_dir: str
) -> StoredTable:
    return StoredTable(
        spark,
        f"{out_dir}/students",
        STUDENTS_SCHEMA,
        initial=read_table(spark, data_dir, "students"),
    )


def _deduplicate_changes_sql(kind: str, sort_direction: str) -> str:
    return f"""(
        SELECT student_id, gender_id, stress_level FROM student_changes
        WHERE change_kind = '{kind}' AND student_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY (changed_at, change_id) {sort_direction}) = 1)"""


def student_crud_sequence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chosen: Edits = DEFAULT_EDITS,
) -> DataFrame:
    """Read, update, create and delete individual students as a CRUD smoke test of the store.

    Each change is written before the next read. Returns the affected row after each `step`, followed by the final
    table. The ids and values come from `chosen`. Writes `students`.
    """
    students = KeyedTable(
        spark,
        f"{create_job_dir(spark, out_dir)}/students",
        STUDENTS_SCHEMA,
        ["student_id"],
    )
    students.replace(read_table(spark, data_dir, "students"))
    return edits.run_crud_sequence(students, chosen)


CRUD_STEPS_SQL = """
SELECT 'read' AS step, * FROM students WHERE student_id = 1
UNION ALL SELECT 'updated', student_id, gender_id, 'Medium' FROM students WHERE student_id = 1
UNION ALL SELECT 'created', 2001, 2, 'Medium'
UNION ALL SELECT 'final', student_id, gender_id, if(student_id = 1, 'Medium', stress_level)
    FROM students WHERE student_id <> 2001
"""


def students_insert_new(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the inserts from the change log, rejecting ids that already exist.

    If a new id has multiple inserts, the earliest is applied. Returns the full table with an `inserted` flag. Writes
    `students`, and the rejected inserts to `refused`.
    """
    out_dir = create_job_dir(spark, out_dir)
    students = StoredTable(spark, f"{out_dir}/students", STUDENTS_SCHEMA)
    existing = students.replace(read_table(spark, data_dir, "students"))
    inserted = edits.insert_students(
        students, read_table(spark, data_dir, "student_changes"), out_dir
    )
    return existing.withColumn("inserted", F.lit(False)).unionByName(
        inserted.withColumn("inserted", F.lit(True))
    )


STUDENTS_AFTER_INSERTS_SQL = f"""
SELECT *, false AS inserted FROM students
UNION ALL SELECT *, true FROM {_deduplicate_changes_sql("insert", "ASC")} ANTI JOIN students USING (student_id)
"""


def students_update_stress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the stress level updates from the change log in a single write.

    Only the latest update per student is applied, and updates for unknown students are ignored. Returns the full table
    with an `updated` flag. Writes `students`.
    """
    students = _open_students_table(spark, data_dir, create_job_dir(spark, out_dir))
    return edits.update_stress_levels(
        students, read_table(spark, data_dir, "student_changes")
    )


STUDENTS_AFTER_UPDATES_SQL = f"""
SELECT s.student_id, s.gender_id, if(c.student_id IS NULL, s.stress_level, c.stress_level) AS stress_level,
    c.student_id IS NOT NULL AS updated
FROM students s LEFT JOIN {_deduplicate_changes_sql("update", "DESC")} c ON s.student_id = c.student_id
"""


def students_delete_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the deletes from the change log and count the grade and activity rows orphaned by each.

    Deletes don't cascade; `orphans_purge` removes the orphaned rows. Returns every original student with a `deleted`
    flag and both orphan counts. Writes `students`.
    """
    tables = Tables.from_folder(spark, data_dir)
    changes = read_table(spark, data_dir, "student_changes")
    remaining = edits.delete_students(
        _open_students_table(spark, data_dir, create_job_dir(spark, out_dir)), changes
    )
    return edits.build_deletion_report(tables, remaining)


DELETED_STUDENTS_SQL = """
SELECT *,
    (SELECT count(*) FROM student_grades g WHERE g.student_id = s.student_id AND deleted) AS orphaned_grades,
    (SELECT count(*) FROM daily_activities a WHERE a.student_id = s.student_id AND deleted) AS orphaned_activities
FROM (
    SELECT *, EXISTS (FROM student_changes c WHERE c.student_id = t.student_id AND change_kind = 'delete') AS deleted
    FROM students t) s
"""


def students_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently upsert full student rows from the replacements in the change log.

    Only the latest replacement per student is applied, including its nulls. Returns the full table with each row's
    `outcome`: kept, replaced or inserted. Writes `students`.
    """
    students = _open_students_table(spark, data_dir, create_job_dir(spark, out_dir))
    return edits.upsert_students(
        students, read_table(spark, data_dir, "student_changes")
    )


STUDENTS_AFTER_UPSERTS_SQL = f"""
WITH latest AS {_deduplicate_changes_sql("replace", "DESC")}
SELECT *, 'kept' AS outcome FROM students ANTI JOIN latest USING (student_id)
UNION ALL SELECT *, if(student_id IN (SELECT student_id FROM students), 'replaced', 'inserted') FROM latest
"""

# Replay the change log sequentially: recursion step n applies each student's n-th valid change.
_REPLAY_CTE = """
WITH RECURSIVE log AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY changed_at, change_id) AS step
    FROM (SELECT DISTINCT * FROM student_changes)
    WHERE student_id IS NOT NULL AND change_kind IN ('insert', 'update', 'replace', 'delete')),
replay AS (
    SELECT student_id, 0::BIGINT AS step, NULL::BIGINT AS change_id, NULL::VARCHAR AS outcome,
        coalesce(stored, false) AS is_present, gender_id, stress_level
    FROM (SELECT *, true AS stored FROM students) FULL JOIN (SELECT DISTINCT student_id FROM log) USING (student_id)
    UNION ALL
    SELECT student_id, step, change_id,
        CASE WHEN acts THEN 'applied' WHEN change_kind = 'insert' THEN 'duplicate_key' ELSE 'not_found' END,
        if(acts, change_kind <> 'delete', is_present),
        CASE WHEN NOT acts OR change_kind = 'update' THEN old_gender WHEN change_kind <> 'delete' THEN gender_id END,
        CASE WHEN NOT acts THEN old_level WHEN change_kind <> 'delete' THEN stress_level END
    FROM (
        SELECT log.*, is_present, replay.gender_id AS old_gender, replay.stress_level AS old_level,
            CASE change_kind WHEN 'replace' THEN true WHEN 'insert' THEN NOT is_present ELSE is_present END AS acts
        FROM replay JOIN log ON log.student_id = replay.student_id AND log.step = replay.step + 1))
"""


def student_changes_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a change log of inserts, updates, replacements and deletes to the students table.

    Equivalent to applying each change exactly once in event-time order, regardless of arrival order. Returns the final
    table. Writes `students`, and changes with a missing student id or an unknown kind to `quarantine`.
    """
    out_dir = create_job_dir(spark, out_dir)
    changes = read_table(spark, data_dir, "student_changes")
    return edits.apply_changes(
        _open_students_table(spark, data_dir, out_dir), changes, out_dir
    )


STUDENTS_AFTER_CHANGES_SQL = f"""{_REPLAY_CTE}
SELECT student_id, gender_id, stress_level FROM replay
QUALIFY step = max(step) OVER (PARTITION BY student_id) AND is_present
"""


def student_change_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of the change log, to help explain why a change had no effect.

    Returns one row per change, with its `outcome` (applied, duplicate_key, not_found or invalid) and the student's row
    immediately after it.
    """
    students = read_table(spark, data_dir, "students")
    changes = read_table(spark, data_dir, "student_changes")
    return edits.STUDENT_CHANGE_LOG.trail(students, changes)


CHANGE_TRAIL_SQL = f"""{_REPLAY_CTE}
SELECT change_id, c.student_id, coalesce(outcome, 'invalid') AS outcome, is_present, gender_id, stress_level
FROM (SELECT DISTINCT change_id, student_id FROM student_changes) c LEFT JOIN replay USING (change_id)
"""


def student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each student, for auditing past decisions against point-in-time data.

    Each version is valid over [`valid_from`, `valid_to`), where null means unbounded. `change_id` identifies the change
    that created it. Use `rollbook.plans.history.get_students_as_of` to get a snapshot at a given time.
    """
    students = read_table(spark, data_dir, "students")
    changes = read_table(spark, data_dir, "student_changes")
    return history.build_student_history(students, changes)


STUDENT_VERSIONS_SQL = f"""{_REPLAY_CTE}
SELECT student_id, replay.gender_id, replay.stress_level, replay.change_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY student_id ORDER BY step) AS valid_to
FROM replay LEFT JOIN log USING (student_id, step)
WHERE step = 0 OR outcome = 'applied' QUALIFY is_present
"""


def stress_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily student count per stress level, to help plan for counseling demand.

    Returns one row per level and day on which the count changed, with the `net_change` and the end-of-day
    `student_count`. Null stress levels form a separate group.
    """
    return history.compute_stress_trend(student_history(spark, data_dir))


STRESS_TREND_SQL = f"""
WITH versions AS MATERIALIZED ({STUDENT_VERSIONS_SQL}),
census AS (
    SELECT stress_level, day,
        count(*) FILTER (coalesce(valid_from < day, true) AND coalesce(valid_to >= day, true)) AS opening,
        count(*) FILTER (coalesce(valid_from < day + 1, true) AND coalesce(valid_to >= day + 1, true)) AS closing
    FROM (SELECT *, unnest((SELECT list(DISTINCT changed_at::DATE) FROM student_changes)) AS day FROM versions)
    GROUP BY ALL)
SELECT stress_level, day, closing - opening AS net_change, closing AS student_count FROM census WHERE opening <> closing
"""
