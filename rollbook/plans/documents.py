"""Document collection maintenance: reload, append, prune, upsert messages and sync."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.filesystem import write_metrics
from rollbook.operators.aggregates import RowCounter
from rollbook.operators.columns import union_with_labels, nullify_nans
from rollbook.operators.joins import lookup_join
from rollbook.operators.keys import last_per_key
from rollbook.operators.mutations import delete_where
from rollbook.operators.numbering import number_in_file_order
from rollbook.plans.cohorts import write_cohorts
from rollbook.plans.json_intake import validate_messages, split_validated_messages
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import (
    FIELDS,
    RECORD_SCHEMA,
    TEXT,
    WHOLE,
    build_schema,
    get_column_types,
)
from rollbook.scratch import materialize, scratch_scope
from rollbook.session import run_concurrently
from rollbook.sources.outputs import write_rejects
from rollbook.sources.stored_table import StoredTable

# Documents with lineage columns. `source_id` is the id of either a stored document or a feed message.
LINEAGE_DOCS_SCHEMA = build_schema(
    origin=TEXT, source_id=WHOLE, **get_column_types(RECORD_SCHEMA)
)


def to_documents(records: DataFrame) -> DataFrame:
    """Select the nine record fields and replace NaN with null, since JSON can't represent NaN."""
    return nullify_nans(records.select(*FIELDS))


def with_doc_ids(collection: StoredTable) -> DataFrame:
    """Read the stored documents and add a sequential `doc_id` in storage order."""
    return number_in_file_order(collection.read(), "doc_id")


def with_lineage(df: DataFrame, origin: str, source_id_col: str) -> DataFrame:
    """Select the nine record fields and add lineage columns to match `LINEAGE_DOCS_SCHEMA`."""
    return nullify_nans(
        df.select(
            F.lit(origin).alias("origin"),
            F.col(source_id_col).alias("source_id"),
            *FIELDS,
        )
    )


def drop_low_grades(documents: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter out documents with a low grade. Documents without a grade are kept."""
    return nullify_nans(delete_where(documents, rules.is_low_grade()))


class PruneResult(NamedTuple):
    """The remaining documents, and the document counts before and after pruning."""

    documents: DataFrame
    before: int
    remaining: int


def prune_collection(
    collection: StoredTable, out_dir: str, rules: Rules = DEFAULT_RULES
) -> PruneResult:
    """Delete documents with a low grade from the collection, and write the before and after counts to `counts.json`."""
    before, after = RowCounter(), RowCounter()
    documents = collection.replace(
        after.watch(drop_low_grades(before.watch(collection.read()), rules))
    )
    write_metrics(
        collection.spark,
        f"{out_dir}/counts.json",
        before=before.count,
        remaining=after.count,
    )
    return PruneResult(documents, before.count, after.count)


def reload_collection(
    records: DataFrame,
    collection: StoredTable,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Truncate and reload the collection from records, write `cohorts`, and then prune the collection.

    Records without a student id go to `quarantine`. Returns one row per document and `result_set` it belongs to: its
    cohorts, which include pruned documents, and "remaining".
    """
    has_id = F.col("student_id").isNotNull()
    documents = to_documents(records.where(has_id))
    collection.truncate()
    cohorts, *_ = run_concurrently(
        collection.spark,
        lambda: write_cohorts(documents, f"{out_dir}/cohorts", rules),
        lambda: collection.append(documents),
        lambda: write_rejects(records.where(~has_id), f"{out_dir}/quarantine"),
    )
    remaining = union_with_labels(
        {"remaining": prune_collection(collection, out_dir, rules).documents},
        "result_set",
    )
    return cohorts.withColumnRenamed("cohort", "result_set").unionByName(remaining)


def append_and_prune(
    records: DataFrame,
    collection: StoredTable,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, int]:
    """Append records without checking keys, write `cohorts`, and prune. Returns the document count at each step."""
    before = collection.count()
    collection.append(to_documents(records))
    members = write_cohorts(collection.read(), f"{out_dir}/cohorts", rules)
    cohort_sizes = dict(members.groupBy("cohort").count().collect())
    after_append = prune_collection(collection, out_dir, rules).before
    remaining = collection.count()
    counts = {
        "before": before,
        "appended": after_append - before,
        "after_append": after_append,
    }
    counts |= {name: cohort_sizes.get(name, 0) for name in rules.cohorts()}
    return counts | {"removed": after_append - remaining, "remaining": remaining}


@scratch_scope()
def sync_with_students(
    collection: StoredTable, students: DataFrame, genders: DataFrame
) -> DataFrame:
    """Update each document's stress level and gender from the relational tables, where edits are applied first.

    A null or unknown gender id leaves the gender unchanged. Returns the stored collection with each document's
    `outcome`: unmatched, updated or kept.
    """
    gender_lookup = genders.withColumn("_has_gender", F.lit(True))
    enriched = lookup_join(
        students, gender_lookup, "gender_id", "left", row_id=["student_id"]
    )
    source = enriched.select(
        "student_id",
        F.struct("stress_level", "gender_name", "_has_gender").alias("_student"),
    )
    target = nullify_nans(collection.read())
    student = F.col("_student")
    joined = lookup_join(target, source, "student_id", "left", row_id=target.columns)
    level = F.when(student.isNotNull(), student["stress_level"]).otherwise(
        F.col("stress_level")
    )
    gender = F.when(student["_has_gender"], student["gender_name"]).otherwise(
        F.col("gender")
    )
    is_unchanged = F.equal_null("stress_level", level) & F.equal_null("gender", gender)
    outcome = (
        F.when(student.isNull(), "unmatched")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    synced = joined.withColumns(
        {"stress_level": level, "gender": gender, "outcome": outcome}
    )
    return collection.replace(synced.drop("_student"), notes=["outcome"])


@scratch_scope()
def upsert_messages(
    collection: StoredTable, messages: DataFrame, out_dir: str
) -> DataFrame:
    """Upsert each student's latest valid message into a `LINEAGE_DOCS_SCHEMA` collection.

    The message replaces all of that student's documents. Invalid messages go to `quarantine`. Returns the merged
    collection as stored.
    """
    validated = materialize(validate_messages(messages.dropDuplicates(["message_id"])))
    valid, invalid = split_validated_messages(validated)
    latest = with_lineage(
        last_per_key(valid, ["student_id"], ["sent_at", "message_id"]),
        "feed",
        "message_id",
    )
    upsert_keys = valid.select("student_id").distinct()
    unchanged = lookup_join(
        collection.read(), upsert_keys, "student_id", "left_anti", row_id=["source_id"]
    )
    merged, _ = run_concurrently(
        collection.spark,
        lambda: collection.replace(unchanged.unionByName(latest)),
        lambda: write_rejects(invalid, f"{out_dir}/quarantine"),
    )
    return merged
