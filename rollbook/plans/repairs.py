"""Repair issues found by the data quality checks. Repairs run only on request; no other job applies them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.aggregates import row_counts
from rollbook.operators.columns import nullify_nans
from rollbook.operators.joins import lookup_join
from rollbook.operators.mutations import delete_keys, update_from
from rollbook.plans.quality import FOREIGN_KEYS, find_label_variants, find_orphan_rows
from rollbook.plans.stores import RelationalStore
from rollbook.rules import is_plausible, get_upper_bound
from rollbook.schemas import LABELS, MEASURES, STUDENTS_SCHEMA, WHOLE
from rollbook.session import run_concurrently
from rollbook.sources.outputs import rebalance_partitions, write_parquet

MINUTES_PER_HOUR = 60.0
PERCENT_PER_GRADE_POINT = 10.0


def repair_records(records: DataFrame, out_dir: str) -> DataFrame:
    """Normalize measure units and label spellings, and write all records to `repaired`.

    Hours given in minutes and grades given out of 100 are rescaled, and other out-of-range values become null.
    `repaired_fields` lists the changed fields in each row so that these heuristic fixes can be reviewed; the replaced
    label variants are written to `spellings`. Returns the records as stored.
    """
    label_variants = write_parquet(find_label_variants(records), f"{out_dir}/spellings")
    df = nullify_nans(records)
    repair_exprs = {name: _normalize_units(name) for name in MEASURES}
    for name in LABELS:
        column_variants = label_variants.where(F.col("column_name") == name)
        canonical_lookup = column_variants.select(
            F.col("label").alias(name), F.col("usual_label").alias(f"_usual_{name}")
        )
        df = lookup_join(df, canonical_lookup, name, "left", row_id=["record_no"])
        repair_exprs[name] = F.coalesce(f"_usual_{name}", name)

    repaired_fields = F.concat_ws(
        ",",
        *(
            F.when(~F.equal_null(name, repair_exprs[name]), name)
            for name in sorted(repair_exprs)
        ),
    )
    repaired = df.withColumns(repair_exprs | {"repaired_fields": repaired_fields})
    return write_parquet(
        repaired.select(*records.columns, "repaired_fields"), f"{out_dir}/repaired"
    )


def _normalize_units(column_name: str) -> Column:
    """Rescale values that appear to be in minutes or percent, and set other out-of-range values to null.

    A value of up to twice the upper bound is more likely a typo than another unit: a grade of 11 is unlikely to be 1.1.
    """
    value = F.col(column_name)
    upper_bound = get_upper_bound(column_name)
    scale_factor = (
        PERCENT_PER_GRADE_POINT if column_name == "grades" else MINUTES_PER_HOUR
    )
    return F.when(is_plausible(column_name), value).when(
        (value > 2 * upper_bound) & (value <= scale_factor * upper_bound),
        value / scale_factor,
    )


def purge_orphans(store: RelationalStore, out_dir: str) -> DataFrame:
    """Restore referential integrity. Returns each child table's `orphan_count` before and `row_count` after the purge.

    Grades and activities of unknown students move to `purged/<table>`, so an accidental purge is recoverable. Students
    with an unknown gender id are kept, with `gender_id` set to null. Each purge needs its own output directory, so that
    it cannot overwrite rows archived by an earlier one.
    """
    tables = store.read()
    report = write_parquet(
        rebalance_partitions(find_orphan_rows(tables)),
        f"{out_dir}/orphans",
        replace=False,
    )

    def get_orphan_ids(table_name: str) -> DataFrame:
        return report.where(F.col("child_table") == table_name).select(
            F.col("child_id").alias(FOREIGN_KEYS[table_name].own_id)
        )

    def archive_orphans(table_name: str) -> None:
        table = store.tables[table_name]
        primary_key = FOREIGN_KEYS[table_name].own_id
        orphan_rows = table.read().join(
            get_orphan_ids(table_name), primary_key, "left_semi"
        )
        write_parquet(
            rebalance_partitions(orphan_rows),
            f"{out_dir}/purged/{table_name}",
            replace=False,
        )
        table.replace(
            delete_keys(table.read(), get_orphan_ids(table_name), primary_key)
        )

    def nullify_unknown_gender_ids() -> None:
        updates = get_orphan_ids("students").withColumn(
            "gender_id", F.lit(None).cast(WHOLE)
        )
        store.students.replace(
            update_from(tables.students, updates, "student_id").select(
                *STUDENTS_SCHEMA.names
            )
        )

    run_concurrently(
        store.spark,
        lambda: archive_orphans("daily_activities"),
        lambda: archive_orphans("student_grades"),
        nullify_unknown_gender_ids,
    )
    table_counts = row_counts(
        {name: store.tables[name].read() for name in FOREIGN_KEYS}, "table_name"
    )
    summary = table_counts.join(
        report.groupBy(F.col("child_table").alias("table_name")).count(),
        "table_name",
        "left",
    )
    return summary.select(
        "table_name", F.zeroifnull("count").alias("orphan_count"), "row_count"
    )
