"""Line-by-line CSV ingestion, so that a malformed line or file doesn't fail the whole load."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import marker_to_null, parse_decimal, parse_integer
from rollbook.operators.headers import bind_by_header
from rollbook.schemas import FIELDS, MEASURES
from rollbook.sources.outputs import write_parquet, write_rejects


class IntakeResult(NamedTuple):
    """The accepted and rejected rows of a load."""

    loaded: DataFrame
    rejected: DataFrame


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into nine typed fields and a rejection `reason`, which is null for valid lines.

    The reason is the first failed check, in this order: bad_header, bad_shape, bad_id, bad_number. Value ranges aren't
    checked. Only rejected lines keep their `line_text`.
    """
    raw_fields = bind_by_header(lines, FIELDS, required=FIELDS)
    typed_cols = {name: marker_to_null(F.col(name)) for name in FIELDS}
    typed_cols |= {name: parse_decimal(F.col(name)) for name in MEASURES}
    typed_cols["student_id"] = parse_integer(F.col("student_id"))
    # Invalid and missing numbers both parse to null, so compare the non-null counts before and after parsing.
    raw_count = sum(
        marker_to_null(F.col(name)).isNotNull().cast("int") for name in MEASURES
    )
    parsed = raw_fields.withColumns({**typed_cols, "_given": raw_count})

    parsed_count = sum(F.col(name).isNotNull().cast("int") for name in MEASURES)
    error = F.when(F.col("student_id").isNull(), "bad_id").when(
        parsed_count < F.col("_given"), "bad_number"
    )
    validated = parsed.select(
        "file_id",
        "line_no",
        F.coalesce("fault", error).alias("reason"),
        "line_text",
        *FIELDS,
    )
    return validated.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )


def split_validated_lines(validated: DataFrame) -> IntakeResult:
    """Split validated lines into typed records and rejects, which keep their raw text for the sender to fix."""
    return IntakeResult(
        loaded=validated.where(F.col("reason").isNull()).drop("reason", "line_text"),
        rejected=validated.where(F.col("reason").isNotNull()).drop(*FIELDS),
    )


def load_lines(lines: DataFrame, out_dir: str) -> IntakeResult:
    """Overwrite `records` under `out_dir`, with typed records in `fate=accepted` and rejects in `fate=quarantine`.

    A single partitioned write parses each line once, needs no caching, and keeps the two partitions consistent.
    """
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    stored = write_parquet(
        validate_lines(lines).withColumn("fate", status),
        f"{out_dir}/records",
        partition_by=["fate"],
    )
    return IntakeResult(
        loaded=stored.where(F.col("fate") == "accepted").drop(
            "fate", "reason", "line_text"
        ),
        rejected=stored.where(F.col("fate") == "quarantine").drop("fate", *FIELDS),
    )


def quarantine_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate lines without loading them, and overwrite the `quarantine` table under `out_dir` with the rejects."""
    # Use a generator because a filter would be pushed down below the parsing and repeat it for every field.
    reject_array = F.when(
        F.col("reason").isNotNull(),
        F.array(F.struct("file_id", "line_no", "reason", "line_text")),
    )
    return write_rejects(
        validate_lines(lines).select(F.inline(reject_array)), f"{out_dir}/quarantine"
    )


def ledger(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """Count the loaded and rejected lines per file. Files with no data lines get zero counts."""
    outcomes = validated.select("file_id", F.col("reason").isNull().alias("_loaded"))
    files = outcomes.unionByName(
        lines.select("file_id"), allowMissingColumns=True
    ).groupBy("file_id")
    return files.agg(
        F.count_if("_loaded").alias("loaded_count"),
        F.count_if(~F.col("_loaded")).alias("rejected_count"),
    )
