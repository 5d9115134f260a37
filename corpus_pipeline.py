"""Build training sequences from raw documents: filter by quality, remove near duplicates, redact PII, and pack.

Each stage reads the full output of the previous stage. All stages except the last preserve their input columns,
including any extra ones, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.jaccard_join import drop_near_duplicates
from rollbook.llm.packing import pack_documents
from rollbook.llm.pii import redact_pii
from rollbook.llm.quality import fit_quality_model, quality_score
from rollbook.llm.queries import BYTE_PAIR_FILE, in_quality_holdout
from rollbook.llm.tables import (
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from rollbook.scratch import create_job_dir, scratch_scope
from rollbook.session import get_or_create_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and keep documents that score at least 0.5.

    Null or empty text is scored by the model's bias term. If there are no usable labels, all documents are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").where(~in_quality_holdout())
    return docs.where(quality_score(spark, fit_quality_model(docs, labels)) >= 0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Documents with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type name and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with its token ids and position."""
    return pack_documents(docs, resolve_tokenizer_path(BYTE_PAIR_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("pii_redaction", redact_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet (under `out_dir` if set)."""
    job_dir = create_job_dir(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{job_dir}/{name}")
        docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the output of each stage")
    given = parser.parse_args()
    run(get_or_create_session(), given.data, given.out)
