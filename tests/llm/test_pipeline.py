"""End-to-end tests that each pipeline stage's output feeds the next. The email address used here is synthetic."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm.queries import BYTE_PAIR_FILE
from rollbook.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
)


def write_folder(spark, folder, rows: list[tuple], labels: list[tuple]) -> str:
    documents_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    documents_df.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_removes_low_quality_text_duplicates_and_pii_before_packing(
    spark, tmp_path, out
):
    rng = random.Random(18)
    high_quality = dict(
        enumerate(
            [generate_prose(rng, 20) for _ in range(150)]
            + [generate_prose(rng, 3_000), *EDGE_CASE_TEXTS]
        )
    )
    low_quality = {1_000 + i: generate_low_quality_text(rng) for i in range(80)}
    redacted = {**high_quality, 3: high_quality[3] + " [EMAIL]"}
    high_quality[3] += " someone@example.org"
    rows = [
        *high_quality.items(),
        *low_quality.items(),
        (5, high_quality[5]),
        (2_000, high_quality[1]),
        (2_001, high_quality[2] + " more"),
        (None, high_quality[4]),
    ]
    labels = [(doc_id, 1) for doc_id in high_quality] + [
        (doc_id, 0) for doc_id in low_quality
    ]
    folder = write_folder(spark, tmp_path, rows, labels)
    pieces = corpus_pipeline.run(spark, folder, out).collect()

    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        for df in stage_dfs
    )
    filtered, deduplicated, cleaned = (df.collect() for df in stage_dfs)
    assert Counter(row.doc_id for row in filtered) == Counter(
        doc_id for doc_id, _ in rows if doc_id not in low_quality
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter([*high_quality, None])
    assert {row.doc_id: row.text for row in cleaned} == {
        **redacted,
        None: high_quality[4],
    }
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in cleaned
    )

    assert {piece.doc_id for piece in pieces} == {*high_quality, None}
    ids = b"".join(
        piece.ids for piece in sorted(piece for piece in pieces if piece.doc_id == 3)
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_FILE))
    assert tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) == redacted[3]


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [])).collect()
        == []
    )
