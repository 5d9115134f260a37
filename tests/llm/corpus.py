"""Synthetic texts and vectors for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "anchor block copies count key label learn node part pool rank score seed shard size spans start".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS\n",
    "nul\x00byte, no break   wide\x1f\x85",
    "Ünï 日本語 🙂🙂 é ▁mark ﻿",
    "it's <|endoftext|> <s> <0x41> \n \n\n end ",
]

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]

_SYLLABLES = "an be co da el fi go hu in jo ka lu mé ño or pa qu ri su tö".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 6])))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    separators = [". ", ". ", ", ", ".\n"]
    sentences = (
        " ".join(generate_words(rng, rng.randint(3, 12))).capitalize()
        + rng.choice(separators)
        for _ in range(num_sentences)
    )
    return "".join(sentences).strip()


def generate_low_quality_text(rng: random.Random) -> str:
    """Generate low-quality text that is all caps, pipe-delimited or highly repetitive."""
    words = generate_words(rng, rng.randint(20, 60))
    variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
        sorted(words[:4] * 15),
    ]
    return " ".join(rng.choice(variants))


def lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", lower(text))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), "vec_id long, embedding array<float>"
        ).coalesce(3)
    )


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parents[max_root] = min_root
    return {node: find(node) for node in parents}
