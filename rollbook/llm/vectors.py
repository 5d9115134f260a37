"""Helpers for reading embedding tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.texts import Ragged


def deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one (vec_id, embedding) row per id. Vectors with a null or non-finite component become null.

    Rows with a null id are dropped. For duplicate ids, the lexicographically greatest valid vector is kept.
    """
    is_valid = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.col("embedding")).alias("embedding"),
    )
    return (
        df.where(F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum embedding length (at least 1)."""
    num_rows, max_length = vectors.agg(
        F.count("*"), F.max(F.array_size("embedding"))
    ).first()
    return num_rows, max_length or 1


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dimensions: int, dtype: type
) -> np.ndarray:
    """Convert a list column to a matrix with one row per list, zero-padding short vectors."""
    vectors = Ragged.from_lists(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    matrix = np.zeros((len(vectors), dimensions), dtype)
    matrix[np.arange(dimensions) < vectors.lengths[:, None]] = vectors.values
    return matrix
