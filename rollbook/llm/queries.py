"""Queries that run each operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.ball_tree import quantize, top_inner_products
from rollbook.llm.jaccard_join import near_duplicate_groups
from rollbook.llm.packing import pack_documents
from rollbook.llm.partial_matching import (
    score_by_partial_matching,
    score_by_word_counts,
)
from rollbook.llm.piece_sampling import Vocabulary, decode_pieces, sample_pieces
from rollbook.llm.pii import add_pii_spans
from rollbook.llm.pii_rules import BASE_KINDS
from rollbook.llm.pivot_index import near_duplicate_vectors
from rollbook.llm.quality import fit_quality_model, quality_score
from rollbook.llm.sharding import ShardingConfig, shard_documents
from rollbook.llm.tables import (
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from rollbook.scratch import materialize

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo `n_folds`, equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def in_quality_holdout() -> Column:
    """Check whether a row is in the third of ids held out from training the quality classifier."""
    return in_fold(3, 1)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.95, its group, and whether deduplication keeps it."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def partial_matching_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a byte model and a word baseline, both trained on a 90% split."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(10, 0)
    join_key = F.struct("doc_id", "text_key").alias("row")
    byte_scores = score_by_partial_matching(documents, ~held_out).select(
        join_key, "score", "n_bytes"
    )
    scores = (
        score_by_word_counts(documents, ~held_out)
        .select(join_key, "*")
        .join(byte_scores, "row")
    )
    return scores.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
    )


def parity_sketch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and Jaccard similarity >= 0.8."""
    return near_duplicate_groups(read_documents(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT row_no, unnest(list_zip(w, w[2:], w[3:], w[4:], w[5:])[:greatest(len(w) - 4, 1)]) AS shingle
    FROM words),
sizes AS (
    SELECT row_no, doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (row_no) GROUP BY ALL),
shared AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shared JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT other, root FROM reached JOIN links ON one = doc_id WHERE root < other)
SELECT doc_id, n_shingles, component_id
FROM sizes LEFT JOIN (SELECT doc_id, min(root) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""


def label_propagation_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts where capacity allows."""
    assignments = shard_documents(
        read_corpus_table(spark, data_dir, "documents"),
        ShardingConfig(shards=40, tolerance=0.002),
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled piece ids and whether they decode back to the original text."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(PIECE_FILE))
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", F.md5("text").alias("digest")
    )
    encoded = sample_pieces(documents, vocabulary, keep=["doc_id", "digest"])
    return decode_pieces(encoded, vocabulary, keep=encoded.columns).select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        F.md5("decoded").eqNullSafe(F.col("digest")).alias("lossless"),
    )


def cost_balanced_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_PAIR_FILE)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on the labels of two thirds of the ids."""
    documents = read_documents(spark, data_dir)
    held_out = in_quality_holdout()
    model = fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), quality_score(spark, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    annotated = add_pii_spans(read_documents(spark, data_dir).select("doc_id", "text"))
    digest = F.sha2(
        format_spans(F.filter("spans", lambda span: span["base"])), 256
    ).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def ball_tree_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for each vector whose id is a multiple of 50."""
    vectors = materialize(quantize(read_corpus_table(spark, data_dir, "embeddings")))
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN max(embedding)] AS whole
    FROM embeddings WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN embedding]) GROUP BY vec_id),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.whole, c.whole)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
