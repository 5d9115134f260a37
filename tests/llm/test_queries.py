"""Tests for the built-in queries: output schemas, ID coverage, and exact results against reference SQL."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.llm import queries
from rollbook.llm.__main__ import main
from rollbook.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_matches_sql

RESULT_SCHEMAS = {
    "embedding_near_duplicates": "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    "parity_sketch_join": "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    "label_propagation_shards": (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    "sampled_segmentations": "doc_id:bigint,piece_ids:array<int>,n_pieces:bigint,lossless:boolean",
    "cost_balanced_packing": (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,"
        "offset:bigint,cost:double"
    ),
    "personal_data_spans": (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string"
    ),
    "ball_tree_neighbours": "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
}
ID_COVERAGE_SOURCES = {
    "doc_id": ("documents", "true"),
    "vec_id": ("embeddings", "true"),
    "query_id": ("embeddings", "vec_id % 50 = 0"),
}
REFERENCE_SQL = {
    queries.parity_sketch_join: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.ball_tree_neighbours: queries.HIGHEST_INNER_PRODUCTS_SQL,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    """Write synthetic tables with null and duplicate IDs, a near-duplicate chain, tied scores and invalid vectors."""
    folder = tmp_path_factory.mktemp("odd")
    texts = [
        " ".join(map(str, range(start, start + 40))) for start in (0, 0, 0, 4, 8, 13)
    ] + EDGE_CASE_TEXTS * 2
    vectors = [[1.0, 0.5]] * 6 + [
        [-0.001, 2.0],
        [0.0, 0.0],
        None,
        [1.0, None],
        [1.0, float("nan")],
        [-1.0, 0.3],
    ]
    tables = {
        "documents": {"doc_id": [None, 0, *range(len(texts) - 2)], "text": texts},
        "embeddings": {
            "vec_id": [None, 0, *range(0, 25 * (len(vectors) - 2), 25)],
            "embedding": vectors,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_exact_query_matches_reference_sql(request, spark, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        query(spark, data_dir),
        data_dir,
        REFERENCE_SQL[query],
        ["documents", "embeddings"],
    )


@pytest.mark.parametrize("name", RESULT_SCHEMAS)
def test_query_has_expected_schema_and_covers_all_source_ids(
    spark, sample_dir, out, name
):
    main([name, sample_dir, out])
    result_df = spark.read.parquet(out)
    table, predicate = ID_COVERAGE_SOURCES[result_df.columns[0]]
    assert result_df.schema.simpleString() == f"struct<{RESULT_SCHEMAS[name]}>"
    source_df = read_corpus_table(spark, sample_dir, table).where(predicate)
    assert result_df.select(result_df[0]).distinct().count() == source_df.count()
    assert (
        "lossless" not in result_df.columns or result_df.where("NOT lossless").isEmpty()
    )
