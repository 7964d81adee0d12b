"""Tests for every built-in text query on empty and all-null tables."""

import pytest

from genoloom.llm import queries
from genoloom.llm.support.frames import with_small_batches
from genoloom.plans.joins import BROADCAST_SETTING
from tests.llm.corpus import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support import make_dataframe

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
}
ROW_PRESERVING_QUERIES = [
    queries.token_store_checksums,
    queries.piece_round_trip,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.embedding_duplicates,
    queries.document_duplicates,
    queries.deduplicated_lines,
    queries.source_mix,
    queries.token_counts,
]
SEARCH_QUERIES = [
    queries.nearest_embeddings,
    queries.benchmark_matches,
    queries.hard_negatives,
]


@pytest.fixture(scope="module", params=[0, 2])
def n_rows(request):
    return request.param


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, n_rows):
    path = tmp_path_factory.mktemp("nulls")
    for name, schema in SCHEMAS.items():
        with_conflicting_columns(
            make_dataframe(spark, schema, [()] * n_rows)
        ).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("query", [*ROW_PRESERVING_QUERIES, *SEARCH_QUERIES])
def test_handles_null_rows_without_changing_session_config(
    spark, folder, n_rows, query
):
    original_conf = spark.conf.getAll
    assert len(query(spark, folder).collect()) == (
        n_rows if query in ROW_PRESERVING_QUERIES else 0
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "query", [queries.token_store_checksums, queries.piece_round_trip]
)
def test_supports_reused_session_with_non_modifiable_configs(
    spark, folder, n_rows, tmp_path, query
):
    reused_session = spark.newSession()
    # Mimic how `getOrCreate` applies configs to an existing session.
    for key, value in {
        "spark.checkpoint.dir": str(tmp_path),
        "spark.executor.memory": "3g",
    }.items():
        reused_session._jsparkSession.sessionState().conf().setConfString(key, value)
    reused_session.conf.set(BROADCAST_SETTING, "12345")
    assert with_small_batches(reused_session).conf.get(BROADCAST_SETTING) == "12345"
    assert len(query(reused_session, folder).collect()) == n_rows
