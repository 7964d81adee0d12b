"""Tests that the token store writes the tokenizer's IDs in order, to Parquet files that support selective reads."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from genoloom.llm import queries
from genoloom.llm.support.vocabularies import read_vocabulary, resolve_vocabulary_path
from genoloom.llm.tokens import byte_pairs
from genoloom.llm.tokens.store import ParquetLayout, TokenStore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(queries.BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return byte_pairs.TextEncoder(read_vocabulary(path))


FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r'sa1.<é  　\x1f\u0085日",
        "  ",
        " the",
        "a,",
        ".\n",
        "'ll",
        "<|endoftext|>",
    ]
)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(st.none() | st.text() | st.lists(FRAGMENTS).map("".join), max_size=6)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).to_pylist() == list(map(library, texts))


def test_encoding_is_correct_after_full_cache_resets(encoder, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_BYTES", 500)
    for seed in range(3):
        assert encoder.encode(pa.array([generate_text(200, seed)])).to_pylist() == [
            library(generate_text(200, seed))
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = resolve_vocabulary_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        byte_pairs.TextEncoder(read_vocabulary(path))
        .encode(pa.array(EDGE_CASE_TEXTS))
        .to_pylist()
        == expected
    )


def test_edge_case_rows_are_stored_as_contiguous_token_stream(
    spark, tmp_path, path, library
):
    rows = [
        *zip(range(50, 0, -1), EDGE_CASE_TEXTS),
        (7, generate_text(150_000, 0)),
        *[(3, "twice")] * 2,
        (3, "b"),
        (None, "c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).repartition(3)
    metadata_columns = ["source", "key", "ids", "start"]
    store = TokenStore(spark, str(tmp_path)).write(
        docs, path, 2, metadata_columns, ParquetLayout("delta", 2**18)
    )
    stored_rows = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows[:-1]),
        None,
    ]
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == Counter(
        (doc_id, *library(text), 2) for doc_id, text in rows
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    assert {(row.source, row.key) for row in stored_rows} == {("web", "key")}

    stream = [token for row in stored_rows for token in row.ids]
    for start, stop in [
        (1, 20),
        (len(stream) - 150, len(stream) + 9),
        (5, 5),
        (len(stream), len(stream) + 1),
    ]:
        range_rows = store.tokens(start, stop).orderBy("start").collect()
        assert [token for row in range_rows for token in row.ids] == stream[start:stop]
    with pytest.raises(Exception, match="already exists"):
        store.write(docs, path, 2)


@pytest.mark.parametrize(
    "encoding, name",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_have_configured_encoding_small_row_groups_and_page_indexes(
    spark, tmp_path, path, encoding, name
):
    docs = documents(
        spark, [(doc_id, generate_text(300, doc_id)) for doc_id in range(300)]
    )
    store = TokenStore(spark, str(tmp_path)).write(
        docs, path, 2, layout=ParquetLayout(encoding, 2**30, 2**15, 2**12)
    )
    footer = pq.read_metadata(next((tmp_path / "documents").glob("*.parquet")))
    row_groups = [footer.row_group(index) for index in range(footer.num_row_groups)]
    doc_id_chunks, token_id_chunks = (
        [group.column(index) for group in row_groups]
        for index in (0, footer.num_columns - 1)
    )
    assert (
        len(row_groups) > 3
        and max(group.total_byte_size for group in row_groups) < 2**16
    )
    assert all(
        name in chunk.encodings and chunk.has_offset_index for chunk in token_id_chunks
    )
    assert all(chunk.has_column_index for chunk in doc_id_chunks)
    assert all(
        previous.statistics.max < current.statistics.min
        for previous, current in pairwise(doc_id_chunks)
    )
    plan = get_physical_plan(
        store.documents().filter("doc_id = 5").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,5)" in plan and "ids:" not in plan


def test_empty_input_writes_empty_store(spark, tmp_path, path):
    assert (
        TokenStore(spark, str(tmp_path))
        .write(documents(spark, []), path, 2)
        .documents()
        .count()
        == 0
    )


def test_supplied_document_checksums_match_reference(spark, small_tables, library):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, small_tables, "documents"), "doc_id", "text"
    ):
        ids = [*library(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_store_checksums(spark, small_tables))
        == expected
    )
