"""Tests for token counting, using the tokenizers library as the reference."""

import json
import random
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from genoloom.llm import queries
from genoloom.llm.support.vocabularies import read_vocabulary, resolve_vocabulary_path
from genoloom.llm.tokens.counting import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

# Synthetic fragments that exercise both sides of every rule in the pre-tokenizer's split pattern.
FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0 ​　'''\"aaSstdm1²½.=é日🙂́",
    *["  ", "re", "ve", "ll", "l", "the", "<|endoftext|>", "<|endoftext", "|>"],
]


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(queries.BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def library_counts(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module", params=[3, 2**20])
def counter(request, path):
    return TokenCounter(read_vocabulary(path), window_bytes=request.param)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
            st.text(),
            st.none(),
        )
    )
)
def test_counts_match_reference_for_any_window_size(counter, library_counts, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == library_counts(texts)


def test_unicode_character_classification_matches_reference(path, library_counts):
    code_points = [
        code_point
        for code_point in [*range(0x3400), *range(0x3400, sys.maxunicode, 53)]
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s\n\n{chr(code_point)}"
            for code_point in code_points[offset::500]
        )
        for offset in range(500)
    ]
    assert TokenCounter(read_vocabulary(path)).count(
        pa.array(texts)
    ).tolist() == library_counts(texts)


def test_counts_tokens_for_every_row_without_truncation(spark, path, library_counts):
    long_word = "".join(random.Random(0).choices("etaoin", k=50_000))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(300_000, 0),
        "a" * 1_000_001,
        " " * 5000,
        "=" * 777,
        long_word,
        " a" * 1024,
        " a" * 1025,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_tokens", F.lit("stale")
    )
    result = count_tokens(docs, path, 1024)
    expected_counts = library_counts([text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), n, n > 1024)
        for (doc_id, text), n in zip(rows, expected_counts)
    ]
    assert collect_sorted_rows(
        result, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == [*sorted(expected[:-1]), expected[-1]]
    assert_columns_preserved(result.filter("doc_id < 9"))


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, path, library_counts
):
    # Deliberately invalid UTF-8.
    docs = spark.range(1).select(F.lit(b"caf\xe9 au lait").cast("string").alias("text"))
    assert collect_sorted_rows(count_tokens(docs, path), "n_bytes", "n_tokens") == [
        (12, *library_counts(["caf� au lait"]))
    ]


def test_rejects_unsupported_tokenizers(path):
    with pytest.raises(ValueError, match="plain byte-level"):
        TokenCounter(read_vocabulary(resolve_vocabulary_path("word_bpe_49k.json")))
    config = json.loads(read_vocabulary(path))
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="after those that make its parts"):
        TokenCounter(json.dumps(config).encode())


def test_query_counts_tokens_in_one_pass_without_shuffle(
    spark, supplied_tables, library_counts
):
    docs = (
        pq.read_table(f"{supplied_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    result = queries.token_counts(spark, supplied_tables)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("[count(") == 1
    )
    assert collect_sorted_rows(result, "doc_id", "n_tokens") == list(
        zip(docs["doc_id"], library_counts(docs["text"]))
    )
