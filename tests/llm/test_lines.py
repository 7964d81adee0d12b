"""Tests that duplicate chunks of lines are removed and all other text is preserved byte for byte."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from genoloom.llm import queries
from genoloom.llm.dedup import lines
from genoloom.llm.dedup.lines import Chunking, remove_repeated_chunks
from genoloom.plans.joins import BROADCAST_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows, settings


def make_page(name, n_lines):
    return [
        f"{name} {line_no}: {generate_text(6, line_no)}" for line_no in range(n_lines)
    ]


def compute_chunk_spans(spark, pages, chunking):
    pages_df = make_dataframe(
        spark, "place int, lines array<string>", list(enumerate(pages))
    )
    hashed_df = pages_df.select(
        "place", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes")
    )
    span_rows = collect_sorted_rows(
        hashed_df.select("place", chunking.spans(F.col("hashes")))
    )
    return [[divmod(span, 2**32) for span in spans] for _, spans in span_rows]


def sliding_window_spans(pages):
    """Return every (start, length) span of 2 to 5 lines for each page."""
    return [
        [
            (start, size)
            for size in range(2, 6)
            for start in range(1, len(page) - size + 2)
        ]
        for page in pages
    ]


def reference_span_removal(pages, spans):
    seen, result = set(), []
    for page, page_spans in zip(pages, spans):
        removed = set()
        for start, length in sorted(page_spans):
            chunk = tuple(page[start - 1 : start - 1 + length])
            removed |= set(range(start, start + length)) if chunk in seen else set()
            seen.add(chunk)
        result.append(
            (
                "\n".join(
                    line
                    for line_no, line in enumerate(page, 1)
                    if line_no not in removed
                ),
                len(removed),
            )
        )
    return result


@pytest.mark.parametrize("reach", [1, 3])
def test_chunks_partition_text_and_are_stable_under_shift(spark, reach):
    body = make_page("body", 300)
    original, shifted = compute_chunk_spans(
        spark, [body, make_page("new", 7) + body], Chunking(3, reach, passes=1)
    )
    assert [
        line_no
        for start, length in original
        for line_no in range(start, start + length)
    ] == list(range(1, 301))
    assert min(length for _, length in original) > reach and len(original) > 300 / (
        3 * reach + 2
    )
    assert len(set(original) - {(start - 7, length) for start, length in shifted}) <= 3


@pytest.mark.parametrize("broadcast_bytes", [2**27, 0])
def test_deduplication_matches_reference_over_chunks_and_sliding_windows(
    spark, broadcast_bytes
):
    rng = random.Random(0)
    passages = [make_page(f"passage{size}", size) for size in (2, 3, 6, 12)] + [
        ["same"] * 9
    ]
    pages = [
        [
            line
            for part in range(3)
            for line in make_page(f"own{doc_id}.{part}", rng.randint(0, 3))
            + rng.choice(passages)
        ]
        for doc_id in range(60)
    ]
    docs = documents(
        spark, [(doc_id, "\n".join(page)) for doc_id, page in enumerate(pages)][::-1]
    ).repartition(4)
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        rows = sorted(remove_repeated_chunks(docs).collect())
    result = [(row.text, row.removed_lines) for row in rows]
    chunk_spans = compute_chunk_spans(spark, pages, Chunking())
    assert result == reference_span_removal(
        pages,
        [
            {*chunks, *windows}
            for chunks, windows in zip(chunk_spans, sliding_window_spans(pages))
        ],
    )
    assert [row.chunk_lines for row in rows] == [
        removed for _, removed in reference_span_removal(pages, chunk_spans)
    ]
    assert all(row.chunk_lines + row.pair_lines == row.removed_lines for row in rows)
    remaining_counts = Counter(
        line for text, _ in result for line in text.split("\n") if line
    )
    assert (
        set(remaining_counts) == {line for page in pages for line in page}
        and remaining_counts[passages[3][6]] == 1
    )


@pytest.mark.parametrize("chunking", [Chunking(), Chunking(3, 3, passes=1)])
def test_removes_multiline_duplicates_at_any_offset_and_keeps_single_lines(
    spark, chunking
):
    pages = []
    for size, n_above, n_below in product(range(1, 6), range(4), range(4)):
        name = f"{size}.{n_above}.{n_below}"
        shared = make_page(f"shared{name}", size)
        pages.append(make_page(f"title{name}", 1) + shared + make_page(f"end{name}", 1))
        pages.append(
            make_page(f"above{name}", n_above)
            + shared
            + make_page(f"below{name}", n_below)
        )
    pages.append(["title", "a", "b", "between", "a", "b", "end"])
    docs = documents(
        spark, [(doc_id, "\n".join(page)) for doc_id, page in enumerate(pages)]
    )
    result = [
        row[1:]
        for row in collect_sorted_rows(
            remove_repeated_chunks(docs, chunking), "doc_id", "text", "removed_lines"
        )
    ]
    assert sum(removed for _, removed in result) == 16 * (2 + 3 + 4 + 5) + 2
    assert result == reference_span_removal(pages, sliding_window_spans(pages))


def test_chunk_pass_removes_shifted_passage_leaving_only_edges_to_pair_pass(spark):
    pages = [
        make_page(f"above{doc_id}", doc_id + 1)
        + make_page("passage", 100)
        + make_page(f"below{doc_id}", 3)
        for doc_id in range(4)
    ]
    result = remove_repeated_chunks(
        documents(
            spark, [(doc_id, "\n".join(page)) for doc_id, page in enumerate(pages)]
        )
    )
    first, *duplicates = collect_sorted_rows(
        result, "doc_id", "removed_lines", "chunk_lines"
    )
    assert first == (0, 0, 0) and all(
        removed == 100 and chunk_lines >= 90 for _, removed, chunk_lines in duplicates
    )


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    def with_colliding_hashes(df, *args, summarize=lines.with_summary, **kwargs):
        return summarize(df.withColumn("fingerprint", F.lit(0)), *args, **kwargs)

    monkeypatch.setattr(lines, "with_summary", with_colliding_hashes)
    result = remove_repeated_chunks(
        documents(spark, [(1, "a\nb"), (2, "a\nB"), (3, "a\nb")])
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (1, "a\nb"),
        (2, "a\nB"),
        (3, ""),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {line_no}" for line_no in range(20_000))
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "one line"),
        (21, "one line"),
        *[(22, "x\r\n\r\ny")] * 2,
        (23, long_text),
    ]
    duplicate_rows = [(24, "x\r\n\r\ny\r\n"), (None, "x\r\n\r\ny"), (25, long_text)]
    docs = with_conflicting_columns(
        documents(spark, duplicate_rows + unchanged_rows)
    ).withColumn("removed_lines", F.lit("old"))
    result = remove_repeated_chunks(docs)
    expected = [
        *((doc_id, text, 0) for doc_id, text in unchanged_rows),
        (24, "", 2),
        (None, "", 2),
        (25, "", 20_000),
    ]
    assert Counter(
        collect_sorted_rows(result, "doc_id", "text", "removed_lines")
    ) == Counter(expected)
    assert_columns_preserved(result)
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_query_preserves_distinct_lines_and_empties_exact_duplicates(
    spark, supplied_tables
):
    before = collect_sorted_rows(
        queries.read_table(spark, supplied_tables, "documents"), "doc_id", "text"
    )
    after = dict(
        collect_sorted_rows(
            queries.deduplicated_lines(spark, supplied_tables), "doc_id", "text"
        )
    )
    distinct_lines = {line for _, text in before for line in text.split("\n")}
    assert set("\n".join(after.values()).split("\n")) == distinct_lines | {""}
    first_id_by_text = {text: doc_id for doc_id, text in reversed(before)}
    assert {
        after[doc_id]
        for doc_id, text in before
        if "\n" in text and first_id_by_text[text] != doc_id
    } == {""}
