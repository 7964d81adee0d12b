"""Tests for the Jaccard similarity join against a brute-force comparison of shingle sets."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from genoloom.llm import queries, queries_sql
from genoloom.llm.dedup.components import connected_components
from genoloom.llm.dedup.count_tree import CountTree
from genoloom.llm.dedup.jaccard import drop_near_duplicates, jaccard_join
from genoloom.llm.dedup.prefix_blocks import assign_blocks
from genoloom.llm.dedup.shingles import build_shingle_sets
from genoloom.llm.support.frames import row_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    classes,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows


def plain_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = [f"edit{rng.randrange(9)}"]
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate edited copies above and below the threshold, a sliding-window chain, and texts sharing only a prefix."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(size, size), rng.randint(0, 4), rng)
        for size in (12, 60, 100, 300)
        for _ in range(40)
    ]
    chain_words = generate_text(400, 1).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_text(50, 2)} {generate_text(rng.randint(0, 30), 1000 + seed)}"
        for seed in range(40)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold, width, sizing",
    [("0.75", 5, {"shard_bytes": 60_000, "stripe_sets": 16}), ("0.4", 2, {})],
)
def test_links_and_components_match_brute_force(spark, threshold, width, sizing):
    threshold_pair = ["a b c d e f g", "a b c d e f g h"]
    short_texts = ["One Two", " one\ttwo\n", "one two three", "É é", "é é"]
    rows = list(
        enumerate(
            [
                *make_near_duplicate_texts(),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *threshold_pair,
                *short_texts,
                generate_text(9000, 3),
                generate_text(9100, 3),
            ]
        )
    )
    rows += [
        (None, rows[0][1]),
        (None, "only here"),
        rows[1],
        (2, "another text under a taken id"),
    ]
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [plain_shingles(text, width) for _, text in rows]
    reference = classes(
        ids,
        lambda i, j: is_similar(shingle_sets[i], shingle_sets[j], Fraction(threshold)),
    )
    expected = [
        (doc_id, len(shingles), root, n_links)
        for doc_id, shingles, (n_links, root) in zip(ids, shingle_sets, reference)
    ]
    joined_df = jaccard_join(
        with_conflicting_columns(documents(spark, rows)).repartition(3),
        float(threshold),
        width,
        **sizing,
    )
    assert Counter(collect_sorted_rows(joined_df)) == Counter(expected)


def test_count_tree_keeps_all_similar_pairs_and_prunes_most_others():
    texts = make_near_duplicate_texts()
    shingle_sets = list(map(plain_shingles, texts))
    threshold = Fraction(3, 4)
    pair_mask = np.triu(np.ones((len(texts), len(texts)), bool), 1)
    candidates = set(
        zip(
            *CountTree(
                *build_shingle_sets(pa.chunked_array([texts]), 5)
            ).candidate_pairs(threshold, pair_mask)
        )
    )
    assert {
        pair
        for pair in zip(*np.nonzero(pair_mask))
        if is_similar(*(shingle_sets[i] for i in pair), threshold)
    } <= candidates
    assert len(candidates) < 0.15 * pair_mask.sum()


def test_shared_boilerplate_creates_no_blocks(spark):
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(60, -1)} {generate_text(40, doc_id + 2)}")
            for doc_id in range(300)
        ],
    )
    blocked_df = assign_blocks(
        docs.select(row_key().alias("key"), "text"), 5, Fraction(3, 4), 2**16
    )
    assert blocked_df.filter("size(blocks) > 0").isEmpty()


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 900) for leaf in range(500, 800)),
        (5000, 5000),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 500) for node in [*range(501, 800), 900]),
    ]
    assert (
        collect_sorted_rows(
            connected_components(make_dataframe(spark, "node int, other int", edges))
        )
        == expected
    )


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text(200, 0)
    rows = [
        (5, text),
        *[(3, f"{text} more")] * 2,
        (None, text),
        (7, generate_text(200, 1)),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[1],
        *rows[4:7],
    ]
    assert_columns_preserved(deduplicated_df)


def test_skipping_comparisons_within_component_preserves_connectivity(spark):
    rng = random.Random(1)
    texts = [
        *make_near_duplicate_texts(),
        *(
            apply_random_edits(generate_text(200, 7), rng.randint(1, 5), rng)
            for _ in range(300)
        ),
    ]
    shingle_sets = list(map(plain_shingles, texts))
    reference = classes(
        range(len(texts)),
        lambda i, j: is_similar(shingle_sets[i], shingle_sets[j], Fraction(3, 4)),
    )
    deduplicated_df = drop_near_duplicates(
        documents(spark, enumerate(texts)), stripe_sets=8
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(root,) for _, root in reference}
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_join_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted_rows(jaccard_join(documents(spark, rows))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]


def test_document_duplicates_matches_reference_sql(spark, supplied_tables):
    expected = run_sql(queries_sql.SHINGLE_COMPONENTS, supplied_tables)
    assert_same_rows(
        queries.document_duplicates(spark, supplied_tables).toArrow(), expected
    )
