"""Tests that E8 lattice decoding matches its definition and that embedding links match brute force."""

from collections import Counter

import numpy as np
import pytest

from genoloom.llm import queries
from genoloom.llm.dedup import e8
from genoloom.llm.dedup.embeddings import link_embeddings
from genoloom.llm.dedup.lattice_blocks import assign_blocks
from genoloom.llm.support import parcels
from genoloom.llm.support.frames import row_key
from tests.llm.corpus import classes, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    """Generate a unit vector with exactly the given cosine similarity to each row of `unit_vectors`."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = e8.normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def shares_bucket(left, right):
    return ((left[:, :, :1] == right) | (right[:, :, :1] == left)).any(axis=(1, 2))


def test_decoding_returns_nearest_lattice_point():
    points = 3 * np.random.default_rng(0).standard_normal((2000, 8))
    decoded = e8.find_nearest_lattice_points(points)
    roots = e8.generate_root_vectors()
    assert len(np.unique(roots, axis=0)) == 240 and set((roots**2).sum(axis=1)) == {2}
    assert not (decoded.sum(axis=1) % 2).any() and set((decoded % 1).sum(axis=1)) == {
        0,
        4,
    }
    assert ((points - decoded) @ roots.T).max() <= 1


@pytest.mark.parametrize("dimensions", [3, 64, 768])
def test_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(dimensions):
    rng = np.random.default_rng(1)
    unit_vectors = e8.normalize_rows(rng.standard_normal((2000, dimensions)))
    hash_vectors = e8.LatticeHasher(dimensions, 0.95, 0.995, 5, 0).cells
    assert (
        shares_bucket(
            hash_vectors(unit_vectors),
            hash_vectors(make_vectors_at_cosine(unit_vectors, 0.95, rng)),
        ).mean()
        >= 0.98
    )
    assert (
        shares_bucket(
            hash_vectors(unit_vectors),
            hash_vectors(make_vectors_at_cosine(unit_vectors, 0.0, rng)),
        ).mean()
        < 0.002
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    unit_vectors = e8.normalize_rows(rng.standard_normal((600, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            make_vectors_at_cosine(unit_vectors[:300], 0.9501, rng),
            make_vectors_at_cosine(unit_vectors[300:], 0.9499, rng),
        ]
    )
    expected_counts = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    linked_df = link_embeddings(
        make_dataframe(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    )
    actual = np.array(collect_sorted_rows(linked_df, "vec_id", "n_links"))
    assert (actual[:, 1] <= expected_counts).all() and actual[
        :, 1
    ].sum() >= 0.98 * expected_counts.sum() > 0


@pytest.mark.parametrize(
    "shard_bytes", [2**20, 12_000], ids=["one shard", "relayed shards"]
)
def test_clusters_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(parcels, "MAX_DIRECT", 3)
    rng = np.random.default_rng(3)
    centres = e8.normalize_rows(rng.standard_normal((4, 32)))
    cluster = make_vectors_at_cosine(centres[[0] * 70], 0.976, rng) * rng.uniform(
        0.1, 9, (70, 1)
    )
    chain = [
        np.cos(angle) * centres[1] + np.sin(angle) * centres[2]
        for angle in rng.permutation(12) * 0.2
    ]
    valid_vectors = [
        vector.tolist() for vector in [*cluster, *chain, *[centres[3]] * 5]
    ]
    valid_vectors += [[1.0, 2.0], [2.0, 4.1], [1.0, 2.0, 0.0]]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [*enumerate(valid_vectors), (0, valid_vectors[0]), (None, valid_vectors[75])]

    def is_linked(left, right):
        left, right = rows[left][1], rows[right][1]
        return (
            len(left) == len(right)
            and np.dot(left, right) / np.linalg.norm(left) / np.linalg.norm(right)
            >= 0.95
        )

    ids = [vec_id for vec_id, _ in rows]
    expected = [
        (vec_id, n_links, root, vec_id == root)
        for vec_id, (n_links, root) in zip(ids, classes(ids, is_linked))
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in range(500, 500 + len(invalid_vectors))
    ]
    vectors_df = with_conflicting_columns(
        make_dataframe(spark, VECTOR_SCHEMA, [*rows, *enumerate(invalid_vectors, 500)])
    )
    assert Counter(
        collect_sorted_rows(
            link_embeddings(vectors_df, shard_bytes=shard_bytes, stripe_vectors=16)
        )
    ) == Counter(expected)


def test_duplicates_link_across_shards_and_singleton_gets_no_block(spark):
    duplicate, singleton = np.random.default_rng(4).standard_normal((2, 64)).tolist()
    vectors_df = make_dataframe(
        spark,
        VECTOR_SCHEMA,
        [*enumerate([duplicate] * 20), *[(0, duplicate)] * 20, (99, singleton)],
    )
    expected = [(vec_id, 39, 0, vec_id == 0) for vec_id in [*range(20), *[0] * 20]] + [
        (99, 0, 99, True)
    ]
    assert Counter(
        collect_sorted_rows(link_embeddings(vectors_df, shard_bytes=12_000))
    ) == Counter(expected)
    keyed_df = vectors_df.select(
        row_key("vec_id", "embedding").alias("key"), "embedding"
    )
    blocked_df = assign_blocks(
        keyed_df,
        lambda dimensions: e8.LatticeHasher(dimensions, 0.95, 0.995, 5, 0),
        12_000,
    )
    assignment_counts = Counter(
        (len(row.blocks), row.embedding is None) for row in blocked_df.collect()
    )
    assert assignment_counts == {(1, False): 40, (0, True): 1}


def test_normalization_preserves_direction_at_extreme_magnitudes():
    np.testing.assert_allclose(
        e8.normalize_rows(np.array([[3e300, 4e300], [3e-300, 4e-300]])),
        [[0.6, 0.8]] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(make_dataframe(spark, VECTOR_SCHEMA, [])).collect() == []


def test_embedding_duplicates_matches_brute_force_on_sample_data(spark, small_tables):
    ids, vectors = zip(
        *collect_sorted_rows(
            queries.read_table(spark, small_tables, "embeddings"), "vec_id", "embedding"
        )
    )
    unit_vectors = e8.normalize_rows(np.array(vectors))
    expected = list(zip(ids, (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1))
    assert (
        collect_sorted_rows(
            queries.embedding_duplicates(spark, small_tables), "vec_id", "n_links"
        )
        == expected
    )


def test_embedding_duplicates_finds_injected_near_duplicates(
    spark, small_tables, tmp_path
):
    sample_rows = collect_sorted_rows(
        queries.read_table(spark, small_tables, "embeddings"), "embedding"
    )
    unit_vectors, rng = e8.normalize_rows(
        np.array(sample_rows)[:, 0]
    ), np.random.default_rng(3)
    unit_vectors = np.vstack(
        [
            unit_vectors,
            *(
                make_vectors_at_cosine(unit_vectors[:40], cosine, rng)
                for cosine in (0.999, 0.97, 0.94)
            ),
        ]
    )
    make_dataframe(
        spark, VECTOR_SCHEMA, list(enumerate(unit_vectors.tolist()))
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    expected = classes(range(len(unit_vectors)), lambda i, j: adjacency[i, j])
    assert [
        row[1:3]
        for row in collect_sorted_rows(
            queries.embedding_duplicates(spark, str(tmp_path))
        )
    ] == expected
    assert sum(n_links for n_links, _ in expected) >= 240
