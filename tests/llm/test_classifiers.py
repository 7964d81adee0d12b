"""Tests for the quality and toxicity classifiers: numerical correctness, held-out accuracy and edge cases."""

import math
import string
import zlib
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from genoloom.llm import queries
from genoloom.llm.filters.fitting import SampleLimits, sample_labelled_docs
from genoloom.llm.filters.quality import (
    LEVELS,
    WORD_BUCKETS,
    FactorizationMachine,
    SparseFeatures,
    QualityModel,
)
from genoloom.llm.filters.toxicity import BUCKETS, ToxicityModel
from genoloom.llm.support.arrays import splitmix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def training_rows():
    """Generate (doc_id, text) rows in which every fourth text contains an insult."""
    insults = ["you worthless idiot", "pathetic moron", "disgusting loser"]
    return [
        (
            doc_id,
            f"{generate_text(30, doc_id)} {insults[doc_id % 3] * (doc_id % 4 == 0)} {generate_text(30, -doc_id)}",
        )
        for doc_id in range(400)
    ]


def test_linear_time_margins_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=20), rng.normal(size=(20, 4))
    )
    indices = np.array([3, 7, 11, 19, 5])
    values = rng.normal(size=5)

    def reference_margin(entries):
        interactions = sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        return 0.3 + sum(model.weights[i] * x for i, x in entries) + interactions

    entries = list(zip(indices, values))
    margins = model.margins(SparseFeatures(indices, values, np.array([4, 0, 1])))
    np.testing.assert_allclose(
        margins,
        [
            reference_margin(entries[:4]),
            reference_margin([]),
            reference_margin(entries[4:]),
        ],
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "Buy NOW!! buy now buy now buy now #1?", generate_text(300, 0)],
)
def test_batched_features_match_reference(text):
    batch = SparseFeatures.of(pa.array(["a b c", text, "b c d"]), pa.array([["x"]] * 3))
    row_slice = slice(batch.lengths[0], -batch.lengths[2])
    data = (text or "").encode()
    words = [word.decode().lower() for word in data.split()]
    n = max(len(words), 1)
    counts = Counter(xxh3_64_intdigest(word.encode()) % WORD_BUCKETS for word in words)
    trigrams = list(zip(words, words[1:], words[2:]))
    char_classes = [
        string.ascii_uppercase,
        string.digits,
        " \t",
        "\r\n",
        ".,;:'\"()-",
        "!?",
        "#$%&*+/<=>@[\\]^_`{|}~",
    ]
    statistics = [
        math.sqrt(sum(chr(byte) in chars for byte in data) / max(len(data), 1))
        for chars in char_classes
    ] + [
        math.log1p(len(words)) / 12,
        math.log1p(sum(map(len, words)) / n) / 4,
        sum(len(word) <= 3 for word in words) / n,
        len(counts) / n,
        math.sqrt((max(counts.values(), default=1) - 1) / n),
        math.sqrt((len(trigrams) - len(set(trigrams))) / n),
    ]
    frequencies = [math.sqrt(counts[bucket] / n) for bucket in sorted(counts)]
    np.testing.assert_allclose(
        batch.values[row_slice], [*frequencies, *statistics, *[1] * 14], rtol=1e-6
    )
    buckets, stat_indices, bin_indices, _ = np.split(
        batch.indices[row_slice], len(counts) + np.array([0, 13, 26])
    )
    assert buckets.tolist() == sorted(counts)
    assert (bin_indices - stat_indices - 1).tolist() == [
        min(int(value * LEVELS), LEVELS - 1) for value in statistics
    ]


def test_toxicity_scorer_matches_softmax_over_mean_embeddings():
    rng = np.random.default_rng(0)
    model = ToxicityModel(
        rng.normal(0, 0.1, (BUCKETS, 4)),
        rng.normal(size=(2, 4)),
        np.array([0.4, -0.3]),
        5,
    )

    def embed_word(word):
        hashes = [xxh3_64_intdigest(f"<{word}>".encode())]
        code_points = np.array(
            [[ord(character)] for character in f"<{word}>"], np.uint64
        )
        for start in range(len(code_points)):
            state = splitmix64(code_points[start])
            for size, character in enumerate(code_points[start + 1 : start + 6], 2):
                state = splitmix64(state + character)
                hashes += state.tolist() * (size >= 3)
        return sum(model.embeddings[hash_value % BUCKETS] for hash_value in hashes)

    def reference_score(text):
        words = (
            word.decode().lower().strip(string.punctuation)
            for word in (text or "").encode().split()
        )
        vectors = [embed_word(word) for word, _ in groupby(words)]
        means = [
            sum(vectors[start : start + 5], np.zeros(4)) / 5
            for start in range(max(len(vectors) - 4, 1))
        ]
        exp_logits = np.exp(np.array(means) @ model.weights.T + model.bias)
        return max(exp_logits[:, 1] / exp_logits.sum(axis=1))

    texts = [*EDGE_CASE_TEXTS, "So, so SO! what", generate_text(60, 0)]
    np.testing.assert_allclose(
        model.scorer()(pa.array(texts)), list(map(reference_score, texts)), atol=1e-4
    )


def test_factorization_machine_learns_xor():
    features = SparseFeatures(
        np.array([0, 2, 0, 3, 1, 2, 1, 3] * 8), np.ones(64), np.full(32, 2)
    )
    xor_labels = np.array([0, 1, 1, 0] * 8)
    assert (
        (FactorizationMachine.train([(features, xor_labels)], 4).margins(features) > 0)
        == xor_labels
    ).all()


def test_detects_toxicity_in_unseen_misspellings_and_at_end_of_long_text():
    doc_ids, texts = zip(*training_rows())
    score = ToxicityModel.train(
        pa.array(texts), (np.array(doc_ids) % 4 == 0) * 1.0
    ).scorer()
    # These synthetic misspellings do not occur in the training data.
    toxic_texts = [
        f"{generate_text(40, 900)} wortheless idiott",
        "Patheticc MORONS!",
        f"{generate_text(50_000, 901)} disgusting loser",
    ]
    assert (score(pa.array(toxic_texts)) > 0.5).all()
    assert (
        score(
            pa.array(
                [generate_text(size, 902) for size in (1, 40, 50_000)]
                + ["anber " * 500]
            )
        )
        < 0.5
    ).all()


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [
            *training_rows(),
            *[(1, "repeated")] * 50,
            (2, "long " * 9000),
            (None, "no id"),
        ],
    )
    labels = make_dataframe(
        spark,
        LABEL_SCHEMA,
        [(doc_id, doc_id % 3 or None, None) for doc_id in range(400)]
        + [(1, 0, 0), (None, 1, 1)],
    )
    full_sample = sample_labelled_docs(
        docs, labels, "quality", SampleLimits(1000, 10**6)
    ).toArrow()
    assert len(full_sample) == 134 and sorted(
        set(full_sample["label"].to_pylist())
    ) == [0.5, 1.0]
    assert (
        sample_labelled_docs(
            docs.repartition(5), labels, "quality", SampleLimits(20, 10**6)
        )
        .toArrow()
        .equals(full_sample[:20])
    )
    capped_sample = sample_labelled_docs(
        docs, labels, "quality", SampleLimits(1000, 3000)
    ).toArrow()
    assert 2000 < sum(len(text) for text in capped_sample["text"].to_pylist()) <= 3000


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_scores_all_edge_case_rows(spark, kind):
    labels = make_dataframe(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 4 > 0), int(doc_id % 4 == 0)) for doc_id in range(400)],
    )
    fit_kwargs = {"metadata": ["source"]} if kind is QualityModel else {}
    docs = documents(spark, [*training_rows(), (1, None), (2, "")])
    model = kind.fit(
        with_conflicting_columns(docs), with_conflicting_columns(labels), **fit_kwargs
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id", None),
        (20, generate_text(200_000, 0)),
        (21, "x" * 100_000),
    ]
    scored_df = model.score(
        with_conflicting_columns(documents(spark, rows + rows[::-1])).repartition(3)
    )
    assert_columns_preserved(scored_df, "score", "predicted")
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert (
        scores[::2] == scores[1::2]
        and len(scores) == 2 * len(rows)
        and scores[0][1] == scores[2][1]
    )
    assert all(0 <= score <= 1 for _, score in scores)

    untrained = kind.fit(documents(spark, []), labels)
    assert untrained.score(documents(spark, [])).collect() == []
    assert untrained.score(documents(spark, [(1, None)])).first().predicted == (
        kind is QualityModel
    )


@pytest.mark.parametrize(
    "query, label, rare, least_f1",
    [
        (queries.quality_scores, "quality", 0, 0.9),
        (queries.toxicity_scores, "toxic", 1, 0.7),
    ],
)
def test_held_out_f1_meets_minimum(
    spark, supplied_tables, query, label, rare, least_f1
):
    labels = queries.read_table(spark, supplied_tables, "labels")
    held_out_df = (
        query(spark, supplied_tables).filter("held_out").join(labels, "doc_id")
    )
    predicted, actual = (
        np.array(collect_sorted_rows(held_out_df, "predicted", label)) == rare
    ).T
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) >= least_f1


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_tables, tmp_path, query
):
    labels = pq.read_table(f"{small_tables}/labels.parquet").to_pylist()
    for row in labels:
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
            row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    docs = queries.read_table(spark, small_tables, "documents").withColumns(
        {"lang": F.lit("x"), "source": F.lit("y")}
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, small_tables)
    )
