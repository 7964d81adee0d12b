"""Quality classifier using a factorization machine over hashed words, text statistics and metadata.

Each feature has a weight and a short vector of latent factors, and the interaction of two features is the inner
product of their vectors. The sum over all pairs is computed in linear time, as half the difference between the squared
sum and the sum of squares (Rendle, "Factorization Machines", 2010).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from genoloom.llm.filters.fitting import (
    Adagrad,
    SampleLimits,
    fit_parameters,
    sample_labelled_docs,
    sigmoid,
    with_scores,
)
from genoloom.llm.support.arrays import (
    hash_strings,
    lengths_to_row_indices,
    reduce_rows,
    splitmix64,
    split_words,
    text_bytes,
)

WORD_BUCKETS = 2**18
METADATA_BUCKETS = 2**12
FACTORS = 8
LEVELS = 12
_BATCH_DOCUMENTS = 64
# Byte classes whose ratios are used as features. Any other byte is treated as part of a lowercase or non-ASCII letter.
_BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
]
_N_STATISTICS = len(_BYTE_CLASSES) + 6
_N_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + _N_STATISTICS * (LEVELS + 1)


@dataclass(frozen=True)
class SparseFeatures:
    """Sparse feature matrix, stored as the concatenated entries of all rows and the number of entries per row."""

    indices: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, metadata: pa.Array) -> SparseFeatures:
        """Extract word frequencies, text statistics (both continuous and binned) and hashed metadata indicators."""
        vocabulary, word_ids, n_words = split_words(texts)
        word_hashes = hash_strings(pc.utf8_lower(vocabulary))[word_ids]
        row_indices = lengths_to_row_indices(n_words)
        flat_indices, counts = np.unique(
            row_indices * WORD_BUCKETS + (word_hashes % WORD_BUCKETS).astype(np.int64),
            return_counts=True,
        )
        word_rows, buckets = np.divmod(flat_indices, WORD_BUCKETS)
        n_distinct = np.bincount(word_rows, minlength=len(texts))
        inv_n_words = 1 / np.maximum(n_words, 1)
        word_lengths = np.asarray(pc.utf8_length(vocabulary))[word_ids]
        statistics = np.column_stack(
            [
                np.sqrt(_compute_byte_class_ratios(texts)),
                np.log1p(n_words) / 12,
                np.log1p(reduce_rows(np.add, word_lengths, n_words) * inv_n_words) / 4,
                reduce_rows(np.add, word_lengths <= 3, n_words) * inv_n_words,
                n_distinct * inv_n_words,
                np.sqrt(reduce_rows(np.maximum, counts - 1, n_distinct) * inv_n_words),
                np.sqrt(
                    _count_repeated_trigrams(word_hashes, row_indices, len(texts))
                    * inv_n_words
                ),
            ]
        ).clip(0, 1)

        stat_indices = (
            WORD_BUCKETS + METADATA_BUCKETS + np.arange(_N_STATISTICS) * (LEVELS + 1)
        )
        bin_indices = (
            stat_indices
            + 1
            + np.minimum(statistics * LEVELS, LEVELS - 1).astype(np.int64)
        )
        meta_hashes = hash_strings(metadata.flatten().fill_null("")).reshape(
            len(texts), -1
        )
        meta_hashes = (
            splitmix64(meta_hashes + np.arange(meta_hashes.shape[1], dtype=np.uint64))
            % METADATA_BUCKETS
            + WORD_BUCKETS
        )
        indices = np.hstack(
            [
                np.broadcast_to(stat_indices, bin_indices.shape),
                bin_indices,
                meta_hashes.astype(np.int64),
            ]
        )
        values = np.hstack(
            [statistics, np.ones_like(bin_indices), np.ones(meta_hashes.shape)]
        )
        insert_positions = np.repeat(np.cumsum(n_distinct), indices.shape[1])
        return cls(
            np.insert(buckets, insert_positions, indices.ravel()).astype(np.int32),
            np.insert(
                np.sqrt(counts * inv_n_words[word_rows]),
                insert_positions,
                values.ravel(),
            ).astype(np.float32),
            n_distinct + indices.shape[1],
        )


def _compute_byte_class_ratios(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = text_bytes(texts)
    class_ids = byte_to_class[data]
    counts = [
        np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id in range(len(_BYTE_CLASSES))
    ]
    return np.column_stack(counts) / np.maximum(np.diff(offsets), 1)[:, None]


def _count_repeated_trigrams(
    word_hashes: np.ndarray, row_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the word trigrams in each text that already occurred earlier in the same text."""
    trigram_hashes = (
        splitmix64(splitmix64(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:]
    )
    keys = np.sort(
        (row_indices[2:].astype(np.uint64) << 40 | trigram_hashes >> 24)[
            row_indices[2:] == row_indices[:-2]
        ]
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 40).astype(np.int64), minlength=n_texts
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """Factorization machine with a global bias, plus a weight and a latent factor vector per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def train(
        cls,
        batches: Sequence[tuple[SparseFeatures, np.ndarray]],
        n_features: int,
        epochs: int = 4,
        min_steps: int = 200,
        seed: int = 0,
    ) -> FactorizationMachine:
        """Minimize the logistic loss. With few batches, extra epochs are run to reach about `min_steps` updates."""
        rng = np.random.default_rng(seed)
        initial_factors = 0.01 * rng.standard_normal((n_features, FACTORS), np.float32)
        model = cls(np.zeros(1), np.zeros(n_features, np.float32), initial_factors)
        bias_optimizer = Adagrad(model.bias, 0.3, 1.0)
        weight_optimizer = Adagrad(model.weights, 0.3, 1.0)
        factor_optimizer = Adagrad(model.factors, 0.1, 1.0)
        for _ in range(max(epochs, min_steps // max(len(batches), 1))):
            for batch_index in rng.permutation(len(batches)):
                features, labels = batches[batch_index]
                logits, scaled_factors, factor_sums = model._forward(features)
                errors = sigmoid(logits) - labels
                weight_grads = (
                    np.repeat(errors, features.lengths) * features.values
                ).astype(np.float32)
                other_factor_sums = (
                    np.repeat(factor_sums, features.lengths, axis=0) - scaled_factors
                )
                order = np.argsort(features.indices)
                feature_ids, counts = np.unique(features.indices, return_counts=True)
                bias_optimizer.step(slice(None), errors.sum(keepdims=True))
                weight_optimizer.step(
                    feature_ids, reduce_rows(np.add, weight_grads[order], counts)
                )
                factor_optimizer.step(
                    feature_ids,
                    reduce_rows(
                        np.add,
                        (weight_grads[:, None] * other_factor_sums)[order],
                        counts,
                    ),
                )
        return model

    def margins(self, features: SparseFeatures) -> np.ndarray:
        """Return the log odds for each row."""
        return self._forward(features)[0]

    def _forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled_factors = (
            self.factors.take(features.indices, axis=0) * features.values[:, None]
        )
        factor_sums = reduce_rows(np.add, scaled_factors, features.lengths)
        unary_terms = (
            self.weights[features.indices] * features.values
            - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
        )
        return (
            self.bias
            + reduce_rows(np.add, unary_terms, features.lengths)
            + (factor_sums**2).sum(axis=1) / 2,
            scaled_factors,
            factor_sums,
        )

    def __call__(self, texts: pa.Array, metadata: pa.Array) -> np.ndarray:
        return sigmoid(self.margins(SparseFeatures.of(texts, metadata)))


@dataclass(frozen=True)
class QualityModel:
    """A trained factorization machine and the columns or expressions it uses as categorical metadata."""

    machine: FactorizationMachine
    metadata: Sequence[Column | str] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        metadata: Sequence[Column | str] = (),
        limits: SampleLimits = SampleLimits(),
    ) -> QualityModel:
        """Train on a bounded sample of the documents in `labels`, which holds doc_id and the binary `label` column.

        If there are no labelled documents, every text scores about 0.5.
        """

        def train(sample: pa.Table) -> tuple[np.ndarray, ...]:
            record_batches = [
                batch
                for batch in sample.combine_chunks().to_batches(_BATCH_DOCUMENTS)
                if len(batch)
            ]
            batches = [
                (
                    SparseFeatures.of(batch["text"], batch["metadata"]),
                    np.asarray(batch["label"]),
                )
                for batch in record_batches
            ]
            model = FactorizationMachine.train(batches, _N_FEATURES)
            return model.bias, model.weights, model.factors

        parameters = fit_parameters(
            sample_labelled_docs(docs, labels, label, limits, metadata), train
        )
        return cls(FactorizationMachine(*parameters), metadata)

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add `score`, the probability of good quality, and `predicted`, which is 1 when `score >= threshold`.

        All rows are returned, and texts are never truncated. Identical texts with identical metadata get the same
        score. Null text and null metadata values are treated as empty strings. Other columns pass through, and empty
        input produces empty output.
        """
        return with_scores(docs, self.machine, threshold, self.metadata)
