"""A toxicity classifier: averaged subword embeddings followed by a linear softmax layer.

Each word is represented as a bag of character n-grams, so an unseen misspelling shares most of its vectors with
the original word (Bojanowski et al., "Enriching Word Vectors with Subword Information", 2017). Averaging over a
long text would dilute a toxic passage, so the model averages over sliding windows of words and max-pools the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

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
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    splitmix64,
    split_words,
)

BUCKETS = 2**20
DIMENSIONS = 8
NGRAM_SIZES = range(3, 7)
_BATCH_DOCUMENTS = 64
# Class priors (clean, toxic) used to initialize the bias.
_PRIOR = (0.9, 0.1)
_EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@dataclass(frozen=True)
class ToxicitySettings:
    """Classifier hyperparameters. Small samples get extra epochs so that training runs for about `min_steps` batches.

    A million buckets could overfit any sample, so each bucket's learning rate is proportional to the evidence that it
    separates the classes, and is zero if its log odds ratio is within `confidence` standard errors of zero.
    """

    window_words: int = 128
    epochs: int = 8
    min_steps: int = 400
    rate: float = 1.0
    damping: float = 1e-2
    confidence: float = 2.5
    seed: int = 0


@dataclass(frozen=True)
class _NgramBags:
    """Texts encoded as word ids, plus each distinct word's hashed n-grams. Consecutive repeats of a word count once."""

    words: np.ndarray
    n_words: np.ndarray
    grams: np.ndarray
    n_grams: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _NgramBags:
        raw_vocabulary, word_ids, n_words = split_words(texts)
        normalized = pc.ascii_trim(
            pc.utf8_lower(raw_vocabulary), _EDGE_PUNCTUATION
        ).dictionary_encode()
        delimited_words = pc.binary_join_element_wise(
            "<", normalized.dictionary, ">", ""
        )
        code_points = np.frombuffer(
            "".join(delimited_words.to_pylist()).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        char_word_ids = lengths_to_row_indices(
            np.asarray(pc.utf8_length(delimited_words))
        ).astype(np.int32)
        grams = [hash_strings(delimited_words)]
        gram_word_ids = [np.arange(len(delimited_words), dtype=np.int32)]
        hashes = splitmix64(code_points)
        for size in range(2, NGRAM_SIZES.stop):
            hashes = splitmix64(hashes[:-1] + code_points[size - 1 :])
            if size in NGRAM_SIZES:
                is_within_word = (
                    char_word_ids[: len(hashes)] == char_word_ids[size - 1 :]
                )
                grams.append(hashes[is_within_word])
                gram_word_ids.append(char_word_ids[size - 1 :][is_within_word])
        grams = (np.concatenate(grams) % BUCKETS).astype(np.int32)
        gram_word_ids = np.concatenate(gram_word_ids)
        word_ids = np.asarray(normalized.indices)[word_ids]
        is_run_start = (
            np.diff(lengths_to_row_indices(n_words) << 32 | word_ids, prepend=-1) != 0
        )
        sort_order = np.argsort(gram_word_ids, kind="stable")
        return cls(
            word_ids[is_run_start],
            reduce_rows(np.add, is_run_start, n_words),
            grams[sort_order],
            np.bincount(gram_word_ids),
        )

    def text_counts(self, text_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets that occur in the selected texts, and the document frequency of each."""
        word_mask = np.repeat(text_mask, self.n_words)
        text_word_pairs = _unique_values(
            lengths_to_row_indices(self.n_words)[word_mask] << 32
            | self.words[word_mask]
        )
        text_ids = text_word_pairs >> 32
        word_ids = text_word_pairs & 0xFFFFFFFF
        grams = self.grams[
            concat_ranges(
                lengths_to_offsets(self.n_grams)[word_ids], self.n_grams[word_ids]
            )
        ]
        text_bucket_pairs = _unique_values(
            np.repeat(text_ids, self.n_grams[word_ids]) * BUCKETS + grams
        )
        return np.unique(text_bucket_pairs % BUCKETS, return_counts=True)

    def only(self, bucket_mask: np.ndarray) -> _NgramBags:
        """Return the same texts with their n-grams filtered to the buckets in `bucket_mask`."""
        gram_mask = bucket_mask[self.grams]
        return _NgramBags(
            self.words,
            self.n_words,
            self.grams[gram_mask],
            reduce_rows(np.add, gram_mask, self.n_grams),
        )

    def windows(
        self, gram_margins: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's mean margin, start and stop, and the window count per text. Short texts are padded."""
        prefix_sums = np.cumsum(
            reduce_rows(np.add, gram_margins, self.n_grams)[self.words]
        )
        prefix_sums = np.insert(prefix_sums, 0, 0)
        text_offsets = lengths_to_offsets(self.n_words)[:-1]
        window_counts = np.maximum(self.n_words - width, 0) + 1
        starts = concat_ranges(text_offsets, window_counts)
        stops = starts + np.repeat(np.minimum(self.n_words, width), window_counts)
        return (
            (prefix_sums[stops] - prefix_sums[starts]) / width,
            starts,
            stops,
            window_counts,
        )


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _compute_log_odds_bounds(
    batches: list[tuple[_NgramBags, np.ndarray]], confidence: float
) -> np.ndarray:
    """Return each bucket's absolute log odds ratio minus `confidence` standard errors, clipped at 0."""
    doc_freqs = np.zeros((2, BUCKETS), np.float32)
    class_totals = np.zeros((2, 1), np.float32)
    for bags, labels in batches:
        for class_id in (0, 1):
            buckets, counts = bags.text_counts((labels >= 0.5) == class_id)
            doc_freqs[class_id, buckets] += counts
            class_totals[class_id] += ((labels >= 0.5) == class_id).sum()
    # Smooth with one pseudocount split in proportion to class size, so an unseen bucket has an odds ratio of 1.
    prior = (class_totals + 1) / (class_totals.sum() + 2)
    log_odds = np.log((doc_freqs + prior) / (class_totals - doc_freqs + prior))
    std_error = np.sqrt(
        (1 / (doc_freqs + prior) + 1 / (class_totals - doc_freqs + prior)).sum(axis=0)
    )
    return np.maximum(np.abs(log_odds[1] - log_odds[0]) - confidence * std_error, 0)


@dataclass(frozen=True)
class ToxicityModel:
    """One embedding per n-gram bucket, plus the softmax weights and bias for the clean and toxic classes."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    window_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        limits: SampleLimits = SampleLimits(),
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train on a bounded sample of the documents in `labels`, which has doc_id and the binary `label` column.

        If there are no labelled documents, every text scores 0.1.
        """

        def train_on_sample(sample: pa.Table) -> tuple[np.ndarray, ...]:
            model = cls.train(
                sample["text"].combine_chunks(), np.asarray(sample["label"]), settings
            )
            return model.embeddings, model.weights, model.bias

        return cls(
            *fit_parameters(
                sample_labelled_docs(docs, labels, label, limits), train_on_sample
            ),
            settings.window_words,
        )

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train the embeddings and the softmax jointly by minibatch gradient descent on the cross-entropy loss."""
        rng = np.random.default_rng(settings.seed)
        weights = rng.normal(0, DIMENSIONS**-0.5, (2, DIMENSIONS)).astype(np.float32)
        model = cls(
            np.zeros((BUCKETS, DIMENSIONS), np.float32),
            weights,
            np.log(_PRIOR),
            settings.window_words,
        )
        batch_slices = [
            slice(start, start + _BATCH_DOCUMENTS)
            for start in range(0, len(texts), _BATCH_DOCUMENTS)
        ]
        batches = [
            (_NgramBags.of(texts[batch_slice]), labels[batch_slice])
            for batch_slice in batch_slices
        ]
        log_odds_bounds = _compute_log_odds_bounds(batches, settings.confidence)
        batches = [(bags.only(log_odds_bounds > 0), labels) for bags, labels in batches]
        embedding_optimizer = Adagrad(
            model.embeddings, settings.rate * log_odds_bounds, settings.damping
        )
        weight_optimizer = Adagrad(model.weights, 0.2, 1.0)
        bias_optimizer = Adagrad(model.bias, 0.5, 1.0)
        for _ in range(
            max(settings.epochs, settings.min_steps // max(len(batches), 1))
        ):
            for batch_index in rng.permutation(len(batches)):
                buckets, bucket_grads, bias_grad = model._gradient(
                    *batches[batch_index]
                )
                weight_grad = bucket_grads @ model.embeddings[buckets]
                embedding_optimizer.step(
                    buckets, np.outer(bucket_grads, model._direction)
                )
                weight_optimizer.step(
                    slice(None), np.stack([-weight_grad, weight_grad])
                )
                bias_optimizer.step(slice(None), np.array([-bias_grad, bias_grad]))
        return model

    @property
    def _direction(self) -> np.ndarray:
        return self.weights[1] - self.weights[0]

    def _gradient(
        self, bags: _NgramBags, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the batch's buckets, the gradient for each bucket's margin, and the summed prediction error.

        Labels apply to whole texts, so each text's error is distributed over its windows with softmax weights.
        """
        buckets, inverse_indices = np.unique(bags.grams, return_inverse=True)
        gram_margins = (self.embeddings[buckets] @ self._direction)[inverse_indices]
        margins, starts, stops, window_counts = bags.windows(
            gram_margins, self.window_words
        )
        max_margins = reduce_rows(np.maximum, margins, window_counts)
        errors = sigmoid(max_margins + self.bias[1] - self.bias[0]) - labels
        window_grads = np.exp(margins - np.repeat(max_margins, window_counts))
        window_grads = (
            window_grads
            * np.repeat(
                errors / reduce_rows(np.add, window_grads, window_counts), window_counts
            )
            / self.window_words
        )
        n_boundaries = len(bags.words) + 1
        position_grads = np.cumsum(
            np.bincount(starts, window_grads, n_boundaries)
            - np.bincount(stops, window_grads, n_boundaries)
        )[:-1]
        word_grads = np.bincount(bags.words, position_grads, len(bags.n_grams))
        return (
            buckets,
            np.bincount(inverse_indices, np.repeat(word_grads, bags.n_grams)).astype(
                np.float32
            ),
            errors.sum(),
        )

    def scorer(self) -> ToxicityScorer:
        """Build a scorer by folding the softmax weights into the embeddings, which is exact since both are linear."""
        margins = np.rint(
            self.embeddings @ self._direction * ToxicityScorer.UNIT
        ).astype(np.int32)
        return ToxicityScorer(margins, self.bias[1] - self.bias[0], self.window_words)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, the probability of being toxic, and `predicted` (1 if score >= `threshold`) to `docs`.

        The score depends only on the full text, so identical texts get identical scores. Null, empty or blank texts
        are scored from the bias alone. Other columns pass through, and empty input produces empty output.
        """
        return with_scores(docs, self.scorer(), threshold)


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores texts from fixed-point log odds per bucket, so sums are exact and scores are independent of batching."""

    UNIT = 2**16

    margins: np.ndarray
    bias: float
    window_words: int

    def __call__(
        self, texts: pa.Array, _metadata: pa.Array | None = None
    ) -> np.ndarray:
        bags = _NgramBags.of(texts)
        margins, _, _, window_counts = bags.windows(
            self.margins[bags.grams].astype(np.int64), self.window_words
        )
        return sigmoid(
            reduce_rows(np.maximum, margins, window_counts) / self.UNIT + self.bias
        )
