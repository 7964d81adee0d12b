"""Shared utilities for the text classifiers: bounded training samples, an optimizer and DataFrame scoring."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.llm.support.arrays import iter_bounded_slices, byte_lengths
from genoloom.llm.support.frames import broadcast_with_code
from genoloom.plans.staging import create_local_dataframe

_SCORING_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled documents and total text bytes in a training sample."""

    rows: int = 10_000
    text_bytes: int = 24 * 2**20


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a row is in the evaluation fold, based on the CRC-32 of its doc_id. Null if doc_id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0


def metadata_values(metadata: Sequence[Column | str]) -> Column:
    """Combine the metadata columns or expressions into one array of strings."""
    columns = [F.col(value) if isinstance(value, str) else value for value in metadata]
    return F.array(*(column.cast("string") for column in columns)).cast("array<string>")


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    limits: SampleLimits,
    metadata: Sequence[Column | str] = (),
) -> DataFrame:
    """Sample whole labelled documents (text, metadata, label) in hash order until a limit is reached.

    Labels other than 0 and 1 are ignored, and multiple labels for a doc_id are averaged. Duplicate rows count once.
    Only ids and sizes are shuffled to select the sample, which is returned as a single partition in hash order.
    """
    label_value = F.col(label_column).cast("double")
    labels = (
        labels.filter(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_value).alias("label"))
    )
    rows = docs.select("doc_id", "text", metadata_values(metadata).alias("metadata"))
    rows = rows.withColumn("draw", F.xxhash64("doc_id", "text", "metadata"))
    sizes = rows.select(
        "doc_id", "draw", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    )
    sizes = sizes.filter(F.col("bytes") <= limits.text_bytes).distinct()
    selected = sizes.join(labels, "doc_id").orderBy("draw").limit(limits.rows).toArrow()
    selected = selected.filter(
        np.cumsum(np.asarray(selected["bytes"]), dtype=np.int64) <= limits.text_bytes
    )
    selected = create_local_dataframe(
        docs.sparkSession,
        selected.select(["draw", "label"]),
        "draw bigint, label double",
    )
    sample = rows.join(F.broadcast(selected), "draw").dropDuplicates(["draw"])
    return (
        sample.repartition(1)
        .sortWithinPartitions("draw")
        .select("text", "metadata", "label")
    )


def fit_parameters(
    sample: DataFrame, train_fn: Callable[[pa.Table], Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Run `train_fn` on the executor holding a `sample_labelled_docs` result and collect only the returned arrays."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            np.savez_compressed(
                buffer := io.BytesIO(), *train_fn(pa.Table.from_batches(batches))
            )
            yield pa.record_batch({"arrays": [buffer.getvalue()]})

    for row in sample.mapInArrow(train_partition, "arrays binary").collect():
        return list(np.load(io.BytesIO(row.arrays)).values())
    return list(train_fn(sample.limit(0).toArrow()))


def with_scores(
    docs: DataFrame,
    score_fn: Callable[[pa.Array, pa.Array], np.ndarray],
    threshold: float,
    metadata: Sequence[Column | str] = (),
) -> DataFrame:
    """Add a `score` column and a binary `predicted` column to `docs`.

    `score_fn` takes texts and their metadata. It is broadcast to the executors, so it should be of fixed size.
    """
    broadcast_fn = broadcast_with_code(docs.sparkSession, score_fn)

    def score_batch(texts: pa.Array, batch_metadata: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(byte_lengths(texts), _SCORING_BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        broadcast_fn.value(texts[rows], batch_metadata[rows])
                        for rows in slices
                    ),
                ]
            )
        )

    scored = docs.withColumn(
        "score", F.arrow_udf(score_batch, "double")("text", metadata_values(metadata))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))


class Adagrad:
    """Sparse Adagrad optimizer with an adaptive learning rate for each row of a parameter array.

    `initial_accumulator` is each row's starting sum of squared gradients. It keeps a feature that is seen once from
    being updated as much as one that many examples support.
    """

    def __init__(
        self,
        parameters: np.ndarray,
        learning_rate: float | np.ndarray,
        initial_accumulator: float,
    ):
        self._parameters = parameters.reshape(len(parameters), -1)
        self._rates = np.broadcast_to(learning_rate, len(parameters))
        self._squares = np.full(len(parameters), initial_accumulator, np.float32)

    def step(self, rows: np.ndarray | slice, gradient: np.ndarray) -> None:
        """Apply one gradient descent update to the given rows, which must be distinct."""
        gradient = gradient.reshape(len(gradient), self._parameters.shape[1])
        self._squares[rows] += (gradient**2).sum(axis=1)
        self._parameters[rows] -= (
            gradient * (self._rates[rows] / np.sqrt(self._squares[rows]))[:, None]
        )
