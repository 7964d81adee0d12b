"""Secret scanning: broad patterns find candidate credentials, and a random forest filters out false positives."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from genoloom.llm.filters.secret_features import (
    COMMON_WORDS,
    CONTEXT_CHARACTERS,
    PREFILTER_PATTERNS,
    PREFILTER_SUBSTRINGS,
    find_candidate_spans,
    extract_candidate_features,
)
from genoloom.plans.staging import materialize

MAX_DICTIONARY_WORDS = 1_000_000
_CANDIDATE_SCHEMA = "doc_id bigint, path string, start int, end int, rule string, candidate string, before string, after string"
_FEATURE_INPUT_COLUMNS = ("candidate", "before", "after", "path")


def find_candidates(docs: DataFrame, path: Column | str | None = None) -> DataFrame:
    """Return every candidate secret in `docs`, for manual labelling or scoring.

    The output columns are doc_id, path, the character offsets `start` and `end` (zero-based, end exclusive), the
    matching rule, the candidate, and the context `before` and `after` it. `path` gives each document's source path.
    A prefilter runs in the JVM, so texts that fail it are never sent to Python workers.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CANDIDATE_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for doc_id, doc_path, text in zip(*batch.columns)
                for row in _iter_candidate_rows(doc_id, doc_path, text.as_py())
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    path_col = F.col(path) if isinstance(path, str) else F.lit(path)
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), path_col.cast("string").alias("path"), "text"
    )
    prefilters = [
        *map(F.col("text").contains, PREFILTER_SUBSTRINGS),
        *map(F.col("text").rlike, PREFILTER_PATTERNS),
    ]
    return texts_df.where(reduce(or_, prefilters)).mapInArrow(
        scan_batches, _CANDIDATE_SCHEMA
    )


def _iter_candidate_rows(
    doc_id: pa.Scalar, path: pa.Scalar, text: str
) -> Iterator[tuple]:
    for start, end, rule in find_candidate_spans(text):
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        yield doc_id.as_py(), path.as_py(), start, end, rule, text[
            start:end
        ], before, after


def _build_feature_column(dictionary: frozenset[str]) -> Column:
    def extract_batch_features(candidates: pa.Array) -> pa.Array:
        return pa.array(
            (
                extract_candidate_features(*row, dictionary)
                for row in candidates.to_pylist()
            ),
            pa.list_(pa.float64()),
        )

    feature_inputs = F.array(
        *(F.coalesce(name, F.lit("")) for name in _FEATURE_INPUT_COLUMNS)
    )
    return array_to_vector(
        F.arrow_udf(extract_batch_features, "array<double>")(feature_inputs)
    ).alias("features")


@dataclass(frozen=True)
class SecretScanner:
    """Scores candidate secrets with a random forest. `forest` is None if there was no training data."""

    forest: RandomForestClassificationModel | None
    dictionary: frozenset[str] = COMMON_WORDS

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: frozenset[str] = COMMON_WORDS,
        *,
        max_findings: int = 20_000,
        trees: int = 40,
        depth: int = 12,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on labelled findings with the columns candidate, before, after, path and the boolean `is_secret`.

        At most `max_findings` distinct rows are sampled by hash. Unlabelled rows are dropped, and other nulls are
        treated as empty strings. If no rows remain, the scanner gives every candidate a score of 1.
        """
        if len(dictionary) > MAX_DICTIONARY_WORDS:
            raise ValueError(
                f"A dictionary of more than {MAX_DICTIONARY_WORDS:,} words is too large to broadcast."
            )
        labelled_df = findings.select(
            *_FEATURE_INPUT_COLUMNS, F.col("is_secret").cast("double").alias("label")
        ).dropna(subset="label")
        sample_df = (
            labelled_df.distinct()
            .orderBy(F.xxhash64(*labelled_df.columns))
            .limit(max_findings)
        )
        sample_df = materialize(
            sample_df.select(_build_feature_column(dictionary), "label")
        )
        if sample_df.isEmpty():
            return cls(None, dictionary)
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
        )
        return cls(classifier.setMaxMemoryInMB(64).fit(sample_df), dictionary)

    def rate(self, findings: DataFrame) -> DataFrame:
        """Add a `score` column with the predicted probability that each candidate is a real secret."""
        if self.forest is None:
            return findings.withColumn("score", F.lit(1.0))
        features_df = findings.drop("score").select(
            F.struct("*").alias("row"), _build_feature_column(self.dictionary)
        )
        return self.forest.transform(features_df).select(
            "row.*", (1 - vector_to_array("probability")[0]).alias("score")
        )

    def scan(
        self, docs: DataFrame, path: Column | str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Return one row per candidate: doc_id, start, end, rule, score, and `is_secret` (score >= `threshold`).

        The result contains no document text, so it is safe to share; the offsets identify the spans to redact.
        Texts are scanned in full regardless of length. Null texts, empty texts and empty input produce no rows.
        A null doc_id is preserved, a null path is treated as empty, duplicate rows produce duplicate findings, and
        other columns are ignored.
        """
        scored_df = self.rate(find_candidates(docs, path))
        return scored_df.select(
            "doc_id",
            "start",
            "end",
            "rule",
            "score",
            (F.col("score") >= threshold).alias("is_secret"),
        )
