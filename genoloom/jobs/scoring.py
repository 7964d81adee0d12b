"""Job that scores uploaded call files with a saved model, producing a prediction or rejection reason for each."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.datasets import SavedModel
from genoloom.operators import results
from genoloom.operators.matching import SiteMatcher
from genoloom.operators.scoring import (
    MIN_CALLS,
    Classifier,
    GenotypeEncoding,
    filter_accepted,
    gate,
)
from genoloom.plans.staging import run_concurrently
from genoloom.sources.call_files import read_call_folder
from genoloom.sources.payload_json import write_payloads
from genoloom.sources.populations import DISPLAY_NAMES
from genoloom.sources.tables import Tables

log = logging.getLogger(__name__)

SCORING_OUTPUTS = ("outcomes.parquet", "payloads.json")


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for the minimum number of calls per upload and for encoding calls as model features.

    Training imputes a missing dosage with the variant's mode, but scoring imputes 0 by default. `fill_with_modes`
    uses the fill values saved with the model instead. For `name_by_substring`, see `SiteMatcher`.
    """

    min_calls: int = MIN_CALLS
    coding: GenotypeEncoding = GenotypeEncoding.STRICT
    fill_with_modes: bool = False
    name_by_substring: bool = False


@dataclass(frozen=True)
class Scorer:
    """A loaded model and the display names of its classes, reusable across batches of uploads."""

    matcher: SiteMatcher
    classifier: Classifier
    names: dict[str, str]
    settings: ScoringSettings

    @classmethod
    def load(
        cls,
        model: SavedModel,
        populations: DataFrame | None = None,
        settings: ScoringSettings = ScoringSettings(),
    ) -> Scorer:
        """Load `model`. Without `populations`, use the built-in display names, falling back to the class codes."""
        spark = model.variants.sparkSession
        matcher, classifier, display_names = run_concurrently(
            spark,
            lambda: SiteMatcher(model.variants),
            lambda: Classifier.load(model),
            lambda: (
                DISPLAY_NAMES
                if populations is None
                else results.collect_display_names(populations)
            ),
        )
        return cls(
            matcher,
            classifier,
            {pop: display_names.get(pop, pop) for pop in classifier.forest.classes},
            settings,
        )

    def gate(self, uploads: DataFrame, lines: DataFrame) -> DataFrame:
        """Match the lines to the model's variants and mark each upload as accepted or rejected."""
        calls = self.matcher.calls(lines)
        if self.settings.name_by_substring:
            calls = self.matcher.named_by_substring(calls).withColumn(
                "snp_idx", F.col("named_idx")
            )
        return gate(uploads, calls, self.settings.min_calls)

    def _values(self) -> Column:
        if not self.settings.fill_with_modes:
            return self.classifier.values(self.settings.coding)
        modes = self.classifier.variants.table["mode_dosage"]
        if modes.null_count:
            raise ValueError("This model was saved without fill values.")
        return self.classifier.values(self.settings.coding, modes.to_numpy())

    def classify(self, validated_df: DataFrame) -> DataFrame:
        """Add class probabilities to the uploads validated by `gate`."""
        return self.classifier.classify_uploads(validated_df, self._values())

    def scored(self, uploads: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the accepted uploads with their class probabilities."""
        return self.classify(filter_accepted(self.gate(uploads, lines)))

    def outcomes(self, uploads: DataFrame, lines: DataFrame) -> DataFrame:
        """Return every upload with its dominant population, or with its rejection reason and the related count."""
        return results.outcomes(
            self.classify(self.gate(uploads, lines)),
            self.names,
            len(self.classifier.variants),
        )

    def compare(
        self,
        uploads: DataFrame,
        lines: DataFrame,
        encoding: GenotypeEncoding,
        fill_values: np.ndarray | None = None,
    ) -> DataFrame:
        """Compare the accepted uploads' scores under the configured encoding and an alternative `encoding`."""
        accepted_df = filter_accepted(self.gate(uploads, lines))
        return self.classifier.compare(
            accepted_df, self._values(), self.classifier.values(encoding, fill_values)
        )


class LatestScorer:
    """Scorer that hot-reloads the active model in `folder`, so a service needs no restart after retraining.

    The model is resolved once per batch and used for that entire batch. It stays cached until the active model changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        populations: DataFrame | None = None,
        settings: ScoringSettings = ScoringSettings(),
    ):
        @lru_cache(maxsize=1)
        def load_scorer(model_folder: str) -> Scorer:
            log.info("Scoring with the model in %s.", model_folder)
            return Scorer.load(Tables(spark, model_folder).model, populations, settings)

        self._spark = spark
        self._folder = folder
        self._load = load_scorer
        # Fail fast if the folder has no model, rather than when the first file arrives.
        self.current()

    def current(self) -> Scorer:
        """Return the scorer for the active model."""
        return self._load(Tables(self._spark, self._folder).model_folder)

    def outcomes(self, uploads: DataFrame, lines: DataFrame) -> DataFrame:
        """Run `Scorer.outcomes` with the active model."""
        return self.current().outcomes(uploads, lines)


def score(
    uploads: DataFrame, lines: DataFrame, scorer: Scorer, folder: str
) -> DataFrame:
    """Score all uploads, write them to the `outcomes` table in `folder`, and return the written rows.

    The table is partitioned by status, which separates scored uploads from each type of rejection.
    """
    return Tables(uploads.sparkSession, folder).write(
        "outcomes", scorer.outcomes(uploads, lines), "status"
    )


def score_files(
    spark: SparkSession,
    call_folder: str,
    model_folder: str,
    output_folder: str,
    populations: DataFrame | None = None,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """`score` every file below `call_folder`, and write the scored ones' documents to payloads.json."""
    scorer = Scorer.load(Tables(spark, model_folder).model, populations, settings)
    outcomes = score(*read_call_folder(spark, call_folder), scorer, output_folder)
    payloads = results.build_payloads(
        outcomes.filter(F.col("status") == "scored"), scorer.names
    )
    write_payloads(payloads, f"{output_folder}/payloads.json")
    log.info(
        "Uploads by status: %s.",
        dict(sorted(outcomes.groupBy("status").count().collect())),
    )
    return outcomes
