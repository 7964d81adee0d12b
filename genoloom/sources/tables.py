"""A folder of Parquet tables: the cohort, the uploads and the saved model.

A model's tables must stay consistent, so each training run publishes them to one `model-VERSION-ID` subfolder with a
single rename. The highest version is the active model. Earlier versions are immutable, so scoring jobs that use them
can finish. If there is no versioned subfolder, the model tables are stored alongside the other tables.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from genoloom.datasets import SCHEMAS, GenotypeMatrix, SavedModel
from genoloom.plans.shaping import repartition_if_needed
from genoloom.plans.staging import run_concurrently
from genoloom.sources.storage import (
    UNLIMITED_FILE_AGE_OPTIONS,
    glob_paths,
    literal_path,
    publishing,
    require_paths_absent,
    store,
)

MODEL_TABLES = (
    "model_variants",
    "model_columns",
    "model_nodes",
    "predictions",
    "test_report",
)
_MODEL_FOLDER_PATTERN = re.compile(r"/model-(\d{6})-[0-9a-f]{8}$")


@dataclass(frozen=True)
class Tables:
    """The `NAME.parquet` tables in `folder`, each a file or a folder of part files with a declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.model_folder if name in MODEL_TABLES else self.folder}/{name}.parquet"

    @cached_property
    def model_folder(self) -> str:
        """The active model's folder, cached so that all model tables come from the same run."""
        return max(
            filter(
                _MODEL_FOLDER_PATTERN.search,
                glob_paths(self.spark, f"{self.folder}/model-{{}}"),
            ),
            default=self.folder,
        )

    def next_model_folder(self, replace: bool = False) -> str:
        """Return the path for the next model version. Fails if a model already exists, unless `replace` is set."""
        if not replace:
            require_paths_absent(self.spark, *map(self.path, MODEL_TABLES))
        version = (
            int(_MODEL_FOLDER_PATTERN.search(self.model_folder)[1])
            if self.model_folder != self.folder
            else 0
        )
        return f"{self.folder}/model-{version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def install_model(self, model: SavedModel, replace: bool = False) -> None:
        """Publish a copy of `model` as this folder's active model."""
        with publishing(self.spark, self.next_model_folder(replace)) as staging_path:
            tables = zip(MODEL_TABLES, (model.variants, model.columns, model.nodes))
            run_concurrently(
                self.spark,
                *(
                    partial(Tables(self.spark, staging_path).write, *table)
                    for table in tables
                ),
            )

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            literal_path(self.path(name))
        )

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write `df` as a new table in the folder and read it back."""
        return store(df, self.path(name), *partition_by)

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            maxFilesPerTrigger=files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
        )
        # A file stream requires a folder or a glob. Using a glob also supports single-file tables.
        return reader.parquet(literal_path(f"{self.folder}/{name}") + "[.]parquet")

    @cached_property
    def matrix(self) -> GenotypeMatrix:
        """The cohort's genotypes."""
        return GenotypeMatrix(self.read("matrix_columns"), self.read("matrix_rows"))

    @cached_property
    def model(self) -> SavedModel:
        """The saved classifier."""
        return SavedModel(
            self.read("model_variants"),
            self.read("model_columns"),
            self.read("model_nodes"),
        )

    @property
    def vcf_lines(self) -> DataFrame:
        """The lines of all uploaded call files, repartitioned if needed so that parsing uses every core."""
        return repartition_if_needed(self.read("vcf_lines"), "upload_id", "line_no")
