"""Align calls to a model's variant list and project dosage vectors to features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.functions import vectors
from genoloom.functions.variant_ids import clean_id
from genoloom.operators.chunks import (
    TiledMatrix,
    count_blocks,
    build_affine_transform,
    concat_chunk_scores,
)
from genoloom.operators.reshaping import MAX_COLUMNS
from genoloom.plans.joins import get_broadcast_limit
from genoloom.plans.shaping import nested_literal
from genoloom.plans.staging import collect_bounded, materialize, broadcast_bounded

# Formatted with the 1-based component number and its chunk_no. 'Chr' means chunk here, not chromosome.
FEATURE_NAME_FORMAT = "PC%d_Chr%d"
_TRANSFORM_COLUMNS = ["mean_dosage", "std_dosage", "loadings"]


def feature_names(n_components: Mapping[int, int]) -> list[str]:
    """Return all feature names in order, given the number of components per chunk_no."""
    return [
        FEATURE_NAME_FORMAT % (idx + 1, chunk_no)
        for chunk_no, count in n_components.items()
        for idx in range(count)
    ]


def match_matrix_columns(variants: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the first matching matrix column for each clean_id in the model's `variants`."""
    clean_id_col = clean_id("snp_id").alias("clean_id")
    matched_df = columns.select("*", clean_id_col).join(
        variants.select(clean_id_col), "clean_id", "left_semi"
    )
    first_matches = matched_df.groupBy("clean_id").agg(
        F.min(F.struct("chrom", "col_no", "snp_id")).alias("column")
    )
    return first_matches.select("column.*", "clean_id")


@dataclass(frozen=True)
class VariantList:
    """A model's variants as a DataFrame (`stored`) and an ordered Arrow `table` of snp_idx, clean_id and chunk_no.

    The list has the length of one sample's vector, regardless of the number of samples or uploads. The loadings are
    many times larger. If they fit within the broadcast limit, they are included in `table` and vectors are projected
    without a shuffle. Otherwise they stay distributed, and each chunk's loadings are joined to that chunk's cells.
    """

    stored: DataFrame
    table: pa.Table

    @classmethod
    def load(cls, variants: DataFrame) -> VariantList:
        """Collect a saved model's variants, omitting the transform columns if they exceed the broadcast limit."""
        prepared_df = variants.withColumns(
            {"clean_id": clean_id("snp_id"), "n_components": F.size("loadings")}
        )
        n_bytes = prepared_df.agg(
            F.zeroifnull(F.sum(8 * (F.col("n_components") + 2)))
        ).first()[0]
        excluded_cols = (
            _TRANSFORM_COLUMNS
            if n_bytes > get_broadcast_limit(variants.sparkSession)
            else []
        )
        table = collect_bounded(
            prepared_df.drop("snp_id", *excluded_cols), MAX_COLUMNS, "model variants"
        )
        return cls(variants, table.sort_by("snp_idx").combine_chunks())

    def __len__(self) -> int:
        return self.table.num_rows

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to read the model."""
        return self.stored.sparkSession

    @cached_property
    def _chunks(self) -> dict[int, np.ndarray]:
        """The variant indices of each chunk, keyed by chunk_no in ascending order."""
        order = self.table["chunk_no"].to_numpy().argsort(kind="stable")
        chunk_nos, starts = np.unique(
            self.table["chunk_no"].to_numpy()[order], return_index=True
        )
        return dict(zip(chunk_nos.tolist(), np.split(order, starts[1:])))

    @property
    def feature_names(self) -> list[str]:
        """The names of all features defined by the list, ordered by chunk and component."""
        counts = self.table["n_components"].to_numpy()
        return feature_names(
            {chunk_no: counts[indices[0]] for chunk_no, indices in self._chunks.items()}
        )

    def places_in(self, clean_ids: pa.ChunkedArray) -> np.ndarray:
        """Return the first index of each variant's clean id in `clean_ids`, or -1 if it is absent."""
        return pc.index_in(self.table["clean_id"], clean_ids).fill_null(-1).to_numpy()

    def fills_from(self, modes: pa.Table) -> np.ndarray:
        """Return each variant's mode_dosage from the first row of `modes` with its clean_id, defaulting to 0."""
        indices = pc.index_in(self.table["clean_id"], modes["clean_id"])
        return modes["mode_dosage"].take(indices).fill_null(0).to_numpy()

    def align(self, calls: Column | str) -> Column:
        """Convert an array of (snp_idx, code) calls to a packed vector with one cell per variant.

        Variants with the same clean id share a call. Cells with no call or a null code are marked as missing.
        """
        layout = self.table["snp_idx"].to_numpy(), self.places_in(
            self.table["clean_id"]
        )
        broadcast_layout = broadcast_bounded(self.spark, layout, "variant places")

        def scatter_calls(call_lists: pa.Array) -> pa.Array:
            snp_idx, source_indices = broadcast_layout.value
            called_idx, codes = call_lists.flatten().flatten()
            row_idx = np.repeat(
                np.arange(len(call_lists)), call_lists.value_lengths().to_numpy()
            )
            cells = np.full((len(call_lists), len(snp_idx)), vectors.MISSING, np.int8)
            cells[row_idx, snp_idx.searchsorted(called_idx.to_numpy())] = (
                codes.fill_null(vectors.MISSING).to_numpy()
            )
            return vectors.from_matrix(cells.take(source_indices, axis=1))

        return vectors.map_batches(scatter_calls, calls, "binary")

    def project(
        self,
        df: DataFrame,
        key: str,
        vector: Column | str,
        names: Sequence[str] | None = None,
        cell_indices: np.ndarray | None = None,
    ) -> DataFrame:
        """Standardize and project a packed vector, adding the features in `names` (default: all) as `features`.

        `key` must uniquely identify the rows. `cell_indices` gives each variant's index in the vector if the vector is
        not in list order. Missing cells and variants absent from the vector are treated as dosage 0. An unknown feature
        name yields 0, and a null vector yields null.
        """
        cell_indices = np.arange(len(self)) if cell_indices is None else cell_indices
        index_by_name = {name: idx for idx, name in enumerate(self.feature_names)}
        feature_indices = [
            index_by_name.get(name, len(index_by_name))
            for name in (index_by_name if names is None else names)
        ]
        if "loadings" in self.table.column_names:
            return df.withColumn(
                "features",
                self._project_in_place(vector, cell_indices, feature_indices),
            )
        return self._project_by_chunk(df, key, vector, cell_indices, feature_indices)

    def _project_in_place(
        self, vector: Column | str, cell_indices: np.ndarray, feature_indices: list[int]
    ) -> Column:
        transforms = []
        for variant_indices in self._chunks.values():
            weights, offset = build_affine_transform(
                *self.table.select(_TRANSFORM_COLUMNS).take(variant_indices).columns
            )
            is_present = cell_indices[variant_indices] >= 0
            transforms.append(
                (cell_indices[variant_indices][is_present], weights[is_present], offset)
            )
        broadcast_transforms = broadcast_bounded(self.spark, transforms, "loadings")

        def project_batch(packed: pa.Array) -> pa.Array:
            cells = vectors.to_matrix(packed)
            result = np.empty((len(cells), len(feature_indices)))
            for rows in vectors.iter_row_blocks(*cells.shape):
                block = vectors.fill_missing_cells(cells[rows], 0)
                scores = [
                    block.take(indices, axis=1) @ weights - offset
                    for indices, weights, offset in broadcast_transforms.value
                ]
                result[rows] = np.hstack([*scores, np.zeros((len(block), 1))])[
                    :, feature_indices
                ]
            return vectors.matrix_to_lists(result)

        return vectors.map_batches(project_batch, vector, "array<double>")

    def _project_by_chunk(
        self,
        df: DataFrame,
        key: str,
        vector: Column | str,
        cell_indices: np.ndarray,
        feature_indices: list[int],
    ) -> DataFrame:
        broadcast_indices = broadcast_bounded(
            self.spark,
            cell_indices[np.concatenate(list(self._chunks.values()))],
            "variant places",
        )

        def reorder_by_chunk(packed: pa.Array) -> pa.Array:
            cells = np.pad(
                vectors.to_matrix(packed, broadcast_indices.value.max() + 1),
                [(0, 0), (0, 1)],
            )
            return vectors.from_matrix(cells.take(broadcast_indices.value, axis=1))

        df = materialize(
            df.withColumn(
                "_cells", vectors.map_batches(reorder_by_chunk, vector, "binary")
            )
        )
        rows = df.filter(F.col("_cells").isNotNull())
        widths = list(map(len, self._chunks.values()))
        spans = nested_literal(
            list(zip(accumulate(widths, initial=1), widths)), "array<array<int>>"
        )
        segments = F.posexplode(
            F.transform(spans, lambda span: F.substring("_cells", span[0], span[1]))
        )
        segments = rows.select(
            key, segments.alias("chunk", "dosages"), F.lit(0).alias("start")
        )

        chunk_variants = F.sort_array(
            F.collect_list(F.struct("snp_idx", *_TRANSFORM_COLUMNS))
        ).alias("members")
        chunk_params = (
            self.stored.groupBy("chunk_no")
            .agg(chunk_variants)
            .select(
                (
                    F.array_position(
                        nested_literal(list(self._chunks), "array<int>"),
                        F.col("chunk_no"),
                    )
                    - 1
                ).cast("int"),
                F.array_repeat(F.lit(0), F.size("members")),
                *(F.col("members")[name] for name in _TRANSFORM_COLUMNS),
            )
        )
        tiles = TiledMatrix(segments, key, len(widths), count_blocks(rows.count()))
        scores_df = concat_chunk_scores(
            tiles.project(
                chunk_params.toDF("chunk", "fills", "means", "stds", "loadings")
            ),
            key,
        )
        selected_features = F.transform(
            nested_literal(feature_indices, "array<int>"),
            lambda idx: F.coalesce(F.get("features", idx), F.lit(0.0)),
        )
        return df.drop("_cells").join(
            scores_df.withColumn("features", selected_features), key, "left"
        )
