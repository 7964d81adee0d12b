"""Dense NumPy reference implementations used to verify the distributed training steps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class ReferenceCohort:
    """Dosage matrix of the labelled samples, with NaN for missing values."""

    sample_ids: list[str]
    pops: np.ndarray
    clean_ids: np.ndarray
    cells: np.ndarray

    @classmethod
    def read(cls, data_dir: str) -> ReferenceCohort:
        columns = pd.read_parquet(f"{data_dir}/matrix_columns.parquet").sort_values(
            ["chrom", "col_no"]
        )
        rows = pd.read_parquet(f"{data_dir}/matrix_rows.parquet")
        panel = pd.read_parquet(f"{data_dir}/sample_panel.parquet").dropna(subset="pop")
        labels = dict(zip(panel.sample_id, panel["pop"]))
        sample_ids = sorted(set(rows.sample_id) & set(labels))
        dosages = np.full((len(sample_ids), len(columns)), np.nan)
        for row in rows[rows.sample_id.isin(sample_ids)].itertuples():
            start = columns.chrom.searchsorted(row.chrom)
            dosages[
                sample_ids.index(row.sample_id), start : start + len(row.dosages)
            ] = row.dosages
        pops = np.array([labels[sample_id] for sample_id in sample_ids])
        return cls(
            sample_ids, pops, columns.snp_id.str.strip("'\" ").to_numpy(), dosages
        )

    def filled(self, fit_rows=slice(None)) -> ReferenceCohort:
        """Impute missing values with the column mode over `fit_rows`, dropping columns with no values in those rows."""
        counts = np.stack(
            [(self.cells[fit_rows] == dosage).sum(axis=0) for dosage in range(3)]
        )
        has_values = counts.any(axis=0)
        imputed = np.where(np.isnan(self.cells), counts.argmax(axis=0), self.cells)
        return ReferenceCohort(
            self.sample_ids,
            self.pops,
            self.clean_ids[has_values],
            imputed[:, has_values],
        )

    def selected(self, k: int = 5000, fit_rows=slice(None)) -> ReferenceCohort:
        """Select the `k` columns with the highest chi-square scores over `fit_rows`."""
        one_hot = (
            self.pops[fit_rows] == np.unique(self.pops[fit_rows])[:, None]
        ).astype(float)
        observed = one_hot @ self.cells[fit_rows]
        expected = np.outer(one_hot.mean(axis=1), observed.sum(axis=0))
        with np.errstate(invalid="ignore"):
            scores = np.nan_to_num(
                ((observed - expected) ** 2 / expected).sum(axis=0), nan=-1
            ).round(6)
        top_indices = np.sort(scores.argsort(kind="stable")[-k:])
        return ReferenceCohort(
            self.sample_ids,
            self.pops,
            self.clean_ids[top_indices],
            self.cells[:, top_indices],
        )

    def standardized(self, fit_rows=slice(None)) -> np.ndarray:
        """Standardize all rows using the mean and standard deviation of `fit_rows`."""
        std = self.cells[fit_rows].std(axis=0)
        return (self.cells - self.cells[fit_rows].mean(axis=0)) / np.where(
            std > 1e-12, std, 1
        )


def covariance_eigenvalues(z: np.ndarray) -> np.ndarray:
    """Return the covariance eigenvalues of the centred matrix `z` in descending order."""
    return np.linalg.eigvalsh(z @ z.T)[::-1] / (len(z) - 1)
