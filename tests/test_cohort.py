"""Tests for labels, the train/test split, genotype counts and components on synthetic rows."""

from collections import Counter

import numpy as np
import pytest
from genoloom.operators import cohort, counting
from genoloom.queries.cohort import chi2_scores, impute_matrix, scaler_fit
from tests import awkward
from tests.support import make_dataframe, collect_sorted_rows, settings, write_tables

LABEL_SCHEMA = "sample_id string, pop string"


@pytest.mark.parametrize(
    ("sizes", "places"),
    [
        ({"A": 8, "B": 4}, {"A": 2, "B": 1}),
        (
            {"B": 1, "a": 1, "A": 1, "C": 1, "D": 1},
            {"A": 1, "B": 1, "C": 0, "D": 0, "a": 0},
        ),
        ({"A": 5, "B": 3, "C": 2}, {"A": 1, "B": 1, "C": 1}),
        ({"A": 10**10, "B": 1}, {"A": 25 * 10**8 + 1, "B": 0}),
        ({}, {}),
    ],
)
def test_allocates_test_counts_by_largest_remainder(sizes, places):
    assert cohort.allocate_test_counts(sizes) == places


def test_stratified_split_matches_allocation_regardless_of_row_order(spark):
    sizes = {"hot": 9000, "mid": 700, "few": 3, "one": 1}
    rows = [(f"{pop}{i:05d}", pop) for pop, size in sizes.items() for i in range(size)]
    split = cohort.stratified_split(make_dataframe(spark, LABEL_SCHEMA, rows))
    split_rows = collect_sorted_rows(split.samples)
    test_counts = cohort.allocate_test_counts(sizes)
    assert split.sizes == sizes
    assert Counter(
        pop for _, pop, subset, _ in split_rows if subset == "test"
    ) == Counter(test_counts)
    assert {pop: n_test for _, pop, _, n_test in split_rows} == test_counts
    assert (
        Counter(pop for _, pop, subset, _ in split_rows if subset == "train")
        == split.train_sizes
    )

    test_indices = [
        int(sample_id[3:])
        for sample_id, pop, subset, _ in split_rows
        if (pop, subset) == ("hot", "test")
    ]
    assert np.mean(test_indices) == pytest.approx(4500, rel=0.05)
    assert (
        collect_sorted_rows(
            cohort.stratified_split(
                make_dataframe(spark, LABEL_SCHEMA, rows[::-1]).repartition(3)
            ).samples
        )
        == split_rows
    )
    assert (
        collect_sorted_rows(
            cohort.stratified_split(
                make_dataframe(spark, LABEL_SCHEMA, rows), seed=1
            ).samples
        )
        != split_rows
    )


def test_conflicting_sample_labels_raise(spark):
    with pytest.raises(Exception, match="Sample s1 has two different labels"):
        cohort.get_non_null_labels(
            make_dataframe(spark, LABEL_SCHEMA, [("s1", "A"), ("s1", "B")])
        ).count()


def test_genotype_counts_are_correct_with_small_batches_and_early_flushes(
    spark, monkeypatch
):
    monkeypatch.setattr(counting, "MAX_OPEN_COUNTERS", 5000)
    rng = np.random.default_rng(3)
    rows = [
        (
            f"s{i}",
            chrom,
            [(0, 1, 2, None)[code] for code in rng.integers(4, size=rng.integers(300))],
        )
        for i in range(60)
        for chrom in (2, 1)
    ]
    pops = {f"s{i}": "AAB"[i % 3] for i in range(55)}
    cells = [
        (chrom, *cell, pops[sample_id])
        for sample_id, chrom, dosages in rows
        if sample_id in pops
        for cell in enumerate(dosages)
    ]
    cell_counts = Counter(cell for cell in cells if cell[2] is not None)
    expected = {
        (
            chrom,
            col_no,
            pop,
            *(cell_counts[chrom, col_no, dosage, pop] for dosage in range(3)),
        )
        for chrom, col_no, _, pop in cell_counts
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        labels = make_dataframe(spark, LABEL_SCHEMA, list(pops.items()))
        matrix_rows = make_dataframe(spark, "matrix_rows", rows).coalesce(2)
        counts = counting.count_genotypes_by_population(matrix_rows, labels)
        by_pop = counts.selectExpr("chrom", "col_no", "explode(by_pop)")
        assert collect_sorted_rows(
            by_pop, "chrom", "col_no", "key", "value.*"
        ) == sorted(expected)
        assert collect_sorted_rows(counts.drop("by_pop")) == collect_sorted_rows(
            counting.count_genotypes(matrix_rows, labels)
        )


def test_negative_dosage_raises(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        {**awkward.TABLES, "matrix_rows": [("s1", 1, [0, -1]), ("s3", 1, [1, 1])]},
    )
    with pytest.raises(Exception, match="never negative; found -1"):
        chi2_scores(spark, folder).collect()


def test_dropped_variants_are_logged(spark, awkward_tables, caplog):
    impute_matrix(spark, awkward_tables)
    assert "Dropped 5 variants" in caplog.text and "rs7" in caplog.text


def test_scaler_fits_only_on_given_samples(spark, awkward_tables):
    scaler_stats = scaler_fit(
        spark,
        awkward_tables,
        make_dataframe(spark, "sample_id string", [("s3",), ("s4",)]),
    )
    chr2_stats = collect_sorted_rows(
        scaler_stats.filter("chrom = 2"), "col_no", "fit_mean", "fit_std"
    )
    assert chr2_stats == [(0, 0.5, 0.5), (1, 1.5, 0.5), (2, 1, 1)]
