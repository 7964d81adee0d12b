"""Check that approximate queries match the exact results within their error bounds."""

from itertools import product

import numpy as np
import pytest
from genoloom.operators.records import estimate_matrix_shape
from genoloom.queries import calls, calls_sql, filtering, filtering_sql
from tests.support import run_sql

EXACT_SHAPE_SQL = f"""
with {calls_sql.RECORDS}
select chrom, count(*) filter (allele_no = 1) as n_records, count(distinct (pos, ref, allele)) as n_sites,
       count(distinct upload_id) as n_uploads
from alleles group by chrom order by chrom"""


@pytest.fixture(params=["supplied_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    estimates = sorted(calls.approx_distinct_variants(spark, folder).collect())
    for estimate, exact in zip(
        estimates, run_sql(EXACT_SHAPE_SQL, folder).to_pylist(), strict=True
    ):
        assert estimate[:2] == (exact["chrom"], exact["n_records"])
        assert estimate[2:] == pytest.approx(
            (exact["n_sites"], exact["n_uploads"]), rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    sql = f"with {filtering_sql.NUMERIC_PVALUES} from numeric_pvalues where chrom <= 22"
    pvalues = run_sql(sql, folder).to_pandas()
    cutoffs = sorted(filtering.approx_pvalue_quantiles(spark, folder).collect())
    assert [row[:2] for row in cutoffs] == sorted(
        product(set(pvalues.chrom), (1, 5, 25, 50))
    )
    for row in cutoffs:
        sorted_pvalues = np.sort(pvalues.p_value[pvalues.chrom == row.chrom])
        ranks = np.flatnonzero(sorted_pvalues == row.p_cutoff) + 1
        assert row.n_values == len(sorted_pvalues)
        assert (
            np.abs(ranks - row.keep_percent / 100 * len(sorted_pvalues)).min()
            <= 0.001 * len(sorted_pvalues) + 1
        )
