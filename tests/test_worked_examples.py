"""Tests that compare queries on a small synthetic study with hand-calculated results."""

import logging
from datetime import UTC, datetime

import pytest

from genoloom.queries import calls, cohort, files, filtering, scoring
from tests.awkward import make_vcf_record
from tests.support import collect_sorted_rows, write_tables

HEADER = "\t".join(
    [
        "#CHROM",
        "POS",
        "ID",
        "REF",
        "ALT",
        "QUAL",
        "FILTER",
        "INFO",
        "FORMAT",
        "first",
        "second",
    ]
)
FILES = {
    1: (
        "a.vcf",
        [
            *[make_vcf_record("1", "100", "A", "G", "0/0")] * 800,
            make_vcf_record("chr1", "100", "A", "G", "1/1"),
        ],
    ),
    2: ("b.vcf.gz", [make_vcf_record("1", "200", "C", "T", "0|1")] * 800),
    3: (
        "mixed.vcf",
        [
            HEADER,
            "",
            make_vcf_record("Chr1", "100", "A", "G"),
            make_vcf_record("1", "100", "G", "A,T", "1|1") + "\t./.\t0/1",
            make_vcf_record("1", "200", "C", "G", "7", "DP"),
            make_vcf_record("1", "200", "C", "T", "7", "DP"),
            make_vcf_record("1", "200", "C", "G,T", "7:1/0", "DP:GT"),
        ],
    ),
    4: (
        "notes.txt",
        [
            make_vcf_record("chr1", "100", "G", "A,T", "1/1"),
            make_vcf_record("1", "100", "G", "A,T", "0/0"),
        ],
    ),
    5: (None, []),
}
VARIANTS = [
    (0, "'1:100:A:G'", 1, 0.0, 1.0, [1.0], None),
    (1, "1:200:C:T", 1, 0.0, 1.0, [0.0], None),
]


def make_leaf_node(node_id, tree_no, is_root=False, **pop_probs):
    return (
        node_id,
        tree_no,
        is_root,
        *[None] * 4,
        [{"pop": pop, "prob": prob} for pop, prob in pop_probs.items()],
    )


TABLES = {
    "matrix_columns": [(1, 0, "rs1"), (1, 1, " 1:200:C:T"), (2, 0, "flat")],
    "matrix_rows": [
        ("a1", 1, [0, 0]),
        ("a2", 1, [0, 1]),
        ("b1", 1, [1, 1]),
        ("b2", 1, [2, 2]),
        ("u", 1, [None]),
    ]
    + [("a1", 2, [1]), ("b1", 2, [1])],
    "sample_panel": [
        (sample_id, sample_id[0].upper(), None, None)
        for sample_id in ("a1", "a2", "b1", "b2")
    ],
    "variant_pvalues": [
        (1, 1, "rs1", "0.1"),
        (1, 2, "x", "0.2"),
        (1, 3, "y", "1"),
        (2, 1, "'flat'", "0.5"),
    ]
    + [(2, 2, None, "0.5"), (2, 3, "flat", "NA"), (3, 1, "z", "0.1")],
    "populations": [("A", "People of A")],
    "uploads": [
        (upload_id, f"job{upload_id}", name, datetime(2024, 1, 1, tzinfo=UTC))
        for upload_id, (name, _) in FILES.items()
    ],
    "vcf_lines": [
        (upload_id, line_no, line)
        for upload_id, (_, lines) in FILES.items()
        for line_no, line in enumerate(lines)
    ],
    "model_variants": [*VARIANTS, (2, "1:100:A:G", 1, 0.0, 1.0, [0.0], None)],
    "model_columns": [(0, "PC1_Chr1")],
    "model_nodes": [
        (0, 0, True, 0, 1.0, 1, 2, None),
        make_leaf_node(1, 0, A=1.0),
        make_leaf_node(2, 0, A=0.1, B=0.7, C=0.2),
    ],
}


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def test_line_audit_counts_each_line_under_first_matching_outcome(spark, study):
    assert collect_sorted_rows(calls.vcf_line_audit(spark, study)) == [
        (1, 801, 0, 0, 0, 0, 0, 801),
        (2, 800, 0, 0, 0, 0, 0, 800),
        (3, 7, 1, 1, 1, 2, 1, 1),
        (4, 2, 0, 0, 0, 2, 0, 0),
    ]


def test_reports_allele_mismatches_at_model_sites(spark, study):
    expected = [
        ("1", "100", "G", "A,T", 3, 2, True),
        ("1", "200", "C", "G", 1, 1, False),
    ]
    assert collect_sorted_rows(calls.allele_mismatch_sites(spark, study)) == expected


def test_parses_genotypes_from_all_sample_columns(spark, study):
    assert collect_sorted_rows(
        calls.multisample_vcf_genotypes(spark, study)
        .filter("upload_id = 3")
        .drop("upload_id")
    ) == [
        (2, 1, "first", "Chr1", "Chr1:100:A:G", 1),
        (3, 1, "first", "1", "1:100:G:A,T", 2),
        (3, 2, "second", "1", "1:100:G:A,T", None),
        (3, 3, None, "1", "1:100:G:A,T", 1),
        (4, 1, "first", "1", "1:200:C:G", None),
        (5, 1, "first", "1", "1:200:C:T", None),
        (6, 1, "first", "1", "1:200:C:G,T", 1),
    ]


def test_model_variant_coverage(spark, study):
    assert collect_sorted_rows(calls.model_variant_coverage(spark, study)) == [
        (0, "1:100:A:G", 0, 0, 1, 0, 1, 0.5),
        (1, "1:200:C:T", 0, 0, 0, 1, 1, 0.0),
        (2, "1:100:A:G", 0, 0, 1, 0, 1, 0.5),
    ]


def test_matrix_shape(spark, study):
    snp_ids = ["rs1", " 1:200:C:T", "flat"]
    expected = [
        (0, 5, 3, 5, snp_ids),
        (1, 5, 2, 2, snp_ids[:2]),
        (2, 2, 1, 0, snp_ids[2:]),
    ]
    assert collect_sorted_rows(cohort.matrix_shape(spark, study)) == expected


def test_diffs_new_and_saved_variant_selections(spark, study):
    assert collect_sorted_rows(cohort.selection_changes(spark, study)) == [
        ("1:100:A:G", "dropped", 0, None),
        ("1:200:C:T", "kept", 1, 1),
        ("flat", "added", None, 2),
        ("rs1", "added", None, 0),
    ]


def test_anova_top_variants(spark, study):
    # With 1 and 2 degrees of freedom, p = 1 - sqrt(F / (F + 2)).
    first, second = collect_sorted_rows(cohort.anova_top_variants(spark, study))
    assert first == (
        1,
        1,
        0,
        "rs1",
        pytest.approx(9),
        pytest.approx(1 - (9 / 11) ** 0.5),
    )
    assert second == (
        1,
        2,
        1,
        " 1:200:C:T",
        pytest.approx(2),
        pytest.approx(1 - 0.5**0.5),
    )


def test_scored_population_summary(spark, study):
    expected = [
        ("A", "People of A", 1, 100, 55),
        ("B", "B", 1, 70, 35),
        ("C", "C", 0, None, 10),
    ]
    assert collect_sorted_rows(scoring.scored_population_summary(spark, study)) == list(
        map(pytest.approx, expected)
    )


def test_rejections_are_explained_and_stored_idempotently(spark, study, tmp_path):
    for _ in range(2):
        few_calls, bad_type, no_file = collect_sorted_rows(
            calls.explain_rejected_uploads(spark, study, str(tmp_path))
        )
    assert (
        few_calls[:4] == (3, "too_few_calls", 1, 3)
        and "Only 1 " in few_calls[4]
        and " 3 " in few_calls[4]
        and "GRCh37" in few_calls[4]
    )
    assert (
        bad_type[:4] == (4, "bad_file_type", None, None)
        and ".vcf or .vcf.gz" in bad_type[4]
    )
    assert no_file[:4] == (5, "no_file", None, None) and "choose a file" in no_file[4]
    scoring.score_uploads(spark, study, str(tmp_path))
    stored_messages = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/outcomes.parquet"), "upload_id", "message"
    )
    assert stored_messages == [
        (1, None),
        (2, None),
        (3, few_calls[4]),
        (4, bad_type[4]),
        (5, no_file[4]),
    ]


def test_filter_logs_warnings_without_failing(spark, study, tmp_path, caplog):
    caplog.set_level(logging.INFO, "genoloom")
    for _ in range(2):
        warnings = collect_sorted_rows(
            filtering.filter_warnings(spark, study, 3, str(tmp_path))
        )
    assert warnings == [
        (2, "fewer_than_n", 2, None, None),
        (2, "no_overlap", 2, ["'flat'", None], ["flat"]),
    ]
    assert (
        "Chromosome 2 has only 2 numeric" in caplog.text
        and "its matrix's ['flat']" in caplog.text
    )
    assert spark.read.csv(f"{tmp_path}/genotypes_top3.csv", header=True).count() == 5


def test_call_files_merge_into_matrix_of_variants_with_carriers(spark, study, tmp_path):
    # The columns are 1:100:A:G, 1:100:G:A,T, 1:200:C:G,T and 1:200:C:T.
    expected_cells = {
        "1_1": "2,0,0,0",
        "2_1": "0,0,0,1",
        "3_1": "0,2,1,",
        "3_2": "0,,0,0",
        "3_3": "0,1,0,0",
        "4_1": "0,0,0,0",
    }
    assert collect_sorted_rows(
        files.build_matrix_from_calls(spark, study, output=str(tmp_path))
    ) == [(sample_id, 1, 4, line) for sample_id, line in expected_cells.items()]
    common_variant_rows = collect_sorted_rows(
        files.build_matrix_from_calls(spark, study, 0.3, str(tmp_path)),
        "sample_id",
        "cells",
    )
    assert common_variant_rows == [
        (sample_id, line.split(",")[1]) for sample_id, line in expected_cells.items()
    ]
    assert (
        collect_sorted_rows(
            files.build_matrix_from_calls(spark, study, 0.9, str(tmp_path))
        )
        == []
    )


def test_model_audit_reports_each_finding_type(spark, study, tmp_path):
    assert collect_sorted_rows(scoring.audit_saved_model(spark, study)) == [
        ("no_display_name", "B"),
        ("no_display_name", "C"),
    ]
    snp_ids = ["1:100:A:G", "chr1:100:A:G", "rs7"]
    invalid_tables = {
        "model_variants": VARIANTS
        + [
            (idx, snp_id, 2, 0.0, 1.0, [0.0], None)
            for idx, snp_id in enumerate(snp_ids, 2)
        ],
        "model_columns": [(0, "PC1_Chr1"), (1, "PC2_Chr1")],
        "model_nodes": [
            *[
                (0, 0, True, 0, 1.0, 1, 2, None),
                (1, 0, False, 0, 1.0, 0, 10, None),
                make_leaf_node(2, 0, FIN=0.5, JPT=None),
            ],
            *[
                (3, 0, False, 9, 1.0, 2, 2, None),
                make_leaf_node(10, 1, FIN=1.0),
                (20, 2, True, 0, None, 21, 21, None),
            ],
            make_leaf_node(21, 2, True, XYZ=1.0),
        ],
    }
    expected = {
        "bad_leaf": ["2"],
        "bad_root": ["1", "2"],
        "incomplete_node": ["1", "20", "3"],
        "no_column": ["PC1_Chr2"],
        "no_display_name": ["XYZ"],
        "no_feature": ["PC2_Chr1"],
        "no_site": ["4"],
        "shadowed": ["3"],
        "unreachable_node": ["10", "3"],
    }
    actual = collect_sorted_rows(
        scoring.audit_saved_model(spark, write_tables(tmp_path, invalid_tables))
    )
    assert actual == [
        (finding, item) for finding, items in expected.items() for item in items
    ]
