"""Tests for scoring rules on a two-variant model, with hand-computed expected results."""

import pytest

from genoloom.datasets import SavedModel
from genoloom.jobs.scoring import Scorer, ScoringSettings
from genoloom.operators import results
from genoloom.operators.scoring import GenotypeEncoding
from tests.awkward import make_vcf_record
from tests.support import make_dataframe, collect_sorted_rows

# The only feature is the encoded genotype at 1:100:A:G, and the only tree predicts that value as its class label.
VARIANTS = [
    (0, "11:1000:A:GT", 1, 0.0, 1.0, [0.0], 0),
    (1, "1:100:A:G", 1, 0.0, 1.0, [1.0], 2),
]
NODES = [
    (1, 0, True, 0, 0.0, 2, 3),
    (2, 0, False, 0, -1.0, 4, 5),
    (3, 0, False, 0, 1.0, 6, 7),
    *(
        (node_id, 0, False, None, None, None, None, [{"pop": pop, "prob": 1.0}])
        for node_id, pop in enumerate(["minus one", "zero", "one", "two"], 4)
    ),
]
FILES = [
    [
        make_vcf_record("1", "100", "A", "G", "1/1"),
        make_vcf_record("1", "100", "A", "G", "0/1"),
    ],
    [make_vcf_record("1", "100", "A", "G", "0|1")],
    [
        make_vcf_record("1", "100", "A", "G", "1/1"),
        make_vcf_record("1", "100", "A", "G", "./."),
    ],
    [make_vcf_record("11", "1000", "A", "GT")],
    [make_vcf_record("1", "100", "A", "C")],
]


def predict_dominant_pops(spark, variants=VARIANTS, **options):
    columns = make_dataframe(spark, "model_columns", [(0, "PC1_Chr1")])
    model = SavedModel(
        make_dataframe(spark, "model_variants", variants),
        columns,
        make_dataframe(spark, "model_nodes", NODES),
    )
    uploads = make_dataframe(
        spark,
        "uploads",
        [(upload_id, "job", "a.vcf") for upload_id in range(len(FILES))],
    )
    lines = make_dataframe(
        spark,
        "vcf_lines",
        [
            (upload_id, *line)
            for upload_id, records in enumerate(FILES)
            for line in enumerate(records)
        ],
    )
    outcomes = Scorer.load(
        model, settings=ScoringSettings(**{"min_calls": 1, **options})
    ).outcomes(uploads, lines)
    return [
        pop for _, pop in collect_sorted_rows(outcomes, "upload_id", "dominant_pop")
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["one", "minus one", "minus one", "zero", None]),
        ({"min_calls": 2}, ["one", None, "minus one", None, None]),
        ({"min_calls": 0}, ["one", "minus one", "minus one", "zero", "zero"]),
        ({"coding": GenotypeEncoding.UNPHASED}, ["one", "one", "zero", "zero", None]),
        ({"fill_with_modes": True}, ["one", "minus one", "minus one", "two", None]),
        (
            {"coding": GenotypeEncoding.READABLE_ONLY, "fill_with_modes": True},
            ["one", "two", "two", "two", None],
        ),
        ({"name_by_substring": True}, ["zero", "zero", "zero", "zero", None]),
    ],
)
def test_scoring_settings_determine_feature_value(spark, options, expected):
    assert predict_dominant_pops(spark, **options) == expected


def test_mode_imputation_requires_saved_fill_values(spark):
    with pytest.raises(ValueError, match="without fill values"):
        predict_dominant_pops(
            spark, [variant[:-1] for variant in VARIANTS], fill_with_modes=True
        )


def test_breakdown_orders_near_ties_by_pop_code_and_drops_negligible_probabilities(
    spark,
):
    probabilities = {"A": 0.0001, "B": 0.00011, "C": 0.499895, "D": 0.499895 + 1e-12}
    schema = "upload_id bigint, sample_id string, probabilities array<struct<pop: string, probability: double>>"
    scored = make_dataframe(spark, schema, [(1, "user_1", list(probabilities.items()))])
    breakdown = results.build_ranked_breakdown(
        scored, {pop: f"name {pop}" for pop in probabilities}
    )
    assert collect_sorted_rows(
        breakdown, "display_rank", "category", "percentage_str"
    ) == [
        (1, "name C", "49.99%"),
        (2, "name D", "49.99%"),
        (3, "name B", "0.01%"),
    ]
