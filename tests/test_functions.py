"""Tests for column functions on hand-picked values."""

import math
from datetime import date, datetime, timezone

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from genoloom.functions import genotypes, pvalues, uploads, variant_ids, vectors
from tests.support import make_dataframe, settings


def evaluate_column_function(spark, function, data_type, values):
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_function_outputs(spark, function, expected, data_type="string"):
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, function, data_type, expected)
            )
        )
        == expected
    )


def test_only_quotes_and_spaces_are_stripped_from_ids(spark):
    assert_function_outputs(
        spark,
        variant_ids.clean_id,
        {
            "'\" 1:2:A:C \"'": "1:2:A:C",
            "\tx": "\tx",
            "a'b": "a'b",
            "''": "",
            None: None,
        },
    )


def test_site_parsing_requires_exactly_four_fields(spark):
    expected = {
        "chr1:5:A:C": ("1", "5", "A", "C"),
        "Chrchr1:05:a:chr": ("Chr1", "05", "a", "chr"),
        ":::": ("", "", "", ""),
        "1:5:A": None,
        "1:5:A:<INS:ME>": None,
    }
    assert_function_outputs(spark, variant_ids.site_of, expected)


def test_genotype_codes(spark):
    unphased = {"0/0": 0, "0/1": 1, "1/0": 1, "1/1": 2}
    phased = {"0|0": 0, "0|1": 1, "1|1": 2}
    unsupported = ["./.", "1/2", "1", "", "0/1 ", "0/0/1"]
    assert_function_outputs(
        spark,
        genotypes.genotype_code,
        {**unphased, **dict.fromkeys([*phased, *unsupported], -1)},
    )
    assert_function_outputs(
        spark,
        genotypes.unphased_dosage,
        {**unphased, **phased, **dict.fromkeys(unsupported)},
    )


def test_extracts_gt_at_any_format_position(spark):
    expected = {
        "GT": "a",
        "DP:GT": "b",
        "GT:GT": "a",
        "GTX:PGT:GT": "",
        "A:B:C:GT": None,
        "gt": None,
        "": None,
    }
    assert_function_outputs(
        spark,
        lambda format_field: genotypes.extract_genotype(format_field, F.lit("a:b:")),
        expected,
    )


def test_parse_p_value_accepts_only_numeric_strings(spark):
    valid = {
        " 0.5 ": 0.5,
        "+1E-8": 1e-8,
        ".5": 0.5,
        "5.": 5.0,
        "INF": math.inf,
        "-Infinity": -math.inf,
    }
    invalid = [
        None,
        "",
        "NA",
        "NaN",
        "1d",
        "0.1f",
        "0,03",
        "0x1p3",
        "1e",
        ".",
        "0.5\n",
        "\t1",
        "١",
    ]
    assert_function_outputs(
        spark, pvalues.parse_p_value, {**valid, **dict.fromkeys(invalid)}
    )


@pytest.mark.parametrize("within_df", [1, 10, 3000, 10**8])
def test_f_upper_tail_matches_closed_form_for_two_degrees_of_freedom(spark, within_df):
    statistics = [0.0, 0.01, 1.0, 7.5, 600.0]
    degrees_of_freedom = F.lit(2), F.lit(within_df)
    tail_probs = evaluate_column_function(
        spark,
        lambda f: pvalues.f_upper_tail(f, *degrees_of_freedom),
        "double",
        [*statistics, None],
    )
    expected = [
        math.exp(-within_df / 2 * math.log1p(2 * f / within_df)) for f in statistics
    ]
    assert (
        tail_probs[:-1] == pytest.approx(expected, rel=1e-6, abs=0)
        and tail_probs[-1] is None
    )


def test_file_kind_requires_exact_extension(spark):
    expected = {"a.vcf": "vcf", ".vcf.gz": "vcf_gz", "": "no_file", None: "no_file"}
    assert_function_outputs(
        spark,
        uploads.file_kind,
        {**expected, **dict.fromkeys(["a.VCF", "a.vcf ", "a.gvcf", "a.gz"], "other")},
    )


def test_percent_text_matches_python_formatting(spark):
    assert_function_outputs(
        spark,
        uploads.percent_text,
        {value: f"{value:.2f}%" for value in (0.3, 0.125, 2.675, 7.5, 99.999)},
        "double",
    )


def test_utc_date_ignores_session_time_zone(spark):
    expected = {
        datetime(year, 12, 31, 23, 59, tzinfo=timezone.utc): date(year, 12, 31)
        for year in (1969, 2025)
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_function_outputs(spark, uploads.utc_date, expected, "timestamp")


@hypothesis_settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.none() | st.integers(0, 2) | st.integers(-127, 127))),
    st.integers(0, 3),
    st.integers(0, 9),
)
def test_vector_packing_round_trips(rows, offset, min_width):
    column, rows = pa.array(rows, pa.list_(pa.int8()))[offset:], rows[offset:]
    width = max([min_width, *map(len, rows)])
    padded = [
        [
            vectors.MISSING if cell is None else cell
            for cell in (row + [None] * width)[:width]
        ]
        for row in rows
    ]
    matrix = vectors.to_matrix(column, min_width)
    assert matrix.tolist() == padded
    assert (
        vectors.to_matrix(vectors.from_matrix(matrix)[1:], width).tolist() == padded[1:]
    )
    fields = [
        "".join("," if cell is None else f",{cell}" for cell in row) for row in rows
    ]
    assert vectors.to_fields(column).to_pylist() == fields
    parsed = vectors.from_fields(vectors.to_fields(column)[1:])
    assert parsed.equals(vectors.pack(column)[1:])


def test_vector_functions_propagate_nulls(spark):
    fill_values = spark.sparkContext.broadcast(np.array([2, 1, 0]))
    values = [[0, None, 2], None, []]

    def evaluate(function):
        return evaluate_column_function(spark, function, "array<tinyint>", values)

    assert evaluate(vectors.count_called) == [2, None, 0]
    assert evaluate(vectors.as_text) == ["0,,2", None, ""]
    assert evaluate(
        lambda vector: vectors.as_array(vectors.fill_missing(vector, fill_values))
    ) == [[0, 1, 2], None, [2, 1, 0]]
