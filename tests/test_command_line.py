"""End-to-end CLI tests on a synthetic study with three well-separated populations."""

import gzip
import json
import logging
import shutil

import numpy as np
import pandas as pd
import pytest

from genoloom.cli import main
from tests.awkward import make_vcf_record
from tests.support import get_latest_model_path

POPULATIONS = ["FIN", "JPT", "XYZ"]
N_VARIANTS = 40
SMALL_MODEL_ARGS = [
    "--variants",
    "50",
    "--chunk-size",
    "30",
    "--components",
    "3",
    "--trees",
    "40",
]


def read_csv_parts(path):
    return pd.concat(
        pd.read_csv(part, index_col=0)
        for part in path.glob("part-*")
        if part.stat().st_size
    ).sort_index()


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    """Write the synthetic study's input files and return their directory.

    Chromosomes 1 and 2 are complete. Chromosome 3 has no p-value file, 4 has no matrix,
    5 has no numeric p-values, and 6 has no variant IDs shared by its matrix and p-values.
    """
    folder = tmp_path_factory.mktemp("study [é+%]")
    rng = np.random.default_rng(11)
    samples = [f"s{i:02d}" for i in range(60)]
    pd.DataFrame({"sample": samples, "pop": POPULATIONS * 20}).to_csv(
        folder / "panel.tsv", sep="\t", index=False
    )
    vcf_lines = {pop: ["##fileformat=VCFv4.2"] for pop in POPULATIONS}
    for chrom in range(1, 7):
        variant_ids = [f"{chrom}:{pos}:A:G" for pos in range(100, 100 + N_VARIANTS)]
        frequencies = rng.choice([0.05, 0.95], (3, N_VARIANTS))
        matrix = pd.DataFrame(
            rng.binomial(2, np.tile(frequencies, (20, 1))), samples, variant_ids
        )
        matrix = matrix.mask(rng.random(matrix.shape) < 0.03).iloc[chrom - 1 :]
        pvalues = pd.DataFrame(
            {
                "CHROM": chrom,
                "POS": 0,
                "SNP": variant_ids,
                "P_Value": rng.random(N_VARIANTS),
            }
        )
        if chrom != 4:
            matrix.to_csv(folder / f"matrix_chr{chrom}.csv")
        if chrom != 3:
            invalid_columns = {5: {"P_Value": "NA"}, 6: {"SNP": "other"}}.get(chrom, {})
            pvalues.assign(**invalid_columns).to_csv(
                folder / f"p_chr{chrom}.csv", index=False
            )
        for pop, dosages in zip(POPULATIONS, rng.binomial(2, frequencies)):
            calls = enumerate(np.array(["0/0", "0/1", "1/1"])[dosages], 100)
            vcf_lines[pop] += [
                make_vcf_record(f"chr{chrom}", str(pos), "A", "G", gt)
                for pos, gt in calls
            ]

    (calls := folder / "calls").mkdir()
    vcf_bytes = {pop: "\n".join(lines).encode() for pop, lines in vcf_lines.items()}
    (calls / "FIN.vcf").write_bytes(vcf_bytes["FIN"].replace(b"chr", b"ch\xffr"))
    (calls / "JPT.vcf.gz").write_bytes(gzip.compress(vcf_bytes["JPT"]))
    (calls / "XYZ.vcf").write_bytes(vcf_bytes["XYZ"].replace(b"\n", b"\r\n"))
    (calls / "_batch").mkdir()
    for name in ("_b.vcf", ".c.vcf", "_batch/d.vcf", "run 12:30.vcf"):
        (calls / name).write_bytes(vcf_bytes["JPT"])
    # Deliberately broken uploads.
    (calls / "cut.vcf.gz").write_bytes(gzip.compress(vcf_bytes["FIN"] * 50)[:-30])
    (calls / "not gzip.vcf.gz").write_bytes(vcf_bytes["FIN"])
    (calls / "empty.vcf").write_bytes(b"")
    (calls / "notes.txt").write_bytes(vcf_bytes["FIN"])
    return folder


def read_top_variant_columns(study, chrom, n):
    top_variant_ids = (
        pd.read_csv(study / f"p_chr{chrom}.csv").nsmallest(n, "P_Value").SNP
    )
    return pd.read_csv(study / f"matrix_chr{chrom}.csv", index_col=0)[
        list(top_variant_ids)
    ]


def get_outcomes_by_file(table_path):
    outcomes = pd.read_parquet(table_path)
    return {
        row.upload_id.rsplit("/", 1)[1]: (row.status, row.dominant_pop)
        for row in outcomes.itertuples()
    }


EXPECTED_OUTCOMES = {
    "FIN.vcf": ("scored", "FIN"),
    "JPT.vcf.gz": ("scored", "JPT"),
    "XYZ.vcf": ("scored", "XYZ"),
    **dict.fromkeys(
        ["_b.vcf", ".c.vcf", "d.vcf", "run%2012%3A30.vcf"], ("scored", "JPT")
    ),
    "not%20gzip.vcf.gz": ("damaged_file", None),
    "cut.vcf.gz": ("damaged_file", None),
    "empty.vcf": ("too_few_calls", None),
    "notes.txt": ("bad_file_type", None),
}


def test_filter_writes_top_variants_in_rank_order(study, tmp_path):
    output = tmp_path / "new" / "folder" / "top.csv"
    main(
        [
            "filter",
            f"{study}/matrix_chr2.csv",
            f"{study}/p_chr2.csv",
            str(output),
            "--top",
            "7",
            "--p-column",
            "3",
        ]
    )
    pd.testing.assert_frame_equal(
        read_csv_parts(output), read_top_variant_columns(study, 2, 7), check_dtype=False
    )


def test_combine_then_train_then_score(study, tmp_path, caplog, capsys):
    caplog.set_level(logging.INFO, "genoloom")
    main(
        [
            "combine",
            f"{study}/matrix_chr{{}}.csv",
            f"{study}/p_chr{{}}.csv",
            str(tmp_path),
            "--top",
            "30",
        ]
    )
    combined = pd.concat(
        [read_top_variant_columns(study, chrom, 30) for chrom in (1, 2)], axis=1
    )
    pd.testing.assert_frame_equal(
        read_csv_parts(tmp_path / "genotypes_top30.csv"), combined, check_dtype=False
    )
    for chrom, status in {
        2: "ok",
        3: "no_pvalues",
        4: "no_matrix",
        5: "no_numeric_pvalues",
        6: "no_overlap",
    }.items():
        assert f"Chromosome {chrom}: {status};" in caplog.text

    main(
        [
            "train",
            f"{tmp_path}/genotypes_top30.csv",
            f"{study}/panel.tsv",
            f"{tmp_path}/model",
            *SMALL_MODEL_ARGS,
        ]
    )
    assert (
        "accuracy  precision 1.0000  recall 1.0000  F1 1.0000  support 15"
        in caplog.text
    )

    main(
        [
            "score",
            f"{study}/calls",
            f"{tmp_path}/model",
            f"{tmp_path}/scores",
            "--min-calls",
            "50",
        ]
    )
    assert (
        get_outcomes_by_file(tmp_path / "scores" / "outcomes.parquet")
        == EXPECTED_OUTCOMES
    )
    parts = (tmp_path / "scores" / "payloads.json").glob("part-*")
    payloads = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]
    pop_names = ["Finnish in Finland", "Japanese in Tokyo, Japan", "XYZ"]
    assert sorted(payload["dominant_ancestry"] for payload in payloads) == [
        pop_names[0],
        *[pop_names[1]] * 5,
        pop_names[2],
    ]
    assert payloads[0]["labels"] == pop_names

    main(
        [
            "watch",
            f"{study}/calls",
            f"{tmp_path}/model",
            f"{tmp_path}/live",
            "--min-calls",
            "50",
        ]
    )
    assert get_outcomes_by_file(tmp_path / "live") == EXPECTED_OUTCOMES

    main(
        [
            "drain",
            f"{study}/calls",
            f"{tmp_path}/model",
            f"{tmp_path}/drained",
            "--min-calls",
            "50",
        ]
    )
    drain_outcomes = get_outcomes_by_file(tmp_path / "drained" / "outcomes.parquet")
    assert {**drain_outcomes, "notes.txt": ("bad_file_type", None)} == EXPECTED_OUTCOMES
    assert {uri.rsplit("/", 1)[1] for uri in capsys.readouterr().out.split()} == set(
        EXPECTED_OUTCOMES
    ) - {"notes.txt"}


def test_failed_rerun_preserves_existing_output(study, tmp_path):
    (output := tmp_path / "top.csv").write_text("earlier")
    common_args = [
        f"{study}/p_chr2.csv",
        str(output),
        "--top",
        "7",
        "--single-file",
        "--overwrite",
    ]
    with pytest.raises(FileNotFoundError):
        main(["filter", f"{study}/mistyped.csv", *common_args])
    assert output.read_text() == "earlier"
    main(["filter", f"{study}/matrix_chr2.csv", *common_args])
    pd.testing.assert_frame_equal(
        pd.read_csv(output, index_col=0).sort_index(),
        read_top_variant_columns(study, 2, 7),
    )


def test_estimated_dosages_train_same_model_as_hard_calls(study, tmp_path):
    calls = pd.read_csv(study / "matrix_chr1.csv", index_col=0)
    noise = np.random.default_rng(0).uniform(-0.19, 0.19, calls.shape)
    (calls + noise).clip(0, 2).fillna(1.4).to_csv(tmp_path / "estimates.csv")

    def train_and_read_variants(matrix_path, *options):
        main(
            [
                "train",
                str(matrix_path),
                f"{study}/panel.tsv",
                str(tmp_path / matrix_path.stem),
                *SMALL_MODEL_ARGS,
                *options,
            ]
        )
        variants = pd.read_parquet(
            get_latest_model_path(tmp_path / matrix_path.stem)
            / "model_variants.parquet"
        )
        return variants.sort_values("snp_idx", ignore_index=True)

    variants_from_estimates = train_and_read_variants(
        tmp_path / "estimates.csv", "--call-within", "0.2"
    )
    pd.testing.assert_frame_equal(
        variants_from_estimates, train_and_read_variants(study / "matrix_chr1.csv")
    )


def test_chain_runs_combine_train_and_score(study, tmp_path):
    inputs = [
        f"{study}/{name}"
        for name in ("matrix_chr{}.csv", "p_chr{}.csv", "panel.tsv", "calls")
    ]
    command = [
        "chain",
        *inputs,
        str(tmp_path),
        "--top",
        "30",
        "--min-calls",
        "50",
        "--split-first",
        *SMALL_MODEL_ARGS,
    ]
    # Simulate partial output from an interrupted run, plus an unrelated directory that must be preserved.
    for name in (
        "genotypes_top30.csv",
        "model/model_variants.parquet",
        "outcomes.parquet",
        "model/notes",
    ):
        (tmp_path / name).mkdir(parents=True)
    with pytest.raises(FileExistsError):
        main(command)
    main([*command, "--overwrite"])
    assert (tmp_path / "model" / "notes").exists()
    assert get_outcomes_by_file(tmp_path / "outcomes.parquet") == EXPECTED_OUTCOMES


@pytest.mark.parametrize(
    ("command", "source", "n_rows"),
    [
        ("load-matrix", "matrix_chr{}.csv", (60 + 59 + 58 + 56 + 55) * N_VARIANTS),
        ("load-pvalues", "p_chr{}.csv", 5 * N_VARIANTS),
        ("load-calls", "calls", 7 * 6 * N_VARIANTS),
    ],
)
def test_loaders_write_all_rows(study, tmp_path, command, source, n_rows):
    main([command, f"{study}/{source}", f"{tmp_path}/table"])
    assert len(pd.read_parquet(tmp_path / "table")) == n_rows


def test_runs_query_by_name(spark, awkward_tables, tmp_path):
    main(
        [
            "query",
            "evidence_gate",
            awkward_tables,
            "--output",
            f"{tmp_path}/gate",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert len(pd.read_parquet(tmp_path / "result")) == 11
    rejected = pd.read_parquet(
        tmp_path / "gate" / "verdicts.parquet" / "status=too_few_calls"
    )
    assert sorted(rejected.matched_lines) == [0, 799]
