"""Synthetic tables for fuzz testing, built by randomly combining edge-case values."""

import random
from datetime import datetime, timedelta, timezone

from tests import awkward

CHROMS = ["1", "chr1", "11", "Chr1", "cchrhr", "", "X"]
POSITIONS = ["1", "10", "01", "", "1234567890123", "12345678901234"]
ALLELES = ["A", "A", "C", "C", "AC", "a", "", "*", "<I:M>"]
PADDING = ["", "", "", "", "'", '"', " ", "'\" ", "\\", "#", "é", ","]
GENOTYPES = ["0/0", "0/1", "1/0", "1/1", "0|1", "1|1", "./.", "1", ""]
P_VALUES = [
    "0",
    "0.0",
    "1e-3",
    ".001",
    " 1E-3",
    "0.5",
    "5e-1 ",
    "inf",
    "-1",
    "NA",
    "",
    None,
    "0,5",
    '"1"',
]
WHITE_SPACE = ["", "", "", "", " ", "\t", "\r", "\v\f"]


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_variant_id():
        parts = [choice(CHROMS), choice(POSITIONS), choice(ALLELES), choice(ALLELES)]
        return (
            choice(PADDING)
            + ":".join(parts[: choice([4, 4, 4, 4, 3, 0])])
            + choice(PADDING)
        )

    def join_random_values(separator, values):
        return separator.join(rng.choices(values, k=rng.randint(1, 3)))

    def make_vcf_line():
        fields = [
            choice([*CHROMS, "#CHROM"]),
            choice(POSITIONS),
            ".",
            choice(ALLELES),
            join_random_values(",", ALLELES),
            "",
            "",
            "",
        ]
        fields += [
            join_random_values(":", ["GT", "GT", "DP", "GTX", ""]),
            *(join_random_values(":", GENOTYPES) for _ in range(3)),
        ]
        return (
            choice(WHITE_SPACE)
            + "\t".join(fields[: choice([10, 10, 10, 11, 12, 9, 2, 0])])
            + choice(WHITE_SPACE)
        )

    def make_dosages(n_columns):
        return [
            choice([0, 0, 0, 1, 2, None])
            for _ in range(choice([n_columns, n_columns, rng.randint(0, n_columns)]))
        ]

    variant_ids = [make_variant_id() for _ in range(600)]
    headers = {
        chrom: rng.choices(variant_ids, k=choice([1, 5, 140]))
        for chrom in (1, 2, 10, 22, 23)
    }
    samples = sorted(
        {f"{choice(PADDING)}s{index}{choice(PADDING)}" for index in range(25)}
    )
    labels = {
        sample: choice(["A", "A", "B", "a", " C", 'D"', None])
        for sample in [*samples[2:], "absent"]
    }
    start_time = datetime(2025, 1, 1, tzinfo=timezone.utc)
    return {
        **awkward.TABLES,
        "matrix_columns": [
            (chrom, *column)
            for chrom, header in headers.items()
            for column in enumerate(header)
        ],
        "matrix_rows": [
            (sample, chrom, make_dosages(len(header)))
            for sample in samples
            for chrom, header in headers.items()
            if rng.random() < 0.8
        ],
        "variant_pvalues": [
            (chrom, 0, choice([*header, None, make_variant_id()]), choice(P_VALUES))
            for chrom, header in headers.items()
            for _ in range(choice([3, 200, 900]))
        ],
        "sample_panel": rng.choices(list(labels.items()), k=80),
        "uploads": [
            (
                upload_id,
                f"job{upload_id}",
                filename,
                start_time + timedelta(hours=rng.randint(0, 72)),
            )
            for upload_id, filename in enumerate(
                ["a.vcf", "a.vcf", "b.vcf.gz", "c.gz", "", None]
            )
        ],
        "vcf_lines": [
            (upload_id, line_no, make_vcf_line())
            for upload_id, n_lines in enumerate([25_000, 300, 25_000, 50, 0, 50, 50])
            for line_no in rng.sample(range(-30_000, 30_000), n_lines)
        ],
        "model_variants": [
            (
                snp_idx,
                snp_id,
                choice([1, 2]),
                rng.random(),
                0.5 + rng.random(),
                [rng.gauss(0, 0.1), rng.gauss(0, 0.1)],
            )
            for snp_idx, snp_id in zip(
                rng.sample(range(-1000, 1000), len(variant_ids)), variant_ids
            )
        ],
    }
