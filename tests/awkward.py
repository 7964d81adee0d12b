"""Small synthetic tables in which nearly every row covers an edge case."""

from datetime import datetime, timezone


def make_vcf_record(chrom, pos, ref, alt, sample="0/1", format_field="GT"):
    """Build a tab-separated VCF data line."""
    return "\t".join(
        [chrom, pos, ".", ref, alt, "50", "PASS", ".", format_field, sample]
    )


def _make_leaf(node_id, tree_no, is_root=False, **probabilities):
    entries = [{"pop": pop, "prob": prob} for pop, prob in probabilities.items()]
    return (node_id, tree_no, is_root, None, None, None, None, entries)


HEADERS = {
    1: [
        "1:100:A:G",
        "'1:200:C:T'",
        "1:100:A:G",
        '"1:300:G:A,C"',
        "rs7",
        "1:500:T:C",
        "1:600:A:C",
        "",
    ],
    2: ["chr2:100:A:G", " 2:200:C:T ", "1:100:A:G"],
    3: ["3:100:A:G"],
    4: ["4:100:A:G"],
    5: ["5:100:A:G"],
    7: ["7:100:A:G", "7:200:A:G"],
    23: ["X:5:A:T"],
}

MATRIX_ROWS = [
    ("s1", 1, [0, 1, 2, 0, None, 0, 1, 2]),
    ("s1", 2, [2, None, 1]),
    ("s1", 3, [1]),
    ("s2", 1, [1, 1, 2, 1, None, 0]),
    ("s2", 2, []),
    ("s2", 23, [2]),
    ("s3", 1, [2, 1, 0, 2, None, 0, None, 1]),
    ("s3", 2, [0, 1, 1]),
    ("s3", 4, [None]),
    ("s4", 1, [2, 1, 1, None, None, 0, None, 0]),
    ("s4", 2, [1, 2]),
    ("s5", 23, [1]),
    ('odd, "name" ', 1, [0, 1, 0, 2]),
    ("ünlabelled", 1, [1, 2, 1, 1, 2, 1, 0, 0]),
    ("", 2, [None, 0, 2]),
    ("s6", 1, [None]),
    ("s6", 5, [2]),
]

PANEL = [
    ("s1", "AAA"),
    ("s1", "AAA"),
    ("s2", "AAA"),
    ("s3", "BBB"),
    ("s4", "BBB"),
    ("s5", "aaa"),
    ('odd, "name" ', "NA"),
    ("s6", None),
    ("S1", "BBB"),
    ("s2 ", "CCC"),
    ("absent", None),
]

PVALUES = {
    1: [
        ("1:100:A:G", "1e-8"),
        ("1:100:A:G", "1E-8"),
        ("1:100:A:G", "0.5"),
        ("1:200:C:T", " .001 "),
        ('"1:300:G:A,C"', "+0.001"),
        (None, "0.001"),
        ("", "2."),
        ("rs7", "Infinity"),
        ("1:500:T:C", "-inf"),
        ("1:600:A:C", "0"),
        ("1:700:A:C", "-0.0"),
        ("1:800:A:C", "1e-999"),
        ("1:900:A:C", "1e999"),
        *(
            ("1:600:A:C", text)
            for text in (
                None,
                "",
                " ",
                "NA",
                "NaN",
                "1d",
                "0.1f",
                "0x1A",
                ".",
                "1e",
                "\t0.1",
            )
        ),
    ],
    2: [("1:100:A:G", "0.2"), (" 2:200:C:T ", "0.1"), ("2:100:A:G", "0.3")],
    3: [("3:100:A:G", "0,03")],
    4: [("4_100_A_G", "0.01")],
    6: [("6:100:A:G", "0.01")],
    7: [("7:200:A:G", "0.01")],
    23: [("X:5:A:T", "1e-30")],
    26: [("#MT\\5", "0.4")],
}

MODEL_VARIANTS = [
    (3, "11:1000:A:GT", 1, 0.2, 0.5, [0.1, -0.3]),
    (5, "1:100:A:G", 1, 1.0, 0.8, [0.7, 0.2]),
    (8, "'1:100:A:G' ", 1, 0.9, 0.7, [0.1, 0.1]),
    (9, "chr1:100:A:G", 1, 0.4, 0.6, [-0.2, 0.4]),
    (10, "1:100:A:T", 1, 0.3, 0.5, [0.3, -0.5]),
    (21, "rs7", 2, 0.6, 0.7, [0.2]),
    (20, '"1:200:C:T"', 2, 0.5, 1.0, [0.6]),
    (30, "chr2:100:A:G", 2, 1.1, 0.9, [-0.7]),
    (31, "3chr:7::", 2, 0.1, 0.3, [0.1]),
    (40, "X:5:A:T", 2, 0.1, 0.3, [0.3]),
]

MODEL_NODES = [
    (70, 0, True, 9, 0.0, 12, 11, None),
    _make_leaf(12, 0, AAA=0.75, BBB=0.25),
    (11, 0, False, 2, 0.9, 90, 4, None),
    _make_leaf(90, 0, BBB=1.0),
    _make_leaf(4, 0, ZZZ=0.9998, CCC=0.0002),
    _make_leaf(5, 7, True, BBB=0.5, AAA=0.5),
    (30, 2, True, 4, 0.0, 31, 32, None),
    _make_leaf(31, 2, AAA=0.25, BBB=0.75),
    _make_leaf(32, 2, DDD=1.0),
]

COLUMN_NAMES = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"

# Deliberately malformed and unusual VCF lines.
EDGE_CASE_LINES = [
    "\N{BOM}##fileformat=VCFv4.2",
    f"{COLUMN_NAMES}\tfirst\tsecond\r",
    "",
    " \t ",
    make_vcf_record("1", "100", "A", "G", "0/0"),
    make_vcf_record("chr1", "100", "A", "C,T,G", "1/1"),
    make_vcf_record("chrchr1", "100", "A", ",G,G,", "1|1") + "\r",
    "\t\v " + make_vcf_record("1", "200", "C", "T", "9:1/0", "DP:GT") + "\f\t",
    make_vcf_record("1", "200", "C", "T", "9", "DP:GT"),
    make_vcf_record("1", "200", "C", "T", "0/1", "PGT"),
    make_vcf_record("1", "200", "C", "T", "1/1:0/0", "GTX:GT"),
    make_vcf_record("2", "100", "A", "G", "0/1:1/1\t1|1:3\t\t./.", "GT:GT"),
    make_vcf_record("X", "5", "A", "T", ":7", "GT:DP"),
    make_vcf_record("3", "7", "", "", "1/2"),
    make_vcf_record("1", "100", "G", "C,A"),
    make_vcf_record("1", "100", "a", "g"),
    make_vcf_record("1", "100", "A", "<DEL>,*,."),
    make_vcf_record("1", "100", "A", "G", ""),
    make_vcf_record("1", "100", "A", "G").replace("\t", " "),
    make_vcf_record("Chr1", "100", "A", "G"),
    make_vcf_record("1", "0100", "A", "G"),
    make_vcf_record("1:100", "A", "G", "é\N{REPLACEMENT CHARACTER}"),
    make_vcf_record("9", "1", "A", "G", "0/1\r0/0"),
    make_vcf_record("9", "2", "A", "G", "0/1\N{NO-BREAK SPACE}"),
    " " + COLUMN_NAMES + "\tindented",
    f"{COLUMN_NAMES}\tlater",
    "1\t100",
]

UPLOADS = {
    1: (
        "odd lines.vcf",
        [make_vcf_record("1", "200", "C", "T", "1/1")] * 800 + EDGE_CASE_LINES,
    ),
    2: ("just enough.vcf.gz", [make_vcf_record("1", "100", "A", "G", "1/1")] * 800),
    3: ("one short.vcf", [make_vcf_record("1", "100", "A", "G")] * 799),
    4: ("upper.VCF", [make_vcf_record("1", "100", "A", "G")] * 800),
    5: (None, EDGE_CASE_LINES),
    6: ("", []),
    7: ("empty.vcf.gz", []),
    8: ("space.vcf ", EDGE_CASE_LINES),
    9: (
        "../a:b/_prøve+[1]%20.vcf.gz",
        EDGE_CASE_LINES[:0:-1] + [make_vcf_record("X", "5", "A", "T", "1/1")] * 800,
    ),
    10: (".vcf", [make_vcf_record("1", "100", "A", "G", "0/0")] * 800),
    -11: ("vcf", [make_vcf_record("1", "100", "G", "A")]),
}


def _make_line_rows(upload_id, lines):
    return [(upload_id, 1000 * index - 5000, line) for index, line in enumerate(lines)][
        ::-1
    ]


TABLES = {
    "matrix_columns": [
        (chrom, *column) for chrom, ids in HEADERS.items() for column in enumerate(ids)
    ][::-1],
    "matrix_rows": MATRIX_ROWS,
    "variant_pvalues": [
        (chrom, None, *row) for chrom, rows in PVALUES.items() for row in rows
    ],
    "sample_panel": PANEL,
    "populations": [
        ("AAA", "Å, the first"),
        ("BBB", 'B "two"'),
        ("EEE", "Not a class"),
    ],
    "uploads": [
        (
            key,
            f"00000000-{key}",
            name,
            datetime(
                2025, 1, 1 + key % 2, 23 * (key % 3 == 0), 59, tzinfo=timezone.utc
            ),
        )
        for key, (name, _) in UPLOADS.items()
    ],
    "vcf_lines": [
        row
        for key, (_, lines) in UPLOADS.items()
        for row in _make_line_rows(key, lines)
    ]
    + _make_line_rows(99, EDGE_CASE_LINES),
    "model_variants": MODEL_VARIANTS,
    "model_columns": [(9, "PC1_Chr1"), (2, "PC1_Chr2"), (4, "PC2_Chr2"), (6, "unused")],
    "model_nodes": MODEL_NODES,
}
