"""Tests for readers and writers, using synthetic files."""

import csv
import gzip
import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from genoloom.functions.vectors import unpack
from genoloom.jobs import loading
from genoloom.plans.staging import HEADROOM_SETTING
from genoloom.queries.catalog import all_queries
from genoloom.queries.cohort import anova_per_variant
from genoloom.queries.files import export_filtered_genotypes
from genoloom.sources import call_files, matrix_csv, raw_files, storage
from genoloom.sources.batches import add_batch, read_batches
from genoloom.sources.matrix_csv import (
    read_chromosome_csvs,
    read_matrix_csv,
    write_chromosome_csvs,
)
from genoloom.sources.panel_tsv import read_panel_tsv
from genoloom.sources.pvalue_csv import PValueColumns, read_pvalue_csv, read_pvalue_csvs
from genoloom.sources.storage import replace_table
from genoloom.sources.tables import Tables
from tests import awkward
from tests.support import (
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def folder(tmp_path):
    """Create a directory whose name needs escaping in glob patterns and URIs."""
    path = tmp_path / "run [7] é+%"
    path.mkdir()
    return path


def unpack_matrix_rows(matrix):
    return matrix.rows.withColumn("dosages", unpack("dosages"))


def read_numbered_lines(spark, folder):
    return call_files.add_line_numbers(
        call_files.read_call_folder(spark, str(folder))[1]
    )


def write(path: Path, content: str | bytes) -> str:
    data = content.encode() if isinstance(content, str) else content
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    return str(path)


@pytest.mark.parametrize("name", ["matrix.csv", "matrix.csv.gz"])
def test_matrix_csv_handles_third_party_formatting(spark, folder, name):
    text = '\N{BOM}"sample, id",a,a,"x,""y"" "\r\ns1,0,1.0,NA\r\n\r\n"s, ""2""",,-1, 2\r\ns3\r\ns4,2'
    matrix = read_matrix_csv(spark, write(folder / name, text), 5)
    assert collect_sorted_rows(matrix.columns) == [
        (5, 0, "a"),
        (5, 1, "a"),
        (5, 2, 'x,"y" '),
    ]
    expected = {'s, "2"': [None, -1, 2], "s1": [0, 1, None], "s3": [], "s4": [2]}
    assert collect_sorted_rows(unpack_matrix_rows(matrix)) == [
        (sample_id, 5, dosages) for sample_id, dosages in expected.items()
    ]


def test_matrix_csv_reads_very_wide_rows_across_input_splits(spark, folder):
    width = 160_000
    lines = [
        ",".join(["", *(f"v{col_idx}" for col_idx in range(width))]),
        *(f"s{n}" + f",{n}" * width for n in range(3)),
    ]
    with settings(spark, {MAX_PARTITION_BYTES_KEY: 200_000}):
        matrix = read_matrix_csv(spark, write(folder / "wide.csv", "\n".join(lines)))
        assert matrix.columns.count() == width
        assert collect_sorted_rows(
            unpack_matrix_rows(matrix), "sample_id", "dosages"
        ) == [(f"s{n}", [n] * width) for n in range(3)]


@pytest.mark.parametrize(
    ("call_within", "dosages"),
    [
        (0, [None, None, None, None, None, None, None, 1, None, 2]),
        (0.1, [0, 1, 1, None, None, 2, 0, 1, None, 2]),
        (0.5, [0, 1, 1, 1, 1, 2, 0, 1, None, 2]),
    ],
)
def test_fractional_dosages_are_rounded_within_tolerance_and_null_otherwise(
    spark, folder, call_within, dosages
):
    path = write(
        folder / "estimates.csv",
        ",v" * 10 + '\ns1,1e-3,0.9,1.1,1.101,.5,"1.95",-0.02,+1,NA,2\ns2',
    )
    matrix = read_matrix_csv(spark, path, call_within=call_within)
    assert collect_sorted_rows(unpack_matrix_rows(matrix), "sample_id", "dosages") == [
        ("s1", dosages),
        ("s2", []),
    ]


@pytest.mark.parametrize("cell", ["inf", "127.5", "-128", "A/G"])
def test_rounding_rejects_invalid_dosage_or_tolerance(spark, folder, cell):
    path = write(folder / "estimates.csv", f",a\ns1,{cell}")
    with pytest.raises(Exception, match="is not a dosage"):
        read_matrix_csv(spark, path, call_within=0.5).rows.collect()
    with pytest.raises(ValueError, match="between 0 and 0.5"):
        read_matrix_csv(spark, path, call_within=0.6)


def test_matrix_csv_errors(spark, folder, monkeypatch):
    monkeypatch.setattr("genoloom.sources.storage.MAX_HEADER_BYTES", 100_000)
    with pytest.raises(ValueError, match="does not end within"):
        read_matrix_csv(spark, write(folder / "endless.csv", ",a" * 60_000))
    with pytest.raises(FileNotFoundError):
        read_matrix_csv(spark, str(folder / "absent.csv"))
    with pytest.raises(ValueError, match="no header"):
        read_matrix_csv(spark, write(folder / "empty.csv", ""))
    with pytest.raises(Exception, match="is not a dosage"):
        read_matrix_csv(spark, write(folder / "half.csv", ",a\ns1,0.5")).rows.collect()
    write(folder / "parts" / "one.csv", ",a,b\ns1,0,1")
    write(folder / "parts" / "two.csv", ",b,a\ns2,0,1")
    with pytest.raises(Exception, match="Unexpected header line"):
        read_matrix_csv(spark, str(folder / "parts")).rows.collect()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("a,b,c\ns1,0,1,2", "s1 has more cells"),
        (',a\n"s\r1",0', "line break"),
        (',"x\ny"\ns1,0', "line break"),
    ],
)
def test_matrix_csv_rejects_extra_cells_and_embedded_line_breaks(
    spark, folder, text, complaint
):
    with pytest.raises(Exception, match=complaint):
        read_matrix_csv(spark, write(folder / "matrix.csv", text)).rows.collect()


@pytest.mark.parametrize(
    ("query", "sample_id", "snp_id"),
    [
        ("filter_combine_chromosomes", "s\r1", "x"),
        ("filter_combine_chromosomes", "s1", "x\ny"),
        ("ingest_matrix_csv", "s\r1", "x"),
        ("ingest_panel_tsv", "s\r1", "x"),
        ("ingest_pvalue_csv", "s1", "x\ny"),
    ],
)
def test_writers_reject_ids_with_line_breaks(spark, tmp_path, query, sample_id, snp_id):
    tables = {
        "matrix_columns": [(1, 0, snp_id)],
        "matrix_rows": [(sample_id, 1, [1])],
        "sample_panel": [(sample_id, "A", None, None)],
        "variant_pvalues": [(1, 5, snp_id, "0.1")],
    }
    with pytest.raises(Exception, match="must not hold a line break"):
        all_queries()[query](spark, write_tables(tmp_path, tables)).collect()


def test_chromosome_csvs_are_plain_csv_and_round_trip(
    spark, awkward_tables, folder, monkeypatch
):
    for name, size in {
        "PART_CELLS": 1,
        "MIN_PART_LINES": 3,
        "_IDS_PER_SEGMENT": 2,
    }.items():
        monkeypatch.setattr(matrix_csv, name, size)
    matrix = Tables(spark, awkward_tables).matrix
    # With zero headroom, any attempt to collect or broadcast a header would fail.
    with settings(spark, {HEADROOM_SETTING: 0}):
        path_template = write_chromosome_csvs(matrix, str(folder / "out"))
    part_files = list((folder / "out" / "chrom=1").glob("part-*"))
    assert len(part_files) > 1
    for part_file in part_files:
        assert next(csv.reader(part_file.read_text().splitlines())) == [
            "",
            *awkward.HEADERS[1],
        ]
    reloaded = read_chromosome_csvs(spark, path_template)
    assert collect_sorted_rows(unpack_matrix_rows(reloaded)) == collect_sorted_rows(
        matrix.rows
    )
    assert collect_sorted_rows(reloaded.columns) == collect_sorted_rows(matrix.columns)


def test_p_value_columns_are_resolved_in_each_file(spark, folder, caplog):
    write(
        folder / "chr1" / "p1.csv",
        'CHROM,POS,SNP,P_Value\n9,5,"\'a\' ",0.1\n9,6,,"0,2"',
    )
    write(folder / "chr12" / "p12.csv", "P_Value,x,id,more\n0.3,,b")
    write(folder / "chr2" / "p2.csv", "a,b,c,p_value\n1,2,3,4")
    with pytest.raises(
        ValueError, match=r"chromosomes \[2\]: There is no column 'P_Value'"
    ):
        loading.load_pvalues(
            spark, f"{folder}/chr{{}}/p{{}}.csv", str(folder / "stored")
        )
    pvalues_df = read_pvalue_csvs(spark, f"{folder}/chr{{}}/p{{}}.csv", skip_unfit=True)
    assert collect_sorted_rows(pvalues_df) == [
        (1, "'a' ", "0.1"),
        (1, None, "0,2"),
        (12, "b", "0.3"),
    ]
    assert "Skipping the p-values of chromosomes [2]" in caplog.text


@pytest.mark.parametrize(
    ("choice", "error"),
    [
        ("snp", ValueError),
        (2, ValueError),
        (-1, ValueError),
        (1.0, TypeError),
        (True, TypeError),
    ],
)
def test_invalid_column_selector_is_rejected(spark, folder, choice, error):
    path = write(folder / "p1.csv", "SNP,P_Value\na,0.1")
    assert collect_sorted_rows(
        read_pvalue_csv(spark, path, 1, PValueColumns("SNP", 1))
    ) == [(1, "a", "0.1")]
    with pytest.raises(error):
        read_pvalue_csv(spark, path, 1, PValueColumns(choice))
    with pytest.raises(error):
        read_pvalue_csvs(spark, f"{folder}/p{{}}.csv", columns=PValueColumns(0, choice))


def test_non_numeric_p_values_are_quarantined_and_counted(spark, folder, caplog):
    write(folder / "p3.csv", "c,pos,SNP,P_Value\n3,1,a,0.1\n3,2,b,NA\n3,3,c,")
    valid_df = loading.load_pvalues(
        spark, f"{folder}/p{{}}.csv", str(folder.parent / "stored")
    )
    assert collect_sorted_rows(valid_df) == [(3, "a", 0.1)]
    quarantined_df = spark.read.parquet(
        str(folder.parent / "stored" / "kind=set_aside")
    )
    assert collect_sorted_rows(quarantined_df, "snp_id", "text") == [
        ("b", "NA"),
        ("c", None),
    ]
    assert "{3: 2}" in caplog.text


def test_panel_columns_are_resolved_by_name(spark, folder):
    path = write(
        folder / "panel", "gender\tpop\tsample\t\t\nf\tNA\t s1\nm\t\ts2\t\t\textra"
    )
    assert collect_sorted_rows(read_panel_tsv(spark, path)) == [
        (" s1", "NA"),
        ("s2", None),
    ]
    with pytest.raises(ValueError, match=r"lacks the columns \['pop'\]"):
        read_panel_tsv(spark, write(folder / "other", "sample\tPop\ns1\tA"))


@pytest.mark.parametrize(
    "record",
    ['"s\n1",A,f', 's1,"A\r\nB",f', 's1,A,"f\rm"', 's1,"A\n\n""B""\n",f', 's1,"A,f'],
)
def test_multiline_input_records_are_rejected(spark, folder, record):
    text = f"sample,pop,gender\ns0,A,m\n{record}\ns2,B,f"
    pvalues_df = read_pvalue_csv(
        spark, write(folder / "p1.csv", text), 1, PValueColumns(0, 1)
    )
    for df in (
        pvalues_df,
        read_panel_tsv(spark, write(folder / "panel", text.replace(",", "\t"))),
    ):
        with pytest.raises(Exception, match="line break or an unclosed quote"):
            df.collect()


def test_literal_quotes_are_preserved_even_in_short_rows(spark, folder):
    path = write(folder / "panel", 'sample\tpop\tgender\ns"1\tA\n"s""2"\tB\ns3"\tC\tf')
    assert collect_sorted_rows(read_panel_tsv(spark, path)) == [
        ('s"1', "A"),
        ('s"2', "B"),
        ('s3"', "C"),
    ]


def test_part_files_with_mismatched_headers_are_rejected(spark, folder):
    write(folder / "parts" / "one", "\N{BOM}sample\tpop\ta.b `c`\r\ns1\tA\tx")
    assert collect_sorted_rows(read_panel_tsv(spark, str(folder / "parts"))) == [
        ("s1", "A")
    ]
    write(folder / "parts" / "two", "pop\tsample\ta.b `c`\nB\ts2\tx")
    with pytest.raises(Exception, match="header does not conform"):
        read_panel_tsv(spark, str(folder / "parts")).collect()


def test_conflicting_labels_fail_load_even_for_ungenotyped_sample(spark, folder):
    path = write(folder / "panel", "sample\tpop\ns1\tA\ns2\tA\ns2\tB")
    with pytest.raises(Exception, match="s2 has two different labels"):
        loading.load_labels(
            spark,
            path,
            make_dataframe(spark, "matrix_rows", [("s1", 1, [])]),
            str(folder / "labels"),
        )


def test_line_order_is_preserved_across_splits_and_gzip_members(
    spark, folder, monkeypatch
):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 2001)]
    text = "\n".join(lines) + "\n"
    write(folder / "a.vcf", text)
    write(folder / "deeper" / "a.vcf", text)
    (folder / "b.vcf.gz").write_bytes(
        gzip.compress(text[:9000].encode()) + gzip.compress(text[9000:].encode())
    )
    write(folder / "c.VCF", text)
    monkeypatch.setattr(raw_files, "BLOCK_BYTES", 300)
    with settings(
        spark,
        {
            MAX_PARTITION_BYTES_KEY: 1009,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 77,
        },
    ):
        numbered_rows = collect_sorted_rows(read_numbered_lines(spark, folder))
        uploads_df, raw_lines_df = call_files.read_call_folder(spark, str(folder))
        raw_rows = collect_sorted_rows(
            raw_lines_df.filter("damaged is null").drop("damaged")
        )
    assert [row[1:] for row in numbered_rows] == list(enumerate(lines, 1)) * 3
    assert [row[::2] for row in raw_rows] == [row[::2] for row in numbered_rows]
    upload_rows = collect_sorted_rows(uploads_df, "file_name", "upload_id")
    assert [name for name, _ in upload_rows] == ["a.vcf", "a.vcf", "b.vcf.gz", "c.VCF"]
    assert {upload_id for _, upload_id in upload_rows[:3]} == {
        row[0] for row in raw_rows
    }


@pytest.mark.parametrize("name", ["a.vcf", "a.vcf.gz"])
def test_undecodable_bytes_are_dropped(spark, folder, name):
    # Deliberately invalid UTF-8.
    lines = [
        b"a\xffb\xc3",
        b"\xe2\x82\t\xef\xbf\xbd\x80 caf\xc3\xa9",
        b"\xed\xa0\x80\xc0\xafx",
        b"\xef\xbf\xef\xbf\xbd\r",
    ]
    write(folder / name, b"\n".join(lines))
    actual = collect_sorted_rows(
        read_numbered_lines(spark, folder), "line_no", "line_text"
    )
    assert actual == [
        (line_no, line.decode(errors="ignore")) for line_no, line in enumerate(lines, 1)
    ]


@pytest.mark.parametrize("mark", ["\N{BOM}", ""])
def test_bom_and_lines_longer_than_input_split_are_preserved(spark, folder, mark):
    lines = [f"{mark}#CHROM", "x" * 35, "", "\N{BOM}a\rb\r", "last"]
    write(folder / "a.vcf", "\n".join(lines))
    with settings(spark, {MAX_PARTITION_BYTES_KEY: 10}):
        assert collect_sorted_rows(
            read_numbered_lines(spark, folder / "a.vcf"), "line_no", "line_text"
        ) == list(enumerate(lines, 1))


def test_each_file_is_read_once_using_native_reader_where_supported(spark, folder):
    native_names = [
        f"a{char}41.vcf" for char in " !\"#$%&'()*+,-.;<=>?@[\\]^_`{|}~"
    ] + ["k=v/a.vcf"]
    fallback_names = [
        "_a.vcf",
        ".a.vcf",
        "_k=v.vcf",
        "a:b.vcf",
        "a:b/c.vcf",
        "é.vcf",
        "é\xa0.vcf",
        "_spark_metadata/0.vcf",
    ]
    fallback_names += ["a\tb.vcf", "a._COPYING_/b.vcf", "b.vcf.gz"]
    file_contents = {
        **{name: name for name in native_names + fallback_names},
        "marked.vcf": "\N{BOM}marked",
    }
    for name, text in file_contents.items():
        write(folder / name, text)
    uploads_df, lines_df = call_files.read_call_folder(spark, str(folder))
    assert "FileScan text" in get_physical_plan(lines_df)
    actual = collect_sorted_rows(
        lines_df.join(uploads_df, "upload_id", "full"),
        "line_text",
        "file_name",
        "as_text",
    )
    assert actual == sorted(
        (text, name.rpartition("/")[2], name in native_names)
        for name, text in file_contents.items()
    )


def test_corrupt_file_is_logged_and_not_partially_loaded(spark, folder, caplog):
    (folder / "cut.vcf.gz").write_bytes(gzip.compress(b"line\n" * 100_000)[:-12])
    write(folder / "whole.vcf.gz", "kept\n")
    assert collect_sorted_rows(read_numbered_lines(spark, folder), "line_text") == [
        ("kept",)
    ]
    assert "Leaving out 1 damaged files" in caplog.text and "cut.vcf.gz" in caplog.text


def test_uploads_are_restored_as_files(spark, awkward_tables, folder):
    tables = Tables(spark, awkward_tables)
    output_dir = folder / "uploads"
    call_files.write_call_files(
        tables.read("uploads"), tables.read("vcf_lines"), str(output_dir)
    )
    paths_by_id = {int(path.name.split("_")[0]): path for path in output_dir.iterdir()}
    assert set(paths_by_id) == {
        upload_id for upload_id, (name, _) in awkward.UPLOADS.items() if name
    }
    for upload_id, path in paths_by_id.items():
        name, lines = awkward.UPLOADS[upload_id]
        content = (
            gzip.decompress(path.read_bytes())
            if name.endswith(".gz")
            else path.read_bytes()
        )
        assert path.name.endswith(name[-7:]) and content.decode() == "".join(
            f"{line}\n" for line in lines
        )
    with pytest.raises(FileExistsError):
        call_files.write_call_files(
            tables.read("uploads"), tables.read("vcf_lines"), str(output_dir)
        )


def test_second_export_replaces_first_for_spark_and_pyarrow_readers(
    spark, awkward_tables, tmp_path
):
    first = collect_sorted_rows(
        export_filtered_genotypes(spark, awkward_tables, 100, str(tmp_path))
    )
    assert {row[2] for row in first} == {1, 2, 7}
    second = collect_sorted_rows(
        export_filtered_genotypes(spark, awkward_tables, 1, str(tmp_path))
    )
    assert second == collect_sorted_rows(
        export_filtered_genotypes(spark, awkward_tables, 1)
    ) and len(second) < len(first)
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/filtered_genotypes"),
            *loading.FILTERED_COLUMNS,
        )
        == second
    )
    backup_path, current_path = sorted(tmp_path.iterdir())
    assert (len(pq.read_table(backup_path)), len(pq.read_table(current_path))) == (
        len(first),
        len(second),
    )


def test_interrupted_replace_preserves_existing_table(spark, folder):
    replace_table(spark.range(3), str(folder), "table")
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('interrupted'), id) as id"
    )
    with pytest.raises(Exception, match="interrupted"):
        replace_table(failing_df, str(folder), "table")
    assert len(pq.read_table(folder / "table")) == 3
    assert replace_table(spark.range(5), str(folder), "table").count() == 5


@pytest.mark.parametrize("failing_step", range(4))
def test_multi_output_replace_rolls_back_on_failure(
    spark, tmp_path, monkeypatch, failing_step
):
    step_counter = itertools.count()
    original_rename = storage._rename

    def replace_outputs(text):
        with storage.replacing(
            spark, str(tmp_path), "table", "documents"
        ) as staging_dir:
            for name in ("table", "documents"):
                write(Path(staging_dir, name), text)

    def fail_rename_once(spark, path, new_path):
        if next(step_counter) == failing_step:
            raise OSError("made-up failure")
        original_rename(spark, path, new_path)

    replace_outputs("earlier")
    monkeypatch.setattr(storage, "_rename", fail_rename_once)
    with pytest.raises(OSError, match="made-up failure"):
        replace_outputs("new")
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "table": "earlier",
        "documents": "earlier",
    }
    replace_outputs("new")
    assert [path.read_text() for path in sorted(tmp_path.iterdir())] == [
        "earlier",
        "earlier",
        "new",
        "new",
    ]


def test_batches_are_written_once_and_visible_only_after_commit(spark, folder):
    path = str(folder / "table")
    assert collect_sorted_rows(read_batches(spark, path, "id bigint")) == []
    add_batch(spark.range(2), path, 0)
    with pytest.raises(FileExistsError):
        add_batch(spark.range(5), path, 0)
    with pytest.raises(Exception, match="interrupted"):
        add_batch(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('interrupted'), id) as id"
            ),
            path,
            1,
        )
    assert collect_sorted_rows(read_batches(spark, path, "id bigint")) == [
        (0, 0),
        (1, 0),
    ]
    add_batch(spark.range(1), path, 1)
    assert pq.read_table(path).to_pydict() == {"id": [0, 1, 0], "batch_id": [0, 0, 1]}
