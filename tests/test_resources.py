"""Tests for per-task input size, memory use and sorting on synthetic tables."""

import uuid
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from genoloom.datasets import GenotypeMatrix
from genoloom.jobs import loading, merging
from genoloom.operators.counting import count_genotypes_by_population
from genoloom.operators.reshaping import build_sample_vectors
from genoloom.sources import call_files
from genoloom.sources.matrix_csv import (
    read_matrix_csv,
    write_chromosome_csvs,
    write_matrix_csv,
)
from tests.support import make_dataframe, settings


@pytest.fixture
def plain(spark):
    """Yield the session with Spark's default limits for Arrow batch bytes and concurrent file writers."""
    keys = [
        "spark.sql.execution.arrow.maxBytesPerBatch",
        "spark.sql.maxConcurrentOutputFileWriters",
    ]
    with settings(spark, dict.fromkeys(keys, 1)):
        for key in keys:
            spark.conf.unset(key)
        yield spark


def make_two_chromosome_matrix(spark):
    columns = [
        (chrom, col_no, f"{chrom}:{col_no}")
        for chrom in (1, 2)
        for col_no in range(100)
    ]
    rows = [(f"s{n}", chrom, [n % 3] * 100) for n in range(400) for chrom in (1, 2)]
    return GenotypeMatrix(
        make_dataframe(spark, "matrix_columns", columns),
        make_dataframe(spark, "matrix_rows", rows),
    )


@contextmanager
def stages_of(spark):
    """Yield a list that is populated on exit with the metrics of each stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Some stages may no longer be tracked: a long-running session evicts skipped stages first.
    retained_ids = filter(tracker.getStageInfo, stage_ids)
    stages += [
        stage
        for stage in map(store.lastStageAttempt, retained_ids)
        if stage.numCompleteTasks()
    ]


def test_single_csv_file_is_written_in_parallel(spark, tmp_path):
    rows = spark.range(0, 500, 1, 6).selectExpr(
        "concat('é,', id) AS sample_id", "concat(',', id, ',0.5') AS dosages"
    )
    path = tmp_path / "a [b] #1%" / "one.csv"
    with stages_of(spark) as stages, settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        write_matrix_csv(
            rows.filter("id < 100 OR id >= 200"),
            ["ä", "b"],
            str(path),
            single_file=True,
        )
    header, *lines = path.read_text("utf-8").splitlines()
    assert header == ",ä,b" and list(path.parent.iterdir()) == [path]
    assert sorted(lines) == sorted(
        f'"é,{n}",{n},0.5' for n in range(500) if not 100 <= n < 200
    )
    assert all(
        stage.shuffleReadRecords() < 400 for stage in stages if stage.numTasks() == 1
    )


def get_last_write_plan(spark):
    """Return the physical plan of the most recent file write."""
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if "WriteFiles" in plan)


def test_load_matrix_writes_without_sorting(plain, tmp_path):
    path_template = write_chromosome_csvs(
        make_two_chromosome_matrix(plain), f"{tmp_path}/wide"
    )
    with stages_of(plain):
        cells = loading.load_matrix(plain, path_template, f"{tmp_path}/long")
    assert (
        cells.count() == 80_000
        and plain.conf.get(loading.MAX_OPEN_WRITERS_CONF[0], None) is None
    )
    assert "Sort" not in get_last_write_plan(plain)


def make_wide_rows(spark, width=8000):
    """Build a single-partition DataFrame with 16 MB of packed dosages."""
    dosages = F.unhex(F.repeat(F.concat(F.lit("0"), F.col("id") % 3), width)).alias(
        "dosages"
    )
    return spark.range(0, 16_000_000 // width, 1, 1).select(
        F.concat(F.lit("s"), "id").alias("sample_id"), dosages
    )


def measure_max_batch_bytes(df):
    """Return the size in bytes of the largest Arrow batch of `df` sent to a Python worker."""

    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return (
        df.coalesce(1)
        .mapInArrow(measure_batches, "size bigint")
        .agg(F.max("size"))
        .first()[0]
    )


def test_reading_wide_csv_limits_arrow_batch_size(plain, tmp_path):
    (tmp_path / "wide.csv").write_text(
        ",v" * 8000 + "\n" + "".join(f"s{n}{',1' * 8000}\n" for n in range(2000))
    )
    assert (
        measure_max_batch_bytes(read_matrix_csv(plain, f"{tmp_path}/wide.csv").rows)
        < 5 * 2**20
    )


def test_user_configured_batch_limit_is_preserved(plain, tmp_path):
    with settings(plain, {"spark.sql.execution.arrow.maxBytesPerBatch": 2**20}):
        write_matrix_csv(make_wide_rows(plain), ["v"] * 8000, f"{tmp_path}/wide.csv")
        assert measure_max_batch_bytes(make_wide_rows(plain)) < 2 * 2**20


def test_export_filtered_writes_without_sorting(plain, tmp_path):
    pvalues = make_dataframe(
        plain,
        "variant_pvalues",
        [(c, n, f"{c}:{n}", "0.1") for c in (1, 2) for n in range(10)],
    )
    with stages_of(plain):
        cells = loading.export_filtered(
            make_two_chromosome_matrix(plain), pvalues, 5, str(tmp_path)
        )
    assert cells.count() == 4000 and "Sort" not in get_last_write_plan(plain)


def test_counting_wide_rows_limits_arrow_batch_size(plain):
    rows = make_wide_rows(plain).withColumn("chrom", F.lit(1))
    counts = count_genotypes_by_population(
        rows, rows.select("sample_id", F.lit("A").alias("pop"))
    )
    assert counts.select("n_0", "n_1", "n_2").distinct().collect() == [(667, 667, 666)]
    assert measure_max_batch_bytes(rows) < 5 * 2**20


def test_building_sample_vectors_limits_arrow_batch_size(plain):
    header = pa.table({"chrom": [1] * 8000, "col_no": range(8000)})
    assert (
        measure_max_batch_bytes(
            build_sample_vectors(
                make_wide_rows(plain).withColumn("chrom", F.lit(1)), header
            )
        )
        < 5 * 2**20
    )


def test_encoding_call_files_limits_arrow_batch_size(plain, tmp_path, monkeypatch):
    original_encode = call_files._encode

    def encode_with_size_check(names: pa.Array, texts: pa.Array) -> pa.Array:
        if texts.nbytes > 5 * 2**20:
            raise MemoryError("The batch is too large.")
        return original_encode(names, texts)

    monkeypatch.setattr(call_files, "_encode", encode_with_size_check)
    uploads = plain.range(160).selectExpr("id AS upload_id", "'a.vcf.gz' AS file_name")
    lines = uploads.selectExpr(
        "upload_id", "1L AS line_no", "repeat('#', 100000) AS line_text"
    )
    with settings(plain, {"spark.sql.shuffle.partitions": 1}):
        call_files.write_call_files(uploads, lines, f"{tmp_path}/calls")
    assert len(list((tmp_path / "calls").iterdir())) == 160


def test_call_file_listing_avoids_one_task_per_file(spark, tmp_path):
    for i in range(200):
        (tmp_path / f"{i}.vcf").write_text("#\n")
    uploads = call_files.list_uploads(spark, str(tmp_path))
    with stages_of(spark) as stages:
        lines = call_files.read_lines(uploads)
    assert max(stage.numTasks() for stage in stages) < 50 and lines.count() == 200


def test_merge_parallelism_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(merging, "TASK_BYTES", 500)
    records = [f"1\t{pos}\t.\tA\tC\t.\t.\t.\tGT\t0|1" for pos in range(100, 150)]
    lines = make_dataframe(
        spark,
        "vcf_lines",
        [
            (upload_id, line_no, text)
            for upload_id in range(10)
            for line_no, text in enumerate(records)
        ],
    )
    with stages_of(spark) as stages:
        rows = merging.build_common_variant_matrix(lines).rows.collect()
    assert [bytes(row.dosages) for row in rows] == [b"\1" * 50] * 10
    shuffle_task_counts = [
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() >= 500
    ]
    assert len(shuffle_task_counts) == 3 and min(shuffle_task_counts) > 20
