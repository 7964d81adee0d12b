"""Streams reach the batch result whatever the order of arrival, across restarts and replayed batches."""

import gzip
import os
import time
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from genoloom.jobs.scoring import LatestScorer, Scorer, ScoringSettings
from genoloom.plans.shaping import build_range_filter
from genoloom.queries import scoring_sql, streams, streams_sql
from genoloom.sources.tables import Tables
from genoloom.streaming import runner
from genoloom.streaming.folders import score_arriving_files
from genoloom.streaming.uploads import upsert_last_calls
from tests.awkward import make_vcf_record
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    link_missing_tables,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

CASES = [
    (streams.score_uploads_stream, "uploads", scoring_sql.UPLOAD_OUTCOMES),
    (streams.stream_last_call_upsert, "vcf_lines", streams_sql.CURRENT_CALLS),
    (streams.stream_evidence_counts, "vcf_lines", streams_sql.EVIDENCE_COUNTS),
    (streams.stream_daily_intake, "uploads", streams_sql.DAILY_INTAKE),
    (streams.stream_top_variants, "variant_pvalues", streams_sql.CURRENT_TOP_VARIANTS),
    (streams.stream_variant_statistics, "matrix_rows", streams_sql.VARIANT_STATISTICS),
]


def wait_for_batches(watch, table, count):
    deadline = time.monotonic() + 300
    while len(list(table.glob("batch_id=*"))) < count:
        assert not watch.awaitTermination(1) and time.monotonic() < deadline


@pytest.mark.parametrize(
    ("query", "source", "sql"), CASES, ids=[query.__name__ for query, _, _ in CASES]
)
def test_stream_survives_stops_and_a_crash_after_writing(
    spark, supplied_tables, tmp_path, query, source, sql
):
    whole = pq.read_table(f"{supplied_tables}/{source}.parquet")
    deliveries = np.array_split(np.random.default_rng(0).permutation(len(whole)), 3)
    inbox = tmp_path / f"{source}.parquet"
    inbox.mkdir()
    folder = link_missing_tables(tmp_path, supplied_tables)

    def deliver_and_run(number):
        pq.write_table(whole.take(deliveries[number]), inbox / f"{number}.parquet")
        return query(spark, folder, output=str(tmp_path / "result"))

    def write_then_crash(rows, path, batch_id, add_batch=runner.add_batch):
        add_batch(rows, path, batch_id)
        raise RuntimeError("made-up crash")

    deliver_and_run(0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(runner, "add_batch", write_then_crash)
        deliver_and_run(1)
    expected = run_sql(sql, supplied_tables)
    assert_same_rows(deliver_and_run(2).toArrow(), expected)
    assert_same_rows(
        query(spark, folder, output=str(tmp_path / "result")).toArrow(), expected
    )


def test_arriving_files_are_scored_once(spark, awkward_tables, tmp_path):
    inbox = tmp_path / "in [box]"
    (inbox / "later").mkdir(parents=True)
    text = f"{make_vcf_record('1', '100', 'A', 'G')}\n".encode()
    scorer = Scorer.load(
        Tables(spark, awkward_tables).model, settings=ScoringSettings(min_calls=2)
    )

    def catch_up():
        outcomes = score_arriving_files(
            spark, str(inbox), scorer, str(tmp_path / "result"), 2
        ).catch_up()
        rows = collect_sorted_rows(outcomes, "upload_id", "status", "matched_lines")
        return [(uri.rsplit("/", 1)[1], *rest) for uri, *rest in rows]

    (inbox / "a b.vcf").write_bytes(text * 2)
    assert catch_up() == [("a%20b.vcf", "scored", 2)]
    (inbox / "b.txt").write_bytes(text * 2)
    (inbox / "c.vcf").write_bytes(text)
    (inbox / "cut é.vcf.gz").write_bytes(gzip.compress(text * 3)[:-9])
    (inbox / "later" / "d.vcf.gz").write_bytes(gzip.compress(text * 3))
    assert catch_up() == [
        ("a%20b.vcf", "scored", 2),
        ("b.txt", "bad_file_type", None),
        ("c.vcf", "too_few_calls", 1),
        ("cut%20é.vcf.gz", "damaged_file", None),
        ("d.vcf.gz", "scored", 3),
    ]


def test_a_running_watch_finds_hidden_and_empty_files_that_come_alone(
    spark, awkward_tables, tmp_path
):
    (inbox := tmp_path / "inbox").mkdir()
    scorer = Scorer.load(
        Tables(spark, awkward_tables).model, settings=ScoringSettings(min_calls=1)
    )
    job = score_arriving_files(spark, str(inbox), scorer, str(tmp_path / "result"))

    def crash(rows, path, batch_id):
        raise RuntimeError("made-up crash")

    (inbox / ".hidden.vcf").write_text(make_vcf_record("1", "100", "A", "G"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(runner, "add_batch", crash)
        job.catch_up()
    watch = job.start("1 second")
    try:
        wait_for_batches(watch, tmp_path / "result", 1)
        (inbox / "empty.vcf").touch()
        wait_for_batches(watch, tmp_path / "result", 2)
    finally:
        watch.stop()
    (inbox / "_late.txt").write_text("x")
    assert collect_sorted_rows(job.catch_up(), "status") == [
        ("bad_file_type",),
        ("scored",),
        ("too_few_calls",),
    ]


def test_a_running_watch_takes_up_a_newly_published_model(
    spark, awkward_tables, tmp_path
):
    (inbox := tmp_path / "inbox").mkdir()
    saved = Tables(spark, awkward_tables).model
    models = str(tmp_path / "models")

    def publish_model_that_always_says(pop):
        leaves = F.expr(
            f"if(leaf_probs IS NULL, NULL, array(named_struct('pop', '{pop}', 'prob', 1D)))"
        )
        Tables(spark, models).install_model(
            replace(saved, nodes=saved.nodes.withColumn("leaf_probs", leaves)), True
        )

    def deliver(number):
        (file := tmp_path / f"{number}.vcf").write_text(
            make_vcf_record("1", "100", "A", "G")
        )
        file.rename(inbox / file.name)
        wait_for_batches(watch, tmp_path / "result", number)

    publish_model_that_always_says("OLD")
    scorer = LatestScorer(spark, models, settings=ScoringSettings(min_calls=1))
    assert scorer.current() is scorer.current()
    job = score_arriving_files(spark, str(inbox), scorer, str(tmp_path / "result"))
    watch = job.start("1 second")
    try:
        deliver(1)
        publish_model_that_always_says("NEW")
        deliver(2)
    finally:
        watch.stop()
    assert [
        pop for _, pop in collect_sorted_rows(job.read(), "upload_id", "dominant_pop")
    ] == ["OLD", "NEW"]


def test_a_batch_adds_its_own_calls_and_leaves_earlier_ones_alone_however_old_its_file(
    spark, awkward_tables, tmp_path
):
    (tmp_path / "vcf_lines.parquet").mkdir()
    variants = Tables(spark, awkward_tables).read("model_variants")
    job = upsert_last_calls(
        Tables(spark, str(tmp_path)).stream("vcf_lines", 1),
        variants,
        str(tmp_path / "calls"),
    )

    def deliver_and_run(line_no, gt, changed_at):
        path = tmp_path / "vcf_lines.parquet" / f"{line_no}.parquet"
        pq.write_table(
            make_arrow_table(
                "vcf_lines", [(7, line_no, make_vcf_record("1", "100", "A", "G", gt))]
            ),
            path,
        )
        os.utime(path, (changed_at, changed_at))
        return collect_sorted_rows(job.catch_up(), "line_no", "code"), set(
            tmp_path.glob("calls/batch_id=*/*.parquet")
        )

    first, early_files = deliver_and_run(9, "1/1", time.time())
    second, files = deliver_and_run(2, "0/1", time.time() - 400 * 86_400)
    assert first == second == [(9, 2)] and early_files < files
    stored = pq.read_table(tmp_path / "calls", columns=["batch_id", "line_no"])
    assert stored.to_pydict() == {"batch_id": [0, 1], "line_no": [9, 2]}


def test_a_late_upload_does_not_widen_the_scan_to_all_since(spark, supplied_tables):
    batch = make_dataframe(
        spark, "upload_id bigint", [(key,) for key in [3, *range(90_000, 90_100)]]
    )
    near = build_range_filter(batch, "upload_id")
    assert spark.range(100_000).toDF("upload_id").filter(near).count() == 101
    scan = get_physical_plan(Tables(spark, supplied_tables).vcf_lines.filter(near))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(upload_id,3)" in scan
    scattered = spark.range(500).selectExpr("xxhash64(id) as upload_id")
    assert scattered.filter(build_range_filter(scattered, "upload_id")).count() == 500
