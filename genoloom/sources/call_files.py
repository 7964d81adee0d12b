"""Read and write folders of plain or gzip-compressed VCF call files.

Spark's text source reads plain files of any size in splits. However, file names and contents are user-supplied, and
must never cause a file to be lost or block other files. Spark ignores names that start with '_' or '.', fails on a
colon, strips a leading byte order mark, and cannot report a corrupt gzip stream as a row. The listing step therefore
checks each file's name and first three bytes, and each affected file is read in full by a single task.

Lines are split on line feeds and invalid UTF-8 bytes are dropped. They are otherwise unchanged.
"""

from __future__ import annotations

import codecs
import gzip
import logging
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genoloom.functions.uploads import is_call_file
from genoloom.plans.joins import lookup_join
from genoloom.plans.shaping import (
    by_default,
    limit_arrow_batch_size,
    get_shuffle_partitions,
)
from genoloom.plans.staging import (
    collect_bounded,
    create_local_dataframe,
    materialize,
    new_staging_path,
)
from genoloom.sources.raw_files import (
    FILE_ENTRY_SCHEMA,
    RAW_LINE_SCHEMA,
    first_bytes,
    open_folders,
    resolve_filesystem,
    read_whole,
)
from genoloom.sources.storage import (
    UNLIMITED_FILE_AGE_OPTIONS,
    absolute_uri,
    exists,
    literal_path,
    require_paths_absent,
    store,
)

log = logging.getLogger(__name__)

TASK_BYTES = 64 * 2**20
MAX_NAMED_FILES = 1_000_000
LINES_PER_STAGED_FILE = 500_000
LINES_PER_SEGMENT = 4096
MAX_NAME_SUFFIX_LENGTH = 40
_BYTES_PER_ENTRY = 64
# Paths that Spark treats as hidden or cannot open. Support for non-ASCII names depends on the system locale.
_SPECIAL_PATH_PATTERN = r"/[._]|\._COPYING_(/|$)|[^ -9;-~]"


def _drop_invalid_utf8(line: Column) -> Column:
    """Drop invalid UTF-8 bytes. A line feed, which no line contains, is the placeholder for existing U+FFFD."""
    replacement = F.lit("\N{REPLACEMENT CHARACTER}")
    placeholder = F.lit("\n")
    repaired = F.make_valid_utf8(F.replace(line, replacement, placeholder))
    return F.when(F.is_valid_utf8(line), line).otherwise(
        F.replace(F.replace(repaired, replacement, F.lit("")), placeholder, replacement)
    )


def _root_uri(spark: SparkSession, folder: str) -> str:
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    return absolute_uri(spark, folder)


def _has_supported_path(root: str) -> Column:
    relative_path = F.substr("uri", F.lit(len(root.rstrip("/")) + 1))
    return ~F.concat_ws("/", relative_path, "file_name").rlike(_SPECIAL_PATH_PATTERN)


def _to_glob_pattern(uri: str) -> str:
    """Return a glob matching only this path. Given a plain path, Spark would list files from `_spark_metadata`."""
    return literal_path(unquote(uri)) + "{/}"


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the top level of `folder` in one task, then list its subfolders recursively in parallel."""
    entries = create_local_dataframe(
        spark, [{"uri": _root_uri(spark, folder)}], FILE_ENTRY_SCHEMA
    )
    entries = entries.mapInArrow(
        partial(open_folders, recursive=False), FILE_ENTRY_SCHEMA
    ).repartition(get_shuffle_partitions(spark), "uri")
    return entries.mapInArrow(partial(open_folders, recursive=True), FILE_ENTRY_SCHEMA)


def stream_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream `FILE_ENTRY_SCHEMA` rows for new files under `folder`, without opening the files.

    Excludes the files returned by `list_skipped_files`.
    """
    root = _root_uri(spark, folder)
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        **UNLIMITED_FILE_AGE_OPTIONS,
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = reader.load(_to_glob_pattern(root), "binaryFile", schema).select(
        F.col("_metadata.file_path").alias("uri"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length").alias("size"),
        (1000 * F.unix_micros("modificationTime")).alias("modified_ns"),
    )
    return files.filter(_has_supported_path(root) & (F.col("size") > 0))


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under `folder` that `stream_files` skips: empty files and those with unsupported paths."""
    return _list_files(spark, folder).filter(
        ~_has_supported_path(absolute_uri(spark, folder)) | (F.col("size") == 0)
    )


def files_to_uploads(files: DataFrame, folder: str) -> DataFrame:
    """Convert file entries under `folder` to uploads.

    Adds upload_id (the URI), job_id (the URI's MD5 hash) and as_text (whether to use Spark's text source).
    """
    spark = files.sparkSession
    is_plain = F.col("file_name").endswith(".vcf") & _has_supported_path(
        absolute_uri(spark, folder)
    )
    leading_bytes = F.arrow_udf(first_bytes, "binary")(F.when(is_plain, F.col("uri")))
    upload_columns = {
        "upload_id": F.col("uri"),
        "job_id": F.md5("uri"),
        "as_text": is_plain & (leading_bytes != F.lit(codecs.BOM_UTF8)),
    }
    return materialize(
        files.repartition(get_shuffle_partitions(spark), "uri").withColumns(
            upload_columns
        )
    )


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under `folder` as an upload, regardless of its name.

    The result has the `FILE_ENTRY_SCHEMA` columns plus those added by `files_to_uploads`.
    """
    return files_to_uploads(_list_files(spark, folder), folder)


def _scan_text(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Scan plain VCF files. One task reads each split in order, so row ids are consecutive within a split."""
    # Limit listing parallelism; Spark would otherwise launch one task per path just to look it up.
    with by_default(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_shuffle_partitions(spark),
    ):
        lines = spark.read.text(
            patterns, lineSep="\n", pathGlobFilter="*.vcf", recursiveFileLookup=True
        )
    # Spark pushes down the file name filter, so excluded files are never opened.
    return lines.filter(~F.col("_metadata.file_name").contains(":")).select(
        F.col("_metadata.file_path").alias("upload_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )


def read_lines(uploads: DataFrame, folder: str | None = None) -> DataFrame:
    """Read the call files in `uploads` in one pass, returning upload_id, line_no, line_text and damaged.

    Pass `folder` if `uploads` covers all its files. Otherwise the paths are collected to the driver, which is suitable
    for a batch of files. line_no is a struct sort key within each file, since scoring only needs line order. `damaged`
    is set only on the trailing marker row, without text, that is emitted for a corrupt gzip file.
    """
    spark = uploads.sparkSession
    unsplittable = uploads.filter(is_call_file(F.col("file_name")) & ~F.col("as_text"))
    is_plain = F.col("file_name").endswith(".vcf")
    lookup_size = F.sum(F.when(is_plain, F.octet_length("uri") + _BYTES_PER_ENTRY))
    n_files, n_bytes, lookup_bytes = unsplittable.agg(
        F.count("*"), F.zeroifnull(F.sum("size")), lookup_size
    ).first()
    n_tasks = min(
        max(n_files, 1), max(get_shuffle_partitions(spark), n_bytes // TASK_BYTES)
    )
    lines = (
        unsplittable.select("uri")
        .repartition(n_tasks, "uri")
        .mapInArrow(read_whole, RAW_LINE_SCHEMA)
    )
    lines = lines.withColumns(
        {"split": F.lit(0).cast("bigint"), "line": F.col("line").cast("string")}
    )

    if folder:
        scanned = _scan_text(spark, [_to_glob_pattern(absolute_uri(spark, folder))])
        if lookup_bytes:
            already_read = unsplittable.filter(is_plain).select("upload_id")
            join_keys = ["upload_id"]
            scanned = lookup_join(
                scanned,
                already_read,
                join_keys,
                "left_anti",
                salt_by=["split"],
                lookup_bytes=lookup_bytes,
            )
        lines = lines.unionByName(scanned, allowMissingColumns=True)
    elif uris := collect_bounded(
        uploads.filter("as_text").select("uri"), MAX_NAMED_FILES, "files"
    )["uri"].to_pylist():
        scanned = _scan_text(spark, [literal_path(unquote(uri)) for uri in uris])
        lines = lines.unionByName(scanned, allowMissingColumns=True)
    text = _drop_invalid_utf8(F.col("line")).alias("line_text")
    return lines.select(
        "upload_id", F.struct("split", "row").alias("line_no"), text, "damaged"
    )


def read_call_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the uploads under `folder` and their lines, ready for scoring."""
    uploads = list_uploads(spark, folder)
    return uploads, read_lines(uploads, folder)


def add_line_numbers(lines: DataFrame, uploads: DataFrame | None = None) -> DataFrame:
    """Replace line_no in the output of `read_lines` with the 1-based line number within each file.

    If `uploads` is given, each file's upload_id is looked up there by uri. Corrupt files are logged and dropped
    entirely. Each split's rows are offset by the line counts of preceding splits, which avoids sorting them. Counts and
    corruption are only known after the files are read, so `lines` is staged: drop unneeded columns first.
    """
    flattened = lines.select("*", "line_no.*").drop("line_no")
    staged = store(
        flattened,
        new_staging_path(lines.sparkSession, "lines"),
        maxRecordsPerFile=LINES_PER_STAGED_FILE,
    )
    staged = staged.withColumnRenamed("upload_id", "uri")
    split_keys = ["uri", "split"]
    split_aggs = (
        F.count("*").alias("n"),
        F.min("row").alias("first"),
        F.max("damaged").alias("cut"),
    )
    splits = staged.groupBy(split_keys).agg(*split_aggs)
    lines_before = F.sum("n").over(Window.partitionBy("uri").orderBy("split")) - F.col(
        "n"
    )
    splits = splits.select(
        *split_keys, "cut", (lines_before - F.col("first") + 1).alias("shift")
    )
    if uploads is None:
        splits = materialize(splits.withColumn("upload_id", F.col("uri")))
    else:
        splits = materialize(splits.join(uploads.select("uri", "upload_id"), "uri"))
    lookup_size = F.sum(F.octet_length(F.concat("uri", "upload_id")) + _BYTES_PER_ENTRY)
    n_corrupt, example_uri, n_bytes = splits.agg(
        F.count("cut"), F.min(F.when(F.col("cut"), F.col("uri"))), lookup_size
    ).first()
    if n_corrupt:
        log.warning(
            "Leaving out %d damaged files, among them %s.", n_corrupt, example_uri
        )
    joined = lookup_join(
        staged,
        splits.filter("cut IS NULL"),
        split_keys,
        salt_by=["row"],
        lookup_bytes=n_bytes or 0,
    )
    return joined.withColumn("line_no", F.col("row") + F.col("shift")).select(
        *lines.drop("damaged").columns
    )


def parse_upload_id() -> Column:
    """Parse the upload_id from the file name prefix written by `write_call_files`."""
    return F.substring_index("file_name", "_", 1).try_cast("bigint")


def _encode(names: pa.Array, texts: pa.Array) -> pa.Array:
    pairs = zip(names.to_pylist(), texts.cast(pa.binary()).to_pylist())
    return pa.array(
        (
            gzip.compress(text, 4) if name.endswith(".gz") else text
            for name, text in pairs
        ),
        pa.binary(),
    )


def write_call_files(uploads: DataFrame, lines: DataFrame, folder: str) -> None:
    """Write each upload that has a file name to a new `folder`, as `<upload_id>_<sanitized file name suffix>`.

    Short segments of lines are sorted, concatenated and compressed in parallel. The task that writes a file then
    only appends its segments in order, which is also valid for gzip, and renames the file once it is complete.
    """
    spark = uploads.sparkSession
    require_paths_absent(spark, folder)
    limit_arrow_batch_size(spark)
    target = absolute_uri(spark, folder)
    file_system, root = resolve_filesystem(target)
    file_system.create_dir(root)

    suffix = F.right(
        F.regexp_replace("file_name", r"[^\w. -]", "_"), F.lit(MAX_NAME_SUFFIX_LENGTH)
    )
    names = uploads.filter("file_name != ''").select(
        "upload_id", F.concat_ws("_", "upload_id", suffix).alias("name")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    segments = (
        lines.withColumn("segment", F.expr(f"line_no div {LINES_PER_SEGMENT}"))
        .repartition("upload_id", "segment")
        .groupBy("upload_id", "segment")
        .agg(F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text"))
    )
    named_segments = lookup_join(segments, names, ["upload_id"], salt_by=["segment"])
    # Add an empty first segment so that uploads without lines still produce a file.
    padded = named_segments.unionByName(
        names.withColumn("text", F.lit("")), allowMissingColumns=True
    )
    encoded = padded.select(
        "name",
        "segment",
        F.arrow_udf(_encode, "binary")("name", "text").alias("content"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(target)
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["content"])
        )
        for name, file_segments in groupby(rows, key=lambda row: row[0]):
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path, compression=None) as file:
                for _, content in file_segments:
                    file.write(content.as_buffer())
            file_system.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"name": [name]})

    sorted_segments = encoded.repartition("name").sortWithinPartitions(
        "name", "segment"
    )
    sorted_segments.mapInArrow(write_partition, "name string").write.format(
        "noop"
    ).mode("append").save()
