"""Path, file listing and table I/O helpers for the file systems that Spark reads from."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import accumulate, chain

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.plans.staging import materialize, apply_headroom

log = logging.getLogger(__name__)

MAX_HEADER_BYTES = 512 * 2**20
# By default, a file stream ignores files last modified more than a week before the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters in `path`, since Spark treats every input path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(path)


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def _rename_all(spark: SparkSession, new_paths: dict[str, str]) -> None:
    """Rename paths in order, rolling back completed renames if one fails or is interrupted."""
    with ExitStack() as rollback:
        for path, new_path in new_paths.items():
            _rename(spark, path, new_path)
            rollback.callback(_rename, spark, new_path, path)
        rollback.pop_all()


@contextmanager
def _temporary_path(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique hidden path in `folder`. Anything left there belongs to this run and is deleted on exit."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    try:
        yield temp_path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        file_system.delete(hadoop_path, True)


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split `path` into its absolute parent folder and base name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    return hadoop_path.getParent().toString(), hadoop_path.getName()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder and, on success, commit it to `path` with a single rename. `path` must not exist."""
    with _temporary_path(spark, split_path(spark, path)[0]) as staging_path:
        yield staging_path
        require_paths_absent(spark, path)
        _rename(spark, staging_path, path)


@contextmanager
def replacing(spark: SparkSession, folder: str, *names: str) -> Iterator[str]:
    """Yield a staging folder for the outputs `names`. Once all are written, they replace those in `folder`.

    Until then, readers see the previous outputs, and an interrupted run does not block the next one. If any output
    cannot be moved into place, all previous outputs are restored. Replaced outputs are never deleted; they are kept
    in the same folder as hidden backups.
    """
    with _temporary_path(spark, folder) as staging_path:
        yield staging_path
        existing, staged = (
            [name for name in names if exists(spark, f"{parent}/{name}")]
            for parent in (folder, staging_path)
        )
        backup_paths = {
            f"{folder}/{name}": f"{folder}/_{name}.replaced-{uuid.uuid4().hex}"
            for name in existing
        }
        _rename_all(
            spark,
            backup_paths
            | {f"{staging_path}/{name}": f"{folder}/{name}" for name in staged},
        )
        for path, backup_path in backup_paths.items():
            log.info("The earlier %s is kept at %s.", path, backup_path)


def _write_partitions_at_offsets(
    header: str, lines: DataFrame, local_path: str
) -> None:
    """Write each partition at its own byte offset in a new file at `local_path`. Task retries are idempotent."""
    line_bytes = F.concat("line", F.lit("\n")).cast("binary").alias("line")
    partitioned_lines = materialize(
        lines.select(F.spark_partition_id().alias("part"), line_bytes)
    )
    sizes = dict(
        sorted(
            partitioned_lines.groupBy("part")
            .agg(F.sum(F.octet_length("line")))
            .collect()
        )
    )
    with open(local_path, "xb") as output_file:
        offsets = dict(
            zip(
                sizes,
                accumulate(
                    sizes.values(), initial=output_file.write(f"{header}\n".encode())
                ),
            )
        )
        output_file.truncate(output_file.tell() + sum(sizes.values()))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(local_path, "r+b") as output_file:
            for batch_index, batch in enumerate(batches):
                if not batch_index:
                    output_file.seek(offsets[batch["part"][0].as_py()])
                output_file.writelines(batch["line"].to_pylist())
                yield batch.select(["part"])

    partitioned_lines.mapInArrow(write_partition, "part int").write.format("noop").mode(
        "append"
    ).save()


def write_text_file(header: str, lines: DataFrame, path: str) -> None:
    """Write `header` followed by every `line`, in no guaranteed order, to a single new text file at `path`.

    On a mounted file system, tasks write in parallel. Other stores are append-only, so one task writes the whole file.
    """
    spark = lines.sparkSession

    def prepend_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain([pa.record_batch({"line": [header]})], batches)

    with _temporary_path(spark, split_path(spark, path)[0]) as staging_path:
        file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        if hadoop_path.toUri().getScheme() == "file":
            file_system.mkdirs(hadoop_path)
            _write_partitions_at_offsets(
                header, lines, f"{hadoop_path.toUri().getPath()}/part-0"
            )
        else:
            lines_with_header = lines.repartition(1).mapInArrow(
                prepend_header, "line string"
            )
            lines_with_header.write.option("maxRecordsPerFile", 0).text(
                staging_path, compression="none"
            )
        (part_file,) = glob_paths(spark, f"{staging_path}/part-{{}}")
        require_paths_absent(spark, path)
        _rename(spark, part_file, path)


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as Spark reports it in `_metadata.file_path`: an absolute, percent-encoded URI with a scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        _resolve_hadoop_path(spark, file_system.makeQualified(hadoop_path).toString())[
            1
        ]
        .toUri()
        .toString()
    )


def glob_paths(spark: SparkSession, template: str) -> Iterator[str]:
    """Return the paths matching `template` in descending order, treating `{}` as a `*` wildcard."""
    file_system, pattern = _resolve_hadoop_path(
        spark, "*".join(map(literal_path, template.split("{}")))
    )
    matches = file_system.globStatus(pattern) or []
    return (
        matches[index].getPath().toString() for index in reversed(range(len(matches)))
    )


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a text file, or of one part file in a folder. Return None if it is empty or absent.

    Only that line is read, so the cost of reading a header does not depend on the file size.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = file_system.listStatusIterator(hadoop_path)
    max_bytes = apply_headroom(spark, MAX_HEADER_BYTES)
    while statuses.hasNext():
        status = statuses.next()
        file_path = status.getPath()
        if (
            file_path.getName().startswith(("_", "."))
            or not status.isFile()
            or not status.getLen()
        ):
            continue
        codec_factory = _get_java_class(
            spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(file_system.getConf())
        codec = codec_factory.getCodec(file_path)
        stream = file_system.open(file_path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            stream = _get_java_class(
                spark, "org.apache.commons.io.input.BoundedInputStream"
            )(stream, max_bytes)
            reader = _get_java_class(spark, "java.io.BufferedReader")(
                _get_java_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
            )
            line = reader.readLine() or ""
            if stream.getCount() >= max_bytes:
                raise ValueError(
                    f"The first line of {path} does not end within {max_bytes:,} bytes."
                )
            return line.removeprefix("\N{BOM}") or None
        finally:
            stream.close()
    return None


def store(df: DataFrame, path: str, *partition_by: str, **options: object) -> DataFrame:
    """Write `df` as a new Parquet table and read it back. Fails if `path` already exists."""
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return read_with_schema_of(df, path)


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at `path` using the schema and column order of `df`."""
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(literal_path(path))
        .select(*df.columns)
    )


def replace_table(
    df: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Create or replace the Parquet table `name` in `folder` with `df`, and read it back."""
    with replacing(df.sparkSession, folder, name) as staging_path:
        df.write.partitionBy(*partition_by).parquet(f"{staging_path}/{name}")
    return read_with_schema_of(df, f"{folder}/{name}")
