"""Executor-side listing and reading of call files that Spark's built-in sources cannot handle."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType

# `size` is null for folders.
FILE_ENTRY_SCHEMA = "uri string, file_name string, size bigint, modified_ns bigint"
RAW_LINE_SCHEMA = "upload_id string, row bigint, line binary, damaged boolean"
BLOCK_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", quote(uri, safe="%/:@")))


def _escape_path(path: str) -> str:
    """Percent-encode a relative path as Spark does. Also escape colons in file names, which Spark cannot open."""
    parent, slash, name = re.sub(
        r"[\x00-\x9f\s]+", lambda match: quote(match[0], "/:@&=+$,;!*'()"), path
    ).rpartition("/")
    return parent + slash + name.replace(":", "%3A")


def _list_entries(uri: str, recursive: bool) -> Iterator[dict]:
    file_system, path = resolve_filesystem(uri)
    if (root := file_system.get_file_info(path)).is_file:
        file_infos, uri, path = [root], uri.rpartition("/")[0], path.rpartition("/")[0]
    else:
        file_infos = file_system.get_file_info(FileSelector(path, recursive=recursive))
    # Skip the .crc checksum files that Hadoop writes alongside each file.
    checksum_paths = {
        f"{info.path.removesuffix(info.base_name)}.{info.base_name}.crc"
        for info in file_infos
    }
    for info in file_infos:
        if info.path not in checksum_paths and (
            info.is_file or (info.type == FileType.Directory and not recursive)
        ):
            relative_path = _escape_path(
                info.path.removeprefix(path.rstrip("/")) + ("" if info.is_file else "/")
            )
            entry_uri = (uri.rstrip("/") + relative_path).rstrip("/")
            yield {
                "uri": entry_uri,
                "file_name": info.base_name,
                "size": info.size,
                "modified_ns": info.mtime_ns,
            }


def open_folders(entries: Batches, recursive: bool) -> Batches:
    """Expand folders in `FILE_ENTRY_SCHEMA` batches to their direct children, or to all nested files if `recursive`."""
    for batch in entries:
        yield batch.filter(batch["size"].is_valid())
        for uri in batch["uri"].filter(batch["size"].is_null()).to_pylist():
            for chunk in batched(_list_entries(uri, recursive), 10_000):
                yield pa.RecordBatch.from_pylist(list(chunk), batch.schema)


def first_bytes(uris: pa.Array) -> pa.Array:
    """Return the first three bytes of each file, or null for a null URI."""

    def read_prefix(uri: str) -> bytes:
        file_system, path = resolve_filesystem(uri)
        with file_system.open_input_file(path) as file:
            return file.read(3)

    return pa.array((uri and read_prefix(uri) for uri in uris.to_pylist()), pa.binary())


def _read_line_blocks(uri: str) -> Iterator[pa.Array]:
    file_system, path = resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        reader = gzip.open(file) if uri.endswith(".gz") else io.BufferedReader(file)
        while block := reader.read(BLOCK_BYTES) + reader.readline():
            yield pc.split_pattern(
                pa.array([block.removesuffix(b"\n")]), b"\n"
            ).flatten()


def read_whole(files: Batches) -> Batches:
    """Read each `uri` sequentially, yielding one `RAW_LINE_SCHEMA` batch per block.

    A gzip file that is truncated, fails its checksum or is not actually gzip ends with a row that has a null line and
    is flagged `damaged`. Any other error propagates, so the task fails or is retried.
    """

    def build_batch(
        uri: str, start_row: int, lines: pa.Array, is_corrupt: bool | None
    ) -> pa.RecordBatch:
        uris = pa.repeat(uri, len(lines))
        corrupt_flags = pa.repeat(pa.scalar(is_corrupt, pa.bool_()), len(lines))
        row_numbers = start_row + np.arange(len(lines))
        return pa.record_batch(
            {
                "upload_id": uris,
                "row": row_numbers,
                "line": lines,
                "damaged": corrupt_flags,
            }
        )

    for uri in (uri for batch in files for uri in batch["uri"].to_pylist()):
        n_lines = 0
        try:
            for lines in _read_line_blocks(uri):
                yield build_batch(uri, n_lines, lines, None)
                n_lines += len(lines)
        except (gzip.BadGzipFile, EOFError, zlib.error):
            yield build_batch(uri, n_lines, pa.nulls(1, pa.binary()), True)
