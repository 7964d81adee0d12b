"""Store token ids as Parquet list columns, laid out for column pruning and predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genoloom.llm.support.arrays import (
    iter_bounded_slices,
    byte_lengths,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from genoloom.llm.support.frames import broadcast_with_code, count_shards
from genoloom.llm.support.vocabularies import read_vocabulary
from genoloom.llm.tokens.byte_pairs import SharedTokenizer
from genoloom.plans.joins import lookup_join
from genoloom.sources.storage import literal_path, store

_ENCODED_SCHEMA = "part_offset bigint, n_tokens bigint, ids array<int>"


@dataclass(frozen=True)
class ParquetLayout:
    """Encoding and size settings for Parquet files, row groups and pages.

    Dictionary encoding suits natural text, whose ids repeat; delta encoding needs no dictionary to read a page.
    Row groups and pages carry min/max statistics for every column, so filters on an id or offset can skip data.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    text_bytes_per_file: int = 32 * 2**20
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def writer_options(self) -> dict[str, object]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}.")
        return {
            "compression": "zstd",
            # The v2 writer uses bit-packed delta encoding for integers that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Each row is a whole document, so check page sizes far more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """A stream of token ids, stored in a folder as two Parquet tables.

    `documents` has one row per document, in stream order within and across files: doc_id, any metadata, `part`
    (the file number), `part_offset` (the token offset in that file), n_tokens and ids. `parts` has one row per file
    with its offset in the stream. It is written last, so a partially written store cannot be read.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        metadata: Sequence[str] = (),
        layout: ParquetLayout = ParquetLayout(),
    ) -> TokenStore:
        """Tokenize each text in full, append `end_id`, and write the documents sorted by ascending doc_id.

        A null or empty text is stored as just `end_id`, and each text is one list regardless of length. Null ids
        sort last. Duplicate ids and rows are preserved, ordered by a hash of the text. Of the other columns, only
        those in `metadata` are kept, excluding any whose name collides with a reserved column. Empty input produces
        an empty store. Fails if the folder already contains a store.
        """
        tokenizer = broadcast_with_code(
            self.spark, SharedTokenizer(read_vocabulary(tokenizer_file))
        )
        encoded_schema = StructType.fromDDL(_ENCODED_SCHEMA)
        metadata_columns = [
            name
            for name in metadata
            if name.lower() not in ("doc_id", "text", "part", *encoded_schema.names)
        ]

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = tokenizer.value.encoder
            tokens_written = 0
            for batch in batches:
                for row_slice in iter_bounded_slices(
                    byte_lengths(batch["text"]), 8 * 2**20
                ):
                    ids, lengths = flatten_lists(
                        encoder.encode(batch["text"][row_slice])
                    )
                    ids = to_list_array(
                        np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
                    )
                    offsets = tokens_written + lengths_to_offsets(lengths + 1)
                    tokens_written = offsets[-1]
                    passthrough = batch[row_slice].drop_columns("text")
                    columns = [
                        *passthrough.columns,
                        offsets[:-1],
                        np.diff(offsets),
                        ids,
                    ]
                    yield pa.record_batch(
                        columns,
                        names=[*passthrough.column_names, *encoded_schema.names],
                    )

        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        text_df = docs.select("doc_id", *metadata_columns, "text")
        text_df = text_df.repartitionByRange(
            count_shards(docs, layout.text_bytes_per_file), *sort_keys
        )
        text_df = text_df.sortWithinPartitions(*sort_keys).withColumn(
            "part", F.spark_partition_id()
        )
        encoded_df = text_df.mapInArrow(
            encode_partition,
            StructType([*text_df.drop("text").schema, *encoded_schema]),
        )
        stored_df = store(
            encoded_df, f"{self.folder}/documents", **layout.writer_options()
        )

        part_sizes = stored_df.groupBy("part").agg(
            F.sum("n_tokens").alias("part_tokens")
        )
        part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
            "part_tokens"
        )
        store(part_sizes.withColumn("part_start", part_start), f"{self.folder}/parts")
        return self

    def documents(self) -> DataFrame:
        """Return all documents with their `start` offset in the stream. Token pages are read only if `ids` is selected."""
        return self._placed(self._table("documents"), self._table("parts"))

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the documents that overlap the token range [`start`, `stop`), each trimmed to that range."""
        part_start = F.col("part_start")
        offset = F.col("part_offset")
        parts = self._table("parts").filter(
            (part_start < stop) & (part_start + F.col("part_tokens") > start)
        )
        first_part, last_part, last_part_start = parts.agg(
            F.min("part"), F.max("part"), F.max(part_start)
        ).first()
        if first_part is None or start >= stop:
            return self.documents().limit(0)
        pushdown_filter = F.col("part").between(first_part, last_part - 1) | (
            (F.col("part") == last_part) & (offset < stop - last_part_start)
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        candidates_df = self._placed(
            self._table("documents").filter(pushdown_filter), parts
        )
        return candidates_df.filter(length > 0).withColumns(
            {"start": slice_start, "n_tokens": length, "ids": ids}
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(literal_path(f"{self.folder}/{name}"))

    @staticmethod
    def _placed(documents: DataFrame, parts: DataFrame) -> DataFrame:
        part_starts = parts.select("part", F.col("part_start").alias("start"))
        joined_df = lookup_join(documents.drop("start"), part_starts, ["part"])
        return joined_df.withColumn(
            "start", F.col("start") + F.col("part_offset")
        ).drop("part", "part_offset")
