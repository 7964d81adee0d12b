"""Encode and decode a corpus with a SentencePiece model, building one lattice per distinct word.

A word is a span of normalized text whose boundaries no piece crosses, so its ids do not depend on its neighbours.
Each shard of documents shuffles its distinct words into hash buckets, the lattice segments each bucket's words, and
the shards reassemble their documents from the responses.

A task that both encodes and decodes uses two Python workers, and all of an executor's workers take turns at every
step. To limit memory use, each shard is processed one slice at a time and each step releases the memory it has freed.
"""

from __future__ import annotations

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from genoloom.llm.support.arrays import (
    iter_bounded_slices,
    byte_lengths,
    concatenate_rows,
    split_texts_at,
    hash_strings,
    to_list_array,
    release_memory,
    text_bytes,
)
from genoloom.llm.support.frames import (
    broadcast_with_code,
    alias_passthrough_columns,
    count_shards,
)
from genoloom.llm.support.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRoute,
    get_destination,
    shard_rows,
    unpack_messages,
)
from genoloom.llm.tokens.lattice import segment_words
from genoloom.llm.tokens.piece_model import SPACE_SYMBOL, PieceModel

_SLICE_SIZE = 2**18


def encode_pieces(
    docs: DataFrame, model: PieceModel, *, shard_bytes: int = 8 * 2**20
) -> DataFrame:
    """Replace the `text` column of `docs` with `ids`, matching the SentencePiece library with no control tokens added.

    A null text yields null and an empty text yields an empty list. Very long texts and words are encoded in full; a
    single unbroken word uses a few hundred bytes of task heap per character. Among merges of equal priority, the
    leftmost is applied first. Duplicate rows are kept, other columns pass through, and empty input yields empty
    output. Row order is not preserved.
    """
    definition = docs.sparkSession.sparkContext.broadcast(model.definition)
    separable = model.separable_bytes()
    n_shards = n_buckets = count_shards(docs, shard_bytes)
    route = ShuffleRoute.among(n_shards)

    def normalize(rows: pa.Table) -> pa.Table:
        return rows.drop_columns("text").append_column(
            "text", _normalize_texts(rows["text"], definition.value)
        )

    def build_requests(parcels: pa.Table) -> pa.Table:
        words = _words(unpack_messages(parcels)[0]["text"], separable)[0]
        order, buckets = _deterministic_request_order(words, n_buckets)
        requests = route.send(
            pa.table({"word": words.take(order)}),
            buckets[order],
            get_destination(parcels),
        )
        release_memory()
        return requests

    def build_responses(parcels: pa.Table, segmented: pa.Table) -> pa.Table:
        requests, source_shards = unpack_messages(parcels)
        words = requests["word"].combine_chunks().dictionary_encode()
        ids = segmented.sort_by("number").select(["ids"])
        responses = route.send(
            ids.take(words.indices), source_shards, get_destination(parcels)
        )
        release_memory()
        return responses

    def assemble_documents(parcels: pa.Table, responses: pa.Table) -> pa.Table:
        rows = unpack_messages(parcels)[0]
        words, slices = _words(rows["text"], separable)
        rows, is_null = (
            rows.drop_columns("text").combine_chunks(),
            rows["text"].is_null().combine_chunks(),
        )
        ids_by_word = (
            unpack_messages(responses)[0]["ids"].combine_chunks()
            if len(responses)
            else pa.array([], pa.list_(pa.int32()))
        )
        ids_by_word = ids_by_word.take(
            np.argsort(_deterministic_request_order(words, n_buckets)[0])
        )
        release_memory()
        chunks = []
        for row_slice, word_indices, word_counts in slices:
            ids = concatenate_rows(ids_by_word.take(word_indices), word_counts)
            chunks.append(
                pa.ListArray.from_arrays(
                    ids.offsets, ids.values, mask=is_null[row_slice]
                )
            )
        return rows.append_column("ids", pa.chunked_array(chunks))

    aliased_cols, restored_cols = alias_passthrough_columns(docs.drop("text", "ids"))
    input_df = docs.select(*aliased_cols, "text")
    shards = shard_rows(input_df, n_shards, normalize)
    buckets = route.deliver(shards.applyInArrow(build_requests, MESSAGE_SCHEMA))
    words_df = buckets.applyInArrow(
        _deduplicate_words, "destination int, number int, word string"
    )
    segmented_df = segment_words(
        words_df.repartitionById(n_buckets, "destination"),
        ["number", "destination"],
        model,
    )
    responses_df = buckets.cogroup(segmented_df.groupBy("destination")).applyInArrow(
        build_responses, MESSAGE_SCHEMA
    )
    schema = StructType(
        [*input_df.drop("text").schema, *StructType.fromDDL("ids array<int>")]
    )
    return (
        shards.cogroup(route.deliver(responses_df))
        .applyInArrow(assemble_documents, schema)
        .select(*restored_cols, "ids")
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a `text` column to `encoded_df` by decoding its `ids`.

    The result is the original text, apart from the model's normalization; the space symbol always decodes to a space.
    A null list yields null. Null entries and control tokens are skipped, out-of-vocabulary ids decode as the unknown
    token, and invalid UTF-8 becomes U+FFFD. Lists of any length are decoded in full, duplicate rows are kept, other
    columns pass through, and empty input yields empty output.
    """
    decoder = broadcast_with_code(encoded_df.sparkSession, _Decoder(model.definition))

    def decode(ids: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(
            np.asarray(ids.value_lengths().fill_null(0)), _SLICE_SIZE
        )
        texts = pa.chunked_array(
            [decoder.value.decode(ids[row_slice]) for row_slice in slices], pa.string()
        ).combine_chunks()
        release_memory()
        return texts

    return encoded_df.withColumn("text", F.arrow_udf(decode, "string")("ids"))


def _normalize_texts(texts: pa.ChunkedArray, definition: bytes) -> pa.ChunkedArray:
    processor = SentencePieceProcessor(model_proto=definition)

    def normalize(text: str | None) -> str | None:
        return text and processor.normalize(text).replace(SPACE_SYMBOL, " ")

    slices = iter_bounded_slices(byte_lengths(texts), _SLICE_SIZE)
    return pa.chunked_array(
        [
            pa.array(map(normalize, texts[row_slice].to_pylist()), pa.string())
            for row_slice in slices
        ]
    )


def _words(
    texts: pa.ChunkedArray, separable: np.ndarray
) -> tuple[pa.StringArray, list[tuple[slice, pa.Array, np.ndarray]]]:
    """Return the distinct words in `texts`, and a (slice, word indices, word count per text) tuple for each slice."""
    slices = list(iter_bounded_slices(byte_lengths(texts), _SLICE_SIZE))
    words = []
    counts = []
    for row_slice in slices:
        data, offsets = text_bytes(texts[row_slice])
        slice_words, n_words = split_texts_at(
            data, offsets, separable[np.roll(data, 1).astype(np.uint16) << 8 | data]
        )
        words.append(slice_words)
        counts.append(n_words)
    encoded = pa.chunked_array(words).dictionary_encode()
    # All chunks share one dictionary, and a slice with no words has no chunk.
    distinct_words = encoded.chunks[-1].dictionary if len(encoded) else words[0]
    indices = pa.chunked_array([chunk.indices for chunk in encoded.chunks], pa.int32())
    indices_by_slice = [
        indices[start:end].combine_chunks()
        for start, end in pairwise(accumulate(map(len, words), initial=0))
    ]
    return distinct_words, list(zip(slices, indices_by_slice, counts))


def _deterministic_request_order(
    words: pa.StringArray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a shard's distinct words by (bucket, word), and each word's bucket.

    The order is independent of row order, so responses can be matched by position and need not include the words.
    """
    buckets = (hash_strings(words) % n_buckets).astype(np.int32)
    sort_keys = pa.table({"bucket": buckets, "word": words})
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return np.asarray(order), buckets


def _deduplicate_words(parcels: pa.Table) -> pa.Table:
    """Return the distinct words requested from a bucket, numbered in order of first occurrence."""
    words = pc.unique(unpack_messages(parcels)[0]["word"])
    indices = np.arange(len(words), dtype=np.int32)
    return pa.table(
        {
            "destination": np.full_like(indices, get_destination(parcels)),
            "number": indices,
            "word": words,
        }
    )


class _Decoder:
    """Decodes token ids by looking up each id's bytes and concatenating them per row."""

    def __init__(self, definition: bytes):
        processor = SentencePieceProcessor(model_proto=definition)
        self._unknown = processor.unk_id()
        self._added_prefix = (
            processor.normalize("a")
            .removesuffix("a")
            .replace(SPACE_SYMBOL, " ")
            .encode()
        )
        self._surfaces = pa.array(
            [self._surface(processor, token_id) for token_id in range(len(processor))],
            pa.binary(),
        )

    @staticmethod
    def _surface(processor: SentencePieceProcessor, number: int) -> bytes:
        piece = processor.id_to_piece(number)
        if processor.is_byte(number):
            return bytes.fromhex(piece[3:5])
        if processor.is_control(number) or processor.is_unknown(number):
            return processor.decode([number]).encode()
        return piece.replace(SPACE_SYMBOL, " ").encode()

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        surfaces = self._surfaces.take(
            pc.if_else(in_vocabulary, flat_ids, self._unknown)
        ).fill_null(b"")
        rows = pc.binary_join(
            to_list_array(surfaces, np.asarray(ids.value_lengths().fill_null(0))), b""
        ).to_pylist()
        texts = [
            row.removeprefix(self._added_prefix).decode(errors="replace")
            for row in rows
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(ids.is_null()))
