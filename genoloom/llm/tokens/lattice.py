"""Segment words with the Viterbi algorithm over a lattice, using only built-in DataFrame functions.

A word's substrings are joined with the piece table, and the matches form the edges of its lattice. The edges are
folded from left to right into a trellis with one survivor per position: the last piece of the best path ending there.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities, and summing them
would produce ids that the model never emits. Instead, of two paths, the better one contains the highest-priority
merge in which they differ, which can also be decided edge by edge.

Long words are folded one chunk of characters at a time, carrying only the tail of the trellis to the next chunk.
Chunks are deduplicated within a word, so the edges of a repeated chunk (such as in a long run of one letter) are
computed and stored once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.llm.support.frames import let
from genoloom.llm.tokens.piece_model import PieceModel
from genoloom.plans.shaping import nested_literal
from genoloom.plans.staging import create_local_dataframe

# Spark interprets `aggregate` step by step, which is far cheaper on numbers than on structs, so each edge is packed
# into a `code`: end * _END + label * _LABEL + size. The label is _FIRST_PIECE plus the piece's index in the model's
# piece table, or the code point of an out-of-vocabulary character.
_LABEL = 2**10
_END = 2**32
_FIRST_PIECE = 0x110000
_CHUNK_LENGTH = 128
_BACKTRACK_BATCH_SIZE = 512
_PARTS_PER_BATCH = 96
_UNKNOWN_CHAR_PENALTY = 10.0
_RELATED_CODES = ("left", "right", "last_tied")

Step = Callable[[Column, Column], Column]
Rule = Callable[[Column], Column]


def segment_words(
    words_df: DataFrame, keys: Sequence[str], model: PieceModel
) -> DataFrame:
    """Return (`keys`, ids) for each `word`. Words must be non-empty, normalized and uniquely identified by `keys`.

    No shuffle is needed if `words_df` is already partitioned by a subset of the keys.
    """
    lattices_df = (
        _build_edges(words_df, keys, model)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )
    start_code = F.lit(0).cast("bigint").alias("code")
    lookback = model.longest + 1

    def count_within_lookback(edge_codes: Column) -> Column:
        return F.size(
            F.filter(edge_codes, lambda code: code > edge_codes[0] - lookback * _END)
        )

    if model.merges:
        trellis = _build_trellis(
            start_code, _bpe_step, count_within_lookback, ["code", *_RELATED_CODES]
        )
    else:
        initial_entry = F.struct(start_code, F.lit(0.0).alias("total"))
        trellis = _build_trellis(
            initial_entry, _unigram_step, lambda survivors: F.lit(lookback), ["code"]
        )["code"]
    paths_df = lattices_df.select(*keys, trellis.alias("trellis")).select(
        *keys, _find_best_path(F.col("trellis")).alias("path")
    )
    piece_ids = nested_literal(model.pieces["id"].to_pylist(), "array<int>")

    def code_to_ids(code: Column) -> Column:
        label = (code % _END / _LABEL).cast("int")
        byte_fallback_ids = F.transform(
            _encode_utf8(label), lambda byte: byte + model.first_byte_id
        )
        return F.when(
            label >= _FIRST_PIECE, F.array(piece_ids[label - _FIRST_PIECE])
        ).otherwise(byte_fallback_ids)

    return paths_df.select(
        *keys, F.flatten(F.transform("path", code_to_ids)).alias("ids")
    )


def _build_piece_df(spark: SparkSession, model: PieceModel) -> DataFrame:
    """Build the piece lookup table, with edge codes computed as if each piece ended at position 0.

    `left` and `right` are the codes of the piece's two parts. `last_tied` is the code of the last piece with the same
    priority, positioned to end at the split point between those parts.
    """
    pieces = model.pieces
    sizes = pc.utf8_length(pieces["piece"]).cast(pa.int64())
    codes = pc.add((_FIRST_PIECE + np.arange(len(pieces))) * _LABEL, sizes)
    split_offsets = pc.multiply(sizes.take(pieces["right"]), _END)
    columns = {
        "piece": pieces["piece"],
        "score": pieces["score"],
        "code": codes,
        "left": pc.subtract(codes.take(pieces["left"]), split_offsets),
        "right": codes.take(pieces["right"]),
        "last_tied": pc.subtract(codes.take(pieces["last_tied"]), split_offsets),
    }
    schema = "piece string, score double, code bigint, left bigint, right bigint, last_tied bigint"
    return create_local_dataframe(spark, pa.table(columns), schema)


def _split_into_chunks(word: Column, overlap: int) -> Column:
    """Split a word into distinct chunks, as (place, stretch, route) structs holding each chunk's index and text.

    Every chunk but the first is prefixed with the `overlap` characters before it. The first chunk carries `route`, the
    chunk indices in word order. `route` is null for a single-chunk word.
    """

    def to_chunk_struct(text: Column, index: Column, chunk_order: Column) -> Column:
        return F.struct(
            index.alias("place"),
            text.alias("stretch"),
            chunk_order.cast("array<int>").alias("route"),
        )

    def add_overlap(chunks: Column) -> Column:
        return F.transform(
            chunks,
            lambda text, i: F.concat_ws(
                "", F.right(F.get(chunks, i - 1), F.lit(overlap)), text
            ),
        )

    def deduplicate_chunks(texts: Column) -> Column:
        def build_chunk_structs(distinct_tail: Column) -> Column:
            chunk_order = F.transform(
                texts,
                lambda text, i: F.when(
                    i > 0, F.array_position(distinct_tail, text)
                ).otherwise(0),
            )
            distinct_chunks = F.array_prepend(distinct_tail, texts[0])
            return F.transform(
                distinct_chunks,
                lambda text, i: to_chunk_struct(text, i, F.when(i == 0, chunk_order)),
            )

        return let(
            F.array_distinct(F.slice(texts, 2, F.size(texts))), build_chunk_structs
        )

    # Indexing a character scans from the start of the string, so extract all chunks in a single pass.
    chunks = F.regexp_extract_all(word, F.lit(f"(?s).{{1,{_CHUNK_LENGTH}}}"), 0)
    single_chunk = F.array(to_chunk_struct(word, F.lit(0), F.lit(None)))
    return F.when(F.length(word) <= _CHUNK_LENGTH, single_chunk).otherwise(
        let(let(chunks, add_overlap), deduplicate_chunks)
    )


def _build_edges(
    words_df: DataFrame, keys: Sequence[str], model: PieceModel
) -> DataFrame:
    """Return one edge row per substring that matches a piece and per out-of-vocabulary character.

    A word's first edge carries its `route`. An edge belongs to the chunk that it ends in, and its end position is
    computed as if the distinct chunks were concatenated.
    """
    df = words_df.select(
        *keys, F.inline_outer(_split_into_chunks(F.col("word"), model.longest))
    )
    df = df.withColumn("lead", F.when(F.col("place") > 0, model.longest).otherwise(0))
    df = df.withColumn(
        "stop", F.explode(F.sequence(F.col("lead") + 1, F.length("stretch")))
    )
    df = df.withColumn(
        "size", F.explode(F.sequence(F.lit(1), F.least("stop", F.lit(model.longest))))
    )
    df = df.withColumn(
        "piece",
        F.substring("stretch", F.col("stop") - F.col("size") + 1, F.col("size")),
    )

    # Safe to broadcast: the model file's size is checked when it is read.
    joined_df = df.join(
        F.broadcast(_build_piece_df(words_df.sparkSession, model)), "piece", "left"
    )
    end = (F.col("place") * _CHUNK_LENGTH + F.col("stop") - F.col("lead")) * _END
    if model.merges:
        extra_fields = [(end + F.col(name)).alias(name) for name in _RELATED_CODES]
    else:
        unknown_score = pc.min(model.pieces["score"]).as_py() - _UNKNOWN_CHAR_PENALTY
        extra_fields = [
            "size",
            F.coalesce("score", F.lit(unknown_score)).alias("score"),
        ]
    chunk_order = F.when(F.col("stop") == 1, F.col("route")).alias("route")
    edge = F.struct(
        (end + F.coalesce("code", F.ascii("piece") * _LABEL + 1)).alias("code"),
        *extra_fields,
        chunk_order,
    )
    return joined_df.filter("code IS NOT NULL OR size = 1").select(
        *keys, edge.alias("edge")
    )


def _build_trellis(
    initial_entry: Column, step: Step, get_depth: Rule, code_fields: Sequence[str]
) -> Column:
    """Fold a word's `edges` in chunk order, shifting each edge's `code_fields` to its chunk's position in the word."""
    edges = F.col("edges")
    chunk_order = F.col("edges")[0]["route"]
    stack = F.array(initial_entry)

    def is_chunk_start(index: Column) -> Column:
        code = edges[index]["code"]
        return (F.shiftright(code, 32) % _CHUNK_LENGTH == 1) & (code % _LABEL == 1)

    def fold_chunks(chunk_offsets: Column) -> Column:
        def get_chunk_edges(position: Column) -> Column:
            def shift_edge(index: Column) -> Column:
                edge = edges[index]
                shift = (position - chunk_order[position]) * (_CHUNK_LENGTH * _END)
                return reduce(
                    lambda acc, name: acc.withField(name, edge[name] + shift),
                    code_fields,
                    edge,
                )

            return F.transform(
                F.sequence(
                    chunk_offsets[chunk_order[position]],
                    chunk_offsets[chunk_order[position] + 1] - 1,
                ),
                shift_edge,
            )

        return _aggregate_in_parts(
            _strided_indices(chunk_order), get_chunk_edges, stack, step, get_depth
        )

    chunk_offsets = F.array_append(
        F.filter(_strided_indices(edges), is_chunk_start), F.size(edges)
    )
    return F.when(chunk_order.isNull(), F.aggregate(edges, stack, step)).otherwise(
        let(chunk_offsets, fold_chunks)
    )


def _find_best_path(trellis: Column) -> Column:
    """Backtrack through the trellis and return the edge codes of the best path, from left to right."""

    def get_batch_codes(first: Column) -> Column:
        last = F.least(first + _BACKTRACK_BATCH_SIZE, F.size(trellis)) - 1
        return F.transform(F.sequence(first, last), lambda i: trellis[i])

    path = F.array(trellis[0])
    batched_path = _aggregate_in_parts(
        _strided_indices(trellis, _BACKTRACK_BATCH_SIZE),
        get_batch_codes,
        path,
        _backtrack_step,
        lambda _: F.lit(1),
    )
    return F.when(
        F.size(trellis) <= _BACKTRACK_BATCH_SIZE,
        F.aggregate(trellis, path, _backtrack_step),
    ).otherwise(batched_path)


def _strided_indices(items: Column, stride: int = 1) -> Column:
    return F.sequence(F.lit(0), F.size(items) - 1, F.lit(stride))


def _aggregate_in_parts(
    parts: Column, get_items: Rule, stack: Column, step: Step, get_depth: Rule
) -> Column:
    """Run `aggregate` over the items of all `parts`, for a step that uses only the first `get_depth(stack)` entries.

    Each step copies its whole accumulator. To limit that cost, the rest of the stack is split off after each part, and
    the split-off segments are in turn kept out of the accumulator for a batch of parts at a time.
    """

    def split_stack(top: Column) -> Column:
        return let(
            get_depth(top),
            lambda size: F.array(
                F.slice(top, 1, size), F.slice(top, size + 1, F.size(top))
            ),
        )

    def fold_part(segments: Column, part: Column) -> Column:
        return F.concat(
            F.aggregate(get_items(part), segments[0], step, split_stack),
            F.slice(segments, 2, F.size(segments)),
        )

    def fold_batch(segments: Column, start: Column) -> Column:
        folded = F.aggregate(
            F.slice(parts, start + 1, _PARTS_PER_BATCH), F.array(segments[0]), fold_part
        )
        return F.concat(folded, F.slice(segments, 2, F.size(segments)))

    return F.flatten(
        F.aggregate(
            _strided_indices(parts, _PARTS_PER_BATCH), F.array(stack), fold_batch
        )
    )


def _unigram_step(trellis: Column, edge: Column) -> Column:
    """Apply one edge to a unigram trellis. `trellis[k]` is the survivor k positions back, with its total path score.

    Edges are sorted by end and then by size, so a single character starts each position and a longer piece wins a tie.
    """

    def extend_path(offset: Column | int) -> Column:
        return F.struct(
            edge["code"].alias("code"),
            (trellis[offset]["total"] + edge["score"]).alias("total"),
        )

    is_better = extend_path(edge["size"])["total"] >= trellis[0]["total"]
    updated = F.array_prepend(
        F.slice(trellis, 2, F.size(trellis)), extend_path(edge["size"])
    )
    return (
        F.when(edge["size"] == 1, F.array_prepend(trellis, extend_path(0)))
        .when(is_better, updated)
        .otherwise(trellis)
    )


def _bpe_step(trellis: Column, edge: Column) -> Column:
    """Apply one edge to a BPE trellis.

    `trellis` lists every edge that has been the best at its end position, latest first, so each position's survivor
    precedes the edges it replaced. Edges are sorted by end and then by priority, and a single character starts each
    position. A merge becomes the best edge if its right part is the current best, and its left part was the best at
    the split point and was not replaced there by a merge of equal or higher priority.
    """
    left_successor = F.get(
        trellis, F.array_position(trellis, edge["left"]).cast("int") - 2
    )
    is_better = edge["right"].isNull() | (
        (trellis[0] == edge["right"]) & (left_successor > edge["last_tied"])
    )
    return F.when(is_better, F.array_prepend(trellis, edge["code"])).otherwise(trellis)


def _backtrack_step(path: Column, code: Column) -> Column:
    """Scanning from the word's end to its start, prepend the first edge that ends where the current path begins."""
    is_adjacent = F.shiftright(code, 32) == F.shiftright(path[0], 32) - path[
        0
    ].bitwiseAND(_LABEL - 1)
    return F.when(is_adjacent & (code > 0), F.array_prepend(path, code)).otherwise(path)


def _encode_utf8(code_point: Column) -> Column:
    def to_bytes(lead_prefix: int, n_continuation: int) -> Column:
        continuation_bytes = [
            F.shiftright(code_point, 6 * i) % 64 + 0x80
            for i in reversed(range(n_continuation))
        ]
        return F.array(
            F.shiftright(code_point, 6 * n_continuation) + lead_prefix,
            *continuation_bytes,
        )

    up_to_two_bytes = F.when(code_point < 0x80, to_bytes(0, 0)).when(
        code_point < 0x800, to_bytes(0xC0, 1)
    )
    return up_to_two_bytes.when(code_point < 0x10000, to_bytes(0xE0, 2)).otherwise(
        to_bytes(0xF0, 3)
    )
