"""Count BPE tokens without materializing them, using vectorized merges over ragged arrays.

The distinct pre-tokens in a few megabytes of text are concatenated into one symbol array. In each round, every
pre-token applies its own lowest-ranked merge at the same time. Those with no merge left are removed and their symbol
count is recorded. Texts are counted in the partition that reads them, so there is no shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.llm.support.arrays import (
    iter_bounded_slices,
    byte_lengths,
    split_texts_at,
    lengths_to_offsets,
    reduce_rows,
    text_bytes,
)
from genoloom.llm.support.frames import broadcast_with_code
from genoloom.llm.support.vocabularies import read_vocabulary
from genoloom.llm.tokens.pretokens import Pretokenizer

WINDOW_BYTES = 4 * 2**20
# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE_BYTES}
_BYTE_TO_CHAR |= {
    byte: chr(256 + index)
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# Splitting a text before the whitespace in a match does not change any pre-token.
_SAFE_SPLIT_PATTERN = re.compile(rb"[!-~][ \n]")
_NO_MERGE = np.iinfo(np.uint32).max


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int | None = None
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns to `docs`, plus `over_limit` if `limit` is set.

    Counts match the tokenizers library for a byte-level BPE file, with no special tokens added and no truncation or
    padding. A special token that appears in a text counts as one token. Null texts count as empty, texts of any length
    are counted in full, and invalid UTF-8 is tokenized as U+FFFD. Among equal pairs, the leftmost merges first.
    Duplicate rows are kept, other columns pass through, and empty input yields empty output.
    """
    counter = broadcast_with_code(
        docs.sparkSession, TokenCounter(read_vocabulary(tokenizer_path), WINDOW_BYTES)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(counter.value.count(texts))

    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    n_tokens = F.arrow_udf(count_batch, "bigint")(F.make_valid_utf8("text"))
    counts_df = docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
    return (
        counts_df
        if limit is None
        else counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        [pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        != ["ByteLevel", True, False]
        or config["normalizer"]
        or model["type"] != "BPE"
        or any(model.get(key) for key in unsupported_options)
        or not model["vocab"].keys() >= set(_BYTE_TO_CHAR.values())
        or any(
            token[key]
            for token in config["added_tokens"]
            for key in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be counted by array merging."
        )


class TokenCounter:
    """Counts tokens using a tokenizer's merges stored as arrays, about `window_bytes` of text at a time."""

    def __init__(self, definition: bytes, window_bytes: int = WINDOW_BYTES):
        config = json.loads(definition)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        merge_ids = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left, right, self._merged = np.array(merge_ids, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        rank_by_id = np.full(max(vocab.values()) + 1, -1)
        rank_by_id[self._merged] = np.arange(len(merges))
        # Applying a merge everywhere at once equals applying it left to right only if merges are unique and ordered.
        if (
            not self._pairs.is_unique
            or (
                np.maximum(rank_by_id[left], rank_by_id[right])
                >= np.arange(len(merges))
            ).any()
        ):
            raise ValueError(
                "Every merge must be listed once, and after those that make its parts."
            )

        self._byte_symbols = np.array(
            [vocab[_BYTE_TO_CHAR[byte]] for byte in range(256)], np.int32
        )
        char_to_byte = {char: byte for byte, char in _BYTE_TO_CHAR.items()}
        self._never_joined = np.ones(256 * 256, bool)
        self._never_joined[
            [
                char_to_byte[left[-1]] * 256 + char_to_byte[right[0]]
                for left, right in merges
            ]
        ] = False
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = "|".join(rf"\Q{special}\E" for special in special_tokens)
        self._window_bytes = window_bytes

    @cached_property
    def _pretokenizer(self) -> Pretokenizer:
        return Pretokenizer()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in iter_bounded_slices(byte_lengths(texts), self._window_bytes):
            segments, n_segments = self._between_specials(
                texts[batch_slice].fill_null("")
            )
            counts[batch_slice] = (
                reduce_rows(np.add, self._count_ordinary(segments), n_segments)
                + n_segments
                - 1
            )
        return counts

    def _between_specials(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self._specials:
            return texts, np.ones(len(texts), np.int64)
        segments = pc.split_pattern_regex(texts, self._specials)
        return segments.flatten(), np.asarray(segments.value_lengths())

    def _windows(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        start = 0
        while start < len(data):
            split_match = _SAFE_SPLIT_PATTERN.search(
                data.data, start + self._window_bytes
            )
            stop = split_match.start() + 1 if split_match else len(data)
            yield start, stop
            start = stop

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        (data, offsets), counts = text_bytes(texts), np.zeros(len(texts), np.int64)
        for start, stop in self._windows(data):
            pretokens, n_pretokens = self._pretokenizer.split(
                data[start:stop], offsets.clip(start, stop) - start
            )
            distinct = pretokens.dictionary_encode()
            counts += reduce_rows(
                np.add,
                self._count_pretokens(distinct.dictionary)[distinct.indices],
                n_pretokens,
            )
        return counts

    def _count_pretokens(self, pretokens: pa.StringArray) -> np.ndarray:
        """Count tokens per pre-token. Long ones need many rounds, so first split between bytes that no merge joins."""
        data, offsets = text_bytes(pretokens)
        parts, n_parts = split_texts_at(
            data,
            offsets,
            self._never_joined[np.roll(data, 1).astype(np.uint16) << 8 | data],
        )
        return reduce_rows(
            np.add,
            self._surviving(self._byte_symbols[data], byte_lengths(parts)),
            n_parts,
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair. Unknown pairs get -1, which wraps around to `_NO_MERGE`."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def _surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each sequence after all merges. Sequences must be non-empty."""
        result = np.empty(len(lengths), np.int64)
        active = np.arange(len(lengths))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != _NO_MERGE
            target_ranks = np.repeat(min_ranks, lengths)
            result[active] = lengths
            keep_mask = target_ranks != _NO_MERGE
            merge_indices = _drop_overlapping_merges(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_indices], keep_mask[merge_indices + 1] = (
                self._merged[ranks[merge_indices]],
                False,
            )

            just_merged = np.zeros(len(symbols), bool)
            just_merged[merge_indices] = True
            lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)[
                has_merge
            ]
            keep_indices = np.flatnonzero(keep_mask)
            active = active[has_merge]
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            just_merged = just_merged[keep_indices]
            changed_pairs = np.flatnonzero(just_merged[:-1] | just_merged[1:])
            ranks[changed_pairs] = self._ranks(
                symbols[changed_pairs], symbols[changed_pairs + 1]
            )
        return result


def _drop_overlapping_merges(indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run, starting from the left. In 'aaaaa', two pairs merge."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) & 1 == 0]
