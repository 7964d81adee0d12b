"""Tokenize text with the `tokenizers` library, caching ids so that a worker encodes each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from genoloom.llm.support.arrays import (
    concatenate_rows,
    split_texts_at,
    lengths_to_offsets,
    to_string_array,
    text_bytes,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
_REMEMBERED_BYTES = 48 * 2**20
_WORDS_PER_CALL = 16
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def _is_plain_byte_level(config: dict) -> bool:
    """Whether this is a plain byte-level tokenizer, in which a word's ids do not depend on its neighbours."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        [pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and config["normalizer"] is None
        and not any(
            config["model"].get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(r"[,.]|[^!-~]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _find_punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of extra token boundaries: between a letter and a comma or period, and after a single newline."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_letter[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[2:] |= (
        (is_letter[:-2] | (data[:-2] == ord(".")))
        & (data[1:-1] == ord("\n"))
        & is_letter[2:]
    )
    return is_boundary


class SharedTokenizer:
    """A broadcastable tokenizer definition. Each worker builds the encoder once, and its tasks share the word cache."""

    def __init__(self, definition: bytes):
        self._definition = definition

    @cached_property
    def encoder(self) -> TextEncoder:
        """The encoder for this process, built on first use."""
        return TextEncoder(self._definition)


class TextEncoder:
    """Encodes texts to exactly the ids that the library returns for each whole text, without adding special tokens.

    Only plain byte-level tokenizers use the word cache. All others fall back to encoding whole texts.
    """

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(config)
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            _UNICODE_SPACE_LEAD_BYTES
            + [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return one list of token ids per text. A null text yields an empty list."""
        if not self._by_word:
            return self._call_library(texts.fill_null(""))
        data, offsets = text_bytes(texts)
        words, word_counts = split_texts_at(
            data,
            offsets,
            self._word_starts(data, offsets) | _find_punctuation_boundaries(data),
        )
        words = words.dictionary_encode()
        return concatenate_rows(
            self._recall(words.dictionary).take(words.indices), word_counts
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of spaces followed by a visible character in the same text. These always start a token."""
        is_word_start = data == ord(" ")
        is_word_start[:-1] &= self._opens_word[data[1:]]
        is_word_start[offsets[offsets > 0] - 1] = False
        return is_word_start

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], TOKEN_IDS_TYPE)

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, words)
        cache_indices[np.asarray(matches.drop_null())] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(misses))]
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Concatenate words to reduce library calls, then split the ids back per word using token byte lengths."""
        data, offsets = text_bytes(words)
        joins_previous = self._word_starts(data, offsets)[offsets[:-1]]
        joins_previous[::_WORDS_PER_CALL] = False
        ids = self._call_library(
            to_string_array(data, offsets[np.append(~joins_previous, True)])
        ).flatten()
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[np.asarray(ids)]), offsets
        )
        return pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), ids)

    def _call_library(self, texts: pa.Array, batch_size: int = 256) -> pa.ListArray:
        batches = [pa.array([], TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), batch_size):
            encodings = self._tokenizer.encode_batch_fast(
                texts.slice(start, batch_size).to_pylist(), add_special_tokens=False
            )
            batches.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(batches)
