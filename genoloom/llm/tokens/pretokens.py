"""Vectorized pre-tokenization that matches the split pattern of byte-level tokenizers.

A pre-token is a run of letters, numbers or other visible characters, each with at most one leading space; a run of
whitespace; or an apostrophe followed by an English contraction suffix. Every rule depends only on nearby characters,
so all of them can be implemented as comparisons of shifted arrays.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from genoloom.llm.support.arrays import to_string_array

# Suffixes that follow the apostrophe in a contraction.
CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _BLANK, _OTHER = b"a0 ."


class Pretokenizer:
    """Splits texts into pre-tokens.

    Character classes are looked up through the tokenizers library and cached, so both use the same Unicode version.
    """

    def __init__(self) -> None:
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        class_by_pattern = {
            r"[^\s\p{L}\p{N}]": _OTHER,
            r"\s": _BLANK,
            r"\p{L}": _LETTER,
            r"\p{N}": _NUMBER,
        }
        steps = [
            normalizers.Replace(Regex(pattern), chr(char_class))
            for pattern, char_class in class_by_pattern.items()
        ]
        self._to_kinds = normalizers.Sequence(steps).normalize_str

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[code_points]
        if char_classes.all():
            return char_classes
        uncached = np.flatnonzero(np.bincount(code_points[char_classes == 0]))
        self._kinds[uncached] = list(
            self._to_kinds("".join(map(chr, uncached))).encode()
        )
        return self._kinds[code_points]

    def split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.StringArray, np.ndarray]:
        """Return all pre-tokens of the texts at `offsets` in the UTF-8 `data`, and the pre-token count per text."""
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[char_offsets.searchsorted(offsets)] = True
        pretoken_offsets = char_offsets[
            _cuts(code_points, self._kinds_of(code_points), is_text_start)
        ]
        return to_string_array(data, pretoken_offsets), np.diff(
            pretoken_offsets.searchsorted(offsets)
        )


def _cuts(
    code_points: np.ndarray, char_classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask marking the first character of each pre-token, plus the end of the input."""
    is_boundary = is_text_start.copy()
    is_whitespace = char_classes == _BLANK
    # Split off the last character of a whitespace run that precedes a visible character. A space joins the next
    # pre-token; any other whitespace character becomes its own pre-token.
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary
