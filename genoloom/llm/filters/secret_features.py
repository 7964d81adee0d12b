"""Detection of candidate secrets in text, and the features used to tell real secrets from false positives."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise, product

# Words common in identifiers and placeholders. Randomly generated keys rarely contain them.
COMMON_WORDS = frozenset(
    """access account admin and api application array auth base bucket buffer build cache change check class client
    code config connection content context controller count create data default delete demo dev dummy edit element
    enter env error event example exception factory fake false field file filter find for format from function get
    group handler header here home host image index info input insert internal item key list load local login main
    manager message method model module name new node none not null number object option output page pass path
    placeholder private process provider public query read redacted replace request resource response result sample
    secret server service session set size source start state status stream string system table test text the this
    time todo token true type update user util value version view with word write your""".split()
)

_SECRET_PATTERN = re.compile(
    r"""
    (?P<private_key>-----BEGIN[A-Z ]{1,24}PRIVATE\ KEY-----[\w+/=\s\\]++(?:-----END[A-Z ]{1,24}PRIVATE\ KEY-----)?)
    | ://[^\s:/@]++:(?P<url_password>[^\s/@]{3,}+)(?=@)
    | (?:(?i:(?<=key)|(?<=token)|(?<=secret)|(?<=password)|(?<=passwd)|(?<=pwd)))
      ["']?[ \t]{0,8}[:=]{1,2}[ \t]{0,8}["']?(?P<assigned>[^\s"',;]{6,})
    """,
    re.VERBOSE | re.ASCII,
)
_LONG_TOKEN_PATTERN = re.compile(r"(?<![\w+/-])[\w+/-]{20,}={0,2}", re.ASCII)
# Cheap prefilters for Spark: any text with a candidate matches one of these substrings or Java regexes.
PREFILTER_SUBSTRINGS = ("-----BEGIN", "://")
PREFILTER_PATTERNS = (
    r"[\w+/-]{20}",
    r"""[:=](?<=(?i:key|token|secret|password|passwd|pwd)["']?[ \t]{0,8}[:=])""",
)
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_CHAR_CLASS_PAIRS = list(product("aA0_", repeat=2))
_SHORTEST_WORD, _LONGEST_WORD = 3, 12
_NEIGHBOURS = 2
_NEIGHBOUR_BUCKETS = 128
_PATH_BUCKETS = 16
CONTEXT_CHARACTERS = 48


def find_candidate_spans(text: str) -> list[tuple[int, int, str]]:
    """Return (start, end, rule) for each candidate secret, sorted by position. Overlapping matches are merged."""
    spans = [
        (*match.span(match.lastgroup), match.lastgroup)
        for match in _SECRET_PATTERN.finditer(text)
    ]
    spans += [
        (*match.span(), "long_token") for match in _LONG_TOKEN_PATTERN.finditer(text)
    ]
    merged: list[tuple[int, int, str]] = []
    for start, end, rule in sorted(spans, key=lambda span: span[0]):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), merged[-1][2])
        else:
            merged.append((start, end, rule))
    return merged


def extract_candidate_features(
    candidate: str,
    left_context: str,
    right_context: str,
    path: str,
    dictionary: frozenset[str],
) -> list[float]:
    """Return features for length, character transitions, dictionary coverage, and hashed path and context words."""
    # The immediately preceding word is the strongest signal. Separate buckets avoid collisions with other context words.
    preceding_words = _LETTERS_PATTERN.findall(left_context)[-_NEIGHBOURS:]
    return [
        len(candidate),
        *compute_transition_features(candidate),
        dictionary_coverage(candidate, dictionary),
        *_hash_word_features(_LETTERS_PATTERN.findall(path), _PATH_BUCKETS),
        *_hash_word_features(preceding_words[-1:], _NEIGHBOUR_BUCKETS),
        *_hash_word_features(preceding_words[:-1], _NEIGHBOUR_BUCKETS // 2),
        *_hash_word_features(
            _LETTERS_PATTERN.findall(right_context)[:_NEIGHBOURS],
            _NEIGHBOUR_BUCKETS // 8,
        ),
    ]


def compute_transition_features(candidate: str) -> list[float]:
    """Return the rates of character class transitions, repeated characters and ascending pairs, and the entropy.

    The character classes are lowercase, uppercase, digit and other.
    """
    char_classes = [
        "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "_"
        for c in candidate
    ]
    transitions = Counter(pairwise(char_classes))
    deltas = Counter(ord(right) - ord(left) for left, right in pairwise(candidate))
    entropy = sum(
        count / len(candidate) * math.log2(len(candidate) / count)
        for count in Counter(candidate).values()
    )
    counts = [*(transitions[pair] for pair in _CHAR_CLASS_PAIRS), deltas[0], deltas[1]]
    return [*(count / max(len(candidate) - 1, 1) for count in counts), entropy]


def dictionary_coverage(candidate: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of the lowercased candidate that is covered by dictionary words of 3 to 12 letters."""
    lowercased = candidate.lower()
    n_covered = 0
    covered_end = 0
    for start in range(len(lowercased)):
        for stop in range(
            start + _SHORTEST_WORD, min(start + _LONGEST_WORD, len(lowercased)) + 1
        ):
            if lowercased[start:stop] in dictionary:
                covered_end = max(covered_end, stop)
        n_covered += start < covered_end
    return n_covered / max(len(lowercased), 1)


def _hash_word_features(words: Iterable[str], n_buckets: int) -> list[float]:
    indicators = [0.0] * n_buckets
    for word in words:
        indicators[zlib.crc32(word.lower().encode()) % n_buckets] = 1.0
    return indicators
