"""Load tokenizer files for broadcast to the executors."""

from __future__ import annotations

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 64 * 2**20


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, raising `ValueError` if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES:,} bytes.")
    return Path(path).read_bytes()
