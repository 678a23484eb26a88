"""Tokenizer file loading and memoization of string encodings."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Any

import numpy as np

from ringlift.errors import SizeLimitExceededError

# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")
MAX_FILE_BYTES = 64 << 20

_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_LENGTH = 48


def read_vocabulary(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file to be sent to all executors. `directory` defaults to `$TOKENIZER_DIR`."""
    path = Path(directory or os.environ["TOKENIZER_DIR"]) / filename
    if path.stat().st_size > MAX_FILE_BYTES:
        raise SizeLimitExceededError(f"{path} has more than {MAX_FILE_BYTES:,} bytes.")
    return path.read_bytes()


class MemoCache(dict):
    """Memoizes `compute` for short strings. The whole cache is cleared when it is full."""

    def __init__(self, compute: Callable[[str], Any]):
        self._compute = compute

    def __missing__(self, key: str) -> Any:
        result = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = result
        return result
