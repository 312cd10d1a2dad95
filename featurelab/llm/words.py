"""Words of a text as 64-bit codes, for operators that compare or count them in bulk."""

from __future__ import annotations

import ctypes
import weakref
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

#: What separates words, as a character class for Spark's regular expressions.
BLANK = r"\x20\x09-\x0D"

_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64
)


class Memo(dict):
    """Remembers what ``compute`` gives for each key; forgets everything when ``limit`` keys are held, or at a task's end."""

    _held: list[weakref.ref] = []

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit
        Memo._held.append(weakref.ref(self, Memo._held.remove))

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def word_codes(limit: int = 400_000) -> Memo:
    """A memo from a word's bytes to its 64-bit code."""
    return Memo(xxhash.xxh64_intdigest, limit)


def coded(words: list[bytes], codes: Memo) -> np.ndarray:
    return np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIERS[3]
    values = (values ^ (values >> np.uint64(29))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(32))


def ngrams(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of all runs of ``n`` words, in order; empty if there are fewer words."""
    count = len(codes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = mixed(total * _MULTIPLIERS[0] + codes[k : k + count])
    return total


def sliced(batches, rows: int = 500):
    """The same rows in smaller batches, so that what is computed from one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    give_back_memory()


def give_back_memory() -> None:
    """Forget what memos hold and return unused memory to the system: Spark keeps Python workers for later tasks."""
    for memo in [held() for held in Memo._held]:
        if memo is not None:
            memo.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """A text column's values as UTF-8 bytes, without decoding them."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()
