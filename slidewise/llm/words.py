"""Words and word shingles of UTF-8 texts, hashed in batches inside Python tasks.

A word is a maximal run of anything but ASCII white space (space and
``\\t\\n\\v\\f\\r``), which is what ``bytes.split()`` returns.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest


def shingle_hashes(words: list[bytes], size: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``size`` words joined by one space, in order, repeats included.

    Fewer than ``size`` words count as one shingle; no words give no hashes.
    """
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= size:
        return np.array([xxh64_intdigest(joined, seed)], np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    return np.array([xxh64_intdigest(joined[a:b], seed) for a, b in spans], np.uint64)
