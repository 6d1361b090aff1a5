"""Words and word shingles as 64-bit hashes, computed for whole Arrow batches with numpy.

A word is a run of bytes other than ASCII white space (0x20 and 0x09-0x0D), with A-Z taken
as a-z. Equal words have equal hashes; two different words collide with a chance of about
2**-64, as do two different shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_rng = np.random.default_rng(20240501)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CHUNK = 1 << 20

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, _CHUNK + 4096)
        _powers, _inverses = (
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
            for base in (_BASE, _INVERSE)
        )
    return _powers, _inverses


def _chunk_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words of ``data``, which begins and ends at word borders."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def hash_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, their byte positions, and where each text's words begin.

    The last array has one entry more than there are texts. Positions count from the start of
    the texts joined by one byte each. A null text has no words. Works through the bytes in
    pieces of about a megabyte, so memory follows the number of words, not a text's length.
    """
    joined = np.frombuffer(b" ".join([t or b"" for t in texts]) + b" ", np.uint8)
    starts, hashes = [], []
    at = 0
    while at < len(joined):
        end = min(at + _CHUNK, len(joined))
        while end < len(joined) and not _IS_SPACE[joined[end]]:
            step = np.flatnonzero(_IS_SPACE[joined[end : end + 4096]])
            end = end + int(step[0]) if len(step) else min(end + 4096, len(joined))
        s, h = _chunk_words(joined[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    where = np.concatenate(starts) if starts else np.empty(0, np.int64)
    words = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    borders = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    return words, where, np.searchsorted(where, borders)


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in range(width):
        total = mix(total + words[i : i + n]) if n > 0 else total
    return total


def shingle_sets(texts: list[bytes | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words, or a null one, has none.
    """
    words, _, borders = hash_words(texts)
    runs = combine(words, width)
    for start, end in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        if end - start >= width:
            yield np.unique(runs[start : end - width + 1])
        elif end > start:
            yield combine(words[start:end], end - start) ^ np.uint64(end - start)
        else:
            yield np.empty(0, np.uint64)


def long_lists(arrays: list[np.ndarray]) -> pa.Array:
    """64-bit hashes as an Arrow column of lists of signed longs."""
    offsets = np.cumsum([0] + [len(a) for a in arrays], dtype=np.int64)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))
