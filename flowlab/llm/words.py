"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than space and the control characters 9 to 13, with A-Z
lower-cased. Texts stay Arrow buffers: no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
# One random 64-bit value per byte; letters share it with their lower-case form, spaces add nothing.
_VALUE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_VALUE[SPACE] = 0
_powers = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        size = max(256, 1 << (n - 1).bit_length())
        _powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, _BASE, np.uint64))])
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of an Arrow string array and the offset of each text; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each word's first byte, and the index of each text's first word (with an end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    word = ~SPACE[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    starts[first] = word[first]
    starts = np.flatnonzero(starts)
    return starts, np.searchsorted(starts, offsets)


def word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Position after each word's last byte."""
    word = ~SPACE[data]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = word[last]
    return np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (with an end)."""
    starts, bounds = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    data = data[starts[0] :]
    starts = starts - starts[0]
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    values = _VALUE[data] * _power_table(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts)), bounds


def text_slices(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch into ranges of texts of about ``max_bytes``; a longer text has a range of its own."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, at = np.cumsum(lengths), 0
    while at < len(lengths):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield at, to
        at = to


def within(bounds: np.ndarray) -> np.ndarray:
    """For items grouped by ``bounds``, the group of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
