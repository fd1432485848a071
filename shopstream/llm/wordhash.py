"""Hashes of words and word shingles for whole Arrow batches of texts.

Words are runs of bytes that are no white space (space, tab to carriage return), with
A-Z read as a-z. All words of many texts are hashed together with a few array
operations: a running polynomial sum over the bytes gives each word's hash as a
difference of two sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240611)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII that is no letter: between words whose marks and digits don't matter.
NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEPS = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: tuple[np.ndarray, np.ndarray] | None = None


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``n`` positions."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        made = []
        for b in (_BASE, inverse):
            p = np.full(max(n, SLICE_BYTES + 1), b, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        _powers = (made[0], made[1])
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins in them (null reads as empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def _word_gap(data: np.ndarray, offsets: np.ndarray, at: int, between: np.ndarray) -> int:
    """The first place from ``at`` on where no word is cut: between words or at the start of a text."""
    stop = int(offsets[np.searchsorted(offsets, at)])
    while at < stop:
        space = between[data[at: at + 1024]]
        if space.any():
            return min(stop, at + int(space.argmax()))
        at += 1024
    return stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Each word's 64-bit hash, in order, and the first word's index for each text (and the end).

    ``between`` marks the bytes that separate words.
    """
    hashes, starts, at, size = [], [], 0, len(data)
    while at < size:
        end = _word_gap(data, offsets, min(size, at + SLICE_BYTES), between)
        part = data[at:end]
        word = ~between[part]
        inner = offsets[np.searchsorted(offsets, at): np.searchsorted(offsets, end)] - at
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        inner = inner[inner < len(part)]
        first[inner] = word[inner]
        before = inner[inner > 0] - 1
        last[before] = word[before]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _base_powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * power[: len(part)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64)))
        starts.append(s + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole sequence when it is shorter but not empty."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i: len(words) - width + 1 + i] * _STEPS[i]
    return mix(total)


def batches_of_words(batch: pa.RecordBatch, text: int, between: np.ndarray = SPACE, rows: int = 512) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of ``batch`` with the word hashes of each of their texts (column number ``text``)."""
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        hashes, first = word_hashes(*text_bytes(part.column(text)), between)
        yield part, [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
