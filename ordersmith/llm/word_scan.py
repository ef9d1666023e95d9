"""Words of many texts at once, found and hashed in the Arrow buffer that holds the texts.

A word is a run of bytes without ASCII white space.  Working on the buffer needs no Python
object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STRETCH = 1 << 17
LONG_RUN = 40
SLICE_BYTES = 2 << 20
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Byte ranges and hashes of words; those of text i are at bounds[i]:bounds[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The column in runs of whole texts of about ``most`` bytes; nulls become empty texts."""
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    kind = pa.large_binary() if binary else pa.large_string()
    column = pc.fill_null(column.cast(kind), pa.scalar("", kind))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    at = 0
    while at < len(column):
        until = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
        until = min(max(until, at + 1), len(column))
        yield column.slice(at, until - at)
        at = until


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a column that ``slices`` gave, and where each text begins in them."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    if not len(offsets) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table)


TABLES: dict[str, np.ndarray] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; only tables of the usual length are kept."""
    if n > 2 * STRETCH:
        return powers(BASE, n), powers(INVERSE, n)
    if not TABLES:
        TABLES["up"], TABLES["down"] = powers(BASE, 2 * STRETCH), powers(INVERSE, 2 * STRETCH)
    return TABLES["up"][:n], TABLES["down"][:n]


def hash_runs(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes, from its start to the next; a byte of value 0 doesn't count.

    The runs are taken in pieces of about STRETCH bytes.  Long runs with the same sum are easily
    built, so those get a cryptographic hash.
    """
    hashes = []
    first = 0
    while first < len(starts):
        until = max(int(np.searchsorted(starts, starts[first] + STRETCH)), first + 1)
        begin = starts[first]
        part = data[begin : starts[until] if until < len(starts) else len(data)]
        up, down = power_tables(len(part))
        runs = starts[first:until] - begin
        hashes.append(mix(np.add.reduceat(values[part] * up, runs) * down[runs]))
        first = until
    result = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    ends = np.append(starts[1:], len(data))
    for i in np.flatnonzero(ends - starts > LONG_RUN).tolist():
        run = values[data[starts[i] : ends[i]]]
        run = run[run != 0]
        if len(run) > LONG_RUN:
            result[i] = int.from_bytes(hashlib.blake2b(run.tobytes(), digest_size=8).digest(), "little")
    return result


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends in the bytes that ``text_bytes`` gave."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[(offsets > 0) & (offsets < len(data))]
    first[begins] = inside[begins]
    last[begins - 1] = inside[begins - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def scan_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """All words of the texts that ``text_bytes`` gave; ``lower`` ignores the case of A-Z."""
    start, end = word_ranges(data, offsets)
    values = np.where(SPACE, np.uint64(0), BYTE_VALUE[LOWER] if lower else BYTE_VALUE)
    return Words(start, end, hash_runs(data, start, values), np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring words."""
    n = max(len(hashes) - width + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + hashes[i : i + n]
    return mix(total)
