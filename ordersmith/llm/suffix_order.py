"""Suffix arrays of byte strings by sorting in two stages, to a limited depth.

A suffix rises if it is smaller than the one that begins a byte later, and falls otherwise.  Only
the rising ones are sorted directly.  A scan over the buckets of equal first bytes, smallest first,
then puts each falling suffix in its place: those of one bucket have the order of their successors.
Suffixes that agree in the first ``depth`` bytes may come in any order.
"""

from __future__ import annotations

import numpy as np

#: Suffixes are sorted as numbers that hold a group, a piece of text and a place, of this many bits.
BITS = 21
MOST_BYTES = 1 << BITS
WORD = 8


def number_words(text: np.ndarray, depth: int) -> np.ndarray:
    """For each place the rank of the WORD bytes that begin there, with ``depth`` places to spare.

    Past the end come zero bytes.
    """
    places = np.arange(len(text), dtype=np.uint64)
    padded = np.concatenate([text, np.zeros(WORD, np.uint8)]).astype(np.uint64)
    half = np.zeros(len(text) + WORD, np.uint64)
    for i in range(WORD // 2):
        half[: len(text)] = half[: len(text)] << np.uint64(8) | padded[i : i + len(text)]
    ranks = np.zeros(len(text) + depth + WORD, np.uint64)
    ranks[: len(text)] = ranked(half[: len(text)] << np.uint64(BITS) | places)
    pairs = ranks[: len(text)] << np.uint64(BITS) | ranks[WORD // 2 : WORD // 2 + len(text)]
    ranks[: len(text)] = ranked(pairs << np.uint64(BITS) | places)
    return ranks


def ranked(keys: np.ndarray) -> np.ndarray:
    """Dense ranks from 1, by place, of keys that end in their place."""
    keys.sort()
    places = (keys & np.uint64(MOST_BYTES - 1)).astype(np.int64)
    ranks = np.empty(len(keys), np.uint64)
    ranks[places] = np.cumsum(np.diff(keys >> np.uint64(BITS), prepend=np.uint64(0)) != 0) + (keys[:1] >> np.uint64(BITS) == 0)
    return ranks


def sort_directly(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes in the order of their first ``depth`` bytes, compared a word at a time."""
    order = suffixes.copy()
    group = np.zeros(len(order), np.int64)
    tied = np.arange(len(order))
    for at in range(0, depth, WORD):
        places = order[tied]
        keys = group[tied].astype(np.uint64) << np.uint64(2 * BITS)
        keys |= words[places + at] << np.uint64(BITS)
        keys |= places.astype(np.uint64)
        keys.sort()
        order[tied] = (keys & np.uint64(MOST_BYTES - 1)).astype(np.int64)
        keys >>= np.uint64(BITS)
        new = np.ones(len(tied) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        # groups are numbered by the place of their first suffix
        group[tied] = tied[np.maximum.accumulate(np.where(new[:-1], np.arange(len(tied)), 0))]
        tied = tied[~(new[:-1] & new[1:])]
        if not len(tied):
            break
    return order


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one falls."""
    change = np.diff(text.astype(np.int16), append=np.int16(-1))
    places = np.where(change != 0, np.arange(len(text)), len(text))
    following = np.minimum.accumulate(places[::-1])[::-1]
    return change[following] > 0


def suffix_array(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """All places of the text in the order of the suffixes that begin there."""
    up = rising(text)
    direct = sort_directly(words, np.flatnonzero(up), depth)
    edges = np.searchsorted(text[direct], np.arange(257))
    # how many bytes before and at each place are the same
    begins = np.flatnonzero(np.diff(text.astype(np.int16), prepend=np.int16(-1)))
    stretch = np.arange(len(text)) - np.repeat(begins, np.diff(begins, append=len(text))) + 1
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    buckets = []
    for byte in range(256):
        falling = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        lengths = stretch[falling]
        if len(falling) and lengths.max() > 1:
            # each also puts those before it in the same stretch of equal bytes in place
            back = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            by_distance = np.argsort(back, kind="stable")
            falling = (np.repeat(falling, lengths) - back)[by_distance]
        bucket = np.concatenate([falling, direct[edges[byte] : edges[byte + 1]]])
        buckets.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        ends = np.cumsum(np.bincount(first, minlength=256))
        for other in np.unique(first).tolist():
            waiting[other].append(before[ends[other - 1] : ends[other]])
    return np.concatenate(buckets)


def common_prefixes(words: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it: whole words, then ``depth`` if all agree."""
    shared = np.zeros(len(order), np.int64)
    alive = np.arange(1, len(order))
    for at in [*range(0, depth - WORD, WORD), depth - WORD]:
        alive = alive[words[order[alive] + at] == words[order[alive - 1] + at]]
        shared[alive] = at + WORD
    return shared
