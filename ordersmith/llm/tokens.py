"""Token ids of whole texts, encoded once per distinct stretch of text.

Tokenizers split at white space, and between a letter and a punctuation mark, before they look
for tokens.  So the stretch from one such place to the next is encoded alike wherever it stands.
A worker remembers stretches by their 64-bit hash and looks most of them up.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from ordersmith.llm.word_scan import BYTE_VALUE, LOWER, SPACE, hash_runs, slices, text_bytes

ASCII = np.arange(256) < 128
LETTER = np.array([chr(i).isalpha() for i in range(256)]) & ASCII
MARK = ASCII & (np.arange(256) > 32) & ~LETTER & ~np.isin(np.arange(256), list(b"0123456789\x7f"))
#: UTF-8 forms, as numbers, of the White_Space characters beyond ASCII.
WIDE_SPACES = [
    int.from_bytes(chr(x).encode(), "big")
    for x in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]

#: How byte-level vocabularies split a text; each match is encoded by itself.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Encodes stretches of text, each to its ids.
Encoder = Callable[[list[str]], list[list[int]]]


def stretch_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where stretches begin: at white space after a word, a mark after a letter, and a text."""
    white = SPACE[data]
    cut = white.copy()
    cut[1:] &= ~white[:-1]
    cut[1:] |= MARK[data[1:]] & LETTER[data[:-1]]
    # white space after a wide white-space character goes on with the same run
    after = np.flatnonzero(cut[3:] & (data[2:-1] >= 0x80)) + 3
    two = data[after - 2].astype(np.int64) << 8 | data[after - 1]
    wide = np.isin(two, WIDE_SPACES) | np.isin(data[after - 3].astype(np.int64) << 16 | two, WIDE_SPACES)
    cut[after[wide]] = False
    # accented letters of Latin-1, but for the signs for times and divided by
    after = np.flatnonzero(MARK[data[2:]] & (data[:-2] == 0xC3)) + 2
    cut[after[(data[after - 1] >= 0x80) & ~np.isin(data[after - 1], (0x97, 0xB7))]] = True
    cut[:3] = False
    cut[offsets[offsets < len(data)]] = True
    return np.flatnonzero(cut)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` that begin at ``starts``, one after another."""
    shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return values[shift + np.arange(len(shift))]


class StretchMemory:
    """Encodes columns of texts; starts anew once it knows ``most`` stretches."""

    def __init__(self, encode: Encoder, lower: bool = False, most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.values = BYTE_VALUE[LOWER] if lower else BYTE_VALUE
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def texts(self, column: pa.Array, end: int | None = None) -> pa.Array:
        """list<int32> of ids per text, with the id ``end`` after each; a null counts as empty."""
        parts = [self.part(x, [] if end is None else [end]) for x in slices(column, 1 << 20)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def part(self, column: pa.Array, end: list[int]) -> pa.Array:
        data, offsets = text_bytes(column)
        starts = stretch_starts(data, offsets) if len(data) else np.zeros(0, np.int64)
        hashes = hash_runs(data, starts, self.values)
        if len(self.hashes) > self.most:
            self.forget()
        distinct, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        self.learn(data, starts, distinct, where)
        found = np.searchsorted(self.hashes, distinct)[which]
        sizes = self.sizes[found]
        ids = gather(self.ids, self.places[found], sizes)
        ends = np.append(0, np.cumsum(sizes))[np.searchsorted(starts, offsets)]
        if end:
            ids = np.insert(ids, ends[1:], end[0])
            ends = ends + np.arange(len(ends))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))

    def learn(
        self, data: np.ndarray, starts: np.ndarray, distinct: np.ndarray, where: np.ndarray
    ) -> None:
        """Encode those of the ``distinct`` hashes that are new; ``where`` each occurs first."""
        at = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[at] != distinct
        new[at == len(self.hashes)] = True
        distinct, where, at = distinct[new], where[new], at[new]
        if not len(distinct):
            return
        raw, ends = data.tobytes(), np.append(starts[1:], len(data))
        spans = zip(starts[where].tolist(), ends[where].tolist(), strict=True)
        lists = self.encode([raw[a:b].decode() for a, b in spans])
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        places = np.cumsum(sizes) - sizes + len(self.ids)
        flat = np.fromiter((i for x in lists for i in x), np.int32, int(sizes.sum()))
        self.ids = np.concatenate([self.ids, flat])
        self.hashes = np.insert(self.hashes, at, distinct)
        self.places = np.insert(self.places, at, places)
        self.sizes = np.insert(self.sizes, at, sizes)


@functools.lru_cache(maxsize=4)
def library_memory(definition: str) -> StretchMemory:
    """For a tokenizer of the ``tokenizers`` library, given as the text of its JSON file.

    Special tokens are neither added nor recognised in a text.  Where the tokenizer drops white
    space and case, plain words go straight to its model, which gives the same ids sooner.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    model = tokenizer.model
    bare = tokenizer.encode(" Ab aB", add_special_tokens=False).ids == 2 * [
        token.id for token in model.tokenize("ab")
    ]

    def encode(stretches: list[str]) -> list[list[int]]:
        words = [x.strip(" ") if bare else "" for x in stretches]
        plain = [x.isascii() and x.isalpha() for x in words]
        others = [x for x, known in zip(stretches, plain, strict=True) if not known]
        rest = (
            x.ids
            for at in range(0, len(others), 1000)
            for x in tokenizer.encode_batch_fast(others[at : at + 1000], add_special_tokens=False)
        )
        return [
            [token.id for token in model.tokenize(x.lower())] if known else next(rest)
            for x, known in zip(words, plain, strict=True)
        ]

    return StretchMemory(encode, lower=bare)


@functools.lru_cache(maxsize=2)
def rank_memory(rank_lines: bytes, pattern: str) -> StretchMemory:
    """For a byte-level vocabulary given as the lines of its rank file, without special tokens."""
    encoding = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=read_ranks(rank_lines), special_tokens={}
    )
    return StretchMemory(lambda stretches: [encoding.encode_ordinary(x) for x in stretches], most=300_000)


def read_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Token to rank, from lines that hold a token in base64, a blank and the rank."""
    pairs = (line.split() for line in rank_lines.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids, as little-endian unsigned 32-bit integers."""
    ends = ids.offsets.to_numpy()
    data = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
    sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.array(sums, pa.int64())
