"""Byte-level BPE by replaying merges over a whole set of words at once.

All distinct words of a stretch of the corpus lie in one row of symbols.  An index leads from
each possible merge to the places where it applies; merges are applied in rank order, and only
the neighbours of a merged place are looked at again.  Cost follows the number of merges made,
not the number of merges in the vocabulary or the square of a word's length.
"""

from __future__ import annotations

import functools
import heapq
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.tokens import WORD_PATTERN, StretchMemory, read_ranks

WORDS = regex.compile(WORD_PATTERN)


class Merges:
    """A vocabulary of byte strings, whose ranks are both their ids and the order of merging."""

    def __init__(self, rank_lines: bytes):
        self.ranks = read_ranks(rank_lines)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = [self.ranks[bytes([i])] for i in range(256)]
        self.merged: dict[tuple[int, int], int] = {}

    def merge_of(self, left: int, right: int) -> int:
        """Rank of two neighbouring tokens' union, -1 if it isn't a token."""
        found = self.merged.get((left, right))
        if found is None:
            found = self.ranks.get(self.tokens[left] + self.tokens[right], -1)
            if len(self.merged) < 200_000:
                self.merged[left, right] = found
        return found

    def replay(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word."""
        symbols: list[int] = []
        starts = []
        for word in words:
            starts.append(len(symbols) + 1)
            symbols.append(-1)
            symbols += [self.bytes[x] for x in word]
        symbols.append(-1)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        places: dict[int, list[int]] = defaultdict(list)
        for i in range(len(symbols) - 1):
            if symbols[i] >= 0 and symbols[i + 1] >= 0:
                rank = self.merge_of(symbols[i], symbols[i + 1])
                if rank >= 0:
                    places[rank].append(i)
        due = list(places)
        heapq.heapify(due)
        while due:
            rank = heapq.heappop(due)
            todo = sorted(set(places.pop(rank, ())))
            for done, i in enumerate(todo, 1):
                j = after[i]
                if symbols[i] < 0 or symbols[j] < 0 or self.merge_of(symbols[i], symbols[j]) != rank:
                    continue
                symbols[i], symbols[j] = rank, -2
                after[i] = after[j]
                before[after[i]] = i
                sooner = False
                for left in (before[i], i):
                    if symbols[left] >= 0 and symbols[after[left]] >= 0:
                        new = self.merge_of(symbols[left], symbols[after[left]])
                        if new >= 0:
                            if new not in places:
                                heapq.heappush(due, new)
                            places[new].append(left)
                            sooner |= new < rank
                if sooner:
                    places[rank] += todo[done:]
                    heapq.heappush(due, rank)
                    break
        return [list(self.walk(symbols, after, start)) for start in starts]

    @staticmethod
    def walk(symbols: list[int], after: list[int], at: int) -> Iterator[int]:
        while symbols[at] != -1:
            yield symbols[at]
            at = after[at]


@functools.lru_cache(maxsize=2)
def merges(rank_lines: bytes) -> Merges:
    return Merges(rank_lines)


@functools.lru_cache(maxsize=2)
def merge_memory(rank_lines: bytes) -> StretchMemory:
    vocabulary = merges(rank_lines)

    def encode(stretches: list[str]) -> list[list[int]]:
        split = [WORDS.findall(x) for x in stretches]
        words = list(set().union(*split))
        known = dict(zip(words, vocabulary.replay([x.encode() for x in words]), strict=True))
        return [[i for word in x for i in known[word]] for x in split]

    return StretchMemory(encode)


def encode_texts(df: DataFrame, rank_lines: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` (array<int>): the tokens of each whole text.

    ``rank_lines`` is the content of the vocabulary's rank file.  Null and empty texts give an empty list.  A
    column that is already named ``ids`` is replaced.
    """
    encode = F.arrow_udf(lambda x: merge_memory(rank_lines).texts(x), "array<int>")
    return df.withColumn(ids, encode(F.col(text)))


def decode_ids(df: DataFrame, rank_lines: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the column ``out`` (binary): the bytes that the ids stand for; null for null ids."""

    def decode(lists: pa.Array) -> pa.Array:
        token = merges(rank_lines).tokens.__getitem__
        ends, ids, known = lists.offsets.to_numpy(), lists.values.to_numpy(), lists.is_valid()
        texts = (b"".join(map(token, ids[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:], strict=True))
        return pa.array([x if y else None for x, y in zip(texts, known.to_pylist(), strict=True)], pa.binary())

    return df.withColumn(out, F.arrow_udf(decode, "binary")(F.col(ids)))
