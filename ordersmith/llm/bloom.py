"""Bloom filters as column expressions: built by an aggregation, looked up without a join."""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class BloomFilter(NamedTuple):
    level: int
    bits: int
    hashes: int
    words: list[int]

    def positions(self, key: Column) -> list[Column]:
        """The bits that stand for a key."""
        salted = (F.xxhash64(key, F.lit(self.level), F.lit(i)) for i in range(self.hashes))
        return [F.pmod(x, F.lit(self.bits)) for x in salted]

    def passes(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        found = F.lit(True)
        for at in self.positions(key):
            word = F.get(words, F.shiftright(at, 6).cast("int"))
            found &= F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1
        return found


def bloom_filter(
    keys: DataFrame, rate: float, level: int = 0, most_bits: int | None = None
) -> BloomFilter:
    """A filter of the column ``key`` that passes about ``rate`` of all other keys.

    It always passes its own keys.  Held to ``most_bits``, a filter of too many keys passes more
    of the others.  Filters of different levels err independently.
    """
    n = keys.count()
    hashes = max(1, round(-math.log2(rate)))
    bits = 64 * max(1, math.ceil(n * hashes / math.log(2) / 64))
    if most_bits and bits > most_bits:
        bits = most_bits // 64 * 64
        hashes = max(1, round(bits / n * math.log(2)))
    empty = BloomFilter(level, bits, hashes, [])
    rows = (
        keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("at"))
        .groupBy(F.shiftright("at", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
        .collect()
    )
    words = [0] * (bits // 64)
    for row in rows:
        words[row["word"]] = row["bits"]
    return empty._replace(words=words)
