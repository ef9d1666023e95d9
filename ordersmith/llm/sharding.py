"""Shards of nearly equal size, in which equal texts stay together.

Equal texts form a group that isn't split.  Groups lie in one order (by a hash of the text), and
a shard is a run of neighbours.  The smallest capacity with which the runs need no more than the
given number of shards is found by binary search; each trial fills shards greedily.

The driver never holds all groups.  It holds sums over ranges of the hash and splits only those
ranges in which a cut could fall, until the smallest capacity is known to the byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.staging import stage

FIRST_BITS, MORE_BITS = 14, 6


class Ranges(NamedTuple):
    """Neighbouring ranges of the hash: their first value, width in bits, bytes and groups."""

    low: np.ndarray
    bits: np.ndarray
    size: np.ndarray
    groups: np.ndarray


def summed(groups: DataFrame, bits: int) -> Ranges:
    """Sums over the ranges of the hash that have the same first ``bits`` bits."""
    rows = (
        groups.groupBy(F.shiftright("key", 64 - bits).alias("range"))
        .agg(F.sum("size").alias("size"), F.count("*").alias("groups"))
        .collect()
    )
    table = np.array([(r["range"], r["size"], r["groups"]) for r in rows], np.int64).reshape(-1, 3)
    table = table[np.argsort(table[:, 0])]
    return Ranges(table[:, 0] << (64 - bits), np.full(len(table), bits), table[:, 1], table[:, 2])


def fill(ranges: Ranges, capacity: int, shards: int, divide: bool) -> list[int] | None:
    """Bytes before each cut if shards are filled in turn; None if they don't suffice.

    With ``divide``, a range of several groups may be cut at any byte, which no real cut beats.
    """
    ends = np.cumsum(ranges.size)
    total, at, cuts = int(ends[-1]), 0, []
    while total - at > capacity:
        i = int(np.searchsorted(ends, at + capacity, side="right"))
        before = int(ends[i - 1]) if i else 0
        new = at + capacity if divide and ranges.groups[i] > 1 else before
        if new <= at or len(cuts) == shards - 1:
            return None
        cuts.append(at := new)
    return cuts


def smallest_capacity(ranges: Ranges, shards: int, divide: bool) -> int:
    low, high = -(-int(ranges.size.sum()) // shards), int(ranges.size.sum())
    while low < high:
        middle = (low + high) // 2
        if fill(ranges, middle, shards, divide) is None:
            low = middle + 1
        else:
            high = middle
    return low


def cut_values(groups: DataFrame, shards: int) -> list[int]:
    """The least hash of each shard but the first, for the smallest capacity there is."""
    ranges = summed(groups, FIRST_BITS)
    while len(ranges.low):
        capacity = smallest_capacity(ranges, shards, divide=False)
        bound = smallest_capacity(ranges, shards, divide=True)
        cuts = fill(ranges, capacity, shards, divide=False)
        ends = np.cumsum(ranges.size)
        if bound == capacity:
            return [int(ranges.low[np.searchsorted(ends, x, side="right")]) for x in cuts]
        # with any capacity in question, cut i lies between the i-th of these two
        nearest = greedy_reach(ranges, bound, shards)
        farthest = fill(ranges, capacity, shards, divide=True)
        unsure = np.zeros(len(ends), bool)
        for i in range(shards - 1):
            near = nearest[i] if i < len(nearest) else int(ends[-1])
            far = farthest[i] if i < len(farthest) else int(ends[-1])
            unsure |= (ends > near) & (ends - ranges.size <= far)
        ranges = split(groups, ranges, unsure & (ranges.groups > 1))
    return []


def greedy_reach(ranges: Ranges, capacity: int, shards: int) -> list[int]:
    """Cuts of whole ranges with a capacity that may be too small; a range too large is skipped."""
    ends = np.cumsum(ranges.size)
    at, cuts = 0, []
    while len(cuts) < shards - 1 and at < ends[-1]:
        i = int(np.searchsorted(ends, at + capacity, side="right"))
        at = max(int(ends[i - 1]) if i else 0, at)
        cuts.append(at)
    return cuts


def split(groups: DataFrame, ranges: Ranges, chosen: np.ndarray) -> Ranges:
    """The ranges with the chosen ones replaced by narrower ones."""
    parts = [Ranges(*(x[~chosen] for x in ranges))]
    for bits in np.unique(ranges.bits[chosen]):
        same = chosen & (ranges.bits == bits)
        prefix = F.shiftright("key", int(64 - bits))
        wanted = [int(x) for x in ranges.low[same] >> (64 - bits)]
        parts.append(summed(groups.where(prefix.isin(wanted)), min(int(bits) + MORE_BITS, 64)))
    joined = Ranges(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    return Ranges(*(x[np.argsort(joined.low)] for x in joined))


def large_groups(groups: DataFrame, shards: int) -> list[int]:
    """Hashes of the groups that exceed an equal share of what the larger ones leave."""
    top = groups.orderBy(F.desc("size"), "key").limit(shards).collect()
    left = groups.agg(F.sum("size")).first()[0] or 0
    alone = []
    for group in top[: shards - 1]:
        if group["size"] * (shards - len(alone)) <= left:
            break
        alone.append(group["key"])
        left -= group["size"]
    return alone


def shard_documents(
    documents: DataFrame, shards: int = 24, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard (from 0) and slot (from 0, without gaps).

    A document's size is its text's UTF-8 bytes plus 8.  A group above an equal share gets a
    shard of its own, and the rest is divided among the others.  Within a shard, slots follow a
    hash of the id, so copies of a text don't lie next to each other.

    A null text counts as empty and is equal to it.  Null and repeated ids are kept; of rows
    that are the same in every value, any may come first.  With fewer groups than shards some
    shards stay empty.  An empty table gives an empty one; other columns are ignored.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    slim = stage(
        documents.select(
            F.col(id).cast("long").alias("doc_id"),
            (F.octet_length(content) + F.lit(8).cast("long")).alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            F.xxhash64(content).alias("key"),
        ),
        "sizes",
    )
    groups = stage(slim.groupBy("key").agg(F.sum("size").alias("size")), "text-groups")
    alone = large_groups(groups, shards)
    cuts = cut_values(groups.where(~F.col("key").isin(alone)), shards - len(alone))
    return numbered(slim.withColumn("shard", shard_of(alone, cuts)))


def shard_of(alone: list[int], cuts: list[int]) -> Column:
    passed = sum(((F.col("key") >= F.lit(x)).cast("int") for x in cuts), F.lit(len(alone)))
    for shard, key in enumerate(alone):
        passed = F.when(F.col("key") == F.lit(key), shard).otherwise(passed)
    return passed


def numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard, each in as many portions as there are shuffle partitions."""
    portions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("portion", F.pmod(F.xxhash64("doc_id"), F.lit(portions)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("portion")
    bases = (
        dealt.groupBy("shard", "portion")
        .agg(F.count("*").alias("n"))
        .select("shard", "portion", (F.sum("n").over(earlier) - F.col("n")).alias("base"))
    )
    place = F.row_number().over(
        Window.partitionBy("shard", "portion").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "key")
    )
    return (
        dealt.withColumn("place", place)
        .join(bases, ["shard", "portion"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("place") - 1).alias("slot"))
    )
