"""Packing of documents into training sequences of one length.

A document is cut into full pieces and a rest.  How many pieces there are of each length is all
that the packing looks at: longest first, pieces join the shortest packs that have room for
them, many at a time.  That gives a few patterns of lengths with a count each.  The pieces of a
length are then numbered, and their number says which pack and place of the patterns is theirs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.staging import stage
from ordersmith.llm.tokens import WORD_PATTERN, ids_crc32, rank_memory

PIECE = (
    "part int, doc_id long, start long, length int, number long, doc_tokens long, "
    "ids_crc32 long, ids array<int>"
)


def pack_lengths(counts: dict[int, int], room: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths with the number of packs of each; no pack exceeds ``room``."""
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            filled = min((x for x in packs if packs[x] and x + length <= room), default=0)
            if filled:
                pattern, n = packs[filled].popitem()
                used = min(n, left)
                if n > used:
                    packs[filled][pattern] = n - used
            else:
                pattern, used = (), left
            left -= used
            longer = (*pattern, length)
            packs[filled + length][longer] = packs[filled + length].get(longer, 0) + used
    return [(pattern, n) for same in packs.values() for pattern, n in same.items()]


class Places:
    """Where the piece with a given length and number goes."""

    def __init__(self, patterns: list[tuple[tuple[int, ...], int]]):
        rows, given, sequence = [], defaultdict(int), 0
        for pattern, n in patterns:
            offset = 0
            for length in pattern:
                rows.append((length, given[length], sequence, offset, n))
                given[length] += n
                offset += length
            sequence += n
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        # within a pattern that holds a length twice, each place has numbers of its own
        self.keys = table[:, 0] << 44 | table[:, 1]
        self.first, self.sequence, self.offset = table[:, 1], table[:, 2], table[:, 3]

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, length.astype(np.int64) << 44 | number, side="right") - 1
        return self.sequence[at] + number - self.first[at], self.offset[at]


def cut_documents(
    documents: DataFrame, rank_lines: bytes, end_id: int, room: int, id: str, text: str
) -> DataFrame:
    """Pieces of at most ``room`` ids, numbered per length within each partition."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, part = rank_memory(rank_lines, WORD_PATTERN), TaskContext.get().partitionId()
        given = np.zeros(room + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                rows = batch.slice(at, 2000)
                ids = memory.texts(rows["text"], end_id)
                ends = ids.offsets.to_numpy().astype(np.int64)
                sizes = np.diff(ends)
                pieces = -(-sizes // room)
                owner = np.repeat(np.arange(len(rows)), pieces)
                turn = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = turn * room
                length = np.minimum(sizes[owner] - start, room)
                order = np.argsort(length, kind="stable")
                amounts = np.bincount(length, minlength=room + 1)
                number = np.empty(len(length), np.int64)
                number[order] = np.arange(len(length)) - (np.cumsum(amounts) - amounts)[length[order]]
                number += given[length]
                given += amounts
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(ends[owner] + start, ends[-1]), pa.int32()), ids.values
                )
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(owner), part, np.int32)),
                        rows["doc_id"].take(pa.array(owner)),
                        pa.array(start),
                        pa.array(length.astype(np.int32)),
                        pa.array(number),
                        pa.array(sizes[owner]),
                        ids_crc32(lists),
                        lists,
                    ],
                    names=[x.split()[0] for x in PIECE.split(", ")],
                )

    rows = documents.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return stage(rows.mapInArrow(cut, PIECE), "pieces")


def pack_documents(
    documents: DataFrame,
    rank_lines: bytes,
    end_id: int,
    room: int = 1024,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every id of every document, in sequences of at most ``room`` ids.

    One row per piece: doc_id, start (ids of its document before it), length, ids_crc32,
    doc_tokens, sequence_id, offset (its place in the sequence, without gaps from 0) and ids.
    ``end_id`` follows each document, so an empty or null text is one piece of one id.  Null and
    repeated document ids are kept as they are.  An empty table gives an empty one.  Other
    columns are ignored.
    """
    pieces = cut_documents(documents, rank_lines, end_id, room, id, text)
    spread = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {x["length"]: x["n"] for x in spread.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(pack_lengths(counts, room))

    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        sequence, offset = places.find(length.to_numpy(), number.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = spread.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    placed = pieces.join(bases, ["part", "length"]).withColumn(
        "place",
        F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("number") + F.col("base")),
    )
    return placed.select(
        "doc_id",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        "doc_tokens",
        "place.sequence_id",
        "place.offset",
        "ids",
    )
