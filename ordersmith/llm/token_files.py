"""Token ids of a corpus as compressed files, in one fixed order, readable block by block.

Ids are written with a canonical Huffman code of at most ``MOST_BITS`` bits, made from their
counts over the whole corpus.  A block holds whole documents and is decoded by itself; the bit
position of every ``STEP``-th id lets a reader start inside a block, and lets all those runs be
decoded side by side through one table.

A folder holds ``blocks`` and ``code``.  The blocks (Parquet rows: start, doc_ids, n_tokens,
payload, positions) lie in numbered parts, in ascending start from part to part and within each.
The code follows from the bits of each symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersmith.llm.staging import stage
from ordersmith.llm.tokens import library_memory

MOST_BITS = 16
STEP = 256
BLOCK_IDS = 1 << 18
NUMBERED = "part int, doc_id long, start long, n_tokens int, ids binary"
BLOCK = "part int, start long, doc_ids array<long>, n_tokens array<int>, payload binary, positions array<long>"


def code_lengths(counts: np.ndarray, most: int) -> np.ndarray:
    """Bits of each symbol in the shortest prefix code with at most ``most`` bits a symbol.

    Symbols are packaged in pairs ``most`` times; how often a symbol is in the cheapest packages
    is its length.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    by_count = np.argsort(counts, kind="stable")
    symbols = merged = counts[by_count].astype(np.int64)
    from_symbol = [np.ones(n, bool)]
    for _ in range(most - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([symbols, packages])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        from_symbol.append(order < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(from_symbol):
        here = int(level[:take].sum())
        lengths[:here] += 1
        take = 2 * (take - here)
    bits = np.empty(n, np.int64)
    bits[by_count] = lengths
    return bits


class Code:
    """The canonical code of symbols with given lengths: in order of length, then of symbol."""

    def __init__(self, symbols: np.ndarray, bits: np.ndarray):
        order = np.lexsort((symbols, bits))
        self.symbols, self.bits = symbols[order], bits[order]
        self.width = max(int(self.bits[-1]), 1) if len(order) else 1
        room = 1 << (self.width - self.bits)
        first = np.cumsum(room) - room
        self.code_of = np.zeros(int(self.symbols.max(initial=0)) + 1, np.int64)
        self.bits_of = np.zeros_like(self.code_of)
        self.code_of[self.symbols] = first >> (self.width - self.bits)
        self.bits_of[self.symbols] = self.bits
        filling = (1 << self.width) - int(room.sum())
        self.table_symbol = np.append(np.repeat(self.symbols, room), np.zeros(filling, np.int64))
        self.table_bits = np.append(np.repeat(self.bits, room), np.ones(filling, np.int64))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of all ids, and the bit position of every STEP-th."""
        bits = self.bits_of[ids]
        ends = np.cumsum(bits)
        at = ends - bits
        spread = self.code_of[ids] << (32 - bits - (at & 7))
        size = int(ends[-1] + 7) // 8 if len(ids) else 0
        payload = np.zeros(size + 4, np.int64)
        for i in range(4):
            # codes don't overlap, so the sum of their bytes is their union
            payload += np.bincount(
                (at >> 3) + i, (spread >> (24 - 8 * i)) & 255, minlength=len(payload)
            ).astype(np.int64)
        return payload[:size].astype(np.uint8).tobytes(), at[::STEP]

    def decode(self, payload: bytes, positions: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block; the runs between ``positions`` advance together."""
        data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.int64)
        at = positions.astype(np.int64)
        ids = np.zeros((STEP, len(at)), np.int32)
        last = 8 * len(payload)
        for i in range(min(STEP, n)):
            byte = np.minimum(at, last) >> 3
            window = data[byte] << 24 | data[byte + 1] << 16 | data[byte + 2] << 8 | data[byte + 3]
            code = window >> (32 - self.width - (at & 7)) & ((1 << self.width) - 1)
            ids[i] = self.table_symbol[code]
            at = at + self.table_bits[code]
        return ids.T.reshape(-1)[:n]


def id_type(definition: str) -> str:
    return "<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4"


def packed(lists: pa.Array, kind: str) -> pa.Array:
    """Each list of ids as the bytes of its numbers."""
    data = lists.values.to_numpy().astype(kind)
    offsets = (lists.offsets.to_numpy() * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def numbered_ids(
    documents: DataFrame, definition: str, end_id: int, id: str, text: str
) -> DataFrame:
    """Ids of each document in ascending order of its id, with their place within a partition.

    Ids are packed as unsigned integers of 16 bits, or of 32 if the vocabulary needs them.
    """
    kind = id_type(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, part, start = library_memory(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                ids = memory.texts(rows["text"], end_id)
                sizes = np.diff(ids.offsets.to_numpy()).astype(np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(rows), part, np.int32)),
                        rows["doc_id"],
                        pa.array(starts),
                        pa.array(sizes.astype(np.int32)),
                        packed(ids, kind),
                    ],
                    names=["part", "doc_id", "start", "n_tokens", "ids"],
                )

    rows = documents.select(
        F.col(id).cast("long").alias("doc_id"),
        F.col(text).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    return stage(ordered.drop("row").mapInArrow(encode, NUMBERED), "token-ids")


def write_token_files(
    documents: DataFrame,
    folder: str,
    definition: str,
    end_id: int,
    id: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode all texts and write them to ``folder``, in ascending order of the documents' ids.

    ``definition`` is the JSON text of a tokenizer; ``end_id`` follows each document.  A null
    text counts as empty, a null id comes first, rows with one id stay in the order of the table.
    An empty table gives files without rows.  Other columns are ignored.
    """
    numbered, kind = numbered_ids(documents, definition, end_id, id, text), id_type(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                ids = b"".join(batch["ids"].slice(at, 500).to_pylist())
                new = np.bincount(np.frombuffer(ids, kind), minlength=len(counts))
                new[: len(counts)] += counts
                counts = new
        symbols = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(symbols), pa.array(counts[symbols])], names=["symbol", "n"])

    counts = numbered.select("ids").mapInArrow(count, "symbol long, n long").groupBy("symbol")
    table = np.array(counts.agg(F.sum("n")).collect(), np.int64).reshape(-1, 2)
    symbols = table[:, 0]
    bits = code_lengths(table[:, 1], max(MOST_BITS, len(symbols).bit_length()))
    code = Code(symbols, bits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_documents(batches):
            payload, positions = code.encode(np.frombuffer(b"".join(group["ids"]), kind))
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": group["part"],
                        "start": group["start"],
                        "doc_ids": group["doc_ids"],
                        "n_tokens": group["n_tokens"],
                        "payload": payload,
                        "positions": positions.tolist(),
                    }
                ],
                schema=BLOCK_SCHEMA,
            )

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        numbered.groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    )
    placed = numbered.join(F.broadcast(bases), "part").withColumn("start", F.col("start") + F.col("base"))
    blocks = placed.select(*numbered.columns).mapInArrow(encode, BLOCK)
    blocks.write.partitionBy("part").parquet(f"{folder}/blocks")
    spark = documents.sparkSession
    lengths = [(int(s), int(b)) for s, b in zip(symbols, bits, strict=True)]
    spark.createDataFrame(lengths, "symbol int, bits int").coalesce(1).write.parquet(f"{folder}/code")


BLOCK_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int32())),
        ("payload", pa.binary()),
        ("positions", pa.list_(pa.int64())),
    ]
)


def whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Neighbouring documents, joined to blocks of about BLOCK_IDS ids."""
    group: dict = {}
    size = 0

    for batch in (x.slice(at, 500) for x in batches for at in range(0, len(x), 500)):
        columns = (batch[x].to_pylist() for x in ("part", "doc_id", "start", "n_tokens", "ids"))
        for part, doc_id, start, n, ids in zip(*columns, strict=True):
            follows = group and group["part"] == part and group["start"] + size == start
            if group and (not follows or size + n > BLOCK_IDS):
                yield group
                group = {}
            if not group:
                group, size = {"part": part, "start": start, "doc_ids": [], "n_tokens": [], "ids": []}, 0
            group["doc_ids"].append(doc_id)
            group["n_tokens"].append(n)
            group["ids"].append(ids)
            size += n
    if group:
        yield group


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``write_token_files``: doc_id, start (ids before it), n_tokens, ids."""
    lengths = spark.read.parquet(f"{folder}/code").toPandas()
    code = Code(lengths["symbol"].to_numpy(np.int64), lengths["bits"].to_numpy(np.int64))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch[name][row] for name in batch.schema.names}
                sizes = block["n_tokens"].values.to_numpy()
                ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
                positions = block["positions"].values.to_numpy()
                ids = code.decode(block["payload"].as_py(), positions, int(ends[-1]))
                yield pa.record_batch(
                    [
                        block["doc_ids"].values,
                        pa.array(block["start"].as_py() + ends[:-1]),
                        pa.array(sizes.astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks").drop("part")
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids array<int>")
