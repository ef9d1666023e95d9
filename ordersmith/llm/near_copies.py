"""Near copies: documents whose sets of five-word shingles are almost equal.

Each document's shingle hashes are dealt into bins and the least hash of each bin kept (one
permutation instead of hundreds); an empty bin borrows from the first filled bin in an order
of its own.  Groups of bins form bands, and documents that agree in a band meet in a bucket.
A bucket offers a star of candidate pairs, each member with one hub, not all pairs.  Members
that their hub didn't connect get further hubs until every pair of a bucket is in one
component, compared, or ruled out.  Pairs are confirmed on the full sets of shingles.

What rules a pair out is a bitmap per document in which each shingle flips one bit: two
bitmaps differ in at most as many bits as their sets do in shingles, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.bloom import bloom_filter
from ordersmith.llm.staging import stage
from ordersmith.llm.word_scan import mix, scan_words, slices, text_bytes, windows

WIDTH = 5
BANDS, ROWS = 32, 8
HUBS = 1024
#: Of the filter that keeps the texts of most lone documents out of a shuffle.
FILTER_BITS = 1 << 23
PARITY = [f"p{i}" for i in range(32)]
SKETCH = "n_shingles long, set_key binary, bands array<long>"



class Banding(NamedTuple):
    """For each bin, the order in which an empty one tries the others; and how bands are hashed."""

    borrow: np.ndarray
    factors: np.ndarray
    salt: np.ndarray


@cache
def banding(bands: int) -> Banding:
    draw, bins = np.random.default_rng(5), bands * ROWS
    return Banding(
        np.argsort(draw.random((bins, bins)), axis=1).argsort(axis=1).astype(np.uint16),
        draw.integers(1, 1 << 63, (bands, ROWS), dtype=np.uint64) | np.uint64(1),
        draw.integers(1, 1 << 63, bands, dtype=np.uint64),
    )


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a short text is one shingle."""
    words = scan_words(*text_bytes(column), lower=True)
    shingles = windows(words.hash, WIDTH)
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= WIDTH:
            hashes = np.sort(shingles[a : b - WIDTH + 1])
            yield hashes[np.append(True, hashes[1:] != hashes[:-1])]
        elif b > a:
            yield windows(words.hash[a:b], b - a) + np.uint64(b - a)
        else:
            yield words.hash[:0]


def bin_minima(hashes: np.ndarray, borrow: np.ndarray) -> np.ndarray:
    """The least hash of each bin of a sorted, non-empty set; empty bins borrow."""
    n_bins = len(borrow)
    bins = (hashes >> np.uint64(64 - (n_bins - 1).bit_length())).astype(np.int64)
    first = np.append(True, bins[1:] != bins[:-1])
    filled = bins[first]
    minima = np.zeros(n_bins, np.uint64)
    minima[filled] = hashes[first]
    if len(filled) < n_bins:
        vacant = np.ones(n_bins, bool)
        vacant[filled] = False
        empty = np.flatnonzero(vacant)
        minima[empty] = minima[filled[borrow[empty[:, None], filled].argmin(axis=1)]]
    return minima


def sketches(texts: pa.Array, n_bands: int = BANDS) -> pa.Array:
    parts, (borrow, factors, salt) = [], banding(n_bands)
    for column in slices(texts):
        sizes, keys, minima = [], [], []
        for hashes in shingle_sets(column):
            sizes.append(len(hashes))
            sums = (hashes.sum(), mix(hashes + np.uint64(1)).sum()) if len(hashes) else (0, 0)
            keys.append(b"".join(int(x).to_bytes(8, "little") for x in sums))
            if len(hashes):
                minima.append(bin_minima(hashes, borrow))
        rows = np.array(minima, np.uint64).reshape(-1, n_bands, ROWS)
        bands = mix((mix(rows) * factors).sum(axis=2, dtype=np.uint64) + salt)
        ends = np.cumsum([0, *(n_bands * (n > 0) for n in sizes)])
        parts.append(
            pa.StructArray.from_arrays(
                [
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(bands.reshape(-1).view(np.int64))
                    ),
                ],
                names=["n_shingles", "set_key", "bands"],
            )
        )
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))


def full_sets(texts: pa.Array) -> pa.Array:
    """Each text's shingle hashes, and the bitmap in which each of them flips a bit."""
    sets = [x for column in slices(texts) for x in shingle_sets(column)]
    ends = np.cumsum([0, *map(len, sets)])
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    n_bits = 64 * len(PARITY)
    flips = np.zeros((len(sets), n_bits), np.uint8)
    for row, hashes in zip(flips, sets, strict=True):
        row[:] = np.bincount((hashes % np.uint64(n_bits)).astype(np.int64), minlength=n_bits) & 1
    bitmaps = np.packbits(flips, axis=1).view(np.int64)
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64))),
            *(pa.array(np.ascontiguousarray(x)) for x in bitmaps.T),
        ],
        names=["shingles", *PARITY],
    )


def components(links: DataFrame) -> DataFrame:
    """The least node that each node of ``links`` (a, b) reaches: node, root.

    Every step ties all neighbours of a node to the least of them, first the larger ones, then
    the others, which keeps components whole and ends with each a star around its least node.
    """
    links = stage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = (
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        )
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = stage(
            links.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
            .where("a > b")
            .distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets overlap by at least ``percent`` of their union."""
    one, two = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(one, "a").join(two, "b").where(100 * common >= percent * union).select("a", "b")


def near_copy_groups(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    percent: int = 85,
    bands: int = BANDS,
) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, kept.

    Words ignore the case of A-Z and are split at ASCII white space.  Two documents are linked
    if the intersection of their shingle sets holds at least ``percent`` of the union;
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the document
    that has it.  Equal sets are compared once, as one document.  Two documents exactly at 85
    percent miss each other in all 32 bands once in 26,000 pairs, closer ones less often; at 80
    percent it is once in 360 pairs, and with 64 bands once in 128,000.  ``bands`` is a power of two.

    Empty and null texts have no shingles and are linked with nothing.  Rows that share an id
    are judged row by row.  A null id is linked with nothing, its component_id is null and it
    is kept.  An empty table gives an empty one; other columns are ignored.
    """
    rows = documents.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def sketch(texts: pa.Array) -> pa.Array:
        return sketches(texts, bands)

    sketched = stage(
        rows.withColumn("sketch", F.arrow_udf(sketch, SKETCH)("text")).select("doc_id", "sketch.*"),
        "sketches",
    )
    same = sketched.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    same = stage(same.where("first_id is not null"), "equal-sets")

    dealt = (
        sketched.join(same, ["set_key"])
        .where("doc_id = first_id")
        .select("doc_id", F.explode("bands").alias("bucket"))
    )
    shared = dealt.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
    members = stage(
        dealt.join(shared.where("hub < last").select("bucket", "hub"), "bucket").distinct(), "buckets"
    )
    kept_sets = "shingles array<long>, " + ", ".join(f"{p} long" for p in PARITY)
    meeting = stage(members.select("doc_id").distinct(), "meeting")
    likely = bloom_filter(meeting.select(F.col("doc_id").alias("key")), 0.01, most_bits=FILTER_BITS)
    sets = stage(
        rows.where(likely.passes(F.col("doc_id")))
        .join(meeting, "doc_id", "left_semi")
        .withColumn("set", F.arrow_udf(full_sets, kept_sets)("text"))
        .select("doc_id", "set.*"),
        "shingles",
    )
    members = members.where("doc_id > hub")
    pairs = members.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stage(confirm(pairs, sets, percent), "near-pairs")
    roots = components(links)
    members = members.select("bucket", "doc_id")
    while not (members := open_members(members, roots)).isEmpty():
        members, pairs = further_pairs(members, sets, percent)
        found = stage(confirm(pairs, sets, percent), "near-pairs")
        if not found.isEmpty():
            links = links.union(found)
            roots = components(links)

    root = F.coalesce("root", "first_id")
    return (
        sketched.join(same, "set_key", "left")
        .join(roots, F.col("first_id") == F.col("node"), "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, root).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members (bucket, doc_id) of the buckets that hold several components, with their root."""
    placed = members.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("root", "doc_id").alias("root")
    )
    several = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return stage(placed.join(several.where("low < high").select("bucket"), "bucket"), "buckets")


def further_pairs(
    members: DataFrame, sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """The members that are still to be hubs, and the pairs (a, b) of this turn's hubs.

    A hub is paired with the later members of its bucket that its component doesn't hold and
    that the bitmaps don't rule out: sets of m and n shingles whose intersection is a share s of
    their union differ in at most (1 - s) / (1 + s) * (m + n) shingles.
    """
    sized = members.join(sets.withColumn("n", F.size("shingles")).drop("shingles"), "doc_id")
    turn = F.row_number().over(Window.partitionBy("bucket").orderBy("doc_id"))
    hubs = sized.withColumn("turn", turn).where(F.col("turn") <= HUBS).drop("turn")
    hubs = hubs.select("bucket", *(F.col(c).alias(f"hub_{c}") for c in ("doc_id", "root", "n", *PARITY)))
    differing = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"hub_{p}"))) for p in PARITY), F.lit(0))
    pairs = (
        sized.join(hubs, "bucket")
        .where("doc_id > hub_doc_id and root <> hub_root")
        .where((100 + percent) * differing <= (100 - percent) * (F.col("n") + F.col("hub_n")))
        .select(F.col("hub_doc_id").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
    )
    last = hubs.groupBy("bucket").agg(F.max("hub_doc_id").alias("last_hub"))
    rest = members.join(last, "bucket").where("doc_id > last_hub").select("bucket", "doc_id")
    return rest, pairs
