"""Removal of long passages that occur more than once in a corpus, found with suffix arrays.

A passage counts if a string of ``length`` bytes begins at two or more places of the corpus.  One
suffix array of a whole corpus fits no machine, so the places are first dealt out by content: of
the short strings inside a window of ``length`` bytes, the one with the smallest hash is its
anchor.  Equal windows have equal anchors, so all places that could match meet in one group.
Neighbouring windows with the same anchor travel as one stretch of text.  Stretches whose anchor
occurs once are left behind, and equal stretches travel once, with their number.  Each task sorts
the suffixes of some groups and compares neighbours.  Groups of very many different stretches are
dealt out again, by longer anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ordersmith.llm.staging import stage
from ordersmith.llm.suffix_order import common_prefixes, number_words, suffix_array
from ordersmith.llm.word_scan import BASE, BYTE_VALUE, INVERSE, mix, powers, slices, text_bytes

#: Bytes of text whose suffixes are sorted at once, and those that a group may have in that.
SORTED_BYTES = 1 << 20
GROUP_BYTES = 1 << 18
SLICE_BYTES = 1 << 20
KEY_BYTES = 8
STRETCHES = "id binary, start long, windows int, times int, region binary, copies long"
REGIONS = "region binary, text binary, copies long"
RANGES = "region binary, start long, stop long"
ADDED = ("removed", "kept")
Batches = Iterator[pa.RecordBatch]


def anchors(data: np.ndarray, gram: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the bytes, where its anchor begins; and the hash of the string at each place."""
    value = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[data] * powers(BASE, len(data)))])
    hashes = mix((value[gram:] - value[:-gram]) * powers(INVERSE, len(data) - gram + 1))
    # the place in the low bits picks the first of equal hashes and tells where it is
    place = np.uint64((1 << len(data).bit_length()) - 1)
    ranked = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    width = length - gram + 1
    blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - length + 1
    smallest = np.minimum(onwards[:windows], up_to[width - 1 : width - 1 + windows])
    return (smallest & place).astype(np.int64), hashes


def cut_stretches(gram: int, length: int) -> Callable[[Batches], Batches]:
    """Turn texts (id, text, copies) into STRETCHES of windows with one anchor.

    ``region`` names the anchor in its first KEY_BYTES, then the text of the stretch.  Equal
    stretches that follow each other in a text are one row, with their number in ``times``.
    """

    def cut(column: pa.Array) -> tuple[np.ndarray, ...] | None:
        data, offsets = text_bytes(column)
        if len(data) < length:
            return None
        at, hashes = anchors(data, gram, length)
        windows = np.arange(len(at))
        owner = np.searchsorted(offsets, windows, side="right") - 1
        inside = windows + length <= offsets[owner + 1]
        windows, at, owner = windows[inside], at[inside], owner[inside]
        if not len(windows):
            return None
        new = (np.diff(at, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0)
        first = np.flatnonzero(new)
        start, count = windows[first], np.diff(first, append=len(windows))
        text = data.tobytes()
        names = np.array(
            [
                key + hashlib.blake2b(text[a:b], digest_size=12).digest()
                for key, a, b in zip(
                    (x.tobytes() for x in hashes[at[first]]), start.tolist(), (start + count + length - 1).tolist()
                )
            ],
            object,
        )
        owner = owner[first]
        again = (names[1:] == names[:-1]) & (owner[1:] == owner[:-1])
        kept = np.flatnonzero(np.concatenate([[True], ~again]))
        times = np.diff(kept, append=len(names))
        return owner[kept], (start - offsets[owner])[kept], count[kept], times, names[kept]

    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids, texts, copies = batch.columns
            done = 0
            for column in slices(texts, SLICE_BYTES):
                found = cut(column)
                if found:
                    owner, start, count, times, names = found
                    rows = pa.array(owner + done)
                    columns = [
                        ids.take(rows),
                        pa.array(start),
                        pa.array(count.astype(np.int32)),
                        pa.array(times.astype(np.int32)),
                        pa.array(names, pa.binary()),
                        copies.take(rows),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in STRETCHES.split(", ")])
                done += len(column)

    return run


def cut_regions(length: int) -> Callable[[Batches], Batches]:
    """Turn texts and the places wanted of each into REGIONS."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for text, places in zip(batch["text"], batch["places"]):
                text = text.as_py()
                names, starts, windows, copies = (places.values.field(i).to_pylist() for i in range(4))
                parts = [text[a : a + n + length - 1] for a, n in zip(starts, windows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.binary()), pa.array(parts, pa.binary()), pa.array(copies, pa.int64())],
                    ["region", "text", "copies"],
                )

    return run


def repeated_ranges(regions: list[tuple[bytes, bytes, int]], length: int) -> pa.RecordBatch:
    """Ranges of the windows, by region, that begin at another place too."""
    text = np.frombuffer(b"".join(x for _, x, _ in regions), np.uint8)
    sizes = np.array([len(x) for _, x, _ in regions])
    begin = np.cumsum(sizes) - sizes
    whole = np.zeros(len(text) + 1, np.int64)
    whole[begin] += 1
    np.subtract.at(whole, begin + sizes - length + 1, 1)
    whole = np.cumsum(whole[:-1]) > 0
    words = number_words(text, length)
    order = suffix_array(text, words, length)
    order = order[whole[order]]
    same = np.flatnonzero(common_prefixes(words, order, length) == length)
    repeated = whole & np.repeat(np.array([n > 1 for _, _, n in regions]), sizes)
    repeated[order[same]] = True
    repeated[order[same - 1]] = True
    owner = np.repeat(np.arange(len(regions)), sizes)[repeated]
    places = np.flatnonzero(repeated)
    first = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
    last = np.append(first[1:], len(places)) - 1
    owner = owner[first]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([regions[i][0] for i in owner.tolist()], pa.binary()),
            pa.array(places[first] - begin[owner]),
            pa.array(places[last] + 1 - begin[owner]),
        ],
        ["region", "start", "stop"],
    )


def solve_groups(length: int) -> Callable[[Batches], Batches]:
    """Find repeated windows in REGIONS that come in order; a group is never split."""

    def run(batches: Batches) -> Batches:
        regions, size = [], 0
        for batch in batches:
            for region in zip(*(x.to_pylist() for x in batch.columns)):
                if size >= SORTED_BYTES and region[0][:KEY_BYTES] != regions[-1][0][:KEY_BYTES]:
                    yield repeated_ranges(regions, length)
                    regions, size = [], 0
                regions.append(region)
                size += len(region[1])
        if regions:
            yield repeated_ranges(regions, length)

    return run


def key(region: str = "region") -> Column:
    return F.substring(region, 1, KEY_BYTES)


def repeated_windows(texts: DataFrame, length: int, grams: tuple[int, ...]) -> DataFrame:
    """Ranges (id, start, stop) of the windows that begin at another place of the texts too.

    ``texts`` has the columns id, text (binary) and copies; rows of one id have one text.
    """
    stretches = stage(texts.mapInArrow(cut_stretches(grams[0], length), STRETCHES), "stretches")
    found = F.sum(F.col("times") * F.col("copies"))
    shared = stretches.groupBy(key().alias("key")).agg(found.alias("found")).where("found > 1")
    stretches = stage(stretches.join(shared, key() == F.col("key"), "semi"), "shared-stretches")
    places = (
        stretches.groupBy("region")
        .agg(found.alias("copies"), F.min(F.struct("id", "start", "windows")).alias("at"))
        .groupBy("at.id")
        .agg(F.collect_list(F.struct("region", "at.start", "at.windows", "copies")).alias("places"))
    )
    regions = stage(
        texts.select("id", "text")
        .dropDuplicates(["id"])
        .join(places, "id")
        .select("text", "places")
        .mapInArrow(cut_regions(length), REGIONS),
        "regions",
    )
    ranges = None
    if len(grams) > 1:
        sizes = regions.groupBy(key().alias("key")).agg(F.sum(F.length("text")).alias("size"))
        large = stage(sizes.where(F.col("size") > GROUP_BYTES).select("key"), "large-groups")
        if not large.isEmpty():
            again = regions.join(large, key() == F.col("key"), "semi").withColumnRenamed("region", "id")
            ranges = repeated_windows(again, length, grams[1:]).withColumnRenamed("id", "region")
            regions = regions.join(large, key() == F.col("key"), "anti")
    in_order = regions.repartition(key()).sortWithinPartitions("region")
    solved = in_order.mapInArrow(solve_groups(length), RANGES)
    ranges = (solved.union(ranges) if ranges else solved).toDF("region", "first", "last")
    # a stretch that follows itself repeats as a whole
    until = F.col("start") + (F.col("times") - 1) * F.col("windows") + F.col("last")
    since = F.col("start") + F.col("first")
    return stretches.join(ranges, "region").select("id", since.alias("start"), until.alias("stop"))


def cut_out(length: int) -> Callable[[pd.Series, pd.Series], pd.DataFrame]:
    """Remove all bytes of the windows in the given ranges from each text."""

    def run(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        results = []
        for text, own in zip(texts, ranges):
            removed, kept, done = [], [], 0
            if text is not None:
                for start, stop in sorted((x["start"], x["stop"] + length - 1) for x in own):
                    if removed and start <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], stop)
                    else:
                        removed.append({"start": start, "end": stop})
                for span in removed:
                    kept.append(text[done : span["start"]])
                    done = span["end"]
                kept.append(text[done:])
            results.append((removed, b"".join(kept)))
        return pd.DataFrame(results, columns=["removed", "kept"])

    return run


def remove_repeats(documents: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Every document without the passages of ``length`` bytes or more that occur elsewhere too.

    Adds ``removed``, an array of (start, end) in bytes of the UTF-8 text, end exclusive, and
    ``kept``, the remaining bytes, which may begin or end inside a character.  Input columns of
    these names are replaced, in any case of letters.  Every occurrence goes, the first one
    included, whether in one document or in several; repeated rows are occurrences of each other.
    Matches don't pass from one document to the next.  A null text counts as empty; an empty table
    gives an empty one.  ``length`` is at least 40.
    """
    grams = (32, length * 3 // 4, length) if length > 42 else (32, length)
    own = documents.drop(*(x for x in documents.columns if x.lower() in ADDED and x != text))
    rows = own.select(
        F.struct(*(F.col(f"`{x}`") for x in own.columns)).alias("row"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"),
    ).withColumn("id", F.substring(F.unhex(F.sha2("text", 256)), 1, 16))
    texts = rows.where(F.length("text") >= length).select("id", "text", F.lit(1).cast("long").alias("copies"))
    ranges = (
        repeated_windows(texts, length, grams)
        .groupBy("id")
        .agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    )
    # texts without repeats don't pass through Python
    touched = F.when(F.col("ranges").isNotNull(), F.col("text"))
    result = pandas_udf(cut_out(length), "removed array<struct<start: long, end: long>>, kept binary")
    return (
        rows.join(ranges, "id", "left")
        .withColumn("result", result(touched, "ranges"))
        .select("row.*", "result.removed", F.when(touched.isNull(), F.col("text")).otherwise(F.col("result.kept")).alias("kept"))
    )
