"""Stretches of words that repeat with a fixed period, such as looped generations and table rows.

A run is a stretch of words in which words one period apart are equal, that holds its smallest
period at least three times, and that no neighbouring word continues.  Texts are cut into
overlapping tiles, larger ones for longer periods.  Each tile is solved by itself: any run of its
scale passes over the tile's boundary, where Z-functions in both directions tell how far each
period holds.  Spark then brings the fragments of one text and period together and joins them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ordersmith.llm.staging import stage
from ordersmith.llm.word_scan import SPACE, slices, text_bytes, word_ranges

SHORTEST = 24
REPEATS = 3
#: Periods below twice this share the finest tiles.  No run that counts slips between those, as
#: it is at least SHORTEST = 3 * FINEST words long.
FINEST = 8
#: Neighbouring words that must agree at a boundary before its tile is solved.
AGREE = FINEST
FRAGMENTS = "array<struct<period: long, start: long, end: long>>"
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
ADDED = ("runs", "collapsed")


def word_numbers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, the same for equal words only, and where each text's words begin."""
    start, end = word_ranges(data, offsets)
    letters = data[~SPACE[data]]
    ends = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(letters)]
    )
    return words.dictionary_encode().indices.to_numpy(), np.searchsorted(start, offsets)


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on agree with the words from the beginning."""
    n = len(words)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def agreeing(
    words: np.ndarray, first: np.ndarray, second: np.ndarray, limit: np.ndarray, step: int
) -> np.ndarray:
    """Which pairs of places agree in AGREE words, going forwards or backwards up to a limit."""
    alive = np.arange(len(first))
    for i in range(AGREE):
        a, b = first[alive] + i * step, second[alive] + i * step
        inside = b < limit[alive] if step > 0 else a >= limit[alive]
        a, b, alive = a[inside], b[inside], alive[inside]
        alive = alive[words[a] == words[b]]
    return alive


def scale_periods(scale: int) -> range:
    return range(1 if scale == FINEST else scale, 2 * scale)


def boundaries_to_solve(words: np.ndarray, bounds: np.ndarray, scale: int) -> Iterator[tuple[int, int]]:
    """Texts and boundaries, 2 * scale words apart, over which a run of this scale may pass.

    Such a run continues for 2 * scale words in all around the boundary, so at least on one side
    for AGREE words.
    """
    lengths = np.diff(bounds)
    fit = np.flatnonzero(lengths >= max(SHORTEST, REPEATS * scale_periods(scale)[0]))
    tiles = -(-lengths[fit] // (2 * scale))
    owner = np.repeat(fit, tiles)
    places = bounds[owner] + 2 * scale * (np.arange(len(owner)) - np.repeat(np.cumsum(tiles) - tiles, tiles))
    periods = np.arange(scale_periods(scale)[0], 2 * scale)
    for some in np.array_split(np.arange(len(places)), len(places) * len(periods) // 1_000_000 + 1):
        tile = np.repeat(some, len(periods))
        first = places[tile]
        second = first + np.tile(periods, len(some))
        low, high = bounds[owner[tile]], bounds[owner[tile] + 1]
        fits = second <= high
        tile, first, second, low, high = (x[fits] for x in (tile, first, second, low, high))
        onwards = agreeing(words, first, second, high, 1)
        back = agreeing(words, first - 1, second - 1, low, -1)
        for i in np.unique(tile[np.concatenate([onwards, back])]):
            yield int(owner[i]), int(places[i] - bounds[owner[i]])


def solve_tile(words: np.ndarray, boundary: int, scale: int) -> Iterator[tuple[int, int, int]]:
    """Fragments (period, start, end) of the runs that pass over the boundary, within its tile.

    If several periods hold over the same words, so does their common divisor; only the smallest
    is given, as the others belong to no run of their own.
    """
    low, high = max(boundary - 2 * scale, 0), min(boundary + 4 * scale, len(words))
    before = words[low:boundary][::-1].tolist()
    after = words[boundary:high].tolist()
    forwards = [*z_function(after), 0]
    turned = words[low : min(boundary + 2 * scale, high)][::-1].tolist()
    backwards = z_function([*before, -1, *turned])[len(before) + 1 :]
    seen = set()
    for period in range(scale_periods(scale)[0], min(2 * scale, len(after) + 1)):
        back = backwards[len(turned) - len(before) - period] if before else 0
        if back + forwards[period] >= 2 * scale:
            span = (low + len(before) - back, boundary + period + forwards[period])
            if span not in seen:
                seen.add(span)
                yield period, *span


def run_fragments(texts: pa.Array) -> pa.Array:
    """The fragments of each text; a null text has none."""
    owners, found = [], []
    done = 0
    for column in slices(texts):
        words, bounds = word_numbers(*text_bytes(column))
        scale = FINEST
        while REPEATS * scale_periods(scale)[0] <= max(np.diff(bounds), default=0):
            for text, boundary in boundaries_to_solve(words, bounds, scale):
                own = words[bounds[text] : bounds[text + 1]]
                for fragment in solve_tile(own, boundary, scale):
                    owners.append(done + text)
                    found.append(fragment)
            scale *= 2
        done += len(column)
    order = np.argsort(owners, kind="stable")
    columns = np.array(found, np.int64).reshape(-1, 3)[order].T
    ends = np.searchsorted(np.array(owners, np.int64)[order], np.arange(done + 1))
    entries = pa.StructArray.from_arrays([pa.array(x) for x in columns], names=["period", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)


def join_fragments(fragments: DataFrame) -> DataFrame:
    """Runs from fragments (id, period, start, end), each with its smallest period.

    Fragments of one run share at least a period with the next one.
    """
    in_order = Window.partitionBy("id", "period").orderBy("start", "end")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("start") + F.col("period") > F.coalesce(F.max("end").over(earlier), F.lit(-1))
    joined = (
        fragments.distinct()
        .withColumn("run", F.sum(begins.cast("int")).over(in_order))
        .groupBy("id", "period", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    long_enough = F.col("end") - F.col("start") >= F.greatest(F.lit(SHORTEST), REPEATS * F.col("period"))
    return joined.where(long_enough).groupBy("id", "start", "end").agg(F.min("period").alias("period"))


def collapse(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """The words of each text joined by blanks, without those that a run repeats."""
    collapsed = []
    for text, own in zip(texts, runs):
        words = re.findall(WORD, text)
        repeated = bytearray(len(words))
        for run in own:
            repeated[run["start"] + run["period"] : run["start"] + run["length"]] = b"\1" * (
                run["length"] - run["period"]
            )
        collapsed.append(" ".join(word for word, again in zip(words, repeated) if not again))
    return pd.Series(collapsed)


def find_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every document with its periodic runs, and its text without the repetitions.

    Adds ``runs``, an array of (start, length, period) in numbers of words from 0, by start and
    then period, and ``collapsed``, the words without those that a run repeats, joined by single
    blanks.  Input columns of these names are replaced, in any case of letters.  A word is a
    stretch without ASCII white space.  A null text counts as empty and has no runs; repeated rows
    get equal results; an empty table gives an empty one.
    """
    taken = {x for x in documents.columns if x.lower() in ADDED and x != text}
    own = documents.drop(*taken)
    whole = F.struct(*(F.col(f"`{x}`") for x in own.columns)).alias("row")
    whole_text = F.col(f"`{text}`")
    # evaluated once, not again for a filter on the fragments
    solve = F.arrow_udf(run_fragments, FRAGMENTS).asNondeterministic()
    solved = own.select(whole, whole_text.alias("text"), solve(whole_text).alias("fragments"))
    none = F.array().cast("array<struct<start: long, length: long, period: long>>")
    # only texts with fragments are moved to meet their runs
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), F.lit(SPACES), F.lit(" ")))
    plain = solved.where(F.size("fragments") == 0).select("row.*", none.alias("runs"), words.alias("collapsed"))
    marked = stage(solved.where(F.size("fragments") > 0).withColumn("id", F.sha2("text", 256)), "texts-with-runs")
    runs = (
        join_fragments(marked.select("id", F.inline("fragments")))
        .groupBy("id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period"))
            ).alias("runs")
        )
    )
    met = marked.join(runs, "id", "left").select("row", "text", F.coalesce("runs", none).alias("runs"))
    return plain.union(met.select("row.*", "runs", pandas_udf(collapse, "string")("text", "runs").alias("collapsed")))
