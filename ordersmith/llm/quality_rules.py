"""Quality rules for documents: counts within a text, and lines that a host repeats.

A line that many different texts of one host carry (a menu, a notice, a licence) says nothing
about any of them.  Such lines are counted over the whole corpus and removed, and a document
that has little left without them is rejected, as are very short and very repetitive ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.bloom import bloom_filter
from ordersmith.llm.staging import stage
from ordersmith.llm.word_scan import SPACE, mix, scan_words, slices, text_bytes, windows

COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
)
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Of the filter that keeps texts without frequent lines out of a shuffle.
FILTER_BITS = 1 << 23
VISIBLE = ~SPACE & ((np.arange(256) & 0xC0) != 0x80)


def per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the marked positions each text holds."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\v\f")]
    return len(lines) - len(set(lines))


def text_counts(texts: pa.Array) -> pa.Array:
    parts = []
    for column in slices(texts):
        data, offsets = text_bytes(column)
        words = scan_words(data, offsets)
        n_words = np.diff(words.bounds)
        owner = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
        triple = windows(words.hash, 3)
        whole = np.flatnonzero(owner[2:] == owner[: len(triple)])
        keys = mix(triple[whole] + owner[whole] * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(words.hash), bool)
        for pick in (order[1:][same], order[:-1][same]):
            for i in range(3):
                again[whole[pick] + i] = True
        parts.append(
            pa.StructArray.from_arrays(
                [
                    pa.array(x.astype(np.int64))
                    for x in (
                        n_words,
                        per_text(VISIBLE[data], offsets),
                        per_text(SYMBOL[data], offsets),
                        np.array([repeated_lines(t) for t in column.to_pylist()], np.int64),
                        np.diff(np.searchsorted(np.flatnonzero(again), words.bounds)),
                    )
                ],
                names=[x.split()[0] for x in COUNTS.split(", ")],
            )
        )
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))


def line_key(line: Column) -> Column:
    """Equal for lines that differ in case or outer blanks only."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(" \t\r"))))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def host_name(host: Column) -> Column:
    return F.coalesce(host, F.lit(""))


def frequent_lines(
    documents: DataFrame, text: str = "text", host: str = "source", at_least: int = 10
) -> DataFrame:
    """For each text that has any, its lines that over ``at_least`` texts of its host carry.

    Exact copies of a text count once, so being copied doesn't make a text's lines frequent.
    Blank lines have no key.  A null host is the host "".  Columns: host string, text_key bigint,
    repeated bigint (the words in those lines) and frequent array<bigint> (the lines' keys, at most
    as many as the text has lines).
    """
    lines = (
        documents.select(
            host_name(F.col(f"`{host}`")).alias("host"),
            text_key(F.col(f"`{text}`")).alias("text_key"),
            F.posexplode(text_lines(F.col(f"`{text}`"))).alias("place", "line"),
        )
        .where(F.btrim("line", F.lit(" \t\r")) != "")
        .select(
            "host",
            "text_key",
            "place",
            line_key(F.col("line")).alias("line"),
            F.regexp_count("line", F.lit(WORD)).alias("words"),
        )
    )
    frequent = (
        lines.select("host", "text_key", "line")
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("found"))
        .where(F.col("found") > at_least)
        .select("host", "line")
    )
    # a host's lines are dealt out one by one; adaptive execution splits a line that very many carry
    found = lines.join(stage(frequent, "frequent-lines"), ["host", "line"]).distinct()
    words = F.sum("words").alias("repeated")
    return stage(
        found.groupBy("host", "text_key").agg(words, F.collect_set("line").alias("frequent")), "marked-texts"
    )


def judge_documents(
    documents: DataFrame,
    text: str = "text",
    host: str = "source",
    at_least: int = 10,
    left: float = 0.3,
) -> DataFrame:
    """Every document with its counts, its text without frequent lines, and a verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, clean_text, base_failed
    and kept; input columns of these names are replaced.  A line is frequent if more than
    ``at_least`` different texts of the host carry it, however large the host is.
    ``base_failed``: under 50 words, or over half of the words in repeated three-word runs.
    ``kept``: not failed, and at least ``left`` of the words remain without the host's frequent
    lines.  A null text counts as empty and fails; repeated rows are judged alike; an empty table
    gives an empty one.
    """
    added = [x.split()[0] for x in COUNTS.split(", ")] + ["clean_text", "base_failed", "kept"]
    own = documents.drop(*(x for x in documents.columns if x.lower() in added and x not in (text, host)))
    frequent = frequent_lines(own, text, host, at_least)
    helpers = ["host", "text_key", "repeated", "frequent", "counts"]
    apart = max(map(len, own.columns)) * "_"  # makes names that no input column has
    its_host, its_key, repeated, keys, counts = (F.col(apart + x) for x in helpers)
    frequent = frequent.toDF(*(apart + x for x in helpers[:4]))
    # evaluated once, not again for a filter on the verdict
    once = F.arrow_udf(text_counts, COUNTS).asNondeterministic()
    whole, key = F.col(f"`{text}`"), text_key(F.col(f"`{text}`"))
    host_of = host_name(F.col(f"`{host}`"))
    # only texts that probably have frequent lines are moved to meet them, and of those only the
    # columns that are used later
    marked = bloom_filter(
        frequent.select(F.xxhash64(its_host, its_key).alias("key")), 0.01, most_bits=FILTER_BITS
    ).passes(F.xxhash64(host_of, key))
    numbered = {apart + "counts": once(whole), apart + "own_host": host_of, apart + "own_key": key}
    same = (F.col(apart + "own_host") == its_host) & (F.col(apart + "own_key") == its_key)
    columns = [*(F.col(f"`{x}`") for x in own.columns), counts]
    met = own.where(marked).withColumns(numbered).join(frequent, same, "left").select(*columns, repeated, keys)
    others = own.where(~marked).withColumn(apart + "counts", once(whole))
    none = [F.lit(None).cast(frequent.schema[apart + x].dataType).alias(apart + x) for x in helpers[2:4]]
    unmarked = others.select(*columns, *none)
    rest = F.filter(text_lines(whole), lambda x: ~F.array_contains(keys, line_key(x)))
    words = counts["n_words"]
    failed = (words < 50) | (100 * counts["n_repeat_words"] > 50 * words)
    return met.union(unmarked).select(
        *columns[:-1],
        *(counts[x].alias(x) for x in added[:5]),
        F.when(keys.isNotNull(), F.array_join(rest, "\n")).otherwise(whole).alias("clean_text"),
        failed.alias("base_failed"),
        (~failed & (words - F.coalesce(repeated, F.lit(0)) >= left * words)).alias("kept"),
    )
