"""Allow and block lists for urls, looked up without a join.

A list is a cascade of Bloom filters.  The first holds the listed keys; some unlisted keys of
the corpus pass it by chance, and the second holds those; listed keys that pass the second are in
the third, and so on until nothing passes by chance.  Since every key of the corpus was tried,
the answer is exact for each of them, in a few bits for each listed key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.bloom import BloomFilter, bloom_filter
from ordersmith.llm.staging import stage


class Cascade(NamedTuple):
    filters: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Whether a key of the corpus is listed."""
        listed = F.lit(len(self.filters) % 2 == 1)
        for i, level in reversed(list(enumerate(self.filters))):
            listed = F.when(level.passes(key), listed).otherwise(F.lit(i % 2 == 1))
        return listed


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """Both tables have the column ``key``; ``universe`` holds every key to be asked for.

    The driver holds the filters: about 1.44 * log2(unlisted / listed) + 3 bits a listed key.
    """
    inside = stage(listed.select("key").distinct(), "listed")
    n_listed, n_all = inside.count(), universe.count()
    if not n_listed:
        return Cascade([])
    filters = [bloom_filter(inside, min(0.5, n_listed / max(n_all, 1)))]
    passing = universe.where(filters[0].passes(F.col("key"))).select("key").distinct()
    outside = stage(passing.join(inside, "key", "left_anti"), "passing")
    while not outside.isEmpty():
        filters.append(bloom_filter(outside, 0.5, level=len(filters)))
        passing = stage(inside.where(filters[-1].passes(F.col("key"))), "passing")
        inside, outside = outside, passing
    return Cascade(filters)


def ascii_lower(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: after the first ``://`` up to / ? # or the end, then up to ? # or the end."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return ascii_lower(F.coalesce(host, F.lit(""))), F.coalesce(path, F.lit(""))


def rule_keys(host: str, path: str, lengths: list[int]) -> Column:
    """All rules that could fit a url: its host and parent domains, each with starts of its path."""
    labels = F.split(F.col(host), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    return F.concat(*(starting(domains, F.col(path), n) for n in lengths))


def starting(domains: Column, path: Column, n: int) -> Column:
    """Each domain with the first ``n`` characters of the path; none if the path is shorter."""
    keys = F.transform(domains, lambda x: F.concat(x, F.substring(path, 1, n)))
    return F.when(F.length(path) >= n, keys).otherwise(F.array().cast("array<string>"))


def rated(keys: Column, verdict: str, rank: int) -> Column:
    """Fitting rules in a form of which the greatest decides: the longest, then by rank."""
    return F.transform(
        keys,
        lambda x: F.struct(
            F.length(x).alias("length"),
            F.lit(rank).alias("rank"),
            x.alias("rule"),
            F.lit(verdict).alias("verdict"),
        ),
    )


def key_table(spark: SparkSession, keys: list[str]) -> DataFrame:
    values = F.array(*map(F.lit, keys)).cast("array<string>")
    return spark.range(1).select(F.explode(values).alias("key"))


def judge_urls(pages: DataFrame, block: list[str], allow: list[str], url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row; input columns of these names, in any case, are
    replaced.

    A rule is a domain and the start of a path, like ``example.com/de/``; it fits the domain and
    all below it.  The longest fitting rule decides (``block`` if both lists hold it); without
    one, ``rule`` is null and the url, being unlisted, is allowed.  A null url, or one without
    ``://``, has an empty host and path.  Repeated rows are judged alike, and an empty table gives an
    empty one.
    """
    lengths = sorted({len(x) - x.index("/") if "/" in x else 0 for x in (*block, *allow)})
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    apart = max(map(len, pages.columns)) * "_"  # makes names that no input column has
    its_host, its_path, keys, best = (apart + x for x in ("host", "path", "keys", "best"))
    host, path = url_parts(F.col(f"`{url}`"))
    parsed = pages.select(*(F.col(f"`{c}`") for c in kept), host.alias(its_host), path.alias(its_path))
    keyed = parsed.withColumn(keys, rule_keys(its_host, its_path, lengths))
    universe = keyed.select(F.explode(keys).alias("key"))
    hits = []
    for rank, (verdict, rules) in enumerate((("allow", allow), ("block", block))):
        cascade = build_cascade(universe, key_table(pages.sparkSession, rules))
        hits.append(rated(F.filter(keys, cascade.contains), verdict, rank))
    return keyed.withColumn(best, F.array_max(F.concat(*hits))).select(
        *(F.col(f"`{c}`") for c in kept),
        F.col(its_host).alias("host"),
        F.col(its_path).alias("path"),
        F.col(f"{best}.rule").alias("rule"),
        F.coalesce(f"{best}.verdict", F.lit("allow")).alias("verdict"),
    )
