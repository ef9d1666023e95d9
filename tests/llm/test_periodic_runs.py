"""Periodic runs against a search of every period, on texts made up here."""

import numpy as np

from ordersmith.llm.periodic_runs import find_runs

DRAW = np.random.default_rng(13)


def looped_words(n: int, kinds: int) -> list[str]:
    """Few different words, with some stretches that go on repeating."""
    words = [f"w{x}" for x in DRAW.integers(0, kinds, n)]
    for _ in range(DRAW.integers(0, 4) if n > 4 else 0):
        start = int(DRAW.integers(0, n))
        period = int(DRAW.integers(1, max(2, (n - start) // 3 + 1)))
        for i in range(start + period, start + int(DRAW.integers(0, n - start + 1))):
            words[i] = words[i - period]
    return words


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period): every stretch of equal words for every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((*span, period) for span, period in found.items())


def without_repeats(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(x for i, x in enumerate(words) if i not in repeated)


def test_runs_match_a_search_of_every_period(spark):
    texts = [looped_words(int(DRAW.integers(0, 300)), int(DRAW.integers(1, 7))) for _ in range(300)]
    texts += [["same"] * 5000, ["a", "b", "c"] * 8, ["a", "b", "c"] * 8 + ["a"], ["a"] * 23, ["a"] * 24]
    texts += [[f"{i}" for i in range(700)] * 3, texts[0], []]
    rows = [(i, "\t".join(x), "kept") for i, x in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, Runs string")
    found = {x["doc_id"]: x for x in find_runs(documents).collect()}
    assert len(found) == len(texts)
    assert sum(len(x["runs"]) for x in found.values()) > 100
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        assert [tuple(x) for x in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == without_repeats(words, runs)


def test_odd_rows(spark):
    rows = [(1, None, 7), (None, "", 7), (2, "x " * 30, 7), (2, "x " * 30, 7), (3, " \n", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fragments int")
    found = find_runs(documents)
    assert found.columns == ["doc_id", "text", "fragments", "runs", "collapsed"]
    texts = sorted((x["text"] or "", x["collapsed"], len(x["runs"])) for x in found.collect())
    assert texts == [("", "", 0), ("", "", 0), (" \n", "", 0), ("x " * 30, "x", 1), ("x " * 30, "x", 1)]
    assert find_runs(documents.where("false")).count() == 0
