"""Removal of repeated passages against a count of all their strings, on texts made up here."""

from collections import Counter

import numpy as np
import pytest

from ordersmith.llm import repeated_text
from ordersmith.llm.repeated_text import remove_repeats
from ordersmith.llm.suffix_order import common_prefixes, number_words, suffix_array

DRAW = np.random.default_rng(11)


def letters(n: int, kinds: str = "abcdeé \n") -> str:
    return "".join(DRAW.choice(list(kinds), n))


def corpus() -> list[str | None]:
    shared = [letters(int(n)) for n in DRAW.integers(40, 400, 12)]
    texts = []
    for _ in range(150):
        parts = [letters(int(DRAW.integers(0, 300)))]
        for _ in range(DRAW.integers(0, 4)):
            part = shared[DRAW.integers(0, len(shared))]
            parts += [part[int(DRAW.integers(0, 30)) :], letters(int(DRAW.integers(0, 90)))]
        texts.append("".join(parts))
    notice = letters(130)
    texts += [letters(60) + notice + letters(60) for _ in range(60)]
    return texts + texts[:5] + [None, "", "short", "x" * 3000, "ab" * 500, "y" * 99, "z" * 100, "\0" * 250, letters(100)]


def plain_removal(texts: list[str | None], length: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    whole = [(x or "").encode() for x in texts]
    found = Counter(x[i : i + length] for x in whole for i in range(len(x) - length + 1))
    results = []
    for text in whole:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if found[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = [i for i in range(len(text) + 1) if (i and gone[i - 1]) != (i < len(text) and gone[i])]
        results.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return results


@pytest.mark.parametrize("group_bytes", [1 << 18, 2000])
def test_removal_matches_a_count_of_all_strings(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", group_bytes)
    texts = corpus()
    rows = [(i, x, 5) for i, x in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, Kept int").repartition(4)
    result = remove_repeats(documents, length=100)
    assert result.columns == ["doc_id", "text", "removed", "kept"]
    found = {x["doc_id"]: ([tuple(s) for s in x["removed"]], bytes(x["kept"])) for x in result.collect()}
    assert [found[i] for i in range(len(texts))] == plain_removal(texts, 100)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "text string")).count() == 0


def test_suffixes_are_in_order_and_share_what_is_said():
    for kinds in (1, 2, 5):
        text = DRAW.integers(1, kinds + 1, 700).astype(np.uint8)
        text[300:450] = text[100:250]
        words = number_words(text, 64)
        order = suffix_array(text, words, 64)
        data = text.tobytes()
        prefixes = [data[i : i + 64] for i in order]
        assert sorted(order) == list(range(700)) and prefixes == sorted(prefixes)
        for shared, a, b in zip(common_prefixes(words, order, 64)[1:], prefixes, prefixes[1:]):
            assert a[:shared] == b[:shared]
            assert shared == 64 or a[: shared + 8].ljust(64, b"\0") != b[: shared + 8].ljust(64, b"\0")
