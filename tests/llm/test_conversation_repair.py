"""Conversation repair against a search of all edits, on invented chat turns."""

import functools
import re

import numpy as np
import pytest

from ordersmith.llm import conversation_repair
from ordersmith.llm.conversation_repair import number_turns, repair_conversations, repaired_turns

DRAW = np.random.default_rng(12)
VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
SCHEMA = "conv_id long, turn long, role string, text string, fault int"


def invented_turns(conv_id, n):
    """Made-up chat turns; some are blank, repeated, cut off or out of place."""
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "Well", "So ", " \t", "", None, "Why?\n"]
    chances = [0.4, 0.4, 0.1, 0.05, 0.05]
    return [
        (
            conv_id,
            None if DRAW.random() < 0.05 else int(DRAW.integers(0, 2 * n)),
            roles[DRAW.choice(5, p=chances)],
            texts[DRAW.integers(0, 8)] if DRAW.random() < 0.5 else f"Turn {DRAW.integers(0, 99)}.",
            1,
        )
        for _ in range(n)
    ]


def in_order(rows):
    rows = [(t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, _ in rows]
    return sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        visible = VISIBLE.findall(text)
        found.append(
            "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated"
        )
        seen.add((role, text))
    return found


def plain_repair(rows, found):
    """The cheapest edits by trying all, at most three insertions in a row; then the edited turns."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @functools.cache
    def best(i, last, inserted):
        ways = [(0, "")] if i == len(rows) and last in ("", "a") else []
        for role in "ua" if inserted < 3 else "":
            if (last, role) in after:
                cost, audit = best(i, role, inserted + 1)
                ways.append((cost + 3, "I" + audit))
        if i < len(rows):
            cost, audit = best(i + 1, last, 0)
            ways.append((cost + 4, "D" + audit))
            if found[i] in ("", "truncated"):
                more = 3 if found[i] else 0
                for edit, role, price in [("K", rows[i][1][:1], 0), ("R", "u", 3), ("R", "a", 3)]:
                    if (last, role) in after:
                        cost, audit = best(i + 1, role, 0)
                        ways.append((cost + price + more, edit + audit))
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("block", [2, 64])
def test_repairs_match_a_search_of_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    conversations = {i: invented_turns(i, int(DRAW.integers(1, 9))) for i in range(250)}
    conversations[None] = invented_turns(None, 150)
    rows = [x for turns in conversations.values() for x in turns]
    numbered = number_turns(spark.createDataFrame(rows, SCHEMA).repartition(5)).cache()
    repairs = repair_conversations(numbered).cache()
    edited = {}
    for x in repaired_turns(numbered, repairs).collect():
        edited.setdefault(x["conversation"], {})[x["place"]] = (x["role"], x["text"])
    found = {x["conversation"]: x for x in repairs.collect()}
    assert set(found) == set(conversations)
    for i, turns in conversations.items():
        ordered = in_order(turns)
        wrong = faults(ordered)
        cost, audit = plain_repair(ordered, wrong)
        assert (found[i]["cost"], found[i]["audit"]) == (cost, audit)
        assert [found[i][x] for x in ("blank", "duplicate", "truncated")] == [
            wrong.count(x) for x in ("blank", "duplicate", "truncated")
        ]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(ordered, ordered[1:])]
        assert found[i]["illegal"] == sum(x not in ("su", "ua", "au") for x in pairs)
        numbers = {x[0] for x in ordered if x[0] is not None}
        assert found[i]["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        result = [edited.get(i, {})[k] for k in range(len(edited.get(i, {})))]
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in result))
        old = iter(ordered)
        kept = [(next(old), edit) if edit != "I" else (None, edit) for edit in audit]
        assert [text for _, text in result] == [x[2] if x else "" for x, edit in kept if edit != "D"]


def test_no_turns(spark):
    numbered = number_turns(spark.createDataFrame([], SCHEMA))
    repairs = repair_conversations(numbered)
    assert repairs.count() == 0
    assert repaired_turns(numbered, repairs).count() == 0
