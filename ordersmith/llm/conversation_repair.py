"""Repair of chat transcripts whose turns are missing, repeated, cut off or under a wrong role.

A sound conversation is empty or alternates user and assistant, ending with the assistant, after
at most one system turn.  The cheapest edits that make a conversation sound are found by aligning
its turns with every target of that form that could still win, after Wagner and Fischer; the best
cost so far bounds both the targets' lengths and, after Ukkonen, the band of the table that is
filled.  A conversation is aligned in blocks of turns, once for each state of the alternation at
the block's ends, and the blocks' costs are then added up, so a very long one is shared out.
"""

from __future__ import annotations

from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: An edit's initial and its cost; a kept or renamed turn that is cut off costs CUT_OFF besides.
DELETE, INSERT, KEEP, RENAME, CUT_OFF = 4, 3, 0, 3, 3
BLOCK = 64
#: Of the alternation: nothing yet, after the system turn, after an assistant, after a user.
EMPTY, OPENED, ANSWERED, ASKED = range(4)
SOUND = (EMPTY, ANSWERED)
WAYS = "array<struct<entry: int, exit: int, cost: long, audit: string>>"
VISIBLE = r"[^\x20\x09-\x0D]"


def align(turns: list[tuple[str, str]], target: str, most: float) -> tuple[int, str] | None:
    """The cheapest edits of turns (role initial, fault) into the target, or None above ``most``.

    Among equally cheap edits, the initials that come first in ASCII order are given.
    """
    live = [0]
    for _, fault in turns:
        live.append(live[-1] + (fault not in ("blank", "duplicate")))
    spare = most - DELETE * (len(turns) - live[-1])
    if spare < 0:
        return None
    n, m, never = len(turns), len(target), float("inf")

    def band(i: int) -> range:
        if spare == never:
            return range(m + 1)
        return range(max(0, live[i] - spare // DELETE), min(m, live[i] + spare // INSERT) + 1)

    table = [[never] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        row, below = table[i], table[i + 1]
        for j in reversed(band(i)):
            if i == n and j == m:
                row[j] = 0
                continue
            best = row[j + 1] + INSERT if j < m and target[j] != "s" else never
            if i < n:
                best = min(best, below[j] + DELETE)
                if j < m:
                    best = min(best, below[j + 1] + exchange(turns[i], target[j]))
            row[j] = best
    if table[0][0] > most or table[0][0] == never:
        return None
    audit, i, j = [], 0, 0
    while (i, j) != (n, m):
        if i < n and table[i][j] == table[i + 1][j] + DELETE:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and table[i][j] == table[i][j + 1] + INSERT:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i][0] == target[j] else "R")
            i, j = i + 1, j + 1
    return table[0][0], "".join(audit)


def exchange(turn: tuple[str, str], wanted: str) -> float:
    """What it costs that a turn takes the wanted role."""
    initial, fault = turn
    if fault in ("blank", "duplicate") or (wanted == "s" and initial != "s"):
        return float("inf")
    return (KEEP if initial == wanted else RENAME) + (CUT_OFF if fault == "truncated" else 0)


def targets(entry: int, length: int) -> list[tuple[int, str]]:
    """The stretches of a sound conversation of this length after ``entry``, and their last states."""
    if not length:
        return [(entry, "")]
    turns = "au" if entry == ASKED else "ua"
    found = [(turns * length)[:length]]
    if entry == EMPTY:
        found.append("s" + found[0][:-1])
    return [({"s": OPENED, "a": ANSWERED, "u": ASKED}[x[-1]], x) for x in found]


def block_ways(turns: list[tuple[str, str]], entries: tuple[int, ...]) -> list[dict]:
    """The cheapest edits of a block for each pair of states at its ends."""
    forced = DELETE * sum(fault in ("blank", "duplicate") for _, fault in turns)
    live = sum(fault not in ("blank", "duplicate") for _, fault in turns)
    never = (float("inf"), "")
    ways = []
    for entry in entries:
        best: dict[int, tuple[float, str]] = {}

        def consider(length: int) -> None:
            least = forced + max(INSERT * (length - live), DELETE * (live - length))
            for state, target in targets(entry, length):
                if least <= best.get(state, never)[0]:
                    found = align(turns, target, best.get(state, never)[0])
                    best[state] = min(found or never, best.get(state, never))

        away = 0
        while forced + INSERT * away <= max(best.get(x, never)[0] for x in (ANSWERED, ASKED)):
            for length in {live + away, max(live - away, 0)}:
                consider(length)
            away += 1
        consider(0)
        consider(1)
        ways += [
            {"entry": entry, "exit": x, "cost": c, "audit": a} for x, (c, a) in best.items() if c < never[0]
        ]
    return ways


def align_blocks(blocks: pd.Series, turns: pd.Series) -> pd.Series:
    first, later = (EMPTY,), (EMPTY, OPENED, ANSWERED, ASKED)
    return pd.Series(
        [
            block_ways([(x["initial"], x["fault"]) for x in rows], later if block else first)
            for block, rows in zip(blocks, turns)
        ]
    )


def cheapest_way(blocks: list[dict]) -> tuple[int, str]:
    """The cheapest way through all blocks of a conversation, and its edits."""
    settled = []
    best = {EMPTY: (0, "")}
    for block in blocks:
        onwards: dict[int, tuple[int, str]] = {}
        for way in block["ways"]:
            if way["entry"] in best:
                cost, audit = best[way["entry"]]
                reached = (cost + int(way["cost"]), audit + way["audit"])
                onwards[way["exit"]] = min(onwards.get(way["exit"], reached), reached)
        # what all ways have in common needn't be copied again
        shared = commonprefix([audit for _, audit in onwards.values()])
        settled.append(shared)
        best = {x: (cost, audit[len(shared) :]) for x, (cost, audit) in onwards.items()}
    cost, rest = min(best[x] for x in SOUND if x in best)
    return cost, "".join([*settled, rest])


def add_blocks(conversations: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_way(x) for x in conversations], columns=["cost", "audit"])


def repaired_roles(audits: pd.Series) -> pd.Series:
    """For each turn of the repaired conversation its old position, if any, and its new role, if any."""
    repaired = []
    for audit in audits:
        turns, position, length = [], 0, len(audit) - audit.count("D")
        for edit in audit:
            position += edit != "I"
            if edit != "D":
                role = "user" if (len(turns) - length) % 2 == 0 else "assistant"
                turns.append({"position": None if edit == "I" else position, "role": None if edit == "K" else role})
        repaired.append(turns)
    return pd.Series(repaired)


def number_turns(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of each conversation in order, each with the first fault that holds.

    Columns: conversation, turn, role, text, position (from 1), fault (blank, duplicate, truncated
    or null), misplaced (whether the role may not follow the one before) and new_turn (whether the
    turn's number is new).  Turns go by number, nulls first, then by role and text.  A null role or
    text counts as one blank.
    """

    def filled(name: str) -> Column:
        return F.coalesce(F.col(f"`{name}`"), F.lit(" "))

    order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conversation", "role", "text").orderBy("position")
    pair = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    # a text's last visible character, without a search that starts over at each blank
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     ")), F.lit(1))
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    return (
        turns.select(
            F.col(f"`{conversation}`").alias("conversation"),
            F.col(f"`{turn}`").alias("turn"),
            filled(role).alias("role"),
            filled(text).alias("text"),
        )
        .select(
            "*",
            F.row_number().over(order).cast("long").alias("position"),
            F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("misplaced"),
            (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        )
        .withColumn("fault", fault)
    )


def repair_conversations(numbered: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``number_turns``, and its cheapest repair.

    Columns: conversation, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (turns that may not follow the one before), cost and audit, the
    edits in order: K keeps a turn, R gives it the role user or assistant, D deletes it, and I
    inserts an empty one.  Blank and duplicate turns are always deleted.  Among equally cheap
    repairs the audit first in ASCII order is taken.  An empty table gives an empty one.
    """
    block = F.floor((F.col("position") - 1) / BLOCK)
    entry = F.struct("position", F.left("role", F.lit(1)).alias("initial"), "fault")
    ways = (
        numbered.groupBy("conversation", block.alias("block"))
        .agg(F.sort_array(F.collect_list(entry)).alias("turns"))
        .select("conversation", F.struct("block", pandas_udf(align_blocks, WAYS)("block", "turns").alias("ways")).alias("ways"))
        .groupBy("conversation")
        .agg(F.sort_array(F.collect_list("ways")).alias("ways"))
        .select(F.col("conversation").alias("repaired"), pandas_udf(add_blocks, "cost long, audit string")("ways").alias("edits"))
    )

    def faults(kind: str) -> Column:
        return F.count_if(F.col("fault") == kind).alias(kind)

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    counts = numbered.groupBy("conversation").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *(faults(x) for x in ("blank", "duplicate", "truncated")),
        F.count_if("misplaced").alias("illegal"),
    )
    return counts.join(ways, F.col("conversation").eqNullSafe(F.col("repaired"))).select(*counts.columns, "edits.*")


def repaired_turns(numbered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conversation, place (from 0), role, text.

    ``repairs`` comes from ``repair_conversations``.  Inserted turns have an empty text.
    """
    roles = pandas_udf(repaired_roles, "array<struct<position: long, role: string>>")
    wanted = repairs.select(
        F.col("conversation").alias("owner"), F.posexplode(roles("audit")).alias("place", "new")
    )
    kept = F.col("owner").eqNullSafe(F.col("conversation")) & (F.col("new.position") == F.col("position"))
    return wanted.join(numbered, kept, "left").select(
        F.col("owner").alias("conversation"),
        "place",
        F.coalesce("new.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
