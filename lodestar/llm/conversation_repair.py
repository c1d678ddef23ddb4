"""Conversations brought back to turns of user and assistant, by the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then pairs
of a user's and an assistant's turn. Each turn is kept, given another role or
deleted, and turns without text are inserted where one is missing. The costs of
what follows a turn depend only on what comes after it, so they are added up
from the last turn to the first. Every turn then carries one byte that says
what to do after each kind of predecessor, and a second reading, from the first
turn on, follows these bytes.

A conversation is dealt to one partition and sorted there by Spark, which
writes what does not fit in memory to disk. Between batches only four costs or
one state are carried on, so a conversation may have any number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import ship_package

WHITE_SPACE = " \t\n\x0b\f\r"
#: Edits in the order in which ties are settled: delete, insert, keep, give another role.
EDITS = "DIKR"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: What the last turn so far was.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The turn that an insertion or another role gives.
WANTED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of ending a conversation after each kind of turn.
ENDING = (0, 2 * INSERT, INSERT, 0)

KNOWN = "key string, turn string, role string, text string, fault string"
EDITED = "key string, place long, edit string, cost long, turn string, role string, text string, fault string, old_role string"
REPORT = "key string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@lru_cache(maxsize=100_000)
def choices(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs before a turn, less the smallest, and its best edit in each state, two bits each."""
    extra = TRUNCATED if fault == "truncated" else 0
    best = []
    for state in range(4):
        options = [(DELETE + after[state], 0)]
        if fault not in ("blank", "duplicate"):
            options.append((REROLE + extra + after[WANTED[state]], 3))
            if state in FOLLOWS.get(initial, ()):
                options.append((extra + after[FOLLOWS[initial][state]], 2))
        best.append(min(options))
    # Two insertions in a row never pay between a user's and an assistant's turn.
    pair = min(best[USER], (INSERT + best[ASSISTANT][0], 1)), min(best[ASSISTANT], (INSERT + best[USER][0], 1))
    best = [min(best[START], (INSERT + pair[0][0], 1)), min(best[SYSTEM], (INSERT + pair[0][0], 1)), *pair]
    least = min(cost for cost, _ in best)
    return tuple(cost - least for cost, _ in best), sum(edit << 2 * state for state, (_, edit) in enumerate(best))


def plan_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds each turn's choices, and how many turns come after it; turns arrive last first."""
    held, costs, behind = None, ENDING, 0
    for rows in batches:
        moves, places = [], []
        for key, role, fault in zip(rows["key"], rows["role"], rows["fault"]):
            if key != held:
                held, costs, behind = key, ENDING, 0
            costs, move = choices(costs, role[:1], fault or None)
            moves.append(move)
            places.append(behind)
            behind += 1
        yield rows.assign(moves=moves, behind=places)


def apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follows the choices of ``plan_edits``; turns arrive first to last."""
    held, state, place = None, START, 0

    def edit(letter: str, cost: int, turn, role: str, text: str, fault: str, old_role: str | None) -> tuple:
        nonlocal place
        place += 1
        return held, place, letter, cost, turn, role, text, fault, old_role

    def insert() -> tuple:
        nonlocal state
        state = WANTED[state]
        return edit("I", INSERT, None, ROLES[state], "", "", None)

    def completed() -> Iterator[tuple]:
        while state in (SYSTEM, USER):
            yield insert()

    def frame(edits: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(edits, columns=[c.split()[0] for c in EDITED.split(", ")])

    for rows in batches:
        edits: list[tuple] = []
        for key, turn, role, text, fault, moves in zip(*(rows[c] for c in ("key", "turn", "role", "text", "fault", "moves"))):
            if key != held:
                edits += completed()
                held, state, place = key, START, 0
            while (letter := EDITS[moves >> 2 * state & 3]) == "I":
                edits.append(insert())
            extra = TRUNCATED if fault == "truncated" else 0
            if letter == "D":
                edits.append(edit(letter, DELETE, turn, role, text, fault, role))
            elif letter == "K":
                state = FOLLOWS[role[0]][state]
                edits.append(edit(letter, extra, turn, role, text, fault, role))
            else:
                state = WANTED[state]
                edits.append(edit(letter, REROLE + extra, turn, ROLES[state], text, fault, role))
        yield frame(edits)
    yield frame(list(completed()))


def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation from its edits in order."""
    names = [c.split()[0] for c in REPORT.split(", ")]
    held = None

    def report() -> list[tuple]:
        gaps = last - first + 1 - distinct if distinct else 0
        return [(held, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest())]

    for rows in batches:
        done: list[tuple] = []
        for key, letter, price, turn, role, text, fault, old_role in zip(*(rows[c] for c in ("key", "edit", "cost", "turn", "role", "text", "fault", "old_role"))):
            if key != held:
                done += report() if held is not None else []
                held, first, last, distinct, illegal, cost, audit = key, None, None, 0, 0, 0, []
                faults, before, digest, written = {"blank": 0, "duplicate": 0, "truncated": 0}, None, hashlib.sha256(), False
            audit.append(letter)
            cost += price
            if letter != "D":
                digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
                written = True
            if letter == "I":
                continue
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if fault:
                faults[fault] += 1
            if not pd.isna(turn) and (number := int(turn)) != last:
                first, last, distinct = number if first is None else first, number, distinct + 1
        yield pd.DataFrame(done, columns=names)
    if held is not None:
        yield pd.DataFrame(report(), columns=names)


def fault_of(text: Column, copy: Column) -> Column:
    """``blank``, ``duplicate``, ``truncated`` or an empty string: the first that holds."""
    visible = F.rtrim(text, F.lit(WHITE_SPACE))
    return (
        F.when(visible == "", "blank").when(copy > 1, "duplicate")
        .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")
    )


def edits_of(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Edits with the conversation as a JSON key, in order within each partition."""
    ship_package(turns.sparkSession)
    # Ids travel as text, since pandas would round large ones beside nulls.
    named = turns.select(
        F.to_json(F.struct(F.col(conversation).alias("id"))).alias("key"), F.col(turn).cast("long").alias("number"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    ).repartition("key")
    copies = Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("number"))
    known = named.withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault_of(F.col("text"), F.col("copy")))
    last_first = known.sortWithinPartitions("key", F.desc_nulls_last("number"), F.desc("role"), F.desc("text"), F.desc("copy"))
    planned = last_first.select("key", F.col("number").cast("string").alias("turn"), "role", "text", "fault").mapInPandas(plan_edits, f"{KNOWN}, moves int, behind long")
    return planned.sortWithinPartitions("key", F.desc("behind")).mapInPandas(apply_edits, EDITED)


def with_id(rows: DataFrame, turns: DataFrame, conversation: str) -> DataFrame:
    """``rows`` with the conversation's own id, of its own type, in place of the key."""
    kind = turns.schema[conversation].dataType.simpleString()
    return rows.select(F.from_json("key", f"id {kind}")["id"].alias(conversation), *[c for c in rows.columns if c != "key"])


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every edit of every conversation, numbered by ``place`` from 1.

    ``edit`` is K (kept), R (given ``role`` in place of ``old_role``), D
    (deleted) or I (inserted, without text); the repaired conversation is all
    rows but those deleted. ``fault`` is ``blank``, ``duplicate`` (role and text
    were seen earlier), ``truncated`` (no full stop, exclamation or question
    mark at the end) or empty. Blank and duplicate turns are always deleted. Of
    several cheapest ways the one whose letters come first is taken.

    Turns are ordered by number, null first, and those of one number by role
    and text. Null texts and roles count as empty; a turn with neither a
    system's, user's nor assistant's initial cannot be kept as it is. Rows with
    a null conversation form one conversation.
    """
    edits = edits_of(turns, conversation, turn, role, text)
    return with_id(edits.withColumn("turn", F.col("turn").cast("long")), turns, conversation)


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults and what their repair takes.

    ``gaps`` counts the numbers missing between the first and last turn,
    ``illegal`` the neighbours whose roles cannot follow each other. ``audit``
    has the letters of all edits, and ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines. An empty table gives no rows.
    """
    edits = edits_of(turns, conversation, turn, role, text)
    return with_id(edits.mapInPandas(sum_up, REPORT), turns, conversation)
