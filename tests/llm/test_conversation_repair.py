"""Repaired conversations against a search of all edits. Roles and texts are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

from pyspark.sql import functions as F

from lodestar.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, key string, place int, fault string"


def fault_names(rows):
    seen, out = set(), []
    for _, role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows, faults):
    """Smallest (cost, letters) over every sequence of edits that gives a legal conversation."""
    allowed = {"s", "u", "su", "ua", "au"}

    @lru_cache(None)
    def rest(i, last, inserted):
        options = [(0, "")] if i == len(rows) and last in ("", "a") else []

        def then(letter, cost, i, last, inserted=0):
            later = rest(i, last, inserted)
            options.append((cost + later[0], letter + later[1]))

        for role in "ua":
            if inserted < 3 and last + role in allowed:
                then("I", 2, i, role, inserted + 1)
        if i < len(rows):
            then("D", 3, i + 1, last)
            extra = int(faults[i] == "truncated")
            for letter, cost, role in [("K", 0, rows[i][1][:1]), ("R", 2, "u"), ("R", 2, "a")]:
                if role and last + role in allowed and faults[i] not in ("blank", "duplicate"):
                    then(letter, cost + extra, i + 1, role)
        return min(options, default=(10**9, ""))

    return rest(0, "", 0)


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = fault_names(rows)
    cost, audit = cheapest(tuple(rows), tuple(faults))
    turns = sorted({r[0] for r in rows if r[0] is not None})
    lines, at, last = [], 0, ""
    for letter in audit:
        role, text = (None, "") if letter == "I" else rows[at][1:]
        at += letter != "I"
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        lines.append(f"{role}:{text}")
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = turns[-1] - turns[0] + 1 - len(turns) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(seed, conversations):
    draw = random.Random(seed)
    texts = ["Where is it?", "There.", "No idea", " \t", "", "And then", "Fine!", "Next. \n", "漢字。", "One more."]
    return [
        (conv if conv else None, draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), draw.choice(texts), "k", 1, "f")
        for conv in range(conversations) for _ in range(draw.randint(1, 9))
    ]


def test_repair_equals_a_search_of_all_edits(spark):
    rows = made_up(3, 250)
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    by_conversation = {}
    for conv, turn, role, text, *_ in rows:
        by_conversation.setdefault(conv, []).append((turn, role, text))
    assert found == {conv: expected(turns) for conv, turns in by_conversation.items()}


def test_state_is_carried_across_batches(spark):
    rows = made_up(5, 40)
    whole = sorted(repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    try:
        assert sorted(repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect(), key=str) == whole
    finally:
        spark.conf.set(name, before)


def test_edits_give_the_repaired_turns(spark):
    rows = [(7, 2**60, "user", "Hello.", "k", 1, "f"), (7, 2**60 + 1, "user", "Are you there?", "k", 1, "f"), (7, 2**60 + 2, "assistant", "Yes.", "k", 1, "f"), (8, None, None, None, "k", 1, "f")]
    edits = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect()
    assert [(r["conv_id"], r["edit"], r["turn"], r["role"], r["text"]) for r in edits] == [
        (7, "K", 2**60, "user", "Hello."), (7, "I", None, "assistant", ""), (7, "K", 2**60 + 1, "user", "Are you there?"), (7, "K", 2**60 + 2, "assistant", "Yes."), (8, "D", None, "", ""),
    ]


def test_text_ids_and_empty_tables(spark):
    named = spark.createDataFrame([("a", 1, "user", "Hi."), ("a", 2, "assistant", "Hi.")], "conv_id string, turn int, role string, text string")
    report = repair.repair_report(named).first()
    assert (report["conv_id"], report["audit"], report["cost"]) == ("a", "KK", 0)
    assert repair.repair_report(named.where(F.lit(False))).count() == 0
