"""Repairs are the cheapest of all, by an exhaustive search, and give legal conversations."""

import heapq
import random
import re
from collections import defaultdict

from valorem.llm.dialogues import audit_conversations, cheapest_edits, repair_conversations

MARK = re.compile(r"[^\x20\x09-\x0D]")


def search(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Best cost and edits over all edit sequences, by best-first search over (cost, letters)."""
    waiting, seen = [(0, "", 0, "")], set()
    while waiting:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        # What follows depends on the last role only, and on whether there is one.
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        legal = lambda role: re.fullmatch("s?(ua)*u?", roles + role)
        push = lambda more, edit, taken, role: heapq.heappush(
            waiting, (cost + more, edits + edit, at + taken, roles + role))
        for role in "ua":
            if legal(role):
                push(5, "I", 0, role)
        if at < len(rows):
            initial, fault = rows[at]
            push(2, "D", 1, "")
            if fault not in ("blank", "duplicate"):
                cut = 5 * (fault == "truncated")
                if initial in list("sua") and legal(initial):
                    push(cut, "K", 1, initial)
                for role in "ua":
                    if legal(role):
                        push(1 + cut, "R", 1, role)
    raise AssertionError


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    out, seen = [], set()
    for role, text in turns:
        marks = MARK.findall(text)
        out.append("blank" if not marks else "duplicate" if (role, text) in seen
                   else None if marks[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(1)
    faults = [None, "blank", "duplicate", "truncated"]
    for size in [*range(9), 17, 40] * 25:
        rows = [(rng.choice("suuuaaax"), rng.choice([None, None, None, *faults])) for _ in range(size)]
        codes = bytes(4 * "suax".index(role) + faults.index(fault) for role, fault in rows)
        assert cheapest_edits(codes) == search(rows), rows


def test_long_conversations_end():
    assert cheapest_edits(bytes([4, 8]) * 20_000) == (0, "K" * 40_000)
    cost, edits = cheapest_edits(bytes([4]) * 20_001)
    assert cost == 10_001 + 1 and len(edits) == 20_001


def test_audits_and_repairs(spark):
    """Conversations made up for the test, with gaps, nulls, equal turns and odd roles."""
    rng = random.Random(2)
    texts = ["Hello there.", "What now?", "cut off", "", " \n", "Yes!", "Fine. \t", "漢字。", "é."]
    rows = [(conv, turn, rng.choice(["user", "assistant", "assistant", "system", "tool", ""]), rng.choice(texts))
            for conv in [*range(60), None] for turn in range(rng.randint(1, 9)) if rng.random() > 0.1]
    rows += [(1000, None, "user", "First."), (1000, 5, "assistant", "Second."), (1000, 9, "user", None),
             (1001, None, None, None)]
    rows += [(1002, 3, "user", "Again"), (1002, 4, "assistant", "Yes.")] * 3
    rows += [(2000, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(7)
    by_conversation = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conversation[conv].append((-1 if turn is None else turn, role or "", text or ""))

    audits = audit_conversations(turns)
    repaired = defaultdict(list)
    for row in repair_conversations(turns, audits).collect():
        repaired[row.conv_id].append((row.position, row.role, row.text))
    found = {row.conv_id: row for row in audits.collect()}
    assert set(found) == set(by_conversation)
    for conv, turns_of in by_conversation.items():
        row, ordered = found[conv], [turn[1:] for turn in sorted(turns_of)]
        faults = faults_of(ordered)
        numbers = {turn for turn, _, _ in turns_of} - {-1}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (row.blank, row.duplicate, row.truncated) == tuple(
            map(faults.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] or "?" for role, _ in ordered]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert (row.cost, row.audit) == search(list(zip(initials, faults)))
        turns_left = repaired.get(conv, [])
        assert [position for position, _, _ in turns_left] == list(range(len(turns_left)))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in turns_left))
        kept = [text for (_, text), edit in zip(ordered, row.audit.replace("I", "")) if edit != "D"]
        assert [text for _, _, text in turns_left if text] == kept
    assert repaired[2000][2999] == (2999, "assistant", "Turn 2999.")


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string, audit int, kind int")
    audits = audit_conversations(turns)
    assert audits.collect() == repair_conversations(turns, audits).collect() == []
