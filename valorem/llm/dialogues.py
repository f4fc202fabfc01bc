"""Repair of conversations whose turns are missing, repeated, cut off or out of turn."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valorem.llm.shared import keeping, map_batches, store

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 1, 2, 5, 5

# What a row's first fault is, if it has one.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = ("s", "u", "a")
LEGAL_PAIRS = ("su", "ua", "au")
NAMES = {"u": "user", "a": "assistant"}
# The initial of every code of :func:`edits_of`.
ROLE_OF_CODE = bytes(ord("sua?"[code // 4]) if code < 16 else 0 for code in range(256))
AUDIT_FIELDS = [pa.field(name, pa.int64()) for name in
                ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [pa.field("audit", pa.string())]

# What the repaired turns so far end in: nothing, a system turn, a user's or an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (EMPTY, ASSISTANT)
# Solved nodes lie at most so many rows apart, which keeps every search short.
BLOCK_ROWS = 16


def next_role(state: int) -> str:
    """Initial of the turn that has to follow, a leading system turn apart."""
    return "a" if state == USER else "u"


def edits_of(row: int | None, state: int) -> list[tuple[int, str, int, int]]:
    """Arcs out of ``state`` before a row, as cost, edit, rows taken and next state.

    ``row`` joins the place of its role in ``ROLES`` (or 3) and its fault; None is the end.
    """
    wanted = next_role(state)
    then = ASSISTANT if wanted == "a" else USER
    arcs = [(INSERT_COST, INSERT, 0, then)]
    if row is None:
        return arcs
    role, fault = divmod(row, 4)
    arcs.append((DELETE_COST, DELETE, 1, state))
    if fault not in (BLANK, DUPLICATE):
        more = CUT_COST if fault == TRUNCATED else 0
        arcs.append((REROLE_COST + more, REROLE, 1, then))
        if ROLES[role:role + 1] == (wanted,):
            arcs.append((more, KEEP, 1, then))
        elif state == EMPTY and ROLES[role:role + 1] == ("s",):
            arcs.append((more, KEEP, 1, SYSTEM))
    return arcs


ARCS = {row: [edits_of(row, state) for state in range(4)] for row in [*range(16), None]}


def shortest_prices(rows: bytes) -> list[list[int]]:
    """Prices of all nodes (rows taken, state) that prove which repairs are cheapest.

    An auction for the shortest path: no price exceeds the cost of an arc plus the price
    at its end, and along the current path both are equal. If the path's last node is too
    cheap for all its arcs, its price rises and the path gives it up; otherwise the path
    grows by the cheapest arc. Once it reaches a node with a final price, all its own
    prices are final, too. Searches start at every sixteenth row, from the last one on.
    """
    end = len(rows)
    prices = [[0] * 4 for _ in range(end + 1)]
    final = [[False] * 4 for _ in range(end + 1)]
    for state in COMPLETE:
        final[end][state] = True
    upper = end
    for lower in [*range(end, 0, -BLOCK_ROWS), 0]:
        # Costs are never negative, so this is a fair first price for the whole block.
        floor = min(prices[upper])
        for at in range(lower, upper):
            prices[at] = [floor] * 4
        for state in range(4):
            path = [(lower, state)]
            while not final[path[-1][0]][path[-1][1]]:
                at, now = path[-1]
                arcs = ARCS[rows[at] if at < end else None][now]
                best, step, then = min((cost + prices[at + taken][to], taken, to)
                                       for cost, _, taken, to in arcs)
                if prices[at][now] < best:
                    prices[at][now] = best
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append((at + step, then))
            for at, now in path:
                final[at][now] = True
        upper = lower
    return prices


@lru_cache(maxsize=20_000)
def cheapest_edits(rows: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of several, the one least in ASCII order.

    Every cheapest path consists of tight arcs, whose cost is the difference of the prices
    at their ends. So the tight arcs are followed from the start, with all states that the
    edits so far allow, by the least letter that still leads to the end.
    """
    end, prices = len(rows), shortest_prices(rows)
    tight = lambda at, state: [
        (edit, taken, to) for cost, edit, taken, to in ARCS[rows[at] if at < end else None][state]
        if cost + prices[at + taken][to] == prices[at][state]]
    leads = [[False] * 4 for _ in range(end + 1)]
    for state in COMPLETE:
        leads[end][state] = prices[end][state] == 0
    for at in range(end, -1, -1):
        # An inserted turn leads to another state before the same row, twice at most.
        for _ in range(3):
            for state in range(4):
                leads[at][state] |= any(leads[at + taken][to] for _, taken, to in tight(at, state))
    edits, at, states = [], 0, {EMPTY}
    while at < end or not states & set(COMPLETE):
        steps = [step for state in states for step in tight(at, state) if leads[at + step[1]][step[2]]]
        least = min(steps)[0]
        states = {to for edit, _, to in steps if edit == least}
        at += least != INSERT
        edits.append(least)
    return prices[0][EMPTY], "".join(edits)


def with_own_names(turns: DataFrame, conversation: str, turn: str) -> DataFrame:
    """The columns that matter, with a hash of the text that also puts equal turns in order."""
    return turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("digest", F.md5("text"))


ORDER = ["turn", "role", "digest"]


def audit_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Count the faults of every conversation and find the cheapest edits that repair it.

    The turns (``role``, ``text``) of a conversation are taken by number, those without
    one first, then by role. A turn's first fault counts: it is ``blank``, a ``duplicate``
    of the role and text of an earlier one, or ``truncated``, without a full stop, question
    or exclamation mark at its end. ``illegal`` counts neighbours whose roles can't follow
    each other, and ``gaps`` the numbers missing between the first and the last.

    ``audit`` has one letter per edit: keep (free), rerole to user or assistant (1), delete
    (2) or insert an empty turn (5). Afterwards a leading system turn may stand before
    pairs of user and assistant turns, or nothing is left. Blank and repeated turns have to
    go, and truncated ones that stay add 5 to ``cost``. Equal costs are settled by the
    least letters. A role counts by its first letter; one with another letter, an empty or
    null one must be changed. Null texts are blank.

    Returns one row per conversation with turns; turns without a conversation's id form
    one together. Spark deals and sorts the turns without their texts, and a conversation
    of any length streams through its task as one byte per turn.
    """
    ended = F.rtrim("text", F.lit(WHITE_SPACE))
    place = F.array_position(F.array(*map(F.lit, ROLES)), F.substring("role", 1, 1)).cast("int")
    equal = Window.partitionBy("conversation", "role", "digest").orderBy("turn")
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.col("last").isin(*SENTENCE_ENDS), TRUNCATED).otherwise(SOUND))
    rows = (with_own_names(turns, conversation, turn)
            .select("conversation", *ORDER, F.substring(ended, -1, 1).alias("last"),
                    F.when(place > 0, place - 1).otherwise(len(ROLES)).alias("place"))
            .withColumn("copy", F.row_number().over(equal))
            .withColumn("code", (4 * F.col("place") + fault).cast("int"))
            .select("conversation", *ORDER, "copy", "code").repartition("conversation")
            .sortWithinPartitions("conversation", *ORDER, "copy").select("conversation", "turn", "code"))
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    found = rows.transform(map_batches, audit_rows, keeping(rows, "conversation", counts))
    return store(found.withColumnRenamed("conversation", conversation), "dialogues", "audits")


def audit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit conversations whose rows follow each other in order."""
    def summary() -> dict:
        codes = bytes(rows)
        roles = codes.translate(ROLE_OF_CODE).decode()
        cost, audit = cheapest_edits(codes)
        count = lambda fault: sum(codes.count(4 * role + fault) for role in range(4))
        illegal = len(roles) - 1 - sum(map(roles.count, LEGAL_PAIRS))
        return {"conversation": name, "gaps": last - first + 1 - distinct if distinct else 0,
                "blank": count(BLANK), "duplicate": count(DUPLICATE), "truncated": count(TRUNCATED),
                "illegal": illegal, "cost": cost, "audit": audit}

    rows, name, first, last, distinct, done, schema = bytearray(), None, 0, None, 0, [], None
    for batch in batches:
        schema = pa.schema([batch.schema.field("conversation"), *AUDIT_FIELDS])
        for found, turn, code in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and found != name:
                done.append(summary())
                rows, last, distinct = bytearray(), None, 0
            name = found
            rows.append(code)
            if turn is not None and turn != last:
                first = turn if distinct == 0 else first
                last, distinct = turn, distinct + 1
        yield pa.RecordBatch.from_pylist(done, schema)
        done = []
    if rows:
        yield pa.RecordBatch.from_pylist([summary()], schema)


def repair_conversations(turns: DataFrame, audits: DataFrame, conversation: str = "conv_id",
                         turn: str = "turn") -> DataFrame:
    """The turns that :func:`audit_conversations` leaves or adds, in order.

    Returns ``conversation`` under its own name, ``position`` (from 0), ``role``, ``text``
    and the ``edit``. The turns of a conversation lie together and in order in one
    partition. They pass through it one by one, behind the conversation's edits, so only
    the edits are held in memory.
    """
    edits = audits.select(F.col(conversation).alias("conversation"), F.lit(0).alias("kind"), "audit",
                          *[F.lit(None).cast(kind).alias(name) for name, kind in
                            (("turn", "long"), ("role", "string"), ("digest", "string"), ("text", "string"))])
    rows = with_own_names(turns, conversation, turn).select(
        "conversation", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("audit"), *ORDER, "text")
    ordered = (edits.unionByName(rows).repartition("conversation")
               .sortWithinPartitions("conversation", "kind", *ORDER)
               .select("conversation", "audit", "role", "text"))
    repaired = ordered.transform(map_batches, apply_edits, keeping(
        ordered, "conversation", "position long, role string, text string, edit string"))
    return repaired.withColumnRenamed("conversation", conversation)


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits to the rows that follow them."""
    audit, at, position, state = "", 0, 0, EMPTY
    for batch in batches:
        out = []

        def add(role: str, text: str) -> None:
            nonlocal position, state
            out.append((name, position, role, text, audit[at]))
            position += 1
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == INSERT:
                add(NAMES[next_role(state)], "")
                at += 1

        for name, edits, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if edits is not None:
                audit, at, position, state = edits, 0, 0, EMPTY
            else:
                if audit[at] != DELETE:
                    add(role if audit[at] == KEEP else NAMES[next_role(state)], text)
                at += 1
            insert()
        columns = list(zip(*out)) or [[]] * 5
        types = [batch.schema.field("conversation").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["conversation", "position", "role", "text", "edit"])
