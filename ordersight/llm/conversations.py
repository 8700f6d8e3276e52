"""Mends the turn structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or a user and an assistant take turns from a user
to an assistant, with at most one system turn before them. Rows may be kept,
given another role, deleted, or missing turns inserted. The cheapest cost from
every row on is a vector with one cost for each state of the conversation. Going
backward, these vectors are kept only at every square-root-of-n-th row; the walk
forward computes those of one block at a time from its checkpoint and takes, of
all edits on a cheapest way, the first in ASCII order.

Rows are range-partitioned in conversation order, so a very long conversation
lies in many tasks. What a task passes on about a conversation that goes on in
the next is one table of costs and one state.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from math import inf, isqrt
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.tables import stored
from ordersight.session import work_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Costs of the edits; a row that breaks off costs TRUNCATED more unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state that a row's role initial leads to from each state; others may not follow.
_AFTER = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
#: Where an inserted or re-roled turn leads: each state lacks one role.
_ADDED = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
#: Inserts that complete a conversation from each state.
_END = (0, 2 * INSERT, INSERT, 0)

_PLAN = "at bigint, role string, said binary, audit string, cost bigint, illegal bigint"


class Repaired(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` one for each turn of the mended conversations."""

    report: DataFrame
    turns: DataFrame


class _Kind(NamedTuple):
    """What the edits of a row depend on."""

    initial: str
    unwanted: bool
    truncated: bool


def _choices(kind: _Kind, state: int, after: tuple) -> Iterator[tuple[str, int, float]]:
    """Edits that use up a row: letter, next state, and cost from here on."""
    yield "D", state, DELETE + after[state]
    if not kind.unwanted:
        if kind.initial in _AFTER[state]:
            to = _AFTER[state][kind.initial]
            yield "K", to, kind.truncated * TRUNCATED + after[to]
        to = _ADDED[state]
        yield "R", to, REROLE + kind.truncated * TRUNCATED + after[to]


@lru_cache(maxsize=4096)
def _before(kind: _Kind, after: tuple) -> tuple[tuple, float]:
    """Costs of each state before a row, less the least of them, and that least."""
    costs = [min(cost for _, _, cost in _choices(kind, state, after)) for state in range(4)]
    for _ in range(3):  # as many turns as can usefully be inserted in a row
        costs = [min(cost, INSERT + costs[_ADDED[state]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return tuple(cost - least for cost in costs), least


def checkpoints(kinds: list[_Kind], end: tuple) -> tuple[list[tuple], int, tuple]:
    """Backward costs after every block of rows, the size of a block, and the whole costs before the first row."""
    size, costs, total = isqrt(len(kinds)) + 1, end, 0
    kept = []
    for at in range(len(kinds) - 1, -1, -1):
        if (at + 1) % size == 0 or at == len(kinds) - 1:
            kept.append(costs)
        costs, more = _before(kinds[at], costs)
        total += more
    return kept[::-1], size, tuple(cost + total for cost in costs)


def edits(kinds: list[_Kind], end: tuple, state: int) -> Iterator[tuple[str, int]]:
    """The edit and the state after it, for each row and each inserted turn before one: cheapest, then ASCII-least."""
    kept, size, _ = checkpoints(kinds, end)
    for block, costs in enumerate(kept):
        rows = kinds[block * size : (block + 1) * size]
        vectors = [costs]
        for kind in reversed(rows):
            vectors.append(_before(kind, vectors[-1])[0])
        for kind in rows:
            here = vectors.pop()
            after = vectors[-1]
            least = _before(kind, after)[1]
            while True:
                ways = [*_choices(kind, state, after), ("I", _ADDED[state], INSERT + least + here[_ADDED[state]])]
                letter, state = min((letter, to) for letter, to, cost in ways if cost == least + here[state])
                yield letter, state
                if letter != "I":
                    break


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, list[tuple]]]:
    """The rows of each conversation that a task holds, in order."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    return ((conversation, list(some)) for conversation, some in groupby(rows, key=lambda row: row[0]))


def _kinds(rows: list[tuple]) -> list[_Kind]:
    return [_Kind(row[2][:1], row[4], row[5]) for row in rows]


def _edges(ordered: DataFrame, describe: Callable[[int, object, list[tuple]], list], result: str) -> list:
    """``describe`` of the first and the last conversation of every partition: at most two rows from each."""

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first, last = TaskContext.get().partitionId(), None, None
        for conversation, rows in _stretches(batches):
            first, last = first or (conversation, rows), (conversation, rows)
        some = [] if first is None else [first] if first[0] == last[0] else [first, last]
        made = [(part, conversation, describe(part, conversation, rows)) for conversation, rows in some]
        yield pd.DataFrame(made, columns=["part", "conversation", "found"])

    kind = ordered.schema["conversation"].dataType.simpleString()
    found = ordered.mapInPandas(ends, f"part int, conversation {kind}, found {result}").collect()
    by_conversation = groupby(sorted(found, key=lambda row: row["part"]), key=lambda row: row["conversation"])
    return [rows for rows in (list(some) for _, some in by_conversation) if len(rows) > 1]


def _joints(ordered: DataFrame) -> dict[tuple, tuple]:
    """For every part of a conversation that lies in several partitions: costs after it, its first state, the initial before it."""

    def costs(part: int, conversation: object, rows: list[tuple]) -> list:
        kinds = _kinds(rows)
        by_exit = [checkpoints(kinds, tuple(0 if s == exit else inf for s in range(4)))[2] for exit in range(4)]
        return [[float(cost) for cost in some] for some in by_exit]

    after = {}
    for parts in _edges(ordered, costs, "array<array<double>>"):
        end = _END
        for row in reversed(parts):
            after[row["part"], row["conversation"]] = end
            ways = [[by_exit[state] + end[exit] for exit, by_exit in enumerate(row["found"])] for state in range(4)]
            end = tuple(min(costs) for costs in ways)
            least = min(end)
            end = tuple(cost - least for cost in end)
    if not after:
        return {}

    def exits(part: int, conversation: object, rows: list[tuple]) -> list:
        if (part, conversation) not in after:
            return []
        kinds, end = _kinds(rows), after[part, conversation]
        last = []
        for state in range(4):
            for _, state in edges_of(kinds, end, state):
                pass
            last.append(str(state))
        return [*last, rows[-1][2][:1]]

    edges_of, joints = edits, {}
    for parts in _edges(ordered, exits, "array<string>"):
        state, initial = _START, None
        for row in parts:
            key = row["part"], row["conversation"]
            joints[key] = after[key], state, initial, row is parts[-1]
            state, initial = int(row["found"][state]), row["found"][4]
    return joints


def _illegal(initials: list[str]) -> int:
    return sum(one + other not in ("su", "ua", "au") for one, other in zip(initials, initials[1:]))


def _plans(ordered: DataFrame) -> DataFrame:
    """The turns that stay or are inserted, and for each part of a conversation a row with its edits in order."""
    joints = ordered.sparkSession.sparkContext.broadcast(_joints(ordered))

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, out, at = TaskContext.get().partitionId(), [], 0
        for conversation, rows in _stretches(batches):
            end, state, initial, last = joints.value.get((part, conversation), (_END, _START, None, True))
            audit, place, cost = [], 0, 0
            first = at

            def added(role: str, said: bytes | None) -> None:
                nonlocal at
                out.append((conversation, part << 40 | at, role, said, None, None, None))
                at += 1

            for letter, state in edits(_kinds(rows), end, state):
                audit.append(letter)
                if letter == "I":
                    added(_ROLE[state], None)
                    cost += INSERT
                    continue
                _, _, role, said, _, truncated, copies = rows[place]
                place += 1
                if letter == "D":
                    cost += DELETE
                else:
                    added(_ROLE[state] if letter == "R" else role, said)
                    cost += REROLE * (letter == "R") + TRUNCATED * truncated
                audit.append("D" * (copies - 1))
                cost += DELETE * (copies - 1)
            while last and state not in (_START, _ASSISTANT):
                state = _ADDED[state]
                audit.append("I")
                added(_ROLE[state], None)
                cost += INSERT
            initials = ([] if initial is None else [initial]) + [row[2][:1] for row in rows]
            illegal = _illegal(initials) + sum(row[6] - 1 for row in rows)
            out.append((conversation, part << 40 | first, None, None, "".join(audit), cost, illegal))
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=names)
                out.clear()
        yield pd.DataFrame(out, columns=names)

    names = ["conversation", *(field.split()[0] for field in _PLAN.split(", "))]
    kind = ordered.schema["conversation"].dataType.simpleString()
    return ordered.mapInPandas(plan, f"conversation {kind}, {_PLAN}")


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> Repaired:
    """Find faults in conversations and mend them by the cheapest edits.

    A conversation's rows are taken by turn, nulls first; those of one turn by role
    and then by a digest of the text. A row's first fault counts: ``blank`` (only white space), ``duplicate`` (role
    and text seen earlier in the conversation) or ``truncated`` (its last
    character is none of ``.!?``). Blank and duplicate rows are deleted; other
    rows are kept, deleted or given the role user or assistant; turns without
    text are inserted.

    ``report`` returns for each conversation ``gaps`` (turn numbers missing
    between the first and the last), the counts of faults, ``illegal`` (adjacent
    rows whose roles may not follow each other), ``cost`` and ``audit``, the
    initials of the edits in order: Delete, Insert, Keep, Rerole. ``turns``
    returns the mended conversations: the id, ``at`` (rising with the turns of a
    conversation), the role and the text.

    Null roles and texts are empty, rows without an id are left out, repeated
    rows are duplicates, and an empty table gives empty results.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    trimmed = F.rtrim(text, F.lit(WHITE_SPACE))
    given = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conversation"),
        F.col(turn_col).cast("bigint").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("said"),
        (F.ltrim(trimmed, F.lit(WHITE_SPACE)) == "").alias("blank"),
        (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    # Without texts, and equal rows as one, rows are small even where one conversation holds most of them.
    rows = stored(
        given.groupBy("conversation", "turn", "role", "said", "blank", "truncated").agg(F.count("*").alias("copies")),
        "conversation_rows",
    )
    earliest = rows.groupBy("conversation", "said").agg(F.min(F.struct("turn")).alias("earliest"))
    judged = rows.join(earliest, ["conversation", "said"]).withColumn(
        "repeated", ~F.col("turn").eqNullSafe(F.col("earliest.turn"))
    )
    faults = judged.select(
        "conversation",
        "turn",
        "role",
        "said",
        (F.col("blank") | F.col("repeated")).alias("unwanted"),
        F.col("truncated"),
        "copies",
        "blank",
        "repeated",
    )
    order = ["conversation", "turn", "role", "said"]
    work_dir(turns.sparkSession)
    # The checkpoint keeps rows in their partitions for the passes over them.
    ordered = faults.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    plans = stored(_plans(ordered.drop("blank", "repeated")), "conversation_plans")

    sound = ~F.col("blank") & ~F.col("repeated")
    counted = ordered.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(sound, F.col("copies") - 1).when(~F.col("blank"), F.col("copies")).otherwise(0)).alias("duplicate"),
        F.count_if(sound & F.col("truncated")).alias("truncated"),
    )
    part = F.array_sort(F.collect_list(F.struct("at", "audit")))
    planned = plans.where("audit is not null").groupBy("conversation").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(part["audit"], "").alias("audit")
    )
    report = counted.join(planned, "conversation").withColumnRenamed("conversation", id_col)
    texts = given.groupBy("conversation", "said").agg(F.min("text").alias("text"))
    mended = plans.where("audit is null").join(texts, ["conversation", "said"], "left").select(
        F.col("conversation").alias(id_col), "at", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    return Repaired(report, mended)


def conversation_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """SHA-256 of the lines ``role:text`` of each conversation in order of ``at``, as ``id_col`` and ``sha256``.

    The lines of a conversation pass through one task, as the digest needs them
    in a row, but are never held together.
    """
    kind = turns.schema[id_col].dataType.simpleString()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        done = []
        for conversation, some in groupby(rows, key=lambda row: row[0]):
            state, parted = hashlib.sha256(), b""
            for _, role, text in some:
                state.update(parted + f"{role}:{text}".encode("utf-8", "replace"))
                parted = b"\n"
            done.append((conversation, state.hexdigest()))
            if len(done) == 10_000:
                yield pd.DataFrame(done, columns=[id_col, "sha256"])
                done.clear()
        yield pd.DataFrame(done, columns=[id_col, "sha256"])

    in_order = turns.repartition(id_col).sortWithinPartitions(id_col, "at").select(id_col, "role", "text")
    return in_order.mapInPandas(digest, f"{id_col} {kind}, sha256 string")
