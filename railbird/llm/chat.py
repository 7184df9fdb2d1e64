"""Repairing the order of roles in conversations at minimum cost, and rendering them as training text.

A legal conversation may open with a system turn and goes on with user and assistant turns in alternation, the user
first.  Dynamic programming over the automaton of these turns decides for each message whether to keep it, merge it
with the turn before, give it another role, or put an empty turn in front of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import inf

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.session import checkpoint_root

START = ""
ROLES = ("system", "user", "assistant")
STATES = (START, *ROLES)
NEXT = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, NAME, RELABEL, INSERT = 1.0, 0.5, 2.0, 3.0  #: costs; NAME is for a message without a known role that becomes a user or assistant turn
SCHEMA = "conv_id long, part long, place long, role string, repair string, rendered string"
FIELDS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("repair", pa.string()), ("rendered", pa.string())])


@cache
def step(before: str, role: str | None, after: str) -> tuple[float, str | None]:
    """The cost of a message of ``role`` standing as ``after`` behind ``before``, and the empty turn put between."""
    named = 0.0 if role == after else RELABEL if role in ROLES or after == "system" else NAME
    if after in NEXT[before]:
        return named, None
    if before == after:
        return named + MERGE, None
    between = [m for m in NEXT[before] if after in NEXT[m]]
    return (named + INSERT, between[0]) if between else (inf, None)


def advance(costs: list[float], role: str | None) -> tuple[list[float], list[int]]:
    """Costs of each state after one more message, and the state that each is best reached from."""
    after, came = [inf], [0]
    for state in ROLES:
        ways = [c + step(before, role, state)[0] for c, before in zip(costs, STATES, strict=True)]
        after.append(min(ways))
        came.append(ways.index(after[-1]))
    return after, came


def crossing_costs(roles: list[str | None]) -> list[list[float]]:
    """For each state before the messages, the costs of each state after them."""
    table = []
    for start in range(len(STATES)):
        costs = [0.0 if s == start else inf for s in range(len(STATES))]
        for role in roles:
            costs, _ = advance(costs, role)
        table.append(costs)
    return table


def best_states(roles: list[str | None], start: int, end: int | None) -> list[int]:
    """The state of each message on the cheapest way from ``start``, to ``end`` or wherever it is cheapest."""
    costs, path = [0.0 if s == start else inf for s in range(len(STATES))], []
    for role in roles:
        costs, came = advance(costs, role)
        path.append(came)
    state = costs.index(min(costs)) if end is None else end
    states = []
    for came in reversed(path):
        states.append(state)
        state = came[state]
    return states[::-1]


def join_fragments(fragments: list[tuple[int, int, int | None, list[list[float]]]]) -> dict[tuple[int, int], tuple[int, int | None, bool]]:
    """States before and after each fragment of the conversations that go on over several partitions.

    ``fragments`` are (partition, place in it, conversation, crossing costs), in order.  The last value says whether
    the conversation goes on.
    """
    joined, at = {}, 0
    while at < len(fragments):
        stop = at + 1
        while stop < len(fragments) and fragments[stop][2] == fragments[at][2]:
            stop += 1
        costs, came = [0.0, inf, inf, inf], []
        for *_, table in fragments[at:stop]:
            ways = [[costs[a] + table[a][b] for a in range(len(STATES))] for b in range(len(STATES))]
            costs = [min(w) for w in ways]
            came.append([w.index(min(w)) for w in ways])
        state = costs.index(min(costs))
        for i in range(stop - 1, at - 1, -1):
            before = came[i - at][state]
            joined[fragments[i][:2]] = (before, state, i + 1 < stop)
            state = before
        at = stop
    return joined


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, list[str | None], list[str]]]:
    """The partition's conversations: place, id, roles and texts."""
    place, current, roles, parts = 0, None, [], []
    for batch in batches:
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if roles and conv != current:
                yield place, current, roles, parts
                place, roles, parts = place + 1, [], []
            current = conv
            roles.append(role)
            parts.append(text)
    if roles:
        yield place, current, roles, parts


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per turn or message of the repaired conversations, with its rendered text.

    ``rendered``, put together by ``part`` and ``place``, is the training text of a conversation: each turn as
    ``<|role|>``, its text and ``<|end|>``.  ``repair`` says what was done: ``keep``, ``merge``, ``relabel``, both, or
    ``insert`` for an empty turn.

    Messages are sorted by conversation and turn over all partitions, so that a conversation of any length is spread
    over several.  Each partition sums up its first and last conversation as a table of costs between states; joining
    these tables fixes the states at the partitions' edges, and each partition repairs its part on its own.

    Text cannot open or close a turn: ``<|`` in a message is written ``<||``, which is undone by replacing it back.

    A message stored twice with the same turn, role and text counts once; equal messages without a turn count each.  Unknown and null roles get the role that fits
    best, null texts are empty, messages without a turn come last, and those without ``conv_id`` form one conversation.
    """
    checkpoint_root(conversations.sparkSession)
    role = F.lower(F.trim("role"))
    ordered = (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("<||")).alias("text"))
        .withColumn("own", F.when(F.col("turn").isNull(), F.monotonically_increasing_id()))
        .distinct()
        .repartitionByRange("conv_id", F.col("turn").asc_nulls_last(), "role", F.xxhash64("text"))
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", F.xxhash64("text"))
        .select("conv_id", "role", "text")
        .checkpoint()
    )

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, last = TaskContext.get().partitionId(), None, None
        for place, conv, roles, _ in _conversations(batches):
            last = (part, place, conv, roles)
            first = first or last
        rows = [first, last] if first and first[1] != last[1] else [first] if first else []
        columns = ([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows], [sum(crossing_costs(r[3]), []) for r in rows])
        types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "place", "conv_id", "costs"])

    found = ordered.mapInArrow(edges, "part long, place long, conv_id long, costs array<double>").collect()  # two rows a partition
    size = len(STATES)
    joined = join_fragments([(r.part, r.place, r.conv_id, [r.costs[i : i + size] for i in range(0, size * size, size)]) for r in sorted(found, key=lambda r: (r.part, r.place))])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = TaskContext.get().partitionId(), []
        for place, conv, roles, parts in _conversations(batches):
            before, end, goes_on = joined.get((part, place), (0, None, False))
            states = best_states(roles, before, end)
            row = 0
            for i, (role, text, state) in enumerate(zip(roles, parts, states, strict=True)):
                old, new = STATES[before], STATES[state]
                _, between = step(old, role, new)
                close = "<|end|>\n" if old else ""
                if between:
                    rows.append((conv, part, row, between, "insert", f"{close}<|{between}|>\n"))
                    row, close = row + 1, "<|end|>\n"
                done = [*(["merge"] if old == new else []), *(["relabel"] if role != new else [])]
                text = f"\n\n{text}" if old == new else f"{close}<|{new}|>\n{text}"
                if i == len(roles) - 1 and not goes_on:
                    text += "<|end|>\n"
                rows.append((conv, part, row, new, " and ".join(done) or "keep", text))
                row, before = row + 1, state
            if len(rows) >= 5000:
                yield pa.RecordBatch.from_pylist([dict(zip(FIELDS.names, r, strict=True)) for r in rows], schema=FIELDS)
                rows = []
        yield pa.RecordBatch.from_pylist([dict(zip(FIELDS.names, r, strict=True)) for r in rows], schema=FIELDS)

    return ordered.mapInArrow(render, SCHEMA)
