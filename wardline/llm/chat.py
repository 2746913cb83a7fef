"""Chat formatting with minimum-cost role repair.

A chat may open with a system message, then user and assistant take turns and
the assistant has the last word. Recorded chats break that: a role is
missing, one side speaks twice, an answer is lost. For every chat the cheapest
repair is found by dynamic programming over the automaton of legal turns. A
turn may join the message before it, take another role, or have an empty
message put before it.

A long chat is cut into segments. The cost of passing a segment from any
state to any other is a small matrix; these are chained per chat, and then
every segment is repaired by itself, between the states chosen for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.ranking import sequence_within
from wardline.llm.columns import saved
from wardline.sources.tables import read_table

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

# Costs of a repair. A turn without a known role takes any role for little.
MERGE, RELABEL, NAME, INSERT = 1.0, 2.5, 0.1, 3.0
SEGMENT = 512
NEVER = float("inf")


def _steps(role: str | None) -> list[tuple[float, int, int, int, bool]]:
    """All ways to take a turn of ``role``: cost, state before, state after,
    role of an empty message put before it (0: none), and whether it joins."""
    known = role in ROLES[1:]
    found = []
    for before in range(4):
        for after in (SYSTEM, USER, ASSISTANT):
            named = 0.0 if role == ROLES[after] else RELABEL if known else NAME
            if after == before:
                found.append((MERGE + named, before, after, 0, True))
            if after in LEGAL[before]:
                found.append((named, before, after, 0, False))
            for empty in LEGAL[before]:
                if after in LEGAL[empty]:
                    found.append((INSERT + named, before, after, empty, False))
    return sorted(found)


STEPS = {role: _steps(role) for role in (*ROLES[1:], None)}
# The last word is the assistant's: an empty answer is added where it lacks.
END_COST = {START: NEVER, SYSTEM: 2 * INSERT, USER: INSERT, ASSISTANT: 0.0}


def pass_costs(roles: list[str | None]) -> list[float]:
    """Least cost of passing the turns from each state (row) to each (column)."""
    table = []
    for start in range(4):
        costs = [0.0 if s == start else NEVER for s in range(4)]
        for role in roles:
            after = [NEVER] * 4
            for cost, s, t, _, _ in STEPS[role]:
                after[t] = min(after[t], costs[s] + cost)
            costs = after
        table += costs
    return table


def choose_states(tables: list[list[float]]) -> list[int]:
    """The states between the segments of a chat, first and last included, that
    cost least in all."""
    costs, back = [0.0, NEVER, NEVER, NEVER], []
    for table in tables:
        ways = [min((costs[s] + table[4 * s + t], s) for s in range(4)) for t in range(4)]
        costs = [cost for cost, _ in ways]
        back.append([s for _, s in ways])
    state = min(range(4), key=lambda s: (costs[s] + END_COST[s], s))
    states = [state]
    for came_from in reversed(back):
        states.append(came_from[states[-1]])
    return states[::-1]


def repair(roles: list[str | None], enter: int, leave: int) -> list[tuple[int, int, bool]]:
    """The cheapest repair between two states: per turn its new role, the role of
    an empty message before it (0: none), and whether it joins the last one."""
    costs, back = [0.0 if s == enter else NEVER for s in range(4)], []
    for role in roles:
        after, ways = [NEVER] * 4, [None] * 4
        for cost, s, t, empty, joins in STEPS[role]:
            if costs[s] + cost < after[t]:
                after[t], ways[t] = costs[s] + cost, (s, empty, joins)
        costs = after
        back.append(ways)
    found = []
    for ways in reversed(back):
        before, empty, joins = ways[leave]
        found.append((leave, empty, joins))
        leave = before
    return found[::-1]


def _by_key(size: int, names: list[str], make: Callable[[tuple, list], list], fields: pa.Schema):
    """Arrow function over sorted rows: ``make`` gets the rows of one key, which is
    the first ``size`` columns, and gives the result rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch[n].to_pylist() for n in names]))
        out = []
        for key, group in groupby(rows, itemgetter(slice(size))):
            out += make(key, list(group))
            if len(out) > 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=fields)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=fields)
    return run


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render chats given as rows of conv_id, turn, role, text.

    One row per turn comes back: its place in the chat (``position``, from 1),
    ``new_role``, ``added_before`` (roles of empty messages put before it),
    ``joined`` (it continues the message before it) and ``rendered``. The
    rendered texts of a chat in order of position are the whole chat. Roles
    are read without regard to case and outer blanks; others count as missing.
    Null texts are empty. Turns without conv_id form one chat; repeated turns
    stand next to each other.
    """
    # Turns are sorted by a hash of the text: Spark samples the keys that it sorts by.
    clean = F.lower(F.trim("role"))
    ordered = saved(sequence_within(
        turns.select("conv_id", "turn", "role", "text"), ["conv_id"], ["turn", "role", F.xxhash64("text")], "position").withColumns({
            "known": F.when(clean.isin(*ROLES[1:]), clean),
            "segment": F.floor((F.col("position") - 1) / SEGMENT)}), "chat_turns")
    slim = ordered.select("conv_id", "segment", "position", "known")
    dealt = slim.repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", "position")

    costs = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("costs", pa.list_(pa.float64()))])
    tables = dealt.mapInArrow(_by_key(2, ["conv_id", "segment", "known"], lambda key, rows: [
        (*key, pass_costs([r[2] for r in rows]))], costs), "conv_id long, segment long, costs array<double>")

    # One row per 512 turns: all of a chat pass through one task here.
    def between(key: tuple, rows: list) -> list:
        states = choose_states([r[2] for r in rows])
        return [(r[0], r[1], a, b, i == len(rows) - 1)
                for i, (r, a, b) in enumerate(zip(rows, states, states[1:]))]
    bounds = pa.schema([("chat", pa.int64()), ("part", pa.int64()), ("enter", pa.int32()), ("leave", pa.int32()),
                        ("last", pa.bool_())])
    states = tables.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(
        _by_key(1, ["conv_id", "segment", "costs"], between, bounds),
        "chat long, part long, enter int, leave int, last boolean")

    def mend(key: tuple, rows: list) -> list:
        _, _, enter, leave, last = key
        made = repair([r[6] for r in rows], enter, leave)
        missing = {SYSTEM: ["user", "assistant"], USER: ["assistant"]}.get(leave, []) if last else []
        return [(key[0], r[5], ROLES[role], [ROLES[empty]] if empty else [], joins,
                 missing if i == len(rows) - 1 else [], last and i == len(rows) - 1)
                for i, (r, (role, empty, joins)) in enumerate(zip(rows, made))]
    texts = pa.list_(pa.string())
    fields = pa.schema([("chat", pa.int64()), ("place", pa.int64()), ("new_role", pa.string()), ("added_before", texts),
                        ("joined", pa.bool_()), ("added_after", texts), ("ends", pa.bool_())])
    joined = slim.join(states, F.col("conv_id").eqNullSafe(F.col("chat")) & (F.col("segment") == F.col("part")))
    mended = joined.repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", "position").mapInArrow(
        _by_key(5, ["conv_id", "segment", "enter", "leave", "last", "position", "known"], mend, fields),
        "chat long, place long, new_role string, added_before array<string>, joined boolean, "
        "added_after array<string>, ends boolean")
    done = ordered.join(mended, F.col("conv_id").eqNullSafe(F.col("chat")) & (F.col("position") == F.col("place")))

    opened = lambda role: F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))
    closed = F.lit("<|im_end|>\n")
    empties = lambda roles: F.array_join(F.transform(roles, lambda r: F.concat(opened(r), closed)), "")
    # Marks inside a text would end its message early.
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")
    rendered = F.concat(
        F.when(F.col("joined"), F.lit("\n")).otherwise(F.concat(
            F.when(F.col("position") > 1, closed).otherwise(""), empties("added_before"), opened(F.col("new_role")))),
        text, F.when(F.col("ends"), F.concat(closed, empties("added_after"))).otherwise(""))
    return done.select("conv_id", "turn", "position", "role", "new_role", "added_before", "joined",
                       "added_after", rendered.alias("rendered"))


def format_chats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render all ``conversations``."""
    return format_chats(read_table(spark, folder, "conversations"))
