"""Cheapest repair of conversations whose turns are damaged.

A sound conversation may open with a system turn, then user and assistant take
turns, and the assistant has the last word. A broken one is edited turn by turn. All
ways to do so form a lattice: a node is a number of turns dealt with and the role
that came last, an arc is an edit with its cost. An auction finds the cheapest way:
its path grows while the node ahead is worth its price, and shrinks where it
has to raise the price of its tip. At the end the prices are a dual solution, so
the cheapest ways are those along arcs that their prices just pay for, and the one
whose edits come first in the alphabet is traced.

Turns are worked on in blocks of fixed size. A conversation that goes beyond its
block has the ways between all roles at the block's edges worked out, and the blocks'
costs alone decide which of them are taken.
"""

from __future__ import annotations

from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewatch.llm.storage import stored

#: Turns in a block, as a power of two.
BLOCK_BITS = 7
DELETE, INSERT, RENAME, UNFINISHED = 2, 5, 1, 5
#: The role that came last: none, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The role that may follow each; a system turn may also follow nothing.
NEXT = (USER, USER, ASSISTANT, USER)
#: Inserted turns that end a conversation, by the role that came last.
ENDING = ("", "II", "I", "")
FAULTS = ("", "truncated", "blank", "duplicate")


def _edits(fault: str, initial: str) -> list[list[tuple[str, int, int, int]]]:
    """For each last role the edits of a turn in alphabetical order: letter, cost, turns done, role that is last then."""
    ways = []
    for last, following in enumerate(NEXT):
        edits = [("D", DELETE, 1, last), ("I", INSERT, 0, following)]
        if fault not in ("blank", "duplicate"):
            more = UNFINISHED if fault == "truncated" else 0
            if initial == "sua"[following - 1]:
                edits.append(("K", more, 1, following))
            elif initial == "s" and last == NOTHING:
                edits.append(("K", more, 1, SYSTEM))
            edits.append(("R", RENAME + more, 1, following))
        ways.append(edits)
    return ways


EDITS = {(fault, initial): _edits(fault, initial) for fault in FAULTS for initial in ("s", "u", "a", "")}


def first_prices(turns: list, ends: tuple) -> list[float]:
    """Prices to begin with: what each turn costs at least by itself, infinite where no end can be reached."""
    price, rest = list(ends), 0
    for ways in reversed(turns):
        rest += min(cost for edits in ways for letter, cost, _, _ in edits if letter != "I")
        price += [rest] * 4
    if ends[USER] == ends[ASSISTANT] == inf:  # both can't be left again
        price[USER::4] = price[ASSISTANT::4] = [inf] * (len(turns) + 1)
        if ends[SYSTEM] == inf:
            price[SYSTEM::4] = [inf] * (len(turns) + 1)
    nodes = len(price)
    return [price[nodes - 4 - (node & ~3) + (node & 3)] for node in range(nodes)]


def auction(turns: list, price: list[float], last: int) -> float:
    """The least cost from role ``last`` before the first turn to an end; raises ``price`` until it tells the way."""
    end, path = 4 * len(turns), [last]
    while path[-1] < end:
        tip = path[-1]
        base, best, ahead = tip & ~3, inf, tip
        for _, cost, done, role in turns[tip >> 2][tip & 3]:
            node = base + 4 * done + role
            if cost + price[node] < best:
                best, ahead = cost + price[node], node
        if price[tip] < best:
            price[tip] = best
            if tip != last:
                path.pop()
        elif best == inf:
            return inf
        else:
            path.append(ahead)
    return price[last]


def trace(turns: list, price: list[float], last: int) -> tuple[str, int]:
    """The alphabetically least edits along arcs that the prices just pay for, and the role they end with."""
    end, path, letters, blind = 4 * len(turns), [last], [], set()
    while path[-1] < end:
        tip = path[-1]
        for letter, cost, done, role in turns[tip >> 2][tip & 3]:
            node = (tip & ~3) + 4 * done + role
            if price[tip] == cost + price[node] and node not in blind:
                path.append(node)
                letters.append(letter)
                break
        else:  # prices off the cheapest ways may be too low to lead to an end
            blind.add(path.pop())
            letters.pop()
    return "".join(letters), path[-1] & 3


def repair_whole(turns: list) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation."""
    price = first_prices(turns, tuple(INSERT * len(inserted) for inserted in ENDING))
    cost = auction(turns, price, NOTHING)
    edits, last = trace(turns, price, NOTHING)
    return int(cost), edits + ENDING[last]


def repair_part(turns: list) -> tuple[list[int | None], list[str | None]]:
    """Costs and edits between all last roles before and after some turns of a conversation, None where there is no way."""
    costs, edits = [None] * 16, [None] * 16
    for after in range(4):
        price = first_prices(turns, tuple(0 if role == after else inf for role in range(4)))
        for before in range(4):
            cost = auction(turns, price, before)  # prices stay valid from one start to the next
            if cost < inf:
                costs[4 * before + after] = int(cost)
                edits[4 * before + after] = trace(turns, price, before)[0]
    return costs, edits


def choose(costs: list[list[int | None]], order: list[list[int]]) -> list[int]:
    """Which way each part of a conversation takes so that the whole is cheapest, then alphabetically least.

    Edits of one part that begin with the same role never begin one another, so
    the first difference decides: ``order`` ranks them.
    """
    ahead = [[INSERT * len(inserted) for inserted in ENDING]]
    for part in reversed(costs):
        ahead.append(
            [min((part[4 * b + a] + ahead[-1][a] for a in range(4) if part[4 * b + a] is not None), default=inf) for b in range(4)]
        )
    last, chosen = NOTHING, []
    for n, part in enumerate(costs):
        rest = ahead[len(costs) - n - 1]
        ways = [4 * last + a for a in range(4) if part[4 * last + a] is not None]
        least = min(part[way] + rest[way & 3] for way in ways)
        chosen.append(min((way for way in ways if part[way] + rest[way & 3] == least), key=order[n].__getitem__))
        last = chosen[-1] & 3
    return chosen


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their place ``at`` in the order of conversation and turn, and their first ``fault``.

    The order is written, so that the places don't change when a lost executor's
    part is done again.
    """
    kept = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))]
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    look = F.when(end == "", "blank").when(end.isin(".", "!", "?"), "").otherwise("truncated")
    rows = turns.select(*kept).withColumns({"digest": F.md5("text"), "look": look})
    rows = rows.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "digest").withColumn("at", F.monotonically_increasing_id())
    rows = stored(rows, "turns")
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    again = F.col("first").isNull() & (F.col("look") != "blank")
    rows = rows.join(first, "at", "left").withColumn("fault", F.when(again, "duplicate").otherwise(F.col("look")))
    return rows.select("at", "conv_id", "turn", "role", "text", "fault")


def _solve(block: pa.Table) -> pa.Table:
    """Repairs of the conversations in a block; of the first and the last one, which may go on beyond it, all ways."""
    rows = sorted(zip(*(block[name].to_pylist() for name in ("at", "conv_id", "fault", "initial")), strict=True))
    parts = [list(part) for _, part in groupby(rows, key=lambda row: row[1])]
    found = []
    for n, part in enumerate(parts):
        turns = [EDITS[fault, initial] for _, _, fault, initial in part]
        if n in (0, len(parts) - 1):
            costs, edits = repair_part(turns)
            ranks = {way: rank for rank, way in enumerate(sorted(filter(None, edits)))}
            order = [ranks.get(way) for way in edits]
        else:
            cost, way = repair_whole(turns)
            costs, edits, order = [cost], [way], None
        found.append((part[0][0], part[0][1], "".join(row[3] or "-" for row in part), costs, order, edits))
    return pa.Table.from_pylist([dict(zip(_PARTS.names, row, strict=True)) for row in found], _PARTS)


_PARTS = pa.schema(
    [("part", pa.int64()), ("conv_id", pa.int64()), ("initials", pa.string()), ("costs", pa.list_(pa.int64())),
     ("ranks", pa.list_(pa.int64())), ("ways", pa.list_(pa.string()))]
)


def _connect(parts: pa.Table) -> pa.Table:
    """Which way each part of one conversation takes, and the turns that have to be inserted at its end."""
    parts = parts.sort_by("part")
    chosen = choose(parts["costs"].to_pylist(), parts["ranks"].to_pylist())
    ending = [""] * (len(chosen) - 1) + [ENDING[chosen[-1] & 3]]
    return pa.table({"part": parts["part"], "way": pa.array(chosen, pa.int64()), "ending": pa.array(ending, pa.string())})


def _spell_out(batches):
    """One row for each edit: the turn it deals with (none for an inserted one) and the role it gives."""
    for batch in batches:
        found = []
        for part in batch.to_pylist():
            at, last, initials = part["part"], part["last"], part["initials"]
            for step, edit in enumerate(part["edits"]):
                place = None if edit == "I" else at
                role = None
                if edit != "D":
                    opens = edit == "K" and last == NOTHING and initials[at - part["part"]] == "s"
                    last = SYSTEM if opens else NEXT[last]
                    role = None if edit == "K" else ROLES[last]
                at += edit != "I"
                found.append((part["conv_id"], part["part"], step, edit, place, role))
        columns = zip(*found, strict=True) if found else [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        names = ["conv_id", "part", "step", "edit", "at", "new_role"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def repair(turns: DataFrame) -> DataFrame:
    """One row per edit of the cheapest repair of each conversation, in the order of (conv_id, part, step).

    ``edit`` is K (keep), R (give another role), D (delete) or I (insert a turn
    without text). ``role`` and ``text`` are those after the edit; ``turn``,
    ``old_role`` and ``fault`` are the turn's own, null for an inserted one.

    Turns count in the order of ``turn``, null first; of those with the same
    number, repeated rows included, by role and then by a digest of the text. A
    null role or text counts as one blank. A turn's first fault counts: blank text,
    role and text of an earlier turn, or an end without a full stop, question or
    exclamation mark. Blank and duplicate turns are deleted. Other columns are not read.
    """
    rows = ordered_turns(turns)
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("")
    block = F.shiftright("at", BLOCK_BITS).alias("block")
    parts = rows.select(block, "at", "conv_id", "fault", initial.alias("initial")).groupBy("block").applyInArrow(
        _solve,
        "part long, conv_id long, initials string, costs array<long>, ranks array<long>, ways array<string>",
    )
    parts = stored(parts, "conversation-parts")
    ends = parts.where("ranks is not null").select("conv_id", "part", "costs", "ranks")
    ways = ends.groupBy("conv_id").applyInArrow(_connect, "part long, way long, ending string")
    edits = parts.join(ways, "part", "left").selectExpr(
        "conv_id", "part", "initials", "coalesce(way, 0) div 4 as last", "ways[int(coalesce(way, 0))] || coalesce(ending, '') as edits"
    )
    edits = edits.mapInArrow(_spell_out, "conv_id long, part long, step long, edit string, at long, new_role string")
    edits = stored(edits, "turn-edits")
    own = rows.select("at", "turn", F.col("role").alias("old_role"), "text", "fault")
    old = edits.where("at is not null").join(own, "at")
    new = edits.where("at is null").selectExpr("*", "null as turn", "null as old_role", "'' as text", "null as fault")
    return old.unionByName(new).select(
        "conv_id", "part", "step", "edit", F.coalesce("new_role", "old_role").alias("role"), "text", "turn", "old_role", "fault"
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id in ``conversations``: its faults, and the cost, edits and digest of its repair.

    ``gaps`` counts the numbers missing between the first and the last turn,
    ``illegal`` the neighbouring turns whose roles can't follow one another. A
    conversation without turns has zeros, no edits, and the digest of an empty text.
    """
    cost = F.expr(
        f"case edit when 'D' then {DELETE} when 'I' then {INSERT} when 'R' then {RENAME} else 0 end"
        f" + if(edit != 'D' and fault = 'truncated', {UNFINISHED}, 0)"
    )
    step = F.struct("part", "step", "edit", F.substring("old_role", 1, 1).alias("initial"), F.concat("role", F.lit(":"), "text").alias("said"))
    counted = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    found = repair(turns).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *counted,
        F.sum(cost).alias("cost"),
        F.array_sort(F.collect_list(step)).alias("steps"),
    )
    found = found.withColumn("initials", F.expr("transform(filter(steps, x -> x.edit != 'I'), x -> x.initial)"))
    pairs = "zip_with(slice(initials, 1, size(initials) - 1), slice(initials, 2, size(initials)), (a, b) -> a || b)"
    found = found.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        F.expr(f"size(filter({pairs}, pair -> pair not in ('su', 'ua', 'au')))").cast("long").alias("illegal"),
        "cost",
        F.expr("array_join(transform(steps, x -> x.edit), '')").alias("audit"),
        F.expr("array_join(transform(filter(steps, x -> x.edit != 'D'), x -> x.said), '\n')").alias("repaired"),
    )
    every = conversations.select(F.col("conv_id").cast("long")).distinct().join(found, "conv_id", "left")
    numbers = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    every = every.fillna(numbers | {"audit": "", "repaired": ""})
    return every.select("conv_id", *numbers, "audit", F.sha2(F.col("repaired").cast("binary"), 256).alias("repaired_sha256"))
