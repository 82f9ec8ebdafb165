"""Repair of conversations, against a plain search over all edits. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

from edgewatch.llm.turn_repair import EDITS, ENDING, FAULTS, choose, repair, repair_part, repair_report, repair_whole

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of (fault, initial) rows, cheapest first and then by the alphabet."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, row, last = heapq.heappop(queue)
        if (row, last) in done:
            continue
        done.add((row, last))
        if row == len(rows) and last in ("", "a"):
            return cost, edits
        following = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", row, following))
        if row < len(rows):
            fault, initial = rows[row]
            heapq.heappush(queue, (cost + 2, edits + "D", row + 1, last))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                heapq.heappush(queue, (cost + more + 1, edits + "R", row + 1, following))
                if initial == following or (initial, last) == ("s", ""):
                    heapq.heappush(queue, (cost + more, edits + "K", row + 1, initial))


def test_cheapest_edits_whole_and_in_parts():
    draw = random.Random(11)
    for _ in range(600):
        rows = [(draw.choice(FAULTS) if draw.random() < 0.4 else "", draw.choice(["s", "u", "u", "a", "a", ""])) for _ in range(draw.randint(1, 9))]
        turns = [EDITS[row] for row in rows]
        assert repair_whole(turns) == cheapest(rows), rows
        cuts = sorted({0, len(rows), *(draw.randint(0, len(rows)) for _ in range(3))})
        parts = [repair_part(turns[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        ranks = [[sorted(filter(None, ways)).index(way) if way else None for way in ways] for _, ways in parts]
        taken = choose([costs for costs, _ in parts], ranks)
        edits = "".join(ways[way] for (_, ways), way in zip(parts, taken, strict=True)) + ENDING[taken[-1] & 3]
        assert edits == cheapest(rows)[1], rows


def test_report_of_small_conversations(spark):
    turns = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hello!", ""), (1, 2, "assistant", "Hi.", ""),
        (2, 0, "user", "One.", ""), (2, 0, "user", "One.", ""), (2, 3, "user", "Two.", ""), (2, 4, "assistant", "cut of", ""),
        (3, 5, None, "Who am I?", ""), (3, None, "assistant", None, ""),
    ]
    table = spark.createDataFrame(turns, SCHEMA)
    every = spark.createDataFrame([(n,) for n in (1, 2, 3, 4)], "conv_id long")
    rows = {row.conv_id: row for row in repair_report(table, every).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows[1][1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello!\nassistant:Hi."))
    assert rows[2][1:] == (2, 0, 1, 1, 2, 5, "KDRD", digest("user:One.\nassistant:Two."))
    assert rows[3][1:] == (0, 1, 0, 0, 1, 4, "DD", digest(""))
    assert rows[4][1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert repair_report(table.limit(0), every).agg({"cost": "sum"}).first()[0] == 0
    assert repair_report(table, every.limit(0)).count() == 0


def test_a_long_conversation_spans_blocks(spark):
    draw = random.Random(2)
    turns = [(7, n, "user" if n % 2 == 0 or draw.random() < 0.1 else "assistant", f"Turn {n}" + draw.choice("....,"), None) for n in range(700)]
    turns += [(n, 0, "user", "Alone.", None) for n in (1, 2, 8, 9)]
    steps = repair(spark.createDataFrame(turns, SCHEMA)).where("conv_id = 7").orderBy("part", "step").collect()
    rows = [("" if text.endswith(".") else "truncated", role[0]) for _, _, role, text, _ in turns[:700]]
    assert "".join(step.edit for step in steps) == cheapest(rows)[1]
    assert len({step.part for step in steps}) > 4
    kept = [step for step in steps if step.edit != "D"]
    assert [step.role for step in kept] == ["user", "assistant"] * (len(kept) // 2)
    assert [step.text for step in steps if step.edit != "I"] == [row[3] for row in turns[:700]]
