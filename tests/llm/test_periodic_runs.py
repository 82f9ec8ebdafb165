"""Runs of repeated words, against a plain search over all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from edgewatch.llm.periodic_runs import collapse_runs, find_runs, run_report
from edgewatch.llm.suffix_trees import Extensions
from textrows import ODD_TEXTS, documents, prose


def all_runs(items: list) -> list[tuple[int, int, int]]:
    """Every run, found by comparing the items at each distance."""
    found = []
    for period in range(1, len(items) // 4 + 1):
        start = 0
        while start + period < len(items):
            stop = start
            while stop + period < len(items) and items[stop] == items[stop + period]:
                stop += 1
            length = stop - start + period
            part = items[start : start + length]
            smallest = not any(part[:-p] == part[p:] for p in range(1, period))
            if stop > start and length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found)


def test_runs_are_those_of_a_plain_search():
    draw = random.Random(5)
    for _ in range(1500):
        items = [draw.randrange(3) for _ in range(draw.randint(0, 30))]
        root = [draw.randrange(3) for _ in range(draw.randint(1, 7))]
        items += (root * 9)[: draw.randint(1, 50)] + [draw.randrange(3) for _ in range(draw.randint(0, 9))]
        assert [tuple(run) for run in find_runs(np.array(items)).tolist()] == all_runs(items), items


def test_common_extension():
    items = [0, 1, 0, 1, 1, 0, 1, 0, 9]
    a, b = np.array([(a, b) for a in range(9) for b in range(9) if a != b]).T
    for x, y, length in zip(a, b, Extensions(items).common(a, b), strict=True):
        assert items[x : x + length] == items[y : y + length] and items[x + length] != items[y + length]


def test_texts_lose_the_repeats_of_each_run(spark):
    texts = [
        *ODD_TEXTS, "buy now " * 3, "buy now " * 4, "a\n" * 6 + "b", prose(3, 500) + " la di da" * 7 + " end",
        " ".join(["x y"] * 5 + ["x x"] * 5), prose(4, 300, pool=2), "one two three " * 20_000,
    ]
    found = {row.doc_id: row for row in collapse_runs(documents(spark, texts)).collect()}
    for n, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = [tuple(run) for run in found[n].runs]
        gone = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert found[n].text == " ".join(word for place, word in enumerate(words) if place not in gone)
        assert runs == ([(0, 60_000, 3)] if len(words) == 60_000 else all_runs(words))


def test_report_names_the_longest_run(spark):
    texts = ["a a a a a a b b b b b b c", "plain words", None]
    rows = run_report(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0][1:6] == (2, 0, 6, 1, 6000)
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert rows[1][1:6] == rows[2][1:6] == (0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_report(documents(spark, texts).limit(0)).count() == 0
