"""Repeated passages and lines against brute force."""

from __future__ import annotations

import random

import pytest
from edgewatch.llm import passages, repeated_lines
from edgewatch.llm.passages import drop_passages
from edgewatch.llm.repeated_lines import drop_lines
from textrows import ODD_TEXTS, documents, prose


def without_passages(texts: list[str | None], size: int) -> list[tuple[int, list[str]]]:
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for n, own in enumerate(words):
        for k in range(len(own) - size + 1):
            first.setdefault(tuple(own[k : k + size]), n)
    found = []
    for n, own in enumerate(words):
        gone = {k + j for k in range(len(own) - size + 1) if first[tuple(own[k : k + size])] < n for j in range(size)}
        found.append((len(own), " ".join(w.decode() for k, w in enumerate(own) if k not in gone)))
    return found


@pytest.mark.parametrize("size", [3, 13])
def test_passages_equal_brute_force(spark, size):
    draw = random.Random(size)
    shared = [prose(900 + n, 30) for n in range(4)]
    texts = [prose(n, 60, 30) + "\n" + draw.choice(shared) + "\t" + prose(50 + n, 9) for n in range(60)]
    texts += [*ODD_TEXTS, texts[3], "the the the " * 200, "the the " * 100, shared[0].replace(" ", "  ")]
    expected = without_passages(texts, size)
    rows = drop_passages(documents(spark, texts), size).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.text) == expected[row.doc_id], row.doc_id


def test_no_task_gathers_the_copies_of_a_frequent_passage(spark, monkeypatch):
    monkeypatch.setattr(passages, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(passages, "LARGE_BYTES", 4000)
    gather, limit = passages._repeats, 4000

    def bounded(texts, *rest):
        assert len(texts.data) <= limit
        return gather(texts, *rest)

    monkeypatch.setattr(passages, "_repeats", bounded)
    common = prose(5, 40)
    texts = [prose(100 + n, 20) + " " + (common if n % 3 else prose(300 + n, 40)) + f" end{n}" for n in range(200)]
    rows = drop_passages(documents(spark, texts)).collect()
    expected = without_passages(texts, 13)
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.text) == expected[row.doc_id], row.doc_id


def test_passages_of_an_empty_table_and_rows_without_id(spark):
    frame = documents(spark, [prose(1, 40)])
    assert drop_passages(frame.limit(0)).count() == 0
    lost = frame.selectExpr("cast(null as long) doc_id", "text", "1 as word", "2 as runs")
    assert drop_passages(lost).first().n_removed == 0


def words_of(line: str) -> list[str]:
    return [w.decode() for w in line.encode().split()]


def one_edit_apart(one: str, other: str) -> bool:
    """Whether ten words or more, or characters in shorter lines, agree but for one, which has no digit."""
    left, right = words_of(one), words_of(other)
    if (len(left) < 10) != (len(right) < 10):
        return False
    if len(left) < 10:
        left, right = "".join(left), "".join(right)
    if min(len(left), len(right)) < 10:
        return False
    plain = [[k for k, unit in enumerate(units) if not any(c in "0123456789" for c in unit)] for units in (left, right)]
    shorter = [{k: units[:k] + units[k + 1 :] for k in own} for units, own in zip((left, right), plain, strict=True)]
    replaced = len(left) == len(right) and any(shorter[0][k] == shorter[1].get(k) for k in plain[0])
    return left == right or replaced or left in shorter[1].values() or right in shorter[0].values()


def without_lines(texts: list[str | None]) -> list[str | None]:
    """Each line against all earlier different lines, in order of document and place."""
    lines = [(n, k, line) for n, t in enumerate(texts) for k, line in enumerate((t or "").split("\n"))]
    first: dict[str, int] = {}
    kept: dict[int, list[str]] = {n: [] for n in range(len(texts))}
    gone = set()
    for n, _, line in lines:
        words = words_of(line)
        if not words:
            kept[n].append(line)
        elif line in first:
            continue
        else:
            near = any(one_edit_apart(line, other) for other in first)
            first[line] = n
            if near:
                gone.add(line)
            else:
                kept[n].append(line)
    return [None if t is None else "\n".join(kept[n]) for n, t in enumerate(texts)]


def test_lines_equal_brute_force(spark):
    draw = random.Random(2)
    pool = [prose(n, draw.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 19, 20, 21, 22, 40]), 200).replace("\n", " ") for n in range(60)]
    texts = []
    for _ in range(50):
        lines = []
        for _ in range(5):
            words = draw.choice(pool).split(" ")
            at = draw.randrange(len(words))
            edit = draw.randrange(7)
            if edit == 0:
                words[at] = draw.choice(["new", "newer", "2nd", words[at][1:] + "x"])
            elif edit == 1:
                words.insert(at, draw.choice(["more", "x", "7"]))
            elif edit == 2:
                del words[at]
            elif edit == 3:
                words[at] += draw.choice("sé1")
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    texts += ODD_TEXTS
    rows = {r.doc_id: r for r in drop_lines(documents(spark, texts)).collect()}
    expected = without_lines(texts)
    assert len(rows) == len(texts)
    for n, text in enumerate(expected):
        assert rows[n].text == text, n
    assert sum(r.n_near for r in rows.values()) > 20


def test_lines_keep_other_columns(spark):
    line = "one two three four five six"
    frame = documents(spark, [line, f"{line}\n\nshort line\n{line}"]).selectExpr("*", "'x' as n_lines", "7 as line")
    rows = {r.doc_id: r for r in drop_lines(frame).collect()}
    assert (rows[1].text, rows[1].n_lines, rows[1].n_repeated, rows[1].line) == ("\nshort line", 3, 2, 7)
    assert drop_lines(frame.limit(0)).count() == 0


def test_short_lines_and_lines_without_spaces(spark):
    notice, chinese = "All rights reserved.", "版权所有，未经许可不得转载。"
    texts = [f"{notice}\n{chinese}\nHome", f"{notice}\nfirst\n{chinese}", "All rights waived.\nHome\nlast\n \n "]
    texts.append("All right reserved.\n版权所有，未经许可不可转载。")
    rows = drop_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "first", "All rights waived.\nlast\n \n ", ""]
    assert [(r.n_repeated, r.n_near) for r in rows] == [(0, 0), (2, 0), (1, 0), (0, 2)]


def test_lines_that_tell_something_else_stay(spark):
    texts = [
        "Chapter 1\nGood morning\nSee page 12 for details", "Chapter 2\nGood evening\nSee page 13 for details",
        "Good news\nCall 0123456789\nThe total of all the items on this bill comes to 40 euros",
        "Bad news\nCall 0123456780\nThe total of all the items on this bill comes to 41 euros",
    ]
    rows = drop_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == texts


def test_a_column_may_have_any_name(spark):
    frame = documents(spark, ["one line", "one line\nmore"]).selectExpr("doc_id", "text", "1 as slot", "2 as _slot", "3 as key")
    assert [r.text for r in drop_lines(frame).orderBy("doc_id").collect()] == ["one line", "more"]


def test_documents_that_lose_only_frequent_lines_are_not_joined(spark, monkeypatch):
    joined, attach = [], repeated_lines.attach

    def watched(rows, found, *key):
        if key == ("doc_id",):
            joined.extend(r.doc_id for r in found.collect())
        return attach(rows, found, *key)

    monkeypatch.setattr(repeated_lines, "attach", watched)
    monkeypatch.setattr(repeated_lines, "FREQUENT", 10)
    texts = [f"Home\n{prose(n, 9)}\nHome\n \n" for n in range(40)]
    texts[7] += texts[30] + "Contact"
    texts[9] += "Contact"
    rows = drop_lines(documents(spark, texts)).collect()
    expected = without_lines(texts)
    assert len(rows) == len(texts)
    for row in rows:
        assert row.text == expected[row.doc_id], row.doc_id
    assert sorted(joined) == [9, 30]
    lost = documents(spark, texts).selectExpr("if(doc_id = 20, null, doc_id) doc_id", "text")
    assert {r.doc_id: r.n_repeated for r in drop_lines(lost).collect()}[None] == 1
