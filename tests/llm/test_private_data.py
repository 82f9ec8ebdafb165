"""Personal data against plain regular expressions. All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from edgewatch.llm.private_data import BASE_KINDS, find, find_private_data, mask, mask_private_data
from textrows import ODD_TEXTS, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for n, d in enumerate(reversed(digits)):
        d = int(d) * (1 + n % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def by_pattern(kind: str, text: str) -> list[tuple[int, int]]:
    found = []
    for match in re.finditer(PATTERNS[kind], text):
        digits = re.sub("[^0-9]", "", match[0])
        if kind == "ip" and any(int(part) > 255 for part in match[0].split(".")):
            continue
        if kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)):
            continue
        if kind == "phone" and not 8 <= len(digits) <= 15:
            continue
        found.append(match.span())
    return found


def test_spans_equal_the_patterns_on_random_texts():
    draw = random.Random(5)
    parts = ["@", ".", "+", "-", " ", "a", "b.c", "9", "12", "255", "256", "4111111111111111", "x@y.zz", "(", ")", "é", "%",
             "+1 (717) 555-0202", "10.0.0.1", "\n", "378282246310005", "5500 0000 0000 0004", "token = "]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(1, 14)))
        found = find(text)
        for kind in BASE_KINDS:
            assert found[kind] == by_pattern(kind, text), (kind, text)


@pytest.mark.parametrize("text", ["9" * 200_000, "1.2.3." * 50_000, "a." * 100_000 + "@", "+1" * 100_000])
def test_long_runs_take_linear_time(text):
    assert set(find(text)) >= set(BASE_KINDS)


def test_cues_and_login_addresses_are_found():
    text = 'see ftp://joe:pw@host.example and TOKEN = "04dbebab91ab85687d33" or token of thanks'
    found = find(text)
    assert [text[a:b] for a, b in found["login_url"]] == ["ftp://joe:pw@host.example"]
    assert [text[a:b] for a, b in found["account"]] == ["04dbebab91ab85687d33"]


def test_mask_replaces_the_union_of_spans():
    assert mask("mail joe@site.example now") == "mail <email> now"
    assert mask("ftp://joe:pw@host.example!") == "<login_url>!"
    assert mask(None) is None and mask("") == ""


def test_tables_with_odd_rows(spark):
    frame = documents(spark, [*ODD_TEXTS, "call +49 30 1234567"])
    rows = {r.doc_id: r for r in find_private_data(frame).collect()}
    assert len(rows) == len(ODD_TEXTS) + 1
    assert rows[0].spans == "" and rows[len(ODD_TEXTS)].n_phone == 1
    masked = mask_private_data(frame)
    assert masked.schema == frame.schema
    assert masked.where("text = 'call <phone>'").count() == 1
    assert find_private_data(frame.limit(0)).count() == 0
