"""Personal data in texts, found by anchors and expanded by small parsers.

One pass of an Aho-Corasick automaton finds at-signs, plus signs, digits,
address schemes and identifier cues. From each anchor a parser reads left and
right to the boundaries of an email address, an IP address, a payment card, a
phone number, a web address with a user part, or the value that follows a cue.
"""

from __future__ import annotations

import functools
import hashlib
import string

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.llm.columns import blocks
from edgewatch.llm.storage import text_session
from edgewatch.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login_url", "account")

DIGITS = frozenset("0123456789")
LABEL = frozenset(string.ascii_letters + string.digits + "-")
LOCAL = LABEL | frozenset("._%+")
PHONE = DIGITS | frozenset(" ().-")
VALUE = frozenset(string.ascii_letters + string.digits + "_-+/=.")
ADDRESS = LOCAL | frozenset(":~!$&'()*;=")

#: Words that name the identifier or credential after them.
CUES = ("token", "password", "passwd", "secret", "api_key", "apikey", "iban", "account")
#: Shortest value after a cue that counts as one.
MIN_VALUE = 8


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    anchors = {"@": "email", "+": "phone", "://": "login_url"} | dict.fromkeys(DIGITS, "digit")
    for cue in CUES:
        anchors |= dict.fromkeys((cue, cue.upper(), cue.capitalize()), "account")
    automaton = ahocorasick.Automaton()
    for anchor, kind in anchors.items():
        automaton.add_word(anchor, kind)
    automaton.make_automaton()
    return automaton


def _run(text: str, at: int, allowed: frozenset) -> int:
    """The end of the run of ``allowed`` characters that starts at ``at``."""
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _email(text: str, at: int, free: int) -> tuple[int, int] | None:
    """The address around the at-sign at ``at``; nothing before ``free`` belongs to it."""
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    stop = _run(text, at + 1, LABEL)
    if start == at or stop == at + 1:
        return None
    labels = 1
    while stop < len(text) and text[stop] == "." and (end := _run(text, stop + 1, LABEL)) > stop + 1:
        stop, labels = end, labels + 1
    return (start, stop) if labels > 1 else None


def _ip(text: str, start: int) -> tuple[int, bool] | None:
    """The end of four dotted numbers from ``start``, and whether each is at most 255."""
    valid, at = True, start
    for part in range(4):
        if part:
            if at >= len(text) or text[at] != ".":
                return None
            at += 1
        end = _run(text, at, DIGITS)
        if end == at:
            return None
        number = text[at:end].lstrip("0")
        valid &= len(number) <= 3 and int(number or "0") <= 255
        at = end
    return at, valid


def _card(text: str, start: int) -> tuple[int, bool]:
    """The end of digits with single spaces or hyphens between them, and whether they are a card number."""
    digits, at = [], start
    while at < len(text):
        if text[at] in DIGITS:
            digits.append(text[at])
            at += 1
        elif text[at] in " -" and at + 1 < len(text) and text[at + 1] in DIGITS:
            at += 1
        else:
            break
    return at, 16 <= len(digits) <= 19 and _luhn(digits)


def _luhn(digits: list[str]) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _phone(text: str, at: int) -> tuple[int, int] | None:
    """The number after the plus sign at ``at``, up to its last digit."""
    if at + 1 >= len(text) or text[at + 1] not in DIGITS:
        return None
    stop = _run(text, at + 2, PHONE)
    while stop > at + 3 and text[stop - 1] not in DIGITS:
        stop -= 1
    if stop <= at + 3:
        return None
    return (at, stop) if 8 <= sum(c in DIGITS for c in text[at:stop]) <= 15 else None


def _login_url(text: str, at: int) -> tuple[int, int] | None:
    """A web address with a user part before its host, around the ``://`` at ``at``."""
    start, user = at, _run(text, at + 3, ADDRESS)
    while start > 0 and text[start - 1] in LABEL and at - start < 16:
        start -= 1
    if start == at or user == at + 3 or user >= len(text) or text[user] != "@":
        return None
    stop = _run(text, user + 1, LABEL | {"."})
    return (start, stop) if stop > user + 1 else None


def _account(text: str, at: int) -> tuple[int, int] | None:
    """The value after the cue that ends before ``at``: an equals sign or colon, then perhaps a quote."""
    at = _run(text, at, frozenset(" "))
    if at >= len(text) or text[at] not in "=:":
        return None
    at = _run(text, at + 1, frozenset(" "))
    if at < len(text) and text[at] in "\"'":
        at += 1
    stop = _run(text, at, VALUE)
    long_enough = stop - at >= MIN_VALUE and any(c in DIGITS for c in text[at:stop])
    return (at, stop) if long_enough else None


def find(text: str | None) -> dict[str, list[tuple[int, int]]]:
    """The spans of each kind in code points, end exclusive, in the order of their starts.

    Within a kind spans don't overlap. Null and empty texts have none.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    if not text:
        return found
    free = dict.fromkeys(KINDS, 0)  # where the last match of a kind ended, kept or not
    for last, kind in _automaton().iter(text):
        if kind == "digit":
            if last >= free["card"]:
                end, valid = _card(text, last)
                free["card"] = end
                if valid:
                    found["card"].append((last, end))
            if last >= free["ip"]:
                match = _ip(text, last)
                free["ip"] = match[0] if match else _run(text, last, DIGITS)
                if match and match[1]:
                    found["ip"].append((last, match[0]))
            continue
        if kind == "email":
            span = _email(text, last, free[kind])
        elif kind == "phone":
            span = _phone(text, last)
        elif kind == "login_url":
            span = _login_url(text, last - 2)
        else:
            span = _account(text, last + 1)
        if span and span[0] >= free[kind]:
            free[kind] = span[1]
            found[kind].append(span)
    return found


def listed(found: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of the given kinds, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in found[kind])


def mask(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; of spans that overlap, the union."""
    if text is None:
        return None
    spans = sorted((start, end, kind) for kind, own in find(text).items() for start, end in own)
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if spans else text


def find_private_data(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, a count for each base kind, a digest of the base spans, all spans.

    A null text counts as empty. Repeated rows are searched one by one. Other
    columns are not read.
    """

    def rows(batches):
        for block in blocks(batches):
            found = [find(text) for text in block.column("text").to_pylist()]
            digests = [hashlib.sha256(listed(x, BASE_KINDS).encode()).hexdigest() for x in found]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    *(pa.array([len(x[kind]) for x in found], pa.int64()) for kind in BASE_KINDS),
                    pa.array(digests, pa.string()),
                    pa.array([listed(x, KINDS) for x in found], pa.string()),
                ],
                ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"],
            )

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, f"doc_id long, {counts}, base_sha256 string, spans string"
    )


def mask_private_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; all other columns stay as they are."""

    def rows(batches):
        for block in blocks(batches):
            at = block.schema.get_field_index("text")
            texts = pa.array(map(mask, block.column("text").to_pylist()), block.schema.field(at).type)
            yield block.set_column(at, block.schema.field(at), texts)

    return documents.mapInArrow(rows, documents.schema)


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the personal data in every text of the ``documents`` table."""
    return find_private_data(read_table(text_session(spark), data_dir, "documents"))
