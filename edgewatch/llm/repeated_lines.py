"""Removal of lines that an earlier document has, letter for letter or with one small edit.

Equal lines meet by their hashes, whatever their length. The hashes of frequent
lines go to every task, which finds them where the texts are, so that documents
that lose nothing else need no shuffle. Other lines are near
copies if one edit in ten units or more tells them apart. Units are the words of a
line, or its non-blank characters where it has fewer than ten words. An edit
replaces, inserts or deletes a unit without a digit, so lines that count something
("Chapter 1", "Chapter 2") are never taken for copies.

Near copies meet by their deletion neighbourhoods: all texts that either
becomes by leaving out at most one unit. Since one edit leaves the beginning or the
end of a line intact, only lines that share one of these with another line emit
their neighbourhoods, and only as far as they lie outside the shared part.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.llm.columns import Texts, blocks, mix, powers, repeated
from edgewatch.llm.storage import attach, extended, split_by_key, stored, text_session
from edgewatch.sources.tables import read_table

#: Fewest units that may hold an edit.
LEAST_UNITS = 10
_LENGTHS = (LEAST_UNITS, 12, 14, 17, 20, 24, 29, 35, 42, 50, 60, 72, 86, 103, 124, 150, 200, 300, 1 << 60)
#: Fewest units, most units, and how many units at either end are compared: half of the shortest line.
#: Neighbouring ranges share a length, so that lines whose lengths differ by one always meet in one.
_ENDS = tuple((least, most, least // 2) for least, most in zip(_LENGTHS, _LENGTHS[1:], strict=False))

_LEAST = np.array(_LENGTHS)

#: A line is frequent if more than one in so many lines equals it. So there are never more frequent lines than this.
FREQUENT = 1 << 17

_STEP = np.uint64(0x9FB21C651E98DF25)
_DIGIT = re.compile("[0-9]")
_BLANKS = np.array([0x20, *range(0x09, 0x0E)], np.uint8)


class _Units(NamedTuple):
    """The units of all lines in a row: hashes, which hold a digit, and for each line its first one and their number."""

    key: np.ndarray
    digit: np.ndarray
    first: np.ndarray
    count: np.ndarray


def _units(texts: Texts) -> _Units:
    """The words of lines with at least ten of them, the non-blank characters of all others."""
    data, lines, words = texts.data, texts.lines, texts.words
    digits = np.concatenate([[0], np.cumsum((data >= 0x30) & (data <= 0x39))])
    first = np.searchsorted(words.start, lines.start)
    count = np.searchsorted(words.start, lines.stop) - first
    wordy = count >= LEAST_UNITS
    in_wordy = np.repeat(wordy, count)

    short = np.flatnonzero(~wordy & (count > 0))
    size = (lines.stop - lines.start)[short]
    place = np.repeat(lines.start[short] - np.cumsum(size) + size, size) + np.arange(size.sum())
    byte = data[place]
    begins = (byte & 0xC0) != 0x80  # not a later byte of a character
    character = np.zeros(len(byte), np.uint64)
    for step in range(4):
        more = np.zeros(len(byte), bool)
        more[: len(byte) - step] = begins[: len(byte) - step]
        for later in range(1, step + 1):
            more[: len(byte) - later] &= ~begins[later:]
        at = np.flatnonzero(more)
        character[at] = character[at] * np.uint64(256) + byte[at + step]
    own = np.flatnonzero(begins & ~np.isin(byte, _BLANKS))
    of_line = np.repeat(short, size)[own]
    count = np.where(wordy, count, np.bincount(of_line, minlength=len(count)))

    from_word = np.repeat(wordy, count)
    key, digit = np.empty(len(from_word), np.uint64), np.empty(len(from_word), bool)
    key[from_word], key[~from_word] = words.key[in_wordy], mix(character[own] + _STEP)
    digit[from_word] = digits[words.stop[in_wordy]] > digits[words.start[in_wordy]]
    digit[~from_word] = (byte[own] >= 0x30) & (byte[own] <= 0x39)
    return _Units(key, digit, np.cumsum(count) - count, count)


def units_of(line: str) -> list[str]:
    """The units of one line, given as words with single spaces between them."""
    words = line.split(" ")
    return words if len(words) >= LEAST_UNITS else list("".join(words))


def _end_size(count: np.ndarray) -> np.ndarray:
    """How many units at either end are surely equal when lines of these lengths share that end."""
    return _LEAST[np.maximum(np.searchsorted(_LEAST, count) - 1, 0)] // 2


class _Runs:
    """Hashes of runs of units, from prefix sums over their hashes."""

    def __init__(self, key: np.ndarray):
        self.power, self.inverse = powers(1 << max(18, len(key).bit_length()))
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(key * self.power[: len(key)])])

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.total[stop] - self.total[start]) * self.inverse[start])

    def without(self, start: np.ndarray, gap: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The same for runs that lack the unit at ``gap``."""
        before, after = self.total[gap] - self.total[start], self.total[stop] - self.total[gap + 1]
        return mix((before + after * self.inverse[1]) * self.inverse[start])


def list_lines(documents: DataFrame) -> DataFrame:
    """The lines that hold a word, each once a document, by hashes only.

    Columns: doc_id, line (number among the non-empty lines), key and check (two
    hashes of the content), ends (hashes of its beginning and end).
    """
    long = pa.int64()

    def rows(batches):
        for block in blocks(batches):
            texts = Texts(block.column("text"))
            lines, (key, _, first, count) = texts.lines, _units(texts)
            _, later = repeated(lines.row, lines.key)
            chosen = np.flatnonzero((count > 0) & ~later)
            number = chosen - np.searchsorted(lines.row, lines.row[chosen])
            start, stop = first[chosen], (first + count)[chosen]
            check = _Runs(mix(key)).between(start, stop)
            runs = _Runs(key)
            ends = np.zeros((len(chosen), 2 * len(_ENDS)), np.int64)
            for n, (least, most, size) in enumerate(_ENDS):
                own = np.flatnonzero((count[chosen] >= least) & (count[chosen] <= most))
                head, tail = runs.between(start[own], start[own] + size), runs.between(stop[own] - size, stop[own])
                ends[own, 2 * n] = (head | np.uint64(1)).view(np.int64)
                ends[own, 2 * n + 1] = (tail & ~np.uint64(1)).view(np.int64)
            used = ends != 0
            ends = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(used.sum(1))]).astype(np.int32), pa.array(ends[used]))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").take(pa.array(lines.row[chosen])),
                    pa.array(number, long),
                    pa.array(lines.key[chosen].view(np.int64)),
                    pa.array(check.view(np.int64)),
                    ends,
                ],
                ["doc_id", "line", "key", "check", "ends"],
            )

    schema = "doc_id long, line long, key long, check long, ends array<long>"
    return documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(rows, schema)


def _in_earlier(texts: Texts, doc_id: pa.Array, frequent: pa.Table) -> np.ndarray:
    """Which lines are frequent ones that a document with a smaller id has.

    Columns of ``frequent``, which is in the order of its keys: key, check, first_doc.
    """
    lines, (known, check, first_doc) = texts.lines, (column.to_numpy() for column in frequent.columns)
    found = np.searchsorted(known, lines.key.view(np.int64))
    found[found == len(known)] = 0
    hit = np.flatnonzero(known[found] == lines.key.view(np.int64)) if len(known) else np.zeros(0, np.int64)
    earlier = np.zeros(len(lines.row), bool)
    if len(hit):
        key, _, first, count = _units(texts)
        same = _Runs(mix(key)).between(first[hit], (first + count)[hit]).view(np.int64) == check[found[hit]]
        own = pc.fill_null(doc_id.cast(pa.int64()), np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        earlier[hit] = same & (first_doc[found[hit]] < own[lines.row[hit]])
    return earlier


def neighbourhood(units: _Units, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of what each line becomes by leaving out at most one unit: line, hash, whether it is the line itself.

    The units from ``low`` to ``high`` are left out in turn, but for those with a
    digit. Each shorter text comes twice: alone, to meet a line that lacks the unit,
    and with the place of the gap, to meet a line with another unit there. Sums of
    prefixes give all of them in linear time.
    """
    start, stop, runs = units.first, units.first + units.count, _Runs(units.key)
    line = np.repeat(np.arange(len(start)), high - low)
    gap = np.arange(len(line)) + np.repeat(high - np.cumsum(high - low), high - low)
    line, gap = line[~units.digit[gap]], gap[~units.digit[gap]]
    whole, rest = runs.between(start, stop), runs.without(start[line], gap, stop[line])
    placed = mix(rest + (gap - start[line] + 1).astype(np.uint64) * _STEP)
    flags = np.repeat([True, False, False], [len(start), len(line), len(line)])
    return np.concatenate([np.arange(len(start)), line, line]), np.concatenate([whole, rest, placed]), flags


def within_one_edit(left: list[str], right: list[str]) -> bool:
    """Whether one unit without a digit, replaced, inserted or deleted, turns one list into the other."""
    if abs(len(left) - len(right)) > 1 or min(len(left), len(right)) < LEAST_UNITS:
        return False
    same = 0
    while same < min(len(left), len(right)) and left[same] == right[same]:
        same += 1
    changed = left[same : same + 1] + right[same : same + 1]
    if len(left) != len(right):
        left, right = sorted((left, right), key=len)
        changed = right[same : same + 1]
        return left[same:] == right[same + 1 :] and not _DIGIT.search(changed[0])
    return left[same + 1 :] == right[same + 1 :] and not any(map(_DIGIT.search, changed))


def near_lines(lines: DataFrame) -> DataFrame:
    """Places (doc_id, line) of the lines that come after another one within one edit.

    Columns of ``lines``: doc_id, line, words, and whether another line shares
    its beginning (head) or its end (tail).

    All members of a group with the same gap are one edit apart, so each is
    held against the earliest of them. In a group without gaps the line that is
    whole is one edit from every other.
    """

    def emit(batches):
        for block in blocks(batches, "words"):
            units = _units(Texts(block.column("words")))
            start, stop = units.first, units.first + units.count
            head, tail = (block.column(c).to_numpy(zero_copy_only=False) for c in ("head", "tail"))
            same = _end_size(units.count)
            low, high = np.where(tail, start, start + same), np.where(head, stop, stop - same)
            line, variant, whole = neighbourhood(units, low, high)
            yield pa.RecordBatch.from_arrays(
                [pa.array(variant.view(np.int64)), *(block.column(c).take(pa.array(line)) for c in ("doc_id", "line")), pa.array(whole)],
                ["variant", "doc_id", "line", "whole"],
            )

    place = F.struct("doc_id", "line")
    variants = lines.mapInArrow(emit, "variant long, doc_id long, line long, whole boolean")
    groups = (
        variants.groupBy("variant")
        .agg(F.min(place).alias("first"), F.min(F.when(F.col("whole"), place)).alias("entire"), F.count("*").alias("n"))
        .where("n > 1")
    )
    earlier = F.when(F.col("whole") | F.col("entire").isNull(), F.col("first")).otherwise(F.col("entire"))
    groups = stored(groups, "near-groups")  # written first, so that Spark can split the join where a group is large
    some, _ = split_by_key(variants, groups, "variant")
    pairs = some.join(groups, "variant").select("doc_id", "line", earlier.alias("earlier"))
    pairs = pairs.where(F.col("earlier") < place).distinct()
    other = lines.select(place.alias("earlier"), F.col("words").alias("other"))

    def verify(batches):
        for batch in batches:
            both = zip(batch.column("words").to_pylist(), batch.column("other").to_pylist(), strict=True)
            yield batch.filter(pa.array([within_one_edit(units_of(a), units_of(b)) for a, b in both], pa.bool_()))

    checked = pairs.join(lines, ["doc_id", "line"]).join(other, "earlier").select("doc_id", "line", "words", "other")
    return checked.mapInArrow(verify, checked.schema).select("doc_id", "line").distinct()


def drop_lines(documents: DataFrame) -> DataFrame:
    """The documents with repeated lines removed from ``text``, with n_lines, n_repeated and n_near added.

    Of equal lines the one in the document with the smallest id stays, and
    within a document the first; of lines one edit apart the earliest. Lines
    without a word stay. A null text stays null. Documents without an id only lose repeats of their own lines. Rows
    that repeat an id are taken as copies of one document. Columns that have
    the names of the three counts are replaced.
    """
    documents = documents.drop("n_lines", "n_repeated", "n_near")
    lines = stored(list_lines(documents), "lines")
    span = (F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    # Only lines of several documents are joined; written first, so that Spark can split the join where a line has many copies.
    common = lines.groupBy("key", "check").agg(*span, F.count("*").alias("n")).where("first_doc < last_doc").drop("last_doc")
    common = stored(common, "common-lines")
    often = F.col("n") * FREQUENT > lines.count()
    frequent, common = common.where(often).drop("n"), common.where(~often).drop("n")
    known = frequent.toArrow().sort_by("key").combine_chunks()
    lines = lines.join(F.broadcast(frequent), ["key", "check"], "left").where("first_doc is null or doc_id = first_doc").drop("first_doc")

    firsts = attach(lines, common, "key", "check").where("first_doc is null or doc_id = first_doc")
    ends = firsts.select("doc_id", "line", F.explode("ends").alias("end"))
    shared = stored(ends.groupBy("end").agg(F.count("*").alias("n")).where("n > 1").select("end"), "shared-ends")
    # The last bit of an end tells a beginning (1) from an end (0).
    is_head = F.col("end").bitwiseAND(F.lit(1)) == 1
    suspects = split_by_key(ends, shared, "end")[0].join(shared, "end", "left_semi").groupBy("doc_id", "line")
    suspects = stored(suspects.agg(F.bool_or(is_head).alias("head"), F.bool_or(~is_head).alias("tail")), "line-suspects")

    def read(batches):
        for block in blocks(batches):
            texts = Texts(block.column("text"))
            lines = texts.lines
            number = np.arange(len(lines.row)) - np.searchsorted(lines.row, lines.row)
            raw = texts.data.tobytes()
            words = [b" ".join(raw[start:stop].split()) for start, stop in zip(lines.start.tolist(), lines.stop.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(lines.row)), pa.array(number), pa.array(words, pa.binary()).cast(pa.string())],
                ["doc_id", "line", "words"],
            )

    some, _ = split_by_key(documents.select("doc_id", "text"), suspects, "doc_id")
    candidates, _ = split_by_key(some.mapInArrow(read, "doc_id long, line long, words string"), suspects, "doc_id", "line")
    candidates = candidates.join(suspects, ["doc_id", "line"])
    near = near_lines(stored(candidates, "line-candidates"))
    again = split_by_key(lines, common, "key", "check")[0].join(common, ["key", "check"]).where("doc_id > first_doc").select("doc_id", "line", F.lit(False).alias("near"))
    gone = (
        again.unionByName(near.withColumn("near", F.lit(True)))
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(~F.col("near"), F.col("line"))).alias("_repeated"),
            F.collect_set(F.when(F.col("near"), F.col("line"))).alias("_near"),
        )
    )
    schema = extended(documents.schema, "n_lines long, n_repeated long, n_near long")

    def cut(batches):
        for block in blocks(batches):
            kept, counts = [], []
            own = Texts(block.column("text"))
            _, later = repeated(own.lines.row, own.lines.key)
            later &= np.searchsorted(own.words.start, own.lines.start) < np.searchsorted(own.words.start, own.lines.stop)
            later |= _in_earlier(own, block.column("doc_id"), known)
            edges = np.searchsorted(own.lines.row, np.arange(block.num_rows + 1))
            columns = (block.column(n).to_pylist() for n in ("text", "_repeated", "_near"))
            for row, (text, repeats, nears) in enumerate(zip(*columns, strict=True)):
                again = set(np.flatnonzero(later[edges[row] : edges[row + 1]]).tolist()) | set(repeats or ())
                nears = set(nears or ()) - again
                counts.append((int(edges[row + 1] - edges[row]), len(again), len(nears)))
                if again or nears:
                    parts, number = [], -1
                    for line in text.split("\n"):
                        number += bool(line)
                        if not line or not (number in again or number in nears):
                            parts.append(line)
                    text = "\n".join(parts)
                kept.append(text)
            names = [n for n in block.schema.names if n not in ("_repeated", "_near")]
            block = block.select(names)
            at = names.index("text")
            block = block.set_column(at, block.schema.field(at), pa.array(kept, block.schema.field(at).type))
            added = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
            yield pa.RecordBatch.from_arrays([*block.columns, *added], [*names, "n_lines", "n_repeated", "n_near"])

    return attach(documents, stored(gone, "dropped-lines"), "doc_id").select(*documents.columns, "_repeated", "_near").mapInArrow(cut, schema)


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated lines from every document: doc_id, the counts of lines, and the text that is left."""
    documents = read_table(text_session(spark), data_dir, "documents")
    return drop_lines(documents.select(F.col("doc_id").cast("long"), "text"))
