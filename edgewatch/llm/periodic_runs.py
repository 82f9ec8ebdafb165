"""Stretches of a text that repeat the same words over and over.

A run is a maximal stretch of words with a smallest period. Each run has a Lyndon
root: the longest Lyndon word at one of its places, in the order of the words or
in the reverse order. Every such word of a text is a candidate, extended in both
directions by common extensions, which suffix trees of the text and of its
reversal give.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewatch.llm.columns import Texts, blocks, covered, repeated, windows
from edgewatch.llm.suffix_trees import Extensions

#: A run has at least this many words and this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: So many neighbouring words of a run come again in the same run, whatever its period.
_AGAIN = 5


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller value, or the length of ``rank``."""
    values = rank.tolist()
    found, open_ = [len(values)] * len(values), []
    for place, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = place
        open_.append(place)
    return np.array(found)


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """All runs of a sequence of non-negative numbers as rows (start, length, period), in that order."""
    size, end = len(symbols), int(symbols.max(initial=0)) + 1
    ahead = Extensions([*symbols.tolist(), end])
    start, root = [], []
    for rank in (ahead.rank, size - ahead.rank):
        following = _next_smaller(rank)
        at = np.flatnonzero(following < size)  # a longest Lyndon word ends where a smaller suffix begins
        start.append(at)
        root.append(following[at] - at)
    start, root = np.concatenate(start), np.concatenate(root)
    if not len(start):
        return np.zeros((0, 3), np.int64)
    behind = Extensions([*symbols[::-1].tolist(), end])
    right = ahead.common(start, start + root)
    left = np.zeros(len(start), np.int64)
    inner = np.flatnonzero(start)
    left[inner] = behind.common(size - start[inner], size - start[inner] - root[inner])
    length = left + root + right
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * root)
    return np.unique(np.stack([start - left, length, root], 1)[long], axis=0)


def _text_runs(key: np.ndarray, live: np.ndarray) -> np.ndarray:
    """The runs of one text, given as word hashes; no run holds a word that isn't ``live``.

    The other words are left out of the trees: each stretch of them becomes one
    symbol that occurs nowhere else.
    """
    gap = ~live
    gap[1:] &= live[:-1]
    place = np.flatnonzero(live | gap)
    _, symbols = np.unique(key[place], return_inverse=True)
    marks = gap[place]
    symbols[marks] = len(place) + np.arange(marks.sum())
    runs = find_runs(symbols)
    runs[:, 0] = place[runs[:, 0]]
    return runs


def collapse_runs(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``runs`` and ``text`` without the repeats.

    ``runs`` is an array of (start, length, period) in words, by start and then
    period. Of each run the first period stays; all words after it go, also where
    another run has them in its first period. The kept words are joined by single
    spaces. A null text has no words; repeated rows stay apart; other columns are
    not read.
    """

    def rows(batches):
        for block in blocks(batches):
            texts = Texts(block.column("text"))
            row, _, _, key = texts.words
            first, gram = windows(row, key, _AGAIN)
            again, _ = repeated(row[first], gram)
            live = covered(len(key), first[again], _AGAIN)
            heads = np.searchsorted(row, np.arange(len(texts) + 1))
            busy = set(np.unique(row[live]).tolist())
            found, kept = [], []
            for n, text in enumerate(block.column("text").to_pylist()):
                words = (text or "").encode().split()  # splits at the same six characters
                runs = np.zeros((0, 3), np.int64)
                if n in busy:
                    own = slice(heads[n], heads[n + 1])
                    runs = _text_runs(key[own], live[own])
                    start, length, period = runs.T
                    change = np.bincount(start + period, minlength=len(words) + 1)
                    change = change - np.bincount(start + length, minlength=len(words) + 1)
                    words = compress(words, np.cumsum(change)[:-1] == 0)
                found.append(runs)
                kept.append(b" ".join(words).decode())
            every = np.concatenate(found)
            fields = pa.StructArray.from_arrays([pa.array(x) for x in every.T], ["start", "length", "period"])
            edges = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.ListArray.from_arrays(edges, fields), pa.array(kept, pa.string())],
                ["doc_id", "runs", "text"],
            )

    runs = "array<struct<start: long, length: long, period: long>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, f"doc_id long, runs {runs}, text string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the smaller
    period. Its ``exponent_milli`` is the number of periods in thousandths.
    """
    longest = F.expr(
        "aggregate(runs, runs[0], (best, run) -> if(run.length > best.length, run, best))"
    )
    listed = F.expr("array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n'), '')")
    return (
        collapse_runs(documents)
        .withColumn("longest", F.when(F.size("runs") > 0, longest))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            *(F.col(f"longest.{name}").alias(name) for name in ("start", "length", "period")),
            F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
            F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
