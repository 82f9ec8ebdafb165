"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to three bytes with the counts
of what followed them. A byte that a context never saw costs an escape and is
looked up in the next shorter context. The counts are frozen, so the code
length of a byte depends on the bytes before it alone, and a text's language is
the one whose tree codes it in the fewest bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.llm.columns import Texts, blocks
from edgewatch.llm.storage import fold, sampled, text_session
from edgewatch.sources.tables import read_table

DEPTH = 3
#: Most training documents of each language.
DOCUMENTS_PER_LANGUAGE = 2_000
#: A context is kept if the training texts hold it so often.
MIN_CONTEXT = 40
UNKNOWN = "und"
_BEFORE = 0x0A  # what counts as standing before a text


class ContextTrees(NamedTuple):
    """Frozen statistics of all languages over a shared set of contexts."""

    languages: list[str]
    symbol: np.ndarray  # of each byte; bytes that no training text has share the last one
    node: np.ndarray  # of three symbols: their longest context that is kept
    bits: np.ndarray  # (node * symbols + next symbol, language)


def _contexts(texts: Texts, symbol: np.ndarray) -> list[np.ndarray]:
    """The symbols of all bytes, and of the one, two and three bytes before them in their row."""
    heads = texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]
    columns = [symbol[texts.data]]
    for _ in range(DEPTH):
        before = np.empty_like(columns[-1])
        before[1:] = columns[-1][:-1]
        before[heads] = symbol[_BEFORE]
        columns.append(before)
    return columns


def count_contexts(labelled: DataFrame) -> pa.Table:
    """How often each byte follows each three bytes, by language: columns lang, code and n."""

    def partial(batches):
        identity = np.arange(256, dtype=np.uint32)
        for block in blocks(batches):
            for lang in pc.unique(block.column("lang")):
                own = block.filter(pc.equal(block.column("lang"), lang))
                last, first, second, third = _contexts(Texts(own.column("text")), identity)
                code, n = np.unique(third << 24 | second << 16 | first << 8 | last, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(code), pa.string()), pa.array(code.astype(np.int64)), pa.array(n)],
                    ["lang", "code", "n"],
                )

    counts = labelled.select("text", "lang").mapInArrow(partial, "lang string, code long, n long")
    return counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()


def grow(counts: pa.Table, min_context: int = MIN_CONTEXT) -> ContextTrees:
    """Build the context trees from counts of four-byte runs."""
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    if not languages:
        return ContextTrees([], np.zeros(256, np.uint32), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    lang = np.searchsorted(np.array(languages, object), np.array(counts["lang"].to_pylist(), object))
    code, n = counts["code"].to_numpy().astype(np.uint32), counts["n"].to_numpy()
    run = np.stack([(code >> shift) & 255 for shift in (24, 16, 8, 0)]).astype(np.int64)

    used = np.unique(np.append(run, _BEFORE))
    size = len(used) + 1
    symbol = np.full(256, size - 1, np.uint32)
    symbol[used] = np.arange(len(used))
    run = symbol[run].astype(np.int64)

    node = np.zeros((size,) * DEPTH, np.int32)
    chance = np.full((1, size, len(languages)), 1 / 256)
    total_nodes = 0
    tables = []
    for depth in range(DEPTH + 1):
        context = run[DEPTH - depth : DEPTH]
        flat = np.ravel_multi_index(tuple(context), (size,) * depth) if depth else np.zeros(len(n), np.int64)
        kept, place = np.unique(flat, return_inverse=True)
        heavy = np.bincount(place, n) >= (min_context if depth else 0)
        number = np.cumsum(heavy) - 1
        kept, mine = kept[heavy], heavy[place]
        seen = np.zeros(len(kept) * size * len(languages))
        at = (number[place] * size + run[DEPTH]) * len(languages) + lang
        np.add.at(seen, at[mine], n[mine])
        seen = seen.reshape(len(kept), size, len(languages))

        if depth:
            where = np.unravel_index(kept, (size,) * depth)
            parent = node[(0,) * (DEPTH - depth) + where]
            shorter = np.concatenate(tables)[parent]
            node[(slice(None),) * (DEPTH - depth) + where] = total_nodes + np.arange(len(kept))
        else:
            shorter = chance
        symbols, times = (seen > 0).sum(1, keepdims=True), seen.sum(1, keepdims=True)
        escape = np.where(times > 0, symbols / np.maximum(times + symbols, 1), 1)
        tables.append(np.where(seen > 0, seen / np.maximum(times + symbols, 1), escape * shorter))
        total_nodes += len(kept)
    bits = -np.log2(np.concatenate(tables)).astype(np.float32)
    return ContextTrees(languages, symbol, node.ravel(), bits.reshape(-1, len(languages)))


def code_lengths(texts: Texts, trees: ContextTrees) -> np.ndarray:
    """The bits that each language's tree needs for each text."""
    size = round(len(trees.node) ** (1 / DEPTH))
    last, first, second, third = _contexts(texts, trees.symbol)
    node = trees.node[(third * size + second) * size + first]
    bits = trees.bits[node * size + last]
    total = np.zeros((len(texts), len(trees.languages)))
    filled = texts.offsets[:-1] < texts.offsets[1:]
    if filled.any():
        total[filled] = np.add.reduceat(bits, texts.offsets[:-1][filled], axis=0, dtype=np.float64)
    return total


def identify(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """One row per document: doc_id, ``lang_pred`` and ``score``, the share of the best language.

    A text that is null or has no letter gets ``und`` and 0, as all do if the
    trees know no language. Ties go to the first language by name. Repeated
    rows are judged one by one. Other columns are not read.
    """
    model = documents.sparkSession.sparkContext.broadcast(trees)

    def rows(batches):
        known = model.value
        names = np.array([*known.languages, UNKNOWN], object)
        for block in blocks(batches):
            text = block.column("text")
            letters = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(text), len(names) - 1), np.zeros(len(text))
            if known.languages:
                bits = code_lengths(Texts(text), known)
                share = np.exp2(bits.min(axis=1, keepdims=True) - bits)
                best = np.where(letters, bits.argmin(axis=1), best)
                score = np.where(letters, 1 / share.sum(axis=1), 0)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, lang_pred string, score double"
    )


def learn_languages(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> ContextTrees:
    """Context trees of rows with text and lang, at most ``per_language`` documents of each."""
    labelled = labelled.where("text is not null and lang is not null")
    chosen = sampled(labelled.select("doc_id", "lang"), per_language, by="lang")
    chosen = F.broadcast(chosen.select("doc_id").distinct())
    return grow(count_contexts(labelled.join(chosen, "doc_id", "left_semi")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; one third of them is held out from learning."""
    documents = read_table(text_session(spark), data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    found = identify(documents, learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
