"""Removal of word passages that an earlier document already has.

Every window of 13 words belongs to the bucket of its minimiser, the three words
in a row that come first in a fixed random order. Neighbouring windows mostly share
it, so they travel to their bucket as one packed string. There the windows are sorted,
and each one that also starts in a document with a smaller id marks its words.

A passage with very many copies would fill its bucket. The windows of such
buckets are not gathered: Spark takes the smallest id of each by its hash.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.llm.columns import Texts, blocks, covered, mix, windows
from edgewatch.llm.storage import attach, stored, text_session
from edgewatch.sources.tables import read_table

WORDS = 13
#: Text that a bucket should hold, packed strings included; buckets grow in number, not in size.
BUCKET_BYTES = 4 << 20
#: Text from which the windows of a bucket are compared one by one over the cluster, not in one task.
LARGE_BYTES = 4 * BUCKET_BYTES
_BLOCK = 4 << 20
#: Words in a row that make a minimiser: single words are too frequent and would fill their buckets.
_MINIMISER = 3
_PACKED_SHARE = 3.0  # packed strings overlap by twelve words


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _pack(texts: Texts, size: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: row, first word in the row, first byte, last byte, bucket, windows."""
    words = texts.words
    count = len(words.row) - size + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    width = min(_MINIMISER, size)
    grams = words.key[: len(words.key) - width + 1]
    for step in range(1, width):
        grams = mix(grams) + words.key[step : step + len(grams)]
    least = _sliding_min(mix(grams), size - width + 1)
    inside = words.row[:count] == words.row[size - 1 :]
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (words.row[1:count] != words.row[: count - 1])
    first = np.flatnonzero(new & inside)
    # a run ends before the next one, or where the windows start to leave the row
    stops = np.flatnonzero(np.append(new | ~inside, True))
    last = stops[np.searchsorted(stops, first, "right")] - 1
    row = words.row[first]
    head = np.searchsorted(words.row, row)
    bucket = (mix(least[first]) % np.uint64(buckets)).astype(np.int64)
    return row, first - head, words.start[first], words.stop[last + size - 1], bucket, last - first + 1


def _repeats(texts: Texts, doc: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that also start in a document with a smaller id: doc, first word, windows."""
    row, key = texts.words.row, texts.words.key
    first, joint = windows(row, key, size)
    if not len(first):
        return (np.zeros(0, np.int64),) * 3
    order = np.argsort(joint, kind="stable")
    same = joint[order][1:] == joint[order][:-1]
    near = np.flatnonzero(same)
    a, b = first[order[near]], first[order[near + 1]]
    if any((key[a + step] != key[b + step]).any() for step in range(size)):  # equal hashes of different windows
        order = np.lexsort([key[first + step] for step in range(size)])
        same = np.all([key[first[order[1:]] + s] == key[first[order[:-1]] + s] for s in range(size)], axis=0)
    start = np.flatnonzero(np.append(True, ~same))
    own = doc[row[first[order]]]
    least = np.repeat(np.minimum.reduceat(own, start), np.diff(np.append(start, len(own))))
    hit = np.sort(first[order[own > least]])
    new = np.ones(len(hit), bool)
    new[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])
    begin = np.flatnonzero(new)
    head = np.searchsorted(row, row[hit[begin]])
    return doc[row[hit[begin]]], word[row[hit[begin]]] + hit[begin] - head, np.diff(np.append(begin, len(hit)))


def _large_buckets(documents: DataFrame, size: int, buckets: int) -> np.ndarray:
    """The buckets that would hold more than LARGE_BYTES, in ascending order."""

    def weigh(batches):
        for block in blocks(batches, size=_BLOCK):
            _, _, start, stop, bucket, _ = _pack(Texts(block.column("text")), size, buckets)
            used, place = np.unique(bucket, return_inverse=True)
            total = np.bincount(place, stop - start, len(used)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total)], ["bucket", "n"])

    sizes = documents.select("text").mapInArrow(weigh, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return np.array(sorted(row.bucket for row in sizes.where(F.col("n") > LARGE_BYTES).collect()), np.int64)


def _frequent_windows(documents: DataFrame, size: int, buckets: int, large: np.ndarray) -> DataFrame:
    """What ``repeated_windows`` returns, for the windows of the ``large`` buckets."""

    def spread(batches):
        for block in blocks(batches):
            texts, ids = Texts(block.column("text")), block.column("doc_id").to_numpy()
            row, word, _, _, bucket, many = _pack(texts, size, buckets)
            own = np.isin(bucket, large)
            row, word, many = row[own], word[own], many[own]
            place = np.repeat(word - np.cumsum(many) + many, many) + np.arange(many.sum())
            row = np.repeat(row, many)
            at = np.searchsorted(texts.words.row, row) + place
            first, key = windows(texts.words.row, texts.words.key, size)
            _, check = windows(texts.words.row, mix(texts.words.key), size)
            at = np.searchsorted(first, at)
            columns = (key[at].view(np.int64), check[at].view(np.int64), ids[row], place)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "check", "doc_id", "word"])

    every = documents.mapInArrow(spread, "key long, check long, doc_id long, word long")
    first = every.groupBy("key", "check").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    # written first, so that Spark can split the join where a window has very many copies
    first = stored(first.where("first_doc < last_doc").drop("last_doc"), "frequent-windows")
    again = every.join(first, ["key", "check"]).where("doc_id > first_doc")
    return again.select("doc_id", "word", F.lit(1).cast("long").alias("windows"))


def repeated_windows(documents: DataFrame, size: int = WORDS) -> DataFrame:
    """Where windows repeat ones of documents with smaller ids: doc_id, first word, number of windows."""
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + int(total * _PACKED_SHARE / BUCKET_BYTES)
    large = _large_buckets(documents, size, buckets)
    names = ["bucket", "doc", "word", "size", "packed"]

    def deal(batches):
        codec = pa.Codec("zstd", 1)
        for block in blocks(batches, size=_BLOCK):
            texts, ids = Texts(block.column("text")), block.column("doc_id").to_numpy()
            row, word, start, stop, bucket, _ = _pack(texts, size, buckets)
            order = np.argsort(bucket, kind="stable")
            order = order[~np.isin(bucket[order], large)]
            raw = texts.data.tobytes()
            pieces = [raw[a:b] for a, b in zip(start[order].tolist(), stop[order].tolist(), strict=True)]
            edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
            rows = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                at = order[a:b]
                rows.append(
                    (
                        int(bucket[at[0]]),
                        ids[row[at]].tobytes(),
                        word[at].astype(np.int32).tobytes(),
                        (stop - start)[at].astype(np.int32).tobytes(),
                        codec.compress(b"".join(pieces[a:b]), asbytes=True),
                    )
                )
            kinds = [pa.int64(), *[pa.binary()] * 4]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def count(table: pa.Table) -> pa.Table:
        codec = pa.Codec("zstd")
        doc, word, sizes = (
            np.frombuffer(b"".join(table[name].to_pylist()), kind)
            for name, kind in (("doc", np.int64), ("word", np.int32), ("size", np.int32))
        )
        packed = []
        for own, data in zip(table["size"].to_pylist(), table["packed"].to_pylist(), strict=True):
            packed.append(codec.decompress(data, int(np.frombuffer(own, np.int32).sum()), asbytes=True))
        found = _repeats(Texts.joined(b"".join(packed), sizes), doc, word.astype(np.int64), size)
        return pa.table(dict(zip(("doc_id", "word", "windows"), map(pa.array, found), strict=True)))

    dealt = documents.mapInArrow(deal, "bucket long, doc binary, word binary, size binary, packed binary")
    found = dealt.groupBy("bucket").applyInArrow(count, "doc_id long, word long, windows long")
    return found.union(_frequent_windows(documents, size, buckets, large)) if len(large) else found


def drop_passages(documents: DataFrame, size: int = WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``text``, the kept words joined by single spaces.

    A word goes if it lies in a window of ``size`` words that also starts in a
    document with a smaller id; windows are judged on the texts as given. A null
    text has no words. A document without an id stays whole and makes no other
    one lose words. Rows that repeat an id are taken as copies of one document.
    Other columns are not read.
    """
    runs = repeated_windows(documents, size).groupBy("doc_id").agg(F.collect_list(F.struct("word", "windows")).alias("runs"))
    runs = stored(runs, "repeated-passages")

    def rows(batches):
        for block in blocks(batches):
            texts, counts, removed = [], [], []
            for text, found in zip(block.column("text").to_pylist(), block.column("runs"), strict=True):
                words = (text or "").encode().split()  # splits at the same six characters
                counts.append(len(words))
                if found.is_valid and words:
                    runs = found.values
                    first, many = (pc.struct_field(runs, n).to_numpy() for n in (0, 1))
                    every = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
                    words = list(compress(words, ~covered(len(words), every[every + size <= len(words)], size)))
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    joined = attach(documents.select(F.col("doc_id").cast("long"), "text"), runs, "doc_id")
    return joined.mapInArrow(rows, "doc_id long, n_words long, n_removed long, text string")


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated passages from every document; return the counts and a digest of what is kept."""
    kept = drop_passages(read_table(text_session(spark), data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
