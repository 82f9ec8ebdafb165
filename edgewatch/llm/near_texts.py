"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

MinHash banding proposes them: documents that agree in all minima of one band are
candidates. All bands have the same length, the longest with which pairs at the
threshold meet with the wanted recall. Candidates that hang together are then compared exactly, set by set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.llm.columns import Texts, blocks, mix, windows
from edgewatch.llm.components import connected, local_components
from edgewatch.llm.storage import extended, split_by_key, stored, text_session
from edgewatch.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
TREES = 24
#: Most minima in a band, here called the path in a tree; there are fewer if RECALL needs it.
DEPTH = 8
RECALL = 0.9999
#: Documents of one candidate group that a task compares with each other or with as many others.
BLOCK_ROWS = 800


def prefix_length(similarity: float, trees: int = TREES, longest: int = DEPTH, recall: float = RECALL) -> int:
    """The most minima a band can have so that a pair of this similarity meets in one with the given chance."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: Texts, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each shingle. A text of fewer words is one shingle; one without words has none."""
    row, key = texts.words.row, texts.words.key
    first, joint = windows(row, key, size)
    rows = row[first]
    count = np.bincount(row, minlength=len(texts))
    few = np.flatnonzero((count > 0) & (count < size))
    head = np.searchsorted(row, few)
    whole = np.zeros(len(few), np.uint64)
    for step in range(size - 1):
        more = count[few] > step
        whole[more] = mix(whole[more] + key[head[more] + step])
    rows, joint = np.append(rows, few), np.append(joint, whole)
    order = np.argsort(rows, kind="stable")
    return rows[order], joint[order]


def _set_hashes(row: np.ndarray, key: np.ndarray, count: int) -> list[pa.Array]:
    """Two hashes of the shingle set of each of ``count`` texts, null for those without shingles."""
    sets, empty = np.zeros((2, count), np.uint64), np.ones(count, bool)
    edges = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1], [True]])) if len(row) else np.zeros(1, np.int64)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        distinct = np.unique(key[a:b])
        sets[:, row[a]] = mix(distinct).sum(), mix(distinct ^ np.uint64(0x5BD1E995)).sum()
        empty[row[a]] = False
    return [pa.array(x.view(np.int64), mask=empty) for x in sets]


def sketch(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: doc_id, two hashes of its shingle set (null if it has none), and its path in each tree."""
    length = prefix_length(similarity)
    factors = np.random.default_rng(11).integers(0, 1 << 63, TREES * length, np.uint64) * np.uint64(2) + np.uint64(1)

    def rows(batches):
        for block in blocks(batches):
            row, key = shingles(Texts(block.column("text")))
            start = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, np.int64)
            paths = np.zeros((block.num_rows, TREES), np.uint64)
            if len(row):
                own = row[start]
                for n, factor in enumerate(factors):
                    least = np.minimum.reduceat(key * factor, start)
                    paths[own, n // length] = mix(paths[own, n // length] * np.uint64(3) + least)
            offsets = np.arange(0, paths.size + 1, TREES, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    *_set_hashes(row, key, block.num_rows),
                    pa.ListArray.from_arrays(offsets, pa.array(paths.ravel().view(np.int64))),
                ],
                ["doc_id", "set_a", "set_b", "paths"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, set_a long, set_b long, paths array<long>"
    )


def _overlaps(row: np.ndarray, key: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles each two of ``count`` texts share, and how many each has."""
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1]))[: len(row)]
    row, key = row[new], key[new]
    _, number, times = np.unique(key, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    place = np.full(len(times), -1)
    place[shared] = np.arange(len(shared))
    at, own = place[number], row
    own, at = own[at >= 0], at[at >= 0]
    order = np.argsort(at, kind="stable")
    own, at = own[order], at[order]
    common = np.zeros((count, count), np.float32)
    for start in range(0, len(shared), 4096):
        low, high = np.searchsorted(at, (start, start + 4096))
        part = np.zeros((count, min(4096, len(shared) - start)), np.float32)
        part[own[low:high], at[low:high] - start] = 1
        common += part @ part.T
    return common, np.bincount(row, minlength=count)


def compare(candidates: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Exact links inside the groups of ``candidates``: doc_id, links, and a linked document as ``root``.

    Columns: doc_id, copies, text, block (its own), part, left and right (the two
    blocks that meet). ``links`` counts the copies of every linked document.
    """

    def one(doc_ids, copies, texts, block, left, right):
        order = np.argsort(doc_ids)
        _, first = np.unique(doc_ids[order], return_index=True)
        order = order[first]
        doc_ids, copies, block = doc_ids[order], copies[order], block[order]
        common, size = _overlaps(*shingles(Texts(texts.take(pa.array(order)))), len(order))
        linked = common >= similarity * (size[:, None] + size[None] - common) - 1e-6
        np.fill_diagonal(linked, False)
        if left != right:
            linked &= block[:, None] != block[None]
        a, b = np.nonzero(linked)
        return doc_ids, linked @ copies, doc_ids[local_components(len(order), a, b)]

    def pairs(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        parts = table["part"].to_numpy()
        order = np.argsort(parts, kind="stable")
        edges = np.flatnonzero(np.append(np.append(True, parts[order][1:] != parts[order][:-1]), True))
        doc_ids, copies, block, left, right = (table[n].to_numpy() for n in ("doc_id", "copies", "block", "left", "right"))
        texts = table["text"].chunk(0)
        found = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            at = order[a:b]
            found.append(one(doc_ids[at], copies[at], texts.take(pa.array(at)), block[at], left[at[0]], right[at[0]]))
        return pa.table({n: pa.array(np.concatenate(x)) for n, x in zip(("doc_id", "links", "root"), zip(*found, strict=True), strict=True)})

    return candidates.groupBy("task").applyInArrow(pairs, "doc_id long, links long, root long")


def group_near_texts(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, ``n_links`` (other documents at the threshold or above) and ``class_id``.

    The class is the smallest doc_id that links reach. Documents with equal
    shingle sets are copies; one of them stands for all in every later step.
    Null and empty texts, and documents without an id, link with nothing.
    Rows that repeat an id count as copies. Other columns are not read.
    """
    sketches = stored(sketch(documents, similarity), "sketches")
    sets = sketches.where("doc_id is not null and set_a is not null").groupBy("set_a", "set_b")
    sets = stored(sets.agg(F.min("doc_id").alias("head"), F.count("*").alias("copies")), "shingle-sets")

    heads = sketches.join(sets, ["set_a", "set_b"]).where("doc_id = head").dropDuplicates(["doc_id"])
    paths = heads.select("doc_id", F.posexplode("paths").alias("tree", "path"))
    meeting = paths.groupBy("tree", "path").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    links = paths.join(meeting, ["tree", "path"]).where("doc_id != low").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    groups = stored(connected(links), "candidate-groups")

    blocks_of = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("n_blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks")).alias("block")
    members = groups.join(blocks_of, "component").select("component", F.col("id").alias("doc_id"), "n_blocks", own)
    members = stored(members.join(sets.select(F.col("head").alias("doc_id"), "copies"), "doc_id"), "candidates")
    texts, _ = split_by_key(documents.select(F.col("doc_id").cast("long"), "text"), members, "doc_id")
    # small groups share a task; each two blocks of a large one have a task of their own
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("other")
    candidates = (
        texts.join(members, "doc_id")
        .select("*", meets)
        .withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .withColumn("part", F.xxhash64("component", "left", "right"))
        .withColumn("task", F.when(F.col("n_blocks") > 1, F.col("part")).otherwise(F.shiftright("part", _task_shift(groups))))
        .select("task", "part", "left", "right", "block", "doc_id", "copies", "text")
    )
    found = stored(compare(candidates, similarity), "near-texts")

    classes = connected(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("doc_id").agg(F.sum("links").alias("links")).withColumnRenamed("doc_id", "head")
    classes = classes.withColumnRenamed("id", "head")
    return (
        sketches.select("doc_id", "set_a", "set_b")
        .join(sets, ["set_a", "set_b"], "left")
        .withColumn("head", F.when(F.col("doc_id").isNotNull(), F.col("head")))
        .join(counts, "head", "left")
        .join(classes, "head", "left")
        .select(
            "doc_id",
            F.when(F.col("head").isNull(), 0).otherwise(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
            F.coalesce("component", "head", "doc_id").alias("class_id"),
        )
    )


def _task_shift(groups: DataFrame) -> int:
    """How many low bits of a group's hash to drop so that a task has some fifty documents."""
    return 64 - max(1, int(groups.count() / 50)).bit_length()


def single_rows(documents: DataFrame) -> DataFrame:
    """The documents with one row for each id and shingle set. Rows without an id all stay."""
    ids = documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    some, others = split_by_key(documents, stored(ids.select("doc_id"), "repeated-ids"), "doc_id")

    def rows(batches):
        for block in blocks(batches):
            sets = _set_hashes(*shingles(Texts(block.column("text"))), block.num_rows)
            yield pa.RecordBatch.from_arrays([*block.columns, *sets], [*block.schema.names, "_set_a", "_set_b"])

    hashed = some.where("doc_id is not null").mapInArrow(rows, extended(documents.schema, "_set_a long, _set_b long"))
    single = hashed.dropDuplicates(["doc_id", "_set_a", "_set_b"]).select(*documents.columns)
    return single.union(some.where("doc_id is null")).union(others)


def keep_one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without those that have a near copy with a smaller id; all columns stay as they are.

    Of rows that repeat an id and a shingle set one stays.
    """
    copies = group_near_texts(documents, similarity).where("class_id != doc_id").select("doc_id").distinct()
    copies = stored(copies, "near-copies")
    some, others = split_by_key(documents, copies, "doc_id")
    return single_rows(some.join(copies, "doc_id", "left_anti").select(*documents.columns).union(others))


def near_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of near copies over the whole ``documents`` table."""
    return group_near_texts(read_table(text_session(spark), data_dir, "documents"))
