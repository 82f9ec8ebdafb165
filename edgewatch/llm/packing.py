"""Packing of tokenised documents into sequences of a fixed window.

Documents are cut into full windows and one remainder each. Which remainders
share a window follows from their length histogram: repeat counts of shallow
length combinations that fill the window are fitted by non-negative least squares.
Every task gets these counts, rounds its share of them to the pieces it has, and
packs what is left greedily. No token leaves its task for that.
"""

from __future__ import annotations

import bisect
import functools
import json
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.llm.byte_pairs import SPLIT, encode_text
from edgewatch.llm.columns import blocks
from edgewatch.llm.storage import extended, stored, text_session
from edgewatch.sources.tables import read_table

WINDOW = 2048
END_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces that a task packs at once, which bounds its memory. Fewer ones leave more padding: 0.3 % at 1,000.
GROUP_PIECES = 4096
#: Most length combinations that the least-squares fit keeps.
COMBINATIONS = 4096


@functools.cache
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` file as ranks: its ids follow the order of its merges.

    The file writes each byte as a printable character: printable Latin-1
    bytes stand for themselves, all others for the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in vocabulary.items() if all(c in byte_of for c in token)}
    ranks = {token: n for token, n in ranks.items() if token != b"<|endoftext|>"}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(documents: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Cut the ids of each document into pieces of at most ``window``.

    Columns: doc_id, start, length, doc_tokens, and ``ids`` as little-endian
    unsigned 32-bit numbers. Each document ends with id 1. A null or empty text
    is that id alone; repeated rows are documents of their own.
    """

    def rows(batches):
        encoding = load_vocabulary(tokenizer)
        for block in blocks(batches):
            doc_ids, starts, lengths, totals, ids = [], [], [], [], []
            for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist(), strict=True):
                tokens = np.append(encode_text(encoding, text or ""), END_ID).astype("<u4")
                for start in range(0, len(tokens), window):
                    piece = tokens[start : start + window]
                    doc_ids.append(doc_id)
                    starts.append(start)
                    lengths.append(len(piece))
                    totals.append(len(tokens))
                    ids.append(piece.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in (doc_ids, starts, lengths, totals)), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All ways to fill ``window`` exactly with one, two or three of ``lengths``, as rows padded with 0."""
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    found = [np.array([[window, 0, 0]])] if present[window] else []
    pairs = lengths[(2 * lengths <= window) & present[window - lengths] & (lengths < window)]
    found.append(np.stack([pairs, window - pairs, np.zeros_like(pairs)], 1))
    for a in lengths[3 * lengths <= window]:
        b = lengths[(lengths >= a) & (2 * lengths <= window - a)]
        b = b[present[window - a - b]]
        found.append(np.stack([np.full_like(b, a), b, window - a - b], 1))
    return np.concatenate(found)


def fit(shapes: np.ndarray, histogram: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative repeat counts of ``shapes`` that use up ``histogram`` best in the least-squares sense.

    Multiplicative updates keep every count non-negative. Each round drops the
    lighter half of the combinations until few enough remain to be repeated
    often, so that rounding down loses little.
    """
    target = histogram.astype(float)
    target[0] = 0
    counts = np.full(len(shapes), target.sum() / max(len(shapes), 1) / 3)
    while len(shapes):
        gain = target[shapes].sum(axis=1)
        for _ in range(steps):
            used = np.bincount(shapes.ravel(), np.repeat(counts, 3), minlength=len(target))
            used[0] = 0
            counts = counts * gain / np.maximum(used[shapes].sum(axis=1), 1e-9)
        if len(shapes) <= COMBINATIONS:
            break
        best = np.argsort(-counts, kind="stable")[: max(COMBINATIONS, len(shapes) // 2)]
        shapes, counts = shapes[best], counts[best]
    return shapes, counts


def arrange(lengths: np.ndarray, window: int, shapes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; the ``shapes`` are used ``counts`` times or as long as there are pieces."""
    of_length: dict[int, list[int]] = {}
    for piece, length in enumerate(lengths.tolist()):
        of_length.setdefault(length, []).append(piece)
    sequences = [[piece] for piece in of_length.pop(window, [])]
    for n in np.argsort(-counts, kind="stable").tolist():
        shape = [length for length in shapes[n].tolist() if length]
        for _ in range(int(np.ceil(counts[n]))):
            if any(len(of_length.get(length, ())) < shape.count(length) for length in shape):
                break
            sequences.append([of_length[length].pop() for length in shape])

    rooms: list[tuple[int, int]] = []  # free places of the sequences to come, in ascending order
    for length in sorted(of_length, reverse=True):
        for piece in of_length[length]:
            fitting = bisect.bisect_left(rooms, (length, 0))
            if fitting < len(rooms):
                room, sequence = rooms.pop(fitting)
            else:
                room, sequence = window, len(sequences)
                sequences.append([])
            sequences[sequence].append(piece)
            bisect.insort(rooms, (room - length, sequence))

    order = np.array([piece for sequence in sequences for piece in sequence], np.int64)
    sizes = np.array([len(sequence) for sequence in sequences], np.int64)
    ends = np.cumsum(lengths[order])
    first = np.cumsum(sizes) - sizes
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequence[order] = np.repeat(np.arange(len(sizes)), sizes)
    offset[order] = ends - lengths[order] - np.repeat((ends - lengths[order])[first], sizes)
    return sequence, offset


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window``.

    Each piece lies in exactly one sequence, sequences have no gaps, and all
    other columns stay. Columns of the two names are replaced.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row a length
        histogram[row["length"]] = row["count"]
    total, histogram[window] = max(int(histogram[:window].sum()), 1), 0
    shapes, counts = fit(combinations(np.flatnonzero(histogram), window), histogram)

    def assign(batches):
        first = TaskContext.get().partitionId() << 33  # the same when a lost task is done again
        for group in _groups(batches):
            lengths = np.concatenate([batch.column("length").to_numpy() for batch in group]).astype(np.int64)
            sequence, offset = arrange(lengths, window, shapes, counts * ((lengths < window).sum() / total))
            start = 0
            for batch in group:
                own = slice(start, start := start + batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(first + sequence[own]), pa.array(offset[own])],
                    [*batch.schema.names, "sequence_id", "offset"],
                )
            first += int(sequence.max()) + 1

    return pieces.mapInArrow(assign, extended(pieces.schema, "sequence_id long, offset long"))


def _groups(batches):
    """Lists of record batches that hold GROUP_PIECES rows or a few more together."""
    group, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            group.append(batch)
            rows += batch.num_rows
        if rows >= GROUP_PIECES:
            yield group
            group, rows = [], 0
    if group:
        yield group


def tokenizer_file(name: str = TOKENIZER_FILE, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document; return the place of each piece and a checksum of its ids."""
    documents = read_table(text_session(spark), data_dir, "documents")
    pieces = token_pieces(documents, tokenizer_file())
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
