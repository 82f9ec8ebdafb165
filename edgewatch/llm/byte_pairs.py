"""Byte-level BPE encoding and decoding with a given table of ranks.

Long texts are cut into overlapping chunks, which are split into pre-tokens in
parallel. Two neighbouring chunks agree from the first pre-token boundary that
both have in their overlap; there the text can be cut without changing a
token. The pieces between such cuts are then encoded. Decoding joins the bytes
of the tokens.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.llm.columns import blocks
from edgewatch.llm.storage import text_session
from edgewatch.sources.tables import read_table

#: How the rank files split a text into pre-tokens.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
#: Longest run of white space that is left to the split pattern, and the characters encoded at once.
BLANK_RUN, PART_CHARS = 10_000, 1 << 20
_CUT = regex.compile(r"(?<=\S) (?=\S)")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@functools.cache
def load_ranks(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@functools.cache
def _unsplit(encoding: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same ranks for texts that are one pre-token."""
    return tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=encoding._mergeable_ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str, part: int = PART_CHARS, blank_run: int = BLANK_RUN) -> np.ndarray:
    """The ids of a text of any length, encoded in parts.

    A part ends before a single space between two other characters, where a
    pre-token always begins. Very long runs of white space, which the split pattern
    can't take, are encoded on their own: without their last character, which
    belongs to what follows, they are one pre-token.
    """
    if len(text) <= min(part, blank_run):
        return np.array(encoding.encode_ordinary(text), np.int32)
    ids, start = [], 0
    long_run = regex.compile(r"\p{White_Space}{%d,}+" % blank_run)
    for run in [*long_run.finditer(text), None]:
        stop = run.start() if run else len(text)
        while start < stop:
            cut = _CUT.search(text, min(start + part, stop), stop)
            end = cut.start() if cut else stop
            ids.append(np.array(encoding.encode_ordinary(text[start:end]), np.int32))
            start = end
        if run:
            start = run.end() - (run.end() < len(text))
            ids.append(np.array(_unsplit(encoding).encode_ordinary(text[stop:start]), np.int32))
    return np.concatenate(ids)


def decode_ids(encoding: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    """The bytes that the ids stand for, joined in parts."""
    return b"".join(encoding.decode_bytes(ids[n : n + PART_CHARS].tolist()) for n in range(0, len(ids), PART_CHARS))


@functools.cache
def _splitter() -> regex.Pattern:
    return regex.compile(SPLIT)


def boundaries(chunk: str, start: int, ends: bool) -> list[int]:
    """Places where the pre-tokens of ``chunk`` begin; ``start`` is the chunk's own place.

    The end of the chunk is only one of them where the text ends: elsewhere the
    last pre-token may go on beyond it.
    """
    found = [start + match.start() for match in _splitter().finditer(chunk)]
    return [*found, start + len(chunk)] if ends else found


def cuts(heads: list[list[int]], tails: list[list[int]]) -> list[int] | None:
    """Where neighbouring chunks agree: for each overlap the first place in both lists.

    ``tails[i]`` are the boundaries that chunk i has in its overlap with chunk
    i + 1, ``heads[i + 1]`` those of chunk i + 1. None if some overlap has no
    common boundary.
    """
    found = []
    for tail, head in zip(tails[:-1], heads[1:], strict=True):
        common = set(tail).intersection(head)
        if not common:
            return None
        found.append(min(common))
    return found


def encode(documents: DataFrame, rank_path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """One row per document: doc_id, ``ids`` (array of int) and ``decoded`` (the bytes of those ids).

    A null text counts as empty and has no ids. Repeated rows stay apart. Texts
    of more than ``chunk`` characters take the way over overlapping chunks, all
    others are a single piece. Other columns are not read.
    """
    schema = "doc_id long, ids array<int>, decoded binary"
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.char_length("text") > chunk

    def batch_of(ids, pieces_of_texts):
        encoding = load_ranks(rank_path)
        encoded = [np.concatenate([encode_text(encoding, piece) for piece in pieces]) for pieces in pieces_of_texts]
        edges = pa.array(np.cumsum([0, *map(len, encoded)]), pa.int32())
        every = pa.array(np.concatenate(encoded), pa.int32())
        decoded = pa.array([decode_ids(encoding, own) for own in encoded], pa.binary())
        return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(edges, every), decoded], ["doc_id", "ids", "decoded"])

    def whole(batches):
        for block in blocks(batches):
            yield batch_of(block.column("doc_id"), ([text] for text in block.column("text").to_pylist()))

    def cut_up(batches):
        for block in blocks(batches):
            for n, (row, doc_id, text) in enumerate(zip(*(block.column(c).to_pylist() for c in ("row", "doc_id", "text")), strict=True)):
                starts = range(0, len(text), chunk)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row] * len(starts)),
                        pa.array([doc_id] * len(starts), pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array([text[s : s + chunk + overlap] for s in starts]),
                    ],
                    ["row", "doc_id", "start", "text"],
                )

    def split(batches):
        for block in blocks(batches):
            heads, tails = [], []
            for start, text in zip(block.column("start").to_pylist(), block.column("text").to_pylist(), strict=True):
                found = boundaries(text, start, ends=len(text) < chunk + overlap)
                heads.append([place for place in found if place <= start + overlap])
                tails.append([place for place in found if place >= start + chunk])
            yield pa.RecordBatch.from_arrays(
                [*block.columns, *(pa.array(x, pa.list_(pa.int64())) for x in (heads, tails))],
                [*block.schema.names, "heads", "tails"],
            )

    def stitch(table: pa.Table) -> pa.Table:
        table = table.sort_by("start")
        texts = [x[:chunk] for x in table["text"].to_pylist()]
        text = "".join(texts)
        places = cuts(table["heads"].to_pylist(), table["tails"].to_pylist()) or []
        edges = [0, *places, len(text)]
        pieces = [text[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        return pa.Table.from_batches([batch_of(table["doc_id"].combine_chunks().slice(0, 1), [pieces])])

    chunks = (
        rows.where(is_long)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(cut_up, "row long, doc_id long, start long, text string")
        .repartition("row", "start")
        .mapInArrow(split, "row long, doc_id long, start long, text string, heads array<long>, tails array<long>")
    )
    return (
        rows.where(~is_long)
        .mapInArrow(whole, schema)
        .unionByName(chunks.groupBy("row").applyInArrow(stitch, schema))
    )


def rank_file(name: str = RANK_FILE, folder: str | None = None) -> str:
    """The path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return the number of ids and digests of ids and bytes."""
    documents = read_table(text_session(spark), data_dir, "documents")
    return encode(documents, rank_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
