"""Encoding against the library's own on whole texts, and the round trip to bytes."""

from __future__ import annotations

import hashlib
import random

import pytest
from edgewatch.llm.byte_pairs import encode, encode_text, encoded_documents, load_ranks, rank_file
from textrows import ODD_TEXTS, documents, prose


@pytest.mark.parametrize(("chunk", "overlap"), [(40, 12), (100, 30), (32_768, 512)])
def test_chunks_give_the_ids_of_whole_texts(spark, chunk, overlap):
    texts = [*ODD_TEXTS, prose(1, 3000), "a  b   c\n\n\n d " * 60, "one", "é☕" * 90, "x" * 39 + " " * 30 + "y" * 80]
    whole = load_ranks(rank_file())
    for row in encode(documents(spark, texts), rank_file(), chunk, overlap).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == whole.encode_ordinary(text), (chunk, text[:50])
        assert bytes(row.decoded) == text.encode()


def test_parts_of_a_long_text_give_the_same_ids():
    draw, whole = random.Random(4), load_ranks(rank_file())
    for _ in range(300):
        text = "".join(draw.choice([" ", " ", "  ", "\n", "\t", "\u2003", "a", "It's", "7", "?!", "é"]) for _ in range(draw.randint(0, 80)))
        assert encode_text(whole, text, part=7, blank_run=4).tolist() == whole.encode_ordinary(text), repr(text)


def test_very_long_texts(spark):
    texts = [" " * 3_000_000 + "end", "\n" * 1_000_000, "word and " * 2_000_000]
    for row in encode(documents(spark, texts), rank_file()).select("doc_id", "decoded").collect():
        assert bytes(row.decoded) == texts[row.doc_id].encode()


def test_query_returns_digests_of_every_document(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = encoded_documents(spark, small_dir).collect()
    whole = load_ranks(rank_file())
    assert len(rows) == len(texts)
    for row in rows:
        ids = whole.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_empty_table(spark):
    assert encode(documents(spark, ["a"]).limit(0), rank_file()).count() == 0
