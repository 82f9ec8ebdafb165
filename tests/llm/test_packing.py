"""Packing: every id lies in one piece, sequences have no gaps, and little room is lost."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from edgewatch.llm.packing import END_ID, arrange, combinations, fit, pack, token_pieces, tokenizer_file
from textrows import ODD_TEXTS, documents, prose
from tokenizers import Tokenizer


def test_pieces_hold_the_ids_of_the_tokenizer(spark):
    texts = [*ODD_TEXTS, *(prose(n, 40 * n) for n in range(1, 12))]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    found = defaultdict(list)
    rows = pack(token_pieces(documents(spark, texts), tokenizer_file(), 64), 64).collect()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(found[row.doc_id]) and row.length <= 64
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    for n, text in enumerate(texts):
        assert found[n] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]

    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r.length for r in rows) > 0.95 * 64 * len(sequences)


def test_each_piece_gets_a_place_of_its_own():
    draw = np.random.default_rng(3)
    for pieces in (1, 50, 20_000):
        lengths = draw.integers(1, 257, pieces)
        histogram = np.bincount(lengths, minlength=257)
        histogram[256] = 0
        shapes, counts = fit(combinations(np.flatnonzero(histogram), 256), histogram)
        sequence, offset = arrange(lengths, 256, shapes, counts)
        order = np.lexsort([offset, sequence])
        ends = (offset + lengths)[order]
        new = np.append(True, np.diff(sequence[order]) > 0)
        assert (offset[order] == np.where(new, 0, np.append(0, ends[:-1]))).all() and ends.max() <= 256
        if pieces == 20_000:
            assert lengths.sum() > 0.99 * 256 * new.sum()


def test_a_long_run_of_blanks(spark):
    texts = ["word" + " " * 3_000_000 + "end", "\n" * 1_000_000]
    pieces = token_pieces(documents(spark, texts), tokenizer_file()).groupBy("doc_id").agg({"length": "sum"})
    assert all(total > 1000 for _, total in pieces.collect())


def test_clashing_columns_repeated_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, 0, 5, "a", 9)] * 3, "doc_id long, start long, length long, offset string, extra long")
    packed = pack(rows, 8).collect()
    assert len({r.sequence_id for r in packed}) == 3 and {r.offset for r in packed} == {0} and packed[0].extra == 9
    assert pack(rows.limit(0), 8).count() == 0
