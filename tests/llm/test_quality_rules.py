"""Document rules against a plain version, and the ratio on made-up corpora."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from edgewatch.llm.quality_rules import BUCKET_BITS, apply_rules, keep_good, learn_ratio, trusted
from textrows import ODD_TEXTS, documents, prose

NO_RATIO = np.zeros(1 << BUCKET_BITS, np.float32)


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    often = Counter(runs)
    inside = {n + k for n, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def test_counts_equal_a_plain_version(spark):
    texts = [*ODD_TEXTS, *(prose(n, 30 * n, 6 + 40 * (n % 3)) for n in range(12)), "a b c d e f\n" * 7, "x | y\n\n x | y\nx | y"]
    rows = apply_rules(documents(spark, texts), NO_RATIO).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == plain(texts[r.doc_id]), texts[r.doc_id]
        assert r.kept == (not r.base_failed)


def test_ratio_refuses_what_trusted_documents_lack(spark):
    good = [prose(n, 80) for n in range(40)]
    texts = [*good, *(re.sub(" ", " $$% ", prose(100 + n, 80)) for n in range(10))]
    frame = documents(spark, texts)
    ratio = learn_ratio(frame, frame.where("doc_id < 20"))
    kept = {r.doc_id for r in keep_good(frame, ratio).collect()}
    assert kept == set(range(40))
    assert keep_good(frame, ratio).schema == frame.schema


def test_without_trusted_or_any_documents(spark):
    frame = documents(spark, [prose(1, 50)])
    assert not learn_ratio(frame, frame.limit(0)).any()
    assert apply_rules(frame.limit(0), NO_RATIO).count() == 0


def test_all_good_labels_are_trusted(spark, scratch_dir):
    labels = spark.range(30_000).selectExpr("id as doc_id", "int(id % 6 > 0) as quality", "0 as toxic")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    assert trusted(spark, scratch_dir).count() == 25_000


def test_rows_are_chosen_by_key_also_where_slots_are_shared(spark, monkeypatch):
    from edgewatch.llm import storage

    ids = [*range(60), 7, 7, None]
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    keys = spark.createDataFrame([(i,) for i in (*range(0, 60, 3), 7, 99)], "doc_id long")
    expected = sorted(i for i in ids if i is not None and (i % 3 == 0 or i == 7))
    for slots in (1, 16, 1 << 20):
        monkeypatch.setattr(storage, "KEY_SLOTS", slots)
        assert sorted(r.doc_id for r in storage.rows_with_key(rows, keys, "doc_id").collect()) == expected
