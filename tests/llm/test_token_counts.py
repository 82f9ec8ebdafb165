"""Token counts equal those of the tokenizer itself, whatever the texts hold."""

from __future__ import annotations

from edgewatch.llm.token_counts import Lengths, TokenCounter, chunks, count_tokens, tokenizer_file
from textrows import ODD_TEXTS, documents, prose
from tokenizers import Tokenizer

SCRIPTS = [
    "ΟΔΥΣΣΕΥΣ Σ", "J̌İ İstanbul ǅ", "é à̖ ́x", "Привет, Мир! ЁЖ", "한국어 각", "हिन्दी में १२३",
    "a\xa0b\x1cc\x85d e", "½ ² Ⅷ x²", "﻿Word ​joined", "<|endoftext|><|ENDOFTEXT|> <|startoftext|>x<|end", "I'LL they'Re 's 'sub d'd",
    "a\x00b\x7f", "\U0001f469‍\U0001f4bb ok", "漢字カナかな。「引用」",
]


def test_counts_are_those_of_the_tokenizer(spark):
    texts = [*ODD_TEXTS, *SCRIPTS, prose(1, 3000), "ab1 " * 2000 + "\n" * 5000]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    found = {row.doc_id: row for row in count_tokens(documents(spark, texts), tokenizer_file()).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        assert found[n].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False).ids), text
        assert found[n].n_bytes == len((text or "").encode())


def test_each_character_is_split_as_the_tokenizer_does():
    counter, tokenizer = TokenCounter(tokenizer_file(), {}), Tokenizer.from_file(tokenizer_file())
    plain = [c for c in map(chr, range(0xA000)) if not counter.unusual.search(c)]
    texts = [f"a{c}1{c}! {c}{c}" for c in plain]
    for text, encoded in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert counter.count(text) == len(encoded.ids), text


def test_a_long_text_is_cut_at_white_space_only():
    text = prose(2, 4000)
    parts = list(chunks(text, 1000))
    assert len(parts) > 20 and "".join(parts) == text and all(part[0] in " \n" for part in parts[1:])
    assert list(chunks("x" * 5000, 1000)) == ["x" * 5000]
    counter = TokenCounter(tokenizer_file(), {})
    assert counter.count(" " * 3_000_000 + "a b") == 2


def test_kept_lengths_stay_bounded(monkeypatch):
    monkeypatch.setattr("edgewatch.llm.token_counts.KEPT", 5)
    lengths = Lengths(Tokenizer.from_file(tokenizer_file()), {"known": 7})
    assert [lengths[f"{n} {n}"] for n in range(10, 30)] == [4] * 20
    assert len(lengths) <= 5 and lengths["known"] == 7


def test_empty_table_and_repeated_rows(spark):
    rows = documents(spark, ["one two"])
    assert count_tokens(rows.limit(0), tokenizer_file()).count() == 0
    assert [row.n_tokens for row in count_tokens(rows.union(rows), tokenizer_file()).collect()] == [2, 2]
