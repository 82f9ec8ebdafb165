"""Token counts by a word-level BPE, found with lookups in two tiers.

Such a tokenizer encodes each pre-token (a run of letters, one digit, a run of
signs) on its own, so a text has as many tokens as its pre-tokens together. The
lengths of frequent pre-tokens are broadcast in a table of fixed size. All others
are encoded once a worker process, which keeps their lengths. No pre-token is
shuffled.
"""

from __future__ import annotations

import functools
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from edgewatch.llm.columns import blocks
from edgewatch.llm.storage import text_session
from edgewatch.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: The broadcast table: its entries, and the documents it is drawn from, which hold at most so many characters each.
FREQUENT, SAMPLE_DOCUMENTS, SAMPLE_CHARS = 1 << 15, 2000, 20_000
#: Lengths that a worker process keeps beside that table, of strings up to so many characters.
KEPT, KEPT_CHARS = 1 << 18, 64
_CHUNK_CHARS = 1 << 20

#: How the tokenizer splits a lower-cased text.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_SPACE = re.compile(r"[ \t-\r]+")
#: Characters that lower() and PRE_TOKEN treat as the tokenizer does and that no neighbour changes:
#: Latin, Cyrillic, dashes and quotes, Kana and CJK ideographs. Words with others are encoded whole.
_PLAIN = r"\t-\r\x20-\x7e\xa1-ʯЀ-҂Ҋ-ԯ‐-‧ぁ-ゖァ-ヺ一-鿯"


class Lengths(dict):
    """Tokens of each string: ``known`` ones, and others that are encoded when met and kept while there is room."""

    def __init__(self, encoder: Tokenizer, known: dict[str, int]):
        super().__init__(known)
        self.encoder, self.known = encoder, known

    def __missing__(self, text: str) -> int:
        count = len(self.encoder.encode(text, add_special_tokens=False).ids)
        if len(text) <= KEPT_CHARS:
            if len(self) >= KEPT:
                self.clear()
                self.update(self.known)
            self[text] = count
        return count


class TokenCounter:
    """Counts the tokens of texts; ``frequent`` holds the lengths of pre-tokens that are known from the start."""

    def __init__(self, path: str, frequent: dict[str, int]):
        whole = Tokenizer.from_file(path)
        whole.no_truncation()
        whole.no_padding()
        bare = Tokenizer(whole.model)  # for pre-tokens: the text is normalised and split already
        bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words, self.pieces = Lengths(whole, {}), Lengths(bare, frequent)
        special = [re.escape(token.content) for token in whole.get_added_tokens_decoder().values()]
        self.unusual = re.compile("|".join([f"[^{_PLAIN}]", *special]))

    def split(self, text: str) -> tuple[list[str], list[str]]:
        """The pre-tokens of ``text``, and the words that only the tokenizer itself can split."""
        words = []
        if self.unusual.search(text):
            every = _SPACE.split(text)
            words = [word for word in every if self.unusual.search(word)]
            text = " ".join(word for word in every if not self.unusual.search(word))
        return PRE_TOKEN.findall(text.lower()), words

    def count(self, text: str) -> int:
        total = 0
        for chunk in chunks(text):
            pieces, words = self.split(chunk)
            total += sum(map(self.pieces.__getitem__, pieces)) + sum(map(self.words.__getitem__, words))
        return total


def chunks(text: str, size: int = _CHUNK_CHARS) -> Iterator[str]:
    """Cut a text before white space into parts of ``size`` characters, or more where there is none."""
    start = 0
    while len(text) - start > size:
        space = _SPACE.search(text, start + size)
        if not space:
            break
        yield text[start : space.start()]
        start = space.start()
    yield text[start:] if start else text


@functools.lru_cache(maxsize=1)
def _worker_counter(path: str, shared: Broadcast) -> TokenCounter:
    """One counter a worker process, so that later tasks find the lengths that earlier ones met."""
    return TokenCounter(path, shared.value)


def frequent_lengths(documents: DataFrame, path: str, entries: int = FREQUENT) -> dict[str, int]:
    """The tokens of the most frequent pre-tokens in some of the documents, ``entries`` at most.

    The choice of documents decides only which lengths are known in advance,
    not what is counted.
    """
    counter, seen = TokenCounter(path, {}), Counter()
    some = documents.select("text").where(F.char_length("text") <= SAMPLE_CHARS).take(SAMPLE_DOCUMENTS)
    for row in some:
        seen.update(counter.split(row.text)[0])
    return {piece: counter.pieces[piece] for piece, _ in seen.most_common(entries) if len(piece) <= KEPT_CHARS}


def count_tokens(documents: DataFrame, path: str) -> DataFrame:
    """One row per document: doc_id, n_bytes (in UTF-8) and n_tokens, without special tokens around the text.

    Strings of special tokens inside a text count as these tokens. A null text
    counts as empty and has none; repeated rows stay apart; other columns are not
    read. Long texts are worked through in parts.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(frequent_lengths(documents, path))

    def rows(batches):
        counter = _worker_counter(path, shared)
        for block in blocks(batches):
            text = block.column("text")
            counts = [counter.count(x.as_py()) for x in text]
            sizes = pc.binary_length(text).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    return documents.mapInArrow(rows, "doc_id long, n_bytes long, n_tokens long")


def tokenizer_file(name: str = TOKENIZER_FILE, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of every document and mark those above the window of 2,048 tokens."""
    documents = read_table(text_session(spark), data_dir, "documents")
    counts = count_tokens(documents, tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
