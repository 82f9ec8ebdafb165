"""Document rules: counts of words, symbols and repeats, and a likelihood ratio of byte n-grams.

The ratio compares two multinomials over hashed byte n-grams: one of trusted
documents, one of the whole collection. A document's score is its mean log
ratio per n-gram, so its length does not matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.llm.columns import Texts, blocks, covered, repeated, windows
from edgewatch.llm.storage import rows_with_key, text_session
from edgewatch.sources.tables import read_table

ORDER = 3
BUCKET_BITS = 14
#: Mean log ratio per n-gram below which a document is refused.
THRESHOLD = -0.35
#: N-grams that the target distribution takes over from the corpus.
PRIOR = 1_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram that starts at each byte, and whether it ends within its row."""
    count = max(len(texts.data) - ORDER + 1, 0)
    code = np.zeros(count, np.uint32)
    for step in range(ORDER):
        code = (code << np.uint32(8)) | texts.data[step : step + count]
    bucket = (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    inside = np.ones(count, bool)
    for step in range(1, ORDER):
        ends = texts.offsets[1:] - step
        inside[ends[(ends >= 0) & (ends < count)]] = False
    return bucket, inside


def count_ngrams(documents: DataFrame) -> np.ndarray:
    """How often each bucket of hashed n-grams occurs in all texts of ``documents``."""

    def partial(batches):
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for block in blocks(batches):
            bucket, inside = _ngrams(Texts(block.column("text")))
            total += np.bincount(bucket[inside], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = documents.select("text").mapInArrow(partial, "bucket long, n long")
    total = np.zeros(1 << BUCKET_BITS)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket
        total[row.bucket] = row.n
    return total


def log_ratio(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log ratio of two multinomials; all zeros if either has no counts.

    Both are smoothed, and the trusted one starts from ``PRIOR`` n-grams shared
    out as in the corpus: with few trusted documents the ratio stays near zero.
    """
    if not trusted.sum() or not corpus.sum():
        return np.zeros(len(corpus), np.float32)
    share = (corpus + 1) / (corpus.sum() + len(corpus))
    return np.log((trusted + PRIOR * share) / (trusted.sum() + PRIOR) / share).astype(np.float32)


def judge(column: pa.Array, ratio: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """All counts, the score and the two verdicts for a column of texts."""
    texts = Texts(column)
    words, rows = texts.words, len(texts)

    def per_row(row: np.ndarray) -> np.ndarray:
        return np.bincount(row, minlength=rows)

    spaces = texts.per_row((texts.data == 0x20) | ((texts.data >= 0x09) & (texts.data <= 0x0D)))
    points = texts.per_row((texts.data & 0xC0) != 0x80)

    lines = texts.lines
    filled = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.stop)
    _, later = repeated(lines.row[filled], lines.key[filled])

    first, key = windows(words.row, words.key, REPEAT_WORDS)
    again, _ = repeated(words.row[first], key)
    in_repeat = covered(len(words.row), first[again], REPEAT_WORDS)

    bucket, inside = _ngrams(texts)
    sums = np.concatenate([[0.0], np.cumsum(np.where(inside, ratio[bucket], 0), dtype=np.float64)])
    size = np.maximum(np.diff(texts.offsets) - ORDER + 1, 0)
    begin = np.minimum(texts.offsets[:-1], len(sums) - 1)
    score = (sums[np.minimum(begin + size, len(sums) - 1)] - sums[begin]) / np.maximum(size, 1)

    found = {
        "n_words": per_row(words.row),
        "word_chars": points - spaces,
        "n_symbols": texts.per_row(_IS_SYMBOL[texts.data]),
        "n_dup_lines": per_row(lines.row[filled][later]),
        "n_repeat_words": per_row(words.row[in_repeat]),
    }
    failed = (found["n_words"] < MIN_WORDS) | (
        100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]
    )
    return found | {"base_failed": failed, "score": score, "kept": ~failed & (score >= threshold)}


def learn_ratio(documents: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """The log ratio table: ``trusted_ids`` (doc_id) against all of ``documents``."""
    ids = trusted_ids.select("doc_id").distinct()
    chosen = rows_with_key(documents.select("doc_id", "text"), ids, "doc_id")
    return log_ratio(count_ngrams(chosen), count_ngrams(documents))


def apply_rules(documents: DataFrame, ratio: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, the counts, ``base_failed``, ``score`` and ``kept``.

    A null text counts as empty and fails. Repeated rows are judged one by one.
    Other columns of ``documents`` are not read.
    """

    def rows(batches):
        for block in blocks(batches):
            found = judge(block.column("text"), ratio, threshold)
            names = [*COUNTS, "base_failed", "score", "kept"]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *(pa.array(found[n]) for n in names)], ["doc_id", *names]
            )

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in COUNTS)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, f"{schema}, base_failed boolean, score double, kept boolean"
    )


def keep_good(documents: DataFrame, ratio: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the rules keep, with all their columns as they are."""

    def rows(batches):
        for block in blocks(batches):
            yield block.filter(pa.array(judge(block.column("text"), ratio, threshold)["kept"]))

    return documents.mapInArrow(rows, documents.schema)


def trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of all documents labelled as good."""
    labels = read_table(spark, data_dir, "labels").where("quality = 1 and doc_id is not null")
    return labels.select("doc_id").distinct()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table by the counts and the n-gram ratio."""
    documents = read_table(text_session(spark), data_dir, "documents")
    return apply_rules(documents, learn_ratio(documents, trusted(spark, data_dir)))
