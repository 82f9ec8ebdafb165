"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which is written as Parquet and read again for the next stage. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.llm.near_texts import keep_one_of_each
from edgewatch.llm.packing import pack, token_pieces, tokenizer_file
from edgewatch.llm.private_data import mask_private_data
from edgewatch.llm.quality_rules import keep_good, learn_ratio, trusted
from edgewatch.llm.repeated_lines import drop_lines
from edgewatch.llm.storage import stored, text_session
from edgewatch.sources.tables import read_table


def _sized(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Set n_chars, where there is one, to the length of the changed text."""
    size = F.char_length("text").cast(documents.schema["n_chars"].dataType) if "n_chars" in columns else None
    return documents.select(*(size.alias(c) if c == "n_chars" else c for c in columns))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    text_session(spark)
    return keep_good(docs, learn_ratio(docs, trusted(spark, sf_dir)))


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents that consist of nothing else."""
    text_session(spark)
    found = drop_lines(docs)
    emptied = (F.col("n_repeated") + F.col("n_near") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return _sized(found.where(~F.coalesce(emptied, F.lit(False))), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    text_session(spark)
    return keep_one_of_each(docs)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    text_session(spark)
    return _sized(mask_private_data(docs), docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences; ``ids`` holds the tokens of each piece."""
    text_session(spark)
    return pack(token_pieces(docs, tokenizer_file()))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("near copies", distinct_documents),
    ("private data", without_private_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, with a written table between each two."""
    docs = read_table(text_session(spark), sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
