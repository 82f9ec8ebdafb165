"""Intermediate tables in the cluster's shared folder, and bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgewatch.config import prepare_session, run_dir

ROWS_PER_BATCH = 1000
#: Samples of up to so many rows for each group leave every task already cut to their size.
SAMPLE_ROWS = 10_000
#: Hash slots that tell which rows need a join; their number bounds what is broadcast.
KEY_SLOTS = 1 << 20


def text_session(spark: SparkSession) -> SparkSession:
    """Session settings for columns of long texts: Arrow batches of few rows, and samples cut down before a shuffle."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(SAMPLE_ROWS))
    return prepare_session(spark)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under the shared folder and return the written table.

    What follows starts from the files, so a lost executor repeats only its own
    part and nothing is computed twice.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def extended(schema: StructType, added: str) -> StructType:
    """A copy of ``schema`` with more fields at its end, given as in SQL."""
    return StructType([*schema.fields, *StructType.fromDDL(added).fields])


def split_by_key(rows: DataFrame, few: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose key may be in ``few``, and those whose key is not, without a shuffle.

    The keys of ``few`` are hashed to a fixed number of slots, which every task
    gets. With more keys than slots the first part is all rows.
    """
    name = "slot"
    while name in rows.columns:
        name += "_"
    slot = F.pmod(F.xxhash64(*key), F.lit(KEY_SLOTS)).alias(name)
    slots = F.broadcast(few.select(slot).distinct())
    rows = rows.select("*", slot)
    return tuple(rows.join(slots, name, how).drop(name) for how in ("left_semi", "left_anti"))


def rows_with_key(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The wide ``rows`` whose key is in ``keys``; a shuffle takes few of them.

    Keys alone are compared first. They tell in which hash slots every row is wanted;
    only rows of slots that hold other keys too are shuffled whole.
    """
    some, _ = split_by_key(rows, keys, key)
    others = some.select(key).join(keys, key, "left_anti")
    mixed, wanted = split_by_key(some, others, key)
    return wanted.unionByName(mixed.join(keys, key, "left_semi"))


def attach(rows: DataFrame, found: DataFrame, *key: str) -> DataFrame:
    """Left join of wide ``rows`` with ``found`` (one row a key) that shuffles only rows with something to find."""
    some, others = split_by_key(rows, found, *key)
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in found.schema if f.name not in key]
    joined = some.join(found, list(key), "left")
    return joined.unionByName(others.select("*", *nothing))


def sampled(rows: DataFrame, limit: int, key: str = "doc_id", by: str | None = None) -> DataFrame:
    """At most ``limit`` rows (for each value of ``by``), chosen by the hash of ``key``."""
    order = [F.xxhash64(key), F.col(key)]
    if by is None:
        return rows.orderBy(*order).limit(limit)
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("_rank", rank).where(F.col("_rank") <= limit).drop("_rank")


def fold(key: str, folds: int):
    """The CRC-32 of a key as text, modulo ``folds``; a null key counts as the empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds
