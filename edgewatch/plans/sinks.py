"""Sinks: durable tables and export files.

Nothing here deletes or overwrites data. Snapshots and exports go to a fresh
folder per run; tables that grow are in :mod:`edgewatch.plans.batches`.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def fresh_path(base: str) -> str:
    """A new, unused folder under ``base`` for one run's output."""
    return f"{base.rstrip('/')}/run={uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and not fs.getFileStatus(p).isDirectory()


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` completed (its success marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _schema_path(table: str) -> str:
    return f"{table.rstrip('/')}.schema"


def keep_schema(rows: DataFrame, table: str) -> None:
    """Store the schema beside a table: a partitioned table without rows has no file that holds it."""
    path = _schema_path(table)
    if not committed(rows.sparkSession, path):
        rows.sparkSession.createDataFrame([(rows.schema.json(),)], "value string").write.mode("append").text(path)


def read_schema(spark: SparkSession, table: str) -> StructType:
    """The schema that ``keep_schema`` stored for a table."""
    return StructType.fromJson(json.loads(spark.read.text(_schema_path(table)).first()[0]))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()] if fs.exists(p) else []


def staged(rows: DataFrame, base: str) -> DataFrame:
    """Write ``rows`` to a new folder under ``base`` and return them from there, for jobs that need them more than once."""
    path = fresh_path(base)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table."""
    return spark.read.parquet(path)


def write_new(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a table to a path that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header line, rows in the frame's order, at a new path.

    For bounded results only (a top-k export): the rows are gathered into one
    task so the file keeps their order. Fields holding a comma, quote or line
    break are quoted with inner quotes doubled; empty strings stay empty and
    surrounding spaces are kept.
    """
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_single_json(df: DataFrame, path: str) -> None:
    """One JSON document per row in one file at a new path; for one-row results."""
    df.coalesce(1).write.mode("errorifexists").json(path)
