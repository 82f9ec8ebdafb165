"""Ingest quality per access-log file: rows shipped, distinct lines, redelivered
repeats, parsed lines and rejects by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewatch.operators.parsing import REJECT_REASONS, classify_access_lines


def ingest_quality_report(lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """One row per file: rows, lines, repeats, parsed and the four reject counts.

    Each line is classified once, row-wise. Rows are reduced to one per
    ``(file, line_no)`` with their copy count, then to one per file; a file
    holding a large share of all lines is folded map-side at both steps.
    """
    classified = classify_access_lines(lines).select("file", "line_no", "reason")
    per_line = classified.groupBy("file", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("reason").alias("reason")
    )
    per_file = per_line.groupBy("file").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("parsed"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS],
    )
    hosts = log_files.select("file", "host")
    return per_file.join(hosts, "file", "left").select(
        "file",
        "host",
        "rows",
        "lines",
        (F.col("rows") - F.col("lines")).alias("repeats"),
        "parsed",
        *REJECT_REASONS,
    )
