"""The shipped log lines of all three kinds, once each, in written order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewatch.operators.parsing import distinct_lines


def read_log_lines(access: DataFrame, ban: DataFrame, firewall: DataFrame, log_files: DataFrame) -> DataFrame:
    """Every distinct ``(file, line_no)`` with its kind, host and file order.

    ``file_order`` numbers the files of one host and kind by modification
    time, then path; files missing from the inventory come last, by path. The
    numbering runs over the distinct files only (one row per file), so the
    window input is the file inventory, not the lines.
    """
    lines = (
        access.withColumn("kind", F.lit("access"))
        .unionByName(ban.withColumn("kind", F.lit("ban")))
        .unionByName(firewall.withColumn("kind", F.lit("firewall")))
    )
    lines = distinct_lines(lines)
    files = lines.select("kind", "file").distinct()
    inv = log_files.select("file", "host", "modified_at")
    files = files.join(inv, "file", "left")
    order = Window.partitionBy("host", "kind").orderBy(
        F.col("modified_at").isNull(), F.col("modified_at"), F.col("file")
    )
    files = files.withColumn("file_order", F.row_number().over(order).cast("int"))
    return lines.join(files.select("file", "kind", "host", "file_order"), ["file", "kind"]).select(
        "kind", "host", "file", "file_order", "line_no", "value"
    )
