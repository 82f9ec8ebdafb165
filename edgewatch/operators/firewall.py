"""Host-firewall summaries: blocked and allowed totals, blocks per source
address and per destination port. AUDIT records count in neither total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def firewall_stats(events: DataFrame) -> DataFrame:
    """Exactly one row; zeros on empty input."""
    return events.agg(
        F.count_if(F.col("action") == "BLOCK").alias("total_blocked"),
        F.count_if(F.col("action") == "ALLOW").alias("total_allowed"),
    )


def firewall_blocked_ips(events: DataFrame) -> DataFrame:
    return events.filter(F.col("action") == "BLOCK").groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("blocks")
    )


def firewall_blocked_ports(events: DataFrame) -> DataFrame:
    return (
        events.filter((F.col("action") == "BLOCK") & (F.col("dst_port") != ""))
        .groupBy("dst_port")
        .agg(F.count(F.lit(1)).alias("blocks"))
    )
