"""Aggregates over threat events: per-address scores, headline security
numbers, attacker rankings, trends and scanner activity.

Per-address aggregation runs map-side first, so an address behind which a
large share of the traffic hides costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewatch.config import DEFAULT_AS_OF
from edgewatch.functions.text import utc_date
from edgewatch.operators.traffic import filter_time_range, ranked

SCORE_COLUMNS = ["ip", "total_score", "event_count", "last_seen", "blocked"]


def last_24h(events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events with ``ts >= as_of - 24 hours``; no upper bound."""
    return filter_time_range(events, "24h", as_of)


def ip_threat_scores(events: DataFrame) -> DataFrame:
    """Lifetime uncapped score, event count and latest sighting per address."""
    return events.groupBy("ip").agg(
        F.sum("score").cast("bigint").alias("total_score"),
        F.count(F.lit(1)).alias("event_count"),
        F.max("ts").alias("last_seen"),
        F.lit(False).alias("blocked"),
    )


def security_stats(events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exactly one row over the 24 hours before ``as_of``.

    The top threat type is the most frequent one, ties to the smallest name,
    and the empty string when there are no events.
    """
    recent = last_24h(events, as_of)
    return recent.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("severity") == "critical").alias("critical_events"),
        F.count_distinct("ip").alias("unique_attackers"),
        F.coalesce(F.mode("threat_type", deterministic=True), F.lit("")).alias("top_threat_type"),
    )


def top_threat_type(events: DataFrame, as_of=DEFAULT_AS_OF, k: int = 1) -> DataFrame:
    counts = last_24h(events, as_of).groupBy("threat_type").agg(F.count(F.lit(1)).alias("events"))
    return counts.orderBy(F.desc("events"), "threat_type").limit(k)


def recent_order() -> list:
    """Newest first; ties by address, path, agent, type, then line position."""
    return [
        F.desc("ts"), F.asc("ip"), F.asc("path"), F.asc("user_agent"), F.asc("threat_type"),
        F.asc("file"), F.asc("line_no"),
    ]


def recent_threats(events: DataFrame, k: int = 50) -> DataFrame:
    """The k newest events (no time filter), with their 1-based rank."""
    top = events.orderBy(*recent_order()).limit(k)
    return ranked(top, *recent_order()).select(
        "rank", "ts", "ip", "path", "user_agent", "threat_type", "severity", "description", "score",
        "file", "line_no",
    )


def top_attackers(events: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Addresses by summed (uncapped) score over the last 24 hours."""
    sums = last_24h(events, as_of).groupBy("ip").agg(F.sum("score").cast("bigint").alias("total_score"))
    return sums.orderBy(F.desc("total_score"), "ip").limit(k)


def attacker_relative_score(events: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    top = ranked(top_attackers(events, as_of, k), F.desc("total_score"), "ip")
    leader = F.max("total_score").over(Window.partitionBy())
    leader = F.when(leader == 0, F.lit(1)).otherwise(leader)
    return top.select(
        "rank",
        "ip",
        "total_score",
        F.least(F.lit(100.0), F.col("total_score") * F.lit(100.0) / leader).alias("relative_pct"),
    ).orderBy("rank")


def daily_threat_trend(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_date(F.col("ts")).alias("event_date"), "threat_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("ip").alias("attackers"),
        F.sum("score").cast("bigint").alias("total_score"),
    )


def scanner_activity(scanner_events: DataFrame) -> DataFrame:
    """Requests, distinct sources and first/last sighting per scanning tool."""
    tool = F.substring_index(F.col("description"), ": ", -1)
    return scanner_events.groupBy(tool.alias("tool")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("ip").alias("sources"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def added_scores(scores: DataFrame) -> DataFrame:
    """One row per address from the scores of several sets of events, which have no event in common."""
    return scores.groupBy("ip").agg(
        F.sum("total_score").alias("total_score"),
        F.sum("event_count").alias("event_count"),
        F.max("last_seen").alias("last_seen"),
        F.lit(False).alias("blocked"),
    )
