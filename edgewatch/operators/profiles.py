"""Cross-source attacker profiles.

Every source is first reduced to one row per address (partial aggregation
map-side), the per-address rows are unioned, and one more aggregation merges
them. No source is joined row-by-row to another, and only the merged,
per-address rows meet the location lookup.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewatch.functions import rules as R
from edgewatch.functions.rules import DEFAULT_RULES, RuleSet
from edgewatch.operators.geo import geo_enrich

_COUNTS = ["requests", "threat_events", "total_score", "bans", "firewall_blocks"]


def _per_ip(df: DataFrame, ip: str, hostile: bool, **counts) -> DataFrame:
    aggs = [F.lit(0).cast("bigint").alias(c) for c in _COUNTS if c not in counts]
    aggs += [expr.cast("bigint").alias(name) for name, expr in counts.items()]
    return df.groupBy(F.col(ip).alias("ip")).agg(
        *aggs,
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.lit(hostile).alias("hostile"),
    ).select("ip", *_COUNTS, "first_seen", "last_seen", "hostile")


def _requests_per_ip(requests: DataFrame, rules: RuleSet) -> DataFrame:
    """Requests, threat events and score per address from one pass over the
    requests: each request carries its matched rules, so access and threat
    counts come out of the same aggregation."""
    staged = R.with_threats(requests.select("ip", "ts", "path", "user_agent"), rules)
    staged = staged.select("ip", "ts", R.threat_count().alias("_n"), R.threat_score().alias("_score"))
    return staged.groupBy("ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum("_n").cast("bigint").alias("threat_events"),
        F.sum("_score").cast("bigint").alias("total_score"),
        F.lit(0).cast("bigint").alias("bans"),
        F.lit(0).cast("bigint").alias("firewall_blocks"),
        # first/last sighting over access rows, which include every threat event's row
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        (F.sum("_n") > 0).alias("hostile"),
    )


def attacker_profiles(
    requests: DataFrame,
    ban_events: DataFrame,
    firewall_events: DataFrame,
    dimension: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """One row per address with a threat event, a Ban or a firewall BLOCK.

    The profiles are needed twice, to locate the addresses and for the result.
    ``keep`` can store them, so that the logs are read once.
    """
    parts = [
        _requests_per_ip(requests, rules),
        _per_ip(ban_events.filter(F.col("action") == "Ban"), "ip", True, bans=F.count(F.lit(1))),
        _per_ip(
            firewall_events.filter(F.col("action") == "BLOCK"), "src_ip", True, firewall_blocks=F.count(F.lit(1))
        ),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    merged = (
        union.groupBy("ip")
        .agg(
            *[F.sum(c).cast("bigint").alias(c) for c in _COUNTS],
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("hostile").alias("hostile"),
        )
        .filter(F.col("hostile"))
        .drop("hostile")
    )
    merged = keep(merged)
    located = geo_enrich(merged, dimension).select("ip", "country_code")
    return merged.join(located, "ip", "left")
