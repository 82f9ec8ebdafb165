"""Intrusion-ban summaries per host: counters, bans per jail, active bans,
recent events and ban episodes.

Event order within a host is file modification time (unlisted files last),
then file path, then line number -- see :func:`edgewatch.operators.parsing.ban_order`.
"Last action per address" is an aggregation (``max_by`` over that order), not a
window, so a host or address with a huge share of events is folded map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewatch.operators.parsing import ban_order


def _count_per_host(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("host").agg(F.count(F.lit(1)).alias(name))


def active_bans(events: DataFrame) -> DataFrame:
    """Per host, addresses whose latest Ban/Unban (in event order) is a Ban.

    The address alone is the key, so an Unban in one jail lifts a ban in another.
    """
    last = (
        events.filter(F.col("action").isin("Ban", "Unban"))
        .groupBy("host", "ip")
        .agg(F.max_by(F.struct("action", "ts", "jail"), ban_order()).alias("_last"))
    )
    return last.filter(F.col("_last.action") == "Ban").select(
        "host", "ip", F.col("_last.ts").alias("banned_at"), F.col("_last.jail").alias("jail")
    )


def bans_by_jail(events: DataFrame) -> DataFrame:
    return events.filter(F.col("action") == "Ban").groupBy("host", "jail").agg(
        F.count(F.lit(1)).alias("bans")
    )


def ban_stats(events: DataFrame) -> DataFrame:
    """Per host: Ban actions, currently banned addresses, distinct jails (all actions)."""
    per_host = events.groupBy("host").agg(
        F.count_if(F.col("action") == "Ban").alias("total_bans"),
        F.count_distinct("jail").alias("total_jails"),
    )
    active = _count_per_host(active_bans(events), "active_bans")
    joined = per_host.join(active, per_host["host"].eqNullSafe(active["host"]), "left")
    return joined.select(
        per_host["host"],
        "total_bans",
        F.coalesce(F.col("active_bans"), F.lit(0)).cast("bigint").alias("active_bans"),
        "total_jails",
    )


def recent_ban_events(events: DataFrame, k: int = 20) -> DataFrame:
    """Per host, the last k events of any action, numbered oldest first.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so at most k rows per host leave each map task.
    """
    order = ban_order()
    newest = Window.partitionBy("host").orderBy(order.desc())
    last_k = events.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= k)
    oldest_first = Window.partitionBy("host").orderBy(F.col("_rn").desc())
    return last_k.select(
        "host",
        F.row_number().over(oldest_first).cast("int").alias("pos"),
        "ts",
        "jail",
        "ip",
        "action",
    )


# Lines per chunk of a log file when looking up the next event of a group.
EPISODE_CHUNK_LINES = 100_000


def next_in_group(events: DataFrame, keys: list[str], value: F.Column, chunk_lines: int = EPISODE_CHUNK_LINES) -> DataFrame:
    """Add ``_next``: the next ``value`` of the same ``keys`` group in event order; null ones are passed over.

    A group can be arbitrarily large (one address banned again and again), so
    the lookup is split: a window within each chunk of ``chunk_lines`` lines
    of a file (bounded work per task), then a window over one summary row per
    chunk links each chunk's last row to the first row of the group's next
    chunk. Only the summaries of one group meet in one task.
    """
    chunk = F.struct(
        F.col("modified_at").isNull().alias("unlisted"),
        F.col("modified_at").alias("modified_at"),
        F.col("file").alias("file"),
        F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("block"),
    )
    staged = events.withColumn("_chunk", chunk).withColumn("_value", value)
    later = (Window.unboundedPreceding, -1)  # rows that come before in descending order
    within = Window.partitionBy(*keys, "_chunk").orderBy(F.desc("line_no")).rowsBetween(*later)
    staged = staged.withColumn("_next_in_chunk", F.last("_value", ignorenulls=True).over(within))
    place = F.when(F.col("_value").isNotNull(), F.col("line_no"))
    heads = staged.groupBy(*keys, "_chunk").agg(F.min_by("_value", place).alias("_head"))
    following = Window.partitionBy(*keys).orderBy(F.desc("_chunk")).rowsBetween(*later)
    heads = heads.withColumn("_next_chunk_head", F.last("_head", ignorenulls=True).over(following)).drop("_head")
    # Null-safe: files that are not in the inventory have no host.
    names = [*keys, "_chunk"]
    heads = heads.select(*(F.col(n).alias(f"_own_{n}") for n in names), "_next_chunk_head")
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"_own_{n}"))
    joined = staged.join(heads, same, "left")
    return joined.withColumn("_next", F.coalesce("_next_in_chunk", "_next_chunk_head")).drop(
        "_chunk", "_value", "_next_in_chunk", "_next_chunk_head", *(f"_own_{n}" for n in names)
    )


def ban_episodes(events: DataFrame) -> DataFrame:
    """Each Ban with the Unban that lifted it: the next event of the same host,
    address and jail, when that event is an Unban; otherwise still open."""
    seq = next_in_group(
        events.filter(F.col("action").isin("Ban", "Unban")),
        ["host", "ip", "jail"],
        F.struct("action", "ts"),
    )
    unbanned = F.when(F.col("_next.action") == "Unban", F.col("_next.ts"))
    return seq.filter(F.col("action") == "Ban").select(
        "host",
        "file",
        "line_no",
        "ip",
        "jail",
        F.col("ts").alias("banned_at"),
        unbanned.alias("unbanned_at"),
        (F.unix_seconds(unbanned) - F.unix_seconds(F.col("ts"))).cast("bigint").alias("duration_s"),
    )


def ban_spans(events: DataFrame) -> DataFrame:
    """Per address the times it was banned in, on whatever host and in whatever jail: ip, banned_from, banned_until.

    A ban holds until the next Unban of its host, address and jail, or for good
    (null). Spans that several bans share are not merged.
    """
    events = events.filter(F.col("action").isin("Ban", "Unban"))
    lifted = F.when(F.col("action") == "Unban", F.col("ts"))
    bans = next_in_group(events, ["host", "ip", "jail"], lifted).filter(F.col("action") == "Ban")
    # Repeated bans that the same Unban lifts are one span.
    spans = bans.groupBy("host", "ip", "jail", F.col("_next").alias("banned_until")).agg(F.min("ts").alias("banned_from"))
    return spans.select("ip", "banned_from", "banned_until").distinct()
