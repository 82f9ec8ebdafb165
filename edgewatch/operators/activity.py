"""Bursts of activity: visits, password guessing, and requests for paths that should not be public.

Rows of one address are first summed up in time slots as long as the allowed
gap. Two rows of a slot always belong together, so only slots are put in order,
and an address with a large share of the traffic costs one row per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewatch.functions.text import utc_date

LOGIN_PATH = "/api/auth/login"
#: Paths of administration, configuration and shells that a public site should not serve.
SENSITIVE_PATHS = [
    "/admin", "/wp-admin", "/phpmyadmin", "/.env", "/config", "/.git",
    "/backup", "/db", "/shell", "/cmd", "/exec", "/cgi-bin",
]
_DAY = 86_400_000_000


def _slot_runs(rows: DataFrame, keys: list[str], gap_seconds: int, parts: list[Column]) -> DataFrame:
    """The rows summed up by slot (_slot, _from, _to and ``parts``), with the number of the run they lie in (_run)."""
    gap = gap_seconds * 1_000_000
    slots = rows.groupBy(*keys, _slot(gap)).agg(F.min("ts").alias("_from"), F.max("ts").alias("_to"), *parts)
    order = Window.partitionBy(*keys).orderBy("_slot")
    pause = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(order))
    slots = slots.withColumn("_new", F.coalesce(pause > gap, F.lit(False)).cast("int"))
    return slots.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def _slot(gap: int) -> Column:
    return F.floor(F.unix_micros("ts") / F.lit(gap)).alias("_slot")


def bursts(rows: DataFrame, keys: list[str], gap_seconds: int, parts: list[Column], sums: list[Column]) -> DataFrame:
    """Runs of rows of the same ``keys`` whose ``ts`` follow each other by at most the gap.

    ``parts`` aggregate the rows of a slot, ``sums`` the slots of a run. Columns:
    the keys, started_at, ended_at and ``sums``.
    """
    slots = _slot_runs(rows, keys, gap_seconds, parts)
    runs = slots.groupBy(*keys, "_run").agg(F.min("_from").alias("started_at"), F.max("_to").alias("ended_at"), *sums)
    return runs.drop("_run")


def in_bursts(rows: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """The rows with the started_at and ended_at of their run, as ``bursts`` finds it."""
    whole = Window.partitionBy(*keys, "_run")
    spans = _slot_runs(rows, keys, gap_seconds, []).select(
        *keys, "_slot", F.min("_from").over(whole).alias("started_at"), F.max("_to").over(whole).alias("ended_at")
    )
    return rows.select("*", _slot(gap_seconds * 1_000_000)).join(spans, [*keys, "_slot"]).drop("_slot")


def visitor_sessions(requests: DataFrame, timeout_seconds: int = 1800) -> DataFrame:
    """One row per visit of an address and user agent, with its first and last path."""
    place = F.struct("ts", "file", "line_no", "path")
    parts = [
        F.count(F.lit(1)).alias("_requests"),
        F.sum("bytes_sent").alias("_bytes"),
        F.count_if(F.col("status_code") >= 400).alias("_errors"),
        F.min(place).alias("_entry"),
        F.max(place).alias("_exit"),
    ]
    sums = [
        F.sum("_requests").alias("requests"),
        F.sum("_bytes").alias("total_bytes"),
        F.sum("_errors").alias("errors"),
        F.min("_entry")["path"].alias("entry_path"),
        F.max("_exit")["path"].alias("exit_path"),
    ]
    return bursts(requests, ["ip", "user_agent"], timeout_seconds, parts, sums)


def _crowded(counts: DataFrame, limit: int, window: int) -> DataFrame:
    """Rows (ip, ts, n) that lie in some stretch of ``window`` microseconds with more than ``limit`` in all.

    Each day of an address is judged on its own, with copies of the rows just
    before and after it.
    """
    day = max(_DAY, window)
    at = F.unix_micros("ts")
    days = F.array_distinct(F.array(*(F.floor((at + shift) / F.lit(day)) for shift in (-window, 0, window))))
    near = counts.select("*", at.alias("_at"), F.explode(days).alias("_day"))
    order = Window.partitionBy("ip", "_day").orderBy("_at")
    near = near.withColumn("_full", F.sum("n").over(order.rangeBetween(0, window)) > limit)
    near = near.withColumn("_suspect", F.max("_full").over(order.rangeBetween(-window, 0)))
    return near.where(F.col("_suspect") & (F.col("_day") == F.floor(F.col("_at") / F.lit(day)))).select("ip", "ts", "n")


def logins(requests: DataFrame) -> DataFrame:
    """Attempts to sign in."""
    return requests.where((F.col("method") == "POST") & (F.col("path") == LOGIN_PATH))


def brute_force_attacks(requests: DataFrame, limit: int = 5, window_seconds: int = 60) -> DataFrame:
    """Runs of refused logins of one address, more than ``limit`` within the window, and the first login that got in.

    An accepted login counts up to one window after the last refused one.
    """
    attempts = logins(requests)
    refused = attempts.where(F.col("status_code").isin(401, 429)).groupBy("ip", "ts").agg(F.count(F.lit(1)).alias("n"))
    suspects = _crowded(refused, limit, window_seconds * 1_000_000)
    attacks = bursts(suspects, ["ip"], window_seconds, [F.sum("n").alias("_n")], [F.sum("_n").alias("attempts")])

    def slot(ts: Column) -> Column:
        return F.floor(F.unix_seconds(ts) / F.lit(window_seconds))

    until = F.col("ended_at") + F.make_dt_interval(secs=F.lit(window_seconds))
    accepted = attempts.where(F.col("status_code") == 200).select("ip", "ts", slot(F.col("ts")).alias("_slot")).distinct()
    spans = attacks.select("ip", "started_at", until.alias("_until"), F.explode(F.sequence(slot(F.col("started_at")), slot(until))).alias("_slot"))
    breaches = (
        spans.join(accepted, ["ip", "_slot"])
        .where(F.col("ts").between(F.col("started_at"), F.col("_until")))
        .groupBy("ip", "started_at")
        .agg(F.min("ts").alias("breached_at"))
    )
    return attacks.join(breaches, ["ip", "started_at"], "left").select("ip", "started_at", "ended_at", "attempts", "breached_at")


def sensitive_path_probes(requests: DataFrame) -> DataFrame:
    """Requested paths at or below one of SENSITIVE_PATHS, letter case aside, and whether they were served."""
    names = "|".join(p.replace(".", r"\.") for p in SENSITIVE_PATHS)
    listed = F.lower(F.regexp_extract("path", rf"(?i)\A({names})(?:[/.]|\z)", 1))
    return requests.withColumn("listed", listed).where("listed != ''").groupBy("path", "listed").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("ip").alias("sources"),
        F.count_if(F.col("status_code").between(200, 299)).alias("served"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def percentile(column: str, share: float) -> Column:
    """The smallest value that at least this share of the group's values don't exceed."""
    return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {column})")


def request_latency_daily(requests: DataFrame) -> DataFrame:
    """Mean and percentiles of the request time per UTC day and path, over lines that record one (``timed``)."""
    return requests.where("timed").groupBy(utc_date(F.col("ts")).alias("event_date"), "path").agg(
        F.count(F.lit(1)).alias("timed_requests"),
        F.avg("response_time").alias("mean_time"),
        *(percentile("response_time", p / 100).alias(f"p{p}_time") for p in (50, 95, 99)),
    )


def jail_ban_durations(episodes: DataFrame) -> DataFrame:
    """Per host and jail: bans, lifted bans, and percentiles of how long these lasted."""
    return episodes.groupBy("host", "jail").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count("duration_s").alias("lifted"),
        *(percentile("duration_s", p / 100).cast("long").alias(f"p{p}_s") for p in (50, 90, 99)),
    )
