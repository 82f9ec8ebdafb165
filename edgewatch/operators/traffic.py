"""Traffic aggregates over parsed requests: headline numbers, status codes,
top addresses and paths, shares, trailing history and daily trends.

All aggregations are hash aggregations with a map-side partial step, so a hot
client (one NAT gateway may send a large share of all requests) is folded
inside each map task before anything is shuffled. Top-k results are
``orderBy().limit()``, which plans as a per-partition top-k
(``TakeOrderedAndProject``), never a global sort. Windows only ever run over
already-bounded results (at most k rows, or one row per time bucket).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewatch.config import DEFAULT_AS_OF, as_timestamp, since_instant, ts_lit
from edgewatch.functions.text import utc_date


def filter_time_range(df: DataFrame, range_name: str = "24h", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Keep rows with ``ts >= as_of - range`` (24h, 7d, 30d; ``all`` keeps every row).

    Any other range name means 24h. There is no upper bound. When the input
    carries ``event_date`` (a stored, date-partitioned table), the matching
    date predicate is added so Parquet partition pruning applies.
    """
    since = since_instant(as_of, range_name)
    if since is None:
        return df
    out = df.filter(F.col("ts") >= ts_lit(since))
    if "event_date" in df.columns:
        out = out.filter(F.col("event_date") >= F.lit(since.date()))
    return out


def _stats_aggs():
    total = F.count(F.lit(1))
    return [
        total.alias("total_requests"),
        F.count_distinct("ip").alias("unique_ips"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce(F.avg("response_time"), F.lit(0.0)).cast("double").alias("avg_response"),
        F.coalesce(
            F.try_divide(F.count_if(F.col("status_code") >= 400) * F.lit(100.0), total), F.lit(0.0)
        ).cast("double").alias("error_rate"),
    ]


STATS_COLUMNS = ["total_requests", "unique_ips", "total_bytes", "avg_response", "error_rate"]


def traffic_stats(requests: DataFrame) -> DataFrame:
    """Exactly one row; zeros on empty input."""
    return requests.agg(*_stats_aggs())


def daily_traffic_stats(requests: DataFrame) -> DataFrame:
    """traffic_stats per UTC day of ``ts``, over every row."""
    return requests.groupBy(utc_date(F.col("ts")).alias("event_date")).agg(*_stats_aggs())


def bandwidth_label(total_bytes) -> F.Column:
    """Bytes as ``B``, or ``KB``/``MB``/``GB`` (powers of 1,000) with one decimal.

    Rounding is exact decimal arithmetic, halves away from zero.
    """
    b = F.col(total_bytes) if isinstance(total_bytes, str) else total_bytes
    d = b.cast("decimal(38,0)")

    def scaled(unit: int, suffix: str):
        tenths = F.floor((d * 10 + F.lit(unit // 2)) / F.lit(unit)).cast("decimal(38,0)")
        whole = F.floor(tenths / 10).cast("decimal(38,0)")
        frac = (tenths - whole * 10).cast("int")
        return F.concat(whole.cast("string"), F.lit("."), frac.cast("string"), F.lit(suffix))

    return (
        F.when(b >= F.lit(1_000_000_000), scaled(1_000_000_000, "GB"))
        .when(b >= F.lit(1_000_000), scaled(1_000_000, "MB"))
        .when(b >= F.lit(1_000), scaled(1_000, "KB"))
        .otherwise(F.concat(b.cast("string"), F.lit("B")))
    )


def traffic_overview(requests: DataFrame) -> DataFrame:
    stats = traffic_stats(requests)
    return stats.select(
        *STATS_COLUMNS,
        bandwidth_label("total_bytes").alias("bandwidth"),
        (F.col("error_rate") > 10).alias("error_alert"),
    )


def status_codes(requests: DataFrame) -> DataFrame:
    """Requests per status code, as text, largest first then by code text; no limit."""
    counts = requests.groupBy("status_code").agg(F.count(F.lit(1)).alias("requests"))
    return counts.select(F.col("status_code").cast("string").alias("status"), "requests").orderBy(
        F.desc("requests"), "status"
    )


def status_class(status) -> F.Column:
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.startswith("5"), F.lit("5xx"))
        .when(s.startswith("4"), F.lit("4xx"))
        .when(s.startswith("2"), F.lit("2xx"))
        .otherwise(F.lit("other"))
    )


def status_code_share(requests: DataFrame) -> DataFrame:
    # One row per status code: a bounded, small input for the total window.
    codes = status_codes(requests)
    total = F.sum("requests").over(Window.partitionBy())
    return codes.select(
        "status",
        status_class("status").alias("status_class"),
        "requests",
        (F.col("requests") * F.lit(100.0) / total).alias("share_pct"),
    ).orderBy(F.desc("requests"), "status")


def top_ips(requests: DataFrame, k: int = 10) -> DataFrame:
    counts = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    return counts.orderBy(F.desc("requests"), "ip").limit(k)


def top_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    counts = requests.groupBy("path").agg(F.count(F.lit(1)).alias("requests"))
    return counts.orderBy(F.desc("requests"), "path").limit(k)


def ranked(df: DataFrame, *order) -> DataFrame:
    """Add a 1-based ``rank`` in the given order. For small, bounded inputs only
    (a top-k result): the window has no partition key."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_ip_share(requests: DataFrame, k: int = 8) -> DataFrame:
    top = ranked(top_ips(requests, k), F.desc("requests"), "ip")
    shown = F.sum("requests").over(Window.partitionBy())
    return top.select(
        "rank", "ip", "requests", (F.col("requests") * F.lit(100.0) / shown).alias("share_pct")
    ).orderBy("rank")


def request_history(
    requests: DataFrame,
    as_of=DEFAULT_AS_OF,
    step: _dt.timedelta = _dt.timedelta(seconds=5),
    points: int = 20,
) -> DataFrame:
    """Trailing 24-hour request totals at ``points`` ticks ``as_of - n*step``.

    Rows are first counted per ``step``-wide bucket (one partial aggregation
    over the data), then each bucket adds its count to the at most ``points``
    ticks whose 24-hour window covers it, and the grid of ticks fills zeros.
    The work after the first aggregation is bounded by ``24h/step + points``.
    """
    as_of = as_timestamp(as_of)
    step_us = int(step.total_seconds() * 1_000_000)
    day_us = 86_400 * 1_000_000
    if step_us <= 0 or day_us % step_us != 0:
        raise ValueError("step must divide 24 hours")
    per_day = day_us // step_us
    end_us = F.unix_micros(ts_lit(as_of))
    lowest = as_of - step * (points - 1) - _dt.timedelta(days=1)
    d = end_us - F.unix_micros(F.col("ts"))
    # bucket j holds rows with j*step < as_of - ts <= (j+1)*step
    bucket = (F.ceil(d / F.lit(step_us)) - 1).cast("long")
    counts = (
        requests.filter((F.col("ts") >= ts_lit(lowest)) & (F.col("ts") < ts_lit(as_of)))
        .groupBy(bucket.alias("j"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # tick n counts buckets n .. n + per_day - 1
    spread = counts.select(
        F.explode(
            F.sequence(
                F.greatest(F.lit(0).cast("long"), F.col("j") - F.lit(per_day - 1)),
                F.least(F.lit(points - 1).cast("long"), F.col("j")),
            )
        ).alias("tick_no"),
        "n",
    )
    per_tick = spread.groupBy("tick_no").agg(F.sum("n").alias("requests"))
    spark = requests.sparkSession
    grid = spark.range(points).withColumnRenamed("id", "tick_no")
    out = grid.join(per_tick, "tick_no", "left")
    return out.select(
        F.timestamp_micros(end_us - F.col("tick_no") * F.lit(step_us)).alias("tick"),
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
    ).orderBy(F.desc("tick"))


def approx_unique_ips_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per UTC day.

    The sketch merges associatively, so the estimate does not depend on input
    order or partitioning; ``rsd`` 0.01 keeps estimates well inside 5 percent.
    """
    return requests.groupBy(utc_date(F.col("ts")).alias("event_date")).agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("approx_unique_ips")
    )


def approx_top_paths(requests: DataFrame, support: float = 0.005) -> DataFrame:
    """Heavy-hitter paths above ``support`` of all requests.

    Pass one finds candidates with Spark's frequent-items sketch (every path
    above ``support`` is a candidate; at most about ``1/support`` candidates,
    so the list has a fixed size bound and is broadcast). Pass two counts only
    the candidates and keeps those above ``support`` of the total, so memory
    never holds a count for every distinct path.
    """
    candidates = (
        requests.freqItems(["path"], support)
        .select(F.explode("path_freqItems").alias("path"))
        .distinct()
        .withColumn("_candidate", F.lit(True))
    )
    # Non-candidates collapse into one NULL group (folded map-side), so the
    # grouped result has at most (candidates + 1) rows and carries the total.
    tagged = requests.select("path").join(F.broadcast(candidates), "path", "left")
    grouped = tagged.groupBy(
        F.when(F.col("_candidate"), F.col("path")).alias("path")
    ).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return (
        grouped.withColumn("_total", total)
        .filter(F.col("path").isNotNull() & (F.col("_n") > F.col("_total") * F.lit(support)))
        .select("path", F.col("_n").cast("double").alias("approx_requests"))
    )


# ---------------------------------------------------------------------------
# Rollup by minute: what dashboards need of the requests, in one pass

ROLLUP_SUMS = ["requests", "total_bytes", "timed", "total_time", "errors"]


def minute_rollup(requests: DataFrame) -> DataFrame:
    """Sums per minute and value of path, address and status code: minute, kind, label and ROLLUP_SUMS."""
    kinds = {"path": "path", "ip": "ip", "status": "status_code"}
    labels = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("label")) for kind, c in kinds.items()))
    slim = requests.select(F.date_trunc("minute", "ts").alias("minute"), "bytes_sent", "response_time", "status_code", F.inline(labels))
    return slim.groupBy("minute", "kind", "label").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("long").alias("total_bytes"),
        F.count("response_time").alias("timed"),
        F.coalesce(F.sum("response_time"), F.lit(0.0)).alias("total_time"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
    )


def added_rollups(rollups: DataFrame) -> DataFrame:
    """One row for each minute, kind and label from the rollups of several sets of requests."""
    return rollups.groupBy("minute", "kind", "label").agg(*(F.sum(name).alias(name) for name in ROLLUP_SUMS))


def rollup_of_range(rollup: DataFrame, requests: DataFrame, range_name: str = "24h", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sums per kind and label over the range that ``filter_time_range`` keeps.

    Whole minutes come from the rollup. Of ``requests`` only those of the minute
    are read in which the range begins, if it begins within one.
    """
    since = since_instant(as_of, range_name)
    if since is not None:
        first = since.replace(second=0, microsecond=0)
        if first < since:
            first += _dt.timedelta(minutes=1)
            opening = filter_time_range(requests, range_name, as_of).where(F.col("ts") < ts_lit(first))
            if "event_date" in requests.columns:
                opening = opening.where(F.col("event_date") <= F.lit(first.date()))
            rollup = rollup.where(F.col("minute") >= ts_lit(first)).unionByName(minute_rollup(opening))
        else:
            rollup = rollup.where(F.col("minute") >= ts_lit(first))
    return rollup.groupBy("kind", "label").agg(*(F.sum(name).alias(name) for name in ROLLUP_SUMS))


def stats_of_rollup(rollup: DataFrame) -> DataFrame:
    """``traffic_stats`` from sums per kind and label."""
    own = F.col("kind") == "status"  # each request counts once a kind

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(own, F.col(name))), F.lit(0))

    return rollup.agg(
        total("requests").alias("total_requests"),
        F.count_if(F.col("kind") == "ip").alias("unique_ips"),
        total("total_bytes").alias("total_bytes"),
        F.coalesce(F.try_divide(total("total_time"), total("timed")), F.lit(0.0)).alias("avg_response"),
        F.coalesce(F.try_divide(total("errors") * F.lit(100.0), total("requests")), F.lit(0.0)).alias("error_rate"),
    )


def top_of_rollup(rollup: DataFrame, kind: str, k: int | None = 10) -> DataFrame:
    """The labels of one kind with the most requests, ties by label; all of them without ``k``."""
    rows = rollup.where(F.col("kind") == kind).select("label", "requests").orderBy(F.desc("requests"), "label")
    return rows if k is None else rows.limit(k)
