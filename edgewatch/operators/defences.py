"""What several defences say about the same addresses: requests in spite of a ban, port scans, shared incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewatch.operators.activity import bursts, in_bursts
from edgewatch.operators.bans import ban_spans

_DAY = 86_400_000_000


def _day(micros: Column) -> Column:
    return F.floor(micros / F.lit(_DAY))


def requests_while_banned(requests: DataFrame, ban_events: DataFrame, files: DataFrame) -> DataFrame:
    """Per address the web requests it sent while it was banned somewhere, and how many hosts they reached.

    Bans that were lifted are cut into days and merged there, so that a request
    meets at most one span of its own day. Of those that hold for good only the first
    counts. Hosts of files that are not in the inventory are left out.
    """
    spans = ban_spans(ban_events)
    for_good = F.min(F.when(F.col("banned_until").isNull(), F.col("banned_from")))
    banned = spans.groupBy("ip").agg(for_good.alias("_since"))

    start, stop = F.unix_micros("banned_from"), F.unix_micros("banned_until")
    days = spans.where(start < stop).select(
        "ip", start.alias("_from"), stop.alias("_until"), F.explode(F.sequence(_day(start), _day(stop - 1))).alias("_day")
    )
    days = days.withColumn("_from", F.greatest("_from", F.col("_day") * _DAY))
    days = days.withColumn("_until", F.least("_until", (F.col("_day") + 1) * _DAY)).distinct()
    before = Window.partitionBy("ip", "_day").orderBy("_from", "_until").rowsBetween(Window.unboundedPreceding, -1)
    new = F.coalesce(F.col("_from") > F.max("_until").over(before), F.lit(True)).cast("int")
    number = F.sum("_new").over(Window.partitionBy("ip", "_day").orderBy("_from", "_until"))
    days = days.withColumn("_new", new).withColumn("_span", number)
    days = days.groupBy("ip", "_day", "_span").agg(F.min("_from").alias("_from"), F.max("_until").alias("_until")).drop("_span")

    at = F.unix_micros("ts")
    suspects = requests.select("ip", "ts", "file", at.alias("_at"), _day(at).alias("_day")).join(banned, "ip")
    own, span = suspects.alias("r"), days.alias("d")
    same = (F.col("r.ip") == F.col("d.ip")) & (F.col("r._day") == F.col("d._day"))
    inside = (F.col("r._at") >= F.col("d._from")) & (F.col("r._at") < F.col("d._until"))
    hits = own.join(span, same & inside, "left").where(F.col("d._from").isNotNull() | (F.col("r.ts") >= F.col("r._since")))
    hits = hits.select("r.ip", "r.ts", "r.file").join(files.select("file", "host"), "file", "left")
    return hits.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.min("ts").alias("first_request"),
        F.max("ts").alias("last_request"),
    )


def _many_values(seen: DataFrame, least: int, window: int) -> DataFrame:
    """Times (ip, ts) in some stretch of ``window`` microseconds with at least ``least`` distinct values.

    ``seen`` has distinct rows (ip, ts, value). A value counts for a stretch where it
    comes up first: for stretches that begin after it was last seen, up to now. So
    each sighting opens and closes one interval of beginnings, and a running
    sum of openings and closings is the number of distinct values. Each day of an address
    is judged on its own, with copies of the rows just before and after it.
    """
    at, day = F.unix_micros("ts"), max(_DAY, window)
    days = F.array_distinct(F.array(*(F.floor((at + shift) / F.lit(day)) for shift in (-window, 0, window))))
    near = seen.select("ip", "value", at.alias("_at"), F.explode(days).alias("_day"))
    last = F.lag("_at").over(Window.partitionBy("ip", "_day", "value").orderBy("_at"))
    opens = F.greatest(last + 1, F.col("_at") - window)
    steps = F.array(
        F.struct(opens.alias("_at"), F.lit(1).alias("_step"), F.lit(False).alias("_seen")),
        F.struct((F.col("_at") + 1).alias("_at"), F.lit(-1).alias("_step"), F.lit(False).alias("_seen")),
        F.struct("_at", F.lit(0).alias("_step"), F.lit(True).alias("_seen")),
    )
    near = near.withColumn("_steps", steps).select("ip", "_day", F.inline("_steps"))
    near = near.groupBy("ip", "_day", "_at").agg(F.sum("_step").alias("_step"), F.max("_seen").alias("_seen"))
    order = Window.partitionBy("ip", "_day").orderBy("_at")
    near = near.withColumn("_full", F.col("_seen") & (F.sum("_step").over(order) >= least))
    near = near.withColumn("_suspect", F.max("_full").over(order.rangeBetween(-window, 0)))
    own = F.col("_day") == F.floor(F.col("_at") / F.lit(day))
    return near.where(F.col("_seen") & F.col("_suspect") & own).select("ip", F.timestamp_micros("_at").alias("ts"))


def firewall_port_scans(packets: DataFrame, min_ports: int = 10, window_seconds: int = 60) -> DataFrame:
    """Runs of packets of one source that reach ``min_ports`` distinct ports within the window."""
    packets = packets.where("dst_port != ''").select(F.col("src_ip").alias("ip"), "ts", "dst_port", "dst_ip")
    seen = packets.select("ip", "ts", F.col("dst_port").alias("value")).distinct()
    suspects = packets.join(_many_values(seen, min_ports, window_seconds * 1_000_000), ["ip", "ts"])
    scans = in_bursts(suspects, ["ip"], window_seconds).groupBy(F.col("ip").alias("src_ip"), "started_at", "ended_at")
    return scans.agg(
        F.count_distinct("dst_port").alias("ports"),
        F.count_distinct("dst_ip").alias("targets"),
        F.count(F.lit(1)).alias("packets"),
    )


def evidence(threats: DataFrame, ban_events: DataFrame, packets: DataFrame) -> DataFrame:
    """What web, ban and firewall logs hold against addresses: ip, ts, source, detail, score."""
    web = threats.select("ip", "ts", F.lit("web").alias("source"), F.col("threat_type").alias("detail"), F.col("score").cast("long"))
    ban = ban_events.where("action = 'Ban'").select("ip", "ts", F.lit("ban").alias("source"), F.col("jail").alias("detail"), F.lit(0).cast("long").alias("score"))
    blocks = packets.where("action = 'BLOCK'").select(
        F.col("src_ip").alias("ip"), "ts", F.lit("firewall").alias("source"), F.col("dst_port").alias("detail"), F.lit(0).cast("long").alias("score")
    )
    return web.unionByName(ban).unionByName(blocks)


def cross_source_incidents(found: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Runs of evidence against one address that come from at least two of web, ban and firewall."""
    counts = {"threat_events": "web", "bans": "ban", "firewall_blocks": "firewall"}
    parts = [F.count_if(F.col("source") == source).alias(f"_{name}") for name, source in counts.items()]
    sums = [F.sum(f"_{name}").alias(name) for name in counts]
    runs = bursts(found, ["ip"], gap_seconds, [*parts, F.sum("score").alias("_score")], [*sums, F.sum("_score").alias("total_score")])
    sources = sum(F.when(F.col(name) > 0, 1).otherwise(0) for name in counts)
    return runs.where(sources >= 2).select("ip", "started_at", "ended_at", "threat_events", "total_score", "bans", "firewall_blocks")
