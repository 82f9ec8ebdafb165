"""Changes over weeks: hours whose traffic was far from usual, and visitors who come back.

Requests are summed up by file and hour, or by visitor and week, before anything
else, so a busy host or visitor costs a few rows a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewatch.config import DEFAULT_AS_OF, ts_lit

METRICS = ["requests", "errors"]


def hourly_traffic(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Requests and errors (status 400 or higher) per host and hour; files that the inventory lacks form a host NULL."""
    per_file = requests.groupBy("file", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 400).alias("errors")
    )
    located = per_file.join(files.select("file", "host"), "file", "left")
    return located.groupBy("host", "hour").agg(*(F.sum(name).alias(name) for name in METRICS))


def _median(values: Column, count: int) -> Column:
    """The median of an array of ``count`` numbers; null if it has too few."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.lit((count - 1) // 2)) + F.get(ordered, F.lit(count // 2))) / 2


def traffic_anomalies(hourly: DataFrame, history_days: int = 14, factor: float = 5, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hours in which a host's requests or errors were far from those of the same hour on the days before.

    ``usual`` is the median over ``history_days`` days and ``spread`` the median
    distance from it, at least 1. An hour stands out if it differs from usual by
    more than ``factor`` times the spread. Hours without requests count as 0, and
    are judged too. A host is judged once it has a whole history.
    """
    hour = F.expr("interval 1 hour")
    last = F.date_trunc("hour", ts_lit(as_of)) - hour
    complete = hourly.where(F.col("hour") <= last)
    begun = complete.groupBy("host").agg(F.min("hour").alias("first"))
    silent = begun.select("host", F.explode(F.sequence("first", last, hour)).alias("hour"), *(F.lit(0).alias(name) for name in METRICS))
    every = complete.unionByName(silent).groupBy("host", "hour").agg(*(F.sum(name).alias(name) for name in METRICS))
    values = every.select("host", "hour", F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS))))
    same_hour = Window.partitionBy("host", "metric", F.hour("hour")).orderBy("hour")
    judged = (
        values.withColumn("_before", F.collect_list("value").over(same_hour.rowsBetween(-history_days, -1)))
        .where(F.size("_before") == history_days)
        .withColumn("usual", _median(F.col("_before"), history_days))
        .withColumn("_distances", F.transform("_before", lambda value: F.abs(value - F.col("usual"))))
        .withColumn("spread", F.greatest(F.lit(1.0), _median(F.col("_distances"), history_days)))
    )
    unusual = judged.where(F.abs(F.col("value") - F.col("usual")) > F.lit(factor) * F.col("spread"))
    return unusual.select("host", "hour", "metric", "value", "usual", "spread")


def visitor_retention(requests: DataFrame) -> DataFrame:
    """How many visitors of each first week, a pair of address and agent, come back so many weeks later.

    Weeks start on Monday. Requests may repeat. ``share_pct`` is the share of all
    visitors with that first week.
    """
    weeks = requests.groupBy("ip", "user_agent").agg(F.collect_set(F.date_trunc("week", "ts").cast("date")).alias("weeks"))
    visits = weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    later = F.floor(F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later")
    counts = visits.groupBy("first_week", later).agg(F.count(F.lit(1)).alias("visitors"))
    # One row for each pair of weeks; the first week itself holds all its visitors.
    everyone = F.max("visitors").over(Window.partitionBy("first_week"))
    return counts.withColumn("share_pct", F.col("visitors") * F.lit(100.0) / everyone)
