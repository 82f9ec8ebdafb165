"""Unusual hours and returning visitors against plain Python versions. All requests are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import median

from edgewatch.operators import trends

START = dt.datetime(2026, 1, 1, 5)
HOUR = dt.timedelta(hours=1)


def test_anomalies_equal_plain_version(spark):
    draw = random.Random(3)
    as_of = START + 24 * HOUR * 9 + dt.timedelta(minutes=30)
    requests = []
    for file, begins in [("a", 0), ("a2", 30), ("b", 50), ("unlisted", 0), ("late", 9 * 24 + 1)]:
        for hour in range(begins, 10 * 24):
            count = draw.choice([3, 4, 5, 5, 6]) if hour % 67 else draw.choice([0, 40])
            for _ in range(count):
                moment = START + hour * HOUR + dt.timedelta(seconds=draw.randrange(3600))
                requests.append((file, moment, draw.choice([200] * 9 + [399, 400, 500]) if hour % 71 else 503))
    hosts = {"a": "h1", "a2": "h1", "b": "h2", "late": "h3"}

    values = defaultdict(Counter)
    for file, moment, status in requests:
        hour = moment.replace(minute=0, second=0)
        values[hosts.get(file), "requests"][hour] += 1
        values[hosts.get(file), "errors"][hour] += status >= 400
    expected = set()
    for (host, metric), counts in values.items():
        hour = min(counts) + 4 * 24 * HOUR
        while hour + HOUR <= as_of:
            before = [counts[hour - day * 24 * HOUR] for day in range(1, 5)]
            usual = median(before)
            spread = max(1.0, median(abs(value - usual) for value in before))
            if abs(counts[hour] - usual) > 3 * spread:
                expected.add((host, hour, metric, counts[hour], usual, spread))
            hour += HOUR

    hourly = trends.hourly_traffic(
        spark.createDataFrame(requests, "file string, ts timestamp, status_code int"),
        spark.createDataFrame(list(hosts.items()), "file string, host string"),
    )
    found = [tuple(row) for row in trends.traffic_anomalies(hourly, 4, 3, as_of).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert {row[0] for row in expected} == {"h1", "h2", None}
    assert any(row[3] == 0 and row[2] == "requests" for row in expected)  # an outage
    assert trends.traffic_anomalies(hourly.limit(0)).count() == 0


def test_retention_equals_plain_version(spark):
    draw = random.Random(4)
    requests = [
        (draw.choice("abcdefgh"), draw.choice(["x", "y", ""]), START + draw.randrange(24 * 60) * HOUR) for _ in range(90)
    ]
    requests += [("i", "x", dt.datetime(2026, 1, 4, 23, 59, 59)), ("i", "x", dt.datetime(2026, 1, 5))]  # Sunday, Monday
    weeks = defaultdict(set)
    for ip, agent, moment in requests:
        weeks[ip, agent].add(moment.date() - dt.timedelta(days=moment.weekday()))
    counts = Counter((min(own), (week - min(own)).days // 7) for own in weeks.values() for week in own)
    frame = spark.createDataFrame(requests + requests[:9], "ip string, user_agent string, ts timestamp")
    found = [tuple(row) for row in trends.visitor_retention(frame).collect()]
    assert sorted(found) == sorted((first, later, n, n * 100.0 / counts[first, 0]) for (first, later), n in counts.items())
    assert counts[dt.date(2025, 12, 29), 1] > 0
