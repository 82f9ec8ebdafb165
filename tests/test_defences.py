"""Requests during bans, port scans and incidents against plain Python versions. All events are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from edgewatch.operators import defences as D
from edgewatch.operators.activity import in_bursts

START = dt.datetime(2026, 1, 1, 23, 0)
BANS = "host string, ip string, jail string, ts timestamp, file string, line_no long, modified_at timestamp, action string"
PACKETS = "src_ip string, dst_ip string, dst_port string, ts timestamp, action string"


def second(n: float) -> dt.datetime:
    return START + dt.timedelta(seconds=n)


def test_requests_while_banned_equal_brute_force(spark):
    draw = random.Random(8)
    events, requests = [], []
    for line in range(400):
        host = draw.choice(["h1", "h2", None])
        action = draw.choice(["Ban", "Ban", "Unban", "Found"])
        moment = second(line * 900 - draw.choice([0, 0, 0, 5000]))  # some lines are written late
        events.append((host, draw.choice("abcd"), draw.choice("xy"), moment, f"log-{host}", line, None, action))
    events += [("h1", "e", "x", second(0), "log-e", 1, None, "Ban"), ("h1", "e", "x", second(500), "log-e", 2, None, "Unban")]
    for n in range(800):
        requests.append((draw.choice("abcdz"), second(draw.randrange(400 * 900)), f"web-{n % 5}"))
    requests += [("e", second(n), "web-0") for n in (-1, 0, 499, 500)]

    spans = []
    for n, (host, ip, jail, ts, _, _, _, action) in enumerate(events):
        if action == "Ban":
            later = (e[3] for e in events[n + 1 :] if e[:3] == (host, ip, jail) and e[7] == "Unban")
            spans.append((ip, ts, next(later, dt.datetime.max)))
    hits = defaultdict(list)
    for ip, ts, file in requests:
        if any(ip == own and start <= ts < stop for own, start, stop in spans):
            hits[ip].append((ts, file))
    expected = {  # web-0 is not in the inventory
        (ip, len(own), len({f for _, f in own} - {"web-0"}), min(own)[0], max(own)[0]) for ip, own in hits.items()
    }
    found = D.requests_while_banned(
        spark.createDataFrame(requests, "ip string, ts timestamp, file string"),
        spark.createDataFrame(events, BANS),
        spark.createDataFrame([(f"web-{n}", f"host-{n}") for n in range(1, 5)], "file string, host string"),
    )
    assert set(map(tuple, found.collect())) == expected
    assert ("e", 2, 0, second(0), second(499)) in expected


def test_port_scans_equal_brute_force(spark):
    draw = random.Random(9)
    packets = []
    for ip in "abcdef":
        ports = draw.choice([3, 8, 30])
        for _ in range(250):
            packets.append((ip, f"10.0.0.{draw.randrange(4)}", str(draw.randrange(ports)), second(draw.randrange(7200)), "BLOCK"))
    packets += [("g", "t", str(n), second(3540 + 12 * n), "ALLOW") for n in range(6)] + [("g", "t", "", second(3540), "BLOCK")] * 9
    packets += [("h", "t", "22", second(n), "BLOCK") for n in range(100)]

    expected = []
    for ip in "abcdefgh":
        own = sorted((p[3], p[2], p[1]) for p in packets if p[0] == ip and p[2])
        suspects = set()
        for start, _, _ in own:
            inside = [n for n, p in enumerate(own) if 0 <= (p[0] - start).total_seconds() <= 60]
            if len({own[n][1] for n in inside}) >= 6:
                suspects.update(inside)
        scan = []
        for n in [*sorted(suspects), None]:
            if scan and (n is None or (own[n][0] - scan[-1][0]).total_seconds() > 60):
                expected.append((ip, scan[0][0], scan[-1][0], len({p[1] for p in scan}), len({p[2] for p in scan}), len(scan)))
                scan = []
            if n is not None:
                scan.append(own[n])
    found = D.firewall_port_scans(spark.createDataFrame(packets, PACKETS), min_ports=6)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert len(expected) > 5 and ("g", second(3540), second(3600), 6, 1, 6) in expected


def test_incidents_need_two_sources(spark):
    threats = spark.createDataFrame(
        [("a", second(0), "XSS", 30), ("a", second(1800), "XSS", 40), ("b", second(0), "XSS", 5), ("c", second(0), "XSS", 7)],
        "ip string, ts timestamp, threat_type string, score int",
    )
    bans = spark.createDataFrame(
        [("h", "a", "x", second(3600), "f", 1, None, "Ban"), ("h", "b", "x", second(1801), "f", 2, None, "Ban"), ("h", "c", "x", second(9), "f", 3, None, "Unban")],
        BANS,
    )
    packets = spark.createDataFrame(
        [("a", "t", "22", second(9000), "BLOCK"), ("b", "t", "22", second(1900), "BLOCK"), ("c", "t", "22", second(10), "ALLOW")], PACKETS
    )
    found = D.evidence(threats, bans, packets)
    rows = sorted(map(tuple, D.cross_source_incidents(found).collect()))
    assert rows == [("a", second(0), second(3600), 2, 70, 1, 0), ("b", second(1801), second(1900), 0, 0, 1, 1)]
    members = in_bursts(found, ["ip"], 1800).where("ip = 'a'").orderBy("ts").select("source", "started_at").collect()
    assert [tuple(row) for row in members] == [("web", second(0)), ("web", second(0)), ("ban", second(0)), ("firewall", second(9000))]
