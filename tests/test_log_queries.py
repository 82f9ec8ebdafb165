"""Queries over a small folder of log tables, against values worked out by hand. All log lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from edgewatch.operators import traffic as TR
from edgewatch.plans import jobs as J
from edgewatch.plans import queries as Q
from edgewatch.sources import tables as T

NEW, OLD, UNLISTED = "/logs/access.log", "/logs/access.log.1", "/logs/other.log"
BANS, PACKETS = "/logs/bans.log", "/logs/firewall.log"


def request(ip: str, time: str, path: str, status: int, size: int, agent: str = "browser/1.0", seconds: str = "") -> str:
    return f'{ip} - - [{time} +0000] "GET {path} HTTP/1.1" {status} {size} "-" "{agent}"{seconds}'


ACCESS = [
    (NEW, 1, request("10.1.2.3", "08/Jan/2026:10:00:00", "/a?x=1", 200, 1000, seconds=" 0.6")),
    (NEW, 2, request("10.1.2.3", "08/Jan/2026:10:00:01", "/a", 200, 500)),
    (NEW, 2, request("10.1.2.3", "08/Jan/2026:10:00:01", "/a", 200, 500)),  # delivered twice
    (NEW, 3, request("10.1.9.9", "08/Jan/2026:11:00:00", "/b", 404, 0, "nikto/2")),
    (NEW, 4, request("10.200.0.1", "08/Jan/2026:12:00:00", "/etc/passwd", 403, 0, "sqlmap/1")),
    (NEW, 5, request("10.1.9.9", "08/Jan/2026:13:00:00", "/q--1", 200, 0)),
    (NEW, 6, ""),
    (NEW, 7, "half a li"),
    (NEW, 8, request("10.1.9.8", "08/Jan/2026:14:00:00", "/b", 200, 100)),
    (OLD, 1, request("10.1.2.3", "05/Jan/2026:09:00:00", "/b", 500, 700)),
    (OLD, 2, request("10.200.0.1", "06/Jan/2026:10:00:00", "/q--1", 200, 0)),
    (UNLISTED, 1, " "),
]
BAN = [(BANS, 1, "2026-01-08 11:00:05,001 fail2ban.actions [7]: NOTICE  [web] Ban 10.1.9.9")]
FIREWALL = [
    (PACKETS, n, f"Jan  8 15:00:0{n} h kernel: [UFW {action}] SRC={ip} DST=198.51.100.1 PROTO=TCP SPT=1 DPT=22")
    for n, (action, ip) in enumerate([("BLOCK", "10.200.0.1"), ("BLOCK", "10.200.0.1"), ("ALLOW", "10.1.2.3")], 1)
]
FILES = [
    (NEW, "h1", "access", 0, dt.datetime(2026, 1, 8, 15)),
    (OLD, "h1", "access", 0, dt.datetime(2026, 1, 7)),
    (BANS, "h1", "ban", 0, dt.datetime(2026, 1, 8, 15)),
    (PACKETS, "h1", "firewall", 0, dt.datetime(2026, 1, 8, 16)),
]
NETWORKS = [("10.1.0.0/16", "Wide", "WW", "W", 1.0, 2.0), ("10.1.2.0/24", "Narrow", "NN", "N", 0.0, 4.0)]


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("logs"))
    tables = {
        "access_lines": ACCESS, "ban_lines": BAN, "firewall_lines": FIREWALL, "log_files": FILES, "geo_networks": NETWORKS,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, T.SCHEMAS[name]).coalesce(1).write.parquet(T.table_path(folder, name))
    return folder


def rows(frame, *columns) -> list[tuple]:
    return [tuple(row) for row in (frame.select(*columns) if columns else frame).collect()]


def at(hour: int, minute: int = 0, second: int = 0, day: int = 8) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, minute, second)


def test_lines_and_their_quality(spark, logs):
    lines = rows(Q.read_log_lines(spark, logs), "kind", "host", "file", "file_order", "line_no")
    expected = [("access", "h1", NEW, 2, n) for n in range(1, 9)] + [("access", "h1", OLD, 1, n) for n in (1, 2)]
    expected += [("access", None, UNLISTED, 1, 1), ("ban", "h1", BANS, 1, 1)]
    expected += [("firewall", "h1", PACKETS, 1, n) for n in (1, 2, 3)]
    assert sorted(lines, key=str) == sorted(expected, key=str)
    assert set(rows(Q.ingest_quality_report(spark, logs))) == {
        (NEW, "h1", 9, 8, 1, 6, 1, 1, 0, 0), (OLD, "h1", 2, 2, 0, 2, 0, 0, 0, 0), (UNLISTED, None, 1, 1, 0, 0, 1, 0, 0, 0),
    }


def test_traffic(spark, logs):
    assert rows(Q.traffic_stats(spark, logs)) == [(6, 4, 1600, pytest.approx(0.1), pytest.approx(100 / 3))]
    assert rows(Q.top_ips(spark, logs)) == [("10.1.2.3", 2), ("10.1.9.9", 2), ("10.1.9.8", 1), ("10.200.0.1", 1)]
    assert rows(Q.top_paths(spark, logs)) == [("/a", 2), ("/b", 2), ("/etc/passwd", 1), ("/q--1", 1)]
    assert rows(Q.status_codes(spark, logs)) == [("200", 4), ("403", 1), ("404", 1)]
    assert rows(Q.status_code_share(spark, logs)) == [
        ("200", "2xx", 4, pytest.approx(200 / 3)), ("403", "4xx", 1, pytest.approx(50 / 3)), ("404", "4xx", 1, pytest.approx(50 / 3)),
    ]
    shares = [(1, "10.1.2.3", 2, 100 / 3), (2, "10.1.9.9", 2, 100 / 3), (3, "10.1.9.8", 1, 50 / 3), (4, "10.200.0.1", 1, 50 / 3)]
    assert rows(Q.top_ip_share(spark, logs)) == [(*row, pytest.approx(share)) for *row, share in shares]
    daily = {row.event_date.day: (row.total_requests, row.total_bytes) for row in Q.daily_traffic_stats(spark, logs).collect()}
    assert daily == {5: (1, 700), 6: (1, 0), 8: (6, 1600)}


@pytest.mark.parametrize(("range_name", "as_of", "kept"), [
    ("24h", at(0, day=9), 6), ("24h", at(10, 0, 1, day=9), 5), ("7d", at(9, day=12), 8), ("7d", at(9, 0, 1, day=12), 7),
    ("all", at(0, day=9), 8), ("fortnight", at(0, day=9), 6),
])
def test_range_starts_at_its_first_instant_and_has_no_end(spark, logs, range_name, as_of, kept):
    assert TR.filter_time_range(Q.parse_access_log(spark, logs), range_name, as_of).count() == kept


THREATS = [
    ("10.1.9.9", "/q--1", "sql_injection", "critical", 90, at(13)),
    ("10.200.0.1", "/etc/passwd", "path_traversal", "high", 80, at(12)),
    ("10.200.0.1", "/etc/passwd", "scanner_bot", "medium", 60, at(12)),
    ("10.1.9.9", "/b", "scanner_bot", "medium", 60, at(11)),
    ("10.200.0.1", "/q--1", "sql_injection", "critical", 90, at(10, day=6)),
]


def test_threats(spark, logs):
    recent = rows(Q.recent_threats(spark, logs), "rank", "ip", "path", "threat_type", "severity", "score", "ts")
    assert recent == [(n, *threat) for n, threat in enumerate(THREATS, 1)]
    assert rows(Q.security_stats(spark, logs)) == [(4, 1, 2, "scanner_bot")]
    assert rows(Q.top_threat_type(spark, logs)) == [("scanner_bot", 2)]
    assert rows(Q.top_attackers(spark, logs)) == [("10.1.9.9", 150), ("10.200.0.1", 140)]
    assert rows(Q.top_attackers_from_logs(spark, logs), "ip", "total_score") == [("10.1.9.9", 150), ("10.200.0.1", 140)]
    assert rows(Q.attacker_relative_score(spark, logs)) == [
        (1, "10.1.9.9", 150, 100.0), (2, "10.200.0.1", 140, pytest.approx(280 / 3)),
    ]
    assert set(rows(Q.daily_threat_trend(spark, logs))) == {
        (dt.date(2026, 1, 6), "sql_injection", 1, 1, 90), (dt.date(2026, 1, 8), "sql_injection", 1, 1, 90),
        (dt.date(2026, 1, 8), "path_traversal", 1, 1, 80), (dt.date(2026, 1, 8), "scanner_bot", 2, 2, 120),
    }
    assert set(rows(Q.scanner_activity(spark, logs))) == {("nikto", 1, 1, at(11), at(11)), ("sqlmap", 1, 1, at(12), at(12))}


def sections(report) -> dict[str, list[tuple]]:
    found: dict[str, list[tuple]] = {}
    for row in report.orderBy("section", "rank").collect():
        found.setdefault(row.section, []).append((row.label, row.value, *([row.detail] if row.detail is not None else [])))
        assert row.rank == len(found[row.section])
    return found


def test_reports(spark, logs):
    shared = {
        "top_paths": [("/a", "2"), ("/b", "2"), ("/etc/passwd", "1"), ("/q--1", "1")],
        "top_ips": [("10.1.2.3", "2"), ("10.1.9.9", "2"), ("10.1.9.8", "1"), ("10.200.0.1", "1")],
    }
    assert sections(J.report_summary(spark, logs)) == shared | {
        "summary": [("requests", "6"), ("unique_ips", "4"), ("bytes", "1600"), ("error_rate", "33.33")],
        "threats": [(ip, kind, f"{severity} {score}") for ip, _, kind, severity, score, _ in THREATS],
    }
    assert sections(J.report_full(spark, logs)) == shared | {
        "summary": [("requests", "6"), ("unique_ips", "4"), ("bandwidth", "1.6KB"), ("error_rate", "33.3%")],
        "security": [("total_events", "4"), ("critical_events", "1"), ("unique_attackers", "2"), ("top_threat_type", "scanner_bot")],
        "status_codes": [("200", "4"), ("403", "1"), ("404", "1")],
        "threats": [
            (ip, path, f"{kind.replace('_', ' ')} {severity} {score}") for ip, path, kind, severity, score, _ in THREATS
        ],
    }
