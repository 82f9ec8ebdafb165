"""Visits, password guessing, probes and percentiles against plain Python versions."""

import datetime as dt
import math
import random
from collections import defaultdict

from edgewatch.operators import activity as AC

START = dt.datetime(2026, 1, 1, 23, 50)


def second(n):
    return START + dt.timedelta(seconds=n)


def runs(times, gap):
    """Sorted times cut where the next one is more than ``gap`` seconds later."""
    found = []
    for t in sorted(times):
        if found and (t - found[-1][-1]).total_seconds() <= gap:
            found[-1].append(t)
        else:
            found.append([t])
    return found


def test_visits_end_after_the_timeout(spark):
    rows = [("a", "x", second(n), "f", k, f"/{k}", s, 10) for k, (n, s) in enumerate(
        [(0, 200), (1800, 404), (3601, 200), (3601, 500), (90000, 200)])]
    rows.append(("a", "y", second(5), "f", 9, "/y", 200, 1))
    frame = spark.createDataFrame(
        rows, "ip string, user_agent string, ts timestamp, file string, line_no long, path string, status_code int, bytes_sent long")
    got = sorted(map(tuple, AC.visitor_sessions(frame).collect()))
    assert got == [
        ("a", "x", second(0), second(1800), 2, 20, 1, "/0", "/1"),
        ("a", "x", second(3601), second(3601), 2, 20, 1, "/2", "/3"),
        ("a", "x", second(90000), second(90000), 1, 10, 0, "/4", "/4"),
        ("a", "y", second(5), second(5), 1, 1, 0, "/y", "/y"),
    ]


def test_guessing_equals_brute_force(spark):
    draw = random.Random(4)
    rows = []
    for ip in "abcdef":
        for _ in range(130):
            code = draw.choice([401, 401, 429, 200, 500])
            rows.append((ip, second(draw.randrange(1500)), "POST", AC.LOGIN_PATH, code))
    rows += [("g", second(n), "POST", AC.LOGIN_PATH, 401) for n in (0, 1, 2, 3, 60)]
    rows += [("h", second(n), "GET", AC.LOGIN_PATH, 401) for n in range(9)]
    expected = []
    for ip in sorted({r[0] for r in rows}):
        own = [r for r in rows if r[0] == ip and r[2] == "POST"]
        times = sorted(r[1] for r in own if r[4] in (401, 429))
        suspect = set()
        for i in range(len(times) - 5):
            if (times[i + 5] - times[i]).total_seconds() <= 60:
                suspect |= set(range(i, i + 6))
        for run in runs([times[i] for i in suspect], 60):
            until = run[-1] + dt.timedelta(seconds=60)
            inside = [r[1] for r in own if r[4] == 200 and run[0] <= r[1] <= until]
            expected.append((ip, run[0], run[-1], len(run), min(inside, default=None)))
    assert len(expected) > 6
    frame = spark.createDataFrame(rows, "ip string, ts timestamp, method string, path string, status_code int")
    got = sorted(AC.brute_force_attacks(frame).collect(), key=lambda r: (r.ip, r.started_at))
    assert list(map(tuple, got)) == expected


def test_probes_match_whole_names(spark):
    probes = {"/Admin/x": "/admin", "/config.php": "/config", "/.env.local": "/.env", "/db": "/db"}
    others = ["/administrator", "/.gitignore", "/shop/admin", "/db\n", "/xenv"]
    rows = [(p, ip, second(0), code) for p in [*probes, *others] for ip, code in (("a", 200), ("a", 404), ("b", 301))]
    frame = spark.createDataFrame(rows, "path string, ip string, ts timestamp, status_code int")
    got = AC.sensitive_path_probes(frame).collect()
    assert {r.path: r.listed for r in got} == probes
    assert {(r.requests, r.sources, r.served) for r in got} == {(3, 2, 1)}


def test_percentiles_are_values_that_occur(spark):
    draw = random.Random(8)
    rows = [("h" if n % 3 else None, f"j{n % 4}", draw.choice([None, draw.randrange(500)])) for n in range(700)]
    groups = defaultdict(list)
    for host, jail, value in rows:
        groups[host, jail].append(value)
    frame = spark.createDataFrame([*rows, ("h", "open", None)], "host string, jail string, duration_s long")
    got = {(r.host, r.jail): tuple(r)[2:] for r in AC.jail_ban_durations(frame).collect()}
    assert got.pop(("h", "open")) == (1, 0, None, None, None)
    for key, values in groups.items():
        known = sorted(v for v in values if v is not None)
        ranks = [known[math.ceil(len(known) * p / 100) - 1] for p in (50, 90, 99)]
        assert got[key] == (len(values), len(known), *ranks)


def test_only_recorded_request_times_count(spark):
    from conftest import lines_df

    from edgewatch.operators import parsing as P

    # Made-up access lines: with a time, with a time of zero, without one, and with a dash.
    line = '192.0.2.7 - - [02/Jan/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "agent"'
    lines = lines_df(spark, [f"{line} 0.250", f"{line} 0.000", line, f"{line} -"])
    requests = P.parse_access_log(lines, ["file", "line_no", "ts", "path", "response_time", "timed"])
    rows = AC.request_latency_daily(requests).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2026, 1, 2), "/a", 2, 0.125, 0.0, 0.25, 0.25)]
