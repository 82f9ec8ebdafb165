import datetime as dt

from conftest import lines_df

from edgewatch.operators import bans as B
from edgewatch.operators import firewall as FW
from edgewatch.operators import parsing as P

BAN_LINES = [
    "2024-01-30 10:00:00,001 fail2ban.actions [7]: NOTICE  [sshd] Ban 192.0.2.1",
    "2024-01-30 10:00:01,001 fail2ban.actions [7]: NOTICE  [web-auth] Ban 192.0.2.1",
    "2024-01-30 10:00:02,001 fail2ban.actions [7]: NOTICE  [sshd] Unban 192.0.2.1",
    "2024-01-30 10:00:03,001 fail2ban.actions [7]: NOTICE  [mail] Unban 192.0.2.2",
    "2024-01-30 10:00:03,900 fail2ban.actions [7]: NOTICE  [sshd] Ban 192.0.2.2",
    "2024-01-30 10:00:04,001 fail2ban.filter  [7]: INFO    [sshd] Found 192.0.2.3",
    "2024-01-30 10:00:05,001 fail2ban.actions [7]: NOTICE  [sshd] Restore Ban 192.0.2.4",
]
FW_LINES = [
    "Jan 30 10:00:00 h kernel: [UFW BLOCK] SRC=192.0.2.1 DST=198.51.100.1 PROTO=TCP SPT=4000 DPT=22",
    "Jan  5 10:00:01 h kernel: [UFW BLOCK] SRC=192.0.2.1 DST=198.51.100.1 PROTO=ICMP TYPE=8",
    "Jan 30 10:00:02 h kernel: [UFW ALLOW] SRC=192.0.2.2 DST=198.51.100.1 PROTO=UDP SPT=53 DPT=53",
    "Jan 30 10:00:03 h kernel: [UFW AUDIT] SRC=192.0.2.3 DST=198.51.100.1 PROTO=TCP SPT=1 DPT=80",
    "Jan 30 10:00:04 h kernel: [UFW LIMIT BLOCK] SRC=192.0.2.4 DST=198.51.100.1 PROTO=TCP SPT=1 DPT=22",
]


def inventory(spark, file, offset):
    return spark.createDataFrame(
        [(file, "h1", "ban", offset, dt.datetime(2024, 1, 31))],
        "file string, host string, kind string, utc_offset_minutes int, modified_at timestamp",
    )


def test_ban_fixture(spark):
    f = "/var/log/h1/fail2ban.log"
    events = P.parse_ban_log(lines_df(spark, BAN_LINES, f), inventory(spark, f, -480))
    assert events.count() == 5
    first = events.orderBy("line_no").first()
    assert first.ts == dt.datetime(2024, 1, 30, 18, 0, 0)  # local time minus (-8 h)
    stats = B.ban_stats(events).collect()
    assert [(r.host, r.total_bans, r.active_bans, r.total_jails) for r in stats] == [("h1", 3, 1, 3)]
    assert [(r.ip, r.jail) for r in B.active_bans(events).collect()] == [("192.0.2.2", "sshd")]
    by_jail = {(r.jail, r.bans) for r in B.bans_by_jail(events).collect()}
    assert by_jail == {("sshd", 2), ("web-auth", 1)}
    recent = B.recent_ban_events(events, 3).orderBy("pos").collect()
    assert [(r.pos, r.action, r.ip) for r in recent] == [
        (1, "Unban", "192.0.2.1"), (2, "Unban", "192.0.2.2"), (3, "Ban", "192.0.2.2"),
    ]
    episodes = {(r.jail, r.unbanned_at is not None, r.duration_s) for r in B.ban_episodes(events).collect()}
    assert episodes == {("sshd", True, 2), ("web-auth", False, None), ("sshd", False, None)}


def test_firewall_fixture(spark):
    f = "/var/log/h1/ufw.log"
    as_of = dt.datetime(2024, 1, 31)
    events = P.parse_firewall_log(lines_df(spark, FW_LINES, f), inventory(spark, f, None), as_of)
    assert events.count() == 4
    assert [tuple(r) for r in FW.firewall_stats(events).collect()] == [(2, 1)]
    assert [tuple(r) for r in FW.firewall_blocked_ports(events).collect()] == [("22", 1)]
    recent = P.parse_firewall_log(lines_df(spark, FW_LINES, f), inventory(spark, f, None), as_of,
                                  since=as_of - dt.timedelta(hours=24))
    assert [tuple(r) for r in FW.firewall_stats(recent).collect()] == [(1, 1)]


def test_icmp_error_takes_last_field_set(spark):
    line = ("Dec 25 11:53:19 g kernel: [UFW BLOCK] SRC=198.18.55.146 DST=192.0.2.1 PROTO=ICMP TYPE=3 "
            "[SRC=192.0.2.1 DST=198.18.55.146 PROTO=UDP SPT=22 DPT=63457 ]")
    f = "/var/log/h1/ufw.log"
    row = P.parse_firewall_log(lines_df(spark, [line], f), inventory(spark, f, None), dt.datetime(2026, 1, 9)).first()
    assert (row.src_ip, row.dst_ip, row.proto, row.src_port, row.dst_port) == (
        "192.0.2.1", "198.18.55.146", "UDP", "22", "63457")
    assert row.ts == dt.datetime(2025, 12, 25, 11, 53, 19)


def test_episodes_same_with_tiny_chunks(spark, data_root):
    from edgewatch.sources import tables as T

    d = f"{data_root}/odd"
    events = P.parse_ban_log(T.ban_lines(spark, d), T.log_files(spark, d)).filter(
        P.F.col("action").isin("Ban", "Unban")
    )
    big = B.next_in_group(events, ["host", "ip", "jail"], P.F.struct("action", "ts"))
    tiny = B.next_in_group(events, ["host", "ip", "jail"], P.F.struct("action", "ts"), chunk_lines=3)
    key = ["file", "line_no", "_next"]
    assert sorted(map(tuple, big.select(*key).collect())) == sorted(map(tuple, tiny.select(*key).collect()))
    # brute force: next event of the same group in (file order, line) order
    rows = sorted(events.collect(), key=lambda r: (r.modified_at is None, r.modified_at, r.file, r.line_no))
    expected = {}
    for i, r in enumerate(rows):
        nxt = next((x for x in rows[i + 1:] if (x.host, x.ip, x.jail) == (r.host, r.ip, r.jail)), None)
        expected[(r.file, r.line_no)] = None if nxt is None else (nxt.action, nxt.ts)
    got = {(r.file, r.line_no): (None if r._next is None else (r._next.action, r._next.ts)) for r in tiny.collect()}
    assert got == expected


def test_recent_events_limit_runs_before_the_shuffle(spark, data_root):
    from edgewatch.sources import tables as T

    d = f"{data_root}/odd"
    events = P.parse_ban_log(T.ban_lines(spark, d), T.log_files(spark, d))
    plan = B.recent_ban_events(events, 20)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
