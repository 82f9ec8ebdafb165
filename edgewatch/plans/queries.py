"""Table-level queries: each reads the shipped tables of ``data_dir`` and
returns a lazy DataFrame. Parameters default to the dashboard's choices
(24 hour range, ``as_of`` at the end of the reporting period).

These are the functions a scheduler or notebook calls; the operators they
compose live in :mod:`edgewatch.operators`.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgewatch.config import DEFAULT_AS_OF, prepare_session, run_dir
from edgewatch.operators import activity as AC
from edgewatch.operators import bans as B
from edgewatch.operators import defences as D
from edgewatch.operators import firewall as FW
from edgewatch.operators import parsing as P
from edgewatch.operators import ratelimit as RL
from edgewatch.operators import security as S
from edgewatch.operators import threats as TH
from edgewatch.operators import traffic as TR
from edgewatch.operators import trends as TD
from edgewatch.operators.lines import read_log_lines as _read_log_lines
from edgewatch.operators.profiles import attacker_profiles as _attacker_profiles
from edgewatch.operators.quality import ingest_quality_report as _ingest_quality_report
from edgewatch.plans.sinks import staged
from edgewatch.sources import tables as T


# ---------------------------------------------------------------------------
# Shared inputs


LINE_KEY = ["file", "line_no"]
#: What the headline numbers, the top lists and the status codes are made of.
TRAFFIC_COLUMNS = [*LINE_KEY, "ip", "ts", "path", "status_code", "bytes_sent", "response_time"]


def requests(spark: SparkSession, data_dir: str, columns: list[str] = P.ACCESS_COLUMNS) -> DataFrame:
    """Parsed access-log requests, one per distinct (file, line_no)."""
    prepare_session(spark)
    return P.parse_access_log(T.access_lines(spark, data_dir), columns)


def detected(spark: SparkSession, data_dir: str, detect: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``detect`` makes of each request; redelivered lines count once."""
    prepare_session(spark)
    return detect(P.request_rows(P.dealt(T.access_lines(spark, data_dir)), TH.REQUEST_COLUMNS)).distinct()


def threat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threat events of the parsed requests.

    Repeats are removed from the requests: nearly all of them raise an event, and events are longer.
    """
    prepare_session(spark)
    return TH.security_events(P.parse_access_log(P.dealt(T.access_lines(spark, data_dir)), TH.REQUEST_COLUMNS))


def threat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address, time, type, severity and score of each threat event, for sums over them.

    The long texts are kept as a hash only, which tells redelivered lines from others.
    """
    return detected(spark, data_dir, lambda requests: TH.without_texts(TH.security_events(requests))).drop("texts")


def ban_events(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Parsed intrusion-ban events with file order columns."""
    prepare_session(spark)
    return P.parse_ban_log(T.ban_lines(spark, data_dir), T.log_files(spark, data_dir), since)


def firewall_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Parsed firewall events."""
    prepare_session(spark)
    return P.parse_firewall_log(T.firewall_lines(spark, data_dir), T.log_files(spark, data_dir), as_of, since)


def in_range(spark, data_dir, range_name, as_of, columns: list[str] = TRAFFIC_COLUMNS) -> DataFrame:
    """Parsed requests kept by the range filter."""
    return TR.filter_time_range(requests(spark, data_dir, columns), range_name, as_of)


# ---------------------------------------------------------------------------
# Lines and parsing


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipped access, ban and firewall line once, with kind, host and file order."""
    prepare_session(spark)
    return _read_log_lines(
        T.access_lines(spark, data_dir),
        T.ban_lines(spark, data_dir),
        T.firewall_lines(spark, data_dir),
        T.log_files(spark, data_dir),
    )


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request rows parsed from the shipped access lines."""
    return requests(spark, data_dir)


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines that do not parse, with the reason."""
    prepare_session(spark)
    return P.access_log_rejects(T.access_lines(spark, data_dir))


def normalize_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request target with its normalized path."""
    prepare_session(spark)
    return P.normalize_paths(T.access_lines(spark, data_dir))


def parse_ban_log(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Ban, Unban and Found events of the intrusion-ban log, with host and UTC time."""
    return ban_events(spark, data_dir, since).select(*P.BAN_COLUMNS)


def parse_firewall_log(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """BLOCK, ALLOW and AUDIT packet records of the host firewalls."""
    return firewall_events(spark, data_dir, as_of, since).select(*P.FIREWALL_COLUMNS)


def filter_time_range(spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Parsed requests inside a named trailing range before as_of."""
    return in_range(spark, data_dir, range_name, as_of, P.ACCESS_COLUMNS)


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per access-log file: rows, lines, repeats, parsed lines and rejects by reason."""
    prepare_session(spark)
    return _ingest_quality_report(T.access_lines(spark, data_dir), T.log_files(spark, data_dir))


# ---------------------------------------------------------------------------
# Threat detection


def detect_sql_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that look like SQL injection."""
    return detected(spark, data_dir, TH.detect_sql_injection)


def detect_xss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that look like cross-site scripting."""
    return detected(spark, data_dir, TH.detect_xss)


def detect_path_traversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that try to escape the web root or read system files."""
    return detected(spark, data_dir, TH.detect_path_traversal)


def detect_scanner_bot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests sent by known scanning tools, naming the tool."""
    return detected(spark, data_dir, TH.detect_scanner_bot)


def security_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One threat event per request and matching rule."""
    return threat_events(spark, data_dir)


def request_threat_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: matched rules and their score sum capped at 100."""
    return detected(spark, data_dir, TH.request_threat_score)


# ---------------------------------------------------------------------------
# Traffic


def traffic_stats(spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requests, distinct clients, bytes, mean response time and error rate over a range."""
    return TR.traffic_stats(in_range(spark, data_dir, range_name, as_of))


def traffic_overview(spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF) -> DataFrame:
    """traffic_stats plus a readable bandwidth label and an error alert."""
    return TR.traffic_overview(in_range(spark, data_dir, range_name, as_of))


def status_codes(spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requests per status code over a range, all codes."""
    return TR.status_codes(in_range(spark, data_dir, range_name, as_of, [*LINE_KEY, "ts", "status_code"]))


def status_code_share(spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each status code's share of requests and its class."""
    return TR.status_code_share(in_range(spark, data_dir, range_name, as_of, [*LINE_KEY, "ts", "status_code"]))


def top_ips(spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF, k=10) -> DataFrame:
    """The busiest client addresses over a range."""
    return TR.top_ips(in_range(spark, data_dir, range_name, as_of, [*LINE_KEY, "ts", "ip"]), k)


def top_paths(spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF, k=10) -> DataFrame:
    """The most requested normalized paths over a range."""
    return TR.top_paths(in_range(spark, data_dir, range_name, as_of, [*LINE_KEY, "ts", "path"]), k)


def top_ip_share(spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF, k=8) -> DataFrame:
    """The busiest addresses with their share of the requests shown."""
    return TR.top_ip_share(in_range(spark, data_dir, range_name, as_of, [*LINE_KEY, "ts", "ip"]), k)


def request_history(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    step=_dt.timedelta(seconds=5),
    points=20,
) -> DataFrame:
    """Trailing 24-hour request totals at regular ticks before as_of."""
    return TR.request_history(requests(spark, data_dir, [*LINE_KEY, "ts"]), as_of, step, points)


def daily_traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline traffic numbers per UTC day."""
    return TR.daily_traffic_stats(requests(spark, data_dir, TRAFFIC_COLUMNS))


def approx_unique_ips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per UTC day."""
    return TR.approx_unique_ips_daily(requests(spark, data_dir, [*LINE_KEY, "ts", "ip"]))


def approx_top_paths(spark: SparkSession, data_dir: str, range_name="all", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Heavy-hitter paths with estimated request counts."""
    return TR.approx_top_paths(in_range(spark, data_dir, range_name, as_of, [*LINE_KEY, "ts", "path"]))


# ---------------------------------------------------------------------------
# Security


def ip_threat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime uncapped threat score, event count and last sighting per address."""
    return S.ip_threat_scores(threat_scores(spark, data_dir))


def security_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events, critical events, distinct attackers and top threat type, last 24 hours."""
    return S.security_stats(threat_events(spark, data_dir), as_of)


def top_threat_type(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k=1) -> DataFrame:
    """The most frequent threat types over the last 24 hours."""
    return S.top_threat_type(threat_events(spark, data_dir), as_of, k)


def recent_threats(spark: SparkSession, data_dir: str, k=50) -> DataFrame:
    """The newest threat events, ranked."""
    return S.recent_threats(threat_events(spark, data_dir), k).drop("file", "line_no")


def top_attackers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k=10) -> DataFrame:
    """Addresses by summed threat score over the last 24 hours."""
    return S.top_attackers(threat_events(spark, data_dir), as_of, k)


def top_attackers_from_logs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k=10) -> DataFrame:
    """From raw access lines: which addresses attacked hardest in the last 24 hours."""
    return top_attackers(spark, data_dir, as_of, k)


def attacker_relative_score(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k=10) -> DataFrame:
    """Ranked attackers with each score as a percentage of the leader's."""
    return S.attacker_relative_score(threat_events(spark, data_dir), as_of, k)


def daily_threat_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threat events, attackers and score per UTC day and threat type."""
    return S.daily_threat_trend(threat_scores(spark, data_dir))


def scanner_activity(spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requests and distinct sources per scanning tool over a range."""
    scans = detected(spark, data_dir, TH.detect_scanner_bot)
    return S.scanner_activity(TR.filter_time_range(scans, range_name, as_of))


# ---------------------------------------------------------------------------
# Visits, attacks over time, request times


def fleet_requests(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Parsed requests of all web hosts, one per distinct (file, line_no)."""
    prepare_session(spark)
    return P.parse_access_log(T.fleet_access_lines(spark, data_dir), [*LINE_KEY, *columns])


def visitor_sessions(spark: SparkSession, data_dir: str, timeout_seconds: int = 1800) -> DataFrame:
    """Visits of the web hosts: length, requests, bytes, errors, first and last path."""
    columns = ["ip", "user_agent", "ts", "path", "status_code", "bytes_sent"]
    return AC.visitor_sessions(fleet_requests(spark, data_dir, columns), timeout_seconds)


def brute_force_attacks(spark: SparkSession, data_dir: str, limit: int = 5, window_seconds: int = 60) -> DataFrame:
    """Password guessing: many refused logins of one address in a short time, and whether one got in."""
    logins = AC.logins(fleet_requests(spark, data_dir, ["ip", "ts", "method", "path", "status_code"]))
    return AC.brute_force_attacks(staged(logins, run_dir(spark, "logins")), limit, window_seconds)


def fleet_packets(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Firewall events of all web hosts."""
    prepare_session(spark)
    return P.parse_firewall_log(T.fleet_firewall_lines(spark, data_dir), T.fleet_files(spark, data_dir), as_of)


def requests_while_banned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web requests of addresses that were banned at that moment on some gateway."""
    requests = fleet_requests(spark, data_dir, ["ip", "ts"])
    return D.requests_while_banned(requests, ban_events(spark, data_dir), T.fleet_files(spark, data_dir))


def firewall_port_scans(
    spark: SparkSession, data_dir: str, min_ports: int = 10, window_seconds: int = 60, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Port scans: sources that reach many distinct ports in a short time."""
    packets = fleet_packets(spark, data_dir, as_of).select("src_ip", "ts", "dst_port", "dst_ip")
    return D.firewall_port_scans(staged(packets, run_dir(spark, "packets")), min_ports, window_seconds)


def traffic_anomalies(
    spark: SparkSession, data_dir: str, history_days: int = 14, factor: float = 5, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Hours in which a web host had far more or fewer requests or errors than usual, such as floods and outages."""
    requests = fleet_requests(spark, data_dir, ["ts", "status_code"])
    hourly = staged(TD.hourly_traffic(requests, T.fleet_files(spark, data_dir)), run_dir(spark, "hourly-traffic"))
    return TD.traffic_anomalies(hourly, history_days, factor, as_of)


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many first-time visitors of each week come back in later weeks."""
    prepare_session(spark)
    # Lines that were delivered twice change nothing here.
    return TD.visitor_retention(P.request_rows(T.fleet_access_lines(spark, data_dir), ["ip", "user_agent", "ts"]))


def sensitive_path_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for paths that should never be public, and whether they were served."""
    return AC.sensitive_path_probes(requests(spark, data_dir, [*LINE_KEY, "ip", "ts", "path", "status_code"]))


def request_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and high percentiles of request time per UTC day and path."""
    return AC.request_latency_daily(requests(spark, data_dir, [*LINE_KEY, "ts", "path", "response_time", "timed"]))


def jail_ban_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and jail: how many bans were lifted and how long they lasted."""
    return AC.jail_ban_durations(ban_episodes(spark, data_dir))


# ---------------------------------------------------------------------------
# Ban and firewall collectors


def ban_stats(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Per host: ban actions, currently banned addresses and jails seen."""
    return B.ban_stats(ban_events(spark, data_dir, since))


def bans_by_jail(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Per host and jail: ban actions."""
    return B.bans_by_jail(ban_events(spark, data_dir, since))


def active_bans(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Per host: addresses whose latest ban or unban is a ban."""
    return B.active_bans(ban_events(spark, data_dir, since))


def recent_ban_events(spark: SparkSession, data_dir: str, since=None, k=20) -> DataFrame:
    """Per host: the last k ban-log events in log order."""
    return B.recent_ban_events(ban_events(spark, data_dir, since), k)


def ban_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ban paired with the unban that lifted it."""
    return B.ban_episodes(ban_events(spark, data_dir))


def firewall_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Blocked and allowed packet totals."""
    return FW.firewall_stats(firewall_events(spark, data_dir, as_of, since))


def firewall_blocked_ips(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Blocked packets per source address."""
    return FW.firewall_blocked_ips(firewall_events(spark, data_dir, as_of, since))


def firewall_blocked_ports(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Blocked packets per destination port."""
    return FW.firewall_blocked_ports(firewall_events(spark, data_dir, as_of, since))


# ---------------------------------------------------------------------------
# Geography


# ---------------------------------------------------------------------------
# API quotas


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard-API request capture."""
    prepare_session(spark)
    return T.api_requests(spark, data_dir)


def resolve_client_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each API request keyed by its client address."""
    return RL.resolve_client_ip(api_requests(spark, data_dir))


def rate_limit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quota decision for every dashboard-API request."""
    return RL.rate_limit_decisions(api_requests(spark, data_dir))


def login_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login lockouts: refused attempt, block end and refused count."""
    return RL.login_lockouts(api_requests(spark, data_dir))


def blocked_clients(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """API clients under a quota block at as_of."""
    return RL.blocked_clients(RL.rate_limit_decisions(api_requests(spark, data_dir)), as_of)




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for queries whose result it states exactly;
# each file sits beside this module and is named after the query.

REFERENCE_SQL_QUERIES = ["resolve_client_ip"]


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the result of query ``name`` over tables registered as views."""
    import os

    with open(os.path.join(os.path.dirname(os.path.abspath(__file__)), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
