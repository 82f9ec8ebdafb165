"""Jobs that store tables or export files, and the reports built on them.

Each job takes the input folder and an optional output folder; by default it
writes a fresh run folder under the cluster's shared folder
(``spark.checkpoint.dir``). Jobs that need one consistent reading of the logs
for several outputs parse once into a stored table and derive every output
from that table, which also cuts the lineage of the later steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.config import DEFAULT_AS_OF, as_timestamp, prepare_session, run_dir, since_instant, ts_lit
from edgewatch.operators import bans as B
from edgewatch.operators import defences as D
from edgewatch.operators import firewall as FW
from edgewatch.operators import geo as G
from edgewatch.operators import parsing as P
from edgewatch.operators import security as S
from edgewatch.operators import threats as TH
from edgewatch.operators import traffic as TR
from edgewatch.operators.activity import in_bursts
from edgewatch.plans import queries as Q
from edgewatch.plans.batches import BatchTable, RunningTotal
from edgewatch.plans.sinks import (
    fresh_path,
    read_table,
    staged,
    write_new,
    write_single_csv,
    write_single_json,
)
from edgewatch.sources import tables as T

STORED_ACCESS_COLUMNS = P.ACCESS_COLUMNS + ["event_date"]
STORED_EVENT_COLUMNS = TH.EVENT_COLUMNS + ["event_date"]


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    prepare_session(spark)
    return out.rstrip("/") if out else run_dir(spark, job)


# ---------------------------------------------------------------------------
# Ingest


def request_table(spark: SparkSession, out: str) -> BatchTable:
    return BatchTable(spark, f"{out}/requests", Q.LINE_KEY)


def quarantine_table(spark: SparkSession, out: str) -> BatchTable:
    return BatchTable(spark, f"{out}/quarantine", Q.LINE_KEY, partition_by="reason")


def event_table(spark: SparkSession, out: str) -> BatchTable:
    return BatchTable(spark, f"{out}/events", [*Q.LINE_KEY, "threat_type"])


def score_table(spark: SparkSession, out: str) -> RunningTotal:
    """The score of each address over all stored threat events."""
    return RunningTotal(event_table(spark, out), f"{out}/scores", S.ip_threat_scores, S.added_scores)


def store_access_log(lines: DataFrame, out: str) -> None:
    """Add the lines' requests to ``{out}/requests`` and their rejects to
    ``{out}/quarantine``; lines already stored are not stored again."""
    spark = lines.sparkSession
    parsed = staged(P.with_event_date(P.sort_access_log(lines)), f"{out}/parsed")
    requests = parsed.where("reason is null").select(*STORED_ACCESS_COLUMNS)
    request_table(spark, out).add_stored(requests, repeated=True)
    rejects = parsed.where("reason is not null").select(*Q.LINE_KEY, "value", "reason")
    quarantine_table(spark, out).add_stored(rejects, repeated=True)


def ingest_access_logs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse every shipped access line into the stored request table,
    quarantining lines that do not parse; returns the stored rows."""
    out = _out(spark, out, "ingest_access_logs")
    store_access_log(T.access_lines(spark, data_dir), out)
    return request_table(spark, out).read()


def store_events(events: DataFrame, out: str, from_files: bool = False, by_date: bool = False) -> None:
    """Add threat events that are not stored yet, and add them up in the score table.

    Events that come ``from_files`` are not written a second time to be read again.
    Those made from the stored requests lie together ``by_date`` already.
    """
    spark = events.sparkSession
    table = event_table(spark, out)
    events = P.with_event_date(events).select(*STORED_EVENT_COLUMNS)
    if from_files:
        table.add_stored(events)
    else:
        table.add(events, grouped=by_date)
    score_table(spark, out).update()


def ingest_security_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Detect threats in every parsed request and store the new events,
    partitioned by date; only these change the per-address score table."""
    out = _out(spark, out, "ingest_security_events")
    store_events(Q.threat_events(spark, data_dir), out)
    return event_table(spark, out).read()


def ingest_ban_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the events of the intrusion-ban log; returns the stored rows."""
    table = BatchTable(spark, f"{_out(spark, out, 'ingest_ban_log')}/ban_events", Q.LINE_KEY)
    table.add(P.with_event_date(Q.ban_events(spark, data_dir).select(*P.BAN_COLUMNS)))
    return table.read()


def ingest_firewall_log(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Store the packet events of the host firewalls; returns the stored rows."""
    table = BatchTable(spark, f"{_out(spark, out, 'ingest_firewall_log')}/firewall_events", Q.LINE_KEY)
    table.add(P.with_event_date(Q.firewall_events(spark, data_dir, as_of).select(*P.FIREWALL_COLUMNS)))
    return table.read()


def merge_ip_threat_scores(
    spark: SparkSession, data_dir: str, cutoff=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Build the score table from lines of files modified up to ``cutoff``,
    then upsert the events of all other lines (unlisted files included).

    Events are known by line and threat type, not by the run that brought them:
    merging one again changes nothing, and those that came since are added.
    """
    out = _out(spark, out, "merge_ip_threat_scores")
    files = T.log_files(spark, data_dir).select("file", "modified_at")
    old = F.coalesce(F.col("modified_at") <= ts_lit(as_timestamp(cutoff)), F.lit(False))
    events = Q.threat_events(spark, data_dir).join(files, "file", "left").withColumn("old", old)
    events = staged(events.select(*TH.EVENT_COLUMNS, "old"), f"{out}/detected")
    for batch in (events.where("old"), events.where("not old")):
        store_events(batch, out, from_files=True)
    return score_table(spark, out).read().select(*S.SCORE_COLUMNS)


# ---------------------------------------------------------------------------
# Exports


def parsed_once(spark: SparkSession, data_dir: str, range_name, as_of, out: str) -> tuple[DataFrame, DataFrame]:
    """The requests of a range and the threat events of all time, for reports that need both.

    The access lines are parsed once and written by the same tasks. Redelivered
    lines are removed afterwards, so that only the range and the events are shuffled.
    """
    columns = [*Q.TRAFFIC_COLUMNS, "user_agent"]
    rows = staged(P.request_rows(T.access_lines(spark, data_dir), columns), f"{out}/parsed")
    requests = TR.filter_time_range(rows.select(*Q.TRAFFIC_COLUMNS), range_name, as_of).distinct()
    return requests, TH.security_events(rows).distinct()


def export_csv_paths(
    spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    out = _out(spark, out, "export_csv_paths")
    rows = TR.ranked(Q.top_paths(spark, data_dir, range_name, as_of, 1000), F.desc("requests"), "path")
    rows = rows.select("rank", "path", "requests")
    rows = staged(rows, f"{out}/rows").orderBy("rank")
    write_single_csv(rows, fresh_path(f"{out}/paths"))
    return rows


def export_csv_ips(
    spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    out = _out(spark, out, "export_csv_ips")
    rows = TR.ranked(Q.top_ips(spark, data_dir, range_name, as_of, 1000), F.desc("requests"), "ip")
    rows = rows.select("rank", "ip", "requests")
    rows = staged(rows, f"{out}/rows").orderBy("rank")
    write_single_csv(rows, fresh_path(f"{out}/ips"))
    return rows


def utc_text(ts) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss +0000 UTC`` (the session zone is pinned to UTC)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(" +0000 UTC"))


def export_csv_threats(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "export_csv_threats")
    recent = Q.recent_threats(spark, data_dir, 1000)
    rows = recent.select(
        "rank",
        utc_text(F.col("ts")).alias("timestamp"),
        "ip", "path", "threat_type", "severity", "score", "description",
    )
    rows = staged(rows, f"{out}/rows").orderBy("rank")
    write_single_csv(rows.drop("rank"), fresh_path(f"{out}/threats"))
    return rows


def _ordered_list(df: DataFrame, order_col: str, fields: list[str]) -> F.Column:
    """A bounded result (top-k rows) as one array in ``order_col`` order."""
    return F.transform(
        F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_o"), *fields))),
        lambda x: F.struct(*[x[f].alias(f) for f in fields]),
    )


def json_bundle(reqs: DataFrame, events: DataFrame, range_name="24h", as_of=DEFAULT_AS_OF) -> DataFrame:
    """The export document as one row, without joins: each section is a
    one-row aggregate, and the sections are unioned and folded with
    ``first(ignorenulls)``."""
    as_of = as_timestamp(as_of)
    stats = TR.traffic_stats(reqs).select(F.struct(*TR.STATS_COLUMNS).alias("stats"))
    paths = TR.ranked(TR.top_paths(reqs, 100), F.desc("requests"), "path")
    ips = TR.ranked(TR.top_ips(reqs, 100), F.desc("requests"), "ip")
    codes = TR.ranked(TR.status_codes(reqs), F.desc("requests"), "status")
    sec = S.security_stats(events, as_of).select(
        F.struct("total_events", "critical_events", "unique_attackers", "top_threat_type").alias("security_stats")
    )
    recent = S.recent_threats(events, 1000)
    threat_fields = ["ts", "ip", "path", "user_agent", "threat_type", "severity", "description", "score"]
    sections = {
        "stats": stats,
        "top_paths": paths.agg(_ordered_list(paths, "rank", ["path", "requests"]).alias("top_paths")),
        "top_ips": ips.agg(_ordered_list(ips, "rank", ["ip", "requests"]).alias("top_ips")),
        "status_codes": codes.agg(_ordered_list(codes, "rank", ["status", "requests"]).alias("status_codes")),
        "security_stats": sec,
        "recent_threats": recent.agg(_ordered_list(recent, "rank", threat_fields).alias("recent_threats")),
    }
    names = list(sections)
    parts = []
    for name, df in sections.items():
        cols = [F.col(name) if n == name else F.lit(None).alias(n) for n in names]
        parts.append(df.select(*cols))
    schemas = {name: df.schema[name].dataType for name, df in sections.items()}
    parts = [p.select(*[F.col(n).cast(schemas[n]).alias(n) for n in names]) for p in parts]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    folded = union.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    empty = {n: F.coalesce(F.col(n), F.array().cast(schemas[n])) for n in ("top_paths", "top_ips", "status_codes", "recent_threats")}
    return folded.select(
        ts_lit(as_of).alias("generated_at"),
        F.lit(range_name).alias("range"),
        "stats",
        empty["top_paths"].alias("top_paths"),
        empty["top_ips"].alias("top_ips"),
        empty["status_codes"].alias("status_codes"),
        "security_stats",
        empty["recent_threats"].alias("recent_threats"),
    )


def export_json_bundle(
    spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    out = _out(spark, out, "export_json_bundle")
    reqs, events = parsed_once(spark, data_dir, range_name, as_of, out)
    bundle = staged(json_bundle(reqs, events, range_name, as_of), f"{out}/rows")
    write_single_json(bundle, fresh_path(f"{out}/bundle"))
    return bundle


# ---------------------------------------------------------------------------
# Reports as (section, rank, label, value, detail) rows

REPORT_SCHEMA = "section STRING, rank INT, label STRING, value STRING, detail STRING"


def _rows(df: DataFrame, section: str, rank, label, value, detail=None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        rank.cast("int").alias("rank"),
        label.cast("string").alias("label"),
        value.cast("string").alias("value"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


def _unpivot_one_row(df: DataFrame, section: str, items: list[tuple[str, F.Column]]) -> DataFrame:
    """One-row frame to one report row per (label, value), ranks 1..n."""
    structs = [
        F.struct(F.lit(i + 1).alias("rank"), F.lit(label).alias("label"), value.cast("string").alias("value"))
        for i, (label, value) in enumerate(items)
    ]
    exploded = df.select(F.inline(F.array(*structs)))
    return _rows(exploded, section, F.col("rank"), F.col("label"), F.col("value"))


def report_summary(spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF) -> DataFrame:
    reqs, events = parsed_once(spark, data_dir, range_name, as_of, _out(spark, None, "report_summary"))
    stats = TR.traffic_stats(reqs)
    summary = _unpivot_one_row(stats, "summary", [
        ("requests", F.col("total_requests")),
        ("unique_ips", F.col("unique_ips")),
        ("bytes", F.col("total_bytes")),
        ("error_rate", F.format_string("%.2f", F.col("error_rate"))),
    ])
    paths = TR.ranked(TR.top_paths(reqs, 10), F.desc("requests"), "path")
    ips = TR.ranked(TR.top_ips(reqs, 10), F.desc("requests"), "ip")
    threats = S.recent_threats(events, 20)
    return (
        summary.unionByName(_rows(paths, "top_paths", F.col("rank"), F.col("path"), F.col("requests")))
        .unionByName(_rows(ips, "top_ips", F.col("rank"), F.col("ip"), F.col("requests")))
        .unionByName(
            _rows(
                threats, "threats", F.col("rank"), F.col("ip"), F.col("threat_type"),
                F.concat_ws(" ", F.col("severity"), F.col("score").cast("string")),
            )
        )
    )


def report_full(spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF) -> DataFrame:
    reqs, events = parsed_once(spark, data_dir, range_name, as_of, _out(spark, None, "report_full"))
    overview = TR.traffic_overview(reqs)
    summary = _unpivot_one_row(overview, "summary", [
        ("requests", F.col("total_requests")),
        ("unique_ips", F.col("unique_ips")),
        ("bandwidth", F.col("bandwidth")),
        ("error_rate", F.concat(F.format_string("%.1f", F.col("error_rate")), F.lit("%"))),
    ])
    sec = S.security_stats(events, as_of)
    security = _unpivot_one_row(sec, "security", [
        ("total_events", F.col("total_events")),
        ("critical_events", F.col("critical_events")),
        ("unique_attackers", F.col("unique_attackers")),
        ("top_threat_type", F.col("top_threat_type")),
    ])
    paths = TR.ranked(TR.top_paths(reqs, 10), F.desc("requests"), "path")
    ips = TR.ranked(TR.top_ips(reqs, 10), F.desc("requests"), "ip")
    codes = TR.ranked(TR.status_codes(reqs), F.desc("requests"), "status")
    threats = S.recent_threats(events, 15)
    label = F.regexp_replace(F.col("threat_type"), "^([^_]*)_", "$1 ")
    return (
        summary.unionByName(security)
        .unionByName(_rows(paths, "top_paths", F.col("rank"), F.col("path"), F.col("requests")))
        .unionByName(_rows(ips, "top_ips", F.col("rank"), F.col("ip"), F.col("requests")))
        .unionByName(_rows(codes, "status_codes", F.col("rank"), F.col("status"), F.col("requests")))
        .unionByName(
            _rows(
                threats, "threats", F.col("rank"), F.col("ip"), F.col("path"),
                F.concat_ws(" ", label, F.col("severity"), F.col("score").cast("string")),
            )
        )
    )


# ---------------------------------------------------------------------------
# Dashboard snapshot tables

def request_rollup(spark: SparkSession, out: str, range_name="24h", as_of=DEFAULT_AS_OF) -> RunningTotal:
    """Sums per minute over the stored requests, from the day on in which the range begins.

    Older requests are not added up for panels that don't show them. Each first day has
    sums of its own, so an earlier range finds all its minutes too.
    """
    day = since_instant(as_of, range_name).date()

    def summed(requests: DataFrame) -> DataFrame:
        return TR.minute_rollup(requests.where(F.col("event_date") >= F.lit(day)))

    return RunningTotal(request_table(spark, out), f"{out}/minutes/from={day}", summed, TR.added_rollups)


def _panel(rows: DataFrame, section: str, value=None, text=None, rank=None) -> DataFrame:
    """Rows with a ``label`` as one dashboard section."""
    return rows.select(
        F.lit(section).alias("section"),
        F.lit(rank).cast("int").alias("rank") if rank is None else F.col(rank).cast("int").alias("rank"),
        F.col("label").cast("string").alias("label"),
        (F.lit(None) if value is None else F.col(value)).cast("double").alias("value"),
        (F.lit(None) if text is None else F.col(text)).cast("string").alias("text"),
    )


def _labelled(row: DataFrame, columns: list[str]) -> DataFrame:
    """A one-row frame as rows of label and value."""
    return row.select(F.inline(F.array(*(F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in columns))))


def traffic_sections(rollup: DataFrame) -> dict[str, DataFrame]:
    """The traffic panels, from sums per kind and label."""
    order = [F.desc("requests"), "label"]
    sections = {"stats": _panel(_labelled(TR.stats_of_rollup(rollup), TR.STATS_COLUMNS), "stats", "value")}
    for section, kind, k in (("top_paths", "path", 10), ("top_ips", "ip", 10), ("status_codes", "status", None)):
        rows = TR.ranked(TR.top_of_rollup(rollup, kind, k), *order)
        sections[section] = _panel(rows, section, "requests", rank="rank")
    return sections


def security_sections(events: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The security panels, from the threat events of the last day."""
    stats = S.security_stats(events, as_of)
    numbers = _labelled(stats, ["total_events", "critical_events", "unique_attackers"])
    top = stats.select(F.lit("top_threat_type").alias("label"), "top_threat_type")
    attackers = TR.ranked(S.top_attackers(events, as_of, 10), F.desc("total_score"), "ip").withColumnRenamed("ip", "label")
    return {
        "security_stats": _panel(numbers, "security_stats", "value").unionByName(_panel(top, "security_stats", text="top_threat_type")),
        "top_attackers": _panel(attackers, "top_attackers", "total_score", rank="rank"),
    }


def dashboard_refresh(
    spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Recompute every dashboard panel from the stored request and threat
    tables, store each section as a snapshot table stamped with ``as_of``.

    Each of the two tables is read once: its sums, or its last day, serve all panels.
    """
    out = _out(spark, out, "dashboard_refresh")
    store_access_log(T.access_lines(spark, data_dir), out)
    requests = request_table(spark, out).read()
    store_events(TH.security_events(requests.drop("event_date")), out, by_date=True)
    rollup = TR.minute_rollup(TR.filter_time_range(requests, range_name, as_of))
    rollup = staged(TR.rollup_of_range(rollup, requests.limit(0), "all"), f"{out}/panels")
    recent = S.last_24h(event_table(spark, out).read(), as_of).select("ts", "ip", "threat_type", "severity", "score")
    sections = traffic_sections(rollup) | security_sections(staged(recent, f"{out}/recent"), as_of)
    result = None
    for name, rows in sections.items():
        stored = staged(rows.withColumn("as_of", ts_lit(as_of)), f"{out}/snapshots/{name}").drop("as_of")
        result = stored if result is None else result.unionByName(stored)
    return result


# ---------------------------------------------------------------------------
# Collector reports: one parse, several outputs


def ban_collector_report(spark: SparkSession, data_dir: str, since=None, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "ban_collector_report")
    parsed = fresh_path(f"{out}/ban_events")
    write_new(Q.ban_events(spark, data_dir, since), parsed)
    events = read_table(spark, parsed)
    write_new(B.bans_by_jail(events), fresh_path(f"{out}/bans_by_jail"))
    write_new(B.active_bans(events), fresh_path(f"{out}/active_bans"))
    write_new(B.recent_ban_events(events), fresh_path(f"{out}/recent_ban_events"))
    return B.ban_stats(events)


def firewall_collector_report(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, since=None, out: str | None = None
) -> DataFrame:
    out = _out(spark, out, "firewall_collector_report")
    parsed = fresh_path(f"{out}/firewall_events")
    write_new(Q.firewall_events(spark, data_dir, as_of, since), parsed)
    events = read_table(spark, parsed)
    write_new(FW.firewall_blocked_ips(events), fresh_path(f"{out}/blocked_ips"))
    write_new(FW.firewall_blocked_ports(events), fresh_path(f"{out}/blocked_ports"))
    return FW.firewall_stats(events)


def geo_map(
    spark: SparkSession, data_dir: str, range_name="24h", as_of=DEFAULT_AS_OF, top_n=500, out: str | None = None
) -> DataFrame:
    """Country markers from raw lines; the top-country share table is written alongside."""
    out = _out(spark, out, "geo_map")
    totals = Q.geo_country_totals(spark, data_dir, range_name, as_of, top_n)
    path = fresh_path(f"{out}/country_totals")
    write_new(totals, path)
    stored = read_table(spark, path)
    write_new(G.country_share(stored, 15), fresh_path(f"{out}/country_share"))
    return G.country_intensity(stored)


def cross_source_incidents(
    spark: SparkSession, data_dir: str, gap_seconds: int = 1800, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Incidents that web, ban and firewall logs show together, from all time.

    Writes the incidents to ``{out}/incidents`` and what they consist of, in order
    of address and time, to ``{out}/evidence``; returns the incidents.
    """
    out = _out(spark, out, "cross_source_incidents")
    lines = T.fleet_access_lines(spark, data_dir)
    threats = TH.security_events(P.request_rows(lines, TH.REQUEST_COLUMNS)).distinct()
    found = D.evidence(threats, Q.ban_events(spark, data_dir), Q.fleet_packets(spark, data_dir, as_of))
    found = staged(found, f"{out}/found")
    incidents = staged(D.cross_source_incidents(found, gap_seconds), f"{out}/incidents")
    members = in_bursts(found, ["ip"], gap_seconds).join(incidents.select("ip", "started_at"), ["ip", "started_at"], "left_semi")
    write_new(members.orderBy("ip", "started_at", "ts", "source", "detail"), fresh_path(f"{out}/evidence"))
    return incidents
