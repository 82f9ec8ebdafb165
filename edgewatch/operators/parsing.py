"""Raw log lines to typed tables: access requests, rejects, ban and firewall events.

Each line table holds ``file, line_no, value``; a shipper may redeliver runs of
lines, and those rows repeat exactly. Access lines are therefore parsed and
filtered first and freed of repeats last, so that only the rows and columns
that a query asks for are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewatch.config import DEFAULT_AS_OF, as_timestamp, ts_lit
from edgewatch.functions import access as ax
from edgewatch.functions.text import month_number, offset_text, utc_date
from edgewatch.functions.urlpath import with_normalized_path

ACCESS_COLUMNS = [
    "file", "line_no", "ip", "ts", "method", "path", "protocol",
    "status_code", "bytes_sent", "referer", "user_agent", "response_time",
]
REJECT_REASONS = ["empty", "no_match", "bad_time", "bad_number"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file, line_no)``; redelivered copies are identical."""
    return lines.dropDuplicates(["file", "line_no"])


def dealt(lines: DataFrame) -> DataFrame:
    """The lines, shared out evenly over the cluster with redelivered copies together.

    For work that costs far more than reading: a file is read by few tasks if it has
    few, large row groups. Repeats are removed afterwards without another shuffle.
    """
    return lines.repartition("file", "line_no")


def classify_access_lines(lines: DataFrame) -> DataFrame:
    """Every input row with its parsed fields and ``reason`` (NULL when it parses).

    Row-wise and shuffle-free; callers de-duplicate afterwards.
    """
    v = F.col("value")
    staged = lines.select("file", "line_no", "value", ax.fast_fields(v).alias("_fast"))
    staged = staged.select("file", "line_no", "value", ax.fields_array(v, F.col("_fast")).alias("_fields"))
    staged = staged.select(
        "file",
        "line_no",
        "value",
        F.when(F.col("_fields").isNull(), ax.is_blank(v)).alias("_blank"),
        F.col("_fields").isNotNull().alias("_shape"),
        *[F.get(F.col("_fields"), i).alias(f"_{name}") for i, name in enumerate(ax.FIELDS)],
    )
    staged = staged.select(
        "*",
        F.when(F.col("_shape"), ax.parse_access_time(F.col("_time_text"))).alias("_ts"),
        F.col("_status_text").try_cast("int").alias("_status"),
        F.col("_bytes_text").try_cast("bigint").alias("_bytes"),
    )
    reason = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(~F.col("_shape"), F.lit("no_match"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
        .when(F.col("_status").isNull() | F.col("_bytes").isNull(), F.lit("bad_number"))
    )
    staged = with_normalized_path(staged.withColumn("reason", reason), "_target", "_path")
    ok = F.col("reason").isNull()
    return staged.select(
        "file",
        "line_no",
        "value",
        "reason",
        F.when(ok, F.col("_ip")).alias("ip"),
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, F.col("_method")).alias("method"),
        F.when(ok, F.col("_target")).alias("target"),
        F.when(ok, F.col("_path")).alias("path"),
        F.when(ok, F.col("_protocol")).alias("protocol"),
        F.when(ok, F.col("_status")).alias("status_code"),
        F.when(ok, F.col("_bytes")).alias("bytes_sent"),
        F.when(ok, F.col("_referer")).alias("referer"),
        F.when(ok, F.col("_user_agent")).alias("user_agent"),
        F.when(ok, ax.response_time(F.col("_rt_text"))).alias("response_time"),
        F.coalesce(F.col("_rt_text").rlike(ax.DECIMAL_PATTERN), F.lit(False)).alias("timed"),
    )


def _rows_where(keep: Column, classified: DataFrame, columns: list[str]) -> DataFrame:
    """The chosen rows, generated from arrays of one row or nulls: Spark would push
    a filter below the staged projections and match the line patterns again.

    The key stays outside the arrays, so that Spark knows how the rows are dealt."""
    key = [c for c in ("file", "line_no") if c in columns]
    others = [c for c in columns if c not in key]
    return classified.select(*key, F.inline(F.when(keep, F.array(F.struct(*others))))).select(*columns)


def request_rows(lines: DataFrame, columns: list[str] = ACCESS_COLUMNS) -> DataFrame:
    """Typed request rows of the lines that parse, redelivered ones included; no shuffle."""
    return _rows_where(F.col("reason").isNull(), classify_access_lines(lines), columns)


def parse_access_log(lines: DataFrame, columns: list[str] = ACCESS_COLUMNS) -> DataFrame:
    """Typed request rows, one per distinct ``(file, line_no)`` that parses.

    ``columns`` must hold these two. All columns are grouping keys of the
    de-duplication, so later filters on them run before its shuffle.
    """
    return request_rows(lines, columns).distinct()


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with ``reason`` empty, no_match, bad_time or bad_number."""
    columns = ["file", "line_no", "value", "reason"]
    return _rows_where(F.col("reason").isNotNull(), classify_access_lines(lines), columns).distinct()


def sort_access_log(lines: DataFrame) -> DataFrame:
    """Every line as a request, or with its text and the ``reason`` why it is none; no shuffle.

    Redelivered lines are included, so that they can be removed where the rows are shuffled anyway.
    """
    rejected = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return classify_access_lines(lines).select(*ACCESS_COLUMNS, rejected, "reason")


def normalize_paths(lines: DataFrame) -> DataFrame:
    """Distinct request targets of well-shaped lines, with their normalized path."""
    v = F.col("value")
    targets = lines.filter(ax.has_shape(v)).select(ax.field(v, "target").alias("target"))
    # The path is a function of the target, so normalizing before the
    # de-duplication keeps the work in the scan stage, before the shuffle.
    return with_normalized_path(targets, "target", "path").dropDuplicates(["target"])


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date(F.col("ts")))


# ---------------------------------------------------------------------------
# Intrusion-ban (fail2ban) log

# Unanchored: local time, comma and fraction, the actions logger, a bracketed
# process id, NOTICE or WARNING, a bracketed jail, the action and the address.
BAN_PATTERN = (
    r"(?d)([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),[0-9]+ fail2ban\.actions"
    r"[ \t\n\f\r]+\[.*?\]: (NOTICE|WARNING)[ \t\n\f\r]+\[([A-Za-z0-9_][A-Za-z0-9_\-]*)\] "
    r"(Ban|Unban|Found) ([^ \t\n\f\r]+)"
)

BAN_COLUMNS = ["host", "file", "line_no", "ts", "jail", "ip", "action"]


def with_inventory(lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Attach host, zone offset and file modification time from the file inventory.

    The inventory is one row per file, far smaller than the lines; Catalyst
    broadcasts it when its size estimate is under the broadcast threshold and
    falls back to a sort-merge join (with AQE skew splitting) otherwise.
    """
    inv = log_files.select("file", "host", "utc_offset_minutes", "modified_at")
    return lines.join(inv, "file", "left")


def parse_ban_log(lines: DataFrame, log_files: DataFrame, since=None) -> DataFrame:
    """Ban, Unban and Found events with host, UTC time, jail and address.

    Local times are shifted by the host's ``utc_offset_minutes`` (UTC when the
    host did not report one); impossible dates drop the row.
    """
    v = F.col("value")
    matched = lines.filter(F.instr(v, "fail2ban.actions") > 0).select(
        "file",
        "line_no",
        F.regexp_extract(v, BAN_PATTERN, 1).alias("_local"),
        F.regexp_extract(v, BAN_PATTERN, 3).alias("jail"),
        F.regexp_extract(v, BAN_PATTERN, 4).alias("action"),
        F.regexp_extract(v, BAN_PATTERN, 5).alias("ip"),
    ).filter(F.col("action") != "")
    joined = with_inventory(matched, log_files)
    ts = F.try_to_timestamp(
        F.concat(F.col("_local"), F.lit(" "), offset_text(F.col("utc_offset_minutes"))),
        F.lit("yyyy-MM-dd HH:mm:ss Z"),
    )
    events = joined.select("host", "file", "line_no", ts.alias("ts"), "jail", "ip", "action", "modified_at")
    events = events.filter(F.col("ts").isNotNull())
    if since is not None:
        events = events.filter(F.col("ts") >= ts_lit(since))
    return distinct_lines(events)


def ban_order(prefix: str = "") -> Column:
    """Event order within a host: file modification time (unlisted files last),
    then file, then line number. Usable with ``max_by``/``min_by`` and sorting."""
    return F.struct(
        F.col(f"{prefix}modified_at").isNull().alias("unlisted"),
        F.col(f"{prefix}modified_at").alias("modified_at"),
        F.col(f"{prefix}file").alias("file"),
        F.col(f"{prefix}line_no").alias("line_no"),
    )


# ---------------------------------------------------------------------------
# Host firewall (UFW) syslog

_FW = r"[^ \t\n\f\r]"
# Unanchored with greedy gaps: with several SRC/DST/PROTO/SPT/DPT sets (an ICMP
# error quoting the inner packet) the last set wins.
FIREWALL_PATTERN = (
    r"(?d)([A-Za-z0-9_]{3}[ \t\n\f\r]+[0-9]+[ \t\n\f\r]+[0-9]{2}:[0-9]{2}:[0-9]{2})"
    r".*UFW (BLOCK|ALLOW|AUDIT)"
    rf".*SRC=({_FW}+).*DST=({_FW}+).*PROTO=({_FW}+)"
    r"(?:.*SPT=([0-9]+))?(?:.*DPT=([0-9]+))?"
)
# The syslog time: month name, space-padded day of one or two digits, time.
SYSLOG_TIME = r"^([A-Za-z]{3}) +([0-9]{1,2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$"

FIREWALL_COLUMNS = [
    "host", "file", "line_no", "ts", "action", "src_ip", "dst_ip", "src_port", "dst_port", "proto",
]


def _syslog_ts(text: Column, year: Column, offset: Column) -> Column:
    mon = month_number(F.regexp_extract(text, SYSLOG_TIME, 1))
    day = F.regexp_extract(text, SYSLOG_TIME, 2)
    hms = F.regexp_extract(text, SYSLOG_TIME, 3)
    s = F.format_string("%04d-%02d-%02d %s %s", year, mon, day.cast("int"), hms, offset)
    return F.when(
        text.rlike(SYSLOG_TIME) & mon.isNotNull(),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def parse_firewall_log(lines: DataFrame, log_files: DataFrame, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """BLOCK, ALLOW and AUDIT packet records; the year comes from ``as_of``.

    A time landing more than a day after ``as_of`` belongs to the year before;
    an impossible time is stamped ``as_of``.
    """
    as_of = as_timestamp(as_of)
    v = F.col("value")

    def g(i: int) -> Column:
        return F.regexp_extract(v, FIREWALL_PATTERN, i)

    matched = lines.filter((F.instr(v, "UFW") > 0) & v.rlike(FIREWALL_PATTERN)).select(
        "file", "line_no",
        g(1).alias("_time"), g(2).alias("action"), g(3).alias("src_ip"), g(4).alias("dst_ip"),
        g(5).alias("proto"), g(6).alias("src_port"), g(7).alias("dst_port"),
    )
    joined = with_inventory(matched, log_files)
    offset = offset_text(F.col("utc_offset_minutes"))
    this_year = _syslog_ts(F.col("_time"), F.lit(as_of.year), offset)
    last_year = _syslog_ts(F.col("_time"), F.lit(as_of.year - 1), offset)
    limit = ts_lit(as_of) + F.expr("INTERVAL 1 DAY")
    ts = (
        F.when(this_year.isNull(), ts_lit(as_of))
        .when(this_year > limit, F.coalesce(last_year, ts_lit(as_of)))
        .otherwise(this_year)
    )
    events = joined.select(
        "host", "file", "line_no", ts.alias("ts"), "action", "src_ip", "dst_ip",
        "src_port", "dst_port", "proto",
    )
    if since is not None:
        events = events.filter(F.col("ts") >= ts_lit(since))
    return distinct_lines(events)
