"""Small text helpers shared by the parsers.

The log formats define white space as space, tab, carriage return, line feed
and form feed. Java's ``\\s`` also matches a vertical tab and its ``\\S``
excludes it, so the patterns spell the classes out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[ \t\r\n\f]"
NOT_WS = r"[^ \t\r\n\f]"
WORD_CHAR = r"[A-Za-z0-9_]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing log white space (not vertical tabs)."""
    return F.regexp_replace(col, r"^[ \t\r\n\f]+|[ \t\r\n\f]+$", "")


def nullif_empty(col: Column) -> Column:
    return F.when(col.isNull() | (col == F.lit("")), F.lit(None).cast("string")).otherwise(col)


def month_number(name: Column) -> Column:
    """Three-letter English month name (any letter case) to 1..12, else NULL."""
    pos = F.instr(F.lit("janfebmaraprmayjunjulaugsepoctnovdec"), F.lower(name))
    return F.when(
        (F.length(name) == 3) & (pos > 0) & ((pos - 1) % 3 == 0), ((pos + 2) / 3).cast("int")
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def offset_text(minutes: Column) -> Column:
    """Minutes east of UTC as a ``+hhmm`` zone offset; NULL minutes mean UTC."""
    m = F.coalesce(minutes, F.lit(0))
    sign = F.when(m < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(m)
    return F.format_string("%s%02d%02d", sign, (a / 60).cast("int"), (a % 60).cast("int"))
