"""Column expressions for the combined access-log line format.

Line shape, after stripping surrounding white space::

    client - user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD target PROTO" status bytes "referer" "agent" [rt]

Fields are separated by runs of white space, the quoted fields hold no double
quote, and any text after the optional request-time token is ignored. All of
it is evaluated JVM-side with ``regexp_extract``; the pattern is a literal, so
Spark compiles it once per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_W = r"[ \t\r\n\f]"
_T = r"[^ \t\r\n\f]"

# Groups: 1 client, 2 user, 3 time, 4 method, 5 target, 6 protocol, 7 status,
# 8 bytes, 9 referer, 10 agent, 11 optional trailing token.
ACCESS_LINE_PATTERN = (
    rf"^{_W}*({_T}+){_W}+-{_W}+({_T}+){_W}+\[([^\]]+)\]{_W}+"
    rf'"({_T}+){_W}+({_T}+){_W}+({_T}+)"{_W}+'
    rf'([0-9]+){_W}+([0-9]+){_W}+"([^"]*)"{_W}+"([^"]*)"'
    rf"(?:{_W}+({_T}+))?"
)

# Bracketed time: two-digit day, English month (any letter case), four-digit
# year, two-digit hour, minute and second, one or more spaces, +hhmm offset.
ACCESS_TIME_PATTERN = (
    r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} +[+-][0-9]{4}$"
)

_MONTH_NAMES = "janfebmaraprmayjunjulaugsepoctnovdec"
_MONTH_NUMBERS = "?" + "?".join(f"{month:02}" for month in range(1, 13))

# A request time is used only when it is a plain decimal number.
DECIMAL_PATTERN = r"^(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"

FIELDS = {
    "ip": 1,
    "remote_user": 2,
    "time_text": 3,
    "method": 4,
    "target": 5,
    "protocol": 6,
    "status_text": 7,
    "bytes_text": 8,
    "referer": 9,
    "user_agent": 10,
    "rt_text": 11,
}


def is_blank(value: Column) -> Column:
    return value.rlike(r"^[ \t\r\n\f]*$")


def has_shape(value: Column) -> Column:
    return value.rlike(ACCESS_LINE_PATTERN)


def field(value: Column, name: str) -> Column:
    return F.regexp_extract(value, ACCESS_LINE_PATTERN, FIELDS[name])


# One match per line: the whole line is rewritten into its eleven fields joined
# by line feeds, then split. A shipped line holds no line feed of its own;
# the rare value that does takes the per-field path instead.
_SPLIT_PATTERN = "(?s)" + ACCESS_LINE_PATTERN + ".*$"
_SPLIT_REPLACEMENT = "\n".join(f"${i}" for i in range(1, 12))


def fast_fields(value: Column) -> Column:
    """The line's fields from one regex pass (an 11-element array when the line
    has the access-log shape, a 1-element array when not); NULL for a value
    holding a line feed, which needs :func:`fields_array`'s per-field path."""
    return F.when(
        ~value.contains("\n"),
        F.split(F.regexp_replace(value, _SPLIT_PATTERN, _SPLIT_REPLACEMENT), "\n", -1),
    )


def fields_array(value: Column, fast: Column) -> Column:
    """Array of the eleven fields when the line has the access-log shape, else NULL.

    ``fast`` is :func:`fast_fields` of the same value, passed in as its own
    column so the line pattern runs once per row.

    The rare path loops over the groups. Written out, it would make the code that
    Spark generates for a whole query too long for Java to compile (8,000 bytes a
    method), and all lines would be parsed by the interpreter.
    """
    groups = F.array(*map(F.lit, FIELDS.values()))
    slow = F.transform(groups, lambda i: F.call_function("regexp_extract", value, F.lit(ACCESS_LINE_PATTERN), i))
    return F.when(F.size(fast) == 11, fast).when(fast.isNull() & has_shape(value), slow)


def parse_access_time(text: Column) -> Column:
    """Bracketed access-log time to a UTC timestamp; NULL when not a real time.

    The offset is part of the text, so the result does not depend on the
    session time zone. Impossible dates such as 31/Feb give NULL.

    The text is put into ISO order and cast, which takes a fraction of the time
    that a pattern with a month name does. The number of the month is cut out of a
    text at the place where its name is found in another, so the name is looked up
    once. What is no month gives a mark that the cast refuses.
    """
    name = F.lower(F.substr(text, F.lit(4), F.lit(3)))
    month = F.substr(F.lit(_MONTH_NUMBERS), F.instr(F.lit(_MONTH_NAMES), name) + 1, F.lit(2))
    iso = F.concat(
        F.substr(text, F.lit(8), F.lit(4)), F.lit("-"), month, F.lit("-"), F.substr(text, F.lit(1), F.lit(2)),
        F.lit("T"), F.substr(text, F.lit(13), F.lit(8)), F.substr(text, F.lit(-5)),
    )
    return F.when(text.rlike(ACCESS_TIME_PATTERN), iso.try_cast("timestamp"))


def response_time(token: Column) -> Column:
    """The trailing request-time token as seconds; 0 when absent or not a number."""
    return F.when(token.rlike(DECIMAL_PATTERN), token.cast("double")).otherwise(F.lit(0.0))
