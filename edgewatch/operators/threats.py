"""Attack detection over parsed requests.

Four independent rule categories (see :mod:`edgewatch.functions.rules`) are
evaluated row by row and JVM-side: detection never shuffles.
A request yields zero to four threat events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewatch.functions import rules as R
from edgewatch.functions.rules import DEFAULT_RULES, RuleSet

EVENT_COLUMNS = [
    "file", "line_no", "ip", "ts", "path", "user_agent",
    "threat_type", "severity", "description", "score",
]
REQUEST_COLUMNS = ["file", "line_no", "ip", "ts", "path", "user_agent"]


def _events(requests: DataFrame, rules: RuleSet, categories: list[str]) -> DataFrame:
    """One row per request and matching category.

    The array of matches is built inside ``inline``. As a column of its own, Spark
    would add a filter on its size below the staged columns, and so run all rules
    twice, lower-casing the texts anew for every check.
    """
    found = R.with_threats(requests.select(*REQUEST_COLUMNS), rules, categories)
    return found.select(*REQUEST_COLUMNS, F.inline(R.threats_array(categories)))


def detect_sql_injection(requests: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    return _events(requests, rules, ["sql_injection"])


def detect_xss(requests: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    return _events(requests, rules, ["xss"])


def detect_path_traversal(requests: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    return _events(requests, rules, ["path_traversal"])


def detect_scanner_bot(requests: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    return _events(requests, rules, ["scanner_bot"])


def security_events(requests: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """One row per request and matching rule, all four rules in one pass."""
    return _events(requests, rules, R.THREAT_TYPES)


def without_texts(events: DataFrame) -> DataFrame:
    """The events with a hash in place of path and user agent, on which the description depends too."""
    return events.select(
        "file", "line_no", "ip", "ts", "threat_type", "severity", "score", F.xxhash64("path", "user_agent").alias("texts")
    )


def request_threat_score(requests: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Per request: number of matched rules and their score sum capped at 100."""
    return R.with_threats(requests.select(*REQUEST_COLUMNS), rules).select(
        "file",
        "line_no",
        R.threat_count().alias("threat_count"),
        F.least(F.lit(100), R.threat_score()).alias("threat_score"),
    )
