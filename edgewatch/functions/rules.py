"""Threat rules: four independent categories, each firing at most once per request.

The pattern lists and the scanner names below are the detection rules that
results must match, stated once here. Patterns are Java regular expressions
written to behave like RE2: a "word" is an ASCII letter, digit or underscore,
white space is ``[ \\t\\n\\f\\r]``, and ``.`` (with the ``d`` flag) stops only
at a line feed.

* ``sql_injection`` / critical / 90 -- over ``lower(path || ' ' || user_agent)``
* ``xss`` / high / 75 -- over the same combined text
* ``path_traversal`` / high / 80 -- over the path alone
* ``scanner_bot`` / medium / 60 -- first listed tool name in the lower-cased agent

Every pattern is guarded by substrings that any match must contain
(far cheaper than a regex scan), so the regular expression
runs only on the few rows that could match. Callers can pass their own
:class:`RuleSet`.
"""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _word(w: str) -> str:
    """A whole ASCII word."""
    return rf"(?<![a-z0-9_]){w}(?![a-z0-9_])"


_S = r"[ \t\n\f\r]"
_Q = r"[0-9'\"]"

# Each rule is (pattern, guards): the pattern is tried only on text that
# contains every guard substring, a cheap check that any match implies. A
# rule with no pattern matches on its guards alone.

# SQL injection: quote/semicolon/comment tokens, word pairs in order,
# tautologies, timing functions and catalog tables. The tokens come first:
# most agents hold a semicolon, and the first match ends the search.
SQL_INJECTION_RULES = [
    (None, (";",)),
    (None, ("'",)),
    (None, ('"',)),
    (None, ("--",)),
    (rf"{_word('union')}.+{_word('select')}", ("union", "select")),
    (rf"{_word('select')}.+{_word('from')}", ("select", "from")),
    (rf"{_word('drop')}.+{_word('table')}", ("drop", "table")),
    (rf"{_word('delete')}.+{_word('from')}", ("delete", "from")),
    (rf"{_word('or')}{_S}+{_Q}={_Q}", ("or", "=")),
    (rf"{_word('and')}{_S}+{_Q}={_Q}", ("and", "=")),
    (rf"sleep{_S}*\(", ("sleep", "(")),
    (rf"benchmark{_S}*\(", ("benchmark", "(")),
    (rf"waitfor{_S}+delay", ("waitfor", "delay")),
    (None, ("information_schema",)),
    (None, ("sysobjects",)),
    (None, ("syscolumns",)),
]

# Cross-site scripting markers. A first guard that several rules share is looked
# for only once in a text that lacks it.
XSS_RULES = [
    (rf"<script(?:{_S}|>)", ("<", "<script")),
    (None, ("<", "<iframe")),
    (None, ("<", "<object")),
    (None, ("<", "<embed")),
    (None, ("<", "<svg")),
    (None, ("script:", "javascript:")),
    (None, ("script:", "vbscript:")),
    (None, ("=", "onload=")),
    (None, ("=", "onerror=")),
    (None, ("=", "onclick=")),
    (rf"alert{_S}*\(", ("alert", "(")),
    (rf"confirm{_S}*\(", ("confirm", "(")),
    (rf"prompt{_S}*\(", ("prompt", "(")),
    (None, ("document.cookie",)),
    (None, ("window.location",)),
]

# Path traversal: dot-dot segments, system files, encoded dot-dots (the path
# is lower-cased for matching, as the rules ignore case).
PATH_TRAVERSAL_RULES = [
    (None, ("../",)),
    (None, ("..\\",)),
    (None, ("/etc/passwd",)),
    (None, ("/etc/shadow",)),
    (None, ("/proc/self",)),
    (None, ("..%2f",)),
    (None, ("..%5c",)),
    (None, ("%2e%2e",)),
]

# Scanner and bot tool names, in priority order: the first one found names the tool.
SCANNER_AGENTS = [
    "nikto", "sqlmap", "nmap", "masscan", "zgrab",
    "nuclei", "dirbuster", "gobuster", "wfuzz", "burpsuite",
    "python-requests", "go-http-client", "libwww-perl",
    "wp-scan", "acunetix", "nessus", "openvas",
]

THREAT_TYPES = ["sql_injection", "xss", "path_traversal", "scanner_bot"]


@dataclass(frozen=True)
class RuleSet:
    """Detection rules; the defaults are the built-in categories above.

    Each category is a list of (pattern or None, guard substrings) over
    lower-cased text; scanner names are plain substrings in priority order.
    """

    sql_injection: list = field(default_factory=lambda: list(SQL_INJECTION_RULES))
    xss: list = field(default_factory=lambda: list(XSS_RULES))
    path_traversal: list = field(default_factory=lambda: list(PATH_TRAVERSAL_RULES))
    scanner_agents: list[str] = field(default_factory=lambda: list(SCANNER_AGENTS))


DEFAULT_RULES = RuleSet()

SEVERITY = {"sql_injection": "critical", "xss": "high", "path_traversal": "high", "scanner_bot": "medium"}
SCORE = {"sql_injection": 90, "xss": 75, "path_traversal": 80, "scanner_bot": 60}
DESCRIPTION = {
    "sql_injection": "SQL injection attempt detected in request",
    "xss": "XSS attempt detected in request",
    "path_traversal": "Path traversal attempt detected",
    "scanner_bot": "Known scanner/bot detected: ",
}


# The frequent characters of paths and user agents, rarer ones first; others are rarer still.
_FREQUENT = "fg4x6dwbhr5p3nk01mcs/to.laei"


def _rare_end(word: str) -> str:
    """The end of a word, three characters or more, that begins with the word's rarest character."""
    ends = [word[at:] for at in range(max(1, len(word) - 2))]
    return min(ends, key=lambda end: _FREQUENT.find(end[:1]))


def _contains(text: Column, word: str) -> Column:
    """Whether the text holds the word.

    The search compares on wherever the first character fits. So the rare end of the
    word is looked for first, which most texts lack.
    """
    end = _rare_end(word)
    return text.contains(word) if end == word else text.contains(end) & text.contains(word)


def _matches(text: Column, rules: list) -> Column:
    """True when any rule matches: all guards present and, if any, the pattern.

    Neighbouring rules with the same first guard are tried only where it is present.
    """
    hits = []
    for first, group in itertools.groupby(rules, key=lambda rule: rule[1][:1]):
        found = [
            [*(_contains(text, g) for g in guards[1:]), *([text.rlike("(?d)" + pattern)] if pattern is not None else [])]
            for pattern, guards in group
        ]
        parts = [functools.reduce(Column.__and__, conditions) for conditions in found if conditions]
        shared = [_contains(text, g) for g in first]
        if len(parts) == len(found):
            shared.append(functools.reduce(Column.__or__, parts))
        hits.append(functools.reduce(Column.__and__, shared))
    return functools.reduce(Column.__or__, hits)


# Lower-cased texts the rules run on, added once per row as their own columns
# so the many substring checks share them.
TEXT, PATH_TEXT, AGENT_TEXT = "_rule_text", "_rule_path", "_rule_agent"


def with_rule_text(df: DataFrame, path: str = "path", user_agent: str = "user_agent") -> DataFrame:
    """Add the lower-cased combined text, path and agent the rules match on."""
    lowered = df.withColumns({PATH_TEXT: F.lower(F.col(path)), AGENT_TEXT: F.lower(F.col(user_agent))})
    return lowered.withColumn(TEXT, F.concat(F.col(PATH_TEXT), F.lit(" "), F.col(AGENT_TEXT)))


def category_hit(category: str, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Match of one rule category over the columns added by :func:`with_rule_text`."""
    if category == "sql_injection":
        return _matches(F.col(TEXT), rules.sql_injection)
    if category == "xss":
        return _matches(F.col(TEXT), rules.xss)
    if category == "path_traversal":
        return _matches(F.col(PATH_TEXT), rules.path_traversal)
    raise ValueError(category)


def scanner_name(user_agent: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """The first listed scanner name contained in the lower-cased agent, else NULL.

    The names are gone through only for agents that hold the rare end of one.
    """
    ends = dict.fromkeys(map(_rare_end, rules.scanner_agents))
    names = F.filter(F.array(*map(F.lit, rules.scanner_agents)), lambda name: user_agent.contains(name))
    return F.when(functools.reduce(Column.__or__, map(user_agent.contains, ends)), F.get(names, F.lit(0)))


def threat_struct(threat_type: str, description: Column | None = None) -> Column:
    desc = F.lit(DESCRIPTION[threat_type]) if description is None else description
    return F.struct(
        F.lit(threat_type).alias("threat_type"),
        F.lit(SEVERITY[threat_type]).alias("severity"),
        desc.alias("description"),
        F.lit(SCORE[threat_type]).cast("int").alias("score"),
    )


def with_threats(df: DataFrame, rules: RuleSet = DEFAULT_RULES, categories: list[str] = THREAT_TYPES) -> DataFrame:
    """Add what each category found: a column ``_hit_<category>`` with the name of
    the scanner, or true; null or false otherwise.

    The lower-cased texts and the hits are columns of their own, so that each is
    computed once per row however often it is used.
    """
    found = {
        f"_hit_{c}": scanner_name(F.col(AGENT_TEXT), rules) if c == "scanner_bot" else category_hit(c, rules) for c in categories
    }
    return with_rule_text(df).select(*df.columns, *(hit.alias(name) for name, hit in found.items()))


def is_hit(category: str) -> Column:
    """Whether a category fired, over the columns added by :func:`with_threats`."""
    hit = F.col(f"_hit_{category}")
    return hit.isNotNull() if category == "scanner_bot" else F.coalesce(hit, F.lit(False))


def threats_array(categories: list[str] = THREAT_TYPES) -> Column:
    """Array of the matched threat structs, in category order, over the columns
    added by :func:`with_threats` (0 to 4 elements)."""
    scanner = F.concat(F.lit(DESCRIPTION["scanner_bot"]), F.col("_hit_scanner_bot"))
    items = [F.when(is_hit(c), threat_struct(c, scanner if c == "scanner_bot" else None)) for c in categories]
    return F.array_compact(F.array(*items))


def threat_count() -> Column:
    """Number of categories that fired."""
    return sum((is_hit(c).cast("int") for c in THREAT_TYPES), F.lit(0))


def threat_score() -> Column:
    """Sum of the scores of the categories that fired."""
    return sum((F.when(is_hit(c), SCORE[c]).otherwise(0) for c in THREAT_TYPES), F.lit(0))
