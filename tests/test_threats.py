from pyspark.sql import functions as F

from edgewatch.functions import rules as R
from edgewatch.functions.urlpath import with_normalized_path
from edgewatch.operators import security as S
from edgewatch.operators import threats as TH

# (target, user agent, expected threat types, capped score); the attack payloads
# and agents are made up for the test.
CASES = [
    ("/wp-admin", "curl/8", [], 0),
    ("/", "Mozilla/5.0 (X11; Linux)", ["sql_injection"], 90),
    ("/item?id=1%27--", "curl/8", [], 0),
    ("/select", "agent from mars", ["sql_injection"], 90),
    ("/%3Cscript%3E", "curl/8", ["xss"], 75),
    ("/%3Cscripted", "curl/8", [], 0),
    ("/%252e%252e/x", "curl/8", ["path_traversal"], 80),
    ("/", "../x", [], 0),
    ("/", "Nmap Nikto", ["scanner_bot"], 60),
    ("/", "WPScan", [], 0),
    ("/../%3Csvg%27", "sqlmap/1.8", ["sql_injection", "xss", "path_traversal", "scanner_bot"], 100),
]


def requests(spark):
    rows = [("f", i, "192.0.2.9", None, t, ua) for i, (t, ua, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, ip string, ts timestamp, target string, user_agent string")
    return with_normalized_path(df)


def test_rules_per_request(spark):
    events = TH.security_events(requests(spark)).collect()
    got = {}
    for e in events:
        got.setdefault(e.line_no, []).append(e.threat_type)
    for i, (_, _, expected, _) in enumerate(CASES):
        assert sorted(got.get(i, [])) == sorted(expected), CASES[i]
    names = {e.description for e in events if e.threat_type == "scanner_bot"}
    assert names == {"Known scanner/bot detected: nikto", "Known scanner/bot detected: sqlmap"}


def test_capped_score_and_uncapped_total(spark):
    scores = {r.line_no: r.threat_score for r in TH.request_threat_score(requests(spark)).collect()}
    assert scores == {i: c[3] for i, c in enumerate(CASES)}
    totals = S.ip_threat_scores(TH.security_events(requests(spark))).collect()
    assert totals[0].total_score == 90 * 2 + 75 + 80 + 60 + 305


def test_single_rule_operators_agree_with_all_rules(spark):
    req = requests(spark)
    union = (
        TH.detect_sql_injection(req).unionByName(TH.detect_xss(req))
        .unionByName(TH.detect_path_traversal(req)).unionByName(TH.detect_scanner_bot(req))
    )
    assert sorted(map(tuple, union.collect())) == sorted(map(tuple, TH.security_events(req).collect()))


def test_rules_run_once_per_request(spark):
    plan = TH.security_events(requests(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("waitfor[") == 1
    assert "lower(concat" not in "".join(line for line in plan.splitlines() if "waitfor[" in line)


def plain_rules(path, agent):
    """The detection rules written directly with Python's re module."""
    import re

    word = r"(?<![a-z0-9_]){}(?![a-z0-9_])"
    text = (path + " " + agent).lower()
    sqli = [word.format("union") + ".+" + word.format("select"), word.format("select") + ".+" + word.format("from"),
            word.format("drop") + ".+" + word.format("table"), word.format("delete") + ".+" + word.format("from"),
            r"'|\"|;|--", word.format("or") + r"[ \t\n\f\r]+[0-9'\"]=[0-9'\"]",
            word.format("and") + r"[ \t\n\f\r]+[0-9'\"]=[0-9'\"]",
            r"sleep[ \t\n\f\r]*\(|benchmark[ \t\n\f\r]*\(|waitfor[ \t\n\f\r]+delay",
            r"information_schema|sysobjects|syscolumns"]
    xss = [r"<script[ \t\n\f\r>]", r"javascript:|vbscript:|onload=|onerror=|onclick=", r"<iframe|<object|<embed|<svg",
           r"alert[ \t\n\f\r]*\(|confirm[ \t\n\f\r]*\(|prompt[ \t\n\f\r]*\(", r"document\.cookie|window\.location"]
    trav = [r"\.\./|\.\.\\", r"/etc/passwd|/etc/shadow|/proc/self", r"\.\.%2f|\.\.%5c|%2e%2e"]
    found = []
    if any(re.search(p, text) for p in sqli):
        found.append("sql_injection")
    if any(re.search(p, text) for p in xss):
        found.append("xss")
    if any(re.search(p, path, re.IGNORECASE) for p in trav):
        found.append("path_traversal")
    return found


def test_rules_match_plain_python_on_all_requests(spark, data_root):
    from edgewatch.operators import parsing as P
    from edgewatch.sources import tables as T

    for which in ("odd",):
        reqs = P.parse_access_log(T.access_lines(spark, f"{data_root}/{which}"))
        got = {}
        for e in TH.security_events(reqs).filter("threat_type != 'scanner_bot'").collect():
            got.setdefault((e.file, e.line_no), []).append(e.threat_type)
        for r in reqs.select("file", "line_no", "path", "user_agent").collect():
            assert sorted(got.get((r.file, r.line_no), [])) == sorted(plain_rules(r.path, r.user_agent)), r


def test_lines_are_shuffled_once_before_they_are_parsed(spark, small_dir):
    from edgewatch.plans import queries as Q

    for query in (Q.security_events, Q.recent_threats):
        plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(") == 1, plan
        assert "REPARTITION_BY_COL" in plan


def test_repeats_are_removed_before_events_are_built(spark, small_dir):
    from edgewatch.plans import queries as Q

    plan = Q.threat_events(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "description" not in plan[plan.index("Aggregate [") :], plan


def test_most_texts_are_ruled_out_by_the_rare_end_of_a_word(spark):
    assert [R._rare_end(word) for word in ("sqlmap", "wp-scan", "gobuster", "or", ";")] == ["qlmap", "-scan", "uster", "or", ";"]
    texts = [text for word in R.SCANNER_AGENTS for text in (word, f"x {word}/1.0", word[1:], word[:-1], R._rare_end(word))]
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    found = frame.select("text", R.scanner_name(F.col("text")).alias("name")).collect()
    assert [row.name for row in found] == [next((n for n in R.SCANNER_AGENTS if n in text), None) for text in texts]


def test_lines_that_differ_in_their_texts_only_count_one_by_one(spark):
    rows = [("f", 1, "192.0.2.9", None, path, "nikto") for path in ("/a", "/b", "/b")]
    found = TH.security_events(spark.createDataFrame(rows, "file string, line_no long, ip string, ts timestamp, path string, user_agent string"))
    assert TH.without_texts(found).distinct().count() == found.distinct().count() == 2
