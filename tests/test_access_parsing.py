import datetime as dt

from conftest import lines_df
from pyspark.sql import functions as F

from edgewatch.functions import access as ax
from edgewatch.operators import parsing as P
from edgewatch.sources import tables as T

# Combined-format lines and damaged variants, all made up for the test.
SAMPLE_1 = '203.0.113.77 - - [05/Jan/2026:08:30:15 +0200] "POST /cart/add?id=4 HTTP/2.0" 201 5120 "https://shop.example/" "browser/1.0"'
SAMPLE_2 = '2001:db8::7 - - [05/Jan/2026:23:59:59 -0130] "HEAD /news HTTP/1.0" 503 0 "-" "-"'


def test_sample_lines_every_field(spark):
    rows = P.parse_access_log(lines_df(spark, [SAMPLE_1, SAMPLE_2])).orderBy("line_no").collect()
    assert [tuple(r)[2:] for r in rows] == [
        ("203.0.113.77", dt.datetime(2026, 1, 5, 6, 30, 15), "POST", "/cart/add", "HTTP/2.0", 201, 5120, "https://shop.example/", "browser/1.0", 0.0),
        ("2001:db8::7", dt.datetime(2026, 1, 6, 1, 29, 59), "HEAD", "/news", "HTTP/1.0", 503, 0, "-", "-", 0.0),
    ]


def test_request_time_and_whitespace(spark):
    values = [SAMPLE_1 + " 0.250", SAMPLE_1 + " -", SAMPLE_1 + ' "-"', "\t " + SAMPLE_1 + " \r", SAMPLE_1 + " 1e3"]
    rows = P.parse_access_log(lines_df(spark, values)).orderBy("line_no").collect()
    assert [r.response_time for r in rows] == [0.25, 0.0, 0.0, 0.0, 0.0]


def test_reject_reasons(spark):
    values = [
        "",
        "   \t",
        SAMPLE_1.replace(" 5120 ", " - "),
        SAMPLE_1.replace('"POST /cart/add?id=4 HTTP/2.0"', '"-"'),
        SAMPLE_1.replace(".77 - -", ".77 x -"),
        SAMPLE_1.split(' "https')[0],
        SAMPLE_1.replace("05/Jan", "31/Feb"),
        SAMPLE_1.replace(" 201 ", " 99999999999 "),
        SAMPLE_1[:40],  # a half-written line
    ]
    rows = P.access_log_rejects(lines_df(spark, values)).orderBy("line_no").collect()
    assert [r.reason for r in rows] == [
        "empty", "empty", "no_match", "no_match", "no_match", "no_match", "bad_time", "bad_number", "no_match",
    ]
    assert rows[0].value == ""


def test_repeated_rows_count_once(spark):
    df = lines_df(spark, [SAMPLE_1, SAMPLE_2])
    doubled = df.unionByName(df)
    assert P.parse_access_log(doubled).count() == 2


def test_parsed_plus_rejected_is_distinct_lines(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        lines = T.access_lines(spark, d)
        parsed = P.parse_access_log(lines).select("file", "line_no")
        rejected = P.access_log_rejects(lines).select("file", "line_no")
        distinct = lines.select("file", "line_no").distinct()
        assert parsed.count() + rejected.count() == distinct.count()
        assert parsed.intersect(rejected).count() == 0


def test_result_independent_of_partitioning(spark, odd_dir):
    lines = T.access_lines(spark, odd_dir)
    a = P.parse_access_log(lines.repartition(1)).agg(F.sum("bytes_sent"), F.count("*")).collect()
    b = P.parse_access_log(lines.repartition(7)).agg(F.sum("bytes_sent"), F.count("*")).collect()
    assert a == b


def test_generated_code_is_short_enough_to_be_compiled(spark):
    rows = P.parse_access_log(lines_df(spark, [SAMPLE_1]))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # its plans hold no generated code before they run
    try:
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        parts = debug.codegenStringSeq(rows._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())]
    assert sizes and max(sizes) < 8000


def test_access_times_equal_those_of_a_date_pattern(spark):
    from edgewatch.functions.access import ACCESS_TIME_PATTERN, parse_access_time

    days = ["01/Jan/2026", "29/feb/2024", "29/Feb/2025", "31/APR/2025", "30/Sep/0000", "31/Dec/9999", "09/Foo/2025", "10/anf/2025"]
    times = ["00:00:00 +0000", "23:59:59  -0930", "24:00:00 +0000", "12:60:00 +0000", "12:00:60 +0000", "12:00:00 +1801", "12:00:00 -0060"]
    rows = spark.createDataFrame([(f"{day}:{time}",) for day in days for time in times], "text string")
    text = F.col("text")
    pattern = F.try_to_timestamp(F.regexp_replace(text, " +", " "), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    expected = F.when(text.rlike(ACCESS_TIME_PATTERN), pattern)
    both = rows.select(text, F.unix_micros(expected).alias("expected"), F.unix_micros(parse_access_time(text)).alias("found")).collect()
    assert [r for r in both if r.expected != r.found] == []
    assert sum(r.found is not None for r in both) == 8


def test_access_time_looks_its_month_up_once(spark):
    texts = ["05/jAN/2026:08:30:15 +0200", "31/Dec/2025:23:59:59  -0130", "05/anf/2026:08:30:15 +0000", "05/xyz/2026:08:30:15 +0000"]
    time = ax.parse_access_time(F.col("t"))
    frame = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string").select("n", time.alias("ts"))
    assert [r.ts for r in frame.orderBy("n").collect()] == [dt.datetime(2026, 1, 5, 6, 30, 15), dt.datetime(2026, 1, 1, 1, 29, 59), None, None]
    assert str(time).count("lower") == 1
