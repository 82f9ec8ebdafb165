import datetime as dt

from conftest import lines_df
from pyspark.sql import functions as F

from edgewatch.operators import parsing as P
from edgewatch.operators import traffic as TR
from edgewatch.sources import tables as T
from test_access_parsing import SAMPLE_1, SAMPLE_2


def test_sample_stats(spark):
    reqs = P.parse_access_log(lines_df(spark, [SAMPLE_1, SAMPLE_2]))
    assert tuple(TR.traffic_stats(reqs).first()) == (2, 2, 5120, 0.0, 50.0)


def test_empty_input_gives_one_row_of_zeros(spark):
    reqs = P.parse_access_log(lines_df(spark, [SAMPLE_1])).filter(F.lit(False))
    assert tuple(TR.traffic_stats(reqs).first()) == (0, 0, 0, 0.0, 0.0)
    assert TR.traffic_overview(reqs).first().bandwidth == "0B"


def test_bandwidth_labels(spark):
    df = spark.createDataFrame([(v,) for v in [0, 512, 12_345, 1_150_000_000, 999_950]], "b bigint")
    got = [r[0] for r in df.select(TR.bandwidth_label("b")).collect()]
    assert got == ["0B", "512B", "12.3KB", "1.2GB", "1000.0KB"]


def test_status_counts_sum_to_total(spark, odd_dir):
    reqs = P.parse_access_log(T.access_lines(spark, odd_dir))
    total = TR.traffic_stats(reqs).first().total_requests
    assert sum(r.requests for r in TR.status_codes(reqs).collect()) == total


def test_request_history_matches_brute_force(spark, odd_dir):
    reqs = P.parse_access_log(T.access_lines(spark, odd_dir))
    as_of = dt.datetime(2026, 1, 9)
    step = dt.timedelta(hours=1)
    got = {r.tick: r.requests for r in TR.request_history(reqs, as_of, step, 30).collect()}
    times = [r.ts for r in reqs.select("ts").collect()]
    for n in range(30):
        tick = as_of - n * step
        assert got[tick] == sum(1 for t in times if tick - dt.timedelta(days=1) <= t < tick)


def test_approx_queries_within_bounds(spark, odd_dir):
    reqs = P.parse_access_log(T.access_lines(spark, odd_dir))
    exact = {r.event_date: r.unique_ips for r in TR.daily_traffic_stats(reqs).collect()}
    approx = {r.event_date: r.approx_unique_ips for r in TR.approx_unique_ips_daily(reqs).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    n = reqs.count()
    counts = {r.path: r.c for r in reqs.groupBy("path").agg(F.count("*").alias("c")).collect()}
    heavy = {r.path: r.approx_requests for r in TR.approx_top_paths(reqs).collect()}
    assert {p for p, c in counts.items() if c > 0.01 * n} <= set(heavy)
    assert all(counts[p] > 0.005 * n and abs(heavy[p] - counts[p]) <= 0.001 * n for p in heavy)


def test_range_filter_runs_before_the_first_shuffle(spark, small_dir):
    from edgewatch.plans import queries as Q

    plan = Q.top_ips(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" not in plan
    # The plan is printed from its result down to the scan.
    assert plan.rindex("HashAggregate") < plan.index("Filter") < plan.index("Generate")
