import datetime as dt
import random

from pyspark.sql import functions as F

from edgewatch.operators import ratelimit as RL
from edgewatch.sources import tables as T

T0 = dt.datetime(2024, 1, 30)


def test_boundary_trace(spark):
    times = [0, 5, 10, 39, 40, 51]
    rows = [(i, T0 + dt.timedelta(seconds=s), "192.0.2.9") for i, s in enumerate(times)]
    keyed = spark.createDataFrame(rows, "seq bigint, ts timestamp, ip string")
    out = RL.quota_decisions(keyed, 2, dt.timedelta(seconds=10), dt.timedelta(seconds=30)).orderBy("seq").collect()
    assert [(r.allowed, r.remaining) for r in out] == [
        (True, 1), (True, 0), (False, 0), (False, 0), (True, 1), (True, 1),
    ]
    assert out[2].block_until == T0 + dt.timedelta(seconds=40)
    assert out[0].block_until is None


def plain_fold(rows, limit, window, block_for):
    """Row-by-row model of the quota rules."""
    state, out = {}, {}
    for seq, ts, ip in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        s = state.get(ip)
        if s is None:
            state[ip] = [1, ts, None]
            out[seq] = (True, limit - 1)
            continue
        if s[2] is not None and ts < s[2]:
            out[seq] = (False, 0)
            continue
        if s[2] is not None:
            s[:] = [0, ts, None]
        if ts - s[1] > window:
            s[0], s[1] = 0, ts
        s[0] += 1
        if s[0] > limit:
            s[2] = ts + block_for
            out[seq] = (False, 0)
        else:
            out[seq] = (True, limit - s[0])
    return out


def test_matches_plain_fold_on_odd_table(spark, odd_dir):
    reqs = T.api_requests(spark, odd_dir)
    keyed = RL.resolve_client_ip(reqs).select("seq", "ts", "ip")
    w, b = dt.timedelta(seconds=60), dt.timedelta(seconds=60)
    got = {r.seq: (r.allowed, r.remaining) for r in RL.quota_decisions(keyed, 3, w, b).collect()}
    expected = plain_fold([(r.seq, r.ts, r.ip) for r in keyed.collect()], 3, w, b)
    assert got == expected


def test_busy_client_is_decided_by_many_tasks(spark):
    """Steady, crowded and sparse stretches, with ties, over some hundred slices of time."""
    chance = random.Random(5)
    rows, at = [], T0
    for n in range(6000):
        rows.append((n, at, chance.choice(["192.0.2.1"] * 9 + ["192.0.2.2"])))
        pace = (0, 1, 4, 30)[n // 300 % 4]
        at += dt.timedelta(seconds=chance.choice([0, pace, pace, 2 * pace]), microseconds=chance.choice([0, 0, 1]))
        if chance.random() < 0.002:
            at += dt.timedelta(seconds=chance.choice([10, 20, 960, 5000]))
    keyed = spark.createDataFrame(chance.sample(rows, len(rows)), "seq bigint, ts timestamp, ip string")
    for limit, window, block in [(3, 10, 20), (1, 7, 1), (20, 60, 5)]:
        spans = dt.timedelta(seconds=window), dt.timedelta(seconds=block)
        decisions = RL.quota_decisions(keyed, limit, *spans).withColumn("task", F.spark_partition_id())
        try:  # Spark would join the tasks of so few rows
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            decided = decisions.collect()
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert len(decided) == len(rows)
        assert {r.seq: (r.allowed, r.remaining) for r in decided} == plain_fold(rows, limit, *spans)
        assert len({r.task for r in decided if r.ip == "192.0.2.1"}) > 1


def test_lockouts_and_blocked_clients(spark):
    """Six sign-ins within a minute lock the client out for five; two more are refused meanwhile."""
    seconds = [0, 10, 20, 30, 40, 50, 60, 349, 350]
    rows = [
        (n, T0 + dt.timedelta(seconds=s), "POST", "/api/auth/login", None, None, "192.0.2.9") for n, s in enumerate(seconds)
    ]
    rows += [(20 + n, T0, "GET", "/api/v1/stats", None, None, "192.0.2.7") for n in range(101)]
    rows += [(200, T0, "GET", "/api/v1x", None, None, "192.0.2.7"), (201, T0, "GET", "/api/v1", None, None, "192.0.2.8")]
    requests = spark.createDataFrame(rows, "seq bigint, ts timestamp, method string, path string, "
                                     "x_real_ip string, x_forwarded_for string, remote_addr string")
    start = T0 + dt.timedelta(seconds=50)
    assert [tuple(r) for r in RL.login_lockouts(requests).collect()] == [
        ("192.0.2.9", start, start + dt.timedelta(seconds=300), 3)
    ]
    decisions = RL.rate_limit_decisions(requests)
    assert decisions.count() == 102
    blocked = RL.blocked_clients(decisions, T0 + dt.timedelta(seconds=59)).collect()
    assert [tuple(r) for r in blocked] == [("192.0.2.7", T0 + dt.timedelta(seconds=60))]
    assert RL.blocked_clients(decisions, T0 + dt.timedelta(seconds=60)).count() == 0


def test_resolve_client_ip(spark):
    rows = [
        (1, T0, "GET", "/api/v1", " 10.0.0.1", "a, b", "127.0.0.1:1"),
        (2, T0, "GET", "/api/v1", "", "a, b", "127.0.0.1:1"),
        (3, T0, "GET", "/api/v1", None, "", "[2001:db8::1]:443"),
        (4, T0, "GET", "/api/v1", None, None, ""),
    ]
    df = spark.createDataFrame(rows, T.API_REQUEST_SCHEMA)
    got = [r.ip for r in RL.resolve_client_ip(df).orderBy("seq").collect()]
    assert got == [" 10.0.0.1", "a, b", "[2001:db8::1]:443", ""]


def test_stream_equals_batch_for_in_order_requests(spark, odd_dir, scratch_dir):
    """The quota stream, fed in several micro-batches, decides like the batch fold
    when requests arrive in time order."""
    from edgewatch.streaming import jobs as SJ
    from edgewatch.streaming import ratelimit as SR

    reqs = T.api_requests(spark, odd_dir).filter(RL.is_api_path("path"))
    # make arrival order equal time order: re-stamp each row by its sequence number
    reqs = reqs.withColumn("ts", F.timestamp_seconds(F.lit(1_767_000_000) + F.col("seq") * 7))
    landing = f"{scratch_dir}/landing"
    top = reqs.agg(F.max("seq")).first()[0] + 1
    ordered = reqs.withColumn("_part", (F.col("seq") * 3 / F.lit(top)).cast("int"))
    for part in range(3):
        ordered.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{landing}/arrival_{part}")
    stream = SJ.file_stream(spark, f"{landing}/*", T.API_REQUEST_SCHEMA, 1)
    q = (
        SR.rate_limit_stream(stream, 3, dt.timedelta(seconds=60), dt.timedelta(seconds=60))
        .writeStream.format("parquet")
        .option("path", f"{scratch_dir}/decisions")
        .option("checkpointLocation", f"{scratch_dir}/ckpt")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    got = {r.seq: (r.allowed, r.remaining) for r in spark.read.parquet(f"{scratch_dir}/decisions").collect()}
    keyed = RL.resolve_client_ip(reqs).select("seq", "ts", "ip")
    batch = {r.seq: (r.allowed, r.remaining) for r in RL.quota_decisions(
        keyed, 3, dt.timedelta(seconds=60), dt.timedelta(seconds=60)).collect()}
    assert got == batch


def test_stream_decides_late_and_unsorted_requests(spark, scratch_dir):
    """A request an hour late gets a decision, and one client's 12,000 requests, stored
    newest first and slow enough for the quota, all pass."""
    from edgewatch.streaming import jobs as SJ
    from edgewatch.streaming import ratelimit as SR

    def request(seq, seconds, ip):
        return (seq, T0 + dt.timedelta(seconds=seconds), "GET", "/api/v1/stats", ip, None, None)

    arrivals = [
        [request(n, 7 * n, "192.0.2.1") for n in reversed(range(12_000))],
        [request(20_000, 90_000, "192.0.2.2")],
        [request(20_001, 86_400, "192.0.2.2"), request(20_002, 0, "192.0.2.3")],
    ]
    for n, rows in enumerate(arrivals):
        spark.createDataFrame(rows, T.API_REQUEST_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/landing/{n}")
    query = (
        SR.rate_limit_stream(SJ.file_stream(spark, f"{scratch_dir}/landing/*", T.API_REQUEST_SCHEMA, 1))
        .writeStream.format("parquet")
        .option("path", f"{scratch_dir}/decisions")
        .option("checkpointLocation", f"{scratch_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    decisions = spark.read.parquet(f"{scratch_dir}/decisions")
    assert decisions.count() == 12_003
    assert decisions.where("not allowed").count() == 0
