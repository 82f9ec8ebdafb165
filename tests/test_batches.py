"""Batch tables and the totals over them, across reruns, later events and crashes. All events are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from edgewatch.operators import security as S
from edgewatch.plans.jobs import event_table, merge_ip_threat_scores, score_table, store_events
from edgewatch.plans.queries import ip_threat_scores
from edgewatch.sources.tables import read_table

EVENT = (
    "file string, line_no long, ip string, ts timestamp, path string, user_agent string, "
    "threat_type string, severity string, description string, score int"
)


def events(spark, *lines: int):
    """One event a line; every third address is the same."""
    start = dt.datetime(2026, 1, 1)
    rows = [
        ("f", n, f"10.0.0.{n % 3}", start + dt.timedelta(hours=9 * n), "/x", "-", "XSS", "high", "made up", 10 + n)
        for n in lines
    ]
    return spark.createDataFrame(rows, EVENT)


def scores(table) -> list[tuple]:
    return sorted(map(tuple, table.read().select(*S.SCORE_COLUMNS).collect()))


def expected(spark, *lines: int) -> list[tuple]:
    return sorted(map(tuple, S.ip_threat_scores(events(spark, *lines)).collect()))


def test_scores_follow_later_events_and_ignore_repeated_ones(spark, scratch_dir):
    store_events(events(spark, 1, 2, 3), scratch_dir)
    assert scores(score_table(spark, scratch_dir)) == expected(spark, 1, 2, 3)
    store_events(events(spark, 2, 3, 4, 5), scratch_dir)
    store_events(events(spark, 2, 3, 4, 5), scratch_dir)
    assert scores(score_table(spark, scratch_dir)) == expected(spark, 1, 2, 3, 4, 5)
    assert event_table(spark, scratch_dir).read().count() == 5


def test_a_batch_that_was_not_finished_is_not_read(spark, scratch_dir):
    store_events(events(spark, 1), scratch_dir)
    half = f"{scratch_dir}/events/batch=000000007-half"
    events(spark, 9).selectExpr("*", "to_date(ts) as event_date").write.partitionBy("event_date").parquet(half)
    spark.sparkContext._jvm.java.io.File(f"{half}/_SUCCESS").delete()
    store_events(events(spark, 9), scratch_dir)
    assert event_table(spark, scratch_dir).read().count() == 2
    assert scores(score_table(spark, scratch_dir)) == expected(spark, 1, 9)


def test_an_empty_score_table(spark, scratch_dir):
    store_events(events(spark, 1).limit(0), scratch_dir)
    assert scores(score_table(spark, scratch_dir)) == []


def test_merge_counts_events_that_came_later(spark, small_dir, scratch_dir):
    lines = read_table(spark, small_dir, "access_lines")
    log = f"{scratch_dir}/tables"
    read_table(spark, small_dir, "log_files").write.parquet(f"{log}/log_files.parquet")
    lines.where("line_no % 2 = 0").write.parquet(f"{log}/access_lines.parquet")
    merge_ip_threat_scores(spark, log, "2025-12-31T00:00:00", f"{scratch_dir}/out")
    lines.where("line_no % 2 = 1").write.mode("append").parquet(f"{log}/access_lines.parquet")
    found = merge_ip_threat_scores(spark, log, "2025-12-31T00:00:00", f"{scratch_dir}/out").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, ip_threat_scores(spark, small_dir).select(*S.SCORE_COLUMNS).collect()))
