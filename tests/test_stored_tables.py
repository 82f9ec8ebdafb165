"""Stored tables without rows, and ban episodes of files that are not in the inventory."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import lines_df
from edgewatch.operators.bans import next_in_group
from edgewatch.plans.jobs import dashboard_refresh, event_table, quarantine_table, request_table, store_access_log
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

# A log line made up for the test.
LINE = '198.51.100.4 - - [05/Jan/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 10 "-" "-"'


def test_a_log_without_rejects_is_stored_once(spark, scratch_dir):
    for _ in range(2):
        store_access_log(lines_df(spark, [LINE, LINE]), f"{scratch_dir}/clean")
    assert request_table(spark, f"{scratch_dir}/clean").read().count() == 2
    assert quarantine_table(spark, f"{scratch_dir}/clean").read().count() == 0


@pytest.fixture()
def batch_plans(monkeypatch):
    """The plans of the batches that a test writes, by table."""
    plans, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        if "/batch=" in path:
            plans[path.split("/")[-2]] = self._df._jdf.queryExecution().executedPlan().toString()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    return plans


def test_lines_of_new_dates_are_shuffled_once(spark, scratch_dir, batch_plans):
    lines = lines_df(spark, [LINE, LINE, "cut off"])
    store_access_log(lines.unionByName(lines), scratch_dir)
    assert [batch_plans[table].count("Exchange") for table in ("requests", "quarantine")] == [1, 1]
    later = lines_df(spark, [LINE.replace("05/Jan", "06/Jan")], "later.log")
    store_access_log(later.unionByName(later), scratch_dir)
    assert batch_plans["requests"].count("Exchange") == 1
    assert request_table(spark, scratch_dir).read().count() == 3
    assert quarantine_table(spark, scratch_dir).read().count() == 1


def test_only_lines_that_are_equal_throughout_count_as_repeated(spark, scratch_dir):
    other = LINE.replace("/a", "/b")
    rows = [("f", 1, LINE), ("f", 1, LINE), ("f", 1, other), ("f", None, LINE), ("f", None, LINE), ("f", None, other), ("f", 2, None), ("f", 2, None)]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    store_access_log(lines, scratch_dir)
    stored = request_table(spark, scratch_dir).read().select("line_no", "path").collect()
    assert sorted(map(str, stored)) == sorted(f"Row(line_no={n}, path='{path}')" for n in (1, None) for path in ("/a", "/b"))
    assert [row.line_no for row in quarantine_table(spark, scratch_dir).read().collect()] == [2]


def test_events_of_stored_requests_are_not_shuffled(spark, scratch_dir, batch_plans):
    attack = LINE.removesuffix('"-"') + '"sqlmap/1.8"'
    lines_df(spark, [LINE, attack, attack.replace("05/Jan", "06/Jan")]).write.parquet(f"{scratch_dir}/access_lines.parquet")
    for _ in range(2):  # the second run finds everything stored
        dashboard_refresh(spark, scratch_dir, out=f"{scratch_dir}/out")
        batch_plans.setdefault("first", batch_plans["events"])
        events = event_table(spark, f"{scratch_dir}/out").read().select("line_no", "event_date").collect()
        assert sorted((row.line_no, row.event_date.day) for row in events) == [(2, 5), (3, 6)]
    assert "Exchange" not in batch_plans["first"]


def test_next_event_lies_beyond_a_chunk_and_the_host_is_unknown(spark):
    moment = dt.datetime(2026, 1, 1)
    rows = [(None, "10.0.0.1", "f", n, None, action) for n, action in ((1, "Ban"), (99, "Unban"), (101, "Ban"))]
    events = spark.createDataFrame(rows, "host string, ip string, file string, line_no long, modified_at timestamp, action string")
    found = next_in_group(events.withColumn("ts", F.lit(moment)), ["host", "ip"], F.col("action"), chunk_lines=50)
    assert {r.line_no: r._next for r in found.collect()} == {1: "Unban", 99: "Ban", 101: None}
