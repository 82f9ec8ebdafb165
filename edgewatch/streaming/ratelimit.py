"""API quota decisions on a request stream with per-client state.

``groupBy(ip).applyInPandasWithState`` keeps, per client, the limiter state
(count, window start, block end) and the time of its last request. Each
micro-batch is decided client by client in (ts, seq) order with the function of
the batch operator. Every request gets a decision, however late it arrives: one
older than the client's last processed request counts as if it came at that
time. State goes once a client has sent nothing for ``idle`` on the clock.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from edgewatch.config import prepare_session, run_dir
from edgewatch.operators.ratelimit import (
    NO_BLOCK,
    QuotaState,
    block_ends,
    decide,
    is_api_path,
    resolve_client_ip,
)
from edgewatch.plans.sinks import read_table
from edgewatch.streaming.jobs import file_stream
from edgewatch.sources.tables import API_REQUEST_SCHEMA, table_path

OUTPUT_TYPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("allowed", T.BooleanType()),
    T.StructField("remaining", T.IntegerType()),
    T.StructField("block_until", T.TimestampType()),
])
STATE_TYPE = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("block_until", T.LongType()),
    T.StructField("last", T.LongType()),
])


ROWS_OUT = 100_000


def limiter(limit: int, window: _dt.timedelta, block_for: _dt.timedelta, idle: _dt.timedelta):
    window_us = int(window.total_seconds() * 1_000_000)
    block_us = int(block_for.total_seconds() * 1_000_000)

    def fold(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        quota, last = None, NO_BLOCK
        if state.exists:
            count, start, until, last = state.get
            quota = QuotaState(int(count), int(start), None if pd.isna(until) else int(until))
        # Two numbers a request; the source's maxFilesPerTrigger bounds how many come at once.
        # The arrival time is the same for all rows of a micro-batch.
        pdfs = list(pdfs)
        arrived = int(pdfs[0]["arrived"].to_numpy(dtype="datetime64[ms]")[0].astype(np.int64))
        columns = [(p["seq"].to_numpy(), p["ts"].to_numpy(dtype="datetime64[us]").astype(np.int64)) for p in pdfs]
        seq, times = (np.concatenate(column) for column in zip(*columns, strict=True))
        order = np.lexsort((seq, times))
        seq, times = seq[order], times[order]
        for at in range(0, len(seq), ROWS_OUT):
            own = slice(at, at + ROWS_OUT)
            counted = np.maximum(times[own], int(last))
            quota, allowed, remaining, until = decide(quota, counted, limit, window_us, block_us)
            last = int(counted[-1])
            yield pd.DataFrame({
                "seq": seq[own],
                "ip": key[0],
                "ts": times[own].astype("datetime64[us]"),
                "allowed": allowed,
                "remaining": remaining,
                "block_until": block_ends(until),
            })
        state.update((quota.count, quota.start, quota.block_until, last))
        state.setTimeoutTimestamp(arrived + int(idle.total_seconds() * 1000))

    return fold


def rate_limit_stream(
    requests: DataFrame,
    limit: int = 100,
    window: _dt.timedelta = _dt.timedelta(seconds=60),
    block_for: _dt.timedelta = _dt.timedelta(seconds=60),
    idle: _dt.timedelta = _dt.timedelta(days=1),
) -> DataFrame:
    """Streaming decisions for ``/api/v1`` requests. ``idle`` should exceed the
    window, the block and the delay with which requests arrive."""
    keyed = resolve_client_ip(requests.filter(is_api_path("path"))).drop("method", "path")
    # The watermark follows the arrival times, so no request is ever behind it;
    # the hour leaves room for changes of the clock.
    keyed = keyed.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", "1 hour")
    return keyed.groupBy("ip").applyInPandasWithState(
        limiter(limit, window, block_for, idle),
        OUTPUT_TYPE,
        STATE_TYPE,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def stream_rate_limit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run the quota stream over ``api_requests`` until caught up; returns its decisions."""
    prepare_session(spark)
    out = out or run_dir(spark, "stream_rate_limit")
    source = file_stream(spark, table_path(data_dir, "api_requests"), API_REQUEST_SCHEMA)
    q = (
        rate_limit_stream(source)
        .writeStream.format("parquet")
        .option("path", f"{out}/decisions")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_table(spark, f"{out}/decisions").select(*[f.name for f in OUTPUT_TYPE.fields])
