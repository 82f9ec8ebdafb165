"""Structured Streaming jobs over arriving log lines.

Lines arrive as Parquet files of ``file, line_no, value`` rows in a landing
folder. Every job keeps its progress in a checkpoint, so a stopped job
resumes where it left off. Micro-batches are written with ``foreachBatch``,
which is at-least-once; each batch therefore writes idempotently:

* stored tables take only rows whose key is not yet stored, which also drops
  redelivered repeats of a ``(file, line_no)`` arriving in a later batch;
* the per-address score table adds up the batches of stored events, each once;
* snapshots are written to a new folder each time; the last complete one counts.

No watermark applies to the log jobs: late lines are stored whatever their
age. The quota stream keeps per-client state and expires idle clients on an
event-time timeout.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgewatch.config import DEFAULT_AS_OF, as_timestamp, prepare_session, run_dir, ts_lit
from edgewatch.operators import parsing as P
from edgewatch.operators import security as S
from edgewatch.operators import threats as TH
from edgewatch.operators import traffic as TR
from edgewatch.plans.jobs import (
    event_table,
    request_rollup,
    request_table,
    score_table,
    store_access_log,
    store_events,
    traffic_sections,
)
from edgewatch.plans.sinks import child_folders, committed, fresh_path, is_file, read_table, staged, write_new
from edgewatch.sources.tables import LINE_SCHEMA, table_path


def file_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in folder ``source`` as a stream. When ``source``
    is a single file, its folder is watched for files of that name."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving line files (Parquet ``file, line_no, value``) as a stream."""
    return file_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def start_access_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    lines: DataFrame | None = None,
) -> StreamingQuery:
    """Continuously parse arriving access lines into ``{out}/requests`` and
    ``{out}/quarantine``; progress is kept in ``checkpoint``."""
    prepare_session(spark)
    stream = lines if lines is not None else line_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, _bid: store_access_log(df, out)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def stream_ingest_access(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ingest ``access_lines`` as a stream until caught up; returns the stored rows."""
    out = out or run_dir(spark, "stream_ingest_access")
    q = start_access_ingest(spark, table_path(data_dir, "access_lines"), out, f"{out}/_checkpoint")
    _run(q, True)
    return request_table(spark, out).read()


def stream_resume_ingest(
    spark: SparkSession,
    data_dir: str,
    start: str = "resume",
    cutoff=DEFAULT_AS_OF,
    out: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Restart access ingest: ``earliest`` reads everything again with a fresh
    checkpoint, ``resume`` continues from the saved checkpoint, ``latest``
    reads only files modified after ``cutoff`` (unlisted files count as new).
    Stored rows are keyed by (file, line_no), so no line is stored twice."""
    prepare_session(spark)
    out = out or run_dir(spark, "stream_resume_ingest")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    if start == "earliest":
        checkpoint = f"{checkpoint}-{os.urandom(6).hex()}"
    stream = line_stream(spark, table_path(data_dir, "access_lines"))
    if start == "latest":
        files = read_table(spark, table_path(data_dir, "log_files")).select("file", "modified_at")
        stream = stream.join(files, "file", "left").filter(
            F.col("modified_at").isNull() | (F.col("modified_at") > ts_lit(as_timestamp(cutoff)))
        ).drop("modified_at")
    q = start_access_ingest(spark, "", out, checkpoint, lines=stream)
    _run(q, True)
    return request_table(spark, out).read()


def _store_event_stream(spark: SparkSession, data_dir: str, out: str) -> None:
    """Detect and store the threat events of each micro-batch until caught up; scores follow."""
    stream = line_stream(spark, table_path(data_dir, "access_lines"))
    q = (
        stream.writeStream.foreachBatch(lambda df, _bid: store_events(TH.security_events(P.parse_access_log(P.dealt(df))), out))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q, True)


def stream_security_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store threat events as their lines arrive; returns the stored events."""
    prepare_session(spark)
    out = out or run_dir(spark, "stream_security_events")
    _store_event_stream(spark, data_dir, out)
    return event_table(spark, out).read()


def stream_ip_threat_scores(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Keep the per-address score table current: each micro-batch adds the sums
    of its new events. A replayed batch has none, so it is not counted twice."""
    prepare_session(spark)
    out = out or run_dir(spark, "stream_ip_threat_scores")
    _store_event_stream(spark, data_dir, out)
    return score_table(spark, out).read().select(*S.SCORE_COLUMNS)


def stream_dashboard(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """After each micro-batch: store its requests, then write the dashboard
    snapshot to a new folder in ``{out}/snapshots/batch=<id>``. It is made from sums
    per minute, which each micro-batch adds to."""
    prepare_session(spark)
    out = out or run_dir(spark, "stream_dashboard")
    stamp = ts_lit(as_of)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        store_access_log(df, out)
        minutes = request_rollup(spark, out, "24h", as_of)
        minutes.update()
        rollup = TR.rollup_of_range(minutes.read(), request_table(spark, out).read(), "24h", as_of)
        sections = traffic_sections(staged(rollup, f"{out}/panels"))
        snapshot = functools.reduce(DataFrame.unionByName, sections.values()).drop("text")
        write_new(snapshot.withColumn("as_of", stamp), fresh_path(f"{out}/snapshots/batch={batch_id}"))

    stream = line_stream(spark, table_path(data_dir, "access_lines"))
    q = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q, True)
    return read_table(spark, latest_snapshot(spark, f"{out}/snapshots")).select("section", "rank", "label", "value")


def latest_snapshot(spark: SparkSession, base: str) -> str:
    """The complete snapshot of the newest micro-batch; a replayed one may have several."""
    batches = sorted(child_folders(spark, base), key=lambda name: int(name.split("=")[1]))
    runs = [f"{base}/{batch}/{run}" for batch in batches for run in child_folders(spark, f"{base}/{batch}")]
    return [run for run in runs if committed(spark, run)][-1]
