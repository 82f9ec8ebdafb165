"""Streaming jobs equal their batch twins over several micro-batches and restarts."""

from pyspark.sql import functions as F

from edgewatch.operators import parsing as P
from edgewatch.operators import security as S
from edgewatch.operators import threats as TH
from edgewatch.plans import jobs as J
from edgewatch.sources import tables as T
from edgewatch.streaming import jobs as SJ


def land_in_three_files(spark, lines, landing):
    """Split the lines into three arrival files; the third repeats some rows of the first."""
    lines = lines.withColumn("_part", F.abs(F.hash("file", "line_no")) % 3)
    for part in range(3):
        chunk = lines.filter(F.col("_part") == part).drop("_part")
        if part == 2:
            chunk = chunk.unionByName(lines.filter(F.col("_part") == 0).drop("_part").limit(25))
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{landing}/arrival_{part}")


def test_ingest_stream_equals_batch_over_batches_and_restart(spark, odd_dir, scratch_dir):
    lines = T.access_lines(spark, odd_dir)
    landing = f"{scratch_dir}/landing"
    land_in_three_files(spark, lines, landing)
    source = f"{landing}/*"
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    q = SJ.start_access_ingest(spark, "", out, ckpt, lines=SJ.line_stream(spark, source, 1))
    q.awaitTermination()
    assert len(q.recentProgress) >= 3
    # restart from the saved checkpoint: nothing new, nothing twice
    SJ.start_access_ingest(spark, "", out, ckpt, lines=SJ.line_stream(spark, source, 1)).awaitTermination()
    stored = spark.read.parquet(f"{out}/requests")
    expected = P.parse_access_log(lines)
    cols = ["file", "line_no", "ip", "ts", "path", "status_code", "bytes_sent"]
    assert stored.count() == expected.count()
    assert sorted(map(tuple, stored.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == P.access_log_rejects(lines).count()


def test_merged_scores_equal_full_recomputation(spark, small_dir, scratch_dir):
    merged = J.merge_ip_threat_scores(spark, small_dir, cutoff="2025-12-31T00:00:00", out=scratch_dir)
    full = S.ip_threat_scores(TH.security_events(P.parse_access_log(T.access_lines(spark, small_dir))))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.select(*S.SCORE_COLUMNS).collect()))
