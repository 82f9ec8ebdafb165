import csv
import glob

from edgewatch.plans import jobs as J
from edgewatch.plans import queries as Q
from edgewatch.streaming import jobs as SJ


def test_csv_export_round_trip(spark, small_dir, scratch_dir):
    rows = J.export_csv_paths(spark, small_dir, "all", out=scratch_dir).collect()
    (path,) = glob.glob(f"{scratch_dir}/paths/run=*/*.csv")
    with open(path, newline="", encoding="utf-8") as fh:
        read = list(csv.reader(fh))
    assert read[0] == ["rank", "path", "requests"]
    assert [(int(a), b, int(c)) for a, b, c in read[1:]] == [(r.rank, r.path, r.requests) for r in rows]


def test_ingest_rerun_stores_each_line_once(spark, small_dir, scratch_dir):
    first = J.ingest_access_logs(spark, small_dir, out=scratch_dir).count()
    second = J.ingest_access_logs(spark, small_dir, out=scratch_dir).count()
    assert first == second == Q.parse_access_log(spark, small_dir).count()


def test_stream_equals_batch_across_restart(spark, small_dir, scratch_dir):
    batch = Q.parse_access_log(spark, small_dir)
    once = SJ.stream_ingest_access(spark, small_dir, out=scratch_dir)
    again = SJ.stream_resume_ingest(spark, small_dir, start="earliest", out=scratch_dir)
    cols = ["file", "line_no", "ip", "ts", "path", "status_code"]
    expected = sorted(map(tuple, batch.select(*cols).collect()))
    assert sorted(map(tuple, once.select(*cols).collect())) == expected
    assert sorted(map(tuple, again.select(*cols).collect())) == expected
