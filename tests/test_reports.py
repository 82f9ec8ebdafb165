"""Reports with several parts read the logs once."""

from __future__ import annotations

import pytest
from conftest import lines_df

from edgewatch.plans import jobs as J

# Made up for the test; the agent counts as an attack.
LINE = '192.0.2.5 - - [08/Jan/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 10 "-" "sqlmap/1.8"'


@pytest.fixture()
def lines_dir(spark, scratch_dir):
    lines = lines_df(spark, [LINE, LINE, "cut off"])
    lines.unionByName(lines).write.parquet(f"{scratch_dir}/access_lines.parquet")
    return scratch_dir


@pytest.mark.parametrize("report", [J.report_full, J.report_summary])
def test_report_parses_lines_once(spark, lines_dir, report):
    rows = report(spark, lines_dir)
    assert not [name for name in rows.inputFiles() if "access_lines" in name]
    values = {(r.section, r.label): r.value for r in rows.collect()}
    assert values["summary", "requests"] == values["top_paths", "/a"] == "2"


def test_bundle_inputs_come_from_one_parse(spark, lines_dir):
    requests, events = J.parsed_once(spark, lines_dir, "24h", None, f"{lines_dir}/out")
    assert requests.inputFiles() and sorted(requests.inputFiles()) == sorted(events.inputFiles())
    bundle = J.export_json_bundle(spark, lines_dir, out=f"{lines_dir}/out").first()
    assert (bundle.stats.total_requests, len(bundle.recent_threats)) == (2, 2)
