import pytest
from pathmodel import normalize

from edgewatch.functions.urlpath import with_normalized_path
from edgewatch.operators import parsing as P
from edgewatch.sources import tables as T

CASES = [
    ("/a?x=1#f", "/a"),
    ("/a?x=%zz", "/a"),
    ("/a+b%20c", "/a+b c"),
    ("/a%zz?x=1", "/a%zz?x=1"),
    ("/%252e%252e/x", "/%2e%2e/x"),
    ("http://example.com/p?q=1", "/p"),
    ("//example.com/p", "/p"),
    ("example.com:443", ""),
    ("http://example.com", ""),
    ("192.0.2.1:443", "192.0.2.1:443"),
    ("*", "*"),
    ("/a/../b", "/a/../b"),
    ("///x", "///x"),
    ("/<svg>", "/<svg>"),
    ("//etc/passwd", "/passwd"),
]


def test_fixture_targets(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "target string")
    got = {r.target: r.path for r in with_normalized_path(df).collect()}
    assert got == dict(CASES)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_every_target_matches_plain_model(spark, data_root, which):
    rows = P.normalize_paths(T.access_lines(spark, f"{data_root}/{which}")).collect()
    assert rows
    bad = [(r.target, r.path, normalize(r.target)) for r in rows if r.path != normalize(r.target)]
    assert bad == []
