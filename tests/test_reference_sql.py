"""Each query with reference SQL returns the same rows as DuckDB running it."""

import duckdb
import pytest

from edgewatch.plans import queries as Q

TABLES = ["access_lines", "ban_lines", "firewall_lines", "api_requests", "geo_networks", "log_files"]


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", Q.REFERENCE_SQL_QUERIES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, which):
    data_dir = f"{data_root}/{which}"
    got = [tuple(r) for r in getattr(Q, name)(spark, data_dir).collect()]
    expected = duck_rows(data_dir, Q.reference_sql(name))
    assert norm(got) == norm(expected)
