"""Queries whose result plain SQL can state, compared with DuckDB running that SQL on the same tables."""

import os

import duckdb
import pytest

from sitereg.plans import crawl, registry, reviews
from sitereg.streaming import incremental
from sitereg.plans.sql import available, expected_sql

TABLES = ("registry_extract", "index_lines", "fetch_log", "match_reviews", "warc_records", "crawl_runs")
# "odd" is a small copy of the tables with nulls, repeated rows and repeated keys
SCALES = ("sf0.001", "sf0.01", "odd")


def job_for(name):
    for module in (registry, crawl, reviews, incremental):
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


def sortable(row):
    return tuple((v is None, "" if v is None else v) for v in row)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", available())
def test_query_matches_its_sql(spark, data_dir, scale, name):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    got = sorted((tuple(r) for r in job_for(name)(spark, base).collect()), key=sortable)
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(base, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    expected = sorted((tuple(r) for r in con.execute(expected_sql(name)).fetchall()), key=sortable)
    assert got == expected


def views(base):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(base, table + '.parquet')}')")
    return con


CRAWL_OF = "LEFT JOIN crawl_runs c ON starts_with(w.archive, c.archive_prefix)"


@pytest.mark.parametrize("scale", ("sf0.01", "sf0.1"))
def test_host_estimates_are_within_five_percent(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    exact = {r[0]: (r[1], r[2]) for r in views(base).execute(f"""
        WITH h AS (SELECT c.crawl_id AS crawl, lower(regexp_extract(w.target_uri, '://([^/?#:]*)', 1)) AS host
                   FROM warc_records w {CRAWL_OF}
                   WHERE w.rec_type = 'response' AND w.target_uri LIKE '%://%')
        SELECT crawl, COUNT(DISTINCT host), COUNT(DISTINCT CASE WHEN host LIKE '%.com.au' THEN host END)
        FROM h GROUP BY crawl""").fetchall()}
    got = {r["crawl"]: (r["n_hosts_est"], r["com_au_hosts_est"]) for r in crawl.approx_distinct_hosts_job(spark, base)
           .collect()}
    assert got.keys() == exact.keys()
    for key, (hosts, com_au) in exact.items():
        assert abs(got[key][0] - hosts) <= 0.05 * hosts
        assert abs(got[key][1] - com_au) <= 0.05 * com_au


@pytest.mark.parametrize("scale", ("sf0.01", "sf0.1"))
def test_size_quantiles_are_within_one_percent_of_rank(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    sizes = {}
    for crawl_id, size in views(base).execute(f"""
            SELECT c.crawl_id, octet_length(w.payload) FROM warc_records w {CRAWL_OF}
            WHERE w.rec_type = 'response'""").fetchall():
        sizes.setdefault(crawl_id, []).append(size)
    got = {r["crawl"]: r for r in crawl.payload_size_quantiles_job(spark, base).collect()}
    assert got.keys() == sizes.keys()
    for key, values in sizes.items():
        values.sort()
        n = len(values)
        assert got[key]["max_bytes"] == values[-1]
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[key][column]
            low = sum(v < value for v in values)
            high = sum(v <= value for v in values)
            target = q * n
            assert low - 0.01 * n <= target <= high + 0.01 * n
