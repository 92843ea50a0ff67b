"""Approximate statistics stay within their stated error bounds of the exact answers."""

import duckdb
import pytest

from support import sf_dir
from tessella.plans import fetching as FP


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_class_count_estimates(spark, sf):
    d = sf_dir(sf)
    exact = dict(duckdb.sql(f"select landmark_id, count(distinct id) from '{d}/image_index.parquet' "
                            "where landmark_id is not null group by 1").fetchall())
    est = {r["landmark_id"]: r["est_ids"] for r in FP.approx_class_counts_job(spark, d).collect()}
    assert set(est) == set(exact)
    within_2 = 0
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n
        assert abs(est[k] - n) <= 0.05 * n
        within_2 += abs(est[k] - n) <= 0.02 * n
    assert within_2 >= 0.95 * len(exact)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_size_quantiles_rank_error(spark, sf):
    d = sf_dir(sf)
    rows = duckdb.sql(
        f"select lower(regexp_extract(regexp_replace(url, '^\\s+|\\s+$', '', 'g'), '://([^/?]*)', 1)) as host, "
        f"list(n_bytes) from (select distinct * from '{d}/fetch_log.parquet') "
        "where lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'ok' and n_bytes is not null "
        "group by 1").fetchall()
    values = {h: sorted(v) for h, v in rows}
    got = {r["host"]: r for r in FP.approx_fetch_size_quantiles_job(spark, d).collect()}
    assert set(got) == set(values)
    for host, v in values.items():
        n = len(v)
        assert got[host]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = got[host][col]
            lo = sum(1 for y in v if y < x)
            hi = sum(1 for y in v if y <= x)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (host, col)


def test_distinct_url_estimates(spark):
    d = sf_dir("sf0.1")
    exact = dict(duckdb.sql(
        f"select lower(regexp_extract(t, '://([^/?]*)', 1)), count(distinct t) from (select "
        f"regexp_replace(url, '^\\s+|\\s+$', '', 'g') as t from '{d}/image_index.parquet') where t <> '' "
        "group by 1").fetchall())
    est = {r["host"]: r["est_urls"] for r in FP.approx_distinct_urls_by_host_job(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[h] - n) <= 0.05 * n for h, n in exact.items())
    assert sum(abs(est[h] - n) <= 0.02 * n for h, n in exact.items()) >= 0.95 * len(exact)
